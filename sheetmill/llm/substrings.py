"""Substring deduplication against earlier documents, using relative Lempel-Ziv parsing.

Each document is factored greedily against reference blocks of earlier documents, and its long
factors are the duplicate spans (Kuruppu, Puglisi and Zobel, 2010). Every block in the corpus is
indexed, but a document is joined only to the blocks that :mod:`window_index` links it to, since
other blocks cannot cover any additional words. The cost therefore scales with the amount of
duplicated text, not quadratically with corpus size.

The parse compares the actual words, so a fingerprint collision never causes a removal.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmill.llm import window_index
from sheetmill.llm.frames import join_as_struct, checkpoint_and_release, join_salted
from sheetmill.operators.partitioning import with_column_evaluated_once
from sheetmill.storage.task_files import register_pickle_by_value

Span = tuple[int, int]

_RESULT_SCHEMA = "text string, n_words long, n_removed long, spans array<struct<start:long,end:long>>"
_RESULT_ARROW_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
_WORD_WITH_SPACE_RE = re.compile(rb"\s*\S+\s*")


def remove_repeated_substrings(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """Remove from ``text`` every span of ``min_words`` or more that occurs in a smaller ``doc_id``.

    Adds ``n_words`` (of the input), ``n_removed`` and the removed ``spans`` (``start`` and exclusive
    ``end``, as word offsets). Words are matched exactly, always against the original input rather
    than the deduplicated text. Each word is removed with its trailing whitespace; all other
    formatting is preserved.

    Null text stays null. Rows that share an id act as one reference document and are never
    deduplicated against each other. Rows with a null id are neither modified nor used as references.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    doc_id = F.col("doc_id").cast("long")
    texts = docs.select(doc_id.alias("doc_id"), "text")
    links = checkpoint_and_release(
        window_index.link_to_references(texts.dropna(), min_words)
    )
    blocks = _fetch_blocks(texts, links, min_words)
    references = (
        join_salted(links, blocks, ["reference_id", "block"])
        .groupBy("doc_id")
        .agg(F.collect_set("words").alias("blocks"))
    )

    @F.arrow_udf(_RESULT_SCHEMA)
    def deduplicate_udf(texts: pa.Array, blocks: pa.Array) -> pa.Array:
        pairs = zip(
            texts.cast(pa.large_binary()), blocks.cast(pa.list_(pa.large_binary()))
        )
        results = (
            _deduplicate_text(text.as_py(), doc_blocks.as_py(), min_words)
            for text, doc_blocks in pairs
        )
        return pa.array(results, _RESULT_ARROW_TYPE)

    joined, struct_col = join_as_struct(docs, references, {"doc_id": doc_id})
    deduplicated = with_column_evaluated_once(
        joined, struct_col, deduplicate_udf("text", F.col(struct_col).blocks)
    )
    return deduplicated.withColumns(
        {key: F.col(struct_col)[key] for key in _RESULT_ARROW_TYPE.names}
    ).drop(struct_col)


def find_long_factors(
    words: Sequence[bytes], blocks: Iterable[Sequence[bytes]], min_words: int
) -> Iterator[Span]:
    """Yield factors of at least ``min_words`` from a greedy parse of ``words`` against the blocks.

    At each position the parse takes the longest match in any block. A greedy factor can consume the
    start of another match and leave a remainder shorter than ``min_words``, so windows that
    straddle a factor's end are also checked, and factors may overlap.
    """
    index: dict[tuple, list] = {}
    for block in blocks:
        for offset, window in enumerate(_sliding_windows(block, min_words)):
            index.setdefault(window, []).append((block, offset))

    next_start = 0
    for start, window in enumerate(_sliding_windows(words, min_words)):
        if start < next_start or window not in index:
            continue
        length = min_words
        for block, offset in index[window]:
            max_length = min(len(block) - offset, len(words) - start)
            if (
                max_length > length
                and block[offset : offset + length] == words[start : start + length]
            ):
                while (
                    length < max_length
                    and block[offset + length] == words[start + length]
                ):
                    length += 1
        yield start, start + length
        next_start = start + length - min_words + 1


def _sliding_windows(words: Sequence[bytes], width: int) -> Iterator[tuple]:
    return zip(*(islice(words, shift, None) for shift in range(width)))


def _deduplicate_text(
    text: bytes | None, blocks: list[bytes] | None, min_words: int
) -> tuple:
    words = (text or b"").split()
    spans: list[Span] = []
    for start, end in (
        find_long_factors(words, map(bytes.split, blocks), min_words) if blocks else ()
    ):
        if spans and start <= spans[-1][1]:
            start = spans.pop()[0]
        spans.append((start, end))
    if spans:
        tokens = _WORD_WITH_SPACE_RE.findall(text)
        for start, end in spans:
            tokens[start:end] = [b""] * (end - start)
        text = b"".join(tokens)
    return text, len(words), sum(end - start for start, end in spans), spans


def _fetch_blocks(texts: DataFrame, links: DataFrame, min_words: int) -> DataFrame:
    required_blocks = links.groupBy("reference_id").agg(
        F.collect_set("block").alias("blocks")
    )
    reference_docs, struct_col = join_as_struct(
        texts, required_blocks, {"reference_id": F.col("doc_id")}, "inner"
    )
    extract = partial(
        _extract_blocks, stride=window_index.BLOCK_WORDS, overlap=min_words - 1
    )
    schema = "reference_id long, block int, words string"
    return reference_docs.select("text", f"{struct_col}.*").mapInArrow(extract, schema)


def _extract_blocks(
    batches: Iterable[pa.RecordBatch], stride: int, overlap: int
) -> Iterator[pa.RecordBatch]:
    row_type = pa.struct(
        {"reference_id": pa.int64(), "block": pa.int32(), "words": pa.string()}
    )
    for batch in batches:
        rows = []
        for text, reference_id, blocks in zip(*batch.columns):
            words = (text.as_py() or "").encode().split()
            for block in blocks.as_py():
                block_words = words[block * stride : (block + 1) * stride + overlap]
                rows.append((reference_id.as_py(), block, b" ".join(block_words)))
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


register_pickle_by_value(__name__)
