"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\n\nTwo words\n",
    "É\xa0ß 梦 😀\x1c\x00 İ x",
]
# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "attached",
    "identity",
    "place",
    "measured",
    "salt",
    "tokens",
    "draw",
    "a.b",
)

_SYLLABLES = "ba ke mi no ru sa te vo li dra pen zu".split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words: int, words_per_line: int = 12) -> str:
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    lines = (
        " ".join(tokens[start : start + words_per_line])
        for start in range(0, n_words, words_per_line)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


def uses_python_udf(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("EvalPython|InPandas|InArrow", plan))


def preserves_extra_columns(rows) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


class Corpus:
    """Writes Parquet test tables to a data directory and runs queries against it."""

    def __init__(self, spark, folder: Path):
        self.spark, self.folder = spark, str(folder)

    def table(self, name: str, **columns: pa.Array):
        path = f"{self.folder}/{name}.parquet"
        table = pa.table(columns)
        Path(path).mkdir()
        for part in range(2):
            row_indices = pa.array(range(part, len(table), 2), pa.int64())
            pq.write_table(table.take(row_indices), f"{path}/{part}.parquet")
        return self.spark.read.parquet(path)

    def documents(self, texts, ids=None, sources=None, name="documents"):
        return self.table(
            name,
            doc_id=pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
            text=pa.array(texts, pa.string()),
            lang=pa.nulls(len(texts), pa.string()),
            source=pa.array(sources or ["web"] * len(texts), pa.string()),
            n_chars=pa.array(
                [None if text is None else len(text) for text in texts], pa.int64()
            ),
            **{
                name: pa.array([name] * len(texts), pa.string())
                for name in CONFLICTING_COLUMNS
            },
        )

    def labels(self, labels_by_id: dict):
        ids = pa.array(labels_by_id.keys(), pa.int64())
        labels = pa.array(labels_by_id.values(), pa.int32())
        return self.table("labels", doc_id=ids, quality=labels)

    def run(self, query) -> list:
        return query(self.spark, self.folder).collect()
