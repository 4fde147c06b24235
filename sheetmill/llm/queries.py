"""Queries that run each corpus operator with production settings on a data directory's tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmill.llm.expressions import split_words
from sheetmill.llm.html_text import extract_main_text
from sheetmill.llm.lines import drop_template_lines
from sheetmill.llm.mixing import plan_mix, round_robin_weights
from sheetmill.llm.neighbours import build_index, tune_search_depth, search
from sheetmill.llm.pieces import Vocabulary, with_piece_ids
from sheetmill.llm.quality import QualityModel, fit_quality_model
from sheetmill.llm.rules import (
    BASE_POLICY,
    CURRENT_POLICY,
    ablate_rules,
    with_rule_ledger,
)
from sheetmill.llm.simhash import near_duplicate_groups
from sheetmill.llm.substrings import remove_repeated_substrings
from sheetmill.sources.tables import table_path

SOURCE_WEIGHTS = round_robin_weights((1, 2, 3))
MAX_EPOCHS = 3
MIN_QUALITY = 0.3
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out as the test set."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality model on the training split, with declared size as the only metadata feature."""
    docs = read(spark, data_dir)
    labels = read(spark, data_dir, "labels").filter(~is_held_out())
    size_bucket = "floor(log2(n_chars))"
    return fit_quality_model(
        docs, labels.selectExpr("doc_id", "quality AS label"), [size_bucket]
    )


def encode_and_verify(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add ``piece_ids``, ``n_pieces`` and ``lossless`` (whether the ids decode back to the text)."""
    model_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = Vocabulary.load(os.path.join(model_dir, PIECE_MODEL_FILE))
    n_pieces = F.coalesce(F.array_size("piece_ids"), F.lit(0)).cast("long")
    return with_piece_ids(docs, vocabulary).withColumn("n_pieces", n_pieces)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's copy count in a mix of the same size as the corpus."""
    planned = plan_mix(read(spark, data_dir), SOURCE_WEIGHTS, MAX_EPOCHS)
    return planned.select("doc_id", "size", "source_size", "target", "taken", "copies")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate spans of 13 or more words and a hash of the remaining text."""
    text_hash = F.sha2(F.array_join(split_words("text"), " "), 256).alias("kept_sha256")
    deduplicated = remove_repeated_substrings(read(spark, data_dir), min_words=13)
    return deduplicated.select("doc_id", "n_words", "n_removed", text_hash, "spans")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted quality score and whether it meets ``MIN_QUALITY``."""
    score = train_quality_model(spark, data_dir).score().alias("score")
    scored = read(spark, data_dir).select(
        "doc_id", is_held_out().alias("held_out"), score
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = read(spark, data_dir, "embeddings")
    index = build_index(vectors)
    queries = vectors.filter("vec_id % 50 = 0")
    return search(index, queries, k=5, depth=tune_search_depth(index, queries, k=5))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule metrics and pass/fail results for the base and current policies."""
    return with_rule_ledger(read(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~BASE_POLICY.keeps()).alias("base_failed"),
        CURRENT_POLICY.keeps().alias("kept"),
        *("failed_rules", "n_letters", "n_capitals", "n_lines"),
        F.lit(CURRENT_POLICY.version).alias("policy_version"),
    )


def quality_rule_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and words recovered by disabling each rule of each policy."""
    return ablate_rules(
        with_rule_ledger(read(spark, data_dir)), [BASE_POLICY, CURRENT_POLICY]
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    n_chars = F.length("text").cast("long").alias("n_chars")
    extracted = extract_main_text(read(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", n_chars, "n_repeated_words", "n_marked_words"
    )


def piece_sampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a segmentation of every document and verify that it round-trips."""
    encoded = encode_and_verify(read(spark, data_dir))
    return encoded.select("doc_id", "piece_ids", "n_pieces", "lossless")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the first document in its near-duplicate group."""
    groups = near_duplicate_groups(
        read(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines from every document."""
    cleaned = drop_template_lines(read(spark, data_dir))
    return cleaned.select("doc_id", "text", "n_lines", "n_dropped")
