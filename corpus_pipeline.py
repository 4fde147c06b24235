"""Build a filtered, deduplicated, mixed and tokenised training corpus from raw documents.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input
tables. All stages but the last preserve their input columns, including extra ones, and an empty
input produces an empty result. Duplicate rows and rows with a null id are processed like any other,
until the near-duplicate stage keeps one row per group.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmill.llm import queries
from sheetmill.llm.expressions import WORD_PATTERN
from sheetmill.llm.lines import drop_template_lines
from sheetmill.llm.mixing import mix_sources
from sheetmill.llm.simhash import drop_near_duplicates
from sheetmill.storage.scratch import new_scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold. Null text is scored as empty text."""
    return docs.filter(
        queries.train_quality_model(spark, sf_dir).score() >= queries.MIN_QUALITY
    )


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines, drop documents left without words, and update ``n_chars``.

    A document with no lines removed is returned unchanged, even if its text is null or empty.
    """
    passthrough = (
        F.struct("*").withField("text", F.lit(None).cast("string")).alias("row")
    )
    cleaned_df = drop_template_lines(docs.select("doc_id", "text", passthrough))
    is_unchanged = F.col("n_dropped") == 0
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    filtered_df = cleaned_df.filter(is_unchanged | F.col("text").rlike(WORD_PATTERN))
    return filtered_df.select(updated_row.alias("row")).select("row.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash group. Texts without words form one group."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target share of the words."""
    return mix_sources(docs, queries.SOURCE_WEIGHTS, queries.MAX_EPOCHS)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with sampled subword tokens, verified by decoding. Null text yields null."""
    return queries.encode_and_verify(docs).drop("text")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_boilerplate_lines),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("source_mixing", mix),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared scratch directory."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = queries.read(spark, sf_dir)
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{scratch_dir}/{name}")
    return docs
