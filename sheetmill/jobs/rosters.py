"""Read, enrich and write rosters in JSON Lines format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmill.functions.numbers import is_finite
from sheetmill.jobs.payroll import QUARANTINE
from sheetmill.layouts import printed_name
from sheetmill.operators.categories import DEFAULT_SEED, assign_random_categories
from sheetmill.sources.rosters import parse_lines, read_lines, split_malformed_lines
from sheetmill.storage.store import Change, TableStore

ENRICHED_LINES = "enriched_lines"
ROSTER_JSON = "roster_json"


def load_roster(spark: SparkSession, location: str, output: str) -> DataFrame:
    """Parse JSON Lines rosters into typed rows, quarantining malformed lines."""
    with TableStore(spark, output).begin() as change:
        return _quarantine_malformed(change, parse_lines(read_lines(spark, location)))


def enrich_roster(
    spark: SparkSession,
    location: str,
    codes: DataFrame,
    output: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign random categories to each roster line and write the result as JSON Lines."""
    with TableStore(spark, output).begin() as change:
        return write_enriched_lines(change, read_lines(spark, location), codes, seed)


def write_enriched_lines(
    change: Change, lines: DataFrame, codes: DataFrame, seed: int
) -> DataFrame:
    """Write enriched lines, quarantine malformed ones, and return the typed, enriched rows."""
    enriched = _quarantine_malformed(
        change, assign_random_categories(parse_lines(lines), codes, seed)
    )
    folder = change.replace_folder(ENRICHED_LINES)
    enriched.select("enriched_line").write.mode("append").text(folder)
    return enriched


def _quarantine_malformed(change: Change, parsed: DataFrame) -> DataFrame:
    valid, malformed = split_malformed_lines(parsed)
    change.set_aside(QUARANTINE, malformed, "lines are no JSON object")
    return valid


def export_roster(roster: DataFrame, output: str) -> DataFrame:
    """Write the roster as JSON Lines, overwriting any previous export, and read it back."""
    spark = roster.sparkSession
    # JSON cannot represent NaN or infinity.
    sanitised = roster.withColumn("wage", F.when(is_finite("wage"), roster["wage"]))
    renamed = sanitised.toDF(*map(printed_name, roster.columns))
    store = TableStore(spark, output)
    with store.begin() as change:
        renamed.write.json(change.replace_folder(ROSTER_JSON), mode="append")
    exported = spark.read.json(
        store.folder(ROSTER_JSON), renamed.schema, mode="FAILFAST"
    )
    return exported.toDF(*roster.columns)
