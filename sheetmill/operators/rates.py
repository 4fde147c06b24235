"""Compare hourly rates against peer groups and the roster."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmill.functions.numbers import to_number
from sheetmill.functions.periods import HOURS_PER_DAY, hourly_rate
from sheetmill.operators.ledger import deduplicate_ledger
from sheetmill.operators.partitioning import broadcast_if_small, null_safe_join
from sheetmill.operators.ranking import compute_exact_medians
from sheetmill.operators.spans import join_covering_spans
from sheetmill.operators.spells import build_employment_spans
from sheetmill.schemas import PERSON_KEY, PERSON_DAY_KEY

PEER_GROUP_KEY = ("job_position", "emp_type")

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def _with_rate(ledger: DataFrame) -> DataFrame:
    return ledger.withColumn("rate", to_number("hourly_rate"))


def estimate_quantiles(
    ledger: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Return each peer group's count of valid rates and approximate percentiles (``p10`` etc.)."""
    quantiles = F.percentile_approx(
        "rate", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        _with_rate(ledger)
        .groupBy(*PEER_GROUP_KEY)
        .agg(
            F.count("rate").alias("n_rates"),
            *[
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ],
        )
        .filter("n_rates > 0")
    )


def find_outliers(ledger: DataFrame, factor: float = 5) -> DataFrame:
    """Return rows whose rate is more than ``factor`` times above or below the peer group median."""
    rates = _with_rate(ledger)
    medians = broadcast_if_small(
        compute_exact_medians(rates, PEER_GROUP_KEY, "rate", "median_rate")
    )
    rate, median = F.col("rate"), F.col("median_rate")
    return (
        null_safe_join(rates, medians, PEER_GROUP_KEY)
        .filter((rate > median * factor) | (rate < median / factor))
        .drop("rate")
    )


def find_rate_mismatches(
    ledger: DataFrame,
    roster: DataFrame,
    as_of: date | None = None,
    tolerance: float = 0.01,
) -> DataFrame:
    """Summarise the days paid at a rate other than the roster's, by employment spell and paid rate.

    Each day is matched to a spell that covers it and has the same person and ``emp_start``. If
    several match, as with a duplicated spell, the closest rate is chosen, then the smallest id.
    ``overpaid`` is the total pay difference over all hours of those days, and is negative for
    underpayments.
    """
    join_keys = [*PERSON_KEY, "emp_start"]
    valid_rows = ledger.dropna(subset=list(PERSON_DAY_KEY))
    paid_days = _with_rate(deduplicate_ledger(valid_rows)).select(
        *join_keys, "work_date", "rate"
    )
    spells = (
        build_employment_spans(roster.dropna(subset=["wage"]), as_of)
        .groupBy(
            *join_keys,
            "first_day",
            "last_day",
            hourly_rate("wage").alias("roster_rate"),
        )
        .agg(F.min("spell_id").alias("spell_id"))
    )
    rate_diff = F.abs(F.col("rate") - F.col("roster_rate")).alias("gap")
    return (
        join_covering_spans(paid_days, spells, join_keys)
        .groupBy(*PERSON_DAY_KEY, "rate")
        .agg(F.min(F.struct(rate_diff, "spell_id", "roster_rate")).alias("nearest"))
        .select(*PERSON_DAY_KEY, "rate", "nearest.*")
        .filter(F.col("gap") > tolerance)
        .groupBy(
            "spell_id", *PERSON_KEY, "roster_rate", F.col("rate").alias("paid_rate")
        )
        .agg(
            F.count("*").alias("n_days"),
            F.min("work_date").alias("first_day"),
            F.max("work_date").alias("last_day"),
        )
        .withColumn(
            "overpaid", F.expr(f"(paid_rate - roster_rate) * n_days * {HOURS_PER_DAY}")
        )
    )
