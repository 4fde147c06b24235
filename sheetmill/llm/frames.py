"""Join, sampling and checkpoint helpers for the corpus operators. None of them uses a Python UDF."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmill.storage.scratch import checkpoint

# A salted join gives each key one salt bucket per this many rows.
LANE_ROWS = 256
MAX_SALT_BUCKETS = 16_384
# Only the hottest keys are salted. Any key past this limit has under 1/SALTED_KEYS of the rows.
SALTED_KEYS = 10_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_as_struct(
    df: DataFrame, lookup_df: DataFrame, on: Mapping[str, Column], how: str = "left"
) -> tuple[DataFrame, str]:
    """Join ``lookup_df`` as a single struct column, and return the result and that column's name.

    ``on`` maps each join key of ``lookup_df`` to an expression over ``df``. The join is null-safe.
    """
    struct_col = unique_column_name(df, "attached")
    conditions = [value.eqNullSafe(F.col(struct_col)[key]) for key, value in on.items()]
    struct_df = lookup_df.select(F.struct("*").alias(struct_col))
    return df.join(struct_df, reduce(operator.and_, conditions), how), struct_col


def join_salted(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table of any size, salting skewed keys to spread their rows across tasks.

    Only the list of hot keys is broadcast, and it has at most ``SALTED_KEYS`` entries. ``df``
    is read twice, so it should be cheap to recompute or checkpointed. Join keys must not be null.
    """
    keys = list(keys)
    hot_key_salt_count = F.least(
        F.ceil(F.col("count") / LANE_ROWS), F.lit(MAX_SALT_BUCKETS)
    ).cast("int")
    hot_keys = F.broadcast(
        df.groupBy(*keys)
        .count()
        .filter(F.col("count") > LANE_ROWS)
        .orderBy(F.desc("count"), *keys)
        .limit(SALTED_KEYS)
        .select(*keys, hot_key_salt_count.alias("n_salts"))
    )
    n_salts = F.coalesce("n_salts", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(hot_keys, keys, "left").withColumn("salt", salt).drop("n_salts")
        )

    salted_df = add_salt(df, F.pmod(F.hash(*df.columns), n_salts))
    replicated_lookup = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_lookup, [*keys, "salt"], how).drop("salt")


def bounded_sample(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Return the ``size`` rows with the smallest seeded key hashes, or all rows if there are fewer."""
    key_hash = F.xxhash64(F.lit(seed), key)
    # Pre-filter so that each of many partitions does not contribute ``size`` rows to the top-k.
    fraction = (2 * size + 100) / max(df.count(), 1)
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, key)
        .limit(size)
    )


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint the small result of a large shuffle and let Spark free the shuffle files at once."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        # A DataFrame captures this setting when it is created, hence the new projection.
        return checkpoint(df.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
