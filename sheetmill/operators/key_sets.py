"""Filter a large table by a set of keys without shuffling the non-matching rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmill.operators.partitioning import null_safe_join, measure_join_side
from sheetmill.storage.scratch import checkpoint, checkpoint_with_metrics

# The Bloom filter has one 64-bit word per KEYS_PER_WORD keys, for a false positive rate of about
# 3%. Once capped at MAX_WORDS the rate rises, which increases shuffle but does not affect results.
KEYS_PER_WORD = 8
MAX_WORDS = 1 << 21


class BloomFilter:
    """A Bloom filter over the ``key_hash`` column, stored as a table small enough to broadcast."""

    def __init__(self, hashes: DataFrame, n_hashes: int):
        self._n_words = min(n_hashes // KEYS_PER_WORD + 1, MAX_WORDS)
        word_index, mask = self._place(F.col("key_hash"))
        words = hashes.groupBy(word_index.alias("sieve_word")).agg(
            F.bit_or(mask).alias("sieve_bits")
        )
        self._words = F.broadcast(checkpoint(words))

    def split(self, rows: DataFrame, key_hash: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches."""
        word_index, mask = self._place(key_hash)
        joined = rows.join(self._words, word_index == F.col("sieve_word"), "left")
        might_match = F.coalesce("sieve_bits", F.lit(0)).bitwiseAND(mask) == mask
        return (
            joined.filter(might_match)[rows.columns],
            joined.filter(~might_match)[rows.columns],
        )

    def _place(self, key_hash: Column) -> tuple[Column, Column]:
        one = F.lit(1).cast("long")
        mask = F.lit(0).cast("long")
        for shift in (0, 6, 12):
            bit_index = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            mask = mask.bitwiseOR(F.call_function("shiftleft", one, bit_index))
        return F.shiftrightunsigned(key_hash, 18) % self._n_words, mask


class KeySet:
    """The distinct values of a set of key columns, compared with null-safe equality.

    A small key set is broadcast directly. For a large one, only a Bloom filter is broadcast, and
    the rows that pass it are shuffled for an exact join against the keys.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str]):
        self.key = list(key)
        self._keys, n_keys, is_small = measure_join_side(rows.select(*key).distinct())
        self._hash = F.xxhash64(
            *(F.col(name).try_cast(dtype) for name, dtype in self._keys.dtypes)
        )
        hashes = self._keys.select(self._hash.alias("key_hash"))
        self._sieve = None if is_small else BloomFilter(hashes, n_keys)

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        candidates = self._sieve.split(rows, self._hash)[0] if self._sieve else rows
        return self._join(candidates, "left_semi")

    def others(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows whose key is not in the set, as (unshuffled, shuffled) DataFrames."""
        if not self._sieve:
            return self._join(rows, "left_anti"), rows.limit(0)
        candidates, unshuffled = self._sieve.split(rows, self._hash)
        return unshuffled, self._join(candidates, "left_anti")

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        keys = self._keys.hint("merge" if self._sieve else "broadcast")
        return null_safe_join(rows, keys, self.key, how)


def split_by_key_uniqueness(
    rows: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible duplicates and rows whose key is definitely unique.

    Only key hashes are shuffled. ``rows`` is scanned several times, so it should be materialised.
    """
    key_hash = F.xxhash64(*key)
    duplicate_hashes = (
        rows.groupBy(key_hash.alias("key_hash"))
        .count()
        .filter("count > 1")
        .drop("count")
    )
    duplicate_hashes, metrics = checkpoint_with_metrics(
        duplicate_hashes, n_hashes=F.count("*")
    )
    return BloomFilter(duplicate_hashes, metrics["n_hashes"]).split(rows, key_hash)
