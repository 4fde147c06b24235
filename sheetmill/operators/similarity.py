"""Exact set similarity join that avoids an all-pairs comparison.

Identical sets are deduplicated first. Candidate pairs are then generated by prefix filtering
(Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins in data cleaning", 2006):
with elements sorted by ascending frequency, two similar sets must share an element in their
prefixes. Very frequent elements sort last and therefore generate no candidates.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmill.functions.columns import group_digest
from sheetmill.operators.partitioning import join_many_to_many, null_safe_join
from sheetmill.operators.ranking import number_rows_by_group
from sheetmill.storage.scratch import checkpoint


def find_similar_sets(
    df: DataFrame,
    key_cols: Sequence[str],
    element_cols: Sequence[str],
    threshold: float,
) -> DataFrame:
    """Return pairs of keys whose element sets have a Jaccard similarity of at least ``threshold``.

    The smaller key's columns are suffixed with ``_a`` and the other's with ``_b``. They are followed
    by the intersection size, ``n_shared``, and the ``similarity``.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    members = checkpoint(df.select(*key_cols, *element_cols).distinct())
    set_digests = checkpoint(
        members.groupBy(*key_cols).agg(
            F.count("*").alias("size"), group_digest(*element_cols).alias("set")
        )
    )
    shared_elements = checkpoint(
        _find_shared_elements(members, set_digests, key_cols, element_cols)
    )
    duplicate_sets = set_digests.groupBy("set", "size").count().filter("count > 1")
    set_pairs = _find_similar_pairs(
        shared_elements, element_cols, threshold
    ).unionByName(
        duplicate_sets.selectExpr(
            "set AS set_a", "set AS set_b", "size AS n_shared", "1D AS similarity"
        )
    )

    def select_join_side(side: str) -> DataFrame:
        return set_digests.select(
            F.col("set").alias(f"set_{side}"), F.struct(*key_cols).alias(side)
        )

    pairs = join_many_to_many(
        set_pairs.join(select_join_side("a"), "set_a"), select_join_side("b"), ["set_b"]
    )
    return pairs.filter("set_a != set_b OR a < b").selectExpr(
        *[f"least(a, b).{name} AS {name}_a" for name in key_cols],
        *[f"greatest(a, b).{name} AS {name}_b" for name in key_cols],
        "n_shared",
        "similarity",
    )


def _find_shared_elements(
    members: DataFrame,
    set_digests: DataFrame,
    key_cols: Sequence[str],
    element_cols: Sequence[str],
) -> DataFrame:
    """Return each distinct set's elements that occur under multiple keys.

    ``rarity`` is the negated element frequency, used as a sort key.
    """
    repeated_elements = (
        members.groupBy(*element_cols)
        .agg(F.expr("-count(*) AS rarity"))
        .filter("rarity < -1")
    )
    shared_elements = null_safe_join(
        null_safe_join(members, repeated_elements, element_cols), set_digests, key_cols
    )
    return shared_elements.select("set", "size", "rarity", *element_cols).distinct()


def _find_similar_pairs(
    shared_elements: DataFrame, element_cols: Sequence[str], threshold: float
) -> DataFrame:
    ratio = Fraction(threshold).limit_denominator(1_000_000)

    def meets_threshold(numerator: str, denominator: str) -> Column:
        return F.expr(
            f"({numerator}) * {ratio.denominator} >= ({denominator}) * {ratio.numerator}"
        )

    def select_join_side(df: DataFrame, side: str) -> DataFrame:
        join_key = F.struct(*element_cols).alias("element")
        return df.select(
            join_key, F.expr(f"set AS set_{side}"), F.expr(f"size AS size_{side}")
        )

    # Rank the most frequent elements first, so the ranks do not depend on unshared elements.
    ranked = number_rows_by_group(
        shared_elements, ["set"], ["rarity", *element_cols], "from_end"
    )
    prefixes = ranked.filter(meets_threshold("from_end", "size"))
    candidates = (
        join_many_to_many(
            select_join_side(prefixes, "a"),
            select_join_side(prefixes, "b"),
            ["element"],
        )
        .filter("set_a < set_b")
        .filter(meets_threshold("least(size_a, size_b)", "greatest(size_a, size_b)"))
        .select("set_a", "set_b")
        .distinct()
    )
    union_size = "size_a + size_b - n_shared"
    return (
        candidates.join(select_join_side(shared_elements, "a"), "set_a")
        .join(select_join_side(shared_elements, "b"), ["set_b", "element"])
        .groupBy("set_a", "set_b", "size_a", "size_b")
        .agg(F.count("*").alias("n_shared"))
        .filter(meets_threshold("n_shared", union_size))
        .selectExpr(
            "set_a", "set_b", "n_shared", f"n_shared / ({union_size}) AS similarity"
        )
    )
