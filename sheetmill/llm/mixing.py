"""Mix sources to target weights using capped water-filling and seeded sampling.

The word budget is allocated to the sources by weight. A source that would exceed the epoch limit is
capped, and the excess is redistributed among the others until every target is feasible. Each
document is then repeated for the number of full epochs in its source's target, and the first
documents in a seeded order get one extra copy, so the target is met to within half a document.

Texts are never shuffled unless the sources table is too large to broadcast. No Python UDFs are used.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmill.llm.expressions import row_seed, split_words
from sheetmill.llm.frames import join_as_struct
from sheetmill.operators.partitioning import (
    broadcast_if_small,
    null_safe_join,
    with_running_aggregates,
)
from sheetmill.operators.ranking import number_rows
from sheetmill.storage.scratch import checkpoint

# Adds a ``weight`` column to a DataFrame with ``source``, ``source_size`` and ``n_documents``.
WeightingFn = Callable[[DataFrame], DataFrame]


def explicit_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightingFn:
    """Assign the given weights to the listed sources, and ``default`` to all others."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("a weight cannot be negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [
            F.when(sources.source.eqNullSafe(name), w) for name, w in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(default)))

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> WeightingFn:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = number_rows(sources, ["source"], "place")
        weight = F.lit(list(weights))[((F.col("place") - 1) % len(weights)).cast("int")]
        return numbered.withColumn("weight", weight).drop("place")

    return add_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightingFn,
    max_epochs: int = 3,
    budget: float = 1.0,
    seed: int = 42,
) -> DataFrame:
    """Compute each document's copy count for a mix of ``budget`` times the input word count.

    Adds the document's ``size`` in words, its source's ``source_size`` and ``target``, its number
    of ``copies`` (at most ``max_epochs``) and the words it contributes (``taken``). If the budget
    exceeds the combined caps, every source with a positive weight is set to its cap.

    A null source is treated as a regular source. A null text has size 0, and a source without words
    has target 0 and is excluded. Rows with duplicate ids are all counted and get the same number of
    copies. The result depends on the seed, the ids and the sizes, never on partitioning.
    """
    size = F.size(split_words("text")).cast("long")
    sort_key = row_seed(seed)
    doc_sizes = checkpoint(
        docs.groupBy("source", sort_key.alias("draw")).agg(F.sum(size).alias("size"))
    )
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_documents")
    )
    targets = broadcast_if_small(
        allocate_source_targets(checkpoint(weight_fn(sources)), max_epochs, budget)
    )
    plans = null_safe_join(
        _compute_remainder_cutoffs(doc_sizes, targets), targets, ["source"]
    )

    joined, plan_col = join_as_struct(
        docs, broadcast_if_small(plans), {"source": F.col("source")}
    )
    plan = F.col(plan_col)
    copies = plan.epochs + F.when(sort_key <= plan.last_extra, 1).otherwise(0)
    output_cols = {"size": size, "source_size": plan.source_size, "target": plan.target}
    planned = joined.withColumns({**output_cols, "copies": copies}).drop(plan_col)
    return planned.withColumn("taken", F.col("size") * F.col("copies"))


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightingFn,
    max_epochs: int = 3,
    budget: float = 1.0,
    seed: int = 42,
) -> DataFrame:
    """Return each input row, unchanged, repeated by its copy count from :func:`plan_mix`."""
    packed = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    planned = plan_mix(packed, weight_fn, max_epochs, budget, seed)
    exploded_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return planned.select("row", exploded_copies).select("row.*")


def allocate_source_targets(
    sources: DataFrame, max_epochs: int, budget: float
) -> DataFrame:
    """Add each source's ``target``, split into full ``epochs`` and a ``remainder`` in words.

    Each iteration runs one aggregation; the sources are never collected to the driver.
    """
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight").cast("double")
    allocation, prev_n_capped = F.lit(0.0), None
    while True:
        is_capped = allocation > cap
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or (
            prev_n_capped is not None and n_capped <= prev_n_capped
        ):
            break
        allocation = weight * (budget * total_words - capped_words) / uncapped_weight
        prev_n_capped = n_capped

    epochs = F.floor(F.col("target") / F.greatest("source_size", F.lit(1))).cast("int")
    return (
        sources.withColumn("target", F.least(allocation, cap.cast("double")))
        .withColumn("epochs", epochs)
        .withColumn("remainder", F.expr("target - epochs * source_size"))
    )


def _compute_remainder_cutoffs(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return, per source, the largest ``draw`` that gets an extra copy to fill the remainder.

    The running sum over a source's n documents is split into sqrt(n) buckets to run in parallel.
    """
    bucket = F.floor(F.col("draw") / 2.0**64 * F.sqrt("n_documents"))
    joined = null_safe_join(doc_sizes, targets, ["source"])
    running_totals = with_running_aggregates(
        joined, ["source"], "draw", {"so_far": (F.sum, "size")}, bucket
    )
    is_extra = F.expr("so_far - size / 2 < remainder")
    return running_totals.groupBy("source").agg(
        F.max(F.when(is_extra, F.col("draw"))).alias("last_extra")
    )
