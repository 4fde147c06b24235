"""Group workbooks that share person-days and must be deduplicated and reloaded together.

The workbooks containing a given person-day form a *clique*. Millions of person-days map to a few
cliques, so this module operates on the distinct cliques and their members.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmill.functions.columns import group_digest
from sheetmill.operators.components import build_edges_by_key, with_cluster
from sheetmill.operators.partitioning import join_many_to_many, null_safe_join
from sheetmill.schemas import PERSON_DAY_KEY
from sheetmill.storage.scratch import checkpoint, checkpoint_with_metrics

# Cliques above this size are *large*: their members are counted but never expanded into all pairs.
MAX_PAIRED_MEMBERS = 32


def group_workbooks(ledger: DataFrame) -> DataFrame:
    """Return each workbook's connected component and its number of direct neighbours.

    A component is identified by its smallest file path.
    """
    members, metrics = checkpoint_with_metrics(
        _clique_members(ledger), largest=F.max("size")
    )
    has_large_cliques = (metrics["largest"] or 0) > MAX_PAIRED_MEMBERS
    neighbour_counts = (
        _count_neighbours_with_large_cliques(members)
        if has_large_cliques
        else _build_small_clique_pairs(members).groupBy("node").count()
    )

    workbooks = ledger.selectExpr("filepath AS node").distinct()
    return (
        with_cluster(workbooks, "node", build_edges_by_key(members, ["clique"]))
        .join(neighbour_counts, "node", "left")
        .selectExpr(
            "node AS filepath",
            "cluster AS group_path",
            "cluster_size AS group_size",
            "coalesce(count - 1, 0) AS n_linked",
        )
    )


def _clique_members(ledger: DataFrame) -> DataFrame:
    valid_rows = ledger.dropna(subset=list(PERSON_DAY_KEY))
    person_day_workbooks = valid_rows.selectExpr(
        *PERSON_DAY_KEY, "filepath AS node"
    ).distinct()
    cliques = (
        person_day_workbooks.groupBy(*PERSON_DAY_KEY)
        .agg(group_digest("node").alias("clique"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    members = null_safe_join(person_day_workbooks, cliques, PERSON_DAY_KEY)
    return members.select("clique", "size", "node").distinct()


def _build_small_clique_pairs(members: DataFrame) -> DataFrame:
    """Return distinct pairs of workbooks that share a small clique, including self-pairs."""
    small_clique_members = members.filter(members["size"] <= MAX_PAIRED_MEMBERS)
    neighbours = small_clique_members.selectExpr("clique", "node AS other")
    return (
        small_clique_members.join(neighbours, "clique")
        .select("node", "other")
        .distinct()
    )


def _count_neighbours_with_large_cliques(members: DataFrame) -> DataFrame:
    """Count each workbook's neighbours, including itself.

    Workbooks in the same set of large cliques have the same neighbours within those cliques, so
    these are computed once per clique-set signature (the ``company`` column). Neighbours found only
    in small cliques are then added to that count.
    """
    large_clique_members = members.filter(members["size"] > MAX_PAIRED_MEMBERS)
    signatures = checkpoint(
        large_clique_members.groupBy("node").agg(
            group_digest("clique").alias("company")
        )
    )
    signature_cliques = (
        large_clique_members.join(signatures, "node")
        .select("company", "clique")
        .distinct()
    )
    large_clique_neighbours = checkpoint(
        join_many_to_many(
            signature_cliques,
            large_clique_members.selectExpr("clique", "node AS other"),
            ["clique"],
        )
        .select("company", "other")
        .distinct()
    )
    additional_neighbours = (
        _build_small_clique_pairs(members)
        .join(signatures, "node", "left")
        .join(large_clique_neighbours, ["company", "other"], "left_anti")
    )
    return (
        null_safe_join(
            signatures, large_clique_neighbours.groupBy("company").count(), ["company"]
        )
        .select("node", "count")
        .unionByName(additional_neighbours.selectExpr("node", "1L AS count"))
        .groupBy("node")
        .agg(F.sum("count").alias("count"))
    )
