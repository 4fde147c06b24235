"""Connected components for graphs of any size and topology.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Each iteration maps every node to the node with the smallest hash among itself
and its neighbours. This removes a constant fraction of the nodes, in long chains as well as stars,
so few iterations are needed and each is cheaper than the last.
"""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmill.operators.partitioning import null_safe_join
from sheetmill.storage.scratch import checkpoint, checkpoint_with_metrics
from sheetmill.storage.task_files import register_pickle_by_value

# At or below this edge count, a single union-find task is faster than further iterations.
TASK_EDGES = 250_000


def build_edges_by_key(nodes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Build edges connecting the ``node`` values that share a key, as a star, not all pairs."""
    hubs = (
        nodes.groupBy(*key)
        .agg(F.min("node").alias("other"), F.max("node").alias("last_node"))
        .filter("other < last_node")
    )
    return null_safe_join(nodes, hubs, key).select("node", "other")


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``component``, an id shared by all nodes connected by ``edges`` (``node``, ``other``)."""
    return _apply_labels(
        df.withColumn("component", df[node_col]), "component", _label_components(edges)
    )


def with_cluster(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``cluster``, the smallest node in each row's component, and ``cluster_size``."""
    labelled = checkpoint(with_component(df, node_col, edges))
    clusters = labelled.groupBy("component").agg(
        F.min(node_col).alias("cluster"), F.count("*").alias("cluster_size")
    )
    return null_safe_join(labelled, clusters, ["component"]).drop("component")


def _label_components(edges: DataFrame) -> DataFrame:
    """Map each ``member`` that has an edge to ``label``, its component's representative node."""
    contractions = []
    while True:
        edges, metrics = checkpoint_with_metrics(
            _deduplicate_edges(edges), edges=F.count("*")
        )
        if metrics["edges"] <= TASK_EDGES:
            break
        contractions.append(
            checkpoint(_choose_neighbours(edges, seed=len(contractions)))
        )
        edges = _apply_labels(
            _apply_labels(edges, "node", contractions[-1]), "other", contractions[-1]
        )

    remaining_edges = edges.toDF("member", "label")
    labels = remaining_edges.coalesce(1).mapInArrow(_union_find, remaining_edges.schema)
    for contraction in reversed(contractions):
        labels = checkpoint(_apply_labels(contraction, "label", labels))
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = ["least(node, other) AS node", "greatest(node, other) AS other"]
    return edges.filter("node != other").selectExpr(*endpoints).distinct()


def _choose_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    min_hash_endpoint = F.when(hash_node("node") < hash_node("other"), edges["node"])
    candidates = edges.select(
        F.explode(F.array("node", "other")).alias("member"),
        min_hash_endpoint.otherwise(edges["other"]).alias("label"),
    )
    return candidates.groupBy("member").agg(
        F.min_by("label", hash_node("label")).alias("label")
    )


def _apply_labels(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``node_col`` with their labels, leaving unlabelled nodes unchanged."""
    labelled = null_safe_join(
        df, labels.toDF(node_col, "new_label"), [node_col], "left"
    )
    return labelled.withColumn(node_col, F.coalesce("new_label", node_col)).drop(
        "new_label"
    )


def _union_find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents = {}

    def find_root(node):
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for batch in batches:
        for node, other in zip(*batch.to_pydict().values()):
            parents[find_root(other)] = find_root(node)
    if parents:
        yield pa.record_batch(
            [list(parents), list(map(find_root, parents))], schema=batch.schema
        )


register_pickle_by_value(__name__)
