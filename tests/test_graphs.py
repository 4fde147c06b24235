"""Tests for connected components and cell block detection against a flood-fill reference."""

from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest

from sheetmill.operators.components import with_cluster
from sheetmill.plans.templates import cell_block_detection
from tests.support.comparing import assert_same_rows
from tests.support.tables import read_rows

pytestmark = pytest.mark.usefixtures("any_scale")


def find_connected_components(nodes, get_neighbours):
    unvisited = set(nodes)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            new_nodes = unvisited.intersection(get_neighbours(node))
            unvisited -= new_nodes
            component += new_nodes
        yield component


def test_clusters_chains_stars_self_loops_and_isolated_nodes(spark):
    nodes = Random(1).sample(range(1000), 150)
    edges = [*pairwise(nodes[:80]), *[(nodes[80], leaf) for leaf in nodes[80:120]]]
    edges += [*zip(nodes[120:140:2], nodes[121:140:2]), *edges[:5]]
    adjacency = defaultdict(list)
    for src, dst in edges:
        adjacency[src].append(dst)
        adjacency[dst].append(src)

    clustered_df = with_cluster(
        spark.createDataFrame(zip(nodes), "id bigint"),
        "id",
        spark.createDataFrame(edges, "node bigint, other bigint"),
    )
    components = find_connected_components(nodes, adjacency.__getitem__)
    assert_same_rows(
        clustered_df, [(node, min(c), len(c)) for c in components for node in c]
    )


def test_cell_block_detection_matches_flood_fill(spark, data_dir):
    non_null_cells = [
        (filepath, sheet, row, column)
        for filepath, sheet, row, cells in map(
            dict.values, read_rows(data_dir, "sheet_dumps")
        )
        for column, text in enumerate(cells, 1)
        if text is not None
    ]

    def get_neighbours(cell):
        *sheet_key, row, column = cell
        return [
            (*sheet_key, row + dy, column + dx)
            for dy, dx in ((0, 1), (0, -1), (1, 0), (-1, 0))
        ]

    expected = []
    for block in find_connected_components(non_null_cells, get_neighbours):
        _, _, rows, columns = zip(*block)
        expected.append(
            (*min(block), max(rows), min(columns), max(columns), len(block))
        )
    assert_same_rows(cell_block_detection(spark, data_dir), expected)
