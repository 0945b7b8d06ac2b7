"""Connected components: label each node of a graph with the smallest node it can reach.

Each iteration relinks every edge to its endpoints' smallest neighbours, which merges trees and
halves their depth (Liu and Tarjan, 2019). Between iterations, each task contracts the edges in its
partition to stars. Duplicate graphs are mostly stars and cliques, and converge in two or three
iterations.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from understudy.operators.frames import lookup_join, summarize
from understudy.sources.workspace import Scratch

_BATCHES_PER_CHUNK = 64


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``node`` and ``component`` for an edge list with long columns ``a`` and ``b``.

    Each component is labelled by its smallest node, which has no row of its own in the result.
    """
    edges = scratch.stage(_contract_partitions(edges))
    while not _is_forest_of_stars(edges):
        edges = scratch.stage(_contract_partitions(_relink_to_smaller_nodes(edges)))
    return edges.toDF("node", "component")


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edge."""
    endpoints = edges.selectExpr("stack(2, a, true, b, false) AS (node, is_larger)")
    nodes = summarize(
        endpoints, ["node"], is_unsettled="bool_or(is_larger) AND count(*) > 1"
    )
    return nodes.filter("is_unsettled").count() == 0


def _relink_to_smaller_nodes(edges: DataFrame) -> DataFrame:
    """Relink each edge to its endpoints' smallest neighbours.

    Edges point from larger to smaller nodes. Only a forest of stars is left unchanged.
    """
    parents = edges.groupBy("a").agg(F.min("b"))
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges, parents.toDF(endpoint, f"parent_of_{endpoint}"), [endpoint], "left"
        )
    return edges.selectExpr(
        "if(b = parent_of_a, a, parent_of_a) AS a", "coalesce(parent_of_b, b) AS b"
    )


def _contract_partitions(edges: DataFrame) -> DataFrame:
    oriented_edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS a", "least(a, b) AS b"
    )
    return oriented_edges.distinct().mapInArrow(
        _contract_batches_to_stars, "a long, b long"
    )


def _contract_batches_to_stars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        nodes, endpoints = np.unique(
            [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
        )
        roots = np.arange(len(nodes))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            endpoints = roots[endpoints]
        is_leaf = nodes != nodes[roots]
        yield pa.record_batch({"a": nodes[is_leaf], "b": nodes[roots][is_leaf]})
