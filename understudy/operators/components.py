"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges every node into the neighbor with the lowest hash. This shrinks the graph by a
constant factor regardless of topology, so even a chain of n nodes takes O(log n) iterations, each
cheaper than the last.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from understudy.operators.frames import lookup_join
from understudy.sources.workspace import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``node`` and ``component`` for each node linked to another by an ``(a, b)`` edge.

    A component's ID is one of its node IDs. Each iteration is materialized in ``scratch``, which
    truncates the lineage and avoids recomputing earlier iterations when an executor is lost.
    """
    edges, remaining = scratch.stage_measured(edges.select("a", "b").filter("a != b"))
    leader_mappings = [_elect_leaders(edges, seed=0)]
    while remaining:
        edges, remaining = scratch.stage_measured(_contract(edges, leader_mappings[-1]))
        if remaining:
            leader_mappings.append(_elect_leaders(edges, seed=len(leader_mappings)))

    components = leader_mappings.pop().toDF("node", "component")
    for leaders in reversed(leader_mappings):
        leader_components = components.withColumnRenamed("node", "leader")
        components = lookup_join(leaders, leader_components, ["leader"], "left").select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its leader: the node with the lowest hash among itself and its neighbors."""
    return (
        edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)")
        .groupBy("node")
        .agg(F.expr(f"min_by(neighbour, xxhash64({seed}, neighbour)) AS leader"))
    )


def _contract(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges, leaders.toDF(endpoint, f"new_{endpoint}"), [endpoint], "left"
        )
    return (
        edges.selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .filter("a != b")
        .distinct()
    )
