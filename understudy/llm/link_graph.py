"""Personalised PageRank over an edge table."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from understudy.operators.frames import lookup_join, summarize
from understudy.sources.workspace import Scratch, store

# Salt each node's edges into buckets of about this size to avoid skew from high-degree nodes.
_EDGES_PER_PART = 100_000


def personalised_pagerank(
    edges: DataFrame,
    seeds: DataFrame,
    damping: float,
    tolerance: float,
    scratch: Scratch,
) -> DataFrame:
    """Return ``node`` and its PageRank ``score`` for every node reached from the seeds.

    A node's score is its seed mass plus ``damping`` times the sum of score / out-degree over its
    in-neighbours. Normalizing the scores gives standard PageRank with dangling nodes teleporting to
    the seeds. They are left unnormalized so that they are comparable across graph sizes.

    The edges are partitioned once. Each iteration propagates only the mass received in the previous
    one and stores the resulting deltas, which sum to the final scores. All remaining iterations add
    at most ``damping / (1 - damping)`` times the residual mass on nodes with outgoing edges.

    Args:
        edges: distinct ``source`` and ``target`` pairs.
        seeds: distinct ``node`` values, each with a positive ``mass``.
        damping: the fraction of mass propagated in each iteration; must be below 1.
        tolerance: the maximum total underestimate across all scores, regardless of the seed count.
        scratch: stores the output of each iteration; the result reads from it.
    """
    edges = edges.select("source", "target")
    degrees = scratch.stage(summarize(edges, ["source AS node"], degree="count(*)"))
    salted_edges = partition_edges(edges, degrees, scratch)
    deltas = seeds.join(degrees, "node", "left").selectExpr(
        "node", "degree", "double(mass)"
    )
    folder = scratch.new_path()
    iteration = 0
    converged = False
    try:
        while not converged:
            observation = Observation()
            residual = F.expr("coalesce(sum(nvl2(degree, mass, 0)), 0) AS moving")
            stored_deltas = store(
                deltas.observe(observation, residual), f"{folder}/{iteration}"
            )
            converged = observation.get["moving"] * damping / (1 - damping) <= tolerance
            deltas, iteration = (
                propagate_mass(stored_deltas, salted_edges, damping),
                iteration + 1,
            )
    finally:
        salted_edges.unpersist()
    reader = edges.sparkSession.read.schema(stored_deltas.schema)
    return summarize(
        reader.parquet(folder, recursiveFileLookup=True), ["node"], score="sum(mass)"
    )


def partition_edges(
    edges: DataFrame, degrees: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add target degrees and persist the edges, partitioned by ``source`` and the salt ``part``.

    Partitions lost with an executor are recomputed from the staged edges.
    """
    df = lookup_join(edges, degrees.toDF("source", "degree"), ["source"], "inner")
    df = lookup_join(df, degrees.toDF("target", "target_degree"), ["target"], "left")
    salt = f"pmod(xxhash64(target), degree DIV {_EDGES_PER_PART} + 1) AS part"
    df = scratch.stage(df.selectExpr("source", salt, "target", "target_degree"))
    df = df.repartition("source", "part").sortWithinPartitions("source", "part")
    # Spark only uses a cached table's partitioning once the cache is materialized.
    df.persist(StorageLevel.DISK_ONLY).count()
    return df


def propagate_mass(
    deltas: DataFrame, salted_edges: DataFrame, damping: float
) -> DataFrame:
    """Run one iteration, returning each target ``node``, its ``degree`` and received ``mass``."""
    sources = deltas.filter("degree IS NOT NULL").selectExpr(
        "node AS source",
        f"double({damping}) * mass / degree AS share",
        f"explode(sequence(0, degree DIV {_EDGES_PER_PART})) AS part",
    )
    messages = salted_edges.join(sources.hint("merge"), ["source", "part"])
    return summarize(
        messages, ["target AS node", "target_degree AS degree"], mass="sum(share)"
    )
