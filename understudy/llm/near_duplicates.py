"""Cluster near-duplicate documents using SetSketch LSH, likelihood estimates and exact verification.

No step materializes all pairs in a bucket, and bucket sizes are not capped.

1. Link documents with identical shingle sets by fingerprint and keep one representative.
2. Select sets that share an LSH bucket as candidates. Only their texts are read again.
3. Compare each candidate with its hub, the most central set in its buckets, in blocks of bounded
   size. This connects a cluster of near duplicates with work linear in its size.
4. Exhaustively screen buckets whose sets are neither all compared nor all connected. Screening uses
   only sketch registers, after an exact bound has pruned the sets that merely share boilerplate.
5. Shuffle each full set only to the blocks where it has a likely match. A set is therefore shuffled
   at most once per likely match, and at most once per block in a dense cluster.

Sets are identified by ``key``, a hash of the document's id and text. If two keys collide, both sets
are routed to the blocks of both, which adds comparisons but does not change the resulting edges.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from understudy.llm.components import connected_components
from understudy.llm.frames import broadcast_if_small, stored, with_text_fields
from understudy.llm.shingles import (
    ACTIVE,
    HUB,
    PASSIVE,
    SET_FIELDS,
    SIGNATURE_FIELDS,
    Resemblance,
)
from understudy.operators.frames import lookup_join, summarize
from understudy.sources.workspace import Scratch

BLOCK_SHINGLES = 1 << 20

# Fixed overhead per set, in shingles, when sizing blocks. Limits a block to about 2,000 sets.
_ROW_WEIGHT = 512

_SCREENING_COLUMNS = ["key", "home", "component", "met_in", "n_shingles", "registers"]


def find_near_duplicates(
    documents: DataFrame,
    similarity: Resemblance = Resemblance(),
    block_shingles: int = BLOCK_SHINGLES,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    ``component_id`` is the smallest id in a connected component of similar texts, and the document
    with that id is marked ``kept``. Every edge is verified on the full shingle sets of whole texts.

    A null or blank text has no shingles and matches nothing. Rows that share an id are treated as
    one document with the edges of all its texts. A row with a null id is not compared: it has a
    null component and is kept. Other columns are ignored, and empty input gives an empty result.

    Args:
        documents: DataFrame with an integer ``doc_id`` and a ``text`` column. It is read twice.
        similarity: Similarity criteria that define a near duplicate.
        block_shingles: Approximate number of shingles per block. A task holds two blocks.
        scratch: Storage for the tables backing the result. See ``frames.stored``.
    """
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "text", "xxhash64(doc_id, text) AS key"
    )
    with Scratch(documents.sparkSession) as staging:
        search = _NearDuplicateSearch(similarity, block_shingles, staging)
        signatures = with_text_fields(
            texts, similarity.signatures, SIGNATURE_FIELDS, most_rows=1024
        )
        signatures = staging.stage(signatures.drop("text"))
        components = search.components(
            texts, signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        )
        labelled = lookup_join(
            signatures, components.toDF("doc_id", "component"), ["doc_id"], "left"
        )
        result = labelled.selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component, doc_id) AS component_id",
            "component IS NULL AS kept",
        )
        return stored(result, "near-duplicates", scratch)


def drop_near_duplicates(
    documents: DataFrame,
    similarity: Resemblance = Resemblance(),
    scratch: Scratch | None = None,
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all their columns.

    Kept rows are also deduplicated on id and text.
    """
    labels = find_near_duplicates(documents, similarity, scratch=scratch)
    labels = labels.filter("doc_id IS NOT NULL")
    ids = summarize(labels, ["doc_id"], kept="bool_and(kept)", n_rows="count(*)")
    ids = broadcast_if_small(
        stored(ids.filter("NOT kept OR n_rows > 1"), "duplicate-ids", scratch)
    )
    same_id = documents["doc_id"] == ids["doc_id"]
    duplicate_id_rows = documents.join(ids, same_id & ids["kept"], "left_semi")
    unique_rows = documents.join(ids, same_id, "left_anti")
    return unique_rows.union(duplicate_id_rows.dropDuplicates(["doc_id", "text"]))


class _NearDuplicateSearch:
    """Stages of a single search. ``members`` always has one row per ``bucket`` and ``key``."""

    def __init__(self, similarity: Resemblance, block_shingles: int, scratch: Scratch):
        self._resemblance = similarity
        self._block_shingles = block_shingles
        self._scratch = scratch

    def components(self, texts: DataFrame, signatures: DataFrame) -> DataFrame:
        scratch = self._scratch
        members = scratch.stage(_find_candidate_buckets(signatures))
        sets = scratch.stage(self._full_sets(texts, members))
        tasks = scratch.stage(self._blocks_around_hubs(members))
        edges = self._links(tasks, sets)
        components = connected_components(
            edges.union(_exact_duplicate_edges(signatures)), scratch
        )

        labels = lookup_join(
            sets, components.toDF("doc_id", "component"), ["doc_id"], "left"
        )
        assignments = summarize(tasks, ["key"], met="max(struct(role, task, hub))")
        # A hub with no assigned sets has not been compared, so treat it as its own task.
        labels = labels.join(assignments, "key", "left").selectExpr(
            "key",
            "coalesce(component, doc_id) AS component",
            "coalesce(met.task, key) AS task",
            "coalesce(met.hub, key) AS hub",
        )
        unresolved, n_unresolved = scratch.stage_measured(
            _filter_unresolved_buckets(members.join(labels, "key"))
        )
        if n_unresolved:
            candidates = unresolved.join(
                self._could_link(unresolved, sets), "key", "left_semi"
            )
            unresolved, n_unresolved = scratch.stage_measured(
                _filter_unresolved_buckets(candidates)
            )
        if not n_unresolved:
            return components
        edges = self._links(
            scratch.stage(self._likely_meetings(unresolved, sets)), sets, components
        )
        return connected_components(edges.union(components), scratch)

    def _full_sets(self, texts: DataFrame, members: DataFrame) -> DataFrame:
        keys = broadcast_if_small(self._scratch.stage(members.select("key").distinct()))
        candidates = texts.join(keys, "key", "left_semi").distinct()
        sets = with_text_fields(
            candidates, self._resemblance.full_sets, SET_FIELDS, most_rows=1024
        )
        return sets.drop("text")

    def _blocks_around_hubs(self, members: DataFrame) -> DataFrame:
        """Group sets by hub, splitting large groups into blocks that each get a copy of the hub."""
        hubs = summarize(members, ["bucket"], hub="max(struct(centrality, key))")
        spokes = summarize(
            lookup_join(members, hubs, ["bucket"], "inner"),
            ["key"],
            hub="max(hub).key",
            weight=f"max(n_shingles) + {_ROW_WEIGHT}",
        ).filter("key != hub")
        block_counts = summarize(
            spokes, ["hub"], n_blocks=self._n_blocks("sum(weight)")
        )
        spokes = lookup_join(spokes, block_counts, ["hub"], "inner").selectExpr(
            "key", "hub", "pmod(key, n_blocks) AS block", f"{ACTIVE} AS role"
        )
        hub_replicas = block_counts.selectExpr(
            "hub", "hub", "explode(sequence(0, n_blocks - 1))", f"{HUB}"
        )
        assignments = spokes.union(hub_replicas)
        return assignments.selectExpr(
            "key", "hub", "xxhash64(hub, block) AS task", "role"
        )

    def _could_link(self, unresolved: DataFrame, sets: DataFrame) -> DataFrame:
        """Return keys of sets that share enough shingles with all other components to allow a match."""
        labels = self._scratch.stage(unresolved.select("key", "component").distinct())
        shingles = sets.join(broadcast_if_small(labels), "key").selectExpr(
            "key", "component", "n_shingles", "explode(shingles) AS shingle"
        )
        shingle_flags = summarize(
            shingles, ["shingle"], is_shared="min(component) != max(component)"
        )
        shared = self._scratch.stage(
            shingle_flags.filter("is_shared").select("shingle")
        )
        counts = shingles.join(broadcast_if_small(shared), "shingle").groupBy(
            "key", "n_shingles"
        )
        meets_threshold = f"100 * count >= {self._resemblance.percent} * n_shingles"
        return self._scratch.stage(counts.count().filter(meets_threshold).select("key"))

    def _likely_meetings(self, unresolved: DataFrame, sets: DataFrame) -> DataFrame:
        """Assign each set a ``task`` and ``role`` for every ``home`` block with a likely match.

        Sets with the same hub share home blocks, so a dense cluster spans only a few blocks.
        """
        weight_expr = f"n_shingles + {_ROW_WEIGHT} AS weight"
        weighted = unresolved.selectExpr(
            "key", "hub", "component", weight_expr
        ).distinct()
        home_blocks = self._in_blocks(weighted, "hub").selectExpr(
            "key", "xxhash64(hub, block) AS home"
        )
        sketches = sets.select("key", "registers").join(home_blocks, "key")
        members = unresolved.withColumnRenamed("task", "met_in").drop("centrality")
        members = self._in_blocks(
            members.withColumn("weight", F.lit(_ROW_WEIGHT)), "bucket"
        )
        partner_expr = "explode(sequence(0, n_early + if(block < n_early, n_late, 0) - 1)) AS partner"
        screening_input = (
            members.join(sketches, "key")
            .selectExpr("*", partner_expr)
            .filter("block != partner")
            .selectExpr(*_block_pair_task_exprs("bucket"), *_SCREENING_COLUMNS)
        )
        similarity = self._resemblance
        likely_matches = (
            screening_input.repartition("task")
            .sortWithinPartitions("task", "role")
            .mapInArrow(
                lambda batches: map(
                    similarity.likely_blocks, _rebatch_by_task(batches)
                ),
                "key long, block long, partner long",
            )
        )
        return likely_matches.distinct().selectExpr("key", *_block_pair_task_exprs())

    def _in_blocks(self, df: DataFrame, group_col: str) -> DataFrame:
        """Split each group into ``n_early`` + ``n_late`` blocks of bounded ``weight``.

        The last ``n_late`` blocks hold the group's largest component, so they do not need to be
        compared with each other.
        """
        layouts = summarize(
            summarize(df, [group_col, "component"], weight="sum(weight)"),
            [group_col],
            largest="max(struct(weight, component)).component",
            n_early=self._n_blocks("sum(weight) - max(weight)"),
            n_late=self._n_blocks("max(weight)"),
        )
        block_expr = (
            "if(component = largest, n_early + pmod(key, n_late), pmod(key, n_early))"
        )
        return lookup_join(df, layouts, [group_col], "inner").selectExpr(
            "*", f"{block_expr} AS block"
        )

    def _links(
        self, tasks: DataFrame, sets: DataFrame, components: DataFrame | None = None
    ) -> DataFrame:
        """Compare the sets in each staged task, skipping pairs already connected in ``components``."""
        task_sets = sets.join(broadcast_if_small(tasks), "key")
        if components is None:
            task_sets = task_sets.withColumn("component", F.col("doc_id"))
        else:
            known_components = broadcast_if_small(
                self._scratch.stage(components.toDF("doc_id", "known"))
            )
            task_sets = task_sets.join(known_components, "doc_id", "left")
            task_sets = task_sets.withColumn("component", F.coalesce("known", "doc_id"))
        similarity = self._resemblance
        return (
            task_sets.select("task", "role", "component", "registers", "shingles")
            .groupBy("task")
            .applyInArrow(lambda block: similarity.links(block), "a long, b long")
        )

    def _n_blocks(self, weight_expr: str) -> str:
        return f"ceil(({weight_expr}) / {self._block_shingles})"


def _block_pair_task_exprs(*group_cols: str) -> list[str]:
    """Build SQL for the ``task`` that compares ``block`` with ``partner``, and the block's ``role``."""
    hash_args = ", ".join(
        [*group_cols, "least(block, partner)", "greatest(block, partner)"]
    )
    return [
        f"xxhash64({hash_args}) AS task",
        f"if(block <= partner, {ACTIVE}, {PASSIVE}) AS role",
    ]


def _rebatch_by_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``task`` so that no task is split across batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        tasks = batch["task"].to_numpy()
        if last_task_start := np.searchsorted(tasks, tasks[-1]):
            yield pa.concat_batches([*buffered, batch.slice(0, last_task_start)])
            buffered = []
        buffered.append(batch.slice(last_task_start))
    if buffered:
        yield pa.concat_batches(buffered)


def _exact_duplicate_edges(signatures: DataFrame) -> DataFrame:
    ids = signatures.select("fingerprint", "doc_id")
    min_ids = summarize(
        ids, ["fingerprint"], b="min(doc_id)", n_rows="count(*)"
    ).filter("n_rows > 1")
    return lookup_join(ids, min_ids, ["fingerprint"], "inner").selectExpr(
        "doc_id AS a", "b"
    )


def _find_candidate_buckets(signatures: DataFrame) -> DataFrame:
    """Return the members of buckets that contain multiple distinct sets.

    A set's ``centrality`` is the total size of the shared buckets it belongs to.
    """
    distinct_sets = summarize(
        signatures,
        ["fingerprint"],
        first="min(struct(doc_id, key, n_shingles, buckets))",
    )
    members = distinct_sets.select("first.*").selectExpr(
        "key", "n_shingles", "explode(buckets) AS bucket"
    )
    shared_buckets = summarize(members, ["bucket"], size="count(*)").filter("size > 1")
    centrality = F.sum("size").over(Window.partitionBy("key"))
    members = lookup_join(members, shared_buckets, ["bucket"], "inner")
    return members.select("bucket", "key", "n_shingles", centrality.alias("centrality"))


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span more than one ``component`` and more than one ``task``."""
    is_unresolved = "min(component) != max(component) AND min(task) != max(task)"
    buckets = summarize(members, ["bucket"], is_open=is_unresolved).filter("is_open")
    return lookup_join(members, buckets.select("bucket"), ["bucket"], "inner")
