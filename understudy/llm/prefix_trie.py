"""Build a prefix trie of conversations to find shared turns and the tokens saved by sharing them.

Conversations are split into blocks with a fixed number of turns, and each block is keyed by a
digest of all preceding blocks. Identical blocks are grouped first. A block that shares its first
turn with no sibling is a chain of nodes with the same members, and remains a single row. Blocks
are regrouped turn by turn only where siblings diverge mid-block. Both kinds of row are called
segments below.

No text is shuffled, and the number of steps is independent of trie depth. Digests are additive,
so a running sum yields every prefix digest. Each node is owned by the member with the smallest
ID, which turns a sum over a node's subtree into a sum over its members.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame

from understudy.concurrency import run_concurrently
from understudy.functions.expressions import Sql, literal, struct
from understudy.llm.frames import running_sums, stored
from understudy.operators.frames import lookup_join, summarize
from understudy.sources.workspace import Scratch

_WORD = r"[^\x20\x09-\x0D]+"

# A prefix digest is four sums over 32-bit slices of its block digests. The sums cannot overflow.
_HASH_LANE_COLUMNS = [f"lane_{index}" for index in range(4)]

# Per-segment member statistics and the aggregate expressions that merge them.
_MEMBER_AGGREGATIONS = {
    "conv_id": "min(conv_id)",
    "n_convs": "sum(n_convs)",
    "n_leaves": "sum(n_leaves)",
    "shared_words": "sum(shared_words)",
    "owner_shared_words": "min(owner_shared_words)",
}
_SEGMENT_COLUMNS = ["above", "node", "top_depth", "words_above", "turns"]
_FIRST_TURN = "turns[0].digest AS first_turn"
_BRANCH_KEY = ["above", "first_turn"]
_ID_BITS_PER_LIST = 12
_DIGEST_BATCH_SIZE = 4096


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct prefix of turns.

    A node's members are the conversations that start with its prefix.

    Attributes:
        nodes: one row per node, keyed by ``conv_id`` (the smallest member ID) and ``depth``, with
            ``parent_conv_id`` (null for the root), ``n_convs`` (member count), ``n_children``,
            ``n_leaves`` (leaves in its subtree), ``n_words`` (words in its last turn) and
            ``saved_tokens`` (words saved by storing its subtree once instead of per member).
        endings: maps each conversation (``member``) to its terminal node (``conv_id``, ``depth``).
    """

    nodes: DataFrame
    endings: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    block_turns: int = 4,
    scratch: Scratch | None = None,
) -> PrefixTrie:
    """Build a trie of the conversations' (role, text) sequences, with an empty root at depth 0.

    Turns are ordered by turn number, nulls first, with ties broken by a digest of role and text.
    Duplicate rows count as repeated turns. A null role or text is treated as empty, and text is
    hashed in full regardless of length. Words are split on ASCII whitespace. Extra columns and
    rows with a null ``conv_id`` are ignored. If there are no conversations, the trie has no nodes.

    Args:
        turns: rows with ``conv_id`` (integer), ``turn``, ``role`` and ``text``. Scanned once.
        conversations: additional ``conv_id``s, which are members of the root even with no turns.
        block_turns: number of turns per block. Affects performance but not the result.
        scratch: storage for the tables that back the result; see ``frames.stored``.
    """
    if block_turns < 1:
        raise ValueError("a block has at least one turn")
    spark = turns.sparkSession
    with Scratch(spark) as staging:
        numbered_turns = _number_turns(turns, conversations, staging)
        blocks = staging.stage(_split_into_blocks(numbered_turns, block_turns, staging))
        branch_points = staging.stage(_find_branch_points(blocks))
        unweighted = blocks.selectExpr("*", "0L AS n_leaves", "0L AS shared_words")
        base_segments = staging.stage(_build_segments(unweighted, branch_points))
        child_counts = staging.stage(
            summarize(base_segments, ["above AS node"], n_children="count(*)")
        )

        def compute_nodes() -> DataFrame:
            ownership = _compute_ownership(
                blocks, base_segments.join(child_counts, "node", "left")
            )
            weighted = lookup_join(
                blocks, staging.stage(ownership), ["conv_id"], "inner"
            )
            segments = _build_segments(weighted, branch_points).join(
                child_counts, "node", "left"
            )
            parents = base_segments.selectExpr(
                "node AS above", "conv_id AS parent_conv_id"
            )
            segments = lookup_join(segments, parents, ["above"], "left")
            return stored(_build_nodes(segments), "trie-nodes", scratch)

        def compute_endings() -> DataFrame:
            return stored(
                _find_terminal_nodes(blocks, base_segments), "trie-endings", scratch
            )

        return PrefixTrie(*run_concurrently(spark, compute_nodes, compute_endings))


def add_endings_digest(trie: PrefixTrie) -> DataFrame:
    """Add ``ends_sha256`` to each node: a hash of the sorted, comma-joined IDs that end there.

    SHA-256 cannot be computed in parallel, so the IDs are first concatenated into bounded-length
    lists across any number of tasks. Only those lists are streamed into each node's digest.
    """
    node_key = ["conv_id", "depth"]
    id_lists = summarize(
        trie.endings,
        [*node_key, f"shiftright(member, {_ID_BITS_PER_LIST}) AS range"],
        ids="array_join(CAST(sort_array(collect_list(member)) AS array<string>), ',')",
    )
    sorted_ids = (
        id_lists.repartition(*node_key)
        .sortWithinPartitions(*node_key, "range")
        .select(*node_key, "ids")
    )
    digests = sorted_ids.mapInArrow(
        _compute_digests, "conv_id long, depth long, ends_sha256 string"
    )
    return trie.nodes.join(digests, node_key, "left").fillna(
        hashlib.sha256().hexdigest()
    )


def _digest(content: Sql) -> Sql:
    return f"unhex(left(sha2({content}, 256), 32))"


def _concat_digests(turns: Sql) -> Sql:
    return f"aggregate({turns}.digest, X'', (_all, _digest) -> concat(_all, _digest))"


def _sum_word_counts(turns: Sql) -> Sql:
    return f"aggregate({turns}.n_words, 0L, (_sum, _n) -> _sum + _n)"


def _inner_node_key(n_turns: Sql) -> Sql:
    """Return SQL for the key of the mid-block node reached after a block's first ``n_turns``."""
    return _digest(f"concat(above, {_concat_digests(f'slice(turns, 1, {n_turns})')})")


def _number_turns(
    turns: DataFrame, conversations: DataFrame | None, scratch: Scratch
) -> DataFrame:
    """Compute each turn's ``digest``, ``n_words`` and ``place`` (1 is a synthetic root turn)."""
    role, text = (f"coalesce(string({name}), '')" for name in ("role", "text"))
    hashed_turns = turns.filter("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        "true AS is_said",
        "turn",
        _digest(f"concat_ws(':', octet_length({role}), {role}, {text})") + " AS digest",
        f"regexp_count({text}, {literal(_WORD)}) AS n_words",
    )
    hashed_turns = scratch.stage(hashed_turns)
    ids = hashed_turns.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.selectExpr("bigint(conv_id)")).filter(
            "conv_id IS NOT NULL"
        )
    roots = ids.distinct().selectExpr("conv_id", "false", "NULL", "X''", "0")
    order_by = ["is_said", "turn", "digest"]
    columns = ["digest", "n_words"]
    return running_sums(
        hashed_turns.union(roots), "conv_id", order_by, columns, {"place": "1"}, scratch
    )


def _split_into_blocks(
    numbered_turns: DataFrame, block_turns: int, scratch: Scratch
) -> DataFrame:
    """Return one segment per block per conversation. The root forms its own block."""
    top_depth = f"if(place = 1, 0, (place - 2) DIV {block_turns} * {block_turns} + 1) AS top_depth"
    blocks = summarize(
        numbered_turns,
        ["conv_id", top_depth],
        turns="sort_array(collect_list(struct(place, digest, n_words)))",
    )
    digest = f"sha2(concat(binary(string(top_depth)), X'00', {_concat_digests('turns')}), 256) AS digest"
    lanes = {
        lane: f"bigint(conv(substr(digest, {8 * index + 1}, 8), 16, 10))"
        for index, lane in enumerate(_HASH_LANE_COLUMNS)
    }
    prefix_sums = running_sums(
        blocks.selectExpr("*", digest),
        "conv_id",
        ["top_depth"],
        ["top_depth", "turns", "digest"],
        lanes | {"words_so_far": _sum_word_counts("turns")},
        scratch,
    )
    parent_sums = ", ".join(
        f"{lane} - {lane_expr}" for lane, lane_expr in lanes.items()
    )
    prefix_digest = _digest(f"concat_ws(':', {', '.join(lanes)})")
    is_full = f"top_depth = 0 OR array_size(turns) = {block_turns}"
    return prefix_sums.selectExpr(
        "*", _digest(f"concat_ws(':', {parent_sums})") + " AS above"
    ).selectExpr(
        "conv_id",
        "above",
        f"if({is_full}, {prefix_digest}, {_inner_node_key('array_size(turns)')}) AS node",
        "top_depth",
        f"words_so_far - {_sum_word_counts('turns')} AS words_above",
        "turns",
    )


def _find_branch_points(blocks: DataFrame) -> DataFrame:
    """Find the (parent node, first turn) pairs shared by more than one distinct block."""
    siblings = blocks.selectExpr("above", _FIRST_TURN, "node").distinct()
    return summarize(siblings, _BRANCH_KEY, diverges="count(*) > 1").filter("diverges")


def _build_segments(blocks: DataFrame, branch_points: DataFrame) -> DataFrame:
    """Group identical blocks, then regroup by turn those that share a first turn with a sibling."""
    members = blocks.selectExpr(
        "*", "1L AS n_convs", "shared_words AS owner_shared_words"
    )
    grouped = summarize(members, _SEGMENT_COLUMNS, **_MEMBER_AGGREGATIONS).selectExpr(
        "*", _FIRST_TURN
    )

    node = f"if(_i + 1 = array_size(turns), node, {_inner_node_key('_i + 1')})"
    single_turn = struct(
        above=f"if(_i = 0, above, {_inner_node_key('_i')})",
        node=node,
        top_depth="top_depth + _i",
        words_above=f"words_above + {_sum_word_counts('slice(turns, 1, _i)')}",
        turns="array(_turn)",
    )
    flagged = lookup_join(grouped, branch_points, _BRANCH_KEY, "left")
    exploded = flagged.filter("diverges").selectExpr(
        f"inline(transform(turns, (_turn, _i) -> {single_turn}))", *_MEMBER_AGGREGATIONS
    )
    chains = flagged.filter("diverges IS NULL").select(
        *_SEGMENT_COLUMNS, *_MEMBER_AGGREGATIONS
    )
    return chains.union(summarize(exploded, _SEGMENT_COLUMNS, **_MEMBER_AGGREGATIONS))


def _compute_ownership(blocks: DataFrame, segments: DataFrame) -> DataFrame:
    """Count each conversation's owned leaves (0 or 1) and its words in nodes owned by others."""
    word_counts = blocks.selectExpr(
        "conv_id", "0L AS leaves", f"{_sum_word_counts('turns')} AS words"
    )
    owned = segments.selectExpr(
        "conv_id", "bigint(n_children IS NULL)", f"-{_sum_word_counts('turns')}"
    )
    combined = word_counts.union(owned)
    return summarize(
        combined, ["conv_id"], n_leaves="sum(leaves)", shared_words="sum(words)"
    )


def _build_nodes(segments: DataFrame) -> DataFrame:
    """Explode segments into one row per node.

    Every member except the owner reuses the node's turn, so ``saved_tokens`` sums those members'
    shared words from that turn onward.
    """
    words_above = f"words_above + {_sum_word_counts('slice(turns, 1, step)')}"
    return segments.selectExpr("*", "posexplode(turns) AS (step, turn)").selectExpr(
        "conv_id",
        "top_depth + step AS depth",
        "if(step = 0, parent_conv_id, conv_id) AS parent_conv_id",
        "n_convs",
        "if(step + 1 < array_size(turns), 1, coalesce(n_children, 0)) AS n_children",
        "n_leaves",
        "bigint(turn.n_words) AS n_words",
        f"shared_words - owner_shared_words - (n_convs - 1) * ({words_above}) AS saved_tokens",
    )


def _find_terminal_nodes(blocks: DataFrame, segments: DataFrame) -> DataFrame:
    terminal_nodes = summarize(
        blocks, ["conv_id AS member"], node="max_by(node, top_depth)"
    )
    node_keys = segments.selectExpr(
        "node", "conv_id", "top_depth + array_size(turns) - 1 AS depth"
    )
    return lookup_join(terminal_nodes, node_keys, ["node"], "inner").drop("node")


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_ids(group: Iterator[tuple]) -> str:
        hasher = hashlib.sha256(next(group)[2].encode())
        for _, _, ids in group:
            hasher.update(f",{ids}".encode())
        return hasher.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    digests = (
        (*key, hash_ids(group)) for key, group in groupby(rows, lambda row: row[:2])
    )
    while batch_rows := list(islice(digests, _DIGEST_BATCH_SIZE)):
        columns = [pa.array(column) for column in zip(*batch_rows, strict=True)]
        yield pa.record_batch(columns, ["conv_id", "depth", "ends_sha256"])
