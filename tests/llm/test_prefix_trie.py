"""Tests for the conversation prefix trie. All conversations are synthetic."""

import random
from collections import Counter
from itertools import accumulate

import pytest

from tests.llm.brute_force import build_trie_nodes
from tests.llm.support import LONG_TEXT, create_df, collect_row_counts
from tests.test_recovery import losing_shuffle_output
from understudy.llm.frames import running_sums
from understudy.llm.prefix_trie import build_trie, add_endings_digest
from understudy.llm.queries import describe_trie
from understudy.sources.workspace import Scratch

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
NODE_COLUMNS = (
    """conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256
    n_words""".split()
)


@pytest.fixture
def uncoalesced(spark):
    """Keep small tables in multiple partitions and Arrow batches to simulate large inputs."""
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    yield spark
    for name in conf_overrides:
        spark.conf.unset(name)


def make_branching_conversations():
    """Build conversations from prefixes of earlier ones, so they branch and end at varied depths."""
    rng = random.Random(0)
    sample_turns = [
        ("user", "a"),
        ("assistant", "a"),
        ("user", "b c"),
        ("assistant", "d e\tf"),
    ]
    conversations = [rng.choices(sample_turns, k=400)]
    for _ in range(300):
        prefix = rng.choice(conversations)[: rng.randint(0, 14)]
        conversations.append(
            prefix + rng.choices(sample_turns, k=rng.choice([0, 0, 1, 3, 9]))
        )
    conversations += [conversations[-1]] * 150
    return dict(
        zip(rng.sample(range(-20_000, 20_000), len(conversations)), conversations)
    )


@pytest.mark.parametrize("block_turns", [1, 4])
def test_trie_is_independent_of_block_size(uncoalesced, block_turns):
    conversations = make_branching_conversations()
    rows = [
        (conv_id, 3 * i, *turn)
        for conv_id in conversations
        for i, turn in enumerate(conversations[conv_id])
    ]
    ids_df = create_df(
        uncoalesced, [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    with losing_shuffle_output(uncoalesced):
        trie = build_trie(
            create_df(uncoalesced, rows, TURNS_SCHEMA), ids_df, block_turns
        )
    assert collect_row_counts(
        add_endings_digest(trie), *NODE_COLUMNS
    ) == build_trie_nodes(conversations)
    assert collect_row_counts(trie.endings, "member", "depth") == Counter(
        (c, len(conversations[c])) for c in conversations
    )


def test_handles_edge_case_turns_deterministically(spark):
    rows = [
        (1, 5, "user", "hi"),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "user", "hi"),
    ]
    rows += [(3, 0, "user", LONG_TEXT)] * 2 + [(4, 0, "user", f"{LONG_TEXT}!")]
    rows += [(5, 0, "a", "b:c"), (6, 0, "a:b", "c"), (None, 0, "user", "no id")]
    conversations = dict.fromkeys([1, 2], [("", ""), ("user", "hi")])
    conversations |= {3: [("user", LONG_TEXT)] * 2, 4: [("user", f"{LONG_TEXT}!")]}
    conversations |= {5: [("a", "b:c")], 6: [("a:b", "c")]}
    # Tied turns sort the same way in all conversations. Each has one word, so either order passes.
    rows += [
        (7, 0, "user", "x"),
        (7, 0, "user", "y"),
        (8, 0, "user", "y"),
        (8, 0, "user", "x"),
    ]
    conversations |= dict.fromkeys([7, 8], [("user", "x"), ("user", "y")])
    nodes_df = describe_trie(create_df(spark, rows, TURNS_SCHEMA))
    assert nodes_df.columns == NODE_COLUMNS
    assert collect_row_counts(nodes_df) == build_trie_nodes(conversations)


def test_empty_input_returns_no_nodes(spark):
    assert describe_trie(create_df(spark, [], TURNS_SCHEMA)).collect() == []


def test_running_sums_handle_groups_spanning_partitions(uncoalesced):
    group_sizes = {-1: 3, 0: 900, 1: 1, 2: 400}
    df = create_df(
        uncoalesced,
        [(g, i) for g in group_sizes for i in range(group_sizes[g])],
        "g long, i long",
    )
    expected = Counter(
        (g, i, i + 1, total)
        for g in group_sizes
        for i, total in enumerate(accumulate(range(group_sizes[g])))
    )
    with Scratch(uncoalesced) as scratch:
        sums_df = running_sums(df, "g", ["i"], ["i"], {"n": "1", "total": "i"}, scratch)
        assert len(sums_df.inputFiles()) > len(group_sizes)
        assert collect_row_counts(sums_df) == expected
