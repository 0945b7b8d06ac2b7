import random
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_document,
    create_df,
    prose,
    query_duckdb,
    collect_row_counts,
)
from understudy.llm import queries, sql
from understudy.llm.arrays import mix64, lengths_to_offsets
from understudy.llm.components import connected_components
from understudy.llm.near_duplicates import (
    _NearDuplicateSearch,
    drop_near_duplicates,
    find_near_duplicates,
)
from understudy.llm.set_sketch import SetSketch, band_keys
from understudy.llm.shingles import Resemblance
from understudy.operators.frames import create_local_frame
from understudy.sources.workspace import Scratch

SKETCH = SetSketch(512)


def compute_sketches(*sets):
    elements = mix64(np.concatenate(sets).astype(np.uint64) + 1)
    return SKETCH.registers(
        elements, lengths_to_offsets([len(values) for values in sets])
    )


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_deduplicate(rows, threshold_percent):
    doc_shingles = [(row[0], shingles(row[1])) for row in rows]
    comparable = [
        (i, shingle_set)
        for i, shingle_set in doc_shingles
        if shingle_set and i is not None
    ]
    labels = brute_force_components(
        [
            (i, j)
            for (i, a), (j, b) in combinations(comparable, 2)
            if 100 * (n := len(a & b)) >= threshold_percent * (len(a) + len(b) - n)
        ]
    )
    return Counter(
        (i, len(shingle_set), labels.get(i, i), labels.get(i, i) == i)
        for i, shingle_set in doc_shingles
    )


def test_sketches_are_mergeable_and_independent_of_order_and_batch():
    a = np.arange(0, 700)
    b = np.arange(500, 503 + 5000)
    left, right, union, singleton, empty = compute_sketches(
        a, b, np.union1d(a, b), a[:1], a[:0]
    )
    assert (SKETCH.merge(left, right) == union).all()
    assert (compute_sketches(a[::-1])[0] == left).all()
    assert singleton.min() > 0 and (SKETCH.merge(left, singleton) == left).all()
    assert not empty.any()


@pytest.mark.parametrize("size", [20, 3000])
def test_likelihood_estimate_approximates_jaccard_similarity(size):
    base = np.arange(size)
    others = [base, base + size // 10, base + size // 2, base + size, base[: size // 2]]
    exact = [
        len(np.intersect1d(base, other)) / len(np.union1d(base, other))
        for other in others
    ]
    sizes = np.array([len(other) for other in others])
    estimates = SKETCH.similarity(
        compute_sketches(base)[0], size, compute_sketches(*others), sizes
    )
    assert estimates == pytest.approx(exact, abs=0.06)


def test_connected_components_handles_chains_and_stars_across_partitions(spark):
    chain = random.Random(1).sample(range(-100, 100), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(500, 560)),
        (7000, 7000),
    ]
    edges += edges[:5]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    with Scratch(session) as scratch:
        actual = collect_row_counts(
            connected_components(
                create_local_frame(session, edges, "a long, b long"), scratch
            )
        )
    labels = brute_force_components(edges)
    assert actual == Counter(
        (node, label) for node, label in labels.items() if node != label
    )


@pytest.mark.parametrize(("percent", "block_shingles"), [(85, 5000), (80, 1 << 20)])
def test_matches_brute_force_around_the_threshold(spark, percent, block_shingles):
    rng = random.Random(6)
    base = prose("base", 130).split()
    long_chain = prose("chain", 400).split()
    texts = []
    for copy_index in range(90):
        edited = list(base)
        for position in rng.sample(range(len(base)), rng.choice([1, 2, 2, 3])):
            edited[position] = f"edit{copy_index}"
        texts.append(" ".join(edited))
    texts += [" ".join(long_chain[start : start + 100]) for start in range(0, 280, 7)]
    texts += [f"{prose('boilerplate', 80)} {prose(i, 20)}" for i in range(30)]
    texts += [prose("copied", 30)] * 25 + [
        prose("copied", 30).upper().replace(" ", "\t\n")
    ]
    texts += [prose("exactly", n_words) for n_words in (104, 89, 71)]
    texts += ["a b", "A  B", "a b c", "É", "é", "a\u00a0b", LONG_TEXT[:-5000]]
    ids = rng.sample(range(-300, 300), len(texts))
    rows = [make_document(i, text) for i, text in zip(ids, texts)] + EDGE_CASE_DOCUMENTS
    rows += [
        make_document(950, "a b c"),
        make_document(950, "é"),
        make_document(None, "a b"),
    ]

    result_df = find_near_duplicates(
        create_df(spark, rows), Resemblance(percent), block_shingles
    )
    assert collect_row_counts(result_df) == brute_force_deduplicate(rows, percent)


def test_hub_without_followers_retains_edges(spark):
    # In a chain of revisions, both neighbours of a hub may be assigned to other, more central hubs.
    chains = [prose(f"revised{chain}", 400).split() for chain in range(20)]
    texts = [
        " ".join(words[i : i + 100]) for words in chains for i in range(0, 300, 10)
    ]
    rows = [make_document(i, text) for i, text in enumerate(texts)]
    expected = brute_force_deduplicate(rows, 80)
    assert sum(is_kept for *_, is_kept in expected) == len(chains)
    result_df = find_near_duplicates(create_df(spark, rows))
    assert result_df.filter("kept").count() == len(chains)
    assert collect_row_counts(result_df) == expected


def test_templated_pages_are_shuffled_only_for_likely_matches(spark, monkeypatch):
    # Ten slots of five variants each: the LSH buckets form one cluster, but few pages are similar.
    rng = random.Random(2)
    similarity = Resemblance(80)
    slots = [[prose((slot, variant), 20) for variant in range(5)] for slot in range(10)]
    texts = list({" ".join(map(rng.choice, slots)): None for _ in range(6000)})
    hashes, offsets = similarity.shingle_sets(pa.array(texts))
    registers = similarity.sketch.registers(hashes, offsets)
    sizes = np.diff(offsets)
    buckets = defaultdict(list)
    for doc_id, keys in enumerate(band_keys(registers, similarity.band_size).tolist()):
        for key in keys:
            buckets[key].append(doc_id)
    a, b = np.array(
        list({pair for bucket in buckets.values() for pair in combinations(bucket, 2)})
    ).T
    n_likely = similarity.is_likely(
        registers[a], sizes[a], registers[b], sizes[b]
    ).sum()

    shuffled_counts = []
    original_links = _NearDuplicateSearch._links
    monkeypatch.setattr(
        _NearDuplicateSearch,
        "_links",
        lambda *args: shuffled_counts.append(args[1].count()) or original_links(*args),
    )
    rows = [make_document(i, text) for i, text in enumerate(texts)]
    result_df = find_near_duplicates(
        create_df(spark, rows), similarity, block_shingles=1 << 16
    )
    assert 0 < shuffled_counts[1] <= 2 * n_likely < 2 * len(texts)

    # Pages that differ in two slots are under 70% similar, so these groups cover all matching pairs.
    candidate_groups = defaultdict(list)
    for (doc_id, text), slot in product(enumerate(texts), range(0, 200, 20)):
        words = text.split()
        candidate_groups[" ".join(words[:slot] + words[slot + 20 :])].append(
            rows[doc_id]
        )
    dedup_rows = [
        row
        for group in candidate_groups.values()
        if group[1:]
        for row in brute_force_deduplicate(group, 80)
    ]
    labels = brute_force_components([(row[0], row[2]) for row in dedup_rows])
    expected = Counter((i, labels.get(i, i)) for i in range(len(texts)))
    assert any(i != label for i, label in expected)
    assert collect_row_counts(result_df, "doc_id", "component_id") == expected


def test_keeps_one_row_per_duplicate_group(spark):
    text = prose(1, 100)
    rows = [
        make_document(2, text),
        make_document(2, text),
        make_document(5, text + " more"),
        make_document(6, text),
    ]
    rows += [
        make_document(7, None),
        make_document(8, None),
        make_document(None, "no id"),
        make_document(9, "other"),
    ]
    deduplicated_df = drop_near_duplicates(create_df(spark, rows))
    assert collect_row_counts(deduplicated_df) == collect_row_counts(
        create_df(spark, rows[:1] + rows[4:])
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(create_df(spark, [])).collect() == []


def test_corpus_groups_match_reference_sql(spark, corpus):
    expected = query_duckdb(
        sql.load_statement("near_duplicate_groups"), corpus, "documents"
    )
    assert not all(row[-1] for row in expected)
    assert collect_row_counts(queries.group_near_duplicates(spark, corpus)) == expected
