"""Brute-force reference implementations of periodic run detection and the prefix trie."""

import hashlib
import re
from collections import Counter, defaultdict
from fractions import Fraction


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def words_of(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def find_periodic_runs(words, min_words=6, min_repeats=4):
    """Return (start, length, period) for each run by trying every period at every word."""
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                length = i + period - start
                if length >= max(min_words, min_repeats * period):
                    period_by_span.setdefault((start, length), period)
                start = i + 1
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda r: r[::2],
    )


def collapsed(words, runs):
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def summarize_runs(doc_id, words):
    runs = find_periodic_runs(words)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    metrics = (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    return (
        doc_id,
        len(runs),
        *metrics,
        sha256(serialized_runs),
        sha256(collapsed(words, runs)),
    )


def build_trie_nodes(conversations):
    """Return a Counter of trie node rows, given (role, text) lists keyed by conversation ID."""
    conv_ids_by_node = defaultdict(list)
    children_by_node = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_node[tuple(turns[:depth])].append(conv_id)
    for node in filter(None, conv_ids_by_node):
        children_by_node[node[:-1]].add(node)

    rows = Counter()
    leaf_counts = {}
    saved_tokens = {}
    for node in sorted(conv_ids_by_node, key=len, reverse=True):
        conv_ids, children = conv_ids_by_node[node], children_by_node[node]
        n_words = len(words_of(node[-1][1])) if node else 0
        leaf_counts[node] = sum(leaf_counts[child] for child in children) or 1
        saved_tokens[node] = (len(conv_ids) - 1) * n_words + sum(
            saved_tokens[child] for child in children
        )
        terminal_ids = ",".join(
            str(cid) for cid in conv_ids if len(conversations[cid]) == len(node)
        )
        parent_id = conv_ids_by_node[node[:-1]][0] if node else None
        counts = len(conv_ids), len(children), leaf_counts[node], saved_tokens[node]
        rows[
            conv_ids[0], len(node), parent_id, *counts, sha256(terminal_ids), n_words
        ] += 1
    return rows
