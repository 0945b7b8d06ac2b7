"""Learn a lexicon of words and stems associated with toxicity from labelled texts.

The lexicon covers languages and slang that predefined lists miss. Counts use all labelled texts.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from understudy.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
)
from understudy.llm.frames import broadcast_if_small, with_text_fields
from understudy.llm.shingles import Resemblance
from understudy.llm.toxicity_voters import SUFFIX_WILDCARD, BagsOfWords
from understudy.operators.frames import lookup_join, summarize
from understudy.sources.workspace import Scratch

_STEM_LENGTHS = range(3, 9)
# Cap each text's total weight at this many distinct words so that one long text cannot dominate.
_FULL_WEIGHT_WORDS = 400
# Number of smallest shingle hashes kept per text. Texts that share one are treated as duplicates.
_MINHASH_SHINGLES = 4


def learn_toxic_terms(
    labelled: DataFrame, scratch: Scratch, max_terms: int, min_lift: float = 12
) -> list[str]:
    """Return significant terms whose toxic rate is at least ``min_lift`` times their clean rate.

    Significance is determined by a likelihood-ratio test corrected for multiple comparisons. Terms
    too rare to ever reach significance are not tested (Tarone, 1990). Of the ``max_terms`` most
    significant terms, those that are a stem of a higher-ranked term or match a higher-ranked stem
    are dropped. ``labelled`` must have ``text`` and a boolean ``is_toxic``. Returns an empty list
    unless both classes contain words.
    """
    counts = _downweight_duplicates(labelled, scratch).mapInArrow(
        _word_weights, "word string, toxic long, clean long"
    )
    words, totals = scratch.stage_measured(
        summarize(
            counts.filter("word != ''"),
            ["word"],
            toxic="sum(toxic)",
            clean="sum(clean)",
        ),
        "struct(sum(toxic) AS toxic, sum(clean) AS clean, count(*) AS n_words)",
    )
    if not (totals["toxic"] and totals["clean"]):
        return []

    stem_expr = f"if(length(word) >= {{0}}, left(word, {{0}}) || '{SUFFIX_WILDCARD}', NULL)".format
    terms_expr = (
        f"explode(array(word, {', '.join(map(stem_expr, _STEM_LENGTHS))})) AS term"
    )
    terms = words.selectExpr(terms_expr, "toxic", "clean").filter("term IS NOT NULL")
    terms = summarize(
        terms, ["term"], toxic="sum(toxic) / 1e6", clean="sum(clean) / 1e6"
    )

    base_rate = totals["toxic"] / (totals["toxic"] + totals["clean"])
    toxic, clean = F.col("toxic"), F.col("clean")
    is_testable = (toxic + clean) * -math.log(base_rate) >= math.log(totals["n_words"])
    testable_terms, n_tests = scratch.stage_measured(terms.filter(is_testable))
    log_likelihood_ratio = sum(
        F.when(
            observed > 0, observed * F.log(observed / ((toxic + clean) * expected))
        ).otherwise(0)
        for observed, expected in ((toxic, base_rate), (clean, 1 - base_rate))
    )
    ranked_terms = (
        testable_terms.filter(toxic / base_rate >= min_lift * clean / (1 - base_rate))
        .select("term", log_likelihood_ratio.alias("evidence"))
        .filter(F.col("evidence") >= math.log1p(n_tests))
        .orderBy(
            F.desc("evidence"),
            F.desc(F.length(F.rtrim("term", F.lit(SUFFIX_WILDCARD)))),
            "term",
        )
    )
    return _drop_redundant_terms([row["term"] for row in ranked_terms.take(max_terms)])


def _downweight_duplicates(labelled: DataFrame, scratch: Scratch) -> DataFrame:
    """Set each text's ``weight`` to the inverse of its near-duplicate count.

    Otherwise, every word in a heavily duplicated text would appear associated with its label.
    """

    def compute_min_hashes(texts: pa.Array) -> pa.StructArray:
        hashes, offsets = Resemblance().shingle_sets(texts)
        counts = np.minimum(np.diff(offsets), _MINHASH_SHINGLES)
        bottom_k = hashes[concat_ranges(offsets[:-1], counts)].view(np.int64)
        return to_struct_array(
            marks=to_list_array(bottom_k, lengths_to_offsets(counts))
        )

    texts = labelled.selectExpr("xxhash64(text) AS key", "text", "is_toxic")
    texts = scratch.stage(
        with_text_fields(texts, compute_min_hashes, "marks array<long>")
    )
    min_hashes = (
        texts.selectExpr("key", "explode(marks) AS mark").groupBy("key", "mark").count()
    )
    shared_hashes = summarize(min_hashes, ["mark"], n_texts="sum(count)").filter(
        "n_texts > 1"
    )
    duplicate_counts = summarize(
        lookup_join(min_hashes, shared_hashes, ["mark"], "inner"),
        ["key"],
        n="max(n_texts)",
    )
    return texts.join(
        broadcast_if_small(scratch.stage(duplicate_counts)), "key", "left"
    ).selectExpr("text", "is_toxic", "1 / coalesce(n, 1) AS weight")


def _word_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's weighted document frequency per class.

    Weights are expressed in integer millionths so that sums are deterministic.
    """
    for batch in batches:
        bags = BagsOfWords(batch["text"])
        n_distinct = np.bincount(bags.owners, minlength=len(batch))
        weights = batch["weight"].to_numpy() / np.maximum(
            n_distinct / _FULL_WEIGHT_WORDS, 1
        )
        weights, is_toxic = np.round(weights * 1e6), np.asarray(batch["is_toxic"])
        toxic, clean = (
            np.bincount(
                bags.words, (weights * mask)[bags.owners], len(bags.vocabulary)
            ).astype(int)
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch({"word": bags.vocabulary, "toxic": toxic, "clean": clean})
    release_memory()


def _drop_redundant_terms(ranked_terms: list[str]) -> list[str]:
    selected_terms: dict[str, None] = {}
    covered_stems: set[str] = set()
    for term in ranked_terms:
        literal = term.removesuffix(SUFFIX_WILDCARD)
        stems = {
            literal[:n] + SUFFIX_WILDCARD for n in _STEM_LENGTHS if n <= len(literal)
        }
        if term not in covered_stems and not any(
            stem in selected_terms for stem in stems
        ):
            selected_terms[term] = None
            covered_stems |= stems
    return list(selected_terms)
