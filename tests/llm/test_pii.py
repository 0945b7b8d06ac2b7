"""Tests for PII detection and redaction. All names, addresses, numbers and keys are synthetic."""

import hashlib
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_document,
    create_df,
    prose,
    collect_row_counts,
)
from understudy.llm import queries
from understudy.llm.label_model import LabelModel
from understudy.llm.pii import find_pii, redact_pii, train_pii_model
from understudy.llm.pii_candidates import find_candidates
from understudy.llm.pii_names import Gazetteer

GAZETTEER = Gazetteer(frozenset({"Ana", "Rui"}), frozenset({"Silva", "Costa"}))
PII_CASES = {
    "write to ana@mail.example.com now": "write to [EMAIL] now",
    "mail joão.silva@example.pt now": "mail [EMAIL] now",
    "contact rui [at] example [dot] org": "contact [EMAIL]",
    "from 10.20.30.40 at night": "from [IP] at night",
    "client 2001:db8::8a2e:370:7334 left": "client [IP] left",
    "card 4111 1111 1111 1111 exp soon": "card [CARD] exp soon",
    "amex 378282246310005 was used": "amex [CARD] was used",
    "dial +1 (743) 555-3824 today": "dial [PHONE] today",
    "phone: (743) 555-3824": "phone: [PHONE]",
    "IBAN DE89 3704 0044 0532 0130 00": "IBAN [IBAN]",
    'token = "f33e61083db5dbdf4bd2369d2f80aa17"': 'token = "[SECRET]"',
    "Dear Ana Silva, hello": "Dear [NAME], hello",
    "and Rui da Costa said no": "and [NAME] said no",
    "a@10.20.30.40 logs in": "[EMAIL] logs in",
}
NON_PII_TEXTS = [
    "under the Apache License, Version 2.0.",
    "the GNU General Public License",
    "Ana Hotel is closed",
    "order 9807915762804490 was sent",
    "the number 4111111111111112 is a typo",
    "about 250 000 000 people",
    "it took 1700000000 steps",
    "commit 9233a8ecf7c5b09fe5949719b6b82bc439e9329b",
    "see 999.300.1.2 below",
    "call set_maximum_buffer_size_v2 first",
]


def is_luhn_valid(value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    return sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10 == 0


def find_reference_spans(text):
    def count_digits(value):
        return len(re.findall("[0-9]", value))

    def has_valid_octets(value):
        return max(map(int, value.split("."))) < 256

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", has_valid_octets),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda v: 16 <= count_digits(v) <= 19 and is_luhn_valid(v),
        ),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= count_digits(v) <= 15),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def texts():
    return [
        f"{prose(i, 4)}. {text}"
        for i, text in enumerate([*PII_CASES, *NON_PII_TEXTS] * 5)
    ]


@pytest.fixture(scope="module")
def pii_model(spark, texts):
    rows = [make_document(i, text) for i, text in enumerate(texts)]
    return train_pii_model(create_df(spark, rows + EDGE_CASE_DOCUMENTS), GAZETTEER)


FRAGMENTS = [
    *"@.-+ ()a1é\n",
    "255",
    "256",
    "007",
    "b.c",
    "1.2.3.4",
    "4111111111111111",
    "5553824",
]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert [
        span[:3] for span in find_candidates(text) if span.is_base
    ] == find_reference_spans(text)


@pytest.mark.parametrize(
    "unit",
    ["a", "1", "1.", "1 ", "a@", "a.", "Ab ", "+1", "a1:", "a-", "A", "ana ", "Ab-"],
)
def test_long_runs_take_linear_time(pii_model, unit):
    text = unit * 200_000 + " ; x@example.com"
    start_time = time.process_time()
    assert ("email", len(text) - 13, len(text), True) in pii_model.spans(text)
    assert time.process_time() - start_time < 5, "20 billion steps would take minutes"


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(8)
    reliabilities = np.array([0.95, 0.8, 0.7, 0.55])
    true_labels = np.where(rng.random(20_000) < 0.3, 1, -1)
    votes = true_labels[:, None] * np.where(
        rng.random((20_000, 4)) < reliabilities, 1, -1
    )
    votes *= rng.random(votes.shape) < 0.7
    votes, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(
        np.zeros(len(votes), int), votes, counts, 1, np.full(4, 0.75)
    )
    assert model.reliabilities == pytest.approx(reliabilities, abs=0.02)
    assert model.rates == pytest.approx([0.3], abs=0.02)


def test_redacts_pii_without_false_positives(spark, pii_model):
    input_texts = [*PII_CASES, *NON_PII_TEXTS, f"😀 {LONG_TEXT} x@example.com"]
    expected_texts = [*PII_CASES.values(), *NON_PII_TEXTS, f"😀 {LONG_TEXT} [EMAIL]"]
    rows, expected = (
        [make_document(i, text) for i, text in enumerate(t)]
        for t in (input_texts, expected_texts)
    )
    redacted_df = redact_pii(create_df(spark, rows + EDGE_CASE_DOCUMENTS), pii_model)
    short_texts_df = redacted_df.filter(f"doc_id < {len(input_texts) - 1}").orderBy(
        "doc_id"
    )
    assert [row.text for row in short_texts_df.collect()] == expected_texts[:-1]
    assert collect_row_counts(redacted_df) == collect_row_counts(
        create_df(spark, expected + EDGE_CASE_DOCUMENTS)
    )


def test_detects_base_spans_without_training_data(spark):
    untrained_model = train_pii_model(create_df(spark, []))
    [row] = find_pii(
        create_df(spark, [make_document(1, "é version 1.2.3.4 Ana Silva")]),
        untrained_model,
    ).collect()
    assert [tuple(span) for span in row.spans] == [("ip", 10, 17, True)]
    assert find_pii(create_df(spark, []), untrained_model).collect() == []


def test_detects_base_spans_and_secrets_in_corpus(spark, corpus):
    documents_df = spark.read.parquet(f"{corpus}/documents.parquet")
    texts_by_id = dict(documents_df.select("doc_id", "text").collect())
    results = queries.find_personal_data(spark, corpus).collect()
    assert len(results) == len(texts_by_id)
    for row in results:
        base_spans = find_reference_spans(texts_by_id[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in base_spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        for kind in ("email", "ip", "card", "phone"):
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in base_spans)
        secrets = re.finditer("(?i)[0-9a-f]{40}", texts_by_id[row.doc_id])
        assert row.spans == ",".join(
            serialized_spans + [f"secret:{m.start()}:{m.end()}" for m in secrets]
        )


def test_detects_names_in_held_out_texts(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    annotated_df = spark.read.parquet(f"{dataset_dir}/annotated_texts.parquet").filter(
        "kind = 'prose'"
    )
    annotated_df = annotated_df.withColumnRenamed("body", "text")
    model = train_pii_model(
        annotated_df.filter("fold = 'train'"),
        queries.load_name_gazetteer(spark, dataset_dir),
    )

    def flag_overlaps(spans, others):
        return [
            any(
                start < other_end and other_start < end
                for other_start, other_end in others
            )
            for start, end in spans
        ]

    recall_hits, precision_hits = [], []
    for row in find_pii(annotated_df.filter("fold = 'test'"), model).collect():
        true_spans = [entity[:2] for entity in row.entities if entity.label == "PER"]
        predicted_spans = [
            (span.start, span.end) for span in row.spans if span.kind == "name"
        ]
        recall_hits += flag_overlaps(true_spans, predicted_spans)
        precision_hits += flag_overlaps(predicted_spans, true_spans)
    assert np.mean(recall_hits) >= 0.9 and np.mean(precision_hits) >= 0.85
