"""Learned phone layouts and numeric phone detection. All phone numbers are synthetic."""

import re
from collections import Counter, defaultdict

import pytest

from tests.support import brute_force as bf
from tests.support.samples import SECRET, assert_same_rows, create_df, create_text_df
from understudy.jobs.phone_layouts import scrub_by_learned_layouts
from understudy.operators import numeric_phones, phone_layouts
from understudy.operators.cells import melt
from understudy.operators.documents import LINES_SCHEMA
from understudy.plans.treatments import AS_PHONE
from understudy.queries.detection import detect_numeric_phones
from understudy.queries.helpdesk import TEXT_COLUMNS
from understudy.queries.prose import scrub_induced_phone_layouts
from understudy.sources.workspace import Scratch


def layout_of(text):
    return re.sub("[0-9]", "9", text)


def last_nine(text):
    digits = re.sub("[^0-9]", "", text)
    return digits[-9:] if len(digits) >= 9 else None


def get_phone_values(model):
    columns = [key for key, treatment in model.plan.items() if treatment[0] == "phone"]
    return {bf.trim(value) for key in columns for value in model.values(*key)}


def run_layout_search(phones, texts, pseudonymizer):
    """Return the expected per-text results and per-layout report.

    Each text gets three match counts (total, missed by the fixed pattern, known phones),
    followed by its masked and scrubbed forms.
    """
    counts = Counter(map(layout_of, phones))
    layouts = [
        layout for layout in counts if counts[layout] >= 3 and layout.count("9") >= 8
    ]
    matcher = bf.PhraseMatcher(layouts, "9")
    known_suffixes = set(map(last_nine, phones)) - {None}
    cells = []
    match_counts = Counter()
    missed_counts = Counter()
    unknown_counts = Counter()
    for text in texts:
        parts = bf.split(
            text, [("layout", "phone", lambda segment: matcher(layout_of(segment)))]
        )
        spans, fixed_spans = list(bf.locate_spans(parts)), bf.make_matcher(
            bf.PHONE_PATTERN
        )(text)
        missed = [
            span
            for *bounds, span in spans
            if not any(a <= bounds[0] and bounds[1] <= b for a, b in fixed_spans)
        ]
        unknown = [
            span for *_, span in spans if last_nine(span.text) not in known_suffixes
        ]
        for counter, matches in (
            (match_counts, bf.spans(parts)),
            (missed_counts, missed),
            (unknown_counts, unknown),
        ):
            counter.update(layout_of(part.text) for part in matches)
        totals = len(spans), len(missed), len(spans) - len(unknown)
        cells.append((*totals, bf.masked(parts), pseudonymizer.text(parts)))
    return cells, [
        (
            layout,
            counts[layout],
            match_counts[layout],
            missed_counts[layout],
            unknown_counts[layout],
        )
        for layout in layouts
    ]


def test_free_text_scrubbing_matches_brute_force(spark, data_dir):
    model = bf.Model(folder := str(data_dir / "sf0.01"), SECRET)
    texts = {
        (table, column, row["id"]): row[column]
        for table, columns in TEXT_COLUMNS.items()
        for column in columns
        for row in model.rows(table)
        if row[column] is not None
    }
    cells, _ = run_layout_search(get_phone_values(model), texts.values(), model.new)
    expected = [(*cell_key, *cell) for cell_key, cell in zip(texts, cells, strict=True)]
    assert any(row[4] for row in expected), "some numbers are beyond the fixed pattern"
    assert_same_rows(scrub_induced_phone_layouts(spark, folder), expected)


@pytest.mark.parametrize("bound", [0, 20_000], ids=["joined", "in the plan"])
def test_layouts_with_special_characters_match_literally(
    spark, model, pseudonyms, tmp_path, monkeypatch, bound
):
    monkeypatch.setattr(phone_layouts, "MOST_LAYOUT_CHARACTERS", bound)
    templates = [
        "1234-567{}",
        "1234-567{} x1",
        "[12] 345.67{}8)",
        "^\x01\\1234567{}",
        "12345678{}",
    ]
    templates += ["12{}"]
    phones = [template.format(n) for template in templates for n in range(3)] + [
        "+1 2345 6789",
        "+1 2345 6780",
    ]
    texts = ["", "a1234-5678 x1b, 1234-5678 x12, 01234-5678 and 1234-5678-1234-5678"]
    texts += ["[12] 345.6708)[12] 345.6709)1 [12] 345x6708)", "+1 2345 6789"]
    texts += ["🙂^\x01\\12345678 123456781 ١٢٣٤-٥٦٧٨"]
    texts += ["ref 1234567890 or 123; " * 3000 + "123456789"]
    cells_df = melt({"t": create_text_df(spark, texts)}, keep=["id"])
    known_phones_df = create_df(spark, "phone string", *zip(phones))
    result = scrub_by_learned_layouts(
        known_phones_df, cells_df, ["id"], pseudonyms, str(tmp_path)
    )

    expected_cells, expected_per_layout = run_layout_search(phones, texts, model.new)
    assert_same_rows(
        result.cells, [("t", "text", i, *cell) for i, cell in enumerate(expected_cells)]
    )
    assert_same_rows(result.per_layout, expected_per_layout)
    assert result.layouts.count() == 5
    assert result.uncovered.filter("id = 5").count() == 3000


def test_replaces_nothing_without_known_phones(spark, pseudonyms, tmp_path):
    cells_df = melt({"t": create_text_df(spark, ["912 345 678"])})
    empty_phones_df = create_df(spark, "phone string")
    result = scrub_by_learned_layouts(
        empty_phones_df, cells_df, [], pseudonyms, str(tmp_path)
    )
    assert result.cells.collect() == [
        ("t", "text", 0, 0, 0, "912 345 678", "912 345 678")
    ]


def test_numeric_phone_detection_matches_brute_force_for_both_stores(
    spark, folder, model
):
    values_by_field = defaultdict(set)
    for key in model.columns():
        values_by_field["database", *key] = {
            value for value in model.values(*key) if type(value) is int
        }
    for line in model.rows("collection_dump"):
        for path, _, _, value in bf.leaves(bf.parse_document(line["body"]) or {}):
            if type(value) is int and -(2**63) <= value < 2**63:
                values_by_field["documents", line["collection_name"], path].add(value)
    known_suffixes = set(map(last_nine, get_phone_values(model))) - {None}
    expected = []
    for field in filter(values_by_field.get, values_by_field):
        values = list(map(str, values_by_field[field]))
        sample_size = len(bf.sample(values))
        hits = sum(map(bf.votes_phone, bf.sample(values)))
        n_known = sum(last_nine(value) in known_suffixes for value in values)
        has_majority = 2 * hits > sample_size
        stats = len(values), sample_size, hits, has_majority, n_known
        expected.append((*field, *stats, has_majority and 2 * n_known > len(values)))
    assert_same_rows(detect_numeric_phones(spark, folder), expected)


def test_confirms_only_fields_with_majority_of_known_phones(spark):
    body = """{"a": [351912345678, 912345679, 900000000], "half": [912345678, 900000000], "z": -0,
        "no": [912345678.0, 912345678e0, "912345678", true, 9223372036854775808]}"""
    numbers_df = numeric_phones.extract_document_numbers(
        create_df(spark, LINES_SCHEMA, (1, "c", body))
    )
    phones_df = create_df(
        spark, "phone string", ("+351 912 345 678",), ("912-345-679",), ("0",)
    )
    with Scratch(spark) as scratch:
        classified_df = numeric_phones.classify_numeric_fields(
            numbers_df, phones_df, scratch
        )
        assert_same_rows(
            classified_df.drop("table_name"),
            [
                ("a[]", 3, 3, 3, True, 2, True),
                ("half[]", 2, 2, 2, True, 1, False),
                ("z", 1, 1, 0, False, 0, False),
            ],
        )
        assert numeric_phones.build_phone_policy(classified_df).rules == {
            ("c", "a[]"): AS_PHONE
        }
