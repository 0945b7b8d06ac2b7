from collections import Counter, defaultdict

import pytest

from tests.support import brute_force as bf
from tests.support.samples import assert_same_rows
from tests.support.stated_rules import STOP_WORDS
from understudy.queries import prose


def split_column(
    model, stages, table="support_tickets", column="description", key="id"
):
    return [(row[key], bf.split(row[column], stages)) for row in model.rows(table)]


def scrubbed(model, parts):
    return len(bf.spans(parts)), bf.masked(parts), model.new.text(parts)


@pytest.mark.parametrize(
    "query, stage",
    [
        (prose.scrub_text_emails, 0),
        (prose.scrub_text_phones, 1),
        (prose.scrub_text_known_names, 2),
        (prose.scrub_text_new_names, 3),
    ],
)
def test_scrubs_text_with_single_stage(spark, folder, model, query, stage):
    tickets = split_column(model, [model.stages[stage]])
    assert_same_rows(
        query(spark, folder), [(key, *scrubbed(model, p)) for key, p in tickets]
    )


def test_span_offsets_use_code_points(spark, folder, model):
    expected = [
        (key, start, end, span.pii_type, span.stage, span.text)
        for key, parts in split_column(model, model.stages)
        for start, end, span in bf.locate_spans(parts)
    ]
    assert_same_rows(prose.extract_pii_spans(spark, folder), expected)


def test_scrubs_text_with_all_stages(spark, folder, model):
    expected = [
        (
            key,
            *(
                len(bf.spans(parts, pii_type))
                for pii_type in ("email", "phone", "name")
            ),
            *scrubbed(model, parts)[1:],
        )
        for key, parts in split_column(model, model.stages)
    ]
    assert_same_rows(prose.scrub_text(spark, folder), expected)


def test_returns_only_changed_reviews(spark, folder, model):
    reviews = split_column(model, model.stages, "reviews", "review_text")
    expected = [
        (key, *scrubbed(model, parts)) for key, parts in reviews if bf.spans(parts)
    ]
    assert_same_rows(prose.changed_text_rows(spark, folder), expected)


def test_skips_candidates_without_known_given_name(spark, folder, model):
    expected = []
    for key, parts in split_column(model, [bf.NEW_NAME_STAGE], "projects", "notes"):
        n_persons, *texts = scrubbed(model, model.only_persons(parts))
        expected.append((key, n_persons, len(bf.spans(parts)) - n_persons, *texts))
    assert_same_rows(prose.scrub_text_entities(spark, folder), expected)


def test_masks_extended_pii_patterns(spark, folder, model):
    pii_types = ("email", "card", "ip", "phone")
    expected = [
        (
            table,
            key,
            *(len(bf.spans(parts, pii_type)) for pii_type in pii_types),
            bf.masked(parts),
        )
        for table, *columns in [
            ("support_tickets", "description"),
            ("documents", "text", "doc_id"),
        ]
        for key, parts in split_column(model, bf.EXTENDED_STAGES, table, *columns)
    ]
    assert_same_rows(prose.extra_pii_patterns(spark, folder), expected)


def test_scrubs_full_archive_text(spark, folder, model):
    stages = [bf.EMAIL_STAGE, bf.PHONE_STAGE, bf.NEW_NAME_STAGE]
    expected = [
        (
            table,
            row[key],
            row.get("turn"),
            *scrubbed(model, bf.split(row[text_column], stages)),
        )
        for table, key, text_column in [
            ("documents", "doc_id", "text"),
            ("pages", "page_id", "html"),
            ("conversations", "conv_id", "text"),
        ]
        for row in model.rows(table)
    ]
    assert_same_rows(prose.scrub_text_archives(spark, folder), expected)


def test_rejects_candidates_starting_with_stop_word(spark, folder, model):
    descriptions = model.values("support_tickets", "description")
    counts = Counter(
        phrase
        for text in descriptions
        for phrase in bf.find_matches(bf.CAPITALIZED_RUN_PATTERN, text)
    )
    expected = [
        (phrase, n, bf.words(phrase)[0] in STOP_WORDS) for phrase, n in counts.items()
    ]
    assert_same_rows(prose.common_word_filter(spark, folder), expected)


def test_ranks_new_names_by_ticket_count(spark, folder, model):
    ticket_ids = defaultdict(list)
    for key, parts in split_column(model, model.stages):
        for span in bf.spans(parts):
            if span.stage == "new_name":
                ticket_ids[span.text].append(key)
    top_names = sorted(
        ticket_ids, key=lambda name: (-len(set(ticket_ids[name])), name)
    )[:100]
    expected = [
        (
            rank,
            name,
            len(set(ticket_ids[name])),
            len(ticket_ids[name]),
            model.mentions_person(name),
        )
        for rank, name in enumerate(top_names, start=1)
    ]
    assert_same_rows(prose.frequent_prose_names(spark, folder), expected)


def test_case_variants_use_known_name_pseudonym(spark, folder, model):
    known_names = model.stages[2][2].phrases
    canonical = {
        bf.simple_lower(name): name for name in sorted(known_names, reverse=True)
    }
    matcher = bf.PhraseMatcher(canonical)
    stage = ("known_name", "name", lambda text: matcher(bf.simple_lower(text)))
    expected = []
    for key, parts in split_column(model, [stage]):
        case_variants = [s for s in bf.spans(parts) if s.text not in known_names]
        normalized = {
            s: s._replace(text=canonical[bf.simple_lower(s.text)])
            for s in case_variants
        }
        n_spans, *texts = scrubbed(
            model, parts and [normalized.get(part, part) for part in parts]
        )
        expected.append((key, n_spans, len(case_variants), *texts))
    assert any(row[2] for row in expected)
    assert_same_rows(prose.scrub_text_caseless_names(spark, folder), expected)


def test_scrubs_discovered_names_across_all_texts(spark, folder, model):
    cells = [
        (*column, key, parts)
        for column, (_, is_text) in model.plan.items()
        if is_text
        for key, parts in split_column(model, model.stages, *column)
        if parts
    ]
    new_names = {
        span.text for *_, parts in cells for span in parts if span.stage == "new_name"
    }
    stage = (
        "remembered",
        "name",
        bf.PhraseMatcher(new_names | model.stages[2][2].phrases, r"\p{L}"),
    )
    expected = []
    for *location, first_pass in cells:
        parts = [
            p
            for s in first_pass
            for p in ([s] if s.stage else bf.split(s.text, [stage]))
        ]
        n_spans, *texts = scrubbed(model, parts)
        expected.append(
            (*location, n_spans, sum(p.stage == "remembered" for p in parts), *texts)
        )
    assert any(row[4] for row in expected)
    assert_same_rows(prose.scrub_text_remembered_names(spark, folder), expected)
