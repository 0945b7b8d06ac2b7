from collections import Counter, defaultdict
from datetime import datetime

from tests.support import brute_force as bf
from tests.support.samples import assert_same_rows
from understudy.queries import reports
from understudy.queries.helpdesk import TEXT_COLUMNS


def test_mapping_has_one_row_per_original(spark, folder, model):
    expected = [
        (*key, len(cells), len({cell.table for cell in cells}), model.new.of(*key))
        for key, cells in model.replaced.items()
    ]
    assert_same_rows(reports.pseudonym_mapping(spark, folder), expected)


def test_statistics_count_distinct_originals(spark, folder, model):
    expected = []
    for pii_type in ("name", "email", "phone"):
        groups = [
            cells for (kind, _), cells in model.replaced.items() if kind == pii_type
        ]
        n_whole_cell = sum(
            any(cell.route == "replaced" for cell in cells) for cells in groups
        )
        expected.append(
            (
                pii_type,
                len(groups),
                n_whole_cell,
                len(groups) - n_whole_cell,
                sum(map(len, groups)),
            )
        )
    assert_same_rows(reports.pii_statistics(spark, folder), expected)


def test_samples_earliest_mappings_per_pii_type(spark, folder, model):
    first_seen = {
        key: min(filter(None, (cell.row["created_at"] for cell in cells)), default=None)
        for key, cells in model.replaced.items()
    }
    ordered = sorted(first_seen, key=lambda key: (first_seen[key] or datetime.max, key))
    expected = [
        (pii_type, rank, key[1], first_seen[key], model.new.of(*key))
        for pii_type, size in [("name", 5), ("email", 3), ("phone", 3)]
        for rank, key in enumerate(
            [key for key in ordered if key[0] == pii_type][:size], start=1
        )
    ]
    assert_same_rows(reports.sample_mappings(spark, folder), expected)


def test_report_aggregates_both_passes(spark, folder, model):
    flags_by_key = defaultdict(list)
    for cell in model.cells:
        second_pass = cell.route in (None, "kept") and bool(bf.spans(cell.parts))
        flags = (
            bool(cell.route),
            second_pass,
            model.new.text(cell.parts) != cell.value,
        )
        if cell.is_treated:
            for key in [(cell.table, cell.column), (cell.table, "*"), ("*", "*")]:
                flags_by_key[key].append(flags)
    expected = [
        (*key, *map(sum, zip(*flags, strict=True)))
        for key, flags in flags_by_key.items()
    ]
    assert_same_rows(reports.run_report(spark, folder), expected)


def test_footprint_counts_rows_and_mentions(spark, folder, model):
    counters = [
        Counter(bf.fold(value) for value in model.values(*key) if "@" in value)
        for key in [
            ("contacts", "mail"),
            ("support_tickets", "requester_correio"),
            ("reviews", "reviewer_contact"),
        ]
    ]
    emails_per_cell = [
        [email.lower() for email in bf.find_matches(bf.EMAIL_PATTERN, text)]
        for table, columns in TEXT_COLUMNS.items()
        for column in columns
        for text in model.values(table, column)
    ]
    counters.append(Counter(email for emails in emails_per_cell for email in emails))
    counters.append(
        Counter(email for emails in emails_per_cell for email in set(emails))
    )
    expected = [
        (email, *(counter[email] for counter in counters)) for email in counters[0]
    ]
    assert_same_rows(reports.pii_footprint(spark, folder), expected)
