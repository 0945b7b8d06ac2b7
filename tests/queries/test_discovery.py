import json
from collections import Counter, defaultdict
from itertools import permutations

from tests.support import brute_force as bf
from tests.support.samples import assert_same_rows
from understudy.queries import discovery
from understudy.queries.helpdesk import DATABASE_TABLES, TEXT_COLUMNS


def test_sample_selects_distinct_values_with_lowest_hashes(spark, folder, model):
    expected = [
        (*key, rank, value)
        for key in model.string_columns()
        for rank, value in enumerate(bf.sample(model.values(*key)), start=1)
    ]
    assert_same_rows(discovery.sample_columns(spark, folder), expected)


def test_list_columns_reports_types_and_null_counts(spark, folder, model):
    expected = [
        (
            table,
            column,
            model.schema(table).names.index(column) + 1,
            *map(
                model.declared.get((table, column), {}).get, ("data_type", "max_length")
            ),
            len(model.values(table, column)),
            len(model.rows(table)) - len(model.values(table, column)),
        )
        for table, column in model.columns()
    ]
    assert_same_rows(discovery.list_columns(spark, folder), expected)


def test_preview_returns_full_rows_with_lowest_ids(spark, folder, model):
    preview_rows = sorted(discovery.preview_tables(spark, folder).collect())
    for table in DATABASE_TABLES:
        rows = [row for row in preview_rows if row.table_name == table]
        lowest_ids = sorted(model.values(table, "id"))[:5]
        assert [(row.row_no, row.id) for row in rows] == list(
            enumerate(lowest_ids, start=1)
        )
        source_rows = [
            row | {"created_at": None}
            for row in model.rows(table)
            if row["id"] in lowest_ids
        ]
        assert all(
            json.loads(row.row_json) | {"created_at": None} in source_rows
            for row in rows
        )


def test_value_overlap_equals_set_intersections(spark, folder, model):
    value_sets = {
        ".".join(key): set(map(bf.fold, model.values(*key))) - {""}
        for key in model.string_columns()
    }
    expected = [
        (a, b, len(value_sets[a]), n_shared, n_shared / len(value_sets[a]))
        for a, b in permutations(value_sets, 2)
        if (n_shared := len(value_sets[a] & value_sets[b]))
    ]
    assert_same_rows(discovery.column_value_overlap(spark, folder), expected)


def test_length_quantiles_are_exact(spark, folder, model):
    expected = []
    for key in model.string_columns():
        if lengths := sorted(map(len, model.values(*key))):
            quantiles = [
                lengths[-(-len(lengths) * percent // 100) - 1]
                for percent in (50, 90, 99)
            ]
            expected.append((*key, len(lengths), lengths[-1], *quantiles))
    assert_same_rows(discovery.approx_length_quantiles(spark, folder), expected)


def test_distinct_estimates_are_within_five_percent(spark, folder, model):
    values = defaultdict(list)
    for (table, column), (pii_type, _) in model.plan.items():
        for scope in (table, "*") if pii_type else ():
            values[scope, pii_type] += model.values(table, column)
    rows = discovery.approx_pii_statistics(spark, folder).collect()
    assert_same_rows(
        [row[:3] for row in rows], [(*key, len(v)) for key, v in values.items()]
    )
    for row in rows:
        exact_count = len(set(values[row[:2]]))
        assert abs(row.distinct_estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_reports_all_frequent_emails_and_excludes_rare_ones(spark, folder, model):
    descriptions = model.values("support_tickets", "description")
    mentions = Counter(
        address
        for text in descriptions
        for address in bf.find_matches(bf.EMAIL_PATTERN, text)
    )
    total = mentions.total()
    frequent_df = discovery.approx_frequent_originals(spark, folder)
    reported = {row.address: row for row in frequent_df.collect()}
    assert {address for address, n in mentions.items() if n >= 0.005 * total} <= set(
        reported
    )
    for address, row in reported.items():
        assert row.total == total
        assert mentions[address] >= 0.0025 * total
        assert abs(row.mentions_estimate - mentions[address]) <= 0.0025 * total


def test_text_pii_rate_is_exact_for_small_columns_and_approximate_for_large(
    spark, folder, model
):
    rows = discovery.estimate_text_pii_share(spark, folder).collect()
    assert len(rows) == sum(map(len, TEXT_COLUMNS.values()))
    for row in rows:
        values = model.values(row.table_name, row.column_name)
        pii_rate = sum(
            bool(bf.spans(bf.split(value, model.stages))) for value in values
        ) / len(values)
        assert (row.cells, row.sampled) == (len(values), min(len(values), 10_000))
        assert abs(row.share_estimate - pii_rate) <= (
            1e-9 if row.sampled == row.cells else 0.03
        )
