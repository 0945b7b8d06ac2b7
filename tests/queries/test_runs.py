import re
from collections import Counter, defaultdict

from tests.support import brute_force as bf
from tests.support.samples import assert_same_rows
from tests.support.stated_rules import DATABASE_TABLES
from understudy.queries import runs


def group_by_column(cells):
    grouped = defaultdict(list)
    for cell in cells:
        grouped[cell.table, cell.column].append(cell)
    return grouped


def summarize_cells_with_spans(model, cells):
    return [
        (
            *cell.place,
            len(bf.spans(cell.parts)),
            bf.masked(cell.parts),
            model.new.text(cell.parts),
        )
        for cell in cells
        if bf.spans(cell.parts)
    ]


def test_anonymizes_database_with_both_passes(spark, folder, model):
    expected = [
        (*cell.place, bf.masked(cell.parts), model.new.text(cell.parts))
        for cell in model.cells
        if cell.is_treated
    ]
    assert_same_rows(runs.anonymize_database(spark, folder), expected)


def test_resumed_run_processes_remaining_tables(spark, folder, model):
    changed = [cell for cell in model.cells if model.new.text(cell.parts) != cell.value]
    counts = Counter(
        table for table, _ in {(cell.table, id(cell.row)) for cell in changed}
    )
    expected = [
        (
            table,
            1 if table in ("contacts", "employees") else 2,
            len(model.rows(table)),
            counts[table],
        )
        for table in DATABASE_TABLES
    ]
    assert_same_rows(runs.anonymize_database_resume(spark, folder), expected)


def test_structured_pass_only(spark, folder, model):
    plan = {key: rule for key, rule in model.plan.items() if rule[0]}
    expected = [
        (
            *key,
            plan[key][0],
            len(cells),
            *(
                sum(c.route == route for c in cells)
                for route in ("replaced", "scrubbed", "kept")
            ),
            len({model.new.text(cell.parts) for cell in cells}),
        )
        for key, cells in group_by_column(model.run(plan, second_pass=False)).items()
    ]
    assert_same_rows(runs.anonymize_structured(spark, folder), expected)


def test_free_text_pass_only(spark, folder, model):
    plan = {key: (None, True) for key, (_, is_text) in model.plan.items() if is_text}
    expected = summarize_cells_with_spans(model, model.run(plan, names_from=model.plan))
    assert_same_rows(runs.anonymize_free_text(spark, folder), expected)


def test_thorough_run_applies_extended_patterns_to_all_columns(spark, folder, model):
    plan = {key: (pii_type, True) for key, (pii_type, _) in model.plan.items()}
    expected = summarize_cells_with_spans(
        model, model.run(plan, patterns=bf.EXTENDED_STAGES)
    )
    assert_same_rows(runs.anonymize_database_thorough(spark, folder), expected)


def test_policy_overrides_detection(spark, folder, model):
    policy = {
        ("legacy_records", "field5"): ("name", False),
        ("legacy_records", "middle_name"): ("name", False),
        ("legacy_records", "field4"): ("email", False),
        ("legacy_records", "hotel"): (None, False),
        ("legacy_records", "city"): (None, False),
        ("support_tickets", "ticket_subject"): (None, True),
    }
    plan = model.plan | policy
    cells = group_by_column(model.run(plan))
    expected = [
        (
            *key,
            pii_type or ("free_text" if is_text else "keep"),
            "policy" if key in policy else "detection",
            len(cells[key]),
            sum(model.new.text(cell.parts) != cell.value for cell in cells[key]),
        )
        for key, (pii_type, is_text) in plan.items()
    ]
    assert_same_rows(runs.apply_policy(spark, folder), expected)


def test_pseudonyms_are_consistent_across_stores(spark, folder, model):
    document_cells = bf.group_cells_by_original(model.document_cells)
    expected = [
        (
            *key,
            len(cells),
            len(document_cells[key]),
            model.new.of(*key),
            model.new.of(*key),
        )
        for key, cells in model.replaced.items()
        if key in document_cells
    ]
    assert_same_rows(runs.anonymize_both_stores(spark, folder), expected)


def test_flat_and_nested_tables_share_known_names(spark, folder, model):
    strings = defaultdict(list)
    for table in (*DATABASE_TABLES, "order_docs"):
        for row in model.rows(table):
            for path, pointer, key, value in bf.leaves(row):
                if isinstance(value, str):
                    strings[table, path, key].append((row["id"], pointer, value))
    values = {
        field: [value for *_, value in entries] for field, entries in strings.items()
    }
    plan = {
        field: model.plan.get(field[:2])
        or (model.classify(field[2], field_values)[0], max(map(len, field_values)) > 50)
        for field, field_values in values.items()
    }
    stages = bf.build_stages(
        v for field in plan if plan[field][0] == "name" for v in values[field]
    )
    expected = [
        (field[0], key, pointer, bf.masked(parts), model.new.text(parts))
        for field, rule in plan.items()
        for key, pointer, value in strings[field]
        if any(rule) and (parts := bf.route_and_split_cell(value, *rule, stages)[1])
    ]
    assert_same_rows(runs.anonymize_mixed_database(spark, folder), expected)


def test_lifelike_pseudonyms_have_valid_format_and_length(spark, folder, model):
    rows = runs.anonymize_lifelike(spark, folder).collect()
    assert_same_rows(
        [row[:3] for row in rows], [(*k, len(v)) for k, v in model.replaced.items()]
    )
    pseudonym_counts = Counter((row.pii_type, row.pseudonym) for row in rows)
    given = model.listed("given", "pt_PT")
    family = model.listed("family", "pt_PT")
    for pii_type, original, _, pseudonym, collides in rows:
        assert pseudonym != original and collides == (
            pseudonym_counts[pii_type, pseudonym] > 1
        )
        if pii_type == "phone":
            assert re.sub("[0-9]", "9", pseudonym) == re.sub(r"\d", "9", original)
            assert pseudonym.startswith(re.match(r"\+351|00351|\+55|\+1|", original)[0])
            continue
        assert len(pseudonym) <= 40 and not collides
        if pii_type == "email":
            assert re.fullmatch(
                r"[a-z]+\.[a-z]+[0-9]{0,6}@example\.(com|org|net)", pseudonym
            )
        else:
            first, *middle, last = pseudonym.split(" ")
            assert first in given and last in family and len(middle) <= 2
            assert set(middle) <= given | family


def test_numeric_phone_pseudonyms_are_consistent_with_string_form(spark, folder, model):
    numbers = [
        ("legacy_records", r["id"], r["order_number"])
        for r in model.rows("legacy_records")
    ]
    numbers += [
        (
            "contactos",
            line["line_id"],
            (bf.parse_document(line["body"]) or {}).get("telefone"),
        )
        for line in model.rows("collection_dump")
        if line["collection_name"] == "contactos"
    ]
    expected = [
        (*location, len(str(abs(n))), abs(n) >= 10**7, model.new.cell("phone", str(n)))
        for *location, n in numbers
        if type(n) is int and -(2**63) <= n < 2**63
    ]
    rows = runs.pseudonymize_numeric_phones(spark, folder).collect()
    assert_same_rows([(*row[:4], row.text_value) for row in rows], expected)
    for row in rows:
        assert len(str(row.new_value)) == len(row.text_value)
        is_bigint = (
            str(int(row.text_value)) == row.text_value
            and abs(int(row.text_value)) < 2**63
        )
        assert (str(row.new_value) == row.text_value) == is_bigint
