from collections import Counter, defaultdict

from tests.support import brute_force as bf
from tests.support.samples import assert_same_rows
from understudy.queries import audits
from understudy.queries.helpdesk import DATABASE_TABLES

TYPES = ("name", "email", "phone")


def test_leak_audit_counts_originals_left_in_plaintext(spark, folder, model):
    terms = {
        (pii_type, term)
        for pii_type, text in model.replaced
        if len(term := bf.fold(text)) >= 8
    }
    matcher = bf.PhraseMatcher(term for _, term in terms)
    leaked = defaultdict(set)
    for cell in model.cells:
        for text in (part.text.lower() for part in cell.parts if not part.pii_type):
            matches = {text[start:end] for start, end in matcher.everywhere(text)}
            for pii_type, term in terms & {
                (pii_type, term) for pii_type in TYPES for term in matches
            }:
                leaked[*cell.place, pii_type].add(term)
    expected = [(*key, len(matches)) for key, matches in leaked.items()]
    assert_same_rows(audits.leak_audit(spark, folder), expected)


def test_missed_pii_cells_reports_unreplaced_emails_and_phones(spark, folder, model):
    unreplaced = defaultdict(list)
    for cell in model.cells:
        if not bf.spans(cell.parts):
            parts = bf.split(cell.value, [bf.EMAIL_STAGE, bf.PHONE_STAGE])
            unreplaced[cell.table, cell.column].append(
                {part.pii_type for part in parts}
            )
    expected = [
        (
            *key,
            treatment[0],
            len(unreplaced[key]),
            *(sum(t in types for types in unreplaced[key]) for t in TYPES[1:]),
        )
        for key, treatment in model.plan.items()
    ]
    assert_same_rows(audits.missed_pii_cells(spark, folder), expected)


def test_collisions_are_counted_per_pii_type(spark, folder, model):
    expected = []
    for pii_type in TYPES:
        originals = {
            text for replaced_type, text in model.replaced if replaced_type == pii_type
        }
        pseudonym_counts = Counter(model.new.of(pii_type, text) for text in originals)
        n_colliding = sum(n for n in pseudonym_counts.values() if n > 1)
        expected.append(
            (
                pii_type,
                len(originals),
                len(pseudonym_counts),
                n_colliding,
                0,
                len(originals & set(pseudonym_counts)),
            )
        )
    assert_same_rows(audits.pseudonym_collision_audit(spark, folder), expected)


def test_requester_pseudonyms_are_consistent_across_columns_and_free_text(
    spark, folder, model
):
    expected = []
    for row in model.rows("support_tickets"):
        parts = bf.split(row["description"], model.stages)
        for pii_type, column in [
            ("name", "requester_nome"),
            ("email", "requester_correio"),
        ]:
            original = bf.get_replaceable_original(pii_type, row[column])
            if mentions := sum(
                span.text == original for span in bf.spans(parts, pii_type)
            ):
                pseudonym = model.new.of(pii_type, original)
                expected.append(
                    (row["id"], pii_type, mentions, pseudonym, pseudonym, True)
                )
    assert_same_rows(audits.text_column_consistency(spark, folder), expected)


def test_before_after_diff_flags_only_anonymized_columns(spark, folder, model):
    changed = {
        cell[:2] for cell in model.cells if model.new.text(cell.parts) != cell.value
    }
    expected = []
    for key in model.columns():
        n_rows = len(model.rows(key[0]))
        n_null = n_rows - len(model.values(*key))
        expected.append(
            (*key, n_rows, n_rows, n_null, n_null, True, key not in changed)
        )
    assert_same_rows(audits.before_after_diff(spark, folder), expected)


def test_validation_counts_duplicate_keys_and_max_length_violations(
    spark, folder, model
):
    violations_before = Counter()
    violations_after = Counter()
    for cell in model.cells:
        max_length = model.declared.get(cell[:2], {}).get("max_length")
        if max_length is not None:
            violations_before[cell.table] += len(cell.value) > max_length
            violations_after[cell.table] += len(model.new.text(cell.parts)) > max_length
    expected = []
    for table in DATABASE_TABLES:
        rows_by_id = defaultdict(list)
        for row in model.rows(table):
            rows_by_id[row["id"]].append(tuple(row.values()))
        n_duplicate_keys = sum(len(rows) > 1 for rows in rows_by_id.values())
        conflict_sizes = [
            len(rows) for rows in rows_by_id.values() if len(set(rows)) > 1
        ]
        key_stats = (
            n_duplicate_keys,
            len(conflict_sizes),
            sum(conflict_sizes),
            not conflict_sizes,
        )
        expected.append(
            (
                table,
                len(model.rows(table)),
                *key_stats,
                violations_before[table],
                violations_after[table],
            )
        )
    assert_same_rows(audits.validate_before_write(spark, folder), expected)
