from collections import defaultdict

from tests.support import brute_force as bf
from tests.support.samples import assert_same_rows
from understudy.queries import documents

JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def n_replaced(cells):
    return sum(bool(bf.get_replaceable_original(*cell)) for cell in cells)


def test_field_paths_are_counted_by_type(spark, folder, model):
    line_ids_by_field = defaultdict(list)
    for line in model.rows("collection_dump"):
        for path, _, _, value in bf.leaves(bf.parse_document(line["body"]) or {}):
            line_ids_by_field[
                line["collection_name"], path, JSON_TYPES[type(value)]
            ].append(line["line_id"])
    expected = [
        (*key, len(ids), len(set(ids))) for key, ids in line_ids_by_field.items()
    ]
    assert_same_rows(documents.nested_field_paths(spark, folder), expected)


def test_fields_are_classified_by_leaf_key_and_values(spark, folder, model):
    expected = [
        (
            *field,
            len(bf.sample(string[3] for string in strings)),
            *model.document_classes[field],
        )
        for field, strings in model.document_strings.items()
    ]
    assert_same_rows(documents.detect_nested_pii(spark, folder), expected)


def test_document_strings_are_anonymized_like_table_cells(spark, folder, model):
    expected = [
        (
            c.row["line_id"],
            c.column,
            c.table,
            bf.masked(c.parts),
            model.new.text(c.parts),
        )
        for c in model.document_cells
        if c.is_treated
    ]
    assert_same_rows(documents.anonymize_document_store(spark, folder), expected)


def test_struct_fields_are_replaced_and_null_parents_are_preserved(
    spark, folder, model
):
    expected = []
    for order in model.rows("order_docs"):
        customer = order["customer"] or {}
        metadata = order["metadata"] or {}
        info = customer.get("info") or {}
        cells = [
            ("name", info.get("full_name")),
            ("email", info.get("email")),
            ("phone", info.get("telefone")),
            ("name", metadata.get("sold_by")),
        ]
        not_null_flags = map(bool, (customer, info, metadata))
        anonymized = [model.new.cell(*cell) for cell in cells]
        expected.append(
            (
                order["id"],
                *not_null_flags,
                *anonymized,
                customer.get("tier"),
                n_replaced(cells),
            )
        )
    assert_same_rows(documents.anonymize_nested_structs(spark, folder), expected)


def test_array_elements_are_replaced_in_place(spark, folder, model):
    def get_expected_fields(member):
        if member is None:
            return None, None, None, None, None, 0
        cells = [("name", member["member_name"]), ("email", member["member_email"])]
        phones = member["phones"] and [
            model.new.cell("phone", p) for p in member["phones"]
        ]
        return (
            *(model.new.cell(*cell) for cell in cells),
            phones,
            member["duty"],
            None if phones is None else len(phones),
            n_replaced(cells + [("phone", phone) for phone in member["phones"] or []]),
        )

    expected = []
    for order in model.rows("order_docs"):
        if not order["team"]:
            shape = "null_team" if order["team"] is None else "empty_team"
            expected.append((order["id"], -1, shape, *get_expected_fields(None)))
        for position, member in enumerate(order["team"] or []):
            shape = "member" if member else "null_member"
            expected.append(
                (order["id"], position, shape, *get_expected_fields(member))
            )
    assert_same_rows(documents.anonymize_nested_arrays(spark, folder), expected)


def test_every_path_with_a_long_string_is_scrubbed(spark, folder, model):
    strings = [
        (order["id"], path, pointer, value)
        for order in model.rows("order_docs")
        for path, pointer, _, value in bf.leaves(order)
        if isinstance(value, str)
    ]
    name_paths = {"customer.info.full_name", "team[].member_name", "metadata.sold_by"}
    stages = bf.build_stages(
        value for _, path, _, value in strings if path in name_paths
    )
    free_text_paths = {path for _, path, _, value in strings if len(value) > 50}
    expected = [
        (
            order_id,
            pointer,
            len(bf.spans(parts)),
            bf.masked(parts),
            model.new.text(parts),
        )
        for order_id, path, pointer, value in strings
        if path in free_text_paths and (parts := bf.split(value, stages))
    ]
    assert_same_rows(documents.scrub_nested_text(spark, folder), expected)


def test_typed_documents_are_classified_and_anonymized_like_tables(
    spark, folder, model
):
    strings = defaultdict(list)
    for order in model.rows("order_docs"):
        for path, pointer, key, value in bf.leaves(order):
            if isinstance(value, str):
                strings[path, key].append((order["id"], pointer, value))
    values_by_field = {
        field: [value for *_, value in leaves] for field, leaves in strings.items()
    }
    plan = {}
    for field, values in values_by_field.items():
        pii_type = model.classify(field[1], values)[0]
        has_pattern = any(
            bf.spans(bf.split(value, [bf.EMAIL_STAGE, bf.PHONE_STAGE]))
            for value in values
        )
        plan[field] = pii_type, max(map(len, values)) > 50 or (
            has_pattern and not pii_type
        )
    stages = bf.build_stages(
        v for field in plan if plan[field][0] == "name" for v in values_by_field[field]
    )
    expected = [
        (
            order_id,
            field[0],
            pointer,
            model.new.text(bf.route_and_split_cell(value, *treatment, stages)[1]),
        )
        for field, treatment in plan.items()
        for order_id, pointer, value in strings[field]
        if any(treatment)
    ]
    assert plan["team[].phones[]", "phones"][0] == "phone"
    assert_same_rows(documents.anonymize_typed_documents(spark, folder), expected)
