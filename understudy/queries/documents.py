"""Anonymize nested documents, both typed and raw JSON."""

from pyspark.sql import DataFrame, SparkSession

from understudy.functions.patterns import EMAIL, NAME, PHONE
from understudy.functions.values import replaced_count
from understudy.jobs import document_store, typed_documents
from understudy.operators import documents
from understudy.operators.nested import StringPaths
from understudy.queries.helpdesk import KEY_COLUMNS, HelpDeskDataset
from understudy.sources.workspace import Scratch, store

_STRUCT_FIELDS = {
    "customer.info.full_name": NAME,
    "customer.info.email": EMAIL,
    "customer.info.telefone": PHONE,
    "metadata.sold_by": NAME,
}
_TEAM_FIELDS = {
    "team[].member_name": NAME,
    "team[].member_email": EMAIL,
    "team[].phones[]": PHONE,
}


def nested_field_paths(spark: SparkSession, folder: str) -> DataFrame:
    """List every field path in each collection, at any depth, with its observed JSON types."""
    return documents.profile_field_paths(
        HelpDeskDataset(spark, folder).table("collection_dump")
    )


def detect_nested_pii(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the PII type of every document field that contains strings."""
    dataset = HelpDeskDataset(spark, folder)
    with Scratch(spark) as scratch:
        parsed = scratch.stage(documents.parse_lines(dataset.table("collection_dump")))
        fields = store(
            documents.classify_fields(parsed, dataset.lexicon), dataset.output("fields")
        )
    return fields.selectExpr(*documents.AS_FIELD_KEY, "sampled", "pii_type", "reason")


def anonymize_document_store(spark: SparkSession, folder: str) -> DataFrame:
    """Anonymize and write all collections; return each processed string, masked and as written."""
    dataset = HelpDeskDataset(spark, folder)
    return document_store.anonymize_document_store(
        dataset.table("collection_dump"),
        dataset.output("collections"),
        dataset.settings,
        keep_review=True,
    ).review()


def anonymize_typed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Anonymize auto-detected PII fields and write the orders; return each processed string."""
    dataset = HelpDeskDataset(spark, folder)
    orders = dataset.table("order_docs")
    output_path = dataset.output("order_docs")
    processed_fields = typed_documents.anonymize_typed_documents(
        orders, "order_docs", output_path, dataset.settings, KEY_COLUMNS
    )
    output_values = StringPaths(orders.schema).values(
        spark.read.parquet(output_path), processed_fields, KEY_COLUMNS
    )
    return output_values.withColumnRenamed("value", "new_value")


def anonymize_nested_structs(spark: SparkSession, folder: str) -> DataFrame:
    """Write the orders with customer and seller pseudonymized; return one flat row per order."""
    # A pseudonym is replaceable if and only if its original is, so counting on the output is valid.
    return _pseudonymize_order_fields(
        HelpDeskDataset(spark, folder), _STRUCT_FIELDS
    ).selectExpr(
        "id",
        "customer IS NOT NULL AS has_customer",
        "customer.info IS NOT NULL AS has_info",
        "metadata IS NOT NULL AS has_metadata",
        *_STRUCT_FIELDS,
        "customer.tier",
        f"{replaced_count(_STRUCT_FIELDS)} AS n_replaced",
    )


def anonymize_nested_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Write the orders with their teams pseudonymized; return one row per team member."""
    field_count_expr = replaced_count({"member_name": NAME, "member_email": EMAIL})
    phone_count_expr = (
        f"aggregate(phones, 0, (n, phone) -> n + {replaced_count({'phone': PHONE})})"
    )
    return (
        _pseudonymize_order_fields(HelpDeskDataset(spark, folder), _TEAM_FIELDS)
        .selectExpr("id", "team IS NULL AS no_team", "team")
        .selectExpr("id", "no_team", "posexplode_outer(team) AS (pos, member)")
        .selectExpr(
            "id",
            "coalesce(pos, -1) AS pos",
            """CASE WHEN no_team THEN 'null_team'
                    WHEN pos IS NULL THEN 'empty_team'
                    WHEN member IS NULL THEN 'null_member'
                    ELSE 'member' END AS shape""",
            *(
                "member.member_name",
                "member.member_email",
                "member.phones",
                "member.duty",
            ),
            "array_size(member.phones) AS n_phones",
        )
        .selectExpr(
            "*", f"{field_count_expr} + coalesce({phone_count_expr}, 0) AS n_replaced"
        )
    )


def scrub_nested_text(spark: SparkSession, folder: str) -> DataFrame:
    """Write the orders with their free-text fields scrubbed; return each scrubbed string."""
    dataset = HelpDeskDataset(spark, folder)
    name_paths = [
        path
        for path, pii_type in (_STRUCT_FIELDS | _TEAM_FIELDS).items()
        if pii_type == NAME
    ]
    return typed_documents.scrub_prose_fields(
        dataset.table("order_docs"),
        KEY_COLUMNS,
        name_paths,
        dataset.pseudonyms,
        dataset.output("order_docs"),
    )


def _pseudonymize_order_fields(
    dataset: HelpDeskDataset, pii_types: dict[str, str]
) -> DataFrame:
    return typed_documents.replace_fields(
        dataset.table("order_docs"),
        pii_types,
        dataset.pseudonyms,
        dataset.output("order_docs"),
    )
