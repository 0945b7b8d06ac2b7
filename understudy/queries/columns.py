"""Pseudonymize and normalize individual columns."""

from pyspark.sql import DataFrame, SparkSession

from understudy.functions import segments, values
from understudy.functions.characters import DIGIT, replace_matches, trim
from understudy.functions.patterns import EMAIL, NAME, PHONE
from understudy.functions.pseudonyms import Pseudonymizer
from understudy.jobs.mapping_store import MappingStore
from understudy.jobs.releases import write_releases
from understudy.operators.cells import COLUMN_KEY, melt_with_plan
from understudy.operators.frames import repartition_small_input, summarize
from understudy.operators.rewriting import Anonymizer
from understudy.plans.treatments import (
    AS_EMAIL,
    AS_NAME,
    AS_PHONE,
    Plan,
    ColumnTreatment,
)
from understudy.queries.helpdesk import (
    CONTACT_TREATMENTS,
    KEY_COLUMNS,
    HelpDeskDataset,
    secret,
)


def pseudonymize_names(spark: SparkSession, folder: str) -> DataFrame:
    """Replace each contact's name with a deterministic pseudonym, leaving blanks unchanged."""
    data = HelpDeskDataset(spark, folder)
    return _pseudonymize_contact_column(data, "pessoa", NAME, data.pseudonyms)


def pseudonymize_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Replace each contact's email with a valid synthetic one; values without an @ are unchanged."""
    return _pseudonymize_contact_column(
        HelpDeskDataset(spark, folder), "mail", EMAIL, Pseudonymizer(secret())
    )


def pseudonymize_phones(spark: SparkSession, folder: str) -> DataFrame:
    """Replace each contact's phone number with a format-preserving pseudonym."""
    data = HelpDeskDataset(spark, folder)
    return _pseudonymize_contact_column(
        data, "telefone", PHONE, Pseudonymizer(secret())
    ).selectExpr(
        "id",
        "replaced",
        f"{replace_matches('new_value', DIGIT, '9')} AS layout",
        "new_value",
    )


def normalize_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Remove spaces from contact emails, and lowercase and strip accents from the local part."""
    contacts = HelpDeskDataset(spark, folder).table("contacts")
    return contacts.selectExpr(
        "*", f"{values.normalize_email('mail')} AS normalized"
    ).selectExpr("id", "normalized", "normalized IS DISTINCT FROM mail AS changed")


def pseudonymize_phone_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a unique pseudonym to each phone join key in contacts and legacy records."""
    cells = HelpDeskDataset(spark, folder).cells(
        {"contacts": ["telefone"], "legacy_records": ["field3"]}
    )
    phone_keys = summarize(
        cells.filter(values.has_phone_length("value", digit="0-9")),
        [f"{trim('value')} AS original"],
        contact_rows="count_if(table_name = 'contacts')",
        legacy_rows="count_if(table_name = 'legacy_records')",
    )
    pseudonym = Pseudonymizer(secret()).phone_key("original")
    return repartition_small_input(phone_keys).selectExpr(
        "*", f"{pseudonym} AS pseudonym"
    )


def anonymize_column(spark: SparkSession, folder: str) -> DataFrame:
    """Anonymize three PII columns per cell: replace single values, scrub lists and free text."""
    data = HelpDeskDataset(spark, folder)
    plan = Plan(
        [
            ("projects", "collaborator_emails", ColumnTreatment(EMAIL, is_text=True)),
            ("projects", "owner_nombre", AS_NAME),
            ("contacts", "telefone", AS_PHONE),
        ]
    )
    first_pass = Anonymizer(data.pseudonyms, data.finder, second_pass=False)
    return first_pass.cells(
        melt_with_plan(data.tables(plan.columns()), plan, KEY_COLUMNS), KEY_COLUMNS
    ).selectExpr(
        *COLUMN_KEY,
        "id",
        "route",
        f"{segments.masked('segments')} AS masked",
        "new_value",
    )


def pseudonym_mapping_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Store a pseudonym mapping for contacts, upsert the legacy records and return the result."""
    data = HelpDeskDataset(spark, folder)
    legacy_treatments = {"field1": AS_NAME, "field2": AS_EMAIL, "field3": AS_PHONE}
    mapping = MappingStore(spark, data.output("mapping"))
    mapping.merge_load(1, data.table("contacts"), CONTACT_TREATMENTS, data.pseudonyms)
    mapping.merge_load(
        2, data.table("legacy_records"), legacy_treatments, data.pseudonyms
    )
    return mapping.read()


def unlinkable_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Write ticket extracts for two recipients, with pseudonyms that cannot be linked across them."""
    data = HelpDeskDataset(spark, folder)
    treatments = {"requester_nome": AS_NAME, "requester_correio": AS_EMAIL}
    release_columns = [*treatments, "status"]
    n_replaced = values.replaced_count(
        {name: treatment.pii_type for name, treatment in treatments.items()}
    )
    tickets = data.keyed(
        "support_tickets", *release_columns, f"{n_replaced} AS n_replaced"
    )
    recipients = {
        name: Anonymizer(
            Pseudonymizer(f"{secret()}/recipient/{name}", data.lexicon.name_words())
        )
        for name in ("a", "b")
    }
    return write_releases(
        tickets, release_columns, treatments, recipients, data.output("releases")
    )


def _pseudonymize_contact_column(
    data: HelpDeskDataset, column: str, pii_type: str, pseudonymizer: Pseudonymizer
) -> DataFrame:
    return data.keyed(
        "contacts",
        f"{values.is_replaceable(pii_type, column)} IS TRUE AS replaced",
        f"{pseudonymizer.cell(pii_type, column)} AS new_value",
    )
