"""Entity resolution queries: record linkage, fuzzy name matching and lexicon expansion."""

from pyspark.sql import DataFrame, SparkSession

from understudy.operators import persons
from understudy.operators.lexicon_growth import grow_lexicon
from understudy.operators.spelling import find_fuzzy_matches
from understudy.queries.helpdesk import HelpDeskDataset
from understudy.sources.parquet import LEXICON_TABLE
from understudy.sources.workspace import Scratch, store


def link_person_records(spark: SparkSession, folder: str) -> DataFrame:
    """Group contacts by person, linking transitively on shared emails and phone numbers."""
    dataset = HelpDeskDataset(spark, folder)
    with Scratch(spark) as scratch:
        linked_contacts = persons.link_records(
            dataset.table("contacts"), "id", _get_contact_identifiers(dataset), scratch
        )
        return store(linked_contacts, dataset.output("persons"))


def pseudonymize_by_person(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymize tickets with one name per person, so that per-person analysis still works."""
    dataset = HelpDeskDataset(spark, folder)
    tickets = dataset.keyed("support_tickets", "requester_nome", "requester_correio")
    pseudonym_expr = persons.person_pseudonym(
        "person_id", "requester_nome", dataset.pseudonyms
    )
    with Scratch(spark) as scratch:
        identifiers = scratch.stage(_get_contact_identifiers(dataset))
        linked_contacts = persons.link_records(
            dataset.table("contacts"), "id", identifiers, scratch
        )
        attributed_tickets = persons.attribute_rows(
            tickets, "requester_correio", identifiers, linked_contacts, "id", scratch
        )
        pseudonymized = attributed_tickets.selectExpr(
            "id",
            "person_id",
            "person_rows AS person_tickets",
            f"{pseudonym_expr} AS new_name",
        )
        return store(pseudonymized, dataset.output("tickets"))


def match_misspelled_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find requester names one edit from a contact name, which would get a different pseudonym."""
    dataset = HelpDeskDataset(spark, folder)
    requester_names = dataset.cells({"support_tickets": ["requester_nome"]})
    contact_names = dataset.cells({"contacts": ["pessoa"]})
    return find_fuzzy_matches(requester_names, contact_names).withColumnRenamed(
        "n_cells", "tickets"
    )


def grow_name_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """Learn given and family names missing from the lexicon by co-occurrence with known names."""
    dataset = HelpDeskDataset(spark, folder)
    names = dataset.cells(
        {
            "contacts": ["pessoa"],
            "reviews": ["reviewer"],
            "support_tickets": ["requester_nome"],
        }
    )
    with Scratch(spark) as scratch:
        learned_names = grow_lexicon(names, dataset.table(LEXICON_TABLE), scratch)
        return store(learned_names, dataset.output("learned_names"))


def _get_contact_identifiers(dataset: HelpDeskDataset) -> DataFrame:
    return persons.extract_identifiers(
        dataset.table("contacts"), "id", "mail", "telefone"
    )
