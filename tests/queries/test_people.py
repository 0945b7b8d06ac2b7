import re
from collections import Counter, defaultdict
from datetime import datetime
from itertools import count

import pytest

from tests.support import brute_force as bf
from tests.support.samples import assert_same_rows
from understudy.queries import people, runs


@pytest.fixture(scope="module")
def sharers(model):
    """Map each email and phone to its contact IDs, excluding widely shared placeholders."""
    contact_ids = defaultdict(list)
    for row in model.rows("contacts"):
        if "@" in (row["mail"] or ""):
            contact_ids[bf.fold(row["mail"])].append(row["id"])
        if len(digits := re.sub("[^0-9]", "", row["telefone"] or "")) >= 9:
            contact_ids[digits[-9:]].append(row["id"])
    return {
        identifier: ids for identifier, ids in contact_ids.items() if len(ids) <= 10
    }


@pytest.fixture(scope="module")
def person_of(model, sharers):
    edges = [(ids[0], other) for ids in sharers.values() for other in ids]
    return {key: key for key in model.values("contacts", "id")} | bf.lowest_reachable(
        edges
    )


def test_links_contacts_transitively(spark, folder, person_of):
    cluster_sizes = Counter(person_of.values())
    expected = [
        (key, person, cluster_sizes[person]) for key, person in person_of.items()
    ]
    assert_same_rows(people.link_person_records(spark, folder), expected)


def test_person_pseudonym_is_consistent_across_tickets(
    spark, folder, model, sharers, person_of
):
    person_by_email = {
        email: person_of[ids[0]] for email, ids in sharers.items() if "@" in email
    }
    tickets = [
        (row, person_by_email.get(bf.fold(row["requester_correio"] or "")))
        for row in model.rows("support_tickets")
    ]
    totals = Counter(person for _, person in tickets)
    expected = [
        (
            (row["id"], None, None, model.new.cell("name", row["requester_nome"]))
            if person is None
            else (
                row["id"],
                person,
                totals[person],
                model.new.of("name", person, domain="person"),
            )
        )
        for row, person in tickets
    ]
    assert_same_rows(people.pseudonymize_by_person(spark, folder), expected)


def test_misspelled_names_match_pairwise_comparison(spark, folder, model):
    contact_names, requester_names = (
        Counter(name for name in map(bf.fold, model.values(*key)) if len(name) >= 8)
        for key in [("contacts", "pessoa"), ("support_tickets", "requester_nome")]
    )
    expected = [
        (variant, name, n)
        for variant, n in requester_names.items()
        if variant not in contact_names
        for name in contact_names
        if bf.is_within_one_edit(variant, name)
    ]
    assert_same_rows(people.match_misspelled_names(spark, folder), expected)


def test_expands_lexicon_until_convergence(spark, folder, model):
    columns = [
        ("contacts", "pessoa"),
        ("reviews", "reviewer"),
        ("support_tickets", "requester_nome"),
    ]
    names = [
        bf.words(v)
        for key in columns
        for v in model.values(*key)
        if bf.has_name_shape(v)
    ]
    pairs = {(("given", words[0]), ("family", words[-1])) for words in names}
    edges = pairs | {pair[::-1] for pair in pairs}
    known = {
        (kind, word) for kind in ("given", "family") for word in model.listed(kind)
    }
    expected = []
    for iteration in count(1):
        support = Counter(
            src for src, dst in edges if src not in known and dst in known
        )
        added = {word: n for word, n in support.items() if n >= 2}
        if not added:
            break
        known |= set(added)
        expected += [(*word, iteration, n) for word, n in added.items()]
    assert_same_rows(people.grow_name_lexicon(spark, folder), expected)


def test_anonymizes_only_inactive_persons(spark, folder, model, sharers, person_of):
    def is_recent(row):
        return row["created_at"] is None or row["created_at"] >= datetime(2025, 1, 1)

    def get_lookup_key(span):
        digits = re.sub("[^0-9]", "", span.text)[-9:]
        return span.pii_type, digits if span.pii_type == "phone" else bf.fold(span.text)

    persons_by_key = defaultdict(set)
    for identifier, ids in sharers.items():
        persons_by_key["email" if "@" in identifier else "phone", identifier].add(
            person_of[ids[0]]
        )
    for row in model.rows("contacts"):
        persons_by_key["name", bf.fold(row["pessoa"] or "")].add(person_of[row["id"]])
    active = {person_of[key] for key in model.values("contacts", "id", is_recent)}
    for email in model.values("support_tickets", "requester_correio", is_recent):
        active |= persons_by_key.get(("email", bf.fold(email)), set())
    expired = {key for key, persons in persons_by_key.items() if not persons & active}

    expected = []
    for cell in model.cells:
        parts = [
            p if get_lookup_key(p) in expired else bf.Segment(None, None, p.text)
            for p in cell.parts
        ]
        if spans := bf.spans(parts):
            expected.append(
                (*cell.place, len(spans), bf.masked(parts), model.new.text(parts))
            )
    assert 0 < len(expected) < sum(bool(bf.spans(cell.parts)) for cell in model.cells)
    assert_same_rows(runs.anonymize_inactive_persons(spark, folder), expected)
