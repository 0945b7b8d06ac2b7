"""Pure-Python, row-by-row reference implementation used to verify the Spark jobs."""

import hashlib
import hmac
import json
from collections import defaultdict
from functools import cache, cached_property
from itertools import count
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
import regex
import xxhash

from tests.support.stated_rules import DATABASE_TABLES, DEFAULT_RULES, STOP_WORDS

WORD = r"[\p{L}\p{N}_]"
SPACE = r"\p{White_Space}"
WORD_BOUNDARY = f"(?:(?<={WORD})(?!{WORD})|(?<!{WORD})(?={WORD}))"
EMAIL_PATTERN = (
    rf"{WORD_BOUNDARY}[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{{2,}}{WORD_BOUNDARY}"
)
PHONE_PATTERN = (
    r"(\+\d{1,3}_?)?(\(\d{2,3}\)_?)?(\d{2,3}_?)?\d{3}_?\d{3}_?\d{3}".replace(
        "_", f"[{SPACE}-]"
    )
)
CAPITALIZED_WORD = "[A-ZÁÀÂÃÉÊÍÓÔÕÚÇ][a-záàâãéêíóôõúç]+"
CAPITALIZED_RUN_PATTERN = (
    f"(?<!{WORD}){CAPITALIZED_WORD}({SPACE}+{CAPITALIZED_WORD}){{1,3}}(?!{WORD})"
)

compile_cached = cache(regex.compile)


def trim(value):
    return compile_cached(rf"\A{SPACE}+|{SPACE}+\Z").sub("", value)


def fold(value):
    return trim(value).lower()


def simple_lower(value):
    return "".join(character.lower()[0] for character in value)


def words(value):
    return compile_cached(f"[^{SPACE}]+").findall(value)


def count_capitalized_words(value):
    return sum(bool(compile_cached(r"\p{Lu}").match(word)) for word in words(value))


def has_name_shape(value):
    n_words = len(words(value))
    return (
        3 <= len(value) <= 150
        and 2 <= n_words <= 5
        and 2 * count_capitalized_words(value) >= n_words
    )


def get_replaceable_original(pii_type, value):
    if value is None:
        return None
    if pii_type == "name":
        return value if trim(value) else None
    is_valid = (
        "@" in value if pii_type == "email" else sum(map(str.isdecimal, value)) >= 8
    )
    return trim(value) if is_valid else None


def make_matcher(pattern):
    return lambda text: [
        match.span() for match in compile_cached(pattern).finditer(text)
    ]


def find_matches(pattern, text):
    return [text[start:end] for start, end in make_matcher(pattern)(text or "")]


def new_names(text):
    for start, end in make_matcher(CAPITALIZED_RUN_PATTERN)(text):
        tokens = list(compile_cached(f"[^{SPACE}]+").finditer(text, start, end))
        while tokens and tokens[0].group() in STOP_WORDS:
            tokens.pop(0)
        if len(tokens) >= 2 and end - tokens[0].start() <= 150:
            yield tokens[0].start(), end


class PhraseMatcher:
    """Match phrases at word boundaries by brute force, selecting candidates by first character."""

    def __init__(self, phrases, word=WORD):
        self.word = word
        self.phrases = set(phrases)
        self.lengths = defaultdict(set)
        for phrase in self.phrases:
            self.lengths[phrase[0]].add(len(phrase))

    def everywhere(self, text):
        ends = {end for end, _ in make_matcher(f"(?!{self.word})")(text)}
        for start, _ in make_matcher(f"(?<!{self.word})(?s:.)")(text):
            for length in sorted(self.lengths.get(text[start], ()), reverse=True):
                if (
                    start + length in ends
                    and text[start : start + length] in self.phrases
                ):
                    yield start, start + length

    def __call__(self, text):
        last_end = 0
        for start, end in self.everywhere(text):
            if start >= last_end:
                last_end = end
                yield start, end


EMAIL_STAGE = ("email", "email", make_matcher(EMAIL_PATTERN))
PHONE_STAGE = ("phone", "phone", make_matcher(PHONE_PATTERN))
NEW_NAME_STAGE = ("new_name", "name", new_names)


def ip_addresses(text):
    quads = make_matcher(
        rf"{WORD_BOUNDARY}[0-9]{{1,3}}(\.[0-9]{{1,3}}){{3}}{WORD_BOUNDARY}"
    )(text)
    return [
        (start, end)
        for start, end in quads
        if max(map(int, text[start:end].split("."))) < 256
    ]


FOREIGN_PHONE_PATTERN = r"\+1 \(\d{3}\) \d{3}-\d{4}|(\+55 \d{2}|\(\d{2}\)) \d{5}-\d{4}"
EXTENDED_STAGES = [
    ("email", "email", make_matcher(EMAIL_PATTERN.replace("A-Za-z", r"\p{L}", 1))),
    (
        "card",
        "card",
        make_matcher(f"{WORD_BOUNDARY}[0-9]{{4}}([ -]?[0-9]{{4}}){{3}}{WORD_BOUNDARY}"),
    ),
    ("ip", "ip", ip_addresses),
    (
        "foreign_phone",
        "phone",
        make_matcher(FOREIGN_PHONE_PATTERN.replace(r"\d", "[0-9]")),
    ),
    PHONE_STAGE,
]


def build_known_name_stage(values):
    names = {trim(value) for value in values if value}
    return (
        "known_name",
        "name",
        PhraseMatcher(n for n in names if n[:1].isalpha() and n[-1].isalpha()),
    )


def build_stages(names=(), patterns=(EMAIL_STAGE, PHONE_STAGE)):
    return [*patterns, build_known_name_stage(names), NEW_NAME_STAGE]


class Segment(NamedTuple):
    stage: str | None
    pii_type: str | None
    text: str


def split(text, stages):
    """Split text into PII spans and unmatched segments. Return None for null input."""
    if text is None:
        return None
    if not stages:
        return [Segment(None, None, text)]
    (stage, pii_type, matcher), parts, offset = stages[0], [], 0
    for start, end in matcher(text):
        parts += [
            *split(text[offset:start], stages[1:]),
            Segment(stage, pii_type, text[start:end]),
        ]
        offset = end
    return parts + split(text[offset:], stages[1:])


def spans(parts, pii_type=None):
    return [
        part
        for part in parts or []
        if part.pii_type and pii_type in (None, part.pii_type)
    ]


def locate_spans(parts):
    offset = 0
    for part in parts or []:
        if part.pii_type:
            yield offset, offset + len(part.text), part
        offset += len(part.text)


def masked(parts):
    return parts and "".join(
        f"[{p.pii_type.upper()}]" if p.pii_type else p.text for p in parts
    )


def route_and_split_cell(value, pii_type, is_text, stages, second_pass=True):
    """Return the cell's route (scrubbed, replaced, kept or None) and its text segments."""
    route = None
    if pii_type:
        if is_text and (
            len(value) > 100
            or len(spans(split(value, [EMAIL_STAGE, PHONE_STAGE]))) >= 2
        ):
            return "scrubbed", split(value, stages)
        if get_replaceable_original(pii_type, value) is not None:
            return "replaced", [
                Segment("cell", pii_type, get_replaceable_original(pii_type, value))
            ]
        route = "kept"
        value = trim(value) if pii_type == "phone" else value
    return route, split(value, stages if is_text and second_pass else [])


def keyword_hits(column_name, rules=DEFAULT_RULES):
    groups = (
        rules.email_keywords,
        rules.phone_keywords,
        rules.name_keywords,
        rules.veto_keywords,
    )
    tokens = [word.lower() for word in find_matches(r"\p{Lu}*\p{Ll}*", column_name)]
    target = tokens if rules.whole_words else column_name.lower()
    return [
        any(keyword in target for keyword in keywords.split()) for keywords in groups
    ]


def sample(values, size=100):
    distinct = {value for value in values if value is not None}
    return sorted(distinct, key=lambda value: hashlib.sha256(value.encode()).digest())[
        :size
    ]


def votes_email(value):
    return bool(compile_cached(EMAIL_PATTERN).match(value))


def votes_phone(value):
    return "@" not in value and bool(compile_cached(PHONE_PATTERN).search(value))


def is_within_one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = len(commonprefix([a, b]))
    return a[i + 1 :] == b[i + 1 :] or a[i + 1 :] == b[i:] or a[i:] == b[i + 1 :]


def lowest_reachable(edges):
    """Map each node to the minimum node in its connected component."""
    neighbours, component_ids = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids


def parse_document(body):
    try:
        document = json.loads(body, parse_constant=int)
    except (TypeError, ValueError):
        return None
    return document if isinstance(document, dict) else None


def leaves(node, path=None, pointer="", key=None):
    """Yield ``(path, JSON pointer, last key, value)`` for each leaf of a nested document."""
    if isinstance(node, dict):
        for name, child in node.items():
            escaped_name = name.replace("~", "~0").replace("/", "~1")
            child_path = name if path is None else f"{path}.{name}"
            yield from leaves(child, child_path, f"{pointer}/{escaped_name}", name)
    elif isinstance(node, list):
        for i, child in enumerate(node):
            yield from leaves(child, f"{path}[]", f"{pointer}/{i}", key)
    else:
        yield path, pointer, key, node


class Pseudonyms:
    """Pin the pseudonym algorithm so previously anonymized data still joins with new data."""

    def __init__(self, secret, given=(), family=(), layout=(2, 3)):
        self.key = hashlib.pbkdf2_hmac(
            "sha256", secret.encode(), b"pseudonym key", 50_000
        )
        self.places = [sorted(given)] * layout[0] + [sorted(family)] * layout[1]

    def of(self, pii_type, original, domain=None):
        pii_type = pii_type if pii_type in ("name", "email", "ip") else "phone"
        message = f"{domain or pii_type}:{original}".encode()
        digest = hmac.new(self.key, message, "sha256").hexdigest()

        def choose(i, choices):
            hasher = xxhash.xxh64(
                i.to_bytes(4, "little"), xxhash.xxh64_intdigest(digest, 42)
            )
            return choices[int.from_bytes(hasher.digest(), signed=True) % len(choices)]

        if pii_type == "email":
            return f"user.{digest[:28]}@example.com"
        if pii_type == "name":
            return " ".join(
                choose(i, choices) for i, choices in enumerate(self.places, start=1)
            )
        if pii_type == "ip":
            return ".".join(str(choose(i, range(256))) for i in range(1, 5))
        indices = count(1)
        return "".join(
            choose(next(indices), "0123456789") if c.isdecimal() else c
            for c in original
        )

    def text(self, parts):
        return parts and "".join(
            self.of(kind, text) if kind else text for _, kind, text in parts
        )

    def cell(self, pii_type, value):
        return (
            None
            if value is None
            else self.text(route_and_split_cell(value, pii_type, False, [])[1])
        )


class Cell(NamedTuple):
    table: str
    column: str
    row: dict
    value: str
    is_treated: bool
    route: str | None
    parts: list

    @property
    def place(self):
        return self.table, self.column, self.row["id"]


class Model:
    """In-memory reference model of a help-desk dataset."""

    def __init__(self, folder, secret):
        self.folder = folder
        self.rows = cache(
            lambda table: pq.read_table(f"{folder}/{table}.parquet").to_pylist()
        )
        self.schema = cache(
            lambda table: pq.ParquetDataset(f"{folder}/{table}.parquet").schema
        )
        self.given_names = self.listed("given")
        self.new = self.pseudonyms(secret)

    def listed(self, kind, locale=None):
        entries = self.rows("name_lexicon")
        return {
            e["word"]
            for e in entries
            if e["kind"] == kind and locale in (None, e["locale"])
        }

    def pseudonyms(self, secret):
        return Pseudonyms(
            secret, self.listed("given", "pt_PT"), self.listed("family", "pt_PT")
        )

    def values(self, table, column, keep=bool):
        return [
            row[column]
            for row in self.rows(table)
            if row[column] is not None and keep(row)
        ]

    def columns(self, tables=DATABASE_TABLES):
        return [
            (table, column) for table in tables for column in self.schema(table).names
        ]

    def is_string(self, table, column):
        return self.schema(table).field(column).type in (pa.string(), pa.large_string())

    def string_columns(self, tables=DATABASE_TABLES):
        return [key for key in self.columns(tables) if self.is_string(*key)]

    @cached_property
    def declared(self):
        catalog = [
            row
            for row in self.rows("column_catalog")
            if row["table_schema"] == "public"
        ]
        return {(row["table_name"], row["column_name"]): row for row in catalog}

    @cached_property
    def stages(self):
        return build_stages(
            self.values("contacts", "pessoa") + self.values("employees", "full_name")
        )

    def mentions_person(self, value):
        return len(value) <= 150 and not self.given_names.isdisjoint(
            find_matches(r"\p{L}+", value)
        )

    def only_persons(self, parts):
        return parts and [
            part if self.mentions_person(part.text) else Segment(None, None, part.text)
            for part in parts
        ]

    def votes_name(self, value):
        return self.mentions_person(value) or has_name_shape(value)

    def classify(self, column_name, values, rules=DEFAULT_RULES):
        """Return a column's ``(pii_type, reason)`` based on its name and sampled values."""
        email_hit, phone_hit, name_hit, veto_hit = keyword_hits(column_name, rules)
        samples = sample(
            [value for value in values if isinstance(value, str)], rules.sample_size
        )

        def exceeds_threshold(predicate, candidates, percent):
            return 100 * sum(map(predicate, candidates)) > percent * len(candidates)

        has_names = exceeds_threshold(
            self.votes_name, samples[: rules.name_voters], rules.name_percent
        )
        for pii_type, by_keyword, by_content in [
            (
                "email",
                email_hit,
                exceeds_threshold(votes_email, samples, rules.email_percent),
            ),
            (
                "phone",
                phone_hit and not email_hit,
                exceeds_threshold(votes_phone, samples, rules.phone_percent),
            ),
            ("name", name_hit and not veto_hit, has_names and not veto_hit),
        ]:
            if values and (by_keyword or by_content):
                return pii_type, "keyword" if by_keyword else "content"
        return None, None

    @cached_property
    def plan(self):
        """Map each string column to its ``(pii_type, is_text)`` rule."""
        return {
            key: (
                self.classify(key[1], self.values(*key))[0],
                self.declared.get(key, {}).get("data_type") == "text",
            )
            for key in self.string_columns()
        }

    def run(
        self,
        plan,
        second_pass=True,
        names_from=None,
        patterns=(EMAIL_STAGE, PHONE_STAGE),
    ):
        """Route and segment every non-null cell in the plan's columns."""
        name_columns = [
            key for key, rule in (names_from or plan).items() if rule[0] == "name"
        ]
        stages = build_stages(
            (name for key in name_columns for name in self.values(*key)), patterns
        )
        return [
            Cell(
                table,
                column,
                row,
                value,
                any(rule),
                *route_and_split_cell(value, *rule, stages, second_pass),
            )
            for (table, column), rule in plan.items()
            for row in self.rows(table)
            if (value := row[column]) is not None
        ]

    @cached_property
    def cells(self):
        return self.run(self.plan)

    @cached_property
    def replaced(self):
        return group_cells_by_original(self.cells)

    @cached_property
    def document_strings(self):
        """Group string leaves by collection and path, as ``(line, pointer, last key, value)``."""
        strings = defaultdict(list)
        for line in self.rows("collection_dump"):
            for path, pointer, key, value in leaves(parse_document(line["body"]) or {}):
                if isinstance(value, str):
                    strings[line["collection_name"], path].append(
                        (line, pointer, key, value)
                    )
        return strings

    @cached_property
    def document_classes(self):
        return {
            field: self.classify(
                min((s[2] for s in strings), key=len), [s[3] for s in strings]
            )
            for field, strings in self.document_strings.items()
        }

    @cached_property
    def document_cells(self):
        """Route and segment every document string, using its JSON pointer as the column name."""
        strings = self.document_strings
        classes = self.document_classes
        stages = build_stages(
            s[3] for f in strings if classes[f][0] == "name" for s in strings[f]
        )
        plan = {
            f: (classes[f][0], any(len(s[3]) > 50 for s in strings[f])) for f in strings
        }
        return [
            Cell(
                field[0],
                pointer,
                line,
                value,
                any(rule),
                *route_and_split_cell(value, *rule, stages),
            )
            for field, rule in plan.items()
            for line, pointer, _, value in strings[field]
        ]

    def ticket_values(self, row):
        """Return a ticket's pseudonymized PII columns and description, then the masked text."""
        parts = split(row["description"], self.stages)
        return (
            self.new.cell("name", row["requester_nome"]),
            self.new.cell("email", row["requester_correio"]),
            self.new.cell("name", row["assigned_to_person"]),
            self.new.text(parts),
            masked(parts),
        )


def group_cells_by_original(cells):
    """Group cells by ``(pii_type, original)``, listing a cell once per replacement."""
    grouped = defaultdict(list)
    for cell in cells:
        for span in spans(cell.parts):
            grouped[span.pii_type, span.text].append(cell)
    return dict(grouped)
