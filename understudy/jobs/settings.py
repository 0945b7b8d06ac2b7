"""Configuration shared by all anonymization jobs."""

from dataclasses import asdict, dataclass, field, replace
from enum import Enum
from functools import cached_property

from pyspark.sql import DataFrame

from understudy.concurrency import run_concurrently
from understudy.functions.lifelike import COUNTRY_CODES, RealisticPseudonymizer
from understudy.functions.patterns import BASIC_RULES, EXTENDED_RULES, PHONE, LayoutRule
from understudy.functions.pseudonyms import Pseudonymizer
from understudy.learning.pretrained import (
    ModelLoader,
    ModelSpanFinder,
    PersonSpanFinder,
    detect_plan_with_model,
    model_vote,
)
from understudy.operators.cells import all_string_columns
from understudy.operators.detection import NameVote, detect_plan, lexicon_vote
from understudy.operators.json_columns import (
    JsonColumns,
    get_declared_json_columns,
    detect_json_columns,
    get_planned_json_columns,
    expand_json_columns,
)
from understudy.operators.numeric_phones import (
    extract_table_numbers,
    with_numeric_phones,
)
from understudy.operators.phone_layouts import STAGE, phones_on_file
from understudy.operators.prose import SpanFinder, get_known_names
from understudy.operators.rewriting import Anonymizer
from understudy.operators.variants import classify_variants, has_variants
from understudy.plans.policy import Policy
from understudy.plans.rules import DEFAULT_RULES, DetectionRules
from understudy.plans.treatments import KEEP, Plan, ColumnTreatment
from understudy.sources.database import TEXT, Database
from understudy.sources.lexicon import DEFAULT_LOCALE, Lexicon

SECRET_VARIABLE = "UNDERSTUDY_SECRET"


class Passes(Enum):
    """Which passes to run: classified columns, free text in TEXT columns, or both."""

    STRUCTURED = "structured"
    FREE_TEXT = "free-text"
    BOTH = "both"

    def part_of(self, plan: Plan) -> Plan:
        """Return the subset of the plan that the selected passes execute."""
        if self is Passes.STRUCTURED:
            return plan.classified()
        return plan.prose() if self is Passes.FREE_TEXT else plan


@dataclass(frozen=True)
class Settings:
    """Run configuration. Identical settings produce identical pseudonyms across jobs.

    Attributes:
        secret: key used to derive pseudonyms. Anyone who has it can test guesses of the
            original values.
        lexicon: names used to detect people and to generate pseudonyms.
        locale: lexicon locale used for pseudonyms.
        rules: column classification rules.
        policy: manual rules that override the detected classes.
        passes: which passes to run.
        extended_patterns: whether to also scan free text for accented email addresses, card
            numbers, IP addresses and international phone formats.
        all_columns_as_text: whether the free-text pass covers every string column, so that it also
            catches a phone number in an address column or a name in a subject line.
        entity_model: pretrained NER model that casts the name votes and detects additional names.
        name_length: number of words in a generated name. Defaults to enough to make collisions rare.
        ignore_case: whether known names are matched case-insensitively in free text.
        max_length: if set, pseudonyms look realistic, and names and addresses are limited to this
            many characters. A few original values may then collide on the same pseudonym.
        country_codes: country codes preserved in realistic phone numbers.
        extended_json: whether documents use Extended JSON, which wraps numbers, dates and IDs in
            strings, e.g. ``{"$numberLong": "5"}``. Wrapped values are left unchanged.
        most_field_names: if set, objects at a JSON or VARIANT path with more distinct keys than
            this are treated as maps keyed by data. Their keys are classified and replaced like a
            column. By default, all keys are preserved.
        phone_layouts: additional phone formats to match in free text, e.g. ``(99) 9999-9999``.
        numeric_phones: whether to replace integer fields whose values are mostly known phone
            numbers, regardless of field name or nesting depth. The fields remain numeric.
        json_columns: whether to detect JSON documents in string columns and process them per path.
            Columns declared ``json`` or ``jsonb`` are processed this way regardless.
    """

    secret: str = field(repr=False)
    lexicon: Lexicon = field(repr=False)
    locale: str = DEFAULT_LOCALE
    rules: DetectionRules = DEFAULT_RULES
    policy: Policy = field(default_factory=Policy)
    passes: Passes = Passes.BOTH
    extended_patterns: bool = False
    all_columns_as_text: bool = False
    entity_model: ModelLoader | None = None
    name_length: int | None = None
    ignore_case: bool = False
    max_length: int | None = None
    country_codes: tuple[str, ...] = COUNTRY_CODES
    extended_json: bool = False
    most_field_names: int | None = None
    phone_layouts: tuple[str, ...] = ()
    numeric_phones: bool = False
    json_columns: bool = False

    @cached_property
    def pseudonyms(self) -> Pseudonymizer:
        """The pseudonymizer for the configured secret, lexicon and locale."""
        words = self.lexicon.name_words(self.locale, self.name_length)
        if self.max_length is None:
            return Pseudonymizer(self.secret, words)
        return RealisticPseudonymizer(
            self.secret, words, self.max_length, self.country_codes
        )

    @property
    def identity(self) -> dict:
        """All settings that affect the output, excluding the secret. Used to validate a restart."""
        return {
            **self.pseudonyms.identity,
            "set of rules": asdict(self.rules),
            "policy": sorted(
                [*key, str(rule)] for key, rule in self.policy.rules.items()
            ),
            "regard for case": self.ignore_case or self.policy.ignore_case,
            "kind of JSON": self.extended_json,
            "choice of passes": self.passes.value,
            "choice of patterns": self.extended_patterns,
            "choice of text columns": self.all_columns_as_text,
            "set of phone layouts": self.phone_layouts or None,
            "limit on field names": self.most_field_names,
            "search for numeric phones": self.numeric_phones or None,
            "search for JSON columns": self.json_columns or None,
            "use of an entity model": self.entity_model is not None,
        }

    @property
    def name_vote(self) -> NameVote:
        """The name detector for sampled values: the entity model if set, otherwise the lexicon."""
        if self.entity_model is None:
            return lexicon_vote(self.lexicon)
        return model_vote(self.entity_model, self.rules)

    def finder(
        self,
        known_names: DataFrame | None,
        model_finder_cls: type[SpanFinder] = ModelSpanFinder,
    ) -> SpanFinder:
        """Build a span finder from the configured patterns and model and the given known names."""
        patterns = EXTENDED_RULES if self.extended_patterns else BASIC_RULES
        if self.phone_layouts:
            *other_rules, builtin_phone_rule = patterns
            patterns = (
                *other_rules,
                LayoutRule(STAGE, PHONE, self.phone_layouts),
                builtin_phone_rule,
            )
        ignore_case = self.ignore_case or self.policy.ignore_case
        if self.entity_model is None:
            return SpanFinder(known_names, patterns, ignore_case=ignore_case)
        return model_finder_cls(self.entity_model, known_names, patterns, ignore_case)

    def plan(self, database: Database) -> Plan:
        """Classify the database's columns and apply the policy overrides."""
        self.policy.check(database.tables)
        json_columns = self._json_columns(database)
        typed_plan, variant_plan = run_concurrently(
            database.spark,
            lambda: self._typed_plan(database),
            lambda: self._variant_plan(database, json_columns),
        )
        detected = expand_json_columns(Plan([*typed_plan, *variant_plan]), json_columns)
        if self.numeric_phones:
            numbers = extract_table_numbers(
                database.tables, self.most_field_names, json_columns
            )
            known_phones = phones_on_file(database.tables, self.policy.apply(detected))
            detected = with_numeric_phones(detected, numbers, known_phones, self.rules)
        return self.policy.apply(detected)

    def anonymizer(self, database: Database, plan: Plan) -> Anonymizer:
        """Build an anonymizer whose known names come from all of the database's name columns."""
        if not self.passes.part_of(plan).columns(lambda treatment: treatment.is_text):
            return self.anonymizer_knowing(None)
        return self.anonymizer_knowing(get_known_names(database.tables, plan))

    def anonymizer_knowing(self, known_names: DataFrame | None) -> Anonymizer:
        """Build an anonymizer that also matches the given names in free text."""
        run_text_pass = self.passes is not Passes.STRUCTURED
        return Anonymizer(self.pseudonyms, self.finder(known_names), run_text_pass)

    def document_anonymizer(self, known_names: DataFrame) -> Anonymizer:
        """Build a JSON document anonymizer, where only the entity model detects unknown names."""
        run_text_pass = self.passes is not Passes.STRUCTURED
        return Anonymizer(
            self.pseudonyms, self.finder(known_names, PersonSpanFinder), run_text_pass
        )

    def _typed_plan(self, database: Database) -> Plan:
        if self.all_columns_as_text:
            columns = all_string_columns(database.tables).items()
            database = replace(
                database, declared={(t, c): TEXT for t, cols in columns for c in cols}
            )
        if self.entity_model is None:
            return detect_plan(database, self.lexicon, self.rules)
        return detect_plan_with_model(database, self.entity_model, self.rules)

    def _json_columns(self, database: Database) -> JsonColumns:
        """Return the JSON columns that are declared, detected or referenced by a policy path.

        Columns that the policy treats as a single value are excluded.
        """
        policy_plan = self.policy.apply(Plan())
        columns = get_declared_json_columns(database) | get_planned_json_columns(
            database.tables, policy_plan
        )
        if self.json_columns:
            columns |= detect_json_columns(database.tables)
        return frozenset(key for key in columns if policy_plan.treatment(*key) == KEEP)

    def _variant_plan(self, database: Database, json_columns: JsonColumns) -> Plan:
        if not has_variants(database.tables, json_columns):
            return Plan()
        classes = classify_variants(
            database, self.name_vote, self.rules, self.most_field_names, json_columns
        )
        return Plan(
            (
                *row[:2],
                ColumnTreatment(row.pii_type, row.is_text or self.all_columns_as_text),
            )
            for row in classes.collect()
        )
