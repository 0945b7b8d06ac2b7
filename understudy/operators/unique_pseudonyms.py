"""Assign each original value a unique, realistic pseudonym using iterative candidate joins.

Each original has an unbounded candidate sequence derived from the secret. In each iteration, every
unassigned original generates its next batch of candidates. An anti join removes those already
reserved, and when several originals share a first choice, only one is assigned it. At most half of
the name space is ever used, so most originals are assigned in the first iteration. The batch size
grows as fewer originals remain, so even the last available pseudonym is found in a few iterations.

Only counts are collected to the driver, and the result is independent of row order and partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from understudy.functions.characters import DIGIT, has_match, replace_matches
from understudy.functions.expressions import Sql, let, string_array
from understudy.functions.lifelike import (
    PSEUDONYM_EMAIL_PATTERN,
    COUNTRY_CODES,
    RealisticPseudonymizer,
)
from understudy.functions.patterns import EMAIL, NAME, PHONE
from understudy.functions.pseudonyms import NameWords, pick_word
from understudy.functions.values import ROW_PII_TYPE
from understudy.operators.frames import repartition_small_input, summarize, union_all
from understudy.operators.reports import ORIGINAL_KEY
from understudy.sources.workspace import Scratch

_PSEUDONYM_KEY = ["pii_type", "pseudonym"]
_GROWTH_FACTOR = 4
_MIN_CANDIDATES = 10_000


class PseudonymsExhaustedError(RuntimeError):
    """Raised when a format has too few available pseudonyms to give each original a unique one."""


class CandidateGenerator(RealisticPseudonymizer):
    """Generates the candidate pseudonym for each row's ``attempt``.

    For emails and phones, attempt 0 yields the default pseudonym. A name consists of one given name
    followed by as many family names as are needed to cover ``n_names`` people.
    """

    def __init__(
        self,
        secret: str,
        name_words: NameWords,
        n_names: int,
        max_length: int = 40,
        country_codes: Sequence[str] = COUNTRY_CODES,
    ):
        super().__init__(secret, name_words, max_length, country_codes)
        self._given = name_words.given
        self._family = name_words.family
        self.n_words = 2
        while len(self._given) * len(self._family) ** (self.n_words - 1) < 2 * n_names:
            if len(self._family) == 1:
                raise PseudonymsExhaustedError(
                    f"one family name is too few for {n_names} people"
                )
            self.n_words += 1

    def digest(self, domain: str, value: Sql) -> Sql:
        return super().digest(
            domain, f"concat(IF(attempt = 0, '', attempt || ':'), {value})"
        )

    def name(self, original: Sql, domain: str = NAME) -> Sql:
        word = f"IF(_i = 1, {pick_word('_i', self._given)}, {pick_word('_i', self._family)})"
        full_name = (
            f"concat_ws(' ', transform(sequence(1, {self.n_words}), _i -> {word}))"
        )
        return let("_seed", self.digest(domain, original), full_name)


def assign_unique(
    originals: DataFrame,
    reserved: DataFrame,
    generator: CandidateGenerator,
    scratch: Scratch,
) -> DataFrame:
    """Return the originals, each with a unique ``pseudonym`` that is not already reserved.

    Args:
        originals: distinct ``pii_type`` and ``original`` pairs.
        reserved: ``pii_type`` and ``pseudonym`` for the pseudonyms in use and for all real values,
            including these originals. It is read in every iteration, so it should be materialized.
        scratch: stages intermediate results; the returned DataFrame reads from it.
    """
    pending, n_pending = scratch.stage_measured(originals.select(ORIGINAL_KEY))
    _check_capacity(pending, reserved, generator)
    max_candidates = max(2 * reserved.count(), _MIN_CANDIDATES)
    assigned = [pending.selectExpr("*", "string(NULL) AS pseudonym").limit(0)]
    offset, n_attempts = 0, 1
    while n_pending:
        attempts = (
            f"explode(sequence({offset}L, {offset + n_attempts - 1}L)) AS attempt"
        )
        pseudonym = f"{generator.pseudonym(ROW_PII_TYPE, 'original')} AS pseudonym"
        candidates = repartition_small_input(pending).selectExpr("*", attempts)
        candidates = scratch.stage(candidates.selectExpr("*", pseudonym))
        result, n_remaining = scratch.stage_measured(
            pending.join(
                _resolve_collisions(candidates, reserved, n_attempts),
                ORIGINAL_KEY,
                "left",
            ),
            "count_if(pseudonym IS NULL)",
        )
        assigned.append(result.filter("pseudonym IS NOT NULL"))
        reserved = reserved.unionByName(assigned[-1].select(_PSEUDONYM_KEY))
        pending = result.filter("pseudonym IS NULL").drop("pseudonym")
        # Phone numbers without a country code may have used up the last pseudonyms that have one.
        if n_remaining == n_pending:
            _check_capacity(pending, reserved, generator)
        offset = offset + n_attempts
        n_pending = n_remaining
        n_attempts = min(
            _GROWTH_FACTOR * n_attempts, max_candidates // max(n_remaining, 1)
        )
    return union_all(assigned)


def _resolve_collisions(
    candidates: DataFrame, reserved: DataFrame, n_attempts: int
) -> DataFrame:
    # A small candidate set is broadcast, so the reserved values are scanned without a shuffle.
    conflicts = reserved.join(candidates, _PSEUDONYM_KEY, "left_semi")
    available = candidates.join(conflicts, _PSEUDONYM_KEY, "left_anti")
    if n_attempts > 1:
        available = summarize(
            available, ORIGINAL_KEY, pseudonym="min_by(pseudonym, attempt)"
        )
    return summarize(available, _PSEUDONYM_KEY, original="min(original)")


def _check_capacity(
    pending: DataFrame, reserved: DataFrame, generator: CandidateGenerator
) -> None:
    """Raise if any pseudonym format lacks capacity for its pending originals.

    A phone's format is its country code and layout; all emails share one format. Names always have
    enough capacity and are not checked.
    """

    def extract_formats(
        df: DataFrame, code: Sql, digit_pattern: str, is_email: Sql
    ) -> DataFrame:
        df = df.toDF("pii_type", "value")
        phones = df.filter(f"pii_type = '{PHONE}'").selectExpr(
            "value", f"{code} AS code"
        )
        layout = replace_matches("substr(value, length(code) + 1)", digit_pattern, "9")
        emails = df.filter(f"pii_type = '{EMAIL}' AND {is_email}")
        phones = phones.selectExpr("code", f"{layout} AS layout")
        return phones.union(emails.selectExpr("'@'", "''"))

    codes = f"filter({string_array([*generator.country_codes, ''])}, _code -> startswith(value, _code))"
    required = extract_formats(pending, f"{codes}[0]", DIGIT, "true")
    used = extract_formats(
        reserved.distinct(),
        f"explode({codes})",
        "[0-9]",
        has_match("value", PSEUDONYM_EMAIL_PATTERN),
    )
    combined = required.selectExpr("*", "1 AS is_new").union(used.selectExpr("*", "0"))
    counts = summarize(
        combined, ["code", "layout"], n_new="sum(is_new)", n_values="count(*)"
    )
    capacity = (
        f"IF(code = '@', {generator.n_addresses}, pow(10, regexp_count(layout, '9')))"
    )
    if (
        n_affected := counts.filter(f"n_values > {capacity}")
        .selectExpr("sum(n_new)")
        .first()[0]
    ):
        raise PseudonymsExhaustedError(
            f"{n_affected} originals have a form with too few free stand-ins"
        )
