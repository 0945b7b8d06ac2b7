"""Deterministic pseudonyms, computed as a pure function of a secret and the original value.

Each pseudonym is derived from ``HMAC-SHA256(key, type + ":" + original)``. There is no shared
mapping table, so replacement is stateless and needs no shuffle, and a value gets the same pseudonym
across tables, task retries and streams. The key appears as a literal in the query plan, so it is
derived from the secret with a slow, one-way key derivation function.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from understudy.functions.characters import DIGIT, replace_matches
from understudy.functions.expressions import Sql, let, literal
from understudy.functions.patterns import EMAIL, IP, NAME, PHONE
from understudy.functions.values import (
    PiiType,
    PiiTypeExpr,
    dispatch_by_type,
    canonicalize,
    is_replaceable,
)

# With this many possible names, the collision rate for a billion originals is below 1 in 1,000.
_NAME_SPACE_SIZE = 10**12
_NAME_LENGTHS = range(2, 17)

_SHA256_BLOCK_SIZE = 64
_KEY_ITERATIONS = 50_000
_FEISTEL_ROUNDS = 10

_SEGMENT_TYPE = PiiTypeExpr("_part.pii_type")


@dataclass(frozen=True)
class NameWords:
    """The vocabulary for generated names. Words must not contain whitespace.

    By default, a name has enough words to make collisions rare. A fixed ``length`` allows shorter
    names at the cost of more collisions.
    """

    given: tuple[str, ...]
    family: tuple[str, ...]
    length: int | None = None

    def __post_init__(self) -> None:
        if not self.given or not self.family:
            raise ValueError(
                "inventing names takes at least one given and one family name"
            )
        if self.length not in (None, *_NAME_LENGTHS):
            raise ValueError(
                f"a name has {_NAME_LENGTHS[0]} to {_NAME_LENGTHS[-1]} words"
            )

    def layout(self) -> tuple[int, int]:
        """Return the number of given names and family names in a generated name."""
        for n_words in [self.length] if self.length else _NAME_LENGTHS:
            n_given = n_words // 2
            n_family = n_words - n_words // 2
            if (
                len(self.given) ** n_given * len(self.family) ** n_family
                >= _NAME_SPACE_SIZE
            ):
                break
        return n_given, n_family


class Pseudonymizer:
    """Builds SQL expressions that pseudonymize values using a single secret.

    ``name_words`` may be omitted if no names are replaced. Null inputs produce null.
    """

    def __init__(self, secret: str, name_words: NameWords | None = None):
        if not secret:
            raise ValueError("the secret must not be empty")
        key = hashlib.pbkdf2_hmac(
            "sha256", secret.encode(), b"pseudonym key", _KEY_ITERATIONS
        )
        self._key = key.ljust(_SHA256_BLOCK_SIZE, b"\0")
        self._name_words = name_words

    @property
    def secret_check(self) -> str:
        """A slow hash of the secret: safe to store, and equal only for equal secrets."""
        return hashlib.sha256(b"secret check" + self._key).hexdigest()

    @property
    def identity(self) -> dict[str, str]:
        """Checksums of all settings that affect pseudonyms, used to detect changes on restart."""
        words_checksum = hashlib.sha256(repr(self._name_words).encode()).hexdigest()
        return {"secret": self.secret_check, "lexicon or locale": words_checksum}

    def digest(self, domain: str, value: Sql) -> Sql:
        """Return the hex-encoded HMAC-SHA256 (RFC 2104) of ``domain:value``."""
        inner_pad = bytes(byte ^ 0x36 for byte in self._key) + f"{domain}:".encode()
        outer_pad = bytes(byte ^ 0x5C for byte in self._key)
        inner_hash = f"sha2(concat({literal(inner_pad)}, binary({value})), 256)"
        return f"sha2(concat({literal(outer_pad)}, unhex({inner_hash})), 256)"

    def fingerprint(self, original: Sql) -> Sql:
        """Return a 128-bit keyed hash that is safe to store and sufficient for distinct counts."""
        return f"left({self.digest('fingerprint', original)}, 32)"

    def name(self, original: Sql, domain: str = NAME) -> Sql:
        """Generate a full name, given names first. Each ``domain`` is seeded independently."""
        if self._name_words is None:
            return "string(raise_error('cannot invent a name without name words'))"
        given = self._name_words.given
        family = self._name_words.family
        n_given, n_family = self._name_words.layout()
        word = (
            f"IF(_i <= {n_given}, {pick_word('_i', given)}, {pick_word('_i', family)})"
        )
        name_expr = f"array_join(transform(sequence(1, {n_given + n_family}), _i -> {word}), ' ')"
        candidate = let("_seed", self.digest(domain, original), name_expr)
        return ensure_different(candidate, original, self._other_name("_drawn"))

    def email(self, original: Sql) -> Sql:
        """Generate an address at a reserved domain. A 112-bit keyed hash avoids collisions."""
        return (
            f"concat('user.', left({self.digest(EMAIL, original)}, 28), '@example.com')"
        )

    def phone(self, original: Sql) -> Sql:
        """Replace each digit with a pseudorandom digit, preserving the format."""
        digit = pick_word("_i", "0123456789")
        token = f"IF(_i = 0, _gap, IF(octet_length(_gap) = 0, {digit}, concat({digit}, _gap)))"
        phone_expr = f"array_join(transform({_digit_separators(original, DIGIT)}, (_gap, _i) -> {token}), '')"
        candidate = let("_seed", self.digest(PHONE, original), phone_expr)
        return ensure_different(candidate, original, replace_digits("_drawn"))

    def phone_number(self, number: Sql, max_value: int = 2**63 - 1) -> Sql:
        """Pseudonymize an integer phone number, returning a string of the same sign and length.

        The result matches ``phone`` applied to the number as a string, so both representations
        agree, unless that would have a leading zero or exceed ``max_value``. In that case a
        fallback is generated within the valid range.
        """
        length = "length(ltrim('-', _number))"
        digest = self.digest("phone_number", "_number")
        min_value = f"CAST(rpad('1', {length}, '0') AS decimal(20))"
        range_size = f"(least({min_value} * 10 - 1, {max_value}) - {min_value} + 1)"
        offset = f"1 + CAST(conv(left({digest}, 16), 16, 10) AS decimal(20)) % ({range_size} - 1)"
        shifted = f"{min_value} + (abs(CAST(_number AS decimal(20))) - {min_value} + {offset}) % {range_size}"
        fallback = (
            f"concat(IF(startswith(_number, '-'), '-', ''), string(bigint({shifted})))"
        )
        is_valid = f"abs(CAST(_text AS decimal(20))) <= {max_value} AND NOT rlike(_text, '^-?0')"
        result = let(
            "_text", self.phone("_number"), f"IF({is_valid}, _text, {fallback})"
        )
        return let("_number", f"string({number})", result)

    def ip_address(self, original: Sql) -> Sql:
        """Generate an IPv4 address from four pseudorandom octets."""
        ip_expr = f"concat_ws('.', transform(sequence(1, 4), _i -> string({draw_int('_i', 256)})))"
        candidate = let("_seed", self.digest(IP, original), ip_expr)
        return ensure_different(
            candidate, original, "IF(_drawn = '192.0.2.1', '192.0.2.2', '192.0.2.1')"
        )

    def phone_key(self, original: Sql) -> Sql:
        """Pseudonymize like ``phone``, but with a collision-free permutation.

        All digits 0-9 except the last go through a Feistel network (Black and Rogaway, 2002) keyed
        by the format and the last digit. The last digit is then shifted by 1 to 9, depending on
        that result, which keeps the mapping invertible and prevents a number mapping to itself.
        """

        def with_seed(message: Sql, body: Sql) -> Sql:
            tweaked_message = f"concat_ws(':', {message}, _layout)"
            return let("_seed", self.digest("phone_key", tweaked_message), body)

        midpoint = "shiftright(length(_state), 1)"
        left = f"left(_state, {midpoint})"
        right = f"substr(_state, {midpoint} + 1)"
        shifted_left = f"transform(split({left}, ''), (_digit, _i) -> {_add('_digit', draw_int('_i', 10))})"
        last_digit = "right(_digits, 1)"
        feistel_round = with_seed(
            f"string(_step), {last_digit}, {right}",
            f"concat_ws('', {right}, {shifted_left})",
        )
        shifted_last = _add(last_digit, f"1 + {draw_int('0', 9)}")
        permuted = f"""aggregate(
            sequence(1, {_FEISTEL_ROUNDS}),
            left(_digits, length(_digits) - 1),
            (_state, _step) -> {feistel_round},
            _state -> {with_seed("'last', _state", f"concat(_state, {shifted_last})")})"""
        formatted = f"""concat_ws('', zip_with(
            split(_layout, '9'),
            split({permuted}, ''),
            (_gap, _new) -> concat_ws('', _gap, _new)))"""
        result = let("_layout", replace_matches(original, "[0-9]", "9"), formatted)
        digits = replace_matches(original, "[^0-9]+", "")
        return let("_digits", digits, f"IF(length(_digits) > 2, {result}, NULL)")

    def pseudonym(self, pii_type: PiiType, original: Sql) -> Sql:
        """Pseudonymize a value according to its PII type. Card numbers are handled like phones."""
        generators = {NAME: self.name, EMAIL: self.email, IP: self.ip_address}
        exprs_by_type = {
            type_name: generate(original) for type_name, generate in generators.items()
        }
        return dispatch_by_type(pii_type, exprs_by_type, otherwise=self.phone(original))

    def cell(self, pii_type: str, value: Sql) -> Sql:
        """Pseudonymize an entire cell of a PII column if it is replaceable; otherwise keep it."""
        replacement = self.pseudonym(pii_type, "_cell")
        result = f"IF({is_replaceable(pii_type, '_cell')}, {replacement}, _cell)"
        return let("_cell", canonicalize(pii_type, value), result)

    def written(self, segments: Sql, pii_type: PiiType = _SEGMENT_TYPE) -> Sql:
        """Return each segment's output: a pseudonym for a PII span, the original for plain text.

        If all spans are known to have the same ``pii_type``, passing it keeps the query plan small.
        """
        replacement = self.pseudonym(pii_type, "_part.original")
        result = f"IF(_part.pii_type IS NULL, _part.original, {replacement})"
        return f"transform({segments}, _part -> {result})"

    def written_number(self, segments: Sql, max_value: int = 2**63 - 1) -> Sql:
        """Like ``written``, but for the single segment of a phone number stored as an integer."""
        replacement = self.phone_number("_part.original", max_value)
        result = f"IF(_part.pii_type IS NULL, _part.original, {replacement})"
        return f"transform({segments}, _part -> {result})"

    def text(self, segments: Sql) -> Sql:
        """Return the text with each span replaced by its pseudonym."""
        return f"array_join({self.written(segments)}, '')"

    def _other_name(self, name: Sql) -> Sql:
        """Return the fallback for a generated name that equals its original."""
        return f"concat_ws(' ', {name}, {literal(self._name_words.family[0])})"


def pick_word(index: Sql, words: Sequence[str]) -> Sql:
    """Select a pseudorandom word, determined by the secret ``_seed`` and ``index``."""
    return f"get(split({literal(' '.join(words))}, ' '), {draw_int(index, len(words))})"


def replace_digits(number: Sql) -> Sql:
    """Increment each digit in the string, modulo 10."""
    return f"translate({number}, '0123456789', '1234567890')"


def draw_int(index: Sql, upper_bound: int) -> Sql:
    """Derive an integer in ``[0, upper_bound)`` from the secret ``_seed`` and ``index``."""
    return f"int(pmod(xxhash64(_seed, {index}), {upper_bound}))"


def _digit_separators(number: Sql, digit_pattern: str) -> Sql:
    """Return the text before, between and after the digits. A single-character split is cheap."""
    return f"split({replace_matches(number, digit_pattern, '9')}, '9')"


def _add(digit: Sql, shift: Sql) -> Sql:
    """Add ``shift`` to a digit character, modulo 10."""
    return f"chr(48 + (ascii({digit}) - 48 + {shift}) % 10)"


def ensure_different(candidate: Sql, original: Sql, fallback: Sql) -> Sql:
    """Return ``candidate``, or ``fallback`` if it equals ``original``. Nulls are preserved."""
    return let(
        "_drawn",
        candidate,
        f"CASE _drawn = {original} WHEN false THEN _drawn WHEN true THEN {fallback} END",
    )
