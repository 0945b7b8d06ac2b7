"""Unicode-aware character classes for Java regular expressions, and string helpers."""

import re

from understudy.functions.expressions import Sql, literal

# The code points with the Unicode White_Space property.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)

# Each of these can be used inside a character class.
SPACE = r"\p{IsWhite_Space}"
DIGIT = r"\p{Nd}"
LETTER = r"\p{L}"
WORD = r"\p{L}\p{N}_"

# Java's \b counts combining marks as word characters, so boundaries use explicit lookarounds.
# A lookbehind steps back a whole code point only if it contains a character beyond U+FFFF;
# the mathematical capital A already matches as a letter and is included only for that reason.
AFTER_WORD = f"(?<=[{WORD}\N{MATHEMATICAL BOLD CAPITAL A}])"
NOT_AFTER_WORD = f"(?<![{WORD}\N{MATHEMATICAL BOLD CAPITAL A}])"
NOT_BEFORE_WORD = f"(?![{WORD}])"
NOT_AFTER_LETTER = f"(?<![{LETTER}\N{MATHEMATICAL BOLD CAPITAL A}])"
NOT_BEFORE_LETTER = f"(?!{LETTER})"


def latin1_class_excluding(excluded: str) -> str:
    """Build a character class of all printable Latin-1 characters not in ``excluded``.

    Java matches an explicit list with one table lookup, twice as fast as ranges and categories.
    """
    allowed_chars = (
        c for c in map(chr, range(256)) if c.isprintable() and c not in excluded
    )
    return f"[{re.escape(''.join(allowed_chars))}]"


def has_match(value: Sql, pattern: str) -> Sql:
    """Check whether ``pattern`` matches anywhere in the value."""
    return f"rlike({value}, {literal(pattern)})"


def extract_matches(value: Sql, pattern: str, group: int = 0) -> Sql:
    """Extract the leftmost, non-overlapping matches of ``pattern``, or one capture group of each."""
    return f"regexp_extract_all({value}, {literal(pattern)}, {group})"


def replace_matches(value: Sql, pattern: str, replacement: str) -> Sql:
    """Replace every match of ``pattern`` in the value."""
    return f"regexp_replace({value}, {literal(pattern)}, {literal(replacement)})"


def trim(value: Sql) -> Sql:
    """Strip all Unicode whitespace from both ends; Spark's ``trim`` strips plain spaces only."""
    return f"btrim({value}, {literal(WHITE_SPACE)})"


def trim_and_lower(value: Sql) -> Sql:
    """Trim and lowercase the value for comparisons that ignore padding and case."""
    return f"lower({trim(value)})"


def simple_lower(value: Sql) -> Sql:
    """Lowercase each code point independently (simple case mapping).

    Plain ``lower`` would expand İ and map Σ according to its position in the word.
    """
    return f"lower(replace(replace({value}, 'İ', 'i'), 'Σ', 'σ'))"


def words(value: Sql) -> Sql:
    """Split the value into whitespace-delimited tokens."""
    return extract_matches(value, f"[^{SPACE}]+")


def digit_count(value: Sql) -> Sql:
    """Count the decimal digits, in any Unicode script."""
    return f"length({replace_matches(value, f'[^{DIGIT}]+', '')})"


def word_shape(value: Sql) -> Sql:
    """Collapse runs of uppercase letters to ``A``, other letters to ``a`` and digits to ``9``."""
    shape = replace_matches(value, r"[\p{L}&&\P{Lu}][\p{L}\p{M}&&\P{Lu}]*", "a")
    return replace_matches(
        replace_matches(shape, r"\p{Lu}[\p{Lu}\p{M}]*", "A"), f"{DIGIT}+", "9"
    )
