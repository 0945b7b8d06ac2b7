"""Java regular expressions and rules for detecting PII in free text."""

from dataclasses import dataclass, replace
from string import ascii_lowercase, ascii_uppercase, digits

from understudy.functions.characters import (
    AFTER_WORD,
    DIGIT,
    LETTER,
    NOT_AFTER_WORD,
    NOT_BEFORE_WORD,
    SPACE,
    latin1_class_excluding,
)
from understudy.functions.expressions import Sql

NAME, EMAIL, PHONE = "name", "email", "phone"
PII_TYPES = (NAME, EMAIL, PHONE)

# Detected only in free text, by the extended rules.
CARD, IP = "card", "ip"

MAX_NAME_LENGTH = 150

# A matching path has an email address or a number as a key and must not appear in reports.
PII_IN_PATH_PATTERN = "@|[0-9](?:[ ()-]{0,2}[0-9]){7}"

# Delimits the spans already matched while a text is scanned; see ``segments``.
MARKER = "\x01"

# Common capitalized words that can start a phrase but are not part of a name: weekdays, months,
# then function words, titles, help-desk terms, places, languages and company suffixes.
STOP_WORDS = tuple("""
    Monday Tuesday Wednesday Thursday Friday Saturday Sunday
    January February March April May June July August September October November December
    Address Agent And Article Assigned At Brasília Brazil But By Call Client Coimbra Company
    Contact Contacted Corporation Customer Dear Dr Email England English For France French From
    Group Hello In Inc Issues Limited Lisboa London Ltd Madam Madrid Mr Mrs Ms On Or Paris Phone
    Porto Portugal Portuguese Prof Regarding Regards Reported Sir Spain Spanish Support The To
    User With
    """.split())


@dataclass(frozen=True)
class PatternRule:
    """Matches a regular expression in free text.

    None of the expressions may contain capturing groups or match ``MARKER``.

    Attributes:
        stage: the rule name, reported with each span.
        pii_type: the PII type of the matched spans.
        pattern: matches a span.
        filler: matches text in which no span can start. Skipping it in bulk makes the search
            several times faster and keeps it linear on pathological input.
        set_aside: matches the prefix of a match to exclude from the span. If it does not match,
            the entire match is discarded.
        needs: a substring required in every match; texts without it are skipped.
    """

    stage: str
    pii_type: str
    pattern: str
    filler: str
    set_aside: str | None = None
    needs: str | None = None


@dataclass(frozen=True)
class PhraseRule:
    """Matches per-row phrases as whole words, using leftmost-longest matching.

    Attributes:
        stage: the rule name, reported with each span.
        pii_type: the PII type of the matched spans; None only excludes them from later rules.
        phrases: an array of phrases that start with a letter; may be null or empty.
        edges: patterns that must match directly before and after a phrase, included in its span.
        stand_for: a lookup array of ``phrase`` and ``name``. The first name listed for a matched
            phrase is used as the span's original value.
    """

    stage: str
    pii_type: str | None
    phrases: Sql
    edges: tuple[str, str] = (NOT_AFTER_WORD, NOT_BEFORE_WORD)
    stand_for: Sql | None = None


@dataclass(frozen=True)
class LayoutRule:
    """Matches number formats that have no adjacent digit, using leftmost-longest matching.

    Attributes:
        stage: the rule name, reported with each span.
        pii_type: the PII type of the matched spans.
        layouts: format templates in which 9 represents any digit 0-9. Either a tuple shared by
            all rows or a per-row array expression, which may be null.
    """

    stage: str
    pii_type: str
    layouts: tuple[str, ...] | Sql


SpanRule = PatternRule | PhraseRule | LayoutRule


def _build_email_rule(letters: str) -> PatternRule:
    """Build a whole-word email rule whose local part allows ``letters``, digits and ``._%+-``."""
    mailbox_chars = f"{letters}0-9._%+-"
    word_boundary = f"(?:{NOT_AFTER_WORD}(?=[{letters}0-9_])|{AFTER_WORD}(?=[.%+-]))"
    domain = rf"@[A-Za-z0-9.-]+\.[A-Za-z]{{2,}}{NOT_BEFORE_WORD}"
    skip_patterns = (
        f"[^@{MARKER}]*[^@{MARKER}{mailbox_chars}]",  # up to the last possible local part before an @
        f"[{mailbox_chars}]++(?!{domain})",  # a local part without a domain
        f"[{letters}0-9_]+|[.%+-]+",  # up to the next word boundary
    )
    email_pattern = f"{word_boundary}(?>[{mailbox_chars}]+){domain}"
    return PatternRule(
        "email", EMAIL, email_pattern, "|".join(skip_patterns), needs="@"
    )


EMAIL_RULE = _build_email_rule("A-Za-z")

# Optional country code, bracketed area code and bare area code, then three groups of three digits.
_OPTIONAL_SEPARATOR = f"[{SPACE}-]?"
_NON_NUMBER_CHARS = f"{latin1_class_excluding('+(' + digits)}+"
PHONE_RULE = PatternRule(
    "phone",
    PHONE,
    pattern=(
        rf"(?:\+{DIGIT}{{1,3}}{_OPTIONAL_SEPARATOR})?(?:\({DIGIT}{{2,3}}\){_OPTIONAL_SEPARATOR})?(?:{DIGIT}{{2,3}}{_OPTIONAL_SEPARATOR})?"
        f"{DIGIT}{{3}}{_OPTIONAL_SEPARATOR}{DIGIT}{{3}}{_OPTIONAL_SEPARATOR}{DIGIT}{{3}}"
    ),
    filler=_NON_NUMBER_CHARS,
)

# Two to four capitalized words in the Portuguese alphabet.
_CAPITALS = ascii_uppercase + "ÁÀÂÃÉÊÍÓÔÕÚÇ"
_CAPITALIZED_WORD = f"[{_CAPITALS}](?>[{ascii_lowercase}áàâãéêíóôõúç]+)"
CAPITALIZED_RUN_RULE = PatternRule(
    "capitalized_run",
    NAME,
    pattern=f"{NOT_AFTER_WORD}{_CAPITALIZED_WORD}(?:{SPACE}++{_CAPITALIZED_WORD}){{1,3}}{NOT_BEFORE_WORD}",
    filler=f"{latin1_class_excluding(_CAPITALS)}+",
)

# The end of a word, followed by up to three capitalized words.
RUN_CONTINUATION_PATTERN = (
    f"{NOT_BEFORE_WORD}(?: {_CAPITALIZED_WORD}{NOT_BEFORE_WORD}){{0,3}}"
)

# Strip leading stop words from a run. At least two words must remain, within MAX_NAME_LENGTH.
_LEADING_STOP_WORDS = f"(?:(?:{'|'.join(STOP_WORDS)}){SPACE}++)*+"
_NAME_LOOKAHEAD = (
    f"(?={_CAPITALIZED_WORD}{SPACE})(?=[^{MARKER}]{{1,{MAX_NAME_LENGTH}}}+{MARKER})"
)
NEW_NAME_RULE = replace(
    CAPITALIZED_RUN_RULE,
    stage="new_name",
    set_aside=f"{_LEADING_STOP_WORDS}{_NAME_LOOKAHEAD}",
)

ACCENTED_EMAIL_RULE = _build_email_rule(LETTER)

CARD_NUMBER_RULE = PatternRule(
    "card",
    CARD,
    pattern=f"{NOT_AFTER_WORD}[0-9]{{4}}(?:[ -]?[0-9]{{4}}){{3}}{NOT_BEFORE_WORD}",
    filler=_NON_NUMBER_CHARS,
)


def _dotted_quad(octet: str) -> str:
    return rf"{NOT_AFTER_WORD}{octet}(?:\.{octet}){{3}}{NOT_BEFORE_WORD}"


# A dotted quad with a component above 255 is skipped entirely.
IP_ADDRESS_RULE = PatternRule(
    "ip",
    IP,
    pattern=_dotted_quad("(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"),
    filler=f"{_NON_NUMBER_CHARS}|{_dotted_quad('[0-9]{1,3}')}",
)

# North American and Brazilian formats, which do not use three groups of three digits.
FOREIGN_PHONE_RULE = PatternRule(
    "foreign_phone",
    PHONE,
    pattern=(
        r"\+1 \([0-9]{3}\) [0-9]{3}-[0-9]{4}|(?:\+55 [0-9]{2}|\([0-9]{2}\)) [0-9]{5}-[0-9]{4}"
    ),
    filler=f"[^{MARKER}+(]+",
    needs="-",
)

# Match emails first, so that digits in the local part are not mistaken for a phone number.
BASIC_RULES = (EMAIL_RULE, PHONE_RULE)

# Match cards and addresses before PHONE_RULE, which would otherwise consume some of their digits.
EXTENDED_RULES = (
    ACCENTED_EMAIL_RULE,
    CARD_NUMBER_RULE,
    IP_ADDRESS_RULE,
    FOREIGN_PHONE_RULE,
    PHONE_RULE,
)
