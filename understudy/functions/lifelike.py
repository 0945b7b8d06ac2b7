"""Pseudonyms that resemble real names, emails and phone numbers, within a maximum length.

The output space is smaller than that of the default pseudonyms, so collisions are possible.
"""

from collections.abc import Sequence

from understudy.functions.expressions import Sql, let, literal, string_array
from understudy.functions.patterns import EMAIL
from understudy.functions.pseudonyms import (
    NameWords,
    Pseudonymizer,
    draw_int,
    replace_digits,
    pick_word,
    ensure_different,
)
from understudy.functions.values import mailbox_word

COUNTRY_CODES = ("+351", "00351", "+55", "+1")

# Reserved example domains (RFC 2606), so that generated addresses cannot receive mail.
_DOMAINS = ("@example.com", "@example.org", "@example.net")
_MAILBOX_DIGITS = 6
_NAME_LENGTHS = (2, 3, 4)

PSEUDONYM_EMAIL_PATTERN = r"\A[a-z]+\.[a-z]+[0-9]{1,6}@example\.(?:com|org|net)\z"


class RealisticPseudonymizer(Pseudonymizer):
    """Generates realistic names, email addresses and phone numbers.

    For example: ``Rita Eva Lima Neto``, ``rui.costa482913@example.org``, ``+351 208 415 093``.

    Args:
        name_words: the vocabulary for both names and email addresses.
        max_length: the maximum length of a name or email address, in code points. Phone numbers
            keep their original length.
        country_codes: the phone number prefixes to preserve.
    """

    def __init__(
        self,
        secret: str,
        name_words: NameWords,
        max_length: int = 40,
        country_codes: Sequence[str] = COUNTRY_CODES,
    ):
        available_length = max_length - len(_DOMAINS[0]) - _MAILBOX_DIGITS - len(".")
        self._mailbox_given = _select_mailbox_words(
            name_words.given, available_length // 2
        )
        self._mailbox_family = _select_mailbox_words(
            name_words.family, available_length - available_length // 2
        )
        if not (self._mailbox_given and self._mailbox_family):
            raise ValueError(
                f"the lexicon gives no address of at most {max_length} characters"
            )
        super().__init__(secret, _fit_name_words(name_words, max_length))
        self._max_length = max_length
        self.country_codes = sorted(country_codes, key=len, reverse=True)

    @property
    def identity(self) -> dict[str, str]:
        description = f"lifelike, up to {self._max_length}, keeping {' '.join(self.country_codes)}"
        return super().identity | {"form of stand-ins": description}

    @property
    def n_addresses(self) -> int:
        """The number of distinct email addresses that can be generated."""
        n_mailboxes = (
            len(self._mailbox_given) * len(self._mailbox_family) * 10**_MAILBOX_DIGITS
        )
        return n_mailboxes * len(_DOMAINS)

    def email(self, original: Sql) -> Sql:
        """Generate an ASCII ``given.family`` address with up to six digits at a reserved domain."""
        email_expr = f"""concat(
            {pick_word("1", self._mailbox_given)}, '.', {pick_word("2", self._mailbox_family)},
            string({draw_int("3", 10**_MAILBOX_DIGITS)}), {pick_word("4", _DOMAINS)})"""
        candidate = let("_seed", self.digest(EMAIL, original), email_expr)
        return ensure_different(candidate, original, replace_digits("_drawn"))

    def phone(self, original: Sql) -> Sql:
        """Replace each digit after the country code with a pseudorandom digit."""
        matching_codes = f"filter({string_array([*self.country_codes, ''])}, _c -> startswith({original}, _c))"

        def restore_country_code(number: Sql) -> Sql:
            return f"concat(_code, substr({number}, length(_code) + 1))"

        candidate = restore_country_code(super().phone(original))
        fallback = restore_country_code(replace_digits("_drawn"))
        return let(
            "_code",
            f"get({matching_codes}, 0)",
            ensure_different(candidate, original, fallback),
        )

    def _other_name(self, name: Sql) -> Sql:
        words = self._name_words
        primary, secondary = (
            literal(f"{words.given[i]} {words.family[i]}") for i in (0, -1)
        )
        return f"IF({name} = {primary}, {secondary}, {primary})"


def _fit_name_words(words: NameWords, max_length: int) -> NameWords:
    """Select the word count and vocabulary that yield the most names within ``max_length``."""

    def filter_by_length(candidates: tuple[str, ...], n_words: int) -> tuple[str, ...]:
        return tuple(
            word for word in candidates if (len(word) + 1) * n_words - 1 <= max_length
        )

    def count_names(n_words: int) -> int:
        given = filter_by_length(words.given, n_words)
        family = filter_by_length(words.family, n_words)
        return len(given) ** (n_words // 2) * len(family) ** (n_words - n_words // 2)

    word_count = words.length or max(_NAME_LENGTHS, key=count_names)
    return NameWords(
        filter_by_length(words.given, word_count),
        filter_by_length(words.family, word_count),
        word_count,
    )


def _select_mailbox_words(words: Sequence[str], max_length: int) -> list[str]:
    normalized = set(map(mailbox_word, words))
    return sorted(
        word
        for word in normalized
        if word.encode().isalpha() and len(word) <= max_length
    )
