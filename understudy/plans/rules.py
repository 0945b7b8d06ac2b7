"""Keywords, thresholds and sample size used for PII column detection."""

import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from understudy.sources.files import Files

# Column name substrings, in English, Portuguese and Spanish, that indicate each PII type.
EMAIL_KEYWORDS = ("correio", "correo", "mail")
PHONE_KEYWORDS = tuple(
    "cell celular fone mobile movel movil number numero phone tel whatsapp".split()
)
NAME_KEYWORDS = tuple("""
    approver aprovador assigned author autor client contact contato creator criador customer name
    nombre nome owner person pessoa proprietario reviewer revisor user usuario
    """.split())
# Column name substrings that rule out person names.
VETO_KEYWORDS = tuple("""
    amount assunto content conteudo data date descricao description email id item nota note
    observacao observacoes observation phone preco price product produto project projeto quantia
    subject telefone text title titulo valor value
    """.split())

# Without a declared type, a column or document path is TEXT if a value exceeds this length.
PROSE_LENGTH = 50

# A word boundary in a column name: any position not between two letters, or a camelCase transition.
_WORD_BOUNDARY = r"(?:(?<!\p{L})|(?!\p{L})|(?<=\p{Ll})(?=\p{Lu}))"


@dataclass(frozen=True)
class DetectionRules:
    """Configuration for PII column detection.

    Keywords match anywhere in a column name, case-insensitively. With ``whole_words`` they match
    only whole words, so ``tel`` does not match ``hotel`` and ``id`` does not match ``middle_name``.

    A vote passes if the percentage of distinct sampled values that match is strictly above its
    threshold. The name vote uses only the first ``name_voters`` values of a sample.
    """

    sample_size: int = 100
    name_voters: int = 10
    email_percent: int = 50
    phone_percent: int = 50
    name_percent: int = 40
    email_keywords: tuple[str, ...] = EMAIL_KEYWORDS
    phone_keywords: tuple[str, ...] = PHONE_KEYWORDS
    name_keywords: tuple[str, ...] = NAME_KEYWORDS
    veto_keywords: tuple[str, ...] = VETO_KEYWORDS
    whole_words: bool = False

    def __post_init__(self) -> None:
        if self.sample_size < 1 or self.name_voters < 1:
            raise ValueError("sample_size and name_voters must be at least 1")
        thresholds = (self.email_percent, self.phone_percent, self.name_percent)
        if not all(0 <= threshold <= 100 for threshold in thresholds):
            raise ValueError("vote thresholds are percentages, from 0 to 100")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DetectionRules":
        """Read rules written by ``save``."""
        settings = Files(spark).read_json(path).items()
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in settings
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the rules as a JSON file, for review and for later runs."""
        Files(spark).write_json(path, asdict(self))

    def keyword_pattern(self, keywords: Sequence[str]) -> str:
        """Build a Java regular expression that matches any of the keywords in a column name."""
        patterns = (
            f"(?{'i' if word.isascii() else 'iu'}:{re.escape(word)})"
            for word in keywords
        )
        boundary = _WORD_BOUNDARY if self.whole_words else ""
        return f"{boundary}(?:{'|'.join(patterns) or '(?!)'}){boundary}"

    def has_keyword(self, column_name: str) -> bool:
        """Return whether the column name contains any email, phone or name keyword."""
        keywords = self.email_keywords + self.phone_keywords + self.name_keywords
        return any(keyword.lower() in column_name.lower() for keyword in keywords)


DEFAULT_RULES = DetectionRules()
