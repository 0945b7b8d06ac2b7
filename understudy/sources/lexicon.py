"""The lexicon of given and family names used for name detection and pseudonym generation."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from understudy.functions.characters import LETTER, extract_matches
from understudy.functions.expressions import Sql
from understudy.functions.pseudonyms import NameWords

GIVEN, FAMILY = "given", "family"
DEFAULT_LOCALE = "pt_PT"

# The lexicon is embedded in the query plan, so its size is capped.
MAX_ENTRIES = 200_000

# Common Portuguese names, used when no custom lexicon is provided.
_COMMON_NAMES = {
    GIVEN: """
        Afonso Alice Amélia Ana André António Artur Beatriz Benedita Bernardo Bruno Camila Carla
        Carlos Carolina Catarina Clara Cláudia Constança Cristina Daniel David Diana Diogo Duarte
        Eduardo Eva Fernando Filipa Filipe Francisca Francisco Gabriel Gonçalo Guilherme Helena
        Henrique Hugo Inês Isabel Joana João Jorge José Júlia Laura Leonor Lourenço Luís Luísa
        Madalena Mafalda Manuel Margarida Maria Mariana Marta Martim Matilde Miguel Nuno Patrícia
        Paula Paulo Pedro Rafael Raquel Ricardo Rita Rodrigo Rui Sara Sérgio Simão Sofia Teresa
        Tiago Tomás Vasco Vera
    """,
    FAMILY: """
        Abreu Almeida Alves Amaral Andrade Antunes Araújo Azevedo Baptista Barbosa Barros Borges
        Branco Brito Campos Cardoso Carneiro Carvalho Castro Coelho Correia Costa Cruz Cunha Dias
        Domingues Esteves Faria Fernandes Ferreira Figueiredo Fonseca Freitas Garcia Gaspar Gomes
        Gonçalves Guerreiro Henriques Leal Leite Lima Lopes Loureiro Macedo Machado Magalhães Maia
        Marques Martins Matias Matos Melo Mendes Miranda Monteiro Morais Moreira Mota Moura
        Nascimento Neto Neves Nogueira Nunes Oliveira Pacheco Paiva Pereira Pinheiro Pinho Pinto
        Pires Ramos Reis Ribeiro Rocha Rodrigues Sampaio Santos Silva Simões Soares Sousa Tavares
        Teixeira Torres Valente Vaz Vieira
    """,
}


@dataclass(frozen=True)
class Lexicon:
    """Distinct ``(word, kind, locale)`` entries, where kind is ``given`` or ``family``."""

    entries: frozenset[tuple[str, str, str]]

    @classmethod
    def from_table(cls, df: DataFrame) -> "Lexicon":
        """Load a table with the columns ``word``, ``kind`` and ``locale``."""
        entries_df = df.selectExpr("word", "kind", "locale")
        for candidate_df in (entries_df, entries_df.distinct()):
            rows = candidate_df.take(MAX_ENTRIES + 1)
            if len(rows) <= MAX_ENTRIES:
                return cls(
                    frozenset(tuple(row) for row in rows if None not in tuple(row))
                )
        raise ValueError(
            f"a name lexicon may have at most {MAX_ENTRIES} distinct entries"
        )

    @classmethod
    def built_in(cls) -> "Lexicon":
        """Return a small Portuguese lexicon. Larger ones find more names and shorten pseudonyms."""
        groups = _COMMON_NAMES.items()
        return cls(
            frozenset(
                (word, kind, DEFAULT_LOCALE)
                for kind, names in groups
                for word in names.split()
            )
        )

    def words(self, kind: str, locale: str | None = None) -> tuple[str, ...]:
        """Return the sorted single-word entries of a kind, optionally filtered by locale."""
        matching_words = {
            word
            for word, entry_kind, entry_locale in self.entries
            if entry_kind == kind
            and locale in (None, entry_locale)
            and word.split() == [word]
        }
        return tuple(sorted(matching_words))

    def name_words(
        self, locale: str = DEFAULT_LOCALE, length: int | None = None
    ) -> NameWords:
        """Return the given and family names used to generate pseudonyms."""
        return NameWords(self.words(GIVEN, locale), self.words(FAMILY, locale), length)

    def has_given_name(self, value: Sql) -> Sql:
        """Build a case- and accent-sensitive predicate: any alphabetic token is a given name."""
        name_literals = ", ".join(
            f"'{word}'" for word in self.words(GIVEN) if word.isalpha()
        )
        if not name_literals:
            return "false"
        return f"exists({extract_matches(value, f'{LETTER}+')}, _word -> _word IN ({name_literals}))"
