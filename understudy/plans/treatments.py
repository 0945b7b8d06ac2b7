"""Per-column treatments for a run. A plan contains no data values and can be persisted."""

from collections.abc import Callable, Container, Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from understudy.functions.patterns import EMAIL, NAME, PHONE, PII_TYPES
from understudy.sources.files import Files


@dataclass(frozen=True)
class ColumnTreatment:
    """Specifies how a string column is anonymized.

    Attributes:
        pii_type: the PII type used to replace the column's values in the first pass, or None.
        is_text: whether the column may contain free text, which the second pass scrubs.
        with_numbers: for a schemaless path, whether integers at that path are also replaced, as
            phone numbers.
    """

    pii_type: str | None = None
    is_text: bool = False
    with_numbers: bool = field(default=False, repr=False)

    def __post_init__(self) -> None:
        if self.pii_type not in (None, *PII_TYPES):
            raise ValueError(f"unknown type of personal data {self.pii_type!r}")

    @property
    def label(self) -> str:
        """The PII type if set, otherwise ``free_text`` for text columns and ``keep`` for the rest."""
        return self.pii_type or ("free_text" if self.is_text else "keep")


AS_NAME = ColumnTreatment(NAME)
AS_EMAIL = ColumnTreatment(EMAIL)
AS_PHONE = ColumnTreatment(PHONE)
AS_FREE_TEXT = ColumnTreatment(is_text=True)
KEEP = ColumnTreatment()

ColumnTreatments = Mapping[str, ColumnTreatment]


def get_numeric_paths(treatments: ColumnTreatments) -> frozenset[str]:
    """Return the schemaless paths whose integer values are replaced."""
    return frozenset(
        path for path, treatment in treatments.items() if treatment.with_numbers
    )


class Plan:
    """Treatments keyed by table and column. Unlisted columns are left unchanged."""

    def __init__(self, entries: Iterable[tuple[str, str, ColumnTreatment]] = ()):
        """Build a plan, keeping the last entry when a column is listed more than once."""
        latest = {(table, column): treatment for table, column, treatment in entries}
        self._treatments = {
            key: value for key, value in sorted(latest.items()) if value != KEEP
        }

    @classmethod
    def of(cls, tables: Mapping[str, ColumnTreatments]) -> "Plan":
        """Build a plan from ``{table: {column: treatment}}``."""
        return cls(
            (table, column, treatment)
            for table, columns in tables.items()
            for column, treatment in columns.items()
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Plan":
        """Read a plan written by ``save``."""
        return cls(
            (entry.pop("table"), entry.pop("column"), ColumnTreatment(**entry))
            for entry in Files(spark).read_json(path)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the plan as a JSON file, for review and for later runs."""
        entries = [
            {"table": table, "column": column, **asdict(treatment)}
            for table, column, treatment in self
        ]
        Files(spark).write_json(path, entries)

    def __iter__(self) -> Iterator[tuple[str, str, ColumnTreatment]]:
        return (
            (table, column, treatment)
            for (table, column), treatment in self._treatments.items()
        )

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Plan) and self._treatments == other._treatments

    def __repr__(self) -> str:
        return f"Plan({list(self)})"

    def treatment(self, table: str, column: str) -> ColumnTreatment:
        """Return a column's treatment, defaulting to ``KEEP``."""
        return self._treatments.get((table, column), KEEP)

    def for_table(self, table: str) -> dict[str, ColumnTreatment]:
        """Return one table's treatments, keyed by column."""
        return {
            column: treatment
            for entry_table, column, treatment in self
            if entry_table == table
        }

    def within(self, table: str, column: str) -> list[str]:
        """Return the treated paths at or nested under the given column."""
        prefixes = tuple(column + separator for separator in (".", "[]", "{}", ":"))
        treatments = self.for_table(table)
        return [
            name for name in treatments if name == column or name.startswith(prefixes)
        ]

    def columns(
        self, predicate: Callable[[ColumnTreatment], object] = bool
    ) -> dict[str, list[str]]:
        """Return the treated columns by table, optionally filtered by a treatment ``predicate``."""
        columns_by_table: dict[str, list[str]] = {}
        for table, column, treatment in self:
            if predicate(treatment):
                columns_by_table.setdefault(table, []).append(column)
        return columns_by_table

    def only(self, tables: Container[str]) -> "Plan":
        """Return the plan restricted to the given tables."""
        return Plan(entry for entry in self if entry[0] in tables)

    def classified(self) -> "Plan":
        """Return the subset of the plan applied by the first pass."""
        return Plan(
            entry for entry in self if entry[2].pii_type or entry[2].with_numbers
        )

    def prose(self) -> "Plan":
        """Return a second-pass-only plan: all TEXT columns as free text, regardless of PII type."""
        return Plan(
            (table, column, AS_FREE_TEXT)
            for table, column, treatment in self
            if treatment.is_text
        )
