"""A persistent mapping from original values to pseudonyms, upserted as new sources are loaded.

The mapping allows re-identification. Store it separately and protect it like the source data.
"""

from pyspark.sql import DataFrame, SparkSession

from understudy.functions.pseudonyms import Pseudonymizer
from understudy.operators.cells import extract_cell_originals
from understudy.operators.frames import summarize
from understudy.operators.reports import ORIGINAL_KEY, with_pseudonym
from understudy.plans.treatments import ColumnTreatments
from understudy.sources.batches import AppendOnlyTable


class MappingStore:
    """Stores ``first_load``, ``last_load``, ``occurrences`` and ``pseudonym`` per original."""

    def __init__(self, spark: SparkSession, path: str):
        self._loads = AppendOnlyTable(spark, path)

    def merge_load(
        self,
        load_no: int,
        df: DataFrame,
        treatments: ColumnTreatments,
        pseudonymizer: Pseudonymizer,
    ) -> bool:
        """Atomically upsert a table's original values into the mapping.

        Loads are numbered in ascending order. A stored pseudonym never changes. If this load was
        already merged, the call is a no-op and returns False.
        """
        entries = summarize(
            extract_cell_originals(df, treatments),
            ORIGINAL_KEY,
            first_load=f"{load_no:d}",
            last_load=f"{load_no:d}",
            occurrences="count(*)",
        )
        return self._loads.add(
            f"load-{load_no}", with_pseudonym(entries, pseudonymizer)
        )

    def read(self) -> DataFrame:
        """Return the mapping, merged across all loads."""
        return _merge_entries(self._loads.read())


def _merge_entries(entries: DataFrame) -> DataFrame:
    return summarize(
        entries,
        ORIGINAL_KEY,
        first_load="min(first_load)",
        last_load="max(last_load)",
        occurrences="sum(occurrences)",
        pseudonym="min_by(pseudonym, first_load)",
    )
