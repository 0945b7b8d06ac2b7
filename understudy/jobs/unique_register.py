"""An append-only registry of short, realistic, collision-free pseudonyms.

A keyed hash alone cannot guarantee uniqueness because the space of short pseudonyms is small, so
assignments must be persisted. The registry can reverse the anonymization: protect it like the
source data.
"""

from pyspark.sql import DataFrame, SparkSession

from understudy.functions.patterns import NAME
from understudy.jobs.settings import Settings
from understudy.operators.cells import melt_with_plan
from understudy.operators.prose import explode_spans
from understudy.operators.reports import ORIGINAL_KEY
from understudy.operators.unique_pseudonyms import CandidateGenerator, assign_unique
from understudy.plans.treatments import Plan
from understudy.session import prepare_session
from understudy.sources.batches import AppendOnlyTable
from understudy.sources.database import Database
from understudy.sources.workspace import Scratch

_MAX_ADDRESS_LENGTH = 40


class UniquePseudonymRegistry:
    """Maps each ``(pii_type, original)`` to its ``first_load``, ``n_words`` and ``pseudonym``.

    Within a PII type, pseudonyms are unique and never equal an original value from the same or an
    earlier load. Names use the smallest ``n_words`` that allows twice as many names as the registry
    contains after the load, so names in later loads may be longer.
    """

    def __init__(self, spark: SparkSession, path: str, settings: Settings):
        prepare_session(spark)
        self.path = path
        self._entries = AppendOnlyTable(spark, path)
        self._settings = settings

    def loads(self) -> list[int]:
        """Return the IDs of the registered loads in ascending order."""
        return sorted(map(int, self._entries.labels()))

    def add_load(self, load_id: int, originals: DataFrame) -> bool:
        """Atomically register the new original values. Return False if the load already exists.

        Raises ``PseudonymsExhaustedError`` if the lexicon or a phone format allows too few
        pseudonyms.
        """
        if load_id in (existing_loads := self.loads()):
            return False
        with Scratch(self._entries.spark) as scratch:
            new_originals = (
                originals.select(ORIGINAL_KEY).filter("original IS NOT NULL").distinct()
            )
            if existing_loads:
                new_originals = new_originals.join(
                    self.read(), ORIGINAL_KEY, "left_anti"
                )
            new_originals, n_names = scratch.stage_measured(
                new_originals, f"count_if(pii_type = '{NAME}')"
            )
            reserved = new_originals.toDF("pii_type", "pseudonym")
            if existing_loads:
                existing_entries = self.read()
                reserved = reserved.union(
                    existing_entries.selectExpr(
                        "pii_type", "stack(2, original, pseudonym)"
                    )
                )
                n_names += existing_entries.filter(f"pii_type = '{NAME}'").count()
            generator = self._proposals(n_names)
            entries = assign_unique(
                new_originals, reserved, generator, scratch
            ).selectExpr(
                *ORIGINAL_KEY,
                f"{load_id:d} AS first_load",
                f"IF(pii_type = '{NAME}', {generator.n_words}, NULL) AS n_words",
                "pseudonym",
            )
            return self._entries.add(str(load_id), entries)

    def add_next_load(self, originals: DataFrame) -> None:
        """Register the original values under the next load ID."""
        self.add_load(max(self.loads(), default=0) + 1, originals)

    def add_database(self, database: Database, plan: Plan) -> None:
        """Register every cell value and free-text span that the plan replaces as the next load."""
        key = database.common_key
        cells = melt_with_plan(
            database.tables, self._settings.passes.part_of(plan), key
        )
        scanned_cells = self._settings.anonymizer(database, plan).cells(cells, key)
        self.add_next_load(explode_spans(scanned_cells, []))

    def read(self) -> DataFrame:
        """Read all registry entries."""
        return self._entries.read()

    def _proposals(self, n_names: int) -> CandidateGenerator:
        settings = self._settings
        words = settings.lexicon.name_words(settings.locale)
        max_length = settings.max_length
        return CandidateGenerator(
            settings.secret,
            words,
            n_names,
            max_length or _MAX_ADDRESS_LENGTH,
            settings.country_codes,
        )
