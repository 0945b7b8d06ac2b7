"""Base class and classification snapshot shared by the streaming jobs.

Each job owns one folder that holds both its checkpoint and its output. Micro-batch folders are
named by batch ID, so a batch that is replayed after a restart is written only once.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from understudy.functions.pseudonyms import Pseudonymizer
from understudy.jobs.settings import Settings
from understudy.operators.rewriting import Anonymizer
from understudy.plans.treatments import Plan, ColumnTreatments
from understudy.session import prepare_session
from understudy.sources.batches import write_if_absent
from understudy.sources.files import Files


class StreamJob(ABC):
    """Base class for streaming jobs that merge micro-batches into stored output.

    If ``pseudonyms`` is given, resuming the job with a different secret raises an error.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        pseudonymizer: Pseudonymizer | None = None,
    ):
        self.spark = spark
        self.folder = folder
        if pseudonymizer is not None:
            Files(spark).pin(f"{folder}/settings.json", pseudonymizer.identity)

    @abstractmethod
    def process(self, batch_df: DataFrame, label: str) -> None:
        """Write one micro-batch. Must be idempotent for a given label."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, stream_df: DataFrame, **trigger: object) -> StreamingQuery:
        """Start or resume the job; ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        prepare_session(stream_df.sparkSession)
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: self.process(batch_df, f"batch-{batch_id}")
        ).option("checkpointLocation", f"{self.folder}/checkpoint")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()


class ClassificationSnapshot:
    """A snapshot of the column classifications and known names, taken before a stream starts.

    Stored in ``<folder>.classes``. The known names are real PII, so secure it like the source data.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._path = f"{folder.rstrip('/')}.classes"
        self._known_names = f"{self._path}/known_names"

    def exist(self) -> bool:
        """Check if the snapshot has been saved."""
        return Files(self._spark).exists(f"{self._path}/plan.json")

    def save(self, plan: Plan, known_names_df: DataFrame) -> None:
        """Save the plan and known names. Safe to retry after an interruption."""
        write_if_absent(known_names_df, self._known_names)
        plan.save(self._spark, f"{self._path}/plan.json")

    def load(
        self, table: str, settings: Settings
    ) -> tuple[ColumnTreatments, Anonymizer]:
        """Load a table's treatments and an anonymizer backed by a stored index of known names."""
        plan = settings.passes.part_of(
            Plan.load(self._spark, f"{self._path}/plan.json")
        )
        if table not in plan.columns():
            raise LookupError(
                f"no column of {table!r} is treated; see {self._path}/plan.json"
            )
        known_names_df = self._spark.read.schema("name string").parquet(
            self._known_names
        )
        anonymizer = settings.anonymizer_knowing(known_names_df)
        finder = anonymizer.finder.stored_in(f"{self._path}/name_index")
        return plan.for_table(table), anonymizer.with_finder(finder)
