"""Anonymize a stream of raw JSON documents and quarantine malformed records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from understudy.jobs.document_store import (
    resolve_field_classes,
    parse_with_settings,
    select_fields_for_passes,
)
from understudy.jobs.settings import Settings
from understudy.operators import documents
from understudy.sources.batches import AppendOnlyTable
from understudy.sources.files import Files, ScratchFolder
from understudy.sources.workspace import Scratch, store
from understudy.streaming.base import StreamJob

_OUTPUT_SCHEMA = (
    "line_id bigint, collection_name string, n_replaced int, new_body string"
)


def save_field_classifications(
    folder: str, lines_df: DataFrame, settings: Settings
) -> None:
    """Save an export's field classifications, data-keyed objects and known names for a stream.

    The known names are real PII, so secure the folder like the source data.
    """
    keyed_objects = documents.detect_keyed_objects(lines_df, settings.most_field_names)
    Files(lines_df.sparkSession).write_json(
        f"{folder}/keyed_objects.json", sorted(keyed_objects)
    )
    with Scratch(lines_df.sparkSession) as scratch:
        parsed_df = scratch.stage(
            parse_with_settings(settings, lines_df, keyed_objects)
        )
        fields_df = store(
            resolve_field_classes(parsed_df, settings), f"{folder}/fields"
        )
        documents.get_known_names(parsed_df, fields_df).write.parquet(
            f"{folder}/known_names"
        )


class DocumentAnonymizationJob(StreamJob):
    """Appends anonymized documents to ``<folder>/collections/collection=<name>/<batch>``.

    Malformed lines are written unchanged to ``<folder>/quarantine`` and never fail the stream.

    Args:
        classes: the folder written by ``save_field_classifications``.
        settings: job settings; the batch job produces the same documents from the same settings.
    """

    def __init__(
        self, spark: SparkSession, folder: str, classes: str, settings: Settings
    ):
        super().__init__(spark, folder, settings.pseudonyms)
        self.quarantine = AppendOnlyTable(spark, f"{folder}/quarantine")
        self._collections = f"{folder}/collections"
        self._settings = settings
        self._keyed = frozenset(
            map(tuple, Files(spark).read_json(f"{classes}/keyed_objects.json"))
        )
        self._fields = select_fields_for_passes(
            settings.passes, spark.read.parquet(f"{classes}/fields")
        )
        anonymizer = settings.document_anonymizer(
            spark.read.parquet(f"{classes}/known_names")
        )
        finder = anonymizer.finder.stored_in(f"{classes}/name_index")
        self._anonymizer = anonymizer.with_finder(finder)
        Files(spark).make_folder(self._collections)

    def process(self, batch_df: DataFrame, label: str) -> None:
        with Scratch(self.spark) as scratch:
            parsed_df = scratch.stage(
                parse_with_settings(self._settings, batch_df, self._keyed)
            )
            self.quarantine.add(label, documents.get_malformed_lines(parsed_df))
            anonymized_df = documents.rewrite_lines(
                parsed_df, self._fields, self._anonymizer, scratch, bool(self._keyed)
            )
            self._append(anonymized_df.drop("strings"), label)

    def result(self) -> DataFrame:
        """Return each line's ``outcome``, plus ``n_replaced`` and ``new_body`` if written."""
        reader = self.spark.read.schema(_OUTPUT_SCHEMA).option(
            "recursiveFileLookup", True
        )
        written_df = reader.parquet(self._collections).withColumn(
            "outcome", F.lit("written")
        )
        quarantined_df = (
            self.quarantine.read()
            .drop("body")
            .withColumn("outcome", F.lit("quarantined"))
        )
        return written_df.unionByName(quarantined_df, allowMissingColumns=True).select(
            "line_id", "collection_name", "outcome", "n_replaced", "new_body"
        )

    def _append(self, documents_df: DataFrame, label: str) -> None:
        """Commit a batch's collection partitions, skipping any committed by an earlier attempt."""
        staging = ScratchFolder(self.spark, self.folder, "_pending")
        try:
            output_df = documents_df.withColumn("collection", F.col("collection_name"))
            output_df.write.partitionBy("collection").parquet(f"{staging.path}/rows")
            for partition in staging.names(f"{staging.path}/rows"):
                target_path = f"{self._collections}/{partition}/{label}"
                if not staging.exists(target_path):
                    staging.publish(f"{staging.path}/rows/{partition}", target_path)
        finally:
            staging.remove()
