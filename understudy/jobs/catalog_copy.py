"""Create an anonymized copy of a catalog namespace, table by table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from understudy.concurrency import map_concurrently
from understudy.functions.expressions import column, quoted
from understudy.jobs.settings import Settings
from understudy.jobs.work_table import WriteMetricsCollector
from understudy.operators.frames import create_local_frame
from understudy.operators.rewriting import Anonymizer
from understudy.plans.treatments import ColumnTreatments
from understudy.sources.catalog import load_namespace, is_same_namespace
from understudy.sources.database import Database
from understudy.sources.workspace import Scratch


def anonymize_namespace(
    spark: SparkSession,
    source: str,
    target: str,
    settings: Settings,
    text_columns: Iterable[tuple[str, str]] | None = None,
) -> DataFrame:
    """Create or replace an anonymized table in ``target`` for each base table of ``source``.

    Views are skipped and the source is never modified, so the job is safe to rerun. Returns each
    output table's ``n_columns``, ``n_rows`` and ``changed_cells``.
    """
    database = load_namespace(spark, source, text_columns)
    spark.sql("CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name)", {"name": target})
    if is_same_namespace(spark, source, target):
        raise ValueError("the target namespace must differ from the source")
    plan = settings.plan(database)
    active_plan = settings.passes.part_of(plan)
    with Scratch(spark) as scratch:
        anonymizers = settings.anonymizer(database, plan).per_table(
            database, active_plan, scratch
        )
        table_metrics = map_concurrently(
            spark,
            database.tables,
            lambda name: _copy_anonymized_table(
                database, name, active_plan.for_table(name), anonymizers[name], target
            ),
        )
    return create_local_frame(
        spark,
        table_metrics.values(),
        "table_name string, n_columns int, n_rows bigint, changed_cells bigint",
    )


def _copy_anonymized_table(
    database: Database,
    name: str,
    treatments: ColumnTreatments,
    anonymizer: Anonymizer,
    namespace: str,
) -> tuple[str, int, int, int]:
    source_df = database.tables[name]
    target_table = f"{namespace}.{quoted(name)}"
    collector = WriteMetricsCollector(source_df.schema, treatments)
    (
        collector.watch(
            anonymizer.traced(source_df, treatments, database.row_key(name))
        )
        .select(
            *(
                column(f.name).alias(f.name, metadata=f.metadata)
                for f in source_df.schema
            )
        )
        .write.mode("overwrite")
        .saveAsTable(target_table)
    )
    metrics = collector.counts()
    changed_cells = sum(counts["changed_cells"] for counts in metrics.columns.values())
    return (
        name,
        len(database.spark.table(target_table).columns),
        metrics.n_rows,
        changed_cells,
    )
