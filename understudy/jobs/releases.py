"""Write per-recipient extracts that are internally consistent but unlinkable to each other."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from understudy.concurrency import map_concurrently
from understudy.functions.expressions import column
from understudy.operators.frames import union_all
from understudy.operators.rewriting import Anonymizer
from understudy.plans.treatments import ColumnTreatments


def write_releases(
    df: DataFrame,
    columns: Sequence[str],
    treatments: ColumnTreatments,
    recipients: Mapping[str, Anonymizer],
    target: str,
) -> DataFrame:
    """Write ``columns`` to ``<target>/<recipient>``, anonymized with each recipient's secret.

    Each extract is partitioned and sorted by its own pseudonyms, since matching row positions
    would link the extracts just like a shared ID. Returns the anonymized rows of all recipients
    with all columns of ``df`` for validation; this result is not written.
    """
    secret_checks = {
        anonymizer.pseudonyms.secret_check for anonymizer in recipients.values()
    }
    if len(secret_checks) < len(recipients):
        raise ValueError("every recipient needs a secret of their own")
    output_cols = [column(name) for name in columns]
    extracts = {
        name: anonymizer.table(df, treatments)
        for name, anonymizer in recipients.items()
    }

    def write_extract(name: str) -> None:
        rebalanced = extracts[name].select(*output_cols).hint("rebalance", *output_cols)
        rebalanced.sortWithinPartitions(*output_cols).write.parquet(f"{target}/{name}")

    map_concurrently(df.sparkSession, recipients, write_extract)
    return union_all(
        extract.select(F.lit(name).alias("recipient"), "*")
        for name, extract in extracts.items()
    )
