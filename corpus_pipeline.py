"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the other tables,
and processes the full output of the previous stage. All stages except the last preserve their input
columns, regardless of name. Empty input produces empty output. Intermediate tables that a result
depends on are cleaned up with ``scratch`` if provided; otherwise they remain in the shared folder.
"""

from pyspark.sql import DataFrame, SparkSession

from understudy.llm import decontamination, language_id, near_duplicates, packing, pii
from understudy.llm.frames import stored
from understudy.llm.queries import (
    SEQUENCE_TOKENS,
    load_name_gazetteer,
    tokenize_documents,
)
from understudy.operators.frames import repartition_small_input
from understudy.sources.parquet import ParquetFolder
from understudy.sources.workspace import Scratch


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Keep documents confidently classified by a language model trained on the ``lang`` labels.

    Texts with no letters, including null and empty ones, are dropped. A null ``lang`` alone does
    not drop a row. Long texts are scored without truncation, and duplicates get the same result.
    """
    return language_id.filter_by_language_score(
        docs, language_id.train_language_model(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (five-word shingles, similarity >= 80%).

    Exact duplicate rows are reduced to one. Rows with no id or no words are never matched.
    Long texts are compared on all their shingles.
    """
    return near_duplicates.drop_near_duplicates(docs, scratch=scratch)


def drop_contaminated(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Drop documents that share ten consecutive words with the benchmark.

    Null and empty texts are kept. Long texts are searched in full, and each duplicate row counts.
    """
    benchmark = ParquetFolder(spark, sf_dir).table("benchmark")
    return decontamination.drop_contaminated(docs, benchmark, scratch=scratch)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Replace PII with tags such as ``[EMAIL]``, regardless of position or text length.

    All rows are kept, including duplicates, and nulls are preserved.
    """
    return pii.redact_pii(
        docs, pii.train_pii_model(docs, load_name_gazetteer(spark, sf_dir))
    )


def pack_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Return one row per document chunk with its token ``ids``, sequence and sequence offset.

    Null texts are treated as empty, long texts are split into chunks, and duplicate rows are packed
    separately. Use ``packing.assemble_sequences`` to combine the chunks into sequences.
    """
    return packing.pack(tokenize_documents(docs), SEQUENCE_TOKENS, scratch=scratch)


STAGES = [
    ("language_id", keep_clear_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized in the shared folder and read back by the next stage. These
    tables contain PII; all except the final output are deleted when the run ends.
    """
    docs = repartition_small_input(ParquetFolder(spark, sf_dir).table("documents"))
    *cleaning_stages, (_, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.stage(stage(spark, docs, sf_dir, scratch))
        return stored(final_stage(spark, docs, sf_dir, scratch), "training-pieces")
