"""Queries that run each corpus operator on a folder of Parquet tables with production settings.

Each query leaves only its final result in the shared folder.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from understudy.llm import (
    decontamination,
    hilbert_sharding,
    language_id,
    near_duplicates,
    packing,
    periodic_runs,
    pii,
    prefix_trie,
    tokenization,
    top_k_search,
    toxicity,
    url_filter,
    warc,
)
from understudy.llm.frames import stored
from understudy.llm.pii_candidates import BASE_KINDS
from understudy.llm.pii_names import Gazetteer
from understudy.llm.shingles import Resemblance
from understudy.operators.frames import create_local_frame, repartition_small_input
from understudy.sources.lexicon import FAMILY, GIVEN, Lexicon
from understudy.sources.parquet import LEXICON_TABLE, ParquetFolder
from understudy.sources.workspace import Scratch, create_output_folder

URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_TOKENS = 4096
TOXICITY_THRESHOLD = 0.3


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page by the longest matching rule, falling back to its host's link scores."""
    rules = create_local_frame(spark, URL_RULES, url_filter.RULE_COLUMNS)
    return url_filter.classify_urls(_read_table(spark, folder, "pages"), rules)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, then read them back and summarize each record."""
    with Scratch(spark) as scratch:
        chunks = warc.chunk_pages(_read_table(spark, folder, "pages"), scratch=scratch)
        archives = warc.write_archives(chunks, create_output_folder(spark, "archives"))
    records = warc.summarize_records(warc.read_chunks(archives))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five neighbors by inner product for each vector whose ID is divisible by 50."""
    embeddings = ParquetFolder(spark, folder).table("embeddings")
    vectors = top_k_search.quantize_vectors(
        embeddings, "vec_id", "embedding", scale=256
    )
    hits = top_k_search.top_k(vectors.filter("id % 50 = 0"), vectors, k=5)
    return hits.withColumnRenamed("id", "vec_id")


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    benchmark = ParquetFolder(spark, folder).table("benchmark")
    documents = _read_table(spark, folder, "documents")
    with Scratch(spark) as scratch:
        contamination = decontamination.find_contamination(
            documents, benchmark, scratch=scratch
        )
        counts = contamination.selectExpr(
            "doc_id",
            "n_words",
            "n_hit",
            "bigint(array_size(item_ids)) AS n_items",
            "sha2(array_join(item_ids, ','), 256) AS items_sha256",
            "n_hit > 0 AS contaminated",
        )
        return stored(counts, "contamination")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents by linking pairs whose five-word shingle sets are at least 85% similar."""
    documents = _read_table(spark, folder, "documents")
    return near_duplicates.find_near_duplicates(documents, Resemblance(percent=85))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into training sequences and return each piece's position and checksum."""
    pieces = tokenize_documents(_read_table(spark, folder, "documents"))
    with Scratch(spark) as scratch:
        return stored(
            packing.pack(pieces.drop("ids"), SEQUENCE_TOKENS, scratch=scratch),
            "packing",
        )


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base PII span counts and digest, and all spans as ``kind:start:end``."""
    documents = _read_table(spark, folder, "documents").select("doc_id", "text")
    detections = pii.find_pii(
        documents, pii.train_pii_model(documents, load_name_gazetteer(spark, folder))
    )
    spans_sql = "array_join(transform({}, _s -> concat_ws(':', _s.kind, _s.start, _s.end)), ',')"
    return detections.withColumn(
        "base", F.expr("filter(spans, _s -> _s.is_base)")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(array_size(filter(base, _s -> _s.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_KINDS
        ),
        f"sha2({spans_sql.format('base')}, 256) AS base_sha256",
        f"{spans_sql.format('spans')} AS spans",
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 24 shards of equal row count, clustered by language, source and size.

    Within a Hilbert curve cell, identical texts are adjacent to improve compression. Balancing row
    counts takes priority, so identical texts may still end up in different shards.
    """
    documents = ParquetFolder(spark, folder).table("documents")
    documents = documents.selectExpr(
        "doc_id",
        "lang",
        "source",
        "coalesce(octet_length(text), 0) + 8L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    with Scratch(spark) as scratch:
        sharded = hilbert_sharding.assign_shards(
            scratch.stage(documents),
            dimensions=["lang", "source", "size"],
            tie_breakers=["text_crc32", "doc_id"],
            n_shards=24,
            scratch=scratch,
        )
        assignments = sharded.selectExpr(
            "doc_id",
            "size",
            "text_crc32",
            "'rows' AS law",
            "shard",
            "slot",
            "int(NULL) AS grown_shard",
            "curve_index",
        )
        return stored(assignments, "sharding")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    is_held_out = F.expr("crc32(string(doc_id)) % 3 <=> 1")
    documents = _read_table(spark, folder, "documents").withColumn(
        "held_out", is_held_out
    )
    model = language_id.train_language_model(documents.filter("NOT held_out"))
    predictions = language_id.identify_languages(documents, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    is_held_out = F.expr("crc32(string(doc_id)) % 4 <=> 2")
    documents = _read_table(spark, folder, "documents").select("doc_id", "text")
    labels = ParquetFolder(spark, folder).table("labels").filter(~is_held_out)
    scored = toxicity.score_toxicity(
        documents, toxicity.train_toxicity_model(documents, labels)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def describe_trie(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return every prefix trie node with a digest of the conversation IDs that end there."""
    with Scratch(turns.sparkSession) as scratch:
        trie = prefix_trie.build_trie(turns, conversations, scratch=scratch)
        nodes = prefix_trie.add_endings_digest(trie).selectExpr(
            "* EXCEPT (n_words)", "n_words"
        )
        return stored(nodes, "trie")


def describe_runs(documents: DataFrame) -> DataFrame:
    """Return each document's periodic run count, the run with the most repeats, and two digests.

    Ties go to the first run. One digest covers the list of all runs, and the other covers the
    collapsed text.
    """
    has_more_repeats = "_run.length * _best.period > _best.length * _run.period"
    best_run = f"aggregate(runs, get(runs, 0), (_best, _run) -> if({has_more_repeats}, _run, _best))"
    run_line = "concat(_run.start, ',', _run.length, ',', _run.period, '\\n')"
    document_runs = periodic_runs.find_runs(documents.select("doc_id", "text"))
    return document_runs.selectExpr("*", f"{best_run} AS best").selectExpr(
        "doc_id",
        "bigint(array_size(runs)) AS n_runs",
        "best.*",
        "1000 * best.length DIV best.period AS exponent_milli",
        f"sha2(array_join(transform(runs, _run -> {run_line}), ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )


def tokenize_documents(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces of token IDs, each with an ``ids_crc32`` checksum.

    ``tokenizer_folder`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = tokenization.tokenize_into_pieces(
        documents, path, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def load_name_gazetteer(spark: SparkSession, folder: str) -> Gazetteer:
    """Load names from the folder's lexicon table, falling back to the built-in lexicon."""
    tables = ParquetFolder(spark, folder)
    has_lexicon = LEXICON_TABLE in tables.names()
    lexicon = (
        Lexicon.from_table(tables.table(LEXICON_TABLE))
        if has_lexicon
        else Lexicon.built_in()
    )
    return Gazetteer(frozenset(lexicon.words(GIVEN)), frozenset(lexicon.words(FAMILY)))


def _read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return repartition_small_input(ParquetFolder(spark, folder).table(name))
