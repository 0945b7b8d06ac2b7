"""The command line: ``python -m understudy.llm <command> SOURCE TARGET [options]``.

Each command reads a Parquet table, applies one operator, and writes to a new folder. It leaves
nothing behind in the shared folder.
"""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from understudy.llm import (
    chat_format,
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
from understudy.llm.pii_names import Gazetteer
from understudy.llm.saved_models import Model, load_model, save_model
from understudy.llm.shingles import Resemblance
from understudy.operators.frames import repartition_small_input
from understudy.session import build_session
from understudy.sources.files import Files
from understudy.sources.lexicon import FAMILY, GIVEN, Lexicon
from understudy.sources.workspace import Scratch


def filter_urls(pages: DataFrame, options: Namespace, scratch: Scratch) -> None:
    """Allow or block each page, by rules and by the links between hosts."""
    reader = pages.sparkSession.read.options(
        header=True, enforceSchema=False, mode="FAILFAST"
    )
    rules = reader.csv(options.rules, url_filter.RULE_COLUMNS)
    url_filter.classify_urls(pages, rules, scratch=scratch).write.parquet(
        options.target
    )


def archive(pages: DataFrame, options: Namespace, scratch: Scratch) -> None:
    """Write pages as web archives, storing equal payloads once."""
    warc.write_archives(warc.chunk_pages(pages, scratch=scratch), options.target)


def search(embeddings: DataFrame, options: Namespace, scratch: Scratch) -> None:
    """Find each query's highest inner products among the embeddings."""
    queries, corpus = (
        top_k_search.quantize_vectors(vectors, "vec_id", "embedding", options.scale)
        for vectors in (
            embeddings.sparkSession.read.parquet(options.queries),
            embeddings,
        )
    )
    top_k_search.top_k(queries, corpus, options.k).write.parquet(options.target)


def decontaminate(documents: DataFrame, options: Namespace, scratch: Scratch) -> None:
    """Drop the documents that hold a passage of a benchmark, or cut those passages out."""
    benchmark = documents.sparkSession.read.parquet(options.benchmark)
    clean = (
        decontamination.cut_passages
        if options.cut
        else decontamination.drop_contaminated
    )
    clean(documents, benchmark, options.window, scratch).write.parquet(options.target)


def format_chats(turns: DataFrame, options: Namespace, scratch: Scratch) -> None:
    """Render conversations, with the spans of their turns and of the loss mask."""
    chat_format.format_conversations(turns).write.parquet(options.target)


def deduplicate(documents: DataFrame, options: Namespace, scratch: Scratch) -> None:
    """Keep one document of each group of near duplicates."""
    unique = near_duplicates.drop_near_duplicates(
        documents, Resemblance(options.percent), scratch
    )
    unique.write.parquet(options.target)


def pack(documents: DataFrame, options: Namespace, scratch: Scratch) -> None:
    """Tokenize documents and pack them into training sequences."""
    capacity = options.capacity
    pieces = tokenization.tokenize_into_pieces(
        documents, options.tokenizer, options.end_id, capacity
    )
    packing.assemble_sequences(
        packing.pack(pieces, capacity, scratch=scratch)
    ).write.parquet(options.target)


def redact(documents: DataFrame, options: Namespace, scratch: Scratch) -> None:
    """Replace personal data by tags."""
    spark = documents.sparkSession

    def train() -> pii.PiiModel:
        path = options.lexicon
        lexicon = (
            Lexicon.from_table(spark.read.parquet(path)) if path else Lexicon.built_in()
        )
        names = Gazetteer(
            frozenset(lexicon.words(GIVEN)), frozenset(lexicon.words(FAMILY))
        )
        return pii.train_pii_model(documents, names)

    model = _load_or_train(spark, pii.PiiModel, options.model, train)
    pii.redact_pii(documents, model).write.parquet(options.target)


def shard(rows: DataFrame, options: Namespace, scratch: Scratch) -> None:
    """Write shards whose files can be skipped by any of several columns."""
    assigned = hilbert_sharding.assign_shards(
        rows, options.by, [options.key], options.shards, scratch=scratch
    )
    hilbert_sharding.write_shards(assigned, options.by, options.target)


def identify_languages(
    documents: DataFrame, options: Namespace, scratch: Scratch
) -> None:
    """Add each document's language and its probability."""
    model = _load_or_train(
        documents.sparkSession,
        language_id.LanguageModel,
        options.model,
        lambda: language_id.train_language_model(documents),
    )
    language_id.identify_languages(documents, model).write.parquet(options.target)


def build_trie(turns: DataFrame, options: Namespace, scratch: Scratch) -> None:
    """Write the nodes of the conversations' prefix trie, and the node at which each one ends."""
    trie = prefix_trie.build_trie(
        turns, block_turns=options.block_turns, scratch=scratch
    )
    trie.nodes.write.parquet(f"{options.target}/nodes")
    trie.endings.write.parquet(f"{options.target}/endings")


def collapse_runs(documents: DataFrame, options: Namespace, scratch: Scratch) -> None:
    """Cut each stretch that repeats word for word down to its first period."""
    repetition = periodic_runs.Repetition(options.least_words, options.least_repeats)
    periodic_runs.collapse_runs(documents, repetition).write.parquet(options.target)


def score_toxicity(documents: DataFrame, options: Namespace, scratch: Scratch) -> None:
    """Add each document's probability of being toxic, or drop the toxic ones."""
    spark = documents.sparkSession

    def train() -> toxicity.ToxicityModel:
        labels = spark.read.parquet(options.labels) if options.labels else None
        return toxicity.train_toxicity_model(documents, labels)

    model = _load_or_train(spark, toxicity.ToxicityModel, options.model, train)
    print(json.dumps(model.voter_report(), indent=2))
    if options.drop_from is None:
        toxicity.score_toxicity(documents, model).write.parquet(options.target)
    else:
        toxicity.drop_toxic(documents, model, options.drop_from).write.parquet(
            options.target
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A target that exists is refused before any work is done."""
    options = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    if Files(spark).exists(options.target):
        raise FileExistsError(options.target)
    with Scratch(spark) as scratch:
        options.run(
            repartition_small_input(spark.read.parquet(options.source)),
            options,
            scratch,
        )


def _load_or_train(
    spark: SparkSession, kind: type[Model], path: str | None, train: Callable[[], Model]
) -> Model:
    if path and Files(spark).exists(path):
        return load_model(spark, kind, path)
    model = train()
    if path:
        save_model(spark, model, path)
    return model


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "python -m understudy.llm", description="Prepare training data."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, columns: str) -> Callable:
        name = run.__name__.replace("_", "-")
        own = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        own.add_argument("source", help=f"a Parquet table with {columns}")
        own.add_argument("target", help="a new folder")
        own.set_defaults(run=run)
        return own.add_argument

    model_help = (
        "a JSON file: used if it exists, and otherwise trained on the source and saved"
    )

    option = command(filter_urls, "page_id, url and html")
    option(
        "--rules", required=True, help="a CSV file with the header verdict,host,path"
    )

    command(archive, "page_id, url and html")

    option = command(search, "vec_id and embedding")
    option(
        "--queries",
        required=True,
        help="a table like the source; none finds its own id",
    )
    option("-k", type=int, default=5, help="results per query")
    option(
        "--scale",
        type=int,
        default=256,
        help="a component x counts as floor(scale * x)",
    )

    option = command(decontaminate, "text")
    option("--benchmark", required=True, help="a Parquet table with item_id and text")
    option("--window", type=int, default=10, help="the words in a passage")
    option(
        "--cut", action="store_true", help="keep every document, without the passages"
    )

    command(format_chats, "conv_id, turn, role and text")

    option = command(deduplicate, "doc_id and text")
    option(
        "--percent",
        type=int,
        default=80,
        help="the least similarity of near duplicates",
    )

    option = command(pack, "doc_id and text")
    option("--tokenizer", required=True, help="a JSON file of the tokenizers library")
    option("--end-id", type=int, required=True, help="the id that ends each document")
    option("--capacity", type=int, default=4096, help="the most tokens in a sequence")

    option = command(redact, "text")
    option("--model", help=model_help)
    option("--lexicon", help="a Parquet table of name words to train with")

    option = command(shard, "any columns")
    option(
        "--by", nargs="+", required=True, help="the columns that readers will filter on"
    )
    option("--shards", type=int, required=True, help="how many to write")
    option("--key", default="doc_id", help="a column that tells rows apart")

    option = command(identify_languages, "text and, for training, lang")
    option("--model", help=model_help)

    option = command(build_trie, "conv_id, turn, role and text")
    option(
        "--block-turns", type=int, default=4, help="the turns that are hashed together"
    )

    option = command(collapse_runs, "text")
    option(
        "--least-words", type=int, default=6, help="the shortest stretch that counts"
    )
    option(
        "--least-repeats", type=int, default=4, help="how often its period must come"
    )

    option = command(score_toxicity, "text and, with labels, doc_id")
    option("--model", help=model_help)
    option(
        "--labels",
        help="a Parquet table with doc_id and toxic, to learn more words from",
    )
    option(
        "--drop-from", type=float, help="write only the documents that score below this"
    )
    return parser
