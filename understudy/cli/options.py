"""The commands and their options."""

import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from understudy.cli import commands
from understudy.functions.lifelike import COUNTRY_CODES
from understudy.jobs.settings import SECRET_VARIABLE, Passes
from understudy.operators.data_keys import MAX_FIELD_NAMES
from understudy.plans.rules import DEFAULT_RULES
from understudy.sources.lexicon import DEFAULT_LOCALE

_TABLES_HELP = f"folder of <table>.parquet, or '{commands.SQL_SOURCE}' for the environment's database"
_NEW_FOLDER_HELP = "folder to create"


def parse(argv: Sequence[str] | None) -> Namespace:
    """The arguments, with the command's function as ``run``."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if "secret" in arguments and not arguments.secret:
        parser.error(f"give --secret or set {SECRET_VARIABLE}")
    return arguments


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="understudy", description="Find and pseudonymize personal data."
    )
    parser.set_defaults(source=None, extended_json=False)
    choices = parser.add_subparsers(required=True, metavar="command")

    def add(run: Callable, options: Callable, **required: str) -> ArgumentParser:
        command = choices.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for name, meaning in required.items():
            command.add_argument(f"--{name}", required=True, help=meaning)
        options(command)
        return command

    detect = add(commands.detect, _detection_options, source=_TABLES_HELP)
    detect.add_argument("--save", metavar="FILE", help="also write all classes as JSON")
    detect.add_argument(
        "--draft-policy",
        metavar="FILE",
        help="also scan the other columns and suggest rules",
    )
    database = add(
        commands.database,
        _rewriting_options,
        source=_TABLES_HELP,
        target=_NEW_FOLDER_HELP,
    )
    database.add_argument(
        "--review", metavar="FOLDER", help="write each treated cell, masked"
    )
    database.add_argument(
        "--mapping",
        metavar="FOLDER",
        help="write each original with its pseudonym; guard it",
    )
    database.add_argument(
        "--register",
        metavar="FOLDER",
        help="give stand-ins that never collide, from this register",
    )
    add(
        commands.audit,
        _rewriting_options,
        source=_TABLES_HELP,
        target="what 'database' wrote",
    )
    report = add(commands.report, _rewriting_options, source=_TABLES_HELP)
    report.add_argument(
        "--like",
        metavar="TARGET",
        help="go by the classes of the run that wrote this folder",
    )
    add(commands.live, _rewriting_options).add_argument(
        "--find-keys",
        action="store_true",
        help="update each table by a key found in its rows",
    )
    catalog = add(
        commands.catalog, _rewriting_options, source="namespace", target="namespace"
    )
    catalog.add_argument(
        "--text-column",
        action="append",
        metavar="TABLE.COLUMN",
        help="a column that holds prose; repeatable (default: by length)",
    )
    schema = "the columns, as in 'id bigint, name string'"
    csv = add(
        commands.csv,
        _rewriting_options,
        source="CSV files",
        target=_NEW_FOLDER_HELP,
        schema=schema,
    )
    csv.add_argument(
        "--crlf", action="store_true", help="the source's records end in CR LF"
    )
    csv.add_argument(
        "--single-line",
        action="store_true",
        help="no value holds a line break, so a large file can be read by many tasks",
    )
    lines = "folder of <collection>.json, or a .parquet table of line_id, collection_name, body"
    documents = add(
        commands.documents, _rewriting_options, source=lines, target=_NEW_FOLDER_HELP
    )
    documents.add_argument(
        "--extended-json",
        action="store_true",
        help="keep the numbers, dates and ids that the export wraps in $numberLong and the like",
    )
    add(
        commands.nested,
        _rewriting_options,
        source="a Parquet table",
        target=_NEW_FOLDER_HELP,
    )
    feed = add(
        commands.feed,
        _rewriting_options,
        source=f"{_TABLES_HELP}; classified at the first start",
        table="the table whose changes arrive",
        changes="folder in which Parquet files with a change_id arrive",
        target="folder for the output and the checkpoint",
    )
    feed.add_argument(
        "--every", help="keep running, as in '1 minute' (default: catch up and stop)"
    )

    folder = "folder of <table>.parquet"
    add(
        commands.track,
        _rewriting_options,
        source=folder,
        target="folder for the summaries",
    )
    add(commands.keys, _key_option, source=_TABLES_HELP)
    add(
        commands.register,
        _rewriting_options,
        source=_TABLES_HELP,
        target="the register; guard it",
    )
    layouts = add(
        commands.layouts,
        _rewriting_options,
        source=_TABLES_HELP,
        target=_NEW_FOLDER_HELP,
    )
    layouts.add_argument(
        "--least-phones",
        type=int,
        default=3,
        help="that must share a layout (default: 3)",
    )
    numbers = add(commands.numbers, _detection_options, source=_TABLES_HELP)
    numbers.add_argument(
        "--documents", help=f"search these instead of the tables: {lines}"
    )
    numbers.add_argument(
        "--draft-policy", metavar="FILE", help="write rules for what is confirmed"
    )
    truth = "a policy file with the true type of some string columns, 'keep' for harmless ones"
    tune = add(
        commands.tune,
        _detection_options,
        source=_TABLES_HELP,
        truth=truth,
        target=_NEW_FOLDER_HELP,
    )
    tune.add_argument(
        "--by",
        default="NULL",
        help="SQL that cuts each column into examples, as in 'year(added)'",
    )
    marked = "a Parquet table of fold ('train' or 'test'), body and entities"
    add(commands.learn, _lexicon_option, source=marked, target=_NEW_FOLDER_HELP)
    return parser


def _lexicon_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--lexicon",
        help="Parquet table of word, kind and locale (default: name_lexicon.parquet in or beside"
        " the source, else a short built-in list)",
    )


def _key_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--key", default="id", help="the column that names a row (default: id)"
    )


def _detection_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--rules", metavar="FILE", help="start from the rules that 'tune' saved"
    )
    command.add_argument(
        "--sample-size",
        type=int,
        help=f"distinct values to sample per column (default: {DEFAULT_RULES.sample_size})",
    )
    for kind in commands.VOTE_TYPES:
        usual = getattr(DEFAULT_RULES, f"{kind}_percent")
        command.add_argument(
            f"--{kind}-percent",
            type=int,
            help=f"a vote for {kind} needs more than this share of hits (default: {usual})",
        )
    for kind in commands.KEYWORD_LISTS:
        command.add_argument(
            f"--{kind}-keyword",
            action="append",
            default=[],
            metavar="WORD",
            help=f"a further {kind} keyword in column names; repeatable",
        )
    command.add_argument(
        "--whole-words",
        action="store_true",
        help="match keywords only as whole words of a name",
    )
    command.add_argument(
        "--data-keys",
        type=int,
        nargs="?",
        const=MAX_FIELD_NAMES,
        metavar="N",
        help="in documents and VARIANT columns, take keys for data where a path has more than N"
        " (default: %(const)s)",
    )
    command.add_argument(
        "--json-columns",
        action="store_true",
        help="find the string columns that hold JSON documents, and treat each path inside them",
    )
    _lexicon_option(command)
    _key_option(command)


def _rewriting_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--secret",
        default=os.environ.get(SECRET_VARIABLE),
        help=f"keys the pseudonyms; prefer ${SECRET_VARIABLE}, which process lists do not show",
    )
    command.add_argument(
        "--locale",
        default=DEFAULT_LOCALE,
        help="locale of invented names (default: %(default)s)",
    )
    command.add_argument(
        "--name-length",
        type=int,
        help="words per invented name (default: enough not to collide)",
    )
    command.add_argument(
        "--max-length",
        type=int,
        help="give lifelike stand-ins, with names and addresses of at most this length",
    )
    command.add_argument(
        "--country-code",
        action="append",
        help=f"one that lifelike numbers keep; repeatable (default: {' '.join(COUNTRY_CODES)})",
    )
    command.add_argument(
        "--ignore-case",
        action="store_true",
        help="find names on file in prose whatever their case",
    )
    command.add_argument(
        "--extended-patterns",
        action="store_true",
        help="also replace accented mailboxes, cards, IP addresses and foreign phones in prose",
    )
    command.add_argument(
        "--phone-layouts",
        metavar="FOLDER",
        help="also replace in prose what 'layouts' has learned",
    )
    command.add_argument(
        "--numeric-phones",
        action="store_true",
        help="also replace whole numbers, at any depth, where most of a field's are phones on file",
    )
    command.add_argument(
        "--policy", help="YAML file of column rules that override detection"
    )
    command.add_argument(
        "--passes", choices=[p.value for p in Passes], default=Passes.BOTH.value
    )
    command.add_argument(
        "--all-columns-as-text",
        action="store_true",
        help="run the second pass on every string column, not only on text columns",
    )
    command.add_argument(
        "--entity-model",
        metavar="FOLDER",
        help="a model saved by 'learn', to recognize names by",
    )
    _detection_options(command)
