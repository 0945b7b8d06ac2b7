"""Command-line interface: ``python -m understudy <command> ...``."""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from understudy.cli.options import parse
from understudy.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = parse(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("understudy").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
