"""Read a folder in which each table is a Parquet file or folder named ``<table>.parquet``."""

import logging
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from understudy.concurrency import map_concurrently
from understudy.sources.database import (
    DEFAULT_SCHEMA,
    Database,
    get_base_tables,
    get_declared_types,
)
from understudy.sources.files import Files

log = logging.getLogger(__name__)

SUFFIX = ".parquet"
CATALOG_TABLE = "column_catalog"
LEXICON_TABLE = "name_lexicon"

# Characters that make Spark treat a file as hidden, or parse its name as a path or glob.
_UNSAFE_FILE_NAME_PATTERN = re.compile(r"^[_.]|[/\\:*?\[\]{}]")


def to_file_stem(table: str) -> str:
    """Convert a table name to a file stem by percent-encoding unsafe characters."""
    return _UNSAFE_FILE_NAME_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", table)


class ParquetFolder:
    """Reads the tables in a folder, opening each at most once per instance."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        """Return a table's storage path."""
        return f"{self.folder}/{to_file_stem(name)}{SUFFIX}"

    def names(self) -> list[str]:
        """List the names of all stored tables."""
        entries = Files(self.spark).names(self.folder)
        return [
            entry.removesuffix(SUFFIX) for entry in entries if entry.endswith(SUFFIX)
        ]

    def table(self, name: str) -> DataFrame:
        """Load a table, reusing its DataFrame on later calls."""
        if name not in self._opened:
            self._opened[name] = self.spark.read.parquet(self.path(name))
        return self._opened[name]

    def tables(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Load several tables, listing their files and reading their schemas concurrently."""
        return map_concurrently(self.spark, names, self.table)

    def stream(
        self, name: str, schema: StructType | str, **options: object
    ) -> DataFrame:
        """Read a table as a file stream; ``options`` are passed to Spark's file source."""
        path = self.path(name)
        if not Files(self.spark).is_folder(path):
            # The file source takes a folder or a glob, but not the path of a single file.
            path = f"{path[:-1]}[{path[-1]}]"
        return self.spark.readStream.schema(schema).options(**options).parquet(path)

    def discover(self, schema: str = DEFAULT_SCHEMA, key: str = "id") -> Database:
        """Discover the folder's tables and return them as a ``Database``.

        If a ``column_catalog`` table exists, load the stored base tables of ``schema`` with their
        declared types. Otherwise, load every table except the name lexicon.
        """
        stored_names = self.names()
        if CATALOG_TABLE not in stored_names:
            return Database(
                self.tables(name for name in stored_names if name != LEXICON_TABLE),
                key=key,
            )
        catalog_df = self.table(CATALOG_TABLE)
        catalog_names = {
            row["table_name"] for row in get_base_tables(catalog_df, schema).collect()
        }
        names = sorted(
            name for name in catalog_names if to_file_stem(name) in stored_names
        )
        if missing := tuple(sorted(catalog_names - set(names))):
            log.warning(
                "the catalog lists tables that %s lacks: %s", self.folder, missing
            )
        return Database(
            self.tables(names),
            get_declared_types(catalog_df, names, schema),
            key,
            missing,
        )
