"""Read and write CSV files (RFC 4180, UTF-8, with a header) that round-trip losslessly.

Quotes, line breaks, padding and microseconds are preserved. An empty field is null, and ``""`` is
the empty string. In multiline mode each file is read by a single task, so keep file sizes moderate.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT_RECORD_COLUMN = "_unreadable_record"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a new folder of CSV files.

    Records always end in a line feed: with any other line separator, Spark's writer would also
    rewrite the line feeds inside values.
    """
    df.write.options(
        **_CSV_OPTIONS,
        lineSep="\n",
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    ).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    line_sep: str = "\n",
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files; a header that does not match ``schema`` fails the read.

    The extra column ``CORRUPT_RECORD_COLUMN`` holds the raw text of each malformed record.
    Without ``multi_line``, every line is a record, and large files are split across tasks.
    """
    return (
        spark.read.schema(
            StructType([*schema, StructField(CORRUPT_RECORD_COLUMN, StringType())])
        )
        .options(
            **_CSV_OPTIONS,
            multiLine=multi_line,
            # An explicit separator stops the parser from normalizing line breaks inside values.
            lineSep=line_sep,
            # This defaults to the NUL character, which the parser then drops from values.
            charToEscapeQuoteEscaping='"',
            enforceSchema=False,
            columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
            # Empty fields are null with any null marker; the default would also read "" as null.
            nullValue=uuid.uuid4().hex,
        )
        .csv(path)
    )
