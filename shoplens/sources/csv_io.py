"""Comma-separated files: typed staging scans and exports.

Staging binds fields by position to declared columns (a header line is
skipped, not trusted), so a file whose header says ``timestamp, year …``
lands in ``ts, yr …``. An unparsable number becomes null rather than
failing the load. Exports write a folder of UTF-8 files with a header line
and a bounded number of rows, that the staging scan reads back unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shoplens import schemas

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
#: Rows of an exported file. Values may hold line breaks, so one task reads a file whole.
ROWS_PER_FILE = 250_000

#: Options that make text survive a write and a read unchanged: no trimming
#: of leading or trailing spaces, and values with commas, quotes or line
#: breaks quoted the standard way (a quote inside is doubled).
_ROUND_TRIP = {
    "header": "true",
    "encoding": "UTF-8",
    "timestampFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
}


def staging_schema(entity: str) -> T.StructType:
    """Staging columns of an entity: the source columns, with times as text."""
    source = schemas.SOURCE_SCHEMAS[entity]
    fields = []
    for f in source.fields:
        dtype = T.StringType() if isinstance(f.dataType, (T.TimestampType, T.DateType)) else f.dataType
        fields.append(T.StructField(f.name, dtype, True))
    return T.StructType(fields)


def csv_staging_scan(spark: SparkSession, path: str, entity: str,
                     schema: T.StructType | None = None, multi_line: bool = False) -> DataFrame:
    """Typed positional scan of CSV files at ``path`` for ``entity``.

    Large files are split over tasks. Files with line breaks inside quoted
    fields need ``multi_line``, which reads each file in one task.
    """
    return (spark.read.schema(schema or staging_schema(entity))
            .options(**_ROUND_TRIP)
            .option("enforceSchema", "true")
            .option("multiLine", multi_line)
            .option("mode", "PERMISSIVE")
            .csv(path))


def csv_export(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``df`` as UTF-8 CSV files with a header line and up to ``rows_per_file`` rows into a new folder."""
    (df.write.options(**_ROUND_TRIP).option("maxRecordsPerFile", rows_per_file)
     .mode("errorifexists").csv(path))


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files written by :func:`csv_export` with their declared schema."""
    return (spark.read.schema(schema).options(**_ROUND_TRIP)
            .option("multiLine", "true").option("mode", "FAILFAST").csv(path))
