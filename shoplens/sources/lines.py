"""Lines of comma-separated source files, kept as text, and the typed rows they stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.parsing import plain_boolean, plain_date, plain_double, plain_int, plain_timestamp

#: A comma and the field after it. A field that starts with a quote goes on to the
#: closing quote, or to the end of a line that was cut off. Nothing in here backtracks,
#: so very long fields are safe.
FIELD = r',("[^"]*+(?:""[^"]*+)*+"?+[^,]*+|[^,]*+)'

_PARSERS = {T.IntegerType(): plain_int, T.DoubleType(): plain_double, T.BooleanType(): plain_boolean,
            T.TimestampType(): plain_timestamp, T.DateType(): plain_date}


def fields(line: str | Column) -> Column:
    """The fields of a line as an array of text: quotes around a field removed, doubled quotes in it halved."""
    found = F.regexp_extract_all(F.concat(F.lit(","), F.col(line) if isinstance(line, str) else line), F.lit(FIELD), 1)
    return F.transform(found, lambda f: F.when(f.startswith('"'), F.regexp_replace(F.substring(f, 2, 2 ** 31 - 1), '"("?)', "$1")).otherwise(f))


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines that hold a row: all but each file's header (``line_no`` 1) and empty ones."""
    return lines.filter((F.col("line_no") > 1) & (F.col("line") != ""))


def typed_rows(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """One row per data line, its fields bound to the columns of ``schema`` by position.

    Fields too many are dropped; missing, empty and malformed ones are null.
    """
    split = data_lines(lines).select(fields("line").alias("_fields"))
    columns = []
    for place, field in enumerate(schema.fields):
        text = F.nullif(F.get("_fields", F.lit(place)), F.lit(""))
        columns.append(_PARSERS.get(field.dataType, lambda same: same)(text).alias(field.name))
    return split.select(*columns)
