"""Order history in files that each cover a small part of several columns at once.

Values of each column are ranked coarsely by boundaries from a bounded sample.
The bits of these ranks are interleaved to one number, along which the rows are
cut into files. Neighbours on this curve are near each other in every column,
so the smallest and largest values that a file keeps let a look-up by any of
the columns skip most files.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COLUMNS = ["customer_id", "product_id", "ts"]
#: Rows from which boundaries are read, bits of a rank, and the fewest files of a table.
SAMPLE, BITS, LEAST_FILES = 20_000, 4, 64
#: Rows of a file in large tables.
FILE_ROWS = 5_000_000


def boundaries(rows: DataFrame, columns: list[str], total: int, bits: int = BITS) -> dict[str, list]:
    """Values that cut each column into 2^``bits`` parts with about as many different values each."""
    drawn = rows.select(*columns).sample(min(1.0, SAMPLE / max(total, 1)), seed=1).toPandas()
    found = {}
    for column in columns:
        values = np.sort(drawn[column].dropna().unique())
        at = np.linspace(0, len(values), 1 << bits, endpoint=False)[1:].astype(int)
        found[column] = sorted(set(values[at].tolist() if drawn[column].dtype == object else [pd.Timestamp(v).to_pydatetime() for v in values[at]])) if len(values) else []
    return found


def curve(cuts: dict[str, list], bits: int = BITS) -> Column:
    """Place of a row on the curve; null ranks lowest."""
    ranks = [reduce(lambda a, b: a + b, [F.coalesce((F.col(c) >= F.lit(v)).cast("long"), F.lit(0)) for v in values], F.lit(0).cast("long"))
             for c, values in cuts.items()]
    places = [F.shiftleft(F.shiftright(rank, bit).bitwiseAND(1), bit * len(ranks) + n) for n, rank in enumerate(ranks) for bit in range(bits)]
    return reduce(lambda a, b: a.bitwiseOR(b), places)


def write_clustered(rows: DataFrame, path: str, columns: list[str] = COLUMNS) -> None:
    """Write all ``rows`` along the curve. Rows of one place are told apart by all columns, so a crowded one is split."""
    total = rows.count()
    files = max(LEAST_FILES, total // FILE_ROWS)
    placed = rows.withColumn("_place", curve(boundaries(rows, columns, total)))
    placed.repartitionByRange(files, "_place", *columns).drop("_place").write.parquet(path)


def _touched(lows: np.ndarray, highs: np.ndarray):
    @F.pandas_udf("long")
    def count(values: pd.Series) -> pd.Series:
        found = values.to_numpy()
        return pd.Series(np.searchsorted(lows, found, side="right") - np.searchsorted(highs, found, side="left"))

    return count


def files_touched(spark: SparkSession, path: str, columns: list[str] = COLUMNS) -> DataFrame:
    """Files of the table at ``path``, and how many of them a look-up by one value of each column has to open on average.

    A file has to be opened if the value lies between its smallest and largest
    one. For each value that is the number of files that start up to it less
    those that end before it. Only the files' bounds come to the driver.
    """
    stored = spark.read.parquet(path)
    keys = {c: F.unix_micros(c) if dict(stored.dtypes)[c] == "timestamp" else F.col(c) for c in columns}
    bounds = stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        *[f(key).alias(f"{name}_{c}") for c, key in keys.items() for name, f in (("low", F.min), ("high", F.max))]).toPandas()
    parts = []
    for column, key in keys.items():
        lows, highs = (np.sort(bounds[f"{side}_{column}"].dropna().to_numpy()) for side in ("low", "high"))
        values = stored.select(key.alias("v")).filter("v is not null").distinct()
        parts.append(values.agg(F.avg(_touched(lows, highs)("v")).alias("avg_files_touched")).select(
            F.lit(column).alias("column_name"), F.lit(len(bounds)).cast("long").alias("files"), "avg_files_touched"))
    return reduce(DataFrame.unionByName, parts)
