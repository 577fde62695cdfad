"""Shards of near equal size, from sampled splitters.

Rows are ordered by a key and cut into ranges at quantiles of a sample in
which a row's chance grows with its size. Ranges that turn out overfull are
subdivided. The exact sizes of the ranges then give each row its place in
the whole order, and the order is cut into shards of equal size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import ensure_checkpoint_dir

#: Sampled keys for each range: the more, the more even the ranges.
SAMPLES_PER_RANGE = 20
#: Rows with one key are kept in one shard up to this part of it.
TOGETHER = 0.01


def splitters(rows: DataFrame, total: int, ranges: int) -> np.ndarray:
    """Boundaries that cut ``rows`` (``key``, ``tie``, ``size``) into ranges of about equal size.

    A row is drawn with a chance that grows with its size, about
    ``SAMPLES_PER_RANGE`` draws a range, so a bounded number of keys is read
    however many rows there are. The draw depends only on the row, so a
    repeated task draws the same ones. A key that is drawn for several
    boundaries gives one.
    """
    chance = F.pmod(F.xxhash64("key", "tie"), F.lit(1 << 30)) / float(1 << 30)
    drawn = (rows.select("key", F.floor(F.col("size") * ranges * SAMPLES_PER_RANGE / total + chance).alias("draws"))
             .filter("draws > 0").groupBy("key").agg(F.sum("draws").alias("draws")).orderBy("key").toPandas())
    if drawn.empty:
        return np.array([], "int64")
    reached = drawn["draws"].cumsum().to_numpy()
    at = np.searchsorted(reached, reached[-1] * np.arange(1, ranges) / ranges)
    return np.unique(drawn["key"].to_numpy()[at])


def _offsets(sums: DataFrame) -> DataFrame:
    """Rows and size in front of each piece; one row a piece, so one task can add them up."""
    before = Window.orderBy("range", "piece").rowsBetween(Window.unboundedPreceding, -1)
    return sums.select("range", "piece", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"),
                       F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"))


def shard(docs: DataFrame, shards: int, size: Column, key: Column, tie: Column, ranges: int | None = None) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0, without gaps).

    The sums of ``size`` of two shards differ by no more than the sizes of
    two rows, or of two groups of equal ``key`` that are kept together. These
    share a shard unless they make up more than ``TOGETHER`` of one, and are
    then split where the boundary falls; ``tie`` tells them apart and spreads
    a range that one key overfills over several tasks. ``key`` and ``tie``
    are whole numbers, null counts as 0, as does a null size. An empty table
    gives no rows. Columns named ``shard`` and ``slot`` are replaced.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ranges = ranges or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    zero = F.lit(0).cast("long")
    sized = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce(size.cast("long"), zero).alias("size"),
                        F.coalesce(key.cast("long"), zero).alias("key"), F.coalesce(tie.cast("long"), zero).alias("tie"))
    sized = sized.checkpoint()
    total = max(sized.agg(F.sum("size")).first()[0] or 0, 1)
    bounds = splitters(sized, total, ranges)

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys), dtype="int32")

    ranged = sized.withColumn("range", range_of("key"))
    # An overfull range, such as a key with a third of all rows, is dealt into pieces by the tie.
    filled = ranged.groupBy("range").agg(F.sum("size").alias("bytes"))
    pieces = filled.select("range", F.ceil(F.col("bytes") * ranges / (2 * total)).alias("pieces"))
    dealt = ranged.join(F.broadcast(pieces), "range").withColumn(
        "piece", F.when(F.col("pieces") > 1, F.pmod(F.xxhash64("tie"), "pieces")).otherwise(0))
    sums = dealt.groupBy("range", "piece").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("bytes"))
    here = Window.partitionBy("range", "piece").orderBy("key", "tie", "size")
    placed = (dealt.join(F.broadcast(_offsets(sums)), ["range", "piece"])
              .withColumn("_at", F.col("bytes_before") + F.sum("size").over(here.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2)
              .withColumn("_nth", F.col("rows_before") + F.row_number().over(here) - 1))
    alike = Window.partitionBy("range", "piece", "key")
    middle = F.when(F.sum("size").over(alike) <= TOGETHER * total / shards, (F.min("_at").over(alike) + F.max("_at").over(alike)) / 2).otherwise(F.col("_at"))
    cut = placed.withColumn("_middle", middle).withColumn("shard", F.least(F.floor(F.col("_middle") * shards / total), F.lit(shards - 1)).cast("int")).checkpoint()
    first = cut.groupBy("shard").agg(F.min("_nth").alias("_first"))
    return cut.join(F.broadcast(first), "shard").select(
        *[F.col(f"row.{c}").alias(c) for c in docs.columns if c not in ("shard", "slot")],
        "shard", (F.col("_nth") - F.col("_first")).alias("slot"))
