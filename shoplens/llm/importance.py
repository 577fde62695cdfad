"""Draw documents towards the distribution of a target corpus, by importance resampling.

Words and word pairs are hashed into buckets. A document weighs more the more
common its buckets are in the target than in the documents as a whole. Random
noise on top of the weights turns "the highest scores" into a weighted draw
without replacement. Where the drawn part ends is found by selection, not by
sorting all documents: the median of the tasks' medians, weighted by how many
keys each task has left, always discards a fixed part of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from shoplens.session import run_dir

#: Letters, digits and all that is not ASCII make words; A-Z become a-z, the rest separates.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: So few keys are looked at in the driver at once; more go through another round.
FEW_KEYS = 10_000
LAST = (1 << 63) - 1


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


def feature_buckets(found: list[bytes], buckets: int, longest: int) -> np.ndarray:
    """Bucket of every run of 1 to ``longest`` words, repeats included."""
    runs = chain.from_iterable(map(b" ".join, zip(*(found[i:] for i in range(n)))) for n in range(2, longest + 1))
    return np.fromiter(map(crc32, chain(found, runs)), np.int64) % buckets


def bucket_counts(texts: DataFrame, text_col: str, buckets: int, longest: int) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket; added up within each task first."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(feature_buckets(words(text), buckets, longest), minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    counted = texts.select(F.col(text_col).alias("text")).mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for bucket, n in counted.collect():
        out[bucket] = n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the source, smoothed by one."""
    all_source, all_target = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def _order(*values) -> Column:
    return F.struct(*[(F.lit(v).cast("long") if isinstance(v, int) else F.col(v)).alias(f"k{n}") for n, v in enumerate(values)])


def _medians(pivot: tuple[int, ...]):
    """For the keys of a task up to ``pivot`` and for those after it: how many there are, and their median."""
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys = np.concatenate([np.zeros((0, len(pivot)), np.int64), *[batch.to_numpy(np.int64) for batch in batches]])
        keys = keys[np.lexsort(keys.T[::-1])]
        after = np.zeros(len(keys), bool)
        for column, at in zip(keys.T[::-1], pivot[::-1]):
            after = (column > at) | (column == at) & after
        for side in (False, True):
            part = keys[after == side]
            if len(part):
                yield pd.DataFrame([(side, len(part), part[(len(part) - 1) // 2].tolist())], columns=["after", "n", "median"])
    return split


def nth_key(keys: DataFrame, nth: int) -> tuple[int, ...]:
    """The ``nth`` smallest row (from 1) of ``keys``, whose columns are whole numbers without nulls; no row is repeated.

    Each round splits the keys that are left at the weighted median of the
    tasks' medians, so at least a quarter of them is discarded.
    """
    columns, low, high = keys.columns, None, None
    pivot = (-LAST - 1,) * len(columns)
    while True:
        left = keys
        # The first column alone is compared as well, since the scan can skip files and pages by it.
        if low:
            left = left.filter((F.col(columns[0]) >= low[0]) & (_order(*columns) > _order(*low)))
        if high:
            left = left.filter((F.col(columns[0]) <= high[0]) & (_order(*columns) <= _order(*high)))
        parts = left.mapInPandas(_medians(pivot), "after boolean, n long, median array<long>").collect()
        before = sum(p["n"] for p in parts if not p["after"])
        after = nth > before
        if after:
            low, nth = pivot, nth - before
        else:
            high = pivot
        parts = sorted((tuple(p["median"]), p["n"]) for p in parts if p["after"] == after)
        total = sum(n for _, n in parts)
        if total <= FEW_KEYS:
            left = keys.filter(_order(*columns) > _order(*low)) if low else keys
            left = left.filter(_order(*columns) <= _order(*high)) if high else left
            return sorted(map(tuple, left.collect()))[nth - 1]
        reached = np.cumsum([n for _, n in parts])
        pivot = parts[int(np.searchsorted(reached, total / 2))][0]


def resample(docs: DataFrame, target: DataFrame, percent: int, seed: int = 7, buckets: int = 10_000, longest: int = 2,
             min_words: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Weigh all ``docs`` and draw ``percent`` of those with ``min_words`` words or more.

    Returns ``id_col``, ``n_features``, ``weight`` (mean gain of the
    document's features), ``score`` (weight plus noise drawn from ``seed`` and
    the id) and ``rank``: 1, 2, 3 ... by falling score for drawn documents, null
    for all others. Ids are whole numbers; of equal scores the smaller id comes
    first. Null and empty texts have no features and weight 0. A missing id
    counts as an empty one for the noise and comes last among equal scores.
    Repeated rows are drawn on their own. An empty table gives no rows; an
    empty target favours rare buckets. Other columns are ignored.
    """
    spark, (path, drawn_path) = docs.sparkSession, (run_dir(docs.sparkSession, f"sample-{part}") for part in ("scores", "drawn"))
    gains = bucket_gains(*(bucket_counts(t, text_col, buckets, longest) for t in (docs, target)))

    @F.pandas_udf("words long, features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = words(text)
            mine = feature_buckets(found, buckets, longest)
            rows.append((len(found), len(mine), int(gains[mine].sum()) // max(len(mine), 1)))
        return pd.DataFrame(rows, columns=["words", "features", "weight"], dtype="int64")

    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / float(1 << 32))))
    # ``behind`` rises as the score falls; ``tie`` and ``row`` make every key different.
    (docs.select(F.col(id_col).alias("id"), weigh(text_col).alias("w")).select("id", "w.*")
     .withColumn("score", F.col("weight") + noise).withColumn("behind", -F.col("score"))
     .withColumn("tie", F.coalesce(F.col("id").cast("long"), F.lit(LAST))).withColumn("row", F.monotonically_increasing_id())
     .sortWithinPartitions("behind").write.parquet(path))
    scored, key = spark.read.parquet(path), ["behind", "tie", "row"]
    result = [F.col("id").alias(id_col), F.col("features").alias("n_features"), "weight", "score"]
    able = scored.filter(F.col("words") >= min_words)
    wanted = able.count() * percent // 100
    if not wanted:
        return scored.select(*result, F.lit(None).cast("long").alias("rank"))
    last = nth_key(able.select(*key), wanted)
    is_drawn = (F.col("words") >= min_words) & (_order(*key) <= _order(*last))

    # Ranges of the order with their sizes number the drawn rows without one task seeing them all.
    (scored.filter(is_drawn).repartitionByRange(*key).withColumn("range", F.spark_partition_id()).write.parquet(drawn_path))
    ranges = spark.read.parquet(drawn_path)
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("range").count().select("range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    ranked = ranges.join(F.broadcast(starts), "range").withColumn(
        "rank", F.col("start") + F.row_number().over(Window.partitionBy("range").orderBy(*key)))
    return ranked.select(*result, "rank").unionByName(scored.filter(~is_drawn).select(*result, F.lit(None).cast("long").alias("rank")))
