"""The newest state of what a stream reports, kept as a log of changes.

Each micro-batch writes the rows that it changed to a folder of its own, which a
replay after a failure overwrites. So a restart counts nothing twice. From time
to time all changes so far are merged into one state. Reading then takes the
newest merged state and the few batches after it, however long the stream runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.streaming.sources import names_in

#: Batches after which the log is merged.
MERGE_EVERY = 50


def _complete(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the batches under ``path`` that were written to the end."""
    return sorted(int(n) for n in names_in(spark, path) if "_SUCCESS" in names_in(spark, f"{path}/{n}"))


def log_folders(spark: SparkSession, log: str) -> list[str]:
    """Folders that hold the newest state: the last merged one and the batches since."""
    merged = _complete(spark, f"{log}/merged")[-1:]
    later = [n for n in map(int, names_in(spark, f"{log}/changes")) if not merged or n > merged[0]]
    return [f"{log}/merged/{n}" for n in merged] + [f"{log}/changes/{n}" for n in sorted(later)]


def newest(spark: SparkSession, log: str, keys: list[str], columns: str) -> DataFrame:
    """The last row that was written for each value of ``keys``; ``columns`` is the schema of the rows."""
    folders = log_folders(spark, log)
    rows = spark.createDataFrame([], f"{columns}, batch_id long")
    if folders:
        rows = spark.read.schema(rows.schema).parquet(*folders)
    others = [c for c in rows.columns if c not in (*keys, "batch_id")]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*others), "batch_id").alias("_row")).select(*keys, "_row.*")


def write_changes(log: str, keys: list[str], columns: str, merge_every: int | None = None) -> Callable[[DataFrame, int], None]:
    """For ``foreachBatch``: adds a batch, which has at most one row for each value of ``keys``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{log}/changes/{batch_id}")
        if (batch_id + 1) % (merge_every or MERGE_EVERY) == 0:
            state = newest(batch.sparkSession, log, keys, columns).withColumn("batch_id", F.lit(batch_id).cast("long"))
            state.write.mode("overwrite").parquet(f"{log}/merged/{batch_id}")
    return write
