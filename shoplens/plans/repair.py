"""Repair loaded tables from the lines of their source files.

A load that was stopped or ran twice leaves rows missing, changed or written
twice. Each partition of a table is compared with the source lines that belong to
it, by row count and by a sum of row hashes, so no row has to travel for
that. Only partitions that differ are written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.operators.quality import AUDITED_TABLES
from shoplens.plans import warehouse as whs
from shoplens.plans.warehouse import Warehouse
from shoplens.sources.lines import typed_rows


def faulty_partitions(staged: DataFrame, loaded: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Partitions whose loaded rows are not the staged ones, each as often; ``staged_rows`` tells how many they should hold.

    Nulls are hashed with their place, as a hash of several columns passes over them.
    """
    values = [part for c in staged.columns for part in (F.col(c), F.col(c).isNull())]

    def counted(rows: DataFrame, sign: int) -> DataFrame:
        return rows.select(*partition_cols, F.lit(sign).alias("_sign"), (F.xxhash64(*values).cast("decimal(20,0)") * sign).alias("_hash"))

    return (counted(staged, 1).unionByName(counted(loaded, -1)).groupBy(*partition_cols)
            .agg(F.sum("_sign").alias("_rows"), F.sum("_hash").alias("_hashes"), F.count_if(F.col("_sign") > 0).alias("staged_rows"))
            .filter("_rows != 0 or _hashes != 0").select(*partition_cols, "staged_rows"))


def repair_table(wh: Warehouse, table: str, staged: DataFrame) -> int:
    """Make ``table`` hold exactly the rows of ``staged``; returns the number of partitions that were changed.

    ``staged`` must not read the table. After a stop, a rerun repairs what is left.
    """
    partition_cols = whs.partition_columns(wh, table)
    with whs.staging(wh):
        faulty = whs.stage(wh, faulty_partitions(staged, wh.table(table), partition_cols), "faulty")
        count = faulty.count()
        if count:
            marks = faulty.select(*[F.col(c).alias(f"_f_{c}") for c in partition_cols])
            same = [F.col(c).eqNullSafe(F.col(f"_f_{c}")) for c in partition_cols]
            whs.overwrite_partitions(wh, table, staged.join(marks, same, "left_semi"))
            whs.drop_partitions(wh, table, faulty.filter("staged_rows = 0").drop("staged_rows"))
    return count


def repair_load(wh: Warehouse, source_lines: DataFrame) -> dict[str, int]:
    """Repair all loaded tables from ``source_lines``; returns how many partitions of each were changed."""
    return {table: repair_table(wh, table, typed_rows(source_lines.filter(F.col("dataset") == dataset),
                                                      schemas.SOURCE_SCHEMAS[schemas.STAR_SCHEMA[table][0]]))
            for dataset, table in AUDITED_TABLES.items()}
