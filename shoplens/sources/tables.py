"""Read the source tables of one data folder.

Each table is one Parquet dataset ``<folder>/<name>.parquet`` (a file or a
folder of files). Reads use the declared schema, so column pruning and
filter pushdown reach the Parquet scan and no schema inference pass runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shoplens import schemas
from shoplens.session import configure


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read source table ``name`` from ``folder`` with its declared schema."""
    schema = schemas.SOURCE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class SourceTables:
    """Lazy accessors for the source tables of one folder."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        configure(self.spark)

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.folder, name)

    @property
    def purchases(self) -> DataFrame:
        return self.table("purchases")

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def sensor_events(self) -> DataFrame:
        return self.table("sensor_events")

    @property
    def load_marks(self) -> DataFrame:
        return self.table("load_marks")

    @property
    def purchase_feed(self) -> DataFrame:
        return self.table("purchase_feed")

    @property
    def order_lines(self) -> DataFrame:
        return self.table("order_lines")

    @property
    def source_lines(self) -> DataFrame:
        return self.table("source_lines")
