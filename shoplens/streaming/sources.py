"""Streaming reads of the source tables.

A table is a Parquet dataset ``<folder>/<name>.parquet``: either a folder of
files (new files are picked up as they land) or a single file. A file
stream needs a folder, so a single file is streamed from its parent folder
with a filter on its name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens import schemas


def _status(spark: SparkSession, path: str):
    """The file system of ``path``, and ``path`` as it takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _status(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it doesn't exist."""
    fs, hadoop_path = _status(spark, path)
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)] if fs.exists(hadoop_path) else []


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream source table ``name`` of ``folder`` with its declared schema."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schemas.SOURCE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
