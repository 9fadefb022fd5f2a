"""Loading raw tables from a data folder of ``<name>.parquet`` files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.schemas import RAW_TABLES


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan raw table ``name`` with its declared schema.

    Parquet columns are matched by name; filters and projections applied later
    are pushed into this scan by the optimizer.
    """
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(data_dir, name))


def read_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` with the schema its files carry (for profiling)."""
    return spark.read.parquet(table_path(data_dir, name))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the Hadoop file system that serves it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def stream_raw(spark: SparkSession, data_dir: str, name: str,
               files_per_batch: int | None = None) -> DataFrame:
    """Table ``name`` as a stream of its files, with the declared schema.

    A table stored as a folder of part files streams those files in arrival
    order. By default a micro-batch takes every file that has arrived, so a
    job catching up on a backlog runs few, large batches (each batch pays a
    state commit); ``files_per_batch`` caps that to pace a live feed. A
    table stored as one file is picked out of its folder by name.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(RAW_TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(data_dir)
