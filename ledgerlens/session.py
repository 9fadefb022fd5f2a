"""Storage locations taken from the Spark session.

Published tables and streaming state must live on storage every executor can
reach. Their roots come from the session's configuration, so the cluster
decides where they go:

* tables under ``spark.sql.warehouse.dir`` (the standard home of managed
  tables), or ``ledgerlens.output.dir`` when that is set;
* streaming checkpoints and intermediate results under
  ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def output_root(spark: SparkSession) -> str:
    """Root folder for published tables."""
    configured = spark.conf.get("ledgerlens.output.dir", None)
    if configured:
        return configured
    return spark.conf.get("spark.sql.warehouse.dir")


def checkpoint_root(spark: SparkSession) -> str:
    """Root folder for checkpoints, as the session names it.

    When the session leaves ``spark.checkpoint.dir`` unset, a folder under
    the output root is used and registered with the running context. That
    folder is only safe where every executor sees it, so a cluster whose
    output root is a local path must name the setting itself.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    fallback = _join(output_root(spark), "_checkpoints")
    if not _shared(spark, fallback):
        raise ValueError("set spark.checkpoint.dir to storage that all executors share")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def _shared(spark: SparkSession, path: str) -> bool:
    """Whether executors can read what is written to ``path``."""
    scheme = path.partition(":")[0] if "://" in path or path.startswith("file:") else "file"
    master = spark.sparkContext.master
    return scheme != "file" or master == "local" or master.startswith("local[")


def source_tag(*paths: str) -> str:
    """Short stable tag for a set of input locations.

    Streaming state belongs to one source; keying its folder by the source
    keeps runs over different inputs from resuming each other's progress.
    """
    digest = hashlib.sha1("|".join(paths).encode()).hexdigest()
    return digest[:12]


def table_location(spark: SparkSession, name: str) -> str:
    """Folder holding the files of published table ``name``."""
    return _join(output_root(spark), name)


def state_location(spark: SparkSession, job: str, *sources: str, definition: str = "") -> str:
    """Folder for the checkpoint and result of streaming ``job`` over ``sources``.

    ``definition`` identifies the query's shape (for example its result
    schema and a version); a changed definition gets a new folder instead of
    resuming state written by an older one.
    """
    return _join(checkpoint_root(spark), "ledgerlens", job, source_tag(*sources, definition))
