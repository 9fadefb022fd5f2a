"""Results per key that stay right while rows arrive in any order.

Some results can't be kept as running totals: a late order can split a period
of a customer's address history, and a late event can join two visits. Here
every portion of new rows goes into a row store, and the results of only those
keys that it touches are derived anew, from their own stored rows.

Both the rows and the results are written under the portion's number. A
portion that is applied again after a stop replaces its own files, so it
changes nothing. A key's current results are those of the last portion that
touched it; earlier ones stay on storage but are no longer read as current.
Rows are stored in buckets by key, so a small portion reads only a few of them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.streaming.live import partition_ids

_PORTION, _BUCKET = "_portion", "_bucket"


def _write(df: DataFrame, folder: str, *partitions: str) -> None:
    (df.hint("rebalance", *partitions).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(folder))


def apply_portion(rows: DataFrame, portion: int, where: str, keys: Sequence[str],
                  derive: Callable[[DataFrame], DataFrame], buckets: int = 16) -> None:
    """Store ``rows`` and derive the results of every key in them anew.

    ``derive`` gets all stored rows of the touched keys, repeated ones
    included, and returns their results with the key columns. Keys are not
    NULL. A store keeps its number of ``buckets``.
    """
    spark = rows.sparkSession
    _write(rows.withColumns({_PORTION: F.lit(portion), _BUCKET: F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")}),
           f"{where}/rows", _PORTION, _BUCKET)
    if not partition_ids(spark, f"{where}/rows", _PORTION):
        return  # nothing but empty portions so far
    stored = spark.read.parquet(f"{where}/rows")
    touched = stored.where(F.col(_PORTION) == portion).select(_BUCKET, *keys).distinct()
    # At most one number per bucket, so that Spark skips the folders of all others.
    hit = [r[0] for r in touched.select(_BUCKET).distinct().collect()]
    own = stored.where(F.col(_BUCKET).isin(hit)).join(touched, [_BUCKET, *keys], "left_semi").drop(_PORTION, _BUCKET)
    _write(derive(own).withColumn(_PORTION, F.lit(portion)), f"{where}/results", _PORTION)


def current_results(spark: SparkSession, where: str, keys: Sequence[str], schema: StructType) -> DataFrame:
    """For every key, the results of the last portion that touched it; none if nothing was stored yet."""
    if not partition_ids(spark, f"{where}/results", _PORTION):
        return spark.createDataFrame([], schema)
    results = spark.read.parquet(f"{where}/results")
    last = results.groupBy(*keys).agg(F.max(_PORTION).alias(_PORTION))
    return results.join(last, [*keys, _PORTION], "left_semi").drop(_PORTION)


def follow(stream: DataFrame, where: str, keys: Sequence[str], prepare: Callable[[DataFrame], DataFrame],
           derive: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply everything that has arrived on ``stream``, one portion per micro-batch; return the current results.

    The checkpoint remembers which files were taken in, so the next call only
    reads new ones. ``prepare`` turns a micro-batch into the rows to store.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_portion(prepare(batch), batch_id, where, keys, derive)

    (stream.writeStream.foreachBatch(apply).option("checkpointLocation", f"{where}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    spark = stream.sparkSession
    schema = derive(prepare(spark.createDataFrame([], stream.schema))).schema
    return current_results(spark, where, keys, schema)
