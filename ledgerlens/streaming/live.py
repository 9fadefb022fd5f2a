"""Reports kept current while rows arrive as a stream.

Each job is a Structured Streaming query:

* a streaming de-duplication (``dropDuplicates`` on the row's identity)
  drops repeats however far apart they arrive; its state lives in the
  checkpoint;
* a streaming aggregation keeps the running totals per key; late rows
  simply update their own key, since no watermark discards anything;
* in update mode, each micro-batch emits only the keys it changed, and
  ``foreachBatch`` writes them into a change table partitioned by batch id.
  A replayed batch overwrites its own partition, so a restart from the
  checkpoint neither loses nor double counts rows.

The result table is the latest version of every key in the change table.
Every ``SNAPSHOT_EVERY`` batches the current result is written as a snapshot
named by its last batch, and reads start from the newest snapshot, so the
cost of reading the result follows its size and the recent changes, not the
stream's whole history.
State and changes live under the session's checkpoint folder, keyed by the
job and its source, so each source has its own progress.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.functions import parse_date
from ledgerlens.session import state_location
from ledgerlens.sources.tables import stream_raw, table_path

_BATCH = "_batch_id"
# Bump when a job's logic changes without changing its result schema, so
# that runs start new state instead of resuming the old query's.
STATE_VERSION = "2"


# Keeps state on the executors' disks, so the keys seen may outgrow their memory.
_STATE_STORE = ("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def _write_changes(where: str, keys: Sequence[str], schema: StructType):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(_BATCH, F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(_BATCH).parquet(where + "/changes"))
        compact(batch.sparkSession, where, keys, schema)
    return write


def _start(writer, spark: SparkSession):
    """Start the query with its own state store setting; the session keeps its."""
    name, provider = _STATE_STORE
    before = spark.conf.get(name)
    spark.conf.set(name, provider)
    try:
        return writer.start()
    finally:
        spark.conf.set(name, before)


def partition_ids(spark: SparkSession, folder: str, column: str) -> list[int]:
    """Ids of the ``column=<id>`` sub-folders of ``folder`` (none if it is missing).

    A listing of folder names through the Hadoop file system: one entry per
    batch or snapshot, no data read.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    prefix = column + "="
    return sorted(int(st.getPath().getName()[len(prefix):]) for st in fs.listStatus(path)
                  if st.isDirectory() and st.getPath().getName().startswith(prefix))


def _log_since_snapshot(spark: SparkSession, where: str) -> tuple[DataFrame | None, int]:
    """Rows of the newest snapshot (tagged with its batch id) plus the changes
    written after it, and the id of the last batch covered."""
    snapshots = partition_ids(spark, where + "/snapshots", _BATCH)
    batches = partition_ids(spark, where + "/changes", _BATCH)
    upto = snapshots[-1] if snapshots else -1
    parts = []
    if snapshots:
        parts.append(spark.read.parquet(f"{where}/snapshots/{_BATCH}={upto}")
                     .withColumn(_BATCH, F.lit(upto)))
    if any(b > upto for b in batches):
        parts.append(spark.read.parquet(where + "/changes").where(F.col(_BATCH) > upto))
    if not parts:
        return None, upto
    log = parts[0]
    for part in parts[1:]:
        log = log.unionByName(part)
    return log, max([upto, *batches])


def latest_versions(spark: SparkSession, where: str, keys: Sequence[str],
                    schema: StructType) -> DataFrame:
    """Current result: for every key, the row written by the latest batch.

    Reads the newest snapshot and only the changes written after it.
    """
    values = [f.name for f in schema.fields if f.name not in keys]
    log, _ = _log_since_snapshot(spark, where)
    if log is None:
        return spark.createDataFrame([], schema)
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(_BATCH)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


# Changes written since the newest snapshot before a new snapshot is taken.
SNAPSHOT_EVERY = 20


def compact(spark: SparkSession, where: str, keys: Sequence[str], schema: StructType,
            every: int | None = None) -> None:
    """Write the current result as a snapshot once enough batches have piled up.

    The snapshot goes to a new folder named by the last batch it covers, so
    nothing earlier is touched and a repeated compaction rewrites only its
    own folder. Later reads start from it instead of the whole change log.
    """
    every = SNAPSHOT_EVERY if every is None else every
    snapshots = partition_ids(spark, where + "/snapshots", _BATCH)
    upto = snapshots[-1] if snapshots else -1
    newer = [b for b in partition_ids(spark, where + "/changes", _BATCH) if b > upto]
    if len(newer) < every:
        return
    current = latest_versions(spark, where, keys, schema)
    (current.withColumn(_BATCH, F.lit(max(newer))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(_BATCH)
     .parquet(where + "/snapshots"))


def maintain(spark: SparkSession, aggregated: DataFrame, keys: Sequence[str], job: str,
             sources: Sequence[str], until_caught_up: bool = True,
             interval: str = "1 minute") -> DataFrame:
    """Run the streaming aggregation ``aggregated`` into its change table.

    With ``until_caught_up`` the query processes everything available and
    stops (a restartable incremental batch). Otherwise it keeps running with
    an ``interval`` trigger, and this call returns once it has caught up with
    what was there. Either way the change log is compacted as batches pile up.
    Returns the current result table; ``latest_versions`` reads it anew.
    """
    where = state_location(spark, job, *sources,
                           definition=f"{STATE_VERSION}|{aggregated.schema.simpleString()}")
    writer = (aggregated.writeStream.outputMode("update")
              .foreachBatch(_write_changes(where, keys, aggregated.schema))
              .option("checkpointLocation", where + "/checkpoint")
              .queryName(f"{job}_{where.rsplit('/', 1)[-1]}"))
    if until_caught_up:
        _start(writer.trigger(availableNow=True), spark).awaitTermination()
    else:
        _start(writer.trigger(processingTime=interval), spark).processAllAvailable()
    return latest_versions(spark, where, keys, aggregated.schema)


def daily_market_sales(lines: DataFrame) -> DataFrame:
    """Streaming plan: distinct row_id lines summed per (order date, market)."""
    once = lines.dropDuplicates(["row_id"])
    return once.groupBy(parse_date("order_date").alias("order_date"), "market").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales").alias("total_sales"),
        F.sum("profit").alias("total_profit"))


def daily_order_status(orders: DataFrame) -> DataFrame:
    """Streaming plan: distinct orders per (purchase date, status)."""
    once = orders.dropDuplicates(["order_id"])
    return once.groupBy(F.to_date("order_purchase_timestamp").alias("purchase_date"),
                        "order_status").agg(F.count(F.lit(1)).alias("orders"))


def innings_scorecard(balls: DataFrame) -> DataFrame:
    """Streaming plan: per (match, inning) runs, extras, wickets and legal balls
    over distinct ball rows."""
    once = balls.dropDuplicates()
    illegal = F.col("extras_type").isin("wides", "noballs")
    return once.groupBy("match_id", "inning").agg(
        F.min("batting_team").alias("batting_team"),
        F.sum("total_runs").alias("runs"),
        F.sum("extra_runs").alias("extras"),
        F.count_if(F.col("is_wicket") == 1).alias("wickets"),
        F.count_if(~F.coalesce(illegal, F.lit(False))).alias("legal_balls"))


def live_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales per market, maintained over ``store_order_lines`` as a stream."""
    plan = daily_market_sales(stream_raw(spark, data_dir, "store_order_lines"))
    out = maintain(spark, plan, ["order_date", "market"], "retail_live_daily_sales",
                   [table_path(data_dir, "store_order_lines")])
    return out.select("order_date", "market", "lines",
                      F.col("total_sales").cast("double").alias("total_sales"),
                      F.col("total_profit").cast("double").alias("total_profit"))


def live_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily orders per status, maintained over ``shop_orders`` as a stream."""
    plan = daily_order_status(stream_raw(spark, data_dir, "shop_orders"))
    return maintain(spark, plan, ["purchase_date", "order_status"], "shop_live_order_status",
                    [table_path(data_dir, "shop_orders")])


def live_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Innings scorecards, maintained over ``league_deliveries`` as a stream."""
    plan = innings_scorecard(stream_raw(spark, data_dir, "league_deliveries"))
    out = maintain(spark, plan, ["match_id", "inning"], "league_live_scorecard",
                   [table_path(data_dir, "league_deliveries")])
    return out.select("match_id", "inning", "batting_team",
                      *[F.col(c).cast("long").alias(c)
                        for c in ("runs", "extras", "wickets", "legal_balls")])
