"""Sources, sinks and streams: typed CSV round trips, failing cleanly on bad
dates, and stream results that equal the batch answer however rows arrive."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlens.jobs import retail as retail_jobs
from ledgerlens.jobs import shop as shop_jobs
from ledgerlens.session import table_location
from ledgerlens.sources.csv import csv_load_typed, csv_scan, csv_sink
from ledgerlens.sources.schemas import LEAGUE_MATCHES
from ledgerlens.streaming import live
from tests.frames import raw
from tests.helpers import assert_same_rows, duckdb_rows


def test_csv_round_trip_keeps_text_and_matches_columns_by_name(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    rows = [{"id": 1, "venue": 'Oval, "North" End', "city": "São Paulo ", "season": 2020},
            {"id": 2, "venue": "  Park", "city": None, "season": 2021}]
    df = raw(spark, "league_matches", rows)
    # An extra column in front and the rest in another order: loading goes by name.
    shuffled = df.select(F.lit(7).alias("extra"), *reversed(df.columns))
    csv_sink(shuffled, os.path.join(folder, "m"), quote_all=True)
    back = csv_load_typed(spark, os.path.join(folder, "m"), LEAGUE_MATCHES, "m_loaded")
    got = sorted((r.id, r.venue, r.city, r.season) for r in back.collect())
    assert got == [(1, 'Oval, "North" End', "São Paulo ", 2020), (2, "  Park", None, 2021)]
    assert csv_scan(spark, os.path.join(folder, "m")).columns[0] == "extra"


@pytest.mark.parametrize("quote_all", [False, True])
def test_csv_round_trip_keeps_times_exactly(spark, quote_all):
    """Made-up times with and without fractions of seconds, and around a change of the clocks."""
    path = os.path.join(tempfile.mkdtemp(prefix="csv-times-"), "t")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        df = spark.sql("""SELECT i, CAST(a AS timestamp_ntz) AS a, CAST(b AS timestamp) AS b, DATE'2020-02-29' AS c FROM VALUES
            (1, '2020-01-01 00:00:00', '2020-10-25 00:30:00Z'), (2, '2020-01-01 10:11:12.000001', '2020-10-25 01:30:00.123456Z'),
            (3, '1969-12-31 23:59:59.5', NULL), (4, NULL, '0999-01-01 00:00:00Z') AS t(i, a, b)""")
        csv_sink(df, path, quote_all=quote_all)
        back = csv_scan(spark, path, df.schema)
        assert sorted(map(str, back.selectExpr("i", "a", "unix_micros(b)", "c").collect())) == sorted(
            map(str, df.selectExpr("i", "a", "unix_micros(b)", "c").collect()))
        assert csv_scan(spark, path).where("i = 1").first()["a"] == "2020-01-01 00:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_bad_order_date_fails_without_writing(spark, odd_dir):
    good = retail_jobs.retail_clean_lines(spark, odd_dir).count()
    folder = tempfile.mkdtemp(prefix="bad-dates-")
    table = pq.read_table(os.path.join(odd_dir, "store_order_lines.parquet"))
    frame = table.to_pandas()
    frame.loc[0, "order_date"] = "2020-13-45"  # made-up broken date for this test
    pq.write_table(type(table).from_pandas(frame, schema=table.schema),
                   os.path.join(folder, "store_order_lines.parquet"))
    with pytest.raises(Exception):
        retail_jobs.retail_clean_lines(spark, folder)
    assert spark.table(retail_jobs.CLEAN_TABLE).count() == good


def test_master_export_is_quoted_utf8_csv(spark, small_dir):
    wide = shop_jobs.shop_master_build(spark, small_dir)
    export = table_location(spark, shop_jobs.MASTER_EXPORT)
    lines = spark.read.text(export).limit(2).collect()
    assert lines[0].value.startswith('"order_id","customer_id"')
    assert lines[1].value.startswith('"')
    back = spark.read.options(header="true", escape='"').csv(export)
    assert back.count() == wide.count()


def _split(src: str, staging: str, parts: int) -> list[str]:
    """Write a table as ``parts`` files, in arrival order, into a staging folder."""
    table = pq.read_table(src)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(staging, f"part-{i:03d}.parquet")
        paths.append(path)
        pq.write_table(table.slice(i * size, size), path)
    return paths


@pytest.mark.parametrize("table,job,sql_name", [
    ("store_order_lines", live.live_daily_sales, "retail_live_daily_sales"),
    ("shop_orders", live.live_order_status, "shop_live_order_status"),
    ("league_deliveries", live.live_scorecard, "league_live_scorecard"),
])
def test_stream_equals_batch_as_files_arrive(spark, odd_dir, table, job, sql_name):
    from ledgerlens.plans.sql import report_sql
    data = tempfile.mkdtemp(prefix="arrivals-")
    folder = os.path.join(data, f"{table}.parquet")
    staging = os.path.join(data, "staging")
    os.makedirs(folder)
    os.makedirs(staging)
    pending = _split(os.path.join(odd_dir, f"{table}.parquet"), staging, 3)
    seen = []
    for path in pending:
        # Publish the next file atomically, then let the job catch up.
        os.rename(path, os.path.join(folder, os.path.basename(path)))
        result = job(spark, data)
        seen.append(sorted(map(tuple, result.collect()), key=repr))
    rerun = job(spark, data)
    assert seen[0] != seen[-1]
    cols, rows = duckdb_rows(odd_dir, report_sql(sql_name))
    assert_same_rows(result.columns, result.collect(), cols, rows, label=table)
    assert_same_rows(rerun.columns, rerun.collect(), cols, rows, label=table + " rerun")


def test_stream_result_is_the_same_after_compaction(spark, odd_dir, monkeypatch):
    from ledgerlens.plans.sql import report_sql
    monkeypatch.setattr(live, "SNAPSHOT_EVERY", 2)
    data = tempfile.mkdtemp(prefix="arrivals-")
    folder = os.path.join(data, "store_order_lines.parquet")
    staging = os.path.join(data, "staging")
    os.makedirs(folder)
    os.makedirs(staging)
    for path in _split(os.path.join(odd_dir, "store_order_lines.parquet"), staging, 5):
        os.rename(path, os.path.join(folder, os.path.basename(path)))
        result = live.live_daily_sales(spark, data)
    cols, rows = duckdb_rows(odd_dir, report_sql("retail_live_daily_sales"))
    assert_same_rows(result.columns, result.collect(), cols, rows, label="compacted")


def test_republishing_a_partitioned_table_leaves_no_stale_partition(spark):
    from ledgerlens.sources.publish import publish_table
    first = spark.createDataFrame([(2020, "a"), (2021, "b")], "y int, v string")
    second = spark.createDataFrame([(2022, "c")], "y int, v string")
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        publish_table(spark, first, "republish_check", partition_by="y")
        table = publish_table(spark, second, "republish_check", partition_by="y")
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    assert [tuple(r) for r in table.collect()] == [(2022, "c")]
    assert table.columns == ["y", "v"]


def test_a_running_stream_writes_snapshots_and_keeps_state_on_disk(spark, odd_dir, monkeypatch):
    from ledgerlens.session import state_location
    from ledgerlens.sources.tables import stream_raw
    monkeypatch.setattr(live, "SNAPSHOT_EVERY", 2)
    data = tempfile.mkdtemp(prefix="arrivals-")
    folder = os.path.join(data, "shop_orders.parquet")
    os.makedirs(folder)
    _split(os.path.join(odd_dir, "shop_orders.parquet"), folder, 4)
    plan = live.daily_order_status(stream_raw(spark, data, "shop_orders", files_per_batch=1))
    result = live.maintain(spark, plan, ["purchase_date", "order_status"], "running_check", [data],
                           until_caught_up=False, interval="0 seconds")
    for query in spark.streams.active:
        query.stop()
    orders = spark.read.parquet(os.path.join(odd_dir, "shop_orders.parquet"))
    assert result.agg(F.sum("orders")).first()[0] == orders.select("order_id").distinct().count()
    where = state_location(spark, "running_check", data, definition=f"{live.STATE_VERSION}|{plan.schema.simpleString()}")
    assert os.listdir(where + "/snapshots")
    states = [name for _, _, names in os.walk(where + "/checkpoint/state") for name in names]
    assert any(name.endswith((".zip", ".changelog")) for name in states)
