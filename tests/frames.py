"""Build small raw tables for tests: give only the columns a case needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.schemas import RAW_TABLES


def raw(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Rows of raw table ``table`` with its declared schema; missing columns are NULL."""
    schema = RAW_TABLES[table]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)
