"""Profiling and loading jobs over the exported tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans.profile import profile_tables
from ledgerlens.sources.csv import column_types, csv_text, typed
from ledgerlens.sources.publish import publish_table
from ledgerlens.sources.schemas import RAW_TABLES
from ledgerlens.sources.tables import read_as_stored

#: The tables that arrive as exports; employment dates and site events are kept in the warehouse itself.
EXPORTED_TABLES = [name for name in RAW_TABLES if name not in ("staff_employment", "events")]


def raw_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns, types as stored, row counts and filled/missing values per column."""
    return profile_tables({name: read_as_stored(spark, data_dir, name) for name in EXPORTED_TABLES})


def load_csv_exports(spark: SparkSession, exports: dict[str, str]) -> DataFrame:
    """Publish CSV exports (name to path) with inferred types as tables ``loaded_<name>``.

    Returns one row per column with its type, rows and filled fields.
    """
    report = []
    for name, path in exports.items():
        text = csv_text(spark, path)
        types = column_types(text)
        publish_table(spark, typed(text, types), f"loaded_{name}")
        report += [(name, column, i, *found) for i, (column, *found) in enumerate(types, 1)]
    return spark.createDataFrame(report, "table_name string, column_name string, position int, data_type string, "
                                         "rows bigint, non_null bigint")
