"""Profile of every raw input table, as read."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ledgerlens.operators.aggregates import sort_small
from ledgerlens.operators.profiling import profile_columns


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Column profiles of several tables stacked into one result."""
    parts = [profile_columns(df, name) for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.transform(sort_small, "table_name", "position")
