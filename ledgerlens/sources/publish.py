"""Publishing results as named tables.

A published table is an external Parquet table. Each run writes a new folder
under the session's output root (see ``ledgerlens.session``), and the table
only points there once everything is written. A run that fails leaves the
earlier table as it was: a table of unchanged columns is pointed to the new
folder in one step. Partitioned tables and those whose columns changed are
first set up in full under a second name, ``<name>__next``, which then takes
the old one's place. Folders of earlier runs stay for readers that still
use them; removing them is up to the owner of the storage.

A table may be partitioned by a low-cardinality column (a year or season),
so later reads that filter on it skip whole folders. Rows are gathered by that
column before the write, so a partition gets few files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import table_location


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def _points_elsewhere_only(spark: SparkSession, df: DataFrame, name: str) -> bool:
    """Whether table ``name`` exists without partitions and with ``df``'s columns."""
    if not spark.catalog.tableExists(name) or any(c.isPartition for c in spark.catalog.listColumns(name)):
        return False
    return _ddl(spark.table(name)) == _ddl(df)


def publish_table(spark: SparkSession, df: DataFrame, name: str,
                  location: str | None = None, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as table ``name``, replacing earlier contents; return the table.

    The returned table has ``df``'s column order (a partition column is
    stored last, so it is selected back into place).
    """
    where = f"{location or table_location(spark, name)}/{uuid.uuid4().hex}"
    if partition_by:
        df.hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(where)
    else:
        df.write.parquet(where)
    if not partition_by and _points_elsewhere_only(spark, df, name):
        spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{where}'")
    else:
        following = f"{name}__next"
        partitioned = f" PARTITIONED BY (`{partition_by}`)" if partition_by else ""
        spark.sql(f"DROP TABLE IF EXISTS `{following}`")
        spark.sql(f"CREATE TABLE `{following}` ({_ddl(df)}) USING parquet{partitioned} LOCATION '{where}'")
        if partition_by:
            spark.sql(f"MSCK REPAIR TABLE `{following}`")
        spark.sql(f"DROP TABLE IF EXISTS `{name}`")
        spark.sql(f"ALTER TABLE `{following}` RENAME TO `{name}`")
    spark.catalog.refreshTable(name)
    return spark.table(name).select(*[f"`{c}`" for c in df.columns])
