"""CSV interchange: typed reads and header-first, quote-safe writes.

Spark's CSV defaults trim leading and trailing white space when writing and
escape quotes with a backslash. Both are turned off here so that text
survives a round trip exactly, and quotes are doubled as CSV readers expect.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    # Files whose fields may hold line breaks are read by one task each, so none gets large.
    "maxRecordsPerFile": "200000",
}

# Text tokens read as missing values, besides the empty field.
MISSING_TOKENS = ("NA", "N/A", "n/a", "#N/A", "#NA", "<NA>", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None")


def csv_sink(df: DataFrame, path: str, quote_all: bool = False) -> None:
    """Write ``df`` as UTF-8 CSV with a header, replacing earlier output.

    The output is a folder of part files, written in parallel. Times keep
    their microseconds: a fraction is written where there is one. Times with a
    zone are written with their offset from UTC.
    """
    texts = {TimestampNTZType(): lambda c: c.cast("string"),
             TimestampType(): lambda c: F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX")}
    df = df.select(*[texts[f.dataType](F.col(f"`{f.name}`")).alias(f.name) if f.dataType in texts else F.col(f"`{f.name}`")
                     for f in df.schema.fields])
    opts = dict(_WRITE_OPTIONS, quoteAll="true" if quote_all else "false")
    df.write.mode("overwrite").options(**opts).csv(path)


def csv_text(spark: SparkSession, path: str, missing: Sequence[str] = MISSING_TOKENS,
             multi_line: bool = True) -> DataFrame:
    """CSV with a header as text columns; empty fields and ``missing`` tokens become NULL.

    Set ``multi_line`` to false for files whose fields never hold line
    breaks. Spark can then read one large file in many tasks.
    """
    raw = (spark.read.options(header="true", escape='"', quote='"', multiLine=str(multi_line).lower(),
                              inferSchema="false", encoding="UTF-8")
           .csv(path))
    return raw.select(*[F.when(~F.col(f"`{c}`").isin("", *missing), F.col(f"`{c}`")).alias(c) for c in raw.columns])


def column_types(text: DataFrame) -> list[tuple[str, str, int, int]]:
    """Name, inferred type, rows and filled fields of every column of text, judged over all rows.

    A column is 'bigint' if all its fields are whole numbers within 64 bits
    (leading zeros allowed), else 'double' if all are decimal numbers, else
    'string', as it is when nothing is filled. Blanks around numbers don't matter.
    """
    found = [F.count(F.lit(1))]
    for c in text.columns:
        value = F.trim(F.col(f"`{c}`"))
        # All that numbers start with sorts before ":". Most text doesn't, and needs no slow match.
        number = (value < ":") & value.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
        whole = number & value.rlike(r"^[+-]?[0-9]+$") & value.try_cast("bigint").isNotNull()
        found += [F.count(value), F.count_if(whole), F.count_if(number)]
    rows, *counts = text.agg(*[f.alias(str(i)) for i, f in enumerate(found)]).first()
    return [(c, "string" if not filled else "bigint" if whole == filled else "double" if number == filled else "string",
             rows, filled)
            for c, filled, whole, number in zip(text.columns, counts[::3], counts[1::3], counts[2::3])]


def typed(text: DataFrame, types: Sequence[tuple]) -> DataFrame:
    """``text`` with the types that ``column_types`` found."""
    return text.select(*[(F.col(f"`{c}`") if kind == "string" else F.trim(F.col(f"`{c}`")).cast(kind)).alias(c)
                         for c, kind, *_ in types])


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None,
             missing: Sequence[str] = MISSING_TOKENS, multi_line: bool = True) -> DataFrame:
    """Read CSV with a header.

    With ``schema``, columns are taken by header name and cast to the
    declared types, so a file whose columns come in another order, or with
    extra columns, still loads correctly. Without it, types are inferred from
    all rows, which takes one more pass. See ``csv_text`` for the rest.
    """
    raw = csv_text(spark, path, missing, multi_line)
    if schema is None:
        return typed(raw, column_types(raw))
    missing_cols = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing_cols:
        raise ValueError(f"CSV at {path} lacks columns {missing_cols}")
    return raw.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name)
                        for f in schema.fields])


def csv_load_typed(spark: SparkSession, path: str, schema: StructType, name: str) -> DataFrame:
    """Load a CSV by header name into a temporary view ``name`` and return it."""
    df = csv_scan(spark, path, schema)
    df.createOrReplaceTempView(name)
    return spark.table(name)
