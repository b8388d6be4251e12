"""Readers for the tabular inputs: the report feed and the small reference tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Raw feed columns as published; every one but the two keys is read as text.
FEED_TEXT_COLUMNS = ("location_name", "location_type", "date", "value")
FEED_COLUMNS = ("location_id",) + FEED_TEXT_COLUMNS + ("update_ts",)

FEED_SCHEMA = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("location_name", T.StringType()),
    T.StructField("location_type", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("update_ts", T.TimestampType()),
])


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def bind_columns(df: DataFrame, required, text=()) -> DataFrame:
    """Select ``required`` columns by name (order and extra columns do not matter).

    Columns in ``text`` are cast to STRING so that a typed source and a CSV
    source give the same raw text. Raises if a required column is missing.
    """
    present = {c.lower(): c for c in df.columns}
    missing = [c for c in required if c.lower() not in present]
    if missing:
        raise ValueError(f"missing required columns {missing}; got {df.columns}")
    cols = []
    for c in required:
        src = F.col(f"`{present[c.lower()]}`")
        cols.append((src.cast("string") if c in text else src).alias(c))
    return df.select(*cols)


def read_report_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a raw report feed, binding its six columns by name.

    ``fmt='csv'`` reads a headered CSV whose location names contain commas
    (quoted); all columns are read as text and the two keys cast afterwards.
    """
    if fmt == "csv":
        raw = (spark.read.option("header", True).option("escape", '"').option("inferSchema", False)
               .option("multiLine", False).csv(path))
        df = bind_columns(raw, FEED_COLUMNS, text=FEED_TEXT_COLUMNS)
        return df.select(
            F.col("location_id").try_cast("bigint").alias("location_id"),
            *FEED_TEXT_COLUMNS,
            F.col("update_ts").try_cast("timestamp").alias("update_ts"),
        )
    raw = spark.read.format(fmt).load(path)
    return bind_columns(raw, FEED_COLUMNS, text=FEED_TEXT_COLUMNS)


def read_feed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``case_reports`` table of a tables folder, bound by name."""
    return read_report_feed(spark, table_path(tables_dir, "case_reports"))


def read_baseline(spark: SparkSession, path: str, names=("state", "base_cases"), sep: str = "\t") -> DataFrame:
    """Read a headerless separated baseline file of (name, count) rows."""
    schema = T.StructType([T.StructField(names[0], T.StringType()), T.StructField(names[1], T.LongType())])
    return spark.read.csv(path, schema=schema, sep=sep, header=False)
