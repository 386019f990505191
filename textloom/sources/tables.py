"""Readers for the corpus tables, each with a declared schema.

Declaring the schema keeps reads independent of file metadata and lets a job
fail early when a column is missing or has another type.  Column pruning and
filters still reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FILE_LINES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("revision", T.IntegerType()),
    T.StructField("line_pos", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

TEXT_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("layout", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

FILE_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("revision", T.IntegerType()),
    T.StructField("op", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
])

DOC_LABELS = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("genre", T.StringType()),
    T.StructField("labelled_at", T.TimestampType()),
])

LINE_FEED = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("stream_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("arrival_time", T.TimestampType()),
])

LOOKUPS = T.StructType([
    T.StructField("lookup_id", T.LongType()),
    T.StructField("term", T.StringType()),
    T.StructField("asked_at", T.TimestampType()),
])

STOP_LISTS = T.StructType([
    T.StructField("list_name", T.StringType()),
    T.StructField("word", T.StringType()),
])

SCHEMAS = {
    "file_lines": FILE_LINES,
    "text_files": TEXT_FILES,
    "file_changes": FILE_CHANGES,
    "doc_labels": DOC_LABELS,
    "line_feed": LINE_FEED,
    "lookups": LOOKUPS,
    "stop_lists": STOP_LISTS,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one corpus table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Fail unless ``df`` has every declared column of table ``name`` with its type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    for field in SCHEMAS[name].fields:
        if field.name not in actual:
            raise ValueError(f"{name}: column {field.name} is missing")
        if actual[field.name] != field.dataType:
            raise ValueError(f"{name}: column {field.name} is {actual[field.name]}, "
                             f"expected {field.dataType}")
    return df


def read_validated(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema found in its files, after checking it."""
    df = spark.read.parquet(table_path(data_dir, name))
    return check_schema(df, name).select(*[f.name for f in SCHEMAS[name].fields])


def file_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_id, layout, lang`` with registry values trimmed and lowercased."""
    from textloom.functions.text import normalize_name

    return read_table(spark, data_dir, "text_files").select(
        "file_id",
        normalize_name("layout").alias("layout"),
        normalize_name("lang").alias("lang"),
    )


def labelled_file_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of files registered with the labelled layout."""
    return file_layouts(spark, data_dir).where(F.col("layout") == "labelled").select("file_id")


def write_table(df: DataFrame, path: str, order=None, partition_by=None) -> DataFrame:
    """Write a result as Parquet at ``path`` (replacing earlier output) and read it back.

    With ``order`` each written part file is sorted; with ``partition_by`` the
    table is split into one folder per value.
    """
    out = df.sortWithinPartitions(*order) if order else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
