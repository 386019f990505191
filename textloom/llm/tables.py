"""Reading the corpus tables and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.session import new_work_dir
from textloom.sources.tables import table_path

# ASCII white space: the space and the controls from tab to carriage return.
SPACES = r"[\x20\x09-\x0D]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def ascii_lower(text: Column) -> Column:
    """``text`` with only A-Z in lower case; other letters stay as they are.

    ``lower`` is many times faster than ``translate``.  Both agree where every
    other character is a small letter or punctuation, as in most texts.
    """
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only | ~text.rlike(r"[^\x00-\x7F\p{Ll}\p{P}]"), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower()))


def n_words(text: Column) -> Column:
    """Number of runs without ASCII white space in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def kept_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written to shared storage and read back.

    The table replaces the lineage, so that a lost executor costs no more than
    its running tasks.  It lies in a new folder under ``spark.checkpoint.dir``.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
