"""Stop-word lists.

A stop list is a parameter of the cleaning expressions: its words are inlined
into the plan as a literal set, which Spark evaluates as a hash-set lookup.
Lists are read from the ``stop_lists`` table, whose size does not grow with
the corpus; the reader still checks a hard bound before bringing a list to
the driver.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from textloom.functions.text import trim_space
from textloom.sources.tables import read_table

# Largest list that is inlined into plans.
MAX_STOPWORDS = 100_000


def stop_words_frame(spark: SparkSession, data_dir: str):
    """``list_name, word`` with words trimmed and lowercased, nulls and empties removed."""
    words = read_table(spark, data_dir, "stop_lists").select(
        "list_name", F.lower(trim_space("word")).alias("word"))
    return words.where(F.col("word").isNotNull() & (F.col("word") != "")).distinct()


def load_stopwords(spark: SparkSession, data_dir: str, list_name: str = "english") -> list[str]:
    """The words of one stop list, sorted, as a bounded Python list."""
    rows = (stop_words_frame(spark, data_dir)
            .where(F.col("list_name") == list_name)
            .select("word")
            .limit(MAX_STOPWORDS + 1)
            .collect())
    if len(rows) > MAX_STOPWORDS:
        raise ValueError(f"stop list {list_name!r} has more than {MAX_STOPWORDS} words")
    return sorted(r.word for r in rows)


def spark_english_stopwords() -> list[str]:
    """Spark ML's built-in English list, for callers without a stop-list table."""
    from pyspark.ml.feature import StopWordsRemover

    return sorted(set(StopWordsRemover.loadDefaultStopWords("english")))
