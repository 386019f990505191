"""Jobs over the ``documents`` table, where each row holds a whole multi-line text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.functions.text import lowercase, tokenize
from textloom.operators.frequency import count_words, top_k_report
from textloom.operators.lines import document_lines
from textloom.plans.corpus import CORPUS_SQL
from textloom.sources.stopwords import load_stopwords


def document_words(spark: SparkSession, data_dir: str, stopwords: list[str] | None = None) -> DataFrame:
    """``doc_id, word``: clean tokens of every document.

    Documents are read with column pruning (``doc_id, text`` only); the scan's
    splits give the parallelism, so the raw texts are never shuffled.
    """
    stop = load_stopwords(spark, data_dir) if stopwords is None else stopwords
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    lines = document_lines(docs)
    words = lines.select("doc_id", F.explode(tokenize(lowercase("line"))).alias("word"))
    return words.where(~F.col("word").isin(stop)) if stop else words


def document_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, n``: clean-token frequencies over all documents."""
    return count_words(document_words(spark, data_dir))


def top_words_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``k, rank, word, n``: the 20 and the 10 most frequent clean tokens of the documents."""
    return top_k_report(document_word_counts(spark, data_dir), (20, 10))


# Reference SQL (DuckDB): documents cut into lines, cleaned with the english list.
DOCUMENT_WORD_COUNTS_SQL = CORPUS_SQL + r""",
dl AS (
  SELECT doc_id, unnest(regexp_split_to_array(regexp_replace(text, '(?:\r\n|\r|\n)\z', ''), '\r\n|\r|\n')) AS line
  FROM documents WHERE text IS NOT NULL),
dw AS (
  SELECT unnest(regexp_extract_all(
           lower(regexp_replace(replace(line, 'İ', 'i̇'), '(\p{L})Σ([^\p{L}]|$)', '\1ς\2', 'g')),
           '[^\s\p{Z}\x0B\x1C-\x1F\x85]+')) AS word FROM dl)
SELECT word, count(*)::BIGINT AS n FROM dw, stop WHERE NOT list_contains(stop.words, word) GROUP BY word
"""
