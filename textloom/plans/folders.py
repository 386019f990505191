"""Indexes and word rankings straight from folders of plain text files."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.operators import index as I
from textloom.operators import lines as L
from textloom.operators.frequency import count_words, rank_words, top_k_report
from textloom.sources.tables import write_table
from textloom.sources.textfiles import read_text_folder


def folder_clean_lines(spark: SparkSession, path: str, stopwords: Iterable[str]) -> DataFrame:
    """``file_id, line_idx, line, clean, line_no`` of every line of the files under ``path``."""
    pieces = read_text_folder(spark, path).select(
        "file_id", F.col("line_idx").alias("line_pos"), F.lit(0).alias("piece_idx"), "line")
    return L.number_pieces(pieces, ("file_id",), stopwords).select("file_id", "line_idx", "line", "clean", "line_no")


def index_folder(spark: SparkSession, path: str, stopwords: Iterable[str], labelled: bool = False) -> DataFrame:
    """``file_id, word, postings`` by line number, or by numeric labels if the files are ``labelled``."""
    lines = folder_clean_lines(spark, path, stopwords)
    return I.marker_index(lines) if labelled else I.line_index(lines)


def rank_folder_words(spark: SparkSession, path: str, stopwords: Iterable[str], labelled: bool = False) -> DataFrame:
    """``word, n, rank``: all clean tokens by frequency; ``labelled`` lines lose their first one."""
    clean = folder_clean_lines(spark, path, stopwords).where(F.col("line_no").isNotNull())
    tokens = F.slice("clean", 2, F.size("clean")) if labelled else F.col("clean")
    return rank_words(count_words(clean.select(F.explode(tokens).alias("word"))))


def save_folder_index(spark: SparkSession, path: str, out: str, stopwords: Iterable[str],
                      labelled: bool = False) -> DataFrame:
    """Write the folder's index as a Parquet table at ``out``, sorted within its parts, and read it back."""
    return write_table(index_folder(spark, path, stopwords, labelled), out, order=["file_id", "word"])


def save_folder_ranking(spark: SparkSession, path: str, out: str, stopwords: Iterable[str], labelled: bool = False,
                        ks: Sequence[int] = (20, 10)) -> tuple[DataFrame, DataFrame]:
    """Write two tables below ``out`` and read them back.

    ``ranking`` holds every word in the order of its rank; ``top_words`` holds
    ``k, rank, word, n``, the ``k`` most frequent words for every ``k`` of ``ks``.
    """
    ranking = write_table(rank_folder_words(spark, path, stopwords, labelled), f"{out}/ranking", order=["rank"])
    top_words = write_table(top_k_report(ranking.select("word", "n"), ks), f"{out}/top_words", order=["k", "rank"])
    return ranking, top_words
