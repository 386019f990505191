"""Data-quality jobs over the raw rows and the labelled layout."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.functions import text as T
from textloom.operators.order import previous_in_order
from textloom.plans.corpus import CORPUS_SQL, Corpus
from textloom.sources.tables import read_validated


def _decimal_digit_table() -> tuple[str, str]:
    """Every Unicode decimal digit and its ASCII value, built from the Unicode database."""
    digits = [chr(c) for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) == "Nd"]
    return "".join(digits), "".join(str(unicodedata.digit(d)) for d in digits)


_DIGITS, _ASCII_DIGITS = _decimal_digit_table()


def decimal_value(token):
    """The value of a marker token, reading each digit by its Unicode digit value.

    A label too large for a bigint gives null rather than an error.
    """
    return F.translate(token, _DIGITS, _ASCII_DIGITS).try_cast("long")


def labelled_lines(corpus: Corpus) -> DataFrame:
    """Lines of labelled files with their first token: ``file_id, line_idx, line, first``."""
    lines = corpus.lines(labelled_only=True)
    return lines.withColumn("first", F.get(T.tokenize("line"), 0))


def labelled_layout_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_id, line_idx, line``: non-blank lines of labelled files without a leading marker.

    The violations are written as a quarantine table and read back.
    """
    corpus = Corpus(spark, data_dir)
    lines = labelled_lines(corpus)
    bad = lines.where(F.col("first").isNotNull() & ~T.is_marker("first")).select(
        "file_id", "line_idx", "line")
    return corpus.save(bad, "layout_quarantine", order=["file_id", "line_idx"])


def marker_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_id, line_idx, label, prev_label`` where a label does not rise."""
    corpus = Corpus(spark, data_dir)
    lines = labelled_lines(corpus).where(T.is_marker("first"))
    labels = lines.select("file_id", "line_idx", decimal_value("first").alias("label"))
    with_prev = previous_in_order(labels, ["file_id"], "line_idx", ["label"])
    return with_prev.where(F.col("prev_label").isNotNull() & (F.col("label") <= F.col("prev_label"))) \
        .select("file_id", "line_idx", "label", F.col("prev_label").cast("long"))


def file_lines_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file report of delivery problems; unusable rows go to a quarantine table.

    Output: ``file_id, n_rows, n_repeated, n_null_line, n_embedded_breaks,
    n_revisions, registered, has_changes, max_delay_hours``.
    """
    corpus = Corpus(spark, data_dir)
    raw = read_validated(spark, data_dir, "file_lines")
    registry = read_validated(spark, data_dir, "text_files").select("file_id").distinct()
    changes = read_validated(spark, data_dir, "file_changes").select("file_id", "revision").distinct()

    unusable = raw.join(registry.withColumn("_registered", F.lit(True)), "file_id", "left") \
        .where(F.col("line").isNull() | F.col("_registered").isNull()).drop("_registered")
    corpus.save(unusable, "file_lines_quarantine")

    per_row = raw.groupBy("file_id", "revision", "line_pos").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count(F.when(F.col("line").isNull(), 1)).alias("nulls"),
        F.max(F.col("line").rlike(r"\n|\r(?!\z)").cast("int")).alias("breaks"),
        F.min("loaded_at").alias("first_load"), F.max("loaded_at").alias("last_load"))
    revisions = per_row.select("file_id", "revision").distinct()
    seen_changes = revisions.join(changes, ["file_id", "revision"], "left_semi") \
        .select("file_id").distinct().withColumn("has_changes", F.lit(True))
    report = per_row.groupBy("file_id").agg(
        F.sum("copies").alias("n_rows"),
        (F.sum("copies") - F.count(F.lit(1))).alias("n_repeated"),
        F.sum("nulls").alias("n_null_line"),
        F.coalesce(F.sum("breaks"), F.lit(0)).alias("n_embedded_breaks"),
        F.countDistinct("revision").alias("n_revisions"),
        F.min("first_load").alias("first_load"), F.max("last_load").alias("last_load"))
    delay_us = F.unix_micros("last_load") - F.unix_micros("first_load")
    out = report.join(registry.withColumn("registered", F.lit(True)), "file_id", "left") \
        .join(seen_changes, "file_id", "left")
    result = out.select(
        "file_id", "n_rows", "n_repeated", "n_null_line",
        F.col("n_embedded_breaks").cast("long").alias("n_embedded_breaks"), "n_revisions",
        F.coalesce("registered", F.lit(False)).alias("registered"),
        F.coalesce("has_changes", F.lit(False)).alias("has_changes"),
        F.floor(delay_us / F.lit(3_600_000_000)).cast("long").alias("max_delay_hours"))
    return corpus.save(result, "file_lines_report", order=["file_id"])


def line_length_stats_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_id, n_lines, n_blank, n_tokens, max_chars, mean_chars`` per file."""
    lines = Corpus(spark, data_dir).lines()
    measured = lines.select("file_id", F.size(T.tokenize("line")).alias("toks"),
                            T.code_point_length("line").alias("chars"))
    return measured.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("toks") == 0, 1)).alias("n_blank"),
        F.sum("toks").cast("long").alias("n_tokens"),
        F.max("chars").cast("long").alias("max_chars"),
        F.avg("chars").alias("mean_chars"))


def sample_lines(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                 seed: int = 17) -> DataFrame:
    """A reproducible Bernoulli sample of the lines table.

    Each line is kept when a hash of its key and the seed falls below
    ``fraction``, so the choice depends only on the line, not on partitioning.
    """
    lines = Corpus(spark, data_dir).lines()
    u = (F.xxhash64("file_id", "line_idx", F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
         / F.lit(float(1 << 53)))
    return lines.where(u < fraction).select("file_id", "line_idx", "line")


# Reference SQL (DuckDB) for the jobs above.
LINE_LENGTH_STATS_SQL = CORPUS_SQL + """
SELECT file_id, count(*)::BIGINT AS n_lines, count(*) FILTER (WHERE len(toks) = 0)::BIGINT AS n_blank,
       sum(len(toks))::BIGINT AS n_tokens, max(length(line))::BIGINT AS max_chars,
       avg(length(line)) AS mean_chars
FROM tokens GROUP BY file_id
"""

LAYOUT_VIOLATIONS_SQL = CORPUS_SQL + r"""
SELECT file_id, line_idx, line FROM tokens
WHERE file_id IN (SELECT file_id FROM labelled) AND len(toks) > 0
  AND NOT regexp_full_match(regexp_extract_all(line, '[^\s\p{Z}\x0B\x1C-\x1F\x85]+')[1], '\p{Nd}+')
"""

QUALITY_REPORT_SQL = r"""
WITH per_row AS (
  SELECT file_id, revision, line_pos, count(*) AS copies, count(*) FILTER (WHERE line IS NULL) AS nulls,
         max(CASE WHEN regexp_matches(line, '\n|\r.') THEN 1 ELSE 0 END) AS breaks,
         min(loaded_at) AS f, max(loaded_at) AS l
  FROM file_lines GROUP BY ALL),
ch AS (SELECT DISTINCT p.file_id FROM per_row p JOIN file_changes c USING (file_id, revision))
SELECT file_id, sum(copies)::BIGINT AS n_rows, (sum(copies) - count(*))::BIGINT AS n_repeated,
       sum(nulls)::BIGINT AS n_null_line, coalesce(sum(breaks), 0)::BIGINT AS n_embedded_breaks,
       count(DISTINCT revision)::BIGINT AS n_revisions,
       file_id IN (SELECT file_id FROM text_files) AS registered,
       file_id IN (SELECT file_id FROM ch) AS has_changes,
       floor((epoch_us(max(l)) - epoch_us(min(f))) / 3600000000)::BIGINT AS max_delay_hours
FROM per_row GROUP BY file_id
"""
