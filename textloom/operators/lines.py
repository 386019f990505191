"""From delivered rows to numbered physical lines.

Raw ``file_lines`` rows may be delivered more than once, belong to several
revisions of a file, and hold embedded line terminators.  The operators here
turn them into the lines table ``(file_id, line_idx, line)``.

Numbering a file's lines is a running count in file order.  A plain window
``partitionBy(file_id)`` would send a whole file to one task, and a single
file may hold a large share of the corpus.  ``running_counts`` therefore counts
in two levels: rows are grouped into buckets of at most ``bucket_width``
consecutive positions, bucket totals (a table ``bucket_width`` times smaller)
get their offsets from a window per file, and a window per bucket finishes
the count.  Both windows and the join between them are keyed so that a big
file is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textloom.functions.text import clean_tokens, split_line_breaks

# Rows per numbering bucket: each bucket is counted by one window task.
BUCKET_WIDTH = 1 << 14

ROW_KEY = ["file_id", "revision", "line_pos"]


def distinct_deliveries(rows: DataFrame) -> DataFrame:
    """One row per ``(file_id, revision, line_pos)``.

    Of copies that differ, which should not occur, the smallest line counts,
    so that positions stay unique.  The earliest ``loaded_at`` is kept as the
    row's load time.  The aggregate is combined map-side, so many copies of
    one row never reach one task.
    """
    return rows.groupBy(*ROW_KEY).agg(F.min("line").alias("line"), F.min("loaded_at").alias("loaded_at"))


def latest_revisions(rows: DataFrame) -> DataFrame:
    """``file_id, revision``: the highest revision present for each file."""
    return rows.groupBy("file_id").agg(F.max("revision").alias("revision"))


def current_rows(rows: DataFrame) -> DataFrame:
    """Distinct rows of each file's highest revision.

    The per-file maximum is a small aggregate; adaptive execution broadcasts
    it when its measured size allows and otherwise uses a skew-aware
    sort-merge join.
    """
    return distinct_deliveries(rows).join(latest_revisions(rows), ["file_id", "revision"], "left_semi")


def chosen_rows(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows whose file, or file and revision, is in ``chosen``.

    They are dealt out by position, so that a large file is never one task.
    """
    return rows.join(chosen, chosen.columns, "left_semi").repartition(*ROW_KEY)


def physical_pieces(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cut each non-null row into physical lines, one row per piece.

    Output: ``file_id, revision, line_pos, piece_idx, line`` plus ``keep``.
    """
    return rows.where(F.col("line").isNotNull()).select(
        *ROW_KEY, *keep,
        F.posexplode(split_line_breaks("line")).alias("piece_idx", "line"),
    ).withColumn("piece_idx", F.col("piece_idx").cast("int"))


def running_counts(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   counters: dict[str, Column], bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """Add, for each counter, how many earlier rows of the group it counts.

    ``order[0]`` must be a non-negative integer column with at most
    ``bucket_width`` rows per group value per bucket of that width (true of
    positions that are unique per group); further ``order`` columns break
    ties within equal ``order[0]``.  Each counter is a 0/1 column; the result
    column of the same name is the number of rows of the same ``keys`` group
    that precede the row in ``order`` and have the counter set.
    """
    names = list(counters)
    staged = df.select("*", F.floor(F.col(order[0]) / F.lit(bucket_width)).alias("_bucket"),
                       *[flag.cast("long").alias(f"_flag_{n}") for n, flag in counters.items()])

    # One struct as the key: rows that lie together by file are still dealt out by bucket.
    totals = staged.groupBy(F.struct(*keys, "_bucket").alias("_at")).agg(
        *[F.sum(f"_flag_{n}").alias(f"_total_{n}") for n in names]).select("_at.*", *[f"_total_{n}" for n in names])
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "_bucket",
        *[F.coalesce(F.sum(f"_total_{n}").over(before), F.lit(0)).alias(f"_offset_{n}") for n in names])

    within = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    joined = staged.join(offsets, [*keys, "_bucket"])
    helpers = {"_bucket", *[f"_flag_{n}" for n in names], *[f"_offset_{n}" for n in names]}
    kept = [c for c in joined.columns if c not in helpers and c not in names]
    counted = [(F.col(f"_offset_{n}") + F.sum(f"_flag_{n}").over(within) - F.col(f"_flag_{n}")).alias(n)
               for n in names]
    return joined.select(*kept, *counted)


def number_pieces(pieces: DataFrame, keys: Sequence[str] = ("file_id",),
                  stopwords: Iterable[str] | None = None) -> DataFrame:
    """Number physical lines 0..n-1 per group in (line_pos, piece_idx) order.

    Adds ``line_idx``.  With a stop list, also adds ``clean`` (the clean tokens)
    and ``line_no``: the number of earlier surviving lines of the group for a
    surviving line (one with a clean token), null for the others.
    """
    counters = {"line_idx": F.lit(1)}
    if stopwords is not None:
        pieces = pieces.withColumn("clean", clean_tokens("line", stopwords))
        counters["line_no"] = F.size("clean") > 0
    out = running_counts(pieces, list(keys), ["line_pos", "piece_idx"], counters)
    if stopwords is not None:
        out = out.withColumn("line_no", F.when(F.size("clean") > 0, F.col("line_no")))
    return out


def ingest_lines(rows: DataFrame, stopwords: Iterable[str] | None = None,
                 keep: Sequence[str] = ()) -> DataFrame:
    """The lines table of the current revision of every file.

    Output: ``file_id, line_idx, line`` plus ``keep`` (any of ``revision``,
    ``line_pos``, ``piece_idx``, ``loaded_at``), and with a stop list also
    ``clean`` and ``line_no``.
    """
    pieces = physical_pieces(current_rows(rows), keep=["loaded_at"])
    numbered = number_pieces(pieces, ("file_id",), stopwords)
    extra = ["clean", "line_no"] if stopwords is not None else []
    return numbered.select("file_id", F.col("line_idx").cast("long"), "line", *extra, *keep)


def ingest_revision_lines(rows: DataFrame, stopwords: Iterable[str] | None = None) -> DataFrame:
    """The lines table of every revision: ``file_id, revision, line_idx, line``."""
    pieces = physical_pieces(distinct_deliveries(rows))
    numbered = number_pieces(pieces, ("file_id", "revision"), stopwords)
    extra = ["clean", "line_no"] if stopwords is not None else []
    return numbered.select("file_id", "revision", F.col("line_idx").cast("long"), "line", *extra)


def number_lines(lines: DataFrame, survives: Column, keys: Sequence[str] = ("file_id",),
                 order: str = "line_idx") -> DataFrame:
    """Number the rows where ``survives`` holds, from 0 per group, without gaps.

    Rows that do not survive are dropped.  ``order`` must be unique per group.
    """
    kept = lines.where(survives).withColumn("_zero", F.lit(0))
    out = running_counts(kept, list(keys), [order, "_zero"], {"line_no": F.lit(1)})
    return out.drop("_zero").withColumn("line_no", F.col("line_no").cast("long"))


def document_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Lines of whole-text documents: ``doc_id, line_pos, line``.

    Each text is cut at every terminator; a final terminator adds no empty
    line, and a null text gives no lines.
    """
    return docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"),
        F.posexplode(split_line_breaks(text_col)).alias("line_pos", "line"),
    ).withColumn("line_pos", F.col("line_pos").cast("long"))
