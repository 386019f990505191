"""Word frequencies, top-k lists and rankings.

Counts are plain grouped aggregates, combined map-side before the shuffle, so
very frequent words cost no more than rare ones.  Ordering is always by count
descending, then word ascending by code point (Spark compares strings by
their UTF-8 bytes, which is code-point order), so ties are decided the same
way everywhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textloom.session import checkpoint_root


def count_words(words: DataFrame, by: Sequence[str] = (), word: str = "word") -> DataFrame:
    """``*by, word, n``: occurrences of each word (per ``by`` group)."""
    return words.groupBy(*by, word).agg(F.count(F.lit(1)).alias("n"))


def by_frequency(n: str = "n", word: str = "word") -> list:
    """The library's frequency order: count descending, then word ascending."""
    return [F.col(n).desc(), F.col(word).asc()]


def top_k(counts: DataFrame, k: int, order: Sequence | None = None) -> DataFrame:
    """The first ``k`` rows in frequency order, with ``rank`` 1..k.

    Planned as a take-ordered (each task keeps k rows), so no full sort.
    """
    order = list(order or by_frequency())
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_k_report(counts: DataFrame, ks: Sequence[int] = (20, 10)) -> DataFrame:
    """``k, rank, word, n`` for several k from one take-ordered of the largest k."""
    top = top_k(counts, max(ks))
    report = top.withColumn("k", F.explode(F.array(*[F.lit(k) for k in ks])))
    return report.where(F.col("rank") <= F.col("k")).select(
        F.col("k").cast("int"), F.col("rank").cast("int"), "word", "n")


def top_k_per_group(counts: DataFrame, group: Sequence[str], k: int,
                    order: Sequence | None = None) -> DataFrame:
    """The first ``k`` rows of every group, with ``rank`` 1..k.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so a group with a huge vocabulary sends only k rows per task.
    """
    order = list(order or by_frequency())
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("int"))


def global_rank(df: DataFrame, order: Sequence, name: str = "rank") -> DataFrame:
    """Add the 1-based position of every row in a total ``order``.

    The rows are range-partitioned and sorted, numbered within each
    partition, and saved once with ``checkpoint`` so the numbering is fixed.
    A table with one row per partition then gives each partition's offset;
    it is bounded by the partition count and is broadcast.
    """
    checkpoint_root(df.sparkSession)
    order = list(order)
    sorted_rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = sorted_rows.withColumn("_row_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    numbered = numbered.withColumn("_part", F.shiftright("_row_id", 33)).withColumn(
        "_pos", F.col("_row_id").bitwiseAND(F.lit((1 << 33) - 1)))
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    out = numbered.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, (F.col("_offset") + F.col("_pos") + 1).cast("long")).drop(
        "_row_id", "_part", "_pos", "_offset")


def rank_words(counts: DataFrame) -> DataFrame:
    """``word, n, rank`` for every word, rank 1 being the most frequent."""
    return global_rank(counts, by_frequency()).select("word", "n", "rank")
