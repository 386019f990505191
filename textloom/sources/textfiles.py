"""Text files in and out, with line positions.

Writing: ``write_text_per_file`` range-partitions the lines by
``(file_id, order)`` and writes them with ``partitionBy("file_id")``, so each
file becomes a folder ``file_id=<id>`` whose part files, taken in name order,
hold its lines in order.  A big file is written by several tasks.

Reading: ``spark.read.text`` splits big files across tasks and gives no line
number.  ``read_text_folder`` numbers lines from the scan alone: within one
input split, rows keep their order and ``monotonically_increasing_id`` is
consecutive, so a line's position is the offset of its split (a running sum
over the small table of split sizes) plus its distance from the split's
first id.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_text_per_file(lines: DataFrame, path: str, order: str = "line_idx",
                        text: str = "line") -> None:
    """Write each file's ``text`` column, in ``order``, as UTF-8 lines ending in ``\\n``.

    The output at ``path`` is replaced.  One folder per ``file_id``.
    """
    ranged = lines.select("file_id", order, text).repartitionByRange("file_id", order)
    ordered = ranged.sortWithinPartitions("file_id", order)
    ordered.select(F.col(text).alias("value"), "file_id").write.mode("overwrite") \
        .partitionBy("file_id").text(path)


def write_text_files(lines: DataFrame, path: str) -> None:
    """Write the lines table ``file_id, line_idx, line`` as one text output per file."""
    write_text_per_file(lines, path, order="line_idx", text="line")


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Folders opened inside are listed by a few tasks per core, not by one task for every sub-folder."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def read_text_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read text files under ``path`` into ``file_id, line_idx, line``.

    ``file_id`` is the number that a file's name starts with, as in
    ``7.txt``, or that of its ``file_id=<id>`` folder, which may hold several
    part files in the order of their numbers.  Lines end at ``\\r\\n``,
    ``\\r`` or ``\\n``.  Files larger than
    ``spark.sql.files.maxPartitionBytes`` are read by several tasks.
    """
    with few_listing_tasks(spark):
        raw = spark.read.option("recursiveFileLookup", "true").text(path)
    file = F.col("_metadata.file_path")
    folder_id = F.regexp_extract(file, r"/file_id=(\d+)/[^/]*$", 1)
    part = F.regexp_extract(file, r"/part-(\d+)[^/]*$", 1)
    rows = raw.select(
        F.coalesce(F.nullif(folder_id, F.lit("")), F.nullif(F.regexp_extract(file, r"/(\d+)[^/]*$", 1), F.lit("")))
        .cast("long").alias("file_id"),
        F.concat(F.lpad(part, 20, "0"), file).alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    splits = rows.groupBy("file_id", "_path", "_block").agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file_id").orderBy("_path", "_block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = splits.select("file_id", "_path", "_block", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = rows.join(offsets, ["file_id", "_path", "_block"])
    return numbered.select(
        "file_id",
        (F.col("_offset") + F.col("_id") - F.col("_first")).cast("long").alias("line_idx"),
        "line")


def read_text_outputs(spark: SparkSession, path: str) -> DataFrame:
    """Read what ``write_text_per_file`` wrote: ``file_id, line_idx, line``."""
    return read_text_folder(spark, path)
