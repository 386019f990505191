"""What changed between the revisions of a file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textloom.operators.diff import line_changes, revision_lines
from textloom.plans.corpus import Corpus


def revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_id, old_revision, new_revision, change, line_idx, line``: successive revisions line by line.

    Each revision is compared with the file's next one.  Taking the
    ``removed`` lines out of the old revision and putting the ``added`` ones in
    at their places gives the new revision, and no smaller set of lines does.
    """
    corpus = Corpus(spark, data_dir)
    revisions = corpus.rows.select("file_id", "revision").distinct()
    following = F.lead("revision").over(Window.partitionBy("file_id").orderBy("revision"))
    pairs = revisions.select("file_id", F.col("revision").alias("old_revision"), following.alias("new_revision")).where(
        "new_revision is not null")
    rows = corpus.rows.join(pairs.select("file_id").distinct(), "file_id", "left_semi")
    lines = corpus.save(revision_lines(rows), "revision_lines")
    revision = F.when(F.col("change") == "removed", F.col("old_revision")).otherwise(F.col("new_revision"))
    changes = line_changes(lines, pairs).withColumn("revision", revision)
    return changes.join(lines, ["file_id", "revision", "line_idx"]).select(
        "file_id", "old_revision", "new_revision", "change", "line_idx", "line")
