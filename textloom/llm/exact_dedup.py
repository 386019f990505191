"""Exact deduplication by sorting the content.

Rows are range-partitioned and sorted by their normalised text, so equal texts
lie next to each other.  One pass over each sorted partition compares every
text with its neighbour in full and closes a run when they differ.

The sort key is the first characters of the text, then its SHA-256 digest,
then the identifier.  The short head keeps the sampled splitters small however
long the texts are, and the identifier lets a very large group of copies
spread over many partitions.  Only the first and the last run of a partition
can continue in a neighbouring one; those are joined by a small table with two
rows per partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textloom.llm.tables import SPACES, documents, kept_table

HEAD_CHARS = 64

_RUNS = ("part int, run long, edge boolean, row_id long, keep_id long, group_size long, "
         "text_sha256 string, first_text string, last_text string")


def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document, with the size and smallest id of its run of equal texts.

    Text is handed on only for the two edges of the partition.
    """
    names = [f.split()[0] for f in _RUNS.split(", ")]
    types = [pa.int32(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(),
             pa.string(), pa.string(), pa.string()]
    part, run, first, last = None, 0, None, None
    ids: list[pa.Array] = []
    digest = None

    def closed(final: bool = False) -> pa.RecordBatch:
        members = pa.concat_arrays(ids)
        n = len(members)
        low = pc.min(members).as_py()
        mark = [None] * (n - 1)
        columns = [[part] * n, [run] * n, [final or run == 0] * n, members, [low] * n, [n] * n, [digest] * n,
                   [first if run == 0 else None, *mark], [last if final else None, *mark]]
        return pa.RecordBatch.from_arrays(
            [c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    for batch in batches:
        if not batch.num_rows:
            continue
        texts, keys = batch["norm"], batch["row_id"]
        if part is None:
            part, last, first = batch["part"][0].as_py(), texts[0].as_py(), texts[0].as_py()
            digest = batch["text_sha256"][0].as_py()
        starts = pc.indices_nonzero(pc.not_equal(texts[1:], texts[:-1])).to_pylist() if len(texts) > 1 else []
        cuts = [0] * (texts[0].as_py() != last) + [i + 1 for i in starts]
        done, out = 0, []
        for cut in cuts:
            if cut > done:
                ids.append(keys[done:cut])
            out.append(closed())
            run, ids, done = run + 1, [], cut
            digest = batch["text_sha256"][cut].as_py()
        ids.append(keys[done:])
        last = texts[-1].as_py()
        if out:
            yield from pa.Table.from_batches(out).combine_chunks().to_batches()
    if part is not None:
        yield closed(True)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256``: one row per input row.

    Texts are equal when they are the same after each run of ASCII white space
    is replaced by one space.  The smallest identifier of a group stays.  A
    null text counts as empty.  A row without an identifier never stands for
    its group unless no row of the group has one.  When a row with the
    smallest identifier is itself repeated, every such row counts as kept,
    because nothing tells them apart.  Other columns are ignored.  An empty
    table gives an empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("row_id"), normalised(F.col(text_col)).alias("norm"))
    keyed = rows.select("row_id", "norm", F.sha2("norm", 256).alias("text_sha256"),
                        F.substring("norm", 1, HEAD_CHARS).alias("head"))
    order = ["head", "text_sha256", F.col("row_id").asc_nulls_last()]
    ranged = keyed.repartitionByRange(*order).sortWithinPartitions(*order)
    runs = kept_table(ranged.select(
        F.spark_partition_id().alias("part"), "row_id", "norm", "text_sha256").mapInArrow(_runs, _RUNS), "exact_dedup")
    joined = runs.join(F.broadcast(_joined_edges(runs)), ["part", "run"], "left")
    keep = F.when(F.col("whole_size").isNull(), F.col("keep_id")).otherwise(F.col("whole_id"))
    return joined.select(
        F.col("row_id").alias("doc_id"), keep.alias("keep_id"),
        F.coalesce("whole_size", "group_size").alias("group_size"),
        F.col("row_id").eqNullSafe(keep).alias("kept"), "text_sha256")


def _joined_edges(runs: DataFrame) -> DataFrame:
    """``part, run, whole_id, whole_size`` for runs that go on across partitions.

    At most two rows per partition of the sort are read here, so the table is
    bounded by the number of partitions.  The texts on both sides of a border
    are compared in full by a join on the partition's place; the chain of
    borders is then followed on rows without text.
    """
    edges = runs.where("edge").groupBy("part", "run").agg(
        F.min("keep_id").alias("keep_id"), F.max("group_size").alias("size"),
        F.max("first_text").alias("first_text"), F.max("last_text").alias("last_text"))
    places = edges.select("part").distinct().select(
        "part", F.lag("part").over(Window.orderBy("part")).alias("before"))
    ends = edges.where(F.col("last_text").isNotNull()).groupBy(F.col("part").alias("before")).agg(
        F.max_by("last_text", "run").alias("before_text"))
    starts = edges.where(F.col("run") == 0).select("part", "run", "first_text")
    goes_on = starts.join(places, "part").join(ends, "before").select(
        "part", "run", (F.col("first_text") == F.col("before_text")).alias("goes_on"))
    chain = Window.orderBy("part", "run")
    linked = edges.select("part", "run", "keep_id", "size").join(goes_on, ["part", "run"], "left").withColumn(
        "chain", F.sum(F.when(F.col("goes_on"), 0).otherwise(1)).over(chain))
    whole = linked.groupBy("chain").agg(F.min("keep_id").alias("whole_id"), F.sum("size").alias("whole_size"),
                                        F.count(F.lit(1)).alias("n"))
    return linked.join(whole.where("n > 1"), "chain").select("part", "run", "whole_id", "whole_size")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies among all documents: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    return exact_duplicates(documents(spark, data_dir))
