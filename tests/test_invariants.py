"""Properties that must hold whatever the partitioning: numbering, files, ranks."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from textloom.operators import lines as L
from textloom.operators.frequency import global_rank
from textloom.sources.textfiles import read_text_folder, write_text_per_file


def test_running_counts_match_a_window(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 3).alias("g"), (F.col("id") * 7 % 5003).alias("pos"),
        F.lit(0).alias("sub"), (F.col("id") % 4 == 0).alias("flag"))
    df = df.repartition(7)
    got = L.running_counts(df, ["g"], ["pos", "sub"], {"all": F.lit(1), "flagged": F.col("flag")},
                           bucket_width=64)
    w = Window.partitionBy("g").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("g", "pos",
                     F.coalesce(F.count(F.lit(1)).over(w), F.lit(0)).alias("all"),
                     F.coalesce(F.sum(F.col("flag").cast("long")).over(w), F.lit(0)).alias("flagged"))
    assert sorted(map(tuple, got.select("g", "pos", "all", "flagged").collect())) == \
        sorted(map(tuple, want.collect()))


def test_global_rank_is_a_total_order(spark):
    df = spark.range(0, 3000).select((F.col("id") % 17).alias("n"), F.col("id").cast("string").alias("word"))
    ranked = global_rank(df.repartition(5), [F.col("n").desc(), F.col("word").asc()])
    rows = ranked.orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, 3001))
    keys = [(-r.n, r.word) for r in rows]
    assert keys == sorted(keys)


def test_text_files_round_trip_over_many_splits(spark, tmp_path):
    n = 50_000
    lines = spark.range(0, n).select(F.lit(7).cast("long").alias("file_id"),
                                     F.col("id").alias("line_idx"), F.col("id").cast("string").alias("line"))
    path = str(tmp_path / "out")
    write_text_per_file(lines.coalesce(1), path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert spark.read.text(path).rdd.getNumPartitions() >= 10
        back = read_text_folder(spark, path)
        bad = back.where(F.col("line_idx") != F.col("line").cast("long")).count()
        assert bad == 0 and back.count() == n
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_text_round_trip_keeps_blank_and_odd_lines(spark, tmp_path):
    # Made-up lines with leading spaces, blank lines and non-ASCII text.
    texts = ["  lead", "", "\t", "café ΟΔΟΣ", "last"]
    rows = [(3, i, t) for i, t in enumerate(texts)] + [(4, 0, "")]
    df = spark.createDataFrame(rows, "file_id long, line_idx long, line string")
    path = str(tmp_path / "rt")
    write_text_per_file(df, path)
    write_text_per_file(df, path)
    back = sorted(map(tuple, read_text_folder(spark, path).collect()))
    assert back == sorted(rows)


def test_ingest_is_independent_of_partitioning(spark, sf001):
    from textloom.sources.tables import read_table

    rows = read_table(spark, sf001, "file_lines")
    a = L.ingest_lines(rows)
    b = L.ingest_lines(rows.repartition(13, "line"))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        c = L.number_pieces(L.physical_pieces(L.current_rows(rows)), ("file_id",)).select(
            "file_id", F.col("line_idx").cast("long"), "line")
        sa = sorted(map(tuple, a.collect()))
        assert sa == sorted(map(tuple, b.collect())) == sorted(map(tuple, c.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_number_lines_counts_only_surviving_rows(spark):
    rows = [(1, i, f"w{i}" if i % 3 else "") for i in range(0, 200)] + [(2, 5, "x"), (2, 9, "")]
    df = spark.createDataFrame(rows, "file_id long, line_idx long, line string").repartition(4)
    got = L.number_lines(df, F.col("line") != "").collect()
    by_key = {(r.file_id, r.line_idx): r.line_no for r in got}
    kept = [i for i in range(200) if i % 3]
    assert [by_key[(1, i)] for i in kept] == list(range(len(kept)))
    assert by_key == {**{(1, i): n for n, i in enumerate(kept)}, (2, 5): 0}
