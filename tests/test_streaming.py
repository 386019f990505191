"""The feed jobs give the same final tables however arrivals are batched, across restarts."""

import os
import time
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.corpus_builder import write_corpus
from tests.oracle import assert_same
from textloom.plans import streams
from textloom.plans.corpus import Corpus
from textloom.sources.tables import LINE_FEED, read_table
from textloom.streaming.feed import ALL_OUTPUTS, FeedJob, read_feed_stream


def _write_arrival_slices(spark, data_dir, folder, n_slices):
    """Cut the feed into files by arrival time, oldest first, named in arrival order."""
    feed = read_table(spark, data_dir, "line_feed")
    us = feed.withColumn("us", F.unix_micros("arrival_time"))
    bounds = us.approxQuantile("us", [i / n_slices for i in range(1, n_slices)], 0.0)
    edges = [float("-inf")] + bounds + [float("inf")]
    paths = []
    for i in range(n_slices):
        part = us.where((F.col("us") > edges[i]) & (F.col("us") <= edges[i + 1])).drop("us")
        path = os.path.join(folder, f"slice-{i:03d}")
        part.coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def _stream_files(spark, src_paths, watched):
    os.makedirs(watched, exist_ok=True)
    for i, path in enumerate(src_paths):
        for name in sorted(os.listdir(path)):
            if name.endswith(".parquet"):
                with open(os.path.join(path, name), "rb") as src, \
                        open(os.path.join(watched, f"{os.path.basename(path)}-{i:03d}.parquet"), "wb") as dst:
                    dst.write(src.read())
                time.sleep(0.01)  # streams take files in the order of their times


def _assert_final_tables(job, data_dir):
    for found, sql in (
            (job.events(), streams.STREAM_DEDUP_SQL), (job.late_rows(), streams.STREAM_LATE_ROWS_SQL),
            (job.counts(), streams.STREAM_WORD_COUNTS_SQL), (job.index(), streams.STREAM_INDEX_SQL),
            (job.words(), streams.STREAM_NEW_WORDS_SQL), (job.top_words(), streams.STREAM_TOP_WORDS_SQL),
            (job.trending(), streams.STREAM_TRENDING_SQL), (job.sessions(), streams.STREAM_SESSIONS_SQL)):
        assert_same(found, sql, data_dir)


def _forget_last_commit(root, query):
    """Leave the query's folder as if Spark had stopped just before its last batch was committed."""
    commits = os.path.join(root, "_checkpoints", query, "commits")
    last = max((name for name in os.listdir(commits) if name.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_batched_stopped_and_replayed_feed_matches_one_batch(spark, sf001, tmp_path):
    slices = _write_arrival_slices(spark, sf001, str(tmp_path / "slices"), 4)
    watched = str(tmp_path / "incoming")
    stopwords = Corpus(spark, sf001).stopwords
    root = str(tmp_path / "job")
    _stream_files(spark, slices[:2], watched)
    FeedJob(spark, root, stopwords).run(read_feed_stream(spark, watched))
    for query in ("events", *ALL_OUTPUTS):
        _forget_last_commit(root, query)
    _stream_files(spark, slices[2:], watched)
    job = FeedJob(spark, root, stopwords)
    job.run(read_feed_stream(spark, watched), ended=True)
    _assert_final_tables(job, sf001)


def test_batches_out_of_arrival_order_are_refused(spark, sf001, tmp_path):
    slices = _write_arrival_slices(spark, sf001, str(tmp_path / "slices"), 2)
    watched = str(tmp_path / "incoming")
    job = FeedJob(spark, str(tmp_path / "job"), [], outputs=())
    _stream_files(spark, slices[1:], watched)
    job.run(read_feed_stream(spark, watched))
    _stream_files(spark, slices[:1], watched)
    with pytest.raises(StreamingQueryException, match="arrival_time"):
        job.run(read_feed_stream(spark, watched))


@pytest.fixture(scope="module")
def overlapping_feed(spark, tmp_path_factory):
    """A feed of two part files that cover the same hours; lines made up for the test."""
    folder = write_corpus(spark, str(tmp_path_factory.mktemp("overlap")), {1: ("plain", ["one"])}, stop_words=["the"])
    start = datetime(2026, 1, 1, 12)
    rows = [(i, i % 3, i, f"the kite {i % 7} kite", start + timedelta(minutes=9 * i),
             start + timedelta(minutes=9 * i + (90 if i % 10 == 4 else 1))) for i in range(60)]
    again = [(*r[:5], r[5] + timedelta(minutes=30)) for r in rows[::5]]
    path = os.path.join(folder, "line_feed.parquet")
    for part, mode in ((rows[::2] + again[1::2], "overwrite"), (rows[1::2] + again[::2], "append")):
        spark.createDataFrame(part, LINE_FEED).coalesce(1).write.mode(mode).parquet(path)
    spark.createDataFrame([(1, "one")], "doc_id long, text string").write.parquet(os.path.join(folder, "documents.parquet"))
    return folder


@pytest.mark.parametrize("job, sql", [
    (streams.stream_dedup_feed, streams.STREAM_DEDUP_SQL),
    (streams.stream_inverted_index, streams.STREAM_INDEX_SQL),
    (streams.stream_late_rows, streams.STREAM_LATE_ROWS_SQL),
    (streams.stream_new_words, streams.STREAM_NEW_WORDS_SQL),
    (streams.stream_trending_words, streams.STREAM_TRENDING_SQL),
    (streams.stream_windowed_top_words, streams.STREAM_TOP_WORDS_SQL),
    (streams.stream_word_counts, streams.STREAM_WORD_COUNTS_SQL),
    (streams.stream_writing_sessions, streams.STREAM_SESSIONS_SQL),
])
def test_part_files_may_overlap_in_arrival_time(spark, overlapping_feed, job, sql):
    assert_same(job(spark, overlapping_feed), sql, overlapping_feed)


def test_sessions_end_after_more_than_the_gap(spark, tmp_path):
    start = datetime(2026, 1, 1, 12)
    minutes = {1: [0, 60, 120, 181], 2: [30]}
    rows = [(10 * s + i, s, i, "two words" if i else None, start + timedelta(minutes=m), start + timedelta(minutes=m))
            for s, times in minutes.items() for i, m in enumerate(times)]
    spark.createDataFrame(rows, LINE_FEED).coalesce(1).write.parquet(str(tmp_path / "feed"))
    job = FeedJob(spark, str(tmp_path / "job"), [], outputs=("sessions",))
    job.run(read_feed_stream(spark, str(tmp_path / "feed")), ended=True)
    found = {(r.stream_id, (r.session_end - r.session_start).seconds // 60, r.n_lines, r.n_tokens)
             for r in job.sessions().collect()}
    assert found == {(1, 120, 3, 4), (1, 0, 1, 2), (2, 0, 1, 0)}
