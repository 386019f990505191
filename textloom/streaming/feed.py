"""Structured Streaming over an arriving line feed.

``FeedJob`` is a chain of streaming queries with Spark's own keyed state:

1. ``events``: redelivered lines are left out.  The state holds each event's
   first arrival, so a batch looks up only the events it brings.  New events
   are appended to a table, and those that arrived late also to ``late``.
2. Each output streams the table of events:
   * ``counts``   - running word counts; a batch appends the words it changed;
   * ``words``    - each word's earliest event, kept in the same way;
   * ``index``    - each batch's postings per (stream_id, word);
   * ``windows``  - words per hour, once the watermark has passed the hour:
     ``top`` and ``trend``;
   * ``sessions`` - writing sessions per source, once they cannot grow.

Every query keeps its progress and state in its own checkpoint folder.  A
batch that Spark replays after a failure writes the same folder again, so
the tables do not depend on how arrivals were cut into batches, nor on stops.
Batches must follow each other in order of ``arrival_time``; within a batch the order is free.

The watermark loses no line: a line that is not late was written at most the
allowed delay before it arrived, and so after the watermark of all earlier
arrivals.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textloom.functions.text import clean_tokens, is_marker, tokenize
from textloom.operators.frequency import top_k_per_group
from textloom.sources.tables import LINE_FEED

ALL_OUTPUTS = ("counts", "index", "words", "windows", "sessions")
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Tables that the job writes, besides the events and the late ones.
TABLES = {
    "counts": "word string, n long",
    "index": "stream_id long, word string, postings array<long>",
    "words": "word string, first_event_id long, first_event_time timestamp",
    "top": "window_start timestamp, rank int, word string, n long",
    "trend": "window_start timestamp, word string, n long, prev_n long",
    "sessions": "stream_id long, session_start timestamp, session_end timestamp, n_lines long, n_tokens long",
}


def read_feed_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                     files_per_batch: int | None = 1) -> DataFrame:
    """The feed as a stream of Parquet files landing in ``folder``, oldest first.

    With ``None`` a batch takes all files that are there, so these may overlap in ``arrival_time``.
    """
    reader = spark.readStream.schema(LINE_FEED).option("pathGlobFilter", file_glob)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, not in executor memory."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def end_of_feed():
    """A time after every event: a row that carries it closes all windows and sessions."""
    return F.lit("9999-01-01").cast("timestamp")


def first_arrivals(feed: DataFrame) -> DataFrame:
    """Per event of a streamed feed: ``e`` its first arrival, and when it came.

    Within a batch ``current_timestamp`` is constant, also when it is replayed.
    ``first_batch`` and ``latest.batch`` are thus equal for events never seen before.
    """
    batch = F.unix_micros("_batch")
    return feed.withColumn("_batch", F.current_timestamp()).groupBy("event_id").agg(
        F.min_by(F.struct(*LINE_FEED.fieldNames()), "arrival_time").alias("e"),
        F.min(batch).alias("first_batch"),
        F.min(F.struct((-batch).alias("minus_batch"), "arrival_time")).alias("latest"))


class FeedJob:
    """Stateful processing of the line feed; see the module docstring."""

    def __init__(self, spark: SparkSession, root: str, stopwords: list[str],
                 outputs=ALL_OUTPUTS, late_hours: int = 1, top_k: int = 10,
                 trend_min_n: int = 5, trend_ratio: int = 3, session_gap_minutes: int = 60):
        self.spark = spark
        self.root = root
        self.stopwords = stopwords
        self.outputs = tuple(outputs)
        self.late_seconds = late_hours * 3600
        self.top_k = top_k
        self.trend_min_n = trend_min_n
        self.trend_ratio = trend_ratio
        self.session_gap_minutes = session_gap_minutes

    # --- tables: one folder per batch --------------------------------------
    def _path(self, *names: str) -> str:
        return os.path.join(self.root, *names)

    def _write(self, df: DataFrame, name: str, step: int) -> None:
        df.write.mode("overwrite").parquet(self._path(name, f"step={step}"))

    def _table(self, name: str, schema: T.StructType | str) -> DataFrame:
        """All rows that batches wrote to ``name``; none before the first batch."""
        try:
            return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(self._path(name))
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _horizon(self, step: int) -> int | None:
        """The latest arrival up to batch ``step``, or None if that batch has not ended."""
        row = self._table(f"progress/step={step}", "max_arrival_us long").first()
        return row.max_arrival_us if row else None

    # --- running -------------------------------------------------------------
    def _drain(self, stream: DataFrame, name: str, mode: str, write: Callable[[DataFrame, int], None]) -> None:
        """Process everything available now in a query with its own checkpoint."""
        with state_on_disk(self.spark):
            query = (stream.writeStream.outputMode(mode).foreachBatch(write)
                     .option("checkpointLocation", self._path("_checkpoints", name))
                     .trigger(availableNow=True).start())
        query.awaitTermination()

    def run(self, stream: DataFrame, ended: bool = False) -> None:
        """Bring all tables up to date with what has arrived.

        If the feed has ``ended``, the windows and sessions still open are emitted too.
        """
        self._drain(first_arrivals(stream), "events", "update", self.add_events)
        if ended:
            closing = self.spark.range(1).select(*(
                (end_of_feed() if f.dataType == T.TimestampType() else F.lit(None).cast(f.dataType)).alias(f.name)
                for f in LINE_FEED))
            closing.write.mode("ignore").parquet(self._path("events", "end"))
        events = self.spark.readStream.schema(LINE_FEED).option("recursiveFileLookup", "true") \
            .parquet(self._path("events"))
        for output in self.outputs:
            getattr(self, f"_update_{output}")(events)

    def add_events(self, batch: DataFrame, step: int) -> None:
        """Append a batch's new events.

        Streams read this table, so a replayed batch that ended before only brings the state up to date.
        """
        if self._horizon(step) is not None:
            batch.write.format("noop").mode("overwrite").save()
            return
        before = self._horizon(step - 1)
        batch = batch.select("e", "first_batch", "latest").persist()
        came = F.unix_micros("latest.arrival_time")
        low, high = batch.agg(F.min(came), F.max(came)).first()
        if before is not None and low is not None and low < before:
            raise ValueError("the feed's files are not in order of arrival_time")
        new = batch.where(F.col("first_batch") == -F.col("latest.minus_batch")).select("e.*")
        self._write(new, "events", step)
        self._write(new.where(~self._on_time()), "late", step)
        batch.unpersist()
        horizon = max((t for t in (before, high) if t is not None), default=0)
        self._write(self.spark.createDataFrame([(horizon,)], "max_arrival_us long"), "progress", step)

    def _words(self, events: DataFrame) -> DataFrame:
        """Events by clean token; the outer explode keeps wordless events until the watermark has seen them."""
        return events.withColumn("word", F.explode_outer(clean_tokens("line", self.stopwords))) \
            .where(F.col("word").isNotNull())

    def _on_time(self):
        return F.unix_micros("arrival_time") - F.unix_micros("event_time") <= self.late_seconds * 1_000_000

    def _punctual(self, events: DataFrame) -> DataFrame:
        """Events that are not late, with a watermark that none of them can miss."""
        return events.where(self._on_time()).withWatermark("event_time", f"{self.late_seconds} seconds")

    # --- outputs ---------------------------------------------------------------
    def _update_counts(self, events: DataFrame) -> None:
        counts = self._words(events).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        self._drain(counts, "counts", "update", lambda batch, step: self._write(batch, "counts", step))

    def _update_words(self, events: DataFrame) -> None:
        earliest = self._words(events).where(~is_marker("word")).groupBy("word").agg(
            F.min(F.struct("event_time", "event_id")).alias("f"))
        found = earliest.select("word", F.col("f.event_id").alias("first_event_id"),
                                F.col("f.event_time").alias("first_event_time"))
        self._drain(found, "words", "update", lambda batch, step: self._write(batch, "words", step))

    def _update_index(self, events: DataFrame) -> None:
        def add_postings(batch: DataFrame, step: int) -> None:
            self._write(batch.groupBy("stream_id", "word").agg(F.collect_list("seq").alias("postings")), "index", step)

        words = self._words(events).where(~is_marker("word")).select("stream_id", "word", "seq")
        self._drain(words, "index", "append", add_postings)

    def _update_windows(self, events: DataFrame) -> None:
        """Count words over pairs of hours, so that an hour closes together with the counts before it."""
        hour = F.date_trunc("hour", "event_time")
        pairs = self._words(self._punctual(events)).withColumn("pair", F.window("event_time", "2 hours", "1 hour"))
        current = hour > F.col("pair.start")
        counts = pairs.withColumn("current", current).groupBy("pair", "word").agg(
            F.count_if("current").alias("n"), F.count_if(~F.col("current")).alias("prev_n"))
        self._drain(counts, "windows", "append", self._add_windows)

    def _add_windows(self, counts: DataFrame, step: int) -> None:
        closed = counts.where(F.col("n") > 0).select(
            (F.col("pair.start") + F.expr("interval 1 hour")).alias("window_start"), "word", "n", "prev_n").persist()
        top = top_k_per_group(closed, ["window_start"], self.top_k)
        self._write(top.select("window_start", "rank", "word", "n"), "top", step)
        self._write(closed.where(~is_marker("word") & (F.col("n") >= self.trend_min_n)
                                 & (F.col("n") >= self.trend_ratio * F.col("prev_n"))), "trend", step)
        closed.unpersist()

    def _update_sessions(self, events: DataFrame) -> None:
        """A session ends where the source's next line comes more than the gap later."""
        lines = self._punctual(events).where(F.col("event_time") < end_of_feed())
        gap = F.session_window("event_time", f"{self.session_gap_minutes} minutes")
        sessions = lines.withColumn("n", F.coalesce(F.size(tokenize("line")), F.lit(0))).groupBy("stream_id", gap).agg(
            F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
            F.count(F.lit(1)).alias("n_lines"), F.sum("n").alias("n_tokens")).drop("session_window")
        self._drain(sessions, "sessions", "append", lambda batch, step: self._write(batch, "sessions", step))

    # --- results ----------------------------------------------------------------
    def events(self) -> DataFrame:
        """Each event's first arrival."""
        return self._table("events", LINE_FEED).where(F.col("event_time") < end_of_feed())

    def late_rows(self) -> DataFrame:
        """The events that arrived too late for windows and sessions."""
        return self._table("late", LINE_FEED)

    def counts(self) -> DataFrame:
        """``word, n``; counts only grow, so a word's largest one is the latest."""
        return self._table("counts", TABLES["counts"]).groupBy("word").agg(F.max("n").alias("n"))

    def words(self) -> DataFrame:
        """``word, first_event_id, first_event_time``: each word's earliest event."""
        first = F.min(F.struct("first_event_time", "first_event_id")).alias("f")
        return self._table("words", TABLES["words"]).groupBy("word").agg(first).select(
            "word", "f.first_event_id", "f.first_event_time")

    def index(self) -> DataFrame:
        """``stream_id, word, postings``: the postings of all batches, merged."""
        return self._table("index", TABLES["index"]).groupBy("stream_id", "word").agg(
            F.sort_array(F.flatten(F.collect_list("postings"))).alias("postings"))

    def top_words(self) -> DataFrame:
        return self._table("top", TABLES["top"])

    def trending(self) -> DataFrame:
        return self._table("trend", TABLES["trend"])

    def sessions(self) -> DataFrame:
        return self._table("sessions", TABLES["sessions"])
