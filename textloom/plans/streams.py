"""Jobs over the line feed, run as Structured Streaming queries.

Each job streams the ``line_feed`` table of ``data_dir`` through a
``FeedJob`` until all available input is processed, closes the windows still
open at the end of input, and returns the job's result table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from textloom.plans.corpus import CORPUS_SQL, Corpus
from textloom.streaming.feed import FeedJob, read_feed_stream


def feed_location(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """The folder to watch and the file pattern for the feed table of ``data_dir``.

    The table may be one Parquet file or a folder of part files.
    """
    from textloom.sources.tables import LINE_FEED, table_path

    path = table_path(data_dir, "line_feed")
    files = spark.read.schema(LINE_FEED).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/line_feed.parquet"):
        return os.path.dirname(path), "line_feed.parquet"
    return path, "*.parquet"


def run_feed(spark: SparkSession, data_dir: str, *outputs: str) -> FeedJob:
    """Stream the whole feed of ``data_dir`` through a job in a new folder.

    A table's part files are in no order of arrival, so one batch takes them all.
    """
    corpus = Corpus(spark, data_dir)
    job = FeedJob(spark, corpus.new_dir("feed"), corpus.stopwords, outputs=outputs)
    folder, pattern = feed_location(spark, data_dir)
    job.run(read_feed_stream(spark, folder, file_glob=pattern, files_per_batch=None), ended=True)
    return job


def stream_dedup_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed without redeliveries: each event's first arrival, all columns."""
    return run_feed(spark, data_dir).events()


def stream_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, n``: running clean-token counts after the whole feed."""
    return run_feed(spark, data_dir, "counts").counts()


def stream_inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """``stream_id, word, postings``: sequence numbers of the lines holding each word."""
    return run_feed(spark, data_dir, "index").index()


def stream_new_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, first_event_id, first_event_time``: each word's earliest event."""
    return run_feed(spark, data_dir, "words").words()


def stream_windowed_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``window_start, rank, word, n``: top ten words per event-time hour, late rows set aside."""
    return run_feed(spark, data_dir, "windows").top_words()


def stream_trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``window_start, word, n, prev_n``: words at least tripling from the previous hour."""
    return run_feed(spark, data_dir, "windows").trending()


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose first arrival came more than an hour after they were written, all columns."""
    return run_feed(spark, data_dir).late_rows()


def stream_writing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``stream_id, session_start, session_end, n_lines, n_tokens``: when each source wrote, and how much.

    A pause of more than an hour begins a new session; late rows are set aside.
    """
    return run_feed(spark, data_dir, "sessions").sessions()


# Reference SQL (DuckDB) over the feed, stating the final results.
_FEED_SQL = CORPUS_SQL + r""",
ev AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_time) AS r
                 FROM line_feed) WHERE r = 1),
ft AS (
  SELECT event_id, stream_id, seq, event_time, arrival_time,
         unnest(list_filter(regexp_extract_all(
           lower(regexp_replace(replace(line, 'İ', 'i̇'), '(\p{L})Σ([^\p{L}]|$)', '\1ς\2', 'g')),
           '[^\s\p{Z}\x0B\x1C-\x1F\x85]+'), lambda t: NOT list_contains(stop.words, t))) AS word
  FROM ev, stop WHERE line IS NOT NULL),
ontime AS (
  SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start, word, count(*)::BIGINT AS n
  FROM ft WHERE epoch_us(arrival_time) - epoch_us(event_time) <= 3600000000 GROUP BY ALL)
"""

STREAM_DEDUP_SQL = _FEED_SQL + "SELECT event_id, stream_id, seq, line, event_time, arrival_time FROM ev"

STREAM_LATE_ROWS_SQL = STREAM_DEDUP_SQL + " WHERE epoch_us(arrival_time) - epoch_us(event_time) > 3600000000"

STREAM_WORD_COUNTS_SQL = _FEED_SQL + "SELECT word, count(*)::BIGINT AS n FROM ft GROUP BY word"

STREAM_INDEX_SQL = _FEED_SQL + r"""
SELECT stream_id, word, list_sort(list(seq)) AS postings FROM ft
WHERE NOT regexp_full_match(word, '\p{Nd}+') GROUP BY stream_id, word
"""

STREAM_NEW_WORDS_SQL = _FEED_SQL + r"""
SELECT word, arg_min(event_id, (event_time, event_id)) AS first_event_id, min(event_time) AS first_event_time
FROM ft WHERE NOT regexp_full_match(word, '\p{Nd}+') GROUP BY word
"""

STREAM_TOP_WORDS_SQL = _FEED_SQL + """,
r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, word) AS rank FROM ontime)
SELECT window_start, rank::INT AS rank, word, n FROM r WHERE rank <= 10
"""

STREAM_TRENDING_SQL = _FEED_SQL + r"""
SELECT c.window_start, c.word, c.n, coalesce(p.n, 0)::BIGINT AS prev_n
FROM ontime c LEFT JOIN ontime p ON p.word = c.word AND p.window_start = c.window_start - INTERVAL 1 HOUR
WHERE NOT regexp_full_match(c.word, '\p{Nd}+') AND c.n >= 5 AND c.n >= 3 * coalesce(p.n, 0)
"""

STREAM_SESSIONS_SQL = _FEED_SQL + r""",
punctual AS (
  SELECT stream_id, event_time, event_id, coalesce(len(regexp_extract_all(
           line, '[^\s\p{Z}\x0B\x1C-\x1F\x85]+')), 0) AS n
  FROM ev WHERE epoch_us(arrival_time) - epoch_us(event_time) <= 3600000000),
breaks AS (
  SELECT *, coalesce(epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 3600000000, true)::INT AS begins
  FROM punctual WINDOW w AS (PARTITION BY stream_id ORDER BY event_time, event_id)),
numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY stream_id ORDER BY event_time, event_id) AS session FROM breaks)
SELECT stream_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*)::BIGINT AS n_lines, sum(n)::BIGINT AS n_tokens
FROM numbered GROUP BY stream_id, session
"""
