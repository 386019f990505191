"""Small corpus folders written by tests, with the same tables and schemas as real data."""

from __future__ import annotations

import datetime as dt
import os

from textloom.sources.stopwords import spark_english_stopwords
from textloom.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 1, 5, 8, 0, tzinfo=dt.timezone.utc)


def write_corpus(spark, folder: str, files: dict, extra_rows=(), stop_words=None,
                 changes=(), labels=(), lookups=(), feed=()) -> str:
    """Write a corpus folder.

    ``files`` maps file_id to (layout, lines); each line becomes one
    ``file_lines`` row of revision 1 with line_pos 10 * i.  ``extra_rows`` are
    further raw rows ``(file_id, revision, line_pos, line, loaded_at)``.
    """
    os.makedirs(folder, exist_ok=True)
    rows, registry = [], []
    for fid, (layout, lines) in files.items():
        registry.append((fid, f"corpus/f{fid}.txt", layout, "en", "test", T0))
        for i, line in enumerate(lines):
            rows.append((fid, 1, 10 * i, line, T0 + dt.timedelta(seconds=i)))
    rows.extend(extra_rows)
    words = spark_english_stopwords() if stop_words is None else stop_words
    tables = {
        "file_lines": rows,
        "text_files": registry,
        "stop_lists": [("english", w) for w in words],
        "file_changes": list(changes),
        "doc_labels": list(labels),
        "lookups": list(lookups),
        "line_feed": list(feed),
    }
    for name, data in tables.items():
        spark.createDataFrame(data, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


# Made-up sample texts for the tests.
PLAIN = [
    "The river was cold , the stones were grey ,",
    "The foot-bridge old and narrow ,",
    "",
    "And then it was",
    "The  ,",
    "River, river RIVER there,",
]

LABELLED = [
    "10 The red kite",
    "20 red 7 kite",
    "30",
    "The blue kite",
    "50 blue",
]
