"""Jobs shuffle their text once, however often they read what comes of it."""

import re

import pytest

from tests.corpus_builder import T0, write_corpus
from textloom.plans import  lines
from textloom.sources import textfiles


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Ten small files of made-up words."""
    texts = {i: ("plain", [f"kite {'amber' if i % 2 else 'birch'} river w{i} w{i + j}" for j in range(6)]) for i in range(10)}
    return write_corpus(spark, str(tmp_path_factory.mktemp("few_shuffles")), texts, labels=[
        (i, "verse" if i % 2 else "ledger", T0) for i in texts], lookups=[(1, "river kite", T0), (2, "amber", T0)])


def test_folders_are_listed_by_few_tasks(spark, folder, monkeypatch):
    before = spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    with textfiles.few_listing_tasks(spark):
        assert int(spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism")) <= 16
    assert spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism") == before


def test_lines_are_made_once_for_two_writes(spark, folder, monkeypatch):
    written, write = [], textfiles.write_text_per_file
    monkeypatch.setattr(textfiles, "write_text_per_file", lambda ls, *a, **k: written.append(ls) or write(ls, *a, **k))
    assert lines.write_lines_roundtrip(spark, folder).count() == 60
    assert len(written) == 2 and not any("Window" in plan_of(ls) for ls in written)
