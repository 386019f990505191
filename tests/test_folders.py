"""Folders of text files become an index table, a ranking and lists of the most frequent words."""

import pytest

from textloom.plans.folders import save_folder_index, save_folder_ranking


@pytest.fixture
def folder(tmp_path):
    path = tmp_path / "texts"
    path.mkdir()
    (path / "3.txt").write_bytes(b"10 the river\r\n\r\n20 river bank\n")
    (path / "4.txt").write_bytes(b"7 bank")
    return str(path)


def test_index_table(spark, folder, tmp_path):
    for labelled, postings in ((False, {(3, "river"): [0, 1], (3, "bank"): [1], (4, "bank"): [0]}),
                            (True, {(3, "river"): [1, 2], (3, "bank"): [2], (4, "bank"): [1]})):
        out = str(tmp_path / f"index-{labelled}")
        save_folder_index(spark, folder, out, ["the"], labelled)
        found = {(r.file_id, r.word): r.postings for r in spark.read.parquet(out).collect() if not r.word.isdigit()}
        assert found == postings


def test_ranking_and_top_words(spark, folder, tmp_path):
    out = str(tmp_path / "words")
    save_folder_ranking(spark, folder, out, ["the"], labelled=True, ks=(2, 1))
    ranking = [(r["rank"], r.word, r.n) for r in spark.read.parquet(f"{out}/ranking").collect()]
    assert sorted(ranking) == [(1, "bank", 2), (2, "river", 2)]
    top = {(r.k, r["rank"], r.word) for r in spark.read.parquet(f"{out}/top_words").collect()}
    assert top == {(1, 1, "bank"), (2, 1, "bank"), (2, 2, "river")}
