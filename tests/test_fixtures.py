"""Golden results on small made-up texts, run through the complete jobs."""

import datetime as dt

import pytest

from tests.corpus_builder import LABELLED, PLAIN, T0, write_corpus
from textloom.plans import lines, words


@pytest.fixture(scope="module")
def plain_dir(spark, tmp_path_factory):
    return write_corpus(spark, str(tmp_path_factory.mktemp("plain")), {1: ("plain", PLAIN)})


@pytest.fixture(scope="module")
def plain_labelled_dir(spark, tmp_path_factory):
    return write_corpus(spark, str(tmp_path_factory.mktemp("plainlab")), {1: (" Labelled", PLAIN)})


@pytest.fixture(scope="module")
def labelled_dir(spark, tmp_path_factory):
    return write_corpus(spark, str(tmp_path_factory.mktemp("lab")), {2: ("labelled", LABELLED)})


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_plain_counts_and_top_k(spark, plain_dir):
    counts = as_dict(words.word_counts(spark, plain_dir), "word", "n")
    assert counts == {",": 4, "river": 3, "cold": 1, "foot-bridge": 1, "grey": 1, "narrow": 1,
                      "old": 1, "river,": 1, "stones": 1, "there,": 1}
    top = words.top_words_plain(spark, plain_dir).orderBy("k", "rank").collect()
    top3 = [(r.word, r.n) for r in top if r.k == 10][:3]
    assert top3 == [(",", 4), ("river", 3), ("cold", 1)]
    ranks = words.rank_all_words(spark, plain_dir).orderBy("rank").collect()
    assert [r.rank for r in ranks] == list(range(1, 11))
    assert [r.word for r in ranks][:4] == [",", "river", "cold", "foot-bridge"]


def test_clean_and_numbered_text(spark, plain_dir):
    clean = as_dict(lines.write_clean_text(spark, plain_dir), "line_no", "text")
    assert clean == {0: "river cold , stones grey ,", 1: "foot-bridge old narrow ,", 2: ",",
                     3: "river, river river there,"}
    numbered = as_dict(lines.write_numbered_clean_text(spark, plain_dir), "line_no", "text")
    assert numbered[0] == "river cold , stones grey , 0"
    assert numbered[3] == "river, river river there, 3"


def test_labelled_counts_on_plain_text(spark, plain_labelled_dir):
    counts = as_dict(words.labelled_word_counts(spark, plain_labelled_dir), "word", "n")
    assert counts == {",": 3, "river": 2, "cold": 1, "grey": 1, "narrow": 1, "old": 1,
                      "stones": 1, "there,": 1}
    stripped = as_dict(lines.write_label_stripped_text(spark, plain_labelled_dir), "line_no", "text")
    assert stripped == {0: "cold , stones grey ,", 1: "old narrow ,", 2: "", 3: "river river there,"}


def test_labelled_counts(spark, labelled_dir):
    assert as_dict(words.labelled_word_counts(spark, labelled_dir), "word", "n") == {
        "kite": 3, "red": 2, "blue": 1, "7": 1}
    plain = as_dict(words.word_counts(spark, labelled_dir), "word", "n")
    assert plain["blue"] == 2 and plain["10"] == 1 and plain["7"] == 1


def test_ingest_dirty_rows(spark, tmp_path):
    later = T0 + dt.timedelta(days=3)
    extra = [
        (5, 1, 0, "old text", T0),
        (5, 2, 0, "a\r\nb\rc\n", T0),
        (5, 2, 0, "a\r\nb\rc\n", later),       # a repeated delivery
        (5, 2, 7, None, T0),                    # a null line
        (5, 2, 9, "", T0),
        (5, 2, 30, "  \t ", T0),
        (5, 2, 40, "\r", T0),
        (5, 2, 50, "x\n\ny", T0),
    ]
    folder = write_corpus(spark, str(tmp_path), {}, extra_rows=extra)
    got = [(r.line_idx, r.line) for r in lines.ingest_file_lines(spark, folder).orderBy("line_idx").collect()]
    assert got == [(0, "a"), (1, "b"), (2, "c"), (3, ""), (4, "  \t "), (5, ""), (6, "x"), (7, ""), (8, "y")]
    pieces = lines.split_line_breaks(spark, folder).where("line_pos = 0 and revision = 2").orderBy("piece_idx")
    assert [r.line for r in pieces.collect()] == ["a", "b", "c"]


def test_documents_with_spark_stop_list(spark, sf001):
    from pyspark.sql import functions as F

    from textloom.operators.frequency import count_words
    from textloom.plans.documents import document_words
    from textloom.sources.stopwords import spark_english_stopwords

    counts = count_words(document_words(spark, sf001, spark_english_stopwords()))
    assert counts.count() == 86_426
    assert counts.agg(F.sum("n")).collect()[0][0] == 334_103
    top = counts.orderBy(F.col("n").desc(), "word").limit(10).collect()
    assert [(r.word, r.n) for r in top] == [
        ("de", 5120), ("|", 4807), ("la", 2767), ("der", 2645), ("en", 1896), ("die", 1325),
        ("que", 1215), ("le", 1206), ("und", 1105), ("des", 1061)]


def test_clean_text_is_a_fixed_point(spark, plain_dir, tmp_path):
    clean = lines.write_clean_text(spark, plain_dir).orderBy("line_no").collect()
    again_dir = write_corpus(spark, str(tmp_path / "again"), {1: ("plain", [r.text for r in clean])})
    again = lines.write_clean_text(spark, again_dir).orderBy("line_no").collect()
    assert [(r.line_no, r.text) for r in again] == [(r.line_no, r.text) for r in clean]
