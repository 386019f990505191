"""Column expressions on small hand-made rows, including awkward ones."""

from pyspark.sql import functions as F

from textloom.functions import text as T
from textloom.sources.stopwords import spark_english_stopwords


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).collect()[0].r


def test_split_line_breaks(spark):
    assert one(spark, T.split_line_breaks, "red\r\nkite\rblue\n") == ["red", "kite", "blue"]
    assert one(spark, T.split_line_breaks, "") == [""]
    assert one(spark, T.split_line_breaks, "a\r") == ["a"]
    assert one(spark, T.split_line_breaks, "\r") == [""]
    assert one(spark, T.split_line_breaks, "a\nb") == ["a", "b"]
    assert one(spark, T.split_line_breaks, "a\n\n") == ["a", ""]
    assert one(spark, T.split_line_breaks, None) is None


def test_lowercase_full_mapping(spark):
    assert one(spark, T.lowercase, "ÉÑÜ") == "éñü"
    assert one(spark, T.lowercase, "İ") == "i̇"
    assert one(spark, T.lowercase, "ΟΔΟΣ") == "οδος"
    assert one(spark, T.lowercase, "ΣΑΣ ΑΣ.") == "σας ας."


def test_tokenize_on_unicode_white_space(spark):
    assert one(spark, T.tokenize, "red\tkite\xa0blue\x1fgrey") == ["red", "kite", "blue", "grey"]
    assert one(spark, T.tokenize, " a　b c\u0085d\u000be ") == ["a", "b", "c", "d", "e"]
    assert one(spark, T.tokenize, "river, river,,") == ["river,", "river,,"]
    assert one(spark, T.tokenize, " \t ") == []
    assert one(spark, T.tokenize, "a\u200bb") == ["a\u200bb"]


def test_remove_stopwords_keeps_order_and_repeats(spark):
    df = spark.createDataFrame([(["the", "river", "the,", "river", ","],)], "t array<string>")
    out = df.select(T.remove_stopwords("t", ["the", "and"]).alias("r")).collect()[0].r
    assert out == ["river", "the,", "river", ","]


def test_clean_tokens_is_idempotent(spark):
    stop = ["the", "and", "it"]
    df = spark.createDataFrame([("The AND river, The\tRIVER it",)], "l string")
    first = df.select(T.join_tokens(T.clean_tokens("l", stop)).alias("x"))
    again = first.select(T.join_tokens(T.clean_tokens("x", stop)).alias("y"))
    assert first.collect()[0].x == "river, river" == again.collect()[0].y


def test_drop_first_token(spark):
    df = spark.createDataFrame([(["a"],), ([],), (["1", "b", "c"],)], "t array<string>")
    assert [r.r for r in df.select(T.drop_first_token("t").alias("r")).collect()] == [[], [], ["b", "c"]]


def test_strip_nonword_and_keep_word_tokens(spark):
    df = spark.createDataFrame([(["foot-bridge", "a_b!", "café,", ","],)], "t array<string>")
    assert df.select(T.strip_nonword("t").alias("r")).collect()[0].r == ["footbridge", "a_b", "café", ""]
    df = spark.createDataFrame([(["café", "a,", ",a", "", '"word', "±", "٣x"],)], "t array<string>")
    assert df.select(T.keep_word_tokens("t").alias("r")).collect()[0].r == ["café", "a,", "٣x"]


def test_is_marker(spark):
    for token, expected in [("12", True), ("٣٤", True), ("1.", False), ("-1", False), ("", False),
                            ("12\n", False), ("²", False), ("x²", False), ("3.5", False)]:
        assert one(spark, T.is_marker, token) is expected, token
    assert one(spark, T.is_marker, None) is False


def test_append_line_number(spark):
    df = spark.createDataFrame([("river cold", 7)], "t string, n long")
    assert df.select(T.append_line_number("t", "n").alias("r")).collect()[0].r == "river cold 7"


def test_utc_day_ignores_session_zone(spark):
    import datetime as dt

    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(dt.datetime(2026, 1, 2, 1, 0, tzinfo=dt.timezone.utc),)], "t timestamp")
        assert df.select(T.utc_day("t").alias("d")).collect()[0].d == dt.date(2026, 1, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_spark_english_list_has_181_words():
    assert len(spark_english_stopwords()) == 181
