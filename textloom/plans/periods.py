"""What was said when: distinct words of any range of days, and bursts of a word."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.functions.text import is_marker, utc_day
from textloom.operators import bursts
from textloom.plans.corpus import Corpus
from textloom.plans.words import daily_counts

# Size of a day's sketch, as a power of two; estimates are within about 0.8% two times in three.
SKETCH_SIZE = 14


def daily_summaries(corpus: Corpus) -> DataFrame:
    """``day, words``: a saved sketch of the distinct clean words loaded each day, of fixed size."""
    words = corpus.clean_words(keep=("loaded_at",)).select(utc_day("loaded_at").alias("day"), "word")
    return corpus.save(words.groupBy("day").agg(F.hll_sketch_agg("word", SKETCH_SIZE).alias("words")), "daily_words")


def distinct_words_in(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """``first_day, last_day, n_words``: estimates for ``ranges`` of days, both ends included, from the summaries alone."""
    days = ranges.distinct().select("first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    return days.join(summaries, "day").groupBy("first_day", "last_day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("words")).alias("n_words"))


def distinct_words_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """``first_day, last_day, n_words``: distinct words of every range of whole months that begins and ends with words."""
    summaries = daily_summaries(Corpus(spark, data_dir))
    months = summaries.select(F.trunc("day", "month").alias("month")).distinct().agg(
        F.sort_array(F.collect_list("month")).alias("months"))
    later = F.explode(F.expr("filter(months, m -> m >= first_day)")).alias("month")
    ranges = months.select("months", F.explode("months").alias("first_day")).select("first_day", later)
    return distinct_words_in(summaries, ranges.select("first_day", F.last_day("month").alias("last_day")))


def word_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, first_day, last_day, n, weight``: runs of load days on which a word was far more frequent than usual.

    Markers have no rows but count in the days' totals.
    """
    corpus = Corpus(spark, data_dir)
    daily = corpus.save(daily_counts(corpus), "daily_counts")
    return bursts.word_bursts(daily).where(~is_marker("word"))
