"""Mixing sources to target weights by weighted sampling without replacement.

Every document gets an exponential key whose rate is its quality weight
(Efraimidis and Spirakis).  In the order of these keys, the documents of a
source fill its word budget: first as many complete epochs as fit, then the
documents with the smallest keys, and of the last one its first words.

Only the key at which a source's budget ends has to be found.  Word sums of
key ranges narrow it down to one range per source, and only that range is
sorted, so a source that holds most of the corpus is never in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textloom.llm.tables import documents, kept_table, n_words

KEY_RANGES = 4096


def quality(text: Column) -> Column:
    """Weight from 0.5 to 1: how much of a text is letters and white space."""
    other = F.length(F.regexp_replace(text, r"[\p{L}\s]+", ""))
    return F.coalesce(F.lit(1.0) - F.lit(0.5) * other / F.nullif(F.length(text), F.lit(0)), F.lit(0.5))


def exponential_key(seed: int, weight: Column, *identity: Column) -> Column:
    """An exponential variate with rate ``weight``, fixed by ``seed`` and the row's content."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11)
    return -F.log((bits + F.lit(0.5)) / F.lit(float(1 << 53))) / weight


def source_targets(sizes: DataFrame, max_epochs: float, weights: tuple[int, ...]) -> DataFrame:
    """``source, source_size, target`` from one row ``source, source_size`` per source.

    Sources in code-point order, null last, take the ``weights`` in turn and
    share the sum of all sizes.  No target exceeds ``max_epochs`` times its
    source; what is above goes to the others by weight.  Ordered by the share
    at which they fill up, the sources before some point are full and the rest
    divide the remainder, which running sums find in one pass.
    """
    ordered = sizes.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = ordered.withColumn("weight", F.get(cycle, F.pmod("place", F.lit(len(weights)))))
    limit = F.lit(float(max_epochs)) * F.col("source_size")
    by_fill = Window.orderBy(limit / F.col("weight"), "place")
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    after = by_fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = weighted.select(
        "*", limit.alias("limit"),
        ((F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
         / F.sum("weight").over(after)).alias("level"))
    share = F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything)
    return level.select("source", "source_size", F.least(
        "limit", F.coalesce(share * F.col("weight"), "limit")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = 3, seed: int = 17,
                source_col: str = "source", text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``row, size, source_size, target, epochs, part, taken``: what the mix takes of each document.

    ``row`` is the whole input row.  The mix takes the document ``epochs``
    times and then its first ``part`` words; ``taken`` is the sum in words.
    Null texts have no words and are taken 0 times in words.  Rows that are
    the same in identifier and text share the last place in a budget evenly,
    rounded down.  A null source is a source of its own.  The same rows give
    the same mix, whatever their order.
    """
    sized = docs.select(F.struct("*").alias("row")).select(
        "row", F.col(f"row.{source_col}").alias("source"), n_words(F.col(f"row.{text_col}")).alias("size"),
        exponential_key(seed, quality(F.col(f"row.{text_col}")), F.col(f"row.{id_col}"),
                        F.col(f"row.{text_col}")).alias("key"))
    small = kept_table(sized.select(
        "source", "size", "key", F.floor((1 - F.exp(-F.col("key"))) * KEY_RANGES).alias("range")), "mix_keys")

    ranges = small.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    sources = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")),
                             max_epochs, weights)
    budget = F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)))
    sources = kept_table(sources.withColumn("epochs", F.coalesce(budget, F.lit(0)).cast("long")).withColumn(
        "rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")), "mix_sources")

    reached = Window.partitionBy("source").orderBy("range")
    summed = ranges.withColumn("upto", F.sum("range_size").over(reached))
    ends = summed.join(sources, summed["source"].eqNullSafe(sources["source"])).where(
        (F.col("upto") >= F.col("rest")) & (F.col("upto") - F.col("range_size") < F.col("rest"))).select(
        summed["source"].alias("end_source"), F.col("range").alias("end_range"),
        (F.col("rest") - F.col("upto") + F.col("range_size")).alias("left"))
    inside = small.join(ends, F.col("source").eqNullSafe(F.col("end_source")) & (F.col("range") == F.col("end_range")))
    keys = inside.groupBy("source", "key", "left").agg(F.sum("size").alias("n"), F.count(F.lit(1)).alias("rows"))
    keys = keys.withColumn("upto", F.sum("n").over(Window.partitionBy("source").orderBy("key")))
    cuts = keys.where((F.col("upto") >= F.col("left")) & (F.col("upto") - F.col("n") < F.col("left"))).select(
        F.col("source").alias("cut_source"), F.col("key").alias("cut_key"),
        F.floor((F.col("left") - F.col("upto") + F.col("n")) / F.col("rows")).alias("cut_words"))
    plan = kept_table(sources.join(cuts, sources["source"].eqNullSafe(cuts["cut_source"]), "left").select(
        sources["source"].alias("plan_source"), "source_size", "target", "epochs", "cut_key", "cut_words"), "mix_plan")

    part = F.when(F.col("key") < F.col("cut_key"), F.col("size")).when(
        F.col("key") == F.col("cut_key"), F.least("cut_words", "size")).otherwise(F.lit(0))
    return sized.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).select(
        "row", "size", "source_size", "target", "epochs", part.cast("long").alias("part")).withColumn(
        "taken", F.col("epochs") * F.col("size") + F.col("part"))


def mixed_rows(mix: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents of a mix, each as often as it is taken, the last one cut to its first words."""
    text = F.col(f"row.{text_col}")
    words = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    first = F.array_join(F.slice(words, F.lit(1), F.col("part").cast("int")), "")
    whole = F.array_repeat(text, F.col("epochs").cast("int"))
    last = F.when(F.col("part") == 0, F.array().cast("array<string>")).when(
        F.col("part") == F.col("size"), F.array(text)).otherwise(F.array(first))
    texts = mix.where(F.col("taken") > 0).select("row", F.explode(F.concat(whole, last)).alias("new_text"))
    return texts.select(F.col("row").withField(text_col, F.col("new_text")).alias("row")).select("row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, size, source_size, target, taken``: the words a mix of all documents takes of each."""
    return mix_sources(documents(spark, data_dir)).select(
        "row.doc_id", "size", "source_size", "target", "taken")
