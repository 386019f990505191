"""Near-duplicate documents by an inverted join on MinHash signatures.

Each distinct set of word shingles is posted under its signature's coordinate
and value pairs.  Two documents above the match threshold agree on most
coordinates, so they also share one of the rarest ones; only those few are
joined (a prefix filter), and a value that no other document has is never
read again.  The documents on one posting list are first compared with the
list's most typical member, then with other single members as long as that
often finds links.  What is connected by then is
skipped; only pairs between different groups are still compared.  Every link is confirmed on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.llm.tables import documents, kept_table
from textloom.llm.words import Words, mixed, sliced_words
from textloom.operators.components import connected_components

COORDINATES = 64
POSTED = 32
# Agreeing coordinates, of POSTED and of COORDINATES, that pairs at 0.8 reach but for about one in 10,000.
MIN_POSTED_MATCHES = 17
MAX_MISMATCHES = 26

_MULTIPLIERS = mixed(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
_SETS = "doc_id long, n_shingles long, set1 long, set2 long"
_SKETCH = ["sketch0", "sketch1", "sketch2", "sketch3"]
# Bit b of these 512 says whether an odd number of the set's shingles fall on b.
_PARITY = [f"parity{i}" for i in range(8)]
_MARKS = [*_SKETCH, *_PARITY]


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each text's begin.

    A text with fewer words has one run of all of them, or none without words.
    """
    own = np.append(words.hashes(), np.zeros(size, np.uint64))
    counts = np.diff(words.first)
    runs = np.where(counts == 0, 0, np.maximum(counts - size + 1, 1))
    begin = np.append(0, np.cumsum(runs))
    at = np.repeat(words.first[:-1] - begin[:-1], runs) + np.arange(begin[-1])
    short = np.repeat(np.minimum(counts, size), runs)
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        total = mixed(total + np.where(k < short, own[at + k], np.uint64(0)) + np.uint64(k))
    return total, begin


def _distinct_sets(words: Words, size: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    hashes, begin = shingle_hashes(words, size)
    return [np.unique(hashes[a:b]) for a, b in zip(begin[:-1], begin[1:], strict=True)], hashes, begin


def _set_columns(sets: list[np.ndarray]) -> list[pa.Array]:
    """Size and 128-bit fingerprint of each set."""
    prints = np.array([(len(s), s.sum(dtype=np.uint64), mixed(s).sum(dtype=np.uint64)) for s in sets], np.uint64)
    return [pa.array(c.astype(np.int64)) for c in prints.reshape(-1, 3).T]


def _parities(sets: list[np.ndarray]) -> np.ndarray:
    """The parity bits of each set, one row of words per set."""
    bits = np.zeros(len(sets) * len(_PARITY), np.uint64)
    shingles = np.concatenate(sets)
    word = np.repeat(np.arange(len(sets)), [len(s) for s in sets]) * len(_PARITY) + (
        shingles >> np.uint64(6) & np.uint64(len(_PARITY) - 1)).astype(np.int64)
    np.bitwise_xor.at(bits, word, np.uint64(1) << (shingles & np.uint64(63)))
    return bits.view(np.int64).reshape(-1, len(_PARITY))


def _signed(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, words in sliced_words(batch["text"], lower=True):
                sets, hashes, begin = _distinct_sets(words, size)
                some = np.flatnonzero(np.diff(begin))
                values = np.zeros((len(sets), COORDINATES), np.uint32)
                for k, factor in enumerate(_MULTIPLIERS):
                    if len(some):
                        values[some, k] = np.minimum.reduceat((hashes * factor) >> np.uint64(32), begin[some])
                low = (mixed(values.astype(np.uint64)) & np.uint64(15)).reshape(len(sets), 4, 16)
                sketch = (low << (np.arange(16, dtype=np.uint64) * np.uint64(4))).sum(2, dtype=np.uint64).view(np.int64)
                posted = pa.ListArray.from_arrays(
                    np.arange(0, len(sets) * POSTED + 1, POSTED, dtype=np.int32),
                    pa.array(np.ascontiguousarray(values[:, :POSTED]).view(np.int32).ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(at, len(sets)), *_set_columns(sets),
                     *[pa.array(c) for c in (*sketch.T, *_parities(sets).T)], posted],
                    ["doc_id", "n_shingles", "set1", "set2", *_MARKS, "posted"])
    return sign


def _full_sets(size: int):
    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, words in sliced_words(batch["text"], lower=True):
                sets = _distinct_sets(words, size)[0]
                lists = pa.ListArray.from_arrays(
                    np.append(0, np.cumsum([len(s) for s in sets])).astype(np.int32),
                    pa.array(np.concatenate(sets).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(at, len(sets)), *_set_columns(sets), lists],
                    ["doc_id", "n_shingles", "set1", "set2", "shingles"])
    return full


def _may_match(a: str, b: str, percent: int) -> Column:
    """Whether two sets' sizes, parities and sketches (four bits a coordinate) allow a link.

    Parities differ in at most as many bits as there are shingles in only one
    of the sets, so sizes and parities never refuse a pair that is a link.
    """
    differing = F.lit(0)
    for name in _SKETCH:
        x = F.col(f"{a}.{name}").bitwiseXOR(F.col(f"{b}.{name}"))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2)).bitwiseAND(F.lit(0x1111111111111111))
        differing = differing + F.bit_count(x)
    odd = F.lit(0)
    for name in _PARITY:
        odd = odd + F.bit_count(F.col(f"{a}.{name}").bitwiseXOR(F.col(f"{b}.{name}")))
    one, other = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    sizes = F.least(one, other) * 100 >= F.greatest(one, other) * percent
    return sizes & (odd * (100 + percent) <= (one + other) * (100 - percent)) & (differing <= MAX_MISMATCHES)


def near_duplicates(docs: DataFrame, similarity_percent: int = 80, shingle_words: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``: one row per input row.

    Words are runs without ASCII white space, with A-Z in lower case.  Two
    documents are linked when their sets of ``shingle_words`` consecutive
    words overlap by ``similarity_percent`` of their union or more; a shorter
    text is one shingle.  ``component_id`` is the smallest identifier
    reachable by links, and its rows are kept.  A null or blank text has an
    empty set and links with nothing, and neither does a row without an
    identifier; such rows are kept.  Documents with equal sets are handled as
    one.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    marks = ", ".join(f"{c} long" for c in _MARKS)
    signed = kept_table(texts.mapInArrow(_signed(shingle_words), f"{_SETS}, {marks}, posted array<int>"), "signatures")
    same = ["n_shingles", "set1", "set2"]
    linkable = signed.where("doc_id is not null and n_shingles > 0")
    nodes = kept_table(linkable.groupBy(*same).agg(
        F.min("doc_id").alias("first_id"), *[F.first(c).alias(c) for c in (*_MARKS, "posted")]).withColumn(
        "node", F.monotonically_increasing_id()), "shingle_sets")

    lists = kept_table(_prefix_posts(nodes), "postings").withColumn("group", F.col("a.node"))
    # Every pair comes from these lists, so the texts are read for their documents once, not again in each turn.
    sets = _shingle_sets(texts, nodes.join(lists.select("a.node"), "node", "left_semi"), shingle_words)
    links, turn = [], 0
    while True:
        leader = F.col("weight") if turn == 0 else F.xxhash64(F.lit(turn), "a.node")
        leaders = lists.groupBy("place", "value").agg(
            F.max(F.struct(leader.alias("rank"), "group", "a")).alias("top")).select(
            "place", "value", F.col("top.group").alias("other"), F.col("top.a").alias("b"))
        pairs = _candidates(lists.join(leaders, ["place", "value"]), similarity_percent)
        found = _confirmed(pairs, sets, similarity_percent)
        links.append(found)
        lists = kept_table(_open_lists(lists, _merged_groups(found)), "open_lists")
        turn += 1
        if found.count() <= 0.1 * pairs.count():
            break
    others = lists.select("place", "value", F.col("group").alias("other"), F.col("a").alias("b"))
    pairs = _candidates(lists.join(others, ["place", "value"]).where(F.col("a.node") > F.col("b.node")), similarity_percent)
    links.append(_confirmed(pairs, sets, similarity_percent))

    equal = linkable.join(nodes.select(*same, "first_id"), same).select(
        F.col("doc_id").alias("src"), F.col("first_id").alias("dst")).where("src != dst")
    ids = nodes.select(F.col("node"), "first_id")
    found = reduce(DataFrame.union, links).select("src", "dst")
    named = found.join(ids.toDF("src", "a"), "src").join(ids.toDF("dst", "b"), "dst").select(
        F.col("a").alias("src"), F.col("b").alias("dst"))
    parts = connected_components(named.union(equal)).withColumnRenamed("node", "doc_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component"))
    return signed.select("doc_id", "n_shingles").join(parts, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce(component, "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _prefix_posts(nodes: DataFrame) -> DataFrame:
    """``place, value, weight, a`` for the shared coordinates that have to be joined.

    Of documents with ``MIN_POSTED_MATCHES`` equal coordinates, each holds one
    of them among its rarest ``POSTED - MIN_POSTED_MATCHES + 1``.  Values that
    one document has alone are its rarest, so the number of shared ones tells
    how many of them still belong to that prefix.  ``weight`` adds up how many
    documents share each coordinate; it is largest for the text that most
    copies come from.  ``a`` is the document with its sketch and parities.
    """
    posts = nodes.select("node", F.posexplode("posted").alias("place", "value"))
    shared = posts.groupBy("place", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    per_node = posts.join(shared, ["place", "value"]).groupBy("node").agg(
        F.sum("n").alias("weight"), F.sort_array(F.collect_list(F.struct("n", "place", "value"))).alias("shared"))
    prefix = F.slice("shared", F.lit(1), F.greatest(F.size("shared") - (MIN_POSTED_MATCHES - 1), F.lit(0)))
    return per_node.select("node", "weight", F.explode(prefix).alias("p")).join(nodes, "node").select(
        "p.place", "p.value", "weight", F.struct("node", "n_shingles", *_MARKS).alias("a"))


def _open_lists(lists: DataFrame, merged: DataFrame) -> DataFrame:
    """The posting lists whose documents are not all in one group yet, with each document's new ``group``.

    ``meetings`` is the number of pairs between different groups on the list.
    """
    grouped = lists.drop("meetings").join(merged.withColumnRenamed("one", "group"), "group", "left").withColumn(
        "group", F.coalesce("low", "group")).drop("low")
    split = grouped.groupBy("place", "value", "group").agg(F.count(F.lit(1)).alias("n")).groupBy("place", "value").agg(
        ((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("meetings")).where("meetings > 0")
    return grouped.join(split, ["place", "value"])


def _merged_groups(found: DataFrame) -> DataFrame:
    """``one, low``: what group becomes part of which after the links ``found`` between groups.

    Each group takes the smallest group at most two links away, which joins all
    that a posting list's leader is linked with.  Members of one group are
    always connected, but what is connected may still be in several groups.
    """
    ends = found.select(F.explode(F.array(
        F.struct(F.col("group").alias("one"), "other"),
        F.struct(F.col("other").alias("one"), F.col("group").alias("other")))).alias("e")).select("e.*").distinct()
    near = ends.groupBy("one").agg(F.least("one", F.min("other")).alias("low"))
    return ends.join(near.withColumnRenamed("one", "other"), "other").groupBy("one").agg(F.min("low").alias("low"))


def _candidates(meetings: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs ``src, dst`` of documents that meet, belong to different groups and may match.

    ``group`` and ``other`` are the smaller and the larger one of their groups.
    """
    pairs = meetings.where((F.col("group") != F.col("other")) & _may_match("a", "b", percent)).select(
        F.greatest("a.node", "b.node").alias("src"), F.least("a.node", "b.node").alias("dst"),
        F.least("group", "other").alias("group"), F.greatest("group", "other").alias("other"))
    return kept_table(pairs.distinct(), "candidate_pairs")


def _shingle_sets(texts: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """``node, shingles``: the full sets of the ``wanted`` nodes, made in one pass over the texts."""
    same = ["n_shingles", "set1", "set2"]
    named = wanted.select("node", F.col("first_id").alias("doc_id"), *same)
    chosen = texts.join(named.select("doc_id").distinct(), "doc_id", "left_semi")
    full = chosen.mapInArrow(_full_sets(shingle_words), f"{_SETS}, shingles array<long>")
    return kept_table(full.join(named, ["doc_id", *same]).dropDuplicates(["node"]).select("node", "shingles"), "full_sets")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``src, dst`` whose full sets overlap enough."""
    both = pairs.join(sets.toDF("src", "a"), "src").join(sets.toDF("dst", "b"), "dst")
    common = F.size(F.array_intersect("a", "b"))
    union = F.size("a") + F.size("b") - common
    return kept_table(both.where(common * 100 >= union * percent).select(*pairs.columns), "near_pairs")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups among all documents."""
    return near_duplicates(documents(spark, data_dir))
