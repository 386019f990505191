"""Near-duplicate vectors by learnt binary codes and several hash tables.

Iterative quantisation turns the axes so that few vectors lie close to where a
bit changes; the sides that a vector lies on are its code.  Stretches of the
code are its keys in several hash tables.  How many tables there are follows
from the key width: sampled vectors and partners made at the threshold have to
meet in at least one table, at any size of the corpus.  Vectors that meet are
compared by their exact cosine.  A large bucket is split into blocks, and each
pair of blocks is compared by itself.  Each pair counts only in the first
table in which it meets, and only link counts and one edge per vector leave a
task, never the pairs.  Vectors of each length have codes of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.llm.tables import kept_table
from textloom.operators.components import connected_components
from textloom.sources.tables import table_path

BLOCK_ROWS = 512
# What it costs to send a vector to one table, in comparisons of two vectors.
SEND_COST = 64
# Bits to choose keys from, and steps of fitting each rotation.
CODE_BITS, FITTING_STEPS = 2048, 20
# Lengths with fewer vectors need no codes: all of them are compared.
FEW_ROWS = 1_000


@dataclass
class BinaryCodes:
    """``axes`` of learnt rotations; a bit tells on which side of its axis' ``centre`` a vector lies."""

    axes: np.ndarray
    centre: np.ndarray
    n_tables: int

    def keys(self, units: np.ndarray) -> np.ndarray:
        """The key of each vector in each table."""
        width = self.axes.shape[1] // self.n_tables
        bits = (units @ self.axes > self.centre).reshape(len(units), self.n_tables, width)
        return (bits @ (1 << np.arange(width, dtype=np.int64))).astype(np.int32)


def balanced_rotation(centred: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """A rotation after which the rows of ``centred`` lie close to the corners of a cube."""
    rotation = np.linalg.qr(rng.normal(size=(centred.shape[1],) * 2))[0]
    for _ in range(FITTING_STEPS):
        corners = np.where(centred @ rotation > 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(centred.T @ corners)
        rotation = left @ right
    return rotation


def learn_codes(units: np.ndarray, n_rows: int, threshold: float = 0.95, meet: float = 0.99,
                seed: int = 5) -> BinaryCodes:
    """Choose the key width that costs least for ``n_rows`` vectors like the sample ``units``.

    A wider key leaves fewer vectors to compare but needs more tables.  Each
    width gets as many tables as it takes for the share ``meet`` of the
    sampled vectors to meet a partner at the threshold.
    """
    rng = np.random.default_rng(seed)
    size = units.shape[1]
    mean = units.mean(0)
    axes = np.hstack([balanced_rotation(units - mean, rng) for _ in range(-(-CODE_BITS // size))])
    centre = mean @ axes
    away = rng.normal(size=units.shape)
    away -= np.einsum("ij,ij->i", away, units)[:, None] * units
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-300)
    partners = threshold * units + np.sqrt(max(0.0, 1 - threshold ** 2)) * away
    same = (units @ axes > centre) == (partners @ axes > centre)
    pairs = np.triu_indices(len(units), 1)
    same_bit = 1 - np.arccos(np.clip((units @ units.T)[pairs], -1, 1)) / np.pi
    best, width, n_tables = float(SEND_COST + n_rows), 0, 1
    for w in range(1, 32):
        tables = same.shape[1] // w
        met = np.logical_or.accumulate(same[:, :tables * w].reshape(len(same), tables, w).all(2), axis=1).mean(0)
        if met[-1] < meet:
            break
        needed = int(np.argmax(met >= meet)) + 1
        cost = needed * (SEND_COST + n_rows * float((same_bit ** w).mean() if len(same_bit) else 0.0))
        if cost < best:
            best, width, n_tables = cost, w, needed
    return BinaryCodes(axes[:, :width * n_tables], centre[:width * n_tables], n_tables)


def _units(vectors: pa.Array, n: int) -> np.ndarray:
    """``n`` vectors scaled to length 1 in double precision."""
    rows = vectors.flatten().to_numpy().reshape(n, -1).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def _by_length(rows: pa.Table | pa.RecordBatch) -> Iterator[tuple[int, pa.Table | pa.RecordBatch]]:
    """The rows of each length of vector, in their order."""
    lengths = rows["length"].to_numpy()
    for length in np.unique(lengths):
        yield int(length), rows.filter(pa.array(lengths == length))


def _keyed(codes: Broadcast):
    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, rows in _by_length(batch):
                n = rows.num_rows
                known = codes.value.get(length)
                keys = known.keys(_units(rows["vector"], n)) if known else np.zeros((n, 1), np.int32)
                lists = pa.ListArray.from_arrays(
                    np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays([*rows.columns, lists], [*rows.schema.names, "keys"])
    return key


def _linked(threshold: float):
    """Compare the rows of each ``meeting``, which arrive next to each other."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks()
            meeting = table["meeting"].to_numpy()
            changes = np.flatnonzero(meeting[1:] != meeting[:-1])
            cut = int(changes[-1]) + 1 if len(changes) else 0
            if cut:
                yield from (_links(rows, threshold) for _, rows in _by_length(table.slice(0, cut)))
            rest = table.slice(cut).combine_chunks().to_batches()[0] if cut < len(table) else None
        if rest is not None:
            yield from (_links(rows, threshold) for _, rows in _by_length(pa.Table.from_batches([rest])))
    return link


def _links(rows: pa.Table, threshold: float) -> pa.RecordBatch:
    """Per row with links, their weighted number and the smallest vector it is joined to here.

    All vectors in ``rows`` have one length.
    """
    rows = rows.combine_chunks()
    ids, copies = rows["vec_id"].to_numpy(), rows["copies"].to_numpy()
    meeting, side, place = rows["meeting"].to_numpy(), rows["side"].to_numpy(), rows["place"].to_numpy()
    n = len(ids)
    units = _units(rows["vector"].combine_chunks(), n)
    keys = rows["keys"].combine_chunks().flatten().to_numpy().reshape(n, -1)
    ones, others, step, open_rows = [], [], 1, np.arange(n)
    while True:
        open_rows = open_rows[open_rows + step < n]
        open_rows = open_rows[meeting[open_rows] == meeting[open_rows + step]]
        if not len(open_rows):
            break
        a, b = open_rows, open_rows + step
        apart = (side[a] != side[b]) | (side[a] < 0)
        a, b = a[apart], b[apart]
        near = np.einsum("ij,ij->i", units[a], units[b]) >= threshold
        a, b = a[near], b[near]
        earlier = np.arange(keys.shape[1]) < place[a][:, None]
        new = ~((keys[a] == keys[b]) & earlier).any(1)
        ones.append(a[new])
        others.append(b[new])
        step += 1
    a, b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (ones, others))
    links = np.bincount(a, copies[b], n) + np.bincount(b, copies[a], n)
    root = ids.copy()
    while True:
        low = np.minimum(root[a], root[b])
        if (root[a] == low).all() and (root[b] == low).all():
            break
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
    some = links > 0
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[some]), pa.array(links[some].astype(np.int64)), pa.array(root[some])], ["vec_id", "n", "root"])


def near_vectors(vectors: DataFrame, threshold: float = 0.95, sample_rows: int = 2_000,
                 id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, n_links, component_id, kept``: one row per input row.

    Vectors with a cosine of at least ``threshold`` in double precision are
    linked.  ``n_links`` counts the other rows linked directly;
    ``component_id`` is the smallest identifier reachable.  Vectors that are
    null, empty or zero, or that hold a null or a non-finite number, link with
    nothing, and so do rows without an identifier.  Vectors link only with
    others of their length.  Equal vectors are compared once.  The codes of
    each length are learnt on about ``sample_rows`` rows; every row is indexed.
    """
    spark = vectors.sparkSession
    kind = "array<float>" if dict(vectors.dtypes)[vector_col] == "array<float>" else "array<double>"
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast(kind).alias("vector"))
    largest = F.array_max(F.transform("vector", F.abs))
    sound = F.col("vec_id").isNotNull() & (F.size("vector") > 0) & (largest > 0) & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    distinct = rows.where(sound).groupBy("vector").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
    singles = kept_table(distinct.select("vec_id", "copies", "vector"), "distinct_vectors")
    singles = singles.withColumn("length", F.size("vector"))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(11), "vec_id"), 11) / F.lit(float(1 << 53))
    learnt = {}
    for length, n in singles.groupBy("length").count().where(F.col("count") >= FEW_ROWS).collect():
        sample = singles.where((F.col("length") == length) & (draw < min(1.0, sample_rows / n))).select(
            "vector").limit(2 * sample_rows).toArrow()
        learnt[length] = learn_codes(_units(sample["vector"].combine_chunks(), len(sample)), n, threshold)
    codes = spark.sparkContext.broadcast(learnt)
    keyed = kept_table(singles.mapInArrow(
        _keyed(codes), f"vec_id long, copies long, vector {kind}, length int, keys array<int>"), "vector_codes")

    bucket = ["length", "place", "key"]
    buckets = keyed.select("length", F.posexplode("keys").alias("place", "key")).groupBy(*bucket).agg(
        F.count(F.lit(1)).alias("size")).where("size > 1")
    placed = keyed.select("*", F.posexplode("keys").alias("place", "key")).join(buckets, bucket)
    blocks = F.ceil(F.col("size") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("vec_id"), blocks).cast("int")
    meets = placed.withColumn("blocks", blocks).withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    meetings = meets.select(
        "vec_id", "copies", "vector", "length", "keys", "place",
        F.when(F.col("own") == F.col("other"), -1).otherwise((F.col("own") > F.col("other")).cast("int")).alias("side"),
        F.xxhash64(*bucket, F.least("own", "other"), F.greatest("own", "other")).alias("meeting"))
    links = kept_table(meetings.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(
        _linked(threshold), "vec_id long, n long, root long"), "vector_links")

    counts = links.groupBy("vec_id").agg(F.sum("n").alias("n"))
    parts = connected_components(links.select(F.col("vec_id").alias("src"), F.col("root").alias("dst")))
    found = singles.select("vec_id", "copies").join(counts, "vec_id", "left").join(
        parts.withColumnRenamed("node", "vec_id"), "vec_id", "left").select(
        F.col("vec_id").alias("first_id"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"))
    firsts = distinct.select("vector", F.col("vec_id").alias("first_id")).join(found, "first_id").drop("first_id")
    usable = rows.withColumn("usable", F.coalesce(sound, F.lit(False)))
    return usable.join(firsts, (usable["vector"] == firsts["vector"]) & F.col("usable"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups among all vectors of the ``embeddings`` table."""
    return near_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
