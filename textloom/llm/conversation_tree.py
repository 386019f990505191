"""The tree of conversations that begin alike.

Conversations are sorted by their turns, so that all that share a beginning lie
together.  Each block of sorted conversations becomes a padded matrix of turn
numbers, in which a column's changes mark where the tree's nodes start, and
every depth is summed with ``reduceat``.  Nodes that reach over a block's edge
are put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from textloom.llm.tables import kept_table, n_words
from textloom.session import checkpoint_root

# Cells of a matrix; a longer conversation is a matrix of its own.
CELLS = 1 << 21
# Width of the id ranges whose members are written down together.
ID_RANGE = 1 << 16

NO_ENDS = hashlib.sha256(b"").hexdigest()

_TURNS = "array<struct<id1:long,id2:long,n_words:long>>"
_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODES = pa.schema([
    ("node", pa.binary()), ("parent", pa.binary()),
    *[(name, pa.int64()) for name in ("depth", "conv_id", "parent_conv_id", *_SUMS)],
    ("ends_sha256", pa.string()),
])


def conversation_turns(rows: DataFrame) -> DataFrame:
    """``conv_id, turns``: one row per conversation, its turns in order.

    ``rows`` has ``conv_id, turn, role, text``, one row a turn.  A turn becomes
    two 64-bit hashes of role and text, and the number of words of the text.
    Turns are in order of ``turn``, null first; of equal ones, repeated rows
    included, all stay, in a fixed order.  A null role or text counts as empty.
    Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    turn = F.struct("turn", F.xxhash64(*said).alias("id1"), F.xxhash64(F.lit(1), *said).alias("id2"),
                    n_words(F.col("text")).alias("n_words"))
    turns = F.sort_array(F.collect_list(turn))
    return rows.where("conv_id is not null").groupBy("conv_id").agg(
        F.transform(turns, lambda t: F.struct(t.id1.alias("id1"), t.id2.alias("id2"), t.n_words.alias("n_words"))
                    ).alias("turns"))


def _member_digests(members: DataFrame) -> DataFrame:
    """``key1, key2, ends_sha256``: a hash of each group's ids in numeric order, joined by commas.

    ``members`` has ``key1, key2, conv_id``.  Ids are first written down per
    range of ids, in parallel; the hash itself can only be taken in order, so
    it runs over these pieces as a stream, however large the group.
    """
    pieces = members.groupBy("key1", "key2", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))
    schema = pa.schema([("key1", pa.int64()), ("key2", pa.int64()), ("ends_sha256", pa.string())])
    dealt = pieces.repartition("key1", "key2").sortWithinPartitions("key1", "key2", "range")

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, digest = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in ("key1", "key2", "ids")), strict=True):
                if key == at:
                    digest.update(b",")
                else:
                    if at:
                        done.append((*at, digest.hexdigest()))
                    at, digest = key, hashlib.sha256()
                digest.update(ids.encode())
            yield rows(done)
        yield rows([(*at, digest.hexdigest())] if at else [])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, x, strict=True)) for x in done], schema)

    return dealt.mapInArrow(stream, from_arrow_schema(schema))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose padded matrix has at most ``CELLS`` cells, or in single rows."""
    for batch in batches:
        sizes, at = pc.list_value_length(batch.column("turns")).to_numpy(), 0
        while at < len(sizes):
            cells = np.maximum.accumulate(sizes[at:].astype(np.int64)) * np.arange(1, len(sizes) - at + 1)
            rows = max(1, int(np.searchsorted(cells, CELLS, "right")))
            yield batch.slice(at, rows)
            at += rows


def _beginnings(turns: np.ndarray, depth: int) -> list[bytes]:
    """A key for each beginning of a sequence of turns, from none of them to the first ``depth``."""
    digest = hashlib.blake2b(digest_size=16)
    keys = [digest.digest()]
    for turn in turns[:depth]:
        digest.update(turn.tobytes())
        keys.append(digest.digest())
    return keys


def _block_nodes(batch: pa.RecordBatch, before: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """The nodes of a block of sorted, distinct sequences, one batch per depth.

    ``before`` is the sequence just before the block, None for the first of all.
    A node counts what begins in its rows, so the parts of a node that reaches
    over the edge of the block add up.  Such parts have a key in ``node``; if
    the parent is one, ``parent`` has its key.
    """
    sizes = pc.list_value_length(batch.column("turns")).to_numpy()
    *ids, words = (x.to_numpy() for x in batch.column("turns").flatten().flatten())
    n_convs, lows, ends = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("n_convs", "conv_id", "ends_sha256"))
    previous = np.empty((0, 2), np.int64) if before is None else before
    ids = np.concatenate([previous, np.stack(ids, 1)])
    lengths = np.append(len(previous), sizes)
    width = int(lengths.max())
    filled = np.arange(width) < lengths[:, None]

    # Turns by number, in rows padded with 0; the sequence before the block comes first.
    order = np.lexsort((ids[:, 1], ids[:, 0]))
    number = np.empty(len(ids), np.int64)
    number[order] = np.cumsum(np.append(True, (np.diff(ids[order], axis=0) != 0).any(1))[:len(ids)])
    matrix = np.zeros(filled.shape, np.int64)
    matrix[filled] = number
    fresh = np.logical_or.accumulate(matrix[1:] != matrix[:-1], axis=1)
    shared = width - fresh.sum(1)
    if before is None:
        shared[0] = -1
    extends = shared == lengths[:-1]  # the sequence before is the beginning of this one

    counts = np.zeros((len(sizes), width + 1), np.int64)
    counts[:, :width][filled[1:]] = words
    rest = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1]  # words from each turn on
    rows = np.arange(len(sizes))
    before_keys = _beginnings(previous, max(int(shared[0]), 0))
    last_keys = _beginnings(ids[len(ids) - sizes[-1]:], int(sizes[-1]))

    above = None
    for depth in range(int(sizes.max()) + 1):
        begins = fresh[:, depth - 1].copy() if depth else np.zeros(len(sizes), bool)
        begins[0] = True
        at = np.flatnonzero(begins)
        there = sizes[at] >= depth
        keys = np.full(len(at), None, object)
        if depth <= sizes[-1]:
            keys[-1] = last_keys[depth]
        if depth <= shared[0]:
            keys[0] = before_keys[depth]
        low = np.minimum.reduceat(lows, at)
        column = max(depth - 1, 0)
        sums = [np.add.reduceat(np.asarray(x, np.int64), at)[there] for x in (
            n_convs,
            (shared <= depth) & (sizes > depth),
            1 - (extends & (shared >= depth)),
            n_convs * rest[:, column] - rest[rows, np.maximum(shared, column)],
        )]
        if above is None:
            parents = parent_lows = np.full(len(at), None, object)
        else:
            group, parent_keys, parent_low = above
            parents = parent_keys[group[at]]
            parent_lows = np.where(np.equal(parents, None), parent_low[group[at]], None)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, field.type) for x, field in zip(
                [keys[there], parents[there], np.full(len(sums[0]), depth), low[there], parent_lows[there], *sums,
                 np.where(sizes[at] == depth, ends[at], None)[there]], _NODES, strict=True)], schema=_NODES)
        above = np.cumsum(begins) - 1, keys, low


def conversation_tree(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one included.

    ``conversations`` has ``conv_id``, unique and not null, and ``turns`` as in
    ``conversation_turns``; an empty or null array is a conversation without
    turns.  The members of a node are the conversations that begin with its
    turns:

    * ``conv_id``, ``depth``: the smallest member, and the number of turns;
    * ``parent_conv_id``: the parent's ``conv_id``, null for the root;
    * ``n_convs``, ``n_children``, ``n_leaves``: members, children, and
      childless nodes of the subtree (the node itself if it has no children);
    * ``saved_tokens``: words that need not be processed again if each node of
      the subtree is processed once for all its members;
    * ``ends_sha256``: hash of the ids of the members that end here, in numeric
      order and joined by commas.

    Equal conversations are counted together first.  No conversations give no
    rows.
    """
    spark = conversations.sparkSession
    checkpoint_root(spark)
    turns = F.coalesce("turns", F.array().cast(_TURNS)).alias("turns")
    keyed = kept_table(conversations.select("conv_id", turns).select(
        "*", F.xxhash64("turns").alias("key1"), F.xxhash64(F.lit(1), "turns").alias("key2")), "conversations")
    distinct = keyed.groupBy("key1", "key2").agg(
        F.first("turns").alias("turns"), F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"))
    shards = distinct.join(_member_digests(keyed), ["key1", "key2"]).select(
        "turns", "conv_id", "n_convs", "ends_sha256").repartitionByRange(
        "turns").sortWithinPartitions("turns").checkpoint()

    # The last sequence of each shard, one row a shard.
    lasts = shards.groupBy(F.spark_partition_id().alias("shard")).agg(F.max("turns").alias("turns")).collect()
    edges = {r.shard: [(t.id1, t.id2) for t in r.turns] for r in lasts}

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        earlier = [s for s in edges if s < TaskContext.get().partitionId()]
        before = np.array(edges[max(earlier)], np.int64).reshape(-1, 2) if earlier else None
        for batch in _cut(batches):
            yield from _block_nodes(batch, before)
            last = batch.column("turns")[-1:].flatten().flatten()
            before = np.stack([last[0].to_numpy(), last[1].to_numpy()], 1)

    parts = kept_table(shards.mapInArrow(nodes, from_arrow_schema(_NODES)), "conversation_nodes")
    joined = parts.where("node is not null").groupBy("node", "depth").agg(
        F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"),
        F.lit(None).cast("long").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in _SUMS], F.max("ends_sha256").alias("ends_sha256"))
    tree = parts.where("node is null").unionByName(joined)
    above = joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("_above"))
    return tree.join(above, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "_above").alias("parent_conv_id"), *_SUMS,
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
