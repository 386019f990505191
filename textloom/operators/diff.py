"""Line differences between two versions of a text, as few as possible.

Versions are first compared in chunks.  A chunk starts at lines whose hash has
a certain remainder, so equal text falls into equal chunks wherever it lies.
Equal chunks that a best alignment is sure to contain are settled; only the
text between them is compared line by line, each stretch in a task of its own.

A chunk is sure by this bound.  Take any chain of equal chunks.  An alignment
that leaves the chain at one point and comes back at another cannot match the
chain's unique lines in between, which costs two changes for each.  If, for
every stretch around a point, that is no less than the changes the chain itself
has there, some best alignment passes through the point.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.operators.lines import distinct_deliveries, physical_pieces, running_counts

# Average number of lines in a chunk.
CHUNK_LINES = 128
# Bits of a table that is kept whole while a common subsequence is traced back.
TABLE_BITS = 1 << 28

PAIR = ["file_id", "old_revision", "new_revision"]


# --- one stretch of text ------------------------------------------------------

def _rows(a: Sequence, b: Sequence) -> Iterator[int]:
    """For each beginning of ``b``: a number whose bit ``i`` is 0 where ``a[i]`` lengthens the common subsequence."""
    places, full = {}, (1 << len(a)) - 1
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    row = full
    for x in b:
        hits = row & places.get(x, 0)
        row = ((row + hits) | (row - hits)) & full
        yield row


def _lengths(a: Sequence, b: Sequence) -> np.ndarray:
    """Length of the longest common subsequence of ``b`` and each beginning of ``a``."""
    for row in _rows(a, b):
        last = row
    bits = np.unpackbits(np.frombuffer(last.to_bytes(len(a) // 8 + 1, "little"), np.uint8), bitorder="little")
    return np.append(0, np.cumsum(1 - bits[:len(a)].astype(np.int64)))


def common_subsequence(a: Sequence, b: Sequence) -> list[tuple[int, int]]:
    """Places ``(i, j)`` of a longest common subsequence of ``a`` and ``b``, in order.

    Rows of the length table are whole numbers, one bit a place, so a step
    handles all of ``a`` at once.  Where the table would be large, ``b`` is
    halved at the best place of ``a``, which needs memory for one row only.
    """
    pairs, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        i, to_i, j, to_j = todo.pop()
        while i < to_i and j < to_j and a[i] == b[j]:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        while i < to_i and j < to_j and a[to_i - 1] == b[to_j - 1]:
            to_i, to_j = to_i - 1, to_j - 1
            pairs.append((to_i, to_j))
        if i == to_i or j == to_j:
            continue
        if (to_i - i) * (to_j - j) > TABLE_BITS and to_j - j > 1:
            half = (j + to_j) // 2
            ahead = _lengths(a[i:to_i], b[j:half])
            behind = _lengths(a[i:to_i][::-1], b[half:to_j][::-1])[::-1]
            cut = i + int(np.argmax(ahead + behind))
            todo += [(i, cut, j, half), (cut, to_i, half, to_j)]
            continue
        rows, x, y = list(_rows(a[i:to_i], b[j:to_j])), to_i - i, to_j - j
        while x and y:
            if rows[y - 1] >> x - 1 & 1:
                x -= 1
                continue
            y -= 1
            if not y or rows[y - 1] >> x - 1 & 1:
                x -= 1
                pairs.append((i + x, j + y))
    return sorted(pairs)


def _stretch_changes(lines: pd.DataFrame) -> pd.DataFrame:
    """The rows of ``lines`` outside a longest common subsequence of its two sides."""
    lines = lines.sort_values("line_idx")
    old, new = (lines[lines["change"] == change] for change in ("removed", "added"))
    ids = [list(zip(side["id1"], side["id2"], strict=True)) for side in (old, new)]
    known = set(ids[0]) & set(ids[1])
    at = [[i for i, x in enumerate(side) if x in known] for side in ids]
    pairs = common_subsequence(*([side[i] for i in places] for side, places in zip(ids, at, strict=True)))
    gone = [side.drop(side.index[[places[p[k]] for p in pairs]])
            for k, (side, places) in enumerate(zip((old, new), at, strict=True))]
    return pd.concat(gone)[[*PAIR, "change", "line_idx"]]


# --- which chunks are settled -------------------------------------------------

def _rising(values: Sequence[int]) -> list[int]:
    """Places of a longest rising subsequence."""
    tops, ends, before = [], [], []
    for i, v in enumerate(values):
        k = bisect_left(tops, v)
        tops[k:k + 1], ends[k:k + 1] = [v], [i]
        before.append(ends[k - 1] if k else -1)
    chain, i = [], ends[-1] if ends else -1
    while i >= 0:
        chain.append(i)
        i = before[i]
    return chain[::-1]


def _open_chunks(chunks: pd.DataFrame) -> pd.DataFrame:
    """The chunks to compare by line, with the number of the ``stretch`` they belong to."""
    chunks = chunks.sort_values("chunk")
    old, new = (chunks[chunks["change"] == change] for change in ("removed", "added"))
    equal = old[old["twin"].notna()]
    equal = equal.iloc[_rising(equal["twin"].tolist())]
    starts = dict(zip(new["chunk"], new["start"], strict=True))
    n, unique = (equal[c].to_numpy(np.int64) for c in ("n_lines", "n_unique"))
    done = np.cumsum(n) - n
    at = equal["start"].to_numpy(np.int64) + np.array([starts[t] for t in equal["twin"]], np.int64)
    begin = 2 * (np.cumsum(unique) - unique) - (at - 2 * done)
    end = 2 * unique.sum() - (old["n_lines"].sum() + new["n_lines"].sum() - 2 * n.sum())
    score = np.concatenate([[0], np.stack([begin, begin + 2 * unique], 1).ravel(), [end]])
    sure = np.maximum.accumulate(score) <= np.minimum.accumulate(score[::-1])[::-1]
    settled = equal[sure[1:-1:2] & sure[2:-1:2]]
    parts = []
    for side, known in ((old, settled["chunk"]), (new, settled["twin"])):
        known = known.to_numpy(np.int64)
        side = side[~side["chunk"].isin(known)]
        parts.append(side.assign(stretch=np.searchsorted(known, side["chunk"])))
    return pd.concat(parts)[[*PAIR, "change", "chunk", "stretch"]]


# --- all files ------------------------------------------------------------------

def revision_lines(rows: DataFrame) -> DataFrame:
    """``file_id, revision, line_idx, line, id1, id2, chunk``: the lines of every revision, cut into chunks."""
    pieces = physical_pieces(distinct_deliveries(rows)).select(
        "*", F.xxhash64("line").alias("id1"), F.xxhash64(F.lit(1), "line").alias("id2"))
    starts = F.pmod("id1", F.lit(CHUNK_LINES)) == 1
    numbered = running_counts(pieces, ["file_id", "revision"], ["line_pos", "piece_idx"],
                              {"line_idx": F.lit(1), "chunk": starts})
    return numbered.select("file_id", "revision", F.col("line_idx").cast("long"), "line", "id1", "id2",
                           (F.col("chunk") + starts.cast("long")).alias("chunk"))


def line_changes(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """``file_id, old_revision, new_revision, change, line_idx``: the fewest changes from old to new.

    ``lines`` is as in ``revision_lines``; it is read several times, so it
    should be a saved table.  ``pairs`` has the revisions to compare, as
    ``file_id, old_revision, new_revision``.  A line moved or edited is both
    ``removed`` (``line_idx`` in the old revision) and ``added`` (in the new).
    """
    roles = pairs.select(*PAIR, F.inline(F.array(
        F.struct(F.lit("removed").alias("change"), F.col("old_revision").alias("revision")),
        F.struct(F.lit("added").alias("change"), F.col("new_revision").alias("revision")))))
    sides = lines.select("file_id", "revision", "line_idx", "id1", "id2", "chunk").join(roles, ["file_id", "revision"])

    in_order = F.sort_array(F.collect_list(F.struct("line_idx", "id1", "id2")))
    digest = F.sha2(F.array_join(F.transform(in_order, lambda x: F.concat_ws(" ", x.id1, x.id2)), ","), 256)
    chunks = sides.groupBy(*PAIR, "change", "chunk").agg(
        F.min("line_idx").alias("start"), F.count(F.lit(1)).alias("n_lines"), digest.alias("digest"))
    old = F.col("change") == "removed"
    shared = sides.groupBy(*PAIR, "id1", "id2").agg(
        F.count_if(old).alias("n_old"), F.count_if(~old).alias("n_new"),
        F.max(F.when(old, F.col("chunk"))).alias("chunk"), F.max(F.when(~old, F.col("chunk"))).alias("twin"))
    twins = shared.where("n_old = 1 and n_new = 1").groupBy(*PAIR, "chunk", "twin").agg(
        F.count(F.lit(1)).alias("n_unique"))
    twins = twins.join(chunks.where(old).select(*PAIR, "chunk", "digest"), [*PAIR, "chunk"]).join(
        chunks.where(~old).select(*PAIR, F.col("chunk").alias("twin"), "digest"), [*PAIR, "twin", "digest"])
    twins = twins.select(*PAIR, F.lit("removed").alias("change"), "chunk", "twin", "n_unique")
    open_chunks = chunks.drop("digest").join(twins, [*PAIR, "change", "chunk"], "left").groupBy(*PAIR).applyInPandas(
        _open_chunks, "file_id long, old_revision int, new_revision int, change string, chunk long, stretch long")
    return sides.join(open_chunks, [*PAIR, "change", "chunk"]).groupBy(*PAIR, "stretch").applyInPandas(
        _stretch_changes, "file_id long, old_revision int, new_revision int, change string, line_idx long")
