"""Packing tokenised documents into full sequences by minimum bin slack.

Only the number of pieces of each length matters for a packing, and a length
is at most the capacity.  So the plan is made from a small histogram: a
subset-sum search over bitsets finds the fullest combination of available
lengths that holds the largest one, and as many equal sequences as the counts
allow are taken out at once.  Spark then numbers the pieces of each length and
looks up their places in the plan.
"""

from __future__ import annotations

import os
import string
import zlib
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textloom.llm.tables import documents, kept_table

# Words whose ids a worker remembers before it drops those not used lately; bounds its memory, not the result.
REMEMBERED_WORDS = 200_000

# New words given to the tokenizer at a time; what it returns takes many times their room.
NEW_WORDS = 10_000

# Bytes of text encoded together, and sent to a worker at a time; a longer text is handled by itself.
GROUP_BYTES = 4 << 20
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"

# How the vocabulary marks a word's last token.
WORD_END = "</w>"

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"
# Punctuation that can be cut off a word without changing its ids; "<", ">" and "'" can belong to tokens.
_EDGES = "".join(set(string.punctuation) - set("<>'")).encode()


class WordTokenizer:
    """Token ids of whole texts, from the ids of their words.

    The tokenizer drops white space and never joins tokens across it, so each
    distinct word needs encoding only once.  New words of letters are encoded
    together and told apart by the tokens that end a word.  They are one piece
    each and in lower case already, so they skip the tokenizer's patterns.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer, self._plain = Tokenizer.from_str(definition), Tokenizer.from_str(definition)
        self._plain.normalizer = None
        self._plain.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self._ids: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        if len(self._ids) > REMEMBERED_WORDS:
            self._ids, self._older = {}, self._ids
        self._learn(set(distinct))
        ids = [self._ids[w] for w in distinct]
        found = list(map(ids.__getitem__, coded.indices.to_numpy().tolist()))
        borders = np.append(0, np.cumsum(pc.list_value_length(words).to_numpy())).tolist()
        return [b"".join(found[a:b]) for a, b in pairwise(borders)]

    def _learn(self, words: set[bytes]) -> None:
        known, parts, letters, others = self._ids, {}, set(), set()
        for word in self._unknown(words):
            core = word if word.isalpha() else word.strip(_EDGES)
            if core.isalpha():
                low = core.lower()
            elif _only_letters(core):
                low = core.decode().lower().encode()
            else:
                others.add(word)
                continue
            letters.add(low)
            if len(core) == len(word):
                if low != word:
                    parts[word] = (low,)
            else:
                before, after = word.split(core, 1)
                parts[word] = (before, low, after)
                others.update((before, after))
        for new in batched(self._unknown(letters), NEW_WORDS):
            ids = np.array(self._plain.encode_batch_fast([b" ".join(new).decode()], add_special_tokens=False)[0].ids, "<u4")
            stops = (np.flatnonzero(self._ends_word[ids]) * 4 + 4).tolist()
            stream = ids.tobytes()
            known.update((w, stream[a:b]) for w, a, b in zip(new, [0, *stops[:-1]], stops, strict=True))
        for rest in batched(self._unknown(others), NEW_WORDS):
            found = self._tokenizer.encode_batch_fast([w.decode() for w in rest], add_special_tokens=False)
            known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(rest, found, strict=True))
        known.update((w, b"".join([known[p] for p in ps])) for w, ps in parts.items())

    def _unknown(self, words: set[bytes]) -> set[bytes]:
        """The words without known ids, after those used before have been taken over."""
        missing = words.difference(self._ids)
        again = [w for w in missing if w in self._older]
        self._ids.update((w, self._older[w]) for w in again)
        return missing.difference(again)


def _only_letters(word: bytes) -> bool:
    """Whether a word is of Latin letters that stay single letters in lower case, so one piece to the tokenizer."""
    if word.isascii():
        return word.isalpha()
    text = word.decode()
    return text.isalpha() and max(text) < "\u0180" and "\u0130" not in text


def _grouped(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive texts, at most ``GROUP_BYTES`` at a time unless one alone is longer."""
    ends, at = np.cumsum(pc.binary_length(texts).to_numpy()), 0
    while at < len(texts):
        start = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, start + GROUP_BYTES, "right")))
        yield texts.slice(at, to - at)
        at = to


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside send texts to workers by ``GROUP_BYTES``, so that long texts need no more memory than short ones."""
    before = spark.conf.get(BATCH_LIMIT)
    spark.conf.set(BATCH_LIMIT, str(GROUP_BYTES))
    try:
        yield
    finally:
        spark.conf.set(BATCH_LIMIT, before)


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> WordTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(definition)


def _pieces(definition: Broadcast, capacity: int, end_id: int):
    """A function for ``mapInArrow``: documents to pieces, numbered per length within the task."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, task, seen = _tokenizer(definition.value), TaskContext.get().partitionId(), Counter()
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            encoded = chain.from_iterable(map(tokenizer.encode, _grouped(batch["text"].cast(pa.large_string()))))
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    size = len(part) // 4
                    rows.append((doc_id, piece, at // 4, size, zlib.crc32(part), task, seen[size]))
                    seen[size] += 1
            if rows:
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                    [f.split()[0] for f in _PIECES.split(", ")])
    return cut


def fullest(counts: dict[int, int], room: int) -> Counter:
    """The available lengths with the largest sum up to ``room``.

    Bit ``s`` of ``sums`` says that some choice adds up to ``s``.  The sets
    before each added length are kept to trace the best sum back.
    """
    sums, mask, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        for _ in range(min(counts[length], room // length)):
            more = (sums | sums << length) & mask
            if more == sums:
                break
            steps.append((length, sums))
            sums = more
        if sums >> room:
            break
    left, chosen = sums.bit_length() - 1, Counter()
    for length, before in reversed(steps):
        if not before >> left & 1:
            left -= length
            chosen[length] += 1
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """``(lengths of one sequence, number of such sequences)`` that use up ``counts``."""
    left, plan = dict(counts), []
    while left:
        largest = max(left)
        others = {k: n - (k == largest) for k, n in left.items() if n > (k == largest)}
        content = fullest(others, capacity - largest)
        content[largest] += 1
        times = min(left[k] // n for k, n in content.items())
        plan.append((content, times))
        for length, n in content.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
    return plan


def _places(plan: list[tuple[Counter, int]]) -> dict[int, np.ndarray]:
    """Per length, rows ``first rank, pieces per sequence, first sequence, first offset``."""
    taken, sequence, rows = Counter(), 0, {}
    for content, times in plan:
        offset = 0
        for length, n in content.items():
            rows.setdefault(length, []).append((taken[length], n, sequence, offset))
            taken[length] += n * times
            offset += n * length
        sequence += times
    return {k: np.array(v, np.int64) for k, v in rows.items()}


def _placed(places: Broadcast):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = batch["length"].to_numpy(), batch["rank"].to_numpy()
            sequence, offset = np.empty_like(ranks), np.empty_like(ranks)
            for length in np.unique(lengths):
                at = lengths == length
                table = places.value[int(length)]
                first, n, base, start = table[np.searchsorted(table[:, 0], ranks[at], "right") - 1].T
                sequence[at] = base + (ranks[at] - first) // n
                offset[at] = start + (ranks[at] - first) % n * length
            kept = [batch[c] for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sequence), pa.array(offset)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])
    return place


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, sequence_id, offset``: one row per piece.

    A document is its token ids and then ``end_id``, so a null or empty text
    is one token.  Only documents longer than ``capacity`` are cut, into full
    pieces and a last one that may be shorter.  ``start`` counts the
    document's ids before the piece; ``offset`` is the piece's place in its
    sequence, without gaps from 0.  Repeated rows are packed each by itself,
    and rows without an identifier keep a null one.  Other columns are
    ignored.  The tokenizer must drop white space, as its file defines.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    with small_batches(spark):
        pieces = kept_table(texts.mapInArrow(_pieces(definition, capacity, end_id), _PIECES), "token_pieces")

    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    histogram = {r.length: r.n for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = spark.sparkContext.broadcast(_places(plan_sequences(histogram, capacity)))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", F.col("before") + F.col("nth"))
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank").mapInArrow(
        _placed(places), "doc_id long, piece int, start long, length long, ids_crc32 long, "
                         "sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of at most 2048 tokens."""
    return pack_documents(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
