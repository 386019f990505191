"""Toxicity scores from a conditional random field that tags toxic spans.

Labels mark whole documents, so the training words are labelled first: a word
of a toxic document is toxic if one of its features (the word, its first five
and its first four bytes) stands almost only in toxic documents, beyond
chance, and after many different words, which copies of one document lack.  The
field learns from these labelled words.  On a new text, its forward-backward
marginals give each word's chance to be toxic; their sum gives the document's
score, and words above one half form the offending spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textloom.llm import crf
from textloom.llm.tables import documents, kept_table
from textloom.llm.words import LETTERS_AND_DIGITS, Words, mixed, sliced_words
from textloom.sources.tables import table_path

PREFIXES = (None, 5, 4)

# Tasks that read the training sample.
TASKS = 12

# Documents with at least this score count as toxic.
TOXIC_SCORE = 0.3


def word_features(words: Words) -> np.ndarray:
    """The hashed features of each word, one column per entry of ``PREFIXES``."""
    return np.stack([mixed(words.hashes(p) + np.uint64(k)) for k, p in enumerate(PREFIXES)], 1)


@dataclass
class ToxicityModel:
    """What the field has learnt; ``keys`` are the known features in order."""

    keys: np.ndarray
    weights: np.ndarray
    moves: np.ndarray
    link: tuple[float, float] = (0.0, 0.0)

    def __post_init__(self):
        self._may_know = np.zeros(1 << 20, bool)
        self._may_know[self.keys & np.uint64((1 << 20) - 1)] = True

    def known(self, features: np.ndarray) -> np.ndarray:
        """The number of each feature, or the number of features where it is unknown."""
        out = np.full(features.shape, len(self.keys), np.int64)
        at = np.nonzero(self._may_know[features & np.uint64((1 << 20) - 1)])
        if len(at[0]):
            place = np.minimum(np.searchsorted(self.keys, features[at]), len(self.keys) - 1)
            out[at] = np.where(self.keys[place] == features[at], place, len(self.keys))
        return out

    def word_chances(self, words: Words) -> np.ndarray:
        scores = self.weights[self.known(word_features(words))].sum(1)
        return crf.Chains(words.first).marginals(scores, self.moves)[0]

    def evidence(self, words: Words, chances: np.ndarray) -> np.ndarray:
        """Per text, the logarithm of one more than the expected number of toxic words."""
        sums = np.concatenate([[0.0], np.cumsum(np.where(chances > 0.01, chances, 0.0))])
        return np.log1p(sums[words.first[1:]] - sums[words.first[:-1]])

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.link[0] + self.link[1] * evidence)))


def fit_toxicity(sample: DataFrame) -> ToxicityModel:
    """Learn from the labelled texts of a ``training_sample``.

    A first field learns from half of the texts, and the others show how
    evidence becomes a probability.  The final field learns from all texts.
    The texts stay with the workers; the driver gets counts only.
    """
    spark = sample.sparkSession
    half = spark.sparkContext.broadcast(fit_field(sample.where("half = 0")))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, words in sliced_words(batch["text"], LETTERS_AND_DIGITS, lower=True):
                evidence = half.value.evidence(words, half.value.word_chances(words))
                rows = batch.slice(at, len(evidence))
                yield pa.RecordBatch.from_arrays([pa.array(evidence), rows["toxic"], rows["weight"]], ["evidence", "toxic", "weight"])

    others = sample.where("half = 1").mapInArrow(weigh, "evidence double, toxic int, weight double").toArrow()
    model = fit_field(sample)
    model.link = _logistic(*(others[c].to_numpy() for c in others.column_names))
    return model


def fit_field(sample: DataFrame) -> ToxicityModel:
    """Label the words of labelled texts and fit the random field to them.

    Most stretches of a text hold no feature that tells anything.  Equal
    stretches are counted together, so all of these make a few rows, and what
    the driver gets does not grow with the texts' length.
    """
    keys = telling_features(sample)
    model = ToxicityModel(keys, np.zeros(len(keys) + 1), np.zeros((2, 2)))
    if not len(keys):
        model.weights[-1] = -10.0
        return model
    shared = sample.sparkSession.sparkContext.broadcast(model)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch["toxic"].to_numpy()
            for at, words in sliced_words(batch["text"], LETTERS_AND_DIGITS, lower=True):
                known = shared.value.known(word_features(words)).astype(np.int32)
                chains = -(-np.diff(words.first) // crf.CHAIN_WORDS)
                place = np.arange(chains.sum()) - np.repeat(np.cumsum(chains) - chains, chains)
                begin = np.repeat(words.first[:-1], chains) + place * crf.CHAIN_WORDS
                ends = (np.append(begin, len(known)) * known.itemsize * known.shape[1]).astype(np.int32)
                stretches = pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(ends), pa.py_buffer(known)])
                labels = np.repeat(toxic[at:at + len(chains)], chains)
                yield pa.RecordBatch.from_arrays([stretches, pa.array(labels)], ["stretch", "toxic"])

    stretches = sample.mapInArrow(cut, "stretch binary, toxic int").groupBy("stretch", "toxic").agg(
        F.count(F.lit(1)).alias("copies")).toArrow()
    sizes = pc.binary_length(stretches["stretch"]).to_numpy() // (4 * len(PREFIXES))
    known = np.frombuffer(b"".join(stretches["stretch"].to_pylist()), np.int32).reshape(-1, len(PREFIXES))
    states = (known < len(keys)).any(1) & np.repeat(stretches["toxic"].to_numpy() == 1, sizes)
    model.weights, model.moves = crf.fit(
        np.append(0, np.cumsum(sizes)), stretches["copies"].to_numpy().astype(np.float64), known, len(keys),
        states.astype(np.int64))
    return model


def telling_features(sample: DataFrame, min_ratio: float = 10.0, chance: float = 3e-5) -> np.ndarray:
    """The features that stand almost only in toxic texts, beyond chance, in ascending order."""
    def uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["toxic"].to_numpy()
            for at, words in sliced_words(batch["text"], LETTERS_AND_DIGITS, lower=True):
                features = word_features(words)
                texts = np.repeat(np.arange(at, at + len(words.first) - 1), np.diff(words.first) * len(PREFIXES))
                before = np.repeat(np.roll(features[:, 0], 1), len(PREFIXES))
                feature, text = _distinct_pairs(features.ravel(), texts)
                yield _uses(feature, labels[text], np.ones(len(feature), bool), np.zeros(len(feature), np.uint64))
                toxic = labels[texts] == 1
                feature, word = _distinct_pairs(features.ravel()[toxic], before[toxic])
                yield _uses(feature, np.ones(len(feature), np.int32), np.zeros(len(feature), bool), word)

    columns = ["feature", "toxic", "text", "before"]

    def _uses(*values: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(v.view(np.int64) if v.dtype == np.uint64 else v) for v in values], columns)

    n_clean, n_toxic = sample.select(*[F.count_if(F.col("toxic") == label) for label in (0, 1)]).first()
    share = (n_toxic + 1) / (n_toxic + n_clean + 2)
    counts = sample.mapInArrow(uses, "feature long, toxic int, text boolean, before long").groupBy("feature").agg(
        F.count_if(F.col("text") & (F.col("toxic") == 1)).alias("in_toxic"),
        F.count_if(F.col("text") & (F.col("toxic") == 0)).alias("in_clean"),
        F.count_distinct(F.when(~F.col("text"), F.col("before"))).alias("contexts"))
    places = F.least("in_toxic", "contexts")
    ratio = (places + 0.5) / (n_toxic + 1) * (n_clean + 1) / (F.col("in_clean") + 0.5)
    telling = counts.where((ratio >= min_ratio) & (places * float(np.log(share)) <= float(np.log(chance))))
    return np.sort(telling.select("feature").toArrow()["feature"].to_numpy().view(np.uint64))


def _distinct_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    new = np.ones(len(a), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    return a[new], b[new]


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 0.1) -> tuple[float, float]:
    """Intercept and slope of a weighted logistic regression, by Newton's method."""
    rows, beta = np.stack([np.ones_like(x), x], 1), np.array([-2.0, 1.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-rows @ beta))
        slope = rows.T @ (weight * (y - p)) - ridge * beta
        curve = (rows * (weight * p * (1 - p))[:, None]).T @ rows + ridge * np.eye(2)
        step = np.linalg.solve(curve, slope)
        beta = beta + step * min(1.0, 2.0 / (np.abs(step).max() + 1e-12))
    return float(beta[0]), float(beta[1])


def training_sample(docs: DataFrame, labels: DataFrame, per_class: tuple[int, int] = (3000, 1000)) -> DataFrame:
    """``text, toxic, weight, half``: whole texts of a bounded sample of labelled documents.

    About ``per_class`` clean and toxic documents at most are drawn; ``weight``
    is how many documents of the corpus each stands for.  This bound holds for
    fitting only.  A document labelled twice is toxic if one label says so.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic"))
    totals = {r.toxic: r.n for r in known.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    clean, toxic = (min(1.0, most / max(1, totals.get(label, 0))) for label, most in enumerate(per_class))
    share = F.when(F.col("toxic") == 1, toxic).otherwise(clean)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(3), "doc_id"), 11) / F.lit(float(1 << 53))
    chosen = known.where(draw < share).select(
        "doc_id", "toxic", (1 / share).alias("weight"), F.pmod(F.xxhash64(F.lit(4), "doc_id"), F.lit(2)).cast("int").alias("half"))
    return kept_table(docs.join(F.broadcast(chosen), "doc_id").select(
        F.coalesce("text", F.lit("")).alias("text"), "toxic", "weight", "half").repartition(TASKS), "toxicity_sample")


def _scored(model: Broadcast, text_col: str):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.struct_field(batch["row"], text_col)
            for at, words in sliced_words(texts, LETTERS_AND_DIGITS, lower=True):
                n = len(words.first) - 1
                chances = model.value.word_chances(words)
                scores = model.value.score(model.value.evidence(words, chances))
                yield pa.RecordBatch.from_arrays(
                    [batch["row"].slice(at, n), pa.array(scores), _spans(words, chances > 0.5)],
                    ["row", "score", "spans"])
    return score


def _spans(words: Words, toxic: np.ndarray) -> pa.Array:
    """Runs of toxic words as character positions in their texts."""
    chars = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    opens, closes = toxic.copy(), toxic.copy()
    opens[1:] &= ~(toxic[:-1] & (text[1:] == text[:-1]))
    closes[:-1] &= ~(toxic[1:] & (text[1:] == text[:-1]))
    base = chars[words.text_starts][text[opens]]
    pairs = pa.StructArray.from_arrays(
        [pa.array(chars[words.starts[opens]] - base), pa.array(chars[words.stops[closes]] - base)], ["start", "end"])
    offsets = np.searchsorted(text[opens], np.arange(len(words.first)))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``row, score, spans`` for each input row.

    ``row`` is the whole input row, ``score`` from 0 to 1, and ``spans`` the
    offending stretches as ``start, end`` in characters.  A null or empty text
    has no spans and the lowest score.  Repeated rows are scored each by
    itself; other columns play no part.
    """
    rows = docs.select(F.struct("*").alias("row"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = T.StructType().add("start", "long").add("end", "long")
    schema = T.StructType(list(rows.schema.fields)).add("score", "double").add("spans", T.ArrayType(span))
    return rows.mapInArrow(_scored(shared, text_col), schema)


def learnt_model(spark: SparkSession, data_dir: str, taught: Column | None = None) -> ToxicityModel:
    """A model from the ``labels`` of a data folder, or from those rows of them that ``taught`` selects."""
    labels = spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", "toxic")
    if taught is not None:
        labels = labels.where(taught)
    return fit_toxicity(training_sample(documents(spark, data_dir).select("doc_id", "text"), labels))


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = TOXIC_SCORE) -> DataFrame:
    """``doc_id, held_out, score, predicted, spans`` of all documents.

    Documents whose hashed identifier leaves 2 when divided by 4 are held out:
    their labels teach nothing.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = learnt_model(spark, data_dir, ~held_out)
    scored = score_toxicity(documents(spark, data_dir).select("doc_id", "text"), model).select(
        "row.doc_id", "score", "spans")
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"), "spans")
