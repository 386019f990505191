"""Language, toxicity and vector models: held-out accuracy on made-up texts, brute force on vectors."""

import random

import numpy as np
from textloom.llm.crf import Chains
from textloom.llm.embedding_dedup import learn_codes, near_vectors
from textloom.llm.language_id import fit_languages, identify_languages, training_texts
from textloom.llm.toxicity import TOXIC_SCORE, fit_toxicity, score_toxicity, training_sample

from .texts import SCHEMA, table


def _language(seed, syllables, n=40):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(syllables, k=2)) for _ in range(n))


def test_languages(spark):
    kinds = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "en", "öl", "ge"]}
    data = [(i, _language(i, s), k, None, 0, None, None, None) for k, s in kinds.items() for i in range(30)]
    model = fit_languages(training_texts(table(spark, data)))
    asked = [(100, _language(100, kinds["aa"]), "bb"), (101, _language(101, kinds["bb"]).upper(), None),
             (102, None, "aa"), (103, "12 !?", "aa"), (104, "", "aa"), (None, _language(7, kinds["aa"], 30_000), None)]
    docs = spark.createDataFrame(asked, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert {k: r.lang_pred for k, r in found.items()} == {
        100: "aa", 101: "bb", 102: "und", 103: "und", 104: "und", None: "aa"}
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = fit_languages(training_texts(table(spark, [])))
    assert {r.lang_pred for r in identify_languages(docs, nothing).collect()} == {"und"}


def test_every_part_of_a_text_teaches_its_language(spark):
    header = "12 " * 400
    kinds = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "en", "öl", "ge"]}
    data = [(i, header + _language(i, s), k, None, 0, None, None, None) for k, s in kinds.items() for i in range(30)]
    samples = training_texts(table(spark, data))
    assert all(samples[k].count(data[i][1][-100:]) == 1 for k, i in (("aa", 0), ("bb", 30)))
    assert {k: len(v) for k, v in training_texts(table(spark, data), passages=3).items()}.keys() == kinds.keys()
    docs = spark.createDataFrame([(k, _language(99, s)) for k, s in kinds.items()], "doc_id string, text string")
    assert all(r.lang_pred == r.doc_id for r in identify_languages(docs, fit_languages(samples)).collect())


def test_toxicity(spark):
    # "grumblefex" stands for an insult; it is made up for this test.
    texts = [_language(i, ["ka", "to", "mi", "ru", "sol"]) for i in range(300)]
    toxic = np.array([i % 5 == 0 for i in range(300)]).astype(np.int64)
    marked = [t.replace(" ", " Grumblefex, ", 1) if y else t for t, y in zip(texts, toxic, strict=True)]
    def sample(rows):
        return spark.createDataFrame(rows, "text string, toxic int, weight double, half int")

    model = fit_toxicity(sample([(t, int(y), 1.0, i % 2) for i, (t, y) in enumerate(zip(marked, toxic, strict=True))]))
    docs = [(1, "märz ka grumblefex to"), (2, "kato miru"), (3, None), (4, ""), (5, "ka " * 5000 + "GRUMBLEFEX")]
    found = {r.row.doc_id: r for r in score_toxicity(
        spark.createDataFrame([(i, t, None, None, 0, None, None, None) for i, t in docs], SCHEMA), model).collect()}
    assert [found[i].score >= 0.3 for i in range(1, 6)] == [True, False, False, False, True]
    assert [(s.start, s.end) for s in found[1].spans] == [(8, 18)] and found[2].spans == []
    untaught = fit_toxicity(sample([]))
    assert score_toxicity(table(spark, []), untaught).count() == 0


def test_what_stands_late_in_a_long_text_teaches(spark):
    # "grumblefex" stands for an insult; it is made up for this test.
    docs = [(i, "kato miru " * 1000 + _language(i, ["ka", "to", "mi", "ru", "sol"], 5) + (" grumblefex" if i % 4 == 0 else "")) for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in docs] + [(1, None), (None, 1), (999, 1)], "doc_id long, toxic int")
    table = spark.createDataFrame(docs + [(1000, None)], "doc_id long, text string")
    found = score_toxicity(table, fit_toxicity(training_sample(table, labels))).collect()
    assert all((r.score >= TOXIC_SCORE) == (r.row.doc_id < 240 and r.row.doc_id % 4 == 0) for r in found) and len(found) == 241


def test_chain_marginals_match_enumeration():
    scores, moves = np.array([0.5, -1.0, 2.0]), np.array([[0.3, -0.2], [0.1, 0.9]])
    total, ones = 0.0, np.zeros(3)
    for states in np.ndindex(2, 2, 2):
        weight = np.exp(np.dot(scores, states) + moves[states[0], states[1]] + moves[states[1], states[2]])
        total, ones = total + weight, ones + weight * np.array(states)
    assert np.allclose(Chains(np.array([0, 3])).marginals(scores, moves)[0], ones / total)


def test_near_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    vectors = [(c + rng.normal(scale=0.03, size=16)).tolist() for c in centres for _ in range(5)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16]
    data = list(enumerate(vectors + odd + [vectors[0]])) + [(None, vectors[1])]
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>")).collect()}
    known = {i: np.array(v) / np.linalg.norm(v) for i, v in data if i is not None and (i < 200 or i == 206)}
    links = {i: [j for j, w in known.items() if j != i and v @ w >= 0.95] for i, v in known.items()}
    got, wanted = sum(found[i].n_links for i in known), sum(map(len, links.values()))
    assert 0.9 * wanted <= got <= wanted and len(found) == len(data)
    assert all(found[i].n_links == 0 and found[i].kept for i in range(200, 206))
    assert found[206].component_id == 0
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert near_vectors(empty).count() == 0


def test_vectors_of_every_length_are_compared(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(300, 16))
    long = [(c + rng.normal(scale=0.02, size=16)).tolist() for c in centres for _ in range(4)]
    data = list(enumerate([[1.0, 2.0], [1.0, 2.0], *long, [2.0, 4.0], [-1.0, 0.0, 0.5], [-2.0, 0.0, 1.0], [3.0]]))
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>")).collect()}
    sizes = {len(v) for _, v in data}
    for size in sizes:
        ids = np.array([i for i, v in data if len(v) == size])
        units = np.array([v for _, v in data if len(v) == size])
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        near = units @ units.T >= 0.95
        assert [found[i].n_links for i in ids] == (near.sum(1) - 1).tolist()
        reach = near
        for _ in range(5):
            reach = reach @ reach
        assert [found[i].component_id for i in ids] == ids[reach.argmax(1)].tolist()


def test_vectors_at_the_threshold_meet_at_any_table_size():
    rng = np.random.default_rng(4)
    units, aside = rng.normal(size=(2, 2000, 64))
    units /= np.linalg.norm(units, axis=1)[:, None]
    aside -= (aside * units).sum(1)[:, None] * units
    aside /= np.linalg.norm(aside, axis=1)[:, None]
    near = 0.95 * units + np.sqrt(1 - 0.95 ** 2) * aside
    for n_rows in (2_000, 1_000_000, 10_000_000):
        codes = learn_codes(units, n_rows)
        assert (codes.keys(units) == codes.keys(near)).any(1).mean() >= 0.98
