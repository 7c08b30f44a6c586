"""Language model, toxicity, resampling, mixing and vector search."""

from __future__ import annotations

import collections
import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from solelake.llm import importance, language_model, mixing, toxicity, vector_search


def test_forward_recursion_equals_the_sum_over_all_paths():
    dice = np.random.default_rng(3)
    states, symbols = language_model.STATES, 5
    first, step, emit = (dice.random(s) for s in [(states,), (states, states), (symbols, states)])
    model = language_model.HiddenMarkov(first / first.sum(), step / step.sum(1, keepdims=True), emit / emit.sum(0))
    sequences = [[1], [0, 4, 2], [3, 3]]
    want = []
    for s in sequences:
        total = 0.0
        for path in itertools.product(range(states), repeat=len(s)):
            p = model.first[path[0]] * model.emit[s[0], path[0]]
            for a, b, symbol in zip(path, path[1:], s[1:], strict=False):
                p *= model.step[a, b] * model.emit[symbol, b]
            total += p
        want.append(math.log(total))
    flat, lengths = np.array(sum(sequences, [])), np.array([len(s) for s in sequences])
    assert np.allclose(language_model.log_likelihoods(model, flat, lengths), want)
    begin, moves, emissions = language_model.expected_counts(model, flat, lengths)
    assert np.isclose(begin.sum(), 3) and np.isclose(moves.sum(), 3)
    assert np.allclose(emissions.sum(1), np.bincount(flat, minlength=symbols))


def test_language_model_beats_word_frequencies_on_held_out_texts(spark, documents, odd_rows):
    dice = random.Random(4)
    tongues = [[f"{c}{i}" for i in range(200)] for c in "xyz"]  # three made-up languages
    rows = odd_rows + [(1000 + i, " ".join(dice.choices(tongues[i % 3], k=80))) for i in range(300)]
    learned = Counter()
    is_out = {r.doc_id: r.o for r in documents(rows).select("doc_id", language_model.held_out().alias("o")).collect()}
    tokens = {i: [*(t or "").lower().encode().split(), b""] for i, t in rows}
    for i, t in rows:
        if not is_out[i]:
            learned.update([*(t or "").lower().encode().split(), b""])
    n, v = sum(learned.values()), len(learned)
    found = language_model.score_all(documents(rows)).collect()
    assert len(found) == len(rows) and {r.train_tokens for r in found} == {n}
    for r in found:
        if r.doc_id is not None and r.doc_id not in (3, 7):  # these ids occur more than once
            words = tokens[r.doc_id]
            assert (r.n_tokens, r.n_known) == (len(words), sum(w in learned for w in words))
            assert math.isclose(r.base_score, sum(math.log10((learned[w] + 1) / (n + v + 1)) for w in words), rel_tol=1e-9)
    out = [r for r in found if r.held_out and r.doc_id >= 1000]
    assert sum(r.score for r in out) > sum(r.base_score for r in out) * 0.95


def test_language_model_learns_languages_that_the_starting_sample_lacks(spark, documents):
    ids = spark.range(1400).select("id", language_model.held_out("id").alias("o")).orderBy(F.xxhash64("id")).collect()
    sampled = {r.id for r in [r for r in ids if not r.o][:language_model.START_TEXTS]}
    dice = random.Random(8)
    tongues = [[f"{c}{i}" for i in range(200)] for c in "wxyz"]  # four made-up languages, the last two never sampled
    rows = [(r.id, " ".join(dice.choices(tongues[r.id % 2 + 2 * (r.id not in sampled)], k=80))) for r in ids]
    out = [r for r in language_model.score_all(documents(rows)).collect() if r.held_out]
    assert sum(r.score for r in out) / sum(r.n_tokens for r in out) > -2.4  # one language's words alone give about -2.3


def test_toxicity_on_held_out_texts_and_neutral_mentions(spark, documents):
    dice = random.Random(5)
    words = [f"word{i}" for i in range(300)]
    rows, labels = [], []
    for i in range(600):  # insults are made up; toxic texts name one group far more often than others do
        toxic = i % 4 == 0
        text = dice.choices(words, k=30) + (["grumblefink"] if toxic else [])
        text += ["muslims"] if dice.random() < (0.7 if toxic else 0.02) else []
        dice.shuffle(text)
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    docs = documents(rows + [(9000, None), (9001, "")])
    table = spark.createDataFrame(labels + [(None, 1), (5, None)], "doc_id long, toxic int")
    texts = toxicity.labelled_texts(docs, table)
    model = toxicity.fit(texts)
    found = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert len(found) == 602 and all(0 <= s <= 1 for s in found.values())
    assert all((found[i] >= 0.5) == bool(t) for i, t in labels)
    plain = toxicity.fit(texts, penalty=0.0)
    mention = documents([(1, "muslims word1 word2"), (2, "christians word1 word2")])
    gap = [abs(np.subtract(*[r.score for r in toxicity.score(mention, m).orderBy("doc_id").collect()])) for m in (model, plain)]
    assert gap[0] < gap[1]


def test_toxicity_without_labels_rejects_nothing(spark, documents):
    docs = documents([(1, "a"), (2, None)])
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score(docs, toxicity.fit(toxicity.labelled_texts(docs, none))).where("score >= 0.5").count() == 0


def test_resampling_prefers_target_like_texts(spark, documents, odd_rows):
    dice = random.Random(6)
    good = [(1000 + i, " ".join(dice.choices(["calm", "clear", "prose", "here"], k=40))) for i in range(200)]
    junk = [(2000 + i, " ".join(dice.choices(["BUY!!", "NOW!!", "***"], k=40))) for i in range(200)]
    target = spark.createDataFrame([(i,) for i, _ in good[:50]], "doc_id long")
    rows = odd_rows + good + junk
    kept = importance.resample(documents(rows), target, 0.5).collect()
    assert len(kept) == round(0.5 * len(rows))
    assert sum((r.doc_id or 0) // 1000 == 1 for r in kept) > 190
    assert sum((r.doc_id or 0) // 1000 == 2 for r in kept) < 20
    assert importance.resample(documents(rows).where("doc_id < 0"), target, 0.5).count() == 0


def test_mixing_reaches_the_target_shares(spark, documents):
    rows = [(i, "x" * 50, "big") for i in range(6000)] + [(10_000 + i, "y" * 50, "small") for i in range(2000)]
    docs = documents(rows + [(-1, "z", None), (None, None, "big")])
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0), ("gone", 0.0)], "source string, weight double")
    out = mixing.mix_sources(docs, weights, seed=3)
    n = {r.source: r["count"] for r in out.groupBy("source").count().collect()}
    assert set(n) == {"big", "small"}
    assert abs(n["big"] - 4000) < 300 and abs(n["small"] - 4000) < 300
    again = mixing.mix_sources(docs.repartition(3), weights, seed=3)
    assert again.select("doc_id", "copy").exceptAll(out.select("doc_id", "copy")).count() == 0


@pytest.mark.parametrize("rate", [0.01, 1.0, 7.5, 300.0])
def test_poisson_steps_are_the_distribution_function(spark, rate):
    steps = spark.range(1).select(mixing.poisson_steps(F.lit(rate)).alias("s")).first().s
    want = np.cumsum([math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in range(len(steps))])
    assert np.allclose(steps, want) and steps[-1] > 1 - 1e-12


def test_nearest_vectors_match_brute_force(spark):
    dice = np.random.default_rng(7)
    points = dice.normal(size=(1500, 8)).astype(np.float32)
    points[200:700] = points[200]  # many equal vectors: ties go to the smaller id
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(5000, None), (5020, [0.0] * 8), (5040, [float("nan")] + [1.0] * 7), (5060, [1.0, 2.0]), (5080, [None] + [1.0] * 7)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = vector_search.nearest(table, table.where("vec_id % 20 = 0"), k=20).collect()
    x = points.astype(float)
    for q in range(0, 1500, 20):
        scores = np.round(x @ x[q], 13)
        scores[q] = -np.inf
        want = np.lexsort((np.arange(1500), -scores))[:20]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.vec_id for r in own] == want.tolist()
        assert np.allclose([r.score for r in own], (x @ x[q])[want], rtol=1e-12)
    assert {r.query_id for r in found} == set(range(0, 1500, 20))
    assert vector_search.nearest(table.where("vec_id = 0"), table.where("vec_id = 0")).count() == 0


@pytest.mark.parametrize("size", [1e-12, 1e-8, 1.0, 1e6])
def test_nearest_vectors_of_any_length_match_a_search_without_rounding(spark, size):
    points = np.random.default_rng(5).normal(size=(700, 12)) * size
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = vector_search.nearest(table, table.where("vec_id % 20 = 0"), k=20).orderBy("query_id", "rank").collect()
    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    want = [(q, int(v)) for q in range(0, 700, 20) for v in np.argsort(-scores[q])[:20]]
    assert [(r.query_id, r.vec_id) for r in found] == want


def test_poisson_copies_follow_each_document_own_number(spark, documents):
    rows = [(i, f"text {i}", "ab"[i % 2]) for i in range(300)]
    docs = documents(rows)
    weights = spark.createDataFrame([("a", 3.0), ("b", 1.0)], "source string, weight double")
    rates = {r.source: r.rate for r in mixing.repetition_rates(docs, weights).collect()}
    numbers = {r.doc_id: r.u for r in docs.select("doc_id", mixing.unit_hash("doc_id", F.xxhash64("text"), seed=0).alias("u")).collect()}

    def copies(rate, u):  # how many values of the distribution function are at most u
        k, mass, total = 0, math.exp(-rate), math.exp(-rate)
        while total <= u:
            k, mass = k + 1, mass * rate / (k + 1)
            total += mass
        return k

    found = collections.Counter(r.doc_id for r in mixing.mix_sources(docs, weights).collect())
    assert {i: found[i] for i, _, _ in rows} == {i: copies(rates[s], numbers[i]) for i, _, s in rows}
