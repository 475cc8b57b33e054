"""Exact base scores, probabilities that sum to one, and better held-out scores on made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from leadflow.llm import maxent


def rows_of(pick):
    after = {f"w{i}": [f"w{(i * 7 + k) % 40}" for k in range(3)] for i in range(40)}
    texts = []
    for _ in range(400):
        word, words = f"W{pick.randrange(40)}", []
        for _ in range(pick.randrange(1, 120)):
            words.append(word)
            word = pick.choice(after[word.lower()]) if pick.random() > 0.05 else f"w{pick.randrange(40)}"
        texts.append(" ".join(words))
    texts += [None, "", "\n", "never seen words", "é w1  w2\tw3", texts[0], texts[0], "x" * 500]
    return [(i, t, i % 7 != 2) for i, t in enumerate(texts)]


@pytest.mark.parametrize("size", [3000, maxent.FRAGMENT_BYTES])
def test_scores(spark, monkeypatch, size):
    monkeypatch.setattr(maxent, "FRAGMENT_BYTES", size)
    rows = rows_of(random.Random(1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, learned boolean").selectExpr("*", "1 as n_tokens")
    out = maxent.score(docs, maxent.fit(docs.where("learned").select("text")), "learned").collect()
    tokens = lambda t: [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [None]
    counts = Counter(w for _, t, learned in rows if learned for w in tokens(t))
    total, texts = sum(counts.values()), {i: t for i, t, _ in rows}
    assert len(out) == len(rows)
    for r in out:
        own = tokens(texts[r.doc_id])
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(base, abs=1e-6)
        assert r.score < 0
    held = [r for r in out if not r.learned]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + len(held)


def test_classes_sum_to_one():
    weights = np.random.default_rng(1).normal(size=maxent.ROWS * (maxent.GROUPS + maxent.CLASSES)).astype(np.float32)
    features = np.tile(np.array([[3, 70, 8000]], np.uint16), (maxent.CLASSES, 1))
    logs = maxent.class_logs(weights, features, np.arange(maxent.CLASSES))
    assert np.exp(logs).sum() == pytest.approx(1, abs=1e-4)


def test_more_text_has_more_rows_and_small_groups(spark, monkeypatch):
    assert [maxent.rows_for(maxent.TOKENS * n) // maxent.ROWS for n in (0, 1, 7, 8, 63, 64, 512)] == [1, 1, 1, 2, 2, 4, 8]
    monkeypatch.setattr(maxent, "TASKS", 2)
    monkeypatch.setattr(maxent, "TOKENS", 300)
    docs = spark.createDataFrame(rows_of(random.Random(2)), "doc_id long, text string, learned boolean").repartition(5)
    model = maxent.fit(docs.where("learned").select("text"))
    assert maxent.rows_in(model.weights) == 4 * maxent.ROWS
    held = maxent.score(docs, model, "learned").where("NOT learned").collect()
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + len(held) / 2


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, learned boolean")
    assert maxent.score(docs, maxent.fit(docs.select("text")), "learned").count() == 0
