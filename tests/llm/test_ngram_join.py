"""Components against all pairs of made-up documents."""

import random
import re

import pytest

from leadflow.llm import ngram_join


def plain(rows):
    """n-gram counts and smallest reachable keys by comparing every pair."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()})
    root = list(range(len(rows)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                root[find(i)] = find(j)
    smallest = {}
    for k, (key, _) in enumerate(rows):
        if key is not None:
            smallest[find(k)] = min(smallest.get(find(k), key), key)
    return [(key, len(s), smallest.get(find(k)) if s else key) for k, ((key, _), s) in enumerate(zip(rows, sets))]


@pytest.mark.parametrize("fragment", [700, ngram_join.FRAGMENT_NGRAMS])
def test_equals_all_pairs(spark, monkeypatch, fragment):
    monkeypatch.setattr(ngram_join, "FRAGMENT_NGRAMS", fragment)
    pick = random.Random(9)
    fresh = lambda n: [f"w{pick.randrange(4000)}" for _ in range(n)]
    passage, texts = fresh(60), []
    for _ in range(25):
        base = fresh(pick.choice([6, 30, 120, 400]))
        for _ in range(pick.choice([1, 1, 2, 12])):
            words = list(base)
            for _ in range(pick.randrange(0, max(1, len(base) // 25) + 1)):
                words[pick.randrange(len(words))] = "Other"
            texts.append(" ".join(words))
    texts += [" ".join(fresh(n) + passage) for n in (5, 12, 20, 20, 60, 200)] + [" ".join(passage)]
    texts += [None, "", " \n", "a b", "A b", "a b c", "a b c d", "a b c d e", "x" * 999, texts[0].upper(), texts[3], texts[3]]
    rows = list(enumerate(texts, 10)) + [(None, texts[0]), (None, "alone with no key at all"), (3, texts[5]), (3, texts[9])]
    pick.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as n", "2 as set_id", "3 as component_id")
    order = lambda r: [(x is None, x or 0) for x in r]
    assert sorted(map(tuple, ngram_join.components(docs).collect()), key=order) == sorted(plain(rows), key=order)


def test_pages_of_one_template_never_meet(spark):
    """A template of 160 n-grams in pages of 196 to 204: too little to link them, yet part of every prefix."""
    pages = [(gram, page, 196 + page % 9, 37 + page % 9 + gram, page) for page in range(300) for gram in range(6)]
    marked = spark.createDataFrame(pages, "ngram long, set_id long, n long, place long, label long")
    assert ngram_join.open_pairs(marked).count() == 0
    # With 190 of about 200 in common all pairs may link.
    marked = marked.selectExpr("ngram", "set_id", "n", "place - 30 as place", "label").where("set_id < 40")
    assert ngram_join.open_pairs(marked).count() == 40 * 39 // 2


def test_no_rows(spark):
    assert ngram_join.components(spark.createDataFrame([], "doc_id long, text string")).count() == 0
