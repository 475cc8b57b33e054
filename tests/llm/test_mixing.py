"""Targets, draws, permutations and whole mixes of made-up documents."""

import random
from collections import defaultdict

import numpy as np
import pytest

from leadflow.llm import mixing


def test_targets_stop_at_three_times_the_size():
    assert mixing.target_words([100, 100, 100], [5, 2, 1]) == pytest.approx([187.5, 75, 37.5])
    assert mixing.target_words([10, 500, 0], [5, 2, 1]) == pytest.approx([30, 480, 0])
    assert mixing.target_words([], []) == [] and mixing.target_words([0], [5]) == [0]


def test_draws_use_up_the_quotas():
    quotas = np.array([50_000, 3, 0, 9000])
    drawn = mixing.draw_shards(quotas, 1)
    assert (drawn.sum(0) == quotas).all() and len(drawn) == 15 and np.ptp(drawn.sum(1)) <= 1


@pytest.mark.parametrize("size", [1, 2, 3, 5, 64, 1000])
def test_permutations_are_complete(size):
    index = np.arange(size)
    put = mixing.permuted(index, np.full(size, size), np.full(size, 123456789))
    assert sorted(put) == index.tolist()


def test_mix_of_documents(spark):
    pick = random.Random(8)
    words = lambda n: "".join(f"w{pick.randrange(99)}{pick.choice([' ', chr(10), '  '])}" for _ in range(n))
    rows = [(i, pick.choice(["a", "a", "a", "b", "c", None]), words(pick.choice([1, 30, 900]))) for i in range(300)]
    rows += [(300, "a", None), (301, "d", ""), (302, "b", " "), (5, "b", "twice here"), (5, "b", "twice here")]
    docs = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "row long, doc_id long, source string, text string")
    docs = docs.withColumn("size", mixing.count_words(docs.text))
    blocks, sources = mixing.mix(docs, lambda s: [5, 2, 1, 5, 2][: len(s)])
    assert [r.source for r in sources.collect()] == ["a", "b", "c", "d", None]
    taken = mixing.taken_words(docs, blocks).collect()
    assert len(taken) == len(rows)
    by = defaultdict(int)
    for r in taken:
        assert r["size"] == len((r.text or "").split()) and 0 <= r.taken <= 3 * r["size"]
        by[r.source] += r.taken
    for r in sources.collect():
        assert abs(by[r.source] - r.target) <= 3 * mixing.BLOCK
    assert sorted(blocks.collect()) == sorted(mixing.mix(docs, lambda s: [5, 2, 1, 5, 2][: len(s)])[0].collect())
    # Copies hold the words taken, and a document taken whole keeps its text.
    copies = defaultdict(list)
    for r in mixing.mixed_documents(docs, blocks).collect():
        copies[r.row].append(r.text)
    for r in taken:
        assert sum(len(t.split()) for t in copies[r.row]) == r.taken
        if r.taken == r["size"] and len(copies[r.row]) == 1:
            assert copies[r.row] == [r.text]


def test_no_rows(spark):
    docs = spark.createDataFrame([], "row long, source string, text string, size long")
    blocks, sources = mixing.mix(docs, lambda s: [1] * len(s))
    assert blocks.count() == 0 and mixing.mixed_documents(docs, blocks).count() == 0


def test_where_rows_are_stored_changes_nothing(spark, tmp_path):
    from leadflow.llm.queries import source_mix

    pick = random.Random(3)
    rows = [(i, " ".join(["word"] * pick.randrange(0, 900)), f"s{i % 5}") for i in range(300)] + [(7, "same row", "s1")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.coalesce(1).write.parquet(str(tmp_path / "a/documents.parquet"))
    docs.repartition(7).write.parquet(str(tmp_path / "b/documents.parquet"))
    one, other = ([tuple(r) for r in source_mix(spark, str(tmp_path / n)).orderBy("doc_id", "taken").collect()] for n in "ab")
    assert one == other and sum(r[-1] for r in one)
