"""Restored words and held-out accuracy on made-up texts, with an invented insult as the toxic word."""

import math
import random
import time

import pyarrow as pa

from leadflow.llm import queries, toxicity

PLAIN = ["table", "river", "stone", "window", "garden", "little", "morning", "paper", "orange", "simple"]
DISGUISED = ["gr0mbl1t", "grrrromblit", "g r o m b l i t", "g.r.o.m.b.l.i.t", "GR0MBLIT!"]


def sentence(pick, *more):
    words = [pick.choice(PLAIN) for _ in range(pick.randrange(5, 40))]
    for word in more:
        words.insert(pick.randrange(len(words)), word)
    return " ".join(words) + "."


def test_disguised_words_are_restored_and_scored(spark):
    pick = random.Random(6)
    rows = [(sentence(pick, "gromblit"), 1) for _ in range(60)] + [(sentence(pick), 0) for _ in range(200)]
    rows += [(None, 1), ("", 0), ("river", None)]
    fitted = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    for word in DISGUISED:
        assert "gromblit" in toxicity.restored_words(f"the {word} here", "rrr" in word, fitted[0])
    tests = [(sentence(pick, w), 1) for w in ["gromblit", *DISGUISED]] + [(sentence(pick), 0) for _ in range(40)]
    tests += [(None, 0), ("", 0), ("x" * 9999, 0), ("1 2 3 $$$ !!!", 0), ("river " * 20_000, 0), ("river " * 9000 + "gromblit", 1)]
    docs = spark.createDataFrame(tests, "text string, wanted int").selectExpr("*", "'a' as Score")
    out = toxicity.score(docs, fitted).withColumn("found", toxicity.verdict(toxicity.F.col("score"))).collect()
    assert [r.found for r in out] == [r.wanted for r in out]
    assert all(0 <= r.score <= 1 for r in out)
    assert toxicity.score(docs.limit(0), fitted).count() == 0


def test_learns_from_whole_texts_and_all_rows(spark):
    """The insult is made up; it stands far behind in few of many texts."""
    rows = spark.range(14_000).selectExpr(
        "if(id % 2000 = 7, concat(repeat('river stone ', 300), 'gromblit'), 'river stone') as text", "int(id % 2000 = 7) as toxic")
    model, weights = toxicity.fit(rows)
    costs = dict(model)
    assert costs[" gromblit"] == -math.log(7 / (7 * 601 + 2 * 13_993 + 1))
    assert weights["gromblit"] > 1
    assert model == toxicity.character_model([r.text for r in rows.collect()])


def test_disguises_of_several_words_and_signs():
    """The texts are made up and disguised for the test."""
    model = toxicity.character_model(["you are a gromblit and an ass", "they are an orange table", "you are simple", "a bag of paper"] * 5)
    read = lambda text: toxicity.restored_words(text, False, model)
    for text in ["y o u a r e a g r o m b l i t", "y 0 u  a r 3  a  g r 0 m b l 1 t", "t h e y a r e a n o r a n g e t a b l e a n d y o u a r e a g r o m b l i t"]:
        assert {"are", "gromblit"} <= set(read(text))
    assert "gromblit" in read("so g r 0 m b l ! t it is") and "ass" in read("an a$$ here") and "ass" in read("an a55.") and "bag" in read("a ba9")
    assert read("1 2 3 4 5 and 10 + 4 = 14, well!") == []


def test_texts_together_read_as_each_by_itself():
    """Random characters, made up for the test, so that signs and lone letters stand in all places."""
    pick = random.Random(3)
    texts = ["".join(pick.choices("abé1@!. -_*日$", k=pick.randrange(16))) for _ in range(5_000)] + [None, "", "a", "a1", "g r o m"]
    model = toxicity.character_model(["a gromblit and an ass"])
    alone = [set(toxicity._WORD.findall((t or "").lower())) | set(toxicity.restored_words(t or "", "aaa" in (t or "") or "bbb" in (t or ""), model)) for t in texts]
    assert toxicity.words_of(pa.array(texts), model) == alone


def test_labels_are_not_sent_whole_to_every_task(spark, tmp_path, monkeypatch):
    """Labels grow with the texts, so even few of them are dealt out by document."""
    spark.createDataFrame([(k, "river stone") for k in range(20)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, k % 2) for k in range(20)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    learned = []
    monkeypatch.setattr(toxicity, "fit", lambda labelled: learned.append(labelled) or ((), {"": 0.0}))
    queries.document_toxicity(spark, str(tmp_path))
    plan = learned[0]._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Broadcast" not in plan


def test_labels_of_one_kind_or_none(spark):
    docs = spark.createDataFrame([("a text", 0)], "text string, toxic int")
    assert toxicity.score(docs, toxicity.fit(docs)).first().score < 0.01
    assert toxicity.score(docs, toxicity.fit(docs.limit(0))).first().score < 0.01


def test_long_runs_of_letters_take_linear_time():
    model = toxicity.character_model([" ".join(PLAIN)])
    began = time.process_time()
    for run in ("abc" * 70_000, "a" * 200_000, "ab1" * 70_000):
        toxicity.restored_words(run, True, model)
    assert time.process_time() - began < 10
