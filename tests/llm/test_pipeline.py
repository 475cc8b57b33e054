"""The whole pipeline over a few made-up documents; all secrets are made up."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from leadflow.llm import bpe, secret_scan
from leadflow.llm.queries import tokenizer_content

OTHERS = ["cleaned", "kept", "n_words", "live", "spans", "cuts", "row", "size", "key", "again", "own", "at", "mark", "owner", "shingles", "component_id"]
SECRET = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"


@pytest.fixture
def documents(spark):
    pick = random.Random(12)
    prose = lambda n: " ".join(f"word{pick.randrange(5000)}" for _ in range(n)) + "."
    texts = [prose(60) for _ in range(40)]
    texts[5] = texts[4] + " more"
    texts[7] = f"{texts[7]} token={SECRET} {prose(10)}"
    texts += [None, "", "short", texts[9]]
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)] + [(9, texts[9], "en", "s0", 1), (None, prose(50), None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    # Names that the stages use themselves.
    return docs.select("*", *[F.lit(f"own {c}").alias(c) for c in OTHERS])


def test_stages(spark, documents, tmp_path):
    docs, seen = documents, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, "").write.parquet(str(tmp_path / name))
        docs = seen[name] = spark.read.parquet(str(tmp_path / name))
        if name != "BPE encoding":
            assert docs.dtypes == documents.dtypes
            assert docs.select(*OTHERS).distinct().collect() == [tuple(f"own {c}" for c in OTHERS)]
    ids = lambda name: sorted((r.doc_id for r in seen[name].collect()), key=lambda i: (i is None, i))
    assert ids("quality rules") == sorted([*range(40), 43, 9]) + [None]
    assert ids("near duplicates") == ids("secret scans") == [i for i in range(40) if i != 5] + [None]
    masked = {r.doc_id: r for r in seen["secret scans"].collect()}
    assert SECRET not in masked[7].text and secret_scan.MASK in masked[7].text and masked[7].n_chars == len(masked[7].text)
    assert masked[8].text == documents.where("doc_id = 8").first().text
    mixed = sorted(r.text for r in seen["source mix"].collect())
    encoded = bpe.decode(docs, tokenizer_content())
    assert sorted(r.decoded for r in encoded.collect()) == mixed and mixed


def test_overlapping_secrets_are_masked_whole(spark):
    texts = [f"a token={SECRET}.Tail-of-it b", f"a token=Head-of-it.{SECRET} b", f"{SECRET} é token=Head.{SECRET[::-1]}.Tail, password: hunter22"]
    rows = [(i, t, "s") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    masked = {r.doc_id: r.text for r in corpus_pipeline.mask_secrets(spark, docs, "").collect()}
    mask = secret_scan.MASK
    assert masked == {0: f"a token={mask} b", 1: f"a token={mask} b", 2: f"{mask} é token={mask}, password: {mask}"}


def test_no_rows(spark, documents, tmp_path):
    documents.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
