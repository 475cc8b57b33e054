"""Packed ids equal those of the tokenizers library on whole texts, and decode to the text."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from leadflow.llm import bpe


@pytest.fixture(scope="module")
def content():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        return file.read()


def test_ids_and_text_equal_the_library(spark, content):
    whole = Tokenizer.from_str(content)
    parts = [
        " ", "  ", "\n", "\n\n", "\t", "\r\n", " ", "　", "\x1c", "\x85", "a", "Jazz", "qz", "'s", "'ll", "'tj", "don't",
        "!'s", "é", "ñandú", "日本", "👩‍👧", "123", "4.5", "#!", "<|endoftext|>", "<|endof", "text|>", "_", "ſ", "İ", "́",
    ]
    pick = random.Random(3)
    texts = ["".join(pick.choice(parts) for _ in range(pick.choice([1, 4, 40]))) for _ in range(1500)]
    texts += [None, "", "x" * 5000, " " * 500, "word " * 4000, "same", "same"]
    rows = spark.createDataFrame(list(enumerate(texts)), "n long, text string")
    out = bpe.decode(bpe.encode(rows, content), content).withColumn("size", bpe.count_tokens()).collect()
    assert len(out) == len(texts)
    for r in out:
        ids = whole.encode(texts[r.n] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r["size"] == len(ids)
        assert r.decoded == whole.decode(ids, skip_special_tokens=False)


def test_ids_cut_inside_a_character_decode_like_the_library(spark, content):
    whole = Tokenizer.from_str(content)
    ids = whole.encode("日本👩", add_special_tokens=False).ids
    cuts = [ids[:k] for k in range(len(ids))] + [ids[k:] for k in range(len(ids))]
    rows = spark.createDataFrame([(i, np.array(c, "<u4").tobytes()) for i, c in enumerate(cuts)], "n long, ids binary")
    for r in bpe.decode(rows, content).collect():
        assert r.decoded == whole.decode(cuts[r.n], skip_special_tokens=False)


def test_clashing_columns_and_no_rows(spark, content):
    rows = spark.createDataFrame([("a b", 1)], "text string, IDS int")
    assert bpe.encode(rows, content).first().ids is not None
    assert bpe.decode(bpe.encode(rows.limit(0), content), content).count() == 0
