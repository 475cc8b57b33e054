"""Formatted conversations read back as they were (all turns are made up)."""

import hashlib
import random
from itertools import groupby

from leadflow.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string"


def test_round_trip(spark):
    pick = random.Random(2)
    bits = ["<|im_end|>", "<|im_start|>", "<\\|", "<\\\\|", "<", "|", "\\", "\n", "$1", "ok", "é👩", "<|im_next|>", "<|feed|>", ">", ""]
    word = lambda: "".join(pick.choice(bits) for _ in range(pick.randrange(6)))
    rows = [
        (c, t, pick.choice(["user", "assistant", "assistant", "system", None, "odd\nrole", "<|im_end|>"]), pick.choice([None, word(), word()]))
        for c in range(60) for t in range(pick.randrange(1, 9))
    ]
    rows += [(None, 1, "user", "a"), (7, None, "user", "first"), (7, 3, "user", "same"), (7, 3, "user", "same")]
    turns = spark.createDataFrame(rows, SCHEMA)
    out = {r.conv_id: r for r in chat.conversation_digests(turns).collect()}
    texts = {r.conv_id: r.formatted for r in chat.format_conversations(turns).collect()}
    keys = {r[0] for r in rows}
    assert set(out) == keys
    for key in keys:
        own = sorted(
            ((r[1], r[2] or "", r[3] or "") for r in rows if r[0] == key), key=lambda r: (r[0] is not None, r[0] or 0, r[1:])
        )
        whole = "".join(f"{role}\n{text}\n" for _, role, text in own)
        loss = "".join(text for _, role, text in own if role == "assistant")
        r = out[key]
        assert (r.n_turns, r.loss_chars, r.formatted_chars) == (len(own), len(loss), len(texts[key]))
        assert r.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
        assert texts[key].count(chat.START) == len([*groupby(own, key=lambda r: r[1])])


def test_template_and_no_rows(spark):
    turns = spark.createDataFrame([(1, 2, "assistant", "Yes."), (1, 0, "user", "Hi"), (1, 1, "user", "There?")], SCHEMA)
    text = "<|im_start|>user\nHi<|im_next|>There?<|im_end|>\n<|im_start|>assistant\nYes.<|im_end|>\n"
    assert chat.format_conversations(turns.selectExpr("*", "1 key", "2 parts")).first().formatted == text
    assert chat.conversation_digests(turns.limit(0)).count() == 0
