"""Personal data against plain patterns, and words that reveal it (all names and values are made up)."""

import math
import random
import re
import time

from leadflow.llm import disclosure

PLAIN = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
]
CARD, MAIL, OTHER = "4111 1111 1111 1111", "ana.k@mail.example", "bo@mail.example"


def luhn(digits):
    total = 0
    for k, d in enumerate(reversed(digits)):
        d = int(d) * (1 + k % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def plain_values(text):
    digits = lambda m: re.sub(r"\D", "", m[0])
    fits = [
        lambda m: True, lambda m: all(int(p) <= 255 for p in m[0].split(".")),
        lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m)), lambda m: 9 <= len(digits(m)) <= 15,
    ]
    return [(kind, *m.span()) for kind, (pattern, fit) in enumerate(zip(PLAIN, fits)) for m in re.finditer(pattern, text) if fit(m)]


def test_values_equal_those_of_plain_patterns():
    pick = random.Random(3)
    parts = ["a", "@", ".", "-", " ", "+", "1", "25", "255", "256", "é", "(", "x.y@b.c", "1.2.3.4", CARD, "+1 (555) 555-1234", "0001", "_", "@b.c"]
    for _ in range(20_000):
        text = "".join(pick.choices(parts, k=pick.randrange(1, 14)))
        data = text.encode()
        found = [(kind, len(data[:a].decode()), len(data[:b].decode())) for kind, a, b in disclosure.find_values(data)]
        assert found == plain_values(text), text


def test_long_runs_take_linear_time():
    began = time.process_time()
    for run in ["a", "1", "1.", "+1", "+1 ", "a@", "@a", "a.", "1 ", "1-", "a@b.c"]:
        disclosure.find_values((run * 300_000).encode())
    disclosure.find_values(b"+1" + b" " * 1_000_000)
    assert time.process_time() - began < 20


def corpus():
    pick = random.Random(4)
    prose = lambda n: " ".join(f"w{pick.randrange(300)}" for _ in range(n))
    rows = [(k, prose(300)) for k in range(90)]
    for k in range(4):  # one name stands beside one address in texts that are no copies
        rows.append((100 + k, f"{prose(30)} Kestrel, {MAIL} w1 {prose(30)} again: Kestrel. {prose(20)}"))
    copied = f"{prose(20)} Osprey {OTHER} {prose(20)}"
    rows += [(200 + k, copied) for k in range(6)] + [(300, f"{prose(10)} Kestrel {prose(10)}")]
    return rows + [(400, None), (401, ""), (402, CARD), (402, CARD), (None, f"é {CARD}")]


def test_words_that_reveal_a_value(spark):
    rows = corpus()
    docs = spark.createDataFrame([(k, t, 5, "v") for k, t in rows], "doc_id long, text string, term int, spans string").repartition(3)
    found = disclosure.find(docs).collect()
    assert len(found) == len(rows) and all(r.term == 5 for r in found)
    texts = dict(rows)
    for r in found:
        base = [(disclosure.KINDS.index(s.kind), s.start, s.end) for s in r.spans if s.kind != "term"]
        assert base == plain_values(texts[r.doc_id] or "")
        terms = [texts[r.doc_id][s.start : s.end] for s in r.spans if s.kind == "term"]
        assert terms == (["Kestrel", "Kestrel"] if r.doc_id in range(100, 104) else [])
    # Four of the nine places of the name are beside the address.
    words = sum(len(re.findall(r"[A-Za-z0-9]+|é", t or "")) for _, t in rows)
    share = 1 + math.log(4 / 9) / math.log(words / 4)
    assert {round(s.share, 9) for r in found for s in r.spans if s.kind == "term"} == {round(share, 9)}


def test_sanitised_texts(spark):
    docs = spark.createDataFrame([(t, k) for k, t in corpus()], "text string, doc_id long")
    cleaned = disclosure.sanitise(docs)
    assert cleaned.dtypes == docs.dtypes
    texts = {r.doc_id: r.text for r in cleaned.collect()}
    plain = dict(corpus())
    assert texts[100] == plain[100].replace(MAIL, "<email>").replace("Kestrel", "<name>")
    assert (texts[300], texts[400], texts[401], texts[402], texts[None]) == (plain[300], None, "", "<card>", "é <card>")


def test_no_rows(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string").limit(0)
    assert disclosure.find(docs).count() == disclosure.sanitise(docs).count() == 0
