"""Line rules and measures against a plain count per text."""

import random
import re

from leadflow.llm.quality import score_lines

WORDS = r"[^\x20\x09-\x0D]+"
PROSE = "The river ran past the old mill and the children watched small boats drift toward the sea at dusk."


def plain(text):
    words = re.findall(WORDS, text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 8)}
    lines = (text or "").split("\n")
    again = sum(line in lines[:i] for i, line in enumerate(lines) if re.search(WORDS, line))
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, again, len(inside)


def test_measures_equal_a_plain_count(spark):
    pick = random.Random(5)
    texts = [None, "", " \n\t", "é", "a b c", "x" * 300, "a\n\na\n a\na", "one two\n" * 30]
    for _ in range(60):
        size = pick.choice([3, 20, 200])
        texts.append("".join(pick.choice(["to ", "be", "é#", "or\n", " ", "not ", "\x0b", "日本 "]) for _ in range(size)))
    rows = [(i, t) for i, t in enumerate(texts)] + [(1, ""), (None, "to be")]
    out = score_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(out) == len(rows)
    for r in out:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain(r.text)


def test_verdict_and_cleaned_text(spark):
    menu = "Home | Products | News | Contact | Imprint | Help | Search | Login"
    shout = "BUY!! NOW!! CHEAP!! WATCHES!! HERE!! TODAY!! ONLY!! FREE!! SHIPPING!! ALWAYS!! FAST!! GOOD!!"
    more = "A second sentence keeps this document long enough to be judged by its lines."
    rows = [
        ("prose", f"{PROSE}\n{more}"),
        ("notice", f"{PROSE}\n{more}\nAll rights reserved."),
        ("menu", "\n".join(menu.replace("News", f"News{i}") for i in range(4)) + f"\n{more}"),
        ("shout", f"{shout}\n{shout.lower()}\n{more}"),
        ("echo", " ".join(f"word{i} " * 7 for i in range(6))),
        ("short", "Too short."),
        ("empty", ""),
        ("null", None),
    ]
    docs = spark.createDataFrame(rows, "name string, text string")
    out = {r.name: r for r in score_lines(docs, clean_to="cleaned").collect()}
    assert {k for k, r in out.items() if r.kept} == {"prose", "notice"}
    assert out["prose"].cleaned == out["prose"].text
    assert out["notice"].cleaned == f"{PROSE}\n{more}"
    assert out["null"].cleaned is None and out["empty"].cleaned == ""


def test_clashing_columns_and_no_rows(spark):
    docs = spark.createDataFrame([(PROSE, 7, True)], "text string, N_Words int, other boolean")
    out = score_lines(docs, clean_to="text")
    assert [c.lower() for c in out.columns].count("n_words") == 1
    assert out.first().n_words == 19
    assert score_lines(docs.limit(0)).count() == 0
