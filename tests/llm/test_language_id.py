"""Phrase counts against a plain search, and held-out texts of made-up languages."""

import random

import numpy as np

from leadflow.llm import language_id

SYLLABLES = {"aa": ["ka", "to", "ri", "mu", "sen"], "bb": ["schl", "ung", "er", "zö", "pf"], "cc": ["ción", "llo", "que", "ña", "de"]}


def speak(pick, lang, words):
    return " ".join("".join(pick.choice(SYLLABLES[lang]) for _ in range(pick.randrange(1, 4))) for _ in range(words))


def test_automaton_finds_the_longest_phrases():
    pick = random.Random(1)
    for _ in range(30):
        sample = [pick.randrange(2, 5) for _ in range(pick.randrange(1, 60))]
        text = [pick.randrange(2, 6) for _ in range(80)]
        automaton, found = language_id.suffix_automaton(sample), 0
        state = np.array([automaton.start])
        for code in text:
            state, new = automaton.step(state, np.array([code]))
            found += int(new[0])
        inside = lambda part: any(sample[i : i + len(part)] == part for i in range(len(sample)))
        wanted, at = 0, 0
        while at < len(text):
            size = 1
            while at + size < len(text) and inside(text[at : at + size + 1]):
                size += 1
            at, wanted = at + size, wanted + 1
        assert found == wanted


def test_held_out_texts(spark):
    pick = random.Random(4)
    rows = [(lang, speak(pick, lang, 40)) for lang in SYLLABLES for _ in range(30)] + [(None, "x"), ("aa", None)]
    samples = language_id.language_samples(spark.createDataFrame(rows, "lang string, text string"))
    assert set(samples) == set(SYLLABLES)
    tests = [(lang, speak(pick, lang, n)) for lang in SYLLABLES for n in (8, 50, 3000)]
    tests += [("und", None), ("und", ""), ("und", "12 !? 3\n")]
    docs = spark.createDataFrame(tests, "wanted string, text string").selectExpr("*", "1 as SCORE")
    out = language_id.identify(docs, samples).collect()
    assert all(r.lang_pred == r.wanted and 0 <= r.score <= 1 for r in out) and len(out) == len(tests)
    assert language_id.identify(docs.limit(0), samples).count() == 0
    assert {r.lang_pred for r in language_id.identify(docs, {}).collect()} == {"und"}
    assert np.isclose(min(r.score for r in out), 0)


def test_letters_of_all_planes_count_and_copies_do_not(spark):
    rows = [("𠀀𠀁𠀂𠀃 𠀄𠀅", "han"), ("𝒶𝒷𝒸 𝒹𝑒𝒻", "script")] + [("one text, many times over", "en")] * 200 + [("another text in it", "en")]
    samples = language_id.language_samples(spark.createDataFrame(rows, "text string, lang string"))
    assert sorted(samples["en"].strip().split("\n")) == ["another text in it", "one text, many times over"]
    docs = spark.createDataFrame([("𠀁𠀂𠀃",), ("𝒷𝒸 𝒹𝑒",), ("🙂 12",)], "text string")
    assert {r.text: r.lang_pred for r in language_id.identify(docs, samples).collect()} == {"𠀁𠀂𠀃": "han", "𝒷𝒸 𝒹𝑒": "script", "🙂 12": "und"}


def test_a_language_takes_little_memory():
    pick = random.Random(3)
    automaton = language_id.suffix_automaton([pick.choice(range(2, 30)) for _ in range(language_id.SAMPLE_CHARS)])
    assert automaton.owners.nbytes + automaton.targets.nbytes < 2 << 20
