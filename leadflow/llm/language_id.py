"""Language of a text by cross-parsing: how few pieces of a language's sample text make it up.

Reading a text from left to right, each phrase is the longest run that occurs somewhere in the
sample, found by walking the sample's suffix automaton. The language that needs the fewest phrases
for the same text wins. Only letters and the gaps between words count.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.llm.arrow_text import add_columns

#: Characters of sample text per language, and the texts they come from at most.
SAMPLE_CHARS, SAMPLE_TEXTS = 24_000, 48
#: The most frequent letters have a code of their own, others share the rest.
OWN_CODES, CODES = 96, 128
GAP, PAD = 0, 1
#: Gaps that a state of an automaton tries before those are given up.
TRIES = 10
#: Texts are read in lanes of so many characters side by side; a phrase ends with its lane.
LANE = 512
#: Sharpness of the score: a language with half the phrases gets 2**SHARPNESS times the weight.
SHARPNESS = 8


def language_samples(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, str]:
    """For each language, text of up to SAMPLE_CHARS characters, from texts chosen by their hash; copies count once.

    Rows without text or language are left out. The result has a bounded size per language.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna().withColumn("mark", F.xxhash64("text"))
    order = F.row_number().over(Window.partitionBy("lang").orderBy("mark"))
    chosen = rows.select("lang", "mark").distinct().withColumn("n", order).where(F.col("n") <= SAMPLE_TEXTS)
    # From each text an equal share at least, so that one long text doesn't fill the sample.
    share = F.left("text", F.lit(4 * SAMPLE_CHARS // SAMPLE_TEXTS))
    texts = rows.join(F.broadcast(chosen), ["lang", "mark"]).groupBy("lang", "n").agg(F.min(share).alias("text"))  # SAMPLE_TEXTS rows a language
    found: dict[str, str] = {}
    for r in texts.orderBy("lang", "n").collect():
        found[r.lang] = f"{found.get(r.lang, '')}\n{r.text}"[:SAMPLE_CHARS]
    return found


def identify(docs: DataFrame, samples: dict[str, str], text: str = "text") -> DataFrame:
    """docs with `lang_pred` and `score`, the winner's share of certainty from 0 to 1.

    A text that is null, empty or without letters gets `und` and 0, as does every text if there are
    no samples. Ties go to the first language by name. Columns of these names are replaced.
    """
    parts = tuple(sorted(samples.items()))
    return add_columns(docs, text, "lang_pred string, score double", lambda texts: predict(texts, parts))


@dataclass(frozen=True)
class Automaton:
    """Steps of a sample's suffix automaton, packed: that of state s by code c stands at s + c if its owner is s."""

    owners: np.ndarray
    targets: np.ndarray
    first: np.ndarray  # by code: the state after a phrase's first code
    start: int  # where every code begins a phrase, as after a code which the sample lacks

    def step(self, states: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next states, and whether a new phrase begins with these codes."""
        at = states + codes
        new = self.owners.take(at) != states
        return np.where(new, self.first.take(codes), self.targets.take(at)), new


def suffix_steps(codes: list[int]) -> list[dict[int, int]]:
    """By state of the suffix automaton of codes: the next state by code."""
    links, lengths, steps, last = [-1], [0], [{}], 0
    for code in codes:
        new = len(steps)
        links.append(0), lengths.append(lengths[last] + 1), steps.append({})
        at = last
        while at >= 0 and code not in steps[at]:
            steps[at][code] = new
            at = links[at]
        if at >= 0:
            to = steps[at][code]
            if lengths[to] != lengths[at] + 1:
                copy = len(steps)
                links.append(links[to]), lengths.append(lengths[at] + 1), steps.append(dict(steps[to]))
                while at >= 0 and steps[at].get(code) == to:
                    steps[at][code] = copy
                    at = links[at]
                links[to] = copy
                to = copy
            links[new] = to
        last = new
    return steps


def suffix_automaton(codes: list[int]) -> Automaton:
    """The automaton of a sample. Every state steps to itself by PAD, so no two states have one place."""
    steps = [*suffix_steps(codes), {}]
    places, taken, free = [0] * len(steps), bytearray(CODES * (len(steps) + 2)), CODES
    for state in sorted(range(len(steps)), key=lambda s: -len(steps[s])):
        at, tries, offsets = free, 0, [code - PAD for code in steps[state]]
        while True:
            for offset in offsets:
                if taken[at + offset]:
                    break
            else:
                break
            at, tries = taken.find(0, at + 1), tries + 1
        places[state] = at - PAD
        taken[at] = 1
        for offset in offsets:
            taken[at + offset] = 1
        # Gaps that many states did not fit into stay empty.
        free = taken.find(0, at if tries > TRIES else free)
    size = max(places) + CODES
    owners, targets, first = np.zeros(size, np.int32), np.zeros(size, np.int32), np.full(CODES, places[-1], np.int32)
    for place, own in zip(places, steps):
        owners[place + PAD] = targets[place + PAD] = place
        for code, to in own.items():
            owners[place + code], targets[place + code] = place, places[to]
    for code, to in steps[0].items():
        first[code] = places[to]
    return Automaton(owners, targets, first, places[-1])


@lru_cache(maxsize=2)
def _models(samples: tuple[tuple[str, str], ...]) -> tuple[np.ndarray, list[Automaton]]:
    """Code by character, and an automaton for each sample; built once by each Python worker."""
    letters = np.array([c for c in range(0x110000) if chr(c).isalpha()])
    codes = np.zeros(0x110000, np.uint8)
    codes[letters] = OWN_CODES + letters % (CODES - OWN_CODES)
    seen = np.bincount(_points("".join(t for _, t in samples)), minlength=0x110000)[letters]
    common = letters[np.argsort(-seen, kind="stable")[: OWN_CODES - 2]]
    codes[common] = np.arange(2, OWN_CODES)
    return codes, [suffix_automaton(_codes(t, codes).tolist()) for _, t in samples]


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)


def _codes(text: str, codes: np.ndarray) -> np.ndarray:
    """Codes of the letters, with one GAP for whatever stands between words."""
    own = codes[_points(text)]
    return own[(own != GAP) | np.append(True, own[:-1] != GAP)[: len(own)]]


def predict(texts: pa.Array, samples: tuple[tuple[str, str], ...]) -> list[pa.Array]:
    """The language and the score of each text."""
    codes, automata = _models(samples)
    read = [_codes(t or "", codes) for t in texts.to_pylist()]
    lanes = np.array([-(-len(c) // LANE) for c in read], np.int64)
    grid = np.full((lanes.sum(), LANE), PAD, np.uint8)
    flat, at = grid.ravel(), 0
    for c, n in zip(read, lanes.tolist()):
        flat[at : at + len(c)] = c
        at += n * LANE
    columns = np.ascontiguousarray(grid.T).astype(np.int32)
    ends = np.concatenate([[0], np.cumsum(lanes)])
    phrases = np.zeros((len(automata), len(read)))
    for k, automaton in enumerate(automata):
        state, count = np.full(len(grid), automaton.start, np.int32), np.zeros(len(grid), np.int64)
        for column in columns:
            state, new = automaton.step(state, column)
            count += new
        sums = np.concatenate([[0], np.cumsum(count)])
        phrases[k] = sums[ends[1:]] - sums[ends[:-1]]
    known = np.array([bool((c != GAP).any()) for c in read], bool) & bool(automata)
    if not automata:
        return [pa.array(["und"] * len(read)), pa.array(np.zeros(len(read)))]
    best = phrases.argmin(0)
    ratio = phrases.min(0) / np.maximum(phrases, 1)
    score = np.where(known, 1 / np.maximum((ratio**SHARPNESS).sum(0), 1), 0.0)
    names = [samples[b][0] if k else "und" for b, k in zip(best.tolist(), known.tolist())]
    return [pa.array(names, pa.string()), pa.array(score)]
