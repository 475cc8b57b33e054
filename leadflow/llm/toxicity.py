"""Toxic texts, also where their words are disguised.

Disguised words (digits and signs for letters, letters set apart or repeated) become lattices of what
each character may stand for; a character language model picks the likeliest reading by Viterbi. Runs of
characters set apart may hold several words: known words and their frequencies tell where each ends. The
restored words join the text, and a logistic model over words and word beginnings scores it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.llm.arrow_text import add_columns, bound_batches, per_text, text_bytes
from leadflow.sources.tables import materialize

#: Most frequent words, and runs of three letters, that the character model holds.
KNOWN_WORDS, KNOWN_THREES = 50_000, 200_000
#: Words and word beginnings that the model may weigh, each in at least so many toxic texts.
FEATURES, FEATURE_TEXTS = 4_000, 3
BEGINNINGS = (4, 5, 6)
#: Weight of the squared weights beside the mean loss.
PENALTY = 1e-5

#: Letters that a sign may stand for.
READINGS = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}
#: Longer disguised words are keys and addresses, not words.
LONGEST = 24
#: Costs, in natural logarithms, of dropping a repeated letter, and of a pair of letters never seen.
DROP, UNSEEN = 0.5, 9.0

_SIGN = re.compile(r"[01345789@$!|+](?=[^\W\d_])|(?<=[^\W\d_])(?:[01345789@$|+]|!(?=[01345789@$|+]))")
_SPACED = re.compile(r"(?<![\w@$!|+])(?:[^\W\d_]|[01345789@$!|+])(?:[ .*_-]{1,2}(?:[^\W\d_]|[01345789@$!|+])(?![\w@$|+])){3,}")
_REPEATED = re.compile(r"(?<![^\W\d_])[^\W\d_]*([^\W\d_])\1\1[^\W\d_]*")
_WORD = re.compile(r"[^\W\d_]+")
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
#: By byte: signs that may be letters, what may stand between letters set apart, and what may begin a letter.
_SIGNS, _APART = (np.isin(np.arange(256), list(signs)) for signs in (b"01345789@$!|+", b" .*_-"))
_BEGINS = _LETTER | (np.arange(256) >= 0x80)

Model = tuple[tuple[str, float], ...]


def character_model(texts: list[str]) -> Model:
    """Costs of a letter after the two before it, from the words of texts; '^' begins and '$' ends a word.

    The words themselves follow with theirs, each after a blank.
    """
    words = _words(texts)
    return _costs(_threes(words), words, words.total())


def _words(texts: list[str | None]) -> Counter[str]:
    return Counter(w for t in texts if t for w in _WORD.findall(t.lower()))


def _threes(words: dict[str, int]) -> Counter[str]:
    """How often each letter follows the two before it."""
    threes = Counter()
    for word, n in words.items():
        marked = f"^^{word}$"
        for k in range(len(marked) - 2):
            threes[marked[k : k + 3]] += n
    return threes


def _costs(threes: dict[str, int], words: dict[str, int], total: int) -> Model:
    twos = Counter()
    for three, n in threes.items():
        twos[three[:2]] += n
    known = [(" " + w, -math.log(n / (total + 1))) for w, n in words.items() if len(w) <= LONGEST]
    return tuple(sorted([(t, -math.log(n / (twos[t[:2]] + 1))) for t, n in threes.items()] + known))


def _counted(df: DataFrame, count: Callable[[pa.RecordBatch], list[Counter[str]]], names: Sequence[str] = ("n",)) -> DataFrame:
    """Per item the sums of what count finds in all batches of df, one Counter for each of names."""
    bound_batches(df)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = count(batch)
            items = list(found[0] if len(found) == 1 else set().union(*found))
            sums = [pa.array([each[item] for item in items], pa.int64()) for each in found]
            yield pa.RecordBatch.from_arrays([pa.array(items, pa.string()), *sums], ["item", *names])

    counts = df.mapInArrow(run, ", ".join(["item string", *(f"{n} long" for n in names)]))
    return counts.groupBy("item").agg(*[F.sum(n).alias(n) for n in names])


def learned_model(texts: DataFrame) -> Model:
    """The character model of all rows of texts, a table of one column; Spark counts the words and letters."""
    words = materialize(texts.sparkSession, _counted(texts, lambda batch: [_words(batch.column(0).to_pylist())]), "word_counts")
    threes = _counted(words, lambda batch: [_threes(dict(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())))])
    most = lambda counts, size: {r.item: r.n for r in counts.orderBy(F.desc("n"), "item").limit(size).collect()}
    total = words.agg(F.sum("n")).first()[0] or 0
    return _costs(most(threes, KNOWN_THREES), most(words.where(F.length("item") <= LONGEST), KNOWN_WORDS), total)


@lru_cache(maxsize=2)
def _reader(model: Model):
    """Two functions: one restores a disguised word, the other the words of a run without blanks."""
    costs = dict(model)
    beginnings = {w[:n] for w in costs if w[0] == " " for n in range(1, len(w) + 1)}

    @lru_cache(maxsize=100_000)
    def restore(disguised: str) -> str:
        """The likeliest word behind a disguised one."""
        best = {"^^": (0.0, "")}
        before = ""
        for sign in disguised:
            new: dict[str, tuple[float, str]] = {}
            for last, (cost, word) in best.items():
                ways = [(last, cost + DROP, word)] if sign == before else []
                for letter in READINGS.get(sign, sign):
                    ways.append((last[1] + letter, cost + costs.get(last + letter, UNSEEN), word + letter))
                for state, total, found in ways:
                    if state not in new or total < new[state][0]:
                        new[state] = (total, found)
            best, before = new, sign
        return min((cost + costs.get(last + "$", UNSEEN), word) for last, (cost, word) in best.items())[1]

    def divide(run: str) -> list[str]:
        """The likeliest words of a run; letters that no known word takes make up words of their own."""
        best = [(0.0, 0, "")] + [(math.inf, 0, "")] * len(run)  # by end: cost, begin and the word, '' for an unknown letter
        for begin in range(len(run)):
            cost, end, heads = best[begin][0], begin, [" "]
            best[begin + 1] = min(best[begin + 1], (cost + UNSEEN, begin, ""))
            while heads and end < len(run):
                heads = [h + c for h in heads for c in READINGS.get(run[end], run[end]) if h + c in beginnings]
                end += 1
                for word in heads:
                    if word in costs:
                        best[end] = min(best[end], (cost + costs[word], begin, word[1:]))
        words, unknown, end = [], "", len(run)
        while end:
            _, begin, word = best[end]
            if word and unknown:
                words.append(restore(unknown))
            unknown = "" if word else run[begin:end] + unknown
            words += [word] if word else []
            end = begin
        return words + ([restore(unknown)] if unknown else [])

    return restore, divide


def restored_words(text: str, repeated: bool, model: Model) -> list[str]:
    """Readings of the disguised words of a text; `repeated`: it has a letter three times in a row."""
    return _restored(text, repeated, *_reader(model))


def _restored(text: str, repeated: bool, restore: Callable[[str], str], divide: Callable[[str], list[str]],
              signs: bool = True, apart: bool = True) -> list[str]:
    """As `restored_words`; without `signs` or `apart` the text is known to hold none in words, or no letters set apart."""
    found, divided, end = [], [], 0
    for m in _SIGN.finditer(text) if signs else ():
        if m.start() < end:
            continue
        begin, end = m.start(), m.end()
        while begin and m.start() - begin <= LONGEST and not text[begin - 1].isspace():
            begin -= 1
        while end < len(text) and end - begin <= LONGEST and not text[end].isspace():
            end += 1
        if end - begin <= LONGEST:
            found.append(text[begin:end].strip(".,;:!?\"'()"))
    for m in _SPACED.finditer(text) if apart else ():
        joined = re.sub(r"[ .*_-]", "", m[0])
        if not _WORD.search(joined):
            continue
        divided += divide(joined.lower())
        if len(joined) <= LONGEST:
            # Perhaps one unknown word, with a short one before or after it.
            found += [joined, joined[1:], joined[:-1]]
    if repeated:
        found += [m[0] for m in _REPEATED.finditer(text) if len(m[0]) <= 2 * LONGEST]
    return [restore(w.lower()) for w in found] + divided


def _disguises(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each text may hold signs in words, and letters set apart; true for all that do."""
    chars = data[first := (data & 0xC0) != 0x80]  # the first byte of each character
    signs, apart = np.zeros(len(chars), bool), np.zeros(len(chars) + 3, bool)
    if len(chars) > 1:
        sign, begins, between = _SIGNS[chars], _BEGINS[chars], _APART[chars]
        ends = chars == ord("!")  # ends a sentence, unless a letter or sign follows
        signs[:-1] = (sign[:-1] & begins[1:]) | (ends[:-1] & sign[1:])
        signs[1:] |= sign[1:] & begins[:-1] & ~ends[1:]
        apart[1 : len(chars) - 1] = between[:-2] & ~between[1:-1] & between[2:]
    starts = np.concatenate([[0], np.cumsum(first)])[starts]
    return per_text(signs, starts) > 0, per_text(apart[:-3] & (apart[2:-1] | apart[3:]), starts) > 0


def words_of(texts: pa.Array, model: Model) -> list[set[str]]:
    """The distinct lower-case words of each text, restored ones included."""
    data, starts = text_bytes(texts)
    triple = np.zeros(len(data), bool)
    triple[2:] = (data[2:] == data[1:-1]) & (data[2:] == data[:-2]) & _LETTER[data[2:]]
    repeated, reader = per_text(triple, starts) > 0, _reader(model)
    signs, apart = _disguises(data, starts)
    found = [set(_WORD.findall(t.lower())) if t else set() for t in texts.to_pylist()]
    for i in np.flatnonzero(repeated | signs | apart).tolist():
        found[i].update(_restored(texts[i].as_py(), repeated[i], *reader, signs[i], apart[i]))
    return found


def features_of(words: set[str]) -> set[str]:
    """The words, and their beginnings marked by a star."""
    return words.union(*([w[:n] + "*" for w in words if len(w) >= n] for n in BEGINNINGS))


def _labelled_features(batch: pa.RecordBatch) -> Iterator[tuple[int, set[str]]]:
    """The label and the distinct features of each row of a batch with the columns label and words."""
    for label, words in zip(batch.column("label").to_pylist(), batch.column("words").to_pylist()):
        yield label, features_of(set(words))


def _by_label(batch: pa.RecordBatch) -> list[Counter[str]]:
    """In how many clean and in how many toxic texts each feature stands."""
    counts = [Counter(), Counter()]
    for label, found in _labelled_features(batch):
        counts[label].update(found)
    return counts


def _known_features(read: DataFrame, names: list[str]) -> DataFrame:
    """Per row of read: label, and those of its features that are among names."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = set(names)
        for batch in batches:
            features = pa.array([sorted(found & known) for _, found in _labelled_features(batch)], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column("label").cast(pa.float64()), features], ["label", "features"])

    return read.mapInArrow(run, "label double, features array<string>")


def fit(labelled: DataFrame, text: str = "text", label: str = "toxic") -> tuple[Model, dict[str, float]]:
    """The character model, and the weights of features with the constant under ''.

    Learns from every row with a text and a label (0 or 1). Only the model comes to the driver, whose size
    the constants of this module bound. Each step is written once, compressed, and read by the next ones.
    """
    spark = labelled.sparkSession
    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")).dropna().where("label in (0, 1)")
    rows = materialize(spark, rows, "labelled_texts")
    counts = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        return (), {"": 20.0 if counts.get(1) else -20.0}
    model = learned_model(rows.select("text"))

    found = lambda texts: [pa.array([list(words) for words in words_of(texts, model)], pa.list_(pa.string()))]
    read = materialize(spark, add_columns(rows, "text", "words array<string>", found).drop("text"), "labelled_words")
    lead = F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5)) * F.sqrt("toxic")
    best = _counted(read, _by_label, ["clean", "toxic"]).where(F.col("toxic") >= FEATURE_TEXTS)
    names = [r.item for r in best.orderBy(lead.desc(), "item").limit(FEATURES).collect()]
    if not names:
        return model, {"": math.log(counts[1] / counts[0])}
    counter = CountVectorizerModel.from_vocabulary(names, inputCol="features", outputCol="vector", binary=True)
    vectors = materialize(spark, counter.transform(_known_features(read, names)).select("label", "vector"), "labelled_vectors")
    fitted = LogisticRegression(featuresCol="vector", regParam=PENALTY, standardization=False).fit(vectors)
    # Sums over tasks differ in their last digits from run to run; rounded weights don't.
    weights = {f: round(w, 3) for f, w in zip(names, fitted.coefficients.toArray().tolist())}
    return model, {"": round(fitted.intercept, 3)} | {f: w for f, w in weights.items() if w}


def score(docs: DataFrame, fitted: tuple[Model, dict[str, float]], text: str = "text", to: str = "score") -> DataFrame:
    """docs with the probability that each text is toxic; null and empty texts get that of no words."""
    model, weights = fitted

    def compute(texts: pa.Array) -> list:
        worth = _weigher(tuple(sorted(weights.items())))
        totals = np.array([weights[""] + worth(words) for words in words_of(texts, model)])
        return [pa.array(1 / (1 + np.exp(-np.clip(totals, -30, 30))), pa.float64())]

    return add_columns(docs, text, f"`{to}` double", compute)


@lru_cache(maxsize=2)
def _weigher(items: tuple[tuple[str, float], ...]):
    """Sums the weights of the distinct features of words."""
    weights = dict(items)
    heads = {f.rstrip("*")[: min(BEGINNINGS)] for f in weights if f}

    def total(words: set[str]) -> float:
        found = features_of({w for w in words if w[: min(BEGINNINGS)] in heads})
        return sum(weights[f] for f in sorted(found & weights.keys()))

    return total


def verdict(value: Column) -> Column:
    return (value >= 0.5).cast("int")
