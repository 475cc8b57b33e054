"""Log-probabilities of texts under a hashed maximum-entropy model.

A word's probability is that of its class, given the words before it, times that of the word in its
class. Classes are the most frequent words, one each, and word endings for the rest. They stand in groups:
one softmax chooses the group and another the class in it, each over weights of hashed features: the word
before, the two before together, and the one before those skipping one. Tasks learn weights on their texts
by gradient steps, and these are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.arrow_text import LOWER, SPACE, add_columns, bound_batches, mix, per_text, slices, text_bytes, word_hashes, word_starts

#: Classes: the end of a text, frequent words, then word endings.
FREQUENT, ENDINGS = 31, 64
CLASSES = 1 + FREQUENT + ENDINGS
#: Groups of classes, and classes in each.
GROUPS, MEMBERS = 8, CLASSES // 8
#: Rows of hashed features for up to TOKENS tokens; eight times the tokens have twice the rows. The last one counts for every word.
ROWS, TOKENS = 1 << 13, 1 << 26
#: Tokens per gradient step, and its length.
STEP_TOKENS, RATE = 1024, 0.5
#: Words that make up over one in so many characters are frequent; all tasks know their counts.
COMMON_CHARS = 40_000
#: Bytes of text whose words one task counts.
FRAGMENT_BYTES = 16 << 20
#: Summed weights of a choice stay within this, so that their exponentials are finite and above 0.
MOST_WEIGHT = 60
#: Rows in each piece in which tasks hand over their weights, and tasks whose weights meet before those of others.
PIECE_ROWS, TASKS = 256, 64
_END = np.uint64(1)


@dataclass(frozen=True)
class Model:
    """What scoring needs besides counts of rare words."""

    words: np.ndarray  # hashes of the common words, ascending
    counts: np.ndarray  # of those, in training texts
    classes: np.ndarray  # of those; 0 for the class of their ending
    spread: np.ndarray  # log10 of each class's tokens plus its distinct words plus one
    tokens: int
    distinct: int
    texts: int
    weights: np.ndarray  # as `levels` divides them


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending class of each word in order, and the number of each text's first word."""
    data, starts = text_bytes(texts)
    data = LOWER[data]
    hashes, places = word_hashes(data, starts)
    bounds = word_starts(places, starts)
    # The last byte of a word stands before a blank or another text.
    inside = ~SPACE[data]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    ends = starts[1:][starts[1:] > 0] - 1
    stops[ends] = inside[ends]
    last = np.flatnonzero(stops)
    ending = data[last].astype(np.int64) * 31 + data[np.maximum(last - 1, places)]
    return hashes, 1 + FREQUENT + ending % ENDINGS, bounds


def _packed(kind: str, values: list[np.ndarray]) -> pa.Array:
    return pa.array([v.astype(kind).tobytes() for v in values], pa.binary())


def _edges(hashes: np.ndarray, fragments: int) -> list[int]:
    """Where each of equal ranges of hash values begins in ascending hashes, with the end."""
    edges = np.searchsorted(hashes, np.array([(k << 64) // fragments for k in range(fragments)], np.uint64))
    return np.append(edges, len(hashes)).tolist()


def count_words(texts: DataFrame, fragments: int, common: int) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """[ending class, (tokens, distinct words)], and (hash, count, class) of words that occur `common` times."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 16 << 20):
                hashes, kinds, _ = tokens_of(part.column("text"))
                words, first, counts = np.unique(hashes, return_index=True, return_counts=True)
                at = _edges(words, fragments)
                spans = [(k, slice(a, b)) for k, (a, b) in enumerate(zip(at[:-1], at[1:])) if b > a]
                yield pa.RecordBatch.from_arrays([
                    pa.array([k for k, _ in spans], pa.int32()), _packed("u8", [words[s] for _, s in spans]),
                    _packed("i8", [counts[s] for _, s in spans]), _packed("u1", [kinds[first][s] for _, s in spans]),
                ], names=["fragment", "words", "counts", "kinds"])

    def total(table: pa.Table) -> pa.Table:
        join = lambda name, kind: np.concatenate([np.frombuffer(x, kind) for x in table.column(name).to_pylist()])
        words, first, which = np.unique(join("words", "u8"), return_index=True, return_inverse=True)
        counts = np.bincount(which, join("counts", "i8"), len(words)).astype(np.int64)
        kinds = join("kinds", "u1")[first]
        often = counts >= common
        return pa.table({
            "sizes": _packed("i8", [np.stack([np.bincount(kinds, counts, CLASSES), np.bincount(kinds, minlength=CLASSES)], 1)]),
            "words": _packed("u8", [words[often]]), "counts": _packed("i8", [counts[often]]), "kinds": _packed("i8", [kinds[often]]),
        })

    parts = texts.mapInArrow(cut, "fragment int, words binary, counts binary, kinds binary")
    found = parts.groupBy("fragment").applyInArrow(total, "sizes binary, words binary, counts binary, kinds binary").collect()
    sizes = sum((np.frombuffer(r.sizes, "i8").reshape(-1, 2) for r in found), np.zeros((CLASSES, 2), np.int64))
    words = [w for r in found for w in zip(np.frombuffer(r.words, "u8").tolist(), np.frombuffer(r.counts, "i8").tolist(), np.frombuffer(r.kinds, "i8").tolist())]
    return sizes, words


def fragments_of(texts: DataFrame) -> tuple[int, int]:
    """Ranges of words to count apart, and the count from which a word is common."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(1, -(-size // FRAGMENT_BYTES)), max(2, size // COMMON_CHARS)


def rows_for(tokens: int) -> int:
    """Rows of features to learn from so many tokens."""
    doublings = max(0, int(tokens) // TOKENS).bit_length() - 1
    return ROWS << max(0, doublings) // 3


def rows_in(weights: np.ndarray) -> int:
    return len(weights) // (GROUPS + CLASSES)


def levels(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Views of all weights: [row, group], and [row * GROUPS + group, member]."""
    at = rows_in(weights) * GROUPS
    return weights[:at].reshape(-1, GROUPS), weights[at:].reshape(-1, MEMBERS)


def start_weights(tokens: np.ndarray) -> np.ndarray:
    """Weights by which each class is as likely as its tokens are frequent."""
    weights = np.zeros(rows_for(tokens.sum()) * (GROUPS + CLASSES), np.float32)
    groups, members = levels(weights)
    counts = (tokens + 1.0).reshape(GROUPS, MEMBERS)
    groups[-1] = np.log(counts.sum(1) / counts.sum())
    members[-GROUPS:] = np.log(counts / counts.sum(1, keepdims=True))
    return weights


def fit(texts: DataFrame) -> Model:
    """The model of the column `text`; null counts as empty."""
    bound_batches(texts)
    fragments, common = fragments_of(texts)
    sizes, often = count_words(texts, fragments, common)
    number = texts.count()
    sizes[0] = number, min(number, 1)
    often.sort(key=lambda w: (-w[1], w[0]))
    own = {w[0]: k + 1 for k, w in enumerate(often[:FREQUENT])}
    for k, (_, count, kind) in enumerate(often[:FREQUENT]):
        sizes[k + 1] = count, 1
        sizes[kind] -= count, 1
    often.sort()
    model = Model(
        np.array([w[0] for w in often], np.uint64), np.array([w[1] for w in often], np.int64),
        np.array([own.get(w[0], 0) for w in often], np.int64), np.log10(sizes.sum(1) + 1.0),
        int(sizes[:, 0].sum()), int(sizes[:, 1].sum()), number, start_weights(sizes[:, 0]),
    )
    return learned(texts, model) if number else model


def learned(texts: DataFrame, model: Model) -> Model:
    """The model with the mean of the weights that tasks learn on their texts, by their tokens."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, seen = model.weights.copy(), 0
        squares = [np.full(len(level), 1e-4, np.float32) for level in levels(weights)]
        for batch in batches:
            for part in slices(batch, "text"):
                features, classes, _ = contexts(*tokens_of(part.column("text")), model)
                for at in range(0, len(classes), STEP_TOKENS):
                    step(weights, squares, features[at : at + STEP_TOKENS], classes[at : at + STEP_TOKENS])
                seen += len(classes)
        if seen:
            own = TaskContext.get().partitionId() // TASKS
            for part, piece in enumerate(np.split(weights, len(weights) // (PIECE_ROWS * (GROUPS + CLASSES)))):
                columns = [pa.array([own], pa.int32()), pa.array([part], pa.int32()), pa.array([float(seen)]), _packed("f4", [piece])]
                yield pa.RecordBatch.from_arrays(columns, names=["tasks", "part", "seen", "weights"])

    def mean(table: pa.Table) -> pa.Table:
        seen = table.column("seen").to_pylist()
        total = sum(np.frombuffer(w.as_py(), "f4") * np.float64(n) for w, n in zip(table.column("weights"), seen))
        return pa.table({"part": table.column("part")[:1], "seen": [sum(seen)], "weights": _packed("f4", [total / sum(seen)])})

    # First among so many tasks, then among those groups: no group grows with all tasks.
    kinds = "part int, seen double, weights binary"
    parts = texts.mapInArrow(learn, f"tasks int, {kinds}").groupBy("tasks", "part").applyInArrow(mean, kinds).groupBy("part").applyInArrow(mean, kinds)
    rows = [np.frombuffer(r.weights, "f4") for r in parts.orderBy("part").collect()]
    return Model(**(vars(model) | {"weights": np.concatenate(rows)}))


def places_in(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Where each hash stands in ascending words; -1 for none."""
    if not len(words):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    return np.where(words[at] == hashes, at, -1)


def contexts(hashes: np.ndarray, endings: np.ndarray, bounds: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature rows [token, 3] and class of each token, ends included, and the place of each common word (-1: none)."""
    common = places_in(model.words, hashes)
    own = np.append(model.classes, 0)[common]
    ends = bounds[1:]
    words = np.insert(hashes, ends, _END)
    classes = np.insert(np.where(own > 0, own, endings), ends, 0)
    # The word before; before the first stands the end of the text above, or nothing, which is the same.
    one = np.append(_END, words[:-1])[: len(words)]
    two = np.append(_END, one[:-1])[: len(words)]
    two = np.where(one == _END, _END, two)
    rows = rows_in(model.weights)
    features = np.empty((len(words), 3), np.uint16 if rows * GROUPS <= 1 << 16 else np.uint32)
    for column, key in enumerate((one * np.uint64(3), one * np.uint64(7) + two, two * np.uint64(5) + np.uint64(1))):
        features[:, column] = ((mix(key) >> np.uint64(32)) * np.uint64(rows - 1)) >> np.uint64(32)
    return features, classes, common


def _choices(weights: np.ndarray, features: np.ndarray, classes: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """For the group and the member: weights, feature rows [token, 3], each token's row of fixed weights, its choice."""
    (groups, members), group = levels(weights), classes // MEMBERS
    return [
        (groups, features, groups[-1:], group),
        (members, features * GROUPS + group.astype(features.dtype)[:, None], members[-GROUPS:].take(group, 0), classes % MEMBERS),
    ]


def _totals(weights: np.ndarray, features: np.ndarray, fixed: np.ndarray) -> np.ndarray:
    """Summed weights [token, choice]."""
    total = fixed + weights.take(features[:, 0], 0)
    for column in range(1, features.shape[1]):
        total += weights.take(features[:, column], 0)
    return np.clip(total, -MOST_WEIGHT, MOST_WEIGHT, out=total)


def class_logs(weights: np.ndarray, features: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Natural log-probability of each token's class."""
    logs = np.zeros(len(classes))
    for level, rows, fixed, choice in _choices(weights, features, classes):
        total = _totals(level, rows, fixed)
        logs += total[np.arange(len(choice)), choice]
        logs -= np.log(np.exp(total) @ np.ones(total.shape[1], np.float32))
    return logs


def step(weights: np.ndarray, squares: list[np.ndarray], features: np.ndarray, classes: np.ndarray) -> None:
    """One gradient step, each row of weights at its own rate."""
    for (level, rows, fixed, choice), seen in zip(_choices(weights, features, classes), squares):
        miss = _totals(level, rows, fixed)
        np.exp(miss, out=miss)
        miss /= (miss @ np.ones(miss.shape[1], np.float32))[:, None]
        miss[np.arange(len(choice)), choice] -= 1
        order = np.argsort(rows, axis=None, kind="stable")
        rows = rows.ravel()[order]
        begins = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
        # Slopes of a row are added up as differences of running sums, which takes far less time than its own sum.
        sums = np.cumsum(miss.take(order // features.shape[1], 0), axis=0, dtype=np.float64)
        slope = np.diff(sums.take(np.append(begins[1:], len(rows)) - 1, 0), axis=0, prepend=0).astype(np.float32)
        rows = rows[begins]
        rate = seen.take(rows) + np.einsum("ij,ij->i", slope, slope)
        seen[rows] = rate
        slope *= (RATE / np.sqrt(rate))[:, None]
        level[rows] = level.take(rows, 0) - slope


def score(docs: DataFrame, model: Model, training: str, text: str = "text") -> DataFrame:
    """docs without the text, with token counts, base_score and score (log10 of the text's probability).

    `training` names a boolean column: the rows that the model was fitted to. Null texts count as
    empty and consist of their end only. Repeated texts score alike. Clashing columns are replaced.
    """
    fragments, _ = fragments_of(docs.select(F.col(text).alias("text")))
    rows = docs.withColumn("text_hash", F.xxhash64(text))
    log_common = np.log10(model.counts + 1.0)

    def local(texts: pa.Array) -> list:
        hashes, endings, bounds = tokens_of(texts)
        features, classes, common = contexts(hashes, endings, bounds, model)
        found = np.empty(len(classes))
        for at in range(0, len(classes), STEP_TOKENS):
            own = slice(at, at + STEP_TOKENS)
            found[own] = class_logs(model.weights, features[own], classes[own])
        places = bounds + np.arange(len(bounds))
        worth = lambda values: np.diff(np.append(0.0, np.cumsum(values))[places])
        inside = worth(found / np.log(10) - model.spread[classes])
        counted = np.where(common >= 0, log_common[common], 0.0) if len(log_common) else np.zeros(len(hashes))
        sums = np.diff(np.append(0.0, np.cumsum(counted))[bounds]) + np.log10(model.texts + 1.0)
        return [np.diff(places), per_text(common >= 0, bounds) + int(model.texts > 0), inside, sums]

    scored = add_columns(rows, text, "n_tokens long, n_known long, inside double, counted double", local).drop(text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 16 << 20):
                yield _requests(part, model.words, fragments)

    # Counts of the other words: each fragment adds up its words over all texts, and answers per text.
    asked = rows.select(F.col(text).alias("text"), "text_hash", F.col(training).alias("training"))
    asked = asked.mapInArrow(cut, "fragment int, texts binary, sizes binary, words binary, counts binary")
    rare = asked.groupBy("fragment").applyInArrow(lambda t: _answer(t, fragments), "part int, texts binary, known binary, logs binary")
    rare = rare.groupBy("part").applyInArrow(_add_answers, "text_hash long, rare_known long, rare_logs double")
    same = scored.groupBy("text_hash").agg(F.count(F.lit(1)).alias("same"))
    out = scored.join(rare.join(same, "text_hash"), "text_hash", "left")
    logs = F.col("counted") + F.coalesce(F.col("rare_logs") / F.col("same"), F.lit(0.0))
    return out.withColumns({
        "n_known": F.col("n_known") + F.coalesce((F.col("rare_known") / F.col("same")).cast("long"), F.lit(0)),
        "train_tokens": F.lit(model.tokens).cast("long"),
        "base_score": logs - F.col("n_tokens") * float(np.log10(model.tokens + model.distinct + 1.0)),
        "score": logs + F.col("inside"),
    }).drop("text_hash", "inside", "counted", "rare_known", "rare_logs", "same")


def _requests(batch: pa.RecordBatch, common: np.ndarray, fragments: int) -> pa.RecordBatch:
    """The rare words of each text and their number, by fragment; texts to learn from have odd numbers."""
    hashes, _, bounds = tokens_of(batch.column("text"))
    owner = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
    rare = places_in(common, hashes) < 0
    hashes, owner = hashes[rare], owner[rare]
    order = np.argsort(hashes, kind="stable")
    hashes, owner = hashes[order], owner[order]
    first = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[: len(hashes)])
    counts = np.diff(np.append(first, len(hashes)))
    hashes, owner = hashes[first], owner[first]
    texts = np.asarray(batch.column("text_hash"))
    flags = np.asarray(batch.column("training"), bool)
    at, out = _edges(hashes, fragments), []
    for k, (a, b) in enumerate(zip(at[:-1], at[1:])):
        if b > a:
            by = np.argsort(owner[a:b], kind="stable")
            own, sizes = np.unique(owner[a:b], return_counts=True)
            out.append((k, texts[own], np.where(flags[own], sizes, -sizes), hashes[a:b][by], counts[a:b][by]))
    columns = [_packed(kind, [o[i] for o in out]) for i, kind in ((1, "i8"), (2, "i4"), (3, "u8"), (4, "u4"))]
    return pa.RecordBatch.from_arrays([pa.array([o[0] for o in out], pa.int32()), *columns], names=["fragment", "texts", "sizes", "words", "counts"])


def _answer(table: pa.Table, parts: int) -> pa.Table:
    """Per text: its tokens whose word is known, and the sum of log10(count + 1), of this fragment's words."""
    join = lambda name, kind: np.concatenate([np.frombuffer(x, kind) for x in table.column(name).to_pylist()])
    texts, sizes, numbers = join("texts", "i8"), join("sizes", "i4"), join("counts", "u4").astype(np.int64)
    words, which = np.unique(join("words", "u8"), return_inverse=True)
    learns = np.repeat(sizes > 0, np.abs(sizes))
    counts = np.bincount(which, numbers * learns, len(words))[which]
    begins = np.append(0, np.cumsum(np.abs(sizes)))
    known, logs = per_text(numbers * (counts > 0), begins), np.add.reduceat(numbers * np.log10(counts + 1), begins[:-1])
    order = np.argsort(texts % parts, kind="stable")
    edges = np.searchsorted((texts % parts)[order], np.arange(parts + 1)).tolist()
    spans = [(k, order[a:b]) for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if b > a]
    columns = {"texts": ("i8", texts), "known": ("i8", known), "logs": ("f8", logs)}
    return pa.table({"part": pa.array([k for k, _ in spans], pa.int32())} | {n: _packed(kind, [v[s] for _, s in spans]) for n, (kind, v) in columns.items()})


def _add_answers(table: pa.Table) -> pa.Table:
    """The answers of all fragments, summed per text."""
    join = lambda name, kind: np.concatenate([np.frombuffer(x, kind) for x in table.column(name).to_pylist()])
    texts, which = np.unique(join("texts", "i8"), return_inverse=True)
    known = np.bincount(which, join("known", "i8"), len(texts)).astype(np.int64)
    return pa.table({"text_hash": texts, "rare_known": known, "rare_logs": np.bincount(which, join("logs", "f8"), len(texts))})
