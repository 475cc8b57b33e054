"""Personal data in texts, and the words that give it away.

Patterns find addresses and numbers. The corpus then tells how much the words beside a value reveal of
it: what a word says about a value (their pointwise mutual information) as a share of all that there is
to know (the value's own information). A word that mostly stands beside one value gives it away even when
the value itself is gone, so in texts that hold the value such words are generalised, or removed if they
reveal nearly all.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.arrow_text import SPACE, add_columns, bound_batches, release_memory, slices, text_bytes, window_hashes, word_hashes
from leadflow.session import checkpoint_root
from leadflow.sources.tables import materialize

KINDS = ["email", "ip", "card", "phone", "term"]

# Runs are taken whole and begin only where a run begins, so that long runs take linear time.
EMAIL = re.compile(rb"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
EMAIL_AT_START = re.compile(rb"(?<![A-Za-z0-9._%+-])" + EMAIL.pattern)
IP = re.compile(rb"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(rb"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
CARD_DIGITS, PHONE_DIGITS = (13, 19), (9, 15)

#: Words on each side of a value that may reveal it.
BESIDE = 10
#: Texts, copies counted once, in which a word must stand beside a value before it is judged.
LEAST_TEXTS = 3
#: Shares of a value's information from which a word is generalised, and from which it is removed.
GENERALISED, REMOVED = 0.9, 0.98

#: Capitals as small letters, and all ASCII signs as blanks.
TERM = np.arange(256, dtype=np.uint8)
TERM[65:91] += 32
TERM[[b for b in range(128) if not chr(b).isalnum()]] = 0x20

FOUND = (
    "base array<struct<kind:int,start:int,end:int,value:long>>, beside array<struct<value:long,term:long,n:long>>, "
    "places array<struct<term:long,start:int,end:int>>, seal long, n_terms long"
)


def find_values(text: bytes) -> list[tuple[int, int, int]]:
    """(kind, start, end) of personal data, in bytes of UTF-8, by kind and start."""
    found = [(0, *span) for span in _emails(text)] if b"@" in text else []
    found += [(1, *m.span()) for m in IP.finditer(text) if all(_at_most_255(part) for part in m[0].split(b"."))]
    found += [(2, *m.span()) for m in CARD.finditer(text) if _is_card(m[0])]
    if b"+" in text:
        found += [(3, *m.span()) for m in PHONE.finditer(text) if PHONE_DIGITS[0] <= len(_digits(m[0])) <= PHONE_DIGITS[1]]
    return found


def _emails(text: bytes) -> Iterator[tuple[int, int]]:
    at = 0
    while m := (at and EMAIL.match(text, at)) or EMAIL_AT_START.search(text, at):
        yield m.span()
        at = m.end()


def _at_most_255(part: bytes) -> bool:
    part = part.lstrip(b"0")
    return len(part) <= 3 and int(part or b"0") <= 255


def _digits(value: bytes) -> bytes:
    return value.translate(None, b" ().+-")


def _is_card(value: bytes) -> bool:
    """Whether a number has a card's length and check digit."""
    if len(value) < CARD_DIGITS[0] or not CARD_DIGITS[0] <= len(digits := _digits(value)) <= CARD_DIGITS[1]:
        return False
    doubled = (2 * (d - 48) for d in digits[-2::-2])
    return (sum(d - 48 for d in digits[::-2]) + sum(d // 10 + d % 10 for d in doubled)) % 10 == 0


def _value(kind: int, text: bytes) -> int:
    """A number for a value, the same however it is written."""
    plain = text.lower() if kind < 2 else _digits(text)
    return int.from_bytes(hashlib.blake2b(bytes([kind]) + plain, digest_size=8).digest(), "little", signed=True)


def _scan(texts: pa.Array) -> list[pa.Array | list]:
    """The columns of FOUND: values, the words beside them, and every place of those words in the text."""
    data, starts = text_bytes(texts)
    n_terms = _count_words(data, starts)
    base, beside, places, seals = [], [], [], []
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        text = data[a:b].tobytes()
        found = find_values(text)
        own = _surroundings(data[a:b], [(kind, x, y, _value(kind, text[x:y])) for kind, x, y in found]) if found else ([], [], [], 0)
        for column, value in zip((base, beside, places, seals), own):
            column.append(value)
    small, large = pa.int32(), pa.int64()
    records = lambda rows, **kinds: pa.array([[dict(zip(kinds, r)) for r in row] for row in rows], pa.list_(pa.struct(list(kinds.items()))))
    return [
        records(base, kind=small, start=small, end=small, value=large), records(beside, value=large, term=large, n=large),
        records(places, term=large, start=small, end=small), pa.array(seals, large), pa.array(n_terms, large),
    ]


def _count_words(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    word = ~SPACE[TERM[data]]
    first = word.copy()
    first[1:] &= ~word[:-1]
    begins = starts[:-1][starts[:-1] < len(data)]
    first[begins] = word[begins]
    sums = np.concatenate([[0], np.cumsum(first, dtype=np.int64)])
    return sums[starts[1:]] - sums[starts[:-1]]


def _surroundings(data: np.ndarray, found: list[tuple[int, int, int, int]]) -> tuple[list, list, list, int]:
    """For one text: its values in code points, (value, term, times) beside them, places of those terms, and a seal that copies share."""
    later = np.flatnonzero((data & 0xC0) == 0x80)  # bytes that begin no character
    char = lambda places: np.asarray(places) - np.searchsorted(later, places)
    begin, end = np.array([x for _, x, _, _ in found]), np.array([y for _, _, y, _ in found])
    base = [(kind, *at, value) for (kind, _, _, value), *at in zip(found, char(begin).tolist(), char(end).tolist())]
    plain = TERM[data]
    hashes, words = word_hashes(plain, np.array([0, len(data)]))
    if not len(hashes):
        return base, [], [], 0
    windows = window_hashes(hashes, 5)
    seal = int((windows if len(windows) else hashes).min().astype(np.int64))
    terms = hashes.astype(np.int64)

    first, last = np.searchsorted(words, begin), np.searchsorted(words, end)
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, first, 1)
    np.add.at(depth, last, -1)
    free = np.cumsum(depth[:-1]) == 0  # words outside all values
    steps = np.arange(BESIDE)
    near = np.concatenate([first[:, None] - 1 - steps, last[:, None] + steps], axis=1)
    which = np.unique(np.array([v for *_, v in found]), return_inverse=True)
    of = np.repeat(which[1], 2 * BESIDE)
    near = near.ravel()
    good = (near >= 0) & (near < len(words))
    good[good] = free[near[good]]
    once = np.unique(of[good] * len(words) + near[good])  # a word beside two places of a value counts once
    value, word = once // len(words), once % len(words)
    names, number = np.unique(terms[word], return_inverse=True)
    pairs, times = np.unique(value * len(names) + number, return_counts=True)
    beside = list(zip(which[0][pairs // max(len(names), 1)].tolist(), names[pairs % max(len(names), 1)].tolist(), times.tolist()))

    at = np.flatnonzero(np.isin(terms, names) & free)
    blanks = np.append(np.flatnonzero(SPACE[plain]), len(data))
    ends = blanks[np.searchsorted(blanks, words[at])]
    return base, beside, list(zip(terms[at].tolist(), char(words[at]).tolist(), char(ends).tolist())), seal


#: Distinct words counted in a task before their counts are handed on.
COUNTED = 1 << 20


def term_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each term stands in all texts: term, total."""
    bound_batches(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, totals = [], []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            names, number = np.unique(np.concatenate(terms), return_inverse=True)
            return names, np.bincount(number, np.concatenate(totals), len(names)).astype(np.int64)

        for batch in batches:
            for part in slices(batch, "text"):
                data, starts = text_bytes(part.column("text"))
                names, times = np.unique(word_hashes(TERM[data], starts)[0].astype(np.int64), return_counts=True)
                terms.append(names)
                totals.append(times)
                if sum(map(len, terms)) > 2 * COUNTED:
                    names, times = merged()
                    terms, totals = [names], [times]
                    if len(names) > COUNTED:
                        yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(times)], ["term", "n"])
                        terms, totals = [], []
        if terms:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in merged()], ["term", "n"])
        release_memory()

    parts = docs.select(docs[text].alias("text")).mapInArrow(run, "term long, n long")
    return parts.groupBy("term").agg(F.sum("n").alias("total"))


def find(docs: DataFrame, text: str = "text") -> DataFrame:
    """docs without its text, with `spans`: personal data and revealing words, by kind (see KINDS) and start.

    A span has kind, start and end (code points, end exclusive) and `share`, how much of a value it
    reveals: 1 for personal data itself. Words are judged by all texts, and marked in those that hold the
    value they reveal. Null and empty texts have no spans. Repeated rows are reported alike; copies count
    once as evidence. Columns `spans` and `found_row` are replaced.
    """
    checkpoint_root(docs.sparkSession)
    names = [c for c in docs.columns if c.lower() not in {text.lower(), "spans", "found_row"}]
    rows = add_columns(docs.select(F.struct(*names).alias("own"), docs[text].alias("text")), "text", FOUND, _scan).drop("text")
    # Numbered once, in files that all executors read: a repeated task can't number rows anew.
    rows = rows.withColumn("found_row", F.monotonically_increasing_id()).checkpoint()

    beside = rows.select("found_row", "seal", F.explode("beside").alias("b")).select("found_row", "seal", "b.*")
    pairs = beside.groupBy("value", "term", "seal").agg(F.sum("n").alias("n"))
    pairs = pairs.groupBy("value", "term").agg(F.sum("n").alias("together"), F.count(F.lit(1)).alias("texts")).where(F.col("texts") >= LEAST_TEXTS)
    held = rows.select(F.explode("base.value").alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("held"))
    size = F.broadcast(rows.agg(F.sum("n_terms").alias("size")))  # one row
    judged = pairs.join(term_counts(docs, text), "term").join(held, "value").join(size)
    share = 1 + F.log(F.col("together") / F.col("total")) / F.log(F.col("size") / F.col("held"))
    telling = judged.select("value", "term", share.alias("share")).where((F.col("held") < F.col("size")) & (F.col("share") >= GENERALISED))

    told = beside.join(telling, ["value", "term"]).groupBy("found_row", "term").agg(F.max("share").alias("share"))
    places = rows.select("found_row", F.explode("places").alias("p")).select("found_row", "p.*").join(told, ["found_row", "term"])
    terms = places.groupBy("found_row").agg(F.sort_array(F.collect_list(F.struct("start", "end", "share"))).alias("terms"))
    kinds = F.array(*map(F.lit, KINDS))
    shown = F.transform("base", lambda s: F.struct(F.element_at(kinds, s.kind + 1).alias("kind"), s.start.alias("start"), s.end.alias("end"), F.lit(1.0).alias("share")))
    more = F.transform("terms", lambda s: F.struct(F.lit("term").alias("kind"), s.start.alias("start"), s.end.alias("end"), s.share.alias("share")))
    spans = F.when(F.col("terms").isNull(), shown).otherwise(F.concat(shown, more))
    return rows.join(terms, "found_row", "left").select(*[F.col("own")[c].alias(c) for c in names], spans.alias("spans"))


def sanitise(docs: DataFrame, text: str = "text") -> DataFrame:
    """docs with personal data in its text replaced by its kind, and revealing words generalised or removed.

    A generalised word becomes `<number>`, `<name>` (it has a capital) or `<word>`. Null texts stay null.
    """
    numbered = materialize(docs.sparkSession, docs.select(F.struct(*docs.columns).alias("own"), docs[text].alias("text"), F.monotonically_increasing_id().alias("at")), "numbered-texts")
    marked = find(numbered.select("at", "text")).where(F.size("spans") > 0)
    joined = numbered.join(marked, "at", "left").select("own", "text", "spans")
    kind = joined.schema["own"].dataType
    bound_batches(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = zip(part.column("text").to_pylist(), part.column("spans").to_pylist())
                texts = pa.array([clean(t, spans) if spans else t for t, spans in found], pa.string())
                yield pa.RecordBatch.from_arrays([part.column("own"), texts], ["own", "text"])

    cleaned = joined.mapInArrow(run, joined.select("own", "text").schema)
    return cleaned.select(*[F.col("text" if f.name == text else f"own.`{f.name}`").alias(f.name) for f in kind])


def clean(text: str, spans: list[dict]) -> str:
    """text without what its spans mark; overlapping spans are taken as one, named by the first."""
    parts, at = [], 0
    for s in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if s["start"] >= at:
            parts += [text[at : s["start"]], _instead(text[s["start"] : s["end"]], s)]
        at = max(at, s["end"])
    return "".join(parts) + text[at:]


def _instead(word: str, span: dict) -> str:
    if span["kind"] != "term":
        return f"<{span['kind']}>"
    if span["share"] >= REMOVED:
        return ""
    return "<number>" if any(map(str.isdigit, word)) else "<name>" if word != word.lower() else "<word>"
