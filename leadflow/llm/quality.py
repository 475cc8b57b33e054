"""Line-first cleaning: drop lines that break a rule, then documents that lost too much."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from leadflow.llm.arrow_text import (
    SPACE, add_columns, per_text, text_bytes, window_hashes, word_hashes, word_starts,
)

#: Lines with one of these are notices, not prose, if they have at most NOTICE_WORDS words.
NOTICE = (
    r"all rights reserved|licensed under|released under the|terms of (?:use|service)|privacy policy"
    r"|cookie policy|enable javascript|lorem ipsum|copyright (?:©|\(c\)|\d{4})"
)
NOTICE_WORDS = 15

#: A line is navigation if this share of its words are bare separators.
NAVIGATION_SHARE = 0.25
#: A line is broken punctuation if this share of its words end in two or more marks.
MARKS_SHARE = 0.3
#: A line is filler if this share of its words only repeat the word before.
ECHO_SHARE = 0.5
#: A document goes if its dropped lines hold more than this share of its words.
LOST_SHARE = 0.6

MIN_WORDS = 20
WINDOW = 8
#: In percent of the words.
MAX_REPEATED = 30

_SYMBOL = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
_SEPARATOR = np.isin(np.arange(256), [ord(c) for c in "|>/-"])
_MARK = np.isin(np.arange(256), [ord(c) for c in "!?#*$%&|<>=~^@+_"])

FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "lost_words long, base_failed boolean, kept boolean"
)


def score_lines(docs: DataFrame, text: str = "text", clean_to: str | None = None) -> DataFrame:
    """docs with quality measures, a verdict and, if clean_to names a column, the cleaned text.

    A line fails if it is navigation, has broken punctuation, only repeats words, or is a short
    notice; `lost_words` counts the words of failed lines. `base_failed`: fewer than MIN_WORDS
    words, or over MAX_REPEATED percent of them in a window of WINDOW words that occurs twice.
    `kept`: neither that nor more than LOST_SHARE of the words lost. Null and empty texts have no
    words and fail; their cleaned text stays as it is. Repeated rows are judged alike. Columns
    with the names of new ones are replaced.
    """

    def compute(texts: pa.Array) -> list:
        measures, lines = measure(texts)
        return measures + ([without(texts, *lines)] if clean_to else [])

    return add_columns(docs, text, FIELDS + (f", `{clean_to}` string" if clean_to else ""), compute)


def measure(texts: pa.Array) -> tuple[list[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """The columns of FIELDS; of all lines in a row, which fail and the number of each text's first."""
    data, starts = text_bytes(texts)
    hashes, places = word_hashes(data, starts)
    words = word_starts(places, starts)
    n_words = np.diff(words)
    inside = ~SPACE[data]
    word_chars = per_text(inside & ((data & 0xC0) != 0x80), starts)

    # Each text begins a line, and so does the byte after each line feed.
    feeds = np.flatnonzero(data == 0x0A)
    begins = np.sort(np.concatenate([starts[:-1], feeds + 1]), kind="stable")
    first_line = np.searchsorted(feeds, starts) + np.arange(len(starts))
    ends = np.append(begins[1:], len(data))
    line_words = np.searchsorted(places, ends) - np.searchsorted(places, begins)
    bounds = np.append(begins, len(data))

    ending = np.append(~inside[1:], True)[: len(data)]
    ending[starts[1:][starts[1:] > 0] - 1] = True
    last = np.flatnonzero(inside & ending)
    marked = np.zeros(len(data), bool)
    marked[last] = _MARK[data[last]] & _MARK[data[np.maximum(last - 1, 0)]]
    alone = np.zeros(len(data), bool)
    alone[places] = _SEPARATOR[data[places]] & ending[places]
    echo = np.zeros(len(data), bool)
    echo[places[1:][hashes[1:] == hashes[:-1]]] = True
    share = lambda marks: per_text(marks, bounds) / np.maximum(line_words, 1)
    failed = (share(alone) >= NAVIGATION_SHARE) & (line_words > 3)
    failed |= (share(marked) >= MARKS_SHARE) & (line_words > 3)
    failed |= (share(echo) >= ECHO_SHARE) & (line_words > 3)
    failed |= notices(data, begins, ends, line_words)
    lost = per_text(line_words * failed, first_line)

    n_dup_lines = repeated_lines(texts)
    n_repeat_words = repeated_words(hashes, words)
    base_failed = (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED * n_words)
    kept = ~base_failed & (lost <= LOST_SHARE * n_words)
    n_symbols = per_text(_SYMBOL[data], starts)
    return [n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, lost, base_failed, kept], (failed, first_line)


def notices(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, line_words: np.ndarray) -> np.ndarray:
    """Which lines are short notices."""
    short = np.flatnonzero((line_words > 0) & (line_words <= NOTICE_WORDS))
    whole = data.tobytes()
    lines = pa.array([whole[a:b] for a, b in zip(begins[short].tolist(), ends[short].tolist())], pa.binary())
    found = np.zeros(len(begins), bool)
    found[short] = np.asarray(pc.match_substring_regex(lines.cast(pa.string()), NOTICE, ignore_case=True), bool)
    return found


def repeated_lines(texts: pa.Array) -> list[int]:
    """For each text, its lines with a word that equal an earlier line."""
    counts = []
    for text in texts.to_pylist():
        lines = text.split("\n") if text else []
        extra = len(lines) - len(set(lines))
        if extra:
            blank = [line for line in lines if not line.strip(" \t\n\v\f\r")]
            extra -= len(blank) - len(set(blank))
        counts.append(extra)
    return counts


def repeated_words(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """For each text, the words inside a window of WINDOW words that occurs twice or more in it."""
    windows = window_hashes(hashes, WINDOW)
    owner = np.repeat(np.arange(len(words) - 1), np.diff(words))
    if not len(windows):
        return np.zeros(len(words) - 1, np.int64)
    whole = np.flatnonzero(owner[: len(windows)] == owner[WINDOW - 1 :])
    keys = windows[whole] ^ (owner[whole].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(whole), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    # +1 where a repeated window begins, -1 after its end: covered words have a positive sum.
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, whole[twice], 1)
    np.add.at(edges, whole[twice] + WINDOW, -1)
    return per_text(np.cumsum(edges[:-1]) > 0, words)


def without(texts: pa.Array, failed: np.ndarray, first_line: np.ndarray) -> pa.Array:
    """The texts without failed lines."""
    out = texts.to_pylist()
    for k in np.flatnonzero(per_text(failed, first_line)).tolist():
        bad = failed[first_line[k] : first_line[k + 1]]
        out[k] = "\n".join(line for line, drop in zip(out[k].split("\n"), bad) if not drop)
    return pa.array(out, pa.string())
