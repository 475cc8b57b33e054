"""Which tokens of two tokenizers cover the same bytes, and how often a corpus pairs them.

Both tokenizers cut a blank and the text into runs of bytes. For the start of each token an as-of merge,
keyed by document, finds the other side's token that covers it; both directions together give all
overlaps, and overlaps that end together cut the tokens into groups. Such pairs are links. Their ids are
counted over the whole corpus: each block of documents sends every pair once, with its count, and gets
the corpus's count back, so frequent pairs cost one row a block.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from leadflow.llm.arrow_text import add_columns, text_bytes
from leadflow.llm.bpe import vocabulary
from leadflow.sources.tables import materialize

#: Characters encoded at once; a longer text is cut before a blank between two words, where neither tokenizer joins.
PART_CHARS = 1 << 20
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
#: How byte-level BPE splits a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

ALIGNED = "n_a long, n_b long, n_groups long, groups string, links binary, block long, pairs array<struct<a:int,b:int,n:long>>"
_PAIR = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())])
_blocks = count()


class _Tokens:
    """Bytes of tokens by id, and their sizes."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.sizes = np.array([len(t) for t in tokens])
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def joined(self, ids: np.ndarray) -> bytes:
        size = self.sizes[ids]
        shift = self.begins[ids] - (np.cumsum(size) - size)
        return self.data[np.repeat(shift, size) + np.arange(size.sum())].tobytes()


class ByteTokenizer:
    """Byte-level BPE from the content of a tokenizers file; special tokens in a text are plain text."""

    def __init__(self, content: str) -> None:
        spec = json.loads(content)
        spec["added_tokens"] = []
        self.whole = Tokenizer.from_str(json.dumps(spec))
        tokens = vocabulary(json.dumps(spec))
        self.tokens = _Tokens(tokens)
        ids, merges = spec["model"]["vocab"], spec["model"]["merges"]
        made = [ids["".join(m if isinstance(m, list) else m.split(" "))] for m in merges]
        # Where ids stand in the order of merges, they serve as ranks, which encode faster.
        ranked = made == sorted(made) and spec["pre_tokenizer"] == {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
        ranks = {token: i for i, token in enumerate(tokens) if token}
        self.fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}) if ranked else None

    def encode(self, text: str) -> np.ndarray:
        try:
            if self.fast:
                return self.fast.encode_to_numpy(text, disallowed_special=()).astype(np.int64)
        except ValueError:  # a run of blanks too long for its pattern
            pass
        return np.array(self.whole.encode(text, add_special_tokens=False).ids, np.int64)


class PieceTokenizer:
    """A sentencepiece model with byte fallback, which puts a blank before the text itself."""

    def __init__(self, model: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        shown = lambda i, piece: bytes([int(piece[1:-1], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
        self.tokens = _Tokens([shown(i, piece) for i, piece in enumerate(pieces)])
        self.whole_words = not any("▁" in piece.lstrip("▁") for piece in pieces)

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.model.encode(text[1:], num_threads=1), np.int64)


@lru_cache(maxsize=1)
def _tokenizers(byte_bpe: str, piece_model: bytes) -> tuple[ByteTokenizer, PieceTokenizer]:
    return ByteTokenizer(byte_bpe), PieceTokenizer(piece_model)


def encode_both(text: str, a: ByteTokenizer, b: PieceTokenizer) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a blank and the text on both sides."""
    text, at, found = f" {text}", 0, []
    while at < len(text):
        cut = BETWEEN_WORDS.search(text, at + PART_CHARS) if b.whole_words and len(text) - at > PART_CHARS else None
        part = text[at : cut.start()] if cut else text[at:]
        found.append((a.encode(part), b.encode(part)))
        at += len(part)
    return found[0] if len(found) == 1 else tuple(map(np.concatenate, zip(*found)))


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """All pairs of overlapping tokens: those where a starts inside b or with it, and those where b starts inside a.

    Both frames hold doc, start and end, by start; a document's tokens cover the same bytes in both.
    """
    in_b = pd.merge_asof(a, b.assign(b_start=b.start), on="start", by="doc", suffixes=("_a", "_b"))
    in_a = pd.merge_asof(b, a.assign(a_start=a.start), on="start", by="doc", suffixes=("_b", "_a"))
    return in_b, in_a[in_a.a_start < in_a.start]


def align(docs: DataFrame, byte_bpe: str, piece_model: bytes, text: str = "text") -> DataFrame:
    """docs without its text, with its tokens under a byte-level BPE (a) and a piece tokenizer (b), aligned.

    n_a, n_b and n_groups count tokens and groups; `groups` shows the ids of each group, as in
    `a1,a2|b1;a3|b2,b3`. `links` points to entries of `pairs`, which the first document of each block
    holds (see `weigh_links`). Null and empty texts, and those that a tokenizer changes, have no tokens
    and an empty `groups`. Repeated rows are aligned alike. Columns named like new ones are replaced.
    """
    return add_columns(docs, text, ALIGNED, lambda texts: _aligned(texts, *_tokenizers(byte_bpe, piece_model))).drop(text)


def _aligned(texts: pa.Array, a: ByteTokenizer, b: PieceTokenizer) -> list[pa.Array]:
    data, starts = text_bytes(texts)
    none = np.zeros(0, np.int64)
    ids = []
    for doc, text in enumerate(texts.to_pylist()):
        own = encode_both(text, a, b) if text else (none, none)
        wanted = b" " + data[starts[doc] : starts[doc + 1]].tobytes()
        ids.append(own if a.tokens.joined(own[0]) == wanted == b.tokens.joined(own[1]) else (none, none))
    sides, counts = [], []
    for side, tokens in enumerate((a.tokens, b.tokens)):
        own = np.concatenate([pair[side] for pair in ids])
        counts.append(np.array([len(pair[side]) for pair in ids]))
        end = np.cumsum(tokens.sizes[own])
        doc = np.repeat(np.arange(len(ids)), counts[-1])
        sides.append(pd.DataFrame({"doc": doc, "start": end - tokens.sizes[own], "end": end, "id": own}))
    in_b, in_a = overlaps(*sides)
    links = pd.concat([pairs.loc[pairs.end_a == pairs.end_b, ["doc", "end_a", "id_a", "id_b"]] for pairs in (in_b, in_a)])
    links = links.sort_values("end_a")
    ends, width = links.end_a.to_numpy(), len(b.tokens.sizes)
    pairs, places, sizes = np.unique(links.id_a.to_numpy() * width + links.id_b.to_numpy(), return_inverse=True, return_counts=True)
    bounds = np.searchsorted(links.doc.to_numpy(), np.arange(len(ids) + 1))
    places = places.astype("<u4")
    first = pa.StructArray.from_arrays([pa.array(pairs // width, pa.int32()), pa.array(pairs % width, pa.int32()), pa.array(sizes, pa.int64())], fields=list(_PAIR))
    context = TaskContext.get()
    block = ((context.partitionId() if context else 0) << 32) + next(_blocks)
    return [
        pa.array(counts[0]), pa.array(counts[1]), pa.array(np.diff(bounds)),
        pa.array(_shown(sides[0], sides[1], ends, counts, max(width, len(a.tokens.sizes))), pa.string()),
        pa.array([places[x:y].tobytes() for x, y in zip(bounds[:-1], bounds[1:])], pa.binary()),
        pa.array(np.full(len(ids), block)),
        pa.concat_arrays([pa.ListArray.from_arrays(pa.array([0, len(pairs)], pa.int32()), first), pa.nulls(len(ids) - 1, pa.list_(_PAIR))]),
    ]


def _shown(a: pd.DataFrame, b: pd.DataFrame, ends: np.ndarray, counts: list[np.ndarray], size: int) -> list[str]:
    """The groups of each document as text; ends are those of the groups, ids are below size."""
    names = _names(size)
    group_a, group_b = (np.searchsorted(ends, side.end.to_numpy()) for side in (a, b))
    last_a = np.append(group_a[1:] != group_a[:-1], True)[: len(a)]
    last_b = np.append(group_b[1:] != group_b[:-1], True)[: len(b)]
    parts = np.empty(len(a) + len(b), object)
    before = np.searchsorted(group_b, group_a)  # tokens of b in earlier groups
    parts[np.arange(len(a)) + before] = names[last_a.astype(int), a.id]
    before = np.searchsorted(group_a, group_b, "right")
    parts[np.arange(len(b)) + before] = names[2 * last_b, b.id]
    at = np.concatenate([[0], np.cumsum(counts[0] + counts[1])]).tolist()
    return ["".join(parts[x:y])[:-1] for x, y in zip(at[:-1], at[1:])]


@lru_cache(maxsize=2)
def _names(size: int) -> np.ndarray:
    """Each id with what follows it: inside a side, at the end of side a, at the end of a group."""
    return np.array([[f"{i}{mark}" for i in range(size)] for mark in ",|;"], object).reshape(3, size)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Links of each pair of ids in the whole corpus: a, b, total, and whether it is the highest of its b."""
    totals = aligned.select(F.explode("pairs").alias("p")).groupBy("p.a", "p.b").agg(F.sum("p.n").alias("total"))
    return totals.join(totals.groupBy("b").agg(F.max("total").alias("highest")), "b").select("a", "b", "total", (F.col("total") == F.col("highest")).alias("best"))


def weigh_links(aligned: DataFrame) -> DataFrame:
    """The result of `align` with n_links, n_best (links whose pair is the most frequent of its b) and count_sum.

    count_sum adds up the corpus-wide counts of the links' pairs. Columns links, block and pairs are
    dropped, columns named like new ones replaced.
    """
    new = StructType().add("n_links", "long").add("n_best", "long").add("count_sum", "long")
    gone = {"links", "pairs", *new.fieldNames()}
    rows = materialize(aligned.sparkSession, aligned, "aligned-tokens")
    each = rows.select(F.col("block").alias("to"), F.posexplode("pairs").alias("place", "p")).select("to", "place", "p.a", "p.b")
    told = each.join(pair_counts(rows), ["a", "b"]).select("to", "place", "total", "best")
    kept = [f for f in rows.schema if f.name.lower() not in gone | {"block"}]

    def add(own: pa.Table, told: pa.Table) -> pa.Table:
        totals, best = np.zeros(told.num_rows, np.int64), np.zeros(told.num_rows, np.int64)
        places = told.column("place").to_numpy()
        totals[places], best[places] = told.column("total").to_numpy(), told.column("best").to_numpy()
        links = [np.frombuffer(x, "<u4") for x in own.column("links").to_pylist()]
        columns = [own.column(f.name) for f in kept]
        columns += [pa.array([len(x) for x in links], pa.int64())] + [pa.array([int(of[x].sum()) for x in links], pa.int64()) for of in (best, totals)]
        return pa.Table.from_arrays(columns, [f.name for f in kept] + new.fieldNames())

    own = rows.select(*[f.name for f in kept], "links", "block")
    return own.groupBy("block").cogroup(told.groupBy("to")).applyInArrow(add, StructType(kept + list(new)))
