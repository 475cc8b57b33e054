"""Byte-level BPE: texts to packed token ids and back, in pieces that no token can cross.

Two bytes that stand together inside no vocabulary entry can never be merged. Where the second of
them is a blank or a line feed, or both are ASCII letters, the tokenizer's own splitting is not
changed by a cut either, so the text may be cut there, each piece encoded alone (most are known
from earlier texts), and the ids joined.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadflow.llm.arrow_text import add_columns, text_bytes

#: Pieces remembered by a Python worker (about 150 bytes each); beyond that it starts anew.
KNOWN_PIECES = 200_000
#: New pieces given to the tokenizer at once.
NEW_PIECES = 10_000
#: Tokens decoded at once.
DECODE_TOKENS = 1 << 20


def encode(docs: DataFrame, tokenizer: str, text: str = "text", to: str = "ids") -> DataFrame:
    """docs with the token ids of each text as binary: unsigned 32-bit little-endian numbers.

    `tokenizer` is the content of a byte-level BPE file of the tokenizers library; its special
    tokens are found in texts as that library does. Null counts as empty and gives no ids. A column
    named `to` is replaced.
    """
    return add_columns(docs, text, f"`{to}` binary", lambda texts: [pa.array(_Pieces.of(tokenizer).encode(texts), pa.binary())])


def decode(docs: DataFrame, tokenizer: str, ids: str = "ids", to: str = "decoded") -> DataFrame:
    """docs with the text of packed ids; special tokens stay, broken UTF-8 becomes U+FFFD; null gives ''."""
    return add_columns(docs, ids, f"`{to}` string", lambda column: [pa.array(decoded(column, tokenizer), pa.string())])


def count_tokens(ids: str = "ids"):
    """Number of tokens in packed ids."""
    return (F.octet_length(ids) / 4).cast("long")


@lru_cache(maxsize=2)
def vocabulary(tokenizer: str) -> list[bytes]:
    """The bytes of each token by id."""
    spec = json.loads(tokenizer)
    # The file writes a byte as its own character if printable, else as the next free one from 256.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    tokens = {i: bytes(byte_of[c] for c in token) for token, i in spec["model"]["vocab"].items()}
    tokens |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    return [tokens.get(i, b"") for i in range(max(tokens) + 1)]


def forced_boundaries(tokens: list[bytes]) -> np.ndarray:
    """[first byte, second byte]: whether text may be cut between them."""
    joined = np.zeros((256, 256), bool)
    for token in tokens:
        pairs = np.frombuffer(token, np.uint8)
        joined[pairs[:-1], pairs[1:]] = True
    letter = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
    safe = letter[:, None] & letter[None, :]
    safe[:, [0x20, 0x0A]] = True
    return safe & ~joined


class _Pieces:
    """Encodes pieces of text and remembers them; one for each tokenizer and Python worker."""

    @staticmethod
    @lru_cache(maxsize=2)
    def of(tokenizer: str) -> _Pieces:
        return _Pieces(tokenizer)

    def __init__(self, tokenizer: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        self.model = Tokenizer.from_str(tokenizer)
        self.model.no_truncation()
        self.model.no_padding()
        self.cut = forced_boundaries(vocabulary(tokenizer))
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        data, starts = text_bytes(texts)
        whole = data.tobytes()
        at = np.union1d(np.flatnonzero(self.cut[data[:-1], data[1:]]) + 1, starts)
        pieces = [whole[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        new = list(set(pieces).difference(self.known))
        for k in range(0, len(new), NEW_PIECES):
            own = new[k : k + NEW_PIECES]
            found = self.model.encode_batch_fast([p.decode() for p in own], add_special_tokens=False)
            self.known.update((p, np.array(e.ids, "<u4").tobytes()) for p, e in zip(own, found))
        ids = list(map(self.known.__getitem__, pieces))
        bounds = np.searchsorted(at, starts).tolist()
        return [b"".join(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


@lru_cache(maxsize=2)
def _token_bytes(tokenizer: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    tokens = vocabulary(tokenizer)
    sizes = np.array([len(t) for t in tokens])
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(sizes) - sizes, sizes


def decoded(column: pa.Array, tokenizer: str) -> Iterator[str]:
    """The text of each value of packed ids."""
    data, begins, sizes = _token_bytes(tokenizer)
    for packed in column.to_pylist():
        ids, parts = np.frombuffer(packed or b"", "<u4"), []
        for at in range(0, len(ids), DECODE_TOKENS):
            own = ids[at : at + DECODE_TOKENS]
            size = sizes[own]
            shift = begins[own] - (np.cumsum(size) - size)
            parts.append(data[np.repeat(shift, size) + np.arange(size.sum())].tobytes())
        yield b"".join(parts).decode("utf-8", "replace")
