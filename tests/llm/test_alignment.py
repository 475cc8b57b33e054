"""Aligned tokens against a comparison of all token pairs (the texts are made up)."""

from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from leadflow.llm import alignment
from leadflow.llm.queries import piece_model, tokenizer_content

TEXTS = [
    "The quick brown fox, unbelievably, jumps.", "Überraschend große Häuser 中文字 🙂🙂 naïve", " leading and  double  blanks \n\n\tand tabs ",
    "<|endoftext|> and <s> are plain text</s>", "a▁b has the piece tokenizer's own mark", "x", " ", None, "", "0xFF <0x41> \x00   end", "The quick brown fox jumps again and again. " * 40,
]


def spans(tokens):
    out, at = [], 0
    for i, data in tokens:
        out.append((at, at + len(data), i))
        at += len(data)
    return out


def plain_alignment(text, bpe, pieces):
    """Tokens of both sides, groups as text and linked id pairs."""
    text = " " + text
    raw = bpe.encode(text, add_special_tokens=False)
    byte_of = {c: b for b, c in alignment_bytes().items()}
    a = [(i, bytes(byte_of[c] for c in bpe.id_to_token(i))) for i in raw.ids]
    b = [(i, bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()) for i in pieces.encode(text[1:])]
    if b"".join(d for _, d in a) != text.encode() or b"".join(d for _, d in b) != text.encode():
        return [], [], "", []
    a, b = spans(a), spans(b)
    links = [(x, y) for x in a for y in b if x[1] == y[1]]
    groups, begin = [], 0
    for _, end, _ in (x for x, _ in links):
        own = [",".join(str(i) for s, e, i in side if begin <= s and e <= end) for side in (a, b)]
        groups.append("|".join(own))
        begin = end
    return a, b, ";".join(groups), [(x[2], y[2]) for x, y in links]


def alignment_bytes():
    """The character that a byte-level BPE file writes for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(others)}


def test_alignment_equals_all_pairs(spark):
    bpe, pieces = Tokenizer.from_str(tokenizer_content()), sentencepiece.SentencePieceProcessor(model_proto=piece_model())
    bpe.encode_special_tokens = True
    rows = [(k, t, "kept", 7) for k, t in enumerate([*TEXTS, TEXTS[0]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, a string, best int").repartition(4)
    found = {r.doc_id: r for r in alignment.weigh_links(alignment.align(docs, tokenizer_content(), piece_model())).collect()}
    wanted = {k: plain_alignment(t or "", bpe, pieces) if t else ([], [], "", []) for k, t, *_ in rows}
    total = Counter(pair for *_, links in wanted.values() for pair in links)
    highest = {b: max(n for (_, other), n in total.items() if other == b) for _, b in total}
    assert len(found) == len(rows)
    for k, (a, b, groups, links) in wanted.items():
        r = found[k]
        assert (r.n_a, r.n_b, r.groups, r.n_groups, r.n_links) == (len(a), len(b), groups, len(links), len(links)), rows[k]
        assert r.count_sum == sum(total[p] for p in links) and r.n_best == sum(total[p] == highest[p[1]] for p in links)
        assert (r.a, r.best) == ("kept", 7)
    assert found[4].n_a == 0 and found[0].n_a > 0


@pytest.mark.parametrize("text", [" " * 300_000 + "x", "ab" * 200_000, "many words and  gaps\n " * 5_000 + "end "])
def test_long_texts_are_cut_where_nothing_changes(monkeypatch, text):
    a, b = alignment.ByteTokenizer(tokenizer_content()), alignment.PieceTokenizer(piece_model())
    whole = [x.tolist() for x in alignment.encode_both(text, a, b)]
    assert whole[0] == a.whole.encode(" " + text, add_special_tokens=False).ids
    monkeypatch.setattr(alignment, "PART_CHARS", 50)
    assert [x.tolist() for x in alignment.encode_both(text, a, b)] == whole


def test_no_rows_and_no_tokens(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    align = lambda docs: alignment.weigh_links(alignment.align(docs, tokenizer_content(), piece_model()))
    assert [(r.n_a, r.n_groups, r.groups, r.count_sum) for r in align(docs).collect()] == [(0, 0, "", 0)] * 2
    assert align(docs.limit(0)).count() == 0
