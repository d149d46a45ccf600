"""Token alignment against a plain walk over both tokenizers' tokens."""

import hashlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from marketweave.llm import token_alignment
from marketweave.llm.bpe import _byte_letters
from marketweave.llm.queries import tokenizer_path

BYTES, PIECES = tokenizer_path(), tokenizer_path("piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, block string, radix int, key string, `a.b` int"


def made_up_texts():
    return [None, "", " ", "a", "The tokens of a text", "The tokens of a text", "double  blanks \n\t and lines\n\n", "▁ reads as a space",
            "Übung macht den Meister \U0001d518 日本語", "a <|endoftext|> inside </s> <0x41>", "\x00 odd \x85 signs 　", "x" * 3000,
            " " * 1_000_000 + "end", "the same words again and again " * 400]


def walk(text, a, b, letters):
    """Links of one text in order, and its groups."""
    ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    words = ([bytes(letters[c] for c in a.id_to_token(i)) for i in ids[0]],
             [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]])
    if not text or any(b"".join(w) != b" " + text.encode() for w in words):
        return None
    ends = [np.cumsum(list(map(len, w))).tolist() for w in words]
    at, links, groups, open_group = [0, 0], [], [], ([], [])
    while at[0] < len(ids[0]):
        links.append((ids[0][at[0]], ids[1][at[1]]))
        reached = [ends[side][at[side]] for side in (0, 1)]
        for side in (0, 1):
            if reached[side] == min(reached):
                open_group[side].append(str(ids[side][at[side]]))
                at[side] += 1
        if reached[0] == reached[1]:
            groups.append("|".join(map(",".join, open_group)))
            open_group = ([], [])
    return len(ids[0]), len(ids[1]), links, groups


@pytest.mark.parametrize("block_links, slice_bytes", [(2_000_000, 32 << 20), (2_000, 8)])
def test_alignment_equals_a_walk(spark, monkeypatch, block_links, slice_bytes):
    monkeypatch.setattr(token_alignment, "BLOCK_LINKS", block_links)
    monkeypatch.setattr(token_alignment, "SLICE_BYTES", slice_bytes)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1, None, 2) for i, t in enumerate(texts)] + [(4, texts[4], "", 0, "", 0)], SCHEMA)
    found = sorted(token_alignment.align_tokens(docs.coalesce(2), BYTES, PIECES).collect())
    a = Tokenizer.from_file(BYTES.removeprefix("file://"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=PIECES.removeprefix("file://"))
    letters = _byte_letters()
    walked = [(i, walk(t or "", a, b, letters)) for i, t in [*enumerate(texts), (4, texts[4])]]
    counts = Counter(pair for _, w in walked if w for pair in set(w[2]))
    highest = Counter()
    for (left, _), count in counts.items():
        highest[left] = max(highest[left], count)
    expected = sorted((i, 0, 0, 0, 0, 0, 0, "") if w is None else (
        i, w[0], w[1], len(w[3]), len(w[2]), sum(counts[p] == highest[p[0]] for p in w[2]), sum(counts[p] for p in w[2]),
        hashlib.sha256(";".join(w[3]).encode()).hexdigest()) for i, w in walked)
    assert [tuple(r) for r in found] == expected


def test_texts_without_tokens(spark):
    docs = spark.createDataFrame([(1, None), (None, "")], "doc_id long, text string")
    assert {tuple(r)[1:] for r in token_alignment.align_tokens(docs, BYTES, PIECES).collect()} == {(0, 0, 0, 0, 0, 0, "")}
    assert token_alignment.align_tokens(docs.limit(0), BYTES, PIECES).count() == 0


def test_heads_merge_in_several_rounds():
    rng = np.random.default_rng(5)
    total, heads = Counter(), []
    for _ in range(9):
        pairs = np.unique(rng.integers(0, 1 << 40, 300) & ~((1 << 32) - 1))
        total.update(dict.fromkeys(pairs.tolist(), 3))
        heads.append(token_alignment.pack(np.diff(pairs, prepend=0), np.full(len(pairs), 3)))
    steps, counts = token_alignment.unpack(token_alignment.merge_heads(heads, fan_in=2), 2)
    assert dict(zip(np.cumsum(steps).tolist(), counts.tolist())) == total
