"""Sequence packing: full sequences whatever the lengths, and control tokens in texts."""

from __future__ import annotations

import os

import numpy as np
import pytest

from skyfare.llm import packing
from skyfare.llm.packing import SequencePacker, WordTokenizer


def test_equal_lengths_leave_no_padding():
    packer = SequencePacker(4096, 0)
    for i in range(10_000):
        packer.add(i, np.full(2100, i, "<u4").tobytes())
        if packer.waiting >= 4096:
            packer.pack(2048)
    packer.pack(0)
    sizes, tokens = {}, {}
    for doc_id, start, length, ids, total, sequence, offset in packer.rows:
        assert offset == sizes.get(sequence, 0) and start <= total - length
        sizes[sequence] = offset + length
        tokens[doc_id] = tokens.get(doc_id, 0) + length
    assert set(tokens.values()) == {2100} and len(tokens) == 10_000
    short = [n for n in sizes.values() if n < 4096]
    assert len(short) < 12 and all(n & (n - 1) == 0 for n in short)


@pytest.mark.parametrize("cached", [3, 400_000])
def test_words_equal_encoding_whole_texts(monkeypatch, cached):
    import pyarrow as pa

    monkeypatch.setattr(packing, "CACHED_WORDS", cached)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        own = WordTokenizer(f.read())
    texts = ["Hello <|ENDOFTEXT|> World", "a <|endoftext|> b", "Plain words here.", "words here, <|EndOfText|>again", "Hello World words", None]
    for _ in range(2):
        found = [np.frombuffer(ids, "<u4").tolist() for x in texts for ids in own.encode(pa.array([x], pa.string()))]
        assert found == [own._tokenizer.encode(x or "", add_special_tokens=False).ids for x in texts]


def test_many_new_words_are_encoded_in_small_groups():
    import pyarrow as pa

    class Recorder:
        def __init__(self, tokenizer):
            self.tokenizer, self.most = tokenizer, 0

        def encode_batch_fast(self, texts, **options):
            self.most = max(self.most, sum(len(x.split()) for x in texts))
            return self.tokenizer.encode_batch_fast(texts, **options)

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        own = WordTokenizer(f.read())
    recorder = own._tokenizer = Recorder(own._tokenizer)
    letters = "abcdefghijklmnopqrstuvwxyz"
    text = " ".join(a + b + c + mark for a in letters for b in letters for c in letters for mark in ("", "7"))
    found = [np.frombuffer(ids, "<u4").tolist() for ids in own.encode(pa.array([text]))]
    assert found == [recorder.tokenizer.encode(text, add_special_tokens=False).ids]
    assert 0 < recorder.most <= 4096


@pytest.fixture(scope="module")
def definition() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def test_words_are_encoded_once_whatever_marks_surround_them(definition):
    import pyarrow as pa

    own, learned = WordTokenizer(definition), []
    learn = own._learn
    own._learn = lambda new: (learned.extend(new), learn(new))
    own_words = [a + b + c for a in "bcdfg" for b in "aeiou" for c in "klmnp"]
    list(own.encode(pa.array([" ".join(own_words) + " , . ! ( ) 7 's"])))
    learned.clear()
    texts = [f"{x}, ({x}) {x.title()}. {x}! {x}7 {x}'s" for x in own_words]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in own.encode(pa.array(texts))]
    assert found == [own._tokenizer.encode(x, add_special_tokens=False).ids for x in texts]
    assert not learned


def test_odd_characters_and_text_ends_equal_encoding_whole_texts(definition):
    import random

    import pyarrow as pa

    # Made up for the test: characters that join, split or change case, and halves of control tokens.
    parts = ["a", "B", "s", "'", "'s", "'T", "!", "-", "_", "=", "1", "23", " ", "\n", "\t", "\r", "\0", "\x1f", "\x85", "\xa0",
             "\u00e9", "\u00d7", "\u00bd", "\u0130", "\u0301", "\u0338", "\u0307", "\u20e3", "\u201c", "\u3002", "\u4e2d",
             "\u03a3", "\u0416", "\u05d0", "\u0663", "\u037e", "\u0149", "\u212a", "\U0001f600",
             "<|endoftext|>", "<|ENDOFTEXT|>", "<|endof", "text|>"]
    draw = random.Random(7)
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(20_000)]
    own = WordTokenizer(definition)
    found = [np.frombuffer(ids, "<u4").tolist() for ids in own.encode(pa.array(["x", *texts])[1:])]
    assert found == [x.ids for x in own._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
