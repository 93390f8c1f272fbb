"""Packing tokenized documents into fixed-length training sequences.

Documents are cut at the sequence length; what remains of each is packed by
minimum bin slack: the longest waiting piece opens a sequence and a subset-sum
over bitsets picks the multiset of waiting lengths that fills the rest best.
"""

from __future__ import annotations

import os
import re
import unicodedata
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare.llm.common import SPACE_CHARS, limit_arrow_batches

PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, token_ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)
_PIECES_ARROW = pa.schema([
    (name, pa.binary() if name == "token_ids" else pa.int64())
    for name in ("doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset")
])

TOKEN_BYTES = 4  # little-endian unsigned 32-bit ids

# Kinds of bytes in UTF-8 texts; OTHER has control characters and all beyond ASCII.
SPACE, LETTER, DIGIT, MARK, APOSTROPHE, OTHER, CONTROL = range(7)
AFTER_LETTER = 2  # a word begins here if the character before is a letter
NO_WORD = 3  # white space


def _kind(byte: int) -> int:
    char = chr(byte)
    if byte >= 128 or not (char.isprintable() or char in SPACE_CHARS):
        return OTHER
    if char in SPACE_CHARS:
        return SPACE
    return LETTER if char.isalpha() else DIGIT if char.isdigit() else APOSTROPHE if char == "'" else MARK


def _break(before: int, after: int) -> int:
    """Whether a word begins between two kinds of bytes."""
    if after == SPACE:
        return NO_WORD
    if before == after:
        return int(before == DIGIT)
    if SPACE in (before, after) or CONTROL in (before, after):
        return 1
    if OTHER in (before, after):
        return AFTER_LETTER if after in (MARK, APOSTROPHE, DIGIT) else 0
    return int((before, after) not in ((MARK, APOSTROPHE), (APOSTROPHE, MARK), (APOSTROPHE, LETTER)))


KINDS = bytes(map(_kind, range(256)))
SPACES = SPACE_CHARS.encode()
BREAKS = bytes(_break(*divmod(pair, 8)) for pair in range(256))
ENDS_LETTER = np.zeros(1 << 16, np.uint8)  # by the last two bytes; longer characters are left joined to what follows
for _char in map(chr, range(0x80, 0x800)):
    if unicodedata.normalize("NFC", _char).lower().isalpha():
        ENDS_LETTER[int.from_bytes(_char.encode())] = 1

WAITING_PIECES = 1024  # pieces held back per task, so that the lengths on offer stay varied
CACHED_WORDS = 300_000  # in each of two generations; idle workers hold them through later stages
WORDS_AT_ONCE = 4096  # encoding takes far more memory per word than its ids do


class WordTokenizer:
    """Token ids of whole texts, each distinct word being encoded once.

    For tokenizers that ignore case and white space, mark word ends (``</w>``)
    and never join letters, digits or marks to one another, but for an
    apostrophe and the letters behind it; control tokens hold marks and no white
    space.  :meth:`encode` then equals encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        control = [re.escape(t.content.encode()) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._control = re.compile(b"|".join(sorted(control, key=len, reverse=True))) if control else None
        self._ids: dict[bytes, bytes] = {}  # words as UTF-8, which takes less memory than text
        self._older: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text; a null text counts as empty."""
        words, bounds = self._split(pc.fill_null(texts, "").cast(pa.string()))
        words = words.dictionary_encode()
        if len(self._ids) > CACHED_WORDS:  # common words come back from the older ones, rare ones are forgotten
            self._ids, self._older = {}, self._ids
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self._ids.get, distinct))
        missing = [i for i, ids in enumerate(found) if ids is None]
        if missing:
            self._recall([distinct[i] for i in missing])
            for i in missing:
                found[i] = self._ids[distinct[i]]
        _, ends, ids = pa.array(found, pa.large_binary()).take(words.indices).buffers()
        ids = memoryview(ids or b"")
        return (bytes(ids[a:b]) for a, b in pairwise(np.frombuffer(ends, np.int64)[bounds].tolist()))

    def _split(self, texts: pa.StringArray) -> tuple[pa.BinaryArray, np.ndarray]:
        """All words in lower case as UTF-8, and where each text's words begin and end among them."""
        _, ends, raw = texts.buffers()
        ends = np.frombuffer(ends, np.int32)[texts.offset:texts.offset + len(texts) + 1]
        raw = bytes(memoryview(raw or b"")[ends[0]:ends[-1]])
        ends = ends - ends[0]
        kinds, lower = np.frombuffer(bytearray(raw.translate(KINDS)), np.uint8), bytearray(raw.lower())
        for begin, end in pairwise(ends.tolist()) if self._control else ():
            for token in self._control.finditer(raw, begin, end):
                at = slice(*token.span())
                kinds[at], lower[at] = CONTROL, token[0]
        lower = lower.translate(None, SPACES)
        before = np.roll(kinds, 1)
        before[:1] = SPACE
        begins = np.frombuffer(bytearray((before * 8 + kinds).tobytes().translate(BREAKS)), np.uint8)
        unsure = np.flatnonzero(begins == AFTER_LETTER)
        codes = np.frombuffer(raw, np.uint8)
        begins[unsure] = ENDS_LETTER[codes[unsure - 2] * np.int64(256) + codes[unsure - 1]]
        first = ends[ends < len(raw)]
        begins[first[kinds[first] != SPACE]] = 1
        bounds = np.searchsorted(np.flatnonzero(begins == 1), ends)
        begins = np.frombuffer(begins.tobytes().translate(None, bytes([NO_WORD])), bool)
        offsets = np.append(np.flatnonzero(begins), len(lower)).astype(np.int32)
        return pa.BinaryArray.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(lower)]), bounds

    def _recall(self, words: list[bytes]) -> None:
        """Take words over from the older ones, and learn the others."""
        if self._older:
            found = list(map(self._older.get, words))
            self._ids.update((word, ids) for word, ids in zip(words, found, strict=True) if ids is not None)
            words = [word for word, ids in zip(words, found, strict=True) if ids is None]
        for at in range(0, len(words), WORDS_AT_ONCE):
            self._learn(words[at:at + WORDS_AT_ONCE])

    def _learn(self, new: list[bytes]) -> None:
        """Encode words, those of letters alone as one text."""
        letters, others = [], []
        for word in new:
            (letters if word.decode().isalpha() else others).append(word)
        found = self._tokenizer.encode_batch_fast([b" ".join(letters).decode()], add_special_tokens=False)[0].ids
        ids = np.array(found, "<u4")
        ends = np.flatnonzero(self._ends_word[ids]) + 1 if found else ids
        if len(ends) == len(letters):
            raw, start = ids.tobytes(), 0
            for word, end in zip(letters, (ends * TOKEN_BYTES).tolist(), strict=True):
                self._ids[word] = raw[start:end]
                start = end
        else:  # lower case can split a few letters in two, which shifts the word ends
            others += letters
        found = self._tokenizer.encode_batch_fast([word.decode() for word in others], add_special_tokens=False)
        for word, one in zip(others, found, strict=True):
            self._ids[word] = np.array(one.ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The worker process's tokenizer; later tasks go on with the words it knows."""
    return WordTokenizer(definition)


def best_fill(lengths: dict[int, int], room: int, order: list[int] | None = None) -> dict[int, int]:
    """How many pieces of each length fill ``room`` closest without overflow.

    ``lengths`` maps a length to how many pieces have it; ``order`` has its
    keys in ascending order, for callers that keep them so.  Bit i of a bitset
    is set when some choice sums to i; the bitset before each step is kept, so
    that the choice can be traced back.  Stops at the first exact fill.
    """
    order = sorted(lengths) if order is None else order
    sums, mask, steps = 1, (1 << (room + 1)) - 1, []
    for at in range(bisect_right(order, room) - 1, -1, -1):
        length = order[at]
        left, batch = min(lengths[length], room // length), 1
        while left:
            batch = min(batch, left)
            steps.append((length, batch, sums))
            sums |= (sums << (length * batch)) & mask
            left -= batch
            batch *= 2
        if sums >> room:
            break
    total, chosen = sums.bit_length() - 1, defaultdict(int)
    for length, batch, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += batch
            total -= length * batch
    return chosen


class SequencePacker:
    """Packs the pieces of one task; every sequence lies within the task."""

    def __init__(self, capacity: int, first_sequence: int) -> None:
        self._capacity, self._next = capacity, first_sequence
        self._pieces: dict[int, list] = defaultdict(list)
        self._counts: dict[int, int] = {}
        self._lengths: list[int] = []  # those of the waiting pieces, in order
        self.waiting = 0
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        tokens = len(ids) // TOKEN_BYTES
        whole = tokens - tokens % self._capacity
        for start in range(0, whole, self._capacity):
            self._emit([(doc_id, start, ids[start * TOKEN_BYTES:(start + self._capacity) * TOKEN_BYTES], tokens)])
        if whole < tokens:
            self._wait((doc_id, whole, ids[whole * TOKEN_BYTES:], tokens))

    def pack(self, keep: int) -> None:
        """Fill sequences until at most ``keep`` pieces wait.

        What the best choice leaves open is filled by a cut from the longest
        waiting piece; only the last sequence can lack one.
        """
        while self.waiting > keep:
            longest = self._lengths[-1]
            pieces = [self._take(longest)]
            for length, n in best_fill(self._counts, self._capacity - longest, self._lengths).items():
                pieces += [self._take(length) for _ in range(n)]
            gap = self._capacity - sum(len(p[2]) for p in pieces) // TOKEN_BYTES
            if gap and self.waiting:
                first, rest = self._cut(self._take(self._lengths[-1]), gap)
                pieces.append(first)
                self._wait(rest)
                gap = 0
            if gap:
                self._finish(pieces, self._capacity - gap)
            else:
                self._emit(pieces)

    def _finish(self, pieces: list[tuple], left: int) -> None:
        """Cut the last pieces into sequences whose lengths are powers of two."""
        pieces.reverse()
        while left:
            size = 1 << (left.bit_length() - 1)
            left -= size
            sequence = []
            while size:
                piece = pieces.pop()
                if len(piece[2]) > size * TOKEN_BYTES:
                    piece, rest = self._cut(piece, size)
                    pieces.append(rest)
                sequence.append(piece)
                size -= len(piece[2]) // TOKEN_BYTES
            self._emit(sequence)

    @staticmethod
    def _cut(piece: tuple, at: int) -> tuple[tuple, tuple]:
        doc_id, start, ids, tokens = piece
        return (doc_id, start, ids[:at * TOKEN_BYTES], tokens), (doc_id, start + at, ids[at * TOKEN_BYTES:], tokens)

    def _wait(self, piece: tuple) -> None:
        length = len(piece[2]) // TOKEN_BYTES
        found = self._pieces[length]
        if not found:
            insort(self._lengths, length)
        found.append(piece)
        self._counts[length] = len(found)
        self.waiting += 1

    def _take(self, length: int) -> tuple:
        found = self._pieces[length]
        piece = found.pop()
        self._counts[length] = len(found)
        if not found:
            del self._pieces[length], self._counts[length], self._lengths[bisect_left(self._lengths, length)]
        self.waiting -= 1
        return piece

    def _emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, tokens in pieces:
            length = len(ids) // TOKEN_BYTES
            self.rows.append((doc_id, start, length, ids, tokens, self._next, offset))
            offset += length
        self._next += 1


def pack_documents(
    docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text",
    capacity: int = 4096, end_id: int = 2,
) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    One row per piece: its document, the document's tokens before it, its own
    ids (little-endian unsigned 32-bit), the document's token count, and its
    sequence and place there.  Each document ends with ``end_id``.  Only a
    task's last sequences are shorter than ``capacity``; their lengths are
    powers of two, so none needs padding.

    A null text counts as empty and still gives its end token; a null or
    repeated id is packed like any other.  Every task packs what it reads, so
    nothing is shuffled, and a repeated task gives the same sequences.
    """
    limit_arrow_batches(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = word_tokenizer(definition), np.array([end_id], "<u4").tobytes()
        packer = SequencePacker(capacity, TaskContext.get().partitionId() << 36)

        def rows() -> pa.RecordBatch:
            columns = zip(*packer.rows, strict=True)
            packer.rows = []
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, _PIECES_ARROW, strict=True)], schema=_PIECES_ARROW)

        for batch in batches:
            keys, texts = batch.columns
            for key, ids in zip(keys.to_pylist(), tokenizer.encode(texts), strict=True):
                packer.add(key, ids + end)
            if packer.waiting >= 2 * WAITING_PIECES:
                packer.pack(WAITING_PIECES)
            if packer.rows:
                yield rows()
        packer.pack(0)
        if packer.rows:
            yield rows()
        pa.default_memory_pool().release_unused()  # the worker process serves later stages too

    return docs.select(F.col(doc_id).cast("bigint"), F.col(text).cast("string")).mapInArrow(packed, PIECES_SCHEMA)
