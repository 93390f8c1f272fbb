"""Repairing the turn structure of chat conversations by the cheapest edits.

A sound conversation is empty, or has an optional system turn and then user and
assistant turns by turns.  Each turn is one symbol, made of its role and its
fault.  Pairs of symbols that are frequent over all conversations become rules,
round after round, so that most conversations shrink to a few symbols.  For
each rule a small matrix says what the cheapest edits from one state of the
conversation to another cost and which they are.  It is the min-plus product of
the matrices of the rule's two symbols, worked out once and then shared by all
conversations.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare.llm.common import SPACE_CHARS, limit_arrow_batches, written

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3  # costs; keeping a turn costs nothing
ROUNDS = 8
RULES_PER_ROUND = 32  # rules only save time, so their number has no influence on the result
_FIRST_RULE = 0xE000  # rules are written as private characters

# What a conversation has so far: nothing, a system turn, or a last turn by the user or the assistant.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
# Inserted turns that lead from one state to another.
INSERTS = {(s, s): 0 for s in STATES} | {
    (EMPTY, USER): 1, (EMPTY, ASSISTANT): 2, (SYSTEM, USER): 1, (SYSTEM, ASSISTANT): 2, (USER, ASSISTANT): 1, (ASSISTANT, USER): 1}
# Inserted turns that end a conversation.
ENDINGS = (0, 2, 1, 0)

# A rope is a text or a pair of ropes; rules share those of their symbols.
Rope = str | tuple
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def flat(rope: Rope) -> str:
    """The text of a rope."""
    return rope if isinstance(rope, str) else flat(rope[0]) + flat(rope[1])


def _cheaper(a: tuple[int, Rope], b: tuple[int, Rope] | None) -> bool:
    """Whether edits cost less, or as much and come first in the order of their initials."""
    return b is None or a[0] < b[0] or a[0] == b[0] and flat(a[1]) < flat(b[1])


def _then(state: int, initial: str) -> int | None:
    """The state after a turn, or None if the turn can't follow."""
    if initial == "s":
        return SYSTEM if state == EMPTY else None
    if initial == "a":
        return ASSISTANT if state == USER else None
    return USER if initial == "u" and state != USER else None


def turn_matrix(symbol: str) -> Matrix:
    """Edits of one turn, with the turns inserted before it.

    ``s``, ``u``, ``a`` and ``o`` (any other role) are sound turns, capitals
    truncated ones, and ``x`` is one that must go.
    """
    extra, best = TRUNCATED * symbol.isupper(), {}
    for (start, state), inserted in INSERTS.items():
        edits = [(state, DELETE, "D")]
        if symbol != "x":
            edits += [(_then(state, symbol.lower()), extra, "K"), (ASSISTANT if state == USER else USER, REROLE + extra, "R")]
        for end, cost, letter in edits:
            found = (inserted * INSERT + cost, "I" * inserted + letter)
            if end is not None and _cheaper(found, best.get((start, end))):
                best[start, end] = found
    return best


def product(first: Matrix, second: Matrix) -> Matrix:
    """The cheapest edits through both, for each start and end.

    All edits of a stretch end with those of a turn, never with an insertion, so
    none is the beginning of another and ties can be settled part by part.
    """
    best: Matrix = {}
    for (start, middle), (cost, edits) in first.items():
        for end in STATES:
            if rest := second.get((middle, end)):
                found = (cost + rest[0], (edits, rest[1]))
                if _cheaper(found, best.get((start, end))):
                    best[start, end] = found
    return best


@dataclass(frozen=True)
class Grammar:
    """Pairs of symbols, each written as one private character, in the order they were found."""

    pairs: tuple[str, ...] = ()

    def compress(self, sequence: str) -> str:
        for i, pair in enumerate(self.pairs):
            if len(sequence) < 2:
                break
            sequence = sequence.replace(pair, chr(_FIRST_RULE + i))
        return sequence

    def matrices(self) -> dict[str, Matrix]:
        """One matrix for each symbol and rule, from the bottom up."""
        found = {symbol: turn_matrix(symbol) for symbol in "suaoSUAOx"}
        for i, (a, b) in enumerate(self.pairs):
            found[chr(_FIRST_RULE + i)] = product(found[a], found[b])
        return found


def learn_grammar(sequences: DataFrame) -> Grammar:
    """The pairs that are most frequent over all sequences, round after round.

    Each round's pairs are counted in the sequences as compressed so far; a
    task sends each different pair once.
    """
    grammar = Grammar()
    for _ in range(ROUNDS):

        def pairs(batches: Iterator[pa.RecordBatch], grammar: Grammar = grammar) -> Iterator[pa.RecordBatch]:
            counts: Counter[str] = Counter()
            for batch in batches:
                for sequence in batch.column(0).to_pylist():
                    short = grammar.compress(sequence)
                    counts.update(map(str.__add__, short, short[1:]))
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], ["pair", "n"])

        counted = sequences.mapInArrow(pairs, "pair string, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
        new = counted.filter("n > 1").orderBy(F.desc("n"), "pair").limit(RULES_PER_ROUND).collect()
        if not new:
            break
        grammar = Grammar((*grammar.pairs, *(r.pair for r in new)))
    return grammar


def cheapest_edits(symbols: str, matrices: dict[str, Matrix]) -> tuple[int, str]:
    """Cost and initials of the cheapest edits: Keep, Rerole, Delete and Insert.

    The costs from each symbol to the end are summed up backwards; then the
    edits are read off forwards, the first in order among equals.
    """
    ahead = [[n * INSERT for n in ENDINGS]]
    for symbol in reversed(symbols):
        rest, costs = ahead[-1], [None] * len(STATES)
        for (start, end), (cost, _) in matrices[symbol].items():
            if costs[start] is None or cost + rest[end] < costs[start]:
                costs[start] = cost + rest[end]
        ahead.append(costs)
    total, state, edits = ahead.pop()[EMPTY], EMPTY, []
    left = total
    for symbol in symbols:
        rest = ahead.pop()
        text, state, cost = min(
            (flat(rope), end, cost) for (start, end), (cost, rope) in matrices[symbol].items() if start == state and cost + rest[end] == left)
        edits.append(text)
        left -= cost
    return total, "".join(edits) + "I" * ENDINGS[state]


def inspect(turns: list[dict]) -> tuple[int, int, int, int, int, str]:
    """Missing turn numbers, blank, duplicate and truncated turns, wrong successions, and the symbols."""
    numbers = {t["turn"] for t in turns} - {None}
    faults, seen, symbols, initials = Counter(), set(), [], []
    for turn in turns:
        role, text = turn["role"] or "", turn["text"] or ""
        initials.append(role[:1])
        solid = text.strip(SPACE_CHARS)
        fault = ("blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else None)
        seen.add((role, text))
        faults[fault] += 1
        symbol = role[:1] if role[:1] and role[0] in "sua" else "o"
        symbols.append("x" if fault in ("blank", "duplicate") else symbol.upper() if fault else symbol)
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, "".join(symbols)


def apply_edits(turns: list[dict], edits: str) -> list[dict]:
    """The turns after the edits, each with ``role`` and ``text``."""
    source, done, state = iter(turns), [], EMPTY
    for edit in edits:
        turn = {"text": ""} if edit == "I" else next(source)
        if edit != "D":
            role = turn["role"] if edit == "K" else "assistant" if state == USER else "user"
            state = _then(state, role[0])
            done.append({"role": role, "text": turn["text"] or ""})
    return done


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Inspect every conversation and mend its turns by the cheapest edits.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    have no influence.  One row per conversation: ``conv_id``; ``gaps``, turn
    numbers missing between its first and last; ``blank``, ``duplicate`` and
    ``truncated`` turns, each counted under its first fault; ``illegal``
    successions of roles; ``cost`` and ``audit``, the initials of the edits in
    order (Keep, Rerole, Delete, Insert); ``repaired``, the turns after them.

    Blank and duplicate turns are always deleted.  Turns go by number, those
    without one first, and equal numbers by role and text.  A null role or text
    counts as empty.  A turn without ``conv_id`` is a conversation of its own.
    A conversation is mended as a whole, so its turns meet in one task.
    """
    spark = turns.sparkSession
    limit_arrow_batches(spark)
    own = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id())
    whole = turns.select("conv_id", own.alias("lone"), F.struct("turn", "role", "text").alias("row")).groupBy("conv_id", "lone").agg(
        F.sort_array(F.collect_list("row")).alias("turns"))
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal")

    @F.arrow_udf(", ".join(f"{c} bigint" for c in counts) + ", symbols string")
    def inspected(rows: pa.Array) -> pa.Array:
        kind = pa.struct([*((c, pa.int64()) for c in counts), ("symbols", pa.string())])
        return pa.array([dict(zip((*counts, "symbols"), inspect(x.as_py()), strict=True)) for x in rows], kind)

    found = written(whole.select("conv_id", "turns", inspected("turns").alias("found")), "inspected")
    grammar = learn_grammar(found.select("found.symbols"))
    matrices = grammar.matrices()

    @F.arrow_udf("cost bigint, audit string, repaired array<struct<role:string,text:string>>")
    def mended(rows: pa.Array, symbols: pa.Array) -> pa.Array:
        known: dict[str, tuple[int, str]] = {}
        done = []
        for turns, sequence in zip(rows, symbols.to_pylist(), strict=True):
            if sequence not in known:
                known[sequence] = cheapest_edits(grammar.compress(sequence), matrices)
            cost, audit = known[sequence]
            done.append({"cost": cost, "audit": audit, "repaired": apply_edits(turns.as_py(), audit)})
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        return pa.array(done, pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("repaired", pa.list_(turn))]))

    return found.withColumn("mended", mended("turns", "found.symbols")).select("conv_id", *(f"found.{c}" for c in counts), "mended.*")
