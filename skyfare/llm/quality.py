"""Line-first quality rules for documents.

Every line of a text is judged by itself: lines that look like punctuation
debris, navigation or boilerplate are removed.  A document is then rejected
when too much of its text is gone, or when the document as a whole is too
short or repeats itself.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.udf import UserDefinedFunction

from skyfare.llm.common import SPACE_CHARS, limit_arrow_batches

TEXTS_AT_ONCE = 1024
SYMBOLS = "#*$%&|<>"

# Characters that may close a finished line of prose.
LINE_ENDINGS = ".!?:;,…。！？\"'”’»)]"

# Phrases (lower case) of lines that belong to a page, not to its text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "terms of use",
    "terms of service",
    "accept cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "share on facebook",
    "share on twitter",
    "click here to",
    "lorem ipsum",
)
_BOILERPLATE = re.compile("|".join(map(re.escape, BOILERPLATE_PHRASES)))

# Two or more separators between few words make a menu or breadcrumb line.
_SEPARATOR = re.compile(r"\s[|»›>•·](?=\s)")
_MARK_RUN = re.compile(r"[!?#*%&$~=_+-]{2}")


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules; the defaults suit running prose."""

    min_words: int = 10
    max_repeat_percent: int = 20
    window: int = 5
    max_symbol_percent: int = 10
    max_mark_run_percent: int = 30
    max_open_words: int = 3
    max_separator_percent: int = 5
    max_boilerplate_percent: int = 5
    min_kept_percent: int = 50


QUALITY_SCHEMA = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("word_chars", T.LongType()),
    T.StructField("n_symbols", T.LongType()),
    T.StructField("n_dup_lines", T.LongType()),
    T.StructField("n_repeat_words", T.LongType()),
    T.StructField("base_failed", T.BooleanType()),
    T.StructField("n_lines_removed", T.LongType()),
    T.StructField("kept", T.BooleanType()),
    T.StructField("clean_text", T.StringType()),
])


def line_fault(line: str, rules: QualityRules) -> str | None:
    """The rule that a line with at least one word breaks, or None.

    Separators and boilerplate phrases are weighed against the line's words:
    a long paragraph may mention the terms of use.
    """
    words = line.split()
    solid = sum(map(len, words))
    symbols = sum(map(line.count, SYMBOLS))
    if 100 * symbols > rules.max_symbol_percent * solid:
        return "punctuation"
    if 100 * len(_MARK_RUN.findall(line)) > rules.max_mark_run_percent * len(words):
        return "punctuation"
    if len(words) <= rules.max_open_words and line.rstrip()[-1:] not in LINE_ENDINGS:
        return "punctuation"
    separators = len(_SEPARATOR.findall(line))
    if separators > 1 and 100 * separators > rules.max_separator_percent * len(words):
        return "navigation"
    phrases = _BOILERPLATE.findall(line.lower())
    if 100 * sum(len(x.split()) for x in phrases) > rules.max_boilerplate_percent * len(words):
        return "boilerplate"
    return None


def repeated_window_words(words: list, window: int) -> int:
    """Words covered by windows of ``window`` words that occur twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    ids: defaultdict = defaultdict(count().__next__)
    codes = np.fromiter((ids[w] for w in words), np.int64, len(words))
    keys, size = codes[:n], len(ids)
    for i in range(1, window):
        if keys.size and size * len(ids) >= 1 << 62:  # rank anew before the numbers overflow
            uniques, keys = np.unique(keys, return_inverse=True)
            size = len(uniques)
        keys = keys * len(ids) + codes[i:i + n]
        size *= len(ids)
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not twice.size:
        return 0
    starts = np.flatnonzero(np.isin(keys, twice))
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def judge(text: str, rules: QualityRules) -> tuple:
    """One value per field of :data:`QUALITY_SCHEMA`, for one text."""
    words = text.encode("utf-8", "surrogatepass").split()
    repeats = repeated_window_words(words, rules.window)
    lines = text.split("\n")
    solid = [x for x in lines if x.strip(SPACE_CHARS)]
    failed = len(words) < rules.min_words or 100 * repeats > rules.max_repeat_percent * len(words)
    kept = [x for x in lines if not x.strip() or line_fault(x, rules) is None]
    clean = text if len(kept) == len(lines) else "\n".join(kept)
    enough = 100 * len(clean.strip()) >= rules.min_kept_percent * len(text.strip())
    return (
        len(words),
        len(text) - sum(map(text.count, SPACE_CHARS)),
        sum(map(text.count, SYMBOLS)),
        len(solid) - len(set(solid)),
        repeats,
        failed,
        len(lines) - len(kept),
        not failed and enough and bool(clean.strip()),
        clean,
    )


def quality_of(text: Column, rules: QualityRules = QualityRules()) -> Column:
    """Struct of :data:`QUALITY_SCHEMA` for each text; a null text counts as empty.

    Whole texts are judged, whatever their length.  Empty texts have no words
    and so fail the shortest-length rule.
    """
    return _judge_of(rules)(text)


def _judge_of(rules: QualityRules) -> UserDefinedFunction:
    """The function behind :func:`quality_of`."""
    kind = pa.struct([
        (f.name, {"bigint": pa.int64(), "boolean": pa.bool_()}.get(f.dataType.simpleString(), pa.string()))
        for f in QUALITY_SCHEMA
    ])

    @F.arrow_udf(QUALITY_SCHEMA)
    def judged(texts: pa.Array) -> pa.Array:
        parts = []
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            columns = zip(*(judge(x.as_py() or "", rules) for x in texts.slice(at, TEXTS_AT_ONCE)), strict=True)
            parts.append(pa.StructArray.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, kind, strict=True)], fields=list(kind)))
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return judged


def clean_documents(docs: DataFrame, text: str = "text", rules: QualityRules = QualityRules()) -> DataFrame:
    """Keep the documents that pass, with their failing lines removed.

    Columns and their order stay as they are.  Repeated rows are judged alike,
    and nulls in other columns have no influence.  An empty table stays empty.
    """
    limit_arrow_batches(docs.sparkSession)
    verdict = "_quality" + "_" * max(map(len, docs.columns))  # longer than any column, so it clashes with none
    judge_once = _judge_of(rules).asNondeterministic()  # else the filter would judge every text a second time
    judged = docs.withColumn(verdict, judge_once(F.col(text))).filter(F.col(f"{verdict}.kept"))
    return judged.withColumn(text, F.col(f"{verdict}.clean_text")).drop(verdict)
