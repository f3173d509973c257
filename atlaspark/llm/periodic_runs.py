"""Runs of words that repeat with a short or long period, such as a line copied many times in a row.

A run is a stretch of words that repeats at least ``LEAST_REPEATS`` times with
its smallest period and cannot be led on to either side.  Short periods are
found by comparing each word with the one that many places later.  Longer ones
are searched by scale, from one power of two to the next: every window of word
groups marks its least group by hash.  Inside a run the same groups are marked
again one period later, and groups as long as the period occur only once in it,
so equal marks next to each other are one period apart.  Each such pair is then
led on in both directions by comparing words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atlaspark.llm.words import mix, plain_text, slices

LEAST_WORDS = 6
LEAST_REPEATS = 4
DIRECT_PERIODS = 8
PIECE_BYTES = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_BASE = np.uint64(0x9E3779B97F4A7C15)
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


class Run(NamedTuple):
    """``length`` words from ``start`` on that repeat every ``period`` words."""

    start: int
    length: int
    period: int


def word_lists(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, in lists of about a megabyte."""
    at = 0
    while at < len(text):
        cut = _SPACE.search(text, at + PIECE_BYTES) if len(text) - at > PIECE_BYTES else None
        end = cut.start() if cut else len(text)
        yield text[at:end].split()
        at = end


def number_words(texts: list[bytes]) -> list[np.ndarray]:
    """For each text its words as numbers, equal for equal words of all texts."""
    numbers: dict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    return [np.concatenate([np.zeros(0, np.int32), *(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
                                                     for words in word_lists(text))]) for text in texts]


def agreement(words: np.ndarray, at: int, lag: int) -> int:
    """How many words in a row, from ``at`` on, equal those ``lag`` places later."""
    total, size = 0, 64
    while True:
        later = words[at + total + lag : at + total + lag + size]
        differ = np.flatnonzero(words[at + total : at + total + len(later)] != later)
        if len(differ):
            return total + int(differ[0])
        total += len(later)
        if len(later) < size:
            return total
        size *= 2


def has_smaller_period(words: np.ndarray, start: int, period: int) -> bool:
    """Whether one period of a run is itself a repetition."""
    rest, factor = period, 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor == 0:
            part = period // factor
            if (words[start : start + period - part] == words[start + part : start + period]).all():
                return True
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return False


def marked(values: np.ndarray, width: int) -> np.ndarray:
    """Places that hold the least value of some window; ``width`` is a power of two."""
    least, step = values, 1
    while step < width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    most = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    step = 1
    while step < width:
        most = np.maximum(most[:-step], most[step:])
        step *= 2
    return np.flatnonzero(most == values)


def seeds(groups: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Places and lags of equal marks next to each other that are from half a group to a group apart, by lag."""
    places = marked(groups, size // 2)
    order = places[np.argsort(groups[places], kind="stable")]
    lags = np.diff(order)
    near = np.flatnonzero((groups[order[1:]] == groups[order[:-1]]) & (lags > size // 2) & (lags <= size))
    near = near[np.lexsort((order[near], lags[near]))]
    yield from zip(order[near].tolist(), lags[near].tolist())


def search(words: np.ndarray, sizes: np.ndarray) -> list[Run]:
    """All runs of texts that lie one after another, longest first, each followed by a number of its own."""
    found = []

    def add(start: int, end: int, lag: int) -> None:
        if end - start >= max(LEAST_WORDS, LEAST_REPEATS * lag) and not has_smaller_period(words, start, lag):
            found.append(Run(start, end - start, lag))

    for lag in range(1, min(DIRECT_PERIODS, len(words) - 1) + 1):
        edges = np.flatnonzero(np.diff(np.concatenate(([False], words[:-lag] == words[lag:], [False]))))
        long = edges[1::2] - edges[::2] >= max(LEAST_WORDS, LEAST_REPEATS * lag) - lag
        for start, end in zip(edges[::2][long].tolist(), edges[1::2][long].tolist()):
            add(start, end + lag, lag)
    ends = np.cumsum(sizes + 1)
    backwards = words[::-1]
    groups, size = mix(words.astype(np.uint64) + _BASE), 1
    while True:
        if size > DIRECT_PERIODS:
            texts = np.searchsorted(-sizes, -LEAST_REPEATS * (size // 2 + 1), side="right")
            if not texts:
                return found
            groups = groups[: ends[texts - 1] - size]
            lag, end = 0, 0
            for place, step in seeds(groups, size):
                if step != lag:
                    lag, end = step, 0
                if place >= end:
                    start = place - agreement(backwards, len(words) - place - lag, lag)
                    end = place + agreement(words, place, lag)
                    add(start, end + lag, lag)
        elif len(groups) <= size:
            return found
        groups = mix(groups[:-size] * _BASE + groups[size:])
        size *= 2


def find_runs(texts: list[bytes]) -> list[tuple[list[Run], np.ndarray]]:
    """For each text its runs, by start and period, and which of its words are no repetition of earlier ones."""
    numbers = number_words(texts)
    sizes = np.array([len(n) for n in numbers], np.int64)
    order = np.argsort(-sizes, kind="stable")
    joined = np.concatenate([part for i in order for part in (numbers[i], np.array([-1 - i], np.int32))])
    first = np.cumsum(sizes[order] + 1) - sizes[order] - 1
    out: list = [None] * len(texts)
    runs = sorted(search(joined, sizes[order]), key=lambda r: (r.start, r.period))
    bounds = np.searchsorted([r.start for r in runs], np.append(first, len(joined)))
    for i, begin, lo, hi in zip(order.tolist(), first.tolist(), bounds[:-1].tolist(), bounds[1:].tolist()):
        change = np.zeros(len(numbers[i]) + 1, np.int32)
        own = [Run(r.start - begin, r.length, r.period) for r in runs[lo:hi]]
        for r in own:
            change[r.start + r.period] += 1
            change[r.start + r.length] -= 1
        out[i] = own, np.cumsum(change[:-1]) == 0
    return out


def keep_words(text: bytes, kept: np.ndarray) -> bytes:
    """The kept words of a text with one space between them."""
    out, at = [], 0
    for words in word_lists(text):
        out.append(b" ".join(compress(words, kept[at : at + len(words)].tolist())))
        at += len(words)
    return b" ".join(filter(None, out))


def _collapse(column: pa.Array) -> pa.Array:
    runs, texts = [], []
    for _, part in slices(plain_text(column)):
        bodies = part.cast(pa.large_binary()).to_pylist()
        for body, (found, kept) in zip(bodies, find_runs(bodies)):
            runs.append([r._asdict() for r in found])
            texts.append(keep_words(body, kept).decode())
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in Run._fields]))
    return pa.StructArray.from_arrays([pa.array(runs, kind), pa.array(texts, pa.string())], ["runs", "collapsed"])


def collapse_runs(text: Column) -> Column:
    """Struct of ``runs`` and ``collapsed``: a text's runs, and the text with one period left of each.

    Words are separated by space and tab to carriage return, and compared as they
    are written.  A text without runs keeps all its words, with one space between
    them; null counts as empty and gives no runs and the empty text.
    """
    return F.arrow_udf(_collapse, f"runs {RUNS}, collapsed string")(F.coalesce(text, F.lit("")))


def strongest(runs: Column) -> Column:
    """The run with the most repeats, by exact comparison; of equal ones the first in the array; null if none."""
    def stronger(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(more, run).otherwise(best)

    return F.aggregate(runs, F.get(runs, F.lit(0)), stronger)


def run_lengths(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with columns ``runs`` and ``collapsed`` in place of ``text`` and any others of these names."""
    found = docs.select(F.struct("*").alias("row"), collapse_runs(F.col(text)).alias("found"))
    others = [F.col("row")[c].alias(c) for c in docs.columns if c not in (text, "runs", "collapsed")]
    return found.select(*others, "found.runs", "found.collapsed")
