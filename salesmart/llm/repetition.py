"""Runs of repeated words: stretches in which the same few words come again and again.

For each period q, places 3q apart are compared with those q further on. How far two places
agree, forwards and backwards, gives the whole stretch around them, and a run of four periods
can't slip through that grid. Agreement is found by comparing a few words until both places
reach positions of a difference cover. Only the suffixes at these positions are sorted; the
least common length between neighbours in that order answers the rest of the question.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.arrow_rows import values, with_columns

PERIODS = 4  # a run has at least so many periods
SHORTEST = 6  # and words
COVER, MODULUS = (0, 1, 3, 8, 12, 18), 31  # every distance modulo 31 lies between two of these
GRID_WORDS = 1 << 15  # texts up to this size share one stored grid
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


@lru_cache(1)
def _waits() -> np.ndarray:
    """For a place and a distance modulo MODULUS: words until both places are in the cover."""
    inside = np.isin(np.arange(MODULUS), COVER)
    at, away, wait = np.ogrid[:MODULUS, :MODULUS, :MODULUS]
    return (inside[(at + wait) % MODULUS] & inside[(at + away + wait) % MODULUS]).argmax(axis=2)


class SampledSuffixes:
    """The suffixes at the positions of the difference cover, sorted."""

    def __init__(self, text: np.ndarray):
        n = len(text)
        at = np.flatnonzero(np.isin(np.arange(n) % MODULUS, COVER))
        place = np.full(n + MODULUS, len(at))
        place[at] = np.arange(len(at))
        padded = np.concatenate([text + 1, np.zeros(MODULUS, text.dtype)]).astype(">u4")
        blocks = np.lib.stride_tricks.sliding_window_view(padded, MODULUS)[at]
        ranks = [_ranked(np.ascontiguousarray(blocks).view(f"V{4 * MODULUS}").ravel())]
        step = MODULUS
        while step < n and ranks[-1].max(initial=0) < len(at) - 1:
            behind = np.append(ranks[-1] + 1, 0)[place[np.minimum(at + step, n)]]
            ranks.append(_ranked(ranks[-1] * (len(at) + 1) + behind))
            step *= 2
        order = np.argsort(ranks[-1], kind="stable")
        self._rank = np.append(np.argsort(order), 0)[place]
        self._least = [_common(text, at[order[:-1]], at[order[1:]], ranks, place)]
        while len(self._least[-1]) > 1 << (len(self._least) - 1):
            half = 1 << (len(self._least) - 1)
            self._least.append(np.minimum(self._least[-1][:-half], self._least[-1][half:]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The length of the common beginning of the suffixes at different positions a and b."""
        a, b = self._rank[a], self._rank[b]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        result = np.empty(len(a), np.int64)
        for k in np.unique(level):
            some = level == k
            result[some] = np.minimum(self._least[k][low[some]], self._least[k][high[some] - (1 << int(k))])
        return result


def _ranked(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].astype(np.int64)


def _common(text: np.ndarray, a: np.ndarray, b: np.ndarray, ranks: list[np.ndarray], place: np.ndarray) -> np.ndarray:
    """Common lengths of pairs of sampled suffixes, from ranks of ever shorter pieces."""
    n, start = len(text), a
    for k in range(len(ranks) - 1, -1, -1):
        rank = np.append(ranks[k], -1)
        inside = np.maximum(a, b) < n
        same = inside & (rank[place[np.minimum(a, n)]] == rank[place[np.minimum(b, n)]])
        a, b = (x + np.where(same, MODULUS << k, 0) for x in (a, b))
    return a - start + _agreeing(text, a, b, np.full(len(a), MODULUS))


def _agreeing(text: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many words behind a and b are equal, up to ``most``."""
    length, left = np.zeros(len(a), np.int64), np.arange(len(a))
    while len(left):
        x, y = a[left] + length[left], b[left] + length[left]
        left, x, y = (v[(np.maximum(x, y) < len(text)) & (length[left] < most[left])] for v in (left, x, y))
        left = left[text[x] == text[y]]
        length[left] += 1
    return length


class Extensions:
    """Answers how far a text agrees with itself behind two places."""

    def __init__(self, text: np.ndarray):
        self._text = text
        self._suffixes: SampledSuffixes | None = None

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal words behind a and b, with a < b."""
        wait = _waits()[a % MODULUS, (b - a) % MODULUS]
        length = _agreeing(self._text, a, b, wait)
        open_ = np.flatnonzero((length == wait) & (b + wait < len(self._text)))
        if len(open_):
            # Most texts never get here, and need no sorting.
            self._suffixes = self._suffixes or SampledSuffixes(self._text)
            length[open_] += self._suffixes.common((a + wait)[open_], (b + wait)[open_])
        return length


def _grid(n: int, pairs: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, period) of all comparisons in a text of n words, some ``pairs`` at a time."""
    periods = np.arange(1, n // PERIODS + 1)
    counts = -(-(n - periods) // (3 * periods))
    cuts = np.searchsorted(np.cumsum(counts), np.arange(pairs, counts.sum(), pairs))
    for some, times in zip(np.split(periods, cuts), np.split(counts, cuts), strict=True):
        if len(some):
            period = np.repeat(some, times)
            turn = np.arange(len(period)) - np.repeat(np.cumsum(times) - times, times)
            yield 3 * period * turn, period


@lru_cache(1)
def _stored_grid() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The grid of a text of GRID_WORDS words; that of a shorter text is its beginning."""
    place, period = (np.concatenate(x) for x in zip(*_grid(GRID_WORDS), strict=True))
    needs = np.maximum(place + period + 1, PERIODS * period)
    order = np.argsort(needs, kind="stable")
    return place[order].astype(np.int32), period[order].astype(np.int32), needs[order]


def word_runs(text: np.ndarray) -> np.ndarray:
    """(start, length, period) of every run in a text of word numbers, by start and period."""
    n = len(text)
    if n <= GRID_WORDS:
        place, period, needs = _stored_grid()
        size = np.searchsorted(needs, n, side="right")
        grid = [(place[:size], period[:size])]
    else:
        grid = _grid(n)
    found = []
    for place, period in grid:
        same = np.flatnonzero(text[place] == text[place + period])
        found.append(np.stack([place[same], period[same]]).astype(np.int64))
    place, period = np.concatenate(found, axis=1) if found else np.empty((2, 0), np.int64)
    if not len(place):
        return np.empty((0, 3), np.int64)
    ahead = Extensions(text).common(place, place + period)
    behind = Extensions(text[::-1]).common(n - place - period, n - place)
    start, length = place - behind, behind + period + ahead
    long = length >= np.maximum(SHORTEST, PERIODS * period)
    # A stretch is also found by multiples of its period; the least one comes first.
    runs = np.unique(np.stack([start[long], length[long], period[long]], axis=1), axis=0)
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _kept(n: int, runs: np.ndarray) -> np.ndarray:
    """Which words stay when every run shrinks to its first period."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(edges)[:n] == 0


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Adds ``runs`` to every document and shrinks each run in its text to the first period.

    A run is a stretch of at least four periods and six words that can't be extended; its
    period is the smallest one. ``runs`` has (start, length, period) in words from 0, by start
    and period. Words end at ASCII white space and are joined by single blanks. A null text has
    no words and stays null. Repeated rows come back as often as they went in; further columns
    stay, one named ``runs`` is replaced.
    """
    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = [], []
            for text in values(batch.column("text")):
                words = (text or "").encode().split()
                numbers: dict[bytes, int] = {}
                runs = word_runs(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64))
                if len(runs):
                    words = [words[i] for i in np.flatnonzero(_kept(len(words), runs))]
                texts.append(None if text is None else b" ".join(words).decode())
                found.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in runs.tolist()])
            yield with_columns(batch, {"text": pa.array(texts, batch.schema.field("text").type), "runs": pa.array(found, _RUNS)})

    kind = "array<struct<start:long,length:long,period:long>>"
    rows = docs.withColumn("runs", F.array().cast(kind))
    return rows.mapInArrow(collapsed, rows.schema)


def run_summary(docs: DataFrame) -> DataFrame:
    """The number of runs per document, its longest run, and digests of all runs and of the
    collapsed text."""
    rows = collapse_runs(docs.select("doc_id", "text"))
    first = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("size"), r["start"].alias("start"), r["period"].alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return rows.withColumn("_first", first).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("_first.start").alias("start"), (-F.col("_first.size")).alias("length"),
        F.col("_first.period").alias("period"), F.expr("1000 * -_first.size div _first.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("collapsed_sha256"))
