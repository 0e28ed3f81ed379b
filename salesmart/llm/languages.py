"""Language identification by cross-parsing.

A text is cut into phrases, each the longest that occurs in sample text of a language. In its
own language a text needs fewer and longer phrases than in another, so the language with the
fewest phrases per character wins. A suffix automaton of each sample follows the longest
match in one step per character; all languages and many stretches of text advance together.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.arrow_rows import values, with_columns
from salesmart.llm.small_tables import join_small
from salesmart.session import state_root

SAMPLE_TEXTS, SAMPLE_CHARS = 200, 60_000  # sample of a language: whole texts, up to so many and so much together
LETTERS = 60  # most common letters with a sign of their own; rarer ones are spelt with several
DIGITS = 16  # further signs that spell the number of a rare letter
STRETCH = 1024  # characters parsed in a row; a new stretch starts a new phrase
TOGETHER = 1 << 21  # characters parsed at a time
UNKNOWN = "und"
RARE, SPELT = 255, 5  # mark of a letter without a sign, and the digits that spell it


def suffix_automaton(codes: list[int], letters: int) -> np.ndarray:
    """Transitions [state, letter] of the automaton that accepts all parts of ``codes``.
    State 0 is the start and also marks a missing transition."""
    follow, link, longest, last = [{}], [-1], [0], 0
    for code in codes:
        state = len(follow)
        follow.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and code not in follow[at]:
            follow[at][code] = state
            at = link[at]
        if at >= 0:
            target = follow[at][code]
            if longest[target] > longest[at] + 1:
                copy = len(follow)
                follow.append(dict(follow[target]))
                longest.append(longest[at] + 1)
                link.append(link[target])
                link[target] = copy
                while at >= 0 and follow[at].get(code) == target:
                    follow[at][code] = copy
                    at = link[at]
                target = copy
            link[state] = target
        last = state
    table = np.zeros((len(follow), letters), dtype=np.int32)
    for state, steps in enumerate(follow):
        for code, target in steps.items():
            table[state, code] = target
    return table


class LanguageModel:
    """Automata of all languages over one alphabet of signs: 0 is any run of other characters,
    then come the common letters and the digits that spell all others."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.names = [name for name, _ in samples]
        common = Counter(c for _, text in samples for c in text.lower() if c.isalpha()).most_common(LETTERS)
        self._code = np.zeros(0x110000, dtype=np.uint8)
        self._code[[c for c in range(0x110000) if chr(c).isalpha()]] = RARE
        for code, (letter, _) in enumerate(common, 1):
            self._code[ord(letter)] = code
        self._digits = len(common) + 1
        self._width = self._digits + DIGITS
        tables, starts = [], [0]
        for _, text in samples:
            table = suffix_automaton(self._codes(text).tolist(), self._width)
            tables.append(np.where(table > 0, table + starts[-1], 0))
            starts.append(starts[-1] + len(table))
        self._next = np.concatenate(tables).astype(np.int32).ravel() if tables else np.zeros(0, np.int32)
        self._start = np.array(starts[:-1], dtype=np.int32)[:, None]

    def _codes(self, text: str) -> np.ndarray:
        letters = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        codes = self._code[letters]
        kept = (codes > 0) | (np.append(1, codes[:-1]) > 0)
        letters, codes = letters[kept], codes[kept]
        rare = codes == RARE
        if not rare.any():
            return codes
        size = np.where(rare, SPELT, 1)
        place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        digits = np.repeat(letters, size) >> (4 * (SPELT - 1 - place)).astype(np.uint32) & np.uint32(DIGITS - 1)
        return np.where(np.repeat(rare, size), self._digits + digits, np.repeat(codes, size)).astype(np.uint8)

    def phrases(self, codes: list[np.ndarray]) -> np.ndarray:
        """[language, text]: the number of phrases of each text."""
        pieces = [(i, c[a : a + STRETCH]) for i, c in enumerate(codes) for a in range(0, len(c), STRETCH)]
        pieces.sort(key=lambda p: -len(p[1]))
        sizes = np.array([len(c) for _, c in pieces], dtype=np.int64)
        letters = np.zeros((len(pieces), STRETCH), dtype=np.uint8)
        for row, (_, c) in enumerate(pieces):
            letters[row, : len(c)] = c
        letters = np.ascontiguousarray(letters.T)
        count = np.zeros((len(self.names), len(pieces)), dtype=np.int32)
        state = np.repeat(self._start, len(pieces), axis=1)
        for step in range(int(sizes.max(initial=0))):
            going = int(np.searchsorted(-sizes, -step, side="left"))
            letter = letters[step, :going]
            reached = self._next[state[:, :going] * self._width + letter]
            ended = reached == 0
            count[:, :going] += ended
            again = self._next[self._start * self._width + letter]
            state[:, :going] = np.where(ended, np.where(again > 0, again, self._start), reached)
        total = np.zeros((len(self.names), len(codes)), dtype=np.int64)
        np.add.at(total.T, np.array([i for i, _ in pieces], dtype=np.int64), count.T)
        return total + 1

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Languages and scores: how far the best language's phrases are ahead of the others'."""
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        codes = [self._codes(t or "") for t in texts]
        known = [i for i, c in enumerate(codes) if c.any()]
        if self.names and known:
            counts = self.phrases([codes[i] for i in known])
            best = counts.argmin(0)
            ahead = 1 / np.exp(counts.min(0) - counts).sum(0)
            for i, b, s in zip(known, best, ahead, strict=True):
                names[i], scores[i] = self.names[b], float(s)
        return names, scores


@lru_cache(1)
def _model(samples: tuple[tuple[str, str], ...]) -> LanguageModel:
    """One model per worker process."""
    return LanguageModel(samples)


def language_samples(labelled: DataFrame) -> tuple[tuple[str, str], ...]:
    """(language, sample text) for each ``lang`` value, from rows of (doc_id, text, lang).

    Takes whole texts, in the order of a hash of doc_id, up to SAMPLE_TEXTS of a language and
    SAMPLE_CHARS characters together; one text is taken however long it is. Rows with a null
    lang don't count.
    """
    state_root(labelled.sparkSession)
    rows = labelled.where("lang is not null and doc_id is not null and text <> ''").select("doc_id", "lang", F.length("text").alias("size")).distinct()
    # Of a common language only some rows are ranked, several times as many as are taken.
    some = rows.groupBy(F.col("lang").alias("_lang")).agg(F.count("*").alias("_rows")).checkpoint()
    drawn = join_small(rows, some, (F.col("lang") == F.col("_lang"))).where(F.pmod(F.xxhash64("doc_id"), "_rows") < 4 * SAMPLE_TEXTS)
    turn = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id", "size")
    before = F.coalesce(F.sum("size").over(turn.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ids = drawn.select("doc_id", "lang", F.row_number().over(turn).alias("turn"), (before + F.col("size")).alias("so_far")).where(
        (F.col("turn") == 1) | (F.col("turn") <= SAMPLE_TEXTS) & (F.col("so_far") <= SAMPLE_CHARS)).select("doc_id", "lang")
    samples: dict[str, list[str]] = {}
    for row in sorted(labelled.join(F.broadcast(ids), ["doc_id", "lang"]).where("text <> ''").select("lang", "doc_id", "text").distinct().collect()):
        samples.setdefault(row["lang"], []).append(row["text"])
    return tuple((lang, "\n".join(parts)) for lang, parts in sorted(samples.items()))


def with_language(docs: DataFrame, samples: tuple[tuple[str, str], ...]) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (0 to 1) from the text alone.

    Null texts and texts without a letter are ``und`` with score 0, as are all texts if there
    are no samples. Of equally good languages the first by name is taken. Rows and other
    columns pass through; existing columns of the new names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(samples)

    def predict(batches):
        model = _model(shared.value)
        for batch in batches:
            names, scores, held, size = [], [], [], 0

            def parse():
                found = model.predict(held)
                names.extend(found[0])
                scores.extend(found[1])
                held.clear()

            for text in values(batch.column("text")):
                held.append(text)
                size += len(text or "")
                if size >= TOGETHER:
                    parse()
                    size = 0
            parse()
            yield with_columns(batch, {"lang_pred": pa.array(names, pa.string()), "score": pa.array(scores, pa.float64())})

    kept = [f for f in docs.schema.fields if f.name not in ("lang_pred", "score")]
    return docs.select(*(f"`{f.name}`" for f in kept)).mapInArrow(predict, T.StructType(
        [*kept, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages of all documents; every third, by checksum of its id, is kept from learning."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    samples = language_samples(docs.where(~held_out).select("doc_id", "text", "lang"))
    return with_language(docs.select("doc_id", "text"), samples).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
