"""Toxicity scores from weak supervision.

Many weak voters each look for one sign of abuse in a text: word beginnings mined from
labelled texts (they cover inflected insults in any language) and a few patterns. A
generative label model estimates how often each voter speaks up in toxic and in clean texts
and how far voters repeat each other, and turns the votes into a posterior label. A linear
classifier trained on the posterior labels gives the score.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from math import log, sqrt

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.arrow_rows import values, with_columns
from salesmart.session import state_root

TOXIC_SAMPLE, CLEAN_SAMPLE = 2_000, 4_000  # labelled texts that the model learns from, at most
TERMS = 64
EXPLAINED = 5
BEGINNINGS = range(3, 9)  # lengths of word beginnings
WORD = re.compile(r"[^\W\d_]+")
PATTERNS = (
    ("!!", "repeated exclamation marks"),
    ("you are a", "direct address"),
)


def _signs(words: list[str]) -> set[str]:
    """Beginnings of the words; whole words end with a blank."""
    found = {w + " " for w in words}
    for size in BEGINNINGS:
        found.update(w[:size] for w in words if len(w) >= size)
    return found


def _odds(held, clean_held, toxic, clean, log=log, sqrt=sqrt):
    """The lower end of a sign's log odds ratio, from the toxic and the clean texts that hold it
    and the number of each; works on numbers and, with Spark's functions, on columns."""
    a, b = held + 0.5, clean_held + 0.5
    return log(a / (toxic - a + 1)) - log(b / (clean - b + 1)) - 2 * sqrt(1 / a + 1 / b)


def telling_signs(sample: DataFrame, toxic: int, clean: int) -> DataFrame:
    """(sign, holders, clean_held): the signs that tell toxic texts from clean ones, the toxic
    texts that hold each, by number, and how many clean texts do.

    ``sample`` has (number, text, toxic), of which ``toxic`` and ``clean`` texts."""
    def found(batches):
        for batch in batches:
            numbers, labels = batch.column("number").to_pylist(), batch.column("toxic").to_pylist()
            for number, label, text in zip(numbers, labels, values(batch.column("text")), strict=True):
                signs = sorted(_signs(sorted(set(WORD.findall(text.lower())))))
                holder = pa.array([number if label == 1 else None] * len(signs), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(signs, pa.string()), holder], names=["sign", "holder"])

    held = (sample.mapInArrow(found, "sign string, holder long").groupBy("sign")
            .agg(F.collect_list("holder").alias("holders"), F.count_if(F.col("holder").isNull()).alias("clean_held")))
    return held.where(F.size("holders") >= 3).where(
        _odds(F.size("holders"), F.col("clean_held"), toxic, clean, F.log, F.sqrt) >= 1)


def choose_terms(holders: dict[str, set[int]], clean_in: dict[str, int], toxic: int, clean: int) -> list[str]:
    """The signs that voters look for, best first.

    Each is chosen by the lower end of its log odds ratio, so that chance finds in long
    texts don't get in, among the toxic texts that fewer than EXPLAINED terms before it
    account for. Of signs that begin alike only the best is kept.
    """
    def odds(sign: str, left: int) -> float:
        return _odds(len(holders[sign]), clean_in[sign], left, clean)

    times, left = Counter(), toxic
    terms: list[str] = []
    while holders and len(terms) < TERMS:
        best = max(holders, key=lambda s: (round(odds(s, left), 6), len(s), s))
        if odds(best, left) < 1:
            break
        terms.append(best)
        times.update(holders[best])
        done = {i for i in holders[best] if times[i] == EXPLAINED}
        left -= len(done)
        holders = {s: rest for s, h in holders.items()
                   if not (s.startswith(best.rstrip()) or best.startswith(s)) and len(rest := h - done) >= 3}
    return terms


class Voters:
    """Counts how often each voter finds its sign in a text."""

    def __init__(self, terms: list[str]):
        self.terms = terms
        self._automaton = ahocorasick.Automaton()
        for k, sign in enumerate([*terms, *(p for p, _ in PATTERNS)]):
            self._automaton.add_word(sign.rstrip(" "), (k, len(sign.rstrip(" ")), sign.endswith(" ")))
        self._automaton.make_automaton()

    def __call__(self, text: str) -> np.ndarray:
        text = text.lower()
        counts = np.zeros(len(self.terms) + len(PATTERNS))
        for end, (k, size, whole) in self._automaton.iter(text):
            start = end + 1 - size
            if k >= len(self.terms) or (not start or not text[start - 1].isalpha()) and not (whole and text[end + 1 : end + 2].isalpha()):
                counts[k] += 1
        return np.minimum(counts, 3)


def posterior_labels(votes: np.ndarray, given: np.ndarray, trust: float = 0.98, rounds: int = 20) -> np.ndarray:
    """The chance that each text is toxic by the label model, fitted by expectation
    maximisation. The given labels are one more voter, right with probability ``trust``."""
    said = votes > 0
    chance = np.where(given, trust, 1 - trust)
    for _ in range(rounds):
        in_toxic = (said * chance[:, None]).sum(0) + 0.05
        in_clean = (said * (1 - chance)[:, None]).sum(0) + 0.05
        p, q = in_toxic / (chance.sum() + 1), in_clean / ((1 - chance).sum() + 1)
        # Voters that agree more than their rates explain share one piece of evidence.
        rest = said - (chance[:, None] * p + (1 - chance)[:, None] * q)
        spread = np.sqrt((rest**2).mean(0)) + 1e-6
        correlation = np.clip((rest.T @ rest) / len(rest) / np.outer(spread, spread), 0, 1)
        weight = 1 / correlation.sum(0).clip(1)
        evidence = np.where(said, np.log(p / q), np.log((1 - p) / (1 - q))) @ weight
        prior = np.log(chance.mean() / (1 - chance.mean()))
        chance = _sigmoid(prior + evidence + np.where(given, 1, -1) * np.log(trust / (1 - trust)))
    return chance


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_linear(features: np.ndarray, chance: np.ndarray, ridge: float = 0.05, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression on soft labels, the constant last (Newton's method)."""
    x = np.hstack([features, np.ones((len(features), 1))])
    w = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(steps):
        p = _sigmoid(x @ w)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty + 1e-9), x.T @ (p - chance) + penalty * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


@dataclass(frozen=True)
class ToxicityModel:
    """The voters' terms and the weights of the linear classifier."""

    terms: tuple[str, ...]
    weights: tuple[float, ...]


def _features(counts: np.ndarray) -> np.ndarray:
    """Votes, repeated votes, and the number of signs found in all."""
    return np.hstack([counts > 0, counts > 1, np.log1p(counts.sum(-1, keepdims=True))]).astype(float)


def _votes(sample: DataFrame, terms: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The voters' counts for every text of the sample, and whether it is labelled toxic."""
    def count(batches):
        voters = Voters(terms)
        for batch in batches:
            counts = [voters(t).tolist() for t in values(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("number"), batch.column("toxic"), pa.array(counts, pa.list_(pa.float64()))], names=["number", "toxic", "counts"])

    rows = sorted(sample.mapInArrow(count, "number long, toxic int, counts array<double>").collect())
    return np.array([r["counts"] for r in rows]), np.array([r["toxic"] == 1 for r in rows])


def fit(labelled: DataFrame) -> ToxicityModel:
    """Learns from rows of (doc_id, text, toxic), a bounded sample of each label.

    The texts stay on the executors; the driver gets signs, counts and votes. Rows with a null
    in one of the three columns are not used. Without toxic or without clean rows the model has
    no terms, and scores every text by the share of toxic rows (0 if there are none at all).
    """
    state_root(labelled.sparkSession)
    known = labelled.where("doc_id is not null and text is not null and toxic is not null")
    sample = known.select(F.monotonically_increasing_id().alias("number"), "text", F.col("toxic").cast("int")).checkpoint()
    toxic, clean = sample.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") != 1)).first()
    if not toxic or not clean:
        return ToxicityModel((), (*[0.0] * (2 * len(PATTERNS) + 1), 30.0 if toxic else -30.0))
    signs = telling_signs(sample, toxic, clean).collect()
    terms = choose_terms({r["sign"]: set(r["holders"]) for r in signs}, {r["sign"]: r["clean_held"] for r in signs}, toxic, clean)
    counts, given = _votes(sample, terms)
    return ToxicityModel(tuple(terms), tuple(fit_linear(_features(counts), posterior_labels(counts, given))))


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, text, toxic) of at most TOXIC_SAMPLE toxic and CLEAN_SAMPLE clean rows."""
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    first = [known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
             for toxic, most in ((1, TOXIC_SAMPLE), (0, CLEAN_SAMPLE))]
    return docs.select("doc_id", "text").join(F.broadcast(first[0].unionByName(first[1])), "doc_id")


def with_scores(docs: DataFrame, model: ToxicityModel, into: str = "toxicity") -> DataFrame:
    """Adds the toxicity score, 0 to 1. Null texts score as empty ones; all rows and other
    columns pass through, and an existing column of the new name is replaced."""
    def score(batches):
        voters, weights = Voters(list(model.terms)), np.array(model.weights)
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                counts = np.array([voters(t or "") for t in values(part.column("text"))])
                yield with_columns(part, {into: pa.array(_sigmoid(_features(counts) @ weights[:-1] + weights[-1]))})

    kept = [f for f in docs.schema.fields if f.name != into]
    return docs.select(*(f"`{f.name}`" for f in kept)).mapInArrow(score, T.StructType([*kept, T.StructField(into, T.DoubleType())]))


def held_out(doc_id: str = "doc_id"):
    """Every fifth document, by checksum of its id, is kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame, into: str = "toxicity") -> DataFrame:
    """``docs`` with a toxicity score, by a model learnt from labels that are not held out."""
    return with_scores(docs, fit(labelled_sample(docs, labels.where(~held_out()))), into)


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents."""
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    return score_documents(docs.select("doc_id", "text"), labels).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
