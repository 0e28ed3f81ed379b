"""Word runs against a plain search; all texts are made up."""

import hashlib
import random

import numpy as np

from salesmart.llm import repetition


def _plain(words):
    n, runs = len(words), []
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            size = end - start + period
            if end > start and size >= max(6, 4 * period):
                part = words[start : start + size]
                if not any(part[p:] == part[:-p] for p in range(1, period)):
                    runs.append((start, size, period))
            start = end + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _random_words(rng):
    words = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randint(0, 160))]
    for _ in range(rng.randint(0, 3)):
        at, period = rng.randint(0, len(words)), rng.randint(1, 60)
        words[at:at] = (words[at : at + period] or [9]) * rng.randint(2, 8)
    return words[:500]


def test_runs_equal_plain_search(monkeypatch):
    rng = random.Random(1)
    for _ in range(800):
        words = _random_words(rng)
        assert [tuple(r) for r in repetition.word_runs(np.array(words, np.int64)).tolist()] == _plain(words), words
    monkeypatch.setattr(repetition, "GRID_WORDS", 50)  # longer texts make their own grid
    repetition._stored_grid.cache_clear()
    for _ in range(300):
        words = _random_words(rng)
        assert [tuple(r) for r in repetition.word_runs(np.array(words, np.int64)).tolist()] == _plain(words), words
    monkeypatch.undo()
    repetition._stored_grid.cache_clear()


def test_every_distance_meets_the_cover():
    waits = repetition._waits()
    for at in range(repetition.MODULUS):
        for away in range(repetition.MODULUS):
            wait = waits[at, away]
            assert {(at + wait) % repetition.MODULUS, (at + away + wait) % repetition.MODULUS} <= set(repetition.COVER)


def test_documents_are_collapsed_and_summed_up(spark):
    rows = [(1, "x a b a b a b a b\n a  y", 1), (2, None, 2), (3, "", 3), (4, "go " * 5, 4), (5, "ja " * 6, 5), (5, "ja " * 6, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    texts = {r["doc_id"]: (r["text"], [tuple(x) for x in r["runs"]]) for r in repetition.collapse_runs(docs).collect()}
    assert texts == {1: ("x a b y", [(1, 9, 2)]), 2: (None, []), 3: ("", []), 4: ("go go go go go", []), 5: ("ja", [(0, 6, 1)])}
    summary = {r["doc_id"]: r for r in repetition.run_summary(docs).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(summary[1]) == (1, 1, 1, 9, 2, 4500, digest("1,9,2\n"), digest("x a b y"))
    assert tuple(summary[2]) == (2, 0, None, None, None, None, digest(""), digest(""))
    assert repetition.run_summary(docs.where("false")).collect() == []


def test_longest_run_wins_and_ties_go_to_the_first(spark):
    text = "a " * 8 + "x " + "b " * 8 + "y " + "c d " * 6
    row = repetition.run_summary(spark.createDataFrame([(1, text), (2, "a " * 8 + "x " + "b " * 8)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert (row[0]["n_runs"], row[0]["start"], row[0]["length"], row[0]["period"]) == (3, 18, 12, 2)
    assert (row[1]["start"], row[1]["length"]) == (0, 8)
