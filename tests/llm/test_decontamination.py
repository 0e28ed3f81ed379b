"""Benchmark passages in documents against a plain search; all texts are made up."""

import random
import re

from salesmart.llm import decontamination
from salesmart.llm.decontamination import find_leaks, without_leaks

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(WORD, lower)


def _plain(text, items):
    words, hit, names = _words(text), set(), set()
    for name, item in items:
        parts = _words(item)
        size = min(10, len(parts))
        windows = {tuple(parts[i : i + size]) for i in range(len(parts) - size + 1)} if parts else set()
        for i in range(len(words) - size + 1):
            if windows and tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                names.add("" if name is None else str(name))
    return len(words), hit, sorted(names)


def _tables(spark):
    rng = random.Random(4)
    sentence = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choice(["an", "Éa", "éa", "of", "TO", "7", "in"]) for _ in range(n))
    items = [(i, sentence(rng.choice([3, 9, 10, 11, 30, 60]))) for i in range(40)]
    items += [(41, None), (42, ""), (43, " .!"), (None, "one two three"), (5, "five again in here"), (44, items[0][1]), (44, items[1][1])]
    docs = [(0, None), (1, ""), (2, "ONE, two; three"), (2, "one two"), (3, "five again in here five again in here"), (3, "...")]
    for i in range(4, 80):
        parts = [sentence(rng.randint(0, 40))]
        for _ in range(rng.randint(0, 3)):
            text = rng.choice(items)[1] or ""
            parts += [text[rng.randint(0, len(text) // 2):], sentence(rng.randint(0, 9))]
        docs.append((i, " ".join(parts)))
    docs.append((99, "long " * 40_000 + "one two three"))
    return docs, items, spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")


def test_leaks_equal_plain_search_in_any_number_of_blocks(spark):
    docs, items, table, benchmark = _tables(spark)
    expected = sorted((d, *_plain(t, items)) for d, t in docs)
    for size in (decontamination.BLOCK_BYTES, 1500):
        got = find_leaks(table, benchmark, size).collect()
        assert sorted((r["doc_id"], r["n_words"], {i for s in r["leaks"] for i in range(s["start"], s["end"])}, r["leaked_items"]) for r in got) == expected


def test_documents_or_passages_are_removed(spark):
    rows = [(1, "Before: One, two THREE! After", "x", 5), (2, "clean ñ text", "y", 6), (3, None, "z", 7), (3, None, "z", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, leaks string, n_words long")
    benchmark = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    assert sorted(map(tuple, without_leaks(docs, benchmark).collect()), key=str) == rows[1:]
    cut = without_leaks(docs, benchmark, whole_documents=False)
    assert cut.columns == docs.columns
    assert sorted(map(tuple, cut.collect()), key=str) == [(1, "Before: ! After", "x", 5), *rows[1:]]


def test_empty_tables(spark):
    docs, benchmark = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    row = find_leaks(docs, benchmark).first()
    assert (row["n_words"], row["leaks"], row["leaked_items"]) == (2, [], [])
    assert find_leaks(docs.where("false"), benchmark).collect() == []
