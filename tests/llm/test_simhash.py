"""Fingerprints and groups against brute force."""

import re

import numpy as np
import xxhash

from salesmart.operators.components import component_ids
from salesmart.llm.simhash import GrayIndex, fingerprint, near_duplicates


def _plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_equals_plain_count():
    long = " ".join(str(i * i) for i in range(900))
    for text in ["", "  ", "A b", "x y z", "x y z W", "É é É é", "a b a b a b a b", long]:
        assert fingerprint(text) == _plain(text)


def test_index_finds_all_pairs():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 20, dtype=np.uint64)
    flip = lambda: np.uint64(1) << rng.integers(0, 30, 20).astype(np.uint64)
    marks = np.unique(np.concatenate([base, *[base ^ flip() ^ flip() for _ in range(40)]]))
    index = GrayIndex(marks)
    query, member = index.within(index.marks, 2)
    near = np.bitwise_count(index.marks[:, None] ^ index.marks[None, :]) <= 2
    assert len(query) == near.sum() and near[query, member].all()


def test_groups_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " ", "short", "short"]
    for _ in range(12):
        base = list(rng.choice(words, 400))
        for edits in range(10):
            copy = list(base)
            for at in rng.integers(0, 400, edits // 2):
                copy[at] = "edit"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(7, texts[7], "x")], "doc_id long, text string, bits string")
    rows = near_duplicates(docs).collect()
    assert len(rows) == len(texts) + 1
    marks = {r["doc_id"]: int(r["fingerprint"], 16) for r in rows}
    root = {i: i for i in marks}
    for _ in range(len(root)):  # labels spread until nothing changes
        new = {i: min(root[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= 2) for i in marks}
        if new == root:
            break
        root = new
    assert {r["doc_id"]: r["component_id"] for r in rows} == root
    assert any(i != r for i, r in root.items())


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(200, 200)]
    rows = component_ids(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in rows} == {i: 0 for i in range(1, 61)} | {i: 100 for i in range(101, 140)}
