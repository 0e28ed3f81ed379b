"""Manifests against a plain hash tree; all rows are made up."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from salesmart.llm import manifest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(doc_id, text, lang, source, n_chars):
    spelt = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    return _hash(*map(spelt, (doc_id, source, lang, n_chars, text)))


def _proofs(leaves):
    """(root, siblings of each leaf in one text) of a tree of three children a node."""
    proofs, members, level = [""] * len(leaves), [[i] for i in range(len(leaves))], list(leaves)
    while len(level) > 1:
        runs = [range(a, min(a + 3, len(level))) for a in range(0, len(level), 3)]
        for run in runs:
            for node in run:
                for leaf in members[node]:
                    proofs[leaf] += "".join(level[other] for other in run if other != node)
        level, members = [_hash(*(level[i] for i in run)) for run in runs], [sum((members[i] for i in run), []) for run in runs]
    return level[0], proofs


def _plain(rows):
    first_null = lambda v: (v is not None, v if v is not None else 0)
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees, expected = {}, []
    for source in sources:
        inside = sorted((r for r in rows if r[3] == source), key=lambda r: (first_null(r[0]), _leaf(*r)))
        trees[source] = inside, *_proofs([_leaf(*r) for r in inside])
    root, above = _proofs([trees[s][1] for s in sources])
    for source, more in zip(sources, above, strict=True):
        inside, subroot, proofs = trees[source]
        expected += [(r[0], source, _leaf(*r), subroot, root, p + more) for r, p in zip(inside, proofs, strict=True)]
    return expected


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_equals_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)  # few levels a pass make a small table need several passes
    rng = random.Random(levels)
    rows = [(i, rng.choice(["a\nb", "", None, "ñ", "x" * 3000]), rng.choice(["en", None]), rng.choice(["s1", "s1", "s1", "é", "z", None]), i) for i in range(150)]
    rows += [(None, "no id", None, "s1", None)] * 2 + [(7, "same id", "en", "s1", 7), (500, "alone", "en", "only one", 5)]
    docs = spark.createDataFrame(rows, COLUMNS).withColumns({"leaf": F.lit("clash"), "tree": F.lit(1), "at": F.lit(2)}).repartition(5)
    built = manifest.build_manifest(docs, {"short": F.length("text")})
    got = built.withColumn("proof", manifest.proof_text(F.col("siblings"))).collect()
    key = lambda r: tuple(str(v) for v in r)
    assert sorted([tuple(r[c] for c in ("doc_id", "source", "leaf", "subroot", "root", "proof")) for r in got], key=key) == sorted(_plain(rows), key=key)
    assert {r["doc_id"]: r["short"] for r in got}[500] == 5


def test_proofs_tell_changed_rows(spark):
    docs = spark.createDataFrame([(i, f"line {i}\nend", "en", f"s{i % 4}", 9) for i in range(40)], COLUMNS)
    changed = F.when(F.col("doc_id") == 11, F.lit("other")).otherwise(F.col("text"))
    now = manifest.leaf_hash(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), changed)
    rows = manifest.build_manifest(docs, {"now": now}).withColumn("good", manifest.folded_root(F.col("now"), F.col("siblings")) == F.col("root"))
    assert [r["doc_id"] for r in rows.where("not good").collect()] == [11]


def test_empty_table_and_single_row(spark):
    empty = spark.createDataFrame([], COLUMNS)
    assert manifest.build_manifest(empty).collect() == []
    one = manifest.build_manifest(spark.createDataFrame([(None, None, None, None, None)], COLUMNS)).first()
    assert one["root"] == one["subroot"] == one["leaf"] == _hash("-----") and one["siblings"] == []
