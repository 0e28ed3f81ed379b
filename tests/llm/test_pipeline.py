"""Every stage of the corpus pipeline on small rows with nulls, copies and repeated ids. All
texts are made up."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus(spark, scratch_dir):
    rng = random.Random(12)
    word = lambda: "".join(rng.choice("abdeiklmnorstu") for _ in range(rng.randint(2, 8)))
    text = lambda n: " ".join(word() for _ in range(n))
    toxic = lambda: " ".join(rng.choice(["blorfing", "snargle", "grumphed", word()]) for _ in range(60))
    rows = [(i, toxic() if i % 10 == 0 else text(80), "en", f"s{i % 3}", 1) for i in range(300)]
    rows += [(400, rows[1][1], "en", "s1", 1), (2, text(70), None, "s2", None), (None, rows[3][1], "en", "s0", 1), (None, text(60), "en", None, 1),
             (401, None, None, None, None), (402, "", "en", "s1", 0), (403, "mail jan@example.org now " + text(50), "en", "s2", 1), (404, text(30_000), "en", "s1", 1)]
    root = f"{scratch_dir}/corpus"
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    return root, rows


def test_stages_keep_what_they_should(spark, corpus):
    root, rows = corpus
    docs = spark.read.parquet(f"{root}/documents.parquet")
    clean = corpus_pipeline.drop_toxic(spark, docs, root)
    kept = [tuple(r) for r in clean.collect()]
    assert sorted(kept, key=str) == sorted((r for r in rows if r[0] is None or r[0] >= 300 or r[0] % 10), key=str)
    single = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, clean, root).collect()]
    texts = [r[1] or "" for r in single]
    assert sorted(texts) == sorted({r[1] or "" for r in kept})
    assert sum(r[0] == 2 for r in single) == 2  # one id, two texts
    redacted = {r["doc_id"]: r for r in corpus_pipeline.redact_personal_data(spark, docs, root).collect()}
    assert redacted[403]["text"].startswith("mail <email> now ") and redacted[403]["n_chars"] == len(redacted[403]["text"])
    assert redacted[401]["text"] is None and len(redacted[404]["text"]) == len(rows[-1][1])
    mixed = corpus_pipeline.mix(spark, docs, root)
    assert {tuple(r) for r in mixed.collect()} <= set(rows)
    tokens = {r["doc_id"]: r["n_tokens"] for r in corpus_pipeline.encode(spark, docs, root).collect()}
    assert tokens[401] == tokens[402] == 0 and tokens[404] > 30_000


def test_stages_take_an_empty_table_and_keep_its_columns(spark, corpus):
    root, _ = corpus
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, root).columns == docs.columns
        assert stage(spark, docs, root).collect() == []
    assert corpus_pipeline.encode(spark, docs, root).collect() == []


def test_whole_run_ends_in_tokens(spark, corpus):
    tokens = corpus_pipeline.run(spark, corpus[0])
    assert tokens.count() > 150 and tokens.where("n_tokens <> size(token_ids)").count() == 0
