"""Column names that clash, rare letters and other odd input; all texts are made up."""

import random

from pyspark.sql import functions as F

from salesmart.llm import languages, mixing, spot_signatures, token_files


def test_mixture_keeps_columns_of_any_name(spark):
    names = ["draws", "mark", "row", "sums", "times", "turn", "_source", "rate"]
    docs = spark.range(60).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.lit("s").alias("source"), *(F.concat(F.lit(n), "id").alias(n) for n in names))
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == [*docs.columns, "copy"]
    rows = mixed.collect()
    assert rows and all(r[n] == f"{n}{r['doc_id']}" for r in rows for n in names)


def test_compared_texts_replace_columns_of_the_new_names(spark):
    rows = spark.createDataFrame([(1, "the red fox ran", "the red fox ran", "old", "kept", 7.0)], "doc_id long, text string, b string, fingerprint string, own string, near_b double")
    found = spot_signatures.compare_texts(rows, "text", {"b": "b"})
    assert found.columns == ["doc_id", "own", "fingerprint", "b_fingerprint", "near_b"]
    row = found.first()
    assert row["own"] == "kept" and row["near_b"] == 1 and row["fingerprint"] == row["b_fingerprint"] != "old"


def test_languages_of_many_letters_are_told_apart(spark):
    rng = random.Random(9)
    signs = {"many": [chr(c) for c in range(0x4E00, 0x4E00 + 400)], "more": [chr(c) for c in range(0x5E00, 0x5E00 + 400)], "few": list("abcdefgh ")}
    rows = [(i, "".join(rng.choice(signs[lang]) for _ in range(rng.randint(20, 300))), lang) for i in range(150) for lang in [list(signs)[i % 3]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    samples = languages.language_samples(docs.where("doc_id < 100"))
    assert {lang for lang, _ in samples} == set(signs)
    assert all(r["lang_pred"] == r["lang"] for r in languages.with_language(docs, samples).collect())


def test_phrases_equal_greedy_parsing_past_a_stretch():
    rng = random.Random(10)
    sample = "".join(rng.choice("abc") for _ in range(200))
    model = languages.LanguageModel((("x", sample),))
    text = "".join(rng.choice("abc") for _ in range(3 * languages.STRETCH + 17))
    phrases = 1
    for start in range(0, len(text), languages.STRETCH):
        part, begin = text[start : start + languages.STRETCH], 0
        for end in range(1, len(part) + 1):
            if part[begin:end] not in sample:
                phrases, begin = phrases + 1, end - 1
    assert model.phrases([model._codes(text)]).tolist() == [[phrases]]


def test_long_texts_are_learnt_from_whole(spark):
    docs = spark.createDataFrame([(1, "ab " * 40_000 + "zzz", "x"), (2, "cd", "y"), (3, None, "y"), (None, "q", "y")], "doc_id long, text string, lang string")
    assert dict(languages.language_samples(docs)) == {"x": "ab " * 40_000 + "zzz", "y": "cd"}
    assert languages.language_samples(docs.where("false")) == ()


def test_files_are_ordered_by_number(spark, monkeypatch):
    sizes = spark.createDataFrame([("part-100000-a.parquet", 5), ("part-99999-b.parquet", 3), ("part-00001-c.parquet", 2)], "file string, ids long")
    assert {r["file"]: r["before"] for r in token_files.ids_before(sizes).collect()} == {
        "part-00001-c.parquet": 0, "part-99999-b.parquet": 2, "part-100000-a.parquet": 5}
