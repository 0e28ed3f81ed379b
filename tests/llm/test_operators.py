"""The corpus operators on small rows against plain versions; all texts are made up."""

import os
import random
import re
import zlib

import numpy as np
from pyspark.sql import functions as F

from salesmart.llm import boosting, chat_windows, languages, mixing, quality, spot_signatures, toxicity

EMPTY = "doc_id long, text string, lang string, source string"


def _sentences(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


def _plain_spans(text):
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(reversed(d))) % 10 == 0
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(digits(m)) <= 19 and luhn(digits(m))]
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]


def test_boosted_trees_learn_an_exclusive_or():
    x = np.random.default_rng(0).random((600, 3))
    y = (x[:, 0] > 0.5) != (x[:, 1] > 0.5)
    model = boosting.BoostedTrees().fit(x[:400], y[:400])
    assert ((model.chance(x[400:]) > 0.5) == y[400:]).mean() > 0.93


def test_languages_on_held_out_texts(spark):
    rng = random.Random(1)
    words = {"aa": ["rivo", "telu", "mar", "sondi", "pela"], "bb": ["grok", "schnatz", "wumpf", "krall", "zisch"]}
    docs = spark.createDataFrame([(i, _sentences(rng, words[lang], rng.randint(3, 60)), lang) for i in range(120) for lang in [("aa", "bb")[i % 2]]]
                                 + [(500, None, "aa"), (501, " 12 !?", None)], "doc_id long, text string, lang string")
    samples = languages.language_samples(docs.where("doc_id < 60"))
    rows = languages.with_language(docs, samples).collect()
    assert all(r["lang_pred"] == r["lang"] and 0 <= r["score"] <= 1 for r in rows if r["doc_id"] < 500)
    assert {r["lang_pred"] for r in rows if r["doc_id"] >= 500} == {"und"}
    assert {r["lang_pred"] for r in languages.with_language(docs, ()).collect()} == {"und"}


def test_automaton_holds_all_parts():
    codes = [2, 3, 2, 2, 3, 4, 2, 3]
    table = languages.suffix_automaton(codes, 5)
    parts = {tuple(codes[a:b]) for a in range(8) for b in range(a + 1, 9)}

    def accepted(part):
        state = 0
        for code in part:
            state = table[state, code]
            if not state:
                return False
        return True

    assert all(accepted(p) for p in parts)
    assert not accepted((3, 3)) and not accepted((4, 4))


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(4)
    plain, bad = [f"word{i}" for i in range(60)], ["blorfer", "blorfing", "snargle"]
    rows = []
    for i in range(400):
        words = [rng.choice(plain) for _ in range(40)]
        if i % 4 == 0:
            words[3:5] = rng.choices(bad, k=2)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame([*rows, (900, None, 0), (901, "", None)], "doc_id long, text string, toxic int")
    scored = toxicity.score_documents(table.drop("toxic"), table.select("doc_id", "toxic")).collect()
    truth = {r[0]: r[2] for r in rows} | {900: 0, 901: 0}
    assert all((r["toxicity"] >= 0.5) == truth[r["doc_id"]] for r in scored)
    nothing = toxicity.score_documents(table.drop("toxic"), table.select("doc_id", "toxic").limit(0)).collect()
    assert all(r["toxicity"] < 0.5 for r in nothing)


def test_windows_hold_every_turn_once(spark):
    rng = random.Random(2)
    turns = [(1, 0, "system", "be kind <|im_end|>", "x")]
    turns += [(1, i, ("user", "assistant")[i % 2], _sentences(rng, ["ab", "<|", "<||x", "é\n"], rng.randint(0, 60)), "x") for i in range(1, 80)]
    turns += [(2, 0, None, None, "x"), (2, 0, None, None, "x"), (None, None, "assistant", "solo", "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, tokens string")
    windows = chat_windows.format_conversations(table, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), budget=400, history=120).collect()
    seen, loss = [], []
    for w in sorted((w for w in windows if w["conv_id"] == 1), key=lambda w: w["first_token"]):
        parsed = chat_windows.parse(w["formatted"])
        assert parsed[0] == ("system", "be kind <|im_end|>")
        assert w["tokens"] <= 400 or len(parsed) - w["repeated_turns"] == 1
        seen += parsed[w["repeated_turns"]:]
        loss += [chat_windows.unescape(w["formatted"][s["start"]:s["end"]]) for s in w["loss_spans"]]
    assert seen == [(r, t) for _, _, r, t, _ in turns[:80]]
    assert loss == [t for _, _, r, t, _ in turns[:80] if r == "assistant"]
    assert {w["conv_id"]: len(chat_windows.parse(w["formatted"])) for w in windows if w["conv_id"] != 1} == {2: 2, None: 1}


def test_mixture_reaches_target_weights(spark):
    docs = spark.range(9000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.when(F.col("id") % 3 > 0, "hot").otherwise(F.when(F.col("id") % 2 == 0, "b")).alias("source"), F.lit(0).alias("copy"))
    counts = {r["source"]: r["count"] for r in mixing.mix_sources(docs).groupBy("source").count().collect()}
    assert all(abs(counts[s] - 3000) < 250 for s in ("hot", "b", None))
    high = mixing.mix_sources(docs, {"b": 1.0}, total=60_000)
    assert abs(high.count() - 60_000) < 1500 and high.select("source").distinct().count() == 1
    times = np.array([r["count"] for r in high.groupBy("doc_id").count().collect()])
    assert abs(times.var() / times.mean() - 1) < 0.15
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_quality_statistics_and_outliers(spark):
    rng = random.Random(6)
    words = [f"{a}{b}" for a in "bcdfgh" for b in ("arn", "el", "ista", "o", "undle")]
    rows = [(i, _sentences(rng, [w + str(rng.randint(0, 99)) for w in words * 4], rng.randint(60, 400)), "en", "s") for i in range(400)]
    rows += [(900 + i, " ".join(w + "###$$$" for w in _sentences(rng, words, 100).split()), "en", "s") for i in range(8)]
    rows += [(950, None, None, None), (951, "a b c a b c a b\n\nx\nx\n \n \nx", "en", "s"), (952, "", "de", "s")]
    found = {r["doc_id"]: r for r in quality.judge_documents(spark.createDataFrame(rows, EMPTY)).collect()}
    assert len(found) == len(rows)
    for i, text, _, _ in rows:
        split = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(split[k : k + 3]) for k in range(len(split) - 2)]
        assert found[i]["n_repeat_words"] == len({k + n for k, w in enumerate(windows) if windows.count(w) > 1 for n in range(3)})
        assert found[i]["n_words"] == len(split) and found[i]["word_chars"] == sum(map(len, split))
    assert found[951]["n_dup_lines"] == 2 and not found[950]["kept"]
    assert all(found[i]["kept"] for i in range(400)) and not any(found[900 + i]["kept"] for i in range(8))
    assert quality.judge_documents(spark.createDataFrame([], EMPTY)).count() == 0


def test_moderate_outliers_are_rejected(spark):
    rng = random.Random(7)
    fresh = lambda n: [f"w{rng.randint(10_000, 99_999)}" for _ in range(n)]
    rows = [(i, " ".join(fresh(rng.randint(60, 400))), "en", "s") for i in range(400)]
    for i in range(8):
        said_twice = fresh(45)  # 90 of 200 words are repeated
        rows.append((900 + i, " ".join(said_twice + fresh(110) + said_twice), "en", "s"))
        rows.append((950 + i, " ".join(w + "#" * (k % 10 == 0) for k, w in enumerate(fresh(200))), "en", "s"))
    phrase = fresh(3)
    rows.append((990, " ".join(phrase + fresh(70) + phrase + ["100%"]), "en", "s"))
    found = {r["doc_id"]: r for r in quality.judge_documents(spark.createDataFrame(rows, EMPTY)).collect()}
    assert not any(r["base_failed"] for r in found.values())
    assert {i for i, r in found.items() if not r["kept"]} == {i for i in found if 900 <= i < 990}


def test_spot_signatures_follow_edits(spark):
    rng = random.Random(8)
    words = ["the", "of", "and", *[f"w{i}" for i in range(200)]]
    text = _sentences(rng, words, 300)
    rows = [(1, text, text.upper() + " ."), (2, text, text + " " + _sentences(rng, words, 60)), (3, text, _sentences(rng, words, 300)), (4, None, ""), (5, "Hi", "Ho")]
    df = spot_signatures.compare_texts(spark.createDataFrame(rows, "doc_id long, text string, other string"), "text", {"other": "other"})
    found = {r["doc_id"]: r for r in df.collect()}
    assert found[1]["near_other"] == 1 and found[1]["fingerprint"] == found[1]["other_fingerprint"]
    assert 0.7 < found[2]["near_other"] < 1 and found[3]["near_other"] < 0.05
    assert found[4]["near_other"] == 1 and found[5]["near_other"] == 0
    for r in found.values():
        a, b = set(r["fingerprint"].split()), set(r["other_fingerprint"].split())
        assert r["near_other"] == (len(a & b) / len(a | b) if a | b else 1)


def test_held_out_rule_uses_the_checksum_of_the_id(spark):
    rows = spark.range(50).select("id", toxicity.held_out("id").alias("out")).collect()
    assert all(r["out"] == (zlib.crc32(str(r["id"]).encode()) % 5 == 0) for r in rows)
