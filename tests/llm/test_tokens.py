"""Encoding against the tokenizers library, round trips, and token files read back."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from salesmart.llm import byte_pairs, token_files
from salesmart.llm.arrow_rows import RecentCache

FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")
# Made up: control strings, several scripts, long runs, odd white space.
ODD = ["", None, "a", "  x  y\t\tz\x1c q", "<|endoftext|>foo<|startoftext|> Bar", "ΑΣ Σίσυφος ΟΔΟΣ", "é ́x İstanbul ß ŉ",
       "a" * 3000, "ha" * 500 + "!!!???", "don't I'll we've 1234567 x²½", "日本語テキスト 한국어 👩‍👩‍👧", "a b em\u0085nel", "ǆ ß-Ü ªº µ", " \n \n x   "]


def _texts():
    rng = random.Random(5)
    parts = ["the", "Thering", "über", "été,", ".", " ", "  ", "\n", "42", "'s", "ñandú", "x-y", "<|"]
    latin = [*map(chr, range(256)), *"  ''\n\tsdmtrevlAB.," * 12]
    return (ODD + [" ".join(rng.choice(parts) for _ in range(rng.randint(1, 30))) for _ in range(150)]
            + ["".join(rng.choices(latin, k=rng.randint(1, 40))) for _ in range(1000)])


@pytest.mark.parametrize("name", FILES)
def test_encoding_equals_library(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library, texts = Tokenizer.from_file(path), _texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    rows = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, path), path).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert row["token_ids"] == ids, text
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_token_files_hold_all_ids_in_order(spark, scratch_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], FILES[1])
    library, texts = Tokenizer.from_file(path), _texts()
    docs = spark.createDataFrame([(3 * i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(5)
    token_files.write_token_files(docs, path, f"{scratch_dir}/token_files")
    rows = token_files.with_checksum(token_files.read_token_files(spark, f"{scratch_dir}/token_files")).orderBy("doc_id").collect()
    start = 0
    for text, row in zip(texts, rows, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_token_files_with_repeated_and_null_ids(spark, scratch_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], FILES[1])
    docs = spark.createDataFrame([(None, "b"), (1, "a b"), (1, "a b"), (1, None)], "doc_id long, text string")
    token_files.write_token_files(docs, path, f"{scratch_dir}/token_files_ties")
    rows = token_files.read_token_files(spark, f"{scratch_dir}/token_files_ties").orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == [None, 1, 1, 1]
    assert [r["start"] for r in rows] == [0, *np.cumsum([r["n_tokens"] for r in rows])[:-1].tolist()]


def test_cache_forgets_long_and_old_keys():
    made = []
    cache = RecentCache(lambda key: made.append(key) or key.upper(), 2)
    long = "x" * (RecentCache.LONGEST + 1)
    assert cache.all(["a", long, "a", long]) == ["A", long.upper()] * 2
    assert made == ["a", long, long]
    cache.all(["b", "c", "d", "e"])
    cache.all(["a", "e"])
    assert made[3:] == ["b", "c", "d", "e", "a"]
