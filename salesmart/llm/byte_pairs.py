"""Byte-pair encoding and decoding of whole texts.

A word is encoded by dynamic programming over its prefixes. For every prefix the last token
of its encoding is unique, so one token per prefix is stored: an automaton over the
vocabulary lists the tokens that end there, and the right one is compatible with the last
token of the prefix before it. The ids follow from the stored tokens, read backwards. The
cost is linear in the text whatever the length of its words.
"""

from __future__ import annotations

import json
import math
import os
import re
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from salesmart.llm.arrow_rows import RecentCache, integer_lists, values, with_columns

END = " "  # marks the end of a word; the byte alphabet of the vocabulary has no space
CACHED_WORDS = 150_000
CACHED_PAIRS = 200_000


# In the byte alphabet printable bytes stand for themselves, others for characters from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_ALPHABET = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def in_bytes(text: str) -> str:
    """The text's UTF-8 bytes in the byte alphabet of byte-level vocabularies."""
    if text.isascii() and text.isprintable():
        return text.replace(" ", chr(_ALPHABET[32]))
    return text.encode().decode("latin-1").translate(_ALPHABET)


def western(text: str) -> bool:
    """Whether all characters are of Latin-1, where lower-casing needs no context."""
    if text.isascii():
        return True
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


class PairEncoder:
    """Encodes and decodes with the vocabulary and merges of a tokenizer file."""

    def __init__(self, spec: str):
        self._library = Tokenizer.from_str(spec)
        self._library.no_truncation()
        self._library.no_padding()
        parsed = json.loads(spec)
        model = parsed["model"]
        self._suffix = model.get("end_of_word_suffix") or ""
        vocab = model["vocab"]
        self._added = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self._split_added = re.compile("(" + "|".join(map(re.escape, sorted(self._added, key=len, reverse=True))) + ")") if self._added else None
        self._load_merges(vocab, model["merges"])
        self._load_automaton(vocab)
        self._load_rules(parsed)
        self._compatible = RecentCache(self._pair_holds, CACHED_PAIRS)
        self._word = RecentCache(self._encode_word, CACHED_WORDS // 4)
        self._chunk = RecentCache(self._encode_chunk, CACHED_WORDS)
        # Chunks between blanks are independent when the pre-tokenizer drops white space.
        self._drops_space = self._words("a b\nc") == ["a", "b", "c"]

    def _load_merges(self, vocab: dict[str, int], merges: list) -> None:
        self._rank: dict[tuple[int, int], int] = {}
        self._made_of: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(merges):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = vocab[left], vocab[right]
            self._rank.setdefault(pair, rank)
            self._made_of.setdefault(vocab[left + right], (*pair, rank))

    def _edge(self, token: int, side: int, merged_at: float = math.inf) -> list[tuple[int, float]]:
        """The tokens that stand at one edge (0 left, 1 right) while ``token`` is built up,
        each with the rank of the merge that ends it."""
        edge = [(token, merged_at)]
        while token in self._made_of:
            parts = self._made_of[token]
            token = parts[side]
            edge.append((token, parts[2]))
        return edge

    def _joins(self, left: list[tuple[int, float]], right: list[tuple[int, float]], but: tuple | None = None) -> bool:
        """Whether some merge reaches over the border before the tokens beside it are done.
        Of equal merges the leftmost goes first."""
        for a, a_ends in left:
            for b, b_ends in right:
                rank = self._rank.get((a, b))
                if rank is not None and rank < a_ends and rank <= b_ends and (a, b) != but:
                    return True
        return False

    def _pair_holds(self, pair: tuple[int, int]) -> bool:
        return not self._joins(self._edge(pair[0], 1), self._edge(pair[1], 0))

    def _load_automaton(self, vocab: dict[str, int]) -> None:
        """Tokens that their own merges can't produce never occur, so they are left out."""
        whole: dict[int, bool] = {}
        self._automaton = ahocorasick.Automaton()
        for token, (left, right, rank) in sorted(self._made_of.items(), key=lambda x: x[1][2]):
            whole[token] = whole.get(left, True) and whole.get(right, True) and not self._joins(
                self._edge(left, 1, rank), self._edge(right, 0, rank), but=(left, right))
        for text, token in vocab.items():
            if whole.get(token, True) and (token in self._made_of or len(text.removesuffix(self._suffix)) == 1):
                key = text[: -len(self._suffix)] + END if self._suffix and text.endswith(self._suffix) else text
                self._automaton.add_word(key, (token, len(key)))
        self._automaton.make_automaton()

    def _encode_word(self, word: str) -> list[int]:
        text = word + END if self._suffix else word
        last, starts = [-1] * (len(text) + 1), [0] * (len(text) + 1)
        known, holds = self._compatible.recent, self._compatible.one
        for end, (token, size) in self._automaton.iter(text):
            if last[end + 1] < 0:
                start = end + 1 - size
                if start:
                    if last[start] < 0:
                        continue
                    pair = last[start], token
                    fits = known.get(pair)
                    if not (holds(pair) if fits is None else fits):
                        continue
                last[end + 1], starts[end + 1] = token, start
        ids, at = [], len(text)
        while at:
            ids.append(last[at])
            at = starts[at]
        return ids[::-1]

    def _load_rules(self, spec: dict) -> None:
        """Western texts are most of the work. For them the lower-casing and splitting rules
        of the file are applied by faster means, if it has these; all else uses the library."""
        kinds = [n["type"] for n in (spec.get("normalizer") or {}).get("normalizers", [])]
        splits = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
        self._cut = None
        if kinds == ["NFC", "Replace", "Lowercase"] and [p["type"] for p in splits] == ["Split", "ByteLevel"] and splits[0]["invert"]:
            self._cut = regex.compile(splits[0]["pattern"]["Regex"])

    def _words(self, text: str) -> list[str]:
        """Words of a text by the tokenizer's own rules, in the byte alphabet."""
        if self._cut is not None and text.isprintable() and western(text):
            text = text.lower()
            words = [text] if text.isalpha() else self._cut.findall(text)
            return words if text.isascii() else list(map(in_bytes, words))
        if self._library.normalizer is not None:
            text = self._library.normalizer.normalize_str(text)
        return [word for word, _ in self._library.pre_tokenizer.pre_tokenize_str(text)] if text else []

    def _encode_chunk(self, chunk: str) -> bytes:
        words = self._words(chunk)
        ids = self._encode_word(words[0]) if words == [chunk] else [i for word in words for i in self._word.one(word)]
        return pack(f"<{len(ids)}i", *ids)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit integers."""
        out = []
        for part in self._split_added.split(text) if self._split_added else [text]:
            if part in self._added:
                out.append(pack("<i", self._added[part]))
            elif self._drops_space:
                part = part.lower() if self._cut is not None and western(part) else part
                out += self._chunk.all(part.replace("\n", " ").split(" "))
            else:
                out.append(self._encode_chunk(part))
        return b"".join(out)


class Decoder:
    """Turns ids into text. A file without a decoder of its own has tokens joined by blanks."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        self._library = Tokenizer.from_str(spec) if parsed.get("decoder") else None
        self._text = {i: token for token, i in parsed["model"]["vocab"].items()}
        self._text.update({t["id"]: t["content"] for t in parsed["added_tokens"]})

    def decode(self, ids: list[int]) -> str:
        if self._library is None:
            return " ".join(map(self._text.__getitem__, ids))
        return self._library.decode(ids, skip_special_tokens=False)


_encoders: dict[int, PairEncoder] = {}


def _encoder(spec: str) -> PairEncoder:
    """One encoder per worker process and tokenizer; its caches outlive a task."""
    key = hash(spec)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PairEncoder(spec)
    return _encoders[key]


def _read(tokenizer_file: str) -> str:
    with open(tokenizer_file, encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, tokenizer_file: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """Adds the array of token ids of every text; a null or empty text has none.

    Every row is encoded on its own, so repeated rows, null keys and further columns pass
    through unchanged. An existing column named like the new one is replaced. The tokenizer
    file is read once where the job is built and sent to the executors.
    """
    spec = docs.sparkSession.sparkContext.broadcast(_read(tokenizer_file))

    def encode(batches):
        encoder = _encoder(spec.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                ids = [encoder.encode(t or "") for t in values(part.column(text))]
                ends = np.cumsum([0] + [len(i) // 4 for i in ids], dtype=np.int32)
                flat = pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))
                yield with_columns(part, {into: pa.ListArray.from_arrays(pa.array(ends), flat)})

    kept = [f for f in docs.schema.fields if f.name != into]
    return docs.select(*(f"`{f.name}`" for f in kept)).mapInArrow(
        encode, T.StructType([*kept, T.StructField(into, T.ArrayType(T.IntegerType(), False))]))


def decode_ids(docs: DataFrame, tokenizer_file: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Adds the text that the array of token ids stands for; null or no ids give an empty text."""
    spec = docs.sparkSession.sparkContext.broadcast(_read(tokenizer_file))

    def decode(batches):
        decoder = Decoder(spec.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                texts = pa.array([decoder.decode(i) for i in integer_lists(part.column(ids))], pa.string())
                yield with_columns(part, {into: texts})

    kept = [f for f in docs.schema.fields if f.name != into]
    return docs.select(*(f"`{f.name}`" for f in kept)).mapInArrow(
        decode, T.StructType([*kept, T.StructField(into, T.StringType())]))


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per document the number of tokens, a digest of its ids and one of the decoded text."""
    coded = decode_ids(encode_texts(docs.select("doc_id", "text"), tokenizer_file).drop("text"), tokenizer_file)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """The round trip of all documents with the word-end vocabulary of ``TOKENIZER_DIR``."""
    return round_trip(spark.read.parquet(f"{root}/documents.parquet"),
                      os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
