"""Token ids in Parquet files that training jobs read in part.

One row per document, in ascending order of doc_id over all files: ``doc_id``, ``n_tokens``,
``start_in_file`` (ids before the document in its file) and the list column ``token_ids``.
Ids are dictionary-encoded (a row group has far fewer different ids than ids), the counters
delta-encoded. Small row groups and pages with their column indexes let a reader fetch the
tokens of a few documents, or the counters without any tokens.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Callable
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.llm.arrow_rows import RecentCache, values
from salesmart.llm.byte_pairs import in_bytes, western
from salesmart.llm.small_tables import join_small
from salesmart.session import state_root

ROW_GROUP_BYTES = 16 << 20
PAGE_BYTES = 256 << 10
PAGE_ROWS = 2_000
CACHED_WORDS = 500_000
_CUTS = re.compile(r"(?<=\S)(?= )|(?= \S)")
# The words of byte-level splitting, spelt out for characters of Latin-1.
_LETTER, _NUMBER, _SPACE = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾", r"\t-\r \x85\xa0"
_WORDS = re.compile(
    rf" ?[{_LETTER}]+|'(?:[stmd]|re|ve|ll)| ?[{_NUMBER}]+| ?[^{_SPACE}{_LETTER}{_NUMBER}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
FILE_SCHEMA = "doc_id long, n_tokens long, start_in_file long, token_ids array<int>"


class _Words:
    """Encodes with the tokenizers library, each different word once.

    Byte-level splitting is worked out here for Latin-1 texts. Other texts are cut before
    every blank that has a character other than white space on at least one side, which such
    splitting never reaches over.
    """

    def __init__(self, spec: str):
        self._library = Tokenizer.from_str(spec)
        self._library.no_truncation()
        self._library.no_padding()
        self._added = [t.content for t in self._library.get_added_tokens_decoder().values()]
        parsed = json.loads(spec)
        plain = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        self._byte_level = parsed.get("normalizer") is None and plain.items() <= parsed["pre_tokenizer"].items()
        self._known = RecentCache(self._encode_word, CACHED_WORDS)

    def _encode_word(self, text: str) -> bytes:
        if not western(text):
            return self._encode(text)
        tokens = [t.id for word in _WORDS.findall(text) for t in self._library.model.tokenize(in_bytes(word))]
        return pack(f"<{len(tokens)}I", *tokens)

    def _encode(self, text: str) -> bytes:
        return np.array(self._library.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if not self._byte_level or any(a in text for a in self._added):
            return self._encode(text)
        return b"".join(self._known.all((_WORDS.findall if western(text) else _CUTS.split)(text)))


_encoders: dict[int, _Words] = {}


def _encoder(spec: str) -> _Words:
    """One encoder per worker process and tokenizer; its cache outlives a task."""
    if hash(spec) not in _encoders:
        _encoders.clear()
        _encoders[hash(spec)] = _Words(spec)
    return _encoders[hash(spec)]


def token_counter(spark: SparkSession, tokenizer_file: str) -> Callable[[], Callable[[str], int]]:
    """For use inside tasks: makes a function that counts the tokens of a text."""
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = spark.sparkContext.broadcast(f.read())
    return lambda: lambda text: len(_encoder(spec.value).encode(text)) // 4


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 0) -> None:
    """Encodes the texts, ends each document with ``end_id`` and writes the files to ``path``.

    A null text is written like an empty one: only the end id. Documents are dealt out by
    ranges of doc_id, nulls first, so file order is document order; rows with equal doc_id
    stand in the order of their text hashes. Other columns of ``docs`` are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches):
        encoder, start, end = _encoder(spec.value), 0, np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                ids = [encoder.encode(t or "") + end for t in values(part.column("text"))]
                sizes = np.array([len(i) // 4 for i in ids], dtype=np.int64)
                ends = np.concatenate([[0], np.cumsum(sizes)])
                flat = pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes), pa.array(start + ends[:-1]),
                     pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), flat)],
                    names=["doc_id", "n_tokens", "start_in_file", "token_ids"])
                start += int(ends[-1])

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text").asc()]
    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(encode, FILE_SCHEMA)
     .write.option("parquet.writer.version", "v2")
     .option("maxRecordsPerFile", 0)  # one file a task: places are counted per file
     .option("parquet.block.size", ROW_GROUP_BYTES)
     .option("parquet.page.size", PAGE_BYTES)
     .option("parquet.page.row.count.limit", PAGE_ROWS)
     .option("parquet.enable.dictionary", "true")
     .option("parquet.enable.dictionary#doc_id", "false")
     .option("parquet.enable.dictionary#start_in_file", "false")
     .parquet(path))


def ids_before(sizes: DataFrame) -> DataFrame:
    """(file, before): how many ids stand in the files before each one, from (file, ids).

    Files follow each other by the number in their name, which has five digits at least."""
    part = F.regexp_extract("file", "^part-([0-9]+)", 1).cast("long")
    before = F.sum("ids").over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1))
    return sizes.select("file", F.coalesce(before, F.lit(0)).alias("before"))


def read_starts(spark: SparkSession, path: str) -> DataFrame:
    """(file, before): how many ids stand in the files before each one. Reads no tokens."""
    return ids_before(spark.read.schema(FILE_SCHEMA).parquet(path)
                      .groupBy(F.col("_metadata.file_name").alias("file"))
                      .agg(F.max(F.col("start_in_file") + F.col("n_tokens")).alias("ids")))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents with ``start``, the number of ids of all documents before them, and tokens."""
    state_root(spark)
    rows = spark.read.schema(FILE_SCHEMA).parquet(path).withColumn("file", F.col("_metadata.file_name"))
    starts = read_starts(spark, path).withColumnRenamed("file", "in_file").checkpoint()
    return (join_small(rows, starts, F.col("file") == F.col("in_file"))
            .select("doc_id", (F.col("before") + F.col("start_in_file")).alias("start"), "n_tokens", "token_ids"))


def with_checksum(tokens: DataFrame) -> DataFrame:
    """Replaces the ids by ``ids_crc32``, the checksum of their little-endian 32-bit form."""
    def check(batches):
        for batch in batches:
            ids = batch.column("token_ids")
            flat, ends = ids.flatten().to_numpy().astype("<u4"), np.cumsum(ids.value_lengths().to_numpy())
            sums = [zlib.crc32(flat[a:b]) for a, b in zip([0, *ends[:-1]], ends, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Writes the ids of all documents, byte-level vocabulary, and reads the files back."""
    path = f"{state_root(spark)}/llm/token_files/{uuid.uuid4().hex}"
    write_token_files(spark.read.parquet(f"{root}/documents.parquet"),
                      os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return with_checksum(read_token_files(spark, path))
