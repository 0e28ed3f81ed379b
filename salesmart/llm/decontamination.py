"""Finding and removing passages of benchmark items in documents.

An item's words are cut into windows of ten; a document word is hit if it lies in an occurrence
of such a window. The windows' hashes go to every executor, which compares them with those of
a document's windows and then checks the words of each match. What is sent is bounded:
benchmarks beyond ``BLOCK_BYTES`` of text are dealt into blocks, and the documents are scanned
once for each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.arrow_rows import values, with_columns
from salesmart.session import state_root

WINDOW = 10
BLOCK_BYTES = 16 << 20
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_STRETCHES = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def words(text: str) -> list[bytes]:
    """Letters and digits in a row, with every character beyond ASCII; A-Z count as a-z."""
    return _WORD.findall(text.encode().lower())


class BenchmarkWindows:
    """The windows of benchmark items, by length, with the items that have them."""

    def __init__(self, items: Sequence[tuple[str, str]], window: int = WINDOW):
        self.numbers: dict[bytes, int] = {}  # of the items' words, from 1
        self.names = sorted({name for name, _ in items})
        place = {name: i for i, name in enumerate(self.names)}
        texts, starts, owners, sizes = [], [], [], []
        at = 0
        for name, text in items:
            found = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words(text)]
            if found:
                size = min(window, len(found))
                starts.append(np.arange(at, at + len(found) - size + 1))
                owners.append(np.full(len(starts[-1]), place[name]))
                sizes.append(np.full(len(starts[-1]), size))
                texts += found
                at += len(found)
        self.text = np.array(texts, np.int32)
        starts, owners, sizes = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (starts, owners, sizes))
        self.by_size = {int(m): self._file(starts[sizes == m], owners[sizes == m], int(m)) for m in np.unique(sizes)}

    def _file(self, starts: np.ndarray, owners: np.ndarray, size: int) -> tuple:
        """(factors, hashes, start of each window, first owner of each window, owners)."""
        for seed in range(64):
            factors = np.random.default_rng(seed).integers(1, 1 << 63, size, dtype=np.uint64) | np.uint64(1)
            hashes, first, which = np.unique(_hashed(self.text, starts, factors), return_index=True, return_inverse=True)
            if all((self.text[starts + j] == self.text[starts[first][which] + j]).all() for j in range(size)):
                break  # no two different windows share a hash
        pairs = np.unique(np.stack([which, owners]), axis=1)
        return factors, hashes, starts[first], np.searchsorted(pairs[0], np.arange(len(hashes) + 1)), pairs[1]

    def search(self, found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(+1 and -1 where hit stretches begin and end, numbers of the items) for a document's words."""
        edges, items = np.zeros(len(found) + 1, np.int64), []
        known = np.fromiter(map(self.numbers.get, found, repeat(0)), np.int32, len(found))
        so_far = np.concatenate([[0], np.cumsum(known > 0)])
        for size, (factors, hashes, starts, first, owners) in self.by_size.items():
            at = np.flatnonzero(so_far[size:] - so_far[:-size] == size) if size <= len(found) else np.empty(0, np.int64)
            if not len(at):
                continue
            marks = _hashed(known, at, factors)
            window = np.minimum(np.searchsorted(hashes, marks), len(hashes) - 1)
            hit = hashes[window] == marks
            at, window = at[hit], window[hit]
            same = np.ones(len(at), bool)
            for j in range(size):
                same &= known[at + j] == self.text[starts[window] + j]
            at, window = at[same], np.unique(window[same])
            np.add.at(edges, at, 1)
            np.add.at(edges, at + size, -1)
            items += [owners[first[w] : first[w + 1]] for w in window]
        return edges, np.unique(np.concatenate(items)) if items else np.empty(0, np.int64)


def _hashed(text: np.ndarray, starts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    total = np.zeros(len(starts), np.uint64)
    for j, factor in enumerate(factors):
        total += text[starts + j].astype(np.uint64) * factor
    return total


def _added() -> dict[str, Column]:
    """The columns of a document in which nothing has been found yet."""
    return {"n_words": F.lit(0).cast("long"), "leaks": F.array().cast("array<struct<start:int,end:int>>"),
            "leaked_items": F.array().cast("array<string>")}


def _scan(docs: DataFrame, windows: BenchmarkWindows) -> DataFrame:
    """Adds what ``windows`` hit to the columns of ``_added``."""
    sent = docs.sparkSession.sparkContext.broadcast(windows)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, leaks, items = [], [], []
            for text, before, named in zip(
                    values(batch.column("text")), batch.column("leaks").to_pylist(), batch.column("leaked_items").to_pylist(), strict=True):
                found = words(text or "")
                edges, more = sent.value.search(found)
                if before and len(more):
                    np.add.at(edges, [s["start"] for s in before], 1)
                    np.add.at(edges, [s["end"] for s in before], -1)
                counts.append(len(found))
                leaks.append(_stretches(edges) if len(more) else before)
                items.append(sorted({*named, *(sent.value.names[i] for i in more)}) if len(more) else named)
            yield with_columns(batch, {
                "n_words": pa.array(counts, pa.int64()), "leaks": pa.array(leaks, _STRETCHES), "leaked_items": pa.array(items, pa.list_(pa.string()))})

    return docs.mapInArrow(searched, docs.schema)


def _stretches(edges: np.ndarray) -> list[dict]:
    inside = np.concatenate([[False], np.cumsum(edges)[:-1] > 0, [False]])
    turns = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)
    return [{"start": int(a), "end": int(b)} for a, b in turns]


def find_leaks(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Adds ``n_words``, ``leaks`` and ``leaked_items`` to every document.

    ``leaks`` has the stretches of hit words, numbered from 0, the end left out; ``leaked_items``
    the item_ids of all items with a window in the text, as text, each once and in text order.
    An item of fewer than ten words is one window; null or wordless items match nothing, and an
    item without an id goes by an empty one. Null documents have no words. Repeated rows come
    back as often as they went in; further columns stay, those of the added names are replaced.
    """
    state_root(docs.sparkSession)
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text") + F.octet_length("item"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    rows = docs.withColumns(_added())
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        rows = _scan(rows, BenchmarkWindows(part))
        if block < blocks - 1:
            rows = rows.checkpoint()  # so that a worker holds one block at a time
    return rows


def without_leaks(docs: DataFrame, benchmark: DataFrame, whole_documents: bool = True) -> DataFrame:
    """The documents without benchmark passages, with the columns they came with.

    Documents with a hit word are removed, or with ``whole_documents=False`` only the text from
    the first to the last word of each hit stretch.
    """
    found = find_leaks(docs.select(F.struct("*").alias("_row"), "text"), benchmark)
    if whole_documents:
        return found.where(F.size("leaks") == 0).select("_row.*")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_without(t, leaks) if leaks else t for t, leaks in zip(values(batch.column("text")), batch.column("leaks").to_pylist(), strict=True)]
            yield with_columns(batch, {"text": pa.array(texts, batch.schema.field("text").type)})

    kept = found.mapInArrow(cut, found.schema)
    return kept.select(*(F.col("text") if c == "text" else F.col(f"_row.`{c}`") for c in docs.columns))


def _without(text: str, leaks: list[dict]) -> str:
    raw = text.encode()
    spans = [m.span() for m in _WORD.finditer(raw.lower())]
    kept, at = [], 0
    for leak in leaks:
        kept.append(raw[at : spans[leak["start"]][0]])
        at = spans[leak["end"] - 1][1]
    return b"".join([*kept, raw[at:]]).decode()


def leaked_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is benchmark text, and of how many items."""
    found = find_leaks(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), spark.read.parquet(f"{root}/benchmark.parquet"))
    hit = F.aggregate("leaks", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("leaked_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaked_items", ","), 256).alias("items_sha256"), (F.size("leaks") > 0).alias("contaminated"))
