"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

Fingerprints that differ in few bits agree in most of their blocks, so every fingerprint is
filed once under each choice of blocks that must agree. What is left open in such a bucket
is a short run of bits. Its members are sorted by the Gray rank of these bits, which puts
neighbours that differ in one bit side by side, and a hierarchy is laid over the sorted
list: a node holds the bits that all of its members share. A search goes down this tree,
adds up the differences with each node's bits, and drops a whole group once they exceed the
limit. Links become components by repeated joins; no task or driver holds them all.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.arrow_rows import values
from salesmart.operators.components import component_ids
from salesmart.session import state_root

BITS = 64
FANOUT = 8  # members of a leaf, and children of an inner node
SEARCHED_TOGETHER = 4096  # queries that go down the tree at a time


def fingerprint(text: str, words: int = 3) -> int:
    """SimHash of the text's word shingles: a bit is set if it is in over half their hashes.

    A-Z count as a-z, words end at ASCII white space, repeated shingles count each time. A
    text of fewer words is one shingle; without any word the fingerprint is zero.
    """
    parts = text.encode().lower().split()
    if not parts:
        return 0
    if len(parts) > words:
        shingles = map(b" ".join, zip(*(parts[i:] for i in range(words)), strict=False))
    else:
        shingles = [b" ".join(parts)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, 42) for s in shingles], dtype=np.uint64)
    return _majority(hashes)


def _majority(hashes: np.ndarray) -> int:
    """Counts bits in byte lanes: a 64-bit word adds up eight counters of up to 255 at once."""
    full = -(-len(hashes) // 255) * 255
    rows = np.zeros(full, np.uint64)
    rows[: len(hashes)] = hashes
    rows = rows.reshape(-1, 255)
    lanes = np.uint64(0x0101010101010101)
    result = 0
    for shift in range(8):
        counts = ((rows >> np.uint64(shift)) & lanes).sum(axis=1, dtype=np.uint64)
        for byte, count in enumerate(counts.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)):
            if 2 * int(count) > len(hashes):
                result |= 1 << (8 * byte + shift)
    return result


def with_fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """(doc_id, bits): the fingerprint as a signed 64-bit number; null texts count as empty."""
    def hashed(batches):
        for batch in batches:
            marks = np.array([fingerprint(t or "", words) for t in values(batch.column("text"))], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(marks.view(np.int64))], names=["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(hashed, "doc_id long, bits long")


def _blocks(distance: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of the blocks. Links leave at least all but ``distance`` blocks
    equal; with four more of them the open bits of a bucket are few."""
    edges = np.linspace(0, BITS, distance + 5).round().astype(int)
    return [(int(a), int(b - a)) for a, b in zip(edges, edges[1:], strict=False)]


def _buckets(marks: DataFrame, distance: int) -> DataFrame:
    """(choice, shared, open, bits): each fingerprint once for each choice of open blocks."""
    blocks, filed = _blocks(distance), []
    for number, chosen in enumerate(combinations(range(len(blocks)), distance)):
        mask = sum(((1 << w) - 1) << low for k, (low, w) in enumerate(blocks) if k in chosen)
        mask = mask - (1 << BITS) if mask >> (BITS - 1) else mask
        filed.append(F.struct(F.lit(number).alias("choice"), F.col("bits").bitwiseAND(F.lit(~mask)).alias("shared")))
    return marks.select("bits", F.inline(F.array(*filed)))


class GrayIndex:
    """A hierarchical index over different fingerprints."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks[np.argsort(gray_rank(marks), kind="stable")]
        # From the leaves up: the bits in which the members of a node agree, and their values.
        same, value = np.full(len(marks), ~np.uint64(0)), self.marks
        self._levels = [(same, value)]
        while len(same) > 1:
            starts = np.arange(0, len(same), FANOUT)
            ones, zeros = np.bitwise_and.reduceat(same & value, starts), np.bitwise_and.reduceat(same & ~value, starts)
            same = ones | zeros
            value = ones
            self._levels.append((same, value))

    def within(self, queries: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, member) positions of all pairs that differ in ``distance`` bits at most."""
        query, node = np.arange(len(queries)), np.zeros(len(queries), np.int64)
        spent, counted = np.zeros(len(queries), np.int64), np.zeros(len(queries), np.uint64)
        for level in range(len(self._levels) - 1, -1, -1):
            same, value = self._levels[level]
            if level < len(self._levels) - 1:
                width = np.minimum(FANOUT, len(same) - node * FANOUT)
                first = np.repeat(np.cumsum(width) - width, width)
                node = np.repeat(node * FANOUT, width) + np.arange(len(first)) - first
                query, spent, counted = (np.repeat(x, width) for x in (query, spent, counted))
            # Only bits that the nodes above had not settled are compared here.
            spent = spent + np.bitwise_count((queries[query] ^ value[node]) & same[node] & ~counted)
            near = spent <= distance
            query, node, spent = query[near], node[near], spent[near]
            counted = same[node]
        return query, node


def gray_rank(marks: np.ndarray) -> np.ndarray:
    """The place of each bit pattern in the Gray order, in which neighbours differ in one bit."""
    rank = marks.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _forest(marks: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join what the pairs within the distance join, at most one per member."""
    index = GrayIndex(marks)
    label = np.arange(len(marks))
    for at in range(0, len(marks), SEARCHED_TOGETHER):
        query, member = index.within(index.marks[at : at + SEARCHED_TOGETHER], distance)
        a, b = label[query + at], label[member]
        while (apart := a != b).any():
            np.minimum.at(label, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
            while (label != label[label]).any():
                label = label[label]
            a, b = label[a[apart]], label[b[apart]]
    others = np.flatnonzero(label != np.arange(len(marks)))
    return list(zip(index.marks[others], index.marks[label[others]], strict=True))


def fingerprint_links(marks: DataFrame, distance: int) -> DataFrame:
    """(a, b): links between different fingerprints that connect all within ``distance`` bits.

    ``marks`` has one row per fingerprint. A bucket leaves two blocks open for a distance of
    2, some 22 bits, so it can't outgrow a task however alike the documents are.
    """
    def search(batches):
        held, key = [], None
        for batch in batches:
            choice, shared, bits = (batch.column(c).to_numpy() for c in ("choice", "shared", "bits"))
            if not len(bits):
                continue
            starts = np.flatnonzero(np.concatenate([[True], (choice[1:] != choice[:-1]) | (shared[1:] != shared[:-1])]))
            ends = np.append(starts[1:], len(bits))
            pairs = []
            if key == (choice[0], shared[0]):
                held.append(bits[: ends[0]])
                starts, ends = starts[1:], ends[1:]
            if len(starts):
                pairs += linked(held)
                many = np.flatnonzero(ends[:-1] - starts[:-1] > 1)
                for a, b in zip(starts[many], ends[many], strict=True):
                    pairs += linked([bits[a:b]])
                held, key = [bits[starts[-1] : ends[-1]]], (choice[-1], shared[-1])
            yield as_batch(pairs)
        yield as_batch(linked(held))

    def linked(parts):
        marks = np.concatenate(parts).view(np.uint64) if parts else []
        return _forest(marks, distance) if len(marks) > 1 else []

    def as_batch(pairs):
        ends = np.array(pairs, dtype=np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

    return (_buckets(marks, distance).repartition("choice", "shared").sortWithinPartitions("choice", "shared")
            .select("choice", "shared", "bits").mapInArrow(search, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Fingerprints are linked at ``distance`` or fewer differing bits; ``component_id`` is the
    smallest doc_id that links reach. Equal fingerprints are one node from the start, so a
    large group of copies costs no more than one text. Null or blank texts have fingerprint
    zero and are linked like others; rows with a null doc_id keep it and never name a
    component unless all of its ids are null. Repeated rows come back as often as they went
    in, an empty table gives an empty result, and other columns are ignored.
    """
    state_root(docs.sparkSession)
    marked = with_fingerprints(docs, words).checkpoint()
    marks = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = component_ids(fingerprint_links(marks.select("bits"), distance))
    named = marks.join(roots.withColumnRenamed("node", "bits"), "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    least = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    known = named.join(least, "root").select("bits", "component_id")
    return marked.join(known, "bits").select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
