"""Helpers for operators that work on Arrow record batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa


def values(column: pa.Array, step: int = 256) -> Iterator:
    """The column's values as Python objects, turned over a few rows at a time so that a
    batch of long texts is never held twice."""
    for start in range(0, len(column), step):
        yield from column.slice(start, step).to_pylist()


def integer_lists(column: pa.ListArray) -> Iterator[list[int]]:
    """The lists of an array column of integers; null gives an empty list."""
    flat, sizes = column.flatten().to_numpy(), column.value_lengths().fill_null(0).to_numpy()
    end = 0
    for size in sizes.tolist():
        end += size
        yield flat[end - size : end].tolist()


def with_columns(batch: pa.RecordBatch, new: dict[str, pa.Array]) -> pa.RecordBatch:
    """The batch with columns added, or replaced in place where the name exists."""
    names, arrays = list(batch.schema.names), list(batch.columns)
    for name, array in new.items():
        if name in names:
            arrays[names.index(name)] = array
        else:
            names.append(name)
            arrays.append(array)
    return pa.RecordBatch.from_arrays(arrays, names=names)


class RecentCache:
    """A cache of two generations: at ``limit`` entries the older one is let go, so memory
    stays bounded while frequent keys survive. Keys of more than LONGEST characters are worked
    out each time: they seldom come again, and would let the cache grow with the texts."""

    LONGEST = 40

    def __init__(self, make: Callable, limit: int):
        self._make, self._limit = make, limit
        self.recent: dict = {}
        self._old: dict = {}

    def all(self, keys: list[str | tuple]) -> list:
        found = list(map(self.recent.get, keys))
        if None in found:
            for i, value in enumerate(found):
                if value is None:
                    found[i] = self.one(keys[i])
        return found

    def one(self, key: str | tuple):
        value = self.recent.get(key)
        if value is None:
            if len(key) > self.LONGEST:
                return self._make(key)
            value = self._old.get(key)
            if value is None:
                value = self._make(key)
            if len(self.recent) >= self._limit:
                self._old = self.recent.copy()
                self.recent.clear()
            self.recent[key] = value
        return value
