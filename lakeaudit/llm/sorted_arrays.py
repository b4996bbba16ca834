"""Large sorted tables of numbers, made by Spark and mapped into memory by tasks.

Tasks send sorted arrays instead of single rows.  Each shard is merged by one
task and kept as plain arrays in a shared folder, where any task looks keys up.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs as files

PACKED = "shard bigint, keys binary, held binary"


def planes(values: np.ndarray) -> bytes:
    """The bytes of all values by significance, which compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def from_planes(data: bytes, kind) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def packed(shards: np.ndarray, keys: np.ndarray, values: np.ndarray):
    """A batch with one row for each shard of the sorted keys."""
    cuts = np.flatnonzero(np.diff(shards)) + 1
    parts = list(zip(np.split(shards, cuts), np.split(keys, cuts), np.split(values, cuts)))
    return pa.RecordBatch.from_arrays(
        [pa.array([int(s[0]) for s, _, _ in parts], pa.int64()),
         pa.array([planes(np.diff(k, prepend=np.uint64(0))) for _, k, _ in parts], pa.binary()),
         pa.array([planes(v) for _, _, v in parts], pa.binary())],
        ["shard", "keys", "held"])


def unpacked(table: pa.Table, kind) -> tuple[np.ndarray, np.ndarray]:
    """All keys of a shard's rows in order, and the values beside them."""
    keys = np.concatenate([np.cumsum(from_planes(k, np.uint64), dtype=np.uint64)
                           for k in table["keys"].to_pylist()])
    values = np.concatenate([from_planes(v, kind) for v in table["held"].to_pylist()])
    order = np.argsort(keys, kind="stable")
    return keys[order], values[order]


def firsts(keys: np.ndarray) -> np.ndarray:
    """Where each distinct one of the sorted keys starts."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))


def save(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array whole: a task that runs twice replaces equal content."""
    store, path = files.FileSystem.from_uri(folder)
    part = f"{path}/{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        out.write(np.ascontiguousarray(values).data)
    store.move(part, f"{path}/{name}")


class Mapped:
    """Arrays of a folder, mapped into memory.  Files of a store that
    cannot be mapped are copied to the worker's temporary folder for as long as
    the task runs."""

    def __init__(self, folder: str):
        self.store, self.path = files.FileSystem.from_uri(folder)
        self.here = None

    def read(self, name: str, kind) -> np.ndarray:
        path = f"{self.path}/{name}"
        if not isinstance(self.store, files.LocalFileSystem):
            self.here = self.here or tempfile.TemporaryDirectory()
            local = os.path.join(self.here.name, name)
            if not os.path.exists(local):
                files.copy_files(path, local, source_filesystem=self.store,
                                 destination_filesystem=files.LocalFileSystem())
            path = local
        return np.memmap(path, kind, "r") if os.path.getsize(path) else np.zeros(0, kind)


@dataclass
class Shards:
    """Sorted arrays of keys in several files, in key order."""

    name: str
    numbers: list[int]
    firsts: np.ndarray
    starts: np.ndarray

    def find(self, mapped: Mapped, keys: np.ndarray, columns: dict[str, type]) -> tuple:
        """Position of each of the sorted ``keys`` among all keys (-1 if it is
        missing), and the values of further arrays there (0 if missing)."""
        at = np.full(len(keys), -1, np.int64)
        values = [np.zeros(len(keys), kind) for kind in columns.values()]
        cuts = np.searchsorted(keys, self.firsts).tolist() + [len(keys)]
        for i, number in enumerate(self.numbers):
            own = slice(cuts[i], cuts[i + 1])
            if own.start == own.stop:
                continue
            held = mapped.read(f"{self.name}-{number}", np.uint64)
            spot = np.searchsorted(held, keys[own])
            spot[spot == len(held)] = 0
            found = held[spot] == keys[own]
            at[own] = np.where(found, spot + self.starts[i], -1)
            for value, (column, kind) in zip(values, columns.items()):
                value[own] = np.where(found, mapped.read(f"{column}-{number}", kind)[spot], 0)
        return at, values


def shards_of(name: str, rows: list) -> Shards:
    rows = sorted(rows, key=lambda r: r["shard"])
    sizes = np.array([r["size"] for r in rows], np.int64)
    return Shards(name, [r["shard"] for r in rows],
                  np.array([r["first"] % (1 << 64) for r in rows], np.uint64), np.cumsum(sizes) - sizes)
