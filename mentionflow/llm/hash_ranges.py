"""Sending many hashes per document to the task that owns their range, in few rows."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text whose hashes one range holds on average.
RANGE_BYTES = 12 << 20
#: Bytes of a hash that are sent, besides the number of its range.
WIDTH = 7
DEALT_SCHEMA = "part INT, ids BINARY, counts BINARY, hashes BINARY"


def range_count(docs: DataFrame) -> int:
    """How many ranges the hashes of these texts need; grows with the texts."""
    return max(64, math.ceil((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / RANGE_BYTES))


def narrow(hashes: np.ndarray) -> bytes:
    """The low bytes of each hash; the high ones follow from its range."""
    return np.ascontiguousarray(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :WIDTH]).tobytes()


def widen(data: bytes) -> np.ndarray:
    full = np.zeros((len(data) // WIDTH, 8), dtype=np.uint8)
    full[:, :WIDTH] = np.frombuffer(data, dtype=np.uint8).reshape(-1, WIDTH)
    return full.view("<u8").ravel()


def deal(ids: np.ndarray, counts: np.ndarray, hashes: np.ndarray, ranges: int) -> pa.RecordBatch:
    """One row for each range: the documents with hashes in it, how many each has, and the hashes."""
    part = (((hashes >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)).astype(np.uint32)
    owner = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(ranges + 1))
    rows = []
    for k in np.flatnonzero(np.diff(cuts)):
        mine = order[cuts[k]:cuts[k + 1]]
        who, n = np.unique(owner[mine], return_counts=True)
        rows.append((int(k), ids[who].astype("<i8").tobytes(), n.astype("<u4").tobytes(), narrow(hashes[mine])))
    kinds = (pa.int32(), pa.binary(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], t) for c, t in enumerate(kinds)],
                                      names=["part", "ids", "counts", "hashes"])


def gathered(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A range's documents and hashes in order of the hashes, where each hash begins, and how often it occurs."""
    ids = np.concatenate([np.repeat(np.frombuffer(i, "<i8"), np.frombuffer(n, "<u4"))
                          for i, n in zip(table.column("ids").to_pylist(), table.column("counts").to_pylist())])
    hashes = np.concatenate([widen(h) for h in table.column("hashes").to_pylist()])
    order = np.argsort(hashes, kind="stable")
    ids, hashes = ids[order], hashes[order]
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    return ids, hashes, first, np.diff(np.append(first, len(hashes)))
