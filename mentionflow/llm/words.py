"""Words and their hashes for whole batches of texts, computed with numpy.

A word is a run of bytes other than the ASCII blanks (space, tab, newline,
vertical tab, form feed, carriage return). All functions work on the byte
buffer of an Arrow string column, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
#: Also splits at ASCII punctuation, so "word," and "word" are one.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_RANDOM = np.random.default_rng(20240607)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_UNSTEP = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_PLACE = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Bytes of text that are hashed at a time, or one longer word.
HASHED_TOGETHER = 1 << 19
_LOWER = np.arange(256)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


class Powers:
    """Powers of an odd number modulo 2**64, grown on demand."""

    def __init__(self, base: np.uint64):
        self.base, self.values = base, np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            steps = np.full(max(n, 1 << 16), self.base, dtype=np.uint64)
            steps[0] = 1
            self.values = np.cumprod(steps, dtype=np.uint64)
        return self.values[:n]


_UP, _DOWN = Powers(_STEP), Powers(_UNSTEP)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each row starts in them (one more entry than rows).

    Null rows are empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def word_starts(data: np.ndarray, rows: np.ndarray, blanks: np.ndarray = _BLANK) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts, and for each row the number of words before it."""
    full = ~blanks[data]
    first = full.copy()
    first[1:] &= ~full[:-1]
    at = rows[:-1][rows[:-1] < len(data)]
    first[at] = full[at]
    starts = np.flatnonzero(first)
    return starts, np.searchsorted(starts, rows)


def word_hashes(data: np.ndarray, starts: np.ndarray, lower: bool = False,
                blanks: np.ndarray = _BLANK) -> np.ndarray:
    """A 64-bit hash of each word; ``lower`` ignores the case of A to Z."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    table = np.where(blanks, np.uint64(0), _BYTE[_LOWER] if lower else _BYTE)
    hashes = np.zeros(len(starts), dtype=np.uint64)
    # Some words at a time, so the numbers made for each byte stay few; a word's hash does not depend on its place.
    at = 0
    while at < len(starts):
        begin = starts[at]
        until = max(int(np.searchsorted(starts, begin + HASHED_TOGETHER)), at + 1)
        some = table[data[begin:starts[until] if until < len(starts) else len(data)]]
        some *= _UP.upto(len(some))
        mine = starts[at:until] - begin
        hashes[at:until] = np.add.reduceat(some, mine) * _DOWN.upto(int(mine[-1]) + 1)[mine]
        at = until
    return mix(hashes)


def window_hashes(words: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """A hash of each run of ``length`` words; those that cross a row's end are the caller's to drop."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(length):
        total += words[k:k + n] * _PLACE[(k + 17 * seed) % 64]
    return mix(total)


def pieces(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row ranges whose texts hold about ``max_bytes``, or one longer text."""
    if not batch.num_rows:
        return
    _, rows = text_bytes(batch.column(batch.schema.get_field_index(column)))
    begin = 0
    while begin < batch.num_rows:
        end = int(np.searchsorted(rows, rows[begin] + max_bytes, side="right")) - 1
        end = min(max(end, begin + 1), batch.num_rows)
        yield batch.slice(begin, end - begin)
        begin = end
