"""Vectorised access to text columns of Arrow batches.

The operators look at whole texts byte by byte. These helpers expose a text column
as one ``uint8`` array with document offsets, find its words and give every word a
64-bit hash, all without a Python object per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES, MOST_TEXTS = 2 << 20, 1 << 20

_U64 = np.uint64
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32]] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1),
         *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers over all 64 bits (a bijection)."""
    x = x.astype(_U64, copy=True)
    x ^= x >> _U64(30)
    x *= _U64(0xBF58476D1CE4E5B9)
    x ^= x >> _U64(27)
    x *= _U64(0x94D049BB133111EB)
    x ^= x >> _U64(31)
    return x


_BYTE_CODE = mix(np.arange(1, 257, dtype=_U64))
_BASE = 0x9E3779B97F4A7C15


def _powers(n: int) -> np.ndarray:
    p = np.full(max(n, 1), _BASE, dtype=_U64)
    p[0] = 1
    return np.cumprod(p, dtype=_U64)


def slices(batches, column: str, max_bytes: int = SLICE_BYTES, also: str | None = None):
    """Cut record batches so that ``column`` (with ``also``) holds about ``max_bytes`` in each.

    A single longer text forms a slice of its own; texts are never cut.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        if also:
            size = size + pc.fill_null(pc.binary_length(batch.column(also)), 0).to_numpy(zero_copy_only=False)
        end = np.cumsum(size.astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = end[at - 1] if at else 0
            to = min(max(int(np.searchsorted(end, before + max_bytes, side="right")), at + 1), at + MOST_TEXTS)
            yield batch.slice(at, to - at)
            at = to


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and the offset of each text; null is empty."""
    column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def word_places(raw: np.ndarray, offsets: np.ndarray, letters_only: bool = False):
    """Every word as (start, end) arrays, the word offset of each document, and which bytes lie in words.

    Words are runs without white space; with ``letters_only`` they are runs of letters and digits.
    """
    inside = _LETTER[raw] if letters_only else ~_SPACE[raw]
    first = np.zeros(len(raw) + 1, dtype=bool)
    first[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(raw) else inside
    after = np.concatenate((inside[1:], [False])) if len(raw) else inside
    start = np.flatnonzero(inside & (~before | first[:-1]))
    end = np.flatnonzero(inside & (~after | first[1:])) + 1
    return start, end, np.searchsorted(start, offsets), inside


def lower_case(raw: np.ndarray) -> np.ndarray:
    """The bytes with ASCII letters in lower case."""
    return _LOWER[raw]


def words(raw: np.ndarray, offsets: np.ndarray, letters_only: bool = False):
    """Every word as (start, end, hash) arrays and the word offset of each document.

    See :func:`word_places`; with ``letters_only``, the case of ASCII letters doesn't count.
    """
    start, end, at, inside = word_places(raw, offsets, letters_only)
    if not len(start):
        return start, end, np.zeros(0, _U64), at
    size = end - start
    code = raw[inside]
    value = _BYTE_CODE[_LOWER[code] if letters_only else code]
    head = np.cumsum(size) - size
    value *= _powers(int(size.max()))[np.arange(len(value)) - np.repeat(head, size)]
    return start, end, mix(np.add.reduceat(value, head)), at


def ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``start[i], start[i] + 1, ...`` with ``count[i]`` numbers each, in a row."""
    head = np.cumsum(count) - count
    return np.arange(int(count.sum())) - np.repeat(head - start, count)


def run_ends(*keys: pa.Array) -> np.ndarray:
    """For every row, where the run of rows with equal keys around it ends."""
    n = len(keys[0])
    new = np.zeros(max(n - 1, 0), dtype=bool)
    for key in keys:
        new |= pc.not_equal(key.slice(1), key.slice(0, max(n - 1, 0))).to_numpy(zero_copy_only=False)
    ends = np.append(np.flatnonzero(new) + 1, n)
    return ends[np.searchsorted(ends, np.arange(n), side="right")]


def whole_groups(batches, key: str, max_bytes: int = SLICE_BYTES):
    """Record batches of whole groups from rows that come sorted by ``key``.

    A batch ends at the first change of the key after ``max_bytes``; only a larger group
    makes a larger batch.
    """
    def joined(parts):
        return pa.Table.from_batches(parts).combine_chunks().to_batches()[0]

    waiting, size = [], 0
    for batch in batches:
        if batch.num_rows == 0:
            continue
        waiting.append(batch)
        size += batch.nbytes
        last = batch.column(key)[-1]
        if size < max_bytes or waiting[0].column(key)[0] == last:
            continue
        rows = joined(waiting)
        cut = int(pc.index(rows.column(key), last).as_py())
        yield rows.slice(0, cut)
        waiting = [rows.slice(cut)]
        size = waiting[0].nbytes
    if waiting:
        yield joined(waiting)
