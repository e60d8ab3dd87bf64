"""NumPy views of text columns: bytes, words, lines and 64-bit hashes of runs of them.

A batch of texts is one byte buffer with offsets, so that tokenising and hashing
take a few array passes instead of a Python call per word.  Null texts are empty.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U = np.uint64
BASE = 0x9E3779B97F4A7C15           # odd: multiplying by it loses nothing modulo 2**64
SHORT = 64                          # longest span that is hashed eight bytes at a time


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def text_bytes(column) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column in one array, and the offsets of its n + 1 borders."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays([c.cast(pa.large_string()) for c in column.chunks]) if column.num_chunks \
            else pa.array([], pa.large_string())
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text index of every word ``[^\\x20\\x09-\\x0D]+``, in text order."""
    inside = (data != 32) & ((data < 9) | (data > 13))
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    borders = offsets
    before[borders] = False            # a word never continues into the next text
    starts = np.flatnonzero(inside & ~before[:-1])
    after[borders] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; equal bytes give equal hashes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, U, padded, strides=(1,))      # the eight bytes from any position
    size = ends - starts
    out = mix(size.astype(U) + U(1))
    # most spans end within eight bytes, so these are read for all at once
    short = mix(out * U(BASE) + (eight[starts] << (np.maximum(0, 8 - size).astype(U) * U(8))))
    out = np.where(size > 0, short, out)
    left, done = np.flatnonzero(size <= SHORT), 8
    while len(left := left[size[left] > done]):
        spare = np.maximum(0, done + 8 - size[left]).astype(U) * U(8)
        out[left] = mix(out[left] * U(BASE) + (eight[starts[left] + done] << spare))
        done += 8
    for i in np.flatnonzero(size > SHORT):
        out[i] = int.from_bytes(blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest(), "little")
    return out


def window_hashes(items: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive items; run i starts at item i."""
    n = len(items) - width + 1
    if n <= 0:
        return np.zeros(0, U)
    total, done, part, size = np.zeros(n, U), 0, items, 1
    while True:                        # runs of 1, 2, 4, ... items make up any width
        if width & size:
            total += part[done:done + n] * U(pow(BASE, done, 1 << 64))
            done += size
        if done == width:
            return mix(total)
        part = part[:-size] + part[size:] * U(pow(BASE, size, 1 << 64))
        size *= 2


def repeated_values(ordered: np.ndarray) -> np.ndarray:
    """The values that occur twice or more in a sorted array, once each."""
    same = ordered[1:] == ordered[:-1]
    return ordered[1:][same & ~np.concatenate([[False], same[:-1]])] if len(same) else ordered[:0]


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    ordered = np.sort(values)
    return ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])] if len(ordered) else ordered


def contains(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each 64-bit hash occurs in a sorted array of them.

    A table of low bits sorts out most values that don't; the others are looked up by binary search.
    """
    if not len(ordered):
        return np.zeros(len(values), bool)
    low = U((1 << max(10, (16 * len(ordered)).bit_length())) - 1)
    table = np.zeros(int(low) + 1, bool)
    table[ordered & low] = True
    found = table[values & low]
    asked = values[found]
    found[found] = ordered[np.minimum(np.searchsorted(ordered, asked), len(ordered) - 1)] == asked
    return found


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = 4 << 20):
    """Parts of a batch of about ``limit`` text bytes each, so that working arrays stay small."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for low, high in zip(cuts, cuts[1:]):
        if high > low:
            yield batch.slice(low, high - low)
