"""Blocks of documents that look things up in each other through compact messages.

Documents are dealt by id into blocks of a few megabytes.  A step over a block sends
sorted arrays of 64-bit keys to *buckets* (ranges of the key space); a bucket merges
what all blocks sent and answers each of them.  Repeated keys leave a block once, so a
key that a third of all rows share reaches its bucket once per block.  The shuffled texts
are the same in every step, so Spark deals them out once and reuses the shuffle files.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MESSAGE = "bucket int, block int, keys binary, more binary"
SCHEMA = pa.schema([("bucket", pa.int32()), ("block", pa.int32()), ("keys", pa.binary()), ("more", pa.binary())])


def text_blocks(docs: DataFrame, block_bytes: int = 2 << 20, others: bool = False) -> tuple[DataFrame, int]:
    """``docs`` as (block, doc_id, text), null texts empty, and the number of blocks.

    With ``others``, a struct ``row`` takes the whole row along, but for its text.
    """
    row = [F.struct(*[F.col(c) if c != "text" else F.lit(None).cast("string").alias(c) for c in docs.columns]).alias("row")] if others else []
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, math.ceil(size / block_bytes))
    return docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(count)).cast("int").alias("block"),
                       F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"), *row), count


def in_order(table: pa.Table) -> pa.Table:
    """Rows of a block by document id, repeated ids by text: the same order in every step."""
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def send(block: int, count: int, keys: np.ndarray, *more: np.ndarray) -> pa.Table:
    """Messages with the sorted ``keys`` and the arrays that go with them, one per bucket."""
    bucket = ((keys >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
    cuts = np.searchsorted(bucket, np.arange(count + 1, dtype=np.uint64))
    used = np.flatnonzero(np.diff(cuts))
    return pa.table([pa.array(used, pa.int32()), pa.array([block] * len(used), pa.int32()),
                     pa.array([keys[cuts[b]:cuts[b + 1]].tobytes() for b in used], pa.binary()),
                     pa.array([b"".join(m[cuts[b]:cuts[b + 1]].tobytes() for m in more) for b in used], pa.binary())],
                    schema=SCHEMA)


def answers(rows: list[tuple[int, bytes, bytes]]) -> pa.Table:
    """Messages from a bucket back to blocks."""
    return pa.table([pa.array([0] * len(rows), pa.int32()), pa.array([r[0] for r in rows], pa.int32()),
                     pa.array([r[1] for r in rows], pa.binary()), pa.array([r[2] for r in rows], pa.binary())],
                    schema=SCHEMA)


def squeezed(values: np.ndarray, width: int) -> bytes:
    """Unsigned numbers of at most ``width`` bytes, compressed one byte plane after the other."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T)
    return len(values).to_bytes(4, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def opened(data: bytes, width: int) -> np.ndarray:
    """The numbers in ``squeezed``'s result, as 64-bit ones."""
    n = int.from_bytes(data[:4], "little")
    out = np.zeros((n, 8), np.uint8)
    out[:, :width] = np.frombuffer(pa.decompress(data[4:], n * width, "zstd", asbytes=True), np.uint8).reshape(width, n).T
    return out.view("<u8").ravel()


def received(table: pa.Table, dtype=np.uint64, column: str = "keys") -> np.ndarray:
    """The arrays of all messages in a row."""
    return np.frombuffer(b"".join(table[column].to_pylist()), dtype)


def shared_keys(table: pa.Table) -> pa.Table:
    """Bucket step: answer every block with those of its keys that another block sent too."""
    from skein.llm.arrays import contains, repeated_values

    parts = [np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()]
    again = repeated_values(np.sort(np.concatenate(parts)))
    rows = []
    for block, keys in zip(table["block"].to_pylist(), parts):
        found = keys[contains(again, keys)]
        if len(found):
            rows.append((block, found.tobytes(), b""))
    return answers(rows)
