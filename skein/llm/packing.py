"""Packing of tokenised documents into sequences of a fixed length by best fit, longest first."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.context import ship_package
from skein.llm.arrays import slices
from skein.llm.encoding import encode, load_file

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"
PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


class OpenBins:
    """Open bins by free space: a segment tree over capacities finds the tightest that fits."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)              # open bins below each node
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, free: int, bin_: int) -> None:
        self.bins[free].append(bin_)
        self._add(free, 1)

    def _add(self, free: int, change: int) -> None:
        node = free + self.size
        while node:
            self.count[node] += change
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """The bin with the least free space of at least ``need``, and that space; None if all are too full."""
        node = need + self.size
        while not self.count[node]:                     # up to a right neighbour that has bins
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
            if node & (node - 1) == 0:                  # past the last leaf of this level
                return None
        while node < self.size:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        free = node - self.size
        self._add(free, -1)
        return self.bins[free].pop(), free


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item, longest items first, each into the tightest open bin."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_, made = OpenBins(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        found = open_.take(need)
        if found is None:
            found, made = (made, capacity), made + 1
        bin_, free = found
        bins[i], offsets[i] = bin_, capacity - free
        if free > need:
            open_.put(free - need, bin_)
    return bins, offsets


def document_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, ids: bool = True) -> DataFrame:
    """Token pieces of at most ``capacity`` ids: (doc_id, piece, start, length, ids_crc32, ids).

    ``end_id`` closes every document, so an empty or null text is one piece of one id.  Only
    documents longer than ``capacity`` are cut, and only their first piece may be shorter.
    """
    ship_package(docs.sparkSession)
    content = docs.sparkSession.sparkContext.broadcast(load_file(docs.sparkSession, tokenizer))

    def cut(batches):
        for batch in batches:
            for part in slices(batch):
                tokens, offsets = encode(tokenizer, content.value, part.column("text"))
                rows = []
                for doc_id, low, high in zip(part.column("doc_id").to_pylist(), offsets.tolist(), offsets[1:].tolist()):
                    own = np.append(tokens[low:high], np.uint32(end_id)).astype("<u4")
                    start, piece = 0, 0
                    while start < len(own):
                        end = start + ((len(own) - start) % capacity or capacity)
                        rows.append((doc_id, piece, start, end - start, zlib.crc32(own[start:end]),
                                     own[start:end].view("<i4") if ids else None))
                        start, piece = end, piece + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, group: int = 50_000) -> DataFrame:
    """Place every piece of every document: its ``sequence_id`` and ``offset`` there.

    Sequences hold at most ``capacity`` ids without gaps.  Documents are dealt by hash into
    groups of about ``group``, packed apart by best fit, longest first; with so many pieces a
    group leaves only its last sequences partly empty.  Full pieces fill a sequence each.
    Null and empty texts hold only the end id; rows that repeat an id are packed one by one.
    """
    groups = max(1, math.ceil(docs.count() / group))
    pieces = document_pieces(docs, tokenizer, capacity, end_id, ids=False).drop("ids")

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
        bins, offsets = best_fit(table["length"].to_numpy(), capacity)
        number = table["group"][0].as_py()
        return table.drop_columns(["group"]).append_column("sequence_id", pa.array(bins * groups + number)) \
            .append_column("offset", pa.array(offsets))

    # nearly equal lengths meet in every group, as documents are dealt at random
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("int"))
    return dealt.groupBy("group").applyInArrow(place, PLACED)
