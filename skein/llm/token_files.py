"""Token files with random access: directly addressable codes in Parquet segments.

An id is split into chunks of eight bits.  All lowest chunks form the first level, the next
chunks of those ids that have any form the second, and so on; a bitmap marks the ids that
continue, and a directory counts the marks before every 512th.  The id at any position is
found with one count per level, without decoding its neighbours.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.context import ship_package
from skein.llm.arrays import slices
from skein.llm.encoding import encode, load_file

STEP = 512                                     # ids between two entries of a rank directory
SEGMENT = "part int, segment int, doc_ids array<long>, sizes array<long>, n_tokens long, codes binary"
READ = "part int, segment int, doc_id long, before long, n_tokens long, ids_crc32 long, ids array<int>"


def to_codes(ids: np.ndarray) -> bytes:
    """Directly addressable codes of unsigned 32-bit ids."""
    sizes, parts, rest = [], [], np.asarray(ids, np.uint32)
    while len(rest) or not sizes:
        more = rest > 255
        bits = np.packbits(more)
        counts = np.add.reduceat(more, np.arange(0, len(more), STEP), dtype=np.uint32) if len(more) else np.zeros(0, np.uint32)
        sizes.append(len(rest))
        parts += [rest.astype(np.uint8).tobytes(), bits.tobytes(), (np.cumsum(counts, dtype=np.uint32) - counts).tobytes()]
        rest = rest[more] >> 8
    return np.array([len(sizes), *sizes], "<u4").tobytes() + b"".join(parts)


class Codes:
    """Read access to the ids in ``to_codes``'s result: ``codes[i]`` and ``codes.range(a, b)``."""

    def __init__(self, data: bytes):
        levels = int(np.frombuffer(data, "<u4", 1)[0])
        sizes = np.frombuffer(data, "<u4", levels, 4).tolist()
        self.length, self.levels, at = sizes[0], [], 4 + 4 * levels
        for n in sizes:
            level = []
            for kind, size in ((np.uint8, n), (np.uint8, -(-n // 8)), ("<u4", -(-n // STEP))):
                level.append(np.frombuffer(data, kind, size, at))
                at += level[-1].nbytes
            self.levels.append(level)

    def __len__(self) -> int:
        return self.length

    def _marks_before(self, level: int, at: int) -> int:
        """Ids before ``at`` in a level that continue in the next one."""
        _, bits, directory = self.levels[level]
        if not len(directory):
            return 0
        block = min(at // STEP, len(directory) - 1)
        start = block * STEP
        return int(directory[block]) + int(np.unpackbits(bits[start // 8:-(-at // 8)])[:at - start].sum())

    def __getitem__(self, at: int) -> int:
        if not 0 <= at < self.length:
            raise IndexError(at)
        value = 0
        for level, (chunks, bits, _) in enumerate(self.levels):
            value |= int(chunks[at]) << (8 * level)
            if not bits[at // 8] >> (7 - at % 8) & 1:
                break
            at = self._marks_before(level, at)
        return value

    def range(self, low: int, high: int) -> np.ndarray:
        """The ids from ``low`` up to ``high``."""
        out, at = np.zeros(high - low, np.uint32), np.arange(high - low)
        for level, (chunks, bits, _) in enumerate(self.levels):
            out[at] |= chunks[low:high].astype(np.uint32) << np.uint32(8 * level)
            marks = np.unpackbits(bits[low // 8:-(-high // 8)])[low % 8:low % 8 + high - low].astype(bool)
            at = at[marks]
            if not len(at):
                break
            low = self._marks_before(level, low)
            high = low + len(at)
        return out


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int) -> None:
    """Encode every document and write the ids to a new folder ``path``, in ascending ``doc_id`` order.

    ``end_id`` closes each document; null and empty texts hold only that.  A null id comes
    first; rows that repeat an id follow each other in order of their text.  A segment row
    holds the documents of about eight megabytes of text and the codes of their ids.
    """
    ship_package(docs.sparkSession)
    content = docs.sparkSession.sparkContext.broadcast(load_file(docs.sparkSession, tokenizer))

    def segments(batches):
        part, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            for texts in slices(batch, limit=8 << 20):
                ids, offsets = encode(tokenizer, content.value, texts.column("text"))
                ids = np.insert(ids, offsets[1:], end_id)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), pa.array([number], pa.int32()),
                     pa.array([texts.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                     pa.array([np.diff(offsets) + 1], pa.list_(pa.int64())),
                     pa.array([len(ids)], pa.int64()), pa.array([to_codes(ids)], pa.binary())],
                    names=["part", "segment", "doc_ids", "sizes", "n_tokens", "codes"])
                number += 1

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    (rows.repartitionByRange(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "doc_id")
     .sortWithinPartitions("doc_id", "text").mapInArrow(segments, SEGMENT).write.parquet(path))


def read_tokens(spark: SparkSession, path: str, ids: bool = True) -> DataFrame:
    """The documents in token files: (doc_id, start, n_tokens, ids_crc32, ids).

    ``start`` counts the ids of all documents before; ``ids=False`` leaves ``ids`` null.
    """
    def documents(batches):
        for batch in batches:
            for row in range(batch.num_rows):               # one segment at a time
                one = {n: batch.column(n)[row].as_py() for n in batch.schema.names}
                tokens = (codes := Codes(one["codes"])).range(0, len(codes))
                sizes = np.array(one["sizes"], np.int64)
                ends = np.cumsum(sizes)
                parts = [tokens[a:b].astype("<u4") for a, b in zip(ends - sizes, ends)]
                n = len(parts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([one["part"]] * n, pa.int32()), pa.array([one["segment"]] * n, pa.int32()),
                     pa.array(one["doc_ids"], pa.int64()), pa.array(ends - sizes), pa.array(sizes),
                     pa.array([zlib.crc32(p) for p in parts], pa.int64()),
                     pa.array([p.view("<i4") if ids else None for p in parts], pa.list_(pa.int32()))],
                    names=["part", "segment", "doc_id", "before", "n_tokens", "ids_crc32", "ids"])

    files = spark.read.schema(SEGMENT).parquet(path)
    earlier = lambda by: by.rowsBetween(Window.unboundedPreceding, -1)
    # one row per written partition, then one per segment of a partition
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("all")).select(
        "part", F.coalesce(F.sum("all").over(earlier(Window.orderBy("part"))), F.lit(0)).alias("_part"))
    heads = files.select("part", "segment", F.coalesce(
        F.sum("n_tokens").over(earlier(Window.partitionBy("part").orderBy("segment"))), F.lit(0)).alias("_segment"))
    return (files.select("part", "segment", "doc_ids", "sizes", "codes").mapInArrow(documents, READ)
            .join(heads.join(parts, "part"), ["part", "segment"])
            .select("doc_id", (F.col("before") + F.col("_segment") + F.col("_part")).alias("start"),
                    "n_tokens", "ids_crc32", "ids"))
