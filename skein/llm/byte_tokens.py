"""Byte-level BPE from a rank file: encoding in overlapping chunks, decoding to exact bytes.

A text is pre-tokenised in chunks that overlap.  From the first place where two neighbours
both start a pre-token, they agree on all that follows, so one takes over from the other
there.  The stitched pieces are then encoded, each distinct piece once.
"""

from __future__ import annotations

import base64
import hashlib
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.context import ship_package
from skein.llm.arrays import slices
from skein.llm.encoding import load_file

#: The public split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 400_000
RESULT = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, ids array<int>"


@lru_cache(maxsize=2)
def coder(content: bytes, pattern: str = PATTERN):
    """Encoder, compiled pattern, bytes of each id, and the pieces remembered by this worker."""
    import regex
    import tiktoken

    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines()) if a}
    encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    return encoding, regex.compile(pattern), {i: b for b, i in ranks.items()}, {}


def chunk_starts(split, text: str, low: int, high: int) -> list[int]:
    """Places where pre-tokens of ``text[low:high]`` start, cut as if a text began at ``low``.

    The last pre-token may be cut short by ``high``; it and one before it aren't reported
    unless ``high`` is the end of the text.
    """
    starts = [m.start() for m in split.finditer(text, low, high)]
    return starts if high >= len(text) else starts[:-2]


def pre_tokens(split, text: str, chunk: int = 1 << 16, overlap: int = 1 << 10) -> list[str]:
    """The pre-tokens of a text, found chunk by chunk and stitched where neighbours agree."""
    if len(text) <= chunk + overlap:
        return split.findall(text)
    starts, low = [], 0
    while low < len(text):
        high = min(len(text), low + chunk + overlap)
        found = chunk_starts(split, text, low, high)
        if low:
            mine = set(found)
            meet = next((i for i in range(len(starts) - 1, -1, -1) if starts[i] in mine), None)
            if meet is None:                 # a pre-token spans the overlap: go on from its start without a cut
                starts += [m.start() for m in split.finditer(text, starts.pop() if starts else 0)]
                break
            found = found[found.index(starts[meet]):]
            del starts[meet:]
        starts += found
        if high == len(text):
            break
        low += chunk
    return [text[a:b] for a, b in zip(starts, [*starts[1:], len(text)])]


def encode_documents(docs: DataFrame, ranks: str, pattern: str = PATTERN, ids: bool = True) -> DataFrame:
    """Ids of every text, and the bytes they decode to.

    Returns one row per input row: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids
    joined by commas), ``decoded_sha256`` (of the decoded bytes) and ``ids`` (null with
    ``ids=False``).  Null and empty texts have no ids; special tokens are ordinary text; other
    columns are ignored.
    """
    ship_package(docs.sparkSession)
    content = docs.sparkSession.sparkContext.broadcast(load_file(docs.sparkSession, ranks))

    def run(batches):
        encoding, split, back, known = coder(content.value, pattern)
        for batch in batches:
            for part in slices(batch):
                rows = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    pieces = pre_tokens(split, text or "")
                    for piece in set(pieces).difference(known):
                        if len(known) >= REMEMBERED:
                            known.clear()
                            for again in set(pieces):
                                known[again] = _encoded(encoding, back, again)
                            break
                        known[piece] = _encoded(encoding, back, piece)
                    found = [known[p] for p in pieces]
                    rows.append((doc_id, sum(f[0] for f in found),
                                 hashlib.sha256(",".join([f[1] for f in found]).encode()).hexdigest(),
                                 hashlib.sha256(b"".join([f[2] for f in found])).hexdigest(),
                                 [int(i) for f in found for i in f[1].split(",")] if ids else None))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32())))],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, RESULT)


def _encoded(encoding, back: dict[int, bytes], piece: str) -> tuple[int, str, bytes]:
    """Number of ids of a pre-token, the ids as text, and the bytes that they decode to."""
    ids = encoding.encode_single_piece(piece.encode("utf-8", "replace")) if hasattr(encoding, "encode_single_piece") \
        else encoding._encode_single_piece(piece.encode("utf-8", "replace"))
    return len(ids), ",".join(map(str, ids)), b"".join([back[i] for i in ids])
