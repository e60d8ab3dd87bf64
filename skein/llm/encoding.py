"""Token ids of many texts from a ``tokenizers`` file, with every distinct piece encoded once.

A single space between two visible ASCII characters (or letters of most alphabets) always
starts a new pre-token, in tokenizers that split before words and in those that drop white
space.  So a text's ids are those of its pieces cut at such spaces, one after the other,
and a piece that was seen before needs no second encoding.  New pieces are encoded many at a
time, with a rare word of the vocabulary between them that tells where each one's ids end.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skein.llm.arrays import text_bytes

REMEMBERED = 1_000_000          # pieces kept by a Python worker; rarer ones are encoded again
TOGETHER = 256                  # new pieces in one string


class _Known:
    """Pieces that a Python worker encoded before, how many ids each has, and those ids."""

    def __init__(self):
        self.pieces = pa.array([], pa.large_binary())
        self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.uint32)


@lru_cache(maxsize=2)
def _tokenizer(path: str, content: bytes):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True      # their strings in a text are ordinary text
    return tokenizer, _marker(tokenizer), _Known()


def _marker(tokenizer) -> tuple[str, int]:
    """A space and a word with an id of its own, and that id; the last words of a vocabulary are the rarest."""
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    for number in range(tokenizer.get_vocab_size() - 1, -1, -1):
        letters = re.search("[A-Za-z]+", tokenizer.decode([number]))       # without a mark for the end of a word
        word = f" {letters[0]}" if letters else ""
        if word and ids(f" a{word} a") == [*ids(" a"), number, *ids(" a")]:
            return word, number
    raise ValueError("the tokenizer has no id for any whole word")


def _wide(lead: np.ndarray) -> np.ndarray:
    """Lead bytes of white space beyond ASCII."""
    return (lead == 0xC2) | ((lead >= 0xE1) & (lead <= 0xE3))


def _joinable(pieces: pa.Array) -> np.ndarray:
    """Whether a piece starts with a single space before a visible character and ends with one."""
    data, offsets = text_bytes(pieces)
    data, start, end = np.concatenate([np.zeros(3, np.uint8), data, np.zeros(2, np.uint8)]), offsets[:-1] + 3, offsets[1:] + 3
    after, last = data[start + 1], data[end - 1]
    return ((end - start > 1) & (data[start] == 32) & (after > 32) & ~_wide(after)
            & (last > 32) & ((last < 128) | ~(_wide(data[end - 2]) | _wide(data[end - 3]))))


def _encode_pieces(tokenizer, marker: tuple[str, int], pieces: pa.Array, joinable: int) -> tuple[np.ndarray, np.ndarray]:
    """How many ids each piece has, and those ids; the first ``joinable`` pieces are encoded together."""
    word, number = marker
    sizes, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]

    def alone(part: pa.Array) -> None:
        for one in tokenizer.encode_batch_fast(part.to_pylist(), add_special_tokens=False):
            ids.append(np.array(one.ids, np.uint32))
            sizes.append(np.array([len(ids[-1])]))

    cuts = np.append(np.arange(0, joinable, TOGETHER), joinable).astype(np.int32)
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts), pieces[:joinable]), pa.scalar(word, pieces.type)).to_pylist()
    for low, high, one in zip(cuts.tolist(), cuts[1:].tolist(), tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
        found = np.array(one.ids, np.uint32)
        marks = np.flatnonzero(found == number)
        if len(marks) == high - low - 1:
            sizes.append(np.diff(np.concatenate([[-1], marks, [len(found)]])) - 1)
            ids.append(found[found != number])
        else:                                    # a piece holds the word itself
            alone(pieces[low:high])
    alone(pieces[joinable:])
    return np.concatenate(sizes), np.concatenate(ids)


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces start: at each text, and at single spaces whose neighbours are surely visible."""
    if len(data) < 3:
        return np.unique(offsets[:-1][np.diff(offsets) > 0])
    spaces = np.flatnonzero(data == 32)
    spaces = spaces[(spaces > 2) & (spaces < len(data) - 1)]
    before, after = data[spaces - 1], data[spaces + 1]
    sure = (before > 32) & (after > 32) & ~_wide(after) & ((before < 128) | ~(_wide(data[spaces - 2]) | _wide(data[spaces - 3])))
    marks = np.zeros(len(data) + 1, bool)
    marks[spaces[sure]] = marks[offsets] = True
    return np.flatnonzero(marks[:-1])


def encode(path: str, content: bytes, texts) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a column of texts one after the other, and the offsets of its n + 1 borders.

    ``content`` is the tokenizer file; ``path`` only names it.  Nulls count as empty texts.
    """
    tokenizer, marker, known = _tokenizer(path, content)
    data, offsets = text_bytes(texts)
    starts = piece_starts(data, offsets)
    if not len(starts):
        return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
    borders = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
    pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, borders, pa.py_buffer(np.ascontiguousarray(data))])
    pieces = pieces.dictionary_encode()
    slot = pc.fill_null(pc.index_in(pieces.dictionary, value_set=known.pieces), -1).to_numpy(zero_copy_only=False).copy()
    new = np.flatnonzero(slot < 0)
    joinable = _joinable(pieces.dictionary.take(pa.array(new)))
    new = np.concatenate([new[joinable], new[~joinable]])
    slot[new] = len(known.pieces) + np.arange(len(new))
    fresh = pieces.dictionary.take(pa.array(new))
    sizes, table = _encode_pieces(tokenizer, marker, fresh.cast(pa.large_string()), int(joinable.sum()))
    sizes, table = np.concatenate([known.sizes, sizes]), np.concatenate([known.ids, table])
    first = np.cumsum(sizes) - sizes
    if len(new) and (room := REMEMBERED - len(known.pieces)) > 0:
        known.pieces = pa.concat_arrays([known.pieces, fresh[:room]])
        known.sizes = sizes[:len(known.pieces)]
        known.ids = table[:known.sizes.sum()]
    which = slot[pieces.indices.to_numpy()]
    count = sizes[which]
    ends = np.cumsum(count)
    out = table[np.arange(ends[-1]) + np.repeat(first[which] - ends + count, count)]
    return out, np.concatenate([[0], ends])[np.searchsorted(starts, offsets)]


def load_file(spark, path: str) -> bytes:
    """A small file's bytes, read on the driver or, where it isn't there, by Spark."""
    if os.path.exists(path):
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).first().content)
