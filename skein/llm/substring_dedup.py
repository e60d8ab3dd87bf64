"""Removal of repeated word passages, found through difference-cover anchors.

Positions of a document are taken modulo 13, and only those in the perfect difference
set {0, 1, 3, 9} get an anchor, a hash of the next eight words.  Any two starts i and j
have a shift k < 13 that puts both i + k and j + k on cover positions, so two equal
passages of 20 words share an aligned anchor inside them, and often only that one.
Passages with an anchor that occurs elsewhere are extended to their full length and
compared by a 64-bit hash of all their words; everything else is known to be unique
without a comparison.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.context import ship_package
from skein.llm.arrays import (
    contains, distinct, repeated_values, span_hashes, text_bytes, window_hashes, word_spans,
)
from skein.llm.blocks import MESSAGE, answers, in_order, received, send, shared_keys, text_blocks

PERIOD = 13
COVER = (0, 1, 3, 9)
RESULT = ("doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")


class _Words:
    """The words of a block, with their anchors and passages of ``width`` words."""

    def __init__(self, table: pa.Table, width: int):
        self.width, self.reach = width, width - PERIOD + 1
        self.data, self.offsets = text_bytes(table["text"])
        self.starts, self.ends, self.doc = word_spans(self.data, self.offsets)
        self.first = np.searchsorted(self.doc, np.arange(len(self.offsets)))   # first word of each text
        self.words = span_hashes(self.data, self.starts, self.ends)

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Word positions of the anchors, and their hashes."""
        hashes = window_hashes(self.words, self.reach)
        at = np.arange(len(hashes))
        covered = np.isin((at - self.first[self.doc[at]]) % PERIOD, COVER)
        at = at[covered & (self.doc[at] == self.doc[at + self.reach - 1])]
        return at, hashes[at]

    def passages(self) -> tuple[np.ndarray, np.ndarray]:
        """Word positions where a passage starts, and the hashes of the passages."""
        hashes = window_hashes(self.words, self.width)
        at = np.flatnonzero(self.doc[:len(hashes)] == self.doc[self.width - 1:]) if len(hashes) else np.zeros(0, int)
        return at, hashes[at]


def remove_repeated_passages(docs: DataFrame, width: int = 20, texts: bool = True, others: bool = False) -> DataFrame:
    """Drop every word covered by a ``width``-word passage that also starts earlier.

    Earlier means in a document with a smaller id, or before it in the same document;
    passages are judged on the input texts.  Returns one row per input row: ``doc_id``,
    ``n_words``, ``n_removed``, ``kept_sha256`` (of the kept words joined by single spaces)
    and ``kept_text``.  A text that loses nothing keeps its white space in ``kept_text``;
    from others whole runs of words are cut, and what stands between runs is kept.
    ``texts=False`` leaves ``kept_text`` null and saves moving it; ``others=True`` adds the struct
    ``row`` with all columns of the input row but its text.

    Null and empty texts have no words; other columns are ignored.  Rows that repeat an id
    count as documents one after the other, in order of their text; a null id counts as the
    largest.  Hashes have 64 bits: n passages give about n*n / 2**65 false matches.
    """
    if width < PERIOD + 1:
        raise ValueError(f"passages need at least {PERIOD + 1} words")
    ship_package(docs.sparkSession)
    blocks, count = text_blocks(docs, others=others)
    result = RESULT + (f", row {blocks.schema['row'].dataType.simpleString()}" if others else "")

    def anchors(table: pa.Table) -> pa.Table:
        return send(table["block"][0].as_py(), count, distinct(_Words(in_order(table), width).anchors()[1]))

    def candidates(table: pa.Table, shared: pa.Table) -> pa.Table:
        if not table.num_rows:
            return answers([])
        table = in_order(table)
        words = _Words(table, width)
        at, keys = words.anchors()
        alone = np.zeros(len(words.words) + 1, np.int64)
        alone[at + 1] = ~(contains(np.sort(received(shared)), keys) | contains(repeated_values(np.sort(keys)), keys))
        alone = np.cumsum(alone)
        at, keys = words.passages()
        likely = alone[at + PERIOD] - alone[at] < len(COVER)      # an anchor of the passage occurs elsewhere
        at, keys = at[likely], keys[likely]
        order = np.argsort(keys, kind="stable")          # the first of equal passages leads
        at, keys = at[order], keys[order]
        leads = np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]
        ids = document_ids(table)[words.doc[at[leads]]]
        return send(table["block"][0].as_py(), count, keys[leads], ids)

    def seen_earlier(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()]
        ids = [np.frombuffer(k, np.int64) for k in table["more"].to_pylist()]
        keys, owner = np.concatenate(parts), np.concatenate(ids)
        chosen = np.flatnonzero(contains(repeated_values(np.sort(keys)), keys))
        order = chosen[np.lexsort((owner[chosen], keys[chosen]))]
        leads = np.concatenate([[True], keys[order][1:] != keys[order][:-1]])[:len(order)]
        later = np.zeros(len(keys), bool)
        later[order[~leads]] = True
        cuts = np.cumsum([0, *map(len, parts)])
        return answers([(block, keys[a:b][later[a:b]].tobytes(), b"")
                        for block, a, b in zip(table["block"].to_pylist(), cuts, cuts[1:]) if later[a:b].any()])

    def cut(table: pa.Table, earlier: pa.Table) -> pa.Table:
        table = in_order(table)
        words = _Words(table, width)
        at, keys = words.passages()
        repeated = contains(np.sort(received(earlier)), keys)
        own = np.flatnonzero(contains(repeated_values(np.sort(keys)), keys))
        order = own[np.argsort(keys[own], kind="stable")]
        repeated[order[1:][keys[order[1:]] == keys[order[:-1]]]] = True
        change = np.zeros(len(words.words) + 1, np.int64)
        np.add.at(change, at[repeated], 1)
        np.add.at(change, at[repeated] + width, -1)
        gone = np.cumsum(change)[:-1] > 0
        removed = np.concatenate([[0], np.cumsum(gone)])
        n_removed = removed[words.first[1:]] - removed[words.first[:-1]]
        raw, digests, kept = words.data.tobytes(), [], []
        for i, lost in enumerate(n_removed):
            low, high = words.offsets[i], words.offsets[i + 1]
            if not lost:
                text = raw[low:high]
            else:
                a, b = words.first[i], words.first[i + 1]
                stays = np.concatenate([[False], ~gone[a:b], [False]])
                turns = np.flatnonzero(stays[1:] != stays[:-1]) + a
                # a run of kept words ends where the next removed word starts
                text = b"".join(raw[words.starts[s]:(words.starts[e] if e < b else high)]
                                for s, e in zip(turns[::2], turns[1::2]))
            digests.append(hashlib.sha256(b" ".join(text.split())).hexdigest())
            kept.append(text if texts else None)
        out = {"doc_id": table["doc_id"], "n_words": pa.array(np.diff(words.first), pa.int64()),
               "n_removed": pa.array(n_removed, pa.int64()), "kept_sha256": pa.array(digests, pa.string()),
               "kept_text": pa.array(kept, pa.binary()).cast(pa.string())}
        return pa.table(out | ({"row": table["row"]} if others else {}))

    def document_ids(table: pa.Table) -> np.ndarray:
        return table["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()

    by_block = blocks.groupBy("block")
    shared = by_block.applyInArrow(anchors, MESSAGE).groupBy("bucket").applyInArrow(shared_keys, MESSAGE)
    passages = by_block.cogroup(shared.groupBy("block")).applyInArrow(candidates, MESSAGE)
    earlier = passages.groupBy("bucket").applyInArrow(seen_earlier, MESSAGE)
    return by_block.cogroup(earlier.groupBy("block")).applyInArrow(cut, result)


def drop_repeated_passages(docs: DataFrame, width: int = 20) -> DataFrame:
    """``docs`` with all its columns, where every ``width``-word passage stays only in its first place.

    See ``remove_repeated_passages``; null texts become empty.
    """
    found = remove_repeated_passages(docs, width, others=True)
    return found.select(*[F.col("kept_text").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
