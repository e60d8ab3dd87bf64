"""Removal of byte strings that occur more than once, found with suffix arrays.

Each window of ``width`` bytes has an anchor: the place in it whose 32 bytes have the
smallest hash.  Equal windows have equal anchors, so text is worth sorting only where an
anchor occurs again.  Those stretches are dealt to shards by anchor; a shard sorts all
suffixes of its stretches by Larsson-Sadakane refinement, takes the common prefixes of
neighbours by Kasai's rule, and every window with a neighbour that shares ``width`` bytes
is repeated.  An anchor with a very large number of stretches (a passage that a good part
of all documents quote) is not gathered in one shard: its windows are dealt out one by
one, as sorted 64-bit hashes, and merged across shards by binary search.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skein.context import ship_package
from skein.llm.arrays import BASE, U, contains, mix, repeated_values, span_hashes, text_bytes, window_hashes
from skein.llm.blocks import MESSAGE, answers, in_order, received, send, text_blocks

GRAM = 32                   # bytes that an anchor's hash covers
END = b"\xff"               # ends a stretch; never occurs in UTF-8
SHARDS = 4                  # of a bucket; about a megabyte of stretches each, which sorts in cache
CODES = (mix(np.arange(1, 257, dtype=U) * U(BASE)) >> U(32)).astype(np.uint32)
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def suffix_array(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted suffixes of ``data`` and the rank of each, by Larsson-Sadakane refinement.

    Suffixes start out sorted by their first bytes; every round doubles the sorted length
    by ordering the members of each unsettled group by the rank of the suffix behind it.
    """
    n = len(data)
    bits, depth = n.bit_length(), (64 - n.bit_length()) // 8
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    first = np.ndarray(n, ">u8", padded, strides=(1,)).astype(U) >> U(64 - 8 * depth)
    order = np.sort((first << U(bits)) | np.arange(n, dtype=U))
    suffixes = (order & U((1 << bits) - 1)).astype(np.int64)
    new = np.concatenate([[True], order[1:] >> U(bits) != order[:-1] >> U(bits)])
    rank = np.zeros(n + 1, np.int64)                       # of the empty suffix: 0
    rank[suffixes] = np.maximum.accumulate(np.where(new, np.arange(1, n + 1), 0))
    open_ = np.flatnonzero(~(new & np.concatenate([new[1:], [True]])))
    while len(open_):
        of = suffixes[open_]
        group, behind = rank[of], rank[np.minimum(of + depth, n)]
        if 3 * bits <= 64:
            keys = np.sort((((group << bits) | behind).astype(U) << U(bits)) | of.astype(U))
            of, keys = (keys & U((1 << bits) - 1)).astype(np.int64), keys >> U(bits)
        else:
            by = np.lexsort((behind, group))
            of, keys = of[by], np.stack([group[by], behind[by]], 1)
        differs = keys[1:] != keys[:-1]
        new = np.concatenate([[True], differs if differs.ndim == 1 else differs.any(1)])
        suffixes[open_] = of
        rank[of] = np.maximum.accumulate(np.where(new, open_ + 1, 0))
        open_ = open_[~(new & np.concatenate([new[1:], [True]]))]
        depth *= 2
    return suffixes, rank[:n] - 1


def repeated_starts(texts: list[bytes], width: int) -> list[np.ndarray]:
    """For each text, which of its windows of ``width`` bytes occur elsewhere in ``texts``.

    Common prefixes follow Kasai's rule: one place on, a suffix shares at most one byte less
    with its neighbour.  All texts are walked at once, one place at a time.
    """
    data = np.frombuffer(END.join(texts) + END, np.uint8)
    suffixes, rank = suffix_array(data)
    before = np.full(len(data), -1)
    before[suffixes[1:]] = suffixes[:-1]
    sizes = np.array([len(t) for t in texts])
    begins = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
    eight = np.ndarray(len(data) + width + 1, "<u8", np.concatenate([data, np.zeros(width + 8, np.uint8)]), strides=(1,))
    found = np.zeros(len(data), bool)
    live, shared = np.flatnonzero(sizes >= width), np.zeros(len(texts), np.int64)
    for step in range(int(sizes.max(initial=0)) - width + 1):
        live = live[sizes[live] >= width + step]
        at = begins[live] + step
        near = before[at]
        length = np.where(near < 0, 0, np.maximum(shared[live] - 1, 0))
        going = np.flatnonzero(near >= 0)
        while len(going):
            differ = eight[at[going] + length[going]] ^ eight[near[going] + length[going]]
            low = differ & (~differ + U(1))               # the lowest bit that differs
            equal = np.where(differ == 0, 8, np.log2(np.maximum(low, 1).astype(float)).astype(np.int64) // 8)
            length[going] += equal
            going = going[(equal == 8) & (length[going] < width)]
        shared[live] = np.minimum(length, width)
        hit = length >= width
        found[at[hit]] = found[near[hit]] = True
    return [found[b:b + max(0, s - width + 1)] for b, s in zip(begins, sizes)]


def _stretches(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first window and number of windows of each run of windows with one anchor."""
    none = np.zeros(0, U), np.zeros(0, np.uint32), np.zeros(0, np.uint32)
    if len(data) < width:
        return none
    gram, size = CODES[data], 1
    while size < GRAM:
        gram = gram[:-size] + gram[size:] * np.uint32(pow(BASE, size, 1 << 32))
        size *= 2
    gram ^= gram >> np.uint32(15)
    gram *= np.uint32(0x2C1B3C6D)
    least = (gram.astype(U) << U(32)) | np.arange(len(gram), dtype=U)     # ties: the first place
    span, size = width - GRAM + 1, 1
    while 2 * size <= span:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < span:
        least = np.minimum(least[:size - span], least[span - size:])
    change = np.concatenate([[True], least[1:] != least[:-1]])
    change[offsets[:-1][offsets[:-1] < len(change)]] = True
    starts = np.flatnonzero(change)
    last = offsets[np.searchsorted(offsets, starts, side="right")] - width + 1   # windows stay inside a text
    ends = np.minimum(np.concatenate([starts[1:], [len(change)]]), last)
    keep = ends > starts
    starts, ends = starts[keep], ends[keep]
    place = (least[starts] & U(0xFFFFFFFF)).astype(np.int64)
    keys = span_hashes(data, place, place + GRAM)
    order = np.argsort(keys)
    return keys[order], starts[order].astype(np.uint32), (ends - starts)[order].astype(np.uint32)


def _bundle(items: dict[bytes, list[int]]) -> tuple[bytes, bytes]:
    """Texts with their shard and all their places: the joined texts; their number, sizes, place counts and places."""
    head = [len(items), *map(len, items), *map(len, items.values())]
    return b"".join(items), np.array(head + [p for at in items.values() for p in at], np.uint32).tobytes()


def _opened(texts: bytes, more: bytes):
    numbers = np.frombuffer(more, np.uint32).astype(np.int64)
    n = numbers[0]
    ends, cuts = np.cumsum(numbers[1:n + 1]), np.cumsum(numbers[n + 1:2 * n + 1]) + 2 * n + 1
    a, b = 0, 2 * n + 1
    for end, cut in zip(ends, cuts):
        yield texts[a:end], numbers[b:cut]
        a, b = end, cut


def remove_repeated_strings(docs: DataFrame, width: int = 200, crowd: int = 4096, keep: bool = True) -> DataFrame:
    """Drop every byte covered by a ``width``-byte string that starts anywhere else too.

    Strings are judged on the input texts (UTF-8), overlaps count, and matches never cross
    documents.  Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (unbroken removed runs), ``kept_sha256`` and ``kept``, the remaining bytes,
    which may end inside a character (null with ``keep=False``).  ``crowd``: stretches
    from which an anchor is no longer gathered in one shard; the result is the same.

    Null and empty texts have no bytes; other columns are ignored; rows that repeat an id, or
    have none, are documents of their own, so a repeated row of ``width`` bytes loses them all.
    """
    if width < 2 * GRAM:
        raise ValueError(f"width must be at least {2 * GRAM}")
    ship_package(docs.sparkSession)
    blocks, count = text_blocks(docs)

    def anchors(table: pa.Table) -> pa.Table:
        keys, starts, sizes = _stretches(*text_bytes(in_order(table)["text"]), width)
        return send(table["block"][0].as_py(), count, keys, starts, sizes)

    def repeated_anchors(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(k, U) for k in table["keys"].to_pylist()]
        ordered = np.sort(np.concatenate(parts))
        again = repeated_values(ordered)
        crowded = repeated_values(ordered[crowd:][ordered[crowd:] == ordered[:-crowd]].repeat(2)) if len(ordered) > crowd else again[:0]
        rows = []
        for block, keys, more in zip(table["block"].to_pylist(), parts, table["more"].to_pylist()):
            found = contains(again, keys)
            if found.any():
                starts, sizes = np.frombuffer(more, np.uint32).reshape(2, -1)[:, found]
                keys = keys[found]
                rows.append((block, keys.tobytes(), np.stack([starts, sizes, contains(crowded, keys)], 1).astype(np.uint32).tobytes()))
        return answers(rows)

    def stretches(table: pa.Table, runs: pa.Table) -> pa.Table:
        if not table.num_rows or not runs.num_rows:
            return answers([])
        data, _ = text_bytes(in_order(table)["text"])
        raw, block = data.tobytes(), table["block"][0].as_py()
        keys, more = received(runs), received(runs, np.uint32, "more").reshape(-1, 3).astype(np.int64)
        shard = ((keys >> U(32)) * U(SHARDS * count) >> U(32)).tolist()
        bundles: dict[int, dict[bytes, list[int]]] = {}
        for to, (start, size, crowded) in zip(shard, more.tolist()):
            if not crowded:
                bundles.setdefault(to // SHARDS, {}).setdefault(raw[start:start + size + width - 1], [to % SHARDS]).append(start)
        rows = [(to, block, *_bundle(items)) for to, items in bundles.items()]
        out = pa.table([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.binary(), pa.binary()))],
                       schema=answers([]).schema) if rows else answers([])
        hot = more[more[:, 2] > 0]
        if not len(hot):
            return out
        at = np.concatenate([np.arange(s, s + n) for s, n, _ in hot.tolist()])
        windows = window_hashes(mix(data.astype(U) + U(1)), width)[at]
        by = np.argsort(windows)
        return pa.concat_tables([out, send(-1 - block, count, windows[by], at[by].astype(np.uint32))])

    def sort_suffixes(table: pa.Table) -> pa.Table:
        shards: dict[int, dict[bytes, list[tuple[int, np.ndarray]]]] = {}
        singles = []
        for block, texts, more in zip(*(table[c].to_pylist() for c in ("block", "keys", "more"))):
            if block < 0:
                singles.append((-1 - block, np.frombuffer(texts, U), np.frombuffer(more, np.uint32)))
                continue
            for text, at in _opened(texts, more):
                shards.setdefault(int(at[0]), {}).setdefault(text, []).append((block, at[1:]))
        found: dict[int, list[np.ndarray]] = {}
        for places in shards.values():
            # two copies stand for any number of them
            copies = [min(2, sum(len(at) for _, at in where)) for where in places.values()]
            hits = repeated_starts([t for t, n in zip(places, copies) for _ in range(n)], width)
            for hit, where in zip((hits[i] for i in np.cumsum([0, *copies])[:-1]), places.values()):
                if hit.any():
                    turns = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]]))).reshape(-1, 2) + [0, width - 1]
                    for block, at in where:
                        found.setdefault(block, []).append((at[:, None, None] + turns[None]).reshape(-1, 2))
        if singles:
            again = repeated_values(np.sort(np.concatenate([k for _, k, _ in singles])))
            for block, keys, at in singles:
                at = at[contains(again, keys)].astype(np.int64)
                found.setdefault(block, []).append(np.stack([at, at + width], 1))
        return answers([(block, np.concatenate(spans).astype(np.uint32).tobytes(), b"") for block, spans in found.items()])

    def cut(table: pa.Table, spans: pa.Table) -> pa.Table:
        table = in_order(table)
        data, offsets = text_bytes(table["text"])
        spans = received(spans, np.uint32).reshape(-1, 2)
        change = np.bincount(spans[:, 0], minlength=len(data) + 1) - np.bincount(spans[:, 1], minlength=len(data) + 1)
        gone = np.cumsum(change)[:-1] > 0
        opens = gone & ~np.concatenate([[False], gone[:-1]])[:len(gone)]
        borders = offsets[:-1][offsets[:-1] < len(data)]
        opens[borders] = gone[borders]
        per_text = [np.diff(np.concatenate([[0], np.cumsum(x)])[offsets]) for x in (gone, opens)]
        left = data[~gone].tobytes()
        cuts = np.concatenate([[0], np.cumsum(np.diff(offsets) - per_text[0])]).tolist()
        kept = [left[a:b] for a, b in zip(cuts, cuts[1:])]
        return pa.table({"doc_id": table["doc_id"], "n_bytes": pa.array(np.diff(offsets), pa.int64()),
                         "n_removed": pa.array(per_text[0], pa.int64()), "n_spans": pa.array(per_text[1], pa.int64()),
                         "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
                         "kept": pa.array(kept if keep else [None] * len(kept), pa.binary())})

    by_block = blocks.groupBy("block")
    runs = by_block.applyInArrow(anchors, MESSAGE).groupBy("bucket").applyInArrow(repeated_anchors, MESSAGE)
    texts = by_block.cogroup(runs.groupBy("block")).applyInArrow(stretches, MESSAGE)
    spans = texts.groupBy("bucket").applyInArrow(sort_suffixes, MESSAGE)
    return by_block.cogroup(spans.groupBy("block")).applyInArrow(cut, RESULT)
