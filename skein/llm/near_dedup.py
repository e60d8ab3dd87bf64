"""Near-duplicate documents by improved consistent weighted sampling over TF-IDF shingles.

A document is a weighted set of five-word shingles.  Consistent samples of two sets agree with a
probability equal to their weighted Jaccard similarity, so documents are looked up by bands of
four samples, and those that meet in a band are compared exactly.  Links between similar
documents are followed to classes.

Pages made from one template can crowd a band although few of them are similar.  A crowd is
compared with two leaders first, one of them the text with the most common shingles: edited copies
are closer to their original than to each other.  Where that leaves several classes, every pair of
members of different classes that can reach the threshold is compared.  Such a pair shares one of
its rarest shingles, and what follows that shingle in both texts weighs enough.

Samples of a long document each look at a share of its shingles only, at least sixteen of them
on average, which keeps the work per document constant.  The share depends on the document's
weight; near a border between two shares a document is looked up under both.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.context import materialize, ship_package, work_dir
from skein.llm.arrays import BASE, U, mix, slices, span_hashes, text_bytes, window_hashes, word_spans
from skein.llm.blocks import MESSAGE, SCHEMA, in_order, received, text_blocks

SHINGLE = 5                     # words
SAMPLES, ROWS = 128, 4          # of a document, and of a band
SEEN = 16                       # shingles that a sample looks at, at least, on average
PARTNERS = 2                    # leaders of a band's bucket that every other member is compared with
PAIRS = 1 << 21                 # pairs that a task looks at together
EMPHASIS = 0.25                 # how much more a shingle of one document weighs than one that all documents have
COUNTERS, TABLES = 1 << 17, 2   # of the sketch of document frequencies
CHUNK = 1 << 13                 # counters that travel together


def _shingles(column) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, how often it has each, and the borders between texts.

    A text of fewer than five words is one shingle of all its words; one without words has none.
    """
    data, offsets = text_bytes(column)
    starts, ends, doc = word_spans(data, offsets)
    first = np.searchsorted(doc, np.arange(len(offsets)))
    words = span_hashes(data, starts, ends)
    hashes = window_hashes(words, SHINGLE)
    at = np.flatnonzero(doc[:len(hashes)] == doc[SHINGLE - 1:]) if len(hashes) else np.zeros(0, int)
    size = np.diff(first)
    short = np.flatnonzero((size > 0) & (size < SHINGLE))
    whole = np.array([window_hashes(words[first[i]:first[i + 1]], size[i])[0] for i in short], U)
    keys, of = np.concatenate([hashes[at], whole]), np.concatenate([doc[at], short])
    by = np.lexsort((keys, of))
    keys, of = keys[by], of[by]
    new = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (of[1:] != of[:-1])])[:len(keys)])
    return keys[new], np.diff(np.append(new, len(keys))), np.searchsorted(of[new], np.arange(len(offsets)))


def _counters(keys: np.ndarray) -> list[np.ndarray]:
    return [(mix(keys + U(t)) % U(COUNTERS)).astype(np.int64) for t in range(TABLES)]


def shingle_frequencies(docs: DataFrame) -> np.ndarray:
    """Weights by document frequency, as a count-min sketch of fixed size over every document.

    Counters hold the weight of their shingles: 1 for one that all documents have, up to
    1 + ``EMPHASIS`` for one that a single document has.
    """
    def count(batches):
        sketch, used = np.zeros((TABLES, COUNTERS), np.int64), False
        for batch in batches:
            for part in slices(batch):
                keys, used = _shingles(part.column("text"))[0], True
                for table, at in zip(sketch, _counters(keys)):
                    table += np.bincount(at, minlength=COUNTERS)
        if used:
            parts = sketch.reshape(-1, CHUNK)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts), dtype=np.int32)),
                                              pa.array([TaskContext.get().partitionId() % 1000] * len(parts), pa.int32()),
                                              pa.array([p.astype("<i8").tobytes() for p in parts], pa.binary())], names=["chunk", "task", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c, np.int64) for c in table["counts"].to_pylist())
        return pa.table({"chunk": table["chunk"].slice(0, 1), "task": pa.array([0], pa.int32()), "counts": pa.array([total.tobytes()], pa.binary())})

    ship_package(docs.sparkSession)
    form, n = "chunk int, task int, counts binary", max(2, docs.count())
    sums = docs.select("text").mapInArrow(count, form).groupBy("chunk", "task").applyInArrow(add, form).groupBy("chunk").applyInArrow(add, form)
    found = sorted(sums.select("chunk", "counts").collect())          # of fixed size
    sketch = np.frombuffer(b"".join(bytes(r.counts) for r in found), np.int64).reshape(TABLES, -1) if found else np.zeros((TABLES, COUNTERS), np.int64)
    share = np.maximum(sketch - np.median(sketch, 1, keepdims=True), 1) / n       # what other shingles add on average goes
    return (1 - EMPHASIS * np.log(np.clip(share, 1 / n, 1)) / np.log(n)).astype(np.float32)


class _Sets:
    """Weighted shingle sets of a column of texts."""

    def __init__(self, column, weights: np.ndarray):
        self.keys, times, self.borders = _shingles(column)
        # the emptier counter knows better: it gives the larger weight
        self.rarity = np.max([w[at] for w, at in zip(weights, _counters(self.keys))], axis=0) if len(self.keys) else np.zeros(0)
        self.weight = times * self.rarity
        self.total, self.shingles = (np.diff(np.concatenate([[0], np.cumsum(x)])[self.borders]) for x in (self.weight, times))

    def rarest(self, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The rarest shingles of every text, one of which each similar text has too.

        Text index, key, and the weights of the whole text and of the part from this shingle on.
        """
        of = np.repeat(np.arange(len(self.total)), np.diff(self.borders))
        by = np.lexsort((self.keys, -self.rarity, of))
        ends = np.cumsum(self.weight[by])
        total = self.total[of]
        rest = np.append(0, ends)[self.borders[1:]][of] - ends + self.weight[by]
        kept = np.flatnonzero(rest >= threshold * total * (1 - 1e-6))
        return of[kept], self.keys[by[kept]], np.stack([total[kept], rest[kept]], 1).astype(np.float32)

    def bands(self) -> tuple[np.ndarray, np.ndarray]:
        """Text index and key of every band of every text with words."""
        of, keys = [], []
        level = np.floor(np.log2(np.maximum(self.total, 1))).astype(int)
        near = np.floor(np.log2(np.maximum(self.total, 1) / 0.79)).astype(int)      # similar texts may lie one level up
        size = np.diff(self.borders)
        for at in np.unique(np.concatenate([level, near])[np.tile(size > 0, 2)]).tolist():
            chosen = np.flatnonzero(((level == at) | (near == at)) & (size > 0))
            for low in range(0, len(chosen), 256):
                part = chosen[low:low + 256]
                of.append(np.repeat(part, SAMPLES // ROWS))
                keys.append(_band_keys(self._level(part, at), at).ravel())
        return (np.concatenate(of), np.concatenate(keys)) if of else (np.zeros(0, int), np.zeros(0, U))

    def _level(self, chosen: np.ndarray, level: int) -> np.ndarray:
        """Samples of texts, each of which looks at one shingle in ``shares``."""
        shares = min(SAMPLES, 1 << max(0, level - SEEN.bit_length() + 1))
        size = np.diff(self.borders)[chosen]
        ends = np.cumsum(size)
        at = np.arange(ends[-1]) + np.repeat(self.borders[chosen] - ends + size, size)
        of, keys, log = np.repeat(np.arange(len(chosen)), size), self.keys[at], np.log(self.weight[at]).astype(np.float32)
        out = np.zeros((len(chosen), SAMPLES), U)
        for turn in range(SAMPLES // shares):
            draw = mix(keys + U(turn + 1) * U(BASE))
            more = mix(draw)
            unit = lambda x, shift: (((x >> U(shift)) & U(0xFFFFF)).astype(np.float32) + np.float32(0.5)) / np.float32(1 << 20)
            # Gamma(2, 1) values r and c, and a shift of the grid, as in the method's paper
            r = -np.log(unit(draw, 44) * unit(draw, 24))
            c = -np.log(unit(more, 44) * unit(more, 24))
            shift = unit(more, 4)
            step = np.floor(log / r + shift)
            least = np.log(c) - r * (step - shift + 1)
            sample = of * shares + (draw & U(shares - 1)).astype(np.int64)
            best = np.full(out.shape[0] * shares, np.inf, np.float32)
            np.minimum.at(best, sample, least)
            first = np.flatnonzero(least == best[sample])
            value = mix(keys[first] ^ mix(step[first].astype(np.int64).view(U)))
            out[sample[first] // shares, turn * shares + sample[first] % shares] = value
        return out


def _band_keys(samples: np.ndarray, level: int) -> np.ndarray:
    """One key for every ``ROWS`` samples in a row."""
    bands = samples.reshape(len(samples), -1, ROWS)
    total = np.full(bands.shape[:2], level, U) + np.arange(bands.shape[1], dtype=U) * U(64)
    for row in range(ROWS):
        total = mix(total * U(BASE) + bands[:, :, row])
    return total


def _similar(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], threshold: float) -> bool:
    """Whether two weighted sets (sorted keys, weights) reach the weighted Jaccard similarity."""
    at = np.minimum(np.searchsorted(a[0], b[0]), len(a[0]) - 1)
    both = np.minimum(a[1][at], b[1])[a[0][at] == b[0]].sum(dtype=float)
    return both >= threshold * (a[1].sum(dtype=float) + b[1].sum(dtype=float) - both) * (1 - 1e-6)


class _Groups:
    """Documents joined so far."""

    def __init__(self):
        self.above: dict[int, int] = {}

    def top(self, x: int) -> int:
        while (up := self.above.get(x, x)) != x:
            self.above[x] = self.above.get(up, up)
            x = up
        return x

    def join(self, a: int, b: int) -> None:
        self.above[self.top(a)] = self.top(b)


def _firsts(table: pa.Table) -> np.ndarray:
    """For every row of a block, the first row with the same text."""
    which = table["text"].combine_chunks().dictionary_encode().indices.to_numpy()
    return np.unique(which, return_index=True)[1][which]


def _messages(rows: list[tuple], schema: pa.Schema = SCHEMA) -> pa.Table:
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema) if rows else schema.empty_table()


def _runs(values: np.ndarray) -> list[int]:
    """Borders of the runs of equal values."""
    return [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)] if len(values) else []


def _within_reach(keys: np.ndarray, group: np.ndarray, total: np.ndarray, rest: np.ndarray, threshold: float):
    """Pairs (i, j) of entries with one key and different groups that can be similar, in arrays of bounded size.

    ``total`` weighs an entry's text and ``rest`` what follows the shared key, which is all that two texts
    have in common if this is the first key they share.  Entries are sorted by key and total.
    """
    if not len(keys):
        return
    run = np.cumsum(np.append(0, keys[1:] != keys[:-1]))
    by = np.lexsort((group, run))
    cuts = np.array(_runs(np.cumsum(np.append(0, (run[by][1:] != run[by][:-1]) | (group[by][1:] != group[by][:-1])))))
    of, size = run[by[cuts[:-1]]], np.diff(cuts)
    largest = np.lexsort((size, of))[np.append(np.flatnonzero(np.diff(of)), len(of) - 1)]
    other = np.flatnonzero(group != group[by[cuts[largest]]][run])              # members of the largest group needn't meet each other
    most = (rest * (1 + threshold) / threshold - total) * (1 + 1e-5)            # that a similar text can weigh
    scale = 4 * total.max()
    place = run * scale + total
    low = np.searchsorted(place, run[other] * scale + threshold * total[other] * (1 - 1e-5))
    count = np.maximum(np.searchsorted(place, run[other] * scale + most[other], "right") - low, 0)
    ends = np.cumsum(count)
    for start in range(0, int(ends[-1]) if len(ends) else 0, PAIRS):
        at = np.arange(start, min(start + PAIRS, ends[-1]))
        which = np.searchsorted(ends, at, "right")
        i, j = other[which], low[which] + at - ends[which] + count[which]
        near = (group[i] != group[j]) & (total[i] <= most[j])
        yield i[near], j[near]


def _search(docs: DataFrame, weights, threshold: float, again: bool) -> DataFrame:
    """Links (a, b) between similar documents and, marked ``crowd``, the members a of each crowded band b.

    Links that add nothing to the classes are left out, and equal texts stand for each other.
    Documents that share a band are compared with ``PARTNERS`` members of its bucket: the one with the
    most common shingles, and others that differ from band to band.  With ``again``, ``docs`` have the
    ``class_id`` found so far, and all members of different classes that can be similar are compared.
    """
    blocks, count = text_blocks(docs, others=again)

    def sample(table: pa.Table) -> pa.Table:
        table = in_order(table)
        table = table.take(pa.array(np.unique(_firsts(table))))
        sets, ids = _Sets(table["text"], weights.value), table["doc_id"].to_numpy()
        if again:
            of, keys, reach = sets.rarest(threshold)
            group = pc.struct_field(table["row"].combine_chunks(), "class_id").to_numpy().astype(np.int64)
            more = np.column_stack([ids[of], group[of], reach.view(np.int64)])
        else:
            of, keys = sets.bands()
            data, offsets = text_bytes(table["text"])
            # texts of common shingles get low numbers
            rare = np.clip((sets.total / np.maximum(sets.shingles, 1) - 1) / EMPHASIS, 0, 1) * 0xFFFF
            of_text = (rare.astype(U) << U(48)) | (span_hashes(data, offsets[:-1], offsets[1:]) >> U(16))
            more = np.column_stack([ids[of], of_text[of].view(np.int64)])
        by = np.argsort(keys)
        keys, more = keys[by], more[by]
        bucket = ((keys >> U(32)) * U(count) >> U(32)).astype(int)
        cuts, block = _runs(bucket), table["block"][0].as_py()
        return _messages([(int(bucket[a]), block, keys[a:b].tobytes(), more[a:b].tobytes()) for a, b in zip(cuts, cuts[1:])])

    def propose(table: pa.Table) -> pa.Table:
        """To the block of each pair's first document: that one, the other and the other's block."""
        sizes = [len(k) // 8 for k in table["keys"].to_pylist()]
        keys, more = received(table), received(table, np.int64, "more").reshape(-1, 2)
        rows = np.column_stack([np.repeat(table["block"].to_numpy().astype(np.int64), sizes), more[:, 0]])
        text = more[:, 1].astype(U)
        order = np.lexsort((rows[:, 1], text, keys))
        keys, text, rows = keys[order], text[order], rows[order]
        new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])])
        pairs = [np.hstack([rows[np.flatnonzero(new)[np.cumsum(new) - 1]][~new], rows[~new]])]       # equal texts: one stands for all
        keys, text, rows = keys[new], text[new], rows[new]
        order = np.lexsort((mix(keys ^ mix(text)), np.append(False, keys[1:] == keys[:-1])[:len(keys)], keys))     # the commonest leads
        keys, rows = keys[order], rows[order]
        cuts = np.array(_runs(keys))
        start, size = np.repeat(cuts[:-1], np.diff(cuts)), np.repeat(np.diff(cuts), np.diff(cuts))
        for k in range(PARTNERS):
            member = np.flatnonzero(np.arange(len(keys)) - start > k)
            pairs.append(np.hstack([rows[start[member] + k], rows[member]]))
        crowd = np.flatnonzero(size > PARTNERS + 1)              # in smaller ones all are compared
        crowd = crowd[np.argsort(rows[crowd, 0], kind="stable")]
        members = np.column_stack([rows[crowd, 1], keys[crowd].view(np.int64)])
        cuts = _runs(rows[crowd, 0])
        return pa.concat_tables([asking(np.concatenate(pairs)), _messages(
            [(0, int(rows[crowd[a], 0]), b"", members[a:b].tobytes()) for a, b in zip(cuts, cuts[1:])])])

    def propose_rest(table: pa.Table) -> pa.Table:
        """As ``propose``, for all members of different classes that can be similar."""
        sizes = [len(k) // 8 for k in table["keys"].to_pylist()]
        keys, more = received(table), received(table, np.int64, "more").reshape(-1, 3)
        total, rest = np.ascontiguousarray(more[:, 2]).view(np.float32).reshape(-1, 2).T.astype(float)
        order = np.lexsort((total, keys))
        rows = np.column_stack([np.repeat(table["block"].to_numpy().astype(np.int64), sizes), more[:, 0]])[order]
        pairs = np.zeros((0, 4), np.int64)
        for i, j in _within_reach(keys[order], more[order, 1], total[order], rest[order], threshold):
            pairs = distinct(np.concatenate([pairs, np.hstack([rows[i], rows[j]])]))
        return asking(pairs)

    def distinct(pairs: np.ndarray) -> np.ndarray:
        turn = pairs[:, 1] > pairs[:, 3]                       # the smaller id first, so that a pair of several bands is one
        pairs[turn] = pairs[turn][:, [2, 3, 0, 1]]
        pairs = pairs[pairs[:, 1] != pairs[:, 3]]
        pairs = pairs[np.lexsort((pairs[:, 3], pairs[:, 1], pairs[:, 0]))]
        return pairs[np.append(True, (pairs[1:, 1] != pairs[:-1, 1]) | (pairs[1:, 3] != pairs[:-1, 3]))[:len(pairs)]]

    def asking(pairs: np.ndarray) -> pa.Table:
        pairs = distinct(pairs)
        cuts = _runs(pairs[:, 0])
        return _messages([(0, int(pairs[a, 0]), pairs[a:b, 1:].tobytes(), b"") for a, b in zip(cuts, cuts[1:])])

    def chosen(table: pa.Table, ids: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """The weighted sets of some documents, by id, with the upper halves of the shingles' hashes."""
        table = table.filter(pa.array(np.isin(table["doc_id"].to_numpy(), ids)))
        out = {}
        for part in table.to_batches(max_chunksize=500):
            sets = _Sets(part.column("text"), weights.value)
            keys, weight, cuts = (sets.keys >> U(32)).astype(np.uint32), sets.weight.astype(np.float32), sets.borders.tolist()
            out |= {d: (keys[a:b], weight[a:b]) for d, a, b in zip(part.column("doc_id").to_pylist(), cuts, cuts[1:])}
        return out

    def lead(table: pa.Table, asked: pa.Table) -> pa.Table:
        """To the block of each pair's second document: the first one's set, and the second ones."""
        pairs = np.unique(received(asked, np.int64).reshape(-1, 3)[:, [1, 0, 2]], axis=0)
        crowds = [(0, int(b), b"", m) for b, m in zip(asked["block"].to_pylist(), asked["more"].to_pylist()) if m]
        sets = chosen(in_order(table), pairs[:, 1]) if len(pairs) else {}
        cuts = _runs(np.cumsum(np.append(0, (pairs[1:, :2] != pairs[:-1, :2]).any(1)))) if len(pairs) else []
        return _messages(crowds + [(int(pairs[a, 1]), int(pairs[a, 0]), b"".join(x.tobytes() for x in sets[int(pairs[a, 1])]), pairs[a:b, 2].tobytes())
                                   for a, b in zip(cuts, cuts[1:])], LEADS)

    def compare(table: pa.Table, leads: pa.Table) -> pa.Table:
        table, told = in_order(table), pc.equal(pc.binary_length(leads["keys"]), 0)
        crowds, leads = received(leads.filter(told), np.int64, "more").reshape(-1, 2), leads.filter(pc.invert(told))
        ids, first, groups = table["doc_id"].to_numpy(), _firsts(table), _Groups()
        worded = table["text"].to_numpy() != ""
        links = [(int(ids[a]), int(ids[b])) for b, a in enumerate(first) if ids[a] != ids[b] and worded[b]]
        for a, b in links:
            groups.join(a, b)
        sets = chosen(table, received(leads, np.int64, "more")) if leads.num_rows else {}
        for leader, data, members in zip(*(leads[c].to_pylist() for c in ("bucket", "keys", "more"))):
            n = len(data) // 8
            one = np.frombuffer(data, np.uint32, n), np.frombuffer(data, np.float32, n, 4 * n)
            for member in np.frombuffer(members, np.int64).tolist():
                if groups.top(leader) != groups.top(member) and _similar(one, sets[member], threshold):
                    groups.join(leader, member)
                    links.append((leader, member))
        found = np.concatenate([np.array(links, np.int64).reshape(-1, 2), crowds])
        return pa.table({"a": found[:, 0], "b": found[:, 1], "crowd": np.arange(len(found)) >= len(links)})

    by_block = blocks.groupBy("block")
    asked = by_block.applyInArrow(sample, MESSAGE).groupBy("bucket").applyInArrow(propose_rest if again else propose, MESSAGE)
    leads = by_block.cogroup(asked.groupBy("block")).applyInArrow(lead, MESSAGE.replace("bucket int", "bucket long"))
    return by_block.cogroup(leads.groupBy("block")).applyInArrow(compare, "a long, b long, crowd boolean")


def classes(links: DataFrame) -> DataFrame:
    """The class of every linked document, (doc_id, class_id): all that links connect, named by one member.

    Each step points every document to its first neighbour, in an order drawn anew, and goes on with
    the links between those.  Chains of any length shrink by a constant share in every step.
    """
    path, steps = work_dir(links.sparkSession, "classes"), []
    links = materialize(links.select("a", "b"), f"{path}/links")
    while not links.isEmpty():
        place = lambda end: F.struct(F.xxhash64(F.lit(len(steps)), end).alias("draw"), F.col(end).alias("id"))
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min(place("b")).alias("near")).select("a", F.least(place("a"), "near")["id"].alias("low"))
        lowest = materialize(lowest, f"{path}/step-{len(steps)}")
        steps.append(lowest)
        for end in ("a", "b"):
            links = links.join(lowest.select(F.col("a").alias(end), "low"), end).drop(end).withColumnRenamed("low", f"{end}_")
        links = materialize(links.select(F.col("a_").alias("a"), F.col("b_").alias("b")).filter("a != b").distinct(), f"{path}/links-{len(steps)}")
    if not steps:
        return links.select(F.col("a").alias("doc_id"), F.col("b").alias("class_id"))
    found = steps[0].select(F.col("a").alias("doc_id"), F.col("low").alias("class_id"))
    for step in steps[1:]:
        found = found.join(step.select(F.col("a").alias("class_id"), "low"), "class_id", "left") \
            .select("doc_id", F.coalesce("low", "class_id").alias("class_id"))
    return found


def similar_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The class of every document with a similar one, (doc_id, class_id); ids are neither null nor repeated."""
    spark = docs.sparkSession
    ship_package(spark)
    weights, path = spark.sparkContext.broadcast(shingle_frequencies(docs)), work_dir(spark, "near-duplicates")
    found = materialize(_search(docs, weights, threshold, again=False), f"{path}/first")
    links = found.filter("not crowd").select("a", "b")
    first = materialize(classes(links), f"{path}/classes")
    crowds = (found.filter("crowd").select(F.col("a").alias("doc_id"), F.col("b").alias("band")).join(first, "doc_id", "left")
              .select("doc_id", "band", F.coalesce("class_id", "doc_id").alias("class_id")))
    mixed = crowds.groupBy("band").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).filter("low != high")
    open_ = materialize(crowds.join(mixed, "band", "left_semi").select("doc_id", "class_id").distinct(), f"{path}/open")
    if open_.isEmpty():
        return first
    more = _search(docs.join(open_, "doc_id"), weights, threshold, again=True).filter("not crowd").select("a", "b")
    # classes found before count as links of their members
    return classes(first.select(F.col("doc_id").alias("a"), F.col("class_id").alias("b")).union(more))


def _free(docs: DataFrame, name: str) -> str:
    """``name``, longer where a column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """Documents with a key that is never null, and its name.

    The key is the id.  Without one, and where different texts share an id, it is a hash of both.
    """
    key, shared = _free(docs, "key"), _free(docs, "shared")
    text = F.xxhash64("text")
    ids = (docs.groupBy(F.col("doc_id").cast("long").alias(shared)).agg(F.min(text).alias("low"), F.max(text).alias("high"))
           .filter(f"`{shared}` is not null and low != high").select(shared))
    # written first: Spark then knows its size, and copies it to the executors only if it is small
    ids = materialize(ids, work_dir(docs.sparkSession, "shared-ids"))
    own = F.when(F.col(shared).isNull(), F.col("doc_id").cast("long"))
    return docs.join(ids, F.col("doc_id").cast("long") == F.col(shared), "left").withColumn(key, F.coalesce(own, F.xxhash64("doc_id", "text"))).drop(shared), key


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The class of every document: (doc_id, class_id), one row per input row.

    Documents are in one class if links of at least ``threshold`` similarity connect them; one
    without any is a class of its own.  ``class_id`` is the id of a member.  Null and empty texts are
    never linked; rows that repeat an id and its text count as one document.  Rows without an id,
    and different texts under one id, are told apart by their text; a hash stands for their id in
    ``class_id``.  Other columns are ignored.
    """
    keyed, key = _keyed(docs.select("doc_id", "text"))
    found = similar_classes(keyed.select(F.col(key).alias("doc_id"), "text"), threshold)
    return (keyed.select("doc_id", key).join(found.withColumnRenamed("doc_id", key), key, "left")
            .select("doc_id", F.coalesce("class_id", key).alias("class_id")))


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one document of each class of ``near_duplicates``, once if its id and text repeat."""
    keyed, key = _keyed(docs)
    found = similar_classes(keyed.select(F.col(key).alias("doc_id"), "text"), threshold)
    copies = found.filter("doc_id != class_id").select(F.col("doc_id").alias(key))
    return keyed.join(copies, key, "left_anti").dropDuplicates([key]).select(docs.columns)


LEADS = SCHEMA.set(0, pa.field("bucket", pa.int64()))       # there the first document's id
