"""Language-model scores from a probabilistic suffix tree over words.

The root of the tree predicts a token from its share in the training texts, smoothed so that
unseen ones get some.  Below it, the last one to four words before a token are its states.  A state
is retained when at least one next token diverges from what its next shorter suffix predicts by more
than it costs to name a token: the logarithm of the number of training tokens.  Every token is scored
in its longest retained state.  That state predicts the tokens that diverge by their share there, and
leaves the others, with the rest of the probability, to the next shorter retained one.

One occurrence can't pay that cost.  So the tree grows length by length, and a run of words is
counted only where both runs that are one word shorter were seen twice: no state that could be
retained is missed.  Every run is counted under a hash of all its words, so what follows a common
word or pair is spread over all buckets, and a block of documents sends each run once.

Texts are read once: a block then keeps its distinct words as hashes, and each token as the place of
its word among them.  That is smaller than the texts, and no later step splits or sorts words again.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.context import materialize, ship_package, work_dir
from skein.llm.arrays import BASE, U, mix, span_hashes, text_bytes, word_spans
from skein.llm.blocks import MESSAGE, SCHEMA, opened, squeezed, text_blocks

LONGEST = 4                     # words in a state
LEFT = 8.0                      # occurrences that a state always leaves to the shorter one
ADDED = 0.1                     # added to every token's count at the root
END = 0x5851F42D4C957F2D        # stands for the end of a text
BLOCK_BYTES = 4 << 20           # of text
CODED = "block int, doc_ids array<long>, sizes array<long>, words binary, tokens binary"
ANSWER = "size int, bucket int, block int, numbers binary, tokens long, words long"
RESULT = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
          "base_score double, score double")


def held_out(doc_ids: list) -> np.ndarray:
    """Which documents stay out of the training: those whose id, as text, has a CRC-32 divisible by 10."""
    return np.array([d is not None and zlib.crc32(str(d).encode()) % 10 == 0 for d in doc_ids], bool)


def _order(items: np.ndarray) -> np.ndarray:
    """An order that sorts an array of 64-bit keys.

    Each key is moved to the upper bits and its place put in the lowest, so that plain numbers are
    sorted, which is faster.  If keys that differ only in the bits so lost end up in the wrong order,
    the keys themselves are sorted.
    """
    if not len(items):
        return np.zeros(0, np.int64)
    least, low = items.min(), U((1 << len(items).bit_length()) - 1)
    upper = (items - least) << U(min(63, 64 - int(items.max() - least).bit_length()))
    order = (np.sort(upper & ~low | np.arange(len(items), dtype=U)) & low).astype(np.int64)
    ordered = items[order]
    return np.argsort(items) if (ordered[1:] < ordered[:-1]).any() else order


class _Distinct:
    """Sorted distinct keys of an array, and the place of every item's among them."""

    def __init__(self, items: np.ndarray, places: np.ndarray | None = None):
        if places is not None:                  # the items are the sorted keys already
            self.keys, self.places = items, places
            return
        order = _order(items)
        ordered = items[order]
        new = np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(items)]
        self.keys, self.places = ordered[new], np.empty(len(items), np.int64)
        self.places[order] = np.cumsum(new) - 1

    def total(self, numbers: np.ndarray) -> np.ndarray:
        """The sum of the items' numbers for every key."""
        return np.bincount(self.places, numbers, len(self.keys)).astype(np.int64)

    def each(self, numbers: np.ndarray) -> np.ndarray:
        """For every item the number of its key."""
        return numbers[self.places]


def coded(table: pa.Table) -> pa.Table:
    """One row for a block of texts: how many tokens each has, the distinct ones, and which of them follow each other.

    Tokens are the lower-cased words of a text, then its end.
    """
    data, offsets = text_bytes(table["text"])
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data).astype(np.uint8)
    starts, ends, doc = word_spans(data, offsets)
    words = _Distinct(np.insert(span_hashes(data, starts, ends), np.searchsorted(doc, np.arange(1, len(offsets))), U(END)))
    return pa.table({"block": table["block"][:1], "doc_ids": pa.array([table["doc_id"].to_pylist()], pa.list_(pa.int64())),
                     "sizes": pa.array([np.bincount(doc, minlength=table.num_rows) + 1], pa.list_(pa.int64())),
                     "words": pa.array([squeezed(np.diff(words.keys, prepend=U(0)), 8)], pa.binary()),
                     "tokens": pa.array([squeezed(words.places, 4)], pa.binary())})


class _Tokens:
    """Tokens of a coded block."""

    def __init__(self, table: pa.Table, blocks: int):
        row = {c: table[c][0] for c in table.column_names}
        self.block, self.doc_ids = row["block"].as_py(), row["doc_ids"].values
        self.words = _Distinct(np.cumsum(opened(row["words"].as_py(), 8), dtype=U), opened(row["tokens"].as_py(), 4).astype(np.int64))
        self.tokens = self.words.each(self.words.keys)
        self.sizes = row["sizes"].values.to_numpy()
        self.first = np.cumsum(self.sizes) - self.sizes         # of each text
        self.place = np.arange(len(self.tokens)) - np.repeat(self.first, self.sizes)
        self.held = held_out(self.doc_ids.to_pylist())
        self.trains = np.repeat(~self.held, self.sizes)
        self.spare = _spare_bits(blocks)
        self.sums = self.tokens.copy()          # the hash of the run that ends at a token, for the longest size asked for
        self.seen: list[np.ndarray] = []        # for each length, how often the run that ends at a token is in the training texts
        self.runs: list[tuple[np.ndarray, _Distinct, np.ndarray]] = []      # for each length, where runs end, their keys and counts

    def longer(self) -> tuple[np.ndarray, _Distinct]:
        """Where the next longer runs worth counting end, and their keys; tokens are hashes already."""
        size, ends = len(self.seen) + 1, np.arange(len(self.tokens))
        if size == 1:
            return ends, self.words
        often = self.seen[-1] > 1
        ends = ends[1:][(self.place[1:] >= size - 1) & often[1:] & often[:-1]]
        self.sums[size - 1:] += self.tokens[:1 - size] * U(pow(BASE, size - 1, 1 << 64))
        return ends, _Distinct(mix(self.sums[ends]) >> U(self.spare) << U(self.spare))

    def learn(self, answers: dict[int, list[bytes]], longest: int) -> None:
        """Take in the counts of all runs up to a length."""
        for size in range(1, longest + 1):
            ends, runs = self.longer()
            self.seen.append(np.zeros(len(self.tokens), np.int64))
            counts = _numbers(answers.get(size, []))
            self.seen[-1][ends] = runs.each(counts)
            self.runs.append((ends, runs, counts))

    def root(self, total: int, kinds: int) -> np.ndarray:
        """Every token's probability at the root."""
        return (self.seen[0] + ADDED) / (total + ADDED * (kinds + 1))

    def visits(self, size: int) -> np.ndarray:
        """How often the training texts hold the state of ``size`` words before each token."""
        return np.concatenate([[0], np.where(self.place[1:] >= size, self.seen[size - 1][:-1], 0)])

    def diverges(self, size: int, total: int) -> np.ndarray:
        """Which tokens are so much likelier after a state than after its next shorter suffix that it is retained."""
        times, before = self.seen[size], self.seen[size - 1]
        sure = np.flatnonzero(times > 1)
        wider = self.visits(size - 1)[sure] if size > 1 else total
        gain = times[sure] * np.log(times[sure] / self.visits(size)[sure] * wider / before[sure])
        out = np.zeros(len(times), bool)
        out[sure] = gain > math.log(total)
        return out

    def retainable(self, size: int, total: int) -> np.ndarray:
        """Which runs of a length could be retained as states, whatever follows them.

        A token diverges most if it always follows the state, and its next shorter suffix nowhere else.
        """
        ends, runs, counts = self.runs[size - 1]
        wider = np.full(len(counts), total)
        if size > 1:
            wider[runs.places] = self.seen[size - 2][ends]
        sure = np.flatnonzero(counts > 1)
        most = counts[sure] * np.log(wider[sure] / counts[sure])
        return sure[most > math.log(total) - 1e-6]              # less, for rounding


def _spare_bits(blocks: int) -> int:
    """Bits that the key of a run can do without: the others tell 2**18 times as many runs apart as there can be."""
    return max(0, 64 - 38 - blocks.bit_length())


def _numbers(parts: list[bytes]) -> np.ndarray:
    return np.concatenate([opened(p, 8).astype(np.int64) for p in parts]) if parts else np.zeros(0, np.int64)


def _by_size(answers: pa.Table) -> dict[int, list[bytes]]:
    """The answers to a block for each length of run, in the order of the keys that it sent."""
    found: dict[int, list[bytes]] = {}
    for size, numbers in zip(*(answers.sort_by([("size", "ascending"), ("bucket", "ascending")])[c].to_pylist() for c in ("size", "numbers"))):
        found.setdefault(size, []).append(numbers)
    return found


def score_documents(docs: DataFrame) -> DataFrame:
    """Log probabilities of every document under a model trained on nine tenths of them.

    Returns one row per input row: ``doc_id``; ``held_out``; ``n_tokens`` (words and the end);
    ``n_known`` (tokens that the training texts hold); ``train_tokens``; ``base_score``, the log10
    probability under the root alone; ``score``, that under the tree.  Null and empty texts hold
    only the end; rows that repeat an id count each; a null id trains.
    """
    spark = docs.sparkSession
    ship_package(spark)
    blocks, count = text_blocks(docs, BLOCK_BYTES)
    buckets, path = max(1, count // 2), work_dir(spark, "text-model")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kept: list[DataFrame] = []

    def dealt(frame: DataFrame) -> DataFrame:
        """Deal rows out by block once for all steps; lost parts are dealt out again."""
        kept.append(frame.repartition(parts, "block").sortWithinPartitions("block").persist())
        kept[-1].count()                # Spark shuffles kept rows again unless they are there when it plans a step
        return kept[-1]

    by_block = dealt(blocks.repartition(parts, "block").groupBy("block").applyInArrow(coded, CODED)).groupBy("block")

    def send(block: int, keys: np.ndarray, numbers: np.ndarray, spare: int, buckets: int = buckets, first: int = 0) -> pa.Table:
        bucket = ((keys >> U(32)) * U(buckets) >> U(32)).astype(np.int64)
        cuts = np.searchsorted(bucket, np.arange(buckets + 1))
        used = np.flatnonzero(np.diff(cuts))
        part = lambda values, b: values[cuts[b]:cuts[b + 1]]
        return pa.table([pa.array(used + first, pa.int32()), pa.array([block] * len(used), pa.int32()),
                         pa.array([squeezed(np.diff(part(keys, b) >> U(spare), prepend=U(0)), 8) for b in used], pa.binary()),
                         pa.array([squeezed(part(numbers, b), 4) for b in used], pa.binary())], schema=SCHEMA)

    def add_up(size: int):
        """Bucket step: answer every block with the sums of the numbers that all blocks sent for its keys."""
        def answer(table: pa.Table) -> pa.Table:
            parts = [np.cumsum(opened(k, 8), dtype=U) for k in table["keys"].to_pylist()]
            runs = _Distinct(np.concatenate(parts))
            sums = runs.total(np.concatenate([opened(m, 4) for m in table["more"].to_pylist()]))
            n, ends = table.num_rows, np.cumsum([len(p) for p in parts])
            once = lambda x: pa.array([int(x)] + [0] * (n - 1), pa.int64())
            return pa.table({"size": pa.array([size] * n, pa.int32()), "bucket": table["bucket"], "block": table["block"],
                             "numbers": pa.array([squeezed(w, 8) for w in np.split(runs.each(sums), ends[:-1])], pa.binary()),
                             "tokens": once(sums.sum()), "words": once((sums > 0).sum())})
        return answer

    def words(table: pa.Table) -> pa.Table:
        block = _Tokens(table, count)
        ends, runs = block.longer()
        return send(block.block, runs.keys, runs.total(block.trains[ends]), 0)

    def longer_runs(size: int):
        def send_runs(table: pa.Table, answers: pa.Table) -> pa.Table:
            block = _Tokens(table, count)
            block.learn(_by_size(answers), size - 1)
            ends, runs = block.longer()
            return send(block.block, runs.keys, runs.total(block.trains[ends]), block.spare)
        return send_runs

    def divergent(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Tokens(table, count)
        block.learn(_by_size(answers), LONGEST + 1)
        few, parts = max(1, buckets // LONGEST), []
        for size, (ends, runs, counts) in enumerate(block.runs[:LONGEST], 1):
            here = np.append(block.diverges(size, total) & block.trains, False)[ends + 1]        # after each run
            often = block.retainable(size, total)
            parts.append(send(block.block, runs.keys[often], runs.total(here)[often], block.spare if size > 1 else 0, few, size * few))
        return pa.concat_tables(parts)

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        block, found = _Tokens(table, count), _by_size(answers)
        taken = _numbers(found.pop(0, []))                   # occurrences of a state before tokens that diverge
        block.learn(found, LONGEST + 1)
        root, low = block.root(total, kinds), 0
        likely = root.copy()
        for size, (ends, runs, counts) in enumerate(block.runs[:LONGEST], 1):
            own, often = np.zeros(len(counts), np.int64), block.retainable(size, total)
            own[often] = taken[low:low + len(often)]
            low += len(often)
            own = runs.each(own)
            here, own = ends[own > 0] + 1, own[own > 0]      # tokens after retained states
            visits, times = block.visits(size)[here], np.where(block.diverges(size, total)[here], block.seen[size][here], 0)
            likely[here] = (times + (visits - own + LEFT) * likely[here]) / (visits + LEFT)
        sums = [np.add.reduceat(x, block.first) for x in ((block.seen[0] > 0).astype(np.int64), np.log10(root), np.log10(likely))]
        return pa.table({"doc_id": block.doc_ids, "held_out": pa.array(block.held), "n_tokens": pa.array(block.sizes),
                         "n_known": pa.array(sums[0]), "train_tokens": pa.array([total] * len(block.sizes), pa.int64()),
                         "base_score": pa.array(sums[1]), "score": pa.array(sums[2])})

    def answered(messages: DataFrame, size: int) -> DataFrame:
        return dealt(materialize(messages.groupBy("bucket").applyInArrow(add_up(size), ANSWER), f"{path}/{size}"))

    answers = answered(by_block.applyInArrow(words, MESSAGE), 1)
    total, kinds = (n or 0 for n in answers.agg(F.sum("tokens"), F.sum("words")).first())
    for size in range(2, LONGEST + 2):
        answers = answers.union(answered(by_block.cogroup(answers.groupBy("block")).applyInArrow(longer_runs(size), MESSAGE), size))
    answers = answers.union(answered(by_block.cogroup(answers.groupBy("block")).applyInArrow(divergent, MESSAGE), 0))
    scores = materialize(by_block.cogroup(answers.groupBy("block")).applyInArrow(score, RESULT), f"{path}/scores")
    for frame in kept:
        frame.unpersist()
    return scores
