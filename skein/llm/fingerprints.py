"""I-Match fingerprints: hashes of the telling terms of a document under randomised lexicons.

The lexicon holds the terms whose document frequency lies in a band: neither so common that
they say nothing nor so rare that a typo makes one.  Random subsets of it, from an eighth down to a
thousandth, each give one hash of the document's sorted distinct terms in the subset.  Documents
that share most terms agree in many of these hashes, and equal ones in all.

The lexicon can miss most terms of a text, for instance all that a large group of copies brings
above the band.  The fewer it has, the more of the other terms describe the text too, chosen by
their hashes, so that a small edit never changes more than a small part of the description.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from skein.context import ship_package
from skein.llm.arrays import BASE, U, contains, mix, slices, span_hashes, text_bytes, word_spans

BAND = (0.001, 0.05)            # document frequencies of the lexicon, as shares of all documents
FEW, ENOUGH = 0.2, 0.4          # shares of a text's terms in the lexicon up to which all others count too, and from which none do
LEVELS = range(3, 11)           # subsets hold one term in 2**level
TERM_BITS = 44                  # of a term's hash; the rest of a 64-bit key numbers up to a million texts
COPIES = 12                     # random subsets of each size
RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def terms(column) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct terms (44-bit hashes of lower-cased words) of each text, and the borders between texts."""
    data, offsets = text_bytes(column)
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data).astype(np.uint8)
    starts, ends, doc = word_spans(data, offsets)
    both = np.sort((doc.astype(U) << U(TERM_BITS)) | (span_hashes(data, starts, ends) >> U(64 - TERM_BITS)))
    both = both[np.concatenate([[True], both[1:] != both[:-1]])[:len(both)]]
    return both & U((1 << TERM_BITS) - 1), np.searchsorted(both >> U(TERM_BITS), np.arange(len(offsets), dtype=U))


def fit_lexicon(docs: DataFrame, band: tuple[float, float] = BAND) -> np.ndarray:
    """Hashes of the terms that occur in a share of all documents within ``band``.

    Frequencies are counted over every document.  At most (mean distinct terms of a document)
    / ``band[0]`` terms can reach the lower border, so the lexicon's size is bounded.
    """
    ship_package(docs.sparkSession)

    def count(batches):
        found = []

        def rows():
            words, times = np.unique(np.concatenate(found), return_counts=True)
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(times)], names=["term", "docs"])

        for batch in batches:
            for part in slices(batch):
                found.append(terms(part.column("text"))[0])
                if sum(map(len, found)) > 4_000_000:
                    yield rows()
        if found:
            yield rows()

    n = docs.count()
    totals = docs.select("text").mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))
    chosen = totals.filter(F.col("docs").between(band[0] * n, band[1] * n) & (F.col("docs") > 1)).select("term").toArrow()
    return np.sort(chosen["term"].to_numpy().view(U))


def fingerprints(column, lexicon: np.ndarray) -> np.ndarray:
    """One row of 16-bit hashes per text, one for each subset; 0 where the text has no term in it.

    A text is described by its terms in the lexicon and, where these are less than ``ENOUGH`` of its
    terms, by a share of the others that grows to all of them where the lexicon has at most ``FEW``.
    """
    words, borders = terms(column)
    doc = np.repeat(np.arange(len(borders) - 1), np.diff(borders))
    known = contains(lexicon, words)
    share = np.bincount(doc, known, len(borders) - 1) / np.maximum(np.diff(borders), 1)
    chosen = known | ((mix(words) >> U(11)) / 2.0 ** 53 < ((ENOUGH - share) / (ENOUGH - FEW))[doc])
    words, doc = words[chosen], doc[chosen]
    out = np.zeros((len(borders) - 1, len(LEVELS), COPIES), np.uint16)
    for copy in range(COPIES):
        draw = mix(words + U(copy + 1) * U(BASE))
        value, left = mix(draw ^ words), doc
        for at, level in enumerate(LEVELS):
            inside = draw < U(1 << (64 - level))
            draw, value, left = draw[inside], value[inside], left[inside]
            if not len(left):
                break
            starts = np.flatnonzero(np.concatenate([[True], left[1:] != left[:-1]]))
            out[left[starts], at, copy] = np.maximum(mix(np.add.reduceat(value, starts)) >> U(48), U(1))
    return out.reshape(len(out), -1)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal hashes among the subsets that either text has terms in; 1 where neither has any."""
    used = (a > 0) | (b > 0)
    return np.where(used.any(1), ((a == b) & used).sum(1) / np.maximum(used.sum(1), 1), 1.0)


def compare_edits(docs: DataFrame, lexicon: np.ndarray) -> DataFrame:
    """Fingerprints of every text and of a half-replaced copy, and how alike they are.

    The copy's last ``n_chars // 2`` characters give way to the first as many of the next
    document in descending order of ``doc_id`` (after the last comes the first).
    Returns one row per input row: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint`` (hex), ``near_edited`` and ``near_next`` (likeness to the copy and to
    the next document).  Null texts are empty; a null id comes last; rows that repeat an
    id follow each other in order of their text; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63)).alias("at"))
    tops = np.sort([r.top for r in rows.select("at").repartitionByRange(4 * parts, "at")
                    .groupBy(F.spark_partition_id()).agg(F.max("at").alias("top")).collect()])       # one for each range
    shared = spark.sparkContext.broadcast(lexicon)

    @arrow_udf("array<int>")
    def ranges(at: pa.Array) -> pa.Array:
        """The range of a document; its highest one also ends the range above, as the next document there."""
        at = at.to_numpy()
        own = np.searchsorted(tops, at)
        return pa.array([[o, ~((o + 1) % len(tops))] if tops[o] == a else [o] for o, a in zip(own.tolist(), at.tolist())], pa.list_(pa.int32()))

    def run(batches):
        held = None
        for batch in batches:
            for part in slices(batch):
                part = pa.Table.from_batches([part])
                part = part if held is None else pa.concat_tables([held, part])
                held = part.slice(part.num_rows - 1)
                texts, ends = part["text"].to_pylist(), part["ends"].to_pylist()
                edited = [a[:len(a) - len(a) // 2] + b[:len(a) // 2] for a, b in zip(texts, texts[1:])]
                if not edited:
                    continue
                own, other = fingerprints(part["text"], shared.value), fingerprints(pa.array(edited, pa.string()), shared.value)
                keep = np.flatnonzero(~np.array(ends[:-1], bool))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].combine_chunks().take(pa.array(keep)), pa.array([len(texts[i]) for i in keep], pa.int64()),
                     pa.array([hashlib.sha256(edited[i].encode()).hexdigest() for i in keep], pa.string()),
                     pa.array([own[i].astype(">u2").tobytes().hex() for i in keep], pa.string()),
                     pa.array([other[i].astype(">u2").tobytes().hex() for i in keep], pa.string()),
                     pa.array(likeness(own[keep], other[keep])), pa.array(likeness(own[keep], own[keep + 1]))],
                    names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    dealt = rows.withColumn("to", F.explode(ranges("at")))
    dealt = dealt.select("doc_id", "text", "at", (F.col("to") < 0).alias("ends"),
                         F.greatest("to", F.bitwise_not("to")).alias("range"))
    return (dealt.repartition(parts, "range").sortWithinPartitions("range", "ends", F.desc("at"), "text")
            .select("doc_id", "text", "ends").mapInArrow(run, RESULT))
