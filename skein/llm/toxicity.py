"""Toxicity of texts by a weighted lexicon that is learnt from labelled documents.

Texts are folded first: letters that look alike, digits and signs that stand for letters, and hidden
characters no longer tell words apart.  The lexicon holds words and beginnings of words that toxic
documents contain far more often than others do, each with its log odds.  One automaton finds all
entries in a single pass over a text; phrases in which an entry is harmless silence it.  The sum of
the weights, set against the length of the text, is calibrated to a probability.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from skein.context import materialize, ship_package, work_dir
from skein.llm.quality_rules import _calibrate

#: Cyrillic and Greek letters, digits and signs, each above the Latin letter that it passes for.
LOOKALIKES = [
    ("авекмнорстухіјѕ",
     "abekmhopctyxijs"),
    ("αβεικνορτυχ",
     "abeiknoptux"),
    ("013457@$",
     "oieastas"),
]
HIDDEN = "­​‌‍⁠﻿"
FOLDS = {ord(a): b for look, plain in LOOKALIKES for a, b in zip(look, plain)}
FOLDS |= {0xFF41 + i: chr(97 + i) for i in range(26)}                               # full-width letters
FOLDS |= {ord(c): None for c in HIDDEN}
FOLDS |= {c: " " for c in range(128) if chr(c) not in "@$" and not chr(c).isalnum()} | {ord(c): " " for c in "«»“”„‘’–—…¡¿"}

SHORT, LONG = 3, 8          # letters in a beginning of a word
WORD = 40                   # longest whole word in the lexicon
TELLING = 3.0               # least weight of an entry: some 20 times as frequent in toxic documents
LIKELIER = 1.0              # least weight, by documents, of an entry whose phrases are looked at
CERTAIN = 15.0              # evidence, in nats, that an entry's share of toxic documents isn't chance
ENTRIES = 20_000            # most entries and most exceptions of a lexicon
DILUTED = 100               # words of a text over which a finding keeps its full weight


def fold(text: str | None) -> str:
    """The words of ``text`` in their plain form, with one space before, between and after them."""
    return f" {' '.join((text or '').lower().translate(FOLDS).split())} "


def surprise(toxic: Column, clean: Column, share: Column | float) -> Column:
    """Nats against the guess that ``share`` of the documents are toxic (a Chernoff bound); signed by direction."""
    total, share = toxic + clean, F.lit(share) if isinstance(share, float) else share
    part = lambda n, expected: F.when(n > 0, n * F.ln(n / total / expected)).otherwise(0.0)
    return F.signum(toxic / total - share) * (part(toxic, share) + part(clean, 1 - share))


@dataclass
class ToxicityModel:
    """Lexicon entries with their weights, harmless phrases, and the line from evidence to log odds."""

    weights: dict[str, float] = field(default_factory=dict)
    exceptions: list[str] = field(default_factory=list)
    slope: float = 0.0
    bias: float = -np.inf

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for entry, weight in [*self.weights.items(), *((phrase, 0.0) for phrase in self.exceptions)]:
            automaton.add_word(entry, (entry, weight))
        automaton.make_automaton()
        return automaton

    def matches(self, folded: str) -> list[tuple[int, str, float]]:
        """Start, entry and weight of the longest entry at each place, but for those in a harmless phrase."""
        if not len(self.automaton):
            return []
        longest = {end - len(entry) + 1: (entry, weight) for end, (entry, weight) in self.automaton.iter(folded)}
        found, quiet = [], 0
        for start in sorted(longest):
            entry, weight = longest[start]
            if not weight:
                quiet = max(quiet, start + len(entry) - 1)
            elif start >= quiet:
                found.append((start, entry, weight))
        return found

    def evidence(self, folded: str) -> float:
        """Logarithm of the total weight of the findings, which counts for less in a long text."""
        total = sum(weight for _, _, weight in self.matches(folded))
        return float(np.log1p(total / np.log2(2 + folded.count(" ") / DILUTED))) if total else 0.0

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.bias, -500, 500)))


def _entries(texts: DataFrame, share: float) -> list[str]:
    """Words and beginnings of words that are certainly more frequent in toxic documents."""
    words = (texts.select("toxic", F.explode(F.array_distinct(F.split(F.trim("folded"), " "))).alias("word"))
             .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")))
    size = F.length("word")
    starts = F.when(size >= SHORT, F.transform(F.sequence(F.lit(SHORT), F.least(size, F.lit(LONG))),
                                               lambda n: F.concat(F.lit(" "), F.col("word").substr(F.lit(1), n))))
    whole = F.when(size.between(1, WORD), F.array(F.concat(F.lit(" "), "word", F.lit(" "))))
    none = F.array().cast("array<string>")
    entries = (words.select("toxic", "clean", F.explode(F.concat(F.coalesce(starts, none), F.coalesce(whole, none))).alias("entry"))
               .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    sure = surprise(F.col("toxic"), F.col("clean"), share)
    return [r.entry for r in entries.where(sure >= CERTAIN).orderBy(sure.desc(), "entry").limit(ENTRIES).collect()]


def _weight(toxic, clean, all_toxic: int, total: int):
    """Log odds of what occurs ``toxic`` and ``clean`` times among ``total`` documents."""
    return np.log((toxic + 0.5) / (all_toxic + 1)) - np.log((clean + 0.5) / (total - all_toxic + 1))


def _in_toxic_documents(texts: DataFrame, entries: list[str], toxic: int, total: int) -> list[str]:
    """Those of ``entries`` that toxic documents are likelier to have, each document counted once.

    Common beginnings of words, of which one document has many, drop out here.
    """
    if not entries:
        return []
    shared = texts.sparkSession.sparkContext.broadcast(ToxicityModel(dict.fromkeys(entries, 1.0)))

    def count(batches):
        place = {entry: i for i, entry in enumerate(shared.value.weights)}
        found = np.zeros((len(place), 2), np.int64)
        for batch in batches:
            for folded, toxic in zip(batch.column("folded").to_pylist(), batch.column("toxic").to_pylist()):
                found[list({place[entry] for _, (entry, _) in shared.value.automaton.iter(folded)})] += (toxic, 1 - toxic)
        used = np.flatnonzero(found.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(found[used, 0]), pa.array(found[used, 1])], names=["entry", "toxic", "clean"])

    counts = (texts.select("folded", "toxic").mapInArrow(count, "entry int, toxic long, clean long")
              .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    return [entries[r.entry] for r in sorted(counts.collect()) if _weight(r.toxic, r.clean, toxic, total) >= LIKELIER]


def _found(texts: DataFrame, entries: list[str]) -> DataFrame:
    """(entry, before, after, toxic): every entry found in ``texts``, with the phrases of its word and a neighbour.

    An entry is given by its place in ``entries``.
    """
    shared = texts.sparkSession.sparkContext.broadcast(ToxicityModel(dict.fromkeys(entries, 1.0)))

    def find(batches):
        place = {entry: i for i, entry in enumerate(shared.value.weights)}
        for batch in batches:
            rows = set()
            for folded, toxic in zip(batch.column("folded").to_pylist(), batch.column("toxic").to_pylist()):
                for end, (entry, _) in shared.value.automaton.iter(folded) if shared.value.weights else ():
                    start = end - len(entry) + 1
                    close = folded.index(" ", start + 1)
                    rows.add((place[entry], folded[folded.rfind(" ", 0, start) if start else 0:close + 1],
                              folded[start:folded.find(" ", close + 1) + 1 or None], toxic))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.string(), pa.string(), pa.int32()))] if rows else
                                             [pa.array([], t) for t in (pa.int32(), pa.string(), pa.string(), pa.int32())],
                                             schema=pa.schema([("entry", pa.int32()), ("before", pa.string()), ("after", pa.string()), ("toxic", pa.int32())]))

    return texts.select("folded", "toxic").mapInArrow(find, "entry int, before string, after string, toxic int")


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample: int = 20_000) -> ToxicityModel:
    """Learn the lexicon from at most ``sample`` labelled documents, drawn by a hash of their id.

    ``labels`` holds ``doc_id`` and the 0/1 column ``label``; rows without a label or without a document
    are left out.  A quarter of the sample calibrates the scores.  An entry counts once for each
    pair of it and the words beside it, so that copies of a document don't add up.  Without toxic
    documents the model finds nothing toxic.
    """
    spark = docs.sparkSession
    ship_package(spark)

    @arrow_udf("string")
    def folded(column: pa.Array) -> pa.Array:
        return pa.array([fold(t) for t in column.to_pylist()], pa.string())

    chosen = (labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("toxic")).dropna()
              .orderBy(F.xxhash64("_id"), "_id", "toxic").limit(sample))
    path = work_dir(spark, "toxicity")
    texts = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select(
        "toxic", folded("text").alias("folded"), (F.pmod(F.xxhash64("_id", F.lit(1)), F.lit(4)) == 0).alias("held")), f"{path}/texts")
    learnt = texts.where("not held")
    toxic, total = learnt.agg(F.sum("toxic"), F.count("*")).first()
    if not toxic:
        return ToxicityModel()
    share = min(toxic / total, 0.99)
    entries = _in_toxic_documents(learnt, _entries(learnt, share), toxic, total)
    rows = materialize(_found(learnt, entries).distinct(), f"{path}/found")
    kinds = F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")
    sure = rows.groupBy("entry").agg(*kinds).where(surprise(F.col("toxic"), F.col("clean"), share) >= CERTAIN)
    counts = {entries[r.entry]: (r.toxic, r.clean) for r in sure.collect()}
    # a beginning that is nearly always continued in one way says no more than the longer entry
    told = {(e[:-1])[:LONG + 1] for e, (n, _) in counts.items() if n >= 0.9 * counts.get((e[:-1])[:LONG + 1], (np.inf,))[0]}
    counts = {e: c for e, c in counts.items() if e not in told}
    weights = {e: float(_weight(t, c, toxic, total)) for e, (t, c) in counts.items()}
    model = ToxicityModel({e: w for e, w in weights.items() if w >= TELLING}, _exceptions(rows, entries, counts))
    shared = spark.sparkContext.broadcast(model)

    @arrow_udf("double")
    def evidence(column: pa.Array) -> pa.Array:
        return pa.array([shared.value.evidence(t) for t in column.to_pylist()], pa.float64())

    held = texts.where("held").select("toxic", evidence("folded").alias("evidence")).toArrow()
    y = held["toxic"].to_numpy()
    slope, bias = _calibrate(held["evidence"].to_numpy(), y) if y.any() else (1.0, -1.0)
    return ToxicityModel(model.weights, model.exceptions, slope, bias)


def _exceptions(rows: DataFrame, entries: list[str], counts: dict[str, tuple[int, int]]) -> list[str]:
    """Phrases of two words in which an entry is certainly less often toxic than it is elsewhere."""
    mixed = {e: t / (t + c) for e, (t, c) in counts.items() if c}
    if not mixed:
        return []
    usual = F.lit(np.array([mixed.get(e, -1.0) for e in entries]))
    phrases = (rows.withColumn("share", F.get(usual, "entry")).where("share >= 0").select("entry", "share", "toxic", F.explode(F.array("before", "after")).alias("phrase"))
               .groupBy("entry", "share", "phrase").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")))
    sure = surprise(F.col("toxic"), F.col("clean"), F.col("share"))
    kept = phrases.where((sure <= -CERTAIN) & (F.col("toxic") < F.col("clean"))).groupBy("phrase").agg(F.min(sure).alias("sure"))
    return [r.phrase for r in kept.orderBy("sure", "phrase").limit(ENTRIES).collect()]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every row: the probability that the text is toxic.

    Null and empty texts hold no findings and get the lowest score.  Equal texts get equal
    scores; repeated and null ids are kept as they are.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(np.array([shared.value.evidence(fold(t.as_py())) for t in column], float)), pa.float64())

    return docs.select("doc_id", score("text").alias("score"))
