"""Quality rules for documents: text statistics and a calibrated n-gram classifier.

The classifier is a logistic regression on hashed n-grams (single words, word pairs and
three-byte strings) trained on labelled rows.  A document's features are the shares of its
n-grams that fall into each of 2**16 hash buckets, so its score is the mean weight of its
n-grams.  Scores become probabilities by a second regression on rows kept out of the fit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from skein.context import ship_package
from skein.llm.arrays import BASE, U, contains, mix, repeated_values, span_hashes, text_bytes, window_hashes, word_spans

BUCKETS = 1 << 16
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50                  # fewer words fail
MAX_REPEATED = 50               # so do texts with more than this percentage of words in repeated three-word windows
RATING = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, probability double, kept boolean")


@dataclass(frozen=True)
class QualityModel:
    """Weight of each bucket, and the calibration: log odds = ``slope`` * score + ``bias``."""

    weights: np.ndarray
    slope: float
    bias: float

    def probability(self, scores: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * scores + self.bias, -50, 50)))


def _per_text(values: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Sums of the values between neighbouring borders."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[borders])


class Texts:
    """Words, statistics and n-grams of a column of texts."""

    def __init__(self, column):
        self.data, self.offsets = text_bytes(column)
        self.starts, self.ends, self.doc = word_spans(self.data, self.offsets)
        self.first = np.searchsorted(self.doc, np.arange(len(self.offsets)))
        self.words = span_hashes(self.data, self.starts, self.ends)

    def _within(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each run of ``width`` words inside one text."""
        hashes = window_hashes(self.words, width)
        at = np.flatnonzero(self.doc[:len(hashes)] == self.doc[width - 1:]) if len(hashes) else np.zeros(0, int)
        return at, hashes[at]

    def statistics(self) -> dict[str, np.ndarray]:
        chars = _per_text((self.data & 0xC0) != 0x80, self.offsets)
        breaks = (self.data == 32) | ((self.data >= 9) & (self.data <= 13))
        symbol = np.zeros(256, bool)
        symbol[list(SYMBOLS.encode())] = True
        # lines with a word, each equal to an earlier one of its text
        ends = np.union1d(np.flatnonzero(self.data == 10), self.offsets[1:])
        starts = np.concatenate([[0], ends[:-1] + (self.data[np.minimum(ends[:-1], len(self.data) - 1)] == 10)]) if len(ends) and len(self.data) else ends[:0]
        ends = ends[:len(starts)]
        own = np.searchsorted(self.starts, ends) > np.searchsorted(self.starts, starts)
        starts, ends = starts[own], ends[own]
        doc = np.searchsorted(self.offsets, starts, side="right") - 1
        lines = mix(span_hashes(self.data, starts, ends) + doc.astype(U) * U(BASE))
        order = np.argsort(lines, kind="stable")
        again = order[1:][lines[order[1:]] == lines[order[:-1]]]
        at, keys = self._within(3)
        keys = mix(keys + self.doc[at].astype(U) * U(BASE))
        at = at[contains(repeated_values(np.sort(keys)), keys)]
        covered = np.zeros(len(self.words), bool)
        for k in range(3):
            covered[at + k] = True
        return {"n_words": np.diff(self.first), "word_chars": chars - _per_text(breaks, self.offsets),
                "n_symbols": _per_text(symbol[self.data], self.offsets),
                "n_dup_lines": np.bincount(doc[again], minlength=len(self.offsets) - 1),
                "n_repeat_words": _per_text(covered, self.first)}

    def ngrams(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Bucket of every n-gram in text order and the borders between texts, for each kind."""
        top = U(48)
        at, pairs = self._within(2)
        wide = self.data.astype(np.uint32)
        three = (wide[:-2] | wide[1:-1] << np.uint32(8) | wide[2:] << np.uint32(16)) * np.uint32(0x9E3779B1) >> np.uint32(16)
        return [(self.words >> top, self.first), (mix(pairs) >> top, np.searchsorted(at, self.first)),
                (three, np.minimum(self.offsets, len(three)))]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum over the kinds of the mean weight of a text's n-grams."""
        return sum(_per_text(weights[b.astype(np.int64)], borders) / np.maximum(np.diff(borders), 1) for b, borders in self.ngrams())


def fit_quality_model(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = 4000,
                      rounds: int = 300, penalty: float = 1e-3) -> QualityModel:
    """Train on at most ``sample`` labelled documents, drawn by a hash of their id.

    ``labels`` holds ``doc_id`` and the 0/1 column ``label``; rows without a label or without a
    document are left out.  A quarter of the sample calibrates the probabilities.  Features
    are counted in tasks, so the driver holds at most ``sample`` sparse vectors.  With fewer than
    two kinds of label the model gives every document the probability 1/2.
    """
    ship_package(docs.sparkSession)

    def features(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                total = np.zeros(BUCKETS)
                for buckets, _ in Texts(batch.column("text").slice(row, 1)).ngrams():
                    total += np.bincount(buckets.astype(np.int64), minlength=BUCKETS) / max(1, len(buckets))
                at = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("label").slice(row, 1), pa.array([at], pa.list_(pa.int32())),
                     pa.array([total[at]], pa.list_(pa.float32()))], names=["label", "at", "share"])

    chosen = (labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label")).dropna()
              .orderBy(F.xxhash64("_id"), "_id", "label").limit(sample))
    table = (docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
             .select("label", "text").mapInArrow(features, "label int, at array<int>, share array<float>").toArrow())
    y = np.array(table["label"].to_pylist(), float)
    if len(set(y)) < 2:
        return QualityModel(np.zeros(BUCKETS), 0.0, 0.0)
    at, share = table["at"].combine_chunks(), table["share"].combine_chunks()
    size = np.diff(at.offsets.to_numpy())
    at, share, row = at.flatten().to_numpy(), share.flatten().to_numpy().astype(float), np.repeat(np.arange(len(y)), size)
    held = np.arange(len(y)) % 4 == 0
    used = ~held[row]
    mean = np.bincount(at[used], share[used], BUCKETS) / max(1, (~held).sum())
    spread = np.sqrt(np.bincount(at[used], share[used] ** 2, BUCKETS) / max(1, (~held).sum()) - mean ** 2) + 1e-4
    x = share / spread[at]                            # features of unit spread
    x /= np.sqrt(np.bincount(row, x * x, len(y)).mean())
    weight = np.where(y > 0, 0.5 / (y > 0).mean(), 0.5 / (y <= 0).mean()) * ~held / (~held).sum()
    w, last, bias = np.zeros(BUCKETS), np.zeros(BUCKETS), 0.0
    for step in range(rounds):                        # accelerated gradient descent
        ahead = w + step / (step + 3) * (w - last)
        score = np.bincount(row, x * ahead[at], len(y)) + bias
        error = weight * (1 / (1 + np.exp(-np.clip(score, -50, 50))) - y)
        last, w = w, ahead - 2.0 * (np.bincount(at, x * error[row], BUCKETS) + penalty * ahead)
        bias -= 2.0 * error.sum()
    scale = (x / share)[np.unique(at, return_index=True)[1]]
    weights = np.zeros(BUCKETS)
    weights[np.unique(at)] = w[np.unique(at)] * scale
    score = np.bincount(row, share * weights[at], len(y))
    slope, bias = _calibrate(score[held], y[held])
    return QualityModel(weights, slope, bias)


def _calibrate(score: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and bias of the log odds by Newton's method, with targets drawn in from 0 and 1."""
    good = (y > 0).sum()
    target = np.where(y > 0, (good + 1) / (good + 2), 1 / (len(y) - good + 2))
    x, at = np.stack([score, np.ones(len(y))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -50, 50)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * at)
        at = at + step / max(1.0, np.abs(step).max() / 5)
    return float(at[0]), float(at[1])


def quality_rating(docs: DataFrame, model: QualityModel, threshold: float = 0.5):
    """A column of structs that rates ``text``; see ``rate_quality`` for the fields."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf(RATING)
    def rate(column: pa.Array) -> pa.Array:
        parts = []
        for low in range(0, len(column), 500):
            texts = Texts(column.slice(low, 500))
            found = texts.statistics()
            found["base_failed"] = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED * found["n_words"])
            found["probability"] = shared.value.probability(texts.scores(shared.value.weights))
            found["kept"] = ~found["base_failed"] & (found["probability"] >= threshold)
            parts.append(pa.StructArray.from_arrays([pa.array(v) for v in found.values()], names=list(found)))
        return pa.concat_arrays(parts)

    return rate("text")


def rate_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """Statistics and verdict for every row: ``doc_id``, then the fields below.

    ``n_words``; ``word_chars`` (code points in words); ``n_symbols`` (of ``#*$%&|<>``);
    ``n_dup_lines`` (lines with a word that equal an earlier line); ``n_repeat_words`` (words in
    three-word windows that the text holds twice); ``base_failed`` (under 50 words, or over half
    of them in such windows); ``probability`` of good quality; ``kept`` (not failed, and at
    least ``threshold`` probable).  Null and empty texts have no words and fail.
    """
    rated = docs.select("doc_id", quality_rating(docs, model, threshold).alias("_rating"))
    return rated.select("doc_id", "_rating.*")


def drop_poor_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that the rules keep, after a fit on ``labels``; see ``rate_quality``."""
    rating = quality_rating(docs, fit_quality_model(docs, labels), threshold)
    return docs.filter(rating["kept"])
