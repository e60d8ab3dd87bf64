"""Spelling variants: every frequent word next to the more frequent word that it may stand for.

Two words are near when one inserted, deleted or replaced letter turns one into the other.  One
error leaves either the left or the right half of a word intact, so the words near to it are among
those that share a half.  Words are dealt to shards by their halves; a shard indexes the suffixes of
its words in both reading directions, matches the intact half exactly and extends the match across
the other half with one error.  Words that share nothing never meet.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.context import materialize, ship_package, work_dir

RUN = "([A-Za-zÀ-ÿ]+)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHARD = 1 << 20             # letters of a shard, on average
CROWD = 50_000              # words with one half in common that a shard takes
FEW = 1                     # suffixes left in an interval whose words are compared one by one
NEAR = "word string, n_near long, form struct<less: long, form: string>"


def letter_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, word) for every run of Latin letters in ``text``, with A to Z in lower case; null texts have none."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(RUN), F.lit(1))).alias("run"))
    return runs.select("doc_id", F.translate("run", UPPER, LOWER).alias("word"))


class WordIndex:
    """Suffix ranks of sorted words between delimiters; patterns are matched from right to left.

    ``steps`` holds, for every suffix, the letter before it and the suffix's rank, as one number each.
    The suffixes that start with a letter and go on with an interval of ranks are an interval
    again, whose ends are two binary searches in ``steps``.
    """

    def __init__(self, words: list[str]):
        self.words = words
        text = np.frombuffer(f"\0{'\0'.join(words)}\0".encode("utf-32-le"), np.uint32)
        self.letters, codes = np.unique(text, return_inverse=True)
        self.size = len(text)
        order = self._sorted_suffixes(codes)
        self.of = np.minimum(np.cumsum(codes == 0)[order - 1], len(words)) - 1      # the word that the letter before belongs to
        self.steps = np.sort(codes[order - 1] * self.size + np.arange(self.size))

    @staticmethod
    def _sorted_suffixes(codes: np.ndarray) -> np.ndarray:
        """Suffixes in order; every round doubles the length by which they are sorted."""
        rank, size = codes, 1
        while True:
            behind = np.zeros(len(rank), np.int64)
            behind[:-size] = rank[size:] + 1
            keys = rank * (len(rank) + 1) + behind
            order = np.argsort(keys)
            keys = keys[order]
            rank = np.empty(len(order), np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(keys[1:] != keys[:-1])])
            if rank[order[-1]] == len(order) - 1:
                return order
            size *= 2

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals with ``letter`` put before them; a letter that no word has is -1 and leaves nothing."""
        low, high = (np.searchsorted(self.steps, letter * self.size + end) for end in (low, high))
        return low, np.where(letter < 0, low, high)

    def candidates(self, queries: list[str], intact: np.ndarray) -> np.ndarray:
        """Pairs (query, word), a superset of those one error apart whose last ``intact`` letters match exactly.

        A match that few words share ends early; the caller compares those words.
        """
        sizes = np.array([len(q) for q in queries])
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        text = np.frombuffer("".join(queries).encode("utf-32-le"), np.uint32)
        at = np.minimum(np.searchsorted(self.letters, text), len(self.letters) - 1)
        text = np.where(self.letters[at] == text, at, -1)
        alphabet = np.arange(1, len(self.letters))
        found = []
        # a state: query, letters of it still to match, interval of ranks, whether the error is behind it
        query, left = np.arange(len(queries)), sizes.copy()
        low, high, erred = np.zeros(len(queries), np.int64), np.full(len(queries), len(self.words) + 1), np.zeros(len(queries), bool)
        while len(query):
            few = high - low <= FEW
            q, first, count = query[few], low[few], (high - low)[few]
            rows = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            found.append(np.repeat(q, count) * len(self.words) + self.of[rows])
            query, left, low, high, erred = (x[~few] for x in (query, left, low, high, erred))
            new = []
            open_ = np.flatnonzero(~erred & (sizes[query] - left >= intact[query]))
            if len(open_):
                many, letter = np.repeat(open_, len(alphabet)), np.tile(alphabet, len(open_))
                a, b = self.extend(letter, low[many], high[many])
                new.append((query[many], left[many], a, b))                                     # a letter more than the query
                other = (left[many] > 0) & (letter != text[starts[query[many]] + left[many] - 1])
                new.append((query[many][other], left[many][other] - 1, a[other], b[other]))     # another letter
                gone = open_[left[open_] > 0]
                new.append((query[gone], left[gone] - 1, low[gone], high[gone]))                # a letter less
            on = left > 0                                                                       # the query's own letter
            a, b = self.extend(text[starts[query[on]] + left[on] - 1], low[on], high[on])
            own = query[on], left[on] - 1, a, b
            ended = erred & ~on                                                                 # only the delimiter is left
            a, b = self.extend(np.zeros(ended.sum(), np.int64), low[ended], high[ended])
            hit = b > a
            found.append(query[ended][hit] * len(self.words) + a[hit] - 1)
            parts = [*new, own]
            past = np.concatenate([np.ones(sum(len(x[0]) for x in new), bool), erred[on]])
            query, left, low, high = (np.concatenate(x) for x in zip(*parts))
            keep = high > low
            query, left, low, high, erred = (x[keep] for x in (query, left, low, high, past))
        return np.stack(np.divmod(np.unique(np.concatenate(found)), len(self.words)), 1)


def one_error(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def _near_words(table: pa.Table) -> pa.Table:
    """The number of near words and the most frequent one, for every word that is asked for in a shard."""
    backwards = table["backwards"][0].as_py()
    text, group, n = table["text"].to_pylist(), table["crowd"].to_pylist(), table["n"].to_pylist()
    stored, asked = table["stored"].to_pylist(), table["asked"].to_pylist()
    there = {(g, t) for g, t, s in zip(group, text, stored) if s}
    count = {t: c for t, c, s in zip(text, n, stored) if s}
    rows = [(g, t) for g, t, a in zip(group, text, asked) if a]
    out = {}
    if there and rows:
        index, queries = WordIndex(sorted(count)), [t for _, t in rows]
        intact = np.array([len(t) // 2 if backwards else len(t) - len(t) // 2 for t in queries])
        for q, w in index.candidates(queries, intact).tolist():
            (crowd, query), word = rows[q], index.words[w]
            # words with the other half intact too are found in the other direction
            if (crowd, word) in there and one_error(query, word) and (backwards or not word.startswith(query[:len(query) // 2])):
                found = (-count[word], word[::-1] if backwards else word)
                total, best = out.get(query, (0, found))
                out[query] = total + 1, min(best, found)
    return pa.table([pa.array([w[::-1] if backwards else w for w in out], pa.string()), pa.array([v[0] for v in out.values()], pa.int64()),
                     pa.array([{"less": v[1][0], "form": v[1][1]} for v in out.values()], pa.struct([("less", pa.int64()), ("form", pa.string())]))],
                    names=["word", "n_near", "form"])


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form) for each row of ``words`` (distinct ``word``, and ``n``) with near words in the table.

    ``form`` holds the near word of the largest ``n``, the first in code-point order among equals, and that
    number negated (``less``).  A half that very many words have in common is split: each of its parts
    stores some of the words and looks up all of them.
    """
    ship_package(words.sparkSession)
    letters = words.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    shards = max(1, math.ceil(4 * letters / SHARD))
    both = words.select("word", "n", F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards")).select(
        "n", "backwards", F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word")).alias("text"))
    # the intact half of words that are one letter shorter, as long, or one letter longer
    half = lambda size: F.floor((size + F.when(F.col("backwards"), 0).otherwise(1)) / 2).cast("int")
    size = F.length("text")
    ends = both.select("*", F.explode(F.array_distinct(F.array(half(size - 1), half(size), half(size + 1)))).alias("intact"))
    ends = ends.select("backwards", "text", "n", (F.col("intact") == half(size)).alias("asked"),
                       F.xxhash64("backwards", F.expr("right(text, intact)")).alias("half"))
    crowds = ends.groupBy("half").agg(F.ceil(F.count("*") / CROWD).cast("int").alias("parts")).where("parts > 1")
    own = F.pmod(F.xxhash64("text"), F.col("parts")).cast("int")
    dealt = (ends.join(crowds, "half", "left").fillna(1, ["parts"])
             .select("*", own.alias("own"))
             .select("*", F.explode(F.when(F.col("asked"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("own"))).alias("part"))
             .select("backwards", "text", "n", "asked", (F.col("part") == F.col("own")).alias("stored"),
                     F.xxhash64("half", "part").alias("crowd")))
    shard = F.pmod("crowd", F.lit(shards)).alias("shard")
    found = dealt.groupBy("backwards", shard).applyInArrow(_near_words, NEAR)
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("form").alias("form"))


def spelling_variants(words: DataFrame, shortest: int = 5, least: int = 3, factor: int = 2) -> DataFrame:
    """Group the spelling variants among ``words``, one row per occurrence in the column ``word``.

    One row for each distinct word of at least ``shortest`` letters and ``least`` occurrences (``n``):
    ``form``, its near word with the most occurrences (``form_n``) if it has at least ``factor`` times as
    many as the word, else null; ``root``, the last word that forms lead to, or the word itself;
    ``n_near``, the number of near words.  Ties go to the first word in code-point order.  Null words
    and words with a NUL character are left out, other columns are ignored, and an empty table gives no rows.
    """
    path = work_dir(words.sparkSession, "spelling")
    counts = words.where((F.length("word") >= shortest) & ~F.contains("word", F.lit("\0"))).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    counts = materialize(counts, f"{path}/words")
    strong = -F.col("form.less") >= factor * F.col("n")
    links = materialize(counts.join(near_words(counts), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(strong, F.col("form.form")).alias("form"),
        F.when(strong, -F.col("form.less")).alias("form_n")), f"{path}/forms")
    # every form has at least twice the occurrences, so the largest number bounds the links in a row
    roots = links.where("form is not null").select("word", F.col("form").alias("root"))
    longest = int(math.log((links.agg(F.max("n")).first()[0] or least) / least, factor)) + 1
    for step in range((longest - 1).bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")),
                            f"{path}/roots{step}")
    return links.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
