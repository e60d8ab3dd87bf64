"""Spelling variants against a search that compares every pair of words."""

import random
from collections import Counter

import pytest

from skein.llm import spelling
from skein.llm.spelling import letter_runs, one_error, spelling_variants


def edits(word, letters):
    """Every string that one error makes of ``word``."""
    made = {word[:i] + c + word[i + cut:] for i in range(len(word) + 1) for c in letters for cut in (0, 1)}
    return (made | {word[:i] + word[i + 1:] for i in range(len(word))}) - {word}


def every_pair(occurrences, shortest=5, least=3):
    counts = {w: n for w, n in Counter(occurrences).items() if w and len(w) >= shortest and n >= least}
    letters, rows = {c for w in counts for c in w}, {}
    for word, n in counts.items():
        near = sorted((w for w in edits(word, letters) if w in counts), key=lambda w: (-counts[w], w))
        form = near[0] if near and counts[near[0]] >= 2 * n else None
        rows[word] = [form, n, len(near), form and counts[form]]
    for word, row in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        row.insert(1, root)
    return {(w, *row) for w, row in rows.items()}


def occurrences(seed, letters, size):
    """Made-up words that are often one letter apart, with counts that make long chains of forms."""
    draw = random.Random(seed)
    words = ["".join(draw.choice(letters) for _ in range(draw.randint(4, 9))) for _ in range(size)]
    words += ["a" * n for n in range(4, 12)] + ["b" * 3000, "b" * 3001, None, ""]
    return [w for w in words for _ in range(draw.choice([1, 2, 3, 4, 8, 16, 40]))]


@pytest.mark.parametrize("few, crowd, shard", [(1, 50_000, 1 << 20), (0, 20, 2000)])
def test_equals_comparing_every_pair(spark, monkeypatch, few, crowd, shard):
    for name, value in (("FEW", few), ("CROWD", crowd), ("SHARD", shard)):
        monkeypatch.setattr(spelling, name, value)
    rows = occurrences(1, "abé", 500) + occurrences(2, "abcdefghijkl", 300)
    found = spelling_variants(spark.createDataFrame([(w, 1, w) for w in rows], "word string, n int, form string"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in found.collect()} == every_pair(rows)


def test_one_error():
    assert one_error("abc", "abd") and one_error("abc", "ab") and one_error("abc", "xabc") and one_error("aab", "ab")
    assert not one_error("abc", "abc") and not one_error("abc", "acb") and not one_error("abc", "a")


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Ünder-ground É9x\n×a", "w"), (2, None, "w"), (None, "B b", "w"), (3, "", "w")], "doc_id long, text string, word string")
    assert sorted(map(tuple, letter_runs(docs).collect()), key=str) == sorted(
        [(1, "Ünder"), (1, "ground"), (1, "É"), (1, "x"), (1, "×a"), (None, "b"), (None, "b")], key=str)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("abcde",)], "word string")).count() == 0
