"""Suffix arrays and repeated byte strings against direct searches over small invented texts."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from skein.llm.suffix_dedup import remove_repeated_strings, repeated_starts, suffix_array
from tests.llm.rows import SCHEMA, made_up_documents


def expected(rows, width):
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    seen = Counter(t[i:i + width] for _, t in texts for i in range(len(t) - width + 1))
    out = []
    for doc_id, t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - width + 1):
            if seen[t[i:i + width]] > 1:
                gone[i:i + width] = [True] * width
        kept = bytes(b for b, g in zip(t, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc_id, len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest(), kept))
    return sorted(out, key=repr)


@pytest.mark.parametrize("text", [b"a", b"banana", b"a" * 500, b"ab" * 300, bytes(random.Random(1).choices(b"abc", k=3000))])
def test_suffix_array_is_sorted(text):
    suffixes, rank = suffix_array(np.frombuffer(text, np.uint8))
    assert suffixes.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    assert (suffixes[rank] == np.arange(len(text))).all()


def test_repeated_starts_equal_window_counts():
    draw = random.Random(2)
    texts = [bytes(draw.choices(b"ab", k=draw.randint(5, 60))) for _ in range(80)]
    seen = Counter(t[i:i + 9] for t in texts for i in range(len(t) - 8))
    for text, found in zip(texts, repeated_starts(texts, 9)):
        assert found.tolist() == [seen[text[i:i + 9]] > 1 for i in range(len(text) - 8)]


@pytest.mark.parametrize("width,crowd", [(200, 4096), (64, 4096), (100, 3)])
def test_equals_window_counts(spark, width, crowd):
    rows = made_up_documents()
    found = remove_repeated_strings(spark.createDataFrame(rows, SCHEMA).repartition(5), width, crowd).collect()
    assert sorted(((*r[:5], bytes(r.kept)) for r in found), key=repr) == expected(rows, width)
    assert any(r.n_removed for r in found)


def test_no_rows_and_repeated_rows(spark):
    assert remove_repeated_strings(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, "xyz" * 100, 0, ""), (1, "xyz" * 100, 0, ""), (None, "q" * 199, 0, "")]
    assert sorted(r.n_removed for r in remove_repeated_strings(spark.createDataFrame(rows, SCHEMA)).collect()) == [0, 300, 300]
