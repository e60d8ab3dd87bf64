"""Repeated passages against a direct search over all windows of the invented rows."""

import hashlib
import re
from functools import partial

import pytest

from skein.llm import substring_dedup
from skein.llm.blocks import text_blocks
from skein.llm.substring_dedup import remove_repeated_passages
from tests.llm.rows import SCHEMA, made_up_documents


def removed_words(rows, width):
    """doc_id, words and the words that stay, by comparing every window with all earlier ones."""
    seen, out = set(), []
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - width + 1):
            window = tuple(words[i:i + width])
            if window in seen:
                gone.update(range(i, i + width))
            seen.add(window)
        kept = [w for i, w in enumerate(words) if i not in gone]
        out.append((doc_id, len(words), len(gone), hashlib.sha256(" ".join(kept).encode()).hexdigest(), kept))
    return out


@pytest.mark.parametrize("width", [14, 20, 33])
def test_equals_window_search(spark, width):
    rows = made_up_documents()
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(5), width).collect()
    assert sorted((*r[:4], r.kept_text.split()) for r in found) == sorted(removed_words(rows, width))
    assert any(r.n_removed for r in found)


def test_copies_in_other_blocks_at_any_offset(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "text_blocks", partial(text_blocks, block_bytes=400))
    rows = []
    for shift in range(14):                                 # made-up words; each passage stands in two texts
        passage = " ".join(f"p{shift}_{i}" for i in range(20))
        before = " ".join(f"w{shift}_{i}" for i in range(shift))
        rows += [(2 * shift, f"{passage} end{shift}", 0, ""), (2 * shift + 1, f"{before} {passage}", 0, "")]
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((*r[:4], r.kept_text.split()) for r in found) == sorted(removed_words(rows, 20))
    assert sum(r.n_removed for r in found) == 14 * 20


def test_no_rows_and_repeated_rows(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
    text = " ".join(map(str, range(30)))                    # made-up words
    rows = remove_repeated_passages(spark.createDataFrame([(1, text, 0, ""), (1, text, 0, ""), (None, text, 0, "")], SCHEMA))
    assert sorted(r.n_removed for r in rows.collect()) == [0, 30, 30]
