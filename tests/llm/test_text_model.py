"""Root scores against direct counts, and the tree against the root on texts it never saw."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skein.llm import text_model
from skein.llm.text_model import score_documents
from tests.conftest import data_folder
from tests.llm.rows import SCHEMA, made_up_documents


def tokens(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def test_root_scores_equal_direct_counts(spark):
    rows = [*made_up_documents(), (5000, "Ta TA É é", 0, "")]
    held = {r[0]: zlib.crc32(str(r[0]).encode()) % 10 == 0 for r in rows}
    counts = Counter(t for r in rows if not held[r[0]] for t in tokens(r[1]))
    total = sum(counts.values())
    below = total + 0.1 * (len(counts) + 1)
    found = {r.doc_id: r for r in score_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows) and any(held.values())
    for doc_id, text, *_ in rows:
        row, own = found[doc_id], tokens(text)
        assert (row.held_out, row.n_tokens, row.train_tokens) == (held[doc_id], len(own), total)
        assert row.n_known == sum(counts[t] > 0 for t in own)
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 0.1) / below) for t in own))
        assert row.score <= 0


def test_tree_predicts_held_out_texts_better_than_the_root(spark):
    docs = spark.read.parquet(f"{data_folder('sf0.1')}/documents.parquet")
    scored = score_documents(docs).filter("held_out").toPandas()
    assert scored.score.sum() > 0.97 * scored.base_score.sum()            # both are negative
    assert (scored.score > scored.base_score - 0.01 * scored.n_tokens).mean() > 0.95


def test_a_common_word_predicts_the_next_one_after_unseen_words(spark):
    draw = random.Random(1)
    pair = lambda k: f"w{draw.randint(0, 10**6)} salt{k} pepper{k}"                                  # made-up words
    rows = [(i, " ".join(pair(draw.randrange(20)) for _ in range(10)), 0, "") for i in range(300)]
    found = score_documents(spark.createDataFrame(rows, SCHEMA)).filter("held_out").collect()
    assert found and all(r.score > r.base_score + 10 for r in found)


def tree_scores(rows):
    """Scores of a tree that counts every run of up to five tokens in plain Python."""
    texts = [(zlib.crc32(str(d).encode()) % 10 == 0 and d is not None, tokens(text)) for d, text, *_ in rows]
    counts = Counter(tuple(t[i:i + n]) for held, t in texts if not held for n in range(1, 6) for i in range(len(t) - n + 1))
    total = sum(n for run, n in counts.items() if len(run) == 1)
    kinds = sum(len(run) == 1 for run in counts)

    def diverges(state, token):
        times, before = counts[*state, token], counts[*state[1:], token]
        wider = counts[state[1:]] if len(state) > 1 else total
        return times > 1 and times * math.log(times / counts[state] * wider / before) > math.log(total)

    taken = Counter()
    for run, n in counts.items():
        if len(run) > 1 and diverges(run[:-1], run[-1]):
            taken[run[:-1]] += n

    def likely(before, token):
        found = (counts[token,] + 0.1) / (total + 0.1 * (kinds + 1))
        for state in (before[-n:] for n in range(1, len(before) + 1)):
            if taken[state]:
                times = counts[*state, token] if diverges(state, token) else 0
                found = (times + (counts[state] - taken[state] + text_model.LEFT) * found) / (counts[state] + text_model.LEFT)
        return found

    return [sum(math.log10(likely(tuple(t[max(0, i - 4):i]), t[i])) for i in range(len(t))) for _, t in texts]


@pytest.mark.parametrize("block_bytes", [4 << 20, 3000])
def test_scores_equal_those_of_a_tree_in_plain_python(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(text_model, "BLOCK_BYTES", block_bytes)
    rows = [*made_up_documents(), (5001, "long " + "ta po mu " * 4000, 0, ""), (5001, "ta po", 0, ""), (None, "ta po mu ta", 0, "")]
    found = score_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.score for r in found) == pytest.approx(sorted(tree_scores(rows)))
    assert any(r.score > r.base_score + 5 for r in found)


def test_no_documents(spark):
    assert score_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_distinct_keys_and_their_items():
    keys = np.random.default_rng(4).integers(0, 50, 400).astype(np.uint64)
    found, numbers = text_model._Distinct(keys), np.arange(400)
    assert found.keys.tolist() == sorted(set(keys.tolist()))
    assert found.total(numbers).tolist() == [numbers[keys == k].sum() for k in found.keys]
    assert (found.each(found.keys) == keys).all()
    assert len(text_model._Distinct(keys[:0]).total(numbers[:0])) == 0


@pytest.mark.parametrize("keys", [[], [7], [7] * 5, [2**64 - 1, 0, 2**63, 0], [2**63 + 3, 5, 2**63 + 1, 2**63 + 2, 4, 2**63 + 1]])
def test_keys_that_differ_in_any_bit_are_sorted(keys):
    keys = np.array(keys, np.uint64)
    order = text_model._order(keys)
    assert sorted(order.tolist()) == list(range(len(keys)))
    assert keys[order].tolist() == sorted(keys.tolist())


def test_a_block_keeps_its_tokens_in_less_space_than_its_texts():
    draw = random.Random(2)
    texts = [" ".join(f"Word{int(draw.paretovariate(0.7)) % 5000}" for _ in range(300)) for _ in range(200)]     # made-up words
    texts = ["", *texts, " \n", "word1 WORD1 É", ""]
    ids = [None, *range(len(texts) - 1)]
    row = text_model.coded(pa.table({"block": pa.array([3] * len(texts), pa.int32()), "doc_id": pa.array(ids, pa.int64()), "text": texts}))
    assert row.num_rows == 1 and row.nbytes < sum(map(len, texts)) / 2
    block = text_model._Tokens(row, 1)
    assert (block.block, block.doc_ids.to_pylist()) == (3, ids)
    found = np.split(block.tokens, block.first[1:])
    assert [len(f) for f in found] == block.sizes.tolist() == [len(tokens(t)) for t in texts]
    hashes = {}
    for own, text in zip(found, texts):
        for key, token in zip(own.tolist(), tokens(text)):
            assert hashes.setdefault(token, key) == key
    assert len(set(hashes.values())) == len(hashes)
