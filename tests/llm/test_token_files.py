"""Directly addressable codes and token files: exact round trips."""

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from skein.llm.encoding import _marker, encode, load_file
from skein.llm.token_files import Codes, read_tokens, to_codes, write_tokens
from tests.llm.rows import SCHEMA, made_up_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("n,top", [(0, 1), (1, 1), (5000, 200), (5000, 50_000), (3000, 2**32 - 1)])
def test_codes_give_back_every_id(n, top):
    ids = np.random.default_rng(n).integers(0, top, n).astype(np.uint32)
    codes = Codes(to_codes(ids))
    assert len(codes) == n and (codes.range(0, n) == ids).all()
    for i in range(0, n, 37):
        assert codes[i] == ids[i]
        assert (codes.range(i, min(n, i + 700)) == ids[i:i + 700]).all()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_encoded_together_give_the_ids_of_whole_texts(name):
    """Odd spacing, repeats, and the very words that part the pieces (all made up)."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    content = load_file(None, path)
    word = _marker(tokenizer := Tokenizer.from_file(path))[0]
    tokenizer.encode_special_tokens = True
    texts = [r[1] for r in made_up_documents(400)] + [f"x{word} y{word}", word, word.strip(), f"{word}{word}\n", " a\u00a0b \u3000 c é  x",
                                                       "<|endoftext|> it's e\u0301 \u4e2d\u6587 ok"]
    for _ in range(2):                                   # the second time, all pieces are known
        ids, borders = encode(path, content, pa.array(texts))
        for text, low, high in zip(texts, borders, borders[1:]):
            assert ids[low:high].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_files_give_back_every_document(spark, scratch):
    rows = made_up_documents()
    write_tokens(spark.createDataFrame(rows, SCHEMA).repartition(4), TOKENIZER, scratch + "/tokens", 2)
    tokenizer, start = Tokenizer.from_file(TOKENIZER), 0
    found = read_tokens(spark, scratch + "/tokens").orderBy("doc_id").collect()
    assert len(found) == len(rows)
    for row, (doc_id, text, *_) in zip(found, sorted(rows, key=lambda r: r[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (doc_id, start, len(ids), ids)
        start += len(ids)


def test_no_documents_and_no_id(spark, scratch):
    write_tokens(spark.createDataFrame([], SCHEMA), TOKENIZER, scratch + "/none", 2)
    assert read_tokens(spark, scratch + "/none").count() == 0
    write_tokens(spark.createDataFrame([(1, "a", 0, ""), (None, None, 0, "")], SCHEMA), TOKENIZER, scratch + "/null", 2)
    assert [(r.doc_id, r.start) for r in read_tokens(spark, scratch + "/null").orderBy("start").collect()] == [(None, 0), (1, 1)]
