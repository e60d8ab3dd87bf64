"""Byte-level BPE against the tokenizer library on whole texts, and exact decoding."""

import hashlib
import os
import random

import pytest

from skein.llm.byte_tokens import coder, encode_documents, pre_tokens
from tests.llm.rows import SCHEMA, made_up_documents

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def load():
    with open(RANKS, "rb") as file:
        return coder(file.read())


def test_stitched_pieces_equal_whole_text():
    split, draw = load()[1], random.Random(4)
    for n in range(300):            # made-up texts with long runs of one kind
        text = "".join(draw.choice("a'ts  \n.5é日") * draw.choice([1, 1, 2, 30 * (n % 3)]) for _ in range(draw.randint(0, 90)))
        for chunk, overlap in ((5, 3), (16, 8), (40, 20)):
            assert pre_tokens(split, text, chunk, overlap) == split.findall(text)


def test_ids_and_bytes_of_every_document(spark):
    encoding = load()[0]
    rows = [*made_up_documents(), (5000, "<|endoftext|> it's\r\n 🙂 日本  x", 0, ""), (5001, "ab 'll " * 20_000, 0, "")]
    found = {r.doc_id: r for r in encode_documents(spark.createDataFrame(rows, SCHEMA), RANKS).collect()}
    for doc_id, text, *_ in rows:
        ids, row = encoding.encode_ordinary(text or ""), found[doc_id]
        assert row.ids == ids and row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_no_documents(spark):
    assert encode_documents(spark.createDataFrame([], SCHEMA), RANKS).count() == 0
