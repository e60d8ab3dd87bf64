"""Token ids, pieces and packing against whole-text encoding and plain best fit."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from skein.llm.encoding import encode
from skein.llm.packing import best_fit, pack_documents
from tests.llm.rows import SCHEMA, made_up_documents

FOLDER = os.environ["TOKENIZER_DIR"]
# made-up texts: odd white space, joined marks, special-token strings, other scripts
ODD = ["", None, " ", "a", " a b", "a  b\n c\t d ", "x  y 　 z", "e ́a é à b", "<|endoftext|> a <|endoftext|>",
       "it's we'll 'S 12 345", "日本 語 テキスト  b", "a\x1f \x7f b \x85 c", "A" * 5000, "word " * 3000, "🙂 🙂🙂 x\r\n y"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_whole_text_encoding(name):
    path = os.path.join(FOLDER, name)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    with open(path, "rb") as file:
        content = file.read()
    texts = ODD + [r[1] for r in made_up_documents()]
    for _ in range(2):                              # new and remembered pieces
        ids, offsets = encode(path, content, pa.array(texts))
        for i, text in enumerate(texts):
            assert ids[offsets[i]:offsets[i + 1]].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_best_fit_takes_the_tightest_bin():
    lengths = np.random.default_rng(1).integers(1, 101, 500)
    bins, offsets = best_fit(lengths, 100)
    free, plain = [], {}
    for i in np.argsort(-lengths, kind="stable"):
        fits = [f for f in free if f >= lengths[i]]
        if fits:
            free.remove(min(fits))
            free.append(min(fits) - lengths[i])
        else:
            free.append(100 - lengths[i])
    assert bins.max() + 1 == len(free)
    for b in range(bins.max() + 1):
        at = np.sort(offsets[bins == b])
        assert at[0] == 0 and (offsets[bins == b] + lengths[bins == b]).max() == lengths[bins == b].sum() <= 100


def test_sequences_hold_every_id_once(spark):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = [*made_up_documents(), (5000, "word " * 3000, 0, "")]
    placed = pack_documents(spark.createDataFrame(rows, SCHEMA), path, group=50).toPandas()
    ids = {r[0]: [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 0] for r in rows}
    assert placed.length.sum() == sum(map(len, ids.values()))
    for r in placed.itertuples():
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert len(part) == r.length and zlib.crc32(np.array(part, "<u4").tobytes()) == r.ids_crc32
        assert r.length == 2048 or r.piece == 0
    for _, one in placed.sort_values("offset").groupby("sequence_id"):
        assert one.offset.tolist() == [0, *one.length.cumsum()[:-1]] and one.length.sum() <= 2048


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA), os.path.join(FOLDER, "byte_bpe_50k.json")).count() == 0
