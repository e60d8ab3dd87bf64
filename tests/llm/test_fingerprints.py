"""Edited texts against a direct construction, and likeness of halves against that of strangers."""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from skein.llm.fingerprints import compare_edits, fingerprints, fit_lexicon, likeness
from tests.conftest import data_folder
from tests.llm.rows import SCHEMA, made_up_documents


def test_edited_texts(spark):
    rows = [*made_up_documents(), (None, "last ü", 0, ""), (12, "same id", 0, ""), (12, "same id, later", 0, "")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    order = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1] or ""))
    expected = []
    for (doc_id, text, *_), (_, other, *_) in zip(order, [*order[1:], order[0]]):
        text, other = text or "", other or ""
        edited = text[:len(text) - len(text) // 2] + other[:len(text) // 2]
        expected.append((str(doc_id), len(text), hashlib.sha256(edited.encode()).hexdigest()))
    found = compare_edits(docs, fit_lexicon(docs, (0.02, 0.5))).collect()
    assert sorted((str(r[0]), r[1], r[2]) for r in found) == sorted(expected)
    texts = {}
    for row in found:
        texts.setdefault(next(r[1] or "" for r in rows if r[0] == row.doc_id), set()).add(row.fingerprint)
    del texts["same id"]                                                # two texts share this id
    assert all(len(prints) == 1 for prints in texts.values())          # equal texts, equal fingerprints


def test_no_rows_and_one_row(spark):
    docs = spark.createDataFrame([(1, "alone in here", 0, "")], SCHEMA)
    row = compare_edits(docs, fit_lexicon(docs)).first()
    assert row.n_chars == 13 and row.near_next == 1.0
    assert compare_edits(docs.limit(0), fit_lexicon(docs.limit(0))).count() == 0


def test_edited_copies_of_a_text_that_many_documents_hold(spark):
    text = lambda name, n=100: " ".join(f"{name}{i}" for i in range(n))                      # made-up words
    rows = [(i, text("copy"), 0, "") for i in range(60)] + [(100 + i, text(f"other{i // 2}_"), 0, "") for i in range(140)]
    lexicon = fit_lexicon(spark.createDataFrame(rows, SCHEMA))
    halves = [f"{text('copy', 50)} {text(f'other{i}_', 25)} {text('unseen', 25)}" for i in range(50, 70)]
    texts = [text("copy"), *(f"{text('copy')} other{i}_7" for i in range(50, 70)), *halves, *(text(f"other{i}_") for i in range(50, 70))]
    prints = fingerprints(pa.array(texts), lexicon)
    one_word, spliced, strangers = likeness(np.repeat(prints[:1], 60, 0), prints[1:]).reshape(3, 20).mean(1)
    # with all terms in the lexicon, halves of 100 terms would be about 0.1 alike
    assert one_word > 0.8 and spliced > 0.03 and spliced > 4 * strangers


def test_half_a_document_is_nearer_than_a_stranger(spark):
    docs = spark.read.parquet(f"{data_folder('sf0.1')}/documents.parquet")
    found = compare_edits(docs, fit_lexicon(docs)).filter("n_chars > 400")
    row = found.agg(F.avg((F.col("near_edited") > F.col("near_next")).cast("int")).alias("nearer"),
                    F.avg("near_edited").alias("edited"), F.avg("near_next").alias("next")).first()
    assert row.nearer > 0.9 and row.edited > 4 * row.next, row
