"""Toxicity scores: accuracy on held-out rows, disguised words, harmless phrases and odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from skein.llm import toxicity
from skein.llm.toxicity import ToxicityModel, fit_toxicity_model, fold, score_toxicity
from tests.conftest import data_folder

SCHEMA = "doc_id long, text string, score int, folded string"


def labelled(n=1500, seed=5):
    """Made-up documents: "grobnik" is an insult in them, but harmless in "grobnik valve"."""
    draw = random.Random(seed)
    words = ["ta", "poré", "mulin", "sedar", "kivo", "rantel", "osu", "belmi", "torfi", "dorin"]
    rows, labels = [], []
    for i in range(n):
        text, toxic = [draw.choice(words) for _ in range(draw.randint(5, 60))], int(i % 5 == 0)
        if toxic:
            text.insert(draw.randint(0, len(text)), draw.choice(["grobnik", "Grobniks", "zulfer!"]))
            text.append("osu")
        elif i % 11 == 0:
            text.insert(draw.randint(0, len(text)), "grobnik valve")
        rows.append((i, " ".join(text), 0, "x"))
        labels.append((i, toxic))
    return rows, labels


@pytest.fixture(scope="module")
def model(spark):
    rows, labels = labelled()
    return fit_toxicity_model(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([*labels, (None, 1), (3, None)], "doc_id long, toxic int"))


def test_new_rows(spark, model):
    rows, labels = labelled(seed=6)
    found = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(rows, SCHEMA), model).collect()}
    assert all((found[i] >= 0.5) == bool(toxic) for i, toxic in labels)


def test_disguised_words_and_odd_rows(spark, model):
    # invented texts; the insults are made up for the test
    texts = {1: "ta GR0BNIK kivo", 2: "ta grоbnіk kivo", 3: "ta gro​bnik kivo", 4: "ta grobnik valve kivo", 5: None, 6: "",
             7: "kivo", 8: "ta " * 400_000 + "zulfer " * 400_000}
    rows = [(i, t, 0, None) for i, t in texts.items()] + [(7, "grobnik", 0, None), (None, "zulfer", 1, None)]
    found = score_toxicity(spark.createDataFrame(rows, SCHEMA), model).collect()
    assert len(found) == len(rows)
    assert sorted((r.doc_id or 0, r.score >= 0.5) for r in found) == [
        (0, True), (1, True), (2, True), (3, True), (4, False), (5, False), (6, False), (7, False), (7, True), (8, True)]


def test_held_out_accuracy(spark):
    tables = data_folder("sf0.1")
    docs, labels = (spark.read.parquet(f"{tables}/{n}.parquet") for n in ("documents", "labels"))
    scored = score_toxicity(docs, fit_toxicity_model(docs, labels.where("doc_id % 4 > 0"))).join(labels.where("doc_id % 4 = 0"), "doc_id")
    right = {r.toxic: r.share for r in scored.groupBy("toxic").agg(F.avg(((F.col("score") >= 0.5) == (F.col("toxic") == 1)).cast("int")).alias("share")).collect()}
    assert right[0] > 0.99 and right[1] > 0.85


def test_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "a b c", 0, "x")], SCHEMA)
    for labels in ([], [(1, 0)]):
        fitted = fit_toxicity_model(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert score_toxicity(docs, fitted).first().score < 0.01
    assert score_toxicity(docs.limit(0), ToxicityModel({" a ": 9.0}, [], 1.0, 0.0)).count() == 0


def test_longest_entry_counts():
    found = ToxicityModel({" ab": 1.0, " abc ": 2.0, " q ": 3.0}, [" x q "]).matches(fold("ABC. abd q x q"))
    assert [(e, w) for _, e, w in found] == [(" abc ", 2.0), (" ab", 1.0), (" q ", 3.0)]


def test_phrases_are_written_once(spark, monkeypatch):
    """Made-up documents, each four times in different partitions."""
    written, write = {}, toxicity.materialize
    monkeypatch.setattr(toxicity, "materialize", lambda df, path: written.setdefault(path.rsplit("/", 1)[1], write(df, path)))
    rows, labels = labelled(400)
    copies = lambda part: [(i + 1000 * k, *rest) for k in range(4) for i, *rest in part]
    fit_toxicity_model(spark.createDataFrame(copies(rows), SCHEMA).repartition(4),
                       spark.createDataFrame(copies(labels), "doc_id long, toxic int"))
    found = written["found"]
    assert found.count() == found.distinct().count() > 0


def test_a_document_counts_once_for_an_entry(spark, monkeypatch):
    """Made-up documents; all have a word that begins with "sal", and a few toxic ones have many."""
    sought, search = [], toxicity._found
    monkeypatch.setattr(toxicity, "_found", lambda texts, entries: sought.extend(entries) or search(texts, entries))
    rows, labels = labelled()
    many = " ".join(f"sal{a}{b}" for a in "bcdfghjk" for b in "bcdfghjk")
    rows = [(i, f"{text} salb", *rest) for i, text, *rest in rows] + [(5000 + i, many, 0, "x") for i in range(8)]
    labels += [(5000 + i, 1) for i in range(8)]
    fit_toxicity_model(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert " gro" in sought and " sal" not in sought
