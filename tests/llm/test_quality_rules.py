"""Text statistics against direct counts, and the classifier's accuracy on rows it never saw."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from skein.llm.quality_rules import QualityModel, fit_quality_model, rate_quality
from tests.conftest import data_folder
from tests.llm.rows import SCHEMA, made_up_documents


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = Counter(line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(n - 1 for n in lines.values()), len(repeated), failed)


def test_statistics_equal_direct_counts(spark):
    odd = ["a\n\na\nb\n a\nb", "\n", "x | y <b> é*é\r\nx | y <b> é*é\r\nx", "l" * 90 + "\n" + "l" * 90, "a b c a b c " * 20]
    rows = [*made_up_documents(), *((5000 + i, text, 0, "") for i, text in enumerate(odd))]
    found = rate_quality(spark.createDataFrame(rows, SCHEMA), QualityModel(np.zeros(1 << 16), 0.0, 0.0)).collect()
    assert sorted(tuple(r)[:7] for r in found) == sorted((r[0], *counts(r[1])) for r in rows)
    assert all(r.kept != r.base_failed for r in found)


def test_held_out_accuracy(spark):
    tables = data_folder("sf0.1")
    docs, labels = (spark.read.parquet(f"{tables}/{n}.parquet") for n in ("documents", "labels"))
    model = fit_quality_model(docs, labels.filter("doc_id % 2 = 0"))
    rated = rate_quality(docs, model).join(labels.filter("doc_id % 2 = 1"), "doc_id").filter("not base_failed")
    right = {r.quality: r.share for r in rated.groupBy("quality").agg(
        F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int")).alias("share")).collect()}
    assert right[0] > 0.97 and right[1] > 0.99


def test_no_labels(spark):
    docs = spark.createDataFrame(made_up_documents(), SCHEMA)
    labels = spark.createDataFrame([(1, None), (None, 1), (4, 1)], "doc_id long, quality int")
    assert {r.probability for r in rate_quality(docs, fit_quality_model(docs, labels)).collect()} == {0.5}
    assert rate_quality(docs.limit(0), fit_quality_model(docs.limit(0), labels)).count() == 0
