"""Every stage on what the one before kept: documents keep their columns, and each decision takes effect."""

import corpus_pipeline
from tests.conftest import data_folder


def test_stages(spark):
    tables = data_folder("sf0.01")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    counts, columns = [docs.count()], docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).checkpoint()
        assert docs.dtypes == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3] > 0
    assert docs.select("doc_id").distinct().count() == docs.count()
    assert docs.filter("n_chars != length(text)").isEmpty()
    packed = corpus_pipeline.packing(spark, docs, tables)
    assert packed.select("doc_id").distinct().count() == docs.count()
    assert packed.groupBy("sequence_id").sum("length").filter("`sum(length)` > 2048").isEmpty()


def test_run_on_odd_tables(spark):
    assert corpus_pipeline.run(spark, data_folder("odd")).columns[:2] == ["doc_id", "piece"]
