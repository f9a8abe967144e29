"""Filtering stages without anything to learn from. The texts are made up for the tests."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from revlake.llm import language, mixing, quality

TEXTS = ["a clean text about rivers", "ein sauberer Text", "12 34", "", None]


def test_filters_keep_clean_documents_without_examples(spark, scratch_dir):
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(TEXTS)], "doc_id long, text string, lang string")
    spark.createDataFrame([(0, None), (1, 7)], "doc_id long, quality int").write.parquet(f"{scratch_dir}/unusable/labels.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch_dir}/empty/labels.parquet")
    for labels in ("unusable", "empty"):
        good = corpus_pipeline.keep_good(spark, docs, f"{scratch_dir}/{labels}")
        assert sorted(r.doc_id for r in good.collect()) == [0, 1, 2, 3, 4]
    known = corpus_pipeline.keep_known_languages(spark, docs, scratch_dir)
    assert sorted(r.doc_id for r in known.collect()) == [0, 1]


@pytest.mark.parametrize("limit, largest", [(None, 8 << 20), ("1m", 2 << 20)])
@pytest.mark.parametrize("add", [
    lambda docs: quality.with_quality(docs, quality.QualityModel()),
    lambda docs: language.with_language(docs, language.fit([], [])),
])
def test_long_texts_reach_python_in_small_batches(spark, add, limit, largest):
    session = spark.newSession()
    if limit:  # the session's own limit stays
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", limit)
    docs = session.range(0, 160, 1, 1).select(F.repeat(F.lit("word "), 20_000).alias("text"))
    sizes = add(docs).mapInPandas(lambda batches: (pd.DataFrame({"size": [b["text"].str.len().sum()]}) for b in batches), "size long")
    found = [r["size"] for r in sizes.collect()]
    assert sum(found) == 160 * 100_000
    assert max(found) <= largest


def test_mixing_plans_its_budgets_without_python_workers(spark, scratch_dir, capsys):
    docs = spark.range(0, 50, 1, 1).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"))
    docs.write.parquet(f"{scratch_dir}/docs")
    drawn = mixing.mixed(spark.read.parquet(f"{scratch_dir}/docs"), {"all": F.lit("x")}, {})
    drawn.explain()
    assert "ExistingRDD" not in capsys.readouterr().out
    assert drawn.count() == 50
