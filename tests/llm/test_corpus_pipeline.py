"""The corpus pipeline on a small folder of made-up tables."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_documents import documents, prose


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(12)
    own = [prose(rng, 60).capitalize() + "." for _ in range(60)]
    copied = "\n".join(prose(rng, 20) for _ in range(4))
    rows = [(i, f"{text}\nabout this site", f"s{i % 3}") for i, text in enumerate(own)]
    rows += [(100 + i, copied, "s1") for i in range(5)] + [(200, None, None), (201, "", "s1")]
    path = str(tmp_path_factory.mktemp("tables"))
    docs = documents(spark, rows).select("doc_id", "text", "lang", "source", "n_chars")
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, 60, 2)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_build_on_each_other(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns
        seen[name] = {r.doc_id: r.text for r in docs.collect()}
    footer = [t for t in seen["recurring lines"].values() if t and t.endswith("about this site")]
    assert len(footer) == 1  # the first page keeps it
    assert sum(i // 100 == 1 for i in seen["recurring lines"]) == 5  # copies stay for the next stage
    assert sum(i // 100 == 1 for i in seen["near duplicates"]) == 1
    assert set(range(60)) <= set(seen["near duplicates"])


def test_run_returns_encoded_texts(spark, folder):
    result = corpus_pipeline.run(spark, folder)
    assert result.where("restored = false").count() == 0
    assert result.where(F.col("piece_ids").isNotNull()).count() > 0
