"""The last stage of the corpus pipeline."""

import os

import pytest

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer's files")
def test_encoding_and_decoding_run_one_after_the_other(spark):
    texts = ["one text", "", None, "Another  text, ünlike the first"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = corpus_pipeline.encode(spark, docs, "")
    # Two Python steps in one stage would keep two workers for each task.
    assert encoded._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert [r.text for r in encoded.orderBy("doc_id").collect()] == [t or "" for t in texts]
