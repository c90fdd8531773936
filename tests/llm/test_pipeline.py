"""The whole pipeline on a small corpus with odd rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.texts import documents, prose


def test_stages_keep_what_they_should(spark, scratch_dir):
    # The junk and the credential are made up for the test.
    good = [prose(i, 80, lang) for i in range(40) for lang in ("en", "fr")]
    texts = good + [good[0], good[1] + " end"] + [prose(i).replace(" ", " | ") for i in range(40)] + [None, "", "token=abcdefgh12345 " + prose(99)]
    own = ["tokens", "Rate", "domains", "chance", "expected_grade", "blob", "findings", "class_id"]
    docs = documents(spark, texts).drop("score").withColumns({c: F.concat(F.lit(c), F.col("doc_id").cast("string")) for c in own})
    docs.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    labels = [(i, int(i < len(good) + 2), 0) for i in range(len(good) + 42)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(scratch_dir, "labels.parquet"))
    kept = docs
    results = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch_dir).persist()
        assert kept.columns == docs.columns
        assert all(r[c] == f"{c}{r.doc_id}" for r in kept.collect() for c in own)
        results.append({r.doc_id: r.text for r in kept.collect()})
    graded, distinct, hidden, mixed = results
    assert set(range(len(good) + 2)) <= set(graded) and not set(range(len(good) + 2, len(good) + 42)) & set(graded)
    assert set(range(len(good))) <= set(distinct) and not {len(good), len(good) + 1} & set(distinct)
    assert hidden[len(texts) - 1].startswith("[secret] ") and set(hidden) == set(distinct) == set(mixed)
    pieces = corpus_pipeline.run(spark, scratch_dir)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == set(mixed)
