"""Mixing: domain shares of unseen texts, and targets met by the fitted rates."""

from __future__ import annotations

from pyspark.sql import functions as F

from supplyscope.llm import mixing
from tests.llm.texts import documents, prose

TARGETS = {"en": 0.4, "fr": 0.4, "ru": 0.2}


def test_rates_meet_the_targets(spark):
    rows = [(prose(i, 50, lang), lang) for lang in TARGETS for i in range(40)] + [(None, "en"), ("x", None), ("y", "other")]
    labelled = spark.createDataFrame(rows, "text string, domain string")
    langs = ["en"] * 40 + ["fr"] * 10 + ["ru"] * 10
    texts = [prose(500 + i, 40, lang) for i, lang in enumerate(langs)] + [f"{prose(1, 40, 'en')} {prose(2, 40, 'fr')}", None, ""]
    docs = documents(spark, texts).withColumnRenamed("score", "rate")
    rated = mixing.mixing_rates(docs, labelled, TARGETS)
    got = {r.doc_id: r for r in rated.collect()}
    assert rated.columns == ["doc_id", "text", "lang", "source", "n_chars", "tokens", "domains", "rate"] and len(got) == len(texts)
    assert all(max(got[i].domains, key=got[i].domains.get) == lang for i, lang in enumerate(langs))
    assert min(got[60].domains["en"], got[60].domains["fr"]) > 0.02 and got[61].rate == got[62].rate == 1 and got[61].tokens == 0
    totals = {d: sum(r.tokens * r.rate * r.domains[d] for r in got.values() if r.domains) for d in TARGETS}
    assert all(abs(totals[d] / sum(totals.values()) - t) < 0.01 for d, t in TARGETS.items())
    assert all(r.rate >= 0 for r in got.values())
    assert mixing.mixing_rates(docs.limit(0), labelled, TARGETS).count() == 0
    assert mixing.mixing_rates(docs, labelled.limit(0), TARGETS).count() == len(texts)


def test_missed_targets_are_reported(spark, monkeypatch, caplog):
    shares = spark.createDataFrame([(1, 100, 0.9, 0.1), (2, 100, 0.2, 0.8)], "key long, tokens long, p0 double, p1 double")
    met = mixing.fit_rates(shares, [0.5, 0.5])
    assert met.miss <= mixing.TOLERANCE and abs(met.expected[0] - met.expected[1]) < 1
    assert mixing.fit_rates(shares, [0.99, 0.01]).miss > 0.05  # no document is that pure
    monkeypatch.setattr(mixing, "STEPS", 1)
    docs = documents(spark, [prose(i, 40, lang) for i, lang in enumerate(["en"] * 9 + ["fr"])])
    mixing.mixing_rates(docs, mixing.labelled_languages(docs.withColumn("lang", F.when(F.col("doc_id") < 9, "en").otherwise("fr"))), {"en": 0.01, "fr": 0.99}, 1.0)
    assert "misses its targets" in caplog.text


def test_repeated_rows_follow_the_rates(spark):
    docs = documents(spark, [prose(i) for i in range(400)])
    rated = docs.withColumns({"tokens": F.lit(1), "domains": F.lit(None), "rate": F.when(F.col("doc_id") < 200, 2.0).otherwise(0.5)})
    copies = mixing.repeated(rated)
    counts = {r.doc_id: r["count"] for r in copies.groupBy("doc_id").count().collect()}
    assert copies.columns == docs.columns and all(counts[i] == 2 for i in range(200))
    assert 60 < sum(counts.get(i, 0) for i in range(200, 400)) < 140
