"""Ordinal quality grades: held-out accuracy and odd rows."""

from __future__ import annotations

import numpy as np

from supplyscope.llm import quality
from tests.llm.texts import documents, prose


def _text(seed: int, grade: int) -> str:
    if grade == quality.POOR:
        return prose(seed).replace(" ", " | ").upper()
    return prose(seed) + (" dreadful insult" if grade == quality.TOXIC else "")  # made-up abuse


def test_held_out_grades_and_odd_rows(spark):
    docs = documents(spark, [_text(i, i % 3) for i in range(240)])
    rows = [(i, int(i % 3 != quality.POOR), int(i % 3 == quality.TOXIC)) for i in range(240)] + [(0, None, None), (999, 1, 0)]
    labels = spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
    model = quality.fit(quality.graded(docs, labels), n_grades=3)
    assert np.all(np.diff(model.thresholds) > 0)
    fresh = documents(spark, [_text(1000 + i, i % 3) for i in range(60)] + [None, "", _text(3000, quality.GOOD) * 200])
    rated = quality.rate(fresh.withColumnRenamed("score", "chance"), model, quality.GOOD)
    got = {r.doc_id: r for r in rated.collect()}
    assert rated.columns == ["doc_id", "text", "lang", "source", "n_chars", "expected_grade", "chance"] and len(got) == 63
    assert np.mean([(got[i].chance >= 0.5) == (i % 3 == quality.GOOD) for i in range(60)]) >= 0.95
    means = [np.mean([got[i].expected_grade for i in range(60) if i % 3 == g]) for g in range(3)]
    assert means == sorted(means)
    assert got[60].chance == got[61].chance and got[62].chance >= 0.5
    assert quality.rate(fresh.limit(0), model, quality.GOOD).count() == 0


def test_without_ratings_nothing_crashes(spark):
    model = quality.fit(spark.createDataFrame([("a", None)], "text string, grade int"), n_grades=3)
    assert quality.rate(documents(spark, ["a b"]), model, quality.GOOD).first().chance > 0


def test_copies_are_one_example(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(quality, "fit_ordinal", lambda *given: seen.append(given))
    rated = spark.createDataFrame([(prose(i % 20), i % 2) for i in range(200)], "text string, grade int")
    quality.fit(rated, n_grades=2, training_rows=100)
    features, grades, copies, _ = seen[0]
    assert 0 < len(features) == len(grades) <= 20 and set(copies) == {10}
