"""Language identification: held-out accuracy, spans of mixed texts, and the path against brute force."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from supplyscope.llm import language_id
from tests.llm.texts import prose


@pytest.fixture(scope="module")
def model(spark):
    rows = [(prose(i, 30, lang), lang, i) for lang in ("en", "fr", "ru") for i in range(60)]
    rows += [(None, "en", 0), ("only text", None, 0), ("", "fr", 0)]
    return language_id.fit(spark.createDataFrame(rows, "text string, lang string, extra int"))


def test_held_out_texts(spark, model):
    texts = [(lang, prose(1000 + i, 12, lang)) for lang in ("en", "fr", "ru") for i in range(30)]
    docs = spark.createDataFrame(texts + [(None, None), ("x", ""), ("x", "123 ... !"), ("x", "漢字")], "score string, text string")
    found = language_id.identify(docs, model)
    assert found.columns == ["text", "lang_pred", "score", "spans"]
    wanted = {t: lang for lang, t in texts}
    rows = found.collect()
    assert len(rows) == len(texts) + 4 and all(0 <= r.score <= 1 for r in rows)
    assert np.mean([r.lang_pred == wanted[r.text] for r in rows if r.text in wanted]) >= 0.95
    assert [(r.lang_pred, r.score, r.spans) for r in rows if r.text in (None, "", "123 ... !")] == [("und", 0.0, [])] * 3
    assert language_id.identify(docs.limit(0), model).count() == 0


def test_spans_of_a_mixed_text(model):
    parts = [prose(1, 40, "en"), prose(2, 25, "fr"), prose(3, 30, "ru")]
    main, score, spans = language_id.Labeller(model).label("  ".join(parts))
    assert main == "en" and score < 0.6 and [s["lang"] for s in spans] == ["en", "fr", "ru"]
    assert abs(spans[1]["start"] - len(parts[0])) < 20 and spans[-1]["end"] == len("  ".join(parts))


def test_path_is_the_best_path():
    random = np.random.default_rng(2)
    blank = language_id.LanguageModel(("a", "b", "c"), np.zeros((1, 3)), {})
    for _ in range(60):
        scores = -random.exponential(1.5, (6, 3))
        labeller = language_id.Labeller(blank, penalty=float(random.uniform(0.2, 4)))
        value = lambda path: sum(s[i] for s, i in zip(scores, path)) - labeller.penalty * sum(x != y for x, y in zip(path, path[1:]))
        best = max(map(value, itertools.product(range(3), repeat=6)))
        assert value(labeller.path(scores)) == pytest.approx(best)
