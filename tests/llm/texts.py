"""Made-up texts for the tests of the corpus operators."""

from __future__ import annotations

import random

WORDS = {
    "en": "the and of house water light green stone river night paper cloud garden window market".split(),
    "fr": "le la et maison eau lumière verte pierre rivière nuit papier nuage jardin fenêtre marché".split(),
    "ru": "и на дом вода свет зелёный камень река ночь бумага облако сад окно рынок земля".split(),
}


def prose(seed: int, n_words: int = 60, lang: str = "en") -> str:
    pick = random.Random(f"{lang} {seed}")
    return " ".join(pick.choice(WORDS[lang]) + pick.choice(["", "", "", "s", "en"]) for _ in range(n_words))


def documents(spark, texts, first_id: int = 0):
    """A table like ``documents``, with a further column named like an operator's own."""
    rows = [(first_id + i, t, None if t is None else "en", f"src{i % 3}", None if t is None else len(t), "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string")
