"""Text quality on a graded scale by ordinal cumulative-link regression.

A text has one score, the sum of the weights of its hashed features; ordered
thresholds on that score separate the grades.  All grades share the weights, so
few examples of a rare grade still use what the others taught.  The chance of
grade ``k`` or less is ``sigmoid(threshold[k] - score)``, which gives an expected
grade and the chance of reaching a wanted grade, by which texts are selected.

The model is fitted to at most ``TRAINING_ROWS`` rated texts; every text of the
corpus is then rated as a whole, in the task that reads it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.llm.common import read_table, text_or_empty

BUCKETS = 1 << 18
TRAINING_ROWS = 12_000
CACHED_WORDS = 400_000
TOXIC, POOR, GOOD = 0, 1, 2


class Features:
    """Hashed features of a text: words, their first letters, symbols, capitals and repetition."""

    def __init__(self) -> None:
        self._cache: dict[str, tuple[int, ...]] = {}

    @staticmethod
    def _of_word(word: str) -> tuple[int, ...]:
        letters = "".join(c for c in word if c.isalnum())
        symbols = "".join(c for c in word if not c.isalnum())
        low = letters.lower()
        names = [f"word {low}", f"start {low[:4]}"] if low else []
        if symbols:
            names.append(f"symbols {symbols}")
        if len(letters) > 1 and letters.isupper():
            names.append("capitals")
        return tuple(zlib.crc32(n.encode()) % BUCKETS for n in names)

    def of(self, text: str) -> np.ndarray:
        """The distinct features of ``text``, ascending."""
        words = text.split()
        distinct = set(words)
        if len(self._cache) > CACHED_WORDS:
            self._cache = {}
        cache = self._cache
        for w in distinct.difference(cache):
            cache[w] = self._of_word(w)
        found = set().union(*map(cache.__getitem__, distinct)) if distinct else set()
        if words:
            found.add(zlib.crc32(b"distinct %d" % (10 * len(distinct) // len(words))) % BUCKETS)
        return np.array(sorted(found), dtype=np.int32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass(frozen=True)
class OrdinalModel:
    """Weights shared by all grades, and one threshold fewer than there are grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """The chance of grade 1 or more, 2 or more, and so on: (text, grade)."""
        return 1 - _sigmoid(self.thresholds - np.asarray(scores)[:, None])


def fit_ordinal(
    features: list[np.ndarray], grades: np.ndarray, copies: np.ndarray, n_grades: int, steps: int = 120, rate: float = 0.05, penalty: float = 2e-4
) -> OrdinalModel:
    """Maximum likelihood with an absolute-value penalty on the weights, by Adam over all examples.

    An example counts as often as it has ``copies``.
    """
    lengths = np.array([len(f) for f in features], dtype=np.int64)
    index = np.concatenate(features) if len(features) else np.zeros(0, dtype=np.int32)
    row = np.repeat(np.arange(len(features)), lengths)
    common = np.bincount(index, weights=copies[row], minlength=BUCKETS) >= 3
    index, row = index[common[index]], row[common[index]]
    used, index = np.unique(index, return_inverse=True)
    share = np.cumsum(np.bincount(grades, weights=copies, minlength=n_grades) + 1.0)[:-1] / (copies.sum() + n_grades)
    start = np.log(share / (1 - share))
    # Parameters: weights, the first threshold, and the logarithms of the steps to the next ones.
    x = np.concatenate([np.zeros(len(used)), start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    mean, square = np.zeros_like(x), np.zeros_like(x)
    n, rows = len(used), np.arange(len(grades))
    part = copies / max(1, copies.sum())
    for step in range(1, steps + 1 if len(grades) else 1):
        gaps = np.exp(x[n + 1 :])
        thresholds = x[n] + np.concatenate([[0.0], np.cumsum(gaps)])
        scores = np.bincount(row, weights=x[:n][index], minlength=len(grades))
        below = np.column_stack([np.zeros(len(grades)), _sigmoid(thresholds - scores[:, None]), np.ones(len(grades))])
        slope = below * (1 - below)
        chance = np.maximum(below[rows, grades + 1] - below[rows, grades], 1e-12)
        upper, lower = slope[rows, grades + 1] / chance, slope[rows, grades] / chance
        by_score = (upper - lower) * part
        by_threshold = np.zeros(n_grades + 1)
        np.add.at(by_threshold, grades + 1, -upper * part)
        np.add.at(by_threshold, grades, lower * part)
        inner = by_threshold[1:-1]
        later = np.cumsum(inner[::-1])[::-1]
        gradient = np.concatenate([np.bincount(index, weights=by_score[row], minlength=n), later[:1], later[1:] * gaps])
        gradient[:n] += penalty * np.sign(x[:n])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        x -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    weights = np.zeros(BUCKETS)
    weights[used] = np.where(np.abs(x[:n]) < rate, 0.0, x[:n])
    return OrdinalModel(weights, x[n] + np.concatenate([[0.0], np.cumsum(np.exp(x[n + 1 :]))]))


def fit(rated: DataFrame, n_grades: int, training_rows: int = TRAINING_ROWS) -> OrdinalModel:
    """A model from rated texts (``text``, whole-number ``grade`` from 0).

    At most ``training_rows`` different ones are used, chosen by a hash of the
    text.  Copies with the same grade are one example that counts as often.
    Null texts count as empty; rows with a null grade are left out.  Without any
    row all grades are about equally likely for every text.
    """
    rows = rated.where(F.col("grade").between(0, n_grades - 1)).select(text_or_empty().alias("text"), F.col("grade").cast("int").alias("grade"))
    chosen = rows.withColumn("key", F.xxhash64("text"))
    # The threshold keeps about the wanted share, so that texts are not sorted.
    total = chosen.count()
    if total > training_rows:
        share = int((training_rows / total) * 2**40)
        chosen = chosen.where(F.pmod("key", F.lit(2**40)) < share)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        of = Features().of
        for batch in batches:
            batch = batch.groupby(["key", "grade"], as_index=False).agg(text=("text", "first"), copies=("text", "size"))
            yield pd.DataFrame({"features": [of(t).tobytes() for t in batch["text"]], "grade": batch["grade"], "key": batch["key"], "copies": batch["copies"]})

    read = chosen.mapInPandas(features, "features binary, grade int, key long, copies long")
    examples = read.groupBy("key", "grade").agg(F.first("features").alias("features"), F.sum("copies").alias("copies"))
    found = examples.orderBy("key", "grade").limit(training_rows).collect()
    arrays = [np.frombuffer(r["features"], dtype=np.int32) for r in found]
    grades, copies = (np.array([r[c] for r in found], dtype=np.int64) for c in ("grade", "copies"))
    return fit_ordinal(arrays, grades, copies, n_grades)


def rate(docs: DataFrame, model: OrdinalModel, wanted: int) -> DataFrame:
    """``docs`` with ``expected_grade`` and ``chance``, that of grade ``wanted`` or more.

    Every row stays, whatever its other columns hold; existing columns of these
    two names are replaced.  A null text is rated as the empty text, whose rating
    depends on the thresholds alone.
    """
    docs = docs.drop("expected_grade", "chance")

    def rated(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        of = Features().of
        for texts in batches:
            chances = model.at_least([model.weights[of(t)].sum() for t in texts])
            yield pd.DataFrame({"expected_grade": chances.sum(axis=1), "chance": chances[:, wanted - 1]})

    rating = F.pandas_udf(rated, "expected_grade double, chance double")
    packed = docs.withColumn("rating of the text", rating(text_or_empty()))
    both = F.col("`rating of the text`")
    kept = [F.col(f"`{c}`") for c in docs.columns]
    return packed.select(*kept, both["expected_grade"].alias("expected_grade"), both["chance"].alias("chance"))


def graded(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The texts of labelled documents with their grade: toxic, poor or good.

    Labels that say neither are left out.
    """
    grade = F.when(F.col("toxic") == 1, TOXIC).when(F.col("quality") == 0, POOR).when(F.col("quality") == 1, GOOD)
    labels = labels.select("doc_id", grade.alias("grade")).where("grade is not null").distinct()
    return docs.select("doc_id", "text").join(labels, "doc_id").select("text", "grade")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade and chance of being good for every document, and whether it is kept."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    rated = rate(docs, fit(graded(docs, read_table(spark, folder, "labels")), n_grades=3), GOOD)
    return rated.select("doc_id", "expected_grade", "chance", (F.col("chance") >= 0.5).alias("keep"))
