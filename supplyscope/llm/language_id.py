"""Language identification that labels spans of mixed-language text.

Every word gets a score per language from its character n-grams.  The word's
script narrows the candidates first: only languages that were seen in that script
compete for it.  Viterbi's algorithm then labels the words so that the scores,
less a penalty for every change of language, are largest.  A lone foreign word
therefore stays in the span around it, while a foreign passage becomes a span of
its own.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.llm.common import read_table, text_or_empty

BUCKETS = 1 << 16
TRAINING_ROWS = 20_000
CACHED_WORDS = 400_000
SWITCH_PENALTY = 12.0
LEAST_SCORE = -6.0
UNKNOWN = "und"

# First code point and name of each range; a range ends where the next begins.
SCRIPT_RANGES = (
    (0x0000, "latin"),
    (0x0370, "greek"),
    (0x0400, "cyrillic"),
    (0x0530, "armenian"),
    (0x0590, "hebrew"),
    (0x0600, "arabic"),
    (0x0900, "indic"),
    (0x0E00, "thai"),
    (0x0E80, "other"),
    (0x10A0, "georgian"),
    (0x1100, "hangul"),
    (0x1200, "other"),
    (0x1E00, "latin"),
    (0x1F00, "greek"),
    (0x2000, "other"),
    (0x3040, "kana"),
    (0x3100, "other"),
    (0x3400, "han"),
    (0xA000, "other"),
    (0xAC00, "hangul"),
    (0xD7B0, "other"),
)
_STARTS = [start for start, _ in SCRIPT_RANGES]


def script(letters: str) -> str:
    """The script of a word's first letter."""
    return SCRIPT_RANGES[bisect_right(_STARTS, ord(letters[0])) - 1][1]


def letters_of(word: str) -> str:
    """The lower-case letters of ``word``, without digits and signs."""
    low = word.lower()
    return low if low.isalpha() else "".join(c for c in low if c.isalpha())


def ngrams(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed runs of two to four bytes of each word with its ends marked, and where each word's rows begin.

    There is a row per byte.  Runs that would leave the word have the number ``BUCKETS``.
    """
    coded = [f"^{w}$".encode() for w in words]
    lengths = np.array([len(c) for c in coded])
    ends = np.cumsum(lengths)
    data = np.frombuffer(b"".join(coded) + b"\0\0\0", dtype=np.uint8).astype(np.uint32)
    room = np.repeat(ends, lengths) - np.arange(len(data) - 3)
    hashed, found = data[:-3].copy(), np.full((len(room), 3), BUCKETS)
    for i in (1, 2, 3):
        hashed = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x9E3779B1) + data[i : len(room) + i]
        mixed = hashed * np.uint32(0x85EBCA6B)
        found[:, i - 1] = np.where(room > i, mixed >> np.uint32(16), BUCKETS)
    return found, ends - lengths


def word_starts(text: str, words: list[str]) -> list[int]:
    """Where each of the words that ``text.split()`` gave begins."""
    starts, at = [], 0
    for word in words:
        at = text.index(word, at)
        starts.append(at)
        at += len(word)
    return starts


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the log-probability of each n-gram in them, and the scripts each is written in."""

    languages: tuple[str, ...]
    ngram_scores: np.ndarray  # n-gram, language
    scripts: dict[str, np.ndarray]  # whether each language uses the script


def fit(labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from texts with a known language (``text``, ``lang``).

    At most about ``training_rows`` rows are used, chosen by a hash of the text.
    A script belongs to a language if it has at least a hundredth of its words.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    share = min(1.0, training_rows / max(1, rows.count()))
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(2**40)) < int(share * 2**40))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: dict[str, Counter] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                words.setdefault(lang, Counter()).update(text.split())
        for lang, own in words.items():
            letters, scripts = Counter(), Counter()
            for word, times in own.items():
                letters[letters_of(word)] += times
            del letters[""]
            for word, times in letters.items():
                scripts[script(word)] += times
            grams = np.zeros(BUCKETS + 1, dtype=np.int64)
            known = list(letters)
            for at in range(0, len(known), 50_000):
                part = known[at : at + 50_000]
                found, starts = ngrams(part)
                times = np.repeat([letters[w] for w in part], np.diff([*starts, len(found)]))
                np.add.at(grams, found, times[:, None])
            if not scripts:
                continue
            used = np.flatnonzero(grams[:BUCKETS])
            yield pd.DataFrame({"lang": lang, "script": None, "ngram": used, "times": grams[used]})
            yield pd.DataFrame({"lang": lang, "script": scripts.keys(), "ngram": -1, "times": scripts.values()})

    counts = chosen.mapInPandas(counted, "lang string, script string, ngram int, times long")
    found = counts.groupBy("lang", "script", "ngram").agg(F.sum("times").alias("times")).toPandas()
    languages = tuple(sorted(found["lang"].unique()))
    at = {lang: i for i, lang in enumerate(languages)}
    column = found["lang"].map(at)
    is_script = (found["ngram"] == -1).to_numpy(dtype=bool)
    grams = np.full((BUCKETS, len(languages)), 0.5)
    grams[found["ngram"][~is_script].to_numpy(dtype=int), column[~is_script].to_numpy(dtype=int)] += found["times"][~is_script]
    words = np.zeros(len(languages))
    scripts: dict[str, np.ndarray] = {}
    for name, i, times in zip(found["script"][is_script], column[is_script], found["times"][is_script]):
        scripts.setdefault(name, np.zeros(len(languages)))[i] = times
        words[i] += times
    used = {name: times >= 0.01 * words for name, times in scripts.items()}
    # The last row stands for no n-gram.
    scores = np.vstack([np.log(grams / grams.sum(axis=0)), np.zeros(len(languages))])
    return LanguageModel(languages, scores, {n: u & (scripts[n] > 0) for n, u in used.items()})


class Labeller:
    """Labels texts with a model, remembering the scores of words it has met."""

    def __init__(self, model: LanguageModel, penalty: float = SWITCH_PENALTY):
        self.model = model
        self.penalty = penalty
        self._candidates = {name: used for name, used in model.scripts.items() if used.any()}
        self._place: dict[str, int] = {}
        self._scores = np.zeros((0, len(model.languages)))

    def _score(self, words: list[str]) -> np.ndarray:
        """The log-probability of each language given each word alone, at least ``LEAST_SCORE``."""
        scores = np.zeros((len(words), len(self.model.languages)))
        letters = [letters_of(w) for w in words]
        known = [i for i, w in enumerate(letters) if w and script(w) in self._candidates]
        if not known:
            return scores
        grams, starts = ngrams([letters[i] for i in known])
        # Longer n-grams contain the shorter ones, so a third of the sum counts each letter about once.
        likely = np.add.reduceat(self.model.ngram_scores[grams].sum(axis=1), starts, axis=0) / 3
        likely[~np.array([self._candidates[script(letters[i])] for i in known])] = -np.inf
        likely -= likely.max(axis=1, keepdims=True)
        scores[known] = np.maximum(likely - np.log(np.exp(likely).sum(axis=1, keepdims=True)), LEAST_SCORE)
        return scores

    def word_scores(self, words: list[str]) -> np.ndarray:
        if len(self._place) > CACHED_WORDS:
            self._place, self._scores = {}, self._scores[:0]
        new = list(set(words).difference(self._place))
        if new:
            size = len(self._place)
            if size + len(new) > len(self._scores):
                grown = np.zeros((2 * (size + len(new)), self._scores.shape[1]))
                grown[:size] = self._scores[:size]
                self._scores = grown
            self._scores[size : size + len(new)] = self._score(new)
            self._place.update(zip(new, range(size, size + len(new))))
        return self._scores[np.fromiter(map(self._place.__getitem__, words), dtype=np.int64, count=len(words))]

    def path(self, scores: np.ndarray) -> np.ndarray:
        """The best language of every word."""
        totals = scores.sum(axis=0)
        best = int(totals.argmax())
        # Where no run of words gains half a penalty in another language, one language is the best path.
        gains = np.cumsum(scores - scores[:, [best]], axis=0)
        lowest = np.minimum(np.minimum.accumulate(np.vstack([np.zeros(gains.shape[1]), gains[:-1]]), axis=0), 0.0)
        if (gains - lowest).max(initial=0.0) <= self.penalty / 2:
            return np.full(len(scores), best)
        value = [0.0] * scores.shape[1]
        stays = []
        for row in scores.tolist():
            top = max(value)
            first = value.index(top)
            changed = top - self.penalty
            stays.append([i if v >= changed else first for i, v in enumerate(value)])
            value = [(v if v >= changed else changed) + s for v, s in zip(value, row)]
        at = value.index(max(value))
        labels = np.empty(len(scores), dtype=np.int64)
        for i in range(len(stays) - 1, -1, -1):
            labels[i] = at
            at = stays[i][at]
        return labels

    def label(self, text: str) -> tuple[str, float, list[dict]]:
        """The main language, a confidence from 0 to 1, and the spans ``start, end, lang`` of the text.

        The confidence is the share of words in the main language's spans, times
        the chance that it beats the next language on all words.
        """
        words = text.split()
        if not self.model.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, []
        scores = self.word_scores(words)
        labels = self.path(scores)
        shares = np.bincount(labels, minlength=scores.shape[1]) / len(labels)
        main = int(np.lexsort((-scores.sum(axis=0), -shares))[0])
        totals = scores.sum(axis=0)
        gap = totals[main] - np.delete(totals, main).max(initial=-np.inf) if len(totals) > 1 else np.inf
        sure = 1 / (1 + np.exp(-np.clip(gap, 0, 40)))
        changes = np.flatnonzero(np.diff(labels)) + 1
        starts = [0]
        if len(changes):
            at = word_starts(text, words)
            starts += [at[c] for c in changes]
        names = [self.model.languages[labels[c]] for c in (0, *changes)]
        spans = [{"start": s, "end": e, "lang": n} for s, e, n in zip(starts, [*starts[1:], len(text)], names)]
        return self.model.languages[main], float(shares[main] * sure), spans


def identify(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``spans``; only the column ``text`` is looked at.

    A text that is null or has no letter gets the language ``und``, score 0 and
    no spans.  Existing columns of the three names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "spans")
    schema = "lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>"

    def labelled(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        labeller = Labeller(model, penalty)
        for texts in batches:
            yield pd.DataFrame([labeller.label(t) for t in texts], columns=["lang_pred", "score", "spans"])

    packed = docs.withColumn("labels of the text", F.pandas_udf(labelled, schema)(text_or_empty()))
    found = F.col("`labels of the text`")
    kept = [F.col(f"`{c}`") for c in docs.columns]
    return packed.select(*kept, *[found[c].alias(c) for c in ("lang_pred", "score", "spans")])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the three quarters that are not held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model = fit(docs.where(~F.col("held_out")))
    return identify(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score", "spans")
