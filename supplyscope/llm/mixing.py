"""Document rates that mix a corpus to target shares of its domains.

A document need not belong to one domain.  A naive Bayes classifier, learned from
a table of labelled texts, gives every document a share in each domain.  Projected
gradient descent on a least-squares problem then finds a rate per document, the
number of times it should be seen, so that the expected tokens of every domain
meet its target.

Everything runs as DataFrame operations.  A rate depends on the document's domain
shares alone, so each step of the descent is one aggregation to a few sums, and no
state is kept per document.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.llm.common import read_table, stored, text_or_empty

logger = logging.getLogger(__name__)

BUCKETS = 1 << 16
TRAINING_ROWS = 20_000
SMOOTHING = 0.5
EVIDENCE = 2.0
STEPS = 40
TOLERANCE = 1e-3
LANGUAGE_TARGETS = {"en": 0.5, "fr": 0.2, "de": 0.2, "es": 0.1}


def _words(text: str) -> Column:
    """The words of a text column, one per row."""
    return F.explode(F.split(F.replace(F.col(text), F.lit("\n"), F.lit(" ")), " "))


def _bucket(word: str) -> Column:
    return F.xxhash64(word).bitwiseAND(F.lit(BUCKETS - 1).cast("long"))


def domain_weights(labelled: DataFrame, domains: Sequence[str], training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Per word bucket, the log-probability ``w0, w1, ...`` of the bucket in each domain.

    ``labelled`` has ``text`` and ``domain``.  At most about ``training_rows``
    rows are used, chosen by a hash of the text.  The result has ``BUCKETS`` rows.
    """
    rows = labelled.where(F.col("domain").isin(list(domains)) & F.col("text").isNotNull())
    share = min(1.0, training_rows / max(1, rows.count()))
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(2**40)) < int(share * 2**40))
    words = chosen.select("domain", _words("text").alias("word")).where("word != ''").select("domain", _bucket("word").alias("bucket"))
    counts = words.groupBy("bucket").agg(*[F.count_if(F.col("domain") == d).alias(f"n{i}") for i, d in enumerate(domains)])
    counts = stored(counts, "word-buckets")
    totals = counts.agg(*[F.sum(f"n{i}") for i in range(len(domains))]).first()
    every = labelled.sparkSession.range(BUCKETS).withColumnRenamed("id", "bucket").join(counts, "bucket", "left")
    weight = lambda i: F.log((F.coalesce(f"n{i}", F.lit(0)) + SMOOTHING) / ((totals[i] or 0) + SMOOTHING * BUCKETS)).alias(f"w{i}")
    return every.select("bucket", *[weight(i) for i in range(len(domains))])


def domain_shares(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """``key, tokens, p0, p1, ...`` for the texts of ``docs`` (``key``, ``text``) that have a word.

    Rows with equal keys are one entry with all their words.  The shares are those
    of ``EVIDENCE`` average words of the text, so that long texts stay mixed.
    """
    n = len(weights.columns) - 1
    words = docs.select("key", _words("text").alias("word")).where("word != ''").select("key", _bucket("word").alias("bucket"))
    scored = words.join(F.broadcast(weights), "bucket")
    means = scored.groupBy("key").agg(F.count("*").alias("tokens"), *[F.avg(f"w{i}").alias(f"m{i}") for i in range(n)])
    top = F.greatest(*[F.col(f"m{i}") for i in range(n)]) if n > 1 else F.col("m0")
    means = means.select("key", "tokens", *[F.exp(EVIDENCE * (F.col(f"m{i}") - top)).alias(f"e{i}") for i in range(n)])
    total = sum((F.col(f"e{i}") for i in range(1, n)), F.col("e0"))
    return means.select("key", "tokens", *[(F.col(f"e{i}") / total).alias(f"p{i}") for i in range(n)])


@dataclass(frozen=True)
class Rates:
    """Fitted rates as a column over the domain shares, with expected and wanted tokens per domain."""

    column: Column
    expected: tuple[float, ...]
    wanted: tuple[float, ...]

    @property
    def miss(self) -> float:
        """How far the domain furthest from its target is off, as a share of all wanted tokens."""
        return max((abs(e - w) for e, w in zip(self.expected, self.wanted)), default=0.0) / (sum(self.wanted) or 1.0)


def fit_rates(shares: DataFrame, targets: Sequence[float], least_rate: float = 0.0) -> Rates:
    """Rates of at least ``least_rate`` whose expected tokens per domain are nearest to the targets.

    The targets are shares of the mixed corpus.  Its size is the smallest at which
    no wanted domain needs fewer tokens than it has.  The squared errors are divided
    by the tokens a domain has; with documents weighted by their tokens, the descent
    then converges with a step of one.  It ends within ``TOLERANCE`` of the targets or
    after ``STEPS``; :attr:`Rates.miss` says how near it came.
    """
    n = len(targets)
    p = [F.col(f"p{i}") for i in range(n)]
    natural = [x or 0.0 for x in shares.agg(*[F.sum(F.col("tokens") * c) for c in p]).first()]
    reachable = [t if have > 0 else 0.0 for t, have in zip(targets, natural)]
    if not sum(reachable):
        return Rates(F.lit(1.0), tuple(natural), tuple(natural))
    reachable = [t / sum(reachable) for t in reachable]
    size = max(have / t for have, t in zip(natural, reachable) if t > 0)
    wanted = [size * t for t in reachable]
    rate, expected = F.lit(1.0), natural
    for _ in range(STEPS):
        if max(abs(e - w) for e, w in zip(expected, wanted)) <= TOLERANCE * size:
            break
        slope = [(e - w) / have if have > 0 else 0.0 for e, w, have in zip(expected, wanted, natural)]
        rate = F.greatest(F.lit(float(least_rate)), rate - sum((c * s for c, s in zip(p[1:], slope[1:])), p[0] * slope[0]))
        expected = list(shares.agg(*[F.sum(F.col("tokens") * c * rate) for c in p]).first())
    return Rates(rate, tuple(expected), tuple(wanted))


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], least_rate: float = 0.0) -> DataFrame:
    """``docs`` with ``tokens`` (white-space separated words), ``domains`` (a map of shares) and ``rate``.

    ``labelled`` (``text``, ``domain``) teaches the classifier; labels without a
    target are not used.  All rows and columns of ``docs`` stay, except columns
    already called like the new ones, which are replaced.  A text that is null or
    has no word has no tokens and no shares, and keeps the rate 1.  Rows that repeat
    both ``doc_id`` and text share their rate.  Targets that the rates miss are logged
    with the shares reached.
    """
    domains = sorted(targets)
    docs = docs.drop("tokens", "domains", "rate")
    key = F.xxhash64("doc_id", text_or_empty())
    weights = domain_weights(labelled, domains)
    shares = stored(domain_shares(docs.select(key.alias("key"), text_or_empty().alias("text")), weights), "domain-shares")
    rates = fit_rates(shares, [targets[d] for d in domains], least_rate)
    if rates.miss > TOLERANCE:
        reached = ", ".join(f"{d} {e / sum(rates.expected):.4f}" for d, e in zip(domains, rates.expected))
        logger.warning("The mix misses its targets by up to %.2f%% of all tokens; its shares are %s", 100 * rates.miss, reached)
    shared = F.create_map(*[x for i, d in enumerate(domains) for x in (F.lit(d), F.col(f"p{i}"))])
    found = shares.select(F.col("key").alias("key of the shares"), "tokens", shared.alias("domains"), rates.column.alias("rate"))
    joined = docs.join(found, key == F.col("key of the shares"), "left").drop("key of the shares")
    return joined.withColumns({"tokens": F.coalesce("tokens", F.lit(0)), "rate": F.coalesce("rate", F.lit(1.0))})


def repeated(rated: DataFrame) -> DataFrame:
    """The rows of ``rated`` as often as their ``rate`` says, without the columns of the rate.

    The whole part of a rate is a number of copies; the rest is the chance of one
    more, decided by a hash of the row so that a rerun decides the same.
    """
    chance = F.pmod(F.xxhash64(F.lit("mixing"), "doc_id", text_or_empty()), F.lit(1 << 30)) / float(1 << 30)
    copies = F.floor("rate").cast("int") + (chance < F.col("rate") - F.floor("rate")).cast("int")
    several = rated.withColumn("copies of the row", copies).where("`copies of the row` > 0")
    several = several.withColumn("copy of the row", F.explode(F.sequence(F.lit(1), F.col("copies of the row"))))
    return several.drop("copies of the row", "copy of the row", "tokens", "domains", "rate")


def labelled_languages(docs: DataFrame) -> DataFrame:
    """Texts of known language as a labelled table."""
    return docs.select("text", F.col("lang").alias("domain"))


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The rate of every document that mixes the corpus to the target shares of its languages."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    rated = mixing_rates(docs.select("doc_id", "text"), labelled_languages(docs), LANGUAGE_TARGETS)
    return rated.select("doc_id", "tokens", "domains", "rate")
