"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and returns
documents again, except the last, which returns the pieces of the packed
sequences.  ``run`` writes every stage's result as Parquet on shared storage and
reads it back, so a lost executor costs the stage at hand and nothing before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from supplyscope.llm import mixing, ngram_join, packing, quality, secret_scan
from supplyscope.llm.common import keeping_columns, new_folder, read_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic or poor than good."""
    model = quality.fit(quality.graded(docs, read_table(spark, sf_dir, "labels")), n_grades=3)
    good = lambda rows: quality.rate(rows, model, quality.GOOD).where("chance >= 0.5")
    return keeping_columns(docs, ["expected_grade", "chance"], good)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies."""
    return ngram_join.first_of_class(docs, ngram_join.similar_texts(docs))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a placeholder."""
    return secret_scan.redacted(docs, new_folder(spark, "blob-ledger"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents until the languages have their target shares; every document stays at least once."""
    labelled = mixing.labelled_languages(docs)
    mixed = lambda rows: mixing.repeated(mixing.mixing_rates(rows, labelled, mixing.LANGUAGE_TARGETS, least_rate=1.0))
    return keeping_columns(docs, ["tokens", "domains", "rate"], mixed)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each),
    ("secret scans", hide_secrets),
    ("mixing sources to target weights", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the ``documents`` table of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
