"""Compression of vectors to short codes by product quantisation in whole numbers.

A vector is scaled to whole numbers and cut into equal parts.  Each part is coded as
the index of the nearest entry of its position's codebook, which rounds of k-means
improve.  All arithmetic is exact: whole numbers are broken into limbs so small that
a matrix product of limbs in double precision stays below 2**53, where doubles are
still exact, and the products are put together again as 64-bit integers.  Codes
therefore do not depend on how rows are dealt out, on the linear-algebra library or
on the order of additions.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.llm.common import read_table, stored

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
EXACT_BITS = 53

Codebooks = list[np.ndarray]  # per part: (entry, component) in whole numbers


def _limbs(numbers: np.ndarray, bits: int) -> list[np.ndarray]:
    """``numbers`` as doubles of ``bits`` bits each, the lowest first; only the last one can be negative."""
    found = []
    while numbers.size and (numbers.min() < -(1 << bits) or numbers.max() >= 1 << bits):
        found.append((numbers & ((1 << bits) - 1)).astype(np.float64))
        numbers = numbers >> bits
    return [*found, numbers.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of 64-bit integers without rounding, computed in double precision limb by limb."""
    bits = (EXACT_BITS - math.ceil(math.log2(max(2, a.shape[1]))) - 1) // 2
    products = np.zeros((len(a), len(b)), dtype=np.int64)
    right = _limbs(b, bits)
    for i, x in enumerate(_limbs(a, bits)):
        for j, y in enumerate(right):
            products += (x @ y.T).astype(np.int64) << (bits * (i + j))
    return products


def nearest_entries(vectors: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of the nearest entry of each vector, the first one of equals, and its squared distance."""
    distances = np.square(vectors).sum(axis=1)[:, None] - 2 * exact_products(vectors, entries) + np.square(entries).sum(axis=1)
    index = distances.argmin(axis=1)
    return index, distances[np.arange(len(vectors)), index]


def _whole_numbers(batch: pa.RecordBatch, length: int, scale: int) -> np.ndarray:
    values = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
    return np.floor(scale * values.reshape(-1, length).astype(np.float64)).astype(np.int64)


def _cuts(length: int, parts: int) -> list[slice]:
    return [slice(length * p // parts, length * (p + 1) // parts) for p in range(parts)]


def usable(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """The rows whose ``vector`` can be coded.

    Left out are null and empty vectors, vectors with a null or non-finite component or
    one so large that a squared distance would not fit into 64 bits, and vectors of
    another length than the most common one.
    """
    size = F.size("vector")
    most = F.sqrt(F.lit(2.0**60) / size) / scale
    kept = rows.where(F.coalesce((size > 0) & F.forall("vector", lambda x: F.coalesce(F.abs(x) <= most, F.lit(False))), F.lit(False)))
    length = kept.groupBy(size.alias("n")).count().orderBy(F.desc("count"), "n").first()
    return kept.where(size == (length["n"] if length else 0))


def fit_codebooks(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> Codebooks:
    """The codebooks of :func:`usable` rows (``id``, ``vector``), fitted to all of them.

    The parts of the vectors with the smallest ids are the first entries.  In every round
    the tasks add up the parts nearest to each entry, and only these sums reach the
    driver: as many numbers as the codebooks have, however many rows there are.  An
    entry becomes the mean of its parts, rounded down; an unused one stays.
    """
    first = [r[0] for r in rows.select("vector", "id").orderBy("id", "vector").limit(entries).collect()]
    if not first:
        return []
    length = len(first[0])
    start = np.floor(scale * np.array(first, dtype=np.float64)).astype(np.int64)
    codebooks = [start[:, cut] for cut in _cuts(length, parts)]

    for _ in range(rounds):

        def added(batches: Iterator[pa.RecordBatch], books: Codebooks = codebooks) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(start), length), dtype=np.int64)
            counts = np.zeros((len(start), length), dtype=np.int64)
            for batch in batches:
                vectors = _whole_numbers(batch, length, scale)
                for cut, book in zip(_cuts(length, parts), books):
                    index, _ = nearest_entries(vectors[:, cut], book)
                    np.add.at(sums[:, cut], index, vectors[:, cut])
                    counts[:, cut] += np.bincount(index, minlength=len(start))[:, None]
            entry, place = np.nonzero(counts)
            columns = {"entry": entry, "place": place, "total": sums[entry, place], "used": counts[entry, place]}
            yield pa.RecordBatch.from_pydict(columns)

        partial = rows.select("vector").mapInArrow(added, "entry long, place long, total long, used long")
        total = F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
        used = partial.groupBy("entry", "place").agg(total, F.sum("used").alias("used")).collect()
        better = np.concatenate(codebooks, axis=1)
        for entry, place, total_, n in used:
            better[entry, place] = int(total_) // n
        codebooks = [better[:, cut] for cut in _cuts(length, parts)]
    return codebooks


def coded(rows: DataFrame, codebooks: Codebooks, keep: Sequence[str] = ("id",), scale: int = SCALE) -> DataFrame:
    """The ``keep`` columns of ``rows`` with ``code``, two hexadecimal digits per part, and ``error``, the squared distance."""
    length = sum(book.shape[1] for book in codebooks)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _whole_numbers(batch, length, scale)
            nearest = [nearest_entries(vectors[:, cut], book) for cut, book in zip(_cuts(length, len(codebooks)), codebooks)]
            codes = np.stack([index for index, _ in nearest], axis=1).astype(np.uint8)
            kept = [batch.column(name) for name in keep]
            errors = sum(error for _, error in nearest)
            yield pa.RecordBatch.from_arrays([*kept, pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(errors)], [*keep, "code", "error"])

    schema = rows.select(*keep, F.lit("").alias("code"), F.lit(0).cast("long").alias("error")).schema
    return rows.select(*keep, "vector").mapInArrow(found, schema)


def digest(codebooks: Codebooks) -> str:
    """SHA-256 of all entries' components as decimal text, by part, entry and position."""
    return hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel().tolist()).encode()).hexdigest()


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code and error of every usable row of ``embeddings``, with the summed error of the rows of the same label."""
    rows = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label")
    rows = usable(rows)
    codebooks = fit_codebooks(rows)
    if codebooks:
        codes = stored(coded(rows, codebooks, keep=("id", "label")), "vector-codes")
    else:
        codes = rows.select("id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
    totals = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest(codebooks)).alias("codebooks_sha256")
    )
