"""Approximate search for the largest inner products by multiprobe p-stable hashing.

Vectors are scaled by the largest norm and given one more component that makes
them unit vectors, which turns the largest inner product into the smallest
Euclidean distance.  Each table hashes a vector to a cell of Gaussian projections
cut into equal steps.  A query visits the cells around its own in the order of
their estimated chance of holding a neighbour, until the chances add up to the
table's target.  The candidates of all tables are merged and ranked by the exact
inner product of the original vectors.

The number of cells to visit follows from the distance at which most queries have their
neighbours.  Queries that found too few, or whose neighbours lie clearly further away,
are asked again of all vectors, in blocks.

Cells are dealt to blocks of vectors.  A cell larger than a block is split over
several, and a block that very many queries visit is searched by several tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplyscope.llm.common import read_table, stored

SAMPLE_ROWS = 4096
CELL_ROWS = 2000
BLOCK_ROWS = 32_768
STEP = 1.5
REACH = 1.2  # times the distance that the visited cells are chosen for; further neighbours are too likely to be missed
ERF = np.vectorize(math.erf, otypes=[float])


@dataclass(frozen=True)
class Index:
    """Random projections per table, fitted to the size and spread of a data set."""

    projections: np.ndarray  # table, hash, component
    shifts: np.ndarray  # table, hash
    rows: int
    norm: float
    neighbour_distance: float
    chance: float

    @property
    def tables(self) -> int:
        return self.shifts.shape[0]

    def _positions(self, unit: np.ndarray) -> np.ndarray:
        return np.einsum("thc,nc->nth", self.projections, unit) / STEP + self.shifts

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector in each table: (vector, table)."""
        scaled = vectors / self.norm
        rest = np.sqrt(np.maximum(0.0, 1.0 - np.square(scaled).sum(axis=1)))
        return self._names(np.floor(self._positions(np.column_stack([scaled, rest]))).astype(np.int64))

    def _names(self, steps: np.ndarray) -> np.ndarray:
        """One number per table and cell, from the steps (vector, table, hash) of its hashes."""
        names = np.broadcast_to(np.arange(steps.shape[1], dtype=np.int64), steps.shape[:2]).copy()
        for hash_steps in np.moveaxis(steps, 2, 0):
            names = (names * 1_000_003) ^ hash_steps
        return names

    def probes(self, query: np.ndarray) -> np.ndarray:
        """The cells that ``query`` visits: table by table, the most promising first."""
        visited = []
        unit = np.append(query / np.linalg.norm(query), 0.0)
        spread = self.neighbour_distance / STEP * math.sqrt(2.0)
        reach = math.ceil(3 * self.neighbour_distance / STEP) + 1
        near = np.arange(-reach, reach + 1)
        for table, at in enumerate(self._positions(unit[None, :])[0]):
            for most in (4096 * 8**i for i in range(8)):
                chance, cells = np.ones(1), np.zeros((1, 0), dtype=np.int64)
                for position in at:
                    own = near + math.floor(position)
                    one = (ERF((own + 1 - position) / spread) - ERF((own - position) / spread)) / 2
                    both = (chance[:, None] * one).ravel()
                    best = np.argsort(-both, kind="stable")[:most]
                    chance = both[best]
                    cells = np.column_stack([cells[best // len(own)], own[best % len(own)]])
                total = np.cumsum(chance)
                if total[-1] >= self.chance:
                    break
            steps = np.zeros((np.searchsorted(total, self.chance) + 1, self.tables, len(at)), dtype=np.int64)
            steps[:, table] = cells[: len(steps)]
            visited.append(self._names(steps)[:, table])
        return np.concatenate(visited)


def _usable(vector: str) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit_index(vectors: DataFrame, k: int, tables: int = 2, recall: float = 0.97, seed: int = 7) -> Index | None:
    """An index for ``vectors`` (``id``, ``vector``), or None if there are none.

    Counts and norms cover all rows.  The distance of a k-th neighbour is
    estimated on about ``SAMPLE_ROWS`` of them.
    """
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    rows, largest = vectors.agg(F.count("*"), F.max(norm)).first()
    if not rows:
        return None
    bar = int(min(1.0, SAMPLE_ROWS / rows) * 2**32)
    sample = vectors.where(F.pmod(F.xxhash64("id", "vector"), F.lit(2**32)) < bar).select("vector").limit(2 * SAMPLE_ROWS).collect()
    sample = np.array([r[0] for r in sample or vectors.select("vector").limit(1).collect()])
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    inner = np.sort(unit[:512] @ (sample / largest).T, axis=1)[:, ::-1]
    rank = min(inner.shape[1] - 1, max(1, round(k * len(sample) / rows)))
    distance = max(0.05, float(np.median(np.sqrt(np.maximum(0.0, 2 - 2 * inner[:, rank])))))
    # A unit vector's projections are close to standard normal, so one hash tells this many bits.
    bits = math.log2(math.sqrt(2 * math.pi * math.e) / STEP)
    hashes = max(0, round(math.log2(max(1.0, rows / CELL_ROWS)) / bits))
    random = np.random.default_rng(seed)
    projections = random.standard_normal((tables, hashes, sample.shape[1] + 1))
    return Index(projections, random.random((tables, hashes)), rows, float(largest), distance, 1 - (1 - recall) ** (1 / tables))


def _inner(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products summed from the first component to the last, so equal vectors score equally."""
    return np.cumsum(vectors * query, axis=1)[:, -1]


def _best(vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest vectors in the visited cells of a block, for each of its queries."""
    found: list[tuple] = []
    if len(vectors) and len(queries):
        vectors = vectors.sort_values("cell")
        ids, held = vectors["id"].to_numpy(), np.stack(vectors["vector"].to_numpy())
        cells, starts = np.unique(vectors["cell"].to_numpy(), return_index=True)
        range_of = dict(zip(cells.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(ids)])))
        for q, query, visited in zip(queries["id"], queries["vector"], queries["cells"]):
            ranges = [range_of[c] for c in visited if c in range_of]
            if not ranges:
                continue
            at = np.concatenate([np.arange(a, b) for a, b in ranges])
            scores = np.concatenate([held[a:b] @ query for a, b in ranges])
            # A vector can be in a visited cell of several tables.
            once = np.unique(ids[at], return_index=True)[1]
            once = once[ids[at[once]] != q]
            at, scores = at[once], scores[once]
            if len(at) > k:
                # Products that differ by rounding alone are told apart below.
                least = np.partition(scores, -k)[-k]
                at = at[scores >= least - 1e-12 * len(query) * (1 + abs(least))]
            exact = _inner(held[at], query)
            for i in np.lexsort((ids[at], -exact))[:k]:
                found.append((q, ids[at[i]], exact[i]))
    result = pd.DataFrame(found, columns=["query_id", "vec_id", "score"])
    return result.astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})


def _search(held: DataFrame, visits: DataFrame, asking: DataFrame, rows: int, k: int) -> DataFrame:
    """The ``k`` nearest of the vectors in the visited cells, ranked, for each query.

    ``held`` has ``id, vector, cell`` and about so many ``rows``, ``visits`` the ``id, cell`` of the queries ``asking``.
    """
    schema = "query_id long, vec_id long, score double"
    pieces = held.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("pieces"))
    blocks = math.ceil(rows / BLOCK_ROWS)
    block = F.pmod(F.xxhash64("cell", "piece"), F.lit(blocks)).cast("int").alias("block")

    visits = visits.join(pieces, "cell").select("id", "cell", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"))
    visits = visits.select("id", "cell", block).groupBy("id", "block").agg(F.collect_set("cell").alias("cells"))
    queries = stored(visits.join(asking, "id"), "vector-queries")
    shares = queries.groupBy("block").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("shares"))
    part = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")

    vectors = held.join(pieces, "cell").select("id", "vector", "cell", part("pieces").alias("piece")).select("id", "vector", "cell", block)
    vectors = vectors.join(shares, "block").withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))).drop("shares")
    queries = queries.join(shares, "block").withColumn("share", part("shares")).drop("shares")
    both = vectors.groupBy("block", "share").cogroup(queries.groupBy("block", "share"))
    found = both.applyInPandas(lambda v, q: _best(v, q, k), schema)
    merged = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest(rows: DataFrame, is_query: Column, k: int = 20, tables: int = 2, recall: float = 0.97) -> DataFrame:
    """The ``k`` rows of largest inner product found for every query row.

    ``rows`` has a whole-number ``id`` and an array ``vector``; further columns
    are not read.  Vectors that are null, all zero or hold a null or non-finite
    component take no part, nor do those of another length than the most common
    one.  A query is not its own neighbour.  Repeated rows count once.  Returns
    ``query_id, rank, vec_id, score`` with ties ranked by the smaller ``vec_id``;
    no rows if there is no usable vector.
    """
    usable = rows.where(_usable("vector") & F.col("id").isNotNull())
    usable = usable.select("id", F.col("vector").cast("array<double>").alias("vector"), is_query.alias("is_query"))
    lengths = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    usable = usable.where(F.size("vector") == (lengths["n"] if lengths else 0))
    index = fit_index(usable, k, tables, recall)
    if index is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = index.cells(np.stack(batch["vector"].to_numpy()))
            for own in found.T:
                yield pd.DataFrame({"id": batch["id"], "vector": batch["vector"], "cell": own})

    def probes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            visited = [index.probes(v) for v in batch["vector"]]
            yield pd.DataFrame({"id": np.repeat(batch["id"].to_numpy(), [len(v) for v in visited]), "cell": np.concatenate(visited)})

    held = stored(usable.select("id", "vector").mapInPandas(cells, "id long, vector array<double>, cell long"), "vector-cells")
    asking = usable.where("is_query").select("id", "vector").dropDuplicates(["id"])
    visits = asking.mapInPandas(probes, "id long, cell long")
    found = stored(_search(held, visits, asking, index.rows * index.tables, k), "vector-neighbours")

    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    seen = found.groupBy("query_id").agg(F.count("*").alias("seen"), F.min("score").alias("least"))
    # Between unit vectors the squared distance is 2 - 2 * product.
    away = F.sqrt(F.greatest(F.lit(0.0), 2 - 2 * F.col("least") / (length * index.norm)))
    unsure = F.col("seen").isNull() | (F.col("seen") < min(k, index.rows - 1)) | (away > REACH * index.neighbour_distance)
    again = stored(asking.join(seen, F.col("id") == F.col("query_id"), "left").where(unsure).select("id", "vector"), "unsure-queries")
    if not index.projections.shape[1] or again.isEmpty():
        return found
    everywhere = usable.select("id", "vector", F.lit(0).cast("long").alias("cell"))
    exact = _search(everywhere, again.select("id", F.lit(0).cast("long").alias("cell")), again, index.rows, k)
    return found.join(again, F.col("query_id") == F.col("id"), "left_anti").unionByName(exact)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every row of ``embeddings`` whose ``vec_id`` is divisible by 20."""
    rows = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(rows, F.col("id") % 20 == 0)
