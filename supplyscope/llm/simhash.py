"""Near copies by SimHash fingerprints, found with vantage-point trees.

A text's fingerprint has a bit set if most hashes of its word shingles have it set.
Texts are linked if their fingerprints differ in few bits, and linked texts form
groups.

All such pairs are found exactly.  The bits are cut into ``TREES`` shares; of two
fingerprints that differ in at most ``d`` bits, one share differs in at most
``d // TREES``.  Each share has a vantage-point tree that parts the fingerprints by
their Hamming distance to chosen points, down to shards of bounded size.  By the
triangle inequality a pair so close can only be parted at the border of a ball, so
fingerprints just inside it are searched for in the shard outside as well.  The upper
part of a tree is grown from a bounded sample of the fingerprints and sent to all
tasks; a shard that is still large is parted further by the task that holds it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.llm.common import read_table, stored, text_or_empty
from supplyscope.llm.components import components

BITS = 64
SHINGLE_WORDS = 4
MOST_APART = 4
SEED = 42
TREES = 3
SHARD_ROWS = 4096
SAMPLE_ROWS = 100_000
LEAST_SAMPLED = 16
VANTAGE_TRIES = 4
BLOCK_SHINGLES = 32_768
BLOCK_PAIRS = 1 << 21


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's shingles of so many words, repeats included; 0 without words.

    A to Z are lower-cased, and words end at ASCII white space.  A text with fewer
    words is one shingle.  The hash is XXH64 of the space-joined shingle.
    """
    split = text.encode().lower().split()
    if not split:
        return 0
    joined = b" ".join(split)
    ends = np.cumsum(np.fromiter(map(len, split), dtype=np.int64, count=len(split)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = min(words, len(split))
    starts, ends = starts[: len(split) - n + 1].tolist(), ends[n - 1 :].tolist()
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(starts), BLOCK_SHINGLES):
        shingles = [joined[a:b] for a, b in zip(starts[at : at + BLOCK_SHINGLES], ends[at : at + BLOCK_SHINGLES])]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8", count=len(shingles))
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<u8")[0])


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


class VantageTree:
    """Parts fingerprints by the distance of some of their bits to vantage points.

    Two fingerprints that differ in at most ``radius`` of the bits of ``mask`` share
    at least one shard.
    """

    def __init__(self, sample: np.ndarray, rows: int, mask: int, radius: int, shard_rows: int = SHARD_ROWS):
        self.mask, self.radius = np.uint64(mask), radius
        self.nodes: list[tuple[np.uint64, int, int, int] | None] = []  # vantage point, ball, node inside, node outside
        random = np.random.default_rng(len(sample))
        most = max(LEAST_SAMPLED, shard_rows * len(sample) / max(1, rows))
        waiting = [(sample & self.mask, self._new())]
        while waiting:
            members, node = waiting.pop()
            split = self._best_split(members, random) if len(members) > most else None
            if split is not None:
                point, ball = split
                away = _apart(members, point)
                inside, outside = self._new(), self._new()
                self.nodes[node] = (point, ball, inside, outside)
                waiting += [(members[away <= ball], inside), (members[away > ball - radius], outside)]

    def _new(self) -> int:
        self.nodes.append(None)
        return len(self.nodes) - 1

    def _best_split(self, members: np.ndarray, random: np.random.Generator) -> tuple[np.uint64, int] | None:
        """The vantage point and ball that leave the fewest pairs to compare, or None if hardly any are saved."""
        best, least = None, 0.9 * len(members) ** 2
        for point in random.choice(members, VANTAGE_TRIES):
            within = np.cumsum(np.bincount(_apart(members, point), minlength=BITS + 1)).astype(float)
            outside = len(members) - np.concatenate([np.zeros(self.radius), within])[: len(within)]
            pairs = np.where(within < len(members), within**2 + outside**2, np.inf)
            if pairs.min() < least:
                best, least = (point, int(pairs.argmin())), pairs.min()
        return best

    def shards(self, prints: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The shards that ``prints`` belong to or border on, each with their positions."""
        waiting = [(0, np.arange(len(prints)))]
        while waiting:
            node, at = waiting.pop()
            if self.nodes[node] is None:
                yield node, at
                continue
            point, ball, inside, outside = self.nodes[node]
            away = _apart(prints[at] & self.mask, point)
            for child, chosen in ((inside, at[away <= ball]), (outside, at[away > ball - self.radius])):
                if len(chosen):
                    waiting.append((child, chosen))


def _near(some: np.ndarray, others: np.ndarray, most: int) -> np.ndarray:
    """How many of ``some`` are so near to each one of ``others``."""
    found = np.zeros(len(others), dtype=np.int64)
    rows = max(1, BLOCK_PAIRS // max(1, len(others)))
    for at in range(0, len(some), rows):
        found += (_apart(some[at : at + rows, None], others) <= most).sum(axis=0)
    return found


def linked(prints: np.ndarray, most: int = MOST_APART) -> list[tuple[int, int]]:
    """Positions that connect all of ``prints`` which links of at most ``most`` different bits connect.

    Every member of a group is linked to one of them.  What a group has reached is not
    looked for again, so near copies of one text cost little more than one pass.
    """
    links: list[tuple[int, int]] = []
    left = np.arange(len(prints))
    while len(left):
        seeds = left[: max(1, BLOCK_PAIRS // len(left))]
        several = _near(prints[left], prints[seeds], most) > 1
        left = left[np.isin(left, seeds[~several], assume_unique=True, invert=True)]
        for seed in seeds[several]:
            if seed not in left:
                continue
            left, reached = left[left != seed], np.array([seed])
            while len(reached) and len(left):
                hit = _near(prints[reached], prints[left], most) > 0
                reached, left = left[hit], left[~hit]
                links += [(seed, other) for other in reached]
    return links


def _links_in(prints: np.ndarray, mask: int, radius: int, most: int, shard_rows: int) -> Iterator[tuple[int, int]]:
    """Links within a shard, which is parted further if it is large."""
    if len(prints) <= 2 * shard_rows:
        shards = [np.arange(len(prints))]
    else:
        shards = [at for _, at in VantageTree(prints, len(prints), mask, radius, shard_rows).shards(prints)]
    for at in shards:
        yield from ((at[a], at[b]) for a, b in linked(prints[at], most))


def near_fingerprints(prints: DataFrame, most_apart: int = MOST_APART, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint`` values which differ in at most ``most_apart`` bits.

    Not every such pair has a link of its own, but the links connect exactly the
    values that a chain of such pairs connects.
    """
    rows = prints.count()
    # Distinct values fall under the bar independently, so about SAMPLE_ROWS of them reach the driver at any size.
    bar = int(min(1.0, SAMPLE_ROWS / max(1, rows)) * 2**32)
    sample = prints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(2**32)) < bar).select("fingerprint").collect()
    sampled = np.array([r["fingerprint"] for r in sample], dtype=np.int64).view(np.uint64)
    radius = most_apart // TREES
    masks = [sum(1 << bit for bit in range(tree, BITS, TREES)) for tree in range(TREES)]
    trees = [VantageTree(sampled, rows, mask, radius, shard_rows) for mask in masks]

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for number, tree in enumerate(trees):
                parts = [(np.full(len(at), shard), values[at]) for shard, at in tree.shards(values.view(np.uint64))]
                if parts:
                    shard, value = map(np.concatenate, zip(*parts))
                    yield pd.DataFrame({"tree": number, "shard": shard, "fingerprint": value})

    def compared(shard: pd.DataFrame) -> pd.DataFrame:
        values = np.unique(shard["fingerprint"].to_numpy())
        links = list(_links_in(values.view(np.uint64), masks[shard["tree"].iat[0]], radius, most_apart, shard_rows))
        a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
        return pd.DataFrame({"a": values[a], "b": values[b]})

    shards = prints.select("fingerprint").mapInPandas(placed, "tree int, shard long, fingerprint long")
    return shards.groupBy("tree", "shard").applyInPandas(compared, "a long, b long").distinct()


def near_copies(docs: DataFrame, most_apart: int = MOST_APART, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's own
    included.  Fingerprints are 64-bit integers, read as signed ones.

    Null and empty texts have fingerprint 0, which is linked like any other.  Repeated
    rows stay and share a group.  A null ``doc_id`` never names a group that has
    another.  Further columns are not read.
    """
    prints = F.pandas_udf(lambda texts: pd.Series([fingerprint(t, words) for t in texts], dtype="uint64").astype("int64"), "long")
    read = stored(docs.select("doc_id", prints(text_or_empty()).alias("fingerprint")), "simhashes")
    distinct = stored(read.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-simhashes")
    groups = components(near_fingerprints(distinct, most_apart))
    named = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left")
    named = named.select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_print = named.join(names, "component").select("fingerprint", "component_id")
    return read.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of every document and its group of near copies, at most 4 of 64 bits apart."""
    found = near_copies(read_table(spark, folder, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return found.select("doc_id", digits, "component_id")
