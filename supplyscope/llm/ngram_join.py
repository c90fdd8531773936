"""Similarity join of texts on the Jaccard similarity of their word n-grams.

Texts with the same n-gram set are joined first, as copies.  Of the different
sets, MinHash signatures are cut into bands; sets that agree on a whole band meet
in a bucket, and the pairs of a bucket are verified on their full n-gram sets.
The numbers of bands and rows follow from the wanted similarity and recall.

Sketches of the sets tell which members of a bucket may be similar, and their
links gather the sets into groups: first every member is tried with the bucket's
smallest one, then those outside the bucket's most common group with the rest of the
bucket, in blocks that return links between groups instead of pairs of sets.  Only
ids, bands and sketches are shuffled for this, and n-gram sets only of texts that are
in a group.  Within a group all pairs are compared on their full sets, in blocks of at
most about ``BLOCK_SETS`` sets.  A block returns one row per set, with its number of
links and the smallest set it is connected to, so a group of thousands of near
copies never becomes a table of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.llm.common import possibly_in, read_table, stored, text_or_empty
from supplyscope.llm.components import components

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
MOST_HASHES = 140
BLOCK_SETS = 512
BLOCK_GRAMS = 1_000_000
BLOCK_COLUMNS = 4096
SKETCH_BITS = 128
BLOCK_SKETCHES = 2048
CACHED_WORDS = 250_000
BATCH_GRAMS = 400_000


def band_shape(similarity: float = SIMILARITY, recall: float = RECALL, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """Bands and rows per band: the most rows with which a pair of this similarity still shares a band that surely."""
    for rows in range(most_hashes, 0, -1):
        chance = similarity**rows
        bands = math.ceil(math.log(1 - recall) / math.log1p(-chance)) if 0 < chance < 1 else 1
        if bands * rows <= most_hashes:
            return bands, rows
    raise ValueError("too few hashes for this similarity and recall")


class Grams:
    """Hashed word n-grams of texts.

    Words are split at white space, lower-cased and stripped of everything but
    letters and digits.  A text with fewer words than an n-gram has one n-gram of
    all its words; a text without words has one of its characters.
    """

    def __init__(self, words: int = WORDS):
        self.words = words
        self._cache: dict[str, int] = {}

    def of(self, text: str) -> np.ndarray:
        """The distinct n-grams of ``text`` as ascending 64-bit numbers."""
        split = text.split()
        if len(self._cache) > CACHED_WORDS:
            self._cache = {}
        for word in set(split).difference(self._cache):
            core = "".join(filter(str.isalnum, word.lower()))
            self._cache[word] = xxhash.xxh64_intdigest(core) | 1 if core else 0
        words = np.fromiter(map(self._cache.__getitem__, split), dtype=np.uint64, count=len(split))
        words = words[words > 0]
        if not len(words):
            return np.array([xxhash.xxh64_intdigest(text, seed=1)], dtype=np.uint64)
        n = min(self.words, len(words))
        grams = words[: len(words) - n + 1].copy()
        for i in range(1, n):
            grams *= np.uint64(0x9E3779B97F4A7C15)
            grams ^= grams >> np.uint64(29)
            grams += words[i : len(words) - n + 1 + i]
        grams *= np.uint64(0xBF58476D1CE4E5B9)
        grams ^= grams >> np.uint64(32)
        return np.unique(grams)


def _signatures(sets: list[np.ndarray], multipliers: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """MinHash values: (set, hash)."""
    low = np.concatenate(sets).astype(np.uint32)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    found = np.empty((len(sets), len(multipliers)), dtype=np.uint32)
    hashed = np.empty_like(low)
    for i, (a, b) in enumerate(zip(multipliers, shifts)):
        np.multiply(low, a, out=hashed)
        hashed += b
        found[:, i] = np.minimum.reduceat(hashed, starts)
    return found


SIGNED = "set_id long, size int, grams array<int>, bands array<long>, sketch array<long>"


def _sign(texts: Iterator[pd.Series], words: int, bands: int, rows: int) -> Iterator[pd.DataFrame]:
    random = np.random.default_rng(50_021)
    hashes = max(bands * rows, SKETCH_BITS)
    multipliers = random.integers(0, 2**31, hashes, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = random.integers(0, 2**32, hashes, dtype=np.uint32)
    grams = Grams(words)

    def signed(sets: list[np.ndarray]) -> pd.DataFrame:
        found = _signatures(sets, multipliers, shifts)
        keys = [[xxhash.xxh64_intdigest(part.tobytes(), seed=b) - 2**63 for b, part in enumerate(s)] for s in found[:, : bands * rows].reshape(-1, bands, rows)]
        bits = np.packbits((found[:, :SKETCH_BITS] >> np.uint32(16) & np.uint32(1)).astype(np.uint8), axis=1).view(np.int64)
        ids = [xxhash.xxh64_intdigest(s.tobytes()) - 2**63 for s in sets]
        low = [s.astype(np.uint32).view(np.int32) for s in sets]
        return pd.DataFrame({"set_id": ids, "size": [len(s) for s in sets], "grams": low, "bands": keys, "sketch": list(bits)})

    for batch in texts:
        parts, sets, size = [], [], 0
        for text in batch:
            sets.append(grams.of(text))
            size += len(sets[-1])
            if size >= BATCH_GRAMS:
                parts.append(signed(sets))
                sets, size = [], 0
        if sets:
            parts.append(signed(sets))
        yield pd.concat(parts, ignore_index=True)


def _most_apart(similarity: float) -> int:
    """In how many bits the sketches of two sets of this similarity may differ.

    A share of ``(1 - similarity) / 2`` of the bits is expected to; five standard
    deviations more are let through.
    """
    share = (1 - similarity) / 2
    return int(SKETCH_BITS * share + 5 * math.sqrt(SKETCH_BITS * share * (1 - share)))


def _hopeful(similarity: float) -> Column:
    """Whether sizes and sketches of two members ``x`` and ``y`` allow this similarity."""
    apart = sum(F.bit_count(F.col("x.sketch")[i].bitwiseXOR(F.col("y.sketch")[i])) for i in range(SKETCH_BITS // 64))
    sizes = F.least("x.size", "y.size") >= similarity * F.greatest("x.size", "y.size")
    return sizes & (apart <= _most_apart(similarity))


def _hopeful_pairs(pairs: DataFrame, traits: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a, b`` of different sets, given as two columns, which :func:`_hopeful` lets through."""
    first, second = pairs.columns
    pairs = pairs.where(F.col(first) != F.col(second)).select(F.least(first, second).alias("a"), F.greatest(first, second).alias("b")).distinct()
    trait = lambda name: F.struct("set_id", "size", "sketch").alias(name)
    both = pairs.join(traits.select(trait("x")), F.col("a") == F.col("x.set_id")).join(traits.select(trait("y")), F.col("b") == F.col("y.set_id"))
    return both.where(_hopeful(similarity)).select("a", "b")


def _least_reached(near: np.ndarray, far: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that links lead to from each row (``near``) and each column (``far``) of ``linked``."""
    none = np.iinfo(np.int64).max
    while True:
        far = np.minimum(far, np.where(linked, near[:, None], none).min(axis=0, initial=none))
        closer = np.minimum(near, np.where(linked, far, none).min(axis=1, initial=none))
        if np.array_equal(closer, near):
            return near, far
        near = closer


def _met(block: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links ``a, b`` that connect the groups of a block as all its hopeful pairs of an outsider and a member would."""
    outside, inside = (block[block["outsider"] == flag] for flag in (True, False))
    sketches = [np.array(rows["sketch"].tolist(), dtype=np.int64).view(np.uint64).reshape(-1, SKETCH_BITS // 64) for rows in (outside, inside)]
    apart = sum(np.bitwise_count(x[:, None] ^ y) for x, y in zip(sketches[0].T, sketches[1].T))
    asking, held = outside["size"].to_numpy()[:, None], inside["size"].to_numpy()
    hopeful = (apart <= _most_apart(similarity)) & (np.minimum(asking, held) >= similarity * np.maximum(asking, held))
    groups = np.concatenate([outside["own"], inside["own"]])
    least = np.concatenate(_least_reached(outside["own"].to_numpy(), inside["own"].to_numpy(), hopeful))
    return pd.DataFrame({"a": groups, "b": least})[groups != least].drop_duplicates()


def _outsider_links(in_group: DataFrame, traits: DataFrame, similarity: float) -> DataFrame:
    """Links ``a, b`` between groups that meet in a bucket of ``in_group`` (``band``, ``set_id``, ``own`` group).

    Sets outside the bucket's most common group are compared with all sets there, in
    blocks of bounded size.  A block returns no more links than it has sets.
    """
    sizes = in_group.groupBy("band", "own").agg(F.count("*").alias("sets")).groupBy("band")
    parts = lambda sets: F.ceil(sets / BLOCK_SKETCHES).cast("int")
    most = sizes.agg(
        F.max_by("own", F.struct("sets", "own")).alias("home"),
        parts(F.sum("sets")).alias("inner"),
        parts(F.sum("sets") - F.max("sets")).alias("outer"),
    ).where("outer > 0")
    part = lambda count: F.pmod(F.xxhash64("set_id"), count).cast("int")
    every = lambda count, place: F.transform(F.sequence(F.lit(0), F.col(count) - 1), place)
    block = lambda inner, outer, outsider: F.struct(inner.alias("inner_part"), outer.alias("outer_part"), F.lit(outsider).alias("outsider"))
    held = every("outer", lambda n: block(part("inner"), n, False))
    asking = every("inner", lambda n: block(n, part("outer"), True))
    placed = in_group.join(most, "band").join(traits.select("set_id", "size", "sketch"), "set_id")
    placed = placed.withColumn("block", F.explode(F.when(F.col("own") == F.col("home"), held).otherwise(F.concat(held, asking))))
    placed = placed.select("band", "own", "size", "sketch", "block.*")
    return placed.groupBy("band", "inner_part", "outer_part").applyInPandas(lambda block: _met(block, similarity), "a long, b long").distinct()


def _shared(sets: list[np.ndarray], left: slice, right: slice) -> np.ndarray:
    """How many n-grams each set of ``left`` has in common with each one of ``right``."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = holders > 1
    kept = several[column]
    owner, column = owner[kept], (np.cumsum(several) - 1)[column[kept]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(range(*left.indices(len(sets)))), len(range(*right.indices(len(sets))))))
    columns = int(several.sum())
    for start in range(0, columns, BLOCK_COLUMNS):
        a, b = np.searchsorted(column, [start, start + BLOCK_COLUMNS])
        held = np.zeros((len(sets), min(BLOCK_COLUMNS, columns - start)), dtype=np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        shared += held[left] @ held[right].T
    return shared


LINKED = "set_id long, linked long, near_id long"


def _compare(block: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Of each linked set, the rows it is linked to in this block and the smallest set that links lead to.

    A block holds one part of a group, whose sets are all compared, or two parts,
    whose sets are compared across.
    """
    block = block.sort_values("part", kind="stable")
    ids, copies, sizes = (block[c].to_numpy() for c in ("set_id", "copies", "size"))
    one = block["first"].iat[0] == block["second"].iat[0]
    cut = int((block["part"] == block["first"]).sum())
    left, right = (slice(None), slice(None)) if one else (slice(0, cut), slice(cut, None))
    # Two different n-grams of one text share a 32-bit hash only about once in a text of 65,000 words.
    shared = _shared(block["grams"].tolist(), left, right)
    similar = shared >= similarity * (sizes[left][:, None] + sizes[right] - shared)
    if one:
        np.fill_diagonal(similar, False)
    near, far = _least_reached(ids[left], ids[right], similar)
    found = pd.DataFrame({"set_id": ids[left], "linked": similar @ copies[right], "near_id": near})
    if not one:
        found = pd.concat([found, pd.DataFrame({"set_id": ids[right], "linked": copies[left] @ similar, "near_id": far})])
    return found[found["linked"] > 0]


def _linked(groups: DataFrame, read: DataFrame, traits: DataFrame, similarity: float) -> DataFrame:
    """Links within ``groups`` (``node``, ``component``), summed up per set and block as :func:`_compare` does."""
    groups = groups.withColumnRenamed("node", "set_id")
    members = stored(groups.join(traits.select("set_id", "copies", "size"), "set_id"), "groups")
    parts = F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("size") / BLOCK_GRAMS)).cast("int")
    members = members.join(members.groupBy("component").agg(parts.alias("parts")), "component")
    # Groups of one part share tasks; a larger one is dealt out by pairs of its parts.
    shares = math.ceil(members.count() / BLOCK_SETS) + 1
    members = members.withColumn("part", F.pmod(F.xxhash64("set_id"), "parts").cast("int"))
    grams = possibly_in(read.select("set_id", "grams"), "set_id", members.select("set_id")).dropDuplicates(["set_id"])
    placed = members.join(grams, "set_id").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    placed = placed.withColumns({"first": F.least("part", "other"), "second": F.greatest("part", "other")})
    share = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("component"), F.lit(shares))).otherwise(F.xxhash64("component", "first", "second"))

    def compared(blocks: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([_compare(b, similarity) for _, b in blocks.groupby(["component", "first", "second"])])

    placed = placed.select("component", "first", "second", "part", "set_id", "size", "copies", "grams", share.alias("share"))
    return placed.groupBy("share").applyInPandas(compared, LINKED)


def similar_texts(docs: DataFrame, similarity: float = SIMILARITY, words: int = WORDS, recall: float = RECALL) -> DataFrame:
    """``doc_id, class_id, n_links`` for every row of ``docs`` (``doc_id``, ``text``).

    Rows are of one class if links of at least this similarity connect them;
    ``class_id`` is the smallest ``doc_id`` of the class.  ``n_links`` counts the
    other rows that a row is similar to: its copies, and the rows of all other sets
    that are similar enough, however large the class is.

    A null text is the empty text, and empty texts are copies of each other.
    Repeated rows are copies.  A null ``doc_id`` stays and never names a class
    that has another.  Further columns are not read.
    """
    bands, rows = band_shape(similarity, recall)

    def signed(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        return _sign(texts, words, bands, rows)

    read = docs.select("doc_id", F.pandas_udf(signed, SIGNED)(text_or_empty()).alias("signed"))
    read = stored(read.select("doc_id", "signed.*"), "gram-sets")
    one = [F.first(c).alias(c) for c in ("size", "sketch")]
    traits = stored(read.groupBy("set_id").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"), *one), "set-traits")

    bands_of = read.select("set_id", F.explode("bands").alias("band"))
    shared = bands_of.groupBy("band").agg(F.min("set_id").alias("least"), F.max("set_id").alias("last")).where("least != last")
    shared = stored(shared.select("band", "least"), "shared-bands")
    placed = stored(possibly_in(bands_of, "band", shared.select("band")).distinct().join(shared, "band"), "buckets")
    hopeful = stored(_hopeful_pairs(placed.select("set_id", "least"), traits, similarity), "hopeful-pairs")
    groups = components(hopeful)

    # Sets that are not in their bucket's most common group meet the other groups there.
    in_group = placed.join(groups, F.col("set_id") == F.col("node"), "left")
    in_group = stored(in_group.select("band", "set_id", F.coalesce("component", "set_id").alias("own")), "bucket-groups")
    more = stored(_outsider_links(in_group, traits, similarity), "group-links")
    if not more.isEmpty():
        groups = components(hopeful.union(more))

    found = stored(_linked(groups, read, traits, similarity), "linked-sets")
    classes = components(found.select(F.col("set_id").alias("a"), F.col("near_id").alias("b")))
    linked = found.groupBy("set_id").agg(F.sum("linked").alias("linked"))
    of_set = traits.select("set_id", "copies", "first_id").join(classes.withColumnRenamed("node", "set_id"), "set_id", "left").join(linked, "set_id", "left")
    of_set = of_set.withColumn("component", F.coalesce("component", "set_id"))
    names = of_set.groupBy("component").agg(F.min("first_id").alias("class_id"))
    n_links = (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links")
    of_set = of_set.join(names, "component").select("set_id", "class_id", n_links)
    return read.select("doc_id", "set_id").join(of_set, "set_id").select("doc_id", "class_id", "n_links")


def first_of_class(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """The row of ``docs`` that gave each class of :func:`similar_texts` its name; repeated rows are kept once."""
    names = classes.where(F.col("doc_id").eqNullSafe(F.col("class_id"))).select(F.col("class_id").alias("name of the class")).distinct()
    kept = docs.join(names, F.col("doc_id").eqNullSafe(F.col("name of the class")), "left_semi")
    return kept.dropDuplicates(["doc_id", "text"])


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies of every document, on five-word n-grams with a similarity of 0.8 or more."""
    return similar_texts(read_table(spark, folder, "documents"))
