"""Document fingerprints that keep edit distance, by a randomised edit embedding.

All texts are read by the same random walk: at every step the current character
is put out, and a shared random bit for this step and character decides whether
the walk moves on to the next one.  Two walks that an edit has set apart soon fall
into step again, so texts with few edits give sequences that differ in few places
(Hamming distance).  The fingerprint keeps a shared sample of the steps, as many
from each doubling of the length, so texts of any length can be compared.

Near copies are found by bands of sampled steps: texts that agree on a whole band
become candidates, which the likeness of their full fingerprints verifies.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyscope.llm.common import possibly_in, stored
from supplyscope.llm.components import components

HEAD = 64
PER_DOUBLING = 32
DOUBLINGS = 40
PERIOD = 4096
LIKENESS = 0.8
BATCH_CHARACTERS = 30_000_000
DIGITS = np.frombuffer(b"0123456789abcdef", dtype=np.uint8)

_random = np.random.default_rng(20_011)
MOVES = _random.integers(0, 2, (PERIOD, 256))
MOVES[:, 0] = 0  # class 0 marks the end of a text
SAMPLED = np.concatenate(
    [np.arange(HEAD)]
    + [np.sort(HEAD * 2**d + _random.permutation(min(HEAD * 2**d, 1 << 20))[:PER_DOUBLING] * max(1, HEAD * 2**d >> 20)) for d in range(DOUBLINGS)]
)
WEIGHTS = np.concatenate([np.ones(HEAD)] + [np.full(PER_DOUBLING, HEAD * 2.0**d / PER_DOUBLING) for d in range(DOUBLINGS)])
REACH = np.concatenate([[0.0], np.cumsum(WEIGHTS)])


def _classes(text: str) -> np.ndarray:
    """The class, 1 to 255, of every code point, and a closing 0."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    classes = np.zeros(len(points) + 1, dtype=np.uint8)
    classes[:-1] = np.where(points < 128, points, points * np.uint32(2_654_435_761) >> np.uint32(8)) % 255 + 1
    return classes


def walk(texts: Sequence[str]) -> list[str]:
    """The fingerprints of ``texts``: one hexadecimal digit per sampled step up to the end of the text."""
    if not texts:
        return []
    classes = [_classes(t) for t in texts]
    lengths = np.array([len(c) for c in classes])
    order = np.argsort(-lengths, kind="stable")
    joined = np.concatenate([classes[i] for i in order])
    del classes
    at = np.concatenate([[0], np.cumsum(lengths[order])[:-1]])
    row = np.arange(len(texts))
    symbols: list[tuple[np.ndarray, np.ndarray]] = []
    step = sample = 0
    while len(row):
        # Texts that have ended are dropped now and then; a sampled step there reads the end mark.
        stop = step + (256 if len(row) > 64 else 4096)
        here, move = np.empty(len(row), dtype=np.uint8), np.empty(len(row), dtype=np.int64)
        while step < stop:
            np.take(joined, at, out=here, mode="clip")
            if step == SAMPLED[sample]:
                symbols.append((row, here.copy()))
                sample += 1
            np.take(MOVES[step % PERIOD], here, out=move, mode="clip")
            at += move
            step += 1
        going = joined[at] > 0
        at, row = at[going], row[going]
    grid = np.zeros((len(texts), len(symbols)), dtype=np.uint8)
    for n, (rows, seen) in enumerate(symbols):
        grid[rows, n] = seen
    ends = (grid > 0).sum(axis=1)
    digits = DIGITS[grid % 16]
    prints = [""] * len(texts)
    for n, i in enumerate(order):
        prints[i] = digits[n, : ends[n]].tobytes().decode()
    return prints


def _likeness(a: str, b: str) -> float:
    if a == b:
        return 1.0
    x, y = (np.frombuffer(s.encode(), dtype=np.uint8) for s in sorted((a, b), key=len))
    return float(WEIGHTS[: len(x)][x == y[: len(x)]].sum() / REACH[len(y)])


def likeness(a: str, b: str) -> Column:
    """The estimated share of equal steps of two fingerprint columns, from 0 to 1; null if one is null."""

    def compared(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([None if x is None or y is None else _likeness(x, y) for x, y in zip(left, right)], dtype="float64")

    return F.pandas_udf(compared, "double")(F.col(a), F.col(b))


def with_fingerprints(docs: DataFrame, texts: dict[str, str], keep: Sequence[str]) -> DataFrame:
    """The ``keep`` columns of ``docs`` and, per entry of ``texts``, the fingerprint of a text column under a new name.

    Null texts count as empty, with the empty fingerprint.  Texts are read whole.
    """
    rows = docs.select(*keep, *[F.coalesce(F.col(c), F.lit("")).alias(f"text of {n}") for n, c in texts.items()])
    columns = [rows[f"`text of {n}`"] for n in texts]

    def printed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            size = np.cumsum(batch.apply(lambda c: c.str.len()).sum(axis=1).to_numpy()) // BATCH_CHARACTERS
            parts = []
            for _, part in batch.groupby(size):
                prints = walk([t for c in part.columns for t in part[c]])
                parts.append(pd.DataFrame(np.reshape(np.array(prints, dtype=object), (len(part.columns), -1)).T, columns=list(texts)))
            yield pd.concat(parts) if parts else pd.DataFrame(columns=list(texts), dtype=object)

    schema = ", ".join(f"`{n}` string" for n in texts)
    packed = rows.select(*keep, F.pandas_udf(printed, schema)(F.struct(*columns)).alias("prints"))
    return packed.select(*keep, *[F.col("prints")[n].alias(n) for n in texts])


BANDS = 18
BAND_STEPS = 8
BLOCK_PRINTS = 2048
LEVELS = [8, 16, 32, HEAD] + [HEAD + PER_DOUBLING * d for d in range(1, DOUBLINGS + 1)]  # samples at which a level begins
_random = np.random.default_rng(40_009)
# Per level the sampled steps of each band, drawn by the share of the text that they stand for.
BAND_POSITIONS = [_random.choice(n, (BANDS, BAND_STEPS), p=WEIGHTS[:n] / REACH[n]) for n in LEVELS]


def _bands(fingerprint: str, least: float = LIKENESS) -> list[int]:
    """Hashes of the bands of a fingerprint at its level, and at the one below if a text so like it can be that short."""
    symbols = np.frombuffer(fingerprint.encode(), dtype=np.uint8)
    level = int(np.searchsorted(LEVELS, len(symbols), side="right")) - 1
    if level < 0:
        return [xxhash.xxh64_intdigest(fingerprint) - 2**63]
    levels = [level]
    if level and least * REACH[len(symbols)] < REACH[LEVELS[level]]:
        levels.append(level - 1)
    found = {xxhash.xxh64_intdigest(part.tobytes(), seed=n * BANDS + band) for n in levels for band, part in enumerate(symbols[BAND_POSITIONS[n]])}
    return [h - 2**63 for h in found]


def _like(pairs: DataFrame, prints: DataFrame, least: float) -> DataFrame:
    """The pairs ``a, b`` of different nodes, given as two columns, whose fingerprints are at least so like each other."""
    first, second = pairs.columns
    pairs = pairs.where(F.col(first) != F.col(second)).select(F.least(first, second).alias("a"), F.greatest(first, second).alias("b")).distinct()
    print_of = lambda node: prints.select(F.col("node").alias(node), F.col("fingerprint").alias(f"print of {node}"))
    both = pairs.join(print_of("a"), "a").join(print_of("b"), "b")
    return both.where(likeness("print of a", "print of b") >= least).select("a", "b")


def _closest(block: pd.DataFrame, least: float) -> pd.DataFrame:
    """One link per member of a block that is like an outsider there or, as an outsider, like a member.

    The links lead to the smallest node reached, so they connect what all like pairs of the block connect.
    """
    outside, inside = (block[block["outsider"] == flag] for flag in (True, False))
    size = max(map(len, block["fingerprint"]))
    grid = lambda rows: np.array([p.ljust(size, "\0") for p in rows["fingerprint"]], dtype=f"S{size}").view(np.uint8).reshape(-1, size)
    if not size or outside.empty or inside.empty:
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    held, lengths = grid(inside), inside["fingerprint"].str.len().to_numpy()
    like = np.zeros((len(outside), len(inside)), dtype=bool)
    for i, own in enumerate(grid(outside)):
        steps = int((own > 0).sum())
        wanted = least * REACH[np.maximum(lengths, steps)]
        # The last samples stand for most of a text, so they alone rule out nearly all unlike pairs.
        tail = max(0, steps - 2 * PER_DOUBLING)
        possible = REACH[tail] + (held[:, tail:steps] == own[tail:steps]) @ WEIGHTS[tail:steps]
        left = np.flatnonzero(possible >= wanted)
        like[i, left] = (held[left, :steps] == own[:steps]) @ WEIGHTS[:steps] >= wanted[left]
    near, far, none = outside["node"].to_numpy(), inside["node"].to_numpy(), np.iinfo(np.int64).max
    ids = np.concatenate([near, far])
    while True:
        far = np.minimum(far, np.where(like, near[:, None], none).min(axis=0))
        closer = np.minimum(near, np.where(like, far, none).min(axis=1))
        if np.array_equal(closer, near):
            break
        near = closer
    found = pd.DataFrame({"a": ids, "b": np.concatenate([near, far])})
    return found[found["a"] != found["b"]]


def _outsider_links(placed: DataFrame, outside: DataFrame, prints: DataFrame, least: float) -> DataFrame:
    """Links ``a, b`` between each bucket's outsiders and all of its members, compared in blocks of bounded size."""
    parts = lambda rows, name: rows.groupBy("band").agg(F.ceil(F.count("*") / BLOCK_PRINTS).cast("int").alias(name))
    counts = parts(placed, "inner").join(parts(outside, "outer"), "band")
    part = lambda count: F.pmod(F.xxhash64("node"), count).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    members = placed.join(counts, "band").select("band", "node", part("inner").alias("in"), every("outer").alias("out"), F.lit(False).alias("outsider"))
    asking = outside.join(counts, "band").select("band", "node", every("inner").alias("in"), part("outer").alias("out"), F.lit(True).alias("outsider"))
    both = members.unionByName(asking).join(prints.select("node", "fingerprint"), "node")
    return both.groupBy("band", "in", "out").applyInPandas(lambda block: _closest(block, least), "a long, b long").distinct()


def near_copy_classes(prints: DataFrame, least: float = LIKENESS) -> DataFrame:
    """``prints`` (``id``, ``fingerprint`` and others) with ``class_id``, the smallest ``id`` of the texts that are alike.

    Texts are of one class if links of at least this likeness connect them.  Candidates
    are texts that agree on a whole band.  In each bucket all members are compared with
    its first one, and those outside the bucket's most common class then with all others
    there, so neither a bucket of any size nor an outsider in it costs a link.

    A pair of likeness 0.8 shares one of the 18 bands with a chance of about 0.96, a
    more similar one more surely; texts of under 8 steps are of one class only if they
    are equal.  Null fingerprints have no class, null ids never name one that has
    another id, and repeated rows stay.
    """
    bands = F.pandas_udf(lambda column: column.map(lambda f: _bands(f, least)), "array<long>")
    named = prints.withColumn("node", F.xxhash64("fingerprint"))
    known = named.where("fingerprint is not null")
    keys = known.select("node", F.explode(bands("fingerprint")).alias("band"))
    shared = keys.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first != last")
    shared = stored(shared.select("band", "first"), "shared-bands")
    members = stored(possibly_in(keys, "band", shared.select("band")).distinct().join(shared, "band"), "buckets")
    held = possibly_in(known.select("node", "fingerprint"), "node", members.select("node").distinct())
    held = stored(held.dropDuplicates(["node"]), "bucket-prints")
    links = stored(_like(members.select("node", "first"), held, least), "like-pairs")
    groups = components(links).withColumnRenamed("component", "own")

    placed = members.select("band", "node").join(groups, "node", "left").withColumn("own", F.coalesce("own", "node"))
    placed = stored(placed, "bucket-groups")
    common = placed.groupBy("band", "own").agg(F.count("*").alias("n")).groupBy("band").agg(F.max_by("own", F.struct("n", "own")).alias("home"))
    outside = stored(placed.join(common, "band").where("own != home").select("band", "node"), "outsiders")
    more = stored(_outsider_links(placed.select("band", "node"), outside, held, least), "like-pairs")
    if not more.isEmpty():
        groups = components(links.union(more)).withColumnRenamed("component", "own")

    first_ids = known.groupBy("node").agg(F.min("id").alias("first_id")).join(groups, "node", "left").withColumn("own", F.coalesce("own", "node"))
    names = first_ids.join(first_ids.groupBy("own").agg(F.min("first_id").alias("class_id")), "own").select("node", "class_id")
    class_id = F.when(F.col("fingerprint").isNotNull(), F.col("class_id")).alias("class_id")
    return named.join(names, "node", "left").select(*[named[f"`{c}`"] for c in prints.columns], class_id)
