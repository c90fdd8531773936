"""SimHash groups against fingerprints by definition and a comparison of all pairs."""

from __future__ import annotations

import re
import string

import numpy as np
import pytest
import xxhash

from supplyscope.llm import simhash
from tests.llm.texts import documents, prose
from tests.support import dataset_dir


def _fingerprint(text: str) -> int:
    lower = text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    words = re.findall("[^\x20\x09-\x0d]+", lower)
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def _named(ids, links) -> dict[int, int]:
    """The smallest id that links lead to, for each id."""
    group = {i: i for i in ids}
    while any(group[a] != group[b] for a, b in links):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def _groups(prints: dict[int, int], most: int) -> dict[int, int]:
    """The groups that comparing all pairs of fingerprints gives."""
    ids = list(prints)
    return _named(ids, [(a, b) for n, a in enumerate(ids) for b in ids[n + 1 :] if (prints[a] ^ prints[b]).bit_count() <= most])


def _close(seed: int, centres: int, copies: int, flips: int) -> np.ndarray:
    """Made-up fingerprints: random ones, each with copies in which up to so many bits differ."""
    random = np.random.default_rng(seed)
    found = random.integers(0, 2**64, centres, dtype=np.uint64).repeat(copies)
    for _ in range(flips):
        found ^= np.uint64(1) << random.integers(0, 64, len(found), dtype=np.uint64)
    return np.unique(found)


@pytest.mark.parametrize("centres, copies, flips", [(600, 1, 0), (40, 15, 3), (3, 200, 4), (1, 500, 2)])
def test_small_shards_miss_no_link(spark, centres, copies, flips):
    prints = _close(centres, centres, copies, flips)
    rows = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint long")
    for most in (4, 7):
        links = [(a % 2**64, b % 2**64) for a, b in simhash.near_fingerprints(rows, most, shard_rows=20).collect()]
        assert _named(prints.tolist(), links) == _groups({p: p for p in prints.tolist()}, most)


def test_trees_part_fingerprints_and_keep_close_ones_together():
    prints = _close(9, 1500, 2, 1)
    mask = sum(1 << b for b in range(0, 64, 3))
    tree = simhash.VantageTree(prints, len(prints), mask, radius=1, shard_rows=100)
    shards = [set(prints[at].tolist()) for _, at in tree.shards(prints)]
    assert len(shards) > 10 and max(map(len, shards)) < len(prints) / 4
    close = [(a, b) for i, a in enumerate(prints.tolist()) for b in prints[i + 1 :].tolist() if ((a ^ b) & mask).bit_count() <= 1]
    assert close and all(any(a in s and b in s for s in shards) for a, b in close)


def test_groups_of_odd_and_repeated_texts(spark):
    odd = [None, "", " \n", "one", "ONE", "one two three", "É é", "a b c d e", "long " * 70_000]
    texts = odd + [prose(i, 300) for i in range(30)] + [prose(i, 300) + " end" for i in range(0, 30, 3)] + [prose(1, 300)] * 5
    found = simhash.near_copies(documents(spark, texts)).collect()
    prints = {i: _fingerprint(t or "") for i, t in enumerate(texts)}
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == _groups(prints, 4)
    assert simhash.near_copies(documents(spark, texts).where("false")).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_all_documents_have_their_group(spark, name):
    found = simhash.document_near_copies(spark, dataset_dir(name))
    assert found.columns == ["doc_id", "fingerprint", "component_id"]
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{dataset_dir(name)}/documents.parquet").collect()}
    prints = {i: _fingerprint(t) for i, t in texts.items()}
    group = _groups(prints, 4)
    assert {tuple(r) for r in found.collect()} == {(i, f"{prints[i]:016x}", group[i]) for i in texts}
