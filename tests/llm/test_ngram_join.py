"""The n-gram join against comparing all pairs."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from supplyscope.llm import ngram_join
from supplyscope.llm.common import possibly_in
from supplyscope.llm.components import components
from tests.llm.texts import documents, prose


def _brute(texts: dict[int, str]) -> tuple[dict[int, int], Counter]:
    grams = ngram_join.Grams()
    sets = {i: frozenset(grams.of(t or "").tolist()) for i, t in texts.items()}
    root, links = {i: i for i in sets}, Counter()
    for i in sets:
        for j in sets:
            shared = len(sets[i] & sets[j]) if i < j else 0
            if shared and shared >= 0.8 * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                a, b = sorted((root[i], root[j]))
                root = {k: a if r == b else r for k, r in root.items()}
    return root, links


def _near(text: str, seed: int, edits: int) -> str:
    words, pick = text.split(), random.Random(seed)
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"new{seed}"
    return " ".join(words)


@pytest.mark.parametrize("block_sets", [256, 2])
def test_classes_equal_brute_force(spark, monkeypatch, block_sets):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", block_sets)
    base = [prose(i, 120) for i in range(12)]
    texts = base + [_near(b, n, 1 + n % 6) for n, b in enumerate(base * 4)] + base[:3]
    texts += ["two words", "Two, words!", "two", None, "", "###", "###", " ".join(base[:6])]
    docs = documents(spark, texts)
    found = ngram_join.similar_texts(docs.union(docs.where("doc_id = 1")))
    rows = found.collect()
    classes, links = _brute(dict(enumerate(texts)))
    assert found.columns == ["doc_id", "class_id", "n_links"] and len(rows) == len(texts) + 1
    assert {r.doc_id: r.class_id for r in rows} == classes
    assert all(r.n_links == links[r.doc_id] for r in rows if classes[r.doc_id] != classes[1])
    kept = ngram_join.first_of_class(docs.union(docs), found)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(classes.values()))
    assert ngram_join.similar_texts(docs.limit(0)).count() == 0


def test_links_of_a_large_class_are_exact(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 40)
    monkeypatch.setattr(ngram_join, "BLOCK_COLUMNS", 100)
    base = prose(1, 150)
    texts = [_near(base, n, 1 + n % 5) for n in range(150)] + [base] * 3
    classes, links = _brute(dict(enumerate(texts)))
    rows = ngram_join.similar_texts(documents(spark, texts)).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in rows} == {i: (classes[i], links[i]) for i in classes}


def test_families_that_meet_in_buckets_lose_no_link(spark):
    """Copies of texts that are alike but not similar enough share bands, whichever of them comes first there."""
    words = prose(5, 200).split()
    families = [" ".join(words[:cut] + prose(cut, 200).split()[: 200 - cut]) for cut in (200, 178, 160, 40)]
    texts = [_near(family, n, n % 3) for n in range(12) for family in families]
    classes, links = _brute(dict(enumerate(texts)))
    rows = ngram_join.similar_texts(documents(spark, texts)).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in rows} == {i: (classes[i], links[i]) for i in classes}


def test_outsiders_of_a_bucket_link_groups_without_a_row_per_pair(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_SKETCHES", 32)
    pick = random.Random(3)
    # In bucket 0 all sets look alike, in bucket 1 few do; the last set is alone in bucket 2.
    traits = {n: (100, [0, -1]) if n < 200 else (pick.choice([50, 70]), [pick.choice([0, -1, 2**40 - 1]), -n]) for n in range(301)}
    placed = [(n // 200 if n < 300 else 2, n, n - n % 100 if n < 100 else n - n % 3) for n in range(301)]
    in_group = spark.createDataFrame(placed, "band long, set_id long, own long")
    sets = spark.createDataFrame([(n, *t) for n, t in traits.items()], "set_id long, size int, sketch array<long>")
    links = [(r.a, r.b) for r in ngram_join._outsider_links(in_group, sets, 0.8).collect()]

    def alike(x: int, y: int) -> bool:
        (size, sketch), (other, others) = traits[x], traits[y]
        bits = sum(((a ^ b) % 2**64).bit_count() for a, b in zip(sketch, others))
        return min(size, other) >= 0.8 * max(size, other) and bits <= 29

    pairs = [(g, h) for band, x, g in placed for other, y, h in placed if band == other and g < h and alike(x, y)]
    connected = lambda rows: {r.node: r.component for r in components(spark.createDataFrame(rows, "a long, b long")).collect()}
    assert len(pairs) > 10_000 and len(links) < 1000
    assert connected(links) == connected(pairs)


def test_wanted_keys_are_never_filtered_out(spark):
    rows = spark.range(50_000)
    wanted = rows.where("id % 97 = 3")
    kept = possibly_in(rows, "id", wanted)
    assert kept.columns == ["id"] and kept.join(wanted, "id").count() == wanted.count() and kept.count() < 10_000
    assert possibly_in(rows, "id", wanted.limit(0)).count() == 0


def test_bands_reach_the_recall():
    bands, rows = ngram_join.band_shape(0.8, 0.999, 140)
    assert bands * rows <= 140 and 1 - (1 - 0.8**rows) ** bands >= 0.999


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(1, 20)] + [(7, 7), (200, 201), (201, 200)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(31)} | {100 + i: 100 for i in range(20)} | {200: 200, 201: 200}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
