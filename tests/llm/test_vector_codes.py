"""Vector codes against k-means in Python's own whole numbers."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from supplyscope.llm import vector_codes
from tests.support import dataset_dir

SCHEMA = "id long, vector array<float>, label int, code string"


def _brute(vectors: dict[int, list[float]], parts: int, entries: int, rounds: int = 2):
    """Codes, errors and codebooks of vectors of usable components."""
    whole = {i: [math.floor(256 * x) for x in v] for i, v in sorted(vectors.items())}
    size = len(next(iter(whole.values()))) // parts
    cut = {i: [tuple(v[p * size : (p + 1) * size]) for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in list(cut)[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, book: min(range(len(book)), key=lambda e: (far(part, book[e]), e))
    for _ in range(rounds):
        for p, book in enumerate(books):
            of = defaultdict(list)
            for i in cut:
                of[nearest(cut[i][p], book)].append(cut[i][p])
            books[p] = [tuple(sum(c) // len(c) for c in zip(*of[e])) if e in of else book[e] for e in range(len(book))]
    codes = {i: [nearest(c[p], books[p]) for p in range(parts)] for i, c in cut.items()}
    errors = {i: sum(far(cut[i][p], books[p][e]) for p, e in enumerate(codes[i])) for i in cut}
    return {i: bytes(c).hex() for i, c in codes.items()}, errors, ",".join(str(x) for b in books for e in b for x in e)


def test_products_are_exact_for_large_numbers():
    random = np.random.default_rng(1)
    for bits, columns in ((3, 1), (20, 7), (29, 64), (30, 5)):
        a, b = (random.integers(-(1 << bits), 1 << bits, (n, columns)) for n in (9, 6))
        exact = [[sum(int(x) * int(y) for x, y in zip(r, s)) for s in b] for r in a]
        assert vector_codes.exact_products(a, b).tolist() == exact


def test_codes_equal_brute_force_and_odd_vectors_take_no_part(spark):
    random = np.random.default_rng(2)
    data = (random.standard_normal((90, 8)) * 3).astype(np.float32)
    data[40:60] = data[5]  # repeated vectors, which tie
    data[70] = 1e6  # needs several limbs
    vectors = {10 * i: v.tolist() for i, v in enumerate(data)}
    odd = [None, [], [1.0, 2.0], [0.5] * 7 + [None], [0.5] * 7 + [float("nan")], [float("-inf")] * 8, [1e30] * 8]
    rows = [(i, v, i % 3 or None, "own") for i, v in vectors.items()] + [(i - 99, v, 1, "own") for i, v in enumerate(odd)]
    usable = vector_codes.usable(spark.createDataFrame(rows, SCHEMA).repartition(5))
    books = vector_codes.fit_codebooks(usable, parts=4, entries=12)
    codes, errors, text = _brute(vectors, 4, 12)
    found = vector_codes.coded(usable, books, keep=("id", "label")).collect()
    assert {r.id: r.code for r in found} == codes and {r.id: r.error for r in found} == errors
    assert vector_codes.digest(books) == hashlib.sha256(text.encode()).hexdigest()
    nothing = vector_codes.usable(spark.createDataFrame(rows[-7:-6], SCHEMA))
    assert nothing.count() == 0 and vector_codes.fit_codebooks(nothing) == []


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_all_embeddings_are_coded(spark, name):
    found = vector_codes.embedding_codes(spark, dataset_dir(name))
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    rows = spark.read.parquet(f"{dataset_dir(name)}/embeddings.parquet").collect()
    kept = {r.vec_id: r for r in rows if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)}
    codes, errors, text = _brute({i: r.embedding for i, r in kept.items()}, 16, 64)
    of_label = defaultdict(int)
    for i, error in errors.items():
        of_label[kept[i].label] += error
    digest = hashlib.sha256(text.encode()).hexdigest()
    expected = {(i, codes[i], errors[i], of_label[kept[i].label], digest) for i in kept}
    assert {tuple(r) for r in found.collect()} == expected
