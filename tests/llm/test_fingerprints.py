"""Fingerprints: equal texts, edits against strangers, and near copies found by bands."""

from __future__ import annotations

import numpy as np

from supplyscope.llm import fingerprints
from tests.llm.texts import documents, prose


def _edited(text: str, at: int) -> str:
    return text[:at] + "xyz" + text[at + 1 :]


def test_likeness_follows_the_edits():
    texts = [prose(i, 200) for i in range(40)]
    prints = fingerprints.walk(texts)
    assert prints == [fingerprints.walk([t])[0] for t in texts] and fingerprints.walk(["", "é𝄞"])[0] == ""
    like = fingerprints._likeness
    late = [like(p, q) for p, q in zip(prints, fingerprints.walk([_edited(t, 900) for t in texts]))]
    half = [like(p, q) for p, q in zip(prints, fingerprints.walk([t[: len(t) // 2] + u[: len(u) // 2] for t, u in zip(texts, texts[1:] + texts[:1])]))]
    strangers = [like(p, q) for p, q in zip(prints, prints[1:])]
    assert np.median(late) > 0.8 > np.median(half) > 0.4 > max(strangers)


def test_columns(spark):
    texts = [prose(i, 300) for i in range(12)]
    docs = documents(spark, texts + [_edited(t, len(t) - 40) for t in texts] + [texts[0], None, ""])
    prints = fingerprints.with_fingerprints(docs, {"fingerprint": "text", "again": "text"}, ["doc_id", "score"])
    rows = {r.doc_id: r for r in prints.collect()}
    assert prints.columns == ["doc_id", "score", "fingerprint", "again"]
    assert all(r.fingerprint == r.again for r in rows.values())
    assert rows[24].fingerprint == rows[0].fingerprint and rows[25].fingerprint == rows[26].fingerprint == ""


def test_classes_are_those_of_all_pairs(spark, monkeypatch):
    """Texts of many lengths with few edits, a large group of near copies, and odd rows, against comparing every pair."""
    monkeypatch.setattr(fingerprints, "BLOCK_PRINTS", 16)
    texts = [prose(i, n) for i, n in enumerate([3, 9, 30, 70, 150, 151, 400, 900] * 6)]
    texts += [_edited(t, len(t) - 5) for t in texts] + [_edited(t, len(t) * 2 // 3) for t in texts]
    texts += [_edited(prose(0, 300), 1000 + 11 * i) for i in range(60)] + [texts[0], None, "", "ab"]
    rows = [(i, p, "own") for i, p in enumerate(fingerprints.walk([t or "" for t in texts]))]
    rows += [rows[5], (None, rows[6][1], "own"), (1000, None, None)]
    prints = spark.createDataFrame(rows, "id long, fingerprint string, node string")
    found = fingerprints.near_copy_classes(prints)
    assert found.columns == ["id", "fingerprint", "node", "class_id"] and found.count() == len(rows)
    class_of = {r["id"]: r["class_id"] for r in found.collect() if r["id"] is not None}
    assert class_of.pop(1000) is None

    parent = {i: i for i in class_of}
    links = [(i, j) for i, p, _ in rows[: len(texts)] for j, q, _ in rows[:i] if fingerprints._likeness(p, q) >= 0.8]
    for _ in range(len(texts)):
        before = dict(parent)
        for i, j in links:
            parent[i] = parent[j] = min(parent[i], parent[j])
        if parent == before:
            break
    assert len(links) > 1000
    assert sum(class_of[i] == parent[i] for i in parent) >= 0.98 * len(parent)
    assert all(class_of[i] >= parent[i] for i in parent)
    assert fingerprints.near_copy_classes(prints.limit(0)).count() == 0
