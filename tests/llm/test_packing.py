"""Packing: every token in exactly one piece, no padding, ids as the tokenizer gives them."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from supplyscope.llm import packing
from tests.llm.texts import documents, prose

TEXTS = [prose(i, 40 * (i % 9 + 1)) for i in range(60)] + [
    "", None, "Ærø  naïve\tΣΑΣ\x1c x.,y it's 1234 <|endoftext|>x á 日本", "A. a, ...\n\n b", prose(7, 6000),
]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@given(st.lists(st.integers(1, 7000), max_size=40))
def test_windows_are_full_and_hold_everything(lengths):
    packer = packing.Packer()
    windows = [w for i, n in enumerate(lengths) for w in packer.add(i, n)] + list(packer.windows())
    pieces = defaultdict(list)
    for size, parts in windows:
        assert size == sum(p[0] for p in parts) <= 2048 and size & (size - 1) == 0
        for tokens, document, start in parts:
            pieces[document].append((start, tokens))
    for i, n in enumerate(lengths):
        at = 0
        for start, tokens in sorted(pieces[i]):
            assert start == at
            at += tokens
        assert at == n


def test_pieces_round_trip(spark, tokenizer_path):
    from tokenizers import Tokenizer

    rows = packing.pack(documents(spark, TEXTS).repartition(2), tokenizer_path).collect()
    encoded = Tokenizer.from_file(tokenizer_path).encode_batch([t or "" for t in TEXTS], add_special_tokens=False)
    ids = [np.array([*e.ids, 1], dtype="<u4") for e in encoded]
    seen, sequences = defaultdict(int), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == seen[r.doc_id] and r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        seen[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length, r.context_size))
    assert {i: len(x) for i, x in enumerate(ids)} == seen
    for parts in sequences.values():
        at = 0
        for offset, length, size in sorted(parts):
            assert offset == at
            at += length
        assert at == size
    assert packing.pack(documents(spark, []), tokenizer_path).count() == 0


def test_a_task_holds_few_documents_at_a_time(monkeypatch, tokenizer_path):
    """Sequences come out after about two million tokens, however many documents a task reads."""
    monkeypatch.setattr(packing, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    read = []

    def batches():
        for i in range(50):
            read.append(i)
            yield pa.RecordBatch.from_pydict({"doc_id": [i], "text": ["word " * 100_000]})

    first = next(packing._pack_task(batches(), tokenizer_path, packing.CONTEXT_SIZES))
    assert len(read) <= 25 and sum(first.column("length").to_pylist()) == len(read) * 100_001
