"""Packing of tokenized documents into sequences of several context sizes.

A document longer than the largest context gives off whole windows; what is left
of it is routed to the smallest context size it fits.  Tiers are packed from the
longest down: a window is opened by the longest waiting document of its tier, its
gap is filled with whole documents from shorter tiers, and the last few tokens of
the gap with the front of one more, whose rest waits on.  Every window is then
exactly full.  Only the end of a task's input can leave a window open; it is cut
into sequences whose lengths are powers of two, so nothing is padded.

Each task packs the documents it reads, a bounded pool at a time, so packing needs
no shuffle and no step sees more than one pool.  Sequences of one tier are dealt
evenly into step groups of about the same number of tokens.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from supplyscope.llm.common import read_table, text_or_empty

CONTEXT_SIZES = (256, 512, 1024, 2048)
END_OF_DOCUMENT = 1
ID_BYTES = 4
POOL_TOKENS = 2_000_000
TEXTS_AT_ONCE = 500
STEP_TOKENS = 64 * 2048
CACHED_WORDS = 600_000

PIECES = (
    "doc_id {id}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
    "context_size int, step_group long"
)
COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "context_size", "step_group"]
TYPES = [pa.int32() if column == "context_size" else pa.int64() for column in COLUMNS[1:]]


class WordTokenizer:
    """Token ids of whole texts, through a cache of the ids of space-separated words.

    It holds for tokenizers that lower-case texts, split them into runs of letters
    and runs of signs, and let no token span a space.  A run of plain letters is
    then coded by the vocabulary alone, without normalizing and splitting it first.
    Ids are little-endian unsigned 32-bit integers.
    """

    def __init__(self, path: str, cached_words: int = CACHED_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._bytes = [i.to_bytes(ID_BYTES, "little") for i in range(self._tokenizer.get_vocab_size())]
        self._cached_words = cached_words
        self._cache: dict[str, bytes] = {}

    def _signs(self, signs: str) -> bytes:
        if signs not in self._cache:
            self._learn([signs])
        return self._cache[signs]

    def _learn(self, words: Sequence[str]) -> None:
        """Put the ids of new words into the cache."""
        code, run, others = self._bytes, self._tokenizer.model.tokenize, []
        for word in words:
            letters = word.rstrip(".,")
            if letters.isalpha() and letters.isascii():
                ids = b"".join([code[t.id] for t in run(letters.lower())])
                self._cache[word] = ids if letters == word else ids + self._signs(word[len(letters) :])
            else:
                others.append(word)
        for word, coded in zip(others, self._tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self._cache[word] = b"".join([code[i] for i in coded.ids])

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        split = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self._cache) > self._cached_words:
            self._cache = {}
        self._learn(list(set().union(*split).difference(self._cache)))
        return [b"".join(map(self._cache.__getitem__, words)) for words in split]


Item = tuple[int, int, int]  # tokens, document, first token


class Packer:
    """Fills windows from a pool of documents, given by number and token count."""

    def __init__(self, sizes: Sequence[int] = CONTEXT_SIZES):
        if any(s & (s - 1) for s in sizes) or list(sizes) != sorted(set(sizes)):
            raise ValueError("context sizes must be ascending powers of two")
        self.sizes = tuple(sizes)
        self.waiting: list[Item] = []  # ascending by token count

    def add(self, document: int, tokens: int) -> Iterator[tuple[int, list[Item]]]:
        """Let a document wait; its whole windows of the largest size are returned at once."""
        largest, start = self.sizes[-1], 0
        while tokens - start >= largest:
            yield largest, [(largest, document, start)]
            start += largest
        if tokens > start:
            self.waiting.append((tokens - start, document, start))

    def windows(self) -> Iterator[tuple[int, list[Item]]]:
        """Pack what waits into windows ``(size, pieces)``, each exactly full."""
        waiting = self.waiting = sorted(self.waiting)
        left = sum(w[0] for w in waiting)
        while waiting:
            size = next(s for s in self.sizes if s >= waiting[-1][0])
            while size > left:  # the last tokens of the pool: the largest power of two that they fill
                size //= 2
            pieces, gap = [], size
            while gap:
                fits = bisect.bisect_right(waiting, (gap, float("inf"), 0)) - 1
                if fits >= 0 and (not pieces or waiting[fits][0] == gap or len(pieces) < 8):
                    piece = waiting.pop(fits)
                else:
                    tokens, document, start = waiting.pop()
                    piece = (gap, document, start)
                    bisect.insort(waiting, (tokens - gap, document, start + gap))
                pieces.append(piece)
                gap -= piece[0]
            left -= size
            yield size, pieces


def _pack_task(batches: Iterator[pa.RecordBatch], tokenizer_path: str, sizes: Sequence[int]) -> Iterator[pa.RecordBatch]:
    tokenizer = WordTokenizer(tokenizer_path)
    end = END_OF_DOCUMENT.to_bytes(ID_BYTES, "little")
    first_id = TaskContext.get().partitionId() << 32
    sequences = groups = 0

    def packed(ids: list, coded: list[bytes]) -> pa.RecordBatch:
        nonlocal sequences, groups
        packer = Packer(sizes)
        windows = [w for n, c in enumerate(coded) for w in packer.add(n, len(c) // ID_BYTES)]
        windows.extend(packer.windows())
        windows.sort(key=lambda w: w[0])
        count = {s: 0 for s, _ in windows}
        for size, _ in windows:
            count[size] += 1
        rows, seen = [], dict.fromkeys(count, 0)
        base = {}
        for size, n in count.items():
            base[size] = (groups, max(1, round(n * size / STEP_TOKENS)))
            groups += base[size][1]
        for size, pieces in windows:
            group = first_id + base[size][0] + seen[size] * base[size][1] // count[size]
            seen[size] += 1
            offset = 0
            for tokens, n, start in pieces:
                crc = zlib.crc32(memoryview(coded[n])[start * ID_BYTES : (start + tokens) * ID_BYTES])
                rows.append((ids[n], start, tokens, crc, len(coded[n]) // ID_BYTES, first_id + sequences, offset, size, group))
                offset += tokens
            sequences += 1
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [id_type, *TYPES])], COLUMNS)

    ids, coded, tokens = [], [], 0
    for batch in batches:
        id_type = batch.schema.field("doc_id").type
        for at in range(0, len(batch), TEXTS_AT_ONCE):
            # Only a few texts at a time become Python strings; a batch can hold many megabytes.
            some = batch.slice(at, TEXTS_AT_ONCE)
            part = [c + end for c in tokenizer.encode(some.column("text").to_pylist())]
            ids += some.column("doc_id").to_pylist()
            coded += part
            tokens += sum(map(len, part)) // ID_BYTES
            if tokens >= POOL_TOKENS:
                yield packed(ids, coded)
                ids, coded, tokens = [], [], 0
    if coded:
        yield packed(ids, coded)


def pack(docs: DataFrame, tokenizer_path: str, sizes: Sequence[int] = CONTEXT_SIZES) -> DataFrame:
    """The pieces of ``docs`` (``doc_id``, ``text``) in their sequences.

    A null text counts as empty: one piece with the end-of-document id.  Rows
    with equal or null ``doc_id`` are packed like any others, each on its own.
    Further columns are not read.  An empty ``docs`` gives no pieces.  All
    sequences are as long as their ``context_size``.
    """
    Packer(sizes)
    rows = docs.select("doc_id", text_or_empty().alias("text"))
    schema = PIECES.format(id=docs.schema["doc_id"].dataType.simpleString())
    return rows.mapInArrow(lambda batches: _pack_task(batches, tokenizer_path, sizes), schema)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of at most 2048 tokens.

    The tokenizer file ``word_bpe_49k.json`` is read from the folder that the
    environment variable ``TOKENIZER_DIR`` names, which every executor must see.
    """
    return pack(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
