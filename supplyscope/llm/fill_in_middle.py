"""Fill-in-the-middle training texts: a document's middle is moved behind its prefix and suffix.

A text is read as a row of units, lines by default.  One full match of the
repeated unit keeps the end of every repetition, so the number of units and both
places where the text is cut come from the same match.  The order of the parts is
told by marks: ``psm`` puts the prefix first, ``spm`` the suffix.  Where a document
is cut, and whether it is, follows from its id alone, so every run gives the same
texts however the rows are dealt out.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.llm.common import read_table, text_or_empty

LINES = r"[^\n]*+\n|[^\n]++"
MARKS = ("<P>", "<S>", "<M>")
MOVED = "form string, n_units long, prefix_chars long, middle_chars long, output string"


def _check_marks(marks: Sequence[str]) -> None:
    """Marks must be told apart whatever text stands beside them: none may hold another, or begin as one ends."""
    for i, a in enumerate(marks):
        for j, b in enumerate(marks):
            if not a or any(b.startswith(a[n:]) for n in range(1, len(a))) or (i != j and a in b):
                raise ValueError(f"the marks {marks} can overlap")


def _move(text: str, key: str, units: regex.Pattern, share: int, suffix_first: int, marks: Sequence[str]) -> tuple:
    ends = units.fullmatch(text).ends(1)
    digest = hashlib.sha256(key.encode()).hexdigest()
    one, other, whether, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or whether % 100 >= share or any(m in text for m in marks):
        return "plain", len(ends), None, None, text
    first, second = sorted((one % (len(ends) + 1), other % (len(ends) + 1)))
    start, end = (ends[n - 1] if n else 0 for n in (first, second))
    prefix, suffix, middle = marks[0] + text[:start], marks[1] + text[end:], marks[2] + text[start:end]
    if order % 100 < suffix_first:
        return "spm", len(ends), start, end - start, suffix + prefix + middle
    return "psm", len(ends), start, end - start, prefix + suffix + middle


def fill_in_middle(
    docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    unit: str = LINES,
    share: int = 100,
    suffix_first: int = 50,
    seed: int = 7,
    marks: Sequence[str] = MARKS,
) -> DataFrame:
    """The ``keep`` columns of ``docs`` (``doc_id``, ``text``) with the rearranged text as ``output``.

    ``share`` percent of the documents are rearranged, of which ``suffix_first``
    percent begin with the suffix.  ``unit`` is a pattern whose repetition matches any
    text.  ``form`` is ``psm``, ``spm`` or ``plain``; plain texts stay as they are.  Those
    are the ones not chosen, empty ones, and texts that hold a mark.  ``n_units`` is
    the text's number of units; ``prefix_chars`` and ``middle_chars`` count code points
    and are null for plain texts.

    A null text is the empty text, a null id counts as the empty one, and repeated
    rows give equal rows.  Columns outside ``keep`` are not carried along.
    """
    _check_marks(marks)
    pattern = f"({unit})*+"

    def moved(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        units = regex.compile(pattern)
        names = [field.split()[0] for field in MOVED.split(", ")]
        for texts, keys in batches:
            rows = [_move(t, k, units, share, suffix_first, marks) for t, k in zip(texts, keys)]
            found = pd.DataFrame(rows, columns=names)
            yield found.astype({"n_units": "int64", "prefix_chars": "Int64", "middle_chars": "Int64"})

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    parts = docs.select(*keep, F.pandas_udf(moved, MOVED)(text_or_empty(), key).alias("all parts"))
    return parts.select(*keep, "all parts.*")


def restored(output: str = "output", form: str = "form", marks: Sequence[str] = MARKS) -> Column:
    """The original text of a rearranged one, from the columns that hold it and its form."""
    parts = F.split(output, "|".join(re.escape(m) for m in marks), -1)
    text = F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
    return text.when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(F.col(output))


def document_middles(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut and arranged, with digests of the new text and of the text rebuilt from it."""
    moved = fill_in_middle(read_table(spark, folder, "documents"))
    digests = F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(), 256).alias("restored_sha256")
    return moved.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", *digests)
