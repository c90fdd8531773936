"""Fill-in-the-middle texts against a version that walks over the lines."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from supplyscope.llm.fill_in_middle import document_middles, fill_in_middle, restored
from tests.llm.texts import documents, prose
from tests.support import dataset_dir


def _expected(doc_id: int, text: str) -> tuple:
    """The form, the number of lines, the lengths of prefix and middle, and the new text."""
    lines, rest = [], text
    while rest:
        cut = rest.find("\n") + 1 or len(rest)
        lines, rest = [*lines, rest[:cut]], rest[cut:]
    h = [int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return "plain", len(lines), None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < 50:
        return "spm", len(lines), len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", len(lines), len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_every_text_is_cut_as_a_walk_over_its_lines_does(spark):
    odd = [None, "", "\n", "\n\n\n", "no line end", "ends\n", "a\r\nb c\n", "😀\nÿ\n", "holds <M>\nit", "almost <P\n>", "<", "x\n" * 30_000]
    texts = odd + [prose(i, 20).replace(" ", "\n" if i % 2 else " \n ") for i in range(40)] + ["same\ntext\n"] * 3
    found = fill_in_middle(documents(spark, texts)).withColumn("back", restored()).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.doc_id] or ""
        assert (row.form, row.n_units, row.prefix_chars, row.middle_chars, row.output) == _expected(row.doc_id, text)
        assert row.back == text
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_share_units_and_marks_are_the_callers(spark):
    docs = documents(spark, [prose(i) for i in range(300)]).unionByName(documents(spark, [prose(0)]))
    words = fill_in_middle(docs, ("doc_id", "source"), unit=r"\S*+\s|\S++", share=40, suffix_first=0, marks=("[a]", "[b]", "[c]"))
    found = words.withColumn("back", restored(marks=("[a]", "[b]", "[c]"))).join(docs.select("doc_id", "text"), "doc_id")
    assert found.where("back != text").count() == 0
    forms = dict(found.groupBy("form").count().collect())
    assert set(forms) == {"plain", "psm"} and 0.3 < forms["psm"] / sum(forms.values()) < 0.5
    assert fill_in_middle(docs.where("false")).count() == 0
    nobody = docs.limit(1).withColumn("doc_id", F.lit(None).cast("long"))
    assert fill_in_middle(nobody).count() == 1
    with pytest.raises(ValueError):
        fill_in_middle(docs, marks=("<P>", "<S>", ">x"))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_all_documents_are_restored(spark, name):
    found = document_middles(spark, dataset_dir(name))
    assert found.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{dataset_dir(name)}/documents.parquet").collect()}
    rows = found.collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for row in rows:
        form, n, prefix, middle, output = _expected(row.doc_id, texts[row.doc_id])
        assert (row.form, row.n, row.prefix_chars, row.middle_chars) == (form, n, prefix, middle)
        assert row.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert row.restored_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
