"""Loading, de-duplicated copies and the stored report suite."""

from __future__ import annotations

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from supplyscope import jobs
from supplyscope.plans import quality, suite
from supplyscope.sources.catalog import SchemaError, load_tables
from supplyscope.sources.schemas import TABLE_NAMES
from supplyscope.streaming import plain_sql as stream_sql
from tests.support import assert_same_rows, dataset_dir, run_sql


def _copy_tables(target: str, source: str = "sf0.001") -> str:
    os.makedirs(target, exist_ok=True)
    for name in TABLE_NAMES:
        shutil.copyfile(os.path.join(dataset_dir(source), f"{name}.parquet"), os.path.join(target, f"{name}.parquet"))
    return target


def test_load_counts_every_row(spark):
    _, counts = quality.load_order_tables(spark, dataset_dir("odd"), view_prefix="odd_")
    got = {r.table_name: r.row_count for r in counts.collect()}
    for name in TABLE_NAMES:
        assert got[name] == pq.ParquetFile(os.path.join(dataset_dir("odd"), f"{name}.parquet")).metadata.num_rows
    assert spark.table("odd_purchase_line").count() == got["purchase_line"]


def test_missing_column_names_table_and_column(spark, scratch_dir):
    root = _copy_tables(os.path.join(scratch_dir, "data"))
    path = os.path.join(root, "provider.parquet")
    pq.write_table(pq.read_table(path).drop(["s_phone"]), path)
    with pytest.raises(SchemaError) as err:
        quality.load_order_tables(spark, root, view_prefix=None)
    assert err.value.table == "provider" and err.value.column == "s_phone"


def test_unreadable_type_names_table_and_column(spark, scratch_dir):
    root = _copy_tables(os.path.join(scratch_dir, "data"))
    path = os.path.join(root, "purchase.parquet")
    table = pq.read_table(path)
    i = table.schema.get_field_index("o_orderdate")
    table = table.set_column(i, "o_orderdate", pc.cast(table["o_orderdate"], "string"))
    pq.write_table(table, path)
    with pytest.raises(SchemaError) as err:
        quality.load_order_tables(spark, root, view_prefix=None)
    assert (err.value.table, err.value.column) == ("purchase", "o_orderdate")


def test_extra_columns_are_ignored_and_types_normalised(spark, scratch_dir):
    root = _copy_tables(os.path.join(scratch_dir, "data"))
    path = os.path.join(root, "buyer.parquet")
    table = pq.read_table(path)
    i = table.schema.get_field_index("c_acctbal")
    table = table.set_column(i, "c_acctbal", pc.cast(table["c_acctbal"], "float64"))
    pq.write_table(table.append_column("c_extra", pc.cast(table["c_custkey"], "string")), path)
    t, _ = quality.load_order_tables(spark, root, view_prefix=None)
    assert "c_extra" not in t.buyer.columns
    assert t.buyer.schema["c_acctbal"].dataType.simpleString() == "decimal(15,2)"
    original = load_tables(spark, dataset_dir("sf0.001")).buyer
    assert t.buyer.exceptAll(original).count() == 0


def test_dedupe_writes_distinct_rows_and_reruns_the_same(spark, scratch_dir):
    t = load_tables(spark, dataset_dir("odd"))
    out = os.path.join(scratch_dir, "clean")
    first = {r.table_name: (r.rows_in, r.rows_out) for r in quality.dedupe_order_tables(t, out).collect()}
    profile = {r.table_name: r for r in quality.repeated_row_profile(t).collect()}
    for name in TABLE_NAMES:
        assert first[name] == (profile[name].row_count, profile[name].distinct_rows)
    snapshot = {name: spark.read.parquet(os.path.join(out, name)).collect() for name in TABLE_NAMES}
    second = {r.table_name: (r.rows_in, r.rows_out) for r in quality.dedupe_order_tables(t, out).collect()}
    assert first == second
    for name in TABLE_NAMES:
        again = spark.read.parquet(os.path.join(out, name))
        assert again.schema == t.table(name).schema
        assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, snapshot[name]), key=str)


def test_one_bad_file_of_many_is_found(spark, scratch_dir):
    root = _copy_tables(os.path.join(scratch_dir, "data"))
    good = pq.read_table(os.path.join(dataset_dir("sf0.001"), "buyer.parquet"))
    i = good.schema.get_field_index("c_acctbal")
    for case, bad in (
        ("lacks", good.drop(["c_acctbal"])),
        ("holds", good.set_column(i, "c_acctbal", pc.cast(good["c_acctbal"], "string"))),
    ):
        folder = os.path.join(scratch_dir, case)
        shutil.copytree(root, folder, copy_function=shutil.copyfile)
        os.rename(os.path.join(folder, "buyer.parquet"), os.path.join(folder, "part-0.parquet"))
        os.makedirs(os.path.join(folder, "buyer.parquet"))
        os.rename(os.path.join(folder, "part-0.parquet"), os.path.join(folder, "buyer.parquet", "part-0.parquet"))
        pq.write_table(bad, os.path.join(folder, "buyer.parquet", "part-1.parquet"))
        with pytest.raises(SchemaError) as err:
            quality.load_order_tables(spark, folder, view_prefix=None)
        assert (err.value.table, err.value.column) == ("buyer", "c_acctbal")


def test_a_rewritten_table_is_checked_again(spark, scratch_dir):
    root = _copy_tables(os.path.join(scratch_dir, "data"))
    assert load_tables(spark, root).buyer.count() > 0
    path = os.path.join(root, "buyer.parquet")
    pq.write_table(pq.read_table(path).drop(["c_phone"]), path)
    with pytest.raises(SchemaError):
        load_tables(spark, root).buyer


SOME = ("customer_geography", "key_frequency", "top_part_revenue", "local_supplier_volume")


def test_report_suite_goes_on_after_a_stop_and_starts_afresh_after_the_end(spark, scratch_dir):
    root = _copy_tables(os.path.join(scratch_dir, "data"))
    out = os.path.join(scratch_dir, "suite")
    reports = {n: suite.STANDARD_REPORTS[n] for n in SOME}
    runs = []

    def watched(name):
        def report(t):
            runs.append(name)
            return reports[name](t)

        return report

    def failing(tables):
        raise RuntimeError("stopped")

    stored = lambda chosen: {r.report_name: r.row_count for r in suite.report_suite(load_tables(spark, root), out, chosen, 1).collect()}
    with pytest.raises(RuntimeError):
        stored({**{n: watched(n) for n in SOME}, SOME[2]: failing})
    written = {n: os.path.getmtime(os.path.join(out, n, "_SUCCESS")) for n in SOME[:2]}
    counts = stored(reports)
    assert {n: os.path.getmtime(os.path.join(out, n, "_SUCCESS")) for n in SOME[:2]} == written
    assert counts == {n: r(load_tables(spark, root)).count() for n, r in reports.items()} and counts["local_supplier_volume"] == 0
    path = os.path.join(root, "buyer.parquet")
    pq.write_table(pq.read_table(path).slice(0, 5), path)
    assert stored(reports)["customer_geography"] <= 5 < counts["customer_geography"]


def test_requests_take_parameters_and_name_what_is_unknown(spark, scratch_dir):
    t = load_tables(spark, dataset_dir("sf0.01"))
    out = os.path.join(scratch_dir, "requests")
    requests = [("local_supplier_volume", {"region": "EASTHOLD"}), ("important_stock", {"nation": "nowhere"})]
    for _ in range(2):
        counts = {r.report_name: r.row_count for r in suite.run_requests(t, out, requests).collect()}
        assert counts["local_supplier_volume"] > 0 and counts["important_stock"] == 0
    for bad in [("no_report", {})], [("important_stock", {"colour": 1})], [("important_stock", {"t": t})], requests * 2:
        with pytest.raises(ValueError):
            suite.run_requests(t, out, bad)


def test_stream_jobs_go_on_where_they_stopped(spark, scratch_dir):
    """New files are read once, and every line is stored once, over two runs of the registered jobs."""
    root = _copy_tables(os.path.join(scratch_dir, "data"))
    lines = pq.read_table(os.path.join(root, "purchase_line.parquet"))
    folder = os.path.join(scratch_dir, "stream")
    shutil.copytree(root, folder, copy_function=shutil.copyfile, ignore=shutil.ignore_patterns("purchase_line.parquet"))
    os.makedirs(os.path.join(folder, "purchase_line.parquet"))
    write = lambda part, rows: pq.write_table(rows, os.path.join(folder, "purchase_line.parquet", f"part-{part}.parquet"))
    write(0, lines.slice(0, 2000))
    for job in (jobs.streaming_line_ingest, jobs.streaming_order_revenue, jobs.streaming_late_line_counts):
        job(spark, folder)
    before = jobs.streaming_line_ingest(spark, folder).inputFiles()
    write(1, lines.slice(1500))
    stored = jobs.streaming_line_ingest(spark, folder)
    assert set(before) < set(stored.inputFiles())
    distinct = load_tables(spark, root).purchase_line.dropDuplicates(["l_orderkey", "l_linenumber"])
    assert stored.count() == distinct.count() and stored.select("l_orderkey", "l_linenumber").distinct().count() == distinct.count()
    revenue = jobs.streaming_order_revenue(spark, folder).agg({"line_count": "sum"}).first()[0]
    assert revenue == distinct.count()
    late = jobs.streaming_late_line_counts(spark, folder)
    _, _, expected = run_sql("sf0.001", stream_sql("streaming_late_line_counts"))
    assert_same_rows(late.collect(), expected)
