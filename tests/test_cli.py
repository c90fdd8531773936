"""The command line: listing jobs, running one to Parquet, explaining one."""

from __future__ import annotations

import os

import pytest

from supplyscope import jobs
from supplyscope.__main__ import job_names, main
from tests.support import dataset_dir


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    printed = capsys.readouterr().out.split()
    assert printed == job_names()
    assert "shipping_priority" in printed and "streaming_order_revenue" in printed


def test_runs_a_job_to_parquet(spark, scratch_dir):
    out = os.path.join(scratch_dir, "geo")
    assert main(["run", "customer_geography", dataset_dir("sf0.001"), "--output", out]) == 0
    stored = spark.read.parquet(out)
    assert stored.columns == ["customer_name", "nation", "region"] and stored.count() > 0


def test_explains_without_running(capsys):
    assert main(["explain", "top_part_revenue", dataset_dir("sf0.001")]) == 0
    assert "Physical Plan" in capsys.readouterr().out


def test_parameters_reach_the_report(spark, scratch_dir):
    out = os.path.join(scratch_dir, "volume")
    given = ["region=EASTHOLD", "start=1995-01-01"]
    assert main(["run", "local_supplier_volume", dataset_dir("sf0.01"), *given, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert jobs.parameter_values("supplier_coverage", {"sizes": "1,2"}) == {"sizes": (1, 2)}
    assert jobs.parameter_values("min_cost_supplier", {"size": "none", "limit": "3"}) == {"size": None, "limit": 3}
    for bad in ("colour=red", "region"):
        with pytest.raises(SystemExit):
            main(["run", "local_supplier_volume", dataset_dir("sf0.01"), bad])


def test_requests_are_given_as_json(spark, scratch_dir):
    out = os.path.join(scratch_dir, "requests")
    wanted = '[["customer_geography", {}], ["supplier_coverage", {"sizes": "1,2"}]]'
    assert main(["run", "report_requests", dataset_dir("sf0.001"), f"requests={wanted}", "--output", out]) == 0
    assert spark.read.parquet(out).count() == 2
    with pytest.raises(SystemExit):
        main(["run", "report_requests", dataset_dir("sf0.001"), 'requests=[["no such report", {}]]'])
