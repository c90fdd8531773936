"""Job output folders: under the session's checkpoint folder, one per job and input."""

from __future__ import annotations

import os

import pytest

from supplyscope.sources import storage


def test_job_folders_are_fixed_below_the_configured_folder(spark):
    a = storage.job_dir(spark, "report_suite", "/data/one")
    assert a.startswith(spark.conf.get("spark.checkpoint.dir").rstrip("/") + "/supplyscope/report_suite/")
    assert a != storage.job_dir(spark, "report_suite", "/data/two")
    assert a == storage.job_dir(spark, "report_suite", "/data/one/")


def test_listing_numbered_entries(spark, scratch_dir):
    for n in (3, 10, 7):
        os.makedirs(os.path.join(scratch_dir, f"upto={n}"))
    os.makedirs(os.path.join(scratch_dir, "other"))
    assert sorted(storage.list_numbered(spark, scratch_dir, "upto=")) == [3, 7, 10]
    assert storage.list_numbered(spark, os.path.join(scratch_dir, "missing"), "upto=") == []


def test_replacing_writes_only_replace_own_folders(spark, scratch_dir):
    target = os.path.join(scratch_dir, "copy")
    df = spark.range(3)
    storage.write_parquet_replacing(df, target)
    storage.write_parquet_replacing(spark.range(5), target)
    assert spark.read.parquet(target).count() == 5
    foreign = os.path.join(scratch_dir, "kept")
    os.makedirs(foreign)
    with open(os.path.join(foreign, "data.txt"), "w") as f:
        f.write("not written by the library")
    with pytest.raises(storage.ForeignOutputError):
        storage.write_parquet_replacing(df, foreign)
    assert os.path.exists(os.path.join(foreign, "data.txt"))
