"""Where jobs keep what they write: folders under the session's checkpoint directory.

On a cluster ``spark.checkpoint.dir`` names storage every executor shares, so
results, stream checkpoints and cut lineage survive the loss of any executor.
A local session without the setting gets a fresh temporary folder; a cluster
session without it is an error, because a machine-local folder would not be
shared.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, the same in every run; set for local sessions if missing."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="supplyscope-checkpoints-"))
    return sc.getCheckpointDir()


def job_dir(spark: SparkSession, job: str, input_path: str) -> str:
    """``<checkpoint root>/supplyscope/<job>/<tag of the input>``: the same folder for every run on one input."""
    tag = hashlib.sha1(input_path.rstrip("/").encode()).hexdigest()[:12]
    return "/".join([checkpoint_root(spark).rstrip("/"), "supplyscope", job, tag])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop-supported scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_numbered(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """The numbers N of the ``<prefix>N`` entries directly inside ``folder`` (none if it is missing)."""
    if not path_exists(spark, folder):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    numbers = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith(prefix) and name[len(prefix):].isdigit():
            numbers.append(int(name[len(prefix):]))
    return numbers


MARKER_PREFIX = "_supplyscope."


class ForeignOutputError(FileExistsError):
    """An output folder exists that this library did not write; it is never replaced."""


def _marker(path: str) -> str:
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/{MARKER_PREFIX}{name}"


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, and the folders above it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(hpath, True).close()


def write_parquet_replacing(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as Parquet at ``path``, replacing an earlier output of this library there.

    Before the first write a marker file is left beside the folder (a name
    starting with ``_``, which Spark's readers skip).  An existing folder
    without that marker was not written here and is never replaced: the write
    fails with :class:`ForeignOutputError` instead.
    """
    spark = df.sparkSession
    marker = _marker(path)
    if path_exists(spark, path) and not path_exists(spark, marker):
        raise ForeignOutputError(f"{path} exists and was not written by this library; refusing to replace it")
    if not path_exists(spark, marker):
        touch(spark, marker)
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
