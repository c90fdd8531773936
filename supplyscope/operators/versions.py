"""Differences between two versions of a table, and stored copies that follow them.

A stored copy is a folder of row files, dealt to buckets by key, and one small list per
version that names the files of each bucket.  An update writes only the buckets with
differences, to new files, and counts from the moment its list is complete.  Until then
readers see the version before, so a stopped update leaves the copy as it was and can
simply be run again.  Files of earlier versions stay until the storage's own retention
rules remove them.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.sources.storage import list_numbered, path_exists

BUCKETS = 64


def changes(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys whose rows differ between two versions, with their numbers of rows in each.

    ``change`` is ``added`` or ``removed`` if only one version has the key, ``changed`` if
    some row is in one version only, and ``recounted`` if only numbers of copies differ.
    Nulls equal each other, in keys too, and texts are compared exactly.  Both versions
    need the same columns.
    """
    sided = old.withColumns({"in old": F.lit(1), "in new": F.lit(0)}).unionByName(new.withColumns({"in old": F.lit(0), "in new": F.lit(1)}))
    each = sided.groupBy(*old.columns).agg(F.sum("in old").alias("in old"), F.sum("in new").alias("in new"))
    one_sided = (F.col("in old") == 0) | (F.col("in new") == 0)
    per_key = each.groupBy(*keys).agg(
        F.sum("in old").alias("old_rows"),
        F.sum("in new").alias("new_rows"),
        F.bool_or(one_sided).alias("other content"),
        F.bool_or(F.col("in old") != F.col("in new")).alias("other count"),
    )
    change = F.when(F.col("old_rows") == 0, "added").when(F.col("new_rows") == 0, "removed").when(F.col("other content"), "changed")
    return per_key.where("`other count`").select(*keys, change.otherwise("recounted").alias("change"), "old_rows", "new_rows")


def _bucket(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int")


def _newest(spark: SparkSession, root: str) -> tuple[int, dict[int, str]] | None:
    """The number of the newest complete version and the folder of each of its buckets."""
    numbers = [n for n in list_numbered(spark, f"{root}/versions", "n=") if path_exists(spark, f"{root}/versions/n={n}/_SUCCESS")]
    if not numbers:
        return None
    listed = spark.read.schema("bucket int, folder string").parquet(f"{root}/versions/n={max(numbers)}").collect()
    return max(numbers), {r["bucket"]: r["folder"] for r in listed}


def read_copy(spark: SparkSession, root: str, schema) -> DataFrame:
    """The rows of the stored copy's newest version; none if nothing is stored."""
    newest = _newest(spark, root)
    buckets = defaultdict(list)
    for bucket, folder in (newest[1] if newest else {}).items():
        buckets[folder].append(f"{folder}/bucket={bucket}")
    parts = [spark.read.schema(schema).parquet(*paths) for paths in buckets.values()]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def update_copy(new: DataFrame, root: str, keys: Sequence[str]) -> None:
    """Bring the stored copy at ``root`` to exactly the rows of ``new``, copies included."""
    spark = new.sparkSession
    number, folders = _newest(spark, root) or (-1, {})
    differing = changes(read_copy(spark, root, new.schema), new, keys)
    stale = [r[0] for r in differing.select(_bucket(keys)).distinct().collect()]
    if not stale and number >= 0:
        return
    folder = f"{root}/rows/{uuid.uuid4().hex}"
    rows = new.withColumn("bucket", _bucket(keys)).where(F.col("bucket").isin(stale))
    rows.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(folder)
    written = list_numbered(spark, folder, "bucket=")
    kept = {b: f for b, f in folders.items() if b not in stale} | {b: folder for b in written}
    # A stopped update may have left an incomplete list, whose number is not used again.
    following = max([number, *list_numbered(spark, f"{root}/versions", "n=")]) + 1
    spark.createDataFrame(list(kept.items()), "bucket int, folder string").coalesce(1).write.parquet(f"{root}/versions/n={following}")


def sync_versions(old: DataFrame, new: DataFrame, keys: Sequence[str], root: str) -> DataFrame:
    """Store the old version at ``root`` if nothing is there, bring it up to date, and return the :func:`changes`."""
    if _newest(old.sparkSession, root) is None:
        update_copy(old, root, keys)
    update_copy(new, root, keys)
    return changes(old, new, keys)
