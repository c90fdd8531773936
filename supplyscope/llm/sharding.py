"""Stable placement of rows on shards through a permutation-filled lookup table.

Every shard has its own preference order over the slots of a prime-sized table,
given by a start and a step derived from its name.  The shards take turns, each
claiming the first free slot of its order, until the table is full.  All shards
then own almost the same number of slots, and adding or removing one moves few
slots between the others.  A row's slot is a hash of its key, so placing it is
one lookup in a table of fixed size, which is broadcast: no row is shuffled,
however often its key occurs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.llm.common import read_table

DEFAULT_SLOTS = 65_537
DEFAULT_SHARDS = tuple(f"shard-{i:03d}" for i in range(128))


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def _number(name: str, purpose: str) -> int:
    return int.from_bytes(hashlib.blake2b(f"{purpose}:{name}".encode(), digest_size=8).digest(), "little")


def fill_slots(shards: Sequence[str], slots: int = DEFAULT_SLOTS) -> list[int]:
    """The index into ``shards`` that owns each slot.

    ``slots`` must be a prime (so that every step visits all slots) and at
    least the number of shards, whose names must differ.
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards must be distinct names, at least one")
    if not _is_prime(slots) or slots < len(shards):
        raise ValueError("slots must be a prime no smaller than the number of shards")
    position = [_number(s, "start") % slots for s in shards]
    step = [_number(s, "step") % (slots - 1) + 1 if slots > 2 else 1 for s in shards]
    owner = [-1] * slots
    free = slots
    while free:
        for i in range(len(shards)):
            while owner[position[i]] >= 0:
                position[i] = (position[i] + step[i]) % slots
            owner[position[i]] = i
            free -= 1
            if not free:
                break
    return owner


def slot_table(spark: SparkSession, shards: Sequence[str], slots: int = DEFAULT_SLOTS) -> DataFrame:
    """The filled table as rows ``(slot, shard)``; its size depends on ``slots`` alone."""
    owners = ",".join(map(str, fill_slots(shards, slots)))
    names = F.array(*[F.lit(s) for s in shards])
    table = spark.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner"))
    return table.select("slot", F.get(names, F.col("owner").cast("int")).alias("shard"))


def place(df: DataFrame, key: str, shards: Sequence[str] = DEFAULT_SHARDS, slots: int = DEFAULT_SLOTS) -> DataFrame:
    """``df`` with two more columns: ``slot`` and the ``shard`` that owns it.

    Rows with equal keys go to the same shard; null keys share one slot.
    Columns of ``df`` already called ``slot`` or ``shard`` are replaced.  An
    empty ``df`` stays empty.
    """
    rows = df.drop(*[c for c in ("slot", "shard") if c != key])
    wanted = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(slots)).cast("int")
    table = F.broadcast(slot_table(df.sparkSession, shards, slots))
    if key in ("slot", "shard"):
        raise ValueError("the key column may not be called slot or shard")
    return rows.withColumn("slot", wanted).join(table, "slot").select(*[rows[c] for c in rows.columns], "slot", "shard")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document of the ``documents`` table: ``doc_id, slot, shard``."""
    return place(read_table(spark, folder, "documents").select("doc_id"), "doc_id")
