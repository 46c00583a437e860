"""Placing rows on shards through a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a table of prime
size, and shards take turns claiming the first slot that is still free.  All
shards own nearly equally many slots, and when a shard comes or goes, few slots
of the others change hands.  A row's key is hashed to a slot, so one look into
the broadcast table places it.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 65537  # prime, and far more than the number of shards


def slot_owners(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """Index into ``shards`` for every slot; ``slots`` must be prime."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct, at least one and at most the number of slots")
    if slots < 2 or any(slots % k == 0 for k in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    numbers = [int.from_bytes(sha256(s.encode()).digest()[:16], "big") for s in shards]
    place = [n % slots for n in numbers]
    stride = [n // slots % (slots - 1) + 1 for n in numbers]
    owner, free = [-1] * slots, slots
    while free:
        for i in range(len(shards)):
            while owner[place[i]] >= 0:
                place[i] = (place[i] + stride[i]) % slots
            owner[place[i]] = i
            free -= 1
            if not free:
                break
    return owner


def place_rows(df: DataFrame, key: Column, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """Adds ``slot`` and ``shard`` to every row by its ``key``; null keys share one slot.

    Only the table of ``slots`` rows is broadcast, whatever the size of ``df``;
    no row of ``df`` is shuffled.  Columns with those two names are replaced.
    """
    spark = df.sparkSession
    owners = ",".join(map(str, slot_owners(shards, slots)))
    names = spark.range(1).select(F.posexplode(F.array(*map(F.lit, shards))).alias("owner", "shard"))
    table = (spark.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner"))
             .withColumn("owner", F.col("owner").cast("int")).join(F.broadcast(names), "owner"))
    return (df.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))
            .join(F.broadcast(table.select("slot", "shard")), "slot", "left"))
