"""Placement of rows on shards through a lookup table that changes little when shards come or go.

The shards take turns; each claims the first free slot in its own order of preference, a permutation of all
slots, until the table is full. So shards get nearly equal numbers of slots, and most slots keep their
shard when another one leaves. A row's slot follows from the hash of its key alone, so a hot source
or host is spread over all shards.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537  # prime, so that every step size gives a permutation of all slots


def fill_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For each slot the number of the shard that claimed it; ``slots`` must be prime."""
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shard names must be distinct, at least one and no more than slots")
    preference = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        step = int.from_bytes(digest[8:16], "big") % (slots - 1) + 1
        preference.append([int.from_bytes(digest[:8], "big") % slots, step])
    table, free = [-1] * slots, slots
    while free:
        for number, place in enumerate(preference[:free]):
            while table[place[0]] >= 0:
                place[0] = (place[0] + place[1]) % slots
            table[place[0]] = number
        free -= min(free, len(shards))
    return table


def place_on_shards(rows: DataFrame, shards: list[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """``rows`` with the columns ``slot`` and ``shard``, which replace columns of these names.

    Equal keys share a shard, NULL keys too. The table has ``slots`` rows, however many rows are placed.
    """
    table = rows.sparkSession.createDataFrame(list(enumerate(fill_table(shards, slots))), "slot long, number int")
    names = F.array(*map(F.lit, shards))
    table = table.select("slot", F.element_at(names, F.col("number") + 1).alias("shard"))
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(slots))
    return rows.withColumn("_slot", slot).drop("slot", "shard").withColumnRenamed("_slot", "slot").join(F.broadcast(table), "slot")
