"""Placing rows on shards through a permutation-filled lookup table.

Every shard has its own preference order over the slots of a prime-sized
table; shards take turns claiming their next free slot. All shards get the
same number of slots to within one, and adding or removing a shard moves
little more than its own share of the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _preference(shard: str, slots: int) -> tuple[int, int]:
    """First slot and step of a shard's walk through the table."""
    digest = hashlib.sha256(shard.encode()).digest()
    return int.from_bytes(digest[:8], "big") % slots, int.from_bytes(digest[8:16], "big") % (slots - 1) + 1


def lookup_table(shards: Sequence[str], slots: int = 65_537) -> list[int]:
    """The index of the shard that owns each slot.

    ``slots`` must be a prime above the number of shards: any step then walks
    through the whole table.
    """
    if len(set(shards)) != len(shards) or not shards:
        raise ValueError("shard names must be distinct and at least one")
    if slots <= len(shards) or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("slots must be a prime above the number of shards")
    table, left = [-1] * slots, slots
    walks = [_preference(shard, slots) for shard in shards]
    at = [start for start, _ in walks]
    while True:
        for shard, (_, step) in enumerate(walks):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + step) % slots
            table[at[shard]] = shard
            left -= 1
            if not left:
                return table


def place(rows: DataFrame, key: str, shards: Sequence[str], slots: int = 65_537) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row; columns of those names are replaced.

    The table is one row per slot, whatever the size of the data, so it is
    broadcast and rows aren't shuffled. Rows with equal keys go to one shard.
    Rows without a key have no identity that could keep them together, so the
    hash of all their other columns places them.
    """
    spark = rows.sparkSession
    names = ",".join(str(i) for i in lookup_table(shards, slots))
    table = (
        spark.range(1)
        .select(F.posexplode(F.split(F.lit(names), ",")).alias("slot", "__index"))
        .select("slot", F.element_at(F.array(*map(F.lit, shards)), F.col("__index").cast("int") + 1).alias("shard"))
    )
    plain = rows.drop("slot", "shard")
    others = [c for c, kind in plain.dtypes if c != key and "map<" not in kind and kind != "variant"]
    spread = F.when(F.col(f"`{key}`").isNotNull(), F.xxhash64(f"`{key}`")).otherwise(
        F.xxhash64(*[f"`{c}`" for c in others]) if others else F.lit(0)
    )
    placed = plain.withColumn("slot", F.pmod(spread, F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(table), "slot").select(*[f"`{c}`" for c in plain.columns], "slot", "shard")
