"""Placement of rows on shards by a permutation-filled lookup table.

Every shard has its own preference order over the slots of a prime-sized table. The
shards take turns, each claiming the first slot of its order that is still free, until the
table is full. Each shard so gets an equal share of the slots (within one), and adding or
removing a shard moves few slots besides its own. A row's key hashes to a slot; the slot
names the shard.
"""

from __future__ import annotations

from collections.abc import Sequence

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SIZE = 65_537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """For each slot, the index of the shard that owns it.

    `size` must be a prime, so that every step visits all slots, and well above the number
    of shards. The order of `shards` breaks ties, so it is sorted first.
    """
    if not _is_prime(size):
        raise ValueError(f"the table size must be a prime, not {size}")
    if not shards or len(set(shards)) != len(shards) or len(shards) > size:
        raise ValueError("shards must be distinct names, at least one and at most one per slot")
    order = sorted(range(len(shards)), key=lambda i: shards[i])
    nxt = [xxhash.xxh64_intdigest(s, seed=1) % size for s in shards]
    step = [xxhash.xxh64_intdigest(s, seed=2) % (size - 1) + 1 for s in shards]
    owner = [-1] * size
    free = size
    while True:
        for i in order:
            while owner[nxt[i]] >= 0:
                nxt[i] = (nxt[i] + step[i]) % size
            owner[nxt[i]] = i
            free -= 1
            if not free:
                return owner


def place(
    rows: DataFrame, keys: Sequence[str], shards: Sequence[str], size: int = TABLE_SIZE
) -> DataFrame:
    """`rows` with the columns `slot` (int) and `shard` (string), replacing any of that name.

    Rows of equal keys share a shard; so do rows whose keys are all null. Choose keys that
    identify rows, then no shard grows with a frequent value. An empty table gives an
    empty result. The broadcast table has `size` rows whatever the input.
    """
    spark: SparkSession = rows.sparkSession
    owner = lookup_table(shards, size)
    table = spark.createDataFrame(
        [(slot, shards[i]) for slot, i in enumerate(owner)], "slot int, shard string"
    )
    slot = F.pmod(F.xxhash64(*[rows[k] for k in keys]), F.lit(size)).cast("int")
    kept = [c for c in rows.columns if c.lower() not in ("slot", "shard")]
    placed = rows.withColumn("slot", slot).select(*kept, "slot")
    return placed.join(F.broadcast(table), "slot").select(*kept, "slot", "shard")


def write_shards(placed: DataFrame, path: str, tasks_per_shard: int = 8) -> None:
    """Write one folder per shard under `path`, each by several tasks at once."""
    part = F.pmod(F.xxhash64(*placed.columns), F.lit(tasks_per_shard))
    placed.repartition("shard", part).write.partitionBy("shard").parquet(path)
