"""Constant-time placement of documents on shards by a permutation-filled lookup table.

Every shard has its own permutation of the slots of a prime-sized table, and the shards take
turns claiming the first free slot of theirs (Eisenbud et al., "Maglev", 2016). A document's
hash picks a slot. All shards get almost equally many slots, and when one is added or removed
few slots change hands, so few documents move.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Slots of the table: a prime well above a hundred times the usual number of shards.
TABLE_SLOTS = 65_537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % k for k in range(2, int(n**0.5) + 1))


def slot_owners(shards: list[str], slots: int = TABLE_SLOTS) -> list[str]:
    """The shard that owns each slot; ``slots`` must be prime, so that every permutation is complete."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > slots or not _is_prime(slots):
        raise ValueError("shards must be distinct names, at least one and no more than the slots, and slots a prime")
    owners: list[str | None] = [None] * slots
    place, step = [], []
    for shard in shards:
        digest = hashlib.blake2b(shard.encode(), digest_size=16).digest()
        place.append(int.from_bytes(digest[:8], "big") % slots)
        step.append(int.from_bytes(digest[8:], "big") % (slots - 1) + 1)
    free = slots
    while True:
        for k, shard in enumerate(shards):
            while owners[place[k]] is not None:
                place[k] = (place[k] + step[k]) % slots
            owners[place[k]] = shard
            free -= 1
            if not free:
                return owners


def place_on_shards(documents: DataFrame, shards: list[str], slots: int = TABLE_SLOTS) -> DataFrame:
    """Add ``shard`` to ``documents`` by doc_id: doc_id, slot, shard for every row.

    The lookup table has ``slots`` rows whatever the data, so it is broadcast. Equal doc_ids
    land on one shard; rows with a NULL doc_id share one slot. An empty table gives an empty
    result.
    """
    spark = documents.sparkSession
    table = spark.createDataFrame(list(enumerate(slot_owners(shards, slots))), "slot long, shard string")
    placed = documents.select("doc_id", F.pmod(F.xxhash64("doc_id"), F.lit(slots)).alias("slot"))
    return placed.join(F.broadcast(table), "slot").select("doc_id", "slot", "shard")
