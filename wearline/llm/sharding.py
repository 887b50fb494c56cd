"""Even and stable placement of documents on shards by a permutation-filled lookup table."""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.llm.storage import free_name

#: A prime; with up to some hundreds of shards their shares differ by about 1% at most.
SLOTS = 65_537


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For every slot the position in ``shards`` of its owner.

    Each shard visits all slots of the prime-sized table in an order of its own, a start and
    a step drawn from its name. Shards take turns, each claiming the first free slot in its
    order, so their shares differ by one slot at most. If a shard leaves or joins, few other
    slots change hands, as preferences depend on names only.
    """
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards need distinct names, at least one and at most as many as slots")
    steps = [crc32(b"step:" + name.encode()) % (slots - 1) + 1 for name in shards]
    at = [crc32(b"start:" + name.encode()) % slots for name in shards]
    owner, free = [-1] * slots, slots
    while free:
        for shard in range(min(len(shards), free)):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + steps[shard]) % slots
            owner[at[shard]] = shard
            free -= 1
    return owner


def slot_table(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """(slot, shard) as a table of exactly ``slots`` rows."""
    owners = " ".join(map(str, lookup_table(shards, slots)))
    names = F.array(*map(F.lit, shards))
    return (spark.range(1).select(F.posexplode(F.split(F.lit(owners), " ")).alias("slot", "owner"))
            .select("slot", F.element_at(names, F.col("owner").cast("int") + 1).alias("shard")))


def place_documents(docs: DataFrame, shards: list[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """The shard of every row of ``docs``: ``key``, slot and shard.

    The key's hash gives the slot, and the broadcast table of ``slots`` rows its shard, in
    constant time and without a shuffle. Rows with equal keys share a shard, and a hot source
    spreads over all of them. A NULL key has a slot like any other value, repeated rows each
    get a row, and an empty table gives none. Other columns are ignored.
    """
    table = F.broadcast(slot_table(docs.sparkSession, shards, slots))
    placed = docs.select(F.col(f"`{key}`").alias("key"), F.pmod(F.xxhash64(f"`{key}`"), F.lit(slots)).cast("int").alias("slot"))
    return placed.join(table, "slot").select(F.col("key").alias(key), "slot", "shard")


def write_shards(docs: DataFrame, shards: list[str], folder: str, key: str = "doc_id", files: int = 1) -> str:
    """Write ``docs`` to one sub-folder per shard, in about ``files`` files each, and return the sub-folders' key.

    That is ``shard``, or with underscores after it if ``docs`` has such a column, so that every
    column is written. Rows are placed as ``place_documents`` does: NULL keys share a shard,
    repeated rows stay, and an empty table gives an empty folder.
    """
    spark, shard, slot = docs.sparkSession, free_name(docs, "shard"), free_name(docs, "slot")
    table = F.broadcast(slot_table(spark, shards).withColumnsRenamed({"slot": slot, "shard": shard}))
    placed = docs.withColumn(slot, F.pmod(F.xxhash64(f"`{key}`"), F.lit(SLOTS)).cast("int")).join(table, slot).drop(slot)
    file = (F.array_position(F.array(*map(F.lit, shards)), F.col(shard)) - 1) * files + F.pmod(F.xxhash64(f"`{key}`", F.lit(1)), F.lit(files))
    placed.repartitionById(len(shards) * files, file.cast("int")).write.partitionBy(shard).parquet(folder)
    return shard
