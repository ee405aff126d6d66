"""Shard records through a fixed number of virtual slots.

A record's hash names its slot for good. A small versioned table maps slots to shards; it is
built from the bytes per slot, and rebalancing edits only as many of its rows as it must, so
most records never move. Every other row count here is bounded by the number of slots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .text import table

SLOTS = 4096
RECORD_OVERHEAD = 16  # bytes a stored record takes besides its text


def with_slots(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """doc_id, size, text_crc32 and virtual_slot of every record; NULL texts count as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
                       F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
                       F.pmod(F.xxhash64("doc_id", text), F.lit(slots)).cast("int").alias("virtual_slot"))


def edit_slot_map(slot_sizes: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """Assign each slot of ``slot_sizes`` (virtual_slot, bytes) to a shard so that bytes are near equal.

    With a ``current`` map (virtual_slot, shard), a slot stays where it is unless its shard is gone or
    still holds its fair share without it; moved and new slots go to the emptiest shard, largest first.
    The slots, at most a few thousand, are folded in one row.
    """
    if current is None:
        known = slot_sizes.withColumn("shard", F.lit(None).cast("int"))
    else:
        known = slot_sizes.join(F.broadcast(current.select("virtual_slot", "shard")), "virtual_slot", "left")
    known = known.withColumn("shard", F.when(F.col("shard") < shards, F.col("shard")))
    slots = known.agg(
        F.sort_array(F.collect_list(F.struct("bytes", "virtual_slot", "shard")), asc=False).alias("slots"),
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("total"))
    mean = F.col("total") / F.lit(shards)
    held = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.aggregate(
        "slots", F.lit(0).cast("long"), lambda acc, x: acc + F.when(x["shard"] == s, x["bytes"]).otherwise(0)))
    start = F.struct(held.alias("loads"), F.expr("CAST(array() AS array<int>)").alias("shards"))

    def place(acc, slot):
        stays = slot["shard"].isNotNull() & (F.get(acc["loads"], slot["shard"]) - slot["bytes"] < mean)
        emptiest = (F.array_position(acc["loads"], F.array_min(acc["loads"])) - 1).cast("int")
        to = F.when(stays, slot["shard"]).otherwise(emptiest)
        change = lambda i: (F.when(i == to, slot["bytes"]).otherwise(0)
                            - F.when(i == slot["shard"], slot["bytes"]).otherwise(0))
        return F.struct(F.transform(acc["loads"], lambda load, i: load + change(i)).alias("loads"),
                        F.concat(acc["shards"], F.array(to)).alias("shards"))

    placed = slots.withColumn("placed", F.aggregate("slots", start, place)["shards"])
    return placed.select(F.posexplode("slots").alias("i", "slot"), "placed").select(
        "slot.virtual_slot", F.get("placed", F.col("i")).alias("shard"))


def write_slot_map(slot_map: DataFrame, path: str, version: int) -> None:
    """Store the map as a new version; existing versions are never changed."""
    slot_map.coalesce(1).write.mode("errorifexists").parquet(f"{path}/version={version}")


def read_slot_map(spark, path: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{path}/version={version}").select("virtual_slot", "shard")


def place_in_shards(records: DataFrame, slot_stats: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add each record's shard and its ``slot``, a place counted from 0 without gaps inside the shard.

    Places are numbered per virtual slot and shifted by the rows of the shard's earlier slots.
    """
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_stats.join(F.broadcast(slot_map), "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (records.join(F.broadcast(starts), "virtual_slot")
            .withColumn("slot", (F.col("start") + F.row_number().over(inside) - 1).cast("long")))


def shard_documents(spark, folder: str, shards: int = 40) -> DataFrame:
    """Every document's shard among ``shards`` of near equal bytes.

    The first version of the slot map is stored beside the session's result tables.
    """
    from uuid import uuid4

    from ..session import table_path

    records = with_slots(table(spark, folder, "documents"))
    stats = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    path = table_path(spark, f"slot_map/{uuid4().hex}")
    write_slot_map(edit_slot_map(stats.select("virtual_slot", "bytes"), shards), path, 1)
    placed = place_in_shards(records, stats, read_slot_map(spark, path, 1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
