"""Sharding by fixed virtual slots.

Records hash into a fixed number of slots, far more than there are shards.  A
small table maps slots to shards; it is balanced by the bytes that each slot holds
and kept in versions.  Rebalancing edits the map: only slots that overfull or
removed shards have to give up move, so most records stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractscope.llm.text import stored

SLOTS = 8192


def record_size(text: str = "text") -> Column:
    """Bytes that a record takes: its text in UTF-8 and eight for the id."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def virtual_slot(id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS) -> Column:
    """A record's slot.  The text takes part, so records without an id, or sharing one, spread as well."""
    return F.pmod(F.xxhash64(F.col(id_col), F.col(text_col)), F.lit(slots)).cast("int")


def edit_map(loads: DataFrame, n_shards: int, previous: DataFrame | None = None) -> DataFrame:
    """A slot map (``slot``, ``shard``) for slot ``loads`` (``slot``, ``bytes``), close to ``previous``.

    Each shard keeps slots, largest first, up to an equal share of all bytes.  The
    slots it cannot keep, and those of no shard yet, go one by one, largest
    first, to the shard with the fewest bytes.  Both tables have one row per
    slot at most, a fixed number, so this step is as small for any corpus.
    """
    if previous is None:
        owned = loads.withColumn("shard", F.lit(None).cast("int"))
    else:
        owned = loads.join(previous.select("slot", F.when(F.col("shard") < n_shards, F.col("shard")).alias("shard")), "slot", "left")
    total = Window.partitionBy()
    held = Window.partitionBy("shard").orderBy(F.desc("bytes"), "slot").rowsBetween(Window.unboundedPreceding, 0)
    owned = (owned.withColumn("_share", F.sum("bytes").over(total) / n_shards)
             .withColumn("shard", F.when(F.sum("bytes").over(held) <= F.col("_share"), F.col("shard"))))
    kept = F.transform(F.sequence(F.lit(0), F.lit(n_shards - 1)), lambda s: F.aggregate(
        F.filter("all", lambda x: x["shard"] == s), F.lit(0).cast("long"), lambda acc, x: acc + x["bytes"]))
    free = F.filter("all", lambda x: x["shard"].isNull())
    start = F.struct(kept.alias("loads"), F.array().cast("array<int>").alias("dealt"))

    def deal(state: Column, slot: Column) -> Column:
        least = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
        loads = F.transform(state["loads"], lambda b, i: F.when(i == least, b + slot["bytes"]).otherwise(b))
        return F.struct(loads.alias("loads"), F.array_append(state["dealt"], least).alias("dealt"))

    one = owned.agg(F.sort_array(F.collect_list(F.struct((-F.col("bytes")).alias("_o"), "slot", "bytes", "shard"))).alias("all"))
    one = one.select("all", free.alias("free")).withColumn("state", F.aggregate("free", start, deal))
    dealt = F.transform("free", lambda x, i: F.struct(x["slot"].alias("slot"), F.get(F.col("state.dealt"), i).alias("shard")))
    stay = F.transform(F.filter("all", lambda x: x["shard"].isNotNull()), lambda x: F.struct(x["slot"].alias("slot"), x["shard"].alias("shard")))
    return one.select(F.inline(F.concat(stay, dealt)))


class SlotMap:
    """A versioned slot-to-shard map under ``path``, one table of ``slot``, ``shard`` per version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def version(self, number: int) -> DataFrame:
        return self.spark.read.schema("slot int, shard int").parquet(f"{self.path}/version={number}")

    def save(self, slot_map: DataFrame, number: int) -> DataFrame:
        """Write one version; an existing one is never changed."""
        slot_map.coalesce(1).write.mode("error").parquet(f"{self.path}/version={number}")
        return self.version(number)


def slot_loads(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    return docs.groupBy(virtual_slot(id_col, text_col).alias("slot")).agg(F.sum(record_size(text_col)).alias("bytes"))


def place_records(docs: DataFrame, slot_map: SlotMap, n_shards: int, version: int = 1,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per record: ``id_col``, ``size``, ``text_crc32``, ``shard``, ``slot`` and ``virtual_slot``.

    Shards get nearly equal bytes.  ``slot`` is the record's place in its shard,
    gapless from 0, by virtual slot and then id.  The map is saved as ``version``, edited from the version before if that is 1 or
    more.

    A null text has no bytes and the checksum 0.  Rows that repeat both id and text
    share a virtual slot and follow each other.  An empty table gives an empty result.
    """
    rows = stored(docs.select(F.col(id_col).alias("_id"), record_size(text_col).alias("size"),
                              F.crc32(F.coalesce(text_col, F.lit(""))).alias("text_crc32"),
                              virtual_slot(id_col, text_col).alias("virtual_slot")), "records")
    sums = rows.groupBy(F.col("virtual_slot").alias("slot")).agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    sums = stored(sums.coalesce(1), "slot-sums")
    previous = slot_map.version(version - 1) if version > 1 else None
    shards = slot_map.save(edit_map(sums.select("slot", "bytes"), n_shards, previous), version)
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = (shards.join(sums, "slot")
              .select(F.col("slot").alias("virtual_slot"), "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start")))
    inside = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("_id", "text_crc32", "size"))
    return (rows.withColumn("_inside", inside).join(F.broadcast(starts), "virtual_slot")  # SLOTS rows at most
            .select(F.col("_id").alias(id_col), "size", "text_crc32", "shard",
                    (F.col("_start") + F.col("_inside") - 1).cast("long").alias("slot"), "virtual_slot"))


def shard_documents(docs: DataFrame, slot_map: SlotMap, n_shards: int, version: int = 1,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The whole input rows with their ``shard``; an input column of that name is replaced.

    The texts are not shuffled: a record's slot follows from the record, and the map is small.
    """
    previous = slot_map.version(version - 1) if version > 1 else None
    loads = stored(slot_loads(docs, id_col, text_col).coalesce(1), "slot-loads")
    shards = slot_map.save(edit_map(loads, n_shards, previous), version)
    shards = shards.select(F.col("slot").alias("_slot"), F.col("shard").alias("_shard"))
    return (docs.join(F.broadcast(shards), virtual_slot(id_col, text_col) == F.col("_slot"))  # SLOTS rows at most
            .withColumn("shard", F.col("_shard")).drop("_slot", "_shard"))
