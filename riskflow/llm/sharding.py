"""Deal records into weighted shards by rendezvous hashing, and number them within each shard.

Every shard draws a number for every record key, stretched by the shard's
weight, and the highest draw takes the record.  The draws of the other shards
do not change when a shard is added, so a record either stays or moves to the
new shard, and each shard gets a share of the keys that follows its weight.
No table of keys is kept: key, shard number and weight decide.

Slots within a shard count from 0 without gaps.  Rows are numbered in the
order of their input blocks: a table of counts, one row for each block and
shard, tells where each block begins, so no shard is gathered in one task.

Odd rows: records with the same key, copies included, share a shard and get a
slot each; a missing key is a key like any other; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskflow.session import checkpoint_dir

_UNIT = float(1 << 53)


def draw(key: Column, shard: int, weight: float) -> Column:
    """The number that one shard draws for a record key; over all keys it is highest in proportion to ``weight``."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
    return F.lit(float(weight)) / -F.ln((bits + F.lit(0.5)) / F.lit(_UNIT))


def highest(key: Column, weights: Sequence[float]) -> Column:
    """(score, minus the shard number) of the shard that takes the key; the lower shard wins a tie."""
    bids = [F.struct(draw(key, k, w).alias("score"), F.lit(-k).alias("shard")) for k, w in enumerate(weights) if w > 0]
    if not bids:
        raise ValueError("at least one shard needs a weight above zero")
    return bids[0] if len(bids) == 1 else F.greatest(*bids)


def assign_shards(records: DataFrame, key: str, weights: Sequence[float], added_weight: float = 1.0) -> DataFrame:
    """``records`` with ``shard``, and with ``grown_shard``: the same once a shard of ``added_weight`` is added."""
    k = F.col(key)
    won = records.withColumn("shard", highest(k, weights))
    added = F.struct(draw(k, len(weights), added_weight).alias("score"), F.lit(-len(weights)).alias("shard"))
    return won.withColumns({"grown_shard": -F.greatest("shard", added)["shard"], "shard": -F.col("shard.shard")})


def number_slots(placed: DataFrame, shard: str = "shard") -> DataFrame:
    """Add ``slot``: 0, 1, 2 ... within each shard.

    The rows are written once into the checkpoint folder with the number of
    their input block, so that a task that runs again finds the same blocks.
    """
    checkpoint_dir(placed.sparkSession)
    numbered = placed.withColumn("_row", F.monotonically_increasing_id())  # the input block and the place in it
    rows = numbered.withColumn("_block", F.shiftright("_row", 33)).checkpoint()
    sizes = rows.groupBy(shard, "_block").agg(F.count("*").alias("_size"))
    before = Window.partitionBy(shard).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(shard, "_block", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(shard, "_block").orderBy("_row")
    return (rows.withColumn("_at", F.row_number().over(inside)).join(starts, [shard, "_block"])
            .withColumn("slot", F.col("_start") + F.col("_at") - 1).drop("_row", "_block", "_start", "_at"))


def write_shards(records: DataFrame, path: str, key: str, weights: Sequence[float], files: int = 1) -> None:
    """Write ``records`` as one folder for each shard, each in about ``files`` files."""
    placed = assign_shards(records, key, weights).drop("grown_shard")
    spread = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in records.columns]), F.lit(files))
    placed.repartition(len(weights) * files, "shard", spread).write.partitionBy("shard").parquet(path)


def shard_documents(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Shard, slot, size and checksum of every document; texts themselves do not move."""
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return number_slots(assign_shards(rows, "doc_id", weights))
