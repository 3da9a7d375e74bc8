"""Consistent-hash sharding with virtual nodes and bounded loads.

Documents hash onto a ring that is cut into many equal sectors.  Each shard
owns many points on the ring, and a sector belongs to the next point
clockwise.  No shard may hold more than its bound: a sector that a full shard
cannot take goes on clockwise to the next shard with room.  Adding a shard
moves the sectors next to its points and what the new bound displaces.

The ring's table has one row per sector, however many documents there are, so
it is placed in one loop; documents only look up their sector.
"""

from __future__ import annotations

import hashlib
import json
from bisect import bisect_left

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wharfline.operators.ordinal import checkpoint_dir

SECTORS_PER_SHARD = 1024
POINTS_PER_SHARD = 64
#: A shard's bound over the mean, in thousandths.
SLACK = 1


def place_sectors(loads: dict[int, int], shards: int, bits: int) -> dict[int, int]:
    """Shard of every sector. Larger sectors come first, so that small ones fill what room is left."""
    points = sorted(
        (int.from_bytes(hashlib.blake2b(f"{shard}:{k}".encode(), digest_size=8).digest()) >> (64 - bits), shard)
        for shard in range(shards) for k in range(POINTS_PER_SHARD)
    )
    bound = -(-sum(loads.values()) * (1000 + SLACK) // (1000 * shards))
    held = [0] * shards
    out = {}
    for sector, load in sorted(loads.items(), key=lambda x: (-x[1], x[0])):
        at = bisect_left(points, (sector, -1))
        clockwise = (points[(at + k) % len(points)][1] for k in range(len(points)))
        shard = next((s for s in clockwise if held[s] + load <= bound), None)
        if shard is None:
            shard = min(range(shards), key=lambda s: (held[s], s))
        held[shard] += load
        out[sector] = shard
    return out


def shard_documents(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id_column, size, text_crc32, shard, slot): shards of nearly equal size, and places in them without gaps from 0.

    Size is the text's UTF-8 bytes plus 8, 8 for a null text, whose checksum is
    null.  Rows without an id are placed by their text alone.  Rows that repeat
    an id and a text share a sector, and so a shard.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    bits = (SECTORS_PER_SHARD * shards - 1).bit_length()
    text = F.col(text_column).cast("string")
    rows = docs.select(
        F.col(id_column), (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    ).withColumn("sector", F.shiftrightunsigned(F.xxhash64(id_column, "text_crc32"), 64 - bits)).checkpoint()
    loads = {r.sector: (r.load, r.rows) for r in rows.groupBy("sector").agg(F.sum("size").alias("load"), F.count(F.lit(1)).alias("rows")).collect()}
    held = [0] * shards
    placed = []
    for sector, shard in sorted(place_sectors({s: x[0] for s, x in loads.items()}, shards, bits).items()):
        placed.append({"sector": sector, "shard": shard, "first": held[shard]})
        held[shard] += loads[sector][1]
    table = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(placed)), "array<struct<sector: bigint, shard: int, first: bigint>>")))
    order = Window.partitionBy("sector").orderBy(id_column, "text_crc32")
    return rows.join(F.broadcast(table), "sector").select(
        id_column, "size", "text_crc32", "shard", (F.col("first") + F.row_number().over(order) - 1).alias("slot")
    )
