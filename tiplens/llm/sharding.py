"""Spread rows over shards on a consistent-hash ring with bounded loads.

Every shard owns several points (virtual nodes) on a ring.  A row belongs to
the next point clockwise from its key's hash.  No shard takes more rows than
its bound; what overflows goes on clockwise to the next shard with room.  With
no slack all shards are full at the end, so their row counts differ by one at
most; with slack, fewer rows move when a shard is added.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiplens.llm.frames import numbered, order_key, stored, table

#: The ring has 2 to this power arcs of equal length; rows are counted by arc.
ARC_BITS = 12


def ring_owners(shards: int, virtual_nodes: int) -> list[int]:
    """The shard that owns each arc: the next virtual node clockwise, ties to the lowest shard."""
    arcs = 1 << ARC_BITS
    nodes: dict[int, int] = {}
    for shard in range(shards):
        for node in range(virtual_nodes):
            digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
            nodes.setdefault(int.from_bytes(digest, "big") % arcs, shard)
    owners, owner = [0] * arcs, nodes[min(nodes)]
    for arc in range(arcs - 1, -1, -1):
        owner = nodes.get(arc, owner)
        owners[arc] = owner
    return owners


def shard_limits(rows: int, shards: int, slack: float) -> list[int]:
    if slack > 0:
        return [math.ceil((1 + slack) * rows / shards)] * shards
    return [rows // shards + (shard < rows % shards) for shard in range(shards)]


def deal_arcs(counts: dict[int, int], shards: int, virtual_nodes: int, slack: float) -> list[tuple[int, int, int, int, int]]:
    """Pieces (arc, first row, end row, shard, first slot) that place every row of every arc.

    Each arc's owner takes what it has room for; the rest of the arc goes on
    clockwise.  The work depends on the number of arcs, not of rows.
    """
    owners = ring_owners(shards, virtual_nodes)
    limits, used, pieces, over = shard_limits(sum(counts.values()), shards, slack), [0] * shards, [], []

    def take(arc: int, start: int, shard: int) -> int:
        end = min(counts[arc], start + limits[shard] - used[shard])
        if end > start:
            pieces.append((arc, start, end, shard, used[shard]))
            used[shard] += end - start
        return max(start, end)

    for arc in sorted(counts):
        if (start := take(arc, 0, owners[arc])) < counts[arc]:
            over.append((arc, start))
    for arc, start in over:
        step = 1
        while start < counts[arc]:
            start = take(arc, start, owners[(arc + step) % len(owners)])
            step += 1
    return pieces


def shard_rows(rows: DataFrame, keys: Sequence[str], shards: int, virtual_nodes: int = 64, slack: float = 0.0) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, the row's place in its shard, gapless from 0.

    Select only the columns to carry along, since rows are shuffled.  Columns
    already named ``shard`` or ``slot`` are replaced.  Rows with equal keys
    start at the same place on the ring but are told apart when it overflows;
    null keys are keys like any other.  An empty table gives no rows.
    """
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    held = stored(rows.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_row"), order_key(F.lit(0), *[F.col(f"`{k}`") for k in keys]).alias("_key"))
                  .withColumn("_arc", F.shiftright("_key", 63 - ARC_BITS).cast("int"))
                  .withColumn("_tie", F.monotonically_increasing_id()), "ring-rows")
    counts = {r["_arc"]: r["count"] for r in held.groupBy("_arc").count().collect()}
    pieces = held.sparkSession.createDataFrame(deal_arcs(counts, shards, virtual_nodes, slack),
                                               "_of int, _start long, _end long, shard int, _slot long")
    placed = numbered(held, "_arc", ["_key", "_tie"], "_rank")
    here = (F.col("_arc") == F.col("_of")) & (F.col("_rank") >= F.col("_start")) & (F.col("_rank") < F.col("_end"))
    return (placed.join(F.broadcast(pieces), here)
            .select("_row.*", "shard", (F.col("_slot") + F.col("_rank") - F.col("_start")).alias("slot")))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents over 16 shards of equal row counts, with each text's size and checksum."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_rows(docs, ["doc_id"], shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
