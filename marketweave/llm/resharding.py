"""Resharding of a corpus so that the fewest bytes move.

Documents are counted in blocks by a hash of their text. A minimum-cost flow
from the old shards' sizes to the new shards' capacities, where bytes that stay
cost nothing and bytes that move cost one each, says how much goes where; whole
blocks then carry it out, and only files of shards that gain or lose rows are
written again.
"""

from __future__ import annotations

from collections import defaultdict, deque
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Blocks over all old shards; the driver holds one size for each.
BLOCKS = 8192
#: A block larger than this share of a new shard is handled in PARTS parts.
LARGE_SHARE = 1 / 32
PARTS = 64


def cheapest_transfers(sizes: list[int], capacities: list[int]) -> dict[tuple[int, int], int]:
    """Bytes to go from each old to each new shard at the least cost; the capacities must take all sizes.

    Successive shortest paths: each round sends as much as fits along the
    cheapest path left between the source and the sink.
    """
    old, new = len(sizes), len(capacities)
    source, sink = old + new, old + new + 1
    room: dict[tuple[int, int], int] = defaultdict(int)
    cost: dict[tuple[int, int], int] = defaultdict(int)
    near: dict[int, set[int]] = defaultdict(set)

    def edge(a: int, b: int, capacity: int, price: int) -> None:
        room[a, b] = capacity
        cost[a, b], cost[b, a] = price, -price
        near[a].add(b)
        near[b].add(a)

    for i, size in enumerate(sizes):
        edge(source, i, size, 0)
        for j in range(new):
            edge(i, old + j, size, int(i != j))
    for j, capacity in enumerate(capacities):
        edge(old + j, sink, capacity, 0)
    while True:
        far, came, queue = {source: 0}, {}, deque([source])
        while queue:
            a = queue.popleft()
            for b in near[a]:
                if room[a, b] > 0 and (b not in far or far[a] + cost[a, b] < far[b]):
                    far[b], came[b] = far[a] + cost[a, b], a
                    queue.append(b)
        if sink not in far:
            return {(i, j): room[old + j, i] for i in range(old) for j in range(new) if room[old + j, i]}
        path, node = [], sink
        while node != source:
            path.append((came[node], node))
            node = came[node]
        amount = min(room[e] for e in path)
        for a, b in path:
            room[a, b] -= amount
            room[b, a] += amount


@dataclass
class Cell:
    """A block of one old shard, or part of it: its rows and bytes, its new shard and the rows before it there."""

    old: int
    block: int
    part: int
    rows: int
    size: int
    shard: int = -1
    offset: int = 0


def place_cells(cells: list[Cell], shards: int) -> None:
    """Give every cell its new shard and offset.

    The parts of a block stay together unless the block outgrows a shard. The
    largest blocks are placed first, each where most of its old shard's transfer
    is still open, so that in the end shards differ by about the smallest blocks.
    """
    capacity = -(-sum(c.size for c in cells) // shards)
    held, block_size = defaultdict(int), defaultdict(int)
    for c in cells:
        held[c.old] += c.size
        block_size[c.old, c.block] += c.size
    groups: dict[tuple[int, int, int], list[Cell]] = defaultdict(list)
    for c in cells:
        groups[c.old, c.block, c.part if block_size[c.old, c.block] > capacity else 0].append(c)
    transfers = cheapest_transfers([held[i] for i in range(max(held, default=-1) + 1)], [capacity] * shards)
    pending, free = defaultdict(int, transfers), [capacity] * shards
    for (old, *_), group in sorted(groups.items(), key=lambda x: (-sum(c.size for c in x[1]), x[0])):
        size = sum(c.size for c in group)
        shard = max(range(shards), key=lambda j: (pending[old, j], -j))
        if pending[old, shard] < size or free[shard] < size:
            shard = max(range(shards), key=lambda j: (min(free[j], size), j == old, free[j]))
        pending[old, shard] -= size
        free[shard] -= size
        for c in group:
            c.shard = shard
    filled = [0] * shards
    for c in sorted(cells, key=lambda c: (c.old, c.block, c.part)):
        c.offset = filled[c.shard]
        filled[c.shard] += c.rows


def assign_shards(docs: DataFrame, shards: int, old_shard: Column, old_shards: int, blocks: int = BLOCKS) -> DataFrame:
    """Add to every row _size, _old, _block, _part, _shard and _offset; no row is shuffled.

    ``_shard`` runs from 0 to ``shards`` - 1 and ``_old`` is ``old_shard``, from
    0 to ``old_shards`` - 1. Shards get nearly equal bytes: a row counts its
    text's UTF-8 bytes plus 1, a null text as empty. Equal texts of one old shard
    stay together unless they outgrow a new one. Older columns of these names are
    replaced.
    """
    text = F.coalesce("text", F.lit(""))
    bucket = F.pmod(F.xxhash64(text), F.lit(max(1, blocks // old_shards))).cast("int")
    rows = docs.withColumns({"_size": (F.octet_length(text) + 1).cast("long"), "_old": old_shard.cast("int"), "_block": bucket})
    sizes = rows.groupBy("_old", "_block").agg(F.sum("_size").alias("size")).collect()
    limit = LARGE_SHARE * sum(r["size"] for r in sizes) / shards
    large = [r["_block"] for r in sizes if r["size"] > limit]
    rows = rows.withColumn("_part", F.when(F.col("_block").isin(large), F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))).otherwise(0).cast("int"))
    counted = rows.groupBy("_old", "_block", "_part").agg(F.count("*").alias("n"), F.sum("_size").alias("size")).collect()
    cells = [Cell(r["_old"], r["_block"], r["_part"], r["n"], r["size"]) for r in counted]
    place_cells(cells, shards)
    plan = docs.sparkSession.createDataFrame([(c.old, c.block, c.part, c.shard, c.offset) for c in cells],
                                             "_old int, _block int, _part int, _shard int, _offset long")
    return rows.join(F.broadcast(plan), ["_old", "_block", "_part"])


def write_affected_shards(assigned: DataFrame, folder: str) -> None:
    """Write each shard that gains or loses rows into ``folder``, as ``shard=N``.

    Shards that keep exactly their old rows are left out: their files stay valid.
    """
    moved = assigned.where("_shard != _old").select(F.explode(F.array("_shard", "_old")).alias("shard")).distinct()
    affected = [r["shard"] for r in moved.collect()]
    rows = assigned.where(F.col("_shard").isin(affected)).withColumn("shard", F.col("_shard"))
    (rows.repartition("_shard", "_old", "_block", "_part").drop("_size", "_old", "_block", "_part", "_shard", "_offset")
     .write.partitionBy("shard").parquet(folder))


def shard_table(docs: DataFrame, shards: int = 16, old_shards: int = 12) -> DataFrame:
    """Where each document goes when a corpus laid out by text hash over ``old_shards`` grows to ``shards``.

    ``slot`` numbers the rows of a shard from 0 without gaps: by block, part,
    doc_id and checksum.
    """
    text = F.coalesce("text", F.lit(""))
    assigned = assign_shards(docs.select("doc_id", "text"), shards, F.pmod(F.xxhash64(text, F.lit("layout")), F.lit(old_shards)), old_shards)
    rows = assigned.select("doc_id", "_size", F.crc32(text).alias("text_crc32"), "_old", "_block", "_part", "_shard", "_offset")
    order = Window.partitionBy("_old", "_block", "_part").orderBy("doc_id", "text_crc32")
    return rows.select("doc_id", F.col("_size").alias("size"), "text_crc32", F.lit("bytes").alias("law"), F.col("_shard").alias("shard"),
                       (F.col("_offset") + F.row_number().over(order) - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
                       F.col("_old").alias("old_shard"))
