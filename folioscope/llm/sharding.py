"""Moving documents between shards so that every shard meets a new capacity.

Which shard sends how many bytes to which is a minimum-cost flow from the old shards to the new
capacities, where staying costs nothing.  Documents travel in blocks, a fixed number per old
shard, so only block totals reach the driver, whatever the number of documents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioscope.llm.storage import written

# Blocks per old shard; a block is the unit that moves.
BLOCKS = 4096


def cheapest_flow(supply: Sequence[int], demand: Sequence[int], cost: np.ndarray) -> np.ndarray:
    """Units to send from each source to each sink at the least total cost.

    Successive shortest paths over the residual graph: each step sends as much as it can along
    the cheapest path that still has room.  Total supply must equal total demand.
    """
    if sum(supply) != sum(demand):
        raise ValueError("supply and demand differ")
    left, wanted = list(supply), list(demand)
    flow = np.zeros((len(left), len(wanted)), dtype=np.int64)
    while any(left):
        to_sink = np.full(len(wanted), np.inf)
        from_source = np.where(np.array(left) > 0, 0.0, np.inf)
        came_from = np.zeros(len(wanted), dtype=int)
        sent_back = np.full(len(left), -1)
        while True:
            reach = from_source[:, None] + cost
            better = reach.min(axis=0) < to_sink - 1e-12
            came_from[better] = reach.argmin(axis=0)[better]
            to_sink[better] = reach.min(axis=0)[better]
            back = np.where(flow > 0, to_sink[None, :] - cost, np.inf)
            shorter = back.min(axis=1) < from_source - 1e-12
            if not shorter.any():
                break
            sent_back[shorter] = back.argmin(axis=1)[shorter]
            from_source[shorter] = back.min(axis=1)[shorter]
        sink = int(np.where(np.array(wanted) > 0, to_sink, np.inf).argmin())
        path, j = [], sink
        while True:
            i = int(came_from[j])
            path.append((i, j, 1))
            if sent_back[i] < 0:
                break
            j = int(sent_back[i])
            path.append((i, j, -1))
        amount = min([left[i], wanted[sink], *(int(flow[a, b]) for a, b, way in path if way < 0)])
        for a, b, way in path:
            flow[a, b] += way * amount
        left[i] -= amount
        wanted[sink] -= amount
    return flow


def place_blocks(blocks: list[tuple[int, int, int, int]], shards: int, capacities: Sequence[int],
                 cost: np.ndarray | None = None) -> list[tuple[int, int, int, int]]:
    """New shard and first slot of every block (old shard, block, bytes, rows)."""
    old = max([shards, *(b[0] + 1 for b in blocks)])
    sizes = np.zeros(old, dtype=np.int64)
    for shard, _, size, _ in blocks:
        sizes[shard] += size
    if cost is None:
        cost = (np.arange(old)[:, None] != np.arange(shards)[None, :]).astype(float)
    left = cheapest_flow(sizes.tolist(), capacities, cost)
    placed = []
    # Large blocks first, so that small ones fill what is left of each transfer.
    for shard, block, size, rows in sorted(blocks, key=lambda b: (-b[2], b[0], b[1])):
        target = int(left[shard].argmax())
        left[shard, target] -= size
        placed.append((shard, block, target, rows))
    slots, out = [0] * shards, []
    for shard, block, target, rows in sorted(placed):
        out.append((shard, block, target, slots[target]))
        slots[target] += rows
    return out


def reshard(rows: DataFrame, old_shard: str, size: str, shards: int = 8, weights: Sequence[int] | None = None,
            blocks: int = BLOCKS) -> DataFrame:
    """``rows`` with columns ``shard`` and ``slot``, moving the fewest bytes.

    ``old_shard`` names an integer column from 0, ``size`` the bytes of each row.  The new
    shards' shares of all bytes follow ``weights``, equal by default.  Slots count each shard's
    rows from 0 without gaps.  Repeated rows and rows with null keys are placed like any other;
    an empty input gives an empty result.  ``rows`` must hold no column named ``block_``,
    ``row_``, ``shard`` or ``slot``.
    """
    # Written once, so that row numbers and with them the blocks don't change between reads.
    rows = written(rows.withColumn("row_", F.monotonically_increasing_id()), "rows-to-shard")
    rows = rows.withColumn("block_", F.pmod(F.xxhash64("row_"), F.lit(blocks)))
    totals = [tuple(r) for r in rows.groupBy(old_shard, "block_").agg(F.sum(size), F.count("*")).collect()]
    total = sum(t[2] for t in totals)
    weights = list(weights or [1] * shards)
    ends = [total * sum(weights[: k + 1]) // sum(weights) for k in range(shards)]
    capacities = [b - a for a, b in zip([0, *ends], ends)]
    places = rows.sparkSession.createDataFrame(
        place_blocks(totals, shards, capacities), f"`{old_shard}` int, block_ long, shard int, first_ long")
    order = Window.partitionBy(old_shard, "block_").orderBy("row_")
    return (
        rows.withColumn("slot", F.row_number().over(order).cast("long") - 1)
        .join(F.broadcast(places), [old_shard, "block_"])  # at most ``blocks`` rows for each old shard
        .withColumn("slot", F.col("slot") + F.col("first_"))
        .drop("block_", "row_", "first_")
    )


def rewrite_affected(placed: DataFrame, old_shard: str, path: str) -> list[int]:
    """Write the shards that gained or lost rows as new files under ``path``; return their numbers.

    Shards without a change are not written, so their old files stay in use.
    """
    moved = placed.filter(F.col(old_shard) != F.col("shard"))
    pairs = moved.select(old_shard, "shard").distinct().collect()  # at most old shards times new shards
    affected = sorted({s for pair in pairs for s in pair})
    # The rows of a block are together already and have neighbouring slots, so the texts aren't shuffled again.
    (
        placed.filter(F.col("shard").isin(affected))
        .sortWithinPartitions("shard", "slot")
        .write.option("compression", "zstd").partitionBy("shard").parquet(path)
    )
    return affected


def rewritten(placed: DataFrame, old_shard: str, path: str, shards: int = 8) -> DataFrame:
    """All rows of ``placed`` after :func:`rewrite_affected`: those of written shards come from their new files."""
    affected = rewrite_affected(placed, old_shard, path)
    stored = placed.sparkSession.read.schema(placed.schema).parquet(path).select(*placed.columns)
    if set(range(shards)) <= set(affected):
        return stored
    return stored.unionByName(placed.filter(~F.col("shard").isin(affected)))
