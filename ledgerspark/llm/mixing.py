"""Interleave sources so that every stretch of the mixture keeps their target weights.

Each source's text is a row of equal blocks. As in proportionate fair (Pfair)
scheduling, the j-th of a source's b blocks in a period of n slots is released at slot
j n / b and due by (j + 1) n / b; each slot takes the released block with the earliest
deadline. Every source then stays within one block of its exact share at all times.
Blocks are a whole number of each source's text, so the weights are exact, and the
schedule of one period serves a mixture of any length.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A source with less text has all of it as its block, so that its repeats are spread out too.
BLOCK_CHARS = 65_536
# Slots of a period, beside one for each source; bounds the schedule that every task holds.
PERIOD = 100_000
# Default weights: each source's share of the text to this power, which lifts small sources.
DAMPING = 0.8


def earliest_deadline_first(blocks: list[int]) -> np.ndarray:
    """The source of each slot in a period in which source i has ``blocks[i]`` slots."""
    n = sum(blocks)
    released: list[tuple[int, int, int]] = []  # deadline, source, number of the block
    waiting = [(0, i, 0) for i in range(len(blocks))]  # release, source, number of the block
    heapq.heapify(waiting)
    slots = np.empty(n, np.int64)
    for slot in range(n):
        while waiting and waiting[0][0] <= slot:
            _, i, j = heapq.heappop(waiting)
            heapq.heappush(released, (-(-(j + 1) * n // blocks[i]), i, j))
        _, i, j = heapq.heappop(released)
        slots[slot] = i
        if j + 1 < blocks[i]:
            heapq.heappush(waiting, ((j + 1) * n // blocks[i], i, j + 1))
    return slots


def mix(docs: DataFrame, weights: dict | None = None, source: str = "source") -> DataFrame:
    """``docs`` plus ``mix_slot`` (order by it to read the mixture) and ``mix_pass``.

    Every document appears at least once. Sources that are short of their weight start
    over (``mix_pass`` counts from 0) until the one with the most text for its weight is
    used up, so the whole result has the target weights, measured in characters.
    A document belongs to the block in which it starts. Rows without a source form one
    source; each needs a positive weight if ``weights`` are given. An empty table gives
    no rows.
    """
    spark = docs.sparkSession
    size = F.length(F.coalesce("text", F.lit(""))) + 1
    found = [tuple(r) for r in docs.groupBy(source).agg(F.count("*"), F.sum(size)).collect()]
    wanted = [float(weights[k]) if weights else chars ** DAMPING for k, _, chars in found]
    longest = max((chars / w for (_, _, chars), w in zip(found, wanted)), default=0)
    quotas = [max(chars, int(longest * w)) for (_, _, chars), w in zip(found, wanted)]
    slots = [quota / min(BLOCK_CHARS, chars) for (_, _, chars), quota in zip(found, quotas)]
    periods = max(1, round(sum(slots) / PERIOD))
    blocks = [max(1, round(x / periods)) for x in slots]
    # Square roots of the row counts: neither the groups nor their number outgrow one task.
    plan = spark.createDataFrame(
        [(i, k, int(n ** 0.5) + 1, chars, quota, b) for i, ((k, n, chars), quota, b) in enumerate(zip(found, quotas, blocks))],
        "_no int, _source string, _groups int, _chars long, _quota long, _blocks long")
    own = [c for c in docs.columns if c not in ("mix_slot", "mix_pass")]
    sized = (docs.select(*own, size.cast("long").alias("_size"), F.xxhash64(*own).alias("_key"))
             .join(F.broadcast(plan), F.col(source).cast("string").eqNullSafe(F.col("_source"))).drop("_source")
             .withColumn("_group", F.pmod(F.col("_key"), F.col("_groups"))))
    # Running sums in two levels: over the groups of a source, then within each group.
    before = Window.partitionBy("_no").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sized.groupBy("_no", "_group").agg(F.sum("_size").alias("_sum"))
               .select("_no", "_group", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset")))
    within = Window.partitionBy("_no", "_group").orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    order = pd.DataFrame({"_no": earliest_deadline_first(blocks)})
    order["_turn"] = order.groupby("_no").cumcount()
    order["_slot"] = np.arange(len(order))
    schedule = spark.createDataFrame(order, "_no int, _turn long, _slot long")
    placed = sized.join(offsets, ["_no", "_group"]).withColumn(
        "_start", F.col("_offset") + F.coalesce(F.sum("_size").over(within), F.lit(0)))
    last = F.greatest(F.floor((F.col("_quota") - F.col("_start") - 1) / F.col("_chars")), F.lit(0))
    share = (F.col("_start") + F.col("mix_pass") * F.col("_chars")) / F.col("_quota")
    block = F.least(F.floor(share * F.col("_blocks") * periods), F.col("_blocks") * periods - 1)
    return (placed.withColumn("mix_pass", F.explode(F.sequence(F.lit(0).cast("long"), last.cast("long"))))
            .withColumn("_block", block).withColumn("_turn", F.col("_block") % F.col("_blocks"))
            .join(F.broadcast(schedule), ["_no", "_turn"])
            .select(*own, (F.floor(F.col("_block") / F.col("_blocks")) * len(order) + F.col("_slot")).alias("mix_slot"), "mix_pass"))
