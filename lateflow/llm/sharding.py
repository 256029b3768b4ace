"""Moving a corpus to new shard sizes with the fewest bytes on the way.

How many bytes go from each present shard to each new one is a minimum-cost flow over shard sizes:
bytes that stay cost nothing, bytes that move cost one each. Every present shard is then laid out on
a byte axis and cut at the flow's amounts. Equal texts are laid out as one and never cut apart, so all copies
of a text go to one shard; only a text with more copies than one task should hold is spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lateflow.llm.storage import saved

#: Ranges of text hashes that each present shard is laid out by, at least.
RANGES = 64

#: Documents that are numbered together, and copies of one text that stay together, at most on average.
GROUP_ROWS = 1_000_000


def cheapest_flow(supply: list[int], room: list[int], cost: list[list[int]]) -> list[list[int]]:
    """Amounts from every source to every sink that use up ``supply`` within ``room`` at the least total cost.

    Successive cheapest augmenting paths over the residual graph; the graph has one node a shard.
    """
    if sum(supply) > sum(room):
        raise ValueError("the new shards are too small")
    sources, sinks = range(len(supply)), range(len(room))
    flow, left, free = [[0] * len(room) for _ in sources], list(supply), list(room)
    while any(left):
        away = [0 if left[i] else None for i in sources]
        to, came, back = [None] * len(room), [-1] * len(room), [-1] * len(supply)
        changed = True
        while changed:
            changed = False
            for i in sources:
                for j in sinks:
                    if away[i] is not None and (to[j] is None or away[i] + cost[i][j] < to[j]):
                        to[j], came[j], changed = away[i] + cost[i][j], i, True
                    if to[j] is not None and flow[i][j] and (away[i] is None or to[j] - cost[i][j] < away[i]):
                        away[i], back[i], changed = to[j] - cost[i][j], j, True
        end = min((j for j in sinks if free[j]), key=lambda j: (to[j], j))
        path, j = [], end
        while True:
            i = came[j]
            path.append((i, j, 1))
            if back[i] < 0:
                break
            j = back[i]
            path.append((i, j, -1))
        amount = min([left[path[-1][0]], free[end], *(flow[i][j] for i, j, way in path if way < 0)])
        for i, j, way in path:
            flow[i][j] += way * amount
        left[path[-1][0]] -= amount
        free[end] -= amount
    return flow


def reshard(documents: DataFrame, present: Column, shards: int, share: list[float] | None = None) -> DataFrame:
    """The documents with their new ``shard`` (0 to shards - 1) and ``slot``, gapless from 0 in each shard.

    ``present`` is the shard (from 0, the same for no more than a few thousand values) where a row lies
    now; ``share`` gives the new shards' relative capacities, equal by default. A row weighs the UTF-8
    bytes of its text plus one; a null text weighs one. Copies of a text count to the lowest shard that has
    one. Shard sizes miss their share by less than the copies of one text for each cut. Columns named shard
    or slot are replaced. `rewrite` stores the shards that change.
    """
    own = [c for c in documents.columns if c not in ("shard", "slot")]
    ranges = max(RANGES, documents.count() // GROUP_ROWS)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    named = documents.withColumns({"__here": present.cast("long"), "__size": size, "__text": F.xxhash64("text", F.lit(1))})
    # copies beyond a task's worth are told apart by their document, as many ways as it takes
    copies = named.groupBy("__text").agg(F.count("*").alias("__copies"), F.min("__here").alias("__home")).where("__copies > 1")
    put = named.join(saved(copies), "__text", "left").withColumns({
        "__from": F.coalesce("__home", "__here"),
        "__range": F.pmod("__text", F.lit(ranges)),
        "__salt": F.coalesce(F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("__copies") / GROUP_ROWS)), F.lit(0)),
    })
    group = ["__from", "__range", "__salt"]
    sizes = saved(put.groupBy(*group).agg(F.sum("__size").alias("bytes")))
    held = {r["__from"]: r["bytes"] for r in sizes.groupBy("__from").agg(F.sum("bytes").alias("bytes")).collect()}  # one row a shard
    total, weights = sum(held.values()), share or [1.0] * shards
    ends = [round(total * sum(weights[: k + 1]) / sum(weights)) for k in range(shards)]
    room = [b - a for a, b in zip([0, *ends], ends)]
    names = sorted(held)
    flow = cheapest_flow([held[n] for n in names], room, [[int(n != j) for j in range(shards)] for n in names])

    cuts = []
    for name, amounts in zip(names, flow):
        at = 0
        for j in sorted(range(shards), key=lambda j: j != name):
            if amounts[j]:
                at += amounts[j]
                cuts.append((name, at, j))
    target = F.lit(None).cast("int")
    for name, end, j in reversed(cuts):
        target = F.when((F.col("__from") == name) & (F.col("__middle") < end), j).otherwise(target)

    before = Window.partitionBy("__from").orderBy("__range", "__salt").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(*group, F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("__shift"))
    inside = Window.partitionBy(*group).orderBy("__text", "doc_id")
    up_to = F.sum("__size").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    placed = put.withColumn("__end", up_to).join(shifts, group)
    bounds = Window.partitionBy(*group, "__text")
    placed = placed.withColumn("__middle", F.col("__shift") + (F.max("__end").over(bounds) + F.min(F.col("__end") - F.col("__size")).over(bounds)) / 2)
    placed = placed.withColumn("shard", target).withColumn("__own", F.row_number().over(Window.partitionBy(*group, "shard").orderBy("__end")) - 1)
    placed = placed.select(*own, *group, "shard", "__own")

    untouched = [n for n, amounts in zip(names, flow) if n < shards and amounts[n] == held[n] == room[n]]
    written = saved(placed.where(~F.col("__from").isin(untouched)) if untouched else placed)
    if untouched:
        written = written.unionByName(placed.where(F.col("__from").isin(untouched)))
    counts = written.groupBy("shard", *group).count()
    earlier = Window.partitionBy("shard").orderBy(*group).rowsBetween(Window.unboundedPreceding, -1)
    slots = counts.select("shard", *group, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("__first"))
    return written.join(slots, ["shard", *group]).withColumn("slot", F.col("__first") + F.col("__own")).select(*own, "shard", "slot")


def rewrite(placed: DataFrame, present: Column, folder: str) -> list[int]:
    """Store every shard that gains or loses a row as ``folder/shard=...``, in the order of its slots.

    ``placed`` comes from `reshard`, with the column behind ``present`` among its own. Returns the shards
    written; the files of all others stay right as they are. The folder must not exist yet.
    """
    placed = saved(placed.withColumn("__here", present))
    ends = placed.where(F.col("__here") != F.col("shard")).select(F.explode(F.array("__here", F.col("shard").cast("long"))).alias("shard"))
    changed = sorted(r["shard"] for r in ends.distinct().collect())  # one row a shard
    rows = placed.drop("__here").where(F.col("shard").isin(changed))
    rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
    return changed
