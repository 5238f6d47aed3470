"""Resharding by minimum-cost flow: new shard capacities are met by moving the fewest bytes.

Rows lie in slots of their old shards, large rows first, and each file of a shard
holds a range of slots. A flow from old shards to new ones says how many rows go
where; those that leave a shard are taken from its end. So only the last files of
a shard are written again, and all others stay as they are.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stillwater.session import ensure_checkpoint_dir

# Bytes of rows in a file, on average; also what one task numbers and writes at once.
FILE_BYTES = 64_000_000


@dataclass(frozen=True)
class Transfer:
    """``rows`` rows of shard ``source`` go to shard ``target``."""

    source: int
    target: int
    rows: int


def equal_capacities(rows: int, shards: int) -> list[int]:
    """Shard sizes that sum to ``rows`` and differ by one at most."""
    return [rows // shards + (i < rows % shards) for i in range(shards)]


def cheapest_transfers(sizes: list[int], capacities: list[int], row_bytes: list[float]) -> list[Transfer]:
    """The flow that fills ``capacities`` from old shards of ``sizes`` rows and moves the fewest bytes.

    Keeping a row costs nothing; moving one costs its shard's ``row_bytes``. The
    flow is sent along shortest paths of the network source, old shards, new
    shards, sink, one path after the other.
    """
    if sum(sizes) != sum(capacities):
        raise ValueError(f"capacities hold {sum(capacities)} rows, the shards have {sum(sizes)}")
    old, new = len(sizes), len(capacities)
    sink = old + new + 1
    graph: list[dict[int, list[float]]] = [{} for _ in range(sink + 1)]  # to: [room, cost]

    def connect(a: int, b: int, room: int, cost: float) -> None:
        graph[a][b], graph[b][a] = [room, cost], [0, -cost]

    for i, size in enumerate(sizes):
        connect(0, 1 + i, size, 0)
        for j in range(new):
            connect(1 + i, 1 + old + j, size, 0 if i == j else row_bytes[i])
    for j, capacity in enumerate(capacities):
        connect(1 + old + j, sink, capacity, 0)

    height = [0.0] * (sink + 1)  # keeps the costs of remaining edges from being negative
    left = sum(sizes)
    while left:
        cost, before, queue = {0: 0.0}, {}, [(0.0, 0)]
        while queue:
            so_far, a = heapq.heappop(queue)
            if so_far > cost[a]:
                continue
            for b, (room, price) in graph[a].items():
                through = so_far + max(0.0, price + height[a] - height[b])
                if room and through < cost.get(b, float("inf")):
                    cost[b], before[b] = through, a
                    heapq.heappush(queue, (through, b))
        far = max(cost.values())
        height = [h + cost.get(i, far) for i, h in enumerate(height)]
        path = [sink]
        while path[-1]:
            path.append(before[path[-1]])
        steps = list(zip(path[1:], path, strict=False))
        amount = min(graph[a][b][0] for a, b in steps)
        for a, b in steps:
            graph[a][b][0] -= amount
            graph[b][a][0] += amount
        left -= amount
    flow = ((i, j, graph[1 + old + j][1 + i][0]) for i in range(old) for j in range(new))
    return [Transfer(i, j, int(rows)) for i, j, rows in flow if rows]


def store_shards(rows: DataFrame, shard: str, size: str, order: list[str], path: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Writes ``rows`` below ``path`` with gapless slots from 0 in each shard, larger rows first.

    A shard is cut into chunks by size class and then by hash, so that no chunk
    outgrows ``file_bytes`` by much; each has a folder of its own and a range of
    slots. ``order`` settles ties and should tell rows apart. Returns the stored
    rows: the given columns in the struct ``row``, and shard, chunk, slot and size.
    """
    spark = rows.sparkSession
    packed = rows.select(F.struct("*").alias("row"), F.col(shard).cast("int").alias("shard"), F.coalesce(F.col(size), F.lit(0)).cast("bigint").alias("size"))
    packed = packed.withColumn("kind", F.ceil(F.log2(F.col("size").cast("double") + 1)).cast("int"))
    largest = packed.groupBy("shard", "kind").agg(F.sum("size").alias("bytes")).groupBy("kind").agg(F.max("bytes")).collect()
    parts, first, used = {}, {}, 0
    for kind, most in sorted(largest, reverse=True):
        parts[kind], first[kind] = int(most // file_bytes) + 1, used
        used += parts[kind]

    def of_kind(values: dict[int, int]) -> Column:
        return F.element_at(F.create_map(*[F.lit(x) for item in (values or {0: 1}).items() for x in item]), F.col("kind"))

    ties = [F.col("row")[c] for c in order]
    packed = packed.withColumn("chunk", (of_kind(first) + F.pmod(F.xxhash64(*ties), of_kind(parts))).cast("int")).drop("kind")
    earlier = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    counts = packed.groupBy("shard", "chunk").agg(F.count("*").alias("n"))
    starts = counts.select("shard", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    # The texts are shuffled once, to be numbered; they are written where that puts them.
    place = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy(F.desc("size"), *ties)) - 1
    numbered = packed.withColumn("place", place).join(starts, ["shard", "chunk"])
    stored = numbered.select("row", "size", (F.col("start") + F.col("place")).cast("bigint").alias("slot"), "shard", "chunk")
    stored.write.partitionBy("shard", "chunk").parquet(path)
    return spark.read.schema(stored.schema).parquet(path)


def _slot_ranges(spark: SparkSession, moves: list[Transfer]) -> DataFrame:
    """For each transfer, the old slots [first, end) that it takes and the new slot that the first becomes."""
    taken: dict[int, int] = {}
    filled: dict[int, int] = {}
    ranges = []
    for move in sorted(moves, key=lambda m: m.source != m.target):  # what stays comes first, at either end
        first, becomes = taken.get(move.source, 0), filled.get(move.target, 0)
        ranges.append((move.source, first, first + move.rows, move.target, becomes))
        taken[move.source], filled[move.target] = first + move.rows, becomes + move.rows
    return spark.createDataFrame(ranges, "source int, first bigint, end bigint, target int, becomes bigint")


def reshard_files(rows: DataFrame, shards: int, old_shard: str, size: str, order: list[str], path: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Stores ``rows`` by their old shards and evens these out to row counts that differ by one at most.

    ``old_shard`` says where a row lies now (0 to ``shards`` - 1, fewer or none
    used so far). ``path``/old holds the shards as they were. Only files with rows
    that leave are written again, to ``path``/new, where the rows that stay keep
    their slots and those that come in follow the ones already there. Returns all
    rows as the files hold them: the given columns in the struct ``row``, and
    old_shard, shard and slot. The driver sees the row counts of the shards and
    the transfers, not more than the square of their number.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    lying = store_shards(rows, old_shard, size, order, f"{path}/old", file_bytes)
    found = {r[0]: r for r in lying.groupBy("shard").agg(F.count("*"), F.avg("size")).collect()}
    sizes = [found[i][1] if i in found else 0 for i in range(shards)]
    moves = cheapest_transfers(sizes, equal_capacities(sum(sizes), shards), [found[i][2] if i in found else 0 for i in range(shards)])
    ranges = F.broadcast(_slot_ranges(spark, moves))
    taken = (F.col("shard") == F.col("source")) & (F.col("slot") >= F.col("first")) & (F.col("slot") < F.col("end"))
    # One row for each file at most, which is few against the bytes in it.
    losing = F.broadcast(lying.select("shard", "chunk", "slot").join(ranges.where("source <> target"), taken, "left_semi").select("shard", "chunk").distinct().checkpoint())
    dealt = lying.join(losing, ["shard", "chunk"], "left_semi").join(ranges, taken)
    moved = dealt.select("row", (F.col("slot") - F.col("first") + F.col("becomes")).alias("slot"), "target", F.col("shard").alias("old_shard"), "chunk")
    moved.write.partitionBy("target", "old_shard", "chunk").parquet(f"{path}/new")
    moved = spark.read.schema(moved.schema).parquet(f"{path}/new")
    kept = lying.join(losing, ["shard", "chunk"], "left_anti")
    return kept.select("row", F.col("shard").alias("old_shard"), "shard", "slot").union(moved.select("row", "old_shard", "target", "slot"))
