"""Move documents between shards so that the fewest bytes change place.

Old shard sizes and new capacities make a transport problem over the shards.
Its cheapest flow says how many bytes go from each old shard to each new one.
Groups of equal documents lie in a fixed order in their shard, and each transfer
takes one run of that order, so most documents stay where they are.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarn.llm.common import free_name, saved, small_side, table
from tarn.session import new_work_dir, read_table

SHARDS = 16
#: Blocks of a shard whose sizes are summed before their rows are put in order.
BLOCKS = 1024


def cheapest_transfers(
    sizes: Sequence[int], capacities: Sequence[int], cost: Callable[[int, int], int] = lambda old, new: int(old != new)
) -> dict[tuple[int, int], int]:
    """Bytes to send from each old shard to each new one at the least total cost.

    Successive shortest paths: each step finds the cheapest way to bring bytes
    from a shard with bytes left to one with room, also by taking back earlier
    transfers.  The capacities must hold all bytes.
    """
    if sum(sizes) > sum(capacities):
        raise ValueError("the new shards cannot hold all bytes")
    left, room, flow = list(sizes), list(capacities), {}
    olds, news = range(len(sizes)), range(len(capacities))
    while any(left):
        distance: dict[tuple[str, int], float] = {("old", i): 0 for i in olds if left[i]}
        via: dict[tuple[str, int], tuple[str, int]] = {}
        changed = True
        while changed:  # Bellman-Ford, since taking back has a negative cost
            changed = False
            for i in olds:
                for j in news:
                    there, back = ("old", i), ("new", j)
                    steps = [(there, back, cost(i, j))] + ([(back, there, -cost(i, j))] if flow.get((i, j)) else [])
                    for a, b, price in steps:
                        if distance.get(a, float("inf")) + price < distance.get(b, float("inf")):
                            distance[b], via[b], changed = distance[a] + price, a, True
        end = min((("new", j) for j in news if room[j]), key=lambda node: distance.get(node, float("inf")))
        path = [end]
        while path[-1] in via:
            path.append(via[path[-1]])
        pairs = list(zip(path[1:], path))
        amount = min(left[path[-1][1]], room[end[1]], *(flow[b[1], a[1]] for a, b in pairs if a[0] == "new"))
        for a, b in pairs:
            if a[0] == "old":
                flow[a[1], b[1]] = flow.get((a[1], b[1]), 0) + amount
            else:
                flow[b[1], a[1]] -= amount
        left[path[-1][1]] -= amount
        room[end[1]] -= amount
    return {pair: amount for pair, amount in flow.items() if amount}


def near_equal(total: int, shards: int) -> list[int]:
    """Capacities that differ by one byte at most."""
    return [total // shards + (i < total % shards) for i in range(shards)]


def even_room(room: Sequence[int], needed: int) -> list[int]:
    """Lower the room of all shards alike until they hold ``needed`` bytes in total; overfull shards have none."""
    room = [max(r, 0) for r in room]
    spare = sum(room) - needed
    for rank, j in enumerate(sorted(range(len(room)), key=room.__getitem__)):
        cut = min(room[j], -(-spare // (len(room) - rank)))
        room[j] -= cut
        spare -= cut
    return room


def place_parts(parts: Sequence[tuple[int, int]], room: list[int]) -> list[int]:
    """A shard for each large part ``(old shard, bytes)``, taken out of ``room``: its own if it fits there, else the emptiest."""
    shards = [0] * len(parts)
    for i in sorted(range(len(parts)), key=lambda i: -parts[i][1]):
        old, size = parts[i]
        shards[i] = old if old < len(room) and room[old] >= size else room.index(max(room))
        room[shards[i]] -= size
    return shards


def transfer_runs(sizes: dict[int, int], room: Sequence[int]) -> list[tuple[int, int, int, int]]:
    """Cut the bytes of each old shard into runs ``(old, new, low, high)`` by the cheapest flow; what stays comes first."""
    transfers = cheapest_transfers([sizes.get(i, 0) for i in range(max(sizes, default=-1) + 1)], room)
    runs, at = [], {}
    for old, new in sorted(transfers, key=lambda pair: (pair[0], pair[0] != pair[1], pair[1])):
        low = at.get(old, 0)
        at[old] = low + transfers[old, new]
        runs.append((old, new, low, at[old]))
    return runs


def group_places(groups: DataFrame, unit: Sequence[str], room: Sequence[int]) -> DataFrame:
    """A new shard for every group ``(*unit, bytes)``: groups lie in order of size, and each goes where its middle belongs.

    Large groups come first, so the borders between shards fall among small ones.
    """
    sizes = {r["old_shard"]: r["bytes"] for r in groups.groupBy("old_shard").agg(F.sum("bytes").alias("bytes")).collect()}
    runs = transfer_runs(sizes, even_room(room, sum(sizes.values())))
    runs_table = F.broadcast(table(groups.sparkSession, runs, "run_shard int, shard int, low long, high long"))
    cell = ["old_shard", "tier", "block"]
    groups = groups.withColumn("tier", -F.floor(F.log2("bytes"))).withColumn("block", F.pmod(F.xxhash64(*unit), F.lit(BLOCKS)))
    earlier = Window.partitionBy("old_shard").orderBy("tier", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = groups.groupBy(*cell).agg(F.sum("bytes").alias("held"))
    starts = small_side(saved(starts.select(*cell, F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("start")), "reshard_blocks"))
    within = Window.partitionBy(*cell).orderBy(*unit)
    middle = F.col("start") + F.sum("bytes").over(within) - F.ceil(F.col("bytes") / 2)
    groups = groups.join(starts, cell).withColumn("middle", middle)
    return groups.join(runs_table, (F.col("old_shard") == F.col("run_shard")) & F.col("middle").between(F.col("low"), F.col("high") - 1)).select(
        *unit, "shard"
    )


def with_slots(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add a ``slot`` to rows with a ``shard``: gapless from 0 in each shard, numbered block by block."""
    blocked = saved(rows.withColumn("block", F.pmod(F.xxhash64(*order), F.lit(BLOCKS))), "reshard_rows")
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = blocked.groupBy("shard", "block").agg(F.count("*").alias("rows"))
    counts = F.broadcast(counts.select("shard", "block", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first")))  # BLOCKS per shard
    number = F.row_number().over(Window.partitionBy("shard", "block").orderBy(*order))
    return blocked.join(counts, ["shard", "block"]).withColumn("slot", F.col("first") + number - 1).drop("block", "first")


def reshard(docs: DataFrame, capacities: Callable[[int], Sequence[int]], group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Give every row of ``docs`` a new ``shard`` and a gapless ``slot`` in it.

    ``docs`` is a saved table with ``old_shard`` (from 0), ``size`` above 0,
    the columns ``group`` and the columns ``order``, which tell rows apart;
    ``capacities`` maps the total size to the new shards' capacities.  Rows of
    a shard that agree in ``group`` stay together unless they are more than a
    new shard holds.  Groups with over an eighth of a shard's bytes or rows,
    at most sixteen per shard, are placed one by one; the cheapest flow moves
    the rest.  Only their sizes reach the driver.
    """
    unit = ["old_shard", *group]
    groups = saved(docs.groupBy(*unit).agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")), "reshard_groups")
    total, count = groups.agg(F.coalesce(F.sum("bytes"), F.lit(0)), F.coalesce(F.sum("rows"), F.lit(0))).first()
    room = list(capacities(total))
    is_large = (F.col("bytes") * 8 * len(room) > total) | (F.col("rows") * 8 * len(room) > count)
    smallest = max(min(room), 1)
    # pieces are dealt by hash, so they vary in size; a quarter more of them than needed leaves room for that
    pieces = F.when(F.col("bytes") <= smallest, 1).otherwise(F.ceil(F.col("bytes") * 1.25 / smallest))
    large = groups.where(is_large).select(*unit, pieces.cast("long").alias("pieces"))
    marked = docs.join(F.broadcast(large), unit, "left").withColumn("piece", F.pmod(F.xxhash64(*order), "pieces")).drop("pieces")
    parts = marked.where("piece is not null").groupBy(*unit, "piece").agg(F.sum("size").alias("bytes")).orderBy(*unit, "piece")
    rows = parts.collect()
    shards = place_parts([(r["old_shard"], r["bytes"]) for r in rows], room)
    schema = parts.drop("bytes").withColumn("shard", F.lit(0)).schema
    placed = docs.sparkSession.createDataFrame([(*r[:-1], shard) for r, shard in zip(rows, shards)], schema)
    small = group_places(groups.where(~is_large), unit, room)
    alone = marked.where("piece is not null").join(F.broadcast(placed), [*unit, "piece"])
    together = marked.where("piece is null").join(small, unit)
    return with_slots(alone.unionByName(together).select(*docs.columns, "shard"), order)


def rewrite_affected(docs: DataFrame, shards: DataFrame, key: str, folder: str, shard: str = "shard") -> list[int]:
    """Write the shards that gain or lose rows, one folder ``shard=N`` each, and return their numbers.

    ``shards`` holds a unique ``key`` with ``old_shard``, the column ``shard``
    and others to write beside those of ``docs``.  Files of other shards need
    no change.
    """
    moved = shards.where(F.col("old_shard") != F.col(shard))
    changed = sorted({r[0] for side in ("old_shard", shard) for r in moved.select(side).distinct().collect()})
    part = shards.where(F.col(shard).isin(changed))
    docs.join(part.drop("old_shard"), key).write.partitionBy(shard).parquet(folder)
    return changed


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Move all documents from shards by text hash to shards of near equal bytes.

    Equal texts stay together unless their copies exceed a shard.  Null texts
    count as empty; an empty table gives no rows.  Rows may repeat, and the
    table may have further columns of any name.  The shards that change are
    written with all columns of their documents, and sizes and checksums come
    from the written texts.
    """
    docs = read_table(spark, sf_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    size, checksum = (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32")
    # ids can repeat, places in the table's files cannot
    key, shard, slot = (free_name(docs, stem) for stem in ("place", "shard", "slot"))
    docs = docs.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias(key))
    text_hash = F.xxhash64(text)
    sized = docs.select(
        F.col(key).alias("place"), "doc_id", size, checksum, text_hash.alias("text_hash"), F.pmod(text_hash, F.lit(SHARDS)).cast("int").alias("old_shard")
    )
    moved = reshard(saved(sized, "reshard"), lambda total: near_equal(total, SHARDS), ["text_hash", "size", "text_crc32"], ["place"])
    moved = saved(moved.drop("text_hash"), "reshard_plan")
    folder = new_work_dir(spark, "shards")
    plan = moved.select(F.col("place").alias(key), "old_shard", F.col("shard").alias(shard), F.col("slot").alias(slot))
    changed = rewrite_affected(docs, plan, key, folder, shard)
    written = spark.read.schema(docs.join(plan.drop("old_shard"), key).schema).parquet(folder)
    rows = written.select("doc_id", size, checksum, F.col(shard).alias("shard"), F.col(slot).alias("slot"))
    rows = rows.union(moved.where(~F.col("shard").isin(changed)).select("doc_id", "size", "text_crc32", "shard", "slot"))
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
