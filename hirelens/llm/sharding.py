"""Dealing documents out to shards of nearly equal size.

Texts are put in the order of their hash and cut into consecutive shards.
Equal texts have equal hashes and are never parted.  The smallest capacity
that lets a given number of shards hold everything is found by binary search,
filling shards one after the other to test a capacity.  Copies that take more
than an equal share have a shard to themselves, so that they do not set the
capacity of the others.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.session import fresh_dir, materialize

#: Leading hash bits that make up a group.  The driver gets one size for each of 2**GROUP_BITS groups at most.
GROUP_BITS = 16
#: Bytes that a document takes in a shard besides its text.
OVERHEAD = 16


def cuts(sizes: np.ndarray, capacity: int) -> list[int]:
    """The first group of each shard after the first when shards are filled up to ``capacity`` in order."""
    ends, found = np.cumsum(sizes), []
    start = int(np.searchsorted(ends, capacity, side="right"))
    while start < len(sizes):
        found.append(start)
        start = int(np.searchsorted(ends, ends[start - 1] + capacity, side="right"))
    return found


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least capacity by which ``shards`` consecutive shards hold groups of these sizes."""
    low, high = int(sizes.max(initial=0)), int(sizes.sum())
    while low < high:
        middle = (low + high) // 2
        if len(cuts(sizes, middle)) < shards:
            high = middle
        else:
            low = middle + 1
    return low


def deal(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each group: consecutive groups together, those above an equal share of the rest alone."""
    alone = np.zeros(len(sizes), bool)
    while (more := ~alone & (sizes * (shards - alone.sum()) > sizes[~alone].sum())).any():
        alone |= more
    others = sizes[~alone]
    starts = cuts(others, smallest_capacity(others, shards - int(alone.sum())))
    numbers = np.zeros(len(sizes), np.int64)
    numbers[~alone] = np.searchsorted(starts, np.arange(len(others)), side="right")
    numbers[alone] = np.arange(alone.sum()) + (len(starts) + 1 if len(others) else 0)
    return numbers


def assign_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """A shard and a place in it for every document, with shard sizes as equal as can be.

    Returns doc_id, size (bytes of text and OVERHEAD), text_crc32, law
    ("bytes"), shard, slot (0, 1, ... in each shard) and grown_shard (NULL).
    A NULL text counts as the empty one.  Repeated rows each get a slot.

    Documents are sorted by hash and id once, across tasks, so that copies of
    one text spread over as many tasks as they need; a document's slot follows
    from its place in that order.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("hash"))
    ordered = (rows.repartitionByRange("hash", "doc_id", "text_crc32").sortWithinPartitions("hash", "doc_id")
               .select("*", F.monotonically_increasing_id().alias("place")))
    ordered = materialize(ordered, fresh_dir(spark, "sharding"))

    group = F.shiftright("hash", 64 - GROUP_BITS)
    groups = (ordered.groupBy(group.alias("group")).agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
              .orderBy("group").toPandas())
    sizes = groups["size"].to_numpy(np.int64)
    numbers, n_rows = deal(sizes, shards), groups["rows"].to_numpy(np.int64)
    # Runs of groups in one shard: its number, the first group, and the place in the order where its slots count from.
    starts, runs, filled = np.flatnonzero(np.r_[True, numbers[1:] != numbers[:-1]][:len(numbers)]), [], {}
    before = np.r_[0, np.cumsum(n_rows)]
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(numbers)]):
        number = int(numbers[start])
        runs.append((number, int(groups["group"].iloc[start]), int(before[start]) - filled.get(number, 0)))
        filled[number] = filled.get(number, 0) + int(before[end] - before[start])

    # monotonically_increasing_id() has the task in its upper bits and the row in the lower 33.
    task = F.shiftright("place", 33)
    tasks = ordered.groupBy(task.alias("task")).agg(F.count("*").alias("n")).orderBy("task").toPandas()
    offsets = dict(zip(tasks["task"].tolist(), np.r_[0, np.cumsum(tasks["n"])].tolist()))
    offset = spark.createDataFrame(list(offsets.items()) or [(0, 0)], "task long, offset long")

    shard, shard_start = F.lit(0), F.lit(0)
    for number, least, rows_before in runs:
        shard = F.when(group >= least, number).otherwise(shard)
        shard_start = F.when(group >= least, rows_before).otherwise(shard_start)
    place = F.col("offset") + F.col("place").bitwiseAND((1 << 33) - 1)
    return ordered.withColumn("task", task).join(F.broadcast(offset), "task").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), shard.cast("int").alias("shard"),
        (place - shard_start).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
