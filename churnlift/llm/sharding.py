"""Shards of near equal bytes from groups that must stay together.

Karmarkar-Karp differencing starts with one partial partition per group, which
has the group's size in one shard and nothing in the others.  The two with
the largest spread are combined again and again, the heavy shards of one with the light
ones of the other, until one partition is left.  Blocks of groups are solved in
parallel; what they leave are partial partitions too, a few numbers each, which the same
procedure combines.
"""

from __future__ import annotations

import heapq
import itertools

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlift.llm.tables import read_documents
from churnlift.session import ensure_checkpoint_dir

SHARDS = 16
#: Groups solved by one task, and rows numbered by one.
BLOCK_GROUPS, BLOCK_ROWS = 100_000, 500_000


def difference(partials: list[tuple[int, ...]]) -> list[list[int]]:
    """For every partial partition, the shard that each of its positions goes to.

    Each partial partition has the same number of sizes.
    """
    if not partials:
        return []
    shards, order = len(partials[0]), itertools.count()
    nodes: list[tuple] = []
    heap = []
    for sizes in partials:
        ranked = sorted(range(shards), key=lambda i: -sizes[i])
        low = sizes[ranked[-1]]
        heapq.heappush(heap, (low - sizes[ranked[0]], next(order), [sizes[i] - low for i in ranked], len(nodes)))
        nodes.append((ranked,))
    while len(heap) > 1:
        (_, _, a, at_a), (_, _, b, at_b) = heapq.heappop(heap), heapq.heappop(heap)
        sums = [x + y for x, y in zip(a, reversed(b))]
        ranked = sorted(range(shards), key=lambda i: -sums[i])
        low = sums[ranked[-1]]
        heapq.heappush(heap, (low - sums[ranked[0]], next(order), [sums[i] - low for i in ranked], len(nodes)))
        nodes.append((ranked, at_a, at_b))
    labels: dict[int, list[int]] = {len(nodes) - 1: list(range(shards))}
    for at in range(len(nodes) - 1, -1, -1):
        own = [0] * shards
        for label, position in zip(labels.pop(at), nodes[at][0]):
            own[position] = label
        if at < len(partials):
            labels[at - len(nodes)] = own
        else:
            labels[nodes[at][1]], labels[nodes[at][2]] = own, own[::-1]
    return [labels[i - len(nodes)] for i in range(len(partials))]


def balance(groups: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``groups`` (distinct ``key``, positive ``weight``) with the ``shard`` of every group."""
    blocks = groups.count() // BLOCK_GROUPS + 1

    def solve(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["weight", "key"], ascending=False)
        empty = (0,) * (shards - 1)
        block["part"] = [own[0] for own in difference([(int(w), *empty) for w in block["weight"]])]
        return block[["block", "key", "weight", "part"]]

    solved = (groups.select(F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("block"), "key", "weight")
              .groupBy("block").applyInPandas(solve, "block long, key string, weight long, part int").checkpoint())
    sums = {}
    for row in solved.groupBy("block", "part").agg(F.sum("weight").alias("n")).collect():
        sums.setdefault(row["block"], [0] * shards)[row["part"]] = row["n"]
    blocks_in_order = sorted(sums)
    placed = [(b, part, shard) for b, own in zip(blocks_in_order, difference([tuple(sums[b]) for b in blocks_in_order]))
              for part, shard in enumerate(own)]
    places = groups.sparkSession.createDataFrame(placed, "block long, part int, shard int")
    return solved.join(places, ["block", "part"]).select("key", "shard")


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every row of ``docs`` (doc_id, text).

    A row's size is the bytes of its text and one more.  Equal texts stay in one shard; a null text counts as empty.
    Slots number the rows of a shard from 0.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.concat_ws(":", F.xxhash64(text), F.crc32(text), F.octet_length(text)).alias("key")).checkpoint()
    placed = balance(rows.groupBy("key").agg(F.sum("size").alias("weight")), shards)
    # Rows are numbered in ranges small enough for a task, behind the ranges before them.
    ranges = rows.count() // BLOCK_ROWS + 12
    dealt = rows.join(placed, "key").withColumn(
        "range", F.pmod(F.xxhash64("doc_id", "key"), F.lit(ranges))).checkpoint()
    before = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("shard", "range").agg(F.count("*").alias("n")).select(
        "shard", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("shard", "range").orderBy("doc_id", "key")) - 1
    return dealt.withColumn("place", place).join(offsets, ["shard", "range"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place")).cast("long").alias("slot"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes."""
    rows = assign_shards(read_documents(spark, folder))
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))
