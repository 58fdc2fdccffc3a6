"""Near duplicates by SimHash, with BK-trees over the fingerprints.

Fingerprints within k bits of each other agree on at least one of k + 1 blocks of
bits.  So the fingerprints are dealt into shards by block and value, every shard
builds a BK-tree, and each fingerprint searches the trees of its own shards only.
A BK-tree keeps children by their Hamming distance to the parent, and a search
follows only the edges within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlift.llm.tables import map_text, read_documents
from churnlift.session import ensure_checkpoint_dir

SHINGLE_WORDS, MAX_BITS = 3, 2


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the word shingles, repeats included, as a signed integer.

    A-Z count as a-z.  A text of fewer words is one shingle; without words the
    fingerprint is 0.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    count = max(len(found) - words + 1, 1)
    hashed = xxhash.xxh64_intdigest
    hashes = np.fromiter((hashed(b" ".join(found[i:i + words]), 42) for i in range(count)), "<u8", count)
    ones = np.zeros(64, "i8")
    for start in range(0, count, 4096):
        ones += np.unpackbits(hashes[start:start + 4096].view("u1").reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype="i8")
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def _distance(a: int, b: int) -> int:
    """Differing bits of two signed 64-bit integers."""
    return ((a ^ b) & 0xFFFFFFFFFFFFFFFF).bit_count()


class BKTree:
    """Integers by Hamming distance."""

    def __init__(self, root: int):
        self.root = root
        self.children: dict[int, dict[int, int]] = {root: {}}

    def add(self, value: int) -> None:
        at = self.root
        while value != at:
            distance = _distance(value, at)
            below = self.children[at]
            if distance not in below:
                below[distance] = value
                self.children[value] = {}
                return
            at = below[distance]

    def within(self, value: int, radius: int) -> Iterator[int]:
        waiting = [self.root]
        while waiting:
            at = waiting.pop()
            distance = _distance(value, at)
            if distance <= radius:
                yield at
            waiting += [child for edge, child in self.children[at].items()
                        if distance - radius <= edge <= distance + radius]


def linked(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Pairs that connect all values within ``radius`` of each other: fewer than there are values."""
    tree, leader = BKTree(values[0]), {v: v for v in values}

    def lead(v: int) -> int:
        while leader[v] != v:
            leader[v] = v = leader[leader[v]]
        return v

    for value in values[1:]:
        for near in tree.within(value, radius):
            a, b = lead(value), lead(near)
            if a != b:
                leader[max(a, b)] = min(a, b)
                yield value, near
        tree.add(value)


def _blocks(radius: int) -> list[tuple[int, int]]:
    """First bit and width of ``radius`` + 1 blocks that cover 64 bits."""
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def fingerprint_links(prints: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column ``value``) that connect the near ones.

    A shard holds fingerprints that agree on a block.  Within a shard, near ones
    also agree on one of radius + 1 parts of the other bits, which splits it once
    more, so that even the fingerprints of one large group of near copies spread.
    """
    shards = []
    for start, width in _blocks(radius):
        # The other bits, moved together, and again cut into radius + 1 parts.
        rest, size = f"((value & {(1 << start) - 1}L) | (shiftrightunsigned(shiftrightunsigned(value, {start}), {width})" \
            f" * {1 << start}L))", 64 - width
        edges = [size * i // (radius + 1) for i in range(radius + 2)]
        block = f"(shiftrightunsigned(value, {start}) & {(1 << width) - 1}L)"
        shards += [F.xxhash64(F.lit(start), F.lit(a), F.expr(block),
                              F.expr(f"shiftrightunsigned({rest}, {a}) & {(1 << (b - a)) - 1}L"))
                   for a, b in zip(edges, edges[1:])]
    dealt = (prints.select("value", F.explode(F.array(*shards)).alias("shard"))
             .repartition("shard").sortWithinPartitions("shard", "value"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, values = None, []

        def links(groups):
            found = [pair for group in groups if len(group) > 1 for pair in linked(group, radius)]
            return pa.RecordBatch.from_arrays(
                [pa.array([p[i] for p in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

        for batch in batches:
            keys = batch.column("shard").to_numpy()
            numbers = batch.column("value").to_pylist()
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            done = []
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                if keys[start] != shard:
                    done.append(values)
                    shard, values = keys[start], []
                values += numbers[start:end]
            yield links(done)
        yield links([values])

    return dealt.mapInArrow(search, "a long, b long").distinct()


def connect(links: DataFrame) -> DataFrame:
    """The smallest value reachable from every value that has a link: (value, root).

    Alternates two steps until nothing changes: every value links its larger, then
    its smaller neighbours to the smallest one.  Each step moves as many rows as there are links.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = links.distinct().checkpoint(), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        links = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = links.filter("a != b").distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        low = links.join(least, "a")
        links = (low.select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(low.select("a", F.col("m").alias("b"))).filter("a != b").distinct().checkpoint())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("value"), F.col("b").alias("root"))
        before = state


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """doc_id, text_key (hash of the text), value (fingerprint), root and component_id of every row of ``docs``.

    A component holds all documents that chains of fingerprints within ``radius``
    bits connect.  ``root`` is its smallest fingerprint, component_id its smallest doc_id (null only if all
    of them are).  Equal texts and texts without words each share a fingerprint.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = map_text(docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")),
                      lambda: lambda text: (fingerprint(text, words),),
                      T.StructType([T.StructField("value", T.LongType())])).checkpoint()
    distinct = prints.groupBy("value").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = connect(fingerprint_links(distinct, radius))
    rooted = distinct.join(roots, "value", "left").withColumn("root", F.coalesce("root", "value"))
    ids = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(rooted.select("value", "root").join(ids, "root"), "value").select(
        "doc_id", "text_key", "value", "root", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of every group: the one with the smallest doc_id.

    Where an id repeats, its rows are told apart by their texts; equal rows count as one.  A document
    without an id stays only if its whole group has none.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("kept")
    kept = (near_duplicate_groups(docs, words, radius).groupBy("root").agg(first)
            .select(F.col("kept.doc_id").alias("_kept_id"), F.col("kept.text_key").alias("_kept_key")))
    rows = docs.withColumn("_text_key", F.xxhash64("text")).join(
        kept, F.col("doc_id").eqNullSafe(F.col("_kept_id")) & (F.col("_text_key") == F.col("_kept_key")), "left_semi")
    return rows.dropDuplicates(["doc_id", "_text_key"]).drop("_text_key")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (hexadecimal) and group of every document."""
    groups = near_duplicate_groups(read_documents(spark, folder))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id")
