"""Find benchmark passages in training documents, with Spark expressions only.

Words are runs of ASCII letters, digits and non-ASCII characters; A-Z count as
a-z.  Every benchmark item gives its windows of ten consecutive words, or all its
words as one window if it has fewer.  All windows of the documents are looked up
by hash: first in a small bitmap, which most of them leave, then in the broadcast
set of windows, where the words themselves are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlift.llm.tables import read_documents

WINDOW = 10
#: Windows that may be broadcast (some 200 MB); a larger benchmark is joined by a shuffle.
MAX_BROADCAST_WINDOWS = 1_000_000
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
#: The bitmap has 64 times as many bits.  Its size is fixed since it is part of the plan;
#: a larger benchmark sends more windows on to the comparison of words.
BITMAP_LONGS = 8192


def _words(text: str) -> F.Column:
    return F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), SEPARATORS), "")


def _joined(first: str, second: str, reach: int) -> str:
    """Hashes of each element with the one ``reach`` places on.

    The shifted array stands outside the lambda, so that it is made once per text.
    """
    return f"zip_with({first}, slice({second}, {reach + 1}, size({second})), (x, y) -> xxhash64(x, y))"


def _with_hashes(rows: DataFrame, length: int, name: str) -> DataFrame:
    """Add the hashes of all windows of ``length`` words, each made from the hashes of its halves.

    Words that differ in the case of letters only share a hash.
    """
    rows = rows.withColumn("_p", F.expr("transform(_words, x -> xxhash64(lower(x)))"))
    # Callers use posexplode_outer: before a plain explode, Spark puts a filter on the
    # array's size that would compute all hashes once more.
    reach, done = 1, 0
    while reach <= length:
        if length & reach:
            rows = rows.withColumn(name, F.col("_p") if not done else F.expr(
                _joined(name, "_p", done)))
            done += reach
        if 2 * reach <= length:
            rows = rows.withColumn("_p", F.expr(_joined("_p", "_p", reach)))
        reach *= 2
    # The last ones reach over the end.
    return rows.drop("_p").withColumn(
        name, F.expr(f"slice({name}, 1, greatest(size(_words) - {length - 1}, 0))"))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows of a benchmark (item_id, text): length, hash, words and the items that have it.

    Items without words have no window.
    """
    items = benchmark.select("item_id", _words("text").alias("_words")).withColumn("_n", F.size("_words"))
    made = None
    for length in range(1, WINDOW + 1):
        rows = items.filter(F.col("_n") >= WINDOW if length == WINDOW else F.col("_n") == length)
        rows = _with_hashes(rows, length, "_hashes").select(
            "item_id", "_words", F.posexplode_outer("_hashes").alias("_at", "hash")).select(
            "item_id", F.lit(length).alias("length"), "hash",
            F.expr(LOWER.format(f"array_join(slice(_words, _at + 1, {length}), ' ')")).alias("window"))
        made = rows if made is None else made.unionByName(rows)
    return made.groupBy("length", "hash", "window").agg(F.collect_set("item_id").alias("items"))


def _slot(hash_: str, shift: int) -> tuple[str, str]:
    """Index of the long, and of the bit in it, that stand for a hash."""
    part = f"shiftrightunsigned({hash_}, {shift})"
    return f"cast(shiftrightunsigned({part}, 6) & {BITMAP_LONGS - 1} as int)", f"cast({part} & 63 as int)"


def _bitmap(windows: DataFrame) -> str:
    """A literal array of longs in which every window hash has set two bits."""
    slots = [F.struct(F.expr(i).alias("i"), F.expr(f"shiftleft(1L, {b})").alias("b"))
             for i, b in (_slot("hash", 0), _slot("hash", 32))]
    rows = windows.select(F.inline(F.array(*slots))).groupBy("i").agg(F.bit_or("b").alias("b")).collect()
    longs = {r["i"]: r["b"] for r in rows}
    # The smallest long cannot be written as a literal.
    return "array(" + ",".join(
        f"{longs.get(i, 0)}L" if longs.get(i, 0) > -(1 << 63) else "shiftleft(1L, 63)"
        for i in range(BITMAP_LONGS)) + ")"


def _in_bitmap(hash_: str, bits: str) -> str:
    tests = [f"shiftrightunsigned(get({bits}, {i}), {b}) & 1L = 1L" for i, b in (_slot(hash_, 0), _slot(hash_, 32))]
    return " and ".join(f"({t})" for t in tests)


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with the words that lie in benchmark windows.

    Returns doc_id, text_key (hash of the text), n_words, n_hit, n_items and item_ids (as strings,
    sorted).  A null or empty text has no words.  Rows with the same doc_id and
    text get the same result, once each.
    """
    windows = benchmark_windows(benchmark)
    sizes = {r["length"]: r["n"] for r in windows.groupBy("length").agg(F.count("*").alias("n")).collect()}
    # Joined once by every document, so that documents without hits stay in the result.
    present = docs.sparkSession.range(1).select(
        F.lit(0).alias("length"), F.lit(0).cast("long").alias("hash"), F.lit("").alias("window"),
        F.lit(None).cast(windows.schema["items"].dataType).alias("items"))
    bits = _bitmap(windows)
    windows = windows.unionByName(present)
    if sum(sizes.values()) <= MAX_BROADCAST_WINDOWS:
        windows = F.broadcast(windows)

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), _words("text").alias("_words"))
    parts = ["array(struct(0 as at, 0 as length, 0L as hash, '' as window))"]
    for length in sorted(sizes):
        name = f"_hashes_{length}"
        texts = _with_hashes(texts, length, name)
        window = LOWER.format(f"array_join(slice(_words, at, {length}), ' ')")
        parts.append(
            f"transform(filter(transform({name}, (h, i) -> if({_in_bitmap('h', bits)}, i + 1, 0)), at -> at > 0), "
            f"at -> struct(at, {length} as length, {name}[at - 1] as hash, {window} as window))")
    scanned = texts.select("doc_id", "text_key", F.size("_words").alias("n_words"),
                           F.expr(f"inline_outer(concat({', '.join(parts)}))"))
    hit = F.col("length") > 0
    found = scanned.join(windows, ["length", "hash", "window"]).groupBy("doc_id", "text_key").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.count_if(~hit).cast("int").alias("_rows"),
        F.collect_set(F.when(hit, F.struct("at", "length"))).alias("_places"),
        F.collect_set(F.when(hit, F.col("items"))).alias("_items"))
    found = found.select(
        "doc_id", "text_key", "n_words", "_rows",
        F.expr("size(array_distinct(flatten(transform(_places, p -> sequence(p.at, p.at + p.length - 1)))))")
        .cast("long").alias("n_hit"),
        F.expr("array_sort(array_distinct(transform(flatten(_items), x -> cast(x as string))))").alias("item_ids"))
    return found.select(
        "doc_id", "text_key", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        "item_ids", F.explode(F.sequence(F.lit(1), "_rows")).alias("_row")).drop("_row")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window; columns and texts stay as they are."""
    leaks = find_contamination(docs, benchmark).filter("n_hit > 0").select(
        F.col("doc_id").alias("_leak_id"), F.col("text_key").alias("_leak_key")).distinct()
    return docs.join(leaks, docs["doc_id"].eqNullSafe(F.col("_leak_id"))
                     & (F.xxhash64(docs["text"]) == F.col("_leak_key")), "left_anti")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in benchmark windows, and the items they come from."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text")
    return find_contamination(read_documents(spark, folder), benchmark).select(
        "doc_id", "n_words", "n_hit", "n_items",
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
