"""Phrases whose words stand together more often than chance has it, counted exactly.

Phrases of one more word are counted in each pass over the texts.  A phrase can only be frequent if the two
phrases in it that lack its last or first word are, so a pass looks up both and leaves out all others.
What is left goes into counting quotient filters:

* the numbers of a phrase's words are packed into a whole number, and an invertible function spreads these evenly;
* the leading bits (range and quotient) are the place in the filter, the remainder is stored in full, so different
  phrases never share a counter and the words can be computed back;
* every task writes one sorted filter per range of places, and the filters of a range are merged.

A phrase found everywhere is one counter per filter, so no range is larger than others.
"""

from __future__ import annotations

import struct
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlift.llm.tables import SLICE
from churnlift.session import ensure_checkpoint_dir, work_dir

#: Most words in a phrase, least occurrences, and phrases reported per language.
LONGEST, LEAST, TOP = 5, 100, 2000
UNKNOWN = "und"
#: Up to so many frequent words are sent to every task; more of them are joined to the texts by a shuffle.
MOST_WORDS = 2_000_000
#: Phrases counted at once by a task, word numbers in a row of the encoded texts, words held while counting.
HELD_PHRASES, ROW_WORDS, HELD_WORDS = 1 << 22, 1 << 20, 500_000
#: Bits of the table in which a pass looks up shorter phrases.  A crowded table leaves out less, but never too much.
LOOKUP_BITS = 28

# A to Z in lower case, line ends and the marks that part phrases as line ends, tabs as blanks.
_MARKS = bytes(c + 32 if 65 <= c <= 90 else 10 if c in b".,;:!?" or 10 <= c <= 13 else 32 if c == 9 else c
               for c in range(256))
_ODD = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


def _words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8; a line end stands where two pieces meet, and empty strings may occur."""
    return (text or "").encode("utf-8", "replace").translate(_MARKS).replace(b"\n", b" \n ").split(b" ")


# --------------------------------------------------------------------------
# Counting quotient filters
# --------------------------------------------------------------------------

class Packing:
    """Word numbers of phrases of ``size`` words as one or more integers of two words each, spread evenly."""

    def __init__(self, size: int, word_bits: int):
        self.size, self.bits, self.width = size, word_bits, 2 * word_bits
        self.mask = np.uint64((1 << self.width) - 1)
        self.half = np.uint64((self.width + 1) // 2)
        self.rest = [np.uint64(64 - self.width)] * ((size - 1) // 2)

    def pack(self, words: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
        """The phrases that start at the given places."""
        lanes = []
        for i in range(0, self.size, 2):
            lane = words[at + i].astype("u8") << np.uint64(self.bits)
            lanes.append(lane | words[at + i + 1].astype("u8") if i + 1 < self.size else lane)
        first = self._blend(lanes)
        first = (first * np.uint64(_ODD[0])) & self.mask
        first ^= first >> self.half
        lanes[0] = (first * np.uint64(_ODD[1])) & self.mask
        return lanes

    def _blend(self, lanes: list[np.ndarray]) -> np.ndarray:
        first = lanes[0]
        for lane, shift in zip(lanes[1:], self.rest):
            first = first ^ ((lane ^ (lane >> np.uint64(17))) * np.uint64(_ODD[0]) >> shift)
        return first

    def unpack(self, lanes: list[np.ndarray]) -> np.ndarray:
        """The word numbers again, one row per phrase."""
        back = [np.uint64(pow(odd, -1, 1 << self.width)) for odd in _ODD]
        first = (lanes[0] * back[1]) & self.mask
        first ^= first >> self.half
        first = self._blend([(first * back[0]) & self.mask, *lanes[1:]])
        low = np.uint64((1 << self.bits) - 1)
        words = [part for lane in [first, *lanes[1:]] for part in (lane >> np.uint64(self.bits), lane & low)]
        return np.stack(words[:self.size], axis=1).astype("i4")


def merge(lanes: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Sorted phrases, each once, with the sum of its counts."""
    order = np.argsort(lanes[0], kind="stable") if len(lanes) == 1 else np.lexsort(lanes[::-1])
    lanes = [lane[order] for lane in lanes]
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([lane[1:] != lane[:-1] for lane in lanes])
    starts = np.flatnonzero(new)
    return [lane[starts] for lane in lanes], np.add.reduceat(counts[order], starts) if len(starts) else counts[:0]


def write_filter(lanes: list[np.ndarray], counts: np.ndarray, free: int, width: int) -> bytes:
    """A filter of sorted phrases that agree in all but the lowest ``free`` bits of their first integer.

    It holds the number of phrases at each quotient, then remainders and counts in order.
    Counts of 255 and more stand at the end in full.
    """
    quotient_bits = min(max(len(counts).bit_length() - 2, 0), free)
    left = free - quotient_bits
    local = lanes[0] & np.uint64((1 << free) - 1)
    runs = np.bincount((local >> np.uint64(left)).astype("i8"), minlength=1 << quotient_bits)
    run_bytes = 1 if runs.max() < 256 else 4
    parts = [struct.pack("<IBB", len(counts), quotient_bits, run_bytes), runs.astype(f"<u{run_bytes}").tobytes()]
    for lane, bits in [(local & np.uint64((1 << left) - 1), left), *[(x, width) for x in lanes[1:]]]:
        parts.append(np.ascontiguousarray(lane.astype("<u8")[:, None].view("u1")[:, :(bits + 7) // 8]).tobytes())
    return b"".join([*parts, np.minimum(counts, 255).astype("u1").tobytes(), counts[counts >= 255].astype("<i8").tobytes()])


def read_filter(data: bytes, start: int, free: int, width: int, lanes: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The phrases and counts of a filter; ``start`` is what their first integers have in common."""
    n, quotient_bits, run_bytes = struct.unpack_from("<IBB", data)
    at, left = 6, free - quotient_bits

    def take(kind: str, many: int) -> np.ndarray:
        nonlocal at
        values = np.frombuffer(data, kind, many, at)
        at += values.nbytes
        return values

    quotients = np.repeat(np.arange(1 << quotient_bits, dtype="u8"), take(f"<u{run_bytes}", 1 << quotient_bits).astype("i8"))
    found = []
    for bits in [left, *[width] * (lanes - 1)]:
        size = (bits + 7) // 8
        whole = np.zeros((n, 8), "u1")
        whole[:, :size] = take("u1", n * size).reshape(n, size)
        found.append(whole.view("<u8")[:, 0])
    found[0] = found[0] | quotients << np.uint64(left) | np.uint64(start << free)
    counts = take("u1", n).astype("i8")
    counts[counts == 255] = take("<i8", int((counts == 255).sum()))
    return found, counts


# --------------------------------------------------------------------------
# Counting
# --------------------------------------------------------------------------

def word_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` of every word of every language (``lang``; null counts as ``und``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, found in held.items():
                del found[b""], found[b"\n"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found), pa.string()), pa.array(list(found), pa.binary()).cast(pa.string()),
                     pa.array(list(found.values()), pa.int64())], names=["lang", "word", "n"])
            held.clear()

        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
                    held.setdefault(lang, Counter()).update(_words(text))
                if sum(map(len, held.values())) > HELD_WORDS:
                    yield from rows()
        yield from rows()

    rows = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    return (rows.mapInArrow(count, "lang string, word string, n long")
            .groupBy("lang", "word").agg(F.sum("n").alias("n")))


def _encoded(docs: DataFrame, words: DataFrame, many: int, most: int = MOST_WORDS) -> DataFrame:
    """The texts as numbers of frequent words, 0 for other words and borders; a row holds many texts."""
    rows = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    if many > most:
        return _encoded_by_join(rows, words)
    numbers: dict[str, dict[bytes, int]] = {}
    for r in words.select("lang", "word", "id").toLocalIterator():
        numbers.setdefault(r["lang"], {})[r["word"].encode()] = r["id"]
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held = shared.value, [0]
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
                    number = known.get(lang)
                    if number and text:
                        # Empty strings between two blanks are no words and part nothing.
                        held += [number.get(w, 0) for w in _words(text) if w]
                        held.append(0)
                    if len(held) > ROW_WORDS:
                        yield _row_of(held)
                        held = [0]
        yield _row_of(held)

    return rows.mapInArrow(encode, "ids binary")


def _row_of(ids: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([np.array(ids, "<i4").tobytes()], pa.binary())], names=["ids"])


def _encoded_by_join(rows: DataFrame, words: DataFrame) -> DataFrame:
    """The same by a join, for more words than a task should hold.  A row holds one piece of text between marks."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                found = [p for p in b" ".join(_words(text)).split(b"\n") if p.strip(b" ")]
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(found)),
                         pa.array([[w for w in p.split(b" ") if w] for p in found], pa.list_(pa.binary())).cast(pa.list_(pa.string()))],
                        names=["lang", "words"])

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids in batch.column("ids"):
                yield _row_of([0, *ids.as_py(), 0])

    split = rows.mapInArrow(pieces, "lang string, words array<string>")
    # Numbered once and kept: the numbers must be the same for all words of a piece.
    split = split.withColumn("piece", F.monotonically_increasing_id()).checkpoint(eager=True)
    placed = split.select("piece", "lang", F.posexplode("words").alias("at", "word"))
    return (placed.join(words.select("lang", "word", "id"), ["lang", "word"], "left")
            .groupBy("piece").agg(F.sort_array(F.collect_list(F.struct("at", F.coalesce("id", F.lit(0)).alias("id")))).alias("found"))
            .select(F.col("found.id").alias("ids")).mapInArrow(join_up, "ids binary"))


def _frequent(encoded: DataFrame, packing: Packing, shorter: Packing | None, lookup: np.ndarray | None, lookup_bits: int,
              range_bits: int, least: int) -> DataFrame:
    """Phrases (arrays of word numbers) of one size with at least so many occurrences, and their places."""
    width, free = packing.width, packing.width - range_bits
    lanes_of = (packing.size + 1) // 2
    shared = encoded.sparkSession.sparkContext.broadcast(lookup)

    def place(lanes: list[np.ndarray]) -> np.ndarray:
        return lanes[0] >> np.uint64(width - lookup_bits)

    def starts(ids: np.ndarray) -> np.ndarray:
        used = ids > 0
        size = packing.size
        if len(ids) < size:
            return np.zeros(0, "i8")
        inside = np.logical_and.reduce([used[i:len(ids) - size + 1 + i] for i in range(size)])
        at = np.flatnonzero(inside)
        if shorter is None or not len(at):
            return at
        table = shared.value
        for shift in (0, 1):
            spot = place(shorter.pack(ids, at + shift))
            at = at[(table[spot >> np.uint64(3)] >> (spot & np.uint64(7)).astype("u1")) & 1 == 1]
        return at

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, many = [], 0

        def filters() -> Iterator[pa.RecordBatch]:
            lanes = [np.concatenate(x) for x in zip(*held)]
            lanes, counts = merge(lanes, np.ones(len(lanes[0]), "i8"))
            bounds = np.searchsorted(lanes[0] >> np.uint64(free), np.arange((1 << range_bits) + 1, dtype="u8"))
            used = np.flatnonzero(np.diff(bounds))
            made = [write_filter([x[bounds[r]:bounds[r + 1]] for x in lanes], counts[bounds[r]:bounds[r + 1]], free, width)
                    for r in used]
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(made, pa.binary())], names=["range", "filter"])

        for batch in batches:
            for row in batch.column("ids"):
                ids = np.frombuffer(row.as_py(), "<i4")
                at = starts(ids)
                for begin in range(0, len(at), HELD_PHRASES):
                    held.append(packing.pack(ids, at[begin:begin + HELD_PHRASES]))
                    many += len(held[-1][0])
                    if many >= HELD_PHRASES:
                        yield from filters()
                        held, many = [], 0
        if many:
            yield from filters()

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge the filters of each range; they arrive range by range."""
        current, held, many = None, [], 0

        def merged() -> tuple[list[np.ndarray], np.ndarray]:
            return merge([np.concatenate(x) for x in zip(*[h[0] for h in held])], np.concatenate([h[1] for h in held]))

        def frequent() -> pa.RecordBatch:
            lanes, counts = merged()
            kept = counts >= least
            lanes = [x[kept] for x in lanes]
            return pa.RecordBatch.from_arrays(
                [pa.array(list(packing.unpack(lanes)), pa.list_(pa.int32())), pa.array(counts[kept]),
                 pa.array(place(lanes).astype("i8"))], names=["phrase", "n", "place"])

        for batch in batches:
            for number, data in zip(batch.column("range").to_pylist(), batch.column("filter")):
                if number != current and held:
                    yield frequent()
                    held, many = [], 0
                current = number
                held.append(read_filter(data.as_py(), number, free, width, lanes_of))
                many += len(held[-1][1])
                if many > 2 * HELD_PHRASES:
                    held = [merged()]
                    many = len(held[0][1])
        if held:
            yield frequent()

    return (encoded.mapInArrow(count, "range int, filter binary").repartition("range").sortWithinPartitions("range")
            .mapInArrow(combine, "phrase array<int>, n long, place long"))


def _lookup(frequent: DataFrame, bits: int) -> np.ndarray:
    """One bit per place that a frequent phrase has: at most 2**bits bits, however many phrases there are."""
    table = np.zeros((1 << bits) // 8, "u1")
    spot = F.col("place") + 1
    for r in (frequent.groupBy(F.bitmap_bucket_number(spot).alias("part"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(spot)).alias("bits")).collect()):
        part = np.frombuffer(r["bits"], "u1")
        start = (r["part"] - 1) * len(part)
        table[start:start + len(part)] = part[:len(table) - start]
    return table


def frequent_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, most_words: int = MOST_WORDS
                     ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Exact counts of all phrases of up to ``longest`` words with at least ``least`` occurrences in a language.

    Returns the frequent words (id, lang, word, n), the phrases (phrase: array of word ids, n), single
    words included, and the number of all words per language (lang, total).
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    folder = work_dir(spark, "phrases", unique=True)
    word_counts(docs).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    common = counts.filter(F.col("n") >= least)
    # Numbers without gaps from the place in a partition and the sizes of those before it.
    placed = common.repartitionByRange("lang", "word").select("*", F.monotonically_increasing_id().alias("place")).checkpoint(eager=True)
    sizes = placed.groupBy(F.shiftright("place", 33).alias("part")).agg(F.count(F.lit(1)).alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    words = (placed.join(F.broadcast(sizes.select("part", before.alias("before"))), F.shiftright("place", 33) == F.col("part"))
             .select((F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1).cast("int").alias("id"), "lang", "word", "n"))
    words.write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    many, everything = words.count(), totals.agg(F.sum("total")).first()[0] or 0
    phrases = words.select(F.array("id").alias("phrase"), "n")
    if not many:
        return words, phrases, totals

    _encoded(docs, words, many, most_words).write.parquet(f"{folder}/texts")
    encoded = spark.read.parquet(f"{folder}/texts")
    word_bits = max(many.bit_length(), 8)
    lookup_bits = min(max(everything.bit_length() - 3, 15), LOOKUP_BITS, 2 * word_bits)
    range_bits = min(max((everything >> 20).bit_length(), 5), 2 * word_bits - 1)
    shorter, lookup = None, None
    for size in range(2, longest + 1):
        packing = Packing(size, word_bits)
        _frequent(encoded, packing, shorter, lookup, lookup_bits, range_bits, least).write.parquet(f"{folder}/size{size}")
        found = spark.read.parquet(f"{folder}/size{size}")
        phrases = phrases.unionByName(found.select("phrase", "n"))
        if size < longest:
            shorter, lookup = packing, _lookup(found, lookup_bits)
            if not lookup.any():
                break
    return words, phrases, totals


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int = TOP,
                 most_words: int = MOST_WORDS) -> DataFrame:
    """The phrases of each language that hold together best.

    Of all ways to cut a phrase in two, the one that chance explains best counts: ``score`` is how many thousandths of its
    expected frequency ``a`` is, with ``l`` and ``r`` the counts of the parts and ``n`` all words.  A phrase that only ever
    occurs in one longer phrase is left out.  Null texts hold no words.
    """
    words, phrases, totals = frequent_phrases(docs, least, longest, most_words)
    size = F.size("phrase")
    whole = phrases.filter(size > 1)
    cuts = (whole.select("phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
            .select("*", F.slice("phrase", F.lit(1), F.col("cut")).alias("first"),
                    F.slice("phrase", F.col("cut") + 1, size - F.col("cut")).alias("rest")))
    # If a longer phrase is as frequent as a part of it, so is the phrase of one more word between the two.
    inner = (cuts.filter(F.col("cut") == size - 1).select(F.col("first").alias("phrase"), "a")
             .unionByName(cuts.filter("cut = 1").select(F.col("rest").alias("phrase"), "a"))
             .groupBy("phrase").agg(F.max("a").alias("within")))
    names = (whole.select("phrase", F.posexplode("phrase").alias("at", "id")).join(words.select("id", "lang", "word"), "id")
             .groupBy("phrase").agg(F.first("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("at", "word"))).alias("found"))
             .select("phrase", "lang", F.array_join(F.col("found.word"), " ").alias("text")))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    scored = (cuts.join(phrases.select(F.col("phrase").alias("first"), F.col("n").alias("l")), "first")
              .join(phrases.select(F.col("phrase").alias("rest"), F.col("n").alias("r")), "rest")
              .join(names, "phrase").join(F.broadcast(totals), "lang")
              .withColumn("over", exact("a") * exact("total") * F.lit(1000).cast("decimal(4,0)"))
              .withColumn("under", exact("l") * exact("r"))
              .withColumn("score", F.expr("over div under")))
    best = (scored.groupBy("phrase").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"), F.first("lang").alias("lang"),
                                         F.first("text").alias("text"), F.first("a").alias("a"), F.first("total").alias("n"))
            .join(inner, "phrase", "left").filter("within is null or within < a")
            .select("lang", F.col("text").alias("phrase"), "a", "best.l", "best.r", "n", "best.score"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First the best of each share of a language, then the best of those.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    short = best.withColumn("rank", F.row_number().over(part)).filter(F.col("rank") <= top)
    ranked = short.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.filter(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocation_report(spark: SparkSession, folder: str) -> DataFrame:
    """The best 2,000 phrases of every language of the ``documents`` table."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet").select("text", "lang"))
