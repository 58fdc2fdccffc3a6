"""Remove passages that occur more than once in the corpus.

The method follows relative Lempel-Ziv parsing: a document is written as factors that
also stand in a reference, here in the whole corpus.  The reference is cut into
blocks at places that the words themselves choose, so that a passage is cut alike wherever
it stands, and a block is indexed under the hash that made the cut.  A document's blocks
meet all reference blocks with the same hash and no others.  There, every window
of 35 words is compared, those across the borders of blocks included, because a window
belongs to one block only but reaches beyond it.  Runs of windows that are found again are the
factors; the words they cover go.

Windows are compared by hash, 64 bits for the block and 48 more for the window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlift.llm.tables import SLICE, read_documents
from churnlift.session import ensure_checkpoint_dir

WINDOW, ANCHOR = 35, 8
#: Bytes of text hashed at once, and bytes kept of a window's hash.
PIECE, KEPT = 1 << 21, 6
#: Documents looked at to find hashes that very many blocks share, and how many make one frequent.
SAMPLE_DOCUMENTS, FREQUENT = 20_000, 40
#: Hashes are taken modulo this number, so that the sample of very many documents is not empty.
SHARES = 10 ** 15

SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BLOCKS = "key long, text_key long, start int, size int, known boolean, hashes binary"


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


LETTERS = _mix(np.arange(1, 257, dtype="u8") * np.uint64(0x9E3779B97F4A7C15))


class Powers:
    """Powers of an odd number and of its inverse modulo 2 to the 64."""

    def __init__(self, base: int):
        self.base, self.up, self.down = base, np.ones(1, "u8"), np.ones(1, "u8")

    def upto(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.up) < size:
            n = len(self.up)
            self.up = np.concatenate([self.up, self.up * np.uint64(pow(self.base, n, 1 << 64))])
            self.down = np.concatenate([self.down, self.down * np.uint64(pow(self.base, -n, 1 << 64))])
        return self.up, self.down


BYTE_POWERS, WORD_POWERS = Powers(0x5851F42D4C957F2D), Powers(0x2545F4914F6CDD1D)


def _stretches(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: Powers) -> np.ndarray:
    """Hash of every stretch of values, wherever it stands."""
    up, down = powers.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, "u8")
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return _mix((sums[ends] - sums[starts]) * down[starts])


def window_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For all windows of the texts: text number, first word, hash, and the least hash of its 8-word parts."""
    data = np.frombuffer(b" ".join(texts) + b" ", "u1")
    space = SPACE[data]
    turns = np.flatnonzero(np.diff(np.concatenate([[True], space])))
    starts, ends = turns[::2], turns[1::2]
    words = _stretches(LETTERS[data], starts, ends, BYTE_POWERS)
    bounds = np.cumsum([0, *[len(t) + 1 for t in texts]])
    first = np.searchsorted(starts, bounds)  # first word of each text
    count = len(words)
    if count < WINDOW:
        return (np.zeros(0, "i8"), np.zeros(0, "i8"), np.zeros(0, "u8"), np.zeros(0, "u8"))
    at = np.arange(count - ANCHOR + 1)
    least = _stretches(words, at, at + ANCHOR, WORD_POWERS)
    reach, span = 1, WINDOW - ANCHOR + 1
    while 2 * reach <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < span:
        least = np.minimum(least[:reach - span], least[span - reach:])
    at = np.arange(count - WINDOW + 1)
    text = np.searchsorted(first, at, side="right") - 1
    inside = at + WINDOW <= first[text + 1]
    at, text = at[inside], text[inside]
    return text, at - first[text], _stretches(words, at, at + WINDOW, WORD_POWERS), least[inside]


def _blocks_of(texts: list[bytes], keys: list[int], frequent: np.ndarray) -> pa.RecordBatch:
    text, at, hashes, block = window_hashes(texts)
    # Blocks under a frequent hash fall apart into single windows, which spread.
    if len(frequent):
        block = np.where(np.isin(block, frequent), hashes, block)
    # Of equal windows only the first goes on; all of them are known to repeat.
    order = np.argsort(hashes, kind="stable")
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = hashes[order][1:] == hashes[order][:-1]
    known, later = np.zeros(len(order), bool), np.zeros(len(order), bool)
    known[order], later[order] = same[1:] | same[:-1], same[:-1]
    block = np.where(later, np.uint64(0), block)
    new = np.ones(len(at), bool)
    new[1:] = ((text[1:] != text[:-1]) | (block[1:] != block[:-1]) | (at[1:] != at[:-1] + 1)
               | (known[1:] != known[:-1]) | (later[1:] != later[:-1]))
    begins = np.flatnonzero(new)
    sizes = np.diff(np.append(begins, len(at)))
    # The first copy of a text speaks for all others: their runs are the same.
    copy = np.ones(len(keys), bool)
    copy[np.unique(np.array(keys, "i8"), return_index=True)[1]] = False
    first = ~copy[text[begins]]
    begins, sizes = begins[first], sizes[first]
    packed = np.ascontiguousarray(hashes.astype("<u8").view("u1").reshape(-1, 8)[:, :KEPT]).tobytes()
    owners = np.array(keys, "i8")[text[begins]] if len(begins) else np.zeros(0, "i8")
    # Runs that only report to their own text go wherever that text's key sends them.
    sent = np.where(later[begins], owners, block[begins].view("i8"))
    lengths = np.where(later[begins], 0, sizes)
    return pa.RecordBatch.from_arrays([
        pa.array(sent), pa.array(owners), pa.array(at[begins].astype("i4")), pa.array(sizes.astype("i4")),
        pa.array(known[begins]),
        pa.array([packed[KEPT * b:KEPT * (b + n)] for b, n in zip(begins.tolist(), lengths.tolist())], pa.binary())],
        names=["key", "text_key", "start", "size", "known", "hashes"])


def reference_blocks(texts: DataFrame, frequent: list[int]) -> DataFrame:
    """The blocks of all texts (text_key, text) with the hashes of their windows."""
    frequent = np.array(frequent, "i8").view("u8")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, keys, size = [], [], 0
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                for key, text in zip(part.column("text_key").to_pylist(), part.column("text").to_pylist()):
                    held.append((text or "").encode())
                    keys.append(key)
                    size += len(held[-1])
                    if size > PIECE:
                        yield _blocks_of(held, keys, frequent)
                        held, keys, size = [], [], 0
            if held:
                yield _blocks_of(held, keys, frequent)

    return texts.select("text_key", "text").mapInArrow(run, BLOCKS)


def frequent_hashes(texts: DataFrame) -> list[int]:
    """Block hashes that many documents of a bounded sample share.

    They only decide how blocks are dealt out, never what is found.
    """
    total = texts.count()
    sample = texts.filter(F.pmod(F.col("text_key"), F.lit(SHARES)) < SHARES * min(SAMPLE_DOCUMENTS, total) // max(total, 1))
    blocks = reference_blocks(sample, []).filter(F.length("hashes") > 0)
    rows = blocks.groupBy("key").agg(F.count("*").alias("n")).filter(F.col("n") >= FREQUENT).collect()
    return [r["key"] for r in rows]


def _repeated(batch_rows: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Runs of windows that occur again, for whole groups of blocks with the same hash."""
    rows = pa.Table.from_batches(batch_rows).combine_chunks()
    key, sizes = rows["key"].to_numpy(), rows["size"].to_numpy()
    start, owner, known = rows["start"].to_numpy(), rows["text_key"].to_numpy(), rows["known"].to_numpy()
    blobs = rows["hashes"].to_pylist()
    reports = np.array([not b for b in blobs], bool)
    alone = np.ones(len(key), bool)
    alone[1:] &= key[1:] != key[:-1]
    alone[:-1] &= key[1:] != key[:-1]
    compared = np.flatnonzero(~alone & ~reports)
    counts = sizes[compared]
    raw = np.zeros((int(counts.sum()), 8), "u1")
    raw[:, :KEPT] = np.frombuffer(b"".join([blobs[i] for i in compared]), "u1").reshape(-1, KEPT)
    hashes = raw.view("<u8").ravel()
    row = np.repeat(compared, counts)
    place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + start[row]
    order = np.lexsort((hashes, key[row]))
    equal = (hashes[order][1:] == hashes[order][:-1]) & (key[row][order][1:] == key[row][order][:-1])
    again = np.zeros(len(row), bool)
    again[order[1:]] |= equal
    again[order[:-1]] |= equal
    again &= ~known[row]
    row, place = row[again], place[again]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)
    begins = np.flatnonzero(new)
    whole = np.flatnonzero(known)
    return pa.RecordBatch.from_arrays([
        pa.array(np.concatenate([owner[row[begins]], owner[whole]])),
        pa.array(np.concatenate([place[begins], start[whole]]).astype("i4")),
        pa.array(np.concatenate([np.diff(np.append(begins, len(row))), sizes[whole]]).astype("i4"))],
        names=["text_key", "start", "size"])


def repeated_runs(blocks: DataFrame) -> DataFrame:
    """Runs (text_key, start, size) of windows that occur more than once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            # Blocks come sorted by hash; the last group may go on in the next batch.
            keys = batch.column("key").to_numpy()
            if not len(keys):
                continue
            last = int(np.searchsorted(keys, keys[-1]))
            if last or (held and held[-1].column("key")[-1].as_py() != keys[-1]):
                yield _repeated([*held, batch.slice(0, last)])
                held = []
            held.append(batch.slice(last))
        if held:
            yield _repeated(held)

    return (blocks.repartition("key").sortWithinPartitions("key")
            .mapInArrow(run, "text_key long, start int, size int"))


def remove_repeated_passages(docs: DataFrame, as_text: bool = True) -> DataFrame:
    """doc_id, n_words, n_removed and the kept words of every row of ``docs`` (doc_id, text).

    A word goes if it lies in a window of 35 words whose sequence also starts anywhere
    else in the corpus, the same text included.  The kept words come joined by spaces as
    ``kept_text``, or as the digest ``kept_sha256``.  A null text has no words.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    runs = repeated_runs(reference_blocks(texts, frequent_hashes(texts)))
    # Copies of a text have the same runs.
    spans = runs.groupBy("text_key").agg(F.collect_set(F.struct("start", "size")).alias("runs"))
    result = "kept_text" if as_text else "kept_sha256"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, SLICE):
                part, rows = batch.slice(begin, SLICE), []
                for text, found in zip(part.column("text").to_pylist(), part.column("runs").to_pylist()):
                    words = (text or "").encode().split()
                    total = len(words)
                    if found:
                        change = np.zeros(total + 1, "i4")
                        np.add.at(change, [r["start"] for r in found], 1)
                        np.add.at(change, [r["start"] + r["size"] + WINDOW - 1 for r in found], -1)
                        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                    kept = b" ".join(words)
                    rows.append((total, total - len(words),
                                 kept.decode() if as_text else hashlib.sha256(kept).hexdigest()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([r[0] for r in rows], pa.int64()),
                     pa.array([r[1] for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.string())],
                    names=["doc_id", "n_words", "n_removed", result])

    kind = docs.schema["doc_id"].dataType.simpleString()
    # The second key has the runs shuffled once more.  Only then can Spark split the many
    # copies of one text among tasks.
    spread = F.xxhash64("text_key").alias("spread")
    joined = texts.select("*", spread).join(spans.select("*", spread), ["text_key", "spread"], "left")
    return joined.select("doc_id", "text", "runs").mapInArrow(
        cut, f"doc_id {kind}, n_words long, n_removed long, {result} string")


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words, removed words and digest of the kept words of every document."""
    ensure_checkpoint_dir(spark)
    return remove_repeated_passages(read_documents(spark, folder), as_text=False)
