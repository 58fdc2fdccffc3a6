"""Group the spellings of a word: rare words one character away from a frequent one.

The dictionary is a trie whose edges stand in a table: one row per node and next character, with
the node that the edge leads to.  Chains without branches are one edge, so long words take few levels.
The trie is searched for all words at once and level by level.  A state says how far a
word is read, at which node that led, and whether its one edit is spent; joining the states
with the edges of a level gives the states of the next.  States that end at a word are its neighbours.
"""

from __future__ import annotations

import itertools
import os.path
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlift.llm.tables import SLICE
from churnlift.session import ensure_checkpoint_dir, work_dir

#: Words have at least so many characters and occurrences.
SHORTEST, LEAST = 5, 3
#: A form is at least so many times as frequent as the word.
TIMES = 2
#: A level of up to so many edges goes to every task; larger ones are joined by a shuffle.
MOST_BROADCAST = 500_000
#: Different words held by a task before it hands on their counts.
HELD = 300_000

#: Marks in front of a word, and behind it.
FORWARDS, BACKWARDS, END = "\x01", "\x02", "\x00"

# Letters of Latin-1 in lower case (A to Z only); everything else parts words.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and its number of occurrences ``n`` in all texts: runs of A to Z and À to ÿ, A to Z in lower case.

    Null texts hold no words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            words = [w.decode("latin-1") for w in held]
            made = pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(list(held.values()), pa.int64())],
                                              names=["word", "n"])
            held.clear()
            return made

        held: Counter[bytes] = Counter()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                for text in batch.column("text").slice(start, SLICE).to_pylist():
                    held.update((text or "").encode("latin-1", "replace").translate(_LETTERS).split())
                if len(held) > HELD:
                    yield rows()
        yield rows()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


@F.pandas_udf(T.StringType())
def _shared_start(first: pd.Series, last: pd.Series) -> pd.Series:
    return pd.Series([os.path.commonprefix(pair) for pair in zip(first, last)], dtype=object)


def _edges(words: DataFrame) -> DataFrame:
    """The trie's edges below the nodes that the words have reached.

    The words below an edge share what its first and its last word share.
    """
    return (words.groupBy("node", F.substr("term", F.col("read") + 1, F.lit(1)).alias("next"))
            .agg(F.min("term").alias("first"), F.max("term").alias("last"))
            .select("node", "next", _shared_start("first", "last").alias("child")))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (``word``, ``near``) that differ by one inserted, deleted or replaced character, in both directions.

    ``words`` holds each word once, in a column ``word``.  One edit leaves the first or the second half of a word as it
    is.  So the trie holds every word twice, forwards and backwards, and edits are looked for in second halves
    only, where nodes have few edges.  Of two words the shorter one, or the one with the smaller character, finds the other.
    """
    spark = words.sparkSession
    folder, written = work_dir(spark, "spelling", unique=True), itertools.count()

    def stored(rows: DataFrame) -> DataFrame:
        path = f"{folder}/{next(written)}"
        rows.write.option("compression", "zstd").parquet(path)
        return spark.read.parquet(path)

    def stored_level(rows: DataFrame) -> DataFrame:
        # States at the end of a word are done: they are set aside, the others go on.
        level = f"{folder}/states/level={next(written)}"
        rows = rows.withColumn("done", whole)
        rows.write.option("compression", "zstd").partitionBy("done").parquet(level)
        return spark.read.schema(rows.schema).parquet(level).filter("not done").drop("done")

    whole = F.endswith("node", F.lit(END))
    both = F.array(F.concat(F.lit(FORWARDS), "word"), F.concat(F.lit(BACKWARDS), F.reverse("word")))
    states = stored_level(words.select(F.explode(both).alias("term")).select(
        F.concat("term", F.lit(END)).alias("term"), F.lit("").alias("node"), F.lit(0).alias("read"), F.lit(0).alias("edits")))
    edited = spark.createDataFrame([], states.schema)
    size = F.length("term") - 2
    exact = F.when(F.startswith("term", F.lit(FORWARDS)), F.floor(size / 2)).otherwise(F.ceil(size / 2)) + 1
    unread = F.substr("term", F.col("read") + 1)
    label = F.substr("child", F.length("node") + 1)
    useful = ~whole | ((F.col("edits") == 1) & (F.col("read") == F.length("term")))
    while True:
        unedited = states.filter("edits = 0")
        edges = stored(_edges(unedited))
        many = edges.count()
        if not many:
            break
        below = F.broadcast(edges) if many <= MOST_BROADCAST else edges
        # The whole edge agrees with the word.  Edits that have just reached a whole word need no edge.
        agreed = (states.unionByName(edited).withColumn("next", F.left(unread, F.lit(1))).join(below, ["node", "next"], "left")
                  .filter(whole | F.startswith(unread, label))
                  .select("term", F.coalesce("child", "node").alias("node"),
                          (F.col("read") + F.coalesce(F.length(label), F.lit(0))).cast("int").alias("read"), "edits")
                  .filter(useful))
        # Or the edit falls into the edge: the word has another character there, or lacks one.
        long = F.length(label)
        replaced = (F.left(unread, long) < label) & (F.length(unread) >= long) & (F.levenshtein(F.left(unread, long), label, 1) == 1)
        lacking = (F.length(unread) >= long - 1) & (F.levenshtein(F.left(unread, long - 1), label, 1) == 1)
        edited = (unedited.join(below.drop("next"), "node").filter(F.length("child") > exact)
                  .select("term", F.col("child").alias("node"), F.explode(F.array_compact(F.array(
                      F.when(replaced, F.col("read") + long), F.when(lacking, F.col("read") + long - 1)))).alias("read"),
                      F.lit(1).alias("edits"))
                  .filter(useful))
        states = stored_level(agreed)
    plain = lambda c: F.substr(c, F.lit(2), F.length(c) - 2)
    done = spark.read.schema(states.schema).parquet(f"{folder}/states").filter(whole).select(*states.columns)
    ends = (done.unionByName(edited).filter(whole & (F.left("term", F.lit(1)) == F.left("node", F.lit(1))))
            .select(F.startswith("term", F.lit(FORWARDS)).alias("forwards"), plain("term").alias("word"), plain("node").alias("near")))
    turned = [F.when(F.col("forwards"), F.col(c)).otherwise(F.reverse(c)).alias(c) for c in ("word", "near")]
    found = stored(ends.select(*turned).distinct())
    return found.unionByName(found.select(F.col("near").alias("word"), F.col("word").alias("near")))


def spelling_groups(words: DataFrame) -> DataFrame:
    """Each word with the more frequent spelling that it is probably a variant of.

    ``words`` holds each word once with its frequency ``n``.  ``form`` is the most frequent near word (of
    equals the first) if it is at least twice as frequent, else null; ``root`` is where following
    the forms ends, the word itself if it has none.
    """
    ensure_checkpoint_dir(words.sparkSession)
    words = words.select("word", F.col("n").cast("long").alias("n")).checkpoint(eager=True)
    near = near_words(words).join(words.withColumnsRenamed({"word": "near", "n": "near_n"}), "near")
    # Of equal frequencies the smallest word: the least pair of negated frequency and word.
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                    F.min(F.struct((-F.col("near_n")).alias("negative"), "near")).alias("best"))
    form_n = -F.col("best.negative")
    fits = form_n >= TIMES * F.col("n")
    table = (words.join(best, "word", "left")
             .select("word", F.when(fits, F.col("best.near")).alias("form"), "n",
                     F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(fits, form_n).alias("form_n"))
             .checkpoint(eager=True))
    # Each step doubles the way followed; frequencies double at every form, so ways are short.
    roots = table.select("word", F.coalesce("form", "word").alias("root")).checkpoint(eager=True)
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        stepped = (roots.join(onward, "root")
                   .select("word", F.col("further").alias("root"), (F.col("further") != F.col("root")).alias("moved"))
                   .checkpoint(eager=True))
        roots = stepped.select("word", "root")
        if stepped.filter("moved").isEmpty():
            break
    return table.join(roots, "word").select("word", "form", "root", "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, shortest: int = SHORTEST, least: int = LEAST) -> DataFrame:
    """The spelling groups of all words in the texts with enough characters and occurrences."""
    return spelling_groups(count_words(docs).filter((F.length("word") >= shortest) & (F.col("n") >= least)))
