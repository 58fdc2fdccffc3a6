"""Language of texts by a string kernel.

Two texts are as alike as the character n-grams (one to four characters) that occur
in both: the blended-spectrum presence kernel, normalised to 1 for equal sets.
A sample of texts serves as Nyström landmarks, which turn the kernel into plain vectors, and
one kernel ridge regression per language separates it from all others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlift.session import ensure_checkpoint_dir

GRAMS = (1, 2, 3, 4)
#: n-grams are told apart by a hash of so many bits.
BITS = 13
#: Labelled texts learned from (split evenly among the languages), landmarks, and the ridge penalty.
EXAMPLES, LANDMARKS, PENALTY = 3000, 200, 0.01
UNKNOWN = "und"


def present_grams(text: str) -> np.ndarray:
    """Which n-grams a text holds, one flag per hash value and length; case does not count."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), "<u4").astype("u8")
    # Digits, punctuation and white space all count as the border of a word.
    codes = np.where((codes < 97) | ((codes > 122) & (codes < 170)), np.uint64(32), codes)
    found = np.zeros((len(GRAMS), 1 << BITS), "u1")
    hashes = np.zeros(len(codes), "u8")
    for n, flags in zip(GRAMS, found):
        if len(codes) < n:
            break
        hashes = hashes[:len(codes) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + codes[n - 1:]
        flags[(hashes * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - BITS)] = 1
    return found.ravel()


def _normal(flags: np.ndarray) -> np.ndarray:
    """Rows scaled so that their products are kernel values."""
    rows = flags.astype("f4")
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


@dataclass(frozen=True)
class LanguageModel:
    """Landmark texts (their flags, packed), and the weight of each landmark's kernel value for each language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scorer(self) -> Callable[[np.ndarray], np.ndarray]:
        """A function from flags to one regression value per text and language: two products of matrices."""
        basis = np.ascontiguousarray(_normal(np.unpackbits(self.landmarks, axis=1)).T)
        return lambda flags: (_normal(flags) @ basis) @ self.weights


def fit(flags: np.ndarray, labels: list[str]) -> LanguageModel:
    """Kernel ridge regression on Nyström features; the texts must come in random order."""
    languages = sorted(set(labels))
    landmarks = flags[:LANDMARKS]
    own = _normal(landmarks)
    values, vectors = np.linalg.eigh((own @ own.T).astype("f8"))
    used = values > 1e-6 * values[-1]
    map_ = vectors[:, used] / np.sqrt(values[used])
    # In slices: the flags of all texts as numbers would take hundreds of megabytes.
    features = np.concatenate([_normal(flags[i:i + 128]) @ own.T for i in range(0, len(flags), 128)]) @ map_
    targets = np.array([[1.0 if x == y else -1.0 for y in languages] for x in labels])
    # Every language weighs the same, however many texts it has.
    weight = np.array([1 / labels.count(x) for x in labels])[:, None] * len(labels) / len(languages)
    inner = features.T @ (features * weight) + PENALTY * len(labels) * np.eye(features.shape[1])
    solved = np.linalg.solve(inner, features.T @ (targets * weight))
    return LanguageModel(languages, np.packbits(landmarks, axis=1), (map_ @ solved).astype("f4"))


def learn_languages(labelled: DataFrame, examples: int = EXAMPLES) -> LanguageModel | None:
    """A model from a bounded sample of rows with ``text`` and ``lang``; None without any.

    Rows without a letter or a label are left out.  The sample is chosen by a hash of the text,
    and copies of a text count once, so that a text with very many of them cannot fill it.
    """
    usable = labelled.select("text", "lang").filter(r"lang is not null and text rlike '\\p{L}'")
    sizes = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(
        F.approx_count_distinct(F.xxhash64("text")).alias("n")).collect()}
    if not sizes:
        return None
    share = examples / len(sizes)
    chance = F.lit(0.0)
    for name, n in sizes.items():
        chance = F.when(F.col("lang") == name, F.lit(min(1.0, share / n))).otherwise(chance)
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < chance * 1_000_000

    def flags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.packbits(present_grams(t.as_py())).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("order"), batch.column("lang"), pa.array(packed, pa.binary())],
                names=["order", "lang", "flags"])

    rows = (usable.filter(drawn).withColumn("order", F.xxhash64("text", F.lit("order")))
            .dropDuplicates(["order", "lang"])
            .mapInArrow(flags, "order long, lang string, flags binary")
            .orderBy("order", "lang").limit(2 * examples).collect())
    if not rows:
        return None
    matrix = np.unpackbits(np.frombuffer(b"".join([r["flags"] for r in rows]), "u1").reshape(len(rows), -1), axis=1)
    return fit(matrix, [r["lang"] for r in rows])


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """All columns of ``docs`` but text, with lang_pred and a score from 0 to 1.

    A null text, one without letters, or no model at all gives ``und`` and 0.
    Columns of those two names are replaced.
    """
    keep = [c for c in docs.columns if c not in ("text", "lang_pred", "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores_of = model.scorer() if model else None
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                names, scores = [UNKNOWN] * part.num_rows, [0.0] * part.num_rows
                texts = part.column("text").to_pylist()
                known = [i for i, t in enumerate(texts) if model and t and any(map(str.isalpha, t))]
                if known:
                    values = scores_of(np.stack([present_grams(texts[i]) for i in known]))
                    best = values.argmax(axis=1)
                    for i, row, top in zip(known, values, best):
                        names[i] = model.languages[top]
                        # Regression values run from -1 (another language) to 1 (this one).
                        scores[i] = float(np.clip((row[top] + 1) / 2, 0, 1))
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(c) for c in keep], pa.array(names), pa.array(scores)],
                    names=[*keep, "lang_pred", "score"])

    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select("text", *keep).mapInArrow(run, f"{fields}, lang_pred string, score double")


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is never learned from."""
    ensure_checkpoint_dir(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    # Without a doc_id there is nothing to hold a document out by.
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    docs = docs.select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = learn_languages(docs.filter("not held_out"))
    return predict_languages(docs.select("doc_id", "text", "held_out"), model)
