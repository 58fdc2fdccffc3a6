"""Toxicity of texts whose insults may be disguised: ``1d10t``, ``i d i o t``, ``idiiiot``.

A noisy channel explains how a word came to be written as it is.  Every character opens
some readings: a sign stands for itself or for a letter it looks like, a run of one letter for
one or two of them, a gap between single letters for a blank or for nothing.  These
readings form a lattice, and the Viterbi algorithm finds its likeliest path under a
character trigram model counted over all documents.  Words that no disguise touches have one reading.

The restored texts are then scored.  Words and beginnings of words that stand out in texts labelled toxic are the
evidence, and logistic regression weighs the strongest pieces of it in a text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlift.llm.tables import SLICE, map_text
from churnlift.session import ensure_checkpoint_dir

#: Letters that a sign is taken for.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "*": "aeiou"}
#: Costs of the channel in nats: a sign for a letter, a sign for itself, a letter written twice, a blank
#: between single letters that parts words.
DISGUISE, LITERAL, DOUBLE, BLANK = 1.0, 8.0, 1.0, 4.0
#: No longer string is taken for a disguised word (runs of one letter count as two).
LONGEST = 48

#: Labelled texts learned from per class, and the most pieces of evidence kept.
EXAMPLES, MOST_EVIDENCE = 6000, 50_000
#: Evidence is so many times as frequent in toxic texts.
RATIO = 8
BEGINNINGS = (3, 4, 5, 6)
#: Strings remembered per task; each has at most LONGEST characters or is plain.
REMEMBERED = 200_000

TOXIC_FROM = 0.7

_spaced = re.compile(r"(?<!\S)(?:\S[ \t]+){2,}\S(?!\S)")
_dotted = re.compile(r"[^\W_](?:[.\-_~][^\W_]){2,}")
_run = re.compile(r"(.)\1{2,}", re.DOTALL)
_number = re.compile(r"(?<=[^\W\d_])\d{2,}$")
_letters = re.compile(r"[^\W\d_]+")
_twice = re.compile(r"(.)\1+")
_ends = "\"'.,;:?#%&()[]{}<>=/\\^~`_-…«»“”„"


# --------------------------------------------------------------------------
# Character model
# --------------------------------------------------------------------------

def _classes() -> np.ndarray:
    """A class from 0 to 63 for every UTF-16 unit: 0 for no letter, then a to z, then all other letters."""
    table = np.zeros(1 << 16, "u4")
    for code in range(1 << 16):
        letter = chr(code).lower()[:1]
        if letter.isalpha():
            table[code] = ord(letter) - 96 if "a" <= letter <= "z" else 27 + ord(letter) % 37
    return table


CLASSES = _classes()


def letter_counts(docs: DataFrame) -> np.ndarray:
    """How often each three classes of characters follow one another, in all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 18, "i8")
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                texts = [t for t in batch.column("text").slice(start, SLICE).to_pylist() if t]
                c = CLASSES[np.frombuffer(f" {' '.join(texts)} ".encode("utf-16-le", "surrogatepass"), "<u2")]
                total += np.bincount(c[:-2] << 12 | c[1:-1] << 6 | c[2:], minlength=1 << 18)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype("i4")), pa.array(total[used])], names=["gram", "n"])

    rows = docs.select("text").mapInArrow(count, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    counts = np.zeros(1 << 18)
    # At most 2**18 rows, however many documents there are.
    for row in rows.collect():
        counts[row["gram"]] = row["n"]
    return counts


def letter_costs(counts: np.ndarray) -> np.ndarray:
    """Cost in nats of a third character after two others; rarer contexts lean on shorter ones."""
    cube = counts.reshape(64, 64, 64)
    single = (cube.sum(axis=(0, 1)) + 1) / (cube.sum() + 64)
    pairs = cube.sum(axis=0)
    pair = (pairs + 5 * single) / (pairs.sum(axis=1, keepdims=True) + 5)
    triple = (cube + 5 * pair[None]) / (cube.sum(axis=2, keepdims=True) + 5)
    return -np.log(triple).astype("f4").ravel()


# --------------------------------------------------------------------------
# Restoring words
# --------------------------------------------------------------------------

class Restorer:
    """Undoes disguises under a character model."""

    def __init__(self, costs: np.ndarray):
        self.costs = costs

    def _best(self, lattice: list[list[tuple[str, float]]]) -> str:
        """The likeliest path: of all ways to the same last two characters only the best goes on."""
        costs = self.costs
        states = {(0, 0): (0.0, None)}
        for options in [*lattice, [(" ", 0.0)]]:
            reached: dict[tuple[int, int], tuple] = {}
            for (a, b), (cost, path) in states.items():
                for out, extra in options:
                    total, x, y = cost + extra, a, b
                    for letter in out:
                        z = int(CLASSES[min(ord(letter), 0xFFFF)])
                        # Several signs that are no letters in a row are one border.
                        if y or z:
                            total += float(costs[x << 12 | y << 6 | z])
                        x, y = y, z
                    if (x, y) not in reached or total < reached[x, y][0]:
                        reached[x, y] = total, (path, out)
            states = reached
        path, parts = min(states.values(), key=lambda s: s[0])[1], []
        while path:
            path, out = path
            parts.append(out)
        return "".join(reversed(parts)).rstrip()

    @staticmethod
    def _readings(sign: str) -> list[tuple[str, float]]:
        return [(sign, LITERAL), *[(x, DISGUISE) for x in LOOKALIKES[sign]]] if sign in LOOKALIKES else [(sign, 0.0)]

    def word(self, word: str) -> str:
        """A lower-case string without white space as it was probably meant."""
        if word.isalpha() and not _run.search(word):
            return word
        # Numbers of two digits and more behind a word are just numbers.
        core = _number.sub("", word.strip(_ends).rstrip("!*"))
        if core.isalpha() and not _run.search(core) or not any(map(str.isalpha, core)):
            return word
        short = _run.sub(r"\1\1\1", core)
        if len(short) > LONGEST:
            return word
        lattice, at = [], 0
        if _dotted.fullmatch(short):
            return self.gaps(re.split(r"[.\-_~]", short))
        while at < len(short):
            sign, n = short[at], 1
            while at + n < len(short) and short[at + n] == sign:
                n += 1
            if n > 2:
                once = self._readings(sign)
                lattice.append(once + [(x * 2, cost + DOUBLE) for x, cost in once])
            else:
                lattice += [self._readings(sign)] * n
            at += n
        return word.replace(core, self._best(lattice), 1)

    def gaps(self, letters: list[str]) -> str:
        """Single characters, joined to words where that reads better."""
        lattice = []
        for start, letter in enumerate(letters):
            lattice += [[("", 0.0), (" ", BLANK)]] * bool(start) + [self._readings(letter)]
        return self._best(lattice)

    def spaced(self, text: str) -> str:
        """A lower-case text in which single letters in a row are joined."""
        def join(match: re.Match) -> str:
            letters = match.group().split()
            # In pieces: a whole page of single letters is no word.
            return " ".join(self.gaps(letters[i:i + LONGEST]) for i in range(0, len(letters), LONGEST))
        return _spaced.sub(join, text)

    def text(self, text: str) -> str:
        """The whole text in lower case with all disguises undone; white space stays, except between joined letters."""
        return re.sub(r"\S+", lambda m: self.word(m.group()), self.spaced(text.lower()))


def restore_texts(docs: DataFrame, costs: np.ndarray | None = None) -> DataFrame:
    """All columns of ``docs`` but text, with ``restored_text`` (null where the text is).

    Without ``costs``, characters are counted in ``docs`` itself.
    """
    costs = letter_costs(letter_counts(docs)) if costs is None else costs

    def build():
        restorer = Restorer(costs)
        return lambda text: (None if text is None else restorer.text(text),)

    return map_text(docs, build, docs.sparkSession.createDataFrame([], "restored_text string").schema)


# --------------------------------------------------------------------------
# Scoring
# --------------------------------------------------------------------------

def clues(word: str) -> list[str]:
    """Each word in a restored string, with doubled letters written once, and its beginnings."""
    found = []
    for part in _letters.findall(word):
        part = _twice.sub(r"\1", part)
        found += [part, *[part[:n] + "-" for n in BEGINNINGS if n < len(part)]]
    return found


@dataclass(frozen=True)
class ToxicityModel:
    """Character costs, the evidence with its weights, and the regression on the strongest evidence of a text."""

    costs: np.ndarray
    evidence: dict[str, float]
    weights: np.ndarray | None = None

    def measurer(self):
        """A function from a text to its three strongest pieces of evidence (one a word), their number and its length."""
        restorer, evidence, known = Restorer(self.costs), self.evidence, {}
        starts = {clue[:3] for clue in evidence}

        def weigh(word: str) -> float:
            head = word.strip(_ends)
            # Most plain words begin like no evidence at all.
            if head.isalpha() and head[:3] not in starts and not _twice.search(head[:3]):
                return 0.0
            return max((evidence.get(c, 0.0) for c in clues(restorer.word(word))), default=0.0)

        def measure(text: str | None) -> list[float]:
            found, words = [], set(restorer.spaced((text or "").lower()).split())
            for word in words:
                weight = known.get(word)
                if weight is None:
                    weight = weigh(word)
                    if len(known) >= REMEMBERED:
                        known.clear()
                    if len(word) <= LONGEST:
                        known[word] = weight
                if weight:
                    found.append(weight)
            strongest = (sorted(found, reverse=True) + [0.0] * 3)[:3]
            return [*strongest, float(np.log1p(len(found))), float(np.log1p(len(words)))]

        return measure

    def scorer(self):
        """A function from a text to the probability that it is toxic."""
        measure = self.measurer()
        return lambda text: _probability(np.array([[1.0, *measure(text)]]), self.weights)[0]


def _probability(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))


def _regression(inputs: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton's method; the first input is the constant."""
    weights, ridge = np.zeros(inputs.shape[1]), penalty * np.eye(inputs.shape[1])
    ridge[0, 0] = 1e-3
    for _ in range(30):
        p = _probability(inputs, weights)
        slope = inputs.T @ (labels - p) - ridge @ weights
        weights = weights + np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs + ridge, slope)
    return weights


def _examples(docs: DataFrame, labels: DataFrame, examples: int) -> DataFrame:
    """Texts with a label of 0 or 1, at most about ``examples`` of each, chosen by a hash of the key."""
    known = labels.filter("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, examples / max(sizes.get(1, 1), 1)).otherwise(examples / max(sizes.get(0, 1), 1))
    place = F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1 << 52)) / (1 << 52)
    # The bound holds whatever the keys are, so the chosen keys can go to every task.
    chosen = known.filter(place < share).orderBy(place).limit(3 * examples)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("int"))


def learn_toxicity(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> ToxicityModel | None:
    """A model from labelled documents (``doc_id``, ``toxic``); None unless both labels occur.

    Characters are counted in all of ``docs``; the labelled texts are a bounded sample.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    costs = letter_costs(letter_counts(docs))
    chosen = _examples(docs, labels, examples).checkpoint(eager=True)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(costs)
        for batch in batches:
            found = Counter(), Counter()
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words = set(restorer.spaced((text or "").lower()).split())
                found[toxic].update({c for w in words for c in clues(restorer.word(w))})
            names = list(found[0].keys() | found[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), *[pa.array([f[x] for x in names], pa.int64()) for f in found]],
                names=["clue", "clean", "toxic"])

    sizes = {r["toxic"]: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    counted = (chosen.mapInArrow(count, "clue string, clean long, toxic long").groupBy("clue")
               .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).checkpoint(eager=True))
    clean, toxic = F.col("clean"), F.col("toxic")
    seen, share = clean + toxic, sizes[1] / (sizes[0] + sizes[1])
    part = lambda n, expected: F.when(n > 0, n * F.ln(n / expected)).otherwise(0.0)
    # Likelihood ratio test; the bound lets about one clue in all pass by chance.
    surprise = 2 * (part(toxic, seen * share) + part(clean, seen * (1 - share)))
    weight = F.ln((toxic + 0.5) / (sizes[1] + 1) / ((clean + 0.5) / (sizes[0] + 1)))
    strong = (counted.select("clue", weight.alias("weight"), surprise.alias("surprise"))
              .filter((F.col("weight") > float(np.log(RATIO))) & (F.col("surprise") > 2 * float(np.log(max(counted.count(), 2)))))
              .orderBy(F.desc("surprise"), "clue").limit(MOST_EVIDENCE))
    model = ToxicityModel(costs, {r["clue"]: r["weight"] for r in strong.collect()})

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = model.measurer()
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array([of(t.as_py()) for t in batch.column("text")], pa.list_(pa.float64()))],
                names=["toxic", "inputs"])

    rows = chosen.mapInArrow(measure, "toxic int, inputs array<double>").collect()
    inputs = np.array([[1.0, *r["inputs"]] for r in rows])
    # Sampling makes toxic texts more frequent than they are; that only moves the threshold towards finding them.
    return ToxicityModel(costs, model.evidence, _regression(inputs, np.array([r["toxic"] for r in rows], "f8")))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """All columns of ``docs`` but text, with a ``score`` from 0 to 1 and ``predicted`` (1 from 0.7 on).

    Null and empty texts get the score of a text without evidence; without a model all scores are 0.
    Columns of those two names are replaced.
    """
    def build():
        score = model.scorer() if model else lambda text: 0.0

        def one(text: str | None) -> tuple[float, int]:
            value = float(score(text))
            return value, int(value >= TOXIC_FROM)
        return one

    schema = docs.sparkSession.createDataFrame([], "score double, predicted int").schema
    return map_text(docs, build, schema, [c for c in docs.columns if c not in ("text", "score", "predicted")])


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; the labels of a third of them are never learned from."""
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1, F.lit(False))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    model = learn_toxicity(docs, labels.filter(~held_out))
    return score_toxicity(docs.withColumn("held_out", held_out), model)
