"""S-learner churn model: boosted trees with the treatment flag as an input.

The model sees the 39 features plus ``outreach``.  A member's effect is the
difference between its scores with ``outreach`` forced to 0 and to 1; both
are computed in one pass over the rows, so there is no self-join.  Churners are up-weighted by negatives / positives, and nothing
recalibrates the scores afterwards, so probabilities and effects are on that
class-weighted scale.

The trees are grown as in :mod:`churnlift.operators.trees` and saved as a small
table, with the model's ordered input names, one per line.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlift.config import (DEFAULT_MODEL_PARAMS, LABEL_COLUMN, MODEL_INPUTS, TREATMENT_COLUMN,
                              ModelParams)
from churnlift.operators.ordering import rank_and_accumulate
from churnlift.operators.trees import Trees, boosted_trees, numbers

log = logging.getLogger(__name__)

INPUT_NAMES_FILE = "input_names"
TREES_DIR = "trees"
TREES_SCHEMA = "tree int, input array<string>, cut array<double>, gain array<double>, leaf array<double>"


class MissingModelInputError(ValueError):
    """A model input column is absent from the rows to score."""


# --------------------------------------------------------------------------
# Split
# --------------------------------------------------------------------------

def stratified_split(members: DataFrame, validation_share: float = 0.2, seed: int = 42,
                     label: str = LABEL_COLUMN, key: str = "member_id") -> DataFrame:
    """Seeded train/validation split with exact per-class quotas.

    With N members, V = ceil(share * N) go to validation and T = N - V to
    training.  Class c of size n_c gets floor(T * n_c / N) training places; a
    leftover place goes to the class with the larger fractional part
    (churners on a tie).  Within a class, members are taken in the order of
    a seeded hash of their key, so the split depends on the seed and the keys
    only, never on row order or partitioning.  Class ranks come from the
    distributed ranking, not from a window over each class.
    """
    base = members.select(key, F.col(label).cast("int").alias(label))
    sizes = base.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col(label) == 1, 1)).alias("n1"),
    )
    n = sizes.select("n").scalar()
    n1 = sizes.select("n1").scalar()
    n0 = n - n1
    validation = F.ceil(F.lit(validation_share) * n)
    train = n - validation
    # Whole numbers and remainders: a double would lose places of large products.
    frac1, frac0 = (train * n1) % n, (train * n0) % n
    floor1 = F.round((train * n1 - frac1) / n).cast("bigint")
    floor0 = F.round((train * n0 - frac0) / n).cast("bigint")
    leftover = train - floor1 - floor0
    churner_gets = (leftover > 0) & (frac1 >= frac0)
    quota1 = floor1 + F.when(churner_gets, leftover).otherwise(0)
    quota0 = floor0 + F.when(churner_gets, 0).otherwise(leftover)

    hashed = base.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    ranked = rank_and_accumulate(hashed, [F.col(label).asc(), F.col("_h").asc(), F.col(key).asc()],
                                 "_rank")
    class_rank = F.col("_rank") - F.when(F.col(label) == 1, n0).otherwise(0)
    quota = F.when(F.col(label) == 1, quota1).otherwise(quota0)
    return ranked.select(key, label,
                         F.when(class_rank <= quota, "train").otherwise("validation").alias("split"))


# --------------------------------------------------------------------------
# Model
# --------------------------------------------------------------------------

def training_partitions(rows: int) -> int:
    """Partitions for a fit: they follow the rows alone, so every cluster gives the same model.

    Small tables get a few, since each partition costs a task in every round; large ones half a million rows each.
    """
    return max(min(-(-rows // 5000), 8), -(-rows // 500_000), 1)


def _assert_inputs(df: DataFrame, names: Sequence[str]) -> None:
    missing = [c for c in names if c not in df.columns]
    if missing:
        raise MissingModelInputError("rows lack model input(s): " + ", ".join(missing))


class SLearner:
    """A fitted churn model and the ordered names of its 40 inputs."""

    def __init__(self, trees: Trees, input_names: Sequence[str]):
        self.trees = trees
        self.input_names = tuple(input_names)

    # ---- fitting -----------------------------------------------------------
    @classmethod
    def fit(cls, rows: DataFrame, pos_weight: float,
            params: ModelParams = DEFAULT_MODEL_PARAMS,
            input_names: Sequence[str] = MODEL_INPUTS, label: str = LABEL_COLUMN) -> "SLearner":
        """Fit on training rows; churners weigh ``pos_weight``, others 1."""
        _assert_inputs(rows, input_names)
        return cls(boosted_trees(rows, input_names, label, float(pos_weight), params), input_names)

    def importances(self) -> np.ndarray:
        """Share of each input in what all splits gained."""
        split = self.trees.feature >= 0
        gains = np.bincount(self.trees.feature[split], self.trees.gain[split], len(self.input_names))
        return gains / (gains.sum() or 1)

    # ---- scoring -----------------------------------------------------------
    def _scores(self, treatments: Sequence[int | None]) -> Column:
        """Struct of the churn probabilities under each treatment; None is the recorded one."""
        at = self.input_names.index(TREATMENT_COLUMN) if TREATMENT_COLUMN in self.input_names else -1
        treated = (self.trees.feature == at).any(axis=1)
        # Only some trees look at the treatment; the others are summed up once.
        shared, own = self.trees.only(~treated), self.trees.only(treated)
        names = [f"p{i}" for i in range(len(treatments))]

        def score(*inputs: pa.Array) -> pa.Array:
            columns = [numbers(column) for column in inputs]
            base, found = shared.sums(columns), []
            for treatment in treatments:
                if treatment is not None:
                    columns[at] = np.full(len(base), float(treatment))
                found.append(pa.array(1 / (1 + np.exp(-2 * (base + own.sums(columns))))))
            return pa.StructArray.from_arrays(found, names)

        inputs = [F.lit(0.0) if c == TREATMENT_COLUMN and None not in treatments else F.col(c).cast("double")
                  for c in self.input_names]
        return F.arrow_udf(score, ", ".join(f"{n} double" for n in names))(*inputs)

    def probability(self, rows: DataFrame, out: str = "churn_prob") -> DataFrame:
        """Append the churn probability of each row as column ``out``."""
        _assert_inputs(rows, self.input_names)
        return rows.select("*", self._scores([None])["p0"].alias(out))

    def effects(self, matrix: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """p0, p1, cate = p0 - p1 and cate in percentage points for every row."""
        _assert_inputs(matrix, [c for c in self.input_names if c != TREATMENT_COLUMN])
        p0, p1 = F.col("_scores.p0"), F.col("_scores.p1")
        return matrix.withColumn("_scores", self._scores([0, 1])).select(
            "member_id", p0.alias("churn_prob_no_outreach"), p1.alias("churn_prob_with_outreach"),
            (p0 - p1).alias("cate"), ((p0 - p1) * 100).alias("cate_percentage_points"), *carry)

    def observed(self, table: DataFrame) -> DataFrame:
        """Probability under each member's recorded outreach."""
        scored = self.probability(table, "churn_prob")
        return scored.select("member_id", TREATMENT_COLUMN, "churn_prob", LABEL_COLUMN)

    # ---- storage -----------------------------------------------------------
    def save(self, spark: SparkSession, path: str) -> None:
        """Write the trees and the input names (one per line, in input order) to a new folder."""
        t = self.trees
        rows = [(i, [self.input_names[f] if f >= 0 else None for f in t.feature[i]], t.cut[i].tolist(), t.gain[i].tolist(),
                 t.leaf[i].tolist()) for i in range(len(t.leaf))]
        spark.createDataFrame(rows, TREES_SCHEMA).coalesce(1).write.parquet(f"{path}/{TREES_DIR}")
        names = spark.createDataFrame([(n,) for n in self.input_names], "value string")
        names.coalesce(1).write.text(f"{path}/{INPUT_NAMES_FILE}")

    @classmethod
    def find(cls, spark: SparkSession, folder: str) -> str | None:
        """Path of the newest whole model in a folder of models, or None.

        The input names are written last, so a model without them was not finished.
        """
        try:
            names = spark.read.text(f"{folder}/*/{INPUT_NAMES_FILE}")
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        newest = names.agg(F.max_by("_metadata.file_path", "_metadata.file_modification_time")).first()[0]
        return newest and f"{folder}/{newest.split('/')[-3]}"

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SLearner":
        # Forty short lines written as one file: reading keeps their order.
        names = [r.value for r in spark.read.text(f"{path}/{INPUT_NAMES_FILE}").collect()]
        rows = spark.read.schema(TREES_SCHEMA).parquet(f"{path}/{TREES_DIR}").orderBy("tree").collect()
        places = {None: -1} | {name: i for i, name in enumerate(names)}
        if not all(name in places for r in rows for name in r["input"]):
            raise ValueError("saved input names do not match the model's inputs")
        feature = np.array([[places[name] for name in r["input"]] for r in rows], np.int16)
        return cls(Trees(feature, *[np.array([r[c] for r in rows]) for c in ("cut", "gain", "leaf")]), names)


def calibrated(rows: DataFrame, known: DataFrame, score: str = "p", label: str = LABEL_COLUMN) -> DataFrame:
    """``rows`` with ``calibrated``: the rate of ``label`` that ``known`` members of about the same score have.

    Isotonic regression: never falling, straight between known scores and level beyond them.  Equal scores are
    one point, weighed by its members.
    """
    points = known.groupBy(score).agg(F.avg(label).alias("_rate"), F.count(F.lit(1)).cast("double").alias("_members"))
    curve = IsotonicRegression(featuresCol=score, labelCol="_rate", weightCol="_members",
                               predictionCol="calibrated").fit(points)
    return curve.transform(rows)


def fingerprint(tables: dict[str, DataFrame], *settings: object) -> str:
    """A key for a fitted model: the input files and everything that was set.

    Each table contributes the number, total size, latest modification time
    and a hash of the paths of its files, summed up on the executors without
    reading a column; any rewrite of an input changes the key.  Frames not
    backed by files contribute their row count.
    """
    parts = [repr(s) for s in settings]
    for name in sorted(tables):
        df = tables[name]
        try:
            files = df.select("_metadata.file_path", "_metadata.file_size",
                              "_metadata.file_modification_time").distinct()
            row = files.agg(F.count(F.lit(1)), F.sum("file_size"), F.max("file_modification_time"),
                            F.bit_xor(F.xxhash64("file_path"))).first()
        except AnalysisException:
            row = df.agg(F.count(F.lit(1))).first()
        parts.append(f"{name}={tuple(row)}")
    return hashlib.sha256("|".join(parts).encode()).hexdigest()[:24]
