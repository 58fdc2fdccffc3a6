"""Trees grown from counts, against plain versions on made-up members."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlift.config import ForestParams, ModelParams
from churnlift.operators import trees as tr


@pytest.fixture(scope="module")
def members(spark):
    """Made-up members whose churn depends on ``days`` and ``flag``."""
    rows = spark.range(0, 6000, 1, 3).select(
        F.pmod(F.xxhash64("id"), F.lit(90)).cast("double").alias("days"),
        F.pmod(F.xxhash64("id", F.lit(1)), F.lit(2)).cast("int").alias("flag"),
        F.pmod(F.xxhash64("id", F.lit(2)), F.lit(100)).alias("luck"))
    return rows.withColumn("churn", (F.col("luck") < 20 + 40 * (F.col("days") > 44).cast("int") + 20 * F.col("flag")).cast("int")).checkpoint()


def test_one_boosted_tree_equals_the_best_splits_of_all_rows(members):
    params = ModelParams(max_iter=1, max_depth=2, subsampling_rate=1.0, feature_subset="1.0", max_bins=128)
    found = tr.boosted_trees(members, ["days", "flag"], "churn", 3.0, params)
    assert found.feature[0].tolist() == [0, 1, 1] and found.cut[0].tolist() == [44.5, 0.5, 0.5]
    days, flag, churn = np.array(members.select("days", "flag", "churn").collect()).T
    weight = np.where(churn == 1, 3.0, 1.0)
    parts = [((days > 44) == old) & (flag == f) for old in (False, True) for f in (0, 1)]
    plain = [np.average(2 * churn[part] - 1, weights=weight[part]) for part in parts]
    assert found.leaf[0] == pytest.approx(plain)


def test_sums_over_blocks_do_not_depend_on_how_often_they_are_restored(members):
    params = [ModelParams(max_iter=7, max_depth=3, checkpoint_interval=n) for n in (1, 3, 50)]
    first, *others = [tr.boosted_trees(members, ["days", "flag"], "churn", 1.0, p) for p in params]
    for other in others:
        assert np.array_equal(first.feature, other.feature) and first.leaf == pytest.approx(other.leaf)


def test_a_round_reads_small_blocks(members):
    """An input takes one byte a row, whatever its type, and tasks return sums only."""
    names = ["days", "flag"]
    cuts = tr.input_cuts(members, names, 32)
    assert [len(c) for c in cuts] == [31, 1]
    blocks = tr.binned(members, names, cuts, ["churn"]).collect()
    assert len(blocks) == 3 and sum(b.nbytes for b in blocks) == 3 * 6000


def test_large_blocks_are_dealt_in_pieces_that_keep_every_interval(monkeypatch):
    monkeypatch.setattr(tr, "PIECE", 1000)
    sizes = [32, 2, 30, 7, 25]
    draw = np.random.default_rng(1)
    block = np.stack([draw.integers(0, n, 2500) for n in [*sizes, 2]]).astype(np.uint8)
    groups = tr.joint_inputs(sizes)
    pieces = list(tr.joined(groups, sizes)(block))
    assert [len(label) for _, label in pieces] == [1000, 1000, 500]
    for i in range(len(sizes)):
        assert np.array_equal(np.concatenate([tr.Coded(codes, groups, sizes)[i] for codes, _ in pieces]), block[i])
    assert np.array_equal(np.concatenate([label for _, label in pieces]), block[-1])


def test_rows_are_scored_by_the_places_of_their_values_among_the_cuts(monkeypatch):
    """The places take a byte a value; sums are those of the plain comparisons, also at a cut and without a number."""
    draw = np.random.default_rng(2)
    columns = [draw.integers(0, 40, 3000) / 2 for _ in range(4)]
    columns[2][:5] = np.nan
    trees = tr.Trees(draw.integers(-1, 4, (20, 7)), draw.integers(0, 40, (20, 7)) / 2, np.zeros((20, 7)), draw.normal(size=(20, 8)))
    plain = sum(leaf[tr.positions(columns, feature, cut, 3)] for feature, cut, leaf in zip(trees.feature, trees.cut, trees.leaf))
    compared, positions = set(), tr.positions
    monkeypatch.setattr(tr, "positions", lambda values, *rest: compared.update(v.dtype for i, v in values.items() if i) or positions(values, *rest))
    assert np.array_equal(trees.sums(columns), plain)
    assert compared == {np.dtype(np.uint8)}


def test_forests_predict_the_rates_of_their_own_rows(members):
    """Each forest learns from the rows of its target only; averages over drawn rows are close to the plain ones."""
    params = ForestParams(trees=30, max_depth=2, max_bins=128)
    everyone, flagged = tr.random_forests(members, ["days", "flag"], [("churn", None), ("churn", ("flag", 1))], params)
    assert set(everyone.feature[:, 0]) == {0} and everyone.cut[:, 0] == pytest.approx(44.5, abs=3)
    assert 1 not in flagged.feature
    days, flag, churn = np.array(members.select("days", "flag", "churn").collect()).T
    for old in (False, True):
        part = (days > 44) == old
        at = [np.array([80.0 if old else 10.0]), np.array([1.0])]
        assert flagged.sums(at)[0] / 30 == pytest.approx(churn[part & (flag == 1)].mean(), abs=0.05)
        assert everyone.sums(at)[0] / 30 == pytest.approx(churn[part & (flag == 1)].mean(), abs=0.05)
    with pytest.raises(ValueError, match="both values of churn"):
        tr.random_forests(members.filter("churn = 1"), ["days"], [("churn", None)], params)


def test_rows_are_drawn_with_replacement():
    share = np.bincount(tr.TIMES_DRAWN, minlength=4)[:4] / len(tr.TIMES_DRAWN)
    assert share == pytest.approx([np.exp(-1), np.exp(-1), np.exp(-1) / 2, np.exp(-1) / 6], abs=1e-4)
