"""Silence alerts of a streamed log, hold-out groups of a contact list, and shares of features in an effect."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from conftest import compare_with_sql, duck, scale_dir
from pyspark.sql import functions as F

from churnlift.config import FEATURE_COLUMNS, ModelParams
from churnlift.operators import explain as ex
from churnlift.operators import features as fe
from churnlift.operators.history_sql import SILENCE_ALERTS_SQL
from churnlift.operators.model import SLearner
from churnlift.operators.targeting import hold_out
from churnlift.plans import model_jobs as mj
from churnlift.sources.outputs import read_ranked_csv
from churnlift.sources.tables import load_population
from churnlift.streaming.jobs import stream_silence_alerts

START = dt.datetime(2025, 1, 1, 12)


def _at(days: float) -> dt.datetime:
    return START + dt.timedelta(days=days)


def _log(folder: str, part: int, sessions: list[tuple[int | None, float | None]]) -> None:
    """A made-up part of an app log: members and days after the start."""
    os.makedirs(f"{folder}/test_app_usage.parquet", exist_ok=True)
    times = [None if d is None else _at(d) for _, d in sessions]
    table = pa.table({"member_id": pa.array([m for m, _ in sessions], pa.int64()), "timestamp": pa.array(times, pa.timestamp("us"))})
    pq.write_table(table, f"{folder}/test_app_usage.parquet/part-{part}.parquet")


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_silence_alerts_equal_sql(spark, name):
    folder = scale_dir(name)
    if not os.path.isdir(folder):
        pytest.skip("this table set is not there")
    compare_with_sql(stream_silence_alerts(spark, folder), duck(folder), SILENCE_ALERTS_SQL)


def test_late_sessions_withdraw_alerts_and_restarts_change_nothing(spark):
    folder, state = tempfile.mkdtemp(prefix="log-"), tempfile.mkdtemp(prefix="state-") + "/s"
    members = spark.read.parquet(f"{scale_dir('sf0.001')}/test_members.parquet").limit(3).toPandas()
    members["member_id"] = [1, 2, 3]
    spark.createDataFrame(members).write.parquet(f"{folder}/test_members.parquet")

    def alerts():
        return sorted((r.member_id, r.silent_since) for r in stream_silence_alerts(spark, folder, state).collect())

    # Member 2 returns after exactly seven days; member 9 is unknown but moves the end of the log.
    _log(folder, 0, [(1, 0), (1, 0), (2, 0), (2, 7), (3, 0), (3, 8), (9, 17), (None, 90), (1, None)])
    assert alerts() == [(1, _at(0)), (2, _at(7)), (3, _at(0))]
    assert alerts() == [(1, _at(0)), (2, _at(7)), (3, _at(0))]
    # A session that came late closes the gap of member 3; member 1's now begins later.
    _log(folder, 1, [(3, 5), (1, 2), (9, 18)])
    assert alerts() == [(1, _at(2)), (2, _at(7)), (3, _at(8))]
    changes = spark.read.parquet(f"{state}/alerts").groupBy("raised").count().collect()
    assert {r["raised"]: r["count"] for r in changes} == {True: 5, False: 2}


def test_one_of_ten_ranks_is_held_out(spark):
    ranked = spark.range(1, 20_006).select(F.col("id").alias("rank"), (F.col("id") * 7).alias("member_id"))
    groups = hold_out(ranked, 42)
    held = [r["rank"] for r in groups.where("trial_group = 'holdout'").collect()]
    assert sorted((r - 1) // 10 for r in held) == list(range(2000))
    places = [sum((r - 1) % 10 == p for r in held) for p in range(10)]
    assert min(places) > 140 and max(places) < 260
    again = hold_out(ranked.repartition(7, "member_id"), 42)
    assert groups.exceptAll(again).isEmpty()


@pytest.fixture(scope="module")
def model_path(spark):
    table = fe.population_training_table(load_population(spark, scale_dir("sf0.001"), True)).cache()
    path = tempfile.mkdtemp(prefix="model-") + "/m"
    SLearner.fit(table, 3.0, ModelParams(max_iter=5, min_instances_per_node=5)).save(spark, path)
    return path


def test_trial_groups_split_the_outreach_list(spark, model_path):
    folder, csv = scale_dir("sf0.001"), tempfile.mkdtemp(prefix="list-") + "/csv"
    listed = mj.score_outreach_list(spark, folder, model_path)
    groups = mj.outreach_trial_groups(spark, folder, model_path, csv)
    assert sorted(groups.select("member_id", "rank", "cate").collect()) == sorted(listed.select("member_id", "rank", "cate").collect())
    contacted = read_ranked_csv(spark, csv, listed.schema).select("rank").collect()
    assert [r["rank"] for r in contacted] == sorted(r["rank"] for r in groups.where("trial_group = 'contact'").collect())
    assert groups.where("trial_group = 'holdout'").count() == listed.count() // 10


def test_shares_of_features_equal_the_average_over_all_orders(spark, model_path):
    folder = scale_dir("sf0.001")
    explained = {r["member_id"]: r for r in mj.explain_outreach_list(spark, folder, model_path).collect()}
    assert explained and len({r["typical_cate"] for r in explained.values()}) == 1
    for row in explained.values():
        assert row["typical_cate"] + sum(row[g] for g in ex.GROUPS) == pytest.approx(row["cate"], abs=1e-12)
    # Score three members once for every step of every order.
    matrix = fe.population_features(load_population(spark, folder, False)).toPandas()
    typical = {c: sorted(matrix[c])[(len(matrix) - 1) // 2] for c in FEATURE_COLUMNS[:31]}
    members = matrix[matrix.member_id.isin(sorted(explained)[:3])]
    value, model = {}, SLearner.load(spark, model_path)
    for size in range(5):
        for own in itertools.combinations(ex.GROUPS, size):
            mixed = members[["member_id", *FEATURE_COLUMNS[:31]]].copy()
            for group in set(ex.GROUPS) - set(own):
                for c in ex.GROUPS[group]:
                    mixed[c] = typical[c]
            rows = spark.createDataFrame(mixed).select("*", *fe.interaction_columns())
            for r in model.effects(rows).collect():
                value[r["member_id"], frozenset(own)] = r["cate"]
    for member in members.member_id:
        for group in ex.GROUPS:
            steps = [value[member, frozenset(order[:order.index(group) + 1])] - value[member, frozenset(order[:order.index(group)])]
                     for order in itertools.permutations(ex.GROUPS)]
            assert explained[member][group] == pytest.approx(sum(steps) / len(steps), abs=1e-12)
