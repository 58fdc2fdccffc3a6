"""Effects of outreach and members over time, against plain versions and made-up members with known effects."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from churnlift.config import FEATURE_COLUMNS, Settings
from churnlift.operators import effects as ef
from churnlift.operators import features as fe
from churnlift.operators import history as hi
from churnlift.operators import history_sql as hsql
from churnlift.operators.metrics import qini_intervals
from churnlift.operators.model import calibrated, training_partitions
from churnlift.plans import effect_jobs as ej
from churnlift.sources.tables import load_population
from conftest import assert_same_rows, compare_with_sql, rows_of_spark


@pytest.fixture(scope="module")
def invented(spark):
    """Made-up members: outreach lowers churn by 0.3 below 100 days of tenure, else not, and went to those at risk."""
    pick, rows = random.Random(3), []
    for key in range(8000):
        tenure, risky = pick.randrange(200), pick.random() < 0.5
        outreach = int(pick.random() < (0.8 if risky else 0.2))
        churn = int(pick.random() < 0.4 + 0.3 * risky - 0.3 * outreach * (tenure < 100))
        rows.append((key, outreach, churn, tenure, int(risky)))
    table = spark.createDataFrame(rows, "member_id long, outreach int, churn int, days_since_signup long, has_diabetes int")
    rest = [F.lit(0).alias(c) for c in FEATURE_COLUMNS if c not in table.columns]
    return table.select("*", *rest).checkpoint()


def test_robust_effect_finds_the_effect_that_contact_hides(invented):
    params = ef.ForestParams(trees=20, folds=2)
    row = ef.robust_effect(invented, params).first()
    assert row.members == 8000 and row.raw_effect < 0.05
    assert row.lower < 0.15 < row.upper and row.upper - row.lower < 0.12
    with pytest.raises(ValueError):
        ef.robust_effect(invented.filter("outreach = 1"), params)


def test_the_forests_of_a_fold_share_one_pass_a_level(spark, invented):
    """However many trees there are: two jobs describe the inputs of a fold, one grows each level."""
    context, jobs = spark.sparkContext, []
    for trees in (2, 12):
        context.setJobGroup(f"forests-{trees}", "")
        ef.robust_scores(invented, ef.ForestParams(trees=trees, max_depth=3, folds=2))
        jobs.append(len(context.statusTracker().getJobIdsForGroup(f"forests-{trees}")))
    context.setJobGroup("others", "")
    assert jobs[0] == jobs[1] < 20


def test_effect_tree_splits_where_the_effect_changes(invented):
    rules = ef.effect_tree(invented, ["has_diabetes", "days_since_signup"], depth=1)
    column, value, _ = rules[0][0]
    assert column == "days_since_signup" and 90 <= value <= 110
    rows = {r.rule: r for r in ef.effect_segments(invented, rules).collect()}
    young = rows[f"days_since_signup <= {int(value)}"]
    plain = invented.filter(F.col("days_since_signup") <= value).groupBy("outreach").agg(F.avg("churn")).collect()
    rates = dict(map(tuple, plain))
    assert young.effect == pytest.approx(rates[0] - rates[1]) and sum(r.members for r in rows.values()) == 8000
    assert [ef.rule_text(r) for r in ef.effect_tree(invented.limit(60))] == ["all"]


def test_matches_equal_all_pairs(spark, sf_dir):
    table = fe.population_training_table(load_population(spark, sf_dir, True)).checkpoint()
    names = ["member_id", "outreach", "churn", "has_priority_condition", "app_and_web_declining", "days_since_signup", "total_sessions"]
    members = [tuple(r) for r in table.select(*names).collect()]
    groups: dict = {}
    for m in members:
        if m[1] == 0:
            groups.setdefault(m[3:5], []).append(m)
    expected = []
    for m in members:
        if m[1] == 1:
            near = min(((abs(o[5] - m[5]), abs(o[6] - m[6]), o[0], o[2]) for o in groups.get(m[3:5], [])), default=(None,) * 4)
            expected.append((m[0], near[2], near[0], near[1], m[2], near[3]))
    assert_same_rows(rows_of_spark(ef.matched_members(table)), expected)
    alone = ef.matched_members(table.filter("outreach = 1"))
    assert alone.filter("matched_member_id is null").count() == len(expected)


def test_feature_history_equals_the_matrix_of_each_day(spark, sf_dir):
    people = load_population(spark, sf_dir, True)
    days = [dt.date(2025, 6, 16), dt.date(2025, 7, 14)]
    history = hi.feature_history(people.members, people.app_usage, people.claims, people.web_visits, days)
    for day in days:
        upto = lambda log, time: log.filter(F.col(time).isNull() | (F.to_date(time) <= F.lit(day)))
        matrix = fe.feature_matrix(people.members, upto(people.app_usage, "timestamp"), upto(people.claims, "diagnosis_date"),
                                   upto(people.web_visits, "timestamp"), Settings(cutoff=dt.datetime.combine(day, dt.time())))
        found = history.filter(F.col("as_of") == F.lit(day)).drop("as_of")
        assert_same_rows(rows_of_spark(found), rows_of_spark(matrix, found.columns))


def test_silences_and_drops_match_sql(spark, sf_dir, duck_sf):
    compare_with_sql(ej.inactivity_survival(spark, sf_dir), duck_sf, hsql.INACTIVITY_SURVIVAL_SQL)
    compare_with_sql(ej.activity_drop_dates(spark, sf_dir), duck_sf, hsql.ACTIVITY_DROP_DATES_SQL)


def test_bootstrap_of_counts_equals_drawing_members(spark, invented):
    import numpy as np
    scored = invented.limit(700).select("member_id", "outreach", "churn", (-F.col("days_since_signup")).cast("double").alias("cate")).checkpoint()
    rows = sorted(scored.collect(), key=lambda r: (-r.cate, r.member_id))
    data = np.array([(r.outreach, r.churn) for r in rows])

    def gains(sample):
        t, y = data[np.sort(sample)].T
        def qini(n):
            c, o = t[:n].sum(), (1 - t[:n]).sum()
            return (((1 - t[:n]) * y[:n]).sum() * c / o if o else 0) - (t[:n] * y[:n]).sum()
        return [qini(-(-k * 700 // 10)) - -(-k * 700 // 10) / 700 * qini(700) for k in range(1, 11)]

    pick = np.random.default_rng(1)
    drawn = np.percentile([gains(pick.integers(0, 700, 700)) for _ in range(1500)], [2.5, 97.5], axis=0)
    found = qini_intervals(scored).orderBy("tenth").collect()
    assert [r.gain for r in found] == pytest.approx(gains(np.arange(700)), abs=1e-9)
    for r, low, high in zip(found[:9], *drawn):
        assert abs(r.lower - low) < (high - low) / 8 and abs(r.upper - high) < (high - low) / 8


def test_calibration_gives_observed_rates(spark):
    known = spark.createDataFrame([(0.1, 0), (0.1, 1), (0.3, 0), (0.5, 1), (0.6, 0), (0.9, 1)], "p double, churn int")
    rows = spark.createDataFrame([(0.0,), (0.1,), (0.3,), (0.5,), (0.6,), (0.75,), (1.0,)], "p double")
    found = [r.calibrated for r in calibrated(rows, known).orderBy("p").collect()]
    assert found == pytest.approx([1 / 3, 1 / 3, 1 / 3, 0.5, 0.5, 0.75, 1.0])


def test_training_partitions_follow_the_rows():
    assert [training_partitions(n) for n in (0, 10, 12_000, 4_000_000, 50_000_000)] == [1, 1, 3, 8, 100]
