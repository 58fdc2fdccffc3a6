"""Rule-scored targeting and evaluation: reference SQL, worked examples, properties."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from churnlift.operators import metrics as me
from churnlift.operators import targeting as tg
from churnlift.operators.ordering import rank_and_accumulate
from churnlift.plans import scoring_jobs as sj
from churnlift.plans import scoring_jobs_sql as sq
from conftest import compare_with_sql

SCORING_JOBS = [
    ("estimate_cate", sj.estimate_cate, sq.ESTIMATE_CATE_SQL),
    ("predict_churn", sj.predict_churn_job, sq.PREDICT_CHURN_SQL),
    ("effects_with_context", sj.effects_with_context, sq.EFFECTS_WITH_CONTEXT_SQL),
    ("priority_score", sj.priority_score, sq.PRIORITY_SCORE_SQL),
    ("weighted_uplift", sj.weighted_uplift, sq.WEIGHTED_UPLIFT_SQL),
    ("rank_members", sj.rank_members, sq.RANK_MEMBERS_SQL),
    ("cumulative_uplift", sj.cumulative_uplift, sq.CUMULATIVE_UPLIFT_SQL),
    ("optimal_n", sj.optimal_n, sq.OPTIMAL_N_SQL),
    ("select_top_n", sj.select_top_n, sq.SELECT_TOP_N_SQL),
    ("outreach_list", sj.outreach_list, sq.OUTREACH_LIST_SQL),
    ("outreach_list_changes", sj.outreach_list_changes, sq.OUTREACH_LIST_CHANGES_SQL),
    ("outreach_size_by_cost", sj.outreach_size_by_cost, sq.OUTREACH_SIZE_BY_COST_SQL),
    ("cumulative_cate", sj.cumulative_cate, sq.CUMULATIVE_CATE_SQL),
    ("roc_auc", sj.roc_auc, sq.ROC_AUC_SQL),
    ("roc_curve", sj.roc_curve, sq.ROC_CURVE_SQL),
    ("pr_curve", sj.pr_curve, sq.PR_CURVE_SQL),
    ("classification_report", sj.classification_report, sq.CLASSIFICATION_REPORT_SQL),
    ("cate_summary", sj.cate_summary, sq.CATE_SUMMARY_SQL),
    ("cate_histogram", sj.cate_histogram, sq.CATE_HISTOGRAM_SQL),
    ("cate_summary_by_population", sj.cate_summary_by_population,
     sq.CATE_SUMMARY_BY_POPULATION_SQL),
    ("cate_by_priority_condition", sj.cate_by_priority_condition,
     sq.CATE_BY_PRIORITY_CONDITION_SQL),
]


@pytest.mark.parametrize("name,job,sql", SCORING_JOBS, ids=[j[0] for j in SCORING_JOBS])
def test_scoring_job_matches_reference_sql(spark, sf_dir, duck_sf, name, job, sql):
    compare_with_sql(job(spark, sf_dir), duck_sf, sql)


def _values(spark, values):
    return spark.createDataFrame([(float(v),) for v in values], "weighted_uplift double")


def test_knee_examples(spark):
    assert tg.optimal_n(_values(spark, [5, 4, 1, 0.5, 0.25, 0.25])).first().n == 2
    assert tg.optimal_n(_values(spark, [1, 1, 1, 1])).first().n is None
    assert tg.optimal_n(_values(spark, [3])).first().n is None


def _brute_knee(values):
    v = sorted(values, reverse=True)
    n = len(v)
    y, run = [], 0.0
    for x in v:
        run += x
        y.append(run)
    lo, hi = min(y), max(y)
    if n < 2 or hi == lo:
        return None
    d = [(y[i] - lo) / (hi - lo) - i / (n - 1) for i in range(n)]
    t = (hi - lo) / (n - 1)
    k = max(1, sum(1 for x in v if x >= t))
    return k if d[n - 1] < d[k - 1] - 1 / (n - 1) else None


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_knee_matches_sorted_definition(spark, seed):
    import random
    rng = random.Random(seed)
    values = [round(rng.uniform(-0.1, 1.0) ** 3, 9) for _ in range(200)]
    assert tg.optimal_n(_values(spark, values)).first().n == _brute_knee(values)


def test_selection_keeps_everyone_without_a_knee(spark):
    weighted = _values(spark, [1, 1, 1, 1]).withColumn("member_id", F.monotonically_increasing_id())
    ranked = tg.rank_members(weighted)
    n = tg.knee(ranked).select("n").scalar()
    assert tg.select_top_n(ranked, n).count() == 4


def test_auc_example_counts_ties_half(spark):
    scored = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)],
                                   "churn int, churn_prob double")
    row = me.roc_auc(scored).first()
    assert row.auc == pytest.approx(0.875) and row.positives == 2 and row.negatives == 2


def test_binned_auc_is_close_to_exact(spark, sf_dir):
    exact = sj.roc_auc(spark, sf_dir).first().auc
    approx = sj.approx_roc_auc(spark, sf_dir).first().auc
    assert abs(exact - approx) <= 0.005


def test_approx_median_within_rank_tolerance(spark, sf_dir):
    effects = sj.estimate_cate(spark, sf_dir).select("cate").collect()
    values = sorted(r.cate for r in effects)
    median = sj.approx_cate_summary(spark, sf_dir).first().median_cate
    n = len(values)
    positions = [i for i, v in enumerate(values) if v == median]
    assert positions and min(abs(p - n / 2) for p in positions) <= 0.001 * n + 1


@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_ranks_and_running_sums_do_not_depend_on_buckets(spark, buckets):
    rows = [(i, float((i * 7919) % 13) / 10 if i % 5 else None) for i in range(300)]
    df = spark.createDataFrame(rows, "member_id long, weighted_uplift double")
    ranked = rank_and_accumulate(df, tg.uplift_order(), "rank",
                                 {"run": F.col("weighted_uplift")}, buckets=buckets)
    got = sorted((r.rank, r.member_id, r.run) for r in ranked.collect())
    ordered = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    total, expected = None, []
    for i, (key, value) in enumerate(ordered, start=1):
        if value is not None:
            total = (total or 0) + value
        expected.append((i, key, total))
    assert [g[:2] for g in got] == [e[:2] for e in expected]
    for g, e in zip(got, expected):
        assert (g[2] is None and e[2] is None) or g[2] == pytest.approx(e[2])


def test_class_balance_fails_on_a_single_class(spark):
    one_class = spark.createDataFrame([(1, 0), (2, 0)], "member_id long, churn int")
    with pytest.raises(Exception, match="single class"):
        me.class_balance(one_class).collect()


def test_plans_have_no_python_udf(spark, sf_dir):
    plan = sj.select_top_n(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


_values_strategy = st.lists(
    st.one_of(st.none(), st.integers(-50, 200).map(lambda i: i / 100)), min_size=0, max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=_values_strategy)
def test_knee_and_running_sums_match_brute_force(spark, values):
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "member_id long, weighted_uplift double")
    present = [v for v in values if v is not None]
    expected_n = _brute_knee(present) if present else None
    assert tg.optimal_n(df).first().n == expected_n
    ranked = tg.cumulative_uplift(df, 0.0, buckets=3).collect()
    ordered = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    total = None
    by_rank = {r.rank: r for r in ranked}
    for rank, (key, value) in enumerate(ordered, start=1):
        if value is not None:
            total = (total or 0) + value
        got = by_rank[rank]
        assert got.member_id == key
        assert (got.cumulative_uplift is None and total is None) or \
            got.cumulative_uplift == pytest.approx(total)


def test_roc_curve_area_equals_exact_auc(spark, sf_dir):
    points = sorted((r.fpr, r.tpr) for r in sj.roc_curve(spark, sf_dir).collect())
    assert points[0] == (0.0, 0.0) and points[-1] == pytest.approx((1.0, 1.0))
    area = sum((x1 - x0) * (y0 + y1) / 2 for (x0, y0), (x1, y1) in zip(points, points[1:]))
    assert area == pytest.approx(sj.roc_auc(spark, sf_dir).first().auc)


@pytest.mark.parametrize("buckets", [None, 1, 4, 16])
def test_plain_ranks_follow_the_total_order(spark, buckets):
    rows = [(i, float((i * 31) % 7) if i % 6 else None) for i in range(500)]
    df = spark.createDataFrame(rows, "member_id long, weighted_uplift double").repartition(7)
    ranked = rank_and_accumulate(df, tg.uplift_order(), "rank", buckets=buckets)
    got = [r.member_id for r in sorted(ranked.collect(), key=lambda r: r.rank)]
    expected = [r[0] for r in sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))]
    assert got == expected
    assert sorted(r.rank for r in ranked.collect()) == list(range(1, 501))
