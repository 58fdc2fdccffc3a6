"""What a trained model must satisfy, on enough members for its scores to mean something."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from churnlift.config import MODEL_INPUTS, ModelParams
from churnlift.operators.metrics import qini_curve, roc_auc
from churnlift.plans import feature_jobs as fj
from churnlift.plans import model_jobs as mj
from churnlift.sources.tables import ALL_TABLES, read_table
from churnlift.streaming import jobs as st
from conftest import assert_same_rows, rows_of_spark, scale_dir

# Fewer, larger steps than the default fit: the laws are the same and the test is quick.
# The first job fits; the others find the saved model.
PARAMS = ModelParams(max_iter=40, step_size=0.15)


@pytest.fixture(scope="module")
def folder():
    return scale_dir("sf0.1")


@pytest.fixture(scope="module")
def scores(spark, folder):
    return mj.train_churn_model(spark, folder, PARAMS)


def test_scores_follow_from_the_two_counterfactuals(spark, folder, scores):
    p0, p1 = F.col("churn_prob_no_outreach"), F.col("churn_prob_with_outreach")
    own = F.when(F.col("outreach") == 1, p1).otherwise(p0)
    assert scores.where(~p0.between(0, 1) | ~p1.between(0, 1)).count() == 0
    assert scores.where((F.col("p_observed") != own) | (F.col("cate") != p0 - p1)).count() == 0
    fitted = mj.train_s_learner(spark, folder, PARAMS)
    assert fitted.exceptAll(scores.select(*fitted.columns)).count() == 0
    effects = mj.model_cate(spark, folder, PARAMS).select("member_id", "cate")
    assert effects.exceptAll(scores.select("member_id", "cate")).count() == 0
    assert scores.count() == read_table(spark, folder, "churn_labels").count()


def test_metrics_and_curves_agree(spark, folder, scores):
    aucs = mj.model_metrics(spark, folder, PARAMS).first()
    assert aucs.validation_auc > 0.6 and aucs.train_auc >= aucs.validation_auc - 0.05
    assert aucs.auc_gap == pytest.approx(aucs.train_auc - aucs.validation_auc)
    validation = scores.where("split = 'validation'")
    curve = mj.model_roc_curve(spark, folder, PARAMS).where("split = 'validation'").collect()
    points = sorted((r.fpr, r.tpr) for r in curve)
    area = sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(points, points[1:]))
    assert area == pytest.approx(aucs.validation_auc)
    assert roc_auc(validation, "p_observed").first()["auc"] == pytest.approx(aucs.validation_auc)
    ends = [r.recall for r in mj.model_pr_curve(spark, folder, PARAMS).collect()]
    assert min(ends) == 0 and max(ends) == 1
    report = mj.model_classification_report(spark, folder, PARAMS).collect()
    supports = {r.label: r.support for r in report}
    for churn, name in enumerate(("non_churn", "churn")):
        assert supports[name] == validation.where(F.col("churn") == churn).count()


def test_outreach_helps_newer_members_most(spark, folder, scores):
    bands = {r.tenure_band: r for r in mj.model_cate_by_tenure_band(spark, folder, PARAMS).collect()}
    means = {name: r["mean_cate"] for name, r in bands.items()}
    assert means["under_180"] > means["180_to_364"] and means["under_180"] > means["365_and_over"]
    weights = {r.name: r.importance for r in mj.model_feature_importance(spark, folder, PARAMS).collect()}
    assert sum(weights.values()) == pytest.approx(1) and weights["outreach"] > 0
    names = mj.save_model(spark, folder, PARAMS).orderBy("position").collect()
    assert [r.name for r in names] == list(MODEL_INPUTS)


def test_ranking_by_effect_beats_random_targeting(spark, folder, scores):
    points = mj.qini_curve(spark, folder, PARAMS).orderBy("members").collect()
    first, last = points[0], points[-1]
    assert first.threshold is None and tuple(first)[1:] == (0, 0, 0, 0, 0.0, 0.0)
    assert last.members == scores.where("split = 'validation'").count()
    assert last.qini == pytest.approx(last.random_qini)
    gained = sum((b.members - a.members) * (a.qini + b.qini - a.random_qini - b.random_qini)
                 for a, b in zip(points, points[1:]))
    assert gained > 0


def test_qini_of_a_few_members(spark):
    rows = [(0.5, 1, 0), (0.5, 0, 1), (0.2, 1, 1), (0.1, 0, 0)]
    curve = qini_curve(spark.createDataFrame(rows, "cate double, outreach int, churn int"))
    # At 0.5, one of one others churned and none of one contacted: one churn prevented.
    assert sorted(map(tuple, curve.where("threshold is not null").collect()), reverse=True) == [
        (0.5, 2, 1, 0, 1, 1.0, 0.0), (0.2, 3, 2, 1, 1, 1.0, 0.0), (0.1, 4, 2, 1, 1, 0.0, 0.0)]


def test_reports_are_stored_with_model_and_list(spark, folder, scores, sf_dir):
    path = mj.reported_model_path(spark, folder, PARAMS)
    stored = {(r.report, r["item"]): r.value for r in mj.read_report(spark, f"{path}/report").collect()}
    assert stored["auc", "validation_auc"] > 0.6
    assert {"class_balance", "classification_report", "cate_summary"} <= {k[0] for k in stored}
    csv = tempfile.mkdtemp(prefix="list-") + "/outreach"
    chosen = mj.score_outreach_list(spark, sf_dir, path, csv)
    size = mj.read_report(spark, f"{csv}_report").where("report = 'outreach_list'").first()
    assert size.value == chosen.count() > 0
    whole = mj.end_to_end_outreach(spark, folder, params=PARAMS)
    again = mj.score_outreach_list(spark, folder, path)
    assert_same_rows(rows_of_spark(whole), rows_of_spark(again))
    streamed = st.stream_model_cate(spark, sf_dir, tempfile.mkdtemp(prefix="state-") + "/s", path)
    batch = mj.resume_scoring_from_saved_model(spark, sf_dir, path)
    assert_same_rows(rows_of_spark(streamed, batch.columns), rows_of_spark(batch))


def test_risk_deciles_cover_the_validation_members(spark, folder, scores):
    deciles = mj.churn_risk_deciles(spark, folder, PARAMS).orderBy("decile").collect()
    validation = scores.where("split = 'validation'")
    assert [r.decile for r in deciles] == list(range(1, 11))
    assert sum(r.members for r in deciles) == validation.count()
    assert sum(r.churners for r in deciles) == validation.where("churn = 1").count()
    assert deciles[0].churn_rate > deciles[-1].churn_rate and deciles[0].lift > 1
    means = [r.mean_p_observed for r in deciles]
    assert means == sorted(means, reverse=True)
    assert all(r.mean_calibrated <= r.mean_p_observed for r in deciles)


def test_each_policy_is_best_at_what_it_ranks_by(spark, folder, scores):
    path = mj.trained_model_path(spark, folder, PARAMS)
    found = {r.policy: r for r in mj.compare_targeting_policies(spark, folder, path).collect()}
    assert set(found) == {"weighted_uplift", "uplift", "churn_risk", "random"}
    assert {r.members for r in found.values()} == {mj.score_outreach_list(spark, folder, path).count()}
    assert max(found.values(), key=lambda r: r.churns_prevented).policy == "uplift"
    assert max(found.values(), key=lambda r: r.expected_churners).policy == "churn_risk"


def test_a_campaign_report_sums_up_the_run(spark, folder, scores):
    csv = tempfile.mkdtemp(prefix="campaign-") + "/outreach"
    report = mj.campaign_report(spark, folder, csv, PARAMS)
    row = report.first()
    assert row.labelled_members == scores.count()
    assert row.scoring_members == read_table(spark, folder, "test_members").count() >= row.outreach_size >= 1
    assert row.auc_gap == pytest.approx(row.train_auc - row.validation_auc)
    assert row.labelled_mean_cate == pytest.approx(scores.agg(F.avg("cate")).first()[0])
    f1 = 2 * row.churn_precision * row.churn_recall / (row.churn_precision + row.churn_recall)
    assert row.churn_f1 == pytest.approx(f1)
    assert spark.read.schema(report.schema).json(f"{csv}_campaign").first() == row
    kept = spark.read.schema(report.schema).json(f"{mj.trained_model_path(spark, folder, PARAMS)}/campaigns")
    assert row in kept.collect()


def test_csv_tables_give_the_same_features(spark):
    source, target = scale_dir("sf0.001"), tempfile.mkdtemp(prefix="csv-")
    for name in ALL_TABLES:
        (read_table(spark, source, name).write.option("header", True).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(f"{target}/{name}.csv"))
    assert_same_rows(rows_of_spark(fj.feature_matrix(spark, target)), rows_of_spark(fj.feature_matrix(spark, source)))
