"""Feature jobs: reference SQL over the shared tables, a worked example, edge rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnlift.operators import features as fe
from churnlift.operators import features_sql as fs
from churnlift.plans import feature_jobs as fj
from churnlift.plans.feature_jobs_sql import OUTREACH_BALANCE_SQL
from churnlift.sources.tables import (APP_SCHEMA, CLAIMS_SCHEMA, LABELLED_MEMBER_SCHEMA,
                                      WEB_SCHEMA, MissingInputError, bind_columns, struct_of)
from conftest import compare_with_sql, duck, scale_dir

FEATURE_JOBS = [
    ("daily_sessions", fj.daily_sessions, fs.DAILY_SESSIONS_SQL),
    ("observation_window", fj.observation_window, fs.OBSERVATION_WINDOW_SQL),
    ("app_features", fj.app_features, fs.APP_FEATURES_SQL),
    ("member_features", fj.member_features, fs.MEMBER_FEATURES_SQL),
    ("member_labels", fj.member_labels, fs.MEMBER_LABELS_SQL),
    ("url_parts", fj.url_parts, fs.URL_PARTS_SQL),
    ("domain_flags", fj.domain_flags, fs.DOMAIN_FLAGS_SQL),
    ("content_topics", fj.content_topics, fs.CONTENT_TOPICS_SQL),
    ("claims_features", fj.claims_features, fs.CLAIMS_FEATURES_SQL),
    ("web_features", fj.web_features, fs.WEB_FEATURES_SQL),
    ("interaction_features", fj.interaction_features, fs.INTERACTION_FEATURES_SQL),
    ("feature_matrix", fj.feature_matrix, fs.FEATURE_MATRIX_SQL),
    ("scoring_feature_matrix", fj.scoring_feature_matrix, fs.SCORING_FEATURE_MATRIX_SQL),
    ("training_table", fj.training_table, fs.TRAINING_TABLE_SQL),
    ("priority_condition_count", fj.priority_condition_count, fs.PRIORITY_CONDITION_COUNT_SQL),
    ("feature_matrix_true_count", fj.feature_matrix_true_count,
     fs.FEATURE_MATRIX_TRUE_COUNT_SQL),
    ("outreach_balance", fj.outreach_balance, OUTREACH_BALANCE_SQL),
]


@pytest.mark.parametrize("name,job,sql", FEATURE_JOBS, ids=[j[0] for j in FEATURE_JOBS])
def test_feature_job_matches_reference_sql(spark, sf_dir, duck_sf, name, job, sql):
    compare_with_sql(job(spark, sf_dir), duck_sf, sql)


@pytest.mark.parametrize("name,job,sql", [FEATURE_JOBS[2], FEATURE_JOBS[9], FEATURE_JOBS[11]],
                         ids=["app_features", "web_features", "feature_matrix"])
def test_feature_jobs_on_tables_with_nulls_and_repeats(spark, name, job, sql):
    odd = scale_dir("odd")
    compare_with_sql(job(spark, odd), duck(odd), sql)


def _ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def worked(spark):
    """Three made-up members with hand-computed features (cut-off 2025-07-14)."""
    members = spark.createDataFrame(
        [(1, _ts("2025-06-14 00:00"), 0, 0), (2, _ts("2024-07-14 00:00"), 1, 1),
         (3, _ts("2025-06-13 00:00"), 0, 1)], struct_of(LABELLED_MEMBER_SCHEMA))
    app = spark.createDataFrame(
        [(1, _ts("2025-07-01 09:00")), (1, _ts("2025-07-01 18:00")),
         (1, _ts("2025-07-08 10:00")), (2, _ts("2025-07-14 08:00"))], struct_of(APP_SCHEMA))
    claims = spark.createDataFrame(
        [(1, _ts("2025-07-10 00:00"), "E11.9"), (1, _ts("2025-06-01 00:00"), "I10"),
         (2, _ts("2025-06-13 00:00"), "E11.9"), (2, _ts("2025-06-13 00:00"), "I10"),
         (2, _ts("2025-06-13 00:00"), "Z71.3")], struct_of(CLAIMS_SCHEMA))
    web = spark.createDataFrame(
        [(1, _ts("2025-07-01 12:00"), "https://health.ourplan/diabetes/1", None, None),
         (1, _ts("2025-07-14 12:00"), "https://world.news/diabetes", "Dietary tips", None),
         (2, _ts("2025-07-02 12:00"), "https://care.portal", "BLOOD PRESSURE", None)],
        struct_of(WEB_SCHEMA))
    matrix = fe.feature_matrix(members, app, claims, web)
    return {r.member_id: r.asDict() for r in matrix.collect()}


def _check(row, expected: dict):
    for name, value in expected.items():
        assert row[name] == pytest.approx(value), name


def test_worked_example_app_and_member(worked):
    _check(worked[1], dict(total_sessions=3, active_days=2, avg_sessions_per_day=3 / 14,
                           pct_days_active=2 / 14, max_sessions_single_day=2,
                           days_since_last_session=6, sessions_last_7d=1,
                           week2_vs_week1_ratio=0.5, days_since_signup=30, is_new_member=1,
                           is_mature_member=0))
    _check(worked[2], dict(total_sessions=1, active_days=1, days_since_last_session=0,
                           sessions_last_7d=1, week2_vs_week1_ratio=0, days_since_signup=365,
                           is_new_member=0, is_mature_member=1))
    _check(worked[3], dict(total_sessions=0, days_since_last_session=0, days_since_signup=31,
                           is_new_member=0))


def test_worked_example_claims_all_or_nothing_count(worked):
    _check(worked[1], dict(total_claims=2, distinct_diagnoses=2, has_diabetes=1,
                           has_hypertension=1, has_dietary_counsel=0, has_priority_condition=1,
                           num_priority_conditions=0, days_since_recent_diagnosis=4,
                           has_recent_diagnosis=1, days_since_first_diagnosis=43))
    _check(worked[2], dict(total_claims=3, num_priority_conditions=3,
                           days_since_recent_diagnosis=31, has_recent_diagnosis=0))


def test_worked_example_web_and_interactions(worked):
    _check(worked[1], dict(total_web_visits=2, web_active_days=2, health_content_pct=0.5,
                           own_domain_pct_of_health=1, diabetes_content_visits=1,
                           hypertension_content_visits=0, nutrition_content_visits=1,
                           days_since_last_web_visit=0, web_visits_last_7d=1,
                           web_week2_vs_week1_ratio=1, has_diabetes_no_diabetes_content=0,
                           has_hypertension_no_hypertension_content=1,
                           priority_condition_low_health_content=0, app_and_web_declining=0,
                           content_alignment_score=1, sessions_per_active_day=1,
                           recent_engagement_share=0.25))
    # "https://care.portal" has no slash after the host, so no domain: not health content.
    _check(worked[2], dict(total_web_visits=1, health_content_pct=0,
                           own_domain_pct_of_health=0, hypertension_content_visits=1,
                           days_since_last_web_visit=12, web_visits_last_7d=0,
                           priority_condition_low_health_content=1, app_and_web_declining=1,
                           content_alignment_score=0.25, sessions_per_active_day=0.5,
                           recent_engagement_share=0.5))
    _check(worked[3], dict(app_and_web_declining=1, content_alignment_score=0))


def test_tenure_counts_whole_elapsed_days(spark):
    members = spark.createDataFrame(
        [(1, _ts("2025-07-13 12:00"), 0, 0), (2, _ts("2025-07-14 10:00"), 0, 0),
         (3, None, 0, 0)], struct_of(LABELLED_MEMBER_SCHEMA))
    rows = {r.member_id: r for r in fe.member_features(members).collect()}
    assert rows[1].days_since_signup == 0 and rows[1].is_new_member == 1
    assert rows[2].days_since_signup == -1 and rows[2].is_new_member == 1
    assert rows[3].days_since_signup == 0 and rows[3].is_new_member == 0


def test_url_patterns_need_closing_slash(spark):
    web = spark.createDataFrame(
        [(1, None, "https://h", None, None), (1, None, "https://h/a", None, None),
         (1, None, "https://h/a/", None, None), (1, None, "http://H/a/b", None, None),
         (1, None, None, None, None)], struct_of(WEB_SCHEMA))
    parts = [(r.domain, r.category) for r in fe.url_parts(web).collect()]
    assert parts == [(None, None), ("h", None), ("h", "a"), ("H", "a"), (None, None)]


def test_keywords_match_lower_case_substrings_only(spark):
    # Made-up page titles exercising case, width and spelling variants.
    titles = ["Dietary swaps", "Ｄｉａｂｅｔｅｓ", "Blood-pressure", "Diabetic", "BLOOD SUGAR"]
    web = spark.createDataFrame([(1, None, "x", t, None) for t in titles], struct_of(WEB_SCHEMA))
    flags = [(r.is_diabetes_content, r.is_hypertension_content, r.is_nutrition_content)
             for r in fe.content_topics(web).collect()]
    assert flags == [(0, 0, 1), (0, 0, 0), (0, 0, 0), (0, 0, 0), (1, 0, 0)]


def test_null_keys_and_times_follow_the_log_rules(spark):
    web = spark.createDataFrame(
        [(None, _ts("2025-06-01 10:00"), "https://care.portal/x/", None, None),
         (1, None, "https://care.portal/x/", None, None),
         (1, _ts("2025-06-20 10:00"), "https://a.example/", None, None)], struct_of(WEB_SCHEMA))
    row = fe.web_features(web).collect()
    assert len(row) == 1 and row[0].member_id == 1
    # The null-member row still opens the window on 06-01; the null-time row counts.
    assert row[0].total_web_visits == 2 and row[0].web_active_days == 1
    assert row[0].health_content_pct == 0.5 and row[0].web_week2_vs_week1_ratio == 0


def test_repeated_member_key_fails_the_feature_job(spark):
    members = spark.createDataFrame([(1, None, 0, 0), (1, None, 1, 0)],
                                    struct_of(LABELLED_MEMBER_SCHEMA))
    empty_app = spark.createDataFrame([], struct_of(APP_SCHEMA))
    empty_claims = spark.createDataFrame([], struct_of(CLAIMS_SCHEMA))
    empty_web = spark.createDataFrame([], struct_of(WEB_SCHEMA))
    with pytest.raises(Exception, match="more than once"):
        fe.feature_matrix(members, empty_app, empty_claims, empty_web).collect()


def test_missing_column_is_an_error(spark):
    df = spark.createDataFrame([(1,)], "member_id bigint")
    with pytest.raises(MissingInputError):
        bind_columns(df, APP_SCHEMA, "app_usage")


def test_matrix_does_not_depend_on_partitioning(spark, sf_dir):
    from churnlift.sources.tables import load_population
    pop = load_population(spark, sf_dir, True)
    a = fe.population_features(pop)
    shuffled = fe.feature_matrix(pop.members.repartition(3), pop.app_usage.repartition(7),
                                 pop.claims.repartition(5), pop.web_visits.repartition(2))
    assert a.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(a).count() == 0
    assert a.where(F.greatest(*[F.col(c).isNull() for c in a.columns])).count() == 0
