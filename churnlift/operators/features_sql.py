"""Reference SQL (DuckDB dialect) stating what the feature jobs return.

The tests run these statements over the same tables registered as views and
compare them with the Spark jobs.  Each constant is a complete statement; the
builders below only splice table names into shared common table expressions.
"""

from __future__ import annotations

CUTOFF_US = "epoch_us(TIMESTAMP '2025-07-14 00:00:00')"


def gap(column: str) -> str:
    """Whole days from ``column`` to the cut-off, rounded down (DuckDB text)."""
    return f"floor(({CUTOFF_US} - epoch_us({column})) / 86400000000.0)"


def _contains_any(column: str, words: list[str]) -> str:
    return " OR ".join(f"coalesce(contains(lower({column}), '{w}'), false)" for w in words)


def _topic(words: list[str], categories: list[str]) -> str:
    cats = ", ".join(f"'{c}'" for c in categories)
    return (f"CASE WHEN {_contains_any('title', words)} OR {_contains_any('description', words)}"
            f" OR coalesce(category IN ({cats}), false) THEN 1 ELSE 0 END")


DIABETES_TOPIC = _topic(["diabetes", "hba1c", "blood glucose", "glycemic", "blood sugar"],
                        ["diabetes"])
HYPERTENSION_TOPIC = _topic(["hypertension", "blood pressure"], ["hypertension"])
NUTRITION_TOPIC = _topic(["nutrition", "mediterranean", "fiber", "diet", "recipes"],
                         ["nutrition", "recipes", "weight"])
HEALTH_DOMAINS = "'health.ourplan', 'care.portal', 'guide.wellness', 'living.better'"


def app_ctes(app: str) -> str:
    return f"""
app_win AS (
  SELECT min(CAST("timestamp" AS DATE)) AS first_day, max(CAST("timestamp" AS DATE)) AS last_day
  FROM {app} WHERE member_id IS NOT NULL AND "timestamp" IS NOT NULL),
app_daily AS (
  SELECT member_id, CAST("timestamp" AS DATE) AS d, count(*) AS n
  FROM {app} WHERE member_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2),
app_f AS (
  SELECT a.member_id,
         CAST(sum(a.n) AS BIGINT) AS total_sessions,
         CAST(count(*) AS BIGINT) AS active_days,
         CAST(sum(a.n) AS DOUBLE) / (any_value(w.last_day - w.first_day) + 1) AS avg_sessions_per_day,
         CAST(count(*) AS DOUBLE) / (any_value(w.last_day - w.first_day) + 1) AS pct_days_active,
         CAST(max(a.n) AS BIGINT) AS max_sessions_single_day,
         CAST(any_value(w.last_day) - max(a.d) AS BIGINT) AS days_since_last_session,
         CAST(coalesce(sum(a.n) FILTER (WHERE a.d > w.last_day - 7), 0) AS BIGINT) AS sessions_last_7d,
         coalesce(CAST(sum(a.n) FILTER (WHERE a.d > w.first_day + 6) AS DOUBLE)
                  / nullif(sum(a.n) FILTER (WHERE a.d <= w.first_day + 6), 0), 0.0) AS week2_vs_week1_ratio
  FROM app_daily a CROSS JOIN app_win w GROUP BY a.member_id)"""


def member_ctes(members: str) -> str:
    return f"""
mem_f AS (
  SELECT member_id,
         CAST(coalesce({gap('signup_date')}, 0) AS BIGINT) AS days_since_signup,
         CASE WHEN signup_date IS NOT NULL AND {gap('signup_date')} <= 30 THEN 1 ELSE 0 END AS is_new_member,
         CASE WHEN signup_date IS NOT NULL AND {gap('signup_date')} >= 365 THEN 1 ELSE 0 END AS is_mature_member
  FROM {members})"""


def claims_ctes(claims: str, all_or_nothing: bool = True) -> str:
    count = ("CASE WHEN has_diabetes + has_hypertension + has_dietary_counsel = 3 THEN 3 ELSE 0 END"
             if all_or_nothing else "has_diabetes + has_hypertension + has_dietary_counsel")
    return f"""
clm_a AS (
  SELECT member_id,
         CAST(count(*) AS BIGINT) AS total_claims,
         CAST(count(DISTINCT icd_code) AS BIGINT) AS distinct_diagnoses,
         CAST(max(CASE WHEN icd_code = 'E11.9' THEN 1 ELSE 0 END) AS INT) AS has_diabetes,
         CAST(max(CASE WHEN icd_code = 'I10' THEN 1 ELSE 0 END) AS INT) AS has_hypertension,
         CAST(max(CASE WHEN icd_code = 'Z71.3' THEN 1 ELSE 0 END) AS INT) AS has_dietary_counsel,
         max(diagnosis_date) AS latest, min(diagnosis_date) AS earliest
  FROM {claims} GROUP BY member_id),
clm_f AS (
  SELECT member_id, total_claims, distinct_diagnoses, has_diabetes, has_hypertension,
         has_dietary_counsel,
         greatest(has_diabetes, has_hypertension, has_dietary_counsel) AS has_priority_condition,
         CAST({count} AS INT) AS num_priority_conditions,
         CAST(coalesce({gap('latest')}, 0) AS BIGINT) AS days_since_recent_diagnosis,
         CASE WHEN latest IS NOT NULL AND {gap('latest')} <= 30 THEN 1 ELSE 0 END AS has_recent_diagnosis,
         CAST(coalesce({gap('earliest')}, 0) AS BIGINT) AS days_since_first_diagnosis
  FROM clm_a)"""


def web_ctes(web: str) -> str:
    return f"""
web_rows AS (
  SELECT member_id, "timestamp", url, title, description, CAST("timestamp" AS DATE) AS d,
         nullif(regexp_extract(url, 'https?://([^/]+)/', 1), '') AS domain,
         nullif(regexp_extract(url, 'https?://[^/]+/([^/]+)/', 1), '') AS category
  FROM {web}),
web_flags AS (
  SELECT *,
         CASE WHEN domain = 'health.ourplan' THEN 1 ELSE 0 END AS is_own_domain,
         CASE WHEN domain IN ({HEALTH_DOMAINS}) THEN 1 ELSE 0 END AS is_health_content,
         {DIABETES_TOPIC} AS is_diabetes_content,
         {HYPERTENSION_TOPIC} AS is_hypertension_content,
         {NUTRITION_TOPIC} AS is_nutrition_content
  FROM web_rows),
web_win AS (
  SELECT min(d) AS first_day, max(d) AS last_day FROM web_rows WHERE d IS NOT NULL),
web_f AS (
  SELECT v.member_id,
         CAST(count(*) AS BIGINT) AS total_web_visits,
         CAST(count(DISTINCT v.d) AS BIGINT) AS web_active_days,
         CAST(sum(is_health_content) AS DOUBLE) / count(*) AS health_content_pct,
         coalesce(CAST(sum(is_own_domain) AS DOUBLE) / nullif(sum(is_health_content), 0), 0.0)
           AS own_domain_pct_of_health,
         CAST(sum(is_diabetes_content) AS BIGINT) AS diabetes_content_visits,
         CAST(sum(is_hypertension_content) AS BIGINT) AS hypertension_content_visits,
         CAST(sum(is_nutrition_content) AS BIGINT) AS nutrition_content_visits,
         CAST(coalesce(any_value(w.last_day) - max(v.d), 0) AS BIGINT) AS days_since_last_web_visit,
         CAST(count(*) FILTER (WHERE v.d >= w.last_day - 6) AS BIGINT) AS web_visits_last_7d,
         coalesce(CAST(count(*) FILTER (WHERE v.d > w.first_day + 6) AS DOUBLE)
                  / nullif(count(*) FILTER (WHERE v.d <= w.first_day + 6), 0), 0.0)
           AS web_week2_vs_week1_ratio
  FROM web_flags v CROSS JOIN web_win w
  WHERE v.member_id IS NOT NULL GROUP BY v.member_id)"""


_APP_COLS = ["total_sessions", "active_days", "avg_sessions_per_day", "pct_days_active",
             "max_sessions_single_day", "days_since_last_session", "sessions_last_7d",
             "week2_vs_week1_ratio"]
_CLM_COLS = ["total_claims", "distinct_diagnoses", "has_diabetes", "has_hypertension",
             "has_dietary_counsel", "has_priority_condition", "num_priority_conditions",
             "days_since_recent_diagnosis", "has_recent_diagnosis", "days_since_first_diagnosis"]
_WEB_COLS = ["total_web_visits", "web_active_days", "health_content_pct",
             "own_domain_pct_of_health", "diabetes_content_visits",
             "hypertension_content_visits", "nutrition_content_visits",
             "days_since_last_web_visit", "web_visits_last_7d", "web_week2_vs_week1_ratio"]


def matrix_ctes(members: str, app: str, claims: str, web: str, all_or_nothing: bool = True) -> str:
    """CTEs ending in ``fm``: the zero-filled 39-feature matrix of ``members``."""
    fills = ",\n         ".join(
        [f"coalesce(a.{c}, 0) AS {c}" for c in _APP_COLS]
        + ["m.days_since_signup", "m.is_new_member", "m.is_mature_member"]
        + [f"coalesce(c.{c}, 0) AS {c}" for c in _CLM_COLS]
        + [f"coalesce(w.{c}, 0) AS {c}" for c in _WEB_COLS])
    count = ("num_priority_conditions" if all_or_nothing
             else "(has_diabetes + has_hypertension + has_dietary_counsel)")
    return f"""{app_ctes(app)},{member_ctes(members)},{claims_ctes(claims, all_or_nothing)},{web_ctes(web)},
filled AS (
  SELECT m.member_id,
         {fills}
  FROM mem_f m
  LEFT JOIN app_f a ON a.member_id = m.member_id
  LEFT JOIN clm_f c ON c.member_id = m.member_id
  LEFT JOIN web_f w ON w.member_id = m.member_id),
fm AS (
  SELECT *,
         CASE WHEN has_diabetes = 1 AND diabetes_content_visits = 0 THEN 1 ELSE 0 END
           AS has_diabetes_no_diabetes_content,
         CASE WHEN has_hypertension = 1 AND hypertension_content_visits = 0 THEN 1 ELSE 0 END
           AS has_hypertension_no_hypertension_content,
         CASE WHEN has_dietary_counsel = 1 AND nutrition_content_visits = 0 THEN 1 ELSE 0 END
           AS has_dietary_counsel_no_nutrition_content,
         CASE WHEN has_priority_condition = 1 AND health_content_pct < 0.5 THEN 1 ELSE 0 END
           AS priority_condition_low_health_content,
         CASE WHEN week2_vs_week1_ratio < 1 AND web_week2_vs_week1_ratio < 1 THEN 1 ELSE 0 END
           AS app_and_web_declining,
         CAST(has_diabetes * diabetes_content_visits + has_hypertension * hypertension_content_visits
              + has_dietary_counsel * nutrition_content_visits AS DOUBLE)
           / CAST({count} + 1 AS DOUBLE) AS content_alignment_score,
         CAST(total_sessions AS DOUBLE) / CAST(active_days + 1 AS DOUBLE) AS sessions_per_active_day,
         CAST(sessions_last_7d AS DOUBLE) / CAST(total_sessions + 1 AS DOUBLE) AS recent_engagement_share
  FROM filled)"""


LABELLED_MATRIX_CTES = matrix_ctes("churn_labels", "app_usage", "claims", "web_visits")
SCORING_MATRIX_CTES = matrix_ctes("test_members", "test_app_usage", "test_claims", "test_web_visits")

DAILY_SESSIONS_SQL = """
SELECT member_id, CAST("timestamp" AS DATE) AS day, CAST(count(*) AS BIGINT) AS sessions
FROM app_usage WHERE member_id IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY 1, 2"""

OBSERVATION_WINDOW_SQL = """
WITH w AS (
  SELECT 'app_usage' AS "table", min(CAST("timestamp" AS DATE)) AS first_day,
         max(CAST("timestamp" AS DATE)) AS last_day
  FROM app_usage WHERE member_id IS NOT NULL AND "timestamp" IS NOT NULL
  UNION ALL
  SELECT 'web_visits', min(CAST("timestamp" AS DATE)), max(CAST("timestamp" AS DATE))
  FROM web_visits WHERE "timestamp" IS NOT NULL
  UNION ALL
  SELECT 'test_app_usage', min(CAST("timestamp" AS DATE)), max(CAST("timestamp" AS DATE))
  FROM test_app_usage WHERE member_id IS NOT NULL AND "timestamp" IS NOT NULL
  UNION ALL
  SELECT 'test_web_visits', min(CAST("timestamp" AS DATE)), max(CAST("timestamp" AS DATE))
  FROM test_web_visits WHERE "timestamp" IS NOT NULL)
SELECT "table", first_day, last_day, CAST(last_day - first_day + 1 AS INT) AS span_days FROM w"""

APP_FEATURES_SQL = f"WITH {app_ctes('app_usage')}\nSELECT * FROM app_f"

MEMBER_FEATURES_SQL = f"WITH {member_ctes('churn_labels')}\nSELECT * FROM mem_f"

MEMBER_LABELS_SQL = "SELECT member_id, churn, outreach FROM churn_labels"

CLAIMS_FEATURES_SQL = f"WITH {claims_ctes('claims')}\nSELECT * FROM clm_f"

PRIORITY_CONDITION_COUNT_SQL = f"""WITH {claims_ctes('claims')}
SELECT member_id, CAST(has_diabetes + has_hypertension + has_dietary_counsel AS INT)
         AS num_priority_conditions_true,
       num_priority_conditions
FROM clm_f"""

URL_PARTS_SQL = f"""WITH {web_ctes('web_visits')}
SELECT member_id, "timestamp", url, domain, category FROM web_rows"""

DOMAIN_FLAGS_SQL = f"""WITH {web_ctes('web_visits')}
SELECT member_id, "timestamp", url, is_own_domain, is_health_content FROM web_flags"""

CONTENT_TOPICS_SQL = f"""WITH {web_ctes('web_visits')}
SELECT member_id, "timestamp", url, title, description, is_diabetes_content,
       is_hypertension_content, is_nutrition_content FROM web_flags"""

WEB_FEATURES_SQL = f"WITH {web_ctes('web_visits')}\nSELECT * FROM web_f"

FEATURE_MATRIX_SQL = f"WITH {LABELLED_MATRIX_CTES}\nSELECT * FROM fm"

SCORING_FEATURE_MATRIX_SQL = f"WITH {SCORING_MATRIX_CTES}\nSELECT * FROM fm"

FEATURE_MATRIX_TRUE_COUNT_SQL = (
    "WITH " + matrix_ctes("churn_labels", "app_usage", "claims", "web_visits", all_or_nothing=False)
    + "\nSELECT * FROM fm")

INTERACTION_FEATURES_SQL = f"""WITH {LABELLED_MATRIX_CTES}
SELECT member_id, has_diabetes_no_diabetes_content, has_hypertension_no_hypertension_content,
       has_dietary_counsel_no_nutrition_content, priority_condition_low_health_content,
       app_and_web_declining, content_alignment_score, sessions_per_active_day,
       recent_engagement_share
FROM fm"""

TRAINING_TABLE_SQL = f"""WITH {LABELLED_MATRIX_CTES}
SELECT fm.*, l.outreach, l.churn FROM fm JOIN churn_labels l USING (member_id)"""

ENRICH_WEB_VISITS_SQL = f"""WITH {web_ctes('web_visits')}
SELECT member_id, "timestamp", url, domain, category, is_own_domain, is_health_content,
       is_diabetes_content, is_hypertension_content, is_nutrition_content
FROM web_flags"""
