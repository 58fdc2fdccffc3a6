"""Reference SQL (DuckDB dialect) for the input-check, profile and storage jobs."""

from __future__ import annotations

from churnlift.config import FEATURE_COLUMNS
from churnlift.operators.features_sql import LABELLED_MATRIX_CTES, SCORING_MATRIX_CTES
from churnlift.plans.scoring_jobs_sql import ESTIMATE_CATE_SQL, SELECT_TOP_N_SQL

TABLE_COLUMNS = {
    "churn_labels": ["member_id", "signup_date", "churn", "outreach"],
    "app_usage": ["member_id", "timestamp"],
    "claims": ["member_id", "diagnosis_date", "icd_code"],
    "web_visits": ["member_id", "timestamp", "url", "title", "description"],
    "test_members": ["member_id", "signup_date"],
    "test_app_usage": ["member_id", "timestamp"],
    "test_claims": ["member_id", "diagnosis_date", "icd_code"],
    "test_web_visits": ["member_id", "timestamp", "url", "title", "description"],
}


def _counts(tables: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS \"table\", CAST(count(*) AS BIGINT) AS rows FROM {t}" for t in tables)


LOAD_TRAINING_FILES_SQL = _counts(["churn_labels", "app_usage", "claims", "web_visits"])
LOAD_SCORING_FILES_SQL = _counts(["test_app_usage", "test_claims", "test_members",
                                  "test_web_visits"])


def _quality(table: str, columns: list[str]) -> str:
    cols = ", ".join(f'"{c}"' for c in columns)
    rows = "\nUNION ALL\n".join(
        f"""SELECT '{table}' AS "table", '{c}' AS "column",
       (SELECT count(*) FROM {table}) AS rows, {len(columns)} AS columns,
       (SELECT count(*) FROM {table} WHERE "{c}" IS NULL) AS nulls,
       (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM {table} GROUP BY {cols}))
         AS repeated_rows""" for c in columns)
    return rows


DATA_QUALITY_REPORT_SQL = "SELECT \"table\", \"column\", CAST(rows AS BIGINT) AS rows, " \
    "CAST(columns AS BIGINT) AS columns, CAST(nulls AS BIGINT) AS nulls, " \
    "CAST(repeated_rows AS BIGINT) AS repeated_rows FROM (\n" + "\nUNION ALL\n".join(
        _quality(t, c) for t, c in TABLE_COLUMNS.items()) + "\n)"


def _log_reason_counts(log: str, members: str, has_time: bool) -> str:
    time_reason = ("WHEN \"timestamp\" IS NULL THEN 'null_time' " if has_time else "")
    return f"""SELECT '{log}' AS "table", reason, count(*) AS rows FROM (
  SELECT CASE WHEN l.member_id IS NULL THEN 'null_member' {time_reason}
              WHEN NOT EXISTS (SELECT 1 FROM {members} m WHERE m.member_id = l.member_id)
                THEN 'unknown_member' END AS reason
  FROM {log} l) WHERE reason IS NOT NULL GROUP BY reason"""


def _member_reason_counts(members: str) -> str:
    return f"""SELECT '{members}' AS "table", 'null_member' AS reason, count(*) AS rows
FROM {members} WHERE member_id IS NULL
UNION ALL
SELECT '{members}', 'repeated_member', coalesce(sum(n), 0) FROM (
  SELECT count(*) AS n FROM {members} WHERE member_id IS NOT NULL GROUP BY member_id
  HAVING count(*) > 1)"""


INPUT_VALIDATION_SQL = "SELECT \"table\", reason, CAST(rows AS BIGINT) AS rows FROM (\n" + \
    "\nUNION ALL\n".join([
        _member_reason_counts("churn_labels"), _log_reason_counts("app_usage", "churn_labels", True),
        _log_reason_counts("claims", "churn_labels", False), _log_reason_counts("web_visits", "churn_labels", True),
        _member_reason_counts("test_members"), _log_reason_counts("test_app_usage", "test_members", True),
        _log_reason_counts("test_claims", "test_members", False),
        _log_reason_counts("test_web_visits", "test_members", True),
    ]) + "\n) WHERE rows > 0"

POPULATION_OVERLAP_CHECK_SQL = """
SELECT 'labelled_in_scoring' AS direction, CAST(count(DISTINCT member_id) AS BIGINT) AS shared_members
FROM churn_labels
WHERE member_id IN (SELECT member_id FROM test_members UNION SELECT member_id FROM test_app_usage
                    UNION SELECT member_id FROM test_claims UNION SELECT member_id FROM test_web_visits)
UNION ALL
SELECT 'scoring_in_labelled', CAST(count(DISTINCT member_id) AS BIGINT)
FROM test_members
WHERE member_id IN (SELECT member_id FROM churn_labels UNION SELECT member_id FROM app_usage
                    UNION SELECT member_id FROM claims UNION SELECT member_id FROM web_visits)"""

CHURN_BY_OUTREACH_SQL = """
SELECT CAST(outreach AS INT) AS outreach, CAST(count(*) AS BIGINT) AS members,
       CAST(count(*) FILTER (WHERE churn = 1) AS BIGINT) AS churners,
       count(*) FILTER (WHERE churn = 1) / count(*) AS churn_rate
FROM churn_labels GROUP BY outreach"""

CLASS_BALANCE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS members,
       CAST(count(*) FILTER (WHERE churn = 1) AS BIGINT) AS churners,
       count(*) FILTER (WHERE churn = 1) / count(*) AS churn_rate,
       (count(*) - count(*) FILTER (WHERE churn = 1)) / count(*) FILTER (WHERE churn = 1) AS pos_weight
FROM churn_labels"""


def _means(ctes: str) -> str:
    means = "\nUNION ALL\n".join(
        f"SELECT '{c}' AS feature, avg(CAST({c} AS DOUBLE)) AS m FROM fm" for c in FEATURE_COLUMNS)
    return f"WITH {ctes}\n{means}"


FEATURE_POPULATION_SHIFT_SQL = f"""
WITH l AS ({_means(LABELLED_MATRIX_CTES)}),
     s AS ({_means(SCORING_MATRIX_CTES)})
SELECT l.feature, l.m AS labelled_mean, s.m AS scoring_mean, s.m - l.m AS difference
FROM l JOIN s USING (feature)"""

_BALANCED = " UNION ALL ".join(f"""
SELECT '{c}' AS feature, avg({c}) FILTER (outreach = 1) AS m1, avg({c}) FILTER (outreach = 0) AS m0,
       var_samp({c}) FILTER (outreach = 1) + var_samp({c}) FILTER (outreach = 0) AS v FROM labelled""" for c in FEATURE_COLUMNS)

OUTREACH_BALANCE_SQL = f"""
WITH {LABELLED_MATRIX_CTES},
     labelled AS MATERIALIZED (SELECT fm.*, l.outreach FROM fm JOIN churn_labels l USING (member_id)),
     groups AS ({_BALANCED})
SELECT feature, m1 AS contacted_mean, m0 AS other_mean,
       CASE WHEN v > 0 THEN (m1 - m0) / sqrt(v / 2) END AS standardised_difference
FROM groups"""

_COLS = ", ".join(FEATURE_COLUMNS)

WRITE_FEATURE_TABLES_SQL = f"""
SELECT * FROM (WITH {LABELLED_MATRIX_CTES} SELECT 'labelled' AS population, member_id, {_COLS} FROM fm)
UNION ALL
SELECT * FROM (WITH {SCORING_MATRIX_CTES} SELECT 'scoring' AS population, member_id, {_COLS} FROM fm)"""

UPSERT_MEMBER_SCORES_SQL = ESTIMATE_CATE_SQL

WRITE_OUTREACH_CSV_SQL = SELECT_TOP_N_SQL

STREAM_INPUT_VALIDATION_SQL = "SELECT \"table\", reason, CAST(rows AS BIGINT) AS rows FROM (\n" + \
    "\nUNION ALL\n".join([
        _log_reason_counts("test_app_usage", "test_members", True),
        _log_reason_counts("test_claims", "test_members", False),
        _log_reason_counts("test_web_visits", "test_members", True),
    ]) + "\n) WHERE rows > 0"
