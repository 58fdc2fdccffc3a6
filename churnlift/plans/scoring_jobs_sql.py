"""Reference SQL (DuckDB dialect) for the rule-scored targeting and evaluation jobs.

Built on the feature-matrix CTEs of :mod:`churnlift.operators.features_sql`.
These statements use plain sorted window functions; they state the results,
the Spark jobs decide how to compute them at scale.
"""

from __future__ import annotations

from churnlift.operators.features_sql import LABELLED_MATRIX_CTES, SCORING_MATRIX_CTES


def _p(t: str) -> str:
    return (f"round(0.45::DOUBLE - (0.25::DOUBLE * CAST(least(greatest(days_since_signup, 0), 730) AS DOUBLE))"
            f" / 730.0::DOUBLE + 0.20::DOUBLE * CAST(app_and_web_declining AS DOUBLE)"
            f" - CAST({t} AS DOUBLE) * ((0.08::DOUBLE * CAST(has_priority_condition AS DOUBLE)"
            f" + 0.05::DOUBLE * health_content_pct) - 0.02::DOUBLE), 9)")


EFFECT_CTES = f"""
eff0 AS (
  SELECT member_id, {_p('0')} AS churn_prob_no_outreach, {_p('1')} AS churn_prob_with_outreach,
         days_since_signup, has_priority_condition, health_content_pct
  FROM fm),
eff AS (
  SELECT member_id, churn_prob_no_outreach, churn_prob_with_outreach,
         round(churn_prob_no_outreach - churn_prob_with_outreach, 9) AS cate,
         round(round(churn_prob_no_outreach - churn_prob_with_outreach, 9) * 100, 7)
           AS cate_percentage_points,
         days_since_signup, has_priority_condition, health_content_pct
  FROM eff0)"""

WEIGHTED_CTES = EFFECT_CTES + """,
prio AS (
  SELECT *, CASE WHEN (SELECT max(days_since_signup) FROM fm) > 0
                 THEN CAST(days_since_signup AS DOUBLE) / (SELECT max(days_since_signup) FROM fm)
            END AS tenure_norm
  FROM eff),
wu0 AS (
  SELECT *, 2.0::DOUBLE * has_priority_condition + 1.5::DOUBLE * health_content_pct
            + 1.0::DOUBLE * tenure_norm AS priority_score
  FROM prio),
wu AS (
  SELECT *, round(cate * priority_score * churn_prob_no_outreach, 9) AS weighted_uplift FROM wu0),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY weighted_uplift DESC NULLS LAST, member_id) AS rank FROM wu)"""

RANKED_SELECT = """member_id, churn_prob_no_outreach, churn_prob_with_outreach, cate,
       cate_percentage_points, days_since_signup, has_priority_condition, health_content_pct,
       tenure_norm, priority_score, weighted_uplift, CAST(rank AS BIGINT) AS rank"""


def knee_ctes(cost: str = "0.0") -> str:
    return f""",
kv AS (
  SELECT rank AS i, weighted_uplift - {cost}::DOUBLE AS v,
         sum(weighted_uplift - {cost}::DOUBLE) OVER (ORDER BY rank ROWS UNBOUNDED PRECEDING) AS y
  FROM ranked WHERE weighted_uplift IS NOT NULL),
ks AS (SELECT count(*) AS n, min(y) AS lo, max(y) AS hi FROM kv),
kd AS (
  SELECT i, v, y, (y - lo) / nullif(hi - lo, 0) - CAST(i - 1 AS DOUBLE) / nullif(n - 1, 0) AS d,
         (hi - lo) / nullif(n - 1, 0) AS t
  FROM kv, ks),
kk AS (SELECT greatest(1, count(*) FILTER (WHERE v >= t)) AS k FROM kd),
knee AS (
  SELECT CAST(CASE WHEN ks.n >= 2 AND ks.hi <> ks.lo
                    AND (SELECT d FROM kd WHERE i = ks.n) < (SELECT d FROM kd WHERE i = kk.k)
                        - 1.0 / (ks.n - 1)
              THEN kk.k END AS BIGINT) AS n,
         (SELECT y FROM kd WHERE i = kk.k) AS y_k
  FROM ks, kk)"""


SCORING_WEIGHTED = f"WITH {SCORING_MATRIX_CTES},{WEIGHTED_CTES}"

ESTIMATE_CATE_SQL = f"""WITH {SCORING_MATRIX_CTES},{EFFECT_CTES}
SELECT member_id, churn_prob_no_outreach, churn_prob_with_outreach, cate, cate_percentage_points
FROM eff"""

EFFECTS_WITH_CONTEXT_SQL = f"""WITH {SCORING_MATRIX_CTES},{EFFECT_CTES}
SELECT * FROM eff"""

PRIORITY_SCORE_SQL = f"""{SCORING_WEIGHTED}
SELECT member_id, days_since_signup, has_priority_condition, health_content_pct, tenure_norm,
       priority_score
FROM wu"""

WEIGHTED_UPLIFT_SQL = f"""{SCORING_WEIGHTED}
SELECT member_id, churn_prob_no_outreach, churn_prob_with_outreach, cate, cate_percentage_points,
       days_since_signup, has_priority_condition, health_content_pct, tenure_norm, priority_score,
       weighted_uplift
FROM wu"""

RANK_MEMBERS_SQL = f"""{SCORING_WEIGHTED}
SELECT {RANKED_SELECT} FROM ranked"""

CUMULATIVE_UPLIFT_SQL = f"""{SCORING_WEIGHTED}
SELECT member_id, CAST(rank AS BIGINT) AS rank, weighted_uplift - 0.0 AS net_value,
       sum(weighted_uplift - 0.0) OVER (ORDER BY rank ROWS UNBOUNDED PRECEDING) AS cumulative_uplift
FROM ranked"""

OPTIMAL_N_SQL = f"""{SCORING_WEIGHTED}{knee_ctes()}
SELECT n FROM knee"""

SELECT_TOP_N_SQL = f"""{SCORING_WEIGHTED}{knee_ctes()}
SELECT {RANKED_SELECT} FROM ranked
WHERE (SELECT n FROM knee) IS NULL OR rank <= (SELECT n FROM knee)"""

OUTREACH_LIST_SQL = f"""{SCORING_WEIGHTED}{knee_ctes()}
SELECT CAST(rank AS BIGINT) AS rank, member_id, cate AS treatment_effect,
       churn_prob_no_outreach AS churn_risk_baseline
FROM ranked
WHERE (SELECT n FROM knee) IS NULL OR rank <= (SELECT n FROM knee)"""

OUTREACH_SIZE_BY_COST_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM ({SCORING_WEIGHTED}{knee_ctes(c)}
SELECT {c}::DOUBLE AS cost_per_member, n, CASE WHEN n IS NOT NULL THEN y_k END AS selected_value
FROM knee)""" for c in ("0.0", "0.001", "0.005", "0.01"))

_SUMMARY = """CAST(count(*) AS BIGINT) AS members, avg(cate) AS mean_cate, median(cate) AS median_cate,
       avg(CASE WHEN cate > 0 THEN 1.0 ELSE 0.0 END) AS share_positive"""

CATE_BY_PRIORITY_CONDITION_SQL = f"""WITH {SCORING_MATRIX_CTES},{EFFECT_CTES}
SELECT has_priority_condition, {_SUMMARY}
FROM eff GROUP BY has_priority_condition"""

LABELLED_EFFECTS = f"WITH {LABELLED_MATRIX_CTES},{EFFECT_CTES}"

CATE_SUMMARY_SQL = f"""{LABELLED_EFFECTS}
SELECT {_SUMMARY} FROM eff"""

CATE_SUMMARY_BY_POPULATION_SQL = f"""SELECT * FROM ({LABELLED_EFFECTS}
SELECT 'labelled' AS population, {_SUMMARY} FROM eff)
UNION ALL
SELECT * FROM (WITH {SCORING_MATRIX_CTES},{EFFECT_CTES}
SELECT 'scoring' AS population, {_SUMMARY} FROM eff)"""

CUMULATIVE_CATE_SQL = f"""{LABELLED_EFFECTS},
r AS (SELECT member_id, cate, row_number() OVER (ORDER BY cate DESC NULLS LAST, member_id) AS rank
      FROM eff)
SELECT member_id, cate, CAST(rank AS BIGINT) AS rank,
       sum(cate) OVER (ORDER BY rank ROWS UNBOUNDED PRECEDING) AS cumulative_cate
FROM r"""

CATE_HISTOGRAM_SQL = f"""{LABELLED_EFFECTS},
x AS (SELECT round(cate * 100, 7) AS x FROM eff),
s0 AS (SELECT min(x) AS lo0, max(x) AS hi0, avg(x) AS mean_x FROM x),
s AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi, mean_x FROM s0),
b AS (SELECT CAST(least(50, floor((x - lo) / ((hi - lo) / 50)) + 1) AS INT) AS bin FROM x, s),
c AS (SELECT bin, count(*) AS members FROM b GROUP BY bin)
SELECT CAST(g.bin AS INT) AS bin, lo + (g.bin - 1) * ((hi - lo) / 50) AS lower,
       lo + g.bin * ((hi - lo) / 50) AS upper,
       CAST(coalesce(c.members, 0) AS BIGINT) AS members, mean_x
FROM generate_series(1, 50) AS g(bin) CROSS JOIN s LEFT JOIN c ON c.bin = g.bin"""

PREDICT_CTES = f"""{LABELLED_MATRIX_CTES},
pred AS (
  SELECT fm.member_id, l.outreach, l.churn,
         {_p('l.outreach')} AS churn_prob
  FROM fm JOIN churn_labels l USING (member_id)),
predc AS (SELECT *, CASE WHEN churn_prob > 0.5 THEN 1 ELSE 0 END AS predicted_churn FROM pred)"""

PREDICT_CHURN_SQL = f"""WITH {PREDICT_CTES}
SELECT member_id, outreach, churn_prob, CAST(predicted_churn AS INT) AS predicted_churn FROM predc"""

ROC_AUC_SQL = f"""WITH {PREDICT_CTES},
g AS (SELECT churn_prob AS s, sum(churn) AS pos, sum(1 - churn) AS neg FROM pred GROUP BY 1),
a AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING
                                                AND 1 PRECEDING), 0) AS below FROM g),
t AS (SELECT sum(pos) AS p, sum(neg) AS n FROM g)
SELECT CASE WHEN p > 0 AND n > 0
            THEN (SELECT sum(pos * (below + neg / 2.0)) FROM a) / (p * n) END AS auc,
       CAST(p AS BIGINT) AS positives, CAST(n AS BIGINT) AS negatives
FROM t"""

ROC_CURVE_SQL = f"""WITH {PREDICT_CTES},
g AS (SELECT churn_prob AS s, sum(churn) AS pos, sum(1 - churn) AS neg FROM pred GROUP BY 1),
t AS (SELECT sum(pos) AS p, sum(neg) AS n FROM g)
SELECT NULL::DOUBLE AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr
UNION ALL
SELECT s, sum(neg) OVER (ORDER BY s DESC) / (SELECT n FROM t),
       sum(pos) OVER (ORDER BY s DESC) / (SELECT p FROM t)
FROM g"""

PR_CURVE_SQL = f"""WITH {PREDICT_CTES},
g AS (SELECT churn_prob AS s, sum(churn) AS pos, sum(1 - churn) AS neg FROM pred GROUP BY 1),
t AS (SELECT sum(pos) AS p FROM g)
SELECT s AS threshold,
       sum(pos) OVER (ORDER BY s DESC) / (sum(pos) OVER (ORDER BY s DESC) + sum(neg) OVER (ORDER BY s DESC))
         AS precision,
       sum(pos) OVER (ORDER BY s DESC) / (SELECT p FROM t) AS recall
FROM g
UNION ALL
SELECT NULL::DOUBLE, 1.0::DOUBLE, 0.0::DOUBLE"""

CLASSIFICATION_REPORT_SQL = f"""WITH {PREDICT_CTES},
c AS (SELECT count(*) FILTER (WHERE churn = 1 AND predicted_churn = 1) AS tp,
             count(*) FILTER (WHERE churn = 0 AND predicted_churn = 1) AS fp,
             count(*) FILTER (WHERE churn = 1 AND predicted_churn = 0) AS fn,
             count(*) FILTER (WHERE churn = 0 AND predicted_churn = 0) AS tn FROM predc),
r AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0.0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0.0) AS r1,
             coalesce(tn / nullif(tn + fn, 0), 0.0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0.0) AS r0,
             tn + fp AS s0, tp + fn AS s1 FROM c),
f AS (SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0.0) AS f0,
                coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0.0) AS f1 FROM r)
SELECT 'non_churn' AS label, p0::DOUBLE AS precision, r0::DOUBLE AS recall, f0::DOUBLE AS f1,
       CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT 'churn', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, (tp + tn) / (s0 + s1), CAST(s0 + s1 AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(s0 + s1 AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', (p0 * s0 + p1 * s1) / (s0 + s1), (r0 * s0 + r1 * s1) / (s0 + s1),
                 (f0 * s0 + f1 * s1) / (s0 + s1), CAST(s0 + s1 AS BIGINT) FROM f"""


def _as_of_a_week_earlier(sql: str) -> str:
    """The same query with the cut-off and the ends of the three logs moved back by seven days."""
    sql = sql.replace("2025-07-14", "2025-07-07")
    for log, time in (("test_app_usage", "timestamp"), ("test_claims", "diagnosis_date"), ("test_web_visits", "timestamp")):
        sql = sql.replace(f"FROM {log}", f"""FROM (SELECT * FROM {log}
            WHERE "{time}" IS NULL OR "{time}" < TIMESTAMP '2025-07-08 00:00:00')""")
    return sql


OUTREACH_LIST_CHANGES_SQL = f"""
SELECT member_id, CASE WHEN p.rank IS NULL THEN 'added' WHEN c.rank IS NULL THEN 'dropped' ELSE 'kept' END AS change,
       p.rank AS previous_rank, c.rank AS current_rank
FROM ({_as_of_a_week_earlier(SELECT_TOP_N_SQL)}) p FULL JOIN ({SELECT_TOP_N_SQL}) c USING (member_id)"""
