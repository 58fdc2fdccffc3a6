"""Reference SQL for silences and drops in app use."""

_DAILY = """daily AS (
  SELECT member_id, CAST("timestamp" AS DATE) AS day, count(*) AS sessions
  FROM app_usage WHERE member_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL),
span AS (SELECT min(day) AS first_day, max(day) AS last_day FROM daily)"""

INACTIVITY_SURVIVAL_SQL = f"""WITH {_DAILY},
silences AS (
  SELECT day, lead(day) OVER (PARTITION BY member_id ORDER BY day) AS back FROM daily),
lengths AS (
  SELECT coalesce(back, last_day) - day AS lasted, back IS NOT NULL AS ended FROM silences, span),
steps AS (
  SELECT CAST(d AS INT) AS days, (SELECT count(*) FROM lengths WHERE lasted >= d) AS at_risk,
         (SELECT count(*) FROM lengths WHERE ended AND lasted = d) AS returned
  FROM range(1, (SELECT max(lasted) + 1 FROM lengths)) t(d)),
curve AS (
  SELECT *, (SELECT product(1 - s.returned / s.at_risk) FROM steps s WHERE s.days <= steps.days) AS still_silent FROM steps)
SELECT days, at_risk, returned, still_silent,
       CASE WHEN still_silent > 0 THEN 1 - lead(still_silent, 7) OVER (ORDER BY days) / still_silent END AS return_chance_7d
FROM curve WHERE at_risk > 0"""

ACTIVITY_DROP_DATES_SQL = f"""WITH {_DAILY},
grid AS (
  SELECT member_id, CAST(k AS DATE) AS k,
         coalesce(sum(sessions) FILTER (WHERE day < k), 0) AS n0, coalesce(sum(sessions) FILTER (WHERE day >= k), 0) AS n1,
         CAST(k AS DATE) - any_value(first_day) AS a, any_value(last_day) - CAST(k AS DATE) + 1 AS b
  FROM daily, span, range(span.first_day + INTERVAL 1 DAY, span.last_day + INTERVAL 1 DAY, INTERVAL 1 DAY) t(k)
  GROUP BY member_id, k),
gains AS (
  SELECT member_id, k AS drop_day,
         CASE WHEN n0 > 0 THEN n0 * ln(n0 / a) ELSE 0 END + CASE WHEN n1 > 0 THEN n1 * ln(n1 / b) ELSE 0 END
         - (n0 + n1) * ln((n0 + n1) / (a + b)) AS gain,
         n0 / a AS daily_before, n1 / b AS daily_after
  FROM grid WHERE n1 / b < n0 / a)
SELECT member_id, drop_day, gain, daily_before, daily_after FROM gains
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY round(gain, 9) DESC, drop_day) = 1 AND gain >= 4"""

SILENCE_ALERTS_SQL = """
WITH sessions AS (SELECT DISTINCT member_id, "timestamp" AS t FROM test_app_usage
                  WHERE member_id IS NOT NULL AND "timestamp" IS NOT NULL),
     followed AS (SELECT member_id, t, lead(t) OVER (PARTITION BY member_id ORDER BY t) AS following FROM sessions)
SELECT member_id, t AS silent_since, t + INTERVAL 7 DAY AS alert_at FROM followed
WHERE (following IS NULL OR following > t + INTERVAL 7 DAY)
  AND t + INTERVAL 7 DAY <= (SELECT max(t) FROM sessions) - INTERVAL 72 HOUR
  AND member_id IN (SELECT member_id FROM test_members)"""
