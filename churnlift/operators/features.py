"""Per-member features from the member table and the three activity logs.

Every log is reduced in two steps.  First a *partial* aggregate per member and
day (app and web) or per member and diagnosis code (claims); these partials are
additive, so a stream can merge new rows into them and a hot member (a shared
household account holding a large share of all rows) collapses to a few dozen
rows per map task before anything is shuffled.  Then one ``groupBy`` per log
turns the partials into features.

App and web windows ("first day", "last day", "span") belong to each log as a
whole, members outside the member table included.  They are single-row global
aggregates used as scalar subqueries: Spark computes them once per query with
partial aggregation and inlines the values, with no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlift.config import DEFAULT_SETTINGS, FEATURE_COLUMNS, Settings
from churnlift.functions.columns import (
    calendar_day,
    flag,
    ratio_or_zero,
    topic_flag,
    url_category,
    url_domain,
    whole_days_before,
)

APP_FEATURE_COLUMNS = FEATURE_COLUMNS[0:8]
MEMBER_FEATURE_COLUMNS = FEATURE_COLUMNS[8:11]
CLAIMS_FEATURE_COLUMNS = FEATURE_COLUMNS[11:21]
WEB_FEATURE_COLUMNS = FEATURE_COLUMNS[21:31]
INTERACTION_COLUMNS = FEATURE_COLUMNS[31:39]

LONG_FEATURES = {
    "total_sessions", "active_days", "max_sessions_single_day", "days_since_last_session",
    "sessions_last_7d", "days_since_signup", "total_claims", "distinct_diagnoses",
    "days_since_recent_diagnosis", "days_since_first_diagnosis", "total_web_visits",
    "web_active_days", "diabetes_content_visits", "hypertension_content_visits",
    "nutrition_content_visits", "days_since_last_web_visit", "web_visits_last_7d",
}
DOUBLE_FEATURES = {
    "avg_sessions_per_day", "pct_days_active", "week2_vs_week1_ratio", "health_content_pct",
    "own_domain_pct_of_health", "web_week2_vs_week1_ratio", "content_alignment_score",
    "sessions_per_active_day", "recent_engagement_share",
}


def feature_type(name: str) -> str:
    """Spark SQL type of a feature column: bigint counts, double ratios, int flags."""
    if name in LONG_FEATURES:
        return "bigint"
    if name in DOUBLE_FEATURES:
        return "double"
    return "int"


# --------------------------------------------------------------------------
# Log windows
# --------------------------------------------------------------------------

def app_window(app_usage: DataFrame) -> DataFrame:
    """First and last calendar day of the app log (rows with member and time)."""
    rows = app_usage.where(F.col("member_id").isNotNull() & F.col("timestamp").isNotNull())
    return _window_of(rows)


def web_window(web_visits: DataFrame) -> DataFrame:
    """First and last calendar day of the web log (every row with a time)."""
    return _window_of(web_visits.where(F.col("timestamp").isNotNull()))


def _window_of(rows: DataFrame) -> DataFrame:
    day = calendar_day(F.col("timestamp"))
    return rows.agg(F.min(day).alias("first_day"), F.max(day).alias("last_day")).select(
        "first_day", "last_day",
        (F.datediff("last_day", "first_day") + 1).cast("int").alias("span_days"))


def observation_windows(logs: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """One row per named log: first day, last day and inclusive span in days.

    ``logs`` maps a table name to ``(frame, kind)`` with kind ``"app"`` or ``"web"``.
    """
    parts = []
    for name, (frame, kind) in logs.items():
        window = app_window(frame) if kind == "app" else web_window(frame)
        parts.append(window.select(F.lit(name).alias("table"), "first_day", "last_day", "span_days"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


class Window_:
    """The bounds of a one-row window frame as fields of one scalar subquery.

    One struct-valued subquery (instead of one per bound) means one scan of
    the log for its window, reused wherever a bound is referenced.
    """

    def __init__(self, window: DataFrame):
        bounds = window.select(F.struct("first_day", "last_day", "span_days")).scalar()
        self.first = bounds.getField("first_day")
        self.last = bounds.getField("last_day")
        self.span = bounds.getField("span_days")


# --------------------------------------------------------------------------
# App sessions
# --------------------------------------------------------------------------

def daily_sessions(app_usage: DataFrame) -> DataFrame:
    """Sessions per member and calendar day; null member or time rows are ignored."""
    return (
        app_usage.where(F.col("member_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("member_id", calendar_day(F.col("timestamp")).alias("day"))
        .agg(F.count(F.lit(1)).alias("sessions"))
    )


def app_features_from_daily(daily: DataFrame, window: DataFrame) -> DataFrame:
    """App features from member-day session counts and the app log window.

    Windows anchor to the log, not to the cut-off: "last 7 days" is ``d > last - 7``
    and "week two" is every day after the log's first seven.
    """
    w = Window_(window)
    week_one_end = F.date_add(w.first, 6)
    n = F.col("sessions")
    marked = daily.select(
        "member_id", "day", "sessions",
        F.when(F.col("day") > F.date_sub(w.last, 7), n).otherwise(0).alias("_last7"),
        F.when(F.col("day") <= week_one_end, n).otherwise(0).alias("_week1"),
        F.when(F.col("day") > week_one_end, n).otherwise(0).alias("_week2"),
    )
    per_member = marked.groupBy("member_id").agg(
        F.sum("sessions").alias("total_sessions"),
        F.count(F.lit(1)).alias("active_days"),
        F.max("sessions").alias("max_sessions_single_day"),
        F.max("day").alias("_latest"),
        F.sum("_last7").alias("sessions_last_7d"),
        F.sum("_week1").alias("_week1"),
        F.sum("_week2").alias("_week2"),
    )
    return per_member.select(
        "member_id",
        F.col("total_sessions").cast("bigint").alias("total_sessions"),
        F.col("active_days").cast("bigint").alias("active_days"),
        (F.col("total_sessions") / w.span).cast("double").alias("avg_sessions_per_day"),
        (F.col("active_days") / w.span).cast("double").alias("pct_days_active"),
        F.col("max_sessions_single_day").cast("bigint").alias("max_sessions_single_day"),
        F.datediff(w.last, F.col("_latest")).cast("bigint").alias("days_since_last_session"),
        F.col("sessions_last_7d").cast("bigint").alias("sessions_last_7d"),
        ratio_or_zero(F.col("_week2"), F.col("_week1")).alias("week2_vs_week1_ratio"),
    )


def app_features(app_usage: DataFrame) -> DataFrame:
    """Per-member app volume, frequency, recency, last-week activity and trend."""
    return app_features_from_daily(daily_sessions(app_usage), app_window(app_usage))


# --------------------------------------------------------------------------
# Member table
# --------------------------------------------------------------------------

def member_features(members: DataFrame, settings: Settings = DEFAULT_SETTINGS,
                    carry: tuple[str, ...] = ()) -> DataFrame:
    """Tenure in whole days at the cut-off and the new and mature flags.

    Signups after the cut-off keep their negative tenure and count as new; a
    missing signup date gives tenure 0 and neither flag.  ``carry`` names
    member-table columns (such as labels) to pass through unchanged.
    """
    gap = whole_days_before(F.col("signup_date"), settings.cutoff)
    known = F.col("signup_date").isNotNull()
    return members.select(
        "member_id",
        F.coalesce(gap, F.lit(0)).cast("bigint").alias("days_since_signup"),
        flag(known & (gap <= settings.new_member_days)).alias("is_new_member"),
        flag(known & (gap >= settings.mature_member_days)).alias("is_mature_member"),
        *carry,
    )


def member_labels(members: DataFrame) -> DataFrame:
    """Churn label and recorded outreach of each labelled member."""
    return members.select("member_id", F.col("churn").cast("int"), F.col("outreach").cast("int"))


# --------------------------------------------------------------------------
# Claims
# --------------------------------------------------------------------------

def claims_partials(claims: DataFrame) -> DataFrame:
    """Rows, first and last service date per member and diagnosis code (code may be null)."""
    return claims.groupBy("member_id", "icd_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("diagnosis_date").alias("first_date"),
        F.max("diagnosis_date").alias("last_date"),
    )


def claims_features_from_partials(partials: DataFrame,
                                  settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Claim counts, priority condition flags and diagnosis recency per member."""
    code = F.col("icd_code")
    per_member = partials.groupBy("member_id").agg(
        F.sum("rows").alias("total_claims"),
        F.count(code).alias("distinct_diagnoses"),
        F.max(flag(code == settings.diabetes_code)).alias("has_diabetes"),
        F.max(flag(code == settings.hypertension_code)).alias("has_hypertension"),
        F.max(flag(code == settings.dietary_counsel_code)).alias("has_dietary_counsel"),
        F.max("last_date").alias("_latest"),
        F.min("first_date").alias("_earliest"),
    )
    recent = whole_days_before(F.col("_latest"), settings.cutoff)
    first = whole_days_before(F.col("_earliest"), settings.cutoff)
    return per_member.select(
        "member_id",
        F.col("total_claims").cast("bigint").alias("total_claims"),
        F.col("distinct_diagnoses").cast("bigint").alias("distinct_diagnoses"),
        "has_diabetes", "has_hypertension", "has_dietary_counsel",
        F.greatest("has_diabetes", "has_hypertension", "has_dietary_counsel")
        .alias("has_priority_condition"),
        condition_count(settings).alias("num_priority_conditions"),
        F.coalesce(recent, F.lit(0)).cast("bigint").alias("days_since_recent_diagnosis"),
        flag(recent.isNotNull() & (recent <= settings.recent_diagnosis_days))
        .alias("has_recent_diagnosis"),
        F.coalesce(first, F.lit(0)).cast("bigint").alias("days_since_first_diagnosis"),
    )


def condition_count(settings: Settings = DEFAULT_SETTINGS, all_or_nothing: bool | None = None) -> Column:
    """Number of priority conditions from the three flags.

    The trained models use an all-or-nothing count (3 when every code is
    present, else 0); ``all_or_nothing=False`` gives the plain count 0..3.
    """
    if all_or_nothing is None:
        all_or_nothing = settings.all_or_nothing_condition_count
    total = F.col("has_diabetes") + F.col("has_hypertension") + F.col("has_dietary_counsel")
    if all_or_nothing:
        return F.when(total == 3, F.lit(3)).otherwise(F.lit(0)).cast("int")
    return total.cast("int")


def claims_features(claims: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Claims features of every member with claim lines."""
    return claims_features_from_partials(claims_partials(claims), settings)


def priority_condition_count(claims: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """True number of priority conditions next to the all-or-nothing count."""
    feats = claims_features(claims, settings)
    return feats.select(
        "member_id",
        condition_count(settings, all_or_nothing=False).alias("num_priority_conditions_true"),
        condition_count(settings, all_or_nothing=True).alias("num_priority_conditions"),
    )


# --------------------------------------------------------------------------
# Web visits
# --------------------------------------------------------------------------

def url_parts(web_visits: DataFrame) -> DataFrame:
    """Domain and first path segment of each visit URL."""
    return web_visits.select(
        "member_id", "timestamp", "url",
        url_domain(F.col("url")).alias("domain"),
        url_category(F.col("url")).alias("category"),
    )


def _domain_flags(domain: Column, settings: Settings) -> tuple[Column, Column]:
    own = flag(domain == settings.own_domain)
    health = flag(domain.isin(list(settings.health_domains)))
    return own, health


def domain_flags(web_visits: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Own-domain and health-content flags of each visit (exact, case-sensitive)."""
    own, health = _domain_flags(url_domain(F.col("url")), settings)
    return web_visits.select("member_id", "timestamp", "url",
                             own.alias("is_own_domain"), health.alias("is_health_content"))


def _topic_flags(settings: Settings) -> tuple[Column, Column, Column]:
    title, description = F.col("title"), F.col("description")
    category = url_category(F.col("url"))
    return (
        topic_flag(title, description, category, settings.diabetes_keywords,
                   settings.diabetes_categories),
        topic_flag(title, description, category, settings.hypertension_keywords,
                   settings.hypertension_categories),
        topic_flag(title, description, category, settings.nutrition_keywords,
                   settings.nutrition_categories),
    )


def content_topics(web_visits: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Diabetes, hypertension and nutrition flags from title, description and category."""
    diabetes, hypertension, nutrition = _topic_flags(settings)
    return web_visits.select(
        "member_id", "timestamp", "url", "title", "description",
        diabetes.alias("is_diabetes_content"),
        hypertension.alias("is_hypertension_content"),
        nutrition.alias("is_nutrition_content"),
    )


def enrich_web_visits(web_visits: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Each visit with its domain, category, domain flags and topic flags."""
    domain = url_domain(F.col("url"))
    own, health = _domain_flags(domain, settings)
    diabetes, hypertension, nutrition = _topic_flags(settings)
    return web_visits.select(
        "member_id", "timestamp", "url",
        domain.alias("domain"),
        url_category(F.col("url")).alias("category"),
        own.alias("is_own_domain"), health.alias("is_health_content"),
        diabetes.alias("is_diabetes_content"),
        hypertension.alias("is_hypertension_content"),
        nutrition.alias("is_nutrition_content"),
    )


def web_partials(web_visits: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Visit and flag counts per member and calendar day.

    Null members and null days are kept as their own groups: null-member rows
    still move the log window, and null-time rows still count as visits.
    """
    domain = url_domain(F.col("url"))
    own, health = _domain_flags(domain, settings)
    diabetes, hypertension, nutrition = _topic_flags(settings)
    return web_visits.groupBy("member_id", calendar_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(health).alias("health"),
        F.sum(own).alias("own"),
        F.sum(diabetes).alias("diabetes"),
        F.sum(hypertension).alias("hypertension"),
        F.sum(nutrition).alias("nutrition"),
    )


def web_window_from_partials(partials: DataFrame) -> DataFrame:
    """Window of the web log from its member-day partials (null members included)."""
    days = partials.where(F.col("day").isNotNull())
    return days.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day")).select(
        "first_day", "last_day",
        (F.datediff("last_day", "first_day") + 1).cast("int").alias("span_days"))


def web_features_from_partials(partials: DataFrame, window: DataFrame) -> DataFrame:
    """Web volume, content shares, topic counts, recency and trend per member."""
    w = Window_(window)
    day = F.col("day")
    week_one_end = F.date_add(w.first, 6)
    rows = F.col("rows")
    marked = partials.where(F.col("member_id").isNotNull()).select(
        "member_id", "day", "rows", "health", "own", "diabetes", "hypertension", "nutrition",
        F.when(day >= F.date_sub(w.last, 6), rows).otherwise(0).alias("_last7"),
        F.when(day <= week_one_end, rows).otherwise(0).alias("_week1"),
        F.when(day > week_one_end, rows).otherwise(0).alias("_week2"),
    )
    per_member = marked.groupBy("member_id").agg(
        F.sum("rows").alias("total_web_visits"),
        F.count("day").alias("web_active_days"),
        F.sum("health").alias("_health"),
        F.sum("own").alias("_own"),
        F.sum("diabetes").alias("diabetes_content_visits"),
        F.sum("hypertension").alias("hypertension_content_visits"),
        F.sum("nutrition").alias("nutrition_content_visits"),
        F.max("day").alias("_latest"),
        F.sum("_last7").alias("web_visits_last_7d"),
        F.sum("_week1").alias("_week1"),
        F.sum("_week2").alias("_week2"),
    )
    return per_member.select(
        "member_id",
        F.col("total_web_visits").cast("bigint").alias("total_web_visits"),
        F.col("web_active_days").cast("bigint").alias("web_active_days"),
        ratio_or_zero(F.col("_health"), F.col("total_web_visits")).alias("health_content_pct"),
        ratio_or_zero(F.col("_own"), F.col("_health")).alias("own_domain_pct_of_health"),
        F.col("diabetes_content_visits").cast("bigint").alias("diabetes_content_visits"),
        F.col("hypertension_content_visits").cast("bigint").alias("hypertension_content_visits"),
        F.col("nutrition_content_visits").cast("bigint").alias("nutrition_content_visits"),
        F.coalesce(F.datediff(w.last, F.col("_latest")), F.lit(0)).cast("bigint")
        .alias("days_since_last_web_visit"),
        F.col("web_visits_last_7d").cast("bigint").alias("web_visits_last_7d"),
        ratio_or_zero(F.col("_week2"), F.col("_week1")).alias("web_week2_vs_week1_ratio"),
    )


def web_features(web_visits: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Web features of every signed-in member of the log."""
    return web_features_from_partials(web_partials(web_visits, settings), web_window(web_visits))


# --------------------------------------------------------------------------
# Assembly
# --------------------------------------------------------------------------

def interaction_columns(settings: Settings = DEFAULT_SETTINGS,
                        all_or_nothing: bool | None = None) -> list[Column]:
    """The eight cross-source features, computed from zero-filled columns."""
    c = F.col
    alignment = (
        c("has_diabetes") * c("diabetes_content_visits")
        + c("has_hypertension") * c("hypertension_content_visits")
        + c("has_dietary_counsel") * c("nutrition_content_visits")
    ).cast("double") / (condition_count(settings, all_or_nothing) + 1).cast("double")
    return [
        flag((c("has_diabetes") == 1) & (c("diabetes_content_visits") == 0))
        .alias("has_diabetes_no_diabetes_content"),
        flag((c("has_hypertension") == 1) & (c("hypertension_content_visits") == 0))
        .alias("has_hypertension_no_hypertension_content"),
        flag((c("has_dietary_counsel") == 1) & (c("nutrition_content_visits") == 0))
        .alias("has_dietary_counsel_no_nutrition_content"),
        flag((c("has_priority_condition") == 1) & (c("health_content_pct") < 0.5))
        .alias("priority_condition_low_health_content"),
        flag((c("week2_vs_week1_ratio") < 1) & (c("web_week2_vs_week1_ratio") < 1))
        .alias("app_and_web_declining"),
        alignment.alias("content_alignment_score"),
        (c("total_sessions").cast("double") / (c("active_days") + 1).cast("double"))
        .alias("sessions_per_active_day"),
        (c("sessions_last_7d").cast("double") / (c("total_sessions") + 1).cast("double"))
        .alias("recent_engagement_share"),
    ]


def assemble_features(members: DataFrame, app: DataFrame, claims: DataFrame, web: DataFrame,
                      settings: Settings = DEFAULT_SETTINGS,
                      all_or_nothing: bool | None = None,
                      carry: tuple[str, ...] = ()) -> DataFrame:
    """Left-join the per-source features to the member spine, fill 0, add interactions.

    The spine decides which members exist: log-only members are left out and
    members without activity get zeros.  The feature tables are already
    hash-partitioned by ``member_id`` from their aggregations, so only the
    spine moves for the joins (or adaptive execution broadcasts a side it has
    measured to be small).
    """
    spine = member_features(members, settings, carry)
    joined = (spine.join(app, "member_id", "left")
              .join(claims, "member_id", "left")
              .join(web, "member_id", "left"))
    filled = [F.col("member_id")]
    for name in FEATURE_COLUMNS[:31]:
        filled.append(F.coalesce(F.col(name), F.lit(0)).cast(feature_type(name)).alias(name))
    base = joined.select(*filled, *carry)
    if all_or_nothing is not None:
        base = base.withColumn("num_priority_conditions",
                               condition_count(settings, all_or_nothing))
    keep = [F.col(c) for c in base.columns if c not in carry]
    return base.select(*keep, *interaction_columns(settings, all_or_nothing), *carry)


def feature_matrix(members: DataFrame, app_usage: DataFrame, claims: DataFrame,
                   web_visits: DataFrame, settings: Settings = DEFAULT_SETTINGS,
                   all_or_nothing: bool | None = None,
                   carry: tuple[str, ...] = ()) -> DataFrame:
    """The 39 model features of every member of ``members``, none null.

    A member key that occurs twice in ``members`` fails the job at run time.
    """
    from churnlift.operators.quality import assert_unique_members
    return assemble_features(
        assert_unique_members(members),
        app_features(app_usage),
        claims_features(claims, settings),
        web_features(web_visits, settings),
        settings,
        all_or_nothing,
        carry,
    )


def population_features(population, settings: Settings = DEFAULT_SETTINGS,
                        all_or_nothing: bool | None = None,
                        carry: tuple[str, ...] = ()) -> DataFrame:
    """Feature matrix of a :class:`~churnlift.sources.tables.Population`."""
    return feature_matrix(population.members, population.app_usage, population.claims,
                          population.web_visits, settings, all_or_nothing, carry)


def interaction_features(matrix: DataFrame) -> DataFrame:
    """The eight interaction columns of a feature matrix, with the key."""
    return matrix.select("member_id", *INTERACTION_COLUMNS)


def training_table(matrix: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Model rows: key, 39 features, outreach (input 40) and the churn label.

    Labels carried through the member spine are used as they are; otherwise
    they are joined from ``members``.
    """
    if not {"outreach", "churn"} <= set(matrix.columns):
        matrix = matrix.join(member_labels(members), "member_id", "left")
    return matrix.select("member_id", *FEATURE_COLUMNS,
                         F.col("outreach").cast("int"), F.col("churn").cast("int"))


def population_training_table(population, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Training rows of a labelled population, labels carried through the spine."""
    return training_table(population_features(population, settings,
                                              carry=("outreach", "churn")))
