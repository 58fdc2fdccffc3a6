"""Members over time: features as of earlier days, silences, and lasting drops in app use."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlift.config import DEFAULT_SETTINGS, FEATURE_COLUMNS, Settings
from churnlift.functions.columns import calendar_day
from churnlift.operators import features as fe
from churnlift.operators.quality import assert_unique_members
from churnlift.session import ensure_checkpoint_dir

#: A drop this clear is seen in fewer than one of twenty steady users.
LEAST_GAIN = 4.0


def feature_history(members: DataFrame, app_usage: DataFrame, claims: DataFrame, web_visits: DataFrame,
                    days: Sequence[dt.date], settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The feature matrix as it was known on each of the given days, with the day as ``as_of``.

    The logs are reduced once to counts per member and day.  Each day takes the counts up to it, the log
    windows they span and itself as the cut-off; counts without a date are always in.
    """
    ensure_checkpoint_dir(members.sparkSession)
    spine = assert_unique_members(members)
    app = fe.daily_sessions(app_usage).checkpoint(eager=True)
    web = fe.web_partials(web_visits, settings).checkpoint(eager=True)
    codes = (claims.groupBy("member_id", "icd_code", F.to_date("diagnosis_date").alias("day"))
             .agg(F.count(F.lit(1)).alias("rows"), F.min("diagnosis_date").alias("first_date"),
                  F.max("diagnosis_date").alias("last_date")).checkpoint(eager=True))
    history = None
    for day in days:
        known = F.col("day").isNull() | (F.col("day") <= F.lit(day))
        then = replace(settings, cutoff=dt.datetime.combine(day, dt.time()))
        sessions, visits = app.filter(known), web.filter(known)
        diagnoses = codes.filter(known).groupBy("member_id", "icd_code").agg(
            F.sum("rows").alias("rows"), F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))
        matrix = fe.assemble_features(
            spine, fe.app_features_from_daily(sessions, fe.web_window_from_partials(sessions)),
            fe.claims_features_from_partials(diagnoses, then),
            fe.web_features_from_partials(visits, fe.web_window_from_partials(visits)), then)
        matrix = matrix.select(F.lit(day).alias("as_of"), "member_id", *FEATURE_COLUMNS)
        history = matrix if history is None else history.unionByName(matrix)
    return history


def inactivity_survival(daily: DataFrame, last_day: Column) -> DataFrame:
    """How silences last: by days since a session, who was at risk, who returned, and the share still silent.

    ``daily`` has a row per member and day with sessions.  A silence that the log's end cuts short counts as at risk
    as long as it was watched (the Kaplan-Meier estimate).
    """
    onward = F.lead("day").over(Window.partitionBy("member_id").orderBy("day"))
    lasted = daily.select(F.datediff(F.coalesce(onward, last_day), "day").alias("lasted"), onward.isNotNull().alias("ended"))
    counts = lasted.groupBy("lasted").agg(F.count(F.lit(1)).alias("n"), F.count_if("ended").alias("returned"))
    # From here on there is one row per length, at most as many as the log has days.
    longest = counts.agg(F.max("lasted")).scalar()
    days = daily.sparkSession.range(1).select(F.explode(
        F.when(longest >= 1, F.sequence(F.lit(1), longest)).otherwise(F.array().cast("array<int>"))).alias("days"))
    order = Window.orderBy("days")
    later = order.rowsBetween(0, Window.unboundedFollowing)
    rows = (days.join(F.broadcast(counts), F.col("days") == F.col("lasted"), "left")
            .select("days", F.sum(F.coalesce("n", F.lit(0))).over(later).alias("at_risk"),
                    F.coalesce("returned", F.lit(0)).alias("returned")))
    stay = 1 - F.col("returned") / F.col("at_risk")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    # A product as a sum of logarithms; once everybody has returned it stays 0.
    silent = F.when(F.min(stay).over(so_far) > 0, F.exp(F.sum(F.ln(stay)).over(so_far))).otherwise(0.0)
    rows = rows.select("*", silent.alias("still_silent"))
    week = F.lead("still_silent", 7).over(order)
    return rows.select("days", "at_risk", "returned", "still_silent",
                       F.when(F.col("still_silent") > 0, 1 - week / F.col("still_silent")).alias("return_chance_7d"))


def activity_drops(daily: DataFrame, first_day: Column, last_day: Column, least_gain: float = LEAST_GAIN) -> DataFrame:
    """The day from which each member's app use fell most clearly, if it did.

    A day splits the log in two.  Its gain is how much better two constant rates explain the member's sessions
    than one (the log likelihood ratio of Poisson counts).  Between two days with sessions, the gain of a drop is greatest
    on the first, so only days after sessions are looked at.
    """
    own = Window.partitionBy("member_id")
    total = F.sum("sessions").over(own)
    so_far = F.sum("sessions").over(own.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    split = (daily.select("member_id", "day", total.alias("all"), so_far.alias("before"))
             .filter(F.col("day") < last_day))
    a = F.datediff("day", first_day) + 1
    b = F.datediff(last_day, "day")
    split = split.select("member_id", F.date_add("day", 1).alias("drop_day"), F.col("before").alias("n0"),
                         (F.col("all") - F.col("before")).alias("n1"), a.alias("a"), b.alias("b"))
    term = lambda n, days: F.when(n > 0, n * F.ln(n / days)).otherwise(0.0)
    n0, n1 = F.col("n0"), F.col("n1")
    gain = term(n0, F.col("a")) + term(n1, F.col("b")) - term(n0 + n1, F.col("a") + F.col("b"))
    rated = split.select("member_id", "drop_day", gain.alias("gain"), (n0 / F.col("a")).alias("daily_before"),
                         (n1 / F.col("b")).alias("daily_after")).filter("daily_after < daily_before")
    # The greatest gain; of equal ones the earliest day.
    best = rated.groupBy("member_id").agg(F.min(F.struct(
        (-F.round("gain", 9)).alias("order"), "drop_day", "gain", "daily_before", "daily_after")).alias("best"))
    return best.select("member_id", "best.drop_day", "best.gain", "best.daily_before", "best.daily_after") \
        .filter(F.col("gain") >= least_gain)


def daily_spans(app_usage: DataFrame) -> DataFrame:
    """First and last session per member and calendar day; rows without a member or time are ignored."""
    time = F.col("timestamp")
    return (app_usage.where(F.col("member_id").isNotNull() & time.isNotNull())
            .groupBy("member_id", calendar_day(time).alias("day"))
            .agg(F.min(time).alias("first_session"), F.max(time).alias("last_session")))


def silence_alerts(spans: DataFrame, days: int = 7, late_hours: int = 72) -> DataFrame:
    """Sessions that no other session of the member followed within ``days`` days (that instant included).

    ``spans`` are the daily spans of the log.  A silence can only begin at a day's last session and end at the first
    of another day.  Alerts count once the log is ``late_hours`` past them, since rows may come that late.
    """
    following = F.lead("first_session").over(Window.partitionBy("member_id").orderBy("day"))
    alert_at = F.col("last_session") + F.make_dt_interval(F.lit(days))
    settled = spans.agg((F.max("last_session") - F.make_dt_interval(hours=F.lit(late_hours))).alias("t")).scalar()
    return (spans.select("member_id", F.col("last_session").alias("silent_since"), alert_at.alias("alert_at"),
                         following.alias("following"))
            .where((F.col("following").isNull() | (F.col("following") > F.col("alert_at"))) & (F.col("alert_at") <= settled))
            .drop("following"))
