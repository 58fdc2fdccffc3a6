"""Jobs about the effect of past outreach and about members over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from churnlift.config import DEFAULT_MODEL_PARAMS, DEFAULT_SETTINGS
from churnlift.operators import effects as ef
from churnlift.operators import features as fe
from churnlift.operators import history as hi
from churnlift.operators.model import stratified_split
from churnlift.session import ensure_checkpoint_dir
from churnlift.sources.tables import load_population, read_table


def _frozen_table(spark: SparkSession, folder: str) -> DataFrame:
    """The training table, computed once: these jobs read it many times."""
    ensure_checkpoint_dir(spark)
    return fe.population_training_table(load_population(spark, folder, True)).checkpoint(eager=True)


def robust_outreach_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Average effect of past outreach on churn, corrected for who was contacted, with its uncertainty."""
    return ef.robust_effect(_frozen_table(spark, folder))


def effect_tree_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Member groups in which outreach changed churn most differently.

    The groups are found on the training members and measured on the validation members.
    """
    table = _frozen_table(spark, folder)
    split = stratified_split(table, DEFAULT_MODEL_PARAMS.validation_share, DEFAULT_MODEL_PARAMS.seed)
    table = table.join(split.select("member_id", "split"), "member_id").checkpoint(eager=True)
    rules = ef.effect_tree(table.filter("split = 'train'"))
    return ef.effect_segments(table.filter("split = 'validation'"), rules)


def matched_members(spark: SparkSession, folder: str) -> DataFrame:
    """Each contacted member with the most similar uncontacted one and the churn of both."""
    return ef.matched_members(_frozen_table(spark, folder))


def weekly_feature_history(spark: SparkSession, folder: str, weeks: int = 6) -> DataFrame:
    """Features of all labelled members as known at the cut-off and on the same weekday of the weeks before."""
    people = load_population(spark, folder, True)
    last = DEFAULT_SETTINGS.cutoff.date()
    days = [last - dt.timedelta(weeks=back) for back in reversed(range(weeks))]
    return hi.feature_history(people.members, people.app_usage, people.claims, people.web_visits, days)


def _app_days(spark: SparkSession, folder: str) -> tuple[DataFrame, fe.Window_]:
    log = read_table(spark, folder, "app_usage")
    return fe.daily_sessions(log), fe.Window_(fe.app_window(log))


def inactivity_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that a member returns to the app after so many silent days."""
    daily, window = _app_days(spark, folder)
    return hi.inactivity_survival(daily, window.last)


def activity_drop_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The day from which each member's app use fell lastingly; members without such a day have no row."""
    daily, window = _app_days(spark, folder)
    return hi.activity_drops(daily, window.first, window.last)
