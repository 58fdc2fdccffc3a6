"""Scoring, targeting and evaluation jobs over a data folder.

Each public function takes a Spark session and the folder holding the input
tables and returns a DataFrame.  A ``scorer`` argument selects the churn
model; the default is the rule-based baseline, so these jobs run without a
trained model and their output is fully determined by the tables.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlift.config import DEFAULT_SETTINGS, Settings
from churnlift.operators import features as fe
from churnlift.operators import metrics as me
from churnlift.operators import targeting as tg
from churnlift.operators.ordering import rank_and_accumulate
from churnlift.operators.scoring import RuleScorer, predict_churn
from churnlift.sources.tables import Population, load_population

SIZE_COSTS = (0.0, 0.001, 0.005, 0.01)
APPROX_ACCURACY = 10_000


def _population(spark: SparkSession, folder: str, labelled: bool) -> Population:
    return load_population(spark, folder, labelled)


def population_effects(population: Population, scorer=None, settings: Settings = DEFAULT_SETTINGS,
                       matrix: DataFrame | None = None) -> DataFrame:
    """Effects of every member of a population with the three context columns; ``matrix`` if its features are there already."""
    scorer = scorer or RuleScorer()
    matrix = fe.population_features(population, settings) if matrix is None else matrix
    return scorer.effects(matrix, carry=tg.CONTEXT_COLUMNS)


def weighted_population(population: Population, scorer=None, settings: Settings = DEFAULT_SETTINGS,
                        matrix: DataFrame | None = None) -> DataFrame:
    """Effects, priority score and weighted uplift of every member."""
    effects = population_effects(population, scorer, settings, matrix)
    # The largest tenure depends on the member table alone: read it there.
    largest = tg.max_tenure(fe.member_features(population.members, settings))
    # Rounding lets equal rule scores tie; scores of a trained model keep every digit.
    return tg.weighted_uplift(tg.priority_score(effects, largest, settings), digits=None if scorer else 9)


def ranked_population(population: Population, scorer=None, cost_per_member: float | None = None,
                      settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Weighted uplift of every member, ranked; with a cost, the running net value too."""
    ranked = tg.rank_members(weighted_population(population, scorer, settings), cost_per_member)
    return ranked


def outreach_selection(ranked: DataFrame, cost_per_member: float = 0.0) -> DataFrame:
    """Ranked rows up to the knee (all of them when there is no knee)."""
    n = tg.knee(ranked, "weighted_uplift", cost_per_member).select("n").scalar()
    return tg.select_top_n(ranked, n).select(*tg.RANKED_COLUMNS)


def labelled_predictions(population: Population, scorer=None,
                         settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Probability and class of each labelled member under its recorded outreach."""
    scorer = scorer or RuleScorer()
    table = fe.population_training_table(population, settings)
    return predict_churn(scorer.observed(table))


# --------------------------------------------------------------------------
# Jobs over the scoring population
# --------------------------------------------------------------------------

def estimate_cate(spark: SparkSession, folder: str) -> DataFrame:
    """Per scoring member: churn probability without and with outreach, and the effect."""
    effects = population_effects(_population(spark, folder, False))
    return effects.select("member_id", "churn_prob_no_outreach", "churn_prob_with_outreach",
                          "cate", "cate_percentage_points")


def effects_with_context(spark: SparkSession, folder: str) -> DataFrame:
    """Effects with tenure, priority condition and health content share attached."""
    return population_effects(_population(spark, folder, False))


def priority_score(spark: SparkSession, folder: str) -> DataFrame:
    """Business priority from condition, health content share and normalised tenure."""
    return weighted_population(_population(spark, folder, False)).select(
        "member_id", "days_since_signup", "has_priority_condition", "health_content_pct",
        "tenure_norm", "priority_score")


def weighted_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Effect weighted by priority and baseline churn risk."""
    return weighted_population(_population(spark, folder, False))


def rank_members(spark: SparkSession, folder: str) -> DataFrame:
    """Every scoring member ranked by weighted uplift, highest first."""
    return ranked_population(_population(spark, folder, False)).select(*tg.RANKED_COLUMNS)


def cumulative_uplift(spark: SparkSession, folder: str, cost_per_member: float = 0.0) -> DataFrame:
    """Net value per contact and its running sum in rank order."""
    weighted = weighted_population(_population(spark, folder, False))
    return tg.cumulative_uplift(weighted, cost_per_member)


def optimal_n(spark: SparkSession, folder: str, cost_per_member: float = 0.0) -> DataFrame:
    """Outreach size at the knee of the cumulative uplift curve, or null."""
    weighted = weighted_population(_population(spark, folder, False))
    return tg.optimal_n(weighted, cost_per_member)


def select_top_n(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked scoring members up to the knee, or all when there is no knee."""
    return outreach_selection(ranked_population(_population(spark, folder, False)))


def known_by(population: Population, cutoff: dt.datetime) -> Population:
    """The population as its logs stood at the end of the cut-off's day.  Rows without a date stay."""
    end = F.lit((cutoff + dt.timedelta(days=1)).isoformat(sep=" ")).cast("timestamp_ntz")
    before = lambda log, time: log.where(F.col(time).isNull() | (F.col(time) < end))
    return dataclasses.replace(
        population, app_usage=before(population.app_usage, "timestamp"),
        claims=before(population.claims, "diagnosis_date"), web_visits=before(population.web_visits, "timestamp"))


def list_as_of(population: Population, cutoff: dt.datetime, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The outreach list as it would have been made on an earlier day."""
    settings = dataclasses.replace(settings, cutoff=cutoff)
    return outreach_selection(ranked_population(known_by(population, cutoff), settings=settings))


def outreach_list_changes(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Members who join, stay on or leave the outreach list compared with the one of a week earlier."""
    earlier = list_as_of(_population(spark, folder, False), DEFAULT_SETTINGS.cutoff - dt.timedelta(days=days))
    previous = earlier.select("member_id", F.col("rank").alias("previous_rank"))
    current = select_top_n(spark, folder).select("member_id", F.col("rank").alias("current_rank"))
    change = (F.when(F.col("previous_rank").isNull(), "added").when(F.col("current_rank").isNull(), "dropped")
              .otherwise("kept"))
    return previous.join(current, "member_id", "full").select(
        "member_id", change.alias("change"), "previous_rank", "current_rank")


def outreach_list(spark: SparkSession, folder: str, top_n: int | None = None) -> DataFrame:
    """Rank, member, effect and baseline risk of the members up to ``top_n`` (default: the knee)."""
    ranked = ranked_population(_population(spark, folder, False))
    limit = F.lit(top_n) if top_n is not None else \
        tg.knee(ranked, "weighted_uplift", 0.0).select("n").scalar()
    return tg.outreach_list(ranked, limit)


def outreach_size_by_cost(spark: SparkSession, folder: str, costs=SIZE_COSTS) -> DataFrame:
    """Knee size and the value gained at it, for several costs per contact."""
    weighted = weighted_population(_population(spark, folder, False))
    # Checkpoint once: every cost reads the same scored members.
    frozen = weighted.select("member_id", "weighted_uplift").checkpoint(eager=True)
    return tg.outreach_size_by_cost(frozen, costs)


def approx_cate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, sketch median and positive share of effects of the scoring population."""
    effects = population_effects(_population(spark, folder, False))
    return me.effect_summary(effects, approx_accuracy=APPROX_ACCURACY)


def cate_by_priority_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Effect summary of the scoring population by priority condition."""
    effects = population_effects(_population(spark, folder, False))
    return me.effect_summary(effects, group="has_priority_condition")


# --------------------------------------------------------------------------
# Jobs over the labelled population
# --------------------------------------------------------------------------

def predict_churn_job(spark: SparkSession, folder: str) -> DataFrame:
    """Probability and predicted class of each labelled member under its recorded outreach."""
    return labelled_predictions(_population(spark, folder, True)).select(
        "member_id", "outreach", "churn_prob", "predicted_churn")


def cumulative_cate(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled members by effect, with the running sum as churns prevented."""
    effects = population_effects(_population(spark, folder, True))
    ranked = rank_and_accumulate(effects.select("member_id", "cate"),
                                 [F.col("cate").desc_nulls_last(), F.col("member_id").asc()],
                                 "rank", {"cumulative_cate": F.col("cate")})
    return ranked.select("member_id", "cate", "rank", "cumulative_cate")


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact AUC of baseline churn probabilities against the labels."""
    return me.roc_auc(labelled_predictions(_population(spark, folder, True)))


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """AUC over at most 1,000 equal-frequency score bins."""
    return me.binned_roc_auc(labelled_predictions(_population(spark, folder, True)))


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """ROC points of rule-based churn probabilities of labelled members."""
    return me.roc_curve(labelled_predictions(_population(spark, folder, True)))


def pr_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall by threshold of rule-based churn probabilities."""
    return me.pr_curve(labelled_predictions(_population(spark, folder, True)))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Class report of rule-based predictions of labelled members at 0.5."""
    return me.classification_report(labelled_predictions(_population(spark, folder, True)))


def cate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Members, mean, exact median and positive share of effects of labelled members."""
    return me.effect_summary(population_effects(_population(spark, folder, True)))


def cate_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Fifty equal-width bins of effects in percentage points, with their mean."""
    return me.cate_histogram(population_effects(_population(spark, folder, True)))


def cate_summary_by_population(spark: SparkSession, folder: str) -> DataFrame:
    """Effect summaries of the labelled and the scoring population side by side."""
    parts = []
    for name, labelled in (("labelled", True), ("scoring", False)):
        summary = me.effect_summary(population_effects(_population(spark, folder, labelled)))
        parts.append(summary.select(F.lit(name).alias("population"), "*"))
    return parts[0].unionByName(parts[1])
