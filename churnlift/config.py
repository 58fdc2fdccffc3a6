"""Settings shared by the feature, targeting and model jobs.

Every vocabulary, threshold and weight is a field of :class:`Settings`, so a
deployment can change them without touching the jobs.  The defaults describe
the health plan the jobs were written for.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# The first 39 model inputs, in the order the model sees them; input 40 is
# the treatment flag.  Saved models store this order with them.
FEATURE_COLUMNS: tuple[str, ...] = (
    "total_sessions",
    "active_days",
    "avg_sessions_per_day",
    "pct_days_active",
    "max_sessions_single_day",
    "days_since_last_session",
    "sessions_last_7d",
    "week2_vs_week1_ratio",
    "days_since_signup",
    "is_new_member",
    "is_mature_member",
    "total_claims",
    "distinct_diagnoses",
    "has_diabetes",
    "has_hypertension",
    "has_dietary_counsel",
    "has_priority_condition",
    "num_priority_conditions",
    "days_since_recent_diagnosis",
    "has_recent_diagnosis",
    "days_since_first_diagnosis",
    "total_web_visits",
    "web_active_days",
    "health_content_pct",
    "own_domain_pct_of_health",
    "diabetes_content_visits",
    "hypertension_content_visits",
    "nutrition_content_visits",
    "days_since_last_web_visit",
    "web_visits_last_7d",
    "web_week2_vs_week1_ratio",
    "has_diabetes_no_diabetes_content",
    "has_hypertension_no_hypertension_content",
    "has_dietary_counsel_no_nutrition_content",
    "priority_condition_low_health_content",
    "app_and_web_declining",
    "content_alignment_score",
    "sessions_per_active_day",
    "recent_engagement_share",
)

TREATMENT_COLUMN = "outreach"
LABEL_COLUMN = "churn"
MODEL_INPUTS: tuple[str, ...] = FEATURE_COLUMNS + (TREATMENT_COLUMN,)


@dataclass(frozen=True)
class Settings:
    """Vocabularies, thresholds and weights of the churn and uplift jobs."""

    # Tenure and recency are whole days before this instant (local time).
    cutoff: dt.datetime = dt.datetime(2025, 7, 14, 0, 0, 0)

    # Tenure thresholds in days: new members, mature members; recent diagnosis.
    new_member_days: int = 30
    mature_member_days: int = 365
    recent_diagnosis_days: int = 30

    # The plan's own site and the partner health sites (the own site included).
    own_domain: str = "health.ourplan"
    health_domains: tuple[str, ...] = (
        "health.ourplan",
        "care.portal",
        "guide.wellness",
        "living.better",
    )

    # Priority diagnosis codes, compared exactly: diabetes (type 2, without
    # complications), essential hypertension, dietary counselling.
    diabetes_code: str = "E11.9"
    hypertension_code: str = "I10"
    dietary_counsel_code: str = "Z71.3"

    # Topic keywords, matched as lower-case substrings of titles and
    # descriptions, and the URL categories that mark the same topics.
    diabetes_keywords: tuple[str, ...] = (
        "diabetes",
        "hba1c",
        "blood glucose",
        "glycemic",
        "blood sugar",
    )
    diabetes_categories: tuple[str, ...] = ("diabetes",)
    hypertension_keywords: tuple[str, ...] = ("hypertension", "blood pressure")
    hypertension_categories: tuple[str, ...] = ("hypertension",)
    nutrition_keywords: tuple[str, ...] = (
        "nutrition",
        "mediterranean",
        "fiber",
        "diet",
        "recipes",
    )
    nutrition_categories: tuple[str, ...] = ("nutrition", "recipes", "weight")

    # True: num_priority_conditions is 3 when all three codes are present and
    # 0 otherwise, the count the trained models were built on.  False: the
    # plain number of codes present, 0 to 3.
    all_or_nothing_condition_count: bool = True

    # Business priority weights: priority condition, health content share,
    # normalised tenure.
    priority_condition_weight: float = 2.0
    health_content_weight: float = 1.5
    tenure_weight: float = 1.0


@dataclass(frozen=True)
class ModelParams:
    """Boosted-tree settings of the S-learner and of its data split."""

    max_iter: int = 300
    max_depth: int = 4
    step_size: float = 0.03
    subsampling_rate: float = 0.8
    feature_subset: str = "0.8"
    min_instances_per_node: int = 20
    max_bins: int = 32
    seed: int = 42
    validation_share: float = 0.2
    # Rounds after which the sums of all trees are computed anew from the stored inputs.
    checkpoint_interval: int = 10


@dataclass(frozen=True)
class ForestParams:
    """Random forests that predict churn and contact for the corrected effect of outreach."""

    trees: int = 50
    max_depth: int = 7
    min_instances_per_node: int = 40
    max_bins: int = 32
    folds: int = 5
    seed: int = 42


DEFAULT_SETTINGS = Settings()
DEFAULT_MODEL_PARAMS = ModelParams()
