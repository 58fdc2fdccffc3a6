"""Churn scorers and the treatment-effect (CATE) table they produce.

A scorer turns feature rows into two churn probabilities per member: with the
treatment flag forced to 0 (no outreach) and to 1 (outreach).  Two scorers
exist: :class:`RuleScorer`, a fixed formula that needs no training and serves as
a transparent baseline, and the boosted-tree S-learner of
:mod:`churnlift.operators.model`.  Everything downstream (priority, ranking,
knee, reports) accepts either.

``cate = p(no outreach) - p(outreach)``: positive means outreach lowers churn.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EFFECT_COLUMNS = ("churn_prob_no_outreach", "churn_prob_with_outreach", "cate",
                  "cate_percentage_points")


class RuleScorer:
    """Baseline churn formula on three features, in doubles, rounded to 9 places.

    p(t) = 0.45 - 0.25 * clamp(days_since_signup, 0, 730) / 730
           + 0.20 * app_and_web_declining
           - t * (0.08 * has_priority_condition + 0.05 * health_content_pct - 0.02)

    Short tenure and declining engagement raise the risk; outreach lowers it
    more for members with a priority condition or health-content interest.
    """

    digits = 9

    def probability(self, treatment: Column | int) -> Column:
        t = treatment if isinstance(treatment, Column) else F.lit(float(treatment))
        tenure = F.least(F.greatest(F.col("days_since_signup"), F.lit(0)), F.lit(730))
        base = (F.lit(0.45) - (F.lit(0.25) * tenure.cast("double")) / F.lit(730.0)
                + F.lit(0.20) * F.col("app_and_web_declining").cast("double"))
        lift = (F.lit(0.08) * F.col("has_priority_condition").cast("double")
                + F.lit(0.05) * F.col("health_content_pct")) - F.lit(0.02)
        return F.round(base - t.cast("double") * lift, self.digits)

    def effects(self, matrix: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        p0 = self.probability(0)
        p1 = self.probability(1)
        cate = F.round(p0 - p1, 9)
        return matrix.select(
            "member_id",
            p0.alias("churn_prob_no_outreach"),
            p1.alias("churn_prob_with_outreach"),
            cate.alias("cate"),
            F.round(cate * 100, 7).alias("cate_percentage_points"),
            *carry,
        )

    def observed(self, table: DataFrame) -> DataFrame:
        """Probability under each member's recorded outreach (column ``outreach``)."""
        return table.select("member_id", "outreach",
                            self.probability(F.col("outreach")).alias("churn_prob"), "churn")


def predict_churn(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``predicted_churn``: 1 when the probability is strictly above ``threshold``."""
    return scored.withColumn("predicted_churn",
                             F.when(F.col("churn_prob") > threshold, 1).otherwise(0).cast("int"))
