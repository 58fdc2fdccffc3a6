"""Who to contact: priority, weighted uplift, ranking and the knee cut.

The inputs are a scored population (one row per member with the two churn
probabilities and the effect) and the three context columns from its feature
matrix.  Ranking goes through :mod:`churnlift.operators.ordering`; the knee
needs only global aggregates, computed as scalar subqueries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlift.config import DEFAULT_SETTINGS, Settings
from churnlift.operators.ordering import rank_and_accumulate
from churnlift.session import ensure_checkpoint_dir

CONTEXT_COLUMNS = ("days_since_signup", "has_priority_condition", "health_content_pct")
RANKED_COLUMNS = ("member_id", "churn_prob_no_outreach", "churn_prob_with_outreach", "cate",
                  "cate_percentage_points", "days_since_signup", "has_priority_condition",
                  "health_content_pct", "tenure_norm", "priority_score", "weighted_uplift",
                  "rank")


def max_tenure(frame: DataFrame) -> Column:
    """Largest ``days_since_signup`` of a frame, as a scalar subquery."""
    return frame.agg(F.max("days_since_signup")).scalar()


def priority_score(effects: DataFrame, largest_tenure: Column | None = None,
                   settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Add ``tenure_norm`` and ``priority_score``.

    tenure_norm = days_since_signup / largest tenure of the population (null for
    everyone when that is 0 or less).  ``largest_tenure`` may come from a
    cheaper source than ``effects`` itself, such as the member table.
    """
    largest = largest_tenure if largest_tenure is not None else max_tenure(effects)
    tenure_norm = F.when(largest > 0, F.col("days_since_signup").cast("double") / largest)
    score = (F.lit(settings.priority_condition_weight) * F.col("has_priority_condition")
             + F.lit(settings.health_content_weight) * F.col("health_content_pct")
             + F.lit(settings.tenure_weight) * F.col("tenure_norm"))
    return effects.withColumn("tenure_norm", tenure_norm).withColumn("priority_score", score)


def weighted_uplift(prioritised: DataFrame, digits: int | None = 9) -> DataFrame:
    """cate x priority x baseline churn risk; negative values keep their sign."""
    value = F.col("cate") * F.col("priority_score") * F.col("churn_prob_no_outreach")
    if digits is not None:
        value = F.round(value, digits)
    return prioritised.withColumn("weighted_uplift", value)


def uplift_order() -> list[Column]:
    """Highest weighted uplift first, ties and nulls by member key."""
    return [F.col("weighted_uplift").desc_nulls_last(), F.col("member_id").asc()]


def rank_members(weighted: DataFrame, cost_per_member: float | None = None,
                 buckets: int | None = None) -> DataFrame:
    """Ranks 1..N by weighted uplift; with a cost, also the running net value."""
    sums = {}
    if cost_per_member is not None:
        sums["cumulative_uplift"] = F.col("weighted_uplift") - F.lit(cost_per_member)
    return rank_and_accumulate(weighted, uplift_order(), "rank", sums, buckets=buckets)


def cumulative_uplift(weighted: DataFrame, cost_per_member: float = 0.0,
                      buckets: int | None = None) -> DataFrame:
    """Rank, net value per contact and its running sum in rank order."""
    ranked = rank_members(weighted, cost_per_member, buckets)
    return ranked.select(
        "member_id", "rank",
        (F.col("weighted_uplift") - F.lit(cost_per_member)).alias("net_value"),
        "cumulative_uplift",
    )


def knee(values: DataFrame, value_col: str = "weighted_uplift", cost: float = 0.0) -> DataFrame:
    """Outreach size at the knee of the cumulative net-value curve, or null.

    With net values v sorted high to low, y_i their running sum, lo and hi the
    lowest and highest y, the normalised difference curve
    d_i = (y_i - lo)/(hi - lo) - (i - 1)/(N - 1) rises exactly while
    v_i >= t = (hi - lo)/(N - 1).  Because v is sorted, every quantity the knee
    test needs is a global aggregate, so no sort is required:

    * hi = sum of the positive values (or the largest value if none is positive)
    * lo = the smaller of the largest value and the total
    * k = max(1, number of values >= t) and y_k = their sum

    The knee is k when d_N < d_k - 1/(N - 1); otherwise (or when N < 2 or
    hi = lo) there is none.  Sums are exact decimals.  Returns one row with
    ``n`` (BIGINT), the value ``y_n`` as ``selected_value`` and ``cost_per_member``.
    """
    ensure_checkpoint_dir(values.sparkSession)
    v = (F.col(value_col) - F.lit(cost)).cast("decimal(38,15)")
    # Several global aggregates read these values: materialise the one column
    # once so that they do not each recompute the plan that produced it.
    net = values.select(v.alias("v")).where(F.col("v").isNotNull()).checkpoint(eager=True)
    stats = net.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max("v").alias("vmax"),
        F.sum("v").alias("total"),
        F.sum(F.when(F.col("v") > 0, F.col("v"))).alias("pos_sum"),
    ).select(
        "n_rows", "vmax", "total",
        F.coalesce(F.col("pos_sum"), F.col("vmax")).cast("double").alias("hi"),
        F.least(F.col("vmax"), F.col("total")).cast("double").alias("lo"),
    )
    n_rows = stats.select("n_rows").scalar()
    hi = stats.select("hi").scalar()
    lo = stats.select("lo").scalar()
    vmax = stats.select(F.col("vmax").cast("double")).scalar()
    total = stats.select(F.col("total").cast("double")).scalar()
    # One member, or equal extremes, leave no curve: the divisions give null.
    threshold = F.try_divide(hi - lo, (n_rows - 1).cast("double"))
    marked = net.select("v", (F.col("v").cast("double") >= threshold).alias("_above"))
    above = marked.agg(
        F.count(F.when(F.col("_above"), 1)).alias("m"),
        F.sum(F.when(F.col("_above"), F.col("v"))).alias("y_m"),
    )
    k = F.greatest(F.lit(1).cast("bigint"), F.col("m"))
    y_k = F.when(F.col("m") >= 1, F.col("y_m").cast("double")).otherwise(vmax)
    span = hi - lo
    steps = (n_rows - 1).cast("double")
    d_k = F.try_divide(y_k - lo, span) - F.try_divide((k - 1).cast("double"), steps)
    d_n = F.try_divide(total - lo, span) - F.lit(1.0)
    has_knee = (n_rows >= 2) & (span != 0) & (d_n < d_k - F.try_divide(F.lit(1.0), steps))
    return above.select(
        F.lit(float(cost)).alias("cost_per_member"),
        F.when(has_knee, k).cast("bigint").alias("n"),
        F.when(has_knee, y_k).alias("selected_value"),
    )


def optimal_n(weighted: DataFrame, cost_per_member: float = 0.0) -> DataFrame:
    """One row with ``n``: the knee of the cumulative uplift curve, or null."""
    return knee(weighted, "weighted_uplift", cost_per_member).select("n")


def outreach_size_by_cost(weighted: DataFrame, costs: Sequence[float]) -> DataFrame:
    """Knee size and value at the knee for each cost per contact."""
    parts = [knee(weighted, "weighted_uplift", c) for c in costs]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("cost_per_member", "n", "selected_value")


def select_top_n(ranked: DataFrame, n: Column) -> DataFrame:
    """Ranked rows with rank <= n; every row when n is null."""
    return ranked.where(n.isNull() | (F.col("rank") <= n))


def compare_policies(scored: DataFrame, selected: DataFrame) -> DataFrame:
    """What other ways to choose as many members as ``selected`` would have reached.

    ``scored`` holds the whole population.  One row per policy: weighted uplift (the selection itself), plain
    uplift, churn risk, and chance, for which the expected values are given.
    """
    exact = lambda c: F.sum(F.col(c).cast("decimal(38,18)")).cast("double")

    def outcome(policy: str, rows: DataFrame) -> DataFrame:
        return rows.agg(
            F.lit(policy).alias("policy"), F.count(F.lit(1)).alias("members"),
            exact("churn_prob_no_outreach").alias("expected_churners"), exact("cate").alias("churns_prevented"),
            F.avg(F.col("has_priority_condition").cast("double")).alias("priority_share"))

    n = selected.agg(F.count(F.lit(1))).scalar()
    made = outcome("weighted_uplift", selected)
    for policy, value in (("uplift", "cate"), ("churn_risk", "churn_prob_no_outreach")):
        order = [F.col(value).desc_nulls_last(), F.col("member_id").asc()]
        made = made.unionByName(outcome(policy, rank_and_accumulate(scored, order, "_place").where(F.col("_place") <= n)))
    share = F.try_divide(n, F.col("members"))
    return made.unionByName(outcome("random", scored).select(
        "policy", n.alias("members"), (F.col("expected_churners") * share).alias("expected_churners"),
        (F.col("churns_prevented") * share).alias("churns_prevented"), "priority_share"))


def outreach_list(ranked: DataFrame, top_n: Column | int | None) -> DataFrame:
    """Compact contact list: rank, member, treatment effect, baseline risk."""
    if top_n is None:
        kept = ranked
    else:
        limit = top_n if isinstance(top_n, Column) else F.lit(top_n)
        kept = select_top_n(ranked, limit)
    return kept.select("rank", "member_id", F.col("cate").alias("treatment_effect"),
                       F.col("churn_prob_no_outreach").alias("churn_risk_baseline"))


def hold_out(ranked: DataFrame, seed: int, every: int = 10) -> DataFrame:
    """Add ``trial_group``: one member in each full run of ``every`` ranks is 'holdout', the others are 'contact'.

    The place within a run is drawn by a hash of the seed and the run, so the same list always gives the same groups.
    """
    run = F.floor((F.col("rank") - 1) / every)
    place = F.pmod(F.xxhash64(F.lit(seed), run), F.lit(every))
    full = (run + 1) * every <= ranked.agg(F.count(F.lit(1)).alias("n")).scalar()
    return ranked.withColumn("trial_group", F.when(full & ((F.col("rank") - 1) % every == place), "holdout").otherwise("contact"))
