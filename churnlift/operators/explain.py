"""Why a member's effect is what it is: Shapley values of the four groups of features.

A group's value is how much the effect changes when the member's own features take the place of typical ones,
averaged over all orders in which the groups can be put in.
"""

from __future__ import annotations

from collections.abc import Callable
from math import factorial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlift.config import DEFAULT_SETTINGS, FEATURE_COLUMNS, Settings
from churnlift.operators import features as fe

#: Features by source; those that combine sources are computed from them.
GROUPS = {"app": FEATURE_COLUMNS[:8], "tenure": FEATURE_COLUMNS[8:11], "claims": FEATURE_COLUMNS[11:21],
          "web": FEATURE_COLUMNS[21:31]}


def lower_medians(matrix: DataFrame, names: list[str]) -> dict[str, float]:
    """The median of each column, the lower of two middle values; no entries for a table without rows.

    Equal values are counted before they are sorted, so a task sorts the different values of a column, not the rows.
    """
    values = matrix.select(*[F.col(c).cast("double").alias(c) for c in names]).unpivot([], names, "name", "value")
    counts = values.groupBy("name", "value").agg(F.count(F.lit(1)).alias("n"))
    column = Window.partitionBy("name")
    reached = counts.select("name", "value", F.sum("n").over(column.orderBy("value")).alias("up_to"),
                            F.sum("n").over(column).alias("all"))
    middle = reached.where(2 * F.col("up_to") >= F.col("all")).groupBy("name").agg(F.min("value").alias("value"))
    return {r["name"]: r["value"] for r in middle.collect()}


def explain_effects(matrix: DataFrame, typical: dict[str, float], effects: Callable[..., DataFrame],
                    settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """``member_id``, ``typical_cate`` and the share of each group in every member's effect.

    ``effects`` scores a feature matrix, keeping the columns named in ``carry``.  Each member is scored once for every set of
    groups; the shares and ``typical_cate`` add up to the member's effect.
    """
    sets = range(1 << len(GROUPS))
    rows = matrix.withColumn("own", F.explode(F.array(*[F.lit(s) for s in sets])))
    mixed = [F.when(F.col("own").bitwiseAND(1 << i) != 0, F.col(c)).otherwise(F.lit(typical.get(c))).cast(fe.feature_type(c)).alias(c)
             for i, names in enumerate(GROUPS.values()) for c in names]
    rows = rows.select("member_id", "own", *mixed).select("*", *fe.interaction_columns(settings))
    scored = effects(rows, carry=["own"]).groupBy("member_id").agg(
        *[F.max(F.when(F.col("own") == s, F.col("cate"))).alias(f"v{s}") for s in sets])

    def share(i: int):
        total = F.lit(0.0)
        for s in sets:
            if not s >> i & 1:
                before = s.bit_count()
                orders = factorial(before) * factorial(len(GROUPS) - before - 1) / factorial(len(GROUPS))
                total += orders * (F.col(f"v{s | 1 << i}") - F.col(f"v{s}"))
        return total

    return scored.select("member_id", F.col("v0").alias("typical_cate"), *[share(i).alias(g) for i, g in enumerate(GROUPS)])
