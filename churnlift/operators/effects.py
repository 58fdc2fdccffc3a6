"""What outreach did, from data in which it was not handed out at random.

Three views of the same question: the average effect corrected for who was contacted, member groups
whose effects differ most, and pairs of similar members of whom one was contacted.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlift.config import FEATURE_COLUMNS, ForestParams
from churnlift.operators.model import training_partitions
from churnlift.operators.trees import numbers, random_forests

#: Nobody's chance of having been contacted counts as closer to 0 or 1 than this.
LEAST_CHANCE = 0.01


# --------------------------------------------------------------------------
# Average effect
# --------------------------------------------------------------------------

def robust_scores(table: DataFrame, params: ForestParams = ForestParams()) -> DataFrame:
    """Each member's doubly robust effect score, from models fitted on the other folds.

    ``table`` holds the model inputs, outreach and churn, and must be frozen.  ``score`` is the predicted
    effect plus the member's own surprise, weighed by how unlikely its treatment was.  Its mean is right if either
    the churn models or the contact model are.
    """
    fold = F.pmod(F.xxhash64(F.lit(params.seed), F.col("member_id")), F.lit(params.folds)).cast("int")
    # Trees draw their rows by partition, so the rows come in an order that only the keys set.
    rows = (table.select("member_id", fold.alias("_fold"), *FEATURE_COLUMNS, "outreach", "churn")
            .repartition(training_partitions(table.count()), "member_id").sortWithinPartitions("_fold", "member_id")
            .checkpoint(eager=True))
    targets = [("outreach", None), ("churn", ("outreach", 0)), ("churn", ("outreach", 1))]
    forests = [random_forests(rows.filter(F.col("_fold") != k), FEATURE_COLUMNS, targets, params) for k in range(params.folds)]

    def predict(folds: pa.Array, *inputs: pa.Array) -> pa.Array:
        folds, columns = folds.to_numpy(zero_copy_only=False), [numbers(column) for column in inputs]
        found = np.zeros((len(targets), len(folds)))
        for k in np.unique(folds):
            part = folds == k
            values = [column[part] for column in columns]
            found[:, part] = [trees.sums(values) / params.trees for trees in forests[k]]
        return pa.StructArray.from_arrays(list(map(pa.array, found)), ["e", "m0", "m1"])

    chances = F.arrow_udf(predict, "e double, m0 double, m1 double")("_fold", *FEATURE_COLUMNS)
    scored = rows.select("member_id", "outreach", "churn", chances.alias("_chances")).select("*", "_chances.*")
    t, y, m0, m1 = [F.col(c) for c in ("outreach", "churn", "m0", "m1")]
    e = F.least(F.greatest("e", F.lit(LEAST_CHANCE)), F.lit(1 - LEAST_CHANCE))
    return scored.select("member_id", "outreach", "churn",
                         (m0 - m1 + (1 - t) * (y - m0) / (1 - e) - t * (y - m1) / e).alias("score"))


def robust_effect(table: DataFrame, params: ForestParams = ForestParams()) -> DataFrame:
    """One row: the plain and the corrected average effect of outreach, with its standard error and 95% interval."""
    groups = table.agg(F.count_if(F.col("outreach") == 1), F.count_if(F.col("outreach") == 0)).first()
    if not all(groups):
        raise ValueError("an effect needs contacted and uncontacted members; one of the two groups is empty")
    rate = lambda t: F.avg(F.when(F.col("outreach") == t, F.col("churn")))
    row = robust_scores(table, params).agg(
        F.count(F.lit(1)).alias("members"), (rate(0) - rate(1)).alias("raw_effect"), F.avg("score").alias("effect"),
        (F.stddev_samp("score") / F.sqrt(F.count(F.lit(1)))).alias("standard_error"))
    margin = 1.96 * F.col("standard_error")
    return row.select("*", (F.col("effect") - margin).alias("lower"), (F.col("effect") + margin).alias("upper"))


# --------------------------------------------------------------------------
# Groups with different effects
# --------------------------------------------------------------------------

#: (column, value, whether the column is at most the value)
Condition = tuple[str, float, bool]


def _holds(rule: Sequence[Condition]) -> Column:
    test = F.lit(True)
    for column, value, below in rule:
        test = test & ((F.col(column) <= value) if below else (F.col(column) > value))
    return test


def _rule_number(rules: Sequence[Sequence[Condition]]) -> Column:
    number = F.lit(None).cast("int")
    for i, rule in enumerate(rules):
        number = F.when(_holds(rule), i).otherwise(number)
    return number


def rule_text(rule: Sequence[Condition]) -> str:
    """The rule in words, values in full precision; ``all`` without conditions."""
    number = lambda v: str(int(v)) if float(v).is_integer() else repr(float(v))
    return " and ".join(f"{c} {'<=' if below else '>'} {number(v)}" for c, v, below in rule) or "all"


def effect_tree(table: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS, depth: int = 3, least: int = 50,
                values: int = 100) -> list[list[Condition]]:
    """Rules that part members where the effect of outreach differs most.

    A split makes ``n * m * d**2`` greatest: the members on its sides and the difference of their effects.
    Candidates are ``values`` quantiles of each column.  Each level takes one pass over the frozen
    table and counts members per rule, column and interval; only those counts reach the driver.
    Every group keeps at least ``least`` contacted and as many uncontacted members.
    """
    shares = [(i + 1) / (values + 1) for i in range(values)]
    cuts = {c: sorted(set(q)) for c, q in zip(columns, table.approxQuantile(list(columns), shares, 1 / (4 * values))) if q}
    if not cuts:
        return [[]]
    # Intervals of all columns at once: one array of cuts per column.
    def interval(column: str) -> Column:
        return F.size(F.filter(F.lit(cuts[column]), lambda cut: cut < F.col(column)))

    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("column"), interval(c).alias("interval"))
                                for i, c in enumerate(cuts)]))
    done: list[list[Condition]] = []
    open_rules: list[list[Condition]] = [[]]
    for _ in range(depth):
        counted = (table.select(_rule_number(open_rules).alias("rule"), "outreach", "churn", cells.alias("cell"))
                   .filter("rule is not null").groupBy("rule", "cell.column", "cell.interval", "outreach")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("churn").alias("churners")).collect())
        tables = np.zeros((len(open_rules), len(cuts), values + 1, 2, 2))
        for r in counted:
            tables[r["rule"], r["column"], r["interval"], r["outreach"]] = r["n"], r["churners"]
        following = []
        for rule, counts in zip(open_rules, tables):
            split = _best_split(counts, cuts, least)
            if split is None:
                done.append(rule)
            else:
                following += [[*rule, (*split, below)] for below in (True, False)]
        open_rules = following
    return done + open_rules


def _best_split(counts: np.ndarray, cuts: dict[str, list[float]], least: int) -> tuple[str, float] | None:
    """Column and value of the best split, from counts by column, interval, outreach and (members, churners)."""
    below = counts.cumsum(axis=1)
    above = below[:, -1:] - below
    size, rate = [], []
    for side in (below, above):
        size.append(side[..., 0])
        rate.append(side[..., 1] / np.maximum(side[..., 0], 1))
    effects = [r[..., 0] - r[..., 1] for r in rate]
    gain = size[0].sum(-1) * size[1].sum(-1) * (effects[0] - effects[1]) ** 2
    gain[(np.minimum(*size) < least).any(-1)] = 0
    if not gain.any():
        return None
    column, interval = np.unravel_index(gain.argmax(), gain.shape)
    name = list(cuts)[column]
    return name, cuts[name][interval]


def effect_segments(table: DataFrame, rules: Sequence[Sequence[Condition]]) -> DataFrame:
    """Members, contacted members and effect of outreach in ``table`` for each rule, with its standard error."""
    contacted, other = F.col("outreach") == 1, F.col("outreach") == 0
    found = (table.groupBy(_rule_number(rules).alias("number"))
             .agg(F.count(F.lit(1)).alias("members"), F.count_if(contacted).alias("contacted"), F.count_if(other).alias("_n0"),
                  F.avg(F.when(contacted, F.col("churn"))).alias("_p1"), F.avg(F.when(other, F.col("churn"))).alias("_p0")))
    names = table.sparkSession.createDataFrame([(i, rule_text(r)) for i, r in enumerate(rules)], "number int, rule string")
    p0, p1 = F.col("_p0"), F.col("_p1")
    error = F.sqrt(p1 * (1 - p1) / F.col("contacted") + p0 * (1 - p0) / F.col("_n0"))
    return F.broadcast(names).join(found, "number", "left").select(
        "rule", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("members", "contacted")],
        (p0 - p1).alias("effect"), F.when(p0.isNotNull() & p1.isNotNull(), error).alias("standard_error"))


# --------------------------------------------------------------------------
# Pairs of similar members
# --------------------------------------------------------------------------

def _nearest(wanted: DataFrame, offered: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """For every row of ``wanted`` the rows of ``offered`` with equal keys and the value closest below and above.

    Both hold each combination of keys and value once.  Adds ``near`` (a struct of the offered columns); a
    wanted row has up to two, and none if nothing is offered under its keys.
    """
    both = offered.select(*keys, value, F.struct(*offered.columns).alias("_offer")).unionByName(
        wanted.select(*keys, value, F.struct(*wanted.columns).alias("_wish")), allowMissingColumns=True)
    # An offer with the same value counts as below.
    order = Window.partitionBy(*keys).orderBy(value, F.col("_wish").isNotNull())
    below = F.last("_offer", True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    above = F.first("_offer", True).over(order.rowsBetween(0, Window.unboundedFollowing))
    return (both.select("_wish", F.array_compact(F.array(below, above)).alias("_near")).filter("_wish is not null")
            .select("_wish.*", F.explode("_near").alias("near")))


def matched_members(table: DataFrame) -> DataFrame:
    """Each contacted member with the most similar uncontacted one.

    A match has the same priority condition and decline flags and the closest tenure; then sessions and key
    decide.  Members who are alike in all of that are one row until the end, so the sorted ranges
    hold each day of tenure and each number of sessions once, however many members there are.
    """
    flags = ["has_priority_condition", "app_and_web_declining"]
    tenure, sessions = "days_since_signup", "total_sessions"
    alike = [*flags, tenure, sessions]
    offered = (table.filter("outreach = 0").groupBy(*alike)
               .agg(F.min(F.struct("member_id", "churn")).alias("other")))
    wanted = table.filter("outreach = 1").select(*alike).distinct()

    days = _nearest(wanted.select(*flags, tenure).distinct(), offered.select(*flags, tenure).distinct(), flags, tenure)
    gap = F.abs(F.col("near")[tenure] - F.col(tenure))
    days = days.select(*flags, tenure, F.col("near")[tenure].alias("_tenure"), gap.alias("tenure_gap")).distinct()
    closest = days.groupBy(*flags, tenure).agg(F.min("tenure_gap").alias("tenure_gap"))
    days = days.join(closest, [*flags, tenure, "tenure_gap"])

    searched = wanted.join(days, [*flags, tenure])
    found = _nearest(searched, offered.withColumnRenamed(tenure, "_tenure"), [*flags, "_tenure"], sessions)
    best = found.groupBy(*alike, "tenure_gap").agg(F.min(F.struct(
        F.abs(F.col("near")[sessions] - F.col(sessions)).alias("gap"), F.col("near.other.member_id").alias("member_id"),
        F.col("near.other.churn").alias("churn"))).alias("best"))
    return (table.filter("outreach = 1").join(best, alike, "left")
            .select("member_id", F.col("best.member_id").alias("matched_member_id"), "tenure_gap",
                    F.col("best.gap").alias("sessions_gap"), "churn", F.col("best.churn").alias("matched_churn")))
