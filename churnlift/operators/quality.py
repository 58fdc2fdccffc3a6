"""Input checks and population profiles.

* ``data_quality_report``: rows, columns, nulls per column and repeated rows.
* ``validate_log`` / ``validate_members``: rows a feature job sets aside
  (null member, null time), rejects (repeated member keys) or cannot attach
  (log rows of members absent from the member table).
* ``population_overlap``: member keys shared by two populations.
* ``feature_means`` / ``feature_quantiles``: per-feature profiles.

Log-to-member checks first count log rows per member key (map-side partial
aggregation collapses a hot shared account to one row per task) and only
then join the much smaller key counts with the member table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlift.config import FEATURE_COLUMNS


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Union frames with the same columns, matched by name."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def table_quality(name: str, df: DataFrame) -> DataFrame:
    """One row per column: table, column, rows, columns, nulls, repeated rows.

    Repeated rows are counted by grouping on every column (nulls group
    together), so each table needs one aggregation pass plus one shuffle.
    """
    columns = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"_null_{i}") for i, c in enumerate(columns)],
    )
    groups = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    repeated = groups.agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("_rep"))
    per_column = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"_null_{i}").alias("nulls"))
        for i, c in enumerate(columns)])
    return counts.select(
        F.lit(name).alias("table"), F.col("_rows").cast("bigint").alias("rows"),
        F.lit(len(columns)).cast("bigint").alias("columns"),
        repeated.select(F.col("_rep").cast("bigint")).scalar().alias("repeated_rows"),
        F.inline(per_column),
    ).select("table", "column", "rows", "columns", F.col("nulls").cast("bigint"), "repeated_rows")


def data_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Quality rows of every named table."""
    return union_all([table_quality(name, df) for name, df in tables.items()])


def log_reasons(log: DataFrame, has_time: bool) -> Column:
    """The first set-aside reason of each log row, or null for a usable row."""
    reason = F.when(F.col("member_id").isNull(), F.lit("null_member"))
    if has_time:
        reason = reason.when(F.col("timestamp").isNull(), F.lit("null_time"))
    return reason


def validate_log(name: str, log: DataFrame, members: DataFrame, has_time: bool) -> DataFrame:
    """Counts per reason for one log: null member, null time, unknown member."""
    reason = log_reasons(log, has_time)
    tagged = log.select("member_id", reason.alias("reason"))
    set_aside = tagged.where(F.col("reason").isNotNull()).groupBy("reason").agg(
        F.count(F.lit(1)).alias("rows"))
    per_key = tagged.where(F.col("reason").isNull()).groupBy("member_id").agg(
        F.count(F.lit(1)).alias("rows"))
    unknown = per_key.join(members.select("member_id").distinct(), "member_id", "left_anti").agg(
        F.sum("rows").alias("rows")).select(F.lit("unknown_member").alias("reason"), "rows")
    return set_aside.unionByName(unknown).select(
        F.lit(name).alias("table"), "reason", F.col("rows").cast("bigint").alias("rows")
    ).where(F.col("rows") > 0)


def validate_members(name: str, members: DataFrame) -> DataFrame:
    """Counts of null keys and of rows whose key occurs more than once."""
    nulls = members.where(F.col("member_id").isNull()).agg(F.count(F.lit(1)).alias("rows")) \
        .select(F.lit("null_member").alias("reason"), "rows")
    repeated = (members.where(F.col("member_id").isNotNull()).groupBy("member_id")
                .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
                .agg(F.sum("n").alias("rows"))
                .select(F.lit("repeated_member").alias("reason"), "rows"))
    return nulls.unionByName(repeated).select(
        F.lit(name).alias("table"), "reason", F.col("rows").cast("bigint").alias("rows")
    ).where(F.col("rows") > 0)


def quarantine_rows(name: str, log: DataFrame, has_time: bool) -> DataFrame:
    """Rows with a null member or a null time, with their reason, as JSON text.

    Logs of different shapes share one quarantine table: each row keeps its
    source table name, its reason and its original columns as JSON.
    """
    reason = log_reasons(log, has_time)
    return log.select(F.lit(name).alias("table"), reason.alias("reason"),
                      F.to_json(F.struct(*log.columns)).alias("row")) \
        .where(F.col("reason").isNotNull())


def assert_unique_members(members: DataFrame, name: str = "member table") -> DataFrame:
    """Pass the member table through, failing at run time if a key repeats."""
    repeats = (members.groupBy("member_id").agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") > 1).agg(F.count(F.lit(1)).alias("k")))
    bad = repeats.select("k").scalar()
    return members.where(
        F.when(bad > 0, F.raise_error(F.lit(f"{name}: a member_id occurs more than once")))
        .otherwise(F.lit(True)))


def population_overlap(direction: str, members: DataFrame, others: Sequence[DataFrame]) -> DataFrame:
    """Distinct member keys of ``members`` that occur in any of ``others``."""
    keys = members.select("member_id").where(F.col("member_id").isNotNull()).distinct()
    other_keys = union_all([o.select("member_id") for o in others]) \
        .where(F.col("member_id").isNotNull()).distinct()
    shared = keys.join(other_keys, "member_id", "left_semi").agg(F.count(F.lit(1)).alias("n"))
    return shared.select(F.lit(direction).alias("direction"),
                         F.col("n").cast("bigint").alias("shared_members"))


def feature_means(matrix: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """One row per feature with its mean."""
    means = matrix.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in columns])
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("mean")) for c in columns])
    return means.select(F.inline(rows))


def population_shift(labelled: DataFrame, scoring: DataFrame,
                     columns: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Mean of each feature in both populations and the difference."""
    left = feature_means(labelled, columns).withColumnRenamed("mean", "labelled_mean")
    right = feature_means(scoring, columns).withColumnRenamed("mean", "scoring_mean")
    # Both sides hold one row per feature (39 rows).
    return left.join(F.broadcast(right), "feature").select(
        "feature", "labelled_mean", "scoring_mean",
        (F.col("scoring_mean") - F.col("labelled_mean")).alias("difference"))


def outreach_balance(table: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Mean of each feature with and without outreach, and their standardised difference.

    The difference is divided by the root of the mean of both sample variances; it is null where
    these are 0 or a group has fewer than two members.
    """
    groups = table.groupBy("outreach").agg(
        *[F.avg(F.col(c).cast("double")).alias(f"mean_{i}") for i, c in enumerate(columns)],
        *[F.var_samp(F.col(c).cast("double")).alias(f"variance_{i}") for i, c in enumerate(columns)])
    rows = groups.select("outreach", F.inline(F.array(*[F.struct(
        F.lit(c).alias("feature"), F.col(f"mean_{i}").alias("mean"), F.col(f"variance_{i}").alias("variance"))
        for i, c in enumerate(columns)])))
    of = lambda value, outreach: F.max(F.when(F.col("outreach") == outreach, F.col(value)))
    pairs = rows.groupBy("feature").agg(
        of("mean", 1).alias("contacted_mean"), of("mean", 0).alias("other_mean"),
        (of("variance", 1) + of("variance", 0)).alias("_variances"))
    return pairs.select(
        "feature", "contacted_mean", "other_mean",
        F.try_divide(F.col("contacted_mean") - F.col("other_mean"), F.sqrt(F.col("_variances") / 2))
        .alias("standardised_difference"))


def feature_quantiles(matrix: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS,
                      accuracy: int = 10_000) -> DataFrame:
    """Exact min and max and sketch quartiles of every feature, in one pass.

    The quantile sketch keeps a bounded summary per column; its rank error is
    about 1/accuracy of the rows and every value it returns occurs in the column.
    """
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"min_{i}"), F.max(x).alias(f"max_{i}"),
                 F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"q_{i}")]
    stats = matrix.agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(c).alias("feature"), F.col(f"min_{i}").alias("min_value"),
        F.col(f"q_{i}")[0].alias("q25"), F.col(f"q_{i}")[1].alias("q50"),
        F.col(f"q_{i}")[2].alias("q75"), F.col(f"max_{i}").alias("max_value"))
        for i, c in enumerate(columns)])
    return stats.select(F.inline(rows))
