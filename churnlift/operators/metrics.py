"""Model and effect evaluation: AUC, ROC and PR curves, class report, summaries.

Curves and the exact AUC are built from one row per distinct score (positive
and negative counts), then running sums in score order through
:func:`~churnlift.operators.ordering.rank_and_accumulate`; nothing is sorted in
a single task.  Exact medians use the same distributed ranking; approximate
ones use Spark's bounded-memory quantile sketch.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlift.operators.ordering import rank_and_accumulate
from churnlift.session import ensure_checkpoint_dir


def score_counts(scored: DataFrame, score: str, label: str) -> DataFrame:
    """Positives and negatives per distinct score."""
    return scored.groupBy(F.col(score).alias("score")).agg(
        F.sum(F.col(label).cast("long")).alias("pos"),
        F.sum((1 - F.col(label)).cast("long")).alias("neg"),
    )


def _class_totals(scored: DataFrame, label: str) -> DataFrame:
    return scored.agg(
        F.count(F.when(F.col(label) == 1, 1)).cast("bigint").alias("positives"),
        F.count(F.when(F.col(label) == 0, 1)).cast("bigint").alias("negatives"),
    )


def _descending_counts(scored: DataFrame, score: str, label: str) -> DataFrame:
    counts = score_counts(scored, score, label)
    return rank_and_accumulate(counts, [F.col("score").desc_nulls_last()], "_r",
                               {"cum_pos": F.col("pos"), "cum_neg": F.col("neg")}, scale=0)


def roc_curve(scored: DataFrame, score: str = "churn_prob", label: str = "churn") -> DataFrame:
    """Every distinct score with the false and true positive rates at or above it.

    A first row with null threshold sits at (0, 0); collinear points are kept.
    """
    totals = _class_totals(scored, label)
    positives = totals.select("positives").scalar()
    negatives = totals.select("negatives").scalar()
    acc = _descending_counts(scored, score, label)
    points = acc.select(
        F.col("score").alias("threshold"),
        F.try_divide(F.col("cum_neg"), negatives.cast("double")).alias("fpr"),
        F.try_divide(F.col("cum_pos"), positives.cast("double")).alias("tpr"),
    )
    origin = totals.select(F.lit(None).cast("double").alias("threshold"),
                           F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(points)


def _churns_prevented(members: Column, contacted: Column, contacted_churners: Column,
                      other_churners: Column) -> Column:
    """Churners expected among the contacted at the rate of the others, less those seen."""
    expected = F.try_divide(other_churners * contacted, (members - contacted).cast("double"))
    return F.coalesce(expected, F.lit(0.0)) - contacted_churners


def qini_curve(scored: DataFrame, effect: str = "cate", treatment: str = "outreach",
               label: str = "churn") -> DataFrame:
    """Churns prevented among the members at or above every distinct effect.

    ``random_qini`` is what as many members drawn at random would give.  A first
    row with null threshold holds zeros.  The rows must be frozen: they are read twice.
    """
    parts = {
        "members": F.count(F.lit(1)),
        "contacted": F.count_if(F.col(treatment) == 1),
        "contacted_churners": F.count_if((F.col(treatment) == 1) & (F.col(label) == 1)),
        "other_churners": F.count_if((F.col(treatment) == 0) & (F.col(label) == 1)),
    }
    counts = scored.groupBy(F.col(effect).alias("threshold")).agg(
        *[v.alias(f"n_{k}") for k, v in parts.items()])
    totals = scored.agg(*[v.alias(k) for k, v in parts.items()])
    everyone = totals.select("members").scalar()
    overall = totals.select(_churns_prevented(*[F.col(k) for k in parts])).scalar()
    running = rank_and_accumulate(counts, [F.col("threshold").desc_nulls_last()], "_r",
                                  {k: F.col(f"n_{k}") for k in parts}, scale=0)
    points = running.select(
        "threshold", *[F.col(k).cast("bigint").alias(k) for k in parts],
        _churns_prevented(*[F.col(k) for k in parts]).alias("qini"),
        (F.col("members") / everyone * overall).alias("random_qini"))
    origin = scored.sparkSession.range(1).select(
        F.lit(None).cast("double").alias("threshold"),
        *[F.lit(0).cast("bigint").alias(k) for k in parts],
        F.lit(0.0).alias("qini"), F.lit(0.0).alias("random_qini"))
    return origin.unionByName(points)


def _gain(counts: np.ndarray, members: np.ndarray, everyone: np.ndarray) -> np.ndarray:
    """Churns prevented beyond random targeting; the last axis holds contacted, their churners, others, their churners."""
    def qini(c: np.ndarray) -> np.ndarray:
        return np.where(c[..., 2] > 0, c[..., 3] * c[..., 0] / np.maximum(c[..., 2], 1e-9), 0.0) - c[..., 1]
    return qini(counts) - members / (everyone[..., 0] + everyone[..., 2]) * qini(everyone)


def qini_intervals(scored: DataFrame, effect: str = "cate", treatment: str = "outreach", label: str = "churn",
                   draws: int = 2000, cells: int = 2000, seed: int = 42) -> DataFrame:
    """Gain of the ranking over random targeting by tenth of the members, with a 95% bootstrap interval.

    Drawing members anew only changes how often each kind of member (contacted or not, churned or not) occurs
    at each place of the ranking.  So one pass counts the kinds in ``cells`` stretches of the ranking, and
    the draws are made from these counts: their cost does not grow with the members.  The rows must be frozen.
    """
    spark = scored.sparkSession
    size = scored.count()
    if not size:
        return spark.createDataFrame([], "tenth int, members long, gain double, lower double, upper double")
    ranked = rank_and_accumulate(scored.select("member_id", effect, treatment, label),
                                 [F.col(effect).desc(), F.col("member_id").asc()])
    members = np.array([-(-k * size // 10) for k in range(1, 11)])
    # Stretches end at every tenth, so the gain itself is exact.
    tenth = F.size(F.filter(F.lit([int(m) for m in members]), lambda m: m < F.col("rank"))) + 1
    kind = 2 * (1 - F.col(treatment)) + F.col(label)
    counted = (ranked.groupBy(F.ceil(F.col("rank") * min(cells, size) / size).cast("int").alias("cell"), tenth.cast("int").alias("tenth"),
                              kind.cast("int").alias("kind"))
               .agg(F.count(F.lit(1)).alias("n")).orderBy("cell", "tenth", "kind").collect())
    places = sorted({(r["cell"], r["tenth"]) for r in counted})
    place = {p: i for i, p in enumerate(places)}
    table = np.zeros((len(places), 4))
    for r in counted:
        table[place[r["cell"], r["tenth"]], r["kind"]] = r["n"]

    def measures(tables: np.ndarray) -> np.ndarray:
        """Gain at each tenth for tables of (draw, place, kind); a cut within a place takes its share."""
        # Kinds in order: contacted stayed, contacted churned, others stayed, others churned.
        groups = np.stack([tables[..., 0] + tables[..., 1], tables[..., 1], tables[..., 2] + tables[..., 3], tables[..., 3]], -1)
        so_far = np.concatenate([np.zeros_like(groups[:, :1]), groups.cumsum(1)], 1)
        heads = so_far[..., 0] + so_far[..., 2]
        found = []
        for sums, head in zip(so_far, heads):
            found.append(np.stack([np.interp(members, head, sums[:, i]) for i in range(4)], -1))
        return _gain(np.array(found), members, so_far[:, -1:])

    gain = measures(table[None])[0]
    pick = np.random.default_rng(seed)
    share = (table / table.sum()).ravel()
    drawn = np.concatenate([measures(pick.multinomial(size, share, 50).reshape(50, *table.shape).astype("f8"))
                            for _ in range(-(-draws // 50))])
    lower, upper = np.percentile(drawn, [2.5, 97.5], axis=0)
    rows = [(i + 1, int(members[i]), *[float(v[i]) if i < 9 else 0.0 for v in (gain, lower, upper)]) for i in range(10)]
    return spark.createDataFrame(rows, "tenth int, members long, gain double, lower double, upper double")


def risk_deciles(scored: DataFrame, pos_weight: Column, score: str = "p_observed", label: str = "churn",
                 key: str = "member_id") -> DataFrame:
    """Predicted and observed churn per tenth of the members, highest risk first.

    ``mean_calibrated`` takes the weight of churners in training out of the scores, which puts
    them on the scale of the churn rate.
    """
    ranked = rank_and_accumulate(scored.select(key, score, label), [F.col(score).desc(), F.col(key).asc()], "_place")
    totals = scored.agg(F.count(F.lit(1)).alias("n"), F.avg(F.col(label).cast("double")).alias("rate"))
    p = F.col(score)
    dealt = ranked.withColumn("decile", F.ceil(F.col("_place") * 10 / totals.select("n").scalar()).cast("int"))
    return dealt.groupBy("decile").agg(
        F.count(F.lit(1)).alias("members"), F.count_if(F.col(label) == 1).alias("churners"),
        F.avg(p).alias("mean_p_observed"),
        F.avg(p / (p + pos_weight * (1 - p))).alias("mean_calibrated"),
    ).withColumn("churn_rate", F.col("churners") / F.col("members")).select(
        "decile", "members", "churners", "churn_rate",
        F.try_divide("churn_rate", totals.select("rate").scalar()).alias("lift"), "mean_p_observed", "mean_calibrated")


def pr_curve(scored: DataFrame, score: str = "churn_prob", label: str = "churn") -> DataFrame:
    """Precision and recall at every distinct score, plus the (recall 0, precision 1) end."""
    totals = _class_totals(scored, label)
    positives = totals.select("positives").scalar()
    acc = _descending_counts(scored, score, label)
    points = acc.select(
        F.col("score").alias("threshold"),
        (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
        F.try_divide(F.col("cum_pos"), positives.cast("double")).alias("recall"),
    )
    end = totals.select(F.lit(None).cast("double").alias("threshold"),
                        F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return points.unionByName(end)


def roc_auc(scored: DataFrame, score: str = "churn_prob", label: str = "churn") -> DataFrame:
    """Exact area under the ROC curve; tied scores count one half.

    AUC = sum over scores s of pos(s) * (negatives below s + neg(s) / 2) / (P * N),
    accumulated as an exact integer (twice the pair count) before dividing.
    """
    totals = _class_totals(scored, label)
    positives = totals.select("positives").scalar()
    negatives = totals.select("negatives").scalar()
    acc = _descending_counts(scored, score, label)
    below = negatives - F.col("cum_neg").cast("long")
    twice_pairs = (F.col("pos").cast("decimal(38,0)")
                   * (F.lit(2) * below + F.col("neg")).cast("decimal(38,0)"))
    # Scalar subqueries may not sit inside an aggregate's argument when their
    # plan is not deterministic (model scores): project first, then sum.
    area = acc.select(twice_pairs.alias("_pairs")).agg(F.sum("_pairs").alias("twice"))
    return area.select(
        F.when((positives > 0) & (negatives > 0),
               F.col("twice").cast("double") / (F.lit(2.0) * positives * negatives))
        .alias("auc"),
        positives.alias("positives"),
        negatives.alias("negatives"),
    )


def binned_roc_auc(scored: DataFrame, score: str = "churn_prob", label: str = "churn",
                   bins: int = 1000, relative_error: float = 1e-4) -> DataFrame:
    """AUC over at most ``bins`` equal-frequency score bins.

    Bin edges come from Spark's quantile sketch (a bounded list of numbers on
    the driver); a JVM-side binary search assigns bins.  Pairs inside one bin
    count one half, so the error is at most the share of pairs that share a
    bin and differ in score, about 1 / (2 * bins) of the pairs or less.
    """
    probs = [i / bins for i in range(1, bins)]
    edges = scored.approxQuantile(score, probs, relative_error)
    splits = [float("-inf")] + sorted(set(edges)) + [float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol=score, outputCol="_bin",
                          handleInvalid="keep").transform(scored.where(F.col(score).isNotNull()))
    counts = bucketed.groupBy("_bin").agg(
        F.sum(F.col(label).cast("long")).alias("pos"),
        F.sum((1 - F.col(label)).cast("long")).alias("neg"),
    )
    # At most ``bins`` rows: a global window over them is cheap.
    below = Window.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    pairs = counts.select(
        "pos", "neg", F.coalesce(F.sum("neg").over(below), F.lit(0)).alias("neg_below"))
    totals = _class_totals(scored, label)
    positives = totals.select("positives").scalar()
    negatives = totals.select("negatives").scalar()
    area = pairs.agg(F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("a"))
    return area.select(
        F.when((positives > 0) & (negatives > 0), F.col("a") / (positives * negatives))
        .cast("double").alias("auc"),
        positives.alias("positives"),
        negatives.alias("negatives"),
    )


def classification_report(predicted: DataFrame, prediction: str = "predicted_churn",
                          label: str = "churn",
                          names: Sequence[str] = ("non_churn", "churn")) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted means.

    A ratio with a zero denominator is 0.  One aggregate pass builds the
    confusion counts; the five report rows are generated from that single row.
    """
    y, p = F.col(label), F.col(prediction)
    conf = predicted.agg(
        F.count(F.when((y == 1) & (p == 1), 1)).alias("tp"),
        F.count(F.when((y == 0) & (p == 1), 1)).alias("fp"),
        F.count(F.when((y == 1) & (p == 0), 1)).alias("fn"),
        F.count(F.when((y == 0) & (p == 0), 1)).alias("tn"),
    )

    def ratio(a: Column, b: Column) -> Column:
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    stage = conf.select(
        "*",
        p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1.alias("r1"),
        (tn + fp).alias("s0"), (tp + fn).alias("s1"),
    ).select("*", ratio(2 * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0")).alias("f0"),
             ratio(2 * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1")).alias("f1"))
    total = F.col("s0") + F.col("s1")

    def weighted(a: str, b: str) -> Column:
        return ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), total)

    def row(name, precision, recall, f1, support):
        return F.struct(F.lit(name).alias("label"), precision.cast("double").alias("precision"),
                        recall.cast("double").alias("recall"), f1.cast("double").alias("f1"),
                        support.cast("bigint").alias("support"))

    rows = F.array(
        row(names[0], F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row(names[1], F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("accuracy", F.lit(None), F.lit(None), ratio(tp + tn, total), total),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, total),
        row("weighted avg", weighted("p0", "p1"), weighted("r0", "r1"), weighted("f0", "f1"),
            total),
    )
    return stage.select(F.inline(rows))


# --------------------------------------------------------------------------
# Effect summaries
# --------------------------------------------------------------------------

def exact_median(values: DataFrame, value: str, key: str = "member_id",
                 group: str | None = None) -> DataFrame:
    """Exact median of ``value`` (mean of the two middle values for an even count).

    Rows are ranked in (group, value, key) order by the distributed ranking;
    the middle ranks of each group are then picked with a join against the
    per-group counts (one row per group).
    """
    cols = ([group] if group else []) + [value, key]
    kept = values.select(*cols).where(F.col(value).isNotNull())
    order = ([F.col(group).asc_nulls_first()] if group else []) + [F.col(value).asc(),
                                                                   F.col(key).asc()]
    ranked = rank_and_accumulate(kept, order, "_rank")
    gcols = [group] if group else []
    sizes = ranked.groupBy(*gcols).agg(F.count(F.lit(1)).alias("_n"), F.min("_rank").alias("_first"))
    low = F.col("_first") + F.floor((F.col("_n") - 1) / 2)
    high = F.col("_first") + F.floor(F.col("_n") / 2)
    if group:
        joined = ranked.join(sizes, group)
    else:
        n = sizes.select("_n").scalar()
        first = sizes.select("_first").scalar()
        joined = ranked.select("*", n.alias("_n"), first.alias("_first"))
    middle = joined.where((F.col("_rank") == low) | (F.col("_rank") == high))
    return middle.groupBy(*gcols).agg(F.avg(value).alias("median"))


def effect_summary(effects: DataFrame, group: str | None = None, approx_accuracy: int | None = None,
                   value: str = "cate") -> DataFrame:
    """Members, mean, median and share strictly above zero of the effect.

    ``approx_accuracy`` switches the median to Spark's quantile sketch (rank
    error about 1/accuracy of the rows) for very large populations.
    """
    gcols = [group] if group else []
    x = F.col(value)
    base = effects.groupBy(*gcols).agg(
        F.count(F.lit(1)).cast("bigint").alias("members"),
        F.avg(x).alias("mean_cate"),
        F.avg(F.when(x > 0, 1.0).otherwise(0.0)).alias("share_positive"),
        *([F.percentile_approx(x, 0.5, approx_accuracy).alias("median_cate")]
          if approx_accuracy else []),
    )
    if approx_accuracy:
        return base.select(*gcols, "members", "mean_cate", "median_cate", "share_positive")
    median = exact_median(effects, value, group=group).withColumnRenamed("median", "median_cate")
    if group:
        joined = base.join(median, group, "left")
    else:
        joined = base.select("*", median.select("median_cate").scalar().alias("median_cate"))
    return joined.select(*gcols, "members", "mean_cate", "median_cate", "share_positive")


def cate_histogram(effects: DataFrame, bins: int = 50, value: str = "cate") -> DataFrame:
    """Equal-width bins of 100 x effect (rounded to 7 places), empty bins included.

    The last bin is closed at the maximum; equal extremes widen to +/- 0.5.
    """
    spark = effects.sparkSession
    ensure_checkpoint_dir(spark)
    x = F.round(F.col(value) * 100, 7)
    values = effects.select(x.alias("x")).where(F.col("x").isNotNull()).checkpoint(eager=True)
    stats = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.avg("x").alias("mean_x"))
    lo0, hi0 = stats.select("lo").scalar(), stats.select("hi").scalar()
    lo = F.when(lo0 == hi0, lo0 - 0.5).otherwise(lo0)
    hi = F.when(lo0 == hi0, hi0 + 0.5).otherwise(hi0)
    width = (hi - lo) / bins
    counted = values.select(
        F.least(F.lit(bins), (F.floor((F.col("x") - lo) / width) + 1)).cast("int").alias("bin")
    ).groupBy("bin").agg(F.count(F.lit(1)).alias("members"))
    # ``bins`` fixed rows: the frame of all bin numbers, empty ones included.
    frame = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return frame.join(F.broadcast(counted), "bin", "left").select(
        "bin",
        (lo + (F.col("bin") - 1) * width).alias("lower"),
        (lo + F.col("bin") * width).alias("upper"),
        F.coalesce(F.col("members"), F.lit(0)).cast("bigint").alias("members"),
        stats.select("mean_x").scalar().alias("mean_x"),
    )


def rate_by(frame: DataFrame, group: str, flag: str = "churn") -> DataFrame:
    """Rows, flagged rows and their share per value of ``group``."""
    return frame.groupBy(group).agg(
        F.count(F.lit(1)).cast("bigint").alias("members"),
        F.count(F.when(F.col(flag) == 1, 1)).cast("bigint").alias("churners"),
    ).select(group, "members", "churners",
             (F.col("churners") / F.col("members")).alias("churn_rate"))


def class_balance(members: DataFrame, label: str = "churn") -> DataFrame:
    """Churn rate and positive-class weight; fails when one class is missing."""
    counts = members.agg(
        F.count(F.lit(1)).cast("bigint").alias("members"),
        F.count(F.when(F.col(label) == 1, 1)).cast("bigint").alias("churners"),
    )
    single = (F.col("churners") == 0) | (F.col("churners") == F.col("members"))
    checked = counts.select(
        "members",
        F.when(single, F.raise_error(F.lit(
            "class balance: the labels hold a single class; a churn model needs "
            "both churners and non-churners"))).otherwise(F.col("churners")).cast("bigint")
        .alias("churners"),
    )
    return checked.select(
        "members", "churners",
        (F.col("churners") / F.col("members")).alias("churn_rate"),
        ((F.col("members") - F.col("churners")) / F.col("churners")).alias("pos_weight"),
    )
