"""Training and model-scoring jobs: split, fit, save, evaluate, score, cut.

The training job builds the labelled feature matrix once, checkpoints it in
the shared folder, splits it, fits the S-learner on the training part and
saves the model under a key derived from its inputs and settings.  Later jobs
over the same inputs load the saved model instead of fitting again; a
separate scoring process does the same through
:func:`load_saved_model`.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlift.config import DEFAULT_MODEL_PARAMS, DEFAULT_SETTINGS, ModelParams, Settings
from churnlift.operators import explain as ex
from churnlift.operators import features as fe
from churnlift.operators import metrics as me
from churnlift.operators import targeting as tg
from churnlift.operators.model import SLearner, calibrated, fingerprint, stratified_split, training_partitions
from churnlift.plans import scoring_jobs as sj
from churnlift.session import ensure_checkpoint_dir, work_dir
from churnlift.sources.outputs import write_ranked_csv
from churnlift.sources.tables import Population, load_population

log = logging.getLogger(__name__)

REPORT_DIR = "report"
REPORT_SCHEMA = "report string, item string, value double"


@dataclass
class TrainedModel:
    """A fitted S-learner with the split it was fitted on and where it is stored."""

    model: SLearner
    split: DataFrame
    table: DataFrame
    path: str


def model_folder(spark: SparkSession, population: Population, params: ModelParams,
                 settings: Settings = DEFAULT_SETTINGS) -> str:
    """Folder of the model fitted on these inputs with these parameters and settings."""
    tables = {"churn_labels": population.members, "app_usage": population.app_usage,
              "claims": population.claims, "web_visits": population.web_visits}
    return work_dir(spark, "models", fingerprint(tables, params, settings))


def trained_model_path(spark: SparkSession, folder: str,
                       params: ModelParams = DEFAULT_MODEL_PARAMS) -> str:
    """Where the model of these inputs is saved; it is fitted only if it is not there yet."""
    population = load_population(spark, folder, True)
    path = SLearner.find(spark, model_folder(spark, population, params))
    return path or train(spark, population, params).path


def train(spark: SparkSession, population: Population,
          params: ModelParams = DEFAULT_MODEL_PARAMS,
          settings: Settings = DEFAULT_SETTINGS, reuse: bool = True) -> TrainedModel:
    """Split the labelled population, fit the S-learner on the training part, save it.

    The training table is checkpointed once: the split, the fit, the metrics
    and the effects all read the same frozen rows.
    """
    ensure_checkpoint_dir(spark)
    table = fe.population_training_table(population, settings).checkpoint(eager=True)
    split = stratified_split(table, params.validation_share, params.seed)
    folder = model_folder(spark, population, params, settings)
    path = SLearner.find(spark, folder) if reuse else None
    # A damaged model is an error, never a reason to fit again.
    model = SLearner.load(spark, path) if path else None
    if model is None:
        balance = me.class_balance(table)
        pos_weight = balance.select("pos_weight").first()["pos_weight"]
        rows = table.join(split.where(F.col("split") == "train").select("member_id"), "member_id")
        # Row sampling is seeded by partition: sorted partitions whose number follows
        # the rows give the same model on every cluster.
        rows = rows.repartition(training_partitions(table.count()), "member_id").sortWithinPartitions("member_id")
        model, path = SLearner.fit(rows, pos_weight, params), f"{folder}/{uuid.uuid4().hex}"
        model.save(spark, path)
        log.info("trained churn model saved to %s", path)
    return TrainedModel(model, split, table, path)


def load_saved_model(spark: SparkSession, path: str) -> SLearner:
    """Load a model folder written by :func:`train` (trees and input names)."""
    return SLearner.load(spark, path)


def labelled_scores(trained: TrainedModel) -> DataFrame:
    """Split, label, outreach, tenure and all model scores of every labelled member.

    The rows are scored once and frozen: metrics, curves and summaries share them.
    """
    table = trained.table.withColumn("recorded_outreach", F.col("outreach"))
    effects = trained.model.effects(table, carry=["churn", "recorded_outreach", "days_since_signup"])
    p_observed = F.when(F.col("outreach") == 1, F.col("churn_prob_with_outreach")) \
        .otherwise(F.col("churn_prob_no_outreach"))
    return (effects.withColumnRenamed("recorded_outreach", "outreach")
            .withColumn("p_observed", p_observed)
            .join(trained.split.select("member_id", "split"), "member_id").checkpoint(eager=True))


def write_report(spark: SparkSession, path: str, frames: dict[str, DataFrame]) -> None:
    """Store small result frames as JSON lines of report, item and value.

    A row's text columns name its items: precision of class 1 is ``1.precision``.
    """
    rows = []
    for report, frame in frames.items():
        for row in frame.collect():
            label = "".join(f"{v}." for v in row if isinstance(v, str))
            rows += [(report, label + name, None if value is None else float(value))
                     for name, value in row.asDict().items() if not isinstance(value, str)]
    spark.createDataFrame(rows, REPORT_SCHEMA).coalesce(1).write.mode("append").json(path)
    log.info("report stored in %s: %s", path, rows)


def read_report(spark: SparkSession, path: str) -> DataFrame | None:
    """A stored report, or None if there is none."""
    try:
        rows = spark.read.schema(REPORT_SCHEMA).json(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return None if rows.isEmpty() else rows


def training_report(trained: TrainedModel, scores: DataFrame | None = None) -> DataFrame:
    """Class balance, AUCs, validation class report and effects, stored beside the model.

    A model has one report: it is computed once and read back later.
    """
    spark, path = trained.table.sparkSession, f"{trained.path}/{REPORT_DIR}"
    if read_report(spark, path) is None:
        scores = labelled_scores(trained) if scores is None else scores
        validation = predicted(scores.where(F.col("split") == "validation"))
        write_report(spark, path, {
            "class_balance": me.class_balance(trained.table),
            "auc": model_metrics_frame(scores),
            "classification_report": me.classification_report(validation),
            "cate_summary": me.effect_summary(scores),
        })
    return read_report(spark, path)


def reported_model_path(spark: SparkSession, folder: str,
                        params: ModelParams = DEFAULT_MODEL_PARAMS) -> str:
    """Where the model of these inputs and its report are; made only if they are not there yet."""
    population = load_population(spark, folder, True)
    path = SLearner.find(spark, model_folder(spark, population, params))
    if path is None or read_report(spark, f"{path}/{REPORT_DIR}") is None:
        trained = train(spark, population, params)
        training_report(trained)
        path = trained.path
    return path


def predicted(observed: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add the predicted class: 1 when the observed probability exceeds ``threshold``."""
    return observed.withColumn("predicted_churn",
                               F.when(F.col("p_observed") > threshold, 1).otherwise(0))


def model_metrics_frame(observed: DataFrame) -> DataFrame:
    """Training AUC, validation AUC and their gap (ties count one half)."""
    train_auc = me.roc_auc(observed.where(F.col("split") == "train"), "p_observed").select("auc")
    valid_auc = me.roc_auc(observed.where(F.col("split") == "validation"), "p_observed") \
        .select("auc")
    t, v = train_auc.scalar(), valid_auc.scalar()
    return observed.sparkSession.range(1).select(
        t.alias("train_auc"), v.alias("validation_auc"), (t - v).alias("auc_gap"))


# --------------------------------------------------------------------------
# Jobs of (spark, folder)
# --------------------------------------------------------------------------

def _trained(spark: SparkSession, folder: str, params: ModelParams = DEFAULT_MODEL_PARAMS):
    return train(spark, load_population(spark, folder, True), params)


def stratified_split_job(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded 80/20 split of the labelled members, stratified on churn."""
    members = load_population(spark, folder, True).members
    return stratified_split(members, DEFAULT_MODEL_PARAMS.validation_share,
                            DEFAULT_MODEL_PARAMS.seed)


def train_s_learner(spark: SparkSession, folder: str,
                    params: ModelParams = DEFAULT_MODEL_PARAMS) -> DataFrame:
    """Fit the S-learner; every labelled member with split, label and fitted probability."""
    return labelled_scores(_trained(spark, folder, params)).select("member_id", "split", "churn",
                                                                   "p_observed")


def model_cate(spark: SparkSession, folder: str,
               params: ModelParams = DEFAULT_MODEL_PARAMS) -> DataFrame:
    """Trained-model probabilities without and with outreach, and the effect, per labelled member."""
    trained = _trained(spark, folder, params)
    return trained.model.effects(trained.table)


def model_metrics(spark: SparkSession, folder: str,
                  params: ModelParams = DEFAULT_MODEL_PARAMS) -> DataFrame:
    """Training AUC, validation AUC and their gap for the trained model."""
    return model_metrics_frame(labelled_scores(_trained(spark, folder, params)))


def model_classification_report(spark: SparkSession, folder: str,
                                params: ModelParams = DEFAULT_MODEL_PARAMS) -> DataFrame:
    """Validation class report of the trained model at threshold 0.5."""
    observed = labelled_scores(_trained(spark, folder, params))
    return me.classification_report(predicted(observed.where(F.col("split") == "validation")))


def model_roc_curve(spark: SparkSession, folder: str,
                    params: ModelParams = DEFAULT_MODEL_PARAMS) -> DataFrame:
    """ROC points of the trained model per split, each starting at (0, 0)."""
    observed = labelled_scores(_trained(spark, folder, params))
    parts = []
    for name in ("train", "validation"):
        curve = me.roc_curve(observed.where(F.col("split") == name), "p_observed")
        parts.append(curve.select(F.lit(name).alias("split"), "*"))
    return parts[0].unionByName(parts[1])


def model_pr_curve(spark: SparkSession, folder: str,
                   params: ModelParams = DEFAULT_MODEL_PARAMS) -> DataFrame:
    """Precision and recall by threshold of the trained model on validation members."""
    observed = labelled_scores(_trained(spark, folder, params))
    return me.pr_curve(observed.where(F.col("split") == "validation"), "p_observed")


def save_model(spark: SparkSession, folder: str,
               params: ModelParams = DEFAULT_MODEL_PARAMS) -> DataFrame:
    """Train (or find) the model, make sure it is saved; its 40 input names by position."""
    names = load_saved_model(spark, trained_model_path(spark, folder, params)).input_names
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)],
                                 "position int, name string")


def score_with_model(spark: SparkSession, population: Population, model: SLearner,
                     settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Scoring population effects from a trained model (p0, p1, cate)."""
    matrix = fe.population_features(population, settings)
    return model.effects(matrix, carry=tg.CONTEXT_COLUMNS)


def resume_scoring_from_saved_model(spark: SparkSession, folder: str, model_path: str | None = None
                                    ) -> DataFrame:
    """Load a saved model and its input names and score every member to be scored."""
    if model_path is None:
        model_path = trained_model_path(spark, folder)
    model = load_saved_model(spark, model_path)
    effects = score_with_model(spark, load_population(spark, folder, False), model)
    return effects.select("member_id", "churn_prob_no_outreach", "churn_prob_with_outreach",
                          "cate")


def _scored_and_selected(spark: SparkSession, folder: str, model_path: str | None
                         ) -> tuple[DataFrame, DataFrame]:
    """All members to be scored with their weighted uplift, and those up to the knee."""
    ensure_checkpoint_dir(spark)
    if model_path is None:
        model_path = trained_model_path(spark, folder)
    model = load_saved_model(spark, model_path)
    # Members are scored once: the summary, the ranking and the knee share the rows.
    weighted = sj.weighted_population(load_population(spark, folder, False), model) \
        .checkpoint(eager=True)
    return weighted, sj.outreach_selection(tg.rank_members(weighted))


def compare_targeting_policies(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Churns prevented by as many members as the outreach list has, chosen in four ways."""
    return tg.compare_policies(*_scored_and_selected(spark, folder, model_path))


def score_outreach_list(spark: SparkSession, folder: str, model_path: str | None = None,
                        output_csv: str | None = None) -> DataFrame:
    """Scoring job: the trained model's outreach list cut at the knee, also written as CSV.

    The effects of the population and the size of the list are stored beside
    the CSV folder, in a folder of the same name with ``_report`` at its end.
    """
    weighted, selected = _scored_and_selected(spark, folder, model_path)
    csv = (output_csv or work_dir(spark, "outreach", unique=True)).rstrip("/")
    write_ranked_csv(selected, csv)
    write_report(spark, f"{csv}_report", {
        "cate_summary": me.effect_summary(weighted),
        "outreach_list": selected.agg(F.count(F.lit(1)).alias("members"))})
    return selected


def outreach_trial_groups(spark: SparkSession, folder: str, model_path: str | None = None,
                          output_csv: str | None = None) -> DataFrame:
    """The outreach list with a random tenth held out, to measure the next campaign without bias.

    Only members to be contacted are in the CSV.  Both groups are stored beside it, in a Parquet folder of the same name with
    ``_groups`` at its end, for the later comparison.
    """
    selected = _scored_and_selected(spark, folder, model_path)[1]
    csv = (output_csv or work_dir(spark, "outreach", unique=True)).rstrip("/")
    tg.hold_out(selected, DEFAULT_MODEL_PARAMS.seed).write.parquet(f"{csv}_groups")
    groups = spark.read.parquet(f"{csv}_groups")
    write_ranked_csv(groups.where(F.col("trial_group") == "contact").select(*tg.RANKED_COLUMNS), csv)
    return groups.select("member_id", "rank", "cate", "trial_group")


def explain_outreach_list(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """What app use, tenure, claims and web reading add to the effect of each member on the outreach list."""
    ensure_checkpoint_dir(spark)
    model_path = model_path or trained_model_path(spark, folder)
    model = load_saved_model(spark, model_path)
    population = load_population(spark, folder, False)
    matrix = fe.population_features(population).checkpoint(eager=True)
    weighted = sj.weighted_population(population, model, matrix=matrix).checkpoint(eager=True)
    selected = sj.outreach_selection(tg.rank_members(weighted)).select("member_id", "rank", "cate").checkpoint(eager=True)
    typical = ex.lower_medians(matrix, [c for names in ex.GROUPS.values() for c in names])
    listed = matrix.join(selected, "member_id", "left_semi")
    return selected.join(ex.explain_effects(listed, typical, model.effects), "member_id")


def train_churn_model(spark: SparkSession, folder: str,
                      params: ModelParams = DEFAULT_MODEL_PARAMS) -> DataFrame:
    """Training job: per labelled member split, label, outreach, fitted and counterfactual scores."""
    trained = _trained(spark, folder, params)
    scores = labelled_scores(trained)
    training_report(trained, scores)
    return scores.select(
        "member_id", "split", "churn", "outreach", "p_observed", "churn_prob_no_outreach",
        "churn_prob_with_outreach", "cate")


def end_to_end_outreach(spark: SparkSession, folder: str, output_csv: str | None = None,
                        params: ModelParams = DEFAULT_MODEL_PARAMS) -> DataFrame:
    """Train on the labelled population, then score the scoring population and cut the list."""
    return score_outreach_list(spark, folder, reported_model_path(spark, folder, params), output_csv)


#: Columns of a campaign report from the model's and from the list's report: (column, type, report, item).
_CAMPAIGN_MODEL = (
    ("labelled_members", "bigint", "class_balance", "members"), ("churn_rate", "double", "class_balance", "churn_rate"),
    ("pos_weight", "double", "class_balance", "pos_weight"), ("train_auc", "double", "auc", "train_auc"),
    ("validation_auc", "double", "auc", "validation_auc"), ("auc_gap", "double", "auc", "auc_gap"),
    *[(f"{label}_{item}", "double", "classification_report", f"{label}.{item}")
      for label in ("non_churn", "churn") for item in ("precision", "recall", "f1")],
    *[(f"labelled_{item}", "double", "cate_summary", item) for item in ("mean_cate", "median_cate", "share_positive")])
_CAMPAIGN_LIST = (
    ("scoring_members", "bigint", "cate_summary", "members"),
    *[(f"scoring_{item}", "double", "cate_summary", item) for item in ("mean_cate", "median_cate", "share_positive")],
    ("outreach_size", "bigint", "outreach_list", "members"))


def campaign_report(spark: SparkSession, folder: str, output_csv: str | None = None,
                    params: ModelParams = DEFAULT_MODEL_PARAMS) -> DataFrame:
    """Train, score and cut the list, and report the run in one row.

    The row joins the reports stored with the model and with the list.  It is kept with both: in the model's
    folder under ``campaigns``, and beside the CSV folder in one ending in ``_campaign``.
    """
    model_path = reported_model_path(spark, folder, params)
    csv = (output_csv or work_dir(spark, "outreach", unique=True)).rstrip("/")
    score_outreach_list(spark, folder, model_path, csv)
    values, fields = [], []
    for path, columns in ((f"{model_path}/{REPORT_DIR}", _CAMPAIGN_MODEL), (f"{csv}_report", _CAMPAIGN_LIST)):
        stored = {(r["report"], r["item"]): r["value"] for r in read_report(spark, path).collect()}
        for name, kind, report, item in columns:
            value = stored[report, item]
            values.append(int(value) if kind == "bigint" else value)
            fields.append(f"{name} {kind}")
    row = spark.createDataFrame([tuple(values)], ", ".join(fields)).coalesce(1)
    row.write.json(f"{csv}_campaign")
    row.write.mode("append").json(f"{model_path}/campaigns")
    return row


def churn_risk_deciles(spark: SparkSession, folder: str,
                       params: ModelParams = DEFAULT_MODEL_PARAMS) -> DataFrame:
    """Predicted and observed churn of validation members by tenth of predicted risk."""
    trained = _trained(spark, folder, params)
    weight = me.class_balance(trained.table).select("pos_weight").scalar()
    return me.risk_deciles(labelled_scores(trained).where(F.col("split") == "validation"), weight)


def tenure_band(days: str = "days_since_signup"):
    """Tenure band label: under 180 days, 180 to 364, 365 and over."""
    d = F.col(days)
    return (F.when(d < 180, F.lit("under_180")).when(d < 365, F.lit("180_to_364"))
            .otherwise(F.lit("365_and_over")))


def model_cate_by_tenure_band(spark: SparkSession, folder: str,
                              params: ModelParams = DEFAULT_MODEL_PARAMS) -> DataFrame:
    """Trained-model effect summary of labelled members per tenure band.

    Outreach is expected to help newer members most; a model that never
    splits on the treatment shows zero effects in every band.
    """
    scores = labelled_scores(_trained(spark, folder, params))
    return me.effect_summary(scores.withColumn("tenure_band", tenure_band()), group="tenure_band")


def qini_curve(spark: SparkSession, folder: str,
               params: ModelParams = DEFAULT_MODEL_PARAMS) -> DataFrame:
    """Churns prevented among validation members ranked by model effect, next to random targeting."""
    scores = labelled_scores(_trained(spark, folder, params))
    return me.qini_curve(scores.where(F.col("split") == "validation"))


def qini_intervals(spark: SparkSession, folder: str,
                   params: ModelParams = DEFAULT_MODEL_PARAMS) -> DataFrame:
    """How sure the gain of the model's ranking over random targeting is, by tenth of the validation members."""
    scores = labelled_scores(_trained(spark, folder, params))
    return me.qini_intervals(scores.where(F.col("split") == "validation"))


def calibrated_churn(spark: SparkSession, folder: str,
                     params: ModelParams = DEFAULT_MODEL_PARAMS) -> DataFrame:
    """Churn probabilities of both populations on the scale of the churn that validation members showed."""
    trained = _trained(spark, folder, params)
    labelled = labelled_scores(trained).select(
        F.lit("labelled").alias("population"), "member_id", "split", "churn", F.col("p_observed").alias("p"))
    scoring = score_with_model(spark, load_population(spark, folder, False), trained.model).select(
        F.lit("scoring").alias("population"), "member_id", F.lit(None).cast("string").alias("split"),
        F.lit(None).cast("int").alias("churn"), F.col("churn_prob_no_outreach").alias("p"))
    return calibrated(labelled.unionByName(scoring), labelled.where(F.col("split") == "validation"))


def model_feature_importance(spark: SparkSession, folder: str,
                             params: ModelParams = DEFAULT_MODEL_PARAMS) -> DataFrame:
    """Importance of each of the 40 model inputs in the fitted booster (sums to 1)."""
    model = load_saved_model(spark, trained_model_path(spark, folder, params))
    rows = [(i + 1, name, float(w)) for i, (name, w) in enumerate(zip(model.input_names, model.importances()))]
    return spark.createDataFrame(rows, "position int, name string, importance double")
