"""Feature, input-check and storage jobs over a data folder.

Each job takes a Spark session and the folder holding the input tables.
Jobs that store results take the destination as an argument (default: a
folder under the shared ``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlift.config import FEATURE_COLUMNS
from churnlift.operators import features as fe
from churnlift.operators import metrics as me
from churnlift.operators import quality as qa
from churnlift.operators.scoring import RuleScorer
from churnlift.session import work_dir
from churnlift.sources.outputs import BatchTable, read_ranked_csv, write_ranked_csv
from churnlift.sources.tables import (ALL_TABLES, SCORING_TABLES, TRAINING_TABLES,
                                      load_files_report, load_population, read_table)


def _labelled(spark: SparkSession, folder: str):
    return load_population(spark, folder, True)


def _scoring(spark: SparkSession, folder: str):
    return load_population(spark, folder, False)


# --------------------------------------------------------------------------
# Loading and checking inputs
# --------------------------------------------------------------------------

def load_training_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the four training inputs by column name and count their rows."""
    return load_files_report(spark, folder, TRAINING_TABLES)


def load_scoring_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the four scoring inputs by column name and count their rows."""
    return load_files_report(spark, folder, SCORING_TABLES)


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, columns, nulls per column and repeated rows of all eight inputs."""
    return qa.data_quality_report({n: read_table(spark, folder, n, extras=True) for n in ALL_TABLES})


LOGS = (("app_usage", True), ("claims", False), ("web_visits", True))


def input_validation(spark: SparkSession, folder: str, quarantine: str | None = None
                     ) -> DataFrame:
    """Rows per table and reason that feature jobs set aside or must reject.

    Null-member and null-time log rows are written with their table and
    reason to ``quarantine``, which must not exist yet (default: a new folder
    under the shared folder).
    """
    quarantine = quarantine or work_dir(spark, "quarantine", unique=True)
    parts, held = [], []
    for prefix, member_table in (("", "churn_labels"), ("test_", "test_members")):
        members = read_table(spark, folder, member_table)
        parts.append(qa.validate_members(member_table, members))
        for log_name, has_time in LOGS:
            name = prefix + log_name
            log = read_table(spark, folder, name)
            parts.append(qa.validate_log(name, log, members, has_time))
            held.append(qa.quarantine_rows(name, log, has_time))
    qa.union_all(held).write.partitionBy("table").parquet(quarantine)
    return qa.union_all(parts)


def population_overlap_check(spark: SparkSession, folder: str) -> DataFrame:
    """Member keys of one population found in the other population's tables."""
    lab, sco = _labelled(spark, folder), _scoring(spark, folder)
    return qa.population_overlap(
        "labelled_in_scoring", lab.members,
        [sco.members, sco.app_usage, sco.claims, sco.web_visits]).unionByName(
        qa.population_overlap(
            "scoring_in_labelled", sco.members,
            [lab.members, lab.app_usage, lab.claims, lab.web_visits]))


def churn_by_outreach(spark: SparkSession, folder: str) -> DataFrame:
    """Observed churn rate with and without outreach (not an effect estimate)."""
    members = read_table(spark, folder, "churn_labels")
    return me.rate_by(members, "outreach").select(
        F.col("outreach").cast("int"), "members", "churners", "churn_rate")


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Churn rate and positive-class weight of all labelled members."""
    return me.class_balance(read_table(spark, folder, "churn_labels"))


# --------------------------------------------------------------------------
# Features
# --------------------------------------------------------------------------

def daily_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """App sessions per member and calendar day of the training app log."""
    return fe.daily_sessions(read_table(spark, folder, "app_usage"))


def observation_window(spark: SparkSession, folder: str) -> DataFrame:
    """First day, last day and span of each of the four activity logs."""
    logs = {name: (read_table(spark, folder, name), "app" if "app" in name else "web")
            for name in ("app_usage", "web_visits", "test_app_usage", "test_web_visits")}
    return fe.observation_windows(logs)


def app_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per-member app volume, frequency, recency, last-week activity and trend."""
    return fe.app_features(read_table(spark, folder, "app_usage"))


def member_features(spark: SparkSession, folder: str) -> DataFrame:
    """Tenure at the cut-off and the new and mature flags of each labelled member."""
    return fe.member_features(read_table(spark, folder, "churn_labels"))


def member_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Churn label and recorded outreach of each labelled member."""
    return fe.member_labels(read_table(spark, folder, "churn_labels"))


def url_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Domain and first path segment of each training web visit."""
    return fe.url_parts(read_table(spark, folder, "web_visits"))


def domain_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Own-domain and health-content flags of each training web visit."""
    return fe.domain_flags(read_table(spark, folder, "web_visits"))


def content_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Diabetes, hypertension and nutrition flags of each training web visit."""
    return fe.content_topics(read_table(spark, folder, "web_visits"))


def claims_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per-member claim counts, priority condition flags and diagnosis recency."""
    return fe.claims_features(read_table(spark, folder, "claims"))


def web_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per-member web volume, content shares, topic counts, recency and trend."""
    return fe.web_features(read_table(spark, folder, "web_visits"))


def priority_condition_count(spark: SparkSession, folder: str) -> DataFrame:
    """Plain and all-or-nothing counts of priority conditions per claimant."""
    return fe.priority_condition_count(read_table(spark, folder, "claims"))


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The 39 features of every labelled member."""
    return fe.population_features(_labelled(spark, folder))


def scoring_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The 39 features of every member to be scored, from the scoring logs alone."""
    return fe.population_features(_scoring(spark, folder))


def feature_matrix_true_count(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled features with the plain count of priority conditions."""
    return fe.population_features(_labelled(spark, folder), all_or_nothing=False)


def interaction_features(spark: SparkSession, folder: str) -> DataFrame:
    """The eight cross-source features of each labelled member."""
    return fe.interaction_features(fe.population_features(_labelled(spark, folder)))


def training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Model rows of the labelled population: 39 features, outreach and churn."""
    return fe.population_training_table(_labelled(spark, folder))


def feature_population_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of every feature in the labelled and the scoring population."""
    return qa.population_shift(fe.population_features(_labelled(spark, folder)),
                               fe.population_features(_scoring(spark, folder)))


def outreach_balance(spark: SparkSession, folder: str) -> DataFrame:
    """How contacted and other labelled members differed beforehand, feature by feature."""
    return qa.outreach_balance(fe.population_training_table(_labelled(spark, folder)))


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact extremes and sketch quartiles of every labelled feature."""
    return qa.feature_quantiles(fe.population_features(_labelled(spark, folder)))


# --------------------------------------------------------------------------
# Stored tables
# --------------------------------------------------------------------------

def write_feature_tables(spark: SparkSession, folder: str, destination: str | None = None
                         ) -> DataFrame:
    """Store both populations' feature matrices in one table split by population.

    A re-run takes the place of the rows stored before.  Returns the stored table read back.
    """
    destination = destination or work_dir(spark, "population_features")
    rows = None
    for name, people in (("labelled", _labelled(spark, folder)), ("scoring", _scoring(spark, folder))):
        part = fe.population_features(people).select(F.lit(name).alias("population"), "member_id", *FEATURE_COLUMNS)
        rows = part if rows is None else rows.unionByName(part)
    # Only the partitions of these populations are written anew.
    (rows.write.partitionBy("population").option("partitionOverwriteMode", "dynamic").mode("overwrite")
     .parquet(destination))
    return spark.read.parquet(destination).select("population", "member_id", *FEATURE_COLUMNS)


def upsert_member_scores(spark: SparkSession, folder: str, destination: str | None = None
                         ) -> DataFrame:
    """Merge rule-scored effects of every scoring member into a score table.

    Each run adds a batch, and the newest row of a member counts.
    """
    destination = destination or work_dir(spark, "member_scores", unique=True)
    effects = RuleScorer().effects(fe.population_features(_scoring(spark, folder))).select(
        "member_id", "churn_prob_no_outreach", "churn_prob_with_outreach", "cate",
        "cate_percentage_points")
    table = BatchTable(spark, destination, effects.schema)
    table.write(effects, table.last_batch() + 1)
    return table.newest(["member_id"])


def write_outreach_csv(spark: SparkSession, folder: str, destination: str | None = None
                       ) -> DataFrame:
    """Write the rule-scored list, cut at the knee, as CSV in rank order; read it back."""
    from churnlift.plans import scoring_jobs as sj
    from churnlift.operators.targeting import RANKED_COLUMNS
    destination = destination or work_dir(spark, "outreach_csv", unique=True)
    selected = sj.select_top_n(spark, folder)
    write_ranked_csv(selected, destination)
    schema = selected.select(*RANKED_COLUMNS).schema
    return read_ranked_csv(spark, destination, schema)
