"""Structured Streaming versions of the feature, check and scoring jobs.

Logs are read as file streams in arrival (stored) order.  Each micro-batch is
reduced to the same additive partials the batch jobs use (sessions per member
and day, visit and flag counts per member and day, claim rows and dates per
member and code) and written with ``foreachBatch`` to the partition of its batch.  A batch
replayed after a failure overwrites that partition, so no row is lost or counted twice; the stream's own
checkpoint tracks which files were read.  Late rows need no watermark: a partial for an old day simply counts too.

Derived features depend on each log's window (its first and last day), which
moves as rows arrive.  They are built from the partials once a run, when all waiting files are read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlift.config import DEFAULT_SETTINGS, FEATURE_COLUMNS, Settings
from churnlift.operators import features as fe
from churnlift.operators import history as hi
from churnlift.operators import quality as qa
from churnlift.operators import targeting as tg
from churnlift.session import ensure_checkpoint_dir, work_dir
from churnlift.sources.outputs import BatchTable
from churnlift.sources.tables import (APP_SCHEMA, CLAIMS_SCHEMA, WEB_SCHEMA, bind_columns,
                                      read_table, struct_of)

#: Partials: columns of the key, and how the others of equal keys add up.
APP_PARTIALS = "member_id long, day date, sessions long"
WEB_PARTIALS = ("member_id long, day date, rows long, health long, own long, diabetes long, hypertension long, "
                "nutrition long")
CLAIMS_PARTIALS = "member_id long, icd_code string, rows long, first_date timestamp_ntz, last_date timestamp_ntz"
SPAN_PARTIALS = "member_id long, day date, first_session timestamp_ntz, last_session timestamp_ntz"
COMBINE = {"first_date": F.min, "last_date": F.max, "first_session": F.min, "last_session": F.max}


def read_log_stream(spark: SparkSession, folder: str, name: str, columns: dict,
                    bytes_per_batch: int = 1 << 30, glob: str | None = None) -> DataFrame:
    """Stream the files of table ``name`` under ``folder`` in arrival order.

    The table is ``{name}.parquet``, a file or a folder of part files; a missing
    one is an error.  With ``glob``, the table's files are those in ``folder``
    that match it, and there may be none yet.
    """
    reader = (spark.readStream.schema(struct_of(columns))
              .option("maxBytesPerTrigger", bytes_per_batch))
    if glob:
        return bind_columns(reader.option("pathGlobFilter", glob).parquet(folder), columns, name)
    read_table(spark, folder, name, "parquet", columns)
    # A stream takes a single file only by a pattern; this one matches nothing else.
    return bind_columns(reader.parquet(f"{folder}/{name}.parque[t]"), columns, name)


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process every available file, then stop; progress lives in ``checkpoint``."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _combined(table: BatchTable) -> DataFrame:
    """One row per key (the first two columns) over all batches; null keys form a group of their own."""
    keys, values = table.schema.names[:2], table.schema.names[2:]
    return table.read().groupBy(*keys).agg(*[COMBINE.get(c, F.sum)(c).alias(c) for c in values])


class PartialTables:
    """The partial tables of one population, under one state folder."""

    def __init__(self, spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS):
        self.settings = settings
        self.app = BatchTable(spark, f"{root}/app_daily", APP_PARTIALS)
        self.web = BatchTable(spark, f"{root}/web_daily", WEB_PARTIALS)
        self.claims = BatchTable(spark, f"{root}/claims_codes", CLAIMS_PARTIALS)

    def batches(self) -> int:
        """How many batches the tables hold; it numbers what is derived from them."""
        return sum(t.last_batch() + 1 for t in (self.app, self.web, self.claims))

    # one micro-batch -------------------------------------------------------------
    def merge_app(self, batch: DataFrame, batch_id: int) -> None:
        self.app.write(fe.daily_sessions(batch), batch_id)

    def merge_web(self, batch: DataFrame, batch_id: int) -> None:
        self.web.write(fe.web_partials(batch, self.settings), batch_id)

    def merge_claims(self, batch: DataFrame, batch_id: int) -> None:
        self.claims.write(fe.claims_partials(batch), batch_id)

    # features from the partials ------------------------------------------------
    def _app_partials(self) -> DataFrame:
        return _combined(self.app)

    def app_features(self) -> DataFrame:
        daily = self._app_partials()
        return fe.app_features_from_daily(daily, fe.web_window_from_partials(daily))

    def web_features(self) -> DataFrame:
        partials = _combined(self.web)
        return fe.web_features_from_partials(partials, fe.web_window_from_partials(partials))

    def claims_features(self) -> DataFrame:
        return fe.claims_features_from_partials(_combined(self.claims), self.settings)

    def feature_matrix(self, members: DataFrame) -> DataFrame:
        return fe.assemble_features(qa.assert_unique_members(members), self.app_features(),
                                    self.claims_features(), self.web_features(), self.settings)


def _state_root(spark: SparkSession, job: str, state_dir: str | None) -> str:
    return state_dir or work_dir(spark, "streams", job, unique=True)


# --------------------------------------------------------------------------
# Training-log streams
# --------------------------------------------------------------------------

def stream_daily_sessions(spark: SparkSession, folder: str, state_dir: str | None = None
                          ) -> DataFrame:
    """Daily sessions per member kept in a table as the app log streams in."""
    root = _state_root(spark, "daily_sessions", state_dir)
    tables = PartialTables(spark, root)
    _run(read_log_stream(spark, folder, "app_usage", APP_SCHEMA), tables.merge_app,
         f"{root}/_checkpoint_app")
    return tables._app_partials().select("member_id", "day",
                                         F.col("sessions").cast("bigint").alias("sessions"))


def _stored(spark: SparkSession, path: str, rows: DataFrame, batches: int) -> BatchTable:
    """Write derived rows as the batch that so many read batches gave; a run without new files changes nothing."""
    table = BatchTable(spark, path, rows.schema)
    table.write(rows, batches)
    return table


def stream_app_features(spark: SparkSession, folder: str, state_dir: str | None = None
                        ) -> DataFrame:
    """Per-member app features kept current as the app log streams in."""
    root = _state_root(spark, "app_features", state_dir)
    tables = PartialTables(spark, root)
    _run(read_log_stream(spark, folder, "app_usage", APP_SCHEMA), tables.merge_app, f"{root}/_checkpoint_app")
    return _stored(spark, f"{root}/app_features", tables.app_features(), tables.batches()).newest()


def stream_web_features(spark: SparkSession, folder: str, state_dir: str | None = None
                        ) -> DataFrame:
    """Per-member web features kept current as the web log streams in."""
    root = _state_root(spark, "web_features", state_dir)
    tables = PartialTables(spark, root)
    _run(read_log_stream(spark, folder, "web_visits", WEB_SCHEMA), tables.merge_web, f"{root}/_checkpoint_web")
    return _stored(spark, f"{root}/web_features", tables.web_features(), tables.batches()).newest()


def stream_claims_features(spark: SparkSession, folder: str, state_dir: str | None = None
                           ) -> DataFrame:
    """Per-member claims features kept current as claim lines stream in, in filing order."""
    root = _state_root(spark, "claims_features", state_dir)
    tables = PartialTables(spark, root)
    _run(read_log_stream(spark, folder, "claims", CLAIMS_SCHEMA), tables.merge_claims, f"{root}/_checkpoint_claims")
    return _stored(spark, f"{root}/claims_features", tables.claims_features(), tables.batches()).newest()


def stream_enrich_web_visits(spark: SparkSession, folder: str, state_dir: str | None = None
                             ) -> DataFrame:
    """Append each web visit with URL parts, domain flags and topic flags.

    A stateless stream into a parquet file sink: the sink's own log commits
    each batch once, so a restart neither loses nor duplicates output rows.
    """
    root = _state_root(spark, "enrich_web_visits", state_dir)
    enriched = fe.enrich_web_visits(read_log_stream(spark, folder, "web_visits", WEB_SCHEMA))
    query = (enriched.writeStream.format("parquet")
             .option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True).start(f"{root}/enriched"))
    query.awaitTermination()
    return spark.read.schema(enriched.schema).parquet(f"{root}/enriched")


# --------------------------------------------------------------------------
# Scoring-log streams
# --------------------------------------------------------------------------

SCORING_LOGS = (("test_app_usage", APP_SCHEMA, True), ("test_claims", CLAIMS_SCHEMA, False),
                ("test_web_visits", WEB_SCHEMA, True))


def stream_input_validation(spark: SparkSession, folder: str, state_dir: str | None = None
                            ) -> DataFrame:
    """Set aside bad rows of the three scoring logs as they stream in, and count them.

    Rows with a null member, a null time or a member absent from the member
    table go to a quarantine table with their reason; the rest go on to a
    clean table.  A replayed batch takes the place of its first attempt in both.
    """
    root = _state_root(spark, "input_validation", state_dir)
    ensure_checkpoint_dir(spark)
    members = read_table(spark, folder, "test_members")
    # The member keys are fixed for the run: compute them once, not per batch.
    known = members.select("member_id").where(F.col("member_id").isNotNull()).distinct().checkpoint(eager=True)
    counts = []
    for name, columns, has_time in SCORING_LOGS:
        schema = struct_of(columns)
        quarantine = BatchTable(spark, f"{root}/quarantine/{name}", T.StructType([*schema, T.StructField("reason", T.StringType())]))
        clean = BatchTable(spark, f"{root}/clean/{name}", schema)

        def handle(batch: DataFrame, batch_id: int, has_time=has_time, quarantine=quarantine, clean=clean) -> None:
            reason = qa.log_reasons(batch, has_time)
            # Keys are looked up once each, so a member with very many rows is one row in the search.
            unknown = (batch.select("member_id").where(F.col("member_id").isNotNull()).distinct()
                       .join(known, "member_id", "left_anti").withColumn("_unknown", F.lit(True)))
            tagged = batch.join(unknown, "member_id", "left").select(
                *batch.columns, F.coalesce(reason, F.when(F.col("_unknown"), F.lit("unknown_member"))).alias("reason"))
            tagged = tagged.persist()
            quarantine.write(tagged.where(F.col("reason").isNotNull()), batch_id)
            clean.write(tagged.where(F.col("reason").isNull()), batch_id)
            tagged.unpersist()

        _run(read_log_stream(spark, folder, name, columns), handle, f"{root}/_checkpoint_{name}")
        counts.append(quarantine.read().groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table"), "reason", "rows"))
    return qa.union_all(counts)


def _standing(changes: BatchTable) -> DataFrame:
    """Alerts that were raised and not withdrawn since."""
    return (changes.read().groupBy("member_id", "silent_since", "alert_at").agg(F.max_by("raised", changes.BATCH).alias("raised"))
            .where("raised").drop("raised"))


def stream_silence_alerts(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Alerts for members to be scored who have not opened the app for seven days, kept as the app log streams in.

    Each run appends what has changed to the table ``alerts``: new alerts, and alerts withdrawn because a late session
    disproves them.  A run that was stopped before that finds the same changes again, and one that
    was stopped after it finds none.  Rows count however late they come.
    """
    root = _state_root(spark, "silence_alerts", state_dir)
    ensure_checkpoint_dir(spark)
    spans = BatchTable(spark, f"{root}/app_spans", SPAN_PARTIALS)
    _run(read_log_stream(spark, folder, "test_app_usage", APP_SCHEMA),
         lambda batch, batch_id: spans.write(hi.daily_spans(batch), batch_id), f"{root}/_checkpoint_app")
    changes = BatchTable(spark, f"{root}/alerts",
                         "member_id long, silent_since timestamp_ntz, alert_at timestamp_ntz, raised boolean")
    due = (hi.silence_alerts(_combined(spans))
           .join(read_table(spark, folder, "test_members").select("member_id"), "member_id", "left_semi").checkpoint(eager=True))
    known, keys = _standing(changes), due.columns
    changed = (due.join(known, keys, "left_anti").withColumn("raised", F.lit(True))
               .unionByName(known.join(due, keys, "left_anti").withColumn("raised", F.lit(False))))
    changes.write(changed.checkpoint(eager=True), changes.last_batch() + 1)
    return _standing(changes)


def _stream_scoring_partials(spark: SparkSession, folder: str, root: str) -> PartialTables:
    """Read all waiting files of the three scoring logs into partial tables."""
    tables = PartialTables(spark, root)
    merges = {"test_app_usage": tables.merge_app, "test_claims": tables.merge_claims,
              "test_web_visits": tables.merge_web}
    for name, columns, _ in SCORING_LOGS:
        _run(read_log_stream(spark, folder, name, columns), merges[name], f"{root}/_checkpoint_{name}")
    return tables


def stream_feature_upsert(spark: SparkSession, folder: str, state_dir: str | None = None
                          ) -> DataFrame:
    """Keep a feature table of the scoring population current as its logs stream in.

    The newest row of each member counts.
    """
    root = _state_root(spark, "feature_upsert", state_dir)
    members = read_table(spark, folder, "test_members")
    tables = _stream_scoring_partials(spark, folder, root)
    matrix = tables.feature_matrix(members).select("member_id", *FEATURE_COLUMNS)
    return (_stored(spark, f"{root}/features", matrix, tables.batches()).newest(["member_id"])
            .join(members.select("member_id"), "member_id", "left_semi"))


def stream_score_outreach(spark: SparkSession, folder: str, state_dir: str | None = None,
                          model_path: str | None = None) -> DataFrame:
    """Keep the outreach list current with a saved model as the scoring logs stream in.

    The list is built anew (windows, tenure normalisation and the knee all depend on every row) and
    takes the place of the previous one.
    """
    from churnlift.plans import model_jobs as mj
    from churnlift.plans import scoring_jobs as sj

    root = _state_root(spark, "score_outreach", state_dir)
    if model_path is None:
        model_path = mj.trained_model_path(spark, folder)
    model = mj.load_saved_model(spark, model_path)
    members = read_table(spark, folder, "test_members")
    largest = tg.max_tenure(fe.member_features(members))
    tables = _stream_scoring_partials(spark, folder, root)
    effects = model.effects(tables.feature_matrix(members), carry=tg.CONTEXT_COLUMNS)
    weighted = tg.weighted_uplift(tg.priority_score(effects, largest), digits=None)
    selected = sj.outreach_selection(tg.rank_members(weighted)).select(*tg.RANKED_COLUMNS)
    return _stored(spark, f"{root}/outreach_list", selected, tables.batches()).newest()


def stream_model_cate(spark: SparkSession, folder: str, state_dir: str | None = None,
                      model_path: str | None = None) -> DataFrame:
    """Keep a table of trained-model effects current as the scoring logs stream in.

    New rows can move the window of a log and with it the features of every member,
    so all effects are computed again; the newest row of each member counts.
    """
    from churnlift.plans import model_jobs as mj

    root = _state_root(spark, "model_cate", state_dir)
    if model_path is None:
        model_path = mj.trained_model_path(spark, folder)
    model = mj.load_saved_model(spark, model_path)
    members = read_table(spark, folder, "test_members")
    tables = _stream_scoring_partials(spark, folder, root)
    effects = model.effects(tables.feature_matrix(members))
    return (_stored(spark, f"{root}/scores", effects, tables.batches()).newest(["member_id"])
            .join(members.select("member_id"), "member_id", "left_semi"))
