"""Split, S-learner round trip, and streams that stop and restart."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from churnlift.config import MODEL_INPUTS, ModelParams
from churnlift.operators import features as fe
from churnlift.operators.model import MissingModelInputError, SLearner, stratified_split
from churnlift.sources.tables import load_population, read_table
from churnlift.streaming import jobs as st
from conftest import assert_same_rows, rows_of_spark


def test_split_quotas_and_determinism(spark, sf_dir):
    members = read_table(spark, sf_dir, "churn_labels")
    split = stratified_split(members).cache()
    n = members.count()
    n1 = members.where("churn = 1").count()
    validation = math.ceil(0.2 * n)
    train = n - validation
    counts = {(r.churn, r.split): r["count"] for r in split.groupBy("churn", "split").count().collect()}
    t1, t0 = counts[(1, "train")], counts[(0, "train")]
    assert t1 + t0 == train and split.count() == n
    assert t1 in (math.floor(train * n1 / n), math.floor(train * n1 / n) + 1)
    again = stratified_split(members.repartition(5).orderBy(F.rand(3)))
    assert split.exceptAll(again).count() == 0


@pytest.fixture(scope="module")
def small_model(spark, sf_dir):
    pop = load_population(spark, sf_dir, True)
    table = fe.population_training_table(pop).cache()
    # A short fit keeps the test quick; the round trip does not depend on size.
    return SLearner.fit(table, 3.0, ModelParams(max_iter=5)), table


def test_model_round_trip_scores_the_same(spark, small_model):
    model, table = small_model
    path = tempfile.mkdtemp(prefix="model-") + "/m"
    model.save(spark, path)
    loaded = SLearner.load(spark, path)
    assert loaded.input_names == MODEL_INPUTS
    a = model.effects(table).select("member_id", "cate")
    b = loaded.effects(table).select("member_id", "cate")
    assert_same_rows(rows_of_spark(a), rows_of_spark(b))
    lines = [r.value for r in spark.read.text(f"{path}/input_names").collect()]
    assert lines == list(MODEL_INPUTS)


def test_model_probabilities_are_bounded(small_model):
    model, table = small_model
    effects = model.effects(table)
    bad = effects.where((F.col("churn_prob_no_outreach") < 0) | (F.col("churn_prob_no_outreach") > 1)
                        | (F.col("churn_prob_with_outreach") < 0)
                        | (F.col("churn_prob_with_outreach") > 1))
    assert bad.count() == 0
    assert effects.where(F.abs(F.col("cate") - (F.col("churn_prob_no_outreach")
                                               - F.col("churn_prob_with_outreach"))) > 1e-12
                         ).count() == 0


def test_missing_model_input_is_an_error(small_model):
    model, table = small_model
    with pytest.raises(MissingModelInputError):
        model.effects(table.drop("total_sessions"))


def _pieces(source_dir: str, name: str, parts: int):
    """The stored rows of one table cut into ``parts`` consecutive Arrow tables."""
    import pyarrow.parquet as pq
    table = pq.read_table(os.path.join(source_dir, f"{name}.parquet"))
    total = table.num_rows
    return [table.slice(total * p // parts, total * (p + 1) // parts - total * p // parts)
            for p in range(parts)]


def _arrive(landing: str, name: str, pieces, start: int) -> None:
    import pyarrow.parquet as pq
    for i, piece in enumerate(pieces, start=start):
        pq.write_table(piece, os.path.join(landing, f"{name}-{i:03d}.parquet"))


def test_daily_sessions_stream_restarts_without_loss_or_double_count(spark, sf_dir):
    pieces = _pieces(sf_dir, "app_usage", 4)
    landing = tempfile.mkdtemp(prefix="landing-")
    state = tempfile.mkdtemp(prefix="state-") + "/s"

    def run():
        tables = st.PartialTables(spark, state)
        stream = st.read_log_stream(spark, landing, "app_usage", st.APP_SCHEMA,
                                    glob="app_usage-*.parquet")
        st._run(stream, tables.merge_app, f"{state}/_checkpoint")
        return tables

    _arrive(landing, "app_usage", pieces[:2], 0)
    run()
    run()  # a restart with no new files changes nothing
    _arrive(landing, "app_usage", pieces[2:], 2)
    tables = run()
    streamed = tables._app_partials().select("member_id", "day",
                                             F.col("sessions").cast("bigint"))
    batch = fe.daily_sessions(read_table(spark, sf_dir, "app_usage"))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_web_features_stream_over_several_batches_equals_batch_job(spark, sf_dir):
    landing = tempfile.mkdtemp(prefix="landing-")
    _arrive(landing, "web_visits", _pieces(sf_dir, "web_visits", 3), 0)
    state = tempfile.mkdtemp(prefix="state-") + "/s"
    tables = st.PartialTables(spark, state)
    stream = st.read_log_stream(spark, landing, "web_visits", st.WEB_SCHEMA,
                                glob="web_visits-*.parquet")
    st._run(stream, tables.merge_web, f"{state}/_checkpoint")
    streamed = tables.web_features()
    batch = fe.web_features(read_table(spark, sf_dir, "web_visits"))
    assert_same_rows(rows_of_spark(streamed), rows_of_spark(batch, streamed.columns))


def test_streamed_outreach_list_equals_batch_list(spark, sf_dir, small_model):
    from churnlift.plans import model_jobs as mj
    model, _ = small_model
    path = tempfile.mkdtemp(prefix="model-") + "/m"
    model.save(spark, path)
    batch = mj.score_outreach_list(spark, sf_dir, model_path=path)
    streamed = st.stream_score_outreach(spark, sf_dir, tempfile.mkdtemp(prefix="state-") + "/s",
                                        model_path=path)
    assert streamed.columns == batch.columns
    assert_same_rows(rows_of_spark(streamed), rows_of_spark(batch))
    ranks = sorted(r.rank for r in batch.collect())
    assert ranks == list(range(1, len(ranks) + 1))
    resumed = mj.resume_scoring_from_saved_model(spark, sf_dir, model_path=path)
    assert resumed.count() == read_table(spark, sf_dir, "test_members").count()
