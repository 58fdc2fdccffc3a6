"""Streams over tables stored as part files, interrupted merges, time zones and saved models."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

import pyarrow.parquet as pq
import pytest
from conftest import assert_same_rows, rows_of_spark
from pyspark.sql import functions as F

from churnlift.config import DEFAULT_MODEL_PARAMS, DEFAULT_SETTINGS
from churnlift.operators.model import INPUT_NAMES_FILE, SLearner, fingerprint
from churnlift.plans import feature_jobs as fj
from churnlift.sources.outputs import BatchTable
from churnlift.sources.tables import MissingInputError
from churnlift.streaming import jobs as st

LOGS = ("app_usage", "claims", "web_visits")


@pytest.fixture(scope="module")
def part_files(sf_dir):
    """The smallest tables, each a folder of three part files."""
    source = os.path.join(os.path.dirname(sf_dir), "sf0.001")
    target = tempfile.mkdtemp(prefix="parts-")
    names = [*LOGS, "churn_labels", "test_members", *(f"test_{n}" for n in LOGS)]
    for name in names:
        table = pq.read_table(os.path.join(source, f"{name}.parquet"))
        os.makedirs(os.path.join(target, f"{name}.parquet"))
        third = table.num_rows // 3
        for i, piece in enumerate((table.slice(0, third), table.slice(third, third), table.slice(2 * third))):
            pq.write_table(piece, os.path.join(target, f"{name}.parquet", f"part-{i}.parquet"))
    return target


@pytest.mark.parametrize("stream, batch", [
    (st.stream_daily_sessions, fj.daily_sessions), (st.stream_app_features, fj.app_features),
    (st.stream_web_features, fj.web_features), (st.stream_claims_features, fj.claims_features),
    (st.stream_feature_upsert, fj.scoring_feature_matrix)])
def test_streams_read_every_part_file(spark, part_files, stream, batch):
    expected = batch(spark, part_files)
    assert expected.count() > 0
    assert_same_rows(rows_of_spark(stream(spark, part_files), expected.columns), rows_of_spark(expected))


def test_enrichment_and_validation_streams_read_every_part_file(spark, part_files):
    visits = spark.read.parquet(f"{part_files}/web_visits.parquet").count()
    assert st.stream_enrich_web_visits(spark, part_files).count() == visits
    assert st.stream_input_validation(spark, part_files).count() > 0


def test_a_missing_log_is_an_error(spark):
    with pytest.raises(MissingInputError):
        st.read_log_stream(spark, tempfile.mkdtemp(), "app_usage", st.APP_SCHEMA)


def test_a_batch_written_again_counts_once(spark):
    table = BatchTable(spark, tempfile.mkdtemp() + "/t", "k int, n long")
    rows = lambda *r: spark.createDataFrame(r, "k int, n long")
    assert table.last_batch() == -1 and table.read().count() == 0
    table.write(rows((1, 1), (2, 1)), 0)
    for _ in range(2):  # again after a stop, or as a replay
        table.write(rows((1, 5)), 1)
        assert sorted(r[:2] for r in table.read().collect()) == [(1, 1), (1, 5), (2, 1)]
    assert sorted(map(tuple, table.newest(["k"]).collect())) == [(1, 5), (2, 1)]
    assert list(map(tuple, table.newest().collect())) == [(1, 5)]


def test_tenure_does_not_depend_on_the_machines_time_zone():
    code = """
import datetime as dt
from churnlift.functions.columns import whole_days_before
from churnlift.session import build_session
spark = build_session(master="local[1]")
rows = spark.sql("select timestamp_ntz'2025-07-13 00:00:00' t union all select timestamp_ntz'2025-07-14 00:00:00'")
print("days", sorted(r[0] for r in rows.select(whole_days_before(rows.t, dt.datetime(2025, 7, 14))).collect()))
"""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, cwd=root,
                          env=os.environ | {"TZ": "Europe/Berlin"})
    assert "days [0, 1]" in done.stdout, done.stderr[-2000:]


def test_models_are_told_apart_by_settings_and_files(spark, part_files):
    import dataclasses
    tables = {"churn_labels": spark.read.parquet(f"{part_files}/churn_labels.parquet").select("member_id")}
    first = fingerprint(tables, DEFAULT_MODEL_PARAMS, DEFAULT_SETTINGS)
    assert first == fingerprint(tables, DEFAULT_MODEL_PARAMS, DEFAULT_SETTINGS)
    field = dataclasses.fields(DEFAULT_SETTINGS)[0].name
    assert first != fingerprint(tables, DEFAULT_MODEL_PARAMS, (DEFAULT_SETTINGS, field))
    other = {"churn_labels": spark.read.parquet(f"{part_files}/test_members.parquet").select("member_id")}
    assert first != fingerprint(other, DEFAULT_MODEL_PARAMS, DEFAULT_SETTINGS)


def test_a_damaged_model_is_an_error(spark):
    folder = tempfile.mkdtemp()
    path = f"{folder}/m"
    assert SLearner.find(spark, folder) is None
    spark.createDataFrame([("x",)], "value string").write.text(f"{path}/{INPUT_NAMES_FILE}")
    assert SLearner.find(spark, folder) == path
    with pytest.raises(Exception):
        SLearner.load(spark, path)
