"""Input checks, profiles, stored tables and the CSV list."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from churnlift.operators import quality as qa
from churnlift.plans import feature_jobs as fj
from churnlift.plans import feature_jobs_sql as fq
from churnlift.sources.outputs import BatchTable, read_ranked_csv, write_ranked_csv
from churnlift.sources.tables import MissingInputError, read_table
from conftest import compare_with_sql, duck, scale_dir

QUALITY_JOBS = [
    ("load_training_files", fj.load_training_files, fq.LOAD_TRAINING_FILES_SQL),
    ("load_scoring_files", fj.load_scoring_files, fq.LOAD_SCORING_FILES_SQL),
    ("data_quality_report", fj.data_quality_report, fq.DATA_QUALITY_REPORT_SQL),
    ("input_validation", fj.input_validation, fq.INPUT_VALIDATION_SQL),
    ("population_overlap_check", fj.population_overlap_check, fq.POPULATION_OVERLAP_CHECK_SQL),
    ("churn_by_outreach", fj.churn_by_outreach, fq.CHURN_BY_OUTREACH_SQL),
    ("class_balance", fj.class_balance, fq.CLASS_BALANCE_SQL),
    ("feature_population_shift", fj.feature_population_shift, fq.FEATURE_POPULATION_SHIFT_SQL),
    ("write_feature_tables", fj.write_feature_tables, fq.WRITE_FEATURE_TABLES_SQL),
    ("upsert_member_scores", fj.upsert_member_scores, fq.UPSERT_MEMBER_SCORES_SQL),
    ("write_outreach_csv", fj.write_outreach_csv, fq.WRITE_OUTREACH_CSV_SQL),
]


@pytest.mark.parametrize("name,job,sql", QUALITY_JOBS, ids=[j[0] for j in QUALITY_JOBS])
def test_job_matches_reference_sql(spark, sf_dir, duck_sf, name, job, sql):
    compare_with_sql(job(spark, sf_dir), duck_sf, sql)


@pytest.mark.parametrize("name,job,sql", [QUALITY_JOBS[2], QUALITY_JOBS[3]],
                         ids=["data_quality_report", "input_validation"])
def test_checks_on_tables_with_nulls_and_repeats(spark, name, job, sql):
    odd = scale_dir("odd")
    compare_with_sql(job(spark, odd), duck(odd), sql)


def test_repeated_rows_example(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "a")], "a long, b string")
    rows = qa.table_quality("t", df).collect()
    assert {r.repeated_rows for r in rows} == {1}
    assert {r.column: r.nulls for r in rows} == {"a": 0, "b": 2}


def test_quarantine_holds_null_member_and_time_rows(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="quarantine-")
    counts = fj.input_validation(spark, sf_dir, quarantine=out + "/q")
    held = spark.read.parquet(out + "/q").groupBy("table", "reason").count()
    expected = counts.where(F.col("reason").isin("null_member", "null_time")) \
        .where(~F.col("table").isin("churn_labels", "test_members"))
    assert sorted(map(tuple, held.collect())) == sorted(map(tuple, expected.collect()))


def test_missing_table_is_an_error(spark):
    with pytest.raises(MissingInputError):
        read_table(spark, tempfile.mkdtemp(prefix="empty-"), "app_usage")


def test_quantiles_are_ordered_values_of_the_column(spark, sf_dir):
    rows = fj.approx_feature_quantiles(spark, sf_dir).collect()
    assert len(rows) == 39
    matrix = fj.feature_matrix(spark, sf_dir)
    for r in rows:
        assert r.min_value <= r.q25 <= r.q50 <= r.q75 <= r.max_value
    sample = rows[0]
    values = {float(v[0]) for v in matrix.select(sample.feature).collect()}
    assert {sample.q25, sample.q50, sample.q75} <= values


def test_csv_has_one_header_and_rank_order(spark):
    df = spark.createDataFrame([(i, float(i) / 3, None if i % 4 else "x") for i in range(1, 40)],
                               "rank long, value double, note string").repartition(5)
    path = tempfile.mkdtemp(prefix="csv-") + "/list"
    write_ranked_csv(df, path)
    lines = spark.sparkContext.wholeTextFiles(path).sortByKey().values().collect()
    text = "".join(lines).splitlines()
    assert text[0] == "rank,value,note" and sum(1 for t in text if t.startswith("rank")) == 1
    back = read_ranked_csv(spark, path, df.schema)
    assert [r.rank for r in back.collect()] == list(range(1, 40))
    assert sorted(back.collect()) == sorted(df.collect())


def test_newest_rows_replace_older_ones(spark):
    table = BatchTable(spark, tempfile.mkdtemp(prefix="keyed-") + "/t", "k long, v string")
    table.write(spark.createDataFrame([(1, "a"), (2, "b"), (None, "x")], "k long, v string"), 0)
    update = spark.createDataFrame([(2, "c"), (3, None)], "k long, v string")
    for batch in (1, 1, 2):
        table.write(update, batch)
        found = {tuple(r) for r in table.newest(["k"]).collect()}
        assert found == {(1, "a"), (2, "c"), (3, None), (None, "x")}


def test_csv_inputs_bind_by_name_like_parquet(spark, sf_dir):
    folder = tempfile.mkdtemp(prefix="csv-inputs-")
    for name in ("churn_labels", "claims"):
        table = read_table(spark, sf_dir, name)
        # Reversed column order: binding must go by header name, not position.
        table.select(*reversed(table.columns)).write.option("header", True) \
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS") \
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False) \
            .csv(f"{folder}/{name}.csv")
        back = read_table(spark, folder, name, fmt="csv")
        assert back.schema == table.schema
        assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0


def test_feature_tables_rerun_replaces_rows(spark):
    small = scale_dir("sf0.001")
    destination = tempfile.mkdtemp(prefix="features-") + "/t"
    first = fj.write_feature_tables(spark, small, destination).count()
    again = fj.write_feature_tables(spark, small, destination)
    assert again.count() == first
    assert again.groupBy("population", "member_id").count().where("count > 1").count() == 0
