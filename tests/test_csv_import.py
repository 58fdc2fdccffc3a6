"""CSV files become typed tables without a changed, lost or guessed value."""

from __future__ import annotations

import csv
import os
import tempfile

import pytest

from churnlift.sources.csv_import import import_csv_tables
from churnlift.sources.tables import ALL_TABLES, TABLE_SCHEMAS, MissingInputError

# Made-up rows with whatever CSV files make difficult.
TITLES = ['a "quoted", title', "two\nlines", " blanks ", "NA", "back\\slash \\\"", "", "null"]


def write_files(change=lambda name, header, rows: None) -> str:
    folder = tempfile.mkdtemp(prefix="csv-")
    for name in ALL_TABLES:
        part = f"{folder}/{'test' if name.startswith('test_') else 'train'}"
        os.makedirs(part, exist_ok=True)
        header, rows = list(reversed(TABLE_SCHEMAS[name])), []
        for i, title in enumerate(TITLES):
            values = {"member_id": i, "churn": 1, "outreach": 0, "title": title, "icd_code": " I10"}
            rows.append([values.get(c, "" if i else "2025-07-01 10:11:12.000345") for c in header])
        change(name, header, rows)
        with open(f"{part}/{name}.csv", "w", newline="", encoding="utf-8") as file:
            csv.writer(file, lineterminator="\n").writerows([header, *rows])
    return folder


def test_values_come_back_unchanged(spark):
    target = tempfile.mkdtemp(prefix="imported-")
    report = {(r["table"], r["column"]): r for r in import_csv_tables(spark, write_files(), target).collect()}
    visits = spark.read.parquet(f"{target}/web_visits.parquet").orderBy("member_id").collect()
    assert [r.title for r in visits] == [t or None for t in TITLES]
    assert visits[0].timestamp.microsecond == 345 and visits[1].timestamp is None
    title = report["web_visits", "title"]
    assert tuple(title)[2:] == (7, 6, 6, sum(map(len, TITLES)))
    assert tuple(report["churn_labels", "churn"])[2:] == (7, 7, 1, None)
    assert report["claims", "icd_code"].characters == 28


def test_an_unreadable_value_or_missing_column_is_an_error(spark):
    def spoil(name, header, rows):
        if name == "claims":
            rows[3][header.index("diagnosis_date")] = "soon"

    def shorten(name, header, rows):
        if name == "claims":
            header[header.index("icd_code")] = "code"

    with pytest.raises(Exception, match="diagnosis_date: not a value"):
        import_csv_tables(spark, write_files(spoil), tempfile.mkdtemp())
    with pytest.raises(MissingInputError):
        import_csv_tables(spark, write_files(shorten), tempfile.mkdtemp())
