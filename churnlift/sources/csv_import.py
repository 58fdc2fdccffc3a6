"""Import a folder of CSV files as typed Parquet tables that every job can read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlift.sources.tables import SCORING_TABLES, TRAINING_TABLES, read_table


def import_csv_tables(spark: SparkSession, source: str, destination: str) -> DataFrame:
    """Store the CSV files in ``source`` as ``{destination}/{name}.parquet`` and describe them.

    Files of the training tables lie in the folder ``train``, those of the scoring tables in ``test``.  A missing
    file or column, an unreadable number or date, and a table that exists already are errors.  Returns one
    row per table and column: rows, non-null values, distinct values, and characters of text columns.
    """
    report = None
    for part, names in (("train", TRAINING_TABLES), ("test", SCORING_TABLES)):
        for name in names:
            path = f"{destination}/{name}.parquet"
            read_table(spark, f"{source}/{part}", name, "csv").write.parquet(path)
            described = describe_columns(name, spark.read.parquet(path))
            report = described if report is None else report.unionByName(described)
    return report


def describe_columns(name: str, table: DataFrame) -> DataFrame:
    """Rows, non-null values, distinct values and characters of every column."""
    values = [F.count(F.lit(1)).alias("rows")]
    columns = []
    for i, field in enumerate(table.schema):
        column, text = F.col(f"`{field.name}`"), field.dataType == T.StringType()
        characters = F.coalesce(F.sum(F.char_length(column)), F.lit(0)) if text else F.first(F.lit(None))
        values += [F.count(column).alias(f"filled_{i}"), F.count_distinct(column).alias(f"distinct_{i}"),
                   characters.cast("bigint").alias(f"characters_{i}")]
        columns.append(F.struct(
            F.lit(name).alias("table"), F.lit(field.name).alias("column"), F.col("rows"),
            F.col(f"filled_{i}").alias("filled"), F.col(f"distinct_{i}").alias("distinct_values"),
            F.col(f"characters_{i}").alias("characters")))
    return table.agg(*values).select(F.inline(F.array(*columns)))
