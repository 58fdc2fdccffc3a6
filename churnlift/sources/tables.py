"""Input tables: declared schemas, reading by column name, row counts.

Each input is one table per name under a data folder: ``{folder}/{name}.parquet``,
or where that is absent ``{folder}/{name}.csv`` with a header.  Columns are bound by name and cast to the
declared types; extra columns are ignored and a missing table or column is an
error.  Nothing is ever generated in place of a missing input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

TS = T.TimestampNTZType()

MEMBER_SCHEMA = {"member_id": T.LongType(), "signup_date": TS}
LABELLED_MEMBER_SCHEMA = {**MEMBER_SCHEMA, "churn": T.IntegerType(), "outreach": T.IntegerType()}
APP_SCHEMA = {"member_id": T.LongType(), "timestamp": TS}
CLAIMS_SCHEMA = {"member_id": T.LongType(), "diagnosis_date": TS, "icd_code": T.StringType()}
WEB_SCHEMA = {
    "member_id": T.LongType(),
    "timestamp": TS,
    "url": T.StringType(),
    "title": T.StringType(),
    "description": T.StringType(),
}

# Table name -> declared columns, for both populations.
TABLE_SCHEMAS: dict[str, dict[str, T.DataType]] = {
    "churn_labels": LABELLED_MEMBER_SCHEMA,
    "app_usage": APP_SCHEMA,
    "claims": CLAIMS_SCHEMA,
    "web_visits": WEB_SCHEMA,
    "test_members": MEMBER_SCHEMA,
    "test_app_usage": APP_SCHEMA,
    "test_claims": CLAIMS_SCHEMA,
    "test_web_visits": WEB_SCHEMA,
}

TRAINING_TABLES = ("churn_labels", "app_usage", "claims", "web_visits")
SCORING_TABLES = ("test_app_usage", "test_claims", "test_members", "test_web_visits")
ALL_TABLES = TRAINING_TABLES + ("test_members", "test_app_usage", "test_claims", "test_web_visits")


#: Formats looked for, in this order.
FORMATS = ("parquet", "csv")
#: Session setting: "false" if no CSV field holds a line break.
MULTI_LINE_SETTING = "churnlift.csv.multiLine"


class MissingInputError(ValueError):
    """An input table or one of its declared columns does not exist."""


def struct_of(columns: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in columns.items()])


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def bind_columns(df: DataFrame, columns: dict[str, T.DataType], name: str = "table") -> DataFrame:
    """Select the declared columns by name, cast to their declared types."""
    present = {c.lower(): c for c in df.columns}
    missing = [c for c in columns if c.lower() not in present]
    if missing:
        raise MissingInputError(f"{name}: missing column(s) {', '.join(missing)}")
    return df.select([_cast(df, present[c.lower()], t).alias(c) for c, t in columns.items()])


def _cast(df: DataFrame, name: str, dtype: T.DataType) -> Column:
    """The column in its declared type; text that cannot be read as such is an error in every session."""
    col = F.col(f"`{name}`")
    if dtype == T.StringType() or df.schema[name].dataType != T.StringType():
        return col.cast(dtype)
    value = col.try_cast(dtype)
    return F.when(col.isNotNull() & value.isNull(), F.raise_error(
        F.concat(F.lit(f"{name}: not a value of type {dtype.simpleString()}: "), col))).otherwise(value)


def _open(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt != "csv":
        return spark.read.format(fmt).load(path)
    # Quoted line breaks need whole files in one task; files without any can be split.
    multi_line = spark.conf.get(MULTI_LINE_SETTING, "true")
    rows = (spark.read.option("header", True).option("escape", '"')
            .option("multiLine", multi_line).csv(path))
    # Quoted fields without text are null as well.
    return rows.select([F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in rows.columns])


def read_table(spark: SparkSession, folder: str, name: str, fmt: str | None = None,
               columns: dict[str, T.DataType] | None = None, extras: bool = False) -> DataFrame:
    """Read one input table and bind its declared columns by name.

    Without ``fmt``, the Parquet table is read, or the CSV table if there is no
    Parquet one.  ``extras`` keeps stored columns that are not declared.
    """
    columns = columns or TABLE_SCHEMAS[name]
    for kind in [fmt] if fmt else FORMATS:
        path = table_path(folder, name, kind)
        try:
            raw = _open(spark, path, kind)
            break
        except AnalysisException as exc:
            absent = exc.getCondition() == "PATH_NOT_FOUND"
            if fmt or not absent or kind == FORMATS[-1]:
                raise MissingInputError(f"{name}: cannot read {path}: {exc}") from exc
    bound = bind_columns(raw, columns, name)
    if not extras:
        return bound
    declared = {c.lower(): t for c, t in columns.items()}
    return raw.select([_cast(raw, c, declared[c.lower()]).alias(c) if c.lower() in declared
                       else F.col(f"`{c}`") for c in raw.columns])


@dataclass(frozen=True)
class Population:
    """A member table with its three activity logs."""

    members: DataFrame
    app_usage: DataFrame
    claims: DataFrame
    web_visits: DataFrame
    labelled: bool


def load_population(spark: SparkSession, folder: str, labelled: bool,
                    fmt: str | None = None) -> Population:
    """Read the training (``labelled=True``) or the scoring population."""
    prefix = "" if labelled else "test_"
    members = "churn_labels" if labelled else "test_members"
    return Population(
        members=read_table(spark, folder, members, fmt),
        app_usage=read_table(spark, folder, f"{prefix}app_usage", fmt),
        claims=read_table(spark, folder, f"{prefix}claims", fmt),
        web_visits=read_table(spark, folder, f"{prefix}web_visits", fmt),
        labelled=labelled,
    )


def row_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with the number of stored rows.

    The counts run as one union of per-table global aggregates, so each table
    is scanned once with no columns read beyond the row count.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(F.col("table"), F.col("rows").cast("bigint"))


def load_files_report(spark: SparkSession, folder: str, names: tuple[str, ...],
                      fmt: str | None = None) -> DataFrame:
    """Read the named inputs with their declared schemas and count their rows."""
    return row_counts(spark, {n: read_table(spark, folder, n, fmt) for n in names})
