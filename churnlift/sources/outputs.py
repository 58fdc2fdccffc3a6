"""Output sinks: the ranked CSV contact list and tables that grow batch by batch.

The CSV list is written by a distributed sort, so part files hold ascending
rank ranges and reading them in name order gives ranks 1, 2, 3 and so on.
The header travels as the first row of the sort (ahead of rank 1), so the
folder holds exactly one header line, at the top of its first part file,
without funnelling the list through a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def write_ranked_csv(ranked: DataFrame, path: str, rank_col: str = "rank") -> None:
    """Write rows in rank order as CSV: one header line, nulls as empty fields.

    The folder must be new: an earlier list is never replaced.  Doubles are written with Java's shortest round-trip text, so reading them
    back restores every digit.
    """
    columns = ranked.columns
    as_text = ranked.select(
        F.col(rank_col).cast("double").alias("_order"),
        *[F.col(c).cast("string").alias(c) for c in columns])
    header = ranked.sparkSession.range(1).select(
        F.lit(float("-inf")).alias("_order"), *[F.lit(c).alias(c) for c in columns])
    (header.unionByName(as_text)
     .orderBy("_order")
     .drop("_order")
     .write
     .option("header", False)
     .option("nullValue", "")
     .option("emptyValue", '""')
     .csv(path))


def read_ranked_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`write_ranked_csv` back with typed columns."""
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = spark.read.option("header", False).schema(text_schema).csv(path)
    first = schema.fields[0].name
    rows = raw.where(~(F.col(first) == F.lit(first)) | F.col(first).isNull())
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class BatchTable:
    """A Parquet folder partitioned by batch number.

    A batch that is written again, after a failure or as a replay, takes the place of its first attempt: Spark
    overwrites that partition and no other.  Rows of different batches pile up, and reading combines them.
    """

    BATCH = "batch"

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str):
        self.spark = spark
        self.path = path
        self.schema = spark.createDataFrame([], schema).schema

    def write(self, rows: DataFrame, batch: int) -> None:
        (rows.select(*self.schema.names, F.lit(batch).cast("long").alias(self.BATCH))
         .write.partitionBy(self.BATCH).option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(self.path))

    def read(self) -> DataFrame:
        """All rows with their batch number; none if nothing was written yet."""
        schema = T.StructType([*self.schema.fields, T.StructField(self.BATCH, T.LongType())])
        try:
            return self.spark.read.schema(schema).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return self.spark.createDataFrame([], schema)
            raise

    def last_batch(self) -> int:
        """The highest batch number, or -1."""
        newest = self.read().agg(F.max(self.BATCH)).first()[0]
        return -1 if newest is None else newest

    def newest(self, keys: Sequence[str] = ()) -> DataFrame:
        """The newest row of each key; without keys, the rows of the newest batch."""
        rows = self.read()
        if not keys:
            return rows.where(F.col(self.BATCH) == self.last_batch()).select(*self.schema.names)
        row = F.max_by(F.struct(*self.schema.names), self.BATCH).alias("row")
        return rows.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(row).select("row.*")
