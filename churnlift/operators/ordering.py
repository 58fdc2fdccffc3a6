"""Global row numbers and running sums without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row into one task.  Here
the rows are range-partitioned on the sort key instead, and the partitioning
is frozen with a reliable checkpoint, so that every later step sees the same
bucket of each row even after a lost executor forces a recomputation.  Rows are
sorted inside each bucket before the checkpoint, so plain ranks come from each
row's position in its bucket without a further shuffle; running sums use an
ordinary window per bucket.  Per-bucket totals (one row per bucket, so bounded
by the bucket count, never by the data) are turned into offsets and broadcast
back.

Running sums are accumulated as ``DECIMAL(38, scale)``.  Decimal addition is
exact and associative, so the result does not depend on how rows were split
into buckets, and equals a sequential sum of the values rounded to ``scale``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlift.session import ensure_checkpoint_dir

BUCKET = "_bucket"


def freeze_ranges(df: DataFrame, order_by: Sequence[Column], buckets: int | None = None) -> DataFrame:
    """Range-partition on ``order_by``, tag each row with its bucket, checkpoint.

    ``order_by`` must be a total order (end it with a unique key) so that equal
    sort values cannot straddle buckets in an undefined way.
    """
    ensure_checkpoint_dir(df.sparkSession)
    if buckets:
        ranged = df.repartitionByRange(int(buckets), *order_by)
    else:
        # Without a fixed count, adaptive execution merges neighbouring ranges
        # up to its advisory partition size; merged ranges stay in order, so
        # partition ids remain ordered buckets sized by the data.
        ranged = df.repartitionByRange(*order_by)
    # Sorted inside each bucket before the checkpoint: a checkpointed partition
    # is read back in the order it was written.
    return (ranged.sortWithinPartitions(*order_by)
            .withColumn(BUCKET, F.spark_partition_id()).checkpoint(eager=True))


# ``monotonically_increasing_id`` keeps the record number within a partition
# in its lower 33 bits.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1


def _rank_only(frozen: DataFrame, columns: Sequence[str], rank_col: str) -> DataFrame:
    """Ranks from positions in the frozen, sorted buckets: no window, no shuffle of rows."""
    positioned = frozen.withColumn(
        "_pos", (F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_IN_PARTITION_MASK))) + 1)
    sizes = frozen.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket: a tiny frame, so a global window over it is cheap.
    offsets = sizes.select(BUCKET, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"))
    return positioned.join(F.broadcast(offsets), BUCKET).select(
        *[F.col(c) for c in columns],
        (F.col("_off_n") + F.col("_pos")).cast("bigint").alias(rank_col))


def rank_and_accumulate(df: DataFrame, order_by: Sequence[Column], rank_col: str = "rank",
                        sums: dict[str, Column] | None = None, scale: int = 9,
                        buckets: int | None = None) -> DataFrame:
    """Number rows 1..N in ``order_by`` order and add running sums.

    ``sums`` maps an output name to the value to accumulate over rows 1..rank
    (nulls add nothing).  Output columns are those of ``df`` plus ``rank_col``
    (BIGINT) and each running sum (DOUBLE).
    """
    sums = sums or {}
    if not sums:
        return _rank_only(freeze_ranges(df, order_by, buckets), df.columns, rank_col)
    decimal = f"decimal(38,{scale})"
    staged = df.select("*", *[v.cast(decimal).alias(f"_v_{k}") for k, v in sums.items()])
    frozen = freeze_ranges(staged, order_by, buckets)

    totals = frozen.groupBy(BUCKET).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.coalesce(F.sum(f"_v_{k}"), F.lit(0).cast(decimal)).alias(f"_t_{k}") for k in sums],
        *[F.count(f"_v_{k}").alias(f"_c_{k}") for k in sums],
    )
    # One row per bucket: a tiny frame, so a global window over it is cheap.
    before = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        BUCKET,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_t_{k}").over(before), F.lit(0).cast(decimal)).alias(f"_off_{k}")
          for k in sums],
        *[F.coalesce(F.sum(f"_c_{k}").over(before), F.lit(0)).alias(f"_offc_{k}") for k in sums],
    )

    local = Window.partitionBy(BUCKET).orderBy(*order_by)
    running = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = frozen.select(
        "*",
        F.row_number().over(local).alias("_pos"),
        *[F.sum(f"_v_{k}").over(running).alias(f"_run_{k}") for k in sums],
        *[F.count(f"_v_{k}").over(running).alias(f"_runc_{k}") for k in sums],
    )
    joined = numbered.join(F.broadcast(offsets), BUCKET)
    out_cols = [F.col(c) for c in df.columns]
    out_cols.append((F.col("_off_n") + F.col("_pos")).cast("bigint").alias(rank_col))
    for k in sums:
        # Narrow both terms first: adding two DECIMAL(38, s) values would make
        # Spark drop a digit of scale to fit the result's precision.
        narrow = f"decimal(36,{scale})"
        total = (F.col(f"_off_{k}").cast(narrow)
                 + F.coalesce(F.col(f"_run_{k}"), F.lit(0)).cast(narrow))
        # Like SQL's SUM, the running sum stays null until a non-null value arrives.
        seen = (F.col(f"_offc_{k}") + F.col(f"_runc_{k}")) > 0
        out_cols.append(F.when(seen, total).cast("double").alias(k))
    return joined.select(out_cols)
