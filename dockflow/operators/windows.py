"""Row numbering and per-group limits that stay distributed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_index(df: DataFrame, order: Sequence[str | Column], by: Sequence[str] = (), name: str = "row_index") -> DataFrame:
    """Number rows 0..n-1 within each ``by`` group in ``order``, without a one-task window.

    The rows are range-sorted by ``(by, order)`` across many partitions and stamped with
    their partition and position; the stamped table is checkpointed so both uses below
    see the same partitions. A small table of rows per (group, partition) gives each
    partition's starting offset, the way a distributed zip-with-index works.
    """
    by = list(by)
    tagged = (df.orderBy(*by, *order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    parts = tagged.groupBy(*by, "_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    before = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = tagged.join(parts.select(*by, "_pid", "_offset", "_first"), [*by, "_pid"], "inner")
    return (joined.withColumn(name, (F.col("_offset") + F.col("_mono") - F.col("_first")).cast("bigint"))
            .drop("_pid", "_mono", "_offset", "_first"))


def head_per_source(df: DataFrame, n: int, by: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The first ``n`` rows of each group in ``order``.

    Planned as a window group limit, so each map task keeps at most ``n`` rows per group
    before the shuffle and a large group never travels whole.
    """
    if not by:
        return df.orderBy(*order).limit(n)
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")
