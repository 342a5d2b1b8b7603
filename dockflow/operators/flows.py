"""Station counts, station flow and daily averages.

Both trip ends are counted in one pass: each row is expanded to its departure end and its
return end and a single aggregation (partial on the map side, so a hot station is folded
before the shuffle) counts both. Station flow keeps names that have both counts, which is
the inner join of the two per-end counts without scanning the trips twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions import clean, day_of_month


def departure_counts(df: DataFrame, origin: str = "departure_name", by: Sequence[str] = ()) -> DataFrame:
    """Rows per origin station; a null name is its own group."""
    return df.groupBy(*by, origin).agg(F.count(F.lit(1)).alias("departure_count"))


def return_counts(df: DataFrame, destination: str = "return_name", by: Sequence[str] = ()) -> DataFrame:
    """Rows per destination station, grouped by the trip's ``by`` columns (its departure month)."""
    return df.groupBy(*by, destination).agg(F.count(F.lit(1)).alias("return_count"))


def endpoint_counts(df: DataFrame, origin: str = "departure_name", destination: str = "return_name",
                    by: Sequence[str] = (), name: str = "name") -> DataFrame:
    """Departures and returns per station name in one aggregation over both trip ends."""
    ends = F.explode(F.array(
        F.struct(F.col(origin).alias(name), F.lit(1).alias("d"), F.lit(0).alias("r")),
        F.struct(F.col(destination).alias(name), F.lit(0).alias("d"), F.lit(1).alias("r")),
    ))
    return (df.select(*by, ends.alias("_e"))
            .select(*by, f"_e.{name}", "_e.d", "_e.r")
            .groupBy(*by, name)
            .agg(F.sum("d").cast("bigint").alias("departure_count"),
                 F.sum("r").cast("bigint").alias("return_count")))


def station_flow(df: DataFrame, origin: str = "departure_name", destination: str = "return_name",
                 by: Sequence[str] = ()) -> DataFrame:
    """``name``, ``departure_count``, ``return_count`` for stations with both counts above zero.

    Equal to an inner join of :func:`departure_counts` and :func:`return_counts` on
    ``(*by, name)``: one-way stations and null names drop out.
    """
    c = endpoint_counts(df, origin, destination, by)
    return c.where(F.col("name").isNotNull() & (F.col("departure_count") > 0) & (F.col("return_count") > 0))


def daily_averages(df: DataFrame, ts_col: str = "departure_at",
                   measures: Sequence[str] = ("distance_m", "duration_sec", "air_temp_c"),
                   by: Sequence[str] = (), with_trips: bool = False) -> DataFrame:
    """Mean of each measure per day of month of ``ts_col``; null and NaN values are skipped.

    Rows with no timestamp are dropped. Add ``month`` (or ``year`` and ``month``) to
    ``by`` to keep months apart.
    """
    aggs = [F.avg(clean(m)).alias(m) for m in measures]
    if with_trips:
        aggs = [F.count(F.lit(1)).alias("trips"), *aggs]
    return (df.where(F.col(ts_col).isNotNull())
            .withColumn("day", day_of_month(ts_col))
            .groupBy(*by, "day").agg(*aggs))
