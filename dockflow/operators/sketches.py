"""Approximate and sampled summaries of trips.

Distinct counts use mergeable sketches (HyperLogLog++ and Apache DataSketches HLL), so
daily or monthly sketches could be rolled up without rescanning; quantiles use Spark's
percentile sketch; samples are decided per trip id by a seeded hash, so the same seed and
data give the same sample however the data is partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions import clean_nonneg
from dockflow.operators.trips import dated_rows, distinct_trips


def approx_distinct_stations_by_month(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per (year, month): dated rows, and estimated distinct departure names and id routes."""
    d = dated_rows(trips.select("departure", "departure_name", "departure_id", "return_id"))
    route = F.when(F.col("departure_id").isNotNull() & F.col("return_id").isNotNull(),
                   F.struct("departure_id", "return_id"))
    return (d.groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.approx_count_distinct("departure_name", rsd).alias("stations"),
                 F.approx_count_distinct(route, rsd).alias("routes")))


def approx_duration_quantiles_by_month(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per month of year: trips with a valid duration and approximate p50, p90 and p99."""
    t = dated_rows(distinct_trips(trips.select("id", "departure", "duration_sec")))
    t = t.where(clean_nonneg("duration_sec").isNotNull())
    q = F.percentile_approx("duration_sec", [0.5, 0.9, 0.99], accuracy)
    return (t.groupBy("month").agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
            .select("month", "trips", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def heavy_departure_stations(trips: DataFrame, share: float = 0.01) -> DataFrame:
    """Departure names with at least ``share`` of all rows that have a name, with their counts.

    The counts come from one aggregation with map-side combining; the total is summed from
    the same aggregated result in the same query (its one row is broadcast), so the shuffle
    of the counts is reused and the trips are scanned once.
    """
    counts = (trips.where(F.col("departure_name").isNotNull())
              .groupBy("departure_name").agg(F.count(F.lit(1)).alias("trips")))
    total = counts.agg(F.sum("trips").alias("_total")).withColumn("_one", F.lit(1))
    return (counts.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
            .where(F.col("trips") >= F.lit(share) * F.col("_total"))
            .select("departure_name", "trips"))


def hash_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each ``key`` independently with probability ``fraction``, reproducibly for a seed."""
    u = F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    return df.where(u < fraction)


def sample_trips_by_month(trips: DataFrame, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """A reproducible Bernoulli sample of dated trip ids with their month of year.

    Copies of a trip share its id and so its decision; they are folded after sampling,
    which keeps the de-duplication to the sample's size.
    """
    d = dated_rows(trips.select("id", "departure"))
    return hash_sample(d, "id", fraction, seed).select("id", "month").distinct()


def approx_distinct_routes_daily(trips: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Per calendar day: estimated distinct (departure_id, return_id) routes, from an HLL sketch."""
    d = dated_rows(trips.select("departure", "departure_id", "return_id"))
    d = d.where(F.col("departure_id").isNotNull() & F.col("return_id").isNotNull())
    route = F.concat_ws(":", F.col("departure_id").cast("string"), F.col("return_id").cast("string"))
    return (d.groupBy(F.to_date("departure_at").alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(route, lg_config_k)).alias("routes")))
