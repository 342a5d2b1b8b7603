"""Jobs for sketches, samples, station networks and learned models over ``trip_records``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators import graph, models, sketches
from dockflow.sources.tables import read_table


def _trips(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trip_records")


def approx_distinct_stations_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct departure stations and routes per year and month."""
    return sketches.approx_distinct_stations_by_month(_trips(spark, root))


def approx_duration_quantiles_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 trip duration per month of year."""
    return sketches.approx_duration_quantiles_by_month(_trips(spark, root))


def approx_top_departure_stations(spark: SparkSession, root: str) -> DataFrame:
    """Departure stations with at least 1% of all named trips."""
    return sketches.heavy_departure_stations(_trips(spark, root), share=0.01)


def sample_trips_by_month(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible one-percent sample of dated trips with their month."""
    return sketches.sample_trips_by_month(_trips(spark, root), fraction=0.01)


def approx_distinct_routes_daily(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct station-id routes per calendar day."""
    return sketches.approx_distinct_routes_daily(_trips(spark, root))


def station_components(spark: SparkSession, root: str) -> DataFrame:
    """Stations grouped into networks connected by trips in either direction."""
    trips = _trips(spark, root).select("departure_id", "return_id")
    edges = (trips.where(F.col("departure_id").isNotNull() & F.col("return_id").isNotNull())
             .select(F.col("departure_id").alias("src"), F.col("return_id").alias("dst")).distinct())
    return graph.connected_components(edges, graph.trip_vertices(trips))


def station_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of stations over trips, each route weighted by its trips."""
    return graph.pagerank(graph.trip_edges(_trips(spark, root)))


def duration_distance_fit(spark: SparkSession, root: str) -> DataFrame:
    """Per month of year, the least-squares line of duration on distance."""
    return models.duration_distance_fit(_trips(spark, root))


DURATION_DISTANCE_FIT_SQL = r"""
WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(departure, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                 THEN TRY_CAST(departure AS TIMESTAMP) END AS departure_at
  FROM trip_records),
u AS (SELECT DISTINCT * FROM t WHERE departure_at IS NOT NULL AND distance_m BETWEEN 0 AND 100000
      AND duration_sec BETWEEN 0 AND 86400 AND NOT isnan(distance_m) AND NOT isnan(duration_sec))
SELECT CAST(month(departure_at) AS INT) AS month, count(*) AS trips,
       regr_intercept(duration_sec, distance_m) AS intercept, regr_slope(duration_sec, distance_m) AS slope,
       regr_r2(duration_sec, distance_m) AS r2
FROM u GROUP BY 1 HAVING var_pop(distance_m) > 0
"""


def daily_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each station's forecast daily departures for the week after the data ends."""
    return models.daily_demand_forecast(_trips(spark, root))


def trip_duration_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Trips whose duration is unusual for their route, distance and hour."""
    return models.trip_duration_anomalies(_trips(spark, root))


def station_usage_groups(spark: SparkSession, root: str) -> DataFrame:
    """Stations in four groups by when they are used, such as commuter and leisure stations."""
    return models.usage_groups(_trips(spark, root), groups=4)
