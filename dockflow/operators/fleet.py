"""Where bikes are short or in the way: opening stock per station and truck moves between stations."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dockflow.functions import parse_timestamp
from dockflow.operators.trips import dated_rows, distinct_trips
from dockflow.session import broadcast_if_small

EARTH_RADIUS_KM = 6371.0088


def _trip_ends(**fields: tuple[Column, Column]) -> Column:
    """Two rows a trip: its start, which takes a bike from the station, and its end, which brings one."""
    both = {"station_id": (F.col("departure_id"), F.col("return_id")), "change": (F.lit(-1), F.lit(1)), **fields}
    return F.inline(F.array(*[F.struct(*[pair[end].alias(name) for name, pair in both.items()]) for end in (0, 1)]))


def opening_stock(trips: DataFrame) -> DataFrame:
    """Per day and station, the bikes and free docks it needs at the start so that it never runs out.

    Each trip takes a bike where it starts and brings one where it ends. Events of one instant are
    added up before the running balance is taken, so a busy station's day stays small.
    """
    t = distinct_trips(trips.select("id", "departure", "departure_id", "return_time", "return_id"))
    instants = (t.select(_trip_ends(at=(parse_timestamp("departure"), parse_timestamp("return_time")))).where("station_id IS NOT NULL AND at IS NOT NULL")
                .groupBy("station_id", "at").agg(F.sum("change").alias("change"))
                .withColumn("day", F.to_date("at")))
    so_far = Window.partitionBy("station_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return (instants.withColumn("balance", F.sum("change").over(so_far))
            .groupBy("day", "station_id")
            .agg(F.greatest(-F.min("balance"), F.lit(0)).cast("bigint").alias("bikes_needed"),
                 F.greatest(F.max("balance"), F.lit(0)).cast("bigint").alias("docks_needed")))


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance between two points in degrees."""
    a = (F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(a), F.lit(1.0)))


def nearby_stations(stations: DataFrame, radius_km: float) -> DataFrame:
    """Ordered pairs of different stations within the radius, with their distance.

    Stations meet by bands of latitude as high as the radius, so far ones are never compared.
    """
    band = F.floor(F.radians("lat") * EARTH_RADIUS_KM / (radius_km * 1.001))
    s = stations.where("lat IS NOT NULL AND lon IS NOT NULL").select("station_id", "lat", "lon", band.alias("band"))
    a = s.select(F.col("station_id").alias("from_station_id"), F.col("lat").alias("lat1"), F.col("lon").alias("lon1"),
                 F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1)).alias("band"))
    pairs = a.join(s.withColumnRenamed("station_id", "to_station_id"), "band").where("from_station_id != to_station_id")
    return (pairs.select("from_station_id", "to_station_id",
                         distance_km(F.col("lat1"), F.col("lon1"), F.col("lat"), F.col("lon")).alias("distance_km"))
            .where(F.col("distance_km") <= radius_km))


def _moves(pairs: pd.DataFrame) -> pd.DataFrame:
    """Fill each day's nearest pair first; it moves what is still over at one end and lacking at the other."""
    pairs = pairs.sort_values(["day", "distance_km", "from_station_id", "to_station_id"])
    givers, takers = list(zip(pairs["day"], pairs["from_station_id"])), list(zip(pairs["day"], pairs["to_station_id"]))
    over, lacking = dict(zip(givers, pairs["over"])), dict(zip(takers, pairs["lacking"]))
    bikes = []
    for giver, taker in zip(givers, takers):
        n = min(over[giver], lacking[taker])
        over[giver] -= n
        lacking[taker] -= n
        bikes.append(n)
    moved = pairs.assign(bikes=bikes)
    return moved.loc[moved["bikes"] > 0, ["day", "from_station_id", "to_station_id", "bikes", "distance_km"]]


def rebalancing_plan(trips: DataFrame, stations: DataFrame, radius_km: float = 2.0) -> DataFrame:
    """Each day's truck moves from stations that gained bikes to nearby ones that lost them.

    Days are settled on their own, those of a week in one call. Each holds at most one row per
    pair of neighbouring stations, however many trips there are.
    """
    t = dated_rows(distinct_trips(trips.select("id", "departure", "departure_id", "return_id")))
    net = (t.select(F.to_date("departure_at").alias("day"), _trip_ends()).groupBy("day", "station_id")
           .agg(F.sum("change").alias("net")))
    gained = net.where("net > 0").select("day", F.col("station_id").alias("from_station_id"), F.col("net").alias("over"))
    lost = net.where("net < 0").select("day", F.col("station_id").alias("to_station_id"), (-F.col("net")).alias("lacking"))
    near = broadcast_if_small(nearby_stations(stations, radius_km))
    pairs = gained.join(near, "from_station_id").join(lost, ["day", "to_station_id"])
    return pairs.groupBy(F.trunc("day", "week")).applyInPandas(
        _moves, "day DATE, from_station_id BIGINT, to_station_id BIGINT, bikes BIGINT, distance_km DOUBLE")
