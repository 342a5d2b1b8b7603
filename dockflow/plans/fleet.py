"""Jobs that clean the trip export and plan the fleet: curated trips, opening stock and truck moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockflow.operators import demand, fleet
from dockflow.operators import trips as tr
from dockflow.plans.trips import DATED_TRIPS_SQL
from dockflow.session import new_work_dir
from dockflow.sources.tables import read_table


def curate_trips(spark: SparkSession, root: str) -> DataFrame:
    """Every trip once, with repaired station ids; unusable trips carry a reason.

    Clean trips are stored in the partition ``usable=true`` and the others in ``usable=false``, so
    later jobs read the clean table alone.
    """
    out = new_work_dir(spark, "curated_trips")
    curated = tr.curate_trips(read_table(spark, root, "trip_records"), read_table(spark, root, "stations"))
    curated.selectExpr("*", "reason IS NULL AS usable").write.partitionBy("usable").parquet(out)
    return spark.read.parquet(out).select(*curated.columns)


CURATE_TRIPS_SQL = r"""
WITH u AS (SELECT DISTINCT ON (id) * FROM trip_records),
p AS (SELECT *, CASE WHEN regexp_full_match(departure, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                     THEN TRY_CAST(departure AS TIMESTAMP) END AS departure_at,
             CASE WHEN NOT isnan(distance_m) THEN distance_m END AS d,
             CASE WHEN NOT isnan(duration_sec) THEN duration_sec END AS t,
             CASE WHEN NOT isnan(air_temp_c) THEN air_temp_c END AS c FROM u),
n AS (SELECT lower(trim(name)) AS name, min(station_id) AS station_id FROM stations GROUP BY 1),
r AS (SELECT p.*, coalesce(a.station_id, na.station_id) AS f, coalesce(b.station_id, nb.station_id) AS g FROM p
      LEFT JOIN stations a ON a.station_id = departure_id LEFT JOIN n na ON na.name = lower(trim(departure_name))
      LEFT JOIN stations b ON b.station_id = return_id LEFT JOIN n nb ON nb.name = lower(trim(return_name)))
SELECT id, departure_at, f AS from_station_id, g AS to_station_id, d AS distance_m, t AS duration_sec, c AS air_temp_c,
       CASE WHEN departure_at IS NULL THEN 'undated' WHEN f IS NULL OR g IS NULL THEN 'unknown_station'
            WHEN d IS NULL OR t IS NULL THEN 'missing' WHEN d < 0 OR t < 0 THEN 'negative'
            WHEN t > 86400 THEN 'too_long' WHEN d > 100000 THEN 'too_far' END AS reason
FROM r
"""


def station_opening_stock(spark: SparkSession, root: str) -> DataFrame:
    """Bikes and free docks each station needs at the start of a day to serve every rider."""
    return fleet.opening_stock(read_table(spark, root, "trip_records"))


STATION_OPENING_STOCK_SQL = r"""
WITH u AS (SELECT DISTINCT ON (id) * FROM trip_records),
e AS (SELECT departure_id AS station_id, departure AS t, -1 AS change FROM u
      UNION ALL SELECT return_id, return_time, 1 FROM u),
i AS (SELECT station_id, TRY_CAST(t AS TIMESTAMP) AS happened_at, sum(change) AS change FROM e
      WHERE station_id IS NOT NULL AND regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
        AND TRY_CAST(t AS TIMESTAMP) IS NOT NULL GROUP BY 1, 2),
b AS (SELECT station_id, CAST(happened_at AS DATE) AS day,
             sum(change) OVER (PARTITION BY station_id, CAST(happened_at AS DATE) ORDER BY happened_at) AS balance FROM i)
SELECT day, station_id, greatest(-min(balance), 0)::BIGINT AS bikes_needed,
       greatest(max(balance), 0)::BIGINT AS docks_needed FROM b GROUP BY 1, 2
"""


def station_rebalancing_plan(spark: SparkSession, root: str) -> DataFrame:
    """Each day's truck moves from stations that gained bikes to stations within 2 km that lost them."""
    return fleet.rebalancing_plan(read_table(spark, root, "trip_records"), read_table(spark, root, "stations"))


# What the plan starts from: each day's gain or loss of bikes per listed station.
STATION_NET_SQL = DATED_TRIPS_SQL + """
, e AS (SELECT CAST(departure_at AS DATE) AS day, departure_id AS station_id, -1 AS change FROM u
        UNION ALL SELECT CAST(departure_at AS DATE), return_id, 1 FROM u)
SELECT day, station_id, sum(change)::BIGINT AS net FROM e JOIN stations USING (station_id) GROUP BY 1, 2
"""


def bikes_in_use(spark: SparkSession, root: str) -> DataFrame:
    """How many bikes are on the road at each day's busiest moment, and for how many hours in all."""
    return demand.bikes_in_use(read_table(spark, root, "trip_records"))


BIKES_IN_USE_SQL = r"""
WITH t AS (
  SELECT DISTINCT id, CAST(departure AS TIMESTAMP) AS a, CAST(return_time AS TIMESTAMP) AS z FROM trip_records
  WHERE regexp_full_match(departure, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') AND TRY_CAST(departure AS TIMESTAMP) IS NOT NULL
    AND regexp_full_match(return_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
    AND TRY_CAST(return_time AS TIMESTAMP) > TRY_CAST(departure AS TIMESTAMP)),
s AS (SELECT id, greatest(a, d) AS a, least(z, d + INTERVAL 1 DAY) AS z, CAST(d AS DATE) AS day
      FROM (SELECT *, unnest(generate_series(date_trunc('day', a), z, INTERVAL 1 DAY)) AS d FROM t) WHERE d < z),
m AS (SELECT DISTINCT day, a AS moment FROM s),
n AS (SELECT m.day, moment, count(*) AS bikes FROM m JOIN s ON s.day = m.day AND s.a <= moment AND moment < s.z GROUP BY 1, 2),
p AS (SELECT day, max(bikes) AS peak_bikes FROM n GROUP BY 1),
h AS (SELECT day, sum(epoch_us(z) - epoch_us(a)) / 3.6e9 AS bike_hours FROM s GROUP BY 1)
SELECT day, peak_bikes, min(moment) AS peak_at, any_value(bike_hours) AS bike_hours
FROM n JOIN p USING (day) JOIN h USING (day) WHERE bikes = peak_bikes GROUP BY 1, 2
"""


def weather_adjusted_demand(spark: SparkSession, root: str) -> DataFrame:
    """Each day's trips next to what its season, weekday and temperature let one expect."""
    return demand.weather_adjusted_demand(read_table(spark, root, "trip_records"))
