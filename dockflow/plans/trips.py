"""Jobs over the trip export (``trip_records``) and the station registry (``stations``).

Each ``*_SQL`` constant states the job's result in DuckDB SQL over tables registered under
their own names; the tests compare the Spark job with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockflow.operators import analytics, flows, trips as tr
from dockflow.sources.tables import read_table

# Dated trip rows in DuckDB: the departure text must match the accepted form and cast.
DATED_TRIPS_SQL = r"""
WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(departure, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                 THEN TRY_CAST(departure AS TIMESTAMP) END AS departure_at
  FROM trip_records),
d AS (SELECT * FROM t WHERE departure_at IS NOT NULL),
u AS (SELECT DISTINCT * FROM d)
"""


def _trips(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trip_records")


def station_flow_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Departures and returns per station and month of year, for stations with both."""
    d = tr.dated_rows(_trips(spark, root).select("departure", "departure_name", "return_name"))
    return flows.station_flow(d, by=["month"]).select("month", "name", "departure_count", "return_count")


STATION_FLOW_BY_MONTH_SQL = DATED_TRIPS_SQL + """
, dep AS (SELECT month(departure_at) AS month, departure_name AS name, count(*) AS departure_count FROM d GROUP BY 1, 2),
ret AS (SELECT month(departure_at) AS month, return_name AS name, count(*) AS return_count FROM d GROUP BY 1, 2)
SELECT CAST(month AS INT) AS month, name, departure_count, return_count FROM dep JOIN ret USING (month, name)
"""


def station_flow_by_year_month(spark: SparkSession, root: str) -> DataFrame:
    """As station flow by month, keeping years apart."""
    d = tr.dated_rows(_trips(spark, root).select("departure", "departure_name", "return_name"))
    return flows.station_flow(d, by=["year", "month"]).select("year", "month", "name", "departure_count", "return_count")


STATION_FLOW_BY_YEAR_MONTH_SQL = DATED_TRIPS_SQL + """
, dep AS (SELECT year(departure_at) AS year, month(departure_at) AS month, departure_name AS name, count(*) AS departure_count FROM d GROUP BY 1, 2, 3),
ret AS (SELECT year(departure_at) AS year, month(departure_at) AS month, return_name AS name, count(*) AS return_count FROM d GROUP BY 1, 2, 3)
SELECT CAST(year AS INT) AS year, CAST(month AS INT) AS month, name, departure_count, return_count
FROM dep JOIN ret USING (year, month, name)
"""


def departure_counts_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Rows leaving each station per month of year; null names form one group."""
    d = tr.dated_rows(_trips(spark, root).select("departure", "departure_name"))
    return flows.departure_counts(d, by=["month"])


DEPARTURE_COUNTS_BY_MONTH_SQL = DATED_TRIPS_SQL + """
SELECT CAST(month(departure_at) AS INT) AS month, departure_name, count(*) AS departure_count FROM d GROUP BY 1, 2
"""


def return_counts_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Rows reaching each station per month of the trip's departure; null names form one group."""
    d = tr.dated_rows(_trips(spark, root).select("departure", "return_name"))
    return flows.return_counts(d, by=["month"])


RETURN_COUNTS_BY_MONTH_SQL = DATED_TRIPS_SQL + """
SELECT CAST(month(departure_at) AS INT) AS month, return_name, count(*) AS return_count FROM d GROUP BY 1, 2
"""


def daily_averages_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Mean distance, duration and temperature per (month, day of month), years pooled."""
    d = tr.dated_rows(_trips(spark, root).select("departure", *tr.MEASURES))
    return flows.daily_averages(d, by=["month"]).select("month", "day", *tr.MEASURES)


DAILY_AVERAGES_BY_MONTH_SQL = DATED_TRIPS_SQL + """
SELECT CAST(month(departure_at) AS INT) AS month, CAST(day(departure_at) AS INT) AS day,
       avg(CASE WHEN NOT isnan(distance_m) THEN distance_m END) AS distance_m,
       avg(CASE WHEN NOT isnan(duration_sec) THEN duration_sec END) AS duration_sec,
       avg(CASE WHEN NOT isnan(air_temp_c) THEN air_temp_c END) AS air_temp_c
FROM d GROUP BY 1, 2
"""


def daily_averages_by_year_month(spark: SparkSession, root: str) -> DataFrame:
    """Rows and mean measures per calendar day, years kept apart."""
    d = tr.dated_rows(_trips(spark, root).select("departure", *tr.MEASURES))
    return (flows.daily_averages(d, by=["year", "month"], with_trips=True)
            .select("year", "month", "day", "trips", *tr.MEASURES))


DAILY_AVERAGES_BY_YEAR_MONTH_SQL = DATED_TRIPS_SQL + """
SELECT CAST(year(departure_at) AS INT) AS year, CAST(month(departure_at) AS INT) AS month,
       CAST(day(departure_at) AS INT) AS day, count(*) AS trips,
       avg(CASE WHEN NOT isnan(distance_m) THEN distance_m END) AS distance_m,
       avg(CASE WHEN NOT isnan(duration_sec) THEN duration_sec END) AS duration_sec,
       avg(CASE WHEN NOT isnan(air_temp_c) THEN air_temp_c END) AS air_temp_c
FROM d GROUP BY 1, 2, 3
"""


def top_routes_by_month(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest station-name pairs per month of year."""
    return analytics.top_routes_by_month(_trips(spark, root))


TOP_ROUTES_BY_MONTH_SQL = DATED_TRIPS_SQL + """
, r AS (SELECT CAST(month(departure_at) AS INT) AS month, departure_name, return_name, count(*) AS trips
        FROM d WHERE departure_name IS NOT NULL AND return_name IS NOT NULL GROUP BY 1, 2, 3),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY trips DESC,
        departure_name COLLATE "binary", return_name COLLATE "binary") AS INT) AS rank FROM r)
SELECT month, rank, departure_name, return_name, trips FROM k WHERE rank <= 10
"""


def station_net_flow_daily(spark: SparkSession, root: str) -> DataFrame:
    """Bikes gained or lost per station id per calendar day."""
    return analytics.station_net_flow_daily(_trips(spark, root))


STATION_NET_FLOW_DAILY_SQL = DATED_TRIPS_SQL + """
, e AS (SELECT CAST(departure_at AS DATE) AS day, departure_id AS station_id, 1 AS d, 0 AS a FROM u
        UNION ALL SELECT CAST(departure_at AS DATE), return_id, 0, 1 FROM u)
SELECT day, station_id, sum(d)::BIGINT AS departures, sum(a)::BIGINT AS arrivals, (sum(a) - sum(d))::BIGINT AS net
FROM e WHERE station_id IS NOT NULL GROUP BY 1, 2
"""


def hourly_departure_profile(spark: SparkSession, root: str) -> DataFrame:
    """Trips and mean duration by ISO weekday and hour of departure."""
    return analytics.hourly_departure_profile(_trips(spark, root))


HOURLY_DEPARTURE_PROFILE_SQL = DATED_TRIPS_SQL + """
SELECT CAST(isodow(departure_at) AS INT) AS weekday, CAST(hour(departure_at) AS INT) AS hour, count(*) AS trips,
       avg(CASE WHEN NOT isnan(duration_sec) AND duration_sec >= 0 THEN duration_sec END) AS mean_duration_sec
FROM u GROUP BY 1, 2
"""


def station_flow_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Trips and distance between the cities of departure and return stations, per month."""
    return analytics.station_flow_by_city(_trips(spark, root), read_table(spark, root, "stations"))


STATION_FLOW_BY_CITY_SQL = DATED_TRIPS_SQL + """
SELECT CAST(month(u.departure_at) AS INT) AS month, a.city AS from_city, b.city AS to_city, count(*) AS trips,
       coalesce(sum(CASE WHEN NOT isnan(distance_m) THEN distance_m END), 0.0) AS total_distance_m
FROM u JOIN stations a ON a.station_id = u.departure_id JOIN stations b ON b.station_id = u.return_id
GROUP BY 1, 2, 3
"""


def temperature_band_usage(spark: SparkSession, root: str) -> DataFrame:
    """Trips and mean distance and duration per five-degree temperature band."""
    return analytics.temperature_band_usage(_trips(spark, root))


TEMPERATURE_BAND_USAGE_SQL = """
WITH u AS (SELECT DISTINCT * FROM trip_records)
SELECT CAST(floor(air_temp_c / 5) * 5 AS INT) AS band_low, count(*) AS trips,
       avg(CASE WHEN NOT isnan(distance_m) AND distance_m >= 0 THEN distance_m END) AS mean_distance_m,
       avg(CASE WHEN NOT isnan(duration_sec) AND duration_sec >= 0 THEN duration_sec END) AS mean_duration_sec
FROM u WHERE air_temp_c IS NOT NULL AND NOT isnan(air_temp_c) GROUP BY 1
"""


def round_trip_share_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Share of trips per month that return to their departure station."""
    return analytics.round_trip_share_by_month(_trips(spark, root))


ROUND_TRIP_SHARE_BY_MONTH_SQL = DATED_TRIPS_SQL + """
SELECT CAST(month(departure_at) AS INT) AS month, count(*) AS trips,
       sum(CASE WHEN departure_id = return_id THEN 1 ELSE 0 END)::BIGINT AS round_trips,
       sum(CASE WHEN departure_id = return_id THEN 1 ELSE 0 END) / count(*) AS share
FROM u WHERE departure_id IS NOT NULL AND return_id IS NOT NULL GROUP BY 1
"""


def station_activity_span(spark: SparkSession, root: str) -> DataFrame:
    """First and last departure, active days and trips per departure station id."""
    return analytics.station_activity_span(_trips(spark, root))


STATION_ACTIVITY_SPAN_SQL = DATED_TRIPS_SQL + """
SELECT departure_id, min(departure_at) AS first_departure, max(departure_at) AS last_departure,
       count(DISTINCT CAST(departure_at AS DATE)) AS active_days, count(DISTINCT id) AS trips
FROM d WHERE departure_id IS NOT NULL GROUP BY 1
"""


def late_trip_rows(spark: SparkSession, root: str) -> DataFrame:
    """Trips that appear after rows with departures more than a day later."""
    return analytics.late_trip_rows(_trips(spark, root))


LATE_TRIP_ROWS_SQL = DATED_TRIPS_SQL + """
, h AS (SELECT id, departure_at, max(departure_at) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hw FROM u)
SELECT id, departure_at AS departure, CAST(trunc(epoch_us(hw) / 1e6 - epoch_us(departure_at) / 1e6) AS BIGINT) AS lag_sec
FROM h WHERE epoch_us(hw) - epoch_us(departure_at) > 86400000000
"""


def station_pair_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Trips and total duration per (departure_id, return_id)."""
    return analytics.station_pair_matrix(_trips(spark, root))


STATION_PAIR_MATRIX_SQL = """
WITH u AS (SELECT DISTINCT * FROM trip_records)
SELECT departure_id, return_id, count(*) AS trips,
       coalesce(sum(CASE WHEN NOT isnan(duration_sec) AND duration_sec >= 0 THEN duration_sec END), 0.0) AS total_duration_sec
FROM u WHERE departure_id IS NOT NULL AND return_id IS NOT NULL GROUP BY 1, 2
"""


def hot_station_share(spark: SparkSession, root: str) -> DataFrame:
    """Each departure station's share of the year's dated trips."""
    return analytics.hot_station_share(_trips(spark, root))


HOT_STATION_SHARE_SQL = DATED_TRIPS_SQL + """
, tot AS (SELECT year(departure_at) AS year, count(*) AS total FROM u GROUP BY 1)
SELECT CAST(year(departure_at) AS INT) AS year, departure_name, count(*) AS trips, count(*) / any_value(total) AS share
FROM u JOIN tot ON tot.year = year(u.departure_at) WHERE departure_name IS NOT NULL GROUP BY 1, 2
"""


def monthly_trip_summary(spark: SparkSession, root: str) -> DataFrame:
    """Dated rows, trips, station names and distance per year and month."""
    return analytics.monthly_trip_summary(_trips(spark, root))


MONTHLY_TRIP_SUMMARY_SQL = DATED_TRIPS_SQL + """
, n AS (SELECT year(departure_at) AS y, month(departure_at) AS m, departure_name AS name FROM d
        UNION SELECT year(departure_at), month(departure_at), return_name FROM d),
ns AS (SELECT y, m, count(name) AS stations FROM n GROUP BY 1, 2),
us AS (SELECT year(departure_at) AS y, month(departure_at) AS m, count(*) AS trips,
              coalesce(sum(CASE WHEN NOT isnan(distance_m) THEN distance_m END), 0.0) AS total_distance_m
       FROM u GROUP BY 1, 2),
rs AS (SELECT year(departure_at) AS y, month(departure_at) AS m, count(*) AS rows FROM d GROUP BY 1, 2)
SELECT CAST(y AS INT) AS year, CAST(m AS INT) AS month, rows, trips, stations, total_distance_m
FROM rs JOIN us USING (y, m) JOIN ns USING (y, m)
"""


def trips_unknown_stations(spark: SparkSession, root: str) -> DataFrame:
    """Trips whose station ids are missing or not in the registry."""
    return analytics.trips_unknown_stations(_trips(spark, root), read_table(spark, root, "stations"))


TRIPS_UNKNOWN_STATIONS_SQL = """
WITH u AS (SELECT DISTINCT * FROM trip_records),
k AS (SELECT u.id, u.departure_id, u.return_id,
             u.departure_id IN (SELECT station_id FROM stations) AS dk,
             u.return_id IN (SELECT station_id FROM stations) AS rk FROM u)
SELECT id, departure_id, return_id, coalesce(dk, false) AS departure_known, coalesce(rk, false) AS return_known
FROM k WHERE NOT coalesce(dk, false) OR NOT coalesce(rk, false)
"""


def station_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Trip station names that differ from the registry name of their id."""
    return analytics.station_name_variants(_trips(spark, root), read_table(spark, root, "stations"))


STATION_NAME_VARIANTS_SQL = """
WITH e AS (SELECT departure_id AS station_id, departure_name AS name_used FROM trip_records
           UNION ALL SELECT return_id, return_name FROM trip_records)
SELECT e.station_id, e.name_used, s.name AS registry_name, count(*) AS occurrences,
       lower(trim(e.name_used)) = lower(trim(s.name)) AS fold_equal
FROM e JOIN stations s ON s.station_id = e.station_id
WHERE e.name_used IS NOT NULL AND e.name_used <> s.name GROUP BY 1, 2, 3
"""


def duplicate_trip_rows(spark: SparkSession, root: str) -> DataFrame:
    """Trip ids delivered more than once, with their copy count."""
    return tr.duplicate_trip_rows(_trips(spark, root))


DUPLICATE_TRIP_ROWS_SQL = """
SELECT id, count(*) AS copies FROM trip_records GROUP BY id HAVING count(*) >= 2
"""


def parse_trip_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed trips, one row per id."""
    return tr.parse_trip_records(_trips(spark, root))


PARSE_TRIP_RECORDS_SQL = r"""
WITH u AS (SELECT DISTINCT * FROM trip_records),
p AS (SELECT *, CASE WHEN regexp_full_match(departure, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                     THEN TRY_CAST(departure AS TIMESTAMP) END AS departure_at FROM u)
SELECT id, departure_at, CAST(month(departure_at) AS INT) AS month, lower(monthname(departure_at)) AS month_name,
       CAST(day(departure_at) AS INT) AS day, departure_name, return_name,
       CASE WHEN NOT isnan(distance_m) THEN distance_m END AS distance_m,
       CASE WHEN NOT isnan(duration_sec) THEN duration_sec END AS duration_sec,
       CASE WHEN NOT isnan(air_temp_c) THEN air_temp_c END AS air_temp_c
FROM p
"""


def trip_time_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Dated trips whose return time contradicts the departure or the recorded duration."""
    return analytics.trip_time_consistency(_trips(spark, root))


TRIP_TIME_CONSISTENCY_SQL = DATED_TRIPS_SQL + r"""
, r AS (SELECT *, CASE WHEN regexp_full_match(return_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                       THEN TRY_CAST(return_time AS TIMESTAMP) END AS return_at FROM u),
e AS (SELECT *, (epoch_us(return_at) - epoch_us(departure_at)) / 1e6 AS elapsed_sec FROM r),
i AS (SELECT id, departure_at, return_at, duration_sec, elapsed_sec,
             CASE WHEN return_at IS NULL THEN 'no_return'
                  WHEN return_at < departure_at THEN 'return_before_departure'
                  WHEN duration_sec IS NOT NULL AND NOT isnan(duration_sec) AND abs(elapsed_sec - duration_sec) > 60
                  THEN 'duration_mismatch' END AS issue FROM e)
SELECT * FROM i WHERE issue IS NOT NULL
"""


def station_capacity_pressure(spark: SparkSession, root: str) -> DataFrame:
    """Daily station departures and arrivals relative to dock capacity."""
    return analytics.station_capacity_pressure(_trips(spark, root), read_table(spark, root, "stations"))


STATION_CAPACITY_PRESSURE_SQL = DATED_TRIPS_SQL + """
, e AS (SELECT CAST(departure_at AS DATE) AS day, departure_id AS station_id, 1 AS d, 0 AS a FROM u
        UNION ALL SELECT CAST(departure_at AS DATE), return_id, 0, 1 FROM u),
f AS (SELECT day, station_id, sum(d)::BIGINT AS departures, sum(a)::BIGINT AS arrivals
      FROM e WHERE station_id IS NOT NULL GROUP BY 1, 2)
SELECT f.day, f.station_id, s.capacity, f.departures, f.arrivals,
       (f.departures + f.arrivals) / s.capacity AS turnover, (f.arrivals - f.departures) / s.capacity AS net_per_dock
FROM f JOIN stations s ON s.station_id = f.station_id WHERE s.capacity > 0
"""
