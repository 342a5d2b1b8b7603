"""Trip analytics over the typed trips: routes, flows, profiles, shares and spans.

Inputs are the raw trip rows; each function states whether it counts rows (repeats kept)
or trips (one per id). All work is built-in aggregation; windows run only over already
aggregated tables, partitioned by a calendar field and bounded by the route count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions import clean, clean_nonneg, micros_between, parse_timestamp, seconds_between
from dockflow.operators.trips import dated_rows, distinct_trips
from dockflow.session import broadcast_if_small


def top_routes_by_month(trips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest (departure_name, return_name) pairs per month of year, rows counted."""
    rows = (dated_rows(trips.select("departure", "departure_name", "return_name"))
            .where(F.col("departure_name").isNotNull() & F.col("return_name").isNotNull()))
    routes = rows.groupBy("month", "departure_name", "return_name").agg(F.count(F.lit(1)).alias("trips"))
    w = Window.partitionBy("month").orderBy(F.col("trips").desc(), "departure_name", "return_name")
    return (routes.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("month", "rank", "departure_name", "return_name", "trips"))


def station_net_flow_daily(trips: DataFrame) -> DataFrame:
    """Departures, arrivals and net gain per (calendar day, station id), trips counted once."""
    t = dated_rows(distinct_trips(trips.select("id", "departure", "departure_id", "return_id")))
    ends = F.explode(F.array(
        F.struct(F.col("departure_id").alias("station_id"), F.lit(1).alias("d"), F.lit(0).alias("a")),
        F.struct(F.col("return_id").alias("station_id"), F.lit(0).alias("d"), F.lit(1).alias("a")),
    ))
    flow = (t.select(F.to_date("departure_at").alias("day"), ends.alias("e"))
            .select("day", "e.*").where(F.col("station_id").isNotNull())
            .groupBy("day", "station_id")
            .agg(F.sum("d").cast("bigint").alias("departures"), F.sum("a").cast("bigint").alias("arrivals")))
    return flow.withColumn("net", F.col("arrivals") - F.col("departures"))


def hourly_departure_profile(trips: DataFrame) -> DataFrame:
    """Trips and mean valid duration per ISO weekday (Monday = 1) and hour of departure."""
    t = dated_rows(distinct_trips(trips.select("id", "departure", "duration_sec")))
    return (t.groupBy((F.weekday("departure_at") + 1).alias("weekday"), F.hour("departure_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips"), F.avg(clean_nonneg("duration_sec")).alias("mean_duration_sec")))


def station_flow_by_city(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Trips and total distance between the cities of the departure and return stations."""
    t = dated_rows(distinct_trips(trips.select("id", "departure", "departure_id", "return_id", "distance_m")))
    cities = broadcast_if_small(stations.select("station_id", "city").dropDuplicates(["station_id"]))
    frm = cities.select(F.col("station_id").alias("departure_id"), F.col("city").alias("from_city"))
    to = cities.select(F.col("station_id").alias("return_id"), F.col("city").alias("to_city"))
    joined = t.join(frm, "departure_id", "inner").join(to, "return_id", "inner")
    return (joined.groupBy("month", "from_city", "to_city")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.coalesce(F.sum(clean("distance_m")), F.lit(0.0)).alias("total_distance_m")))


def temperature_band_usage(trips: DataFrame, width: int = 5) -> DataFrame:
    """Trips and mean valid distance and duration per ``width``-degree temperature band."""
    t = distinct_trips(trips.select("id", "air_temp_c", "distance_m", "duration_sec"))
    t = t.where(clean("air_temp_c").isNotNull())
    band = (F.floor(F.col("air_temp_c") / width) * width).cast("int")
    return (t.groupBy(band.alias("band_low"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.avg(clean_nonneg("distance_m")).alias("mean_distance_m"),
                 F.avg(clean_nonneg("duration_sec")).alias("mean_duration_sec")))


def round_trip_share_by_month(trips: DataFrame) -> DataFrame:
    """Per month of year, the share of trips that return to their departure station."""
    t = dated_rows(distinct_trips(trips.select("id", "departure", "departure_id", "return_id")))
    t = t.where(F.col("departure_id").isNotNull() & F.col("return_id").isNotNull())
    out = t.groupBy("month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum((F.col("departure_id") == F.col("return_id")).cast("long")).alias("round_trips"))
    return out.withColumn("share", F.col("round_trips") / F.col("trips"))


def station_activity_span(trips: DataFrame) -> DataFrame:
    """First and last departure, active days and trips per departure station id."""
    t = dated_rows(trips.select("id", "departure", "departure_id")).where(F.col("departure_id").isNotNull())
    # Times fold into one row per station and day at once, so only bare ids are kept apart to count trips.
    days = t.groupBy("departure_id", F.to_date("departure_at").alias("d")).agg(
        F.min("departure_at").alias("lo"), F.max("departure_at").alias("hi"))
    spans = days.groupBy("departure_id").agg(
        F.min("lo").alias("first_departure"), F.max("hi").alias("last_departure"), F.count(F.lit(1)).alias("active_days"))
    counts = t.select("departure_id", "id").distinct().groupBy("departure_id").agg(F.count("id").alias("trips"))
    return spans.join(counts, "departure_id").select("departure_id", "first_departure", "last_departure", "active_days", "trips")


def late_trip_rows(trips: DataFrame, min_lag_sec: int = 86400, block_size: int = 1 << 20) -> DataFrame:
    """Trips whose departure is more than ``min_lag_sec`` before the latest departure of a smaller id.

    The running maximum over ids is computed in fixed id blocks of ``block_size``: one
    window per block (bounded by the block width) and one small window over the block
    maxima, joined back, so no task holds more than one block.
    """
    t = (dated_rows(trips.select("id", "departure"))
         .groupBy("id").agg(F.first("departure_at").alias("departure_at"))
         .withColumn("block", F.floor(F.col("id") / block_size).cast("bigint")))
    in_block = Window.partitionBy("block").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    t = t.withColumn("block_hw", F.max("departure_at").over(in_block))
    blocks = t.groupBy("block").agg(F.max("departure_at").alias("bmax"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("prior_hw", F.max("bmax").over(earlier)).select("block", "prior_hw")
    t = t.join(blocks, "block", "left").withColumn("high_water", F.greatest("block_hw", "prior_hw"))
    late = t.where(micros_between("departure_at", "high_water") > min_lag_sec * 1_000_000)
    return late.select("id", F.col("departure_at").alias("departure"),
                       seconds_between("departure_at", "high_water").alias("lag_sec"))


def station_pair_matrix(trips: DataFrame) -> DataFrame:
    """Trips and total valid duration per (departure_id, return_id) over all history."""
    t = distinct_trips(trips.select("id", "departure_id", "return_id", "duration_sec"))
    t = t.where(F.col("departure_id").isNotNull() & F.col("return_id").isNotNull())
    return (t.groupBy("departure_id", "return_id")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.coalesce(F.sum(clean_nonneg("duration_sec")), F.lit(0.0)).alias("total_duration_sec")))


def hot_station_share(trips: DataFrame) -> DataFrame:
    """Each departure name's share of the year's dated trips (null names count in the total)."""
    t = dated_rows(distinct_trips(trips.select("id", "departure", "departure_name")))
    per = t.groupBy("year", "departure_name").agg(F.count(F.lit(1)).alias("trips"))
    totals = per.groupBy("year").agg(F.sum("trips").alias("total"))
    return (per.where(F.col("departure_name").isNotNull()).join(totals, "year")
            .select("year", "departure_name", "trips", (F.col("trips") / F.col("total")).alias("share")))


def monthly_trip_summary(trips: DataFrame) -> DataFrame:
    """Per (year, month): dated rows, distinct trips, distinct station names and total distance.

    One scan: every dated row yields one id fact and two name facts; a first aggregation
    folds repeats per fact and a second sums per month.
    """
    t = dated_rows(trips.select("id", "departure", "departure_name", "return_name", "distance_m"))
    facts = F.explode(F.array(
        F.struct(F.lit("id").alias("kind"), F.col("id").cast("string").alias("value"), clean("distance_m").alias("dist")),
        F.struct(F.lit("name").alias("kind"), F.col("departure_name").alias("value"), F.lit(None).cast("double").alias("dist")),
        F.struct(F.lit("name").alias("kind"), F.col("return_name").alias("value"), F.lit(None).cast("double").alias("dist")),
    ))
    per_fact = (t.select("year", "month", facts.alias("f")).select("year", "month", "f.*")
                .where(F.col("value").isNotNull())
                .groupBy("year", "month", "kind", "value")
                .agg(F.count(F.lit(1)).alias("n"), F.first("dist").alias("dist")))
    is_id = F.col("kind") == "id"
    return (per_fact.groupBy("year", "month")
            .agg(F.sum(F.when(is_id, F.col("n"))).alias("rows"),
                 F.count(F.when(is_id, F.lit(1))).alias("trips"),
                 F.count(F.when(~is_id, F.lit(1))).alias("stations"),
                 F.coalesce(F.sum(F.when(is_id, F.col("dist"))), F.lit(0.0)).alias("total_distance_m"))
            .select("year", "month", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    "trips", "stations", "total_distance_m"))


def trips_unknown_stations(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Distinct trips whose departure or return id is null or not in the station registry."""
    t = distinct_trips(trips.select("id", "departure_id", "return_id"))
    known = broadcast_if_small(stations.select("station_id").distinct())
    dk = known.select(F.col("station_id").alias("departure_id"), F.lit(True).alias("departure_known"))
    rk = known.select(F.col("station_id").alias("return_id"), F.lit(True).alias("return_known"))
    j = (t.join(dk, "departure_id", "left").join(rk, "return_id", "left")
         .select("id", "departure_id", "return_id",
                 F.coalesce("departure_known", F.lit(False)).alias("departure_known"),
                 F.coalesce("return_known", F.lit(False)).alias("return_known")))
    return j.where(~F.col("departure_known") | ~F.col("return_known"))


def fold_name(c):
    """A station name with surrounding white space removed and letters lower-cased (Unicode-aware)."""
    return F.lower(F.regexp_replace(c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))


def station_name_variants(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Names used in trips that differ from the registry name of their station id."""
    ends = F.explode(F.array(
        F.struct(F.col("departure_id").alias("station_id"), F.col("departure_name").alias("name_used")),
        F.struct(F.col("return_id").alias("station_id"), F.col("return_name").alias("name_used")),
    ))
    used = (trips.select(ends.alias("e")).select("e.*")
            .where(F.col("station_id").isNotNull() & F.col("name_used").isNotNull())
            .groupBy("station_id", "name_used").agg(F.count(F.lit(1)).alias("occurrences")))
    reg = broadcast_if_small(stations.select("station_id", F.col("name").alias("registry_name")))
    return (used.join(reg, "station_id", "inner")
            .where(F.col("name_used") != F.col("registry_name"))
            .select("station_id", "name_used", "registry_name", "occurrences",
                    (fold_name(F.col("name_used")) == fold_name(F.col("registry_name"))).alias("fold_equal")))


def trip_time_consistency(trips: DataFrame, tolerance_sec: int = 60) -> DataFrame:
    """Dated trips whose return time contradicts the departure or the recorded duration.

    ``issue`` is ``no_return`` when the return text is not a real date-time,
    ``return_before_departure`` when it is earlier than the departure, and
    ``duration_mismatch`` when the elapsed wall-clock time differs from ``duration_sec``
    (when present) by more than ``tolerance_sec``.
    """
    t = dated_rows(distinct_trips(trips.select("id", "departure", "return_time", "duration_sec"), exact=True))
    t = t.withColumn("return_at", parse_timestamp("return_time"))
    elapsed = micros_between("departure_at", "return_at") / F.lit(1_000_000.0)
    dur = clean(F.col("duration_sec"))
    issue = (F.when(F.col("return_at").isNull(), F.lit("no_return"))
             .when(F.col("return_at") < F.col("departure_at"), F.lit("return_before_departure"))
             .when(dur.isNotNull() & (F.abs(elapsed - dur) > tolerance_sec), F.lit("duration_mismatch")))
    return (t.select("id", "departure_at", "return_at", "duration_sec", elapsed.alias("elapsed_sec"), issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def station_capacity_pressure(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Daily departures and arrivals per registry station relative to its dock capacity.

    ``turnover`` is (departures + arrivals) / capacity and ``net_per_dock`` is
    (arrivals - departures) / capacity; stations without a positive capacity are left out.
    """
    flow = station_net_flow_daily(trips)
    cap = broadcast_if_small(stations.where(F.col("capacity") > 0).select("station_id", "capacity"))
    return (flow.join(cap, "station_id", "inner")
            .select("day", "station_id", "capacity", "departures", "arrivals",
                    ((F.col("departures") + F.col("arrivals")) / F.col("capacity")).alias("turnover"),
                    (F.col("net") / F.col("capacity")).alias("net_per_dock")))
