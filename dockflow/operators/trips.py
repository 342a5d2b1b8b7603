"""Trip rows: dating, de-duplication, typed parsing and quarantine of undated rows.

The export repeats whole rows when chunks are re-delivered; rows sharing an ``id`` are
identical. Queries that count *rows* keep the repeats, queries that count *trips* collapse
them. De-duplication is an aggregation whose partial (map-side) step folds copies before
the shuffle, so a heavily repeated id never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions import clean, day_of_month, month_name, month_of_year, parse_timestamp
from dockflow.session import broadcast_if_small

MEASURES = ("distance_m", "duration_sec", "air_temp_c")


def with_departure_at(df: DataFrame, text_col: str = "departure", out: str = "departure_at") -> DataFrame:
    """Add the parsed departure (null for undated text); parsing happens once, here."""
    return df.withColumn(out, parse_timestamp(text_col))


def dated_rows(df: DataFrame, text_col: str = "departure") -> DataFrame:
    """Rows whose departure is a real date-time, with ``departure_at``, ``year``, ``month``, ``day``."""
    ts = parse_timestamp(text_col)
    return (df.withColumn("departure_at", ts)
            .where(F.col("departure_at").isNotNull())
            .withColumn("year", F.year("departure_at"))
            .withColumn("month", month_of_year("departure_at"))
            .withColumn("day", day_of_month("departure_at")))


def month_filter(df: DataFrame, ts_col: str, month: int) -> DataFrame:
    """Rows whose timestamp falls in month of year ``month`` (1..12), any year."""
    return df.where(month_of_year(ts_col) == month)


def project_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Keep the columns named in ``mapping``, renamed to its values, in that order."""
    return df.select(*[F.col(old).alias(new) for old, new in mapping.items()])


def distinct_trips(df: DataFrame, id_col: str = "id", exact: bool = False) -> DataFrame:
    """One row per trip id; copies are identical, so any copy stands for the trip.

    Because copies are identical, de-duplicating whole rows leaves one row per id, and that
    runs as a hash aggregation keyed by the row (no sort). Grouping folds -0.0 into 0.0, so
    jobs that output the raw measure values pass ``exact=True``, which keeps one copy of each
    id unchanged (an aggregation on ``id`` alone that sorts each partition).
    """
    return df.dropDuplicates([id_col]) if exact else df.distinct()


def parse_trip_records(trips: DataFrame) -> DataFrame:
    """Typed trips: one row per id, departure parsed once, calendar fields, NaN made null."""
    t = distinct_trips(trips.select("id", "departure", "departure_name", "return_name", *MEASURES), exact=True)
    ts = parse_timestamp("departure")
    return t.select(
        "id",
        ts.alias("departure_at"),
        month_of_year(ts).alias("month"),
        month_name(ts).alias("month_name"),
        day_of_month(ts).alias("day"),
        "departure_name",
        "return_name",
        *[clean(m).alias(m) for m in MEASURES],
    )


def trips_with_status(trips: DataFrame) -> DataFrame:
    """Every trip id with ``status`` 'quarantined' (undated) or 'accepted', raw text kept."""
    ids = (trips.select("id", "departure")
           .groupBy("id")
           .agg(F.first("departure", ignorenulls=False).alias("departure"),
                F.count(F.lit(1)).alias("occurrences")))
    status = F.when(parse_timestamp("departure").isNull(), F.lit("quarantined")).otherwise(F.lit("accepted"))
    return ids.withColumn("status", status)


def duplicate_trip_rows(trips: DataFrame) -> DataFrame:
    """Ids delivered in two or more rows, with the number of copies."""
    return (trips.groupBy("id").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


OUTLIER_LIMITS = {"max_duration_sec": 86400.0, "max_distance_m": 100000.0}


def outlier_reason(distance="distance_m", duration="duration_sec",
                   max_duration_sec: float = 86400.0, max_distance_m: float = 100000.0):
    """The first reason a trip's measures cannot be true, or null when they can."""
    d, t = F.col(distance), F.col(duration)
    missing = d.isNull() | t.isNull() | F.isnan(d) | F.isnan(t)
    return (F.when(missing, F.lit("missing"))
            .when((d < 0) | (t < 0), F.lit("negative"))
            .when(t > max_duration_sec, F.lit("too_long"))
            .when(d > max_distance_m, F.lit("too_far")))


def measure_outliers(trips: DataFrame) -> DataFrame:
    """Distinct trips with a reason their distance or duration cannot be true."""
    t = distinct_trips(trips.select("id", "distance_m", "duration_sec"), exact=True)
    return t.withColumn("reason", outlier_reason()).where(F.col("reason").isNotNull())


def known_stations(trips: DataFrame, stations: DataFrame, id_col: str, name_col: str, out: str) -> DataFrame:
    """Add ``out``: the trip end's station id if listed, else that of the station of the same name.

    Names compare without case and surrounding white space; of several stations the least id counts.
    """
    def folded(name):
        return F.lower(F.upper(F.regexp_replace(name, r"(?U)^\s+|\s+\z", "")))

    ids = stations.select(F.col("station_id").alias("_id")).distinct()
    names = stations.groupBy(folded("name").alias("_name")).agg(F.min("station_id").alias("_named"))
    return (trips.join(broadcast_if_small(ids), F.col(id_col) == F.col("_id"), "left")
            .join(broadcast_if_small(names), folded(name_col) == F.col("_name"), "left")
            .withColumn(out, F.coalesce("_id", "_named")).drop("_id", "_name", "_named"))


def curate_trips(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Every trip once, typed and with repaired station ids; ``reason`` tells why a trip is unusable."""
    t = distinct_trips(trips.select("id", "departure", "departure_id", "departure_name", "return_id", "return_name",
                                    *MEASURES), exact=True)
    t = known_stations(t, stations, "departure_id", "departure_name", "from_station_id")
    t = known_stations(t, stations, "return_id", "return_name", "to_station_id")
    t = with_departure_at(t).withColumns({m: clean(m) for m in MEASURES})
    unknown = F.col("from_station_id").isNull() | F.col("to_station_id").isNull()
    reason = (F.when(F.col("departure_at").isNull(), F.lit("undated")).when(unknown, F.lit("unknown_station"))
              .otherwise(outlier_reason()))
    return t.select("id", "departure_at", "from_station_id", "to_station_id", *MEASURES, reason.alias("reason"))
