"""How many bikes are in use at once, and what demand the season, weekday and temperature explain."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions import parse_timestamp, wall_micros
from dockflow.operators.trips import dated_rows, distinct_trips

DAY = 86_400_000_000   # microseconds


def bikes_in_use(trips: DataFrame) -> DataFrame:
    """``(day, peak_bikes, peak_at, bike_hours)`` for every day on which some trip is under way.

    A trip counts from its departure up to, but not at, its return. Departures add a bike and returns
    take one away, so a day needs only its own changes and the number of bikes out at midnight.
    """
    # Parsed times take less room than their texts while copies are found.
    t = distinct_trips(trips.select("id", parse_timestamp("departure").alias("departure_at"), parse_timestamp("return_time").alias("return_at"))
                       .where("return_at > departure_at"))
    ends = F.explode(F.array(F.struct(F.col("departure_at").alias("at"), F.lit(1).cast("bigint").alias("change")),
                             F.struct(F.col("return_at").alias("at"), F.lit(-1).cast("bigint").alias("change"))))
    changes = t.select(ends.alias("e")).select("e.at", "e.change", F.to_date("e.at").alias("day"))
    left = DAY - (wall_micros("at") - wall_micros(F.col("day").cast("timestamp_ntz")))
    days = changes.groupBy("day").agg(F.sum("change").alias("change"), F.sum(F.col("change") * left).alias("micros"))
    # One row a day from here on: the bikes out at each midnight, also on days without a change.
    by_day = Window.orderBy("day")
    out = F.sum("change").over(by_day)
    days = days.withColumns({"carried": out - F.col("change"), "out": out, "next": F.lead("day").over(by_day)})
    quiet = (days.where("out > 0 AND next > date_add(day, 1)")
             .select(F.explode(F.sequence(F.date_add("day", 1), F.date_sub("next", 1))).alias("day"),
                     F.col("out").alias("carried"), F.lit(0).cast("bigint").alias("micros")))
    days = days.select("day", "carried", "micros").union(quiet)
    midnight = days.select(F.col("day").cast("timestamp_ntz").alias("at"), F.col("carried").alias("change"), "day")
    moments = midnight.union(changes.select("at", "change", "day"))
    # All changes of one moment count together.
    bikes = F.sum("change").over(Window.partitionBy("day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    peaks = (moments.withColumn("bikes", bikes).groupBy("day")
             .agg(F.max("bikes").alias("peak_bikes"), F.min_by("at", F.struct(-F.col("bikes"), "at")).alias("peak_at")))
    hours = (F.col("carried") * DAY + F.col("micros")) / 3.6e9
    return peaks.where("peak_bikes > 0").join(days, "day").select("day", "peak_bikes", "peak_at", hours.alias("bike_hours"))


def weather_adjusted_demand(trips: DataFrame) -> DataFrame:
    """``(day, trips, temp_c, expected, ratio)``: each day's trips next to what its circumstances let one expect.

    A Poisson regression gives every weekday and every month of the year a factor, and the day's mean
    temperature one coefficient. Temperatures beyond 60 degrees either way do not count, nor do days without any.
    """
    t = dated_rows(distinct_trips(trips.select("id", "departure", "air_temp_c")))
    temperature = F.when(F.col("air_temp_c").between(-60, 60), F.col("air_temp_c"))
    days = (t.groupBy(F.to_date("departure_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("trips"), F.avg(temperature).alias("temp_c")).where("temp_c IS NOT NULL"))
    days = days.withColumns({"weekday": F.weekday("day"), "month": F.month("day")}).checkpoint()
    seen = {c: sorted(r[0] for r in days.select(c).distinct().collect()) for c in ("weekday", "month")}
    if not seen["month"]:
        return days.select("day", "trips", "temp_c", F.lit(0.0).alias("expected"), F.lit(0.0).alias("ratio"))
    # The first month is the one that the weekdays' factors stand for.
    marks = {f"{c}_{v}": (F.col(c) == v).cast("double") for c, values in seen.items() for v in values[c == "month":]}
    rows = VectorAssembler(inputCols=[*marks, "temp_c"], outputCol="features").transform(days.withColumns(marks))
    fit = GeneralizedLinearRegression(family="poisson", link="log", labelCol="trips", fitIntercept=False, maxIter=100, tol=1e-12)
    expected = F.col("prediction")
    return fit.fit(rows).transform(rows).select("day", "trips", "temp_c", expected.alias("expected"), (F.col("trips") / expected).alias("ratio"))
