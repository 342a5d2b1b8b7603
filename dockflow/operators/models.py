"""Models learned from all trips: duration by distance, demand, odd durations and station groups.

Every model is fitted with aggregations (sums, regression aggregates, sketched quantiles)
that combine map-side, so fitting is one pass per level and scales with the data; scoring
is a join of the trips with the small fitted tables.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.operators.trips import dated_rows, distinct_trips


def duration_distance_fit(trips: DataFrame, max_distance_m: float = 100000.0, max_duration_sec: float = 86400.0) -> DataFrame:
    """Per month of year: least-squares ``duration = intercept + slope * distance`` and its r2."""
    t = dated_rows(distinct_trips(trips.select("id", "departure", "distance_m", "duration_sec")))
    x, y = F.col("distance_m"), F.col("duration_sec")
    t = t.where(x.between(0, max_distance_m) & y.between(0, max_duration_sec) & ~F.isnan(x) & ~F.isnan(y))
    fit = t.groupBy("month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.var_pop(x).alias("_vx"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_r2(y, x).alias("r2"))
    return fit.where(F.col("_vx") > 0).drop("_vx")


def daily_demand_forecast(trips: DataFrame, horizon_days: int = 7, half_life_days: float = 28.0) -> DataFrame:
    """Forecast departures per station for each of the ``horizon_days`` after the last dated day.

    The forecast is the station's mean on the same weekday over all days since its first trip, days
    without trips included. A day counts half as much for every ``half_life_days`` of its age. The
    station's mean over all weekdays joins in with the weight of one day of today, which steadies
    stations that have seen few such weekdays.
    """
    t = dated_rows(distinct_trips(trips.select("id", "departure", "departure_id")))
    # One scan of the trips: trips per (station, day) over the whole history, trips without a
    # station included so the last dated day is that of any dated trip. The result (at most
    # stations x days rows) is checkpointed, so finding the last day reads only it.
    per_day = (t.groupBy(F.col("departure_id").alias("station_id"), F.to_date("departure_at").alias("d"))
               .agg(F.count(F.lit(1)).alias("n")).checkpoint())
    end = per_day.select(F.max("d")).scalar()
    keep = 0.5 ** (1 / half_life_days)

    def weight(days, step: int = 1):
        """Weight of that many days, ``step`` days apart, the last of them today."""
        return (1 - F.pow(F.lit(keep), days * step)) / (1 - keep**step)

    aged = (per_day.where(F.col("station_id").isNotNull())
            .withColumn("aged", F.col("n") * F.pow(F.lit(keep), F.date_diff(F.lit(end), "d"))))
    per_weekday = aged.groupBy("station_id", F.weekday("d").alias("wd")).agg(F.sum("aged").alias("on_weekday"))
    level = (aged.groupBy("station_id")
             .agg(F.sum("aged").alias("total"), (F.date_diff(F.lit(end), F.min("d")) + 1).alias("days"))
             .withColumn("mean", F.col("total") / weight(F.col("days"))))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon_days)))
    days = (level.withColumn("ahead", ahead).withColumn("day", F.date_add(F.lit(end), F.col("ahead")))
            .withColumn("wd", F.weekday("day")))
    age = F.pmod(-F.col("ahead"), F.lit(7))  # of the last such weekday
    seen = F.greatest(F.floor((F.col("days") - 1 - age) / 7) + 1, F.lit(0))
    weekday_weight = F.pow(F.lit(keep), age) * weight(seen, 7)
    forecast = (F.coalesce("on_weekday", F.lit(0.0)) + F.col("mean")) / (weekday_weight + 1)
    return (days.join(per_weekday, ["station_id", "wd"], "left")
            .select("station_id", "day", (F.col("wd") + 1).alias("weekday"), forecast.alias("forecast_departures")))


def trip_duration_anomalies(trips: DataFrame, z_threshold: float = 4.0, prior_trips: int = 20,
                            accuracy: int = 1000) -> DataFrame:
    """Trips whose duration is far from what their route, distance and hour predict.

    Model: log duration = a_h + b_h * log(1 + distance), fitted per hour of departure over
    all valid trips. Residuals are then centred by the route's median and scaled by its
    interquartile range (IQR / 1.349 estimates a standard deviation robustly), both from
    one sketched-quantile aggregation per route. The quantiles of all residuals join in with the
    weight of ``prior_trips`` trips, so a route counts for more the more trips it has. A trip is flagged when
    its robust z-score exceeds ``z_threshold`` in either direction.

    The whole model is one query: the hour fit (24 rows) and the global quantiles (1 row)
    are broadcast by construction, and the per-route table is joined back by route.
    """
    t = dated_rows(distinct_trips(trips.select("id", "departure", "departure_id", "return_id",
                                               "distance_m", "duration_sec"), exact=True))
    t = t.where(F.col("departure_id").isNotNull() & F.col("return_id").isNotNull()
                & (F.col("duration_sec") > 0) & (F.col("distance_m") >= 0)
                & ~F.isnan("duration_sec") & ~F.isnan("distance_m"))
    t = (t.withColumn("hour", F.hour("departure_at"))
         .withColumn("x", F.log1p("distance_m")).withColumn("y", F.log("duration_sec")))
    fit = t.groupBy("hour").agg(F.regr_intercept("y", "x").alias("a"), F.regr_slope("y", "x").alias("b"),
                                F.avg("y").alias("ybar"))
    fit = fit.select("hour", F.coalesce("a", "ybar").alias("a"), F.coalesce("b", F.lit(0.0)).alias("b"))
    scored = t.join(F.broadcast(fit), "hour").withColumn("r", F.col("y") - F.col("a") - F.col("b") * F.col("x"))
    quartiles = F.percentile_approx("r", [0.25, 0.5, 0.75], accuracy)
    routes = (scored.groupBy("departure_id", "return_id")
              .agg(F.count(F.lit(1)).alias("n"), quartiles.alias("q")))
    overall = scored.agg(quartiles.alias("gq")).withColumn("_one", F.lit(1))
    q = F.zip_with("q", "gq", lambda own, all_: (own * F.col("n") + all_ * prior_trips) / (F.col("n") + prior_trips))
    routes = (routes.withColumn("_one", F.lit(1)).join(F.broadcast(overall), "_one")
              .select("departure_id", "return_id", q[1].alias("center"),
                      F.greatest((q[2] - q[0]) / F.lit(1.349), F.lit(1e-3)).alias("scale")))
    z = (F.col("r") - F.col("center")) / F.col("scale")
    expected = F.exp(F.col("a") + F.col("b") * F.col("x") + F.col("center"))
    out = (scored.join(routes, ["departure_id", "return_id"])
           .select("id", "departure_id", "return_id", "departure_at", "distance_m", "duration_sec",
                   expected.alias("expected_duration_sec"), z.alias("z_score")))
    return (out.where(F.abs(F.col("z_score")) > z_threshold)
            .withColumn("direction", F.when(F.col("z_score") > 0, F.lit("long")).otherwise(F.lit("short"))))


def station_profiles(trips: DataFrame) -> DataFrame:
    """Per departure station its trips and their shares over 48 hours: Monday to Friday, then the weekend."""
    t = dated_rows(distinct_trips(trips.select("id", "departure", "departure_id"))).where("departure_id IS NOT NULL")
    hour = F.hour("departure_at") + F.when(F.weekday("departure_at") >= 5, 24).otherwise(0)
    per_hour = t.groupBy(F.col("departure_id").alias("station_id"), hour.alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    shares = [F.sum(F.when(F.col("hour") == h, F.col("n")).otherwise(0)) / F.sum("n") for h in range(48)]
    return per_hour.groupBy("station_id").agg(F.sum("n").alias("departures"), F.array(*shares).alias("profile"))


def usage_groups(trips: DataFrame, groups: int = 4, attempts: int = 20) -> DataFrame:
    """Stations grouped by when they are used: k-means over their hourly profiles, run until nothing moves.

    Starting points that leave a group empty are tried again from others. Fewer different profiles
    than ``groups`` give as many groups as there are profiles.
    """
    stations = station_profiles(trips).withColumn("features", array_to_vector("profile")).checkpoint()
    wanted = stations.select("profile").distinct().limit(groups).count()
    for seed in range(attempts if wanted else 0):
        model = KMeans(k=groups, seed=seed, maxIter=500, tol=1e-12).fit(stations)
        if sum(n > 0 for n in model.summary.clusterSizes) == wanted:
            centres = F.array(*[F.array(*map(F.lit, c.tolist())) for c in model.clusterCenters()])
            squares = F.zip_with("profile", F.get(centres, F.col("prediction")), lambda a, b: (a - b) * (a - b))
            distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
            return model.transform(stations).select("station_id", "departures", F.col("prediction").alias("group_no"), distance.alias("distance"))
    if wanted:
        raise RuntimeError(f"no grouping without an empty group in {attempts} attempts")
    return stations.select("station_id", "departures", F.lit(0).alias("group_no"), F.lit(0.0).alias("distance"))
