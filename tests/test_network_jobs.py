"""Sketches within their error bounds, samples, graph jobs against brute force, and models."""

import math
import datetime
from collections import defaultdict

import pytest

from pyspark.sql import functions as F

from dockflow.operators.models import daily_demand_forecast, trip_duration_anomalies
from dockflow.plans import network as jobs
from dockflow.plans.trips import DATED_TRIPS_SQL
from tests.compare import assert_same
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_stations_within_bound(spark, duck, folder):
    got = {(r.year, r.month): r for r in jobs.approx_distinct_stations_by_month(spark, data_dir(folder)).collect()}
    want = duck(folder).execute(DATED_TRIPS_SQL + """
        SELECT year(departure_at), month(departure_at), count(*), count(DISTINCT departure_name),
               count(DISTINCT CASE WHEN departure_id IS NOT NULL AND return_id IS NOT NULL THEN (departure_id, return_id) END)
        FROM d GROUP BY 1, 2""").fetchall()
    assert len(got) == len(want)
    for y, m, trips, stations, routes in want:
        g = got[(y, m)]
        assert g.trips == trips
        assert abs(g.stations - stations) <= 0.05 * stations
        assert abs(g.routes - routes) <= 0.05 * routes


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_bound(spark, duck, folder):
    got = {r.month: r for r in jobs.approx_duration_quantiles_by_month(spark, data_dir(folder)).collect()}
    vals = defaultdict(list)
    for m, d in duck(folder).execute(DATED_TRIPS_SQL + """
            SELECT month(departure_at), duration_sec FROM u
            WHERE duration_sec IS NOT NULL AND NOT isnan(duration_sec) AND duration_sec >= 0""").fetchall():
        vals[m].append(d)
    assert set(got) == set(vals)
    for m, xs in vals.items():
        xs.sort()
        n = len(xs)
        assert got[m].trips == n
        for q, v in ((0.5, got[m].p50), (0.9, got[m].p90), (0.99, got[m].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters(spark, duck, folder):
    got = {r.departure_name: r.trips for r in jobs.approx_top_departure_stations(spark, data_dir(folder)).collect()}
    counts = dict(duck(folder).execute(
        "SELECT departure_name, count(*) FROM trip_records WHERE departure_name IS NOT NULL GROUP BY 1").fetchall())
    n = sum(counts.values())
    for name, c in counts.items():
        if c >= 0.01 * n:
            assert name in got and abs(got[name] - c) <= 0.001 * n
        if c < 0.005 * n:
            assert name not in got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sample_is_reproducible_and_sized(spark, duck, folder):
    a = jobs.sample_trips_by_month(spark, data_dir(folder)).collect()
    b = jobs.sample_trips_by_month(spark, data_dir(folder)).collect()
    assert sorted(a) == sorted(b)
    months = dict(duck(folder).execute(DATED_TRIPS_SQL + "SELECT id, month(departure_at) FROM u").fetchall())
    per = defaultdict(int)
    for r in a:
        assert months[r.id] == r.month
        per[r.month] += 1
    total = defaultdict(int)
    for m in months.values():
        total[m] += 1
    for m, n in total.items():
        assert abs(per[m] - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_routes_daily(spark, duck, folder):
    got = {r.day: r.routes for r in jobs.approx_distinct_routes_daily(spark, data_dir(folder)).collect()}
    want = dict(duck(folder).execute(DATED_TRIPS_SQL + """
        SELECT CAST(departure_at AS DATE), count(DISTINCT (departure_id, return_id)) FROM d
        WHERE departure_id IS NOT NULL AND return_id IS NOT NULL GROUP BY 1""").fetchall())
    assert set(got) == set(want)
    for day, n in want.items():
        assert got[day] == n if n < 100 else abs(got[day] - n) <= 0.05 * n


def _components_brute(pairs, vertices):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in vertices:
        groups[find(v)].append(v)
    return {v: min(g) for g in groups.values() for v in g}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_components_match_union_find(spark, duck, folder):
    got = {r.station_id: r.component for r in jobs.station_components(spark, data_dir(folder)).collect()}
    rows = duck(folder).execute("SELECT departure_id, return_id FROM trip_records").fetchall()
    vertices = {v for r in rows for v in r if v is not None}
    pairs = [(a, b) for a, b in rows if a is not None and b is not None]
    assert got == _components_brute(pairs, vertices)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rank_matches_power_iteration(spark, duck, folder):
    got = {r.station_id: r.rank for r in jobs.station_rank(spark, data_dir(folder)).collect()}
    rows = duck(folder).execute("""SELECT departure_id, return_id, count(*) FROM (SELECT DISTINCT * FROM trip_records)
        WHERE departure_id IS NOT NULL AND return_id IS NOT NULL GROUP BY 1, 2""").fetchall()
    verts = sorted({v for a, b, _ in rows for v in (a, b)})
    out = defaultdict(float)
    for a, _, w in rows:
        out[a] += w
    n = len(verts)
    rank = {v: 1.0 / n for v in verts}
    for _ in range(500):
        dang = sum(rank[v] for v in verts if out[v] == 0)
        new = {v: 0.15 / n + 0.85 * dang / n for v in verts}
        for a, b, w in rows:
            new[b] += 0.85 * rank[a] * w / out[a]
        rank = new
    assert set(got) == set(rank)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for v, r in rank.items():
        assert math.isclose(got[v], r, rel_tol=1e-4)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duration_distance_fit(spark, duck, folder):
    assert_same(jobs.duration_distance_fit(spark, data_dir(folder)), duck(folder), jobs.DURATION_DISTANCE_FIT_SQL, rel=1e-6)


def test_forecast_covers_week_after_end(spark, duck):
    rows = jobs.daily_demand_forecast(spark, data_dir("sf0.01")).collect()
    end = duck("sf0.01").execute(DATED_TRIPS_SQL + "SELECT max(CAST(departure_at AS DATE)) FROM d").fetchone()[0]
    days = sorted({r.day for r in rows})
    assert len(days) == 7 and (days[0] - end).days == 1
    assert all(r.forecast_departures >= 0 for r in rows)
    per_station = defaultdict(int)
    for r in rows:
        per_station[r.station_id] += 1
    assert set(per_station.values()) == {7}


def test_forecast_of_a_held_out_week_beats_the_plain_mean(spark, duck, tmp_path):
    daily = duck("sf0.1").execute(DATED_TRIPS_SQL + """SELECT departure_id, CAST(departure_at AS DATE) AS day, count(*)
        FROM u WHERE departure_id IS NOT NULL GROUP BY 1, 2""").fetchall()
    end = max(day for _, day, _ in daily)
    cut = end - datetime.timedelta(days=7)
    past = spark.read.parquet(f"{data_dir('sf0.1')}/trip_records.parquet").where(F.col("departure") < str(cut + datetime.timedelta(days=1)))
    forecast = {(r.station_id, r.day): r.forecast_departures for r in daily_demand_forecast(past).collect()}
    days = (cut - min(day for _, day, _ in daily)).days + 1
    mean = defaultdict(float)
    for station, day, n in daily:
        if day <= cut:
            mean[station] += n / days
    actual = {(station, day): n for station, day, n in daily if day > cut}
    assert {day for _, day in forecast} == {cut + datetime.timedelta(days=k) for k in range(1, 8)}
    error = sum((v - actual.get(k, 0)) ** 2 for k, v in forecast.items())
    assert error < sum((mean[k[0]] - actual.get(k, 0)) ** 2 for k in forecast)


def test_anomalies_flag_planted_outlier(spark):
    # Made-up trips for the test: one route with steady durations and one far too long trip.
    rows = [(i, f"2020-05-{1 + i % 28:02d} 08:{i % 60:02d}:00", 1, 2, 1000.0, 300.0 + (i % 7))
            for i in range(200)]
    rows.append((999, "2020-05-03 08:30:00", 1, 2, 1000.0, 30000.0))
    df = spark.createDataFrame(rows, "id bigint, departure string, departure_id bigint, return_id bigint, "
                                     "distance_m double, duration_sec double")
    flagged = {r.id: r.direction for r in trip_duration_anomalies(df).collect()}
    assert flagged == {999: "long"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stations_are_in_their_nearest_usage_group(spark, duck, folder):
    profiles = defaultdict(lambda: [0] * 48)
    for station, at in duck(folder).execute(
            DATED_TRIPS_SQL + "SELECT departure_id, departure_at FROM u WHERE departure_id IS NOT NULL").fetchall():
        profiles[station][at.hour + 24 * (at.weekday() >= 5)] += 1
    shares = {s: [n / sum(p) for n in p] for s, p in profiles.items()}
    rows = jobs.station_usage_groups(spark, data_dir(folder)).collect()
    assert {r.station_id: r.departures for r in rows} == {s: sum(p) for s, p in profiles.items()}
    members = defaultdict(list)
    for r in rows:
        members[r.group_no].append(shares[r.station_id])
    assert sorted(members) == [0, 1, 2, 3]
    centres = {g: [sum(x) / len(m) for x in zip(*m)] for g, m in members.items()}
    for r in rows:
        away = {g: math.dist(shares[r.station_id], c) for g, c in centres.items()}
        assert abs(r.distance - away[r.group_no]) < 1e-6 and away[r.group_no] < min(away.values()) + 1e-6
