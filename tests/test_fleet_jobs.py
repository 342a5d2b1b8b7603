"""Curated trips, fleet planning and the export taken to the three tables."""

from __future__ import annotations

import json
import math
from collections import defaultdict

import pytest

from dockflow.plans import exports, fleet
from dockflow.plans.trips import DATED_TRIPS_SQL
from dockflow.session import new_work_dir
from tests.conftest import data_dir


def _kilometres(a, b):
    (lat1, lon1), (lat2, lon2) = [(math.radians(x), math.radians(y)) for x, y in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(h))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_truck_moves_match_brute_force(spark, duck, folder):
    places = {s: (lat, lon) for s, lat, lon in duck(folder).execute(
        "SELECT station_id, lat, lon FROM stations WHERE lat IS NOT NULL AND lon IS NOT NULL").fetchall()}
    days = defaultdict(dict)
    for day, station, net in duck(folder).execute(fleet.STATION_NET_SQL).fetchall():
        if station in places:
            days[day][station] = net
    want = {}
    for day, net in days.items():
        pairs = sorted((_kilometres(places[a], places[b]), a, b) for a in net if net[a] > 0 for b in net if net[b] < 0)
        for km, a, b in pairs:
            bikes = min(net[a], -net[b])
            if km <= 2 and bikes > 0:
                net[a], net[b] = net[a] - bikes, net[b] + bikes
                want[day, a, b] = bikes
    got = fleet.station_rebalancing_plan(spark, data_dir(folder)).collect()
    assert want and {(r.day, r.from_station_id, r.to_station_id): r.bikes for r in got} == want
    assert all(math.isclose(r.distance_km, _kilometres(places[r.from_station_id], places[r.to_station_id]), rel_tol=1e-9)
               for r in got)


def _items(rows):
    return sorted((r.table_name, r.id, json.dumps(json.loads(r.body), sort_keys=True)) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_export_reaches_the_three_tables(spark, duck, folder):
    work = new_work_dir(spark, "publish")
    items = _items(exports.publish_trip_export(spark, data_dir(folder), work).collect())
    assert items == _items(exports.publish_trip_export(spark, data_dir(folder), work).collect())

    trips = duck(folder).execute(DATED_TRIPS_SQL + "SELECT u.*, lower(monthname(departure_at)) AS m FROM u").fetchdf()
    fields = ["departure", "return_time", "departure_id", "departure_name", "return_id", "return_name",
              "distance_m", "duration_sec", "avg_speed_kmh", "air_temp_c"]
    want = {}
    for row in trips.astype(object).where(trips.notna(), None).to_dict("records"):
        want[str(row["id"])] = {f: row[f] if row[f] != "" else None for f in fields} | {"key": row["m"]}
    got = {i: json.loads(body) for table, i, body in items if table == "data_month"}
    assert got == want

    counts = duck(folder).execute("""
        WITH t AS (SELECT lower(monthname(TRY_CAST(departure AS TIMESTAMP))) AS m, * FROM trip_records
                   WHERE regexp_full_match(departure, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?')
                     AND TRY_CAST(departure AS TIMESTAMP) IS NOT NULL),
        a AS (SELECT m, departure_name AS name, count(*) AS d FROM t WHERE name != '' GROUP BY 1, 2),
        b AS (SELECT m, return_name AS name, count(*) AS r FROM t WHERE name != '' GROUP BY 1, 2)
        SELECT m || '_count', name, d, r FROM a JOIN b USING (m, name)""").fetchall()
    bodies = [json.loads(body) for table, _, body in items if table == "count_month"]
    assert sorted((b["key"], b["name"], b["departure_count"], b["return_count"]) for b in bodies) == sorted(counts)
    means = {(b["key"], i) for table, i, body in items if table == "agv_month" for b in [json.loads(body)]}
    assert means == {(m, str(at.day)) for m, at in zip(trips["m"], trips["departure_at"])}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_expected_demand_meets_the_sums_of_its_fit(spark, duck, folder):
    """At the best fit, expected and real trips have equal sums in every group and weighted by temperature."""
    want = dict(duck(folder).execute(DATED_TRIPS_SQL + """
        SELECT CAST(departure_at AS DATE), (count(*), avg(CASE WHEN NOT isnan(air_temp_c) AND abs(air_temp_c) <= 60 THEN air_temp_c END)) FROM u
        GROUP BY 1 HAVING count(*) FILTER (air_temp_c BETWEEN -60 AND 60) > 0""").fetchall())
    rows = fleet.weather_adjusted_demand(spark, data_dir(folder)).collect()
    assert {r["day"]: r["trips"] for r in rows} == {day: n for day, (n, _) in want.items()}
    sums = defaultdict(lambda: [0.0, 0.0])
    for r in rows:
        assert math.isclose(r["temp_c"], want[r["day"]][1], rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r["ratio"], r["trips"] / r["expected"])
        for group, weight in ((("weekday", r["day"].weekday()), 1), (("month", r["day"].month), 1), ("temperature", r["temp_c"])):
            sums[group][0] += weight * r["trips"]
            sums[group][1] += weight * r["expected"]
    assert all(math.isclose(real, fitted, rel_tol=1e-6) for real, fitted in sums.values())
