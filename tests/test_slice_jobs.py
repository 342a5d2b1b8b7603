"""Month slices, landed month files, count files and packed items."""

import json
import math
from pathlib import Path

import pytest

from dockflow.plans import slices as jobs
from dockflow.plans import trips as trip_jobs
from dockflow.sources import files as fs
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    (jobs.split_trips_by_month, jobs.SPLIT_TRIPS_BY_MONTH_SQL),
    (jobs.month_slice_scan, jobs.MONTH_SLICE_SCAN_SQL),
    (jobs.compact_month_slices, jobs.COMPACT_MONTH_SLICES_SQL),
    (jobs.prepare_months, jobs.PREPARE_MONTHS_SQL),
    (jobs.quarantine_undated_trips, jobs.QUARANTINE_UNDATED_TRIPS_SQL),
    (jobs.measure_outliers, jobs.MEASURE_OUTLIERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_slice_job_matches_sql(spark, duck, folder, job, sql):
    assert_same(job(spark, data_dir(folder)), duck(folder), sql)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_station_counts_file_is_may_flow(spark, duck, folder):
    got = jobs.station_counts_file(spark, data_dir(folder)).collect()
    flow = {(r.name, r.departure_count, r.return_count)
            for r in trip_jobs.station_flow_by_month(spark, data_dir(folder)).collect() if r.month == 5}
    assert {(r.name, r.departure_count, r.return_count) for r in got} == flow
    assert sorted(r.id for r in got) == list(range(len(got)))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pack_count_items(spark, folder):
    got = jobs.pack_count_items(spark, data_dir(folder)).collect()
    flow = {(r.name, r.departure_count, r.return_count)
            for r in trip_jobs.station_flow_by_month(spark, data_dir(folder)).collect() if r.month == 5}
    bodies = [json.loads(r.body) for r in got]
    assert {(b["name"], b["departure_count"], b["return_count"]) for b in bodies} == flow
    assert all(b["key"] == "may_count" for b in bodies)
    assert sorted(int(r.id) for r in got) == list(range(len(got)))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pack_trip_items(spark, duck, folder):
    got = {r.id: json.loads(r.body) for r in jobs.pack_trip_items(spark, data_dir(folder)).collect()}
    rows = duck(folder).execute(jobs.DATED_ROWS_SQL.replace("d AS (", "x AS (") + """
        SELECT DISTINCT t.id, t.departure, t.return_time, t.departure_id, t.departure_name, t.return_id, t.return_name,
               t.distance_m, t.duration_sec, t.avg_speed_kmh, t.air_temp_c, lower(monthname(t.departure_at)) FROM t""").fetchall()
    want = {}
    for r in rows:
        vals = [None if isinstance(v, float) and math.isnan(v) else v for v in r[1:]]
        want[str(r[0])] = dict(zip(jobs.PACK_FIELDS + ["key"], vals))
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pack_daily_average_items(spark, folder):
    got = {(r.id, json.loads(r.body)["key"]): json.loads(r.body) for r in jobs.pack_daily_average_items(spark, data_dir(folder)).collect()}
    want = trip_jobs.daily_averages_by_month(spark, data_dir(folder)).collect()
    from dockflow.functions import MONTH_NAMES
    assert len(got) == len(want)
    for r in want:
        b = got[(str(r.day), MONTH_NAMES[r.month - 1])]
        for m in ("distance_m", "duration_sec", "air_temp_c"):
            assert (b[m] is None and getattr(r, m) is None) or math.isclose(b[m], getattr(r, m), rel_tol=1e-9)


def test_pack_trip_items_text(spark):
    rows = jobs.pack_trip_items_text(spark, data_dir("odd")).collect()
    assert len({r.id for r in rows}) == len(rows)
    lines = rows[0].body.split("\n")
    assert [ln.split()[0] for ln in lines] == jobs.PACK_FIELDS + ["key"]
    assert len({len(ln) for ln in lines}) == 1


def test_slices_are_compacted_where_their_files_are_read(spark, tmp_path):
    source, root = f"{tmp_path}/parts", f"{tmp_path}/whole"
    rows = spark.range(0, 60, 1, 6).selectExpr("id", "'two\\nlines' AS name", "IF(id % 3 = 0, 'may', 'june') AS month_name")
    rows.write.options(**fs.CSV_WRITE_OPTIONS).partitionBy("month_name").csv(source)
    parts = fs.csv_scan_typed(spark, source, "id BIGINT, name STRING, month_name STRING")
    fs.compact_partitions(parts, "month_name", source, root)
    assert sorted(f.parent.name for f in Path(root).rglob("*.csv.gz")) == ["month_name=june", "month_name=may"]
    back = fs.csv_scan_typed(spark, root, "id BIGINT, name STRING, month_name STRING")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))
