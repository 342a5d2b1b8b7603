"""Landing areas: files of several layouts, bundles, the stream of landed files, snapshots and expiring state.

All files and arrivals are made up for the tests.
"""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from dockflow.operators.bundles import plan_bundles
from dockflow.plans import intake, slices, snapshots, streams
from dockflow.session import new_work_dir
from dockflow.sources.files import csv_scan, land_dataset
from dockflow.sources.layouts import scan_layouts
from dockflow.streaming import jobs as sj
from tests.compare import assert_same
from tests.conftest import data_dir

TRIPS = ("id BIGINT, departure STRING, return_time STRING, departure_id BIGINT, departure_name STRING, return_id BIGINT, "
         "return_name STRING, distance_m DOUBLE, duration_sec DOUBLE, avg_speed_kmh DOUBLE, air_temp_c DOUBLE")


def land(root, files: dict[str, str]) -> str:
    for key, text in files.items():
        folder = os.path.join(root, f"object_key={key}")
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, "part-0.csv"), "w", newline="") as f:
            f.write(text)
    return str(root)


def test_layouts_join_by_name_and_broken_records_are_set_apart(spark, tmp_path):
    landing = land(tmp_path, {
        "a.csv": ',departure,departure_name\n1,d1,"Main\nSquare, ""old"""\n\n2,d2\n3,d3,x,y\n4,,z\n',
        "b.csv": 'departure_name,id,departure\nnorth,5,d5\n"never closed,6,d6\n7,8,9\n',
        "c.csv": 'id,other\n1,2\n', "d.csv": "", "e.csv": "departure\nonly\n"})
    rows = scan_layouts(spark, landing, {"id": ["id"], "departure": ["departure"], "name": ["missing", "departure_name"]}, "departure").collect()
    good = {tuple(r[:1]) + tuple(r[2:5]) for r in rows if r["readable"]}
    assert good == {("a.csv", "1", "d1", 'Main\nSquare, "old"'), ("a.csv", "4", None, "z"), ("b.csv", "5", "d5", "north"),
                    ("e.csv", None, "only", None)}
    broken = [(r["object_key"], r["raw"]) for r in rows if not r["readable"]]
    assert all(tuple(r[2:5]) == (None, None, None) for r in rows if not r["readable"])
    assert sorted(k for k, _ in broken) == ["a.csv", "a.csv", "b.csv"] and ("a.csv", "2,d2") in broken
    assert scan_layouts(spark, landing, {"id": ["id"]}, "no such column").collect() == []


def test_many_layouts_are_read_in_one_pass(spark, tmp_path):
    landing = land(tmp_path, {f"f{k}.csv": f'{"x," * k}departure\n{"1," * k}"d{k}\n, ""5"" "\n\n{"2," * k}5" wide\n{"3," * k}"open' for k in range(6)})
    rows = scan_layouts(spark, landing, {"departure": ["departure"]}, "departure")
    assert rows._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    want = {(f"f{k}.csv", True, f'd{k}\n, "5" ', None) for k in range(6)} | {(f"f{k}.csv", True, '5" wide', None) for k in range(6)}
    assert {tuple(r) for r in rows.collect()} == want | {(f"f{k}.csv", False, None, f'{"3," * k}"open') for k in range(6)}


def test_month_files_keep_line_breaks_and_report_empty_count_files(spark, tmp_path):
    rows = [(k, f"2020-05-0{k} 08:00:00", None, 1, "Main\nSquare", 2, "Main\nSquare" if k == 1 else "B", 1.0, 1.0, 1.0, 1.0) for k in (1, 2)]
    rows.append((3, "2020-07-01 08:00:00", None, 1, "one way", 2, "B", 1.0, 1.0, 1.0, 1.0))
    spark.createDataFrame(rows, TRIPS).write.parquet(f"{tmp_path}/trip_records.parquet")
    landed = {tuple(r) for r in slices.prepare_months(spark, str(tmp_path)).collect()}
    assert landed == {("may.csv", "data", 5, 2), ("may_count.csv", "count", 5, 1), ("july.csv", "data", 7, 1), ("july_count.csv", "count", 7, 0)}
    assert sorted(r["id"] for r in slices.split_trips_by_month(spark, str(tmp_path)).collect()) == [1, 2, 3]
    path = f"{tmp_path}/names.csv"
    with open(path, "w") as f:
        f.write('name\n"two\nlines"\n')
    assert [r["name"] for r in csv_scan(spark, path).collect()] == ["two\nlines"]


def test_small_files_are_bundled_once(spark, monkeypatch):
    monkeypatch.setattr("dockflow.operators.bundles.FILES_TOGETHER", 40)
    sizes = {f"f{k}": 1 + k * 37 % 900 for k in range(300)}
    lines = spark.createDataFrame([(f, f, n, "x" * (size - 1)) for n, (f, size) in enumerate(sizes.items())],
                                  "file string, object_key string, line_no int, line string")
    store = new_work_dir(spark, "bundles")
    plan = {r["file"]: r["bundle_no"] for r in intake.bundle_files(lines, store, 1000).collect()}
    held = defaultdict(int)
    for f, n in plan.items():
        assert (n is None) == (sizes[f] >= 500)
        if n is not None:
            held[n] += sizes[f]
    assert max(held.values()) <= 1000 and sum(v < 500 for v in held.values()) <= 1
    back = spark.read.parquet(store)
    assert {(r["object_key"], r["line_no"]) for r in back.collect()} == {(f, n) for n, f in enumerate(sizes) if sizes[f] < 500}
    assert len(back.inputFiles()) == len(held)
    again = back.selectExpr("CAST(bundle_no AS string) AS file", "object_key", "line_no", "line")
    second = new_work_dir(spark, "bundles")
    assert sum(r["bundle_no"] is not None for r in intake.bundle_files(again, second, 1000).collect()) <= 1
    assert not os.path.exists(second.removeprefix("file:"))
    assert plan_bundles(spark.createDataFrame([], "file string, size_bytes long"), 10).collect() == []


def test_landed_objects_arrive_once_and_again_when_replaced(spark, tmp_path):
    landing, work = f"{tmp_path}/landing", new_work_dir(spark, "follow")
    files = spark.createDataFrame([("may.csv", 1), ("may count.csv", 2)], "object_key string, id int")
    land_dataset(files, "object_key", landing)
    assert {r["object_key"] for r in streams.follow_landing(spark, landing, work).collect()} == {"may.csv", "may count.csv"}
    land_dataset(files.where("id = 1"), "object_key", landing)
    events = sorted((r["batch_id"], r["object_key"]) for r in streams.follow_landing(spark, landing, work).collect())
    assert events == [(0, "may count.csv"), (0, "may.csv"), (1, "may.csv")]


def test_month_files_are_picked_up_from_the_landing_area(spark, duck):
    assert_same(streams.stream_landed_months(spark, data_dir("sf0.001")), duck("sf0.001"), streams.STREAM_LANDED_MONTHS_SQL)


def test_arrivals_wait_for_a_bounded_time_and_late_ones_still_pair(spark):
    work, start = new_work_dir(spark, "pairs"), datetime(2020, 1, 1)
    write = sj.pair_batches(work, lateness_sec=3 * 86400)

    def batch(n, *arrivals):
        write(spark.createDataFrame([(e, f"s3://b/{key}", start + timedelta(days=day)) for e, key, day in arrivals],
                                    "event_id bigint, path string, modified_at timestamp_ntz"), n)

    batch(0, (1, "a.csv", 0), (2, "b.csv", 0))
    for day in range(1, 12):
        batch(day, (100 + day, f"x{day}.csv", day), *[(3, "a_count.csv", 0)] * (day == 3), *[(4, "b_count.csv", 0)] * (day == 9))
        assert sj.read_waiting(spark, work, day).count() <= 7
    batch(11, (111, "x11.csv", 11))     # replayed
    assert sorted((r["data_event_id"], r["count_event_id"]) for r in sj.read_pairs(spark, work).collect()) == [(1, 3), (2, 4)]
    expired = {r["event_id"] for r in sj.read_batches(spark, f"{work}/expired", sj.ARRIVAL_SCHEMA).collect()}
    assert {1, 2, 3, 101} <= expired and 111 not in expired


@pytest.fixture
def batches(spark):
    at = [datetime(2020, 5, d) for d in range(1, 9)]
    log = spark.createDataFrame(
        [(1, 10, 1, 2, "committed", at[3]), (2, 10, 1, 2, "committed", at[5]), (3, 11, 3, 4, "failed", at[3]),
         (4, 12, 3, None, "committed", at[4]), (5, 13, 3, 4, "committed", at[6])],
        "entry_id bigint, batch_id bigint, data_event_id bigint, count_event_id bigint, state string, logged_at timestamp_ntz")
    keys = ["a.csv", "a_count.csv", "b.csv", "b_count.csv"]
    arrivals = spark.createDataFrame([(k + 1, f"s3://x/{key}", at[k]) for k, key in enumerate(keys)],
                                     "event_id bigint, path string, modified_at timestamp_ntz")
    texts = [[",departure", "1,2020-05-01 08:00:00", "2,NA"], [",name,departure_count", "0,x,1"]] * 2
    lines = spark.createDataFrame([(keys[k], at[k], n + 1, x) for k, text in enumerate(texts) for n, x in enumerate(text)],
                                  "object_key string, landed_at timestamp_ntz, line_no int, line string")
    return log, arrivals, lines


def test_snapshots_show_whole_batches_and_survive_a_stopped_load(spark, batches, monkeypatch):
    log, arrivals, lines = batches
    store = new_work_dir(spark, "snapshots")

    def sizes(frame):
        return [tuple(r) for r in frame.select("batch_id", "data_items", "count_items", "avg_items").orderBy("batch_id").collect()]

    first = log.where("batch_id < 12")
    assert sizes(snapshots.publish_batches(first, arrivals, lines, store)) == [(10, 2, 1, 1)]

    class Stopped(Exception):
        pass

    def stop(*_):
        raise Stopped

    # The load stops after it has written its items: readers keep the last snapshot.
    with monkeypatch.context() as m, pytest.raises(Stopped):
        m.setattr(snapshots.F, "count_if", stop)
        snapshots.publish_batches(log, arrivals, lines, store)
    assert snapshots.read_snapshot(spark, store).count() == 4
    after = [(10, 2, 1, 1), (12, 2, 1, 1), (13, 4, 2, 2)]
    assert sizes(snapshots.publish_batches(log, arrivals, lines, store)) == after
    assert sizes(snapshots.publish_batches(log, arrivals, lines, store)) == after
    assert [snapshots.read_snapshot(spark, store, b).count() for b in (10, 12, 13)] == [4, 4, 8]
