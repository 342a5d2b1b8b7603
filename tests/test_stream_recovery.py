"""Streams that stop and restart: input arriving in parts, and a micro-batch replayed after a crash.

The inputs are the generated tables cut into several files by time, written by the test.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from dockflow.plans import streams as jobs
from dockflow.plans.files import HANDLE_NOTIFICATIONS_SQL
from dockflow.plans.loads import KV_MERGE_PUTS_SQL
from dockflow.session import new_work_dir
from dockflow.streaming.jobs import read_upserts, upsert_batches
from tests.compare import assert_same
from tests.conftest import data_dir


def _write_part(src_folder, table, dest, part, lo, hi, order):
    t = pq.read_table(os.path.join(src_folder, f"{table}.parquet"))
    t = t.sort_by(order) if order else t
    pq.write_table(t.slice(lo, hi - lo), os.path.join(dest, f"{table}-{part:03d}.parquet"))
    return t.num_rows


def _crash_last_batch(work):
    """Forget the last committed batch, as if the job died right before acknowledging it."""
    local = work[len("file:"):] if work.startswith("file:") else work
    commits = os.path.join(local, "checkpoint", "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_kv_merge_survives_parts_and_replay(spark, duck, tmp_path, folder):
    src, work = data_dir(folder), new_work_dir(spark, "recovery")
    n = pq.read_metadata(os.path.join(src, "kv_puts.parquet")).num_rows
    _write_part(src, "kv_puts", tmp_path, 1, 0, n // 2, "put_id")
    jobs.stream_kv_merge(spark, str(tmp_path), work)
    _write_part(src, "kv_puts", tmp_path, 2, n // 2, n, "put_id")
    jobs.stream_kv_merge(spark, str(tmp_path), work)
    _crash_last_batch(work)
    out = jobs.stream_kv_merge(spark, str(tmp_path), work)
    assert_same(out, duck(folder), KV_MERGE_PUTS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_pairs_form_across_a_restart(spark, duck, tmp_path, folder):
    src, work = data_dir(folder), new_work_dir(spark, "recovery")
    n = pq.read_metadata(os.path.join(src, "object_arrivals.parquet")).num_rows
    _write_part(src, "object_arrivals", tmp_path, 1, 0, n // 2, "modified_at")
    jobs.stream_pairs(spark, str(tmp_path), work)
    _write_part(src, "object_arrivals", tmp_path, 2, n // 2, n, "modified_at")
    out = jobs.stream_pairs(spark, str(tmp_path), work)
    assert_same(out, duck(folder), jobs.STREAM_PAIRS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_station_counts_count_no_row_twice_after_replay(spark, duck, tmp_path, folder):
    src, work = data_dir(folder), new_work_dir(spark, "recovery")
    n = pq.read_metadata(os.path.join(src, "trip_records.parquet")).num_rows
    _write_part(src, "trip_records", tmp_path, 1, 0, n // 3, "id")
    jobs.stream_station_counts(spark, str(tmp_path), work)
    _write_part(src, "trip_records", tmp_path, 2, n // 3, n, "id")
    jobs.stream_station_counts(spark, str(tmp_path), work)
    _crash_last_batch(work)
    out = jobs.stream_station_counts(spark, str(tmp_path), work)
    assert_same(out, duck(folder), jobs.STREAM_STATION_COUNTS_SQL)


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_stream_load_replay_adds_nothing(spark, tmp_path, folder):
    src, work = data_dir(folder), new_work_dir(spark, "recovery")
    n = pq.read_metadata(os.path.join(src, "object_arrivals.parquet")).num_rows
    _write_part(src, "object_arrivals", tmp_path, 1, 0, n, "modified_at")
    os.symlink(os.path.join(src, "landed_lines.parquet"), tmp_path / "landed_lines.parquet")
    first = sorted(map(tuple, jobs.stream_load_months(spark, str(tmp_path), work).collect()))
    _crash_last_batch(work)
    again = sorted(map(tuple, jobs.stream_load_months(spark, str(tmp_path), work).collect()))
    assert first == again


@pytest.mark.parametrize("job, table, sql", [
    (jobs.stream_pairs, "object_arrivals", jobs.STREAM_PAIRS_SQL),
    (jobs.stream_notification_router, "bucket_notifications", HANDLE_NOTIFICATIONS_SQL),
    (jobs.stream_kv_merge, "kv_puts", KV_MERGE_PUTS_SQL),
    (jobs.stream_landing_intake, "landed_lines", jobs.STREAM_LANDING_INTAKE_SQL),
], ids=["pairs", "notifications", "puts", "lines"])
def test_late_rows_count_like_any_other(spark, duck, tmp_path, job, table, sql):
    """The table arrives as a folder in three parts, in stored order, which is not the order of time."""
    src, work = data_dir("odd"), new_work_dir(spark, "late")
    n = pq.read_metadata(os.path.join(src, f"{table}.parquet")).num_rows
    folder = tmp_path / f"{table}.parquet"
    folder.mkdir()
    for part in range(3):
        _write_part(src, table, folder, part, n * part // 3, n * (part + 1) // 3, None)
        out = job(spark, str(tmp_path), work)
    assert_same(out, duck("odd"), sql)


def test_updated_table_keeps_newest_rows_in_two_folders_a_part(spark):
    table, schema = f"{new_work_dir(spark, 'upserts')}/table", "month INT, name STRING, n BIGINT"
    write = upsert_batches(table, schema, ["month", "name"], ["month"])
    batches = [[(1, "a", 1), (2, "a", 1)], [(1, "a", 2), (1, "b", 1)], [], [(1, "b", 5)], [(1, "a", 7), (3, "c", 1)]]
    state = {}
    for k, rows in enumerate(batches):
        for _ in range(2):   # the second time is a replay
            write(spark.createDataFrame(rows, schema), k)
        state |= {r[:2]: r[2] for r in rows}
        got = read_upserts(spark, table, schema, ["month"]).collect()
        assert sorted(map(tuple, got)) == sorted((*k, n) for k, n in state.items())
    stored = spark.read.parquet(table)
    assert stored.where("month = 1").select("turn").distinct().count() == 2
    assert stored.where("month = 2").count() == 1   # no later batch touched it
