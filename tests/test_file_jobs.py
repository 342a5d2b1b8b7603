"""Arrival, notification and queue jobs against their DuckDB statements."""

import json

import pytest

from dockflow.plans import files as jobs
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    (jobs.route_arrivals, jobs.ROUTE_ARRIVALS_SQL),
    (jobs.route_arrivals_substring, jobs.ROUTE_ARRIVALS_SUBSTRING_SQL),
    (jobs.pair_files, jobs.PAIR_FILES_SQL),
    (jobs.pair_files_substring, jobs.PAIR_FILES_SUBSTRING_SQL),
    (jobs.pending_files, jobs.PENDING_FILES_SQL),
    (jobs.pair_arrival_gaps, jobs.PAIR_ARRIVAL_GAPS_SQL),
    (jobs.land_latest_objects, jobs.LAND_LATEST_OBJECTS_SQL),
    (jobs.notification_status, jobs.NOTIFICATION_STATUS_SQL),
    (jobs.notification_keys, jobs.NOTIFICATION_KEYS_SQL),
    (jobs.notification_first_keys, jobs.NOTIFICATION_FIRST_KEYS_SQL),
    (jobs.handle_notifications, jobs.HANDLE_NOTIFICATIONS_SQL),
    (jobs.duplicate_notifications, jobs.DUPLICATE_NOTIFICATIONS_SQL),
    (jobs.decode_queue_messages, jobs.DECODE_QUEUE_MESSAGES_SQL),
    (jobs.queue_redelivery_report, jobs.QUEUE_REDELIVERY_REPORT_SQL),
    (jobs.unacked_count_messages, jobs.UNACKED_COUNT_MESSAGES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_file_job_matches_sql(spark, duck, folder, job, sql):
    assert_same(job(spark, data_dir(folder)), duck(folder), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_encode_count_messages_round_trip(spark, duck, folder):
    got = {r.event_id: json.loads(r.body) for r in jobs.encode_count_messages(spark, data_dir(folder)).collect()}
    want = {r[0]: json.loads(r[1]) for r in duck(folder).execute(jobs.ENCODE_COUNT_MESSAGES_SQL).fetchall()}
    assert got == want
    assert all(list(v) == ["key"] for v in got.values())
