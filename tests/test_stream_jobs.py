"""Streaming jobs: final results equal the batch statements, and restarts add nothing."""

import json
from collections import defaultdict

import pytest

from dockflow.plans import files as file_jobs
from dockflow.plans import loads as load_jobs
from dockflow.plans import streams as jobs
from dockflow.plans import trips as trip_jobs
from dockflow.session import new_work_dir
from tests.compare import assert_same
from tests.conftest import data_dir
from tests.test_load_jobs import _canon, _fields, _number, _real_date, line_body

CASES = [
    (jobs.stream_arrivals, jobs.STREAM_ARRIVALS_SQL),
    (jobs.stream_pairs, jobs.STREAM_PAIRS_SQL),
    (jobs.stream_pending_files, jobs.STREAM_PENDING_FILES_SQL),
    (jobs.stream_notification_router, file_jobs.HANDLE_NOTIFICATIONS_SQL),
    (jobs.stream_station_counts, jobs.STREAM_STATION_COUNTS_SQL),
    (jobs.stream_daily_averages, trip_jobs.DAILY_AVERAGES_BY_YEAR_MONTH_SQL),
    (jobs.stream_kv_merge, load_jobs.KV_MERGE_PUTS_SQL),
    (jobs.stream_queue_resume, jobs.STREAM_QUEUE_RESUME_SQL),
    (jobs.stream_landing_intake, jobs.STREAM_LANDING_INTAKE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_final_result_matches_sql(spark, duck, folder, job, sql):
    assert_same(job(spark, data_dir(folder)), duck(folder), sql)


@pytest.mark.parametrize("job", [jobs.stream_kv_merge, jobs.stream_queue_resume, jobs.stream_arrivals,
                                 jobs.stream_station_counts, jobs.stream_landing_intake], ids=lambda j: j.__name__)
def test_restart_adds_nothing(spark, job):
    work = new_work_dir(spark, "restart")
    first = sorted(map(tuple, job(spark, data_dir("sf0.001"), work).collect()))
    second = sorted(map(tuple, job(spark, data_dir("sf0.001"), work).collect()))
    assert first == second


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stream_load_matches_pairs(spark, duck, folder):
    got = _canon((r.table_name, r.id, r.body) for r in jobs.stream_load_months(spark, data_dir(folder)).collect())
    pairs = duck(folder).execute(jobs.STREAM_PAIRS_SQL).fetchall()
    lines = duck(folder).execute(f"SELECT object_key, landed_at, line_no, line FROM '{data_dir(folder)}/landed_lines.parquet'").fetchall()
    files = {}
    for k, t, n, line in lines:
        files.setdefault((k, t), []).append((n, line))
    want = set()
    for _, _, dk, ck, dat, cat in pairs:
        s = dk.split(".")[0]
        if dk != s + ".csv" or ck != s + "_count.csv":
            continue
        for key, at, role in ((dk, dat, "data"), (ck, cat, "count")):
            fl = [ln for _, ln in sorted(files.get((key, at), []))]
            if not fl:
                continue
            header = _fields(fl[0])
            sums = defaultdict(lambda: defaultdict(list))
            for line in fl[1:]:
                v = _fields(line)
                v += [None] * (len(header) - len(v))
                key = s if role == "data" else s + "_count"
                want.add(("data_month" if role == "data" else "count_month", v[0], line_body(header, v, key)))
                if role == "data":
                    rec = dict(zip(header, v))
                    d = _real_date(rec.get("departure"))
                    if d is not None:
                        sums[d.day]
                        for h, out in (("distance (m)", "distance_m"), ("duration (sec.)", "duration_sec"),
                                       ("Air temperature (degC)", "air_temp_c")):
                            x = _number(rec.get(h))
                            if x is not None:
                                sums[d.day][out].append(x)
            for day, m in sums.items():
                body = {c: (sum(m[c]) / len(m[c]) if m[c] else None) for c in ("distance_m", "duration_sec", "air_temp_c")}
                body["key"] = s
                want.add(("agv_month", str(day), json.dumps(body, sort_keys=True)))
    assert got == _canon(want)
