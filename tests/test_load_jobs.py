"""Landed-file loads against a plain-Python reading of the same lines, and key-value jobs."""

import csv
import io
import json
import math
import re
from collections import defaultdict

import duckdb
import pytest

from dockflow.operators import keyvalue as kv
from dockflow.operators import landed as ld
from dockflow.plans import loads as jobs
from dockflow.session import new_work_dir
from dockflow.sources.tables import read_table
from tests.compare import assert_same
from tests.conftest import data_dir

DATED = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?")


def _latest_files(folder):
    rows = duckdb.sql(f"SELECT object_key, landed_at, line_no, line FROM '{data_dir(folder)}/landed_lines.parquet'").fetchall()
    latest = {}
    for k, t, _, _ in rows:
        latest[k] = max(latest.get(k, t), t)
    files = defaultdict(list)
    for k, t, n, line in rows:
        if latest[k] == t:
            files[k].append((n, line))
    return {k: [line for _, line in sorted(v)] for k, v in files.items()}


def _fields(line):
    return [f if f != "" else None for f in next(csv.reader(io.StringIO(line)))]


def _number(text):
    try:
        v = float(text)
    except (TypeError, ValueError):
        return None
    return v if math.isfinite(v) else None


def _real_date(text):
    import datetime
    if text is None or not DATED.fullmatch(text):
        return None
    try:
        return datetime.datetime.fromisoformat(text)
    except ValueError:
        return None


NUMERIC = ("departure_count", "return_count", "distance (m)", "duration (sec.)", "Air temperature (degC)")


def line_body(header, values, key, typed=True):
    """The body of a landed line: its fields by header name, counts and measures as numbers if typed."""
    body = {}
    for name, value in list(zip(header, values))[1:]:
        number = _number(value) if typed and name in NUMERIC else None
        if name is not None:
            body[name] = value if number is None else number
    return json.dumps(body | {"key": key}, sort_keys=True)


def brute_force_load(folder, head=None):
    files = _latest_files(folder)
    items = set()
    for key, lines in files.items():
        s = key.split(".")[0]
        if s.endswith("_count") or key != s + ".csv" or s + "_count.csv" not in files:
            continue
        for role, fkey, body_key, table in (("data", key, s, "data_month"),
                                            ("count", s + "_count.csv", s + "_count", "count_month")):
            flines = files[fkey]
            header = _fields(flines[0])
            data = flines[1:] if head is None else flines[1:1 + head]
            sums = defaultdict(lambda: defaultdict(list))
            for line in data:
                v = _fields(line)
                v += [None] * (len(header) - len(v))
                items.add((table, v[0], line_body(header, v, body_key, typed=head is None)))
                if role == "data":
                    rec = dict(zip(header, v))
                    d = _real_date(rec.get("departure"))
                    if d is not None:
                        for h, out in (("distance (m)", "distance_m"), ("duration (sec.)", "duration_sec"),
                                       ("Air temperature (degC)", "air_temp_c")):
                            x = _number(rec.get(h))
                            if x is not None:
                                sums[d.day][out].append(x)
                            sums[d.day]
            if role == "data":
                for day, m in sums.items():
                    body = {c: (sum(m[c]) / len(m[c]) if m[c] else None) for c in ("distance_m", "duration_sec", "air_temp_c")}
                    body["key"] = s
                    items.add(("agv_month", str(day), json.dumps(body, sort_keys=True)))
    return items


def _canon(rows):
    out = set()
    for t, i, b in rows:
        d = json.loads(b)
        d = {k: (round(float(v), 9) if isinstance(v, (int, float)) else v) for k, v in d.items()}
        out.add((t, i, json.dumps(d, sort_keys=True)))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("head", [None, 10])
def test_load_matches_brute_force(spark, folder, head):
    job = jobs.load_months if head is None else jobs.load_months_first_ten
    got = _canon((r.table_name, r.id, r.body) for r in job(spark, data_dir(folder)).collect())
    want = _canon(brute_force_load(folder, head))
    assert got == want


def test_load_is_idempotent(spark, tmp_path):
    lines = read_table(spark, data_dir("sf0.001"), "landed_lines")
    store = str(tmp_path / "kv")
    first = jobs.load_landed(spark, lines, store).count()
    items = ld.load_items(lines, ld.paired_catalog(ld.file_catalog(lines)))
    kv.kv_put(items, store)
    assert kv.read_kv_tables(spark, store).count() == first


CASES = [
    (jobs.kv_merge_puts, jobs.KV_MERGE_PUTS_SQL),
    (jobs.kv_conflicting_ids, jobs.KV_CONFLICTING_IDS_SQL),
    (jobs.kv_table_sizes, jobs.KV_TABLE_SIZES_SQL),
    (jobs.kv_items_by_source_key, jobs.KV_ITEMS_BY_SOURCE_KEY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_kv_job_matches_sql(spark, duck, folder, job, sql):
    assert_same(job(spark, data_dir(folder)), duck(folder), sql)


def test_reset_empties_tables(spark):
    rows = sorted(tuple(r) for r in jobs.reset_kv_tables(spark, data_dir("sf0.001")).collect())
    assert rows == [("agv_month", 0), ("count_month", 0), ("data_month", 0)]


def test_loading_new_items_again_adds_nothing(spark, tmp_path):
    """Not even when the same lines come in another order, which must not change the daily means."""
    store = new_work_dir(spark, "new_items")
    puts = read_table(spark, data_dir("sf0.001"), "kv_puts")
    kv.kv_put(puts.select("table_name", "id", "body"), store)
    assert jobs.load_new_items(spark, data_dir("sf0.001"), store).count() > 0
    lines = read_table(spark, data_dir("sf0.001"), "landed_lines")
    lines.repartition(7, "line").write.parquet(str(tmp_path / "landed_lines.parquet"))
    assert jobs.load_new_items(spark, str(tmp_path), store).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_purge_leaves_what_a_fresh_load_gives(spark, folder):
    lines = read_table(spark, data_dir(folder), "landed_lines")
    store = new_work_dir(spark, "purge")
    latest, older = jobs.version_items(lines)
    kv.kv_put(latest.union(older), store)

    def canon(items):
        return _canon((r.table_name, r.id, r.body) for r in items.collect())

    held, fresh = canon(kv.read_kv_tables(spark, store)), _canon(brute_force_load(folder))
    purged = canon(jobs.purge_tables(latest, older, store))
    assert purged and purged == held - fresh == canon(jobs.purge_stale_items(spark, data_dir(folder)))
    assert canon(kv.read_kv_tables(spark, store)) == fresh
    assert jobs.purge_tables(latest, older, store).count() == 0
