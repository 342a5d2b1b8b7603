"""Landed-file readers and reports against a plain-Python reading of the same lines."""

import json
from collections import Counter

import pytest

from dockflow.plans import loads as jobs
from tests.conftest import data_dir
from tests.test_load_jobs import _canon, _fields, _latest_files, _number, brute_force_load


def _data_files(files):
    for key, lines in files.items():
        stem = key.split(".")[0]
        if key.endswith(".csv") and not stem.endswith("_count") and "departure" in _fields(lines[0]):
            yield key, stem, lines


def _int(text):
    try:
        return int(text.strip()) if text is not None else None
    except ValueError:
        return None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_landed_data_rows(spark, folder):
    got = {(r.object_key, r.line_no): tuple(r)[2:] for r in jobs.landed_data_rows(spark, data_dir(folder)).collect()}
    want = {}
    for key, stem, lines in _data_files(_latest_files(folder)):
        header = _fields(lines[0])
        for n, line in enumerate(lines[1:], start=2):
            v = _fields(line)
            rec = dict(zip(header, v + [None] * (len(header) - len(v))))
            want[(key, n)] = (stem, v[0], rec.get("departure"), rec.get("departure_name"), rec.get("return_name"),
                              _number(rec.get("distance (m)")), _number(rec.get("duration (sec.)")),
                              _number(rec.get("Air temperature (degC)")))
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_landed_count_rows(spark, folder):
    got = {(r.object_key, r.line_no): tuple(r)[2:] for r in jobs.landed_count_rows(spark, data_dir(folder)).collect()}
    want = {}
    for key, lines in _latest_files(folder).items():
        if not key.endswith("_count.csv") or _fields(lines[0]) != [None, "name", "departure_count", "return_count"]:
            continue
        for n, line in enumerate(lines[1:], start=2):
            v = _fields(line) + [None] * 4
            want[(key, n)] = (key.split(".")[0], _int(v[0]), v[1], _int(v[2]), _int(v[3]))
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_head_rows_per_file(spark, folder):
    got = {(r.object_key, r.line_no, r.line) for r in jobs.head_rows_per_file(spark, data_dir(folder)).collect()}
    want = {(key, n, line) for key, _, lines in _data_files(_latest_files(folder))
            for n, line in enumerate(lines[1:11], start=2)}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_count_file_drift(spark, folder):
    got = {(r.key, r.name): tuple(r)[2:] for r in jobs.count_file_drift(spark, data_dir(folder)).collect()}
    files = _latest_files(folder)
    want = {}
    for key, lines in files.items():
        s = key.split(".")[0]
        if s.endswith("_count") or key != s + ".csv" or s + "_count.csv" not in files:
            continue
        header = _fields(lines[0])
        dep, ret = Counter(), Counter()
        for line in lines[1:]:
            v = _fields(line)
            rec = dict(zip(header, v + [None] * (len(header) - len(v))))
            if rec.get("departure_name") is not None:
                dep[rec["departure_name"]] += 1
            if rec.get("return_name") is not None:
                ret[rec["return_name"]] += 1
        computed = {n: (dep[n], ret[n]) for n in dep if ret[n] > 0}
        cl = files[s + "_count.csv"]
        ch = _fields(cl[0])
        stored = {}
        for line in cl[1:]:
            v = _fields(line)
            rec = dict(zip(ch, v + [None] * (len(ch) - len(v))))
            d, r = _int(rec.get("departure_count")), _int(rec.get("return_count"))
            if rec.get("name") in stored:
                od, orr = stored[rec.get("name")]
                d = None if d is None and od is None else (d or 0) + (od or 0)
                r = None if r is None and orr is None else (r or 0) + (orr or 0)
            stored[rec.get("name")] = (d, r)
        for n in set(stored) | set(computed):
            a, b = stored.get(n, (None, None)), computed.get(n, (None, None))
            if a != b:
                want[(s, n)] = a + b
    assert got == want


def _json_equal_key(body):
    try:
        d = json.loads(body)
    except ValueError:
        return None
    if not isinstance(d, dict):
        return None
    return json.dumps({k: (("n", float(v)) if isinstance(v, (int, float)) and not isinstance(v, bool) else ("v", v))
                       for k, v in d.items()}, sort_keys=True)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_load_new_items(spark, duck, folder):
    got = _canon((r.table_name, r.id, r.body) for r in jobs.load_new_items(spark, data_dir(folder)).collect())
    puts = duck(folder).execute("SELECT table_name, id, body FROM kv_puts").fetchall()
    have = {(t, i, _json_equal_key(b)) for t, i, b in puts if _json_equal_key(b) is not None}
    want = {(t, i, b) for t, i, b in brute_force_load(folder) if (t, i, _json_equal_key(b)) not in have}
    assert got == _canon(want)
