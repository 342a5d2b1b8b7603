"""Operators on small made-up inputs: golden edge cases, round trips and properties."""

from __future__ import annotations

import json

import pytest
from hypothesis import given
from pyspark.sql import functions as F

from dockflow.functions import (
    canonical_json, decode_message, encode_message, form_decode, key_kind, key_stem, month_name,
    object_key, pair_key, parse_timestamp, seconds_between,
)
from dockflow.operators import flows, keyvalue as kv, trips as tr
from dockflow.operators.windows import head_per_source, row_index
from dockflow.session import new_work_dir
from dockflow.sources import files as fs

# Made-up trip export for the tests, in the export's own header layout.
EDGE_CSV = """,departure,departure_name,return_name,distance (m),duration (sec.),Air temperature (degC)
0,2020-01-05 08:00:00,A,B,1000,300,-2.0
1,2020-01-05 09:00:00,B,A,3000,900,
2,2021-01-05 10:00:00,A,A,2000,600,4.0
3,2020-01-31 23:59:59,OnlyOut,OnlyIn,500,120,NA
4,2020-02-29 00:00:00,"Quay, east","Quay, east",0,60,1.5
5,2020-12-31 23:59:59,,,800,240,-5.0
6,not-a-date,A,B,100,30,0.0
"""


@pytest.fixture(scope="module")
def edge_trips(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("export") / "trips.csv"
    path.write_text(EDGE_CSV)
    raw = fs.from_export_headers(fs.csv_scan(spark, str(path)))
    return raw.select(F.col("id").cast("bigint").alias("id"), "departure", "departure_name", "return_name",
                      *[F.col(c).try_cast("double").alias(c) for c in tr.MEASURES])


def test_scan_restores_id_and_engine_names(edge_trips):
    assert edge_trips.columns == ["id", "departure", "departure_name", "return_name", *tr.MEASURES]
    assert edge_trips.count() == 7


def test_month_split_puts_each_dated_row_in_one_slice(spark, edge_trips):
    out = new_work_dir(spark, "slices")
    fs.month_split_write(tr.with_departure_at(edge_trips), "departure_at", out)
    back = fs.csv_scan(spark, out)
    got = {(int(r.id), r.month_name) for r in back.select("id", "month_name").collect()}
    assert got == {(0, "january"), (1, "january"), (2, "january"), (3, "january"),
                   (4, "february"), (5, "december")}
    january = fs.month_scan(spark, out, "january")
    assert "PartitionFilters: [isnotnull(month_name" in january._jdf.queryExecution().executedPlan().toString()
    assert january.count() == 4


def test_station_flow_by_month_is_inner(edge_trips):
    d = tr.dated_rows(edge_trips)
    got = {tuple(r) for r in flows.station_flow(d, by=["month"]).collect()}
    assert got == {(1, "A", 2, 2), (1, "B", 1, 1), (2, "Quay, east", 1, 1)}


def test_daily_averages_skip_missing(edge_trips):
    d = tr.dated_rows(edge_trips)
    got = {tuple(r) for r in flows.daily_averages(d, by=["month"]).collect()}
    assert got == {(1, 5, 2000.0, 600.0, 1.0), (1, 31, 500.0, 120.0, None),
                   (2, 29, 0.0, 60.0, 1.5), (12, 31, 800.0, 240.0, -5.0)}


def test_counts_keep_null_group_and_sum_to_rows(edge_trips):
    d = tr.dated_rows(edge_trips)
    dep = flows.departure_counts(d, by=["month"]).collect()
    assert sum(r.departure_count for r in dep) == 6
    assert any(r.departure_name is None for r in dep)


@pytest.mark.parametrize("text,ok", [
    ("2020-02-29 23:59:59.123456", True), ("2020-01-01 00:00:00.1", True), ("2019-02-30 08:00:00", False),
    ("0000-00-00 00:00:00", False), ("NA", False), ("", False), ("05/01/2020 10:00:00", False),
    ("2020-01-01 24:00:00", False), ("2020-01-01 00:00:00.1234567", False), (" 2020-01-01 00:00:00", False),
])
def test_parse_timestamp_accepts_only_real_datetimes(spark, text, ok):
    v = spark.createDataFrame([(text,)], "s string").select(parse_timestamp("s")).first()[0]
    assert (v is not None) == ok


def test_month_name_is_english_lower_case(spark):
    df = spark.createDataFrame([("2020-03-01 00:00:00",)], "s string")
    assert df.select(month_name(parse_timestamp("s"))).first()[0] == "march"


@pytest.mark.parametrize("path,key,stem,kind,pk", [
    ("s3a://b/a/may.2020.csv", "may.2020.csv", "may", "data", "may"),
    ("x/MAY_COUNT.CSV", "MAY_COUNT.CSV", "MAY_COUNT", "data", "MAY_COUNT"),
    ("x/_count.csv", "_count.csv", "_count", "count", ""),
    ("x/my%20file+1_count.csv", "my file+1_count.csv", "my file+1_count", "count", "my file+1"),
    ("x/caf%C3%A9.csv", "café.csv", "café", "data", "café"),
])
def test_object_keys_and_routing(spark, path, key, stem, kind, pk):
    df = spark.createDataFrame([(path,)], "p string").select(object_key("p").alias("k"))
    r = df.select("k", key_stem("k"), key_kind("k"), pair_key("k")).first()
    assert tuple(r) == (key, stem, kind, pk)


def test_substring_routing_is_literal(spark):
    df = spark.createDataFrame([("discount.csv",), ("MAY_COUNT.CSV",)], "k string")
    assert [r[0] for r in df.select(key_kind("k", "substring")).collect()] == ["count", "data"]


def test_form_decode_turns_plus_into_space(spark):
    assert spark.createDataFrame([("a+b%2Bc",)], "k string").select(form_decode("k")).first()[0] == "a b+c"


def _arrivals(spark, rows):
    return spark.createDataFrame(
        [(i, f"s3a://landing/{k}", t, 1) for i, (k, t) in enumerate(rows)],
        "event_id bigint, path string, modified_at timestamp_ntz, length_bytes bigint")


def test_messages_round_trip(spark):
    df = spark.createDataFrame([("may_count.csv",), ('we"ird,key',)], "k string")
    back = [r[0] for r in df.select(decode_message(encode_message("k"))).collect()]
    assert back == ["may_count.csv", 'we"ird,key']
    assert json.loads(df.select(encode_message("k")).first()[0]) == {"key": "may_count.csv"}


def test_canonical_json_ignores_order_spacing_and_number_notation(spark):
    df = spark.createDataFrame([('{"b": 1, "a": "x"}',), ('{"a":"x","b":1.0e0}',), ('{"a":"x","b":"1"}',), ("oops",)],
                               "b string")
    c = [r[0] for r in df.select(canonical_json("b")).collect()]
    assert c[0] == c[1] and c[0] != c[2] and c[3] is None


def test_kv_put_twice_equals_once(spark):
    store = new_work_dir(spark, "kv")
    items = spark.createDataFrame([("t", "1", "x"), ("t", "1", "x"), ("t", "1", "y"), ("t", None, "z"), (None, "1", None)],
                                  "table_name string, id string, body string")
    kv.kv_put(items, store)
    kv.kv_put(items, store)
    got = sorted((tuple(r) for r in kv.read_kv_tables(spark, store).collect()), key=str)
    assert got == sorted({tuple(r) for r in items.collect()}, key=str)
    kv.reset_tables(spark, store)
    assert kv.read_kv_tables(spark, store).count() == 0


def test_row_index_is_dense_per_group(spark):
    df = spark.range(0, 1000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7 % 1000).alias("v"))
    got = row_index(df.repartition(13), ["v"], by=["g"]).collect()
    for g in range(3):
        rows = sorted((r.row_index, r.v) for r in got if r.g == g)
        assert [i for i, _ in rows] == list(range(len(rows)))
        assert [v for _, v in rows] == sorted(v for _, v in rows)


def test_head_per_source_keeps_n_per_file(spark):
    df = spark.createDataFrame([("a", i) for i in range(12)] + [("b", i) for i in range(3)], "f string, n int")
    assert head_per_source(df, 10, ["f"], ["n"]).count() == 13


def test_seconds_between_truncates_toward_zero(spark):
    df = spark.createDataFrame([("2020-01-01 00:00:00.9", "2020-01-01 00:00:02")], "a string, b string")
    r = df.select(seconds_between(parse_timestamp("a"), parse_timestamp("b")),
                  seconds_between(parse_timestamp("b"), parse_timestamp("a"))).first()
    assert tuple(r) == (1, -1)


def test_indexed_count_file_has_blank_first_header(spark, tmp_path):
    df = spark.createDataFrame([("B", 1, 2), ("A", 3, 4)], "name string, departure_count bigint, return_count bigint")
    path = str(tmp_path / "may_count.csv")
    fs.indexed_csv_write(df, ["name"], path)
    text = "".join(p.read_text() for p in sorted((tmp_path / "may_count.csv").glob("part-*")))
    assert text.splitlines()[0] in (',name,departure_count,return_count', '"",name,departure_count,return_count')
    back = fs.restore_id(fs.csv_scan_typed(spark, path))
    assert sorted((r.name, r[0]) for r in back.collect()) == [("A", 0), ("B", 1)]


def test_land_dataset_replaces_only_given_keys(spark):
    root = new_work_dir(spark, "landing")
    fs.land_dataset(spark.createDataFrame([("a.csv", 1), ("b.csv", 2)], "object_key string, v int"), "object_key", root)
    fs.land_dataset(spark.createDataFrame([("a.csv", 3)], "object_key string, v int"), "object_key", root)
    got = sorted((r.object_key, int(r.v)) for r in fs.csv_scan(spark, root).collect())
    assert got == [("a.csv", 3), ("b.csv", 2)]


def test_distinct_trips_folds_copies_by_hash_and_exact_keeps_values(spark):
    rows = [(1, "2020-01-01 08:00:00", -0.0), (1, "2020-01-01 08:00:00", -0.0),
            (2, None, float("nan")), (2, None, float("nan")), (3, "NA", None)]
    df = spark.createDataFrame(rows, "id BIGINT, departure STRING, air_temp_c DOUBLE")
    fast = tr.distinct_trips(df)
    assert sorted(r.id for r in fast.collect()) == [1, 2, 3]
    plan = fast._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan
    exact = {r.id: r.air_temp_c for r in tr.distinct_trips(df, exact=True).collect()}
    assert sorted(exact) == [1, 2, 3]
    assert str(exact[1]) == "-0.0"


def test_file_catalog_takes_latest_version_and_its_header(spark):
    from datetime import datetime

    from dockflow.operators import landed as ld
    t1, t2 = datetime(2020, 1, 1), datetime(2020, 2, 1)
    lines = spark.createDataFrame([
        ("may.csv", t1, 1, ",departure,departure_name"), ("may.csv", t1, 2, "0,x,y"),
        ("may.csv", t2, 1, ',departure,"name, quoted"'), ("may.csv", t2, 2, "0,a,b"),
        # A later version without its first line has no header.
        ("june.csv", t1, 1, ",departure"), ("june.csv", t2, 2, "0,z"),
    ], "object_key STRING, landed_at TIMESTAMP, line_no INT, line STRING")
    cat = {r.object_key: r for r in ld.file_catalog(lines).collect()}
    assert cat["may.csv"].landed_at == t2 and cat["may.csv"].header[:3] == [None, "departure", "name, quoted"]
    assert cat["june.csv"].landed_at == t2 and cat["june.csv"].header is None
    versions = spark.createDataFrame([("may.csv", t1)], "object_key STRING, landed_at TIMESTAMP")
    given = ld.file_catalog(lines, versions).collect()
    assert [(r.landed_at, r.header[2]) for r in given] == [(t1, "departure_name")]
