"""Text that is nearly a number, a date, an object key or a plain CSV line; all of it made up."""

from __future__ import annotations

import json
import os
import shutil

from pyspark.sql import functions as F

from dockflow.functions.calendar import parse_timestamp
from dockflow.functions.items import canonical_json, decode_message, object_fields
from dockflow.functions.keys import form_decode, object_key
from dockflow.functions.measures import text_number
from dockflow.operators.landed import csv_fields, file_catalog, load_items, paired_catalog
from dockflow.sources.tables import read_table, stream_table
from tests.conftest import data_dir


def values(spark, texts, function):
    table = spark.createDataFrame(list(enumerate(texts)), "n int, t string")
    return [r[0] for r in table.select(function(F.col("t")), "n").orderBy("n").collect()]


def test_numbers_and_dates_are_strict(spark):
    assert values(spark, ["12", " -1.5e3 ", ".5", "12d", "0x10p0", "1f", "NaN", "", None], text_number) == [
        12.0, -1500.0, 0.5, None, None, None, None, None, None]
    good, bad = values(spark, ["2019-05-01 08:00:00", "2019-05-01 08:00:00\n"], parse_timestamp)
    assert good is not None and bad is None


def test_json_objects_are_strict(spark):
    texts = ['{"key": "a"}', "{}", '{"key":"a"} trailing', "{'key':'a'}", '{"a":1}, {"b":2}', "[1]", "5", '{"key":', "", None]
    assert values(spark, texts, object_fields) == [["key"], []] + [None] * 8
    assert values(spark, texts[:4], decode_message) == ["a", None, None, None]


def test_json_numbers_compare_by_value(spark):
    texts = ['{"a":4159, "b":1}', '{"b":1.0,"a":4.159e3}', '{"a":9007199254740993}', '{"a":9007199254740992}']
    one, same, odd, even = values(spark, texts, canonical_json)
    assert one == same and odd != even


def test_stray_percent_signs_stand_for_themselves(spark):
    assert values(spark, ["b/100%_a%20b.csv", "b/c%C3%A9+d.csv"], object_key) == ["100%_a b.csv", "cé+d.csv"]
    assert values(spark, ["5%+a%2Fb"], form_decode) == ["5% a/b"]


def test_csv_fields(spark):
    lines = [',a,"b, ""c""",,d', "", "x", '"' + '""' * 20_000 + '",end', None]
    assert values(spark, lines, csv_fields) == [
        [None, "a", 'b, "c"', None, "d"], [None], ["x"], ['"' * 20_000, "end"], None]


def test_wide_files_and_repeated_headers_load_whole(spark):
    names = ["departure", *(f"c{k}" for k in range(69)), "c0", "key"]
    lines = [("may.csv", 1, "," + ",".join(names)), ("may.csv", 2, "7," + ",".join(map(str, range(len(names))))),
             ("may_count.csv", 1, ",name,departure_count,return_count")]
    table = spark.createDataFrame(lines, "object_key string, line_no int, line string").withColumn(
        "landed_at", F.lit("2020-01-01").cast("timestamp_ntz"))
    items = load_items(table, paired_catalog(file_catalog(table))).where("table_name = 'data_month'").collect()
    assert [r["id"] for r in items] == ["7"]
    want = {n: str(k) for k, n in enumerate(names[:70])} | {"key": "may"}
    assert json.loads(items[0]["body"]) == want


def test_streams_read_tables_stored_as_folders(spark, tmp_path):
    whole = read_table(spark, data_dir("sf0.001"), "object_arrivals")
    whole.repartition(3).write.parquet(str(tmp_path / "object_arrivals.parquet"))
    (tmp_path / "files").mkdir()
    shutil.copy(os.path.join(data_dir("sf0.001"), "object_arrivals.parquet"), tmp_path / "files")
    for k, folder in enumerate((tmp_path, tmp_path / "files")):
        query = (stream_table(spark, str(folder), "object_arrivals").writeStream.format("memory")
                 .queryName(f"arrivals_{k}").trigger(availableNow=True).start())
        query.awaitTermination()
        assert spark.table(f"arrivals_{k}").count() == whole.count()
