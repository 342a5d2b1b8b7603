"""The raw trip export taken all the way: landed month files, paired with their counts, loaded as items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions import clean, key_stem, pack_item, parse_timestamp, steady_mean
from dockflow.operators import keyvalue as kv
from dockflow.operators.trips import MEASURES
from dockflow.plans.slices import COUNT_FILE_SCHEMA, PACK_FIELDS, land_months
from dockflow.session import broadcast_if_small, new_work_dir
from dockflow.sources import files as fs
from dockflow.sources.tables import SCHEMAS, read_table


def landing_items(spark: SparkSession, landing: str) -> DataFrame:
    """Key-value items of all data files in a landing area whose count file has landed too.

    Trips become ``data_month`` items, station counts ``count_month`` items and the means of each day
    of the month ``agv_month`` items. Items of one file lie together in few partitions.
    """
    keys = fs.landed_keys(spark, landing)
    count_key = F.concat(key_stem("object_key"), F.lit("_count.csv"))
    paired = keys.join(keys.select(F.col("object_key").alias("_count_key")), count_key == F.col("_count_key"))
    # A list of keys goes to the rows, so that the rows of all files stay where they are read.
    paired = broadcast_if_small(paired)
    is_count = F.col("object_key").endswith("_count.csv")

    trips = (fs.csv_scan_typed(spark, landing, SCHEMAS["trip_records"] + ", object_key STRING").where(~is_count)
             .join(paired.select("object_key"), "object_key", "left_semi"))
    texts = [c for c, kind in trips.dtypes if kind == "string" and c != "object_key"]
    numbers = [c for c, kind in trips.dtypes if kind == "double"]
    trips = fs.tag_source_key(
        trips.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in texts} | {c: clean(c) for c in numbers}))
    days = (trips.groupBy("key", F.dayofmonth(parse_timestamp("departure")).alias("day"))
            .agg(*[steady_mean(c).alias(c) for c in MEASURES]))
    counts = fs.tag_source_key(
        fs.csv_scan_typed(spark, landing, COUNT_FILE_SCHEMA + ", object_key STRING").where(is_count)
        .join(paired.select(F.col("_count_key").alias("object_key")), "object_key", "left_semi"))
    # One shuffle brings copies together and each file's trips into few tasks, before rows grow into bodies.
    # As texts, numbers keep the sign of a zero.
    trips = (trips.select("id", *PACK_FIELDS, "key", F.pmod(F.xxhash64("id"), F.lit(64)).alias("share"))
             .withColumns({c: F.col(c).cast("string") for c in numbers}).repartition("key", "share").distinct()
             .withColumns({c: F.col(c).cast("double") for c in numbers}))
    tables = {"data_month": pack_item(trips, "id", columns=[*PACK_FIELDS, "key"]),
              "count_month": pack_item(counts, "id", columns=["name", "departure_count", "return_count", "key"]),
              "agv_month": pack_item(days, "day", columns=[*MEASURES, "key"])}
    data, count, means = [items.select(F.lit(name).alias("table_name"), "id", "body") for name, items in tables.items()]
    return data.union(count.distinct()).union(means)


def publish_trip_export(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Land the export's month and count files, pair them, and replace the three tables by their items.

    A second run on the same ``work`` folder lands the same files and leaves the same items.
    """
    work = work or new_work_dir(spark, "publish_trip_export")
    land_months(read_table(spark, root, "trip_records"), f"{work}/landing", compression="gzip")
    kv.replace_tables(landing_items(spark, f"{work}/landing"), f"{work}/tables", gathered=True)
    return kv.read_kv_tables(spark, f"{work}/tables")
