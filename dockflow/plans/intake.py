"""Landed trip files of any layout taken into one table, and small files packed into bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions import text_number
from dockflow.operators.bundles import plan_bundles
from dockflow.operators.landed import latest_versions
from dockflow.session import new_work_dir
from dockflow.sources.layouts import scan_layouts
from dockflow.sources.tables import read_table

TRIP_TEXTS = {"id": ["id"], "departure": ["departure"], "departure_name": ["departure_name"], "return_name": ["return_name"]}
TRIP_MEASURES = {"distance_m": ["distance (m)"], "duration_sec": ["duration (sec.)"],
                 "air_temp_c": ["Air temperature (degC)", "air_temp"]}


def ingest_trip_files(spark: SparkSession, landing: str | DataFrame) -> DataFrame:
    """Every record of the landing area's trip files, written to a trip table or a reject table.

    ``landing`` is a folder of files or their lines, see :func:`scan_layouts`.

    Readable records become trips with numeric measures. The others keep their text and file in
    the reject table, so that they can be mended and landed again. Returns both tables' rows.
    """
    work = new_work_dir(spark, "ingest_trip_files")
    rows = scan_layouts(spark, landing, TRIP_TEXTS | TRIP_MEASURES, needed="departure")
    rows = rows.withColumns({c: text_number(c) for c in TRIP_MEASURES})
    # One pass writes both tables; a reader of one of them never opens the other's files.
    rows.withColumn("status", F.when(F.col("readable"), "trips").otherwise("rejects")).write.partitionBy("status").parquet(work)
    stored = spark.read.schema(rows.schema).parquet(work)
    return stored.select("object_key", "readable", *TRIP_TEXTS, *TRIP_MEASURES)


def file_sizes(lines: DataFrame) -> DataFrame:
    """``(file, size_bytes)`` of stored files, counting one byte for the end of each line."""
    return lines.groupBy("file").agg(F.sum(F.octet_length("line") + 1).alias("size_bytes"))


def bundle_files(lines: DataFrame, store: str, target: int) -> DataFrame:
    """Write files smaller than half of ``target`` bytes as bundles under ``store``; return the bundle of each file.

    ``lines`` has ``file``, ``object_key``, ``line_no`` and ``line``. A bundle is one Parquet file in a
    folder ``bundle_no=<n>`` that keeps every line's object and number. Given what a first run
    left, with each bundle as a file, a second run finds at most one small file and writes nothing.
    """
    plan = plan_bundles(file_sizes(lines), target).checkpoint()
    small = plan.where("bundle_no IS NOT NULL")
    if small.limit(2).count() > 1:
        moved = lines.join(small.select("file", "bundle_no"), "file").select("bundle_no", "object_key", "line_no", "line")
        moved.repartition("bundle_no").sortWithinPartitions("bundle_no", "object_key", "line_no").write.partitionBy("bundle_no").parquet(store)
    return plan


def bundle_small_files(spark: SparkSession, root: str, target: int = 100_000) -> DataFrame:
    """The landing area's small files merged into bundles of up to ``target`` bytes, each object at its latest version."""
    lines = read_table(spark, root, "landed_lines")
    latest = lines.join(latest_versions(lines), ["object_key", "landed_at"]).withColumn("file", F.col("object_key"))
    plan = bundle_files(latest, new_work_dir(spark, "bundles"), target)
    return plan.select(F.col("file").alias("object_key"), "size_bytes", "bundle_no")
