"""Jobs that write the trip export as month files, count files and key-value items.

Writes go to a new folder under ``spark.checkpoint.dir``; each job returns what it wrote,
read back from storage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions import (
    JSON_OPTIONS, MONTH_NAMES, clean, month_key, month_name, month_name_of_number, month_of_year, parse_timestamp,
)
from dockflow.functions.items import pack_text_body
from dockflow.operators import flows
from dockflow.operators import trips as tr
from dockflow.operators.windows import row_index
from dockflow.session import new_work_dir
from dockflow.sources import files as fs
from dockflow.sources.tables import SCHEMAS, read_table

TRIP_COLUMNS = [c.split()[0] for c in SCHEMAS["trip_records"].split(", ")]
COUNT_FILE_SCHEMA = "id BIGINT, name STRING, departure_count BIGINT, return_count BIGINT"


def _trips(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trip_records")


def _month_number(name_col) -> Column:
    return F.array_position(F.array(*[F.lit(n) for n in MONTH_NAMES]), name_col).cast("int")


def split_trips_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Write every dated trip row into its month slice in one pass; read the slices back."""
    out = new_work_dir(spark, "month_slices")
    trips = tr.with_departure_at(_trips(spark, root))
    fs.month_split_write(trips.select(*TRIP_COLUMNS, "departure_at"), "departure_at", out)
    back = fs.csv_scan_typed(spark, out, SCHEMAS["trip_records"] + ", departure_at TIMESTAMP_NTZ, month_name STRING")
    return back.select("id", "departure", "month_name")


def month_slice_scan(spark: SparkSession, root: str, month: str = "july") -> DataFrame:
    """Rows of one month of year, all years pooled, as a month-file reader sees them."""
    d = tr.dated_rows(_trips(spark, root).select("id", "departure", "departure_name", "return_name"))
    return (d.where(month_name("departure_at") == month)
            .select("id", "departure", "departure_name", "return_name"))


def compact_month_slices(spark: SparkSession, root: str) -> DataFrame:
    """Write month slices, rewrite each as a single file elsewhere, and report files and rows per slice."""
    slices = new_work_dir(spark, "month_slices")
    compacted = new_work_dir(spark, "month_slices_compacted")
    trips = tr.with_departure_at(_trips(spark, root))
    fs.month_split_write(trips.select(*TRIP_COLUMNS, "departure_at"), "departure_at", slices, compression="gzip")
    schema = SCHEMAS["trip_records"] + ", departure_at TIMESTAMP_NTZ, month_name STRING"
    fs.compact_partitions(fs.csv_scan_typed(spark, slices, schema), "month_name", slices, compacted)
    back = fs.csv_scan_typed(spark, compacted, schema)
    return (back.groupBy("month_name")
            .agg(F.count_distinct(F.col("_metadata.file_path")).alias("file_count"),
                 F.count(F.lit(1)).alias("row_count")))


def station_counts(trips: DataFrame, month: int) -> DataFrame:
    """Station flow of one month of year, all years pooled."""
    dated = tr.with_departure_at(trips.select("departure", "departure_name", "return_name"))
    return flows.station_flow(tr.month_filter(dated, "departure_at", month)).select("name", "departure_count", "return_count")


def station_counts_file(spark: SparkSession, root: str, month: int = 5) -> DataFrame:
    """Write ``<month>_count.csv`` (blank-headed index, name, both counts) and read it back."""
    name = MONTH_NAMES[month - 1]
    path = f"{new_work_dir(spark, 'count_files')}/{name}_count.csv"
    fs.indexed_csv_write(station_counts(_trips(spark, root), month), ["name"], path)
    return fs.csv_scan_typed(spark, path, COUNT_FILE_SCHEMA)


def land_months(trips: DataFrame, landing: str, compression: str = "none") -> None:
    """Land one data file and one station-count file per month of year, years pooled.

    Count files land first, so a loader waiting on a data file always finds its counts.
    Keys are ``<month>.csv`` and ``<month>_count.csv``; a rerun replaces those keys only. A month
    without a station that trips both leave and reach gets a count file with no rows.
    """
    dated = tr.with_departure_at(trips).where(F.col("departure_at").isNotNull())
    dated = dated.withColumn("month", month_of_year("departure_at"))
    counts = flows.station_flow(dated.select("month", "departure_name", "return_name"), by=["month"])
    counts = row_index(counts, ["name"], by=["month"], name="id")
    count_files = counts.select(
        month_key(month_name_of_number("month"), "count").alias("object_key"),
        F.col("id").alias(""), "name", "departure_count", "return_count").checkpoint()
    fs.land_dataset(count_files, "object_key", landing)
    with_counts = {r["object_key"] for r in count_files.select("object_key").distinct().collect()}
    for month in dated.select(month_name_of_number("month").alias("m")).distinct().collect():
        key = f"{month['m']}_count.csv"
        if key not in with_counts:
            (count_files.drop("object_key").limit(0).coalesce(1).write.mode("overwrite")
             .options(**fs.CSV_WRITE_OPTIONS).csv(f"{landing}/object_key={key}"))
    data_files = fs.to_export_headers(
        dated.withColumn("object_key", F.concat(month_name_of_number("month"), F.lit(".csv")))
        .select(*TRIP_COLUMNS, "object_key"))
    fs.land_dataset(data_files, "object_key", landing, compression)


def prepare_months(spark: SparkSession, root: str) -> DataFrame:
    """Land each month's data and station-count file and report each landed object."""
    landing = new_work_dir(spark, "landing")
    land_months(_trips(spark, root), landing)
    counted = spark.read.options(**fs.CSV_READ_OPTIONS).csv(landing).groupBy("object_key").agg(
        F.count(F.lit(1)).alias("row_count"))
    # A file without rows has landed too.
    landed = fs.landed_keys(spark, landing).join(counted, "object_key", "left").fillna(0, ["row_count"])
    kind = F.when(F.col("object_key").endswith("_count.csv"), F.lit("count")).otherwise(F.lit("data"))
    return landed.select("object_key", kind.alias("kind"),
                         _month_number(F.regexp_extract("object_key", r"^([a-z]+)", 1)).alias("month"),
                         "row_count")


PACK_FIELDS = ["departure", "return_time", "departure_id", "departure_name", "return_id", "return_name",
               "distance_m", "duration_sec", "avg_speed_kmh", "air_temp_c"]
_DOUBLE_FIELDS = ("distance_m", "duration_sec", "avg_speed_kmh", "air_temp_c")


def _packable_trips(trips: DataFrame) -> DataFrame:
    t = tr.distinct_trips(trips.select("id", *PACK_FIELDS), exact=True)
    t = t.withColumns({c: clean(c) for c in _DOUBLE_FIELDS})
    return t.withColumn("key", month_name(parse_timestamp("departure")))


def pack_trip_items(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct trip as an item: id text and a JSON body of every other column plus ``key``."""
    t = _packable_trips(_trips(spark, root))
    body = F.to_json(F.struct(*[F.col(c) for c in [*PACK_FIELDS, "key"]]), JSON_OPTIONS)
    return t.select(F.col("id").cast("string").alias("id"), body.alias("body"))


def _printed(c: str) -> Column:
    """A value as printed text; a missing value prints as NaN."""
    return F.coalesce(F.col(c).cast("string"), F.lit("NaN"))


def pack_trip_items_text(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct trip as an item whose body is printed ``name value`` lines."""
    t = _packable_trips(_trips(spark, root))
    cols = [*PACK_FIELDS, "key"]
    return t.select(F.col("id").cast("string").alias("id"),
                    pack_text_body(cols, [_printed(c) for c in cols]).alias("body"))


def pack_daily_average_items(spark: SparkSession, root: str) -> DataFrame:
    """Daily averages by month as items keyed by day of month, month name as ``key``."""
    d = tr.dated_rows(_trips(spark, root).select("departure", *tr.MEASURES))
    avg = flows.daily_averages(d, by=["month"])
    body = F.to_json(F.struct(*[F.col(m) for m in tr.MEASURES], month_name_of_number("month").alias("key")),
                     JSON_OPTIONS)
    return avg.select(F.col("day").cast("string").alias("id"), body.alias("body"))


def pack_count_items(spark: SparkSession, root: str, month: int = 5) -> DataFrame:
    """One month's station counts as items keyed by a 0-based row index."""
    counts = row_index(station_counts(_trips(spark, root), month), ["name"], name="idx")
    body = F.to_json(F.struct("name", "departure_count", "return_count",
                              F.lit(f"{MONTH_NAMES[month - 1]}_count").alias("key")), JSON_OPTIONS)
    return counts.select(F.col("idx").cast("string").alias("id"), body.alias("body"))


def quarantine_undated_trips(spark: SparkSession, root: str) -> DataFrame:
    """Write accepted and quarantined trip ids apart; return the quarantine with raw text."""
    out = new_work_dir(spark, "trip_quarantine")
    tr.trips_with_status(_trips(spark, root)).write.partitionBy("status").parquet(out)
    q = spark.read.parquet(out).where(F.col("status") == "quarantined")
    return q.select("id", "departure", "occurrences")


def measure_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Write clean trips and impossible-measure trips apart; return the quarantine with its reasons."""
    out = new_work_dir(spark, "measure_quarantine")
    t = tr.distinct_trips(_trips(spark, root).select("id", "distance_m", "duration_sec"), exact=True)
    t = t.withColumn("reason", tr.outlier_reason())
    status = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantined"))
    t.withColumn("status", status).write.partitionBy("status").parquet(out)
    q = spark.read.parquet(out).where(F.col("status") == "quarantined")
    return q.select("id", "distance_m", "duration_sec", "reason")


# Reference statements in DuckDB for the jobs above whose result SQL can state.
DATED_ROWS_SQL = r"""
WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(departure, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                 THEN TRY_CAST(departure AS TIMESTAMP) END AS departure_at
  FROM trip_records),
d AS (SELECT *, lower(monthname(departure_at)) AS month_name FROM t WHERE departure_at IS NOT NULL)
"""

SPLIT_TRIPS_BY_MONTH_SQL = DATED_ROWS_SQL + "SELECT id, departure, month_name FROM d"

MONTH_SLICE_SCAN_SQL = DATED_ROWS_SQL + """
SELECT id, departure, departure_name, return_name FROM d WHERE month_name = 'july'
"""

COMPACT_MONTH_SLICES_SQL = DATED_ROWS_SQL + """
SELECT month_name, 1::BIGINT AS file_count, count(*) AS row_count FROM d GROUP BY 1
"""

PREPARE_MONTHS_SQL = DATED_ROWS_SQL + """
, dep AS (SELECT month(departure_at) AS m, departure_name AS name, count(*) AS dc FROM d GROUP BY 1, 2),
ret AS (SELECT month(departure_at) AS m, return_name AS name, count(*) AS rc FROM d GROUP BY 1, 2),
names AS (SELECT m, count(*) AS n FROM dep JOIN ret USING (m, name) GROUP BY 1),
months AS (SELECT month(departure_at) AS m, any_value(month_name) AS month_name, count(*) AS n FROM d GROUP BY 1)
SELECT month_name || '.csv' AS object_key, 'data' AS kind, CAST(m AS INT) AS month, n AS row_count FROM months
UNION ALL
SELECT months.month_name || '_count.csv', 'count', CAST(m AS INT), coalesce(names.n, 0)
FROM months LEFT JOIN names USING (m)
"""

QUARANTINE_UNDATED_TRIPS_SQL = r"""
SELECT id, any_value(departure) AS departure, count(*) AS occurrences FROM trip_records GROUP BY id
HAVING NOT coalesce(regexp_full_match(any_value(departure), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                    AND TRY_CAST(any_value(departure) AS TIMESTAMP) IS NOT NULL, false)
"""

MEASURE_OUTLIERS_SQL = """
WITH u AS (SELECT DISTINCT id, distance_m, duration_sec FROM trip_records),
r AS (SELECT *, CASE WHEN distance_m IS NULL OR duration_sec IS NULL OR isnan(distance_m) OR isnan(duration_sec) THEN 'missing'
                     WHEN distance_m < 0 OR duration_sec < 0 THEN 'negative'
                     WHEN duration_sec > 86400 THEN 'too_long'
                     WHEN distance_m > 100000 THEN 'too_far' END AS reason FROM u)
SELECT id, distance_m, duration_sec, reason FROM r WHERE reason IS NOT NULL
"""
