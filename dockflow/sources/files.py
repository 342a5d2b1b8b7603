"""CSV scans and writers: trip exports, month slices, compaction and the landing area.

Writers keep text faithful: quotes are doubled rather than backslash-escaped, surrounding
spaces in names are kept, and timestamps keep their microseconds.
"""

from __future__ import annotations

from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions import key_stem, month_name, object_key
from dockflow.operators.windows import row_index

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "maxRecordsPerFile": "1000000",
}
# Quoted fields may hold line breaks, so each file is read from its start by one task. Files that
# this module writes are kept small enough for that.
CSV_READ_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
                    "ignoreTrailingWhiteSpace": "false", "multiLine": "true"}

# Header names of the trip export, keyed by the engine's column names; the first column
# of the export (the row index) has a blank header.
EXPORT_HEADERS = {"id": "", "distance_m": "distance (m)", "duration_sec": "duration (sec.)",
                  "air_temp_c": "Air temperature (degC)"}


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """A header CSV (file, folder or glob) with every value as text."""
    return spark.read.options(**CSV_READ_OPTIONS).csv(path)


def csv_scan_typed(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """A header CSV with a given schema (bound by position), or inferred types without one."""
    reader = spark.read.options(**CSV_READ_OPTIONS)
    reader = reader.schema(schema) if schema else reader.option("inferSchema", "true")
    return reader.csv(path)


def restore_id(df: DataFrame) -> DataFrame:
    """Name the blank-headed first column ``id`` (Spark reads it as ``_c0``); no-op without one."""
    return df.withColumnRenamed("_c0", "id") if "_c0" in df.columns else df


def tag_source_key(df: DataFrame, key_col: str = "object_key") -> DataFrame:
    """Add ``key``: the stem of the object each row came from (``may`` for ``may.csv``)."""
    return df.withColumn("key", key_stem(key_col))


def from_export_headers(df: DataFrame) -> DataFrame:
    """Rename export headers (``distance (m)`` ...) to engine names, and ``_c0`` to ``id``."""
    back = {v: k for k, v in EXPORT_HEADERS.items() if v}
    return restore_id(df).withColumnsRenamed({c: back[c] for c in df.columns if c in back})


def to_export_headers(df: DataFrame) -> DataFrame:
    """Rename engine columns to the export's header names (the id column becomes blank)."""
    return df.withColumnsRenamed({c: EXPORT_HEADERS[c] for c in df.columns if c in EXPORT_HEADERS})


def directory_scan(spark: SparkSession, root: str, glob: str = "*.csv", schema: str | None = None) -> DataFrame:
    """Every matching file of a folder as one table, each row tagged with ``object_key``.

    Files are bound to the schema by position, so scan files of one layout at a time.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("pathGlobFilter", glob)
    if schema:
        reader = reader.schema(schema)
    df = reader.csv(root)
    return df.withColumn("object_key", object_key(F.col("_metadata.file_path")))


def month_split_write(df: DataFrame, ts_col: str, root: str, compression: str = "none") -> DataFrame:
    """Write one slice per month of year (``month_name=<name>``) in one pass; undated rows go nowhere.

    Rows are first gathered by month, large months in several parts, so the number of files follows
    the size of the data. Returns the rows written, with ``month_name``.
    """
    named = df.withColumn("month_name", month_name(ts_col)).where(F.col("month_name").isNotNull())
    (named.hint("rebalance", "month_name").write.mode("overwrite").options(**CSV_WRITE_OPTIONS, compression=compression)
     .partitionBy("month_name").csv(root))
    return named


def month_scan(spark: SparkSession, root: str, month: str, schema: str | None = None) -> DataFrame:
    """Read one month slice of a month-partitioned folder; the filter prunes other partitions."""
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema:
        reader = reader.schema(schema)
    return reader.csv(root).where(F.col("month_name") == month)


def compact_partitions(df: DataFrame, by: str, source: str, root: str, max_records_per_file: int | None = None) -> None:
    """Rewrite ``df``, read from the folder ``source`` partitioned by ``by``, with one file per partition value.

    The task that writes a value's file reads that value's files itself, compressed as they are, so no
    row is shuffled or sorted; values are written side by side. ``max_records_per_file`` caps file size when a
    value is too large for one file. Values must be plain names, and ``root`` must not be ``source``.
    """
    options = CSV_WRITE_OPTIONS | {"maxRecordsPerFile": str(max_records_per_file or 0), "compression": "gzip"}
    df.limit(0).write.mode("overwrite").options(**options).partitionBy(by).csv(root)
    files = df.sparkSession.read.format("binaryFile").load(source)
    values = [r[0] for r in files.select(by).distinct().collect()] if by in files.columns else []

    def rewrite(value: str) -> None:
        df.where(F.col(by) == value).drop(by).coalesce(1).write.options(**options).csv(f"{root}/{by}={value}")

    with ThreadPool(max(1, len(values))) as pool:
        pool.map(inheritable_thread_target(df.sparkSession)(rewrite), values)


def indexed_csv_write(df: DataFrame, order: Sequence[str], root: str, by: Sequence[str] = ()) -> DataFrame:
    """Write a header CSV whose blank-headed first column numbers the rows from 0 in ``order``.

    Returns the numbered rows (with the index as ``id``).
    """
    numbered = row_index(df, order, by=by, name="id")
    cols = ["id", *[c for c in df.columns if c != "id"]]
    numbered.select(*cols).withColumnRenamed("id", "").write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(root)
    return numbered.select(*cols)


def land_dataset(df: DataFrame, key_col: str, root: str, compression: str = "none") -> None:
    """Land rows under their object key, replacing only the keys present in ``df``.

    Each key is a folder ``<key_col>=<key>`` of CSV parts written in parallel; a rerun
    overwrites the same keys (dynamic partition overwrite) and leaves other keys alone. Rows are
    first gathered by key, so that small keys do not fall into one file per task.
    """
    (df.hint("rebalance", key_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .options(**CSV_WRITE_OPTIONS, compression=compression).partitionBy(key_col).csv(root))


def landed_keys(spark: SparkSession, landing: str) -> DataFrame:
    """The object keys in a landing area, files without rows included; no content is read."""
    return spark.read.format("binaryFile").load(landing).select("object_key").distinct()
