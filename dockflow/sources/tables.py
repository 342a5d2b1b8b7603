"""Readers for the folder of Parquet tables that the jobs run over.

Every table is ``<root>/<name>.parquet``. Batch reads let Parquet prune columns and push
filters; streaming reads use a fixed schema and find the table's files by name pattern, so new
ones are picked up as they land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Fixed schemas of the input tables, used for streaming reads (which cannot infer).
SCHEMAS = {
    "stations": "station_id BIGINT, name STRING, name_alt STRING, address STRING, city STRING, "
                "capacity INT, lat DOUBLE, lon DOUBLE, opened_on DATE",
    "trip_records": "id BIGINT, departure STRING, return_time STRING, departure_id BIGINT, "
                    "departure_name STRING, return_id BIGINT, return_name STRING, distance_m DOUBLE, "
                    "duration_sec DOUBLE, avg_speed_kmh DOUBLE, air_temp_c DOUBLE",
    "object_arrivals": "event_id BIGINT, path STRING, modified_at TIMESTAMP_NTZ, length_bytes BIGINT",
    "bucket_notifications": "notification_id BIGINT, received_at TIMESTAMP_NTZ, payload STRING",
    "queue_messages": "message_id STRING, sent_at TIMESTAMP_NTZ, body STRING, receive_count INT, "
                      "first_received_at TIMESTAMP_NTZ, deleted_at TIMESTAMP_NTZ",
    "kv_puts": "put_id BIGINT, table_name STRING, id STRING, body STRING, put_at TIMESTAMP_NTZ",
    "landed_lines": "object_key STRING, landed_at TIMESTAMP_NTZ, line_no INT, line STRING",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one table of the folder."""
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one table: all of ``<name>*.parquet`` in ``root``, files or folders of files.

    New files are picked up as they land.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{root.rstrip('/')}/{name}*.parquet")
