"""Streaming jobs run to the end of their input (``availableNow``) and read back.

Each job keeps its checkpoint and sinks in one folder under ``spark.checkpoint.dir``;
running it again on the same folder (``work`` argument) resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions import key_kind, pair_key
from dockflow.operators import arrivals as arr
from dockflow.operators import notifications as nt
from dockflow.plans.slices import land_months
from dockflow.session import new_work_dir
from dockflow.sources.tables import read_table, stream_table
from dockflow.streaming import jobs as sj


def stream_arrivals(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Arrival events of newly landed objects, collected by a checkpointed stream."""
    work = work or new_work_dir(spark, "stream_arrivals")
    events = sj.arrival_events(stream_table(spark, root, "object_arrivals"))
    sj.run_until_caught_up(sj.file_sink(events, f"{work}/events", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/events")


def follow_landing(spark: SparkSession, landing: str, work: str) -> DataFrame:
    """Arrival events of the objects in a landing area since the first call with ``work``; see :func:`landed_files`."""
    sj.run_until_caught_up(sj.batch_sink(sj.landed_files(spark, landing), f"{work}/checkpoint", sj.landing_batches(f"{work}/events")))
    return sj.read_batches(spark, f"{work}/events", sj.EVENT_SCHEMA)


def stream_landed_months(spark: SparkSession, root: str) -> DataFrame:
    """Land the trip export's month and count files and pick each up from the landing area as it arrives."""
    landing = new_work_dir(spark, "landing")
    land_months(read_table(spark, root, "trip_records"), landing)
    events = follow_landing(spark, landing, new_work_dir(spark, "stream_landed_months"))
    return events.select("object_key", key_kind("object_key").alias("kind"), pair_key("object_key").alias("pair_key"))


def stream_pairs(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Data and count files paired as they stream in, within the waiting bound, late arrivals included."""
    work = work or new_work_dir(spark, "stream_pairs")
    arrivals = stream_table(spark, root, "object_arrivals")
    sj.run_until_caught_up(sj.batch_sink(arrivals, f"{work}/checkpoint", sj.pair_batches(work)))
    return sj.read_pairs(spark, work).drop("pair_key", "batch_id")


def stream_pending_files(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Arrivals whose partner did not come within the bound, over everything streamed so far."""
    events = stream_arrivals(spark, root, work)
    return arr.pending_within_bound(events.withColumnRenamed("arrived_at", "modified_at"))


def stream_notification_router(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Notifications validated and routed continuously, each once; rejects are stored apart."""
    work = work or new_work_dir(spark, "stream_notification_router")
    notifications = stream_table(spark, root, "bucket_notifications")
    sj.run_until_caught_up(sj.batch_sink(notifications, f"{work}/checkpoint", sj.route_batches(f"{work}/routed")))
    return sj.read_batches(spark, f"{work}/routed", sj.ROUTED_SCHEMA).select(
        "notification_id", "status", "record_no", "object_key", "kind", "action")


def stream_station_counts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Departure and return counts per station and month, kept current as trips stream in."""
    work = work or new_work_dir(spark, "stream_station_counts")
    updates = sj.station_count_updates(stream_table(spark, root, "trip_records"))
    write = sj.upsert_batches(f"{work}/counts", sj.COUNT_SCHEMA, ["month", "name"], ["month"])
    sj.run_until_caught_up(sj.batch_sink(updates, f"{work}/checkpoint", write, "update"))
    return sj.read_upserts(spark, f"{work}/counts", sj.COUNT_SCHEMA, ["month"])


def stream_daily_averages(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Rows and mean measures per calendar day, kept current as trips stream in, late rows included."""
    work = work or new_work_dir(spark, "stream_daily_averages")
    updates = sj.daily_average_updates(stream_table(spark, root, "trip_records"))
    write = sj.upsert_batches(f"{work}/averages", sj.AVERAGE_SCHEMA, ["year", "month", "day"], ["year", "month"])
    sj.run_until_caught_up(sj.batch_sink(updates, f"{work}/checkpoint", write, "update"))
    return sj.read_upserts(spark, f"{work}/averages", sj.AVERAGE_SCHEMA, ["year", "month"])


def stream_kv_merge(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Key-value puts applied batch by batch; a replayed batch adds no item."""
    work = work or new_work_dir(spark, "stream_kv_merge")
    puts = stream_table(spark, root, "kv_puts")
    sj.run_until_caught_up(sj.batch_sink(puts, f"{work}/checkpoint", sj.kv_merge_batches(f"{work}/items")))
    return sj.read_merged(spark, f"{work}/items")


def stream_queue_resume(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Unacknowledged count-file messages, each emitted once, to be redelivered after a stop."""
    work = work or new_work_dir(spark, "stream_queue_resume")
    msgs = stream_table(spark, root, "queue_messages")
    out = nt.unacked_count_messages(msgs).select("message_id", "key", F.lit(True).alias("redeliver"))
    sj.run_until_caught_up(sj.stream_resume(out, f"{work}/redeliver", f"{work}/checkpoint", ("message_id",)))
    return sj.read_batches(spark, f"{work}/redeliver", sj.REDELIVERY_SCHEMA).drop("batch_id")


def stream_load_months(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """File pairs loaded into the three key-value tables as their arrivals stream in."""
    work = work or new_work_dir(spark, "stream_load_months")
    load = sj.stream_fanout(read_table(spark, root, "landed_lines"), work)
    arrivals = stream_table(spark, root, "object_arrivals")
    sj.run_until_caught_up(sj.batch_sink(arrivals, f"{work}/checkpoint", sj.pair_batches(work, load)))
    return sj.read_loaded(spark, work)


def stream_landing_intake(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """What each key of the landing area holds and whether it can be loaded, as files land.

    Files that lack columns are written apart from complete ones, so that a loader reads only the latter.
    """
    work = work or new_work_dir(spark, "stream_landing_intake")
    lines = stream_table(spark, root, "landed_lines")
    sj.run_until_caught_up(sj.batch_sink(lines, f"{work}/checkpoint", sj.intake_batches(work)))
    files = sj.read_intake(spark, work)
    sorted_out = files.withColumn("complete", F.size("missing_columns") == 0)
    path = new_work_dir(spark, "landed_files")
    sorted_out.write.partitionBy("complete").parquet(path)
    return spark.read.schema(sorted_out.schema).parquet(path).select(*files.columns)


# Reference statements in DuckDB for the final results of the streaming jobs.
STREAM_ARRIVALS_SQL = r"""
SELECT event_id, url_decode(replace(regexp_extract(path, '[^/]*$'), '+', '%2B')) AS object_key, path,
       modified_at AS arrived_at FROM object_arrivals
"""

STREAM_PAIRS_SQL = r"""
WITH k AS (SELECT *, url_decode(replace(regexp_extract(path, '[^/]*$'), '+', '%2B')) AS object_key FROM object_arrivals),
r AS (SELECT *, CASE WHEN suffix(split_part(object_key, '.', 1), '_count') THEN 'count' ELSE 'data' END AS kind,
             regexp_replace(split_part(object_key, '.', 1), '_count$', '') AS pair_key FROM k)
SELECT d.event_id AS data_event_id, c.event_id AS count_event_id, d.object_key AS data_key, c.object_key AS count_key,
       d.modified_at AS data_at, c.modified_at AS count_at
FROM r d JOIN r c ON d.pair_key = c.pair_key AND d.kind = 'data' AND c.kind = 'count'
 AND c.modified_at BETWEEN d.modified_at - INTERVAL 1 DAY AND d.modified_at + INTERVAL 123 SECOND
"""

STREAM_PENDING_FILES_SQL = r"""
WITH k AS (SELECT *, url_decode(replace(regexp_extract(path, '[^/]*$'), '+', '%2B')) AS object_key FROM object_arrivals),
r AS (SELECT *, CASE WHEN suffix(split_part(object_key, '.', 1), '_count') THEN 'count' ELSE 'data' END AS kind,
             regexp_replace(split_part(object_key, '.', 1), '_count$', '') AS pair_key FROM k),
p AS (SELECT d.event_id AS de, c.event_id AS ce
      FROM r d JOIN r c ON d.pair_key = c.pair_key AND d.kind = 'data' AND c.kind = 'count'
       AND c.modified_at BETWEEN d.modified_at - INTERVAL 1 DAY AND d.modified_at + INTERVAL 123 SECOND)
SELECT event_id, object_key, kind, modified_at AS arrived_at FROM r
WHERE event_id NOT IN (SELECT de FROM p) AND event_id NOT IN (SELECT ce FROM p)
"""

STREAM_QUEUE_RESUME_SQL = """
SELECT message_id, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT'
       THEN json_extract_string(body, '$.key') END END AS key, true AS redeliver
FROM queue_messages WHERE deleted_at IS NULL
"""

STREAM_STATION_COUNTS_SQL = r"""
WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(departure, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                 THEN TRY_CAST(departure AS TIMESTAMP) END AS departure_at
  FROM trip_records),
e AS (SELECT month(departure_at) AS month, departure_name AS name, 1 AS d, 0 AS r FROM t WHERE departure_at IS NOT NULL
      UNION ALL SELECT month(departure_at), return_name, 0, 1 FROM t WHERE departure_at IS NOT NULL)
SELECT CAST(month AS INT) AS month, name, sum(d)::BIGINT AS departure_count, sum(r)::BIGINT AS return_count
FROM e WHERE name IS NOT NULL GROUP BY 1, 2
"""

STREAM_LANDING_INTAKE_SQL = r"""
WITH v AS (SELECT object_key, count(DISTINCT landed_at) AS versions, max(landed_at) AS landed_at
           FROM landed_lines GROUP BY object_key),
f AS (SELECT object_key, any_value(versions) AS versions, landed_at, count(*) FILTER (line_no > 1) AS data_lines,
             max(line) FILTER (line_no = 1) AS header,
             CASE WHEN suffix(split_part(object_key, '.', 1), '_count') THEN 'count' ELSE 'data' END AS kind
      FROM landed_lines JOIN v USING (object_key, landed_at) GROUP BY object_key, landed_at),
h AS (SELECT *, list_transform(regexp_extract_all(',' || header, ',("(?:[^"]|"")*"|[^,]*)', 1), lambda x:
             CASE WHEN x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END) AS names FROM f)
SELECT object_key, versions, landed_at, kind, data_lines,
       list_filter(CASE kind WHEN 'count' THEN ['departure_count', 'id', 'name', 'return_count']
                   ELSE ['Air temperature (degC)', 'departure', 'distance (m)', 'duration (sec.)', 'id'] END,
                   lambda x: names IS NULL OR NOT (list_contains(names, x) OR (x = 'id' AND names[1] = ''))) AS missing_columns
FROM h
"""

STREAM_LANDED_MONTHS_SQL = r"""
WITH m AS (SELECT DISTINCT lower(monthname(TRY_CAST(departure AS TIMESTAMP))) AS m FROM trip_records
           WHERE regexp_full_match(departure, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
             AND TRY_CAST(departure AS TIMESTAMP) IS NOT NULL)
SELECT m || '.csv' AS object_key, 'data' AS kind, m AS pair_key FROM m
UNION ALL SELECT m || '_count.csv', 'count', m FROM m
"""
