"""Jobs over arrived objects, bucket notifications and queue messages.

Each ``*_SQL`` constant states the job's result in DuckDB SQL over tables registered under
their own names; the tests compare the Spark job with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions import encode_message
from dockflow.operators import arrivals as arr
from dockflow.operators import notifications as nt
from dockflow.session import new_work_dir
from dockflow.sources.tables import read_table

# Routed arrivals in DuckDB: percent-decoded key ('+' kept), stem, kind and pair key.
ROUTED_ARRIVALS_SQL = r"""
WITH k AS (SELECT *, url_decode(replace(regexp_extract(path, '[^/]*$'), '+', '%2B')) AS object_key FROM object_arrivals),
r AS (SELECT *, split_part(object_key, '.', 1) AS stem,
             CASE WHEN suffix(split_part(object_key, '.', 1), '_count') THEN 'count' ELSE 'data' END AS kind,
             CASE WHEN suffix(split_part(object_key, '.', 1), '_count')
                  THEN left(split_part(object_key, '.', 1), length(split_part(object_key, '.', 1)) - 6)
                  ELSE split_part(object_key, '.', 1) END AS pair_key FROM k),
p AS (SELECT d.event_id AS data_event_id, c.event_id AS count_event_id, d.object_key AS data_key,
             c.object_key AS count_key, d.modified_at AS data_at, c.modified_at AS count_at
      FROM r d JOIN r c ON d.pair_key = c.pair_key AND d.kind = 'data' AND c.kind = 'count')
"""


def _arrivals(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "object_arrivals")


def route_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Each arrived object classed as data or count file, with its pair key."""
    return arr.route_arrivals(_arrivals(spark, root)).select("event_id", "object_key", "stem", "kind", "pair_key")


ROUTE_ARRIVALS_SQL = ROUTED_ARRIVALS_SQL + "SELECT event_id, object_key, stem, kind, pair_key FROM r"


def route_arrivals_substring(spark: SparkSession, root: str) -> DataFrame:
    """Each arrived object classed by the literal rule: any key containing 'count' is a count file."""
    return arr.route_arrivals(_arrivals(spark, root), match="substring").select("event_id", "object_key", "kind")


ROUTE_ARRIVALS_SUBSTRING_SQL = ROUTED_ARRIVALS_SQL + """
SELECT event_id, object_key, CASE WHEN contains(object_key, 'count') THEN 'count' ELSE 'data' END AS kind FROM r
"""


def pair_files(spark: SparkSession, root: str) -> DataFrame:
    """Every data arrival with every arrival of its count file."""
    return arr.pair_files(_arrivals(spark, root))


PAIR_FILES_SQL = ROUTED_ARRIVALS_SQL + "SELECT * FROM p"


def pair_files_substring(spark: SparkSession, root: str) -> DataFrame:
    """Data arrivals paired with count arrivals whose key contains the data stem."""
    return arr.pair_files_substring(_arrivals(spark, root))


PAIR_FILES_SUBSTRING_SQL = ROUTED_ARRIVALS_SQL + """
, s AS (SELECT *, contains(object_key, 'count') AS is_count FROM r)
SELECT d.event_id AS data_event_id, c.event_id AS count_event_id, d.object_key AS data_key, c.object_key AS count_key
FROM s d JOIN s c ON NOT d.is_count AND c.is_count AND contains(c.object_key, d.stem) AND c.object_key <> d.object_key
"""


def pending_files(spark: SparkSession, root: str) -> DataFrame:
    """Object keys whose partner file never arrived."""
    return arr.pending_files(_arrivals(spark, root))


PENDING_FILES_SQL = ROUTED_ARRIVALS_SQL + """
SELECT object_key, any_value(kind) AS kind, count(*) AS arrivals, max(modified_at) AS last_at FROM r
WHERE NOT EXISTS (SELECT 1 FROM r o WHERE o.pair_key = r.pair_key AND o.kind <> r.kind)
GROUP BY object_key
"""


def pair_arrival_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Seconds between a data file and each arrival of its count file."""
    return arr.pair_arrival_gaps(_arrivals(spark, root))


PAIR_ARRIVAL_GAPS_SQL = ROUTED_ARRIVALS_SQL + """
SELECT data_event_id, count_event_id, CAST(trunc((epoch_us(count_at) - epoch_us(data_at)) / 1e6) AS BIGINT) AS gap_sec,
       trunc((epoch_us(count_at) - epoch_us(data_at)) / 1e6) BETWEEN -86400 AND 123 AS within_bound
FROM p
"""


def land_latest_objects(spark: SparkSession, root: str) -> DataFrame:
    """Land every version, latest replacing earlier, and read back what each object key now holds."""
    landed = new_work_dir(spark, "landed_objects")
    arr.latest_objects(_arrivals(spark, root)).write.parquet(landed)
    return spark.read.parquet(landed)


LAND_LATEST_OBJECTS_SQL = ROUTED_ARRIVALS_SQL + """
SELECT object_key, count(*) AS versions, arg_max(path, (modified_at, event_id)) AS path,
       max(modified_at) AS modified_at, arg_max(length_bytes, (modified_at, event_id)) AS length_bytes
FROM r GROUP BY object_key
"""


def file_load_latency(spark: SparkSession, root: str) -> DataFrame:
    """Seconds from the arrival of a file pair's later file to the pair's first committed load."""
    return arr.load_latency(read_table(spark, root, "load_log"), _arrivals(spark, root))


FILE_LOAD_LATENCY_SQL = """
WITH l AS (SELECT data_event_id, count_event_id, min(logged_at) AS loaded_at FROM load_log
           WHERE state = 'committed' AND data_event_id IS NOT NULL AND count_event_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT l.*, CASE WHEN d.modified_at IS NOT NULL AND c.modified_at IS NOT NULL
                       THEN greatest(d.modified_at, c.modified_at) END AS ready_at
      FROM l LEFT JOIN object_arrivals d ON d.event_id = data_event_id
             LEFT JOIN object_arrivals c ON c.event_id = count_event_id)
SELECT data_event_id, count_event_id, ready_at, loaded_at, (epoch_us(loaded_at) - epoch_us(ready_at)) / 1e6 AS latency_sec
FROM r
"""


def encode_count_messages(spark: SparkSession, root: str) -> DataFrame:
    """One queue message per arrived count file."""
    r = arr.route_arrivals(_arrivals(spark, root))
    return r.where(F.col("kind") == "count").select("event_id", encode_message("object_key").alias("body"))


ENCODE_COUNT_MESSAGES_SQL = ROUTED_ARRIVALS_SQL + """
SELECT event_id, json_object('key', object_key)::VARCHAR AS body FROM r WHERE kind = 'count'
"""


def _notifications(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bucket_notifications")


# Distinct notifications in DuckDB with their validity: a JSON object, and with fields.
NOTIFICATIONS_SQL = """
WITH n AS (SELECT DISTINCT notification_id, payload FROM bucket_notifications),
v AS (SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN true ELSE false END AS is_obj FROM n),
s AS (SELECT *, CASE WHEN is_obj AND len(json_keys(payload)) > 0 THEN 200 ELSE 400 END AS status FROM v)
"""


def notification_status(spark: SparkSession, root: str) -> DataFrame:
    """Accept (200) or reject (400) each distinct notification, with its record count."""
    return nt.notification_status(_notifications(spark, root))


NOTIFICATION_STATUS_SQL = NOTIFICATIONS_SQL + """
SELECT notification_id, status,
       CAST(CASE WHEN status = 200 AND json_type(payload, '$.Records') = 'ARRAY'
                 THEN json_array_length(payload, '$.Records') ELSE 0 END AS INT) AS records
FROM s
"""


def notification_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every record's object key, form-decoded, with event name and size."""
    return nt.event_keys(_notifications(spark, root))


NOTIFICATION_KEYS_SQL = NOTIFICATIONS_SQL + """
, e AS (SELECT notification_id, unnest(range(CAST(json_array_length(payload, '$.Records') AS BIGINT))) AS i, payload
        FROM s WHERE is_obj AND json_type(payload, '$.Records') = 'ARRAY')
SELECT notification_id, CAST(i AS INT) AS record_no,
       url_decode(replace(json_extract_string(payload, '$.Records[' || i || '].s3.object.key'), '+', ' ')) AS object_key,
       json_extract_string(payload, '$.Records[' || i || '].eventName') AS event_name,
       CAST(json_extract(payload, '$.Records[' || i || '].s3.object.size') AS BIGINT) AS size
FROM e
"""


def notification_first_keys(spark: SparkSession, root: str) -> DataFrame:
    """The first record's object key of each notification."""
    return nt.event_keys(_notifications(spark, root), first_only=True)


NOTIFICATION_FIRST_KEYS_SQL = NOTIFICATIONS_SQL + """
SELECT notification_id, url_decode(replace(json_extract_string(payload, '$.Records[0].s3.object.key'), '+', ' ')) AS object_key
FROM s WHERE is_obj AND json_type(payload, '$.Records') = 'ARRAY' AND json_array_length(payload, '$.Records') > 0
"""


def handle_notifications(spark: SparkSession, root: str) -> DataFrame:
    """Check, unpack and route each notification's object keys."""
    return nt.handle_notifications(_notifications(spark, root))


HANDLE_NOTIFICATIONS_SQL = NOTIFICATIONS_SQL + """
, e AS (SELECT notification_id, status, unnest(range(CAST(json_array_length(payload, '$.Records') AS BIGINT))) AS i, payload
        FROM s WHERE status = 200 AND json_type(payload, '$.Records') = 'ARRAY'),
k AS (SELECT notification_id, status, CAST(i AS INT) AS record_no,
             url_decode(replace(json_extract_string(payload, '$.Records[' || i || '].s3.object.key'), '+', ' ')) AS object_key
      FROM e),
kk AS (SELECT *, CASE WHEN suffix(split_part(object_key, '.', 1), '_count') THEN 'count' ELSE 'data' END AS kind FROM k)
SELECT notification_id, status, record_no, object_key, kind, CASE WHEN kind = 'count' THEN 'announce' ELSE 'load' END AS action FROM kk
UNION ALL
SELECT notification_id, status, NULL, NULL, NULL, NULL FROM s
WHERE notification_id NOT IN (SELECT notification_id FROM e)
"""


def duplicate_notifications(spark: SparkSession, root: str) -> DataFrame:
    """Per day received, how many deliveries repeated an earlier notification."""
    return nt.duplicate_notifications(_notifications(spark, root))


DUPLICATE_NOTIFICATIONS_SQL = """
WITH t AS (SELECT notification_id, count(*) AS total FROM bucket_notifications GROUP BY 1),
d AS (SELECT CAST(received_at AS DATE) AS day, notification_id, count(*) AS n FROM bucket_notifications GROUP BY 1, 2)
SELECT day, sum(n)::BIGINT AS deliveries, count(*) AS "distinct", count(*) FILTER (WHERE total >= 2) AS repeated_ids
FROM d JOIN t USING (notification_id) GROUP BY day HAVING count(*) FILTER (WHERE total >= 2) > 0
"""


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "queue_messages")


# The 'key' field of a queue message body in DuckDB, null unless the body is a JSON object.
MESSAGE_KEY_SQL = """
WITH m AS (SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS valid FROM queue_messages),
k AS (SELECT *, CASE WHEN valid THEN json_extract_string(body, '$.key') END AS key FROM m)
"""


def decode_queue_messages(spark: SparkSession, root: str) -> DataFrame:
    """The announced count-file key read back from each queue message."""
    return nt.decode_queue_messages(_messages(spark, root))


DECODE_QUEUE_MESSAGES_SQL = MESSAGE_KEY_SQL + "SELECT message_id, key, valid FROM k"


def queue_redelivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Messages handled more than once, never acknowledged, or acknowledged late."""
    return nt.queue_redelivery_report(_messages(spark, root))


QUEUE_REDELIVERY_REPORT_SQL = MESSAGE_KEY_SQL + """
SELECT message_id, key,
       CASE WHEN receive_count = 0 THEN 'never_received' WHEN deleted_at IS NULL THEN 'unacknowledged'
            WHEN receive_count > 1 THEN 'redelivered' ELSE 'slow_ack' END AS reason,
       CAST(trunc((epoch_us(first_received_at) - epoch_us(sent_at)) / 1e6) AS BIGINT) AS wait_sec
FROM k WHERE receive_count > 1 OR deleted_at IS NULL OR epoch_us(deleted_at) - epoch_us(first_received_at) > 60000000
"""


def unacked_count_messages(spark: SparkSession, root: str) -> DataFrame:
    """Count-file announcements that were never acknowledged."""
    return nt.unacked_count_messages(_messages(spark, root))


UNACKED_COUNT_MESSAGES_SQL = MESSAGE_KEY_SQL + """
SELECT message_id, key, sent_at, receive_count, receive_count = 0 AS never_received FROM k WHERE deleted_at IS NULL
"""
