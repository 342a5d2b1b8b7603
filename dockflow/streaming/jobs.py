"""Streaming transforms and sinks shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockflow.functions import micros_between, path_decode
from dockflow.operators import arrivals as arr
from dockflow.operators import flows
from dockflow.operators import keyvalue as kv
from dockflow.operators import landed as ld
from dockflow.operators import notifications as nt
from dockflow.operators.trips import MEASURES, dated_rows
from dockflow.session import broadcast_if_small

MAX_WAIT_SEC = 123
MAX_LEAD_SEC = 86400
LATENESS_SEC = 7 * 86400   # how long arrivals stay at hand for partners that come late

# What the micro-batches store, each batch in a folder of its own.
ARRIVAL_SCHEMA = "event_id BIGINT, object_key STRING, modified_at TIMESTAMP_NTZ, kind STRING, pair_key STRING"
EVENT_SCHEMA = "object_key STRING, arrived_at TIMESTAMP, length_bytes BIGINT, files BIGINT"
PAIR_COLUMNS = ("data_event_id", "count_event_id", "data_key", "count_key", "data_at", "count_at", "pair_key")
PAIR_SCHEMA = ("data_event_id BIGINT, count_event_id BIGINT, data_key STRING, count_key STRING, "
               "data_at TIMESTAMP_NTZ, count_at TIMESTAMP_NTZ, pair_key STRING")
ROUTED_SCHEMA = ("notification_id BIGINT, status INT, record_no INT, object_key STRING, kind STRING, "
                 "action STRING")
MERGED_SCHEMA = "table_name STRING, id STRING, body STRING, first_put_at TIMESTAMP_NTZ"
ITEM_SCHEMA = "table_name STRING, id STRING, body STRING"
REDELIVERY_SCHEMA = "message_id STRING, key STRING, redeliver BOOLEAN"
COUNT_SCHEMA = "month INT, name STRING, departure_count BIGINT, return_count BIGINT"
AVERAGE_SCHEMA = "year INT, month INT, day INT, trips BIGINT, distance_m DOUBLE, duration_sec DOUBLE, air_temp_c DOUBLE"
VERSION_SCHEMA = "object_key STRING, landed_at TIMESTAMP_NTZ"
LINE_SCHEMA = f"{VERSION_SCHEMA}, line_no INT, line STRING"


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def arrival_events(arrivals: DataFrame) -> DataFrame:
    """Arrival events: ``event_id``, percent-decoded ``object_key``, ``path``, ``arrived_at``."""
    return arr.with_object_key(arrivals).select("event_id", "object_key", "path",
                                                F.col("modified_at").alias("arrived_at"))


def landed_files(spark: SparkSession, landing: str) -> DataFrame:
    """The files of a landing area as a stream ``(object_key, arrived_at, length_bytes)``, new ones as they land.

    Only the file listing is read, no content. Objects lie in folders ``object_key=<key>``.
    """
    files = (spark.readStream.format("binaryFile").option("recursiveFileLookup", "true")
             .schema("path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY").load(landing))
    folder = F.regexp_extract("path", "object_key=([^/]*)/", 1)
    return files.select(path_decode(folder).alias("object_key"), F.col("modificationTime").alias("arrived_at"),
                        F.col("length").alias("length_bytes"))


def landing_batches(folder: str) -> Callable[[DataFrame, int], None]:
    """A batch writer of arrival events: one for each object that landed, or landed again, however many files it has."""
    def write(batch: DataFrame, batch_id: int) -> None:
        events = batch.groupBy("object_key").agg(F.max("arrived_at").alias("arrived_at"), F.sum("length_bytes").alias("length_bytes"),
                                                 F.count(F.lit(1)).alias("files"))
        write_batch(events, folder, batch_id)
    return write


def file_sink(df: DataFrame, path: str, checkpoint: str, mode: str = "append") -> StreamingQuery:
    """Write a stream to a Parquet folder exactly once, with progress in ``checkpoint``."""
    return (df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
            .outputMode(mode).trigger(availableNow=True).start())


def batch_sink(df: DataFrame, checkpoint: str, fn: Callable[[DataFrame, int], None],
               mode: str = "append") -> StreamingQuery:
    """Hand each micro-batch to ``fn(batch, batch_id)``; ``fn`` must be idempotent per batch id."""
    return (df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
            .outputMode(mode).trigger(availableNow=True).start())


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All that micro-batches wrote under ``path``, with ``batch_id``; no rows before the first batch."""
    schema = f"{schema}, batch_id BIGINT"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_batch(df: DataFrame, path: str, batch_id: int, by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows to its own folder, which a replay of the batch overwrites."""
    df.write.mode("overwrite").partitionBy(*by).parquet(f"{path}/batch_id={batch_id}")


def pair_batches(folder: str, load: Callable[[DataFrame, int], None] | None = None,
                 max_wait_sec: int = MAX_WAIT_SEC, max_lead_sec: int = MAX_LEAD_SEC,
                 lateness_sec: int = LATENESS_SEC) -> Callable[[DataFrame, int], None]:
    """A batch writer that pairs data and count arrivals whose times fall within the bound.

    A count file pairs with a data file of the same pair key when the count arrives at most
    ``max_lead_sec`` before and ``max_wait_sec`` after it. Arrivals wait until the newest one is so much
    later that no partner can come, even ``lateness_sec`` late; then they expire. Each batch reads what
    waited after the one before and writes what waits now, in turn to one of two folders, so its work
    does not grow with the stream, and a replayed batch finds the same state again. Expired arrivals
    lie by month in ``<folder>/expired``; only rows that come even later look there, in the months that
    they can reach. Pairs go to ``<folder>/pairs``, then to ``load(pairs, batch_id)``.
    """
    span = timedelta(seconds=max(max_wait_sec, max_lead_sec))
    keep = span + timedelta(seconds=lateness_sec)

    def match(data: DataFrame, count: DataFrame) -> DataFrame:
        gap = micros_between("data_at", "count_at")
        return (arr.pair_side(data, "data").join(arr.pair_side(count, "count"), "pair_key")
                .where(gap.between(-max_lead_sec * 1_000_000, max_wait_sec * 1_000_000)).select(*PAIR_COLUMNS))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        waited = read_waiting(spark, folder, batch_id - 1)
        new = arr.route_arrivals(batch).select("event_id", "object_key", "modified_at", "kind", "pair_key")
        newest = waited.select("modified_at").union(new.select("modified_at")).agg(F.max("modified_at")).first()[0]
        done = F.lit(False) if newest is None else F.col("modified_at") < newest - keep
        month = F.trunc(F.to_date("modified_at"), "MM")
        write_batch(waited.where(done).withColumn("month", month), f"{folder}/expired", batch_id, ["month"])
        now = waited.where(~done).withColumn("fresh", F.lit(False)).union(new.withColumn("fresh", F.lit(True)))
        now.withColumn("at_batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{folder}/waiting/turn={batch_id % 2}")
        here = spark.read.parquet(f"{folder}/waiting/turn={batch_id % 2}")
        fresh, old = here.where("fresh"), here.where("NOT fresh")
        pairs = match(fresh, here).unionByName(match(old, fresh))
        late = fresh.where(F.lit(False) if newest is None else F.col("modified_at") < newest - keep + span)
        first, last = late.agg(F.min("modified_at"), F.max("modified_at")).first()
        if first is not None:
            reached = F.col("month").between((first - span).date().replace(day=1), (last + span).date())
            expired = read_batches(spark, f"{folder}/expired", f"{ARRIVAL_SCHEMA}, month DATE").where(reached)
            pairs = pairs.unionByName(match(late, expired)).unionByName(match(expired, late))
        write_batch(pairs, f"{folder}/pairs", batch_id)
        if load is not None:
            load(read_pairs(spark, folder).where(F.col("batch_id") == batch_id), batch_id)
    return write


def read_waiting(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """The arrivals that still waited for a partner, or could get another one, after a batch of :func:`pair_batches`."""
    found = kv.read_kv_table(spark, f"{folder}/waiting/turn={batch_id % 2}")
    if found is None:
        return spark.createDataFrame([], ARRIVAL_SCHEMA)
    return found.where(F.col("at_batch") == batch_id).drop("fresh", "at_batch")


def read_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The pairs that :func:`pair_batches` found so far."""
    return read_batches(spark, f"{folder}/pairs", PAIR_SCHEMA)


def route_batches(folder: str) -> Callable[[DataFrame, int], None]:
    """A batch writer that validates and routes notifications not handled by an earlier batch.

    Rejects lie apart from accepted notifications, in the partition of status 400.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        handled = (read_batches(batch.sparkSession, folder, ROUTED_SCHEMA)
                   .where(F.col("batch_id") < batch_id).select("notification_id"))
        new = nt.unique_notifications(batch).join(handled, "notification_id", "left_anti")
        write_batch(nt.route_notifications(new), folder, batch_id, ["status"])
    return write


def intake_batches(folder: str) -> Callable[[DataFrame, int], None]:
    """A batch writer that takes up landed files, whose lines may come in several batches.

    ``<folder>/versions`` lists every file version that landed. ``<folder>/content`` gets the lines
    of versions that no later one has replaced by then.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*ld.FILE_KEYS).distinct(), f"{folder}/versions", batch_id)
        latest = ld.latest_versions(read_batches(batch.sparkSession, f"{folder}/versions", VERSION_SCHEMA))
        write_batch(batch.join(latest, ld.FILE_KEYS, "left_semi"), f"{folder}/content", batch_id)
    return write


def read_intake(spark: SparkSession, folder: str) -> DataFrame:
    """What :func:`intake_batches` holds of each object key, and the columns that its file lacks."""
    latest = ld.latest_versions(read_batches(spark, f"{folder}/versions", VERSION_SCHEMA))
    return ld.file_readiness(read_batches(spark, f"{folder}/content", LINE_SCHEMA), latest)


def station_count_updates(trips: DataFrame) -> DataFrame:
    """Running departure and return counts per (month, name) of dated rows, as an update stream."""
    d = dated_rows(trips.select("departure", "departure_name", "return_name"))
    c = flows.endpoint_counts(d, by=["month"])
    return c.where(F.col("name").isNotNull())


def daily_average_updates(trips: DataFrame) -> DataFrame:
    """Running rows and mean measures per (year, month, day) of dated rows, as an update stream."""
    d = dated_rows(trips.select("departure", *MEASURES))
    return flows.daily_averages(d, by=["year", "month"], with_trips=True)


def upsert_batches(table: str, schema: str, keys: list[str], parts: list[str]) -> Callable[[DataFrame, int], None]:
    """A batch writer that keeps the newest row of each key, and writes anew only the ``parts`` that a batch touches.

    Parts are key columns of few values, such as months. Each part has two folders, taken in turn: a batch
    reads what the one before left and overwrites the other. So the table does not grow with the
    stream, and a replayed batch finds the state before it again.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.checkpoint()   # used several times, while the stream's state should be read once
        before = _newest_parts(read_batches(batch.sparkSession, table, f"{schema}, turn INT").where(F.col("batch_id") < batch_id), parts)
        old = before.join(F.broadcast(new.select(*parts).distinct()), parts, "left_semi")
        turns = old.groupBy(*parts).agg(F.first("turn").alias("turn"))
        after = old.select(*new.columns).join(new, keys, "left_anti").union(new).join(F.broadcast(turns), parts, "left")
        after = after.withColumn("turn", 1 - F.coalesce("turn", F.lit(1))).withColumn("batch_id", F.lit(batch_id).cast("long"))
        (after.hint("rebalance", *parts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*parts, "turn").parquet(table))
    return write


def read_upserts(spark: SparkSession, table: str, schema: str, parts: list[str]) -> DataFrame:
    """The rows that :func:`upsert_batches` keeps, one per key; no rows before the first batch."""
    return _newest_parts(read_batches(spark, table, f"{schema}, turn INT"), parts).select([c.split()[0] for c in schema.split(", ")])


def _newest_parts(rows: DataFrame, parts: list[str]) -> DataFrame:
    newest = rows.groupBy(*parts).agg(F.max("batch_id").alias("batch_id"))
    return rows.join(F.broadcast(newest), [*parts, "batch_id"], "left_semi")


def kv_merge_batches(folder: str) -> Callable[[DataFrame, int], None]:
    """A batch writer that adds the batch's new items, and known ones whose first put is now earlier."""
    def write(batch: DataFrame, batch_id: int) -> None:
        old = (read_batches(batch.sparkSession, folder, MERGED_SCHEMA).where(F.col("batch_id") < batch_id)
               .select(*[F.col(c).alias(f"_old_{c}") for c in (*kv.STORE_KEYS, "first_put_at")]))
        known = F.col("_old_first_put_at") <= F.col("first_put_at")
        for key in kv.STORE_KEYS:
            known &= F.col(key).eqNullSafe(F.col(f"_old_{key}"))
        write_batch(kv.merge_puts(batch).join(old, known, "left_anti"), folder, batch_id)
    return write


def read_merged(spark: SparkSession, folder: str) -> DataFrame:
    """The items that :func:`kv_merge_batches` stored, each once, with its first put."""
    stored = read_batches(spark, folder, MERGED_SCHEMA)
    return stored.groupBy(*kv.STORE_KEYS).agg(F.min("first_put_at").alias("first_put_at"))


def stream_fanout(lines: DataFrame, folder: str) -> Callable[[DataFrame, int], None]:
    """A loader for :func:`pair_batches`: trips, station counts and daily averages of each pair's files.

    Only data keys ``<s>.csv`` with count keys ``<s>_count.csv`` load. File versions that an earlier
    batch loaded are left out, and a replayed batch overwrites its own items under
    ``<folder>/items``, so neither adds an item. The batch's lines are picked out in one scan of
    the landed lines and checkpointed; headers and data lines are both read from that copy.
    """
    def versions(pairs: DataFrame) -> DataFrame:
        p = pairs.where((F.col("data_key") == F.concat("pair_key", F.lit(".csv")))
                        & (F.col("count_key") == F.concat("pair_key", F.lit("_count.csv"))))
        sides = [p.select(F.col(f"{role}_key").alias("object_key"), F.col(f"{role}_at").alias("landed_at"),
                          F.lit(role).alias("role"), F.col("pair_key").alias("s")) for role in ("data", "count")]
        return sides[0].union(sides[1]).distinct()

    def load(pairs: DataFrame, batch_id: int) -> None:
        earlier = read_pairs(pairs.sparkSession, folder).where(F.col("batch_id") < batch_id)
        files = versions(pairs).join(versions(earlier), ld.FILE_KEYS, "left_anti").checkpoint()
        if files.isEmpty():
            return
        batch_lines = lines.join(broadcast_if_small(files.select(*ld.FILE_KEYS)), ld.FILE_KEYS, "left_semi").checkpoint()
        catalog = ld.file_catalog(batch_lines, files).join(files, ld.FILE_KEYS, "inner")
        write_batch(ld.load_items(batch_lines, catalog), f"{folder}/items", batch_id, ["table_name"])
    return load


def read_loaded(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct items of all loaded files; versions of a file can share items."""
    return read_batches(spark, f"{folder}/items", ITEM_SCHEMA).select(*kv.STORE_KEYS).distinct()


def stream_resume(stream: DataFrame, table_path: str, checkpoint: str, keys: Sequence[str] = kv.ITEM_KEYS) -> StreamingQuery:
    """Incrementally load a stream of items into one table, each combination of ``keys`` once.

    The checkpoint remembers which keys were loaded, so the table itself is never read. A batch that is
    replayed after a stop overwrites its own part of the table and adds nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table_path, batch_id)
    return batch_sink(stream.dropDuplicates(list(keys)), checkpoint, write)
