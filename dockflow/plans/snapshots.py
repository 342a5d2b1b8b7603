"""Loads that readers see whole or not at all: items first, then the snapshot that shows them.

A store has items, each run's in a folder of its own, and a list of published snapshots. An item
counts from the first snapshot that loaded it, so one list entry switches readers of all three
tables at once. What an interrupted run wrote is in no snapshot and is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.functions import pair_key
from dockflow.operators import keyvalue as kv
from dockflow.operators import landed as ld
from dockflow.operators.arrivals import with_object_key
from dockflow.session import new_work_dir
from dockflow.sources.tables import read_table

SNAPSHOTS = "run STRING, batch_id BIGINT, committed_at TIMESTAMP_NTZ, data_items BIGINT, count_items BIGINT, avg_items BIGINT"
ITEMS = "table_name STRING, id STRING, body STRING, since TIMESTAMP_NTZ, run STRING"
COUNTS = dict(zip(("data_items", "count_items", "avg_items"), kv.KV_TABLES))


def read_snapshots(spark: SparkSession, store: str) -> DataFrame:
    """What has been published: a row for each loaded batch with the size of each table after it."""
    found = kv.read_kv_table(spark, f"{store}/snapshots")
    return spark.createDataFrame([], SNAPSHOTS) if found is None else found


def read_snapshot(spark: SparkSession, store: str, batch_id: int | None = None) -> DataFrame:
    """The items ``(table_name, id, body, since)`` of all three tables as of one batch, by default the last."""
    published = read_snapshots(spark, store)
    picked = published if batch_id is None else published.where(F.col("batch_id") == batch_id)
    upto = picked.agg(F.max("committed_at")).first()[0]
    runs = [r["run"] for r in published.select("run").distinct().collect()]
    if upto is None:
        return spark.createDataFrame([], ITEMS).drop("run")
    return spark.read.schema(ITEMS).parquet(f"{store}/items").where(F.col("run").isin(runs) & (F.col("since") <= upto)).drop("run")


def committed_files(log: DataFrame, arrivals: DataFrame) -> DataFrame:
    """``(object_key, landed_at, role, s, since)``: the files of committed batches, with the first commit of each."""
    at = F.min("logged_at").over(Window.partitionBy("batch_id"))
    pairs = log.where("state = 'committed'").withColumn("since", at).where("data_event_id IS NOT NULL AND count_event_id IS NOT NULL")
    known = with_object_key(arrivals).select("event_id", "object_key", F.col("modified_at").alias("landed_at"))
    both = (pairs.join(known.select(F.col("event_id").alias("data_event_id"), F.struct("object_key", "landed_at").alias("data")), "data_event_id")
            .join(known.select(F.col("event_id").alias("count_event_id"), F.struct("object_key", "landed_at").alias("count")), "count_event_id"))
    sides = F.explode(F.array(*[F.struct(F.lit(role).alias("role"), f"{role}.object_key", f"{role}.landed_at") for role in ("data", "count")]))
    files = both.select("since", sides.alias("file")).select("since", "file.*").withColumn("s", pair_key("object_key"))
    return files.groupBy(*ld.FILE_KEYS, "role", "s").agg(F.min("since").alias("since"))


def publish_batches(log: DataFrame, arrivals: DataFrame, lines: DataFrame, store: str) -> DataFrame:
    """Load the committed batches that ``store`` has not published yet, and return all snapshots.

    Batches become visible in the order of their first commit. Items that an earlier snapshot holds
    are not written again. Run it on a log that only grows at its end.
    """
    spark, run = log.sparkSession, uuid.uuid4().hex
    new = log.join(read_snapshots(spark, store).select("batch_id"), "batch_id", "left_anti").where("state = 'committed'")
    batches = new.groupBy("batch_id").agg(F.min("logged_at").alias("committed_at")).checkpoint()
    if batches.isEmpty():
        return read_snapshots(spark, store)
    files = committed_files(new, arrivals).checkpoint()
    catalog = ld.file_catalog(lines, files).join(files, ld.FILE_KEYS)
    before = read_snapshot(spark, store)
    items = kv.missing_items(ld.load_items(lines, catalog, since="since"), before, kv.STORE_KEYS)
    items.write.partitionBy("table_name").parquet(f"{store}/items/run={run}")
    # Each table's size after a batch is a running sum over the few distinct times of commit.
    held = before.unionByName(spark.read.schema(ITEMS).parquet(f"{store}/items/run={run}").drop("run"))
    added = held.groupBy("since").agg(*[F.count_if(F.col("table_name") == t).alias(c) for c, t in COUNTS.items()])
    steps = batches.select(F.col("committed_at").alias("since"), "batch_id").unionByName(
        added.withColumn("batch_id", F.lit(None).cast("bigint")), allowMissingColumns=True)
    upto = Window.orderBy("since").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    sizes = steps.withColumns({c: F.coalesce(F.sum(c).over(upto), F.lit(0)) for c in COUNTS}).where("batch_id IS NOT NULL")
    # One small file makes all of it visible.
    (sizes.select(F.lit(run).alias("run"), "batch_id", F.col("since").alias("committed_at"), *COUNTS)
     .coalesce(1).write.mode("append").parquet(f"{store}/snapshots"))
    return read_snapshots(spark, store)


def publish_load_snapshots(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Load every committed batch of file pairs into snapshots of the three tables, and report what each holds."""
    log, arrivals, lines = (read_table(spark, root, t) for t in ("load_log", "object_arrivals", "landed_lines"))
    store = store or new_work_dir(spark, "snapshots")
    return publish_batches(log, arrivals, lines, store).select("batch_id", "committed_at", *COUNTS)
