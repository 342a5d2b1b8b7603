"""A store of key-value items in buckets by source file, changed by commits.

Items lie in ``<store>/items``, by table, bucket and the run that wrote them. The bucket comes from the
source file that an item's body names, so a load needs to read only the buckets of its own files. What
counts is listed in ``<store>/commits``: a run first writes its items and then one small file that makes
them visible and, where it wrote a bucket anew, hides the bucket's older parts. Readers therefore see a
run whole or not at all, and what an interrupted run left is never read. Hidden parts stay on disk for
readers that still use them. One run at a time may change a store.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.functions import decode_message

BUCKETS = 64      # a table's buckets; fixed for the life of a store
MOST_PARTS = 16   # a bucket of so many parts is merged into one by the next run that adds items
ITEMS = "table_name STRING, id STRING, body STRING"
COMMITS = "version BIGINT, run STRING, table_name STRING, bucket INT, replaces BOOLEAN"

Bucket = tuple[str | None, int]
Part = tuple[str | None, int, str]


def bucket_of(body: str) -> Column:
    """The bucket of an item, by the source file that its body names; bodies that name none share one."""
    return F.pmod(F.xxhash64(decode_message(body)), F.lit(BUCKETS)).cast("int")


def buckets_of(items: DataFrame) -> set[Bucket]:
    """The buckets that hold these items, or would."""
    return {tuple(r) for r in items.select("table_name", bucket_of("body")).distinct().collect()}


def read_commits(spark: SparkSession, store: str) -> DataFrame:
    try:
        return spark.read.schema(COMMITS).parquet(f"{store}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], COMMITS)


def live_parts(spark: SparkSession, store: str) -> list[Part]:
    """The parts that count now, at most ``MOST_PARTS`` and one for each bucket of each table."""
    anew = F.max(F.when(F.col("replaces"), F.col("version"))).over(Window.partitionBy("table_name", "bucket"))
    live = read_commits(spark, store).withColumn("anew", anew).where("anew IS NULL OR version >= anew")
    return [tuple(r) for r in live.select("table_name", "bucket", "run").collect()]


def read_parts(spark: SparkSession, store: str, parts: Collection[Part], more: str = "") -> DataFrame:
    """The items ``(table_name, id, body)`` of these parts; ``more`` declares further columns."""
    schema = f"{ITEMS}, {more}" if more else ITEMS
    if not parts:
        return spark.createDataFrame([], schema)
    names = ["/".join(str(x) for x in p if x is not None) for p in parts]
    stored = spark.read.schema(f"{schema}, bucket INT, run STRING").parquet(f"{store}/items")
    # The condition is on folders only, so no file of another part is opened.
    picked = stored.where(F.concat_ws("/", "table_name", F.col("bucket").cast("string"), "run").isin(names))
    return picked.select([f.split()[0] for f in schema.split(", ")])


def publish(items: DataFrame, store: str, replaced: Collection[Bucket] = (), gathered: bool = False) -> None:
    """Write the items and make them visible, in place of all that the ``replaced`` buckets held.

    Items are first brought together by bucket, unless they are ``gathered`` already.
    """
    spark, run = items.sparkSession, uuid.uuid4().hex
    items = items.withColumn("bucket", bucket_of("body"))
    if not gathered:
        # Rebalancing gives few files, and splits a bucket that holds much of the data over several tasks.
        items = items.hint("rebalance", "table_name", "bucket")
    (items.withColumn("run", F.lit(run)).write.mode("append").option("compression", "zstd")
     .partitionBy("table_name", "bucket", "run").parquet(f"{store}/items"))
    written = (spark.read.schema("table_name STRING, bucket INT, run STRING").parquet(f"{store}/items")
               .where(F.col("run") == run).select("table_name", "bucket").distinct().collect())
    version = (read_commits(spark, store).agg(F.max("version")).first()[0] or 0) + 1
    rows = [(version, run, *b, b in replaced) for b in {tuple(r) for r in written} | set(replaced)]
    if rows:
        spark.createDataFrame(rows, COMMITS).coalesce(1).write.mode("append").parquet(f"{store}/commits")


def add(items: DataFrame, store: str) -> None:
    """Add items that the store is known to lack, and merge buckets that have come to many parts."""
    spark = items.sparkSession
    parts = live_parts(spark, store)
    full = {b for b, n in Counter(p[:2] for p in parts).items() if n >= MOST_PARTS}
    if full:
        more = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in items.schema if f.name not in ("table_name", "id", "body"))
        items = items.unionByName(read_parts(spark, store, [p for p in parts if p[:2] in full], more))
    publish(items, store, replaced=full)
