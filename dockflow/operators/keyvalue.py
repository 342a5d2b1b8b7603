"""Key-value tables whose items are identified by the pair (``id``, ``body``).

Tables live together in a store (:mod:`dockflow.sources.buckets`). Loading is idempotent: new items
are anti-joined (null-safe) against what the store holds of their source files, and only the missing
ones are added, so replaying a load adds nothing. The same ``id`` with another ``body`` is a second
item, never an update.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions import decode_message
from dockflow.sources import buckets as bk

KV_TABLES = ("data_month", "count_month", "agv_month")
ITEM_KEYS = ("id", "body")
STORE_KEYS = ("table_name", *ITEM_KEYS)


def read_kv_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when no table was ever written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _match(items: DataFrame, existing: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    old = existing.select(*[F.col(k).alias(f"_old_{k}") for k in keys])
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_old_{k}")) for k in keys])
    return items.join(old, same, how)


def missing_items(items: DataFrame, existing: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Distinct items whose ``keys`` ``existing`` does not hold; null equals null."""
    new = items.dropDuplicates(list(keys))
    return new if existing is None else _match(new, existing, keys, "left_anti")


def present_items(items: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Items whose ``keys`` ``existing`` holds; null equals null."""
    return _match(items, existing, keys, "left_semi")


def kv_put(items: DataFrame, store: str) -> None:
    """Add the items, tagged with ``table_name``, that their tables in ``store`` lack.

    Only the buckets of the items' own source files are read.
    """
    parts = bk.live_parts(items.sparkSession, store)
    if not parts:
        return bk.publish(items.dropDuplicates(list(STORE_KEYS)), store)
    new = items.checkpoint()
    bk.add(missing_items(new, stored_beside(new, store), STORE_KEYS), store)


def stored_beside(items: DataFrame, store: str) -> DataFrame:
    """What ``store`` holds in the buckets of the items' source files; equal bodies are always among it."""
    touched = bk.buckets_of(items)
    parts = [p for p in bk.live_parts(items.sparkSession, store) if p[:2] in touched]
    return bk.read_parts(items.sparkSession, store, parts)


def remove_items(items: DataFrame, store: str) -> None:
    """Take the items out of their tables; only the buckets that can hold them are written anew."""
    gone = items.select(*STORE_KEYS).checkpoint()
    touched = bk.buckets_of(gone)
    if touched:
        bk.publish(missing_items(stored_beside(gone, store), gone, STORE_KEYS), store, replaced=touched)


def replace_tables(items: DataFrame, store: str, gathered: bool = False) -> None:
    """Let ``items`` take the place of all that ``store`` holds; readers see the old tables until all are written.

    ``gathered`` items already lie together by source file and are written as they lie.
    """
    bk.publish(items, store, replaced={p[:2] for p in bk.live_parts(items.sparkSession, store)}, gathered=gathered)


def reset_tables(spark: SparkSession, store: str) -> None:
    """Empty every table of ``store``."""
    replace_tables(spark.createDataFrame([], bk.ITEMS), store)


def read_kv_tables(spark: SparkSession, store: str, more: str = "") -> DataFrame:
    """All tables of ``store`` as one frame ``(table_name, id, body)``; ``more`` declares further columns."""
    return bk.read_parts(spark, store, bk.live_parts(spark, store), more)


def merge_puts(puts: DataFrame) -> DataFrame:
    """Distinct items of a put log, with the time of the item's first put."""
    return puts.groupBy("table_name", "id", "body").agg(F.min("put_at").alias("first_put_at"))


def conflicting_ids(puts: DataFrame) -> DataFrame:
    """(table, id) pairs holding two or more bodies, and whether two differ only in outer white space."""
    items = puts.select("table_name", "id", "body").distinct()
    stripped = F.regexp_replace("body", r"^\s+|\s+$", "")
    per_id = items.groupBy("table_name", "id").agg(
        F.count(F.lit(1)).alias("bodies"), F.count_distinct(stripped).alias("_stripped"))
    return (per_id.where(F.col("bodies") >= 2)
            .select("table_name", "id", "bodies", (F.col("_stripped") < F.col("bodies")).alias("whitespace_only")))


def table_sizes(puts: DataFrame) -> DataFrame:
    """Per table: puts, distinct items, distinct ids and replays (puts that added nothing)."""
    per_item = puts.groupBy("table_name", "id", "body").agg(F.count(F.lit(1)).alias("n"))
    per_id = per_item.groupBy("table_name", "id").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("items"))
    out = per_id.groupBy("table_name").agg(
        F.sum("n").cast("bigint").alias("puts"), F.sum("items").cast("bigint").alias("items"),
        F.count(F.lit(1)).alias("ids"))
    return out.withColumn("replays", F.col("puts") - F.col("items"))


def items_by_source_key(puts: DataFrame) -> DataFrame:
    """Distinct items per table and source file key (the body's JSON field ``key``)."""
    items = puts.select("table_name", "id", "body").distinct()
    return (items.groupBy("table_name", decode_message("body").alias("source_key"))
            .agg(F.count(F.lit(1)).alias("items")))
