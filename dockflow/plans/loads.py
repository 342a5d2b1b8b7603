"""Jobs over landed files (``landed_lines``) and the key-value put log (``kv_puts``).

Loads write three key-value tables (``data_month``, ``count_month``, ``agv_month``) into a
new folder under ``spark.checkpoint.dir`` and return the tables read back with a
``table_name`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions import canonical_json
from dockflow.operators import keyvalue as kv
from dockflow.operators import landed as ld
from dockflow.session import new_work_dir
from dockflow.sources import buckets
from dockflow.sources.tables import read_table


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_lines")


def _puts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "kv_puts")


def landed_data_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every landed month data file as one table of trip rows tagged with its file."""
    return ld.landed_data_rows(_lines(spark, root))


def landed_count_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every landed station-count file as one typed table tagged with its source key."""
    return ld.landed_count_rows(_lines(spark, root))


def head_rows_per_file(spark: SparkSession, root: str) -> DataFrame:
    """The first ten data lines of each landed data file."""
    return ld.head_rows_per_file(_lines(spark, root), n=10)


def count_file_drift(spark: SparkSession, root: str) -> DataFrame:
    """Stations whose landed counts disagree with counts recomputed from the data file."""
    return ld.count_file_drift(_lines(spark, root))


def load_landed(spark: SparkSession, lines: DataFrame, store: str, head: int | None = None,
                typed: bool = True) -> DataFrame:
    """Replace the three tables in ``store``, load every paired file, and read the tables back."""
    files = ld.paired_catalog(ld.file_catalog(lines))
    items = ld.load_items(lines, files, head=head, typed=typed)
    kv.replace_tables(items, store)
    return kv.read_kv_tables(spark, store)


def load_months(spark: SparkSession, root: str) -> DataFrame:
    """Load every landed data file that has its count file into three fresh tables."""
    return load_landed(spark, _lines(spark, root), new_work_dir(spark, "load_months"))


def load_months_first_ten(spark: SparkSession, root: str) -> DataFrame:
    """A quick look at every file: its first ten data lines, with all fields as text."""
    return load_landed(spark, _lines(spark, root), new_work_dir(spark, "load_months_first_ten"), head=10, typed=False)


def new_items(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Candidate items unless the table already holds the same id with a JSON-equal body."""
    have = (existing.select("table_name", "id", canonical_json("body").alias("_canon"))
            .where(F.col("_canon").isNotNull()).distinct())
    cand = candidates.withColumn("_canon", canonical_json("body"))
    return cand.join(have, ["table_name", "id", "_canon"], "left_anti").drop("_canon")


def load_new_items(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Load the landed files into existing key-value tables and return the items that this added.

    ``store`` names the tables to add to, so that a rerun on them adds nothing; without it, new
    tables are first filled from the put log.
    """
    if store is None:
        store = new_work_dir(spark, "load_new_items")
        kv.kv_put(_puts(spark, root).select("table_name", "id", "body"), store)
    lines = _lines(spark, root)
    candidates = ld.load_items(lines, ld.paired_catalog(ld.file_catalog(lines)))
    candidates = candidates.checkpoint()
    added = new_items(candidates, kv.stored_beside(candidates, store)).checkpoint()
    buckets.add(added, store)
    return added


def version_items(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Items of the loadable files' latest versions, and items of their older versions."""
    files = ld.paired_catalog(ld.file_catalog(lines)).checkpoint()
    names = files.select("object_key", "role", "s", F.col("landed_at").alias("latest"))
    older = (lines.select(*ld.FILE_KEYS).distinct().join(names, "object_key").where("landed_at < latest")
             .drop("latest").checkpoint())
    return (ld.load_items(lines, files).checkpoint(),
            ld.load_items(lines, ld.file_catalog(lines, older).join(older, ld.FILE_KEYS)).checkpoint())


def purge_tables(latest: DataFrame, older: DataFrame, store: str) -> DataFrame:
    """Take stale items out of the tables in ``store``, and return them.

    Stale is what an older version of a landed file gives and its latest version does not, see
    :func:`version_items`. Bodies name their file, so no other file can need the item.
    """
    stale = new_items(older, latest).checkpoint()
    stored = kv.stored_beside(stale, store)
    kv.remove_items(stale, store)
    same = stale.withColumn("_canon", canonical_json("body")).dropDuplicates(["table_name", "id", "_canon"])
    return kv.present_items(same.drop("_canon"), stored, kv.STORE_KEYS)


def purge_stale_items(spark: SparkSession, root: str) -> DataFrame:
    """Items that earlier versions of re-landed files left in the tables, which are rid of them."""
    store = new_work_dir(spark, "purge_stale_items")
    latest, older = version_items(_lines(spark, root))
    kv.kv_put(latest.union(older), store)
    return purge_tables(latest, older, store)


def kv_merge_puts(spark: SparkSession, root: str) -> DataFrame:
    """Apply the put log to the three tables; identical puts change nothing."""
    store = new_work_dir(spark, "kv_merge_puts")
    merged = kv.merge_puts(_puts(spark, root))
    kv.kv_put(merged, store)
    return kv.read_kv_tables(spark, store, "first_put_at TIMESTAMP_NTZ")


KV_MERGE_PUTS_SQL = """
SELECT table_name, id, body, min(put_at) AS first_put_at FROM kv_puts GROUP BY 1, 2, 3
"""


def reset_kv_tables(spark: SparkSession, root: str) -> DataFrame:
    """Recreate the three tables empty after filling them from the put log; report their sizes."""
    store = new_work_dir(spark, "reset_kv_tables")
    kv.kv_put(_puts(spark, root).select("table_name", "id", "body"), store)
    kv.reset_tables(spark, store)
    sizes = kv.read_kv_tables(spark, store).groupBy("table_name").agg(F.count(F.lit(1)).alias("n"))
    names = spark.createDataFrame([(t,) for t in kv.KV_TABLES], "table_name STRING")
    return (names.join(sizes, "table_name", "left")
            .select("table_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("item_count")))


def kv_conflicting_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids holding more than one body in a table."""
    return kv.conflicting_ids(_puts(spark, root))


KV_CONFLICTING_IDS_SQL = r"""
WITH i AS (SELECT DISTINCT table_name, id, body FROM kv_puts)
SELECT table_name, id, count(*) AS bodies,
       count(DISTINCT regexp_replace(body, '^\s+|\s+$', '', 'g')) < count(*) AS whitespace_only
FROM i GROUP BY 1, 2 HAVING count(*) >= 2
"""


def kv_table_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Puts, items, ids and replays per table."""
    return kv.table_sizes(_puts(spark, root))


KV_TABLE_SIZES_SQL = """
SELECT table_name, count(*) AS puts, count(DISTINCT (id, body)) AS items, count(DISTINCT id) AS ids,
       count(*) - count(DISTINCT (id, body)) AS replays
FROM kv_puts GROUP BY 1
"""


def kv_items_by_source_key(spark: SparkSession, root: str) -> DataFrame:
    """Stored items per source file key read from the bodies."""
    return kv.items_by_source_key(_puts(spark, root))


KV_ITEMS_BY_SOURCE_KEY_SQL = """
WITH i AS (SELECT DISTINCT table_name, id, body FROM kv_puts),
k AS (SELECT table_name, CASE WHEN json_valid(body) THEN
        CASE WHEN json_type(body) = 'OBJECT' THEN json_extract_string(body, '$.key') END END AS source_key FROM i)
SELECT table_name, source_key, count(*) AS items FROM k GROUP BY 1, 2
"""
