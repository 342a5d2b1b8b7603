"""Connected components of a large link table, in rounds of joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.storage import stored


def _point_to_least(links: DataFrame, larger: bool) -> DataFrame:
    """One star step: each node's neighbours link to the least node around it.

    With ``larger`` only neighbours above the node move, else only those below it and itself.
    """
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    both = ends.union(links.select(F.col("b").alias("node"), F.col("a").alias("other"))) if larger else ends
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    moved = both.join(least, "node")
    if larger:
        moved = moved.where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("other").alias("a"), F.col("least").alias("b")).union(
            least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (columns ``a``, ``b``) but the roots themselves.

    ``root`` is the least node that can be reached. Large-star and small-star steps take turns
    until no link changes; the links then form one star per component. Their number never
    grows, long chains halve each round, and every round is written to the shared folder.
    """
    now = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    mark = [F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    now, before = stored(now, "links"), None
    while True:
        state = now.agg(*mark).first()
        if state[0] == 0 or state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        now = stored(_point_to_least(_point_to_least(now, larger=True), larger=False), "links")
