"""Pack many small files into few bundles of a useful size; large files stay as they are."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILES_TOGETHER = 50_000   # files that one task packs


def fill_up(sizes: pd.Series, target: int) -> list[int]:
    """The bundle of each file, numbered from 0: a bundle is closed once it holds half the target.

    As every file is below half the target, no bundle exceeds it, and only the last may hold less than half.
    """
    numbers, now, held = [], 0, 0
    for size in sizes:
        numbers.append(now)
        held += size
        if 2 * held >= target:
            now, held = now + 1, 0
    return numbers


def plan_bundles(files: DataFrame, target: int) -> DataFrame:
    """``files`` (``file``, ``size_bytes``) with ``bundle_no``, null for files of at least half the target.

    Groups of files are packed in parallel. Each leaves at most one bundle that holds less than half the
    target; these leftovers are packed once more, so that at most one stays.
    """
    small = files.where(F.col("size_bytes") * 2 < target)
    groups = small.count() // FILES_TOGETHER + 1
    place = F.pmod(F.xxhash64("file"), F.lit(groups)).alias("part")

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("file", ignore_index=True)
        return rows.assign(place=fill_up(rows["size_bytes"], target))

    schema = "part long, file string, size_bytes long, place long"
    packed = small.select(place, "file", "size_bytes").groupBy("part").applyInPandas(pack, schema).checkpoint()
    sizes = packed.groupBy("part", "place").agg(F.sum("size_bytes").alias("size_bytes"))
    left = (sizes.where(F.col("size_bytes") * 2 < target)
            .select(F.lit(groups).cast("long").alias("part"), F.concat_ws(" ", "part", "place").alias("file"), "size_bytes")
            .groupBy("part").applyInPandas(pack, schema)
            .select(F.col("file").alias("left"), F.col("part").alias("last_part"), F.col("place").alias("last_place")))
    joined = packed.join(F.broadcast(left), F.concat_ws(" ", "part", "place") == F.col("left"), "left")
    number = F.coalesce("last_part", "part") * F.lit(1 << 32) + F.coalesce("last_place", "place")
    numbers = joined.select(F.col("file").alias("packed_file"), number.alias("bundle_no"))
    return files.join(numbers, F.col("file") == F.col("packed_file"), "left").drop("packed_file")
