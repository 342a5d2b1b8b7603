"""Intermediate tables in the shared folder, so that a lost executor costs one task, not the run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dockflow.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's checkpoint folder and read it back.

    This cuts the lineage: later steps read the files instead of computing ``df`` again, also
    after executors are lost. The files are compressed columns, so they stay small.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def schema_with(df: DataFrame, more: str) -> StructType:
    """The schema of ``df`` followed by the columns of the declaration ``more``."""
    return StructType([*df.schema.fields, *StructType.fromDDL(more).fields])


def set_aside(docs: DataFrame, *names: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with its columns of these names under other ones, and the columns that undo this."""
    other = {c: f"__own_{k}" for k, c in enumerate(docs.columns) if c.lower() in names}
    return docs.withColumnsRenamed(other), [F.col(other.get(c, c)).alias(c) for c in docs.columns]


def free_names(docs: DataFrame, *names: str) -> list[str]:
    """The names, each with as many underscores after it as set it apart from the columns of ``docs``."""
    taken, free = {c.lower() for c in docs.columns}, []
    for name in names:
        while name in taken:
            name += "_"
        free.append(name)
    return free


def whole_texts(rows: DataFrame, label: str, text: str, chars: int) -> DataFrame:
    """The rows to learn a label from: texts of at most ``chars`` characters, so that a sample is bounded without cutting any.

    A label whose texts are all longer keeps its shortest ones. Labels are few and not null.
    """
    length = F.coalesce(F.length(text), F.lit(0))
    shortest = {r[0]: r[1] for r in rows.groupBy(label).agg(F.min(length)).collect()}
    longer = [F.when(F.col(label) == k, F.lit(n)) for k, n in shortest.items() if n > chars]
    return rows.where(length <= F.coalesce(*longer, F.lit(chars)))
