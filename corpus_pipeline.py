"""Clean a document table for training and mix its sources, stage by stage.

Each stage takes all documents that the one before kept and is written to the shared folder before
the next one starts, so a lost executor never costs more than a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.decontamination import drop_contaminated
from dockflow.llm.language import UNKNOWN, has_letters, identify_languages, learn_languages
from dockflow.llm.line_dedup import drop_boilerplate_lines
from dockflow.llm.mixing import mix_texts
from dockflow.llm.simhash import simhash_groups
from dockflow.llm.storage import set_aside, stored
from dockflow.session import broadcast_if_small
from dockflow.sources.tables import read_table


def keep_readable(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text has a letter; without labelled documents no language is told, and they stay too."""
    model = learn_languages(docs)
    if model is None:
        return docs.where(has_letters("text"))
    given, own = set_aside(docs, "lang_pred", "score")
    return identify_languages(given, model).where(F.col("lang_pred") != UNKNOWN).select(*own)


def drop_site_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document without the lines that its source repeats across its pages."""
    given, own = set_aside(docs, "lines_dropped")
    length = F.when(F.col("lines_dropped") > 0, F.length("text").cast(docs.schema["n_chars"].dataType))
    return drop_boilerplate_lines(given).withColumn("n_chars", F.coalesce(length, F.col("n_chars"))).select(*own)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near-duplicates, the one with the least id; rows without an id come last."""
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col("__row").alias("row"))
    groups = simhash_groups(rows.withColumn("__key", key), shingle=4, distance=4, doc_id="__key")
    gone = stored(groups.where("doc_id.row != component_id.row").select(F.col("doc_id.row").alias("__row")), "near-duplicates")
    return rows.join(broadcast_if_small(gone), "__row", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: a row for each piece of a document that a slot reads, repeats included.

    ``text`` is the piece and ``n_chars`` its length; ``slot`` and ``at_word`` give the reading order.
    """
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return mix_texts(docs).withColumn("n_chars", length)


STAGES = [
    ("language", keep_readable),
    ("site lines", drop_site_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
