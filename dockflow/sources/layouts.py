"""CSV files of several layouts read as one table: columns go by header name, whatever their order.

Files are read as lines, so that one pass takes in any number of small files, and a large file is read
by many tasks. Quoted fields may hold line breaks: a running state tells for every line whether it begins
inside a quote and so continues a record. Records that do not fit their header are handed back as text
instead of being guessed at.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A field that starts with a quote ends at a comma after its closing quote; other fields end at the next
# comma. No part of the patterns gives back what it took, so long fields need neither time nor stack for retries.
_QUOTED = r'"(?:[^"]++|"")*+'
_FIELD = rf',({_QUOTED}"?+[^,]*+|[^,]*+)'
_OPEN = rf'\A(?:(?:{_QUOTED}"|(?!"))[^,]*+,)*+{_QUOTED}\z'


def file_lines(spark: SparkSession, landing: str) -> DataFrame:
    """``(file, object_key, place, line)`` for every line of a landing area's files; ``place`` gives their order."""
    lines = spark.read.schema("value STRING, object_key STRING").text(landing)
    place = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"))
    return lines.select(F.col("_metadata.file_path").alias("file"), "object_key", place.alias("place"), F.col("value").alias("line"))


def file_records(lines: DataFrame) -> DataFrame:
    """``(file, object_key, record, text, open)``: the lines of each file joined to numbered records.

    ``file`` tells the files of one object apart.
    ``open`` marks a record whose quote never closes; it takes in the rest of its file.
    """
    # Lines take far more room when sorted than in a shuffle, so small partitions are left apart.
    lines = lines.repartition(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), "file", "object_key")
    in_file = Window.partitionBy("file", "object_key").orderBy("place")
    # How a line ends depends on how it begins, unless both beginnings lead to the same end.
    lines = lines.withColumns({"plain": F.col("line").rlike(_OPEN), "quoted": F.concat(F.lit('"'), "line").rlike(_OPEN)})
    lines = lines.withColumn("turns", F.count_if(F.col("plain") & ~F.col("quoted")).over(in_file))
    known = F.when(F.col("plain") == F.col("quoted"), F.col("plain").cast("int") + F.col("turns"))
    lines = lines.withColumn("open", (F.coalesce(F.last(known, ignorenulls=True).over(in_file), F.lit(0)) + F.col("turns")) % 2 == 1)
    lines = lines.withColumn("begins", ~F.lag("open", 1, False).over(in_file))
    lines = lines.withColumn("record", F.count_if("begins").over(in_file))
    parts = F.array_sort(F.collect_list(F.struct("place", "line", "open")))
    return (lines.groupBy("file", "object_key", "record").agg(parts.alias("parts"))
            .select("file", "object_key", "record", F.array_join("parts.line", "\n").alias("text"),
                    F.element_at("parts", -1)["open"].alias("open")))


def record_fields(text: Column) -> Column:
    """The fields of a CSV record as texts, quotes taken off."""
    def unquoted(x: Column) -> Column:
        inner = F.regexp_extract(x, rf'\A"((?:[^"]++|"")*+)" *\z', 1)
        return F.when(x.rlike(rf'\A{_QUOTED}" *\z'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(x)

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD)), unquoted)


def scan_layouts(spark: SparkSession, landing: str | DataFrame, columns: Mapping[str, Sequence[str]], needed: str) -> DataFrame:
    """``(object_key, readable, <columns>, raw)``: a row for each record of the landing area's files.

    ``landing`` is a folder of files, or their lines as :func:`file_lines` gives them. A file's header is its
    first record that is not blank; a blank first name is ``id``. ``columns`` gives for each output column the
    header names that it may have, the first present one counts; all values are text, empty ones and missing
    columns null. Files without the header name ``needed`` are left out. A record whose number of fields differs
    from its header, or whose quote never closes, is not ``readable``: its columns are null and ``raw`` holds its text.
    """
    records = file_records(file_lines(spark, landing) if isinstance(landing, str) else landing)
    so_far = Window.partitionBy("file", "object_key").orderBy("record")
    first = F.first(F.when(F.trim("text") != "", F.struct("record", "text")), ignorenulls=True).over(so_far)
    rows = records.withColumn("first", first).where("record > first.record AND text != ''")
    names = F.transform(record_fields(F.col("first.text")), lambda name, k: F.when((k == 0) & (name == ""), "id").otherwise(name))
    rows = rows.withColumn("header", names).where(F.array_contains("header", needed)).withColumn("fields", record_fields(F.col("text")))
    rows = rows.withColumn("readable", ~F.col("open") & (F.size("fields") == F.size("header")))

    def value(choices: Sequence[str]) -> Column:
        place = F.coalesce(*[F.nullif(F.array_position("header", name), F.lit(0)) for name in choices])
        return F.when(F.col("readable"), F.nullif(F.get("fields", (place - 1).cast("int")), F.lit("")))

    return rows.select("object_key", "readable", *[value(choices).alias(name) for name, choices in columns.items()],
                       F.when(~F.col("readable"), F.col("text")).alias("raw"))
