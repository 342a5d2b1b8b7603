"""Landed CSV objects stored as text lines, read as tables.

Each object version is the set of its lines ``(object_key, landed_at, line_no, line)``;
line 1 is the header. A small catalog (one row per selected file version, with its parsed
header) is joined to the lines, so the columns of each file are found by header name even
when files order them differently. The catalog is broadcast only behind a row-count check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions import JSON_OPTIONS_TEXT, key_kind, key_stem, steady_mean, text_number
from dockflow.functions.calendar import parse_timestamp
from dockflow.operators.flows import endpoint_counts
from dockflow.operators.windows import head_per_source
from dockflow.session import broadcast_if_small, checkpoint_root

# A comma and the field after it; commas inside quotes belong to the field. No part of the
# pattern gives back what it took, so long fields need neither time nor stack for retries.
_CSV_FIELD = r',((?:[^",]++|"[^"]*+"?+)*+)'

# Header names of the measure columns in landed data files, and the names they load as.
MEASURE_HEADERS = {"distance (m)": "distance_m", "duration (sec.)": "duration_sec",
                   "Air temperature (degC)": "air_temp_c"}

# Headers whose numeric values load as JSON numbers.
NUMBER_HEADERS = ("departure_count", "return_count", *MEASURE_HEADERS)

FILE_KEYS = ["object_key", "landed_at"]

# Header names without which a file of each kind cannot be loaded, in code point order.
NEEDED_HEADERS = {"data": ["Air temperature (degC)", "departure", "distance (m)", "duration (sec.)", "id"],
                  "count": ["departure_count", "id", "name", "return_count"]}


def _unquote(x: Column) -> Column:
    quoted = x.startswith('"') & x.endswith('"') & (F.length(x) >= 2)
    inner = F.replace(x.substr(F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))
    text = F.when(quoted, inner).otherwise(x)
    return F.when(text != "", text)


def csv_fields(line) -> Column:
    """The fields of one CSV line as an array: quotes honoured (``""`` is a quote), empty field null.

    Fields are found by one regular expression in a single pass, whatever their number.
    """
    line = F.col(line) if isinstance(line, str) else line
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD)), _unquote)


def _from(values, place: int) -> Column:
    """The array from its ``place``-th element on."""
    values = F.col(values) if isinstance(values, str) else values
    return F.slice(values, F.lit(place), F.greatest(F.size(values), F.lit(0)))


def field(values, header, name: str) -> Column:
    """The value under header ``name``, or null when the file has no such column."""
    pos = F.array_position(header, name)
    return F.when(pos > 0, F.get(values, (pos - 1).cast("int")))


def latest_versions(files: DataFrame) -> DataFrame:
    """How many ``versions`` of each object key landed, and the latest ``landed_at``."""
    return files.groupBy("object_key").agg(F.count_distinct("landed_at").alias("versions"),
                                           F.max("landed_at").alias("landed_at"))


def file_readiness(lines: DataFrame, latest: DataFrame) -> DataFrame:
    """What the latest version of each key holds, and the needed columns that its header lacks.

    ``latest`` comes from :func:`latest_versions`; lines of other versions do not count. A blank
    first header is ``id``. A file without a header line lacks every column.
    """
    first = F.col("line_no") == 1
    held = lines.groupBy(*FILE_KEYS).agg(F.count_if(F.col("line_no") > 1).alias("data_lines"),
                                         F.max(F.when(first, F.col("line"))).alias("_h"))
    header = F.transform(csv_fields("_h"), lambda x, k: F.when((k == 0) & x.isNull(), "id").otherwise(x))
    needed = {kind: F.array(*map(F.lit, names)) for kind, names in NEEDED_HEADERS.items()}
    lacks = F.array_except(F.when(F.col("kind") == "count", needed["count"]).otherwise(needed["data"]),
                           F.coalesce(header, F.array().cast("array<string>")))
    return (latest.join(held, FILE_KEYS).withColumn("kind", key_kind("object_key"))
            .select("object_key", "versions", "landed_at", "kind", "data_lines", lacks.alias("missing_columns")))


def file_catalog(lines: DataFrame, versions: DataFrame | None = None) -> DataFrame:
    """One row per file version (latest by default) with ``stem`` and parsed ``header``.

    The latest version and its header line come from one aggregation per object key (a
    version holds one line 1), so the catalog costs a single map-side combined scan of the
    lines. Given ``versions``, their header lines are looked up instead.
    """
    if versions is None:
        first = F.col("line_no") == 1
        cat = (lines.groupBy("object_key")
               .agg(F.max("landed_at").alias("landed_at"),
                    F.max(F.when(first, F.col("landed_at"))).alias("_header_at"),
                    F.max_by(F.when(first, F.col("line")), F.when(first, F.col("landed_at"))).alias("_h"))
               .select(*FILE_KEYS, F.when(F.col("_header_at") == F.col("landed_at"), F.col("_h")).alias("_h")))
    else:
        headers = lines.where(F.col("line_no") == 1).select(*FILE_KEYS, F.col("line").alias("_h"))
        cat = versions.select(*FILE_KEYS).distinct().join(headers, FILE_KEYS, "left")
    return (cat.select(*FILE_KEYS, csv_fields("_h").alias("header"))
            .withColumn("stem", key_stem("object_key")))


def data_catalog(catalog: DataFrame) -> DataFrame:
    """Data files: key ends ``.csv``, stem not ending ``_count``, header has ``departure``."""
    return catalog.where(F.col("object_key").endswith(".csv") & ~F.col("stem").endswith("_count")
                         & F.array_contains("header", "departure"))


def count_catalog(catalog: DataFrame) -> DataFrame:
    """Count files: key ends ``_count.csv`` and the header is blank, name, departure_count, return_count."""
    h = F.col("header")
    rest_empty = F.forall(_from(h, 5), lambda x: x.isNull())
    return catalog.where(F.col("object_key").endswith("_count.csv") & F.get(h, 0).isNull()
                         & (F.get(h, 1) == "name") & (F.get(h, 2) == "departure_count")
                         & (F.get(h, 3) == "return_count") & rest_empty)


def file_lines(lines: DataFrame, catalog: DataFrame, head: int | None = None) -> DataFrame:
    """Data lines (line 2 on) of the catalog's files, parsed, with the catalog's columns.

    With ``head`` only each file's ``head`` smallest data lines are kept (a per-file limit
    applied before the shuffle).
    """
    body = lines.where(F.col("line_no") >= 2)
    # The catalog is computed once into the shared checkpoint folder, so neither its size
    # check nor the join scans the lines again for it.
    checkpoint_root(lines.sparkSession)
    cat = broadcast_if_small(catalog.checkpoint())
    joined = body.join(cat, FILE_KEYS, "inner")
    if head is not None:
        joined = head_per_source(joined, head, FILE_KEYS, ["line_no"])
    return joined.withColumn("values", csv_fields("line"))


def landed_data_rows(lines: DataFrame) -> DataFrame:
    """Every line of the latest data files as a trip row tagged with its file."""
    rows = file_lines(lines, data_catalog(file_catalog(lines)))
    v, h = F.col("values"), F.col("header")
    return rows.select(
        "object_key", "line_no", F.col("stem").alias("key"), F.get(v, 0).alias("id"),
        field(v, h, "departure").alias("departure"),
        field(v, h, "departure_name").alias("departure_name"),
        field(v, h, "return_name").alias("return_name"),
        *[text_number(field(v, h, hdr)).alias(out) for hdr, out in MEASURE_HEADERS.items()])


def landed_count_rows(lines: DataFrame) -> DataFrame:
    """Every line of the latest station-count files, typed, tagged with its source key."""
    rows = file_lines(lines, count_catalog(file_catalog(lines)))
    v = F.col("values")
    return rows.select(
        "object_key", "line_no", F.col("stem").alias("key"),
        F.get(v, 0).try_cast("bigint").alias("id"), F.get(v, 1).alias("name"),
        F.get(v, 2).try_cast("bigint").alias("departure_count"),
        F.get(v, 3).try_cast("bigint").alias("return_count"))


def head_rows_per_file(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` first data lines of each latest data file."""
    rows = file_lines(lines, data_catalog(file_catalog(lines)), head=n)
    return rows.select("object_key", "line_no", "line")


def paired_catalog(catalog: DataFrame) -> DataFrame:
    """Files that load: data keys ``<s>.csv`` whose ``<s>_count.csv`` is present, and those count files.

    Adds ``role`` ('data' or 'count') and ``s``, the data stem.
    """
    data = catalog.where(~F.col("stem").endswith("_count")
                         & (F.col("object_key") == F.concat("stem", F.lit(".csv"))))
    present = catalog.select(F.col("object_key").alias("_ck"))
    data = data.join(present, F.col("_ck") == F.concat(F.col("stem"), F.lit("_count.csv")), "left_semi")
    data_files = data.select(*FILE_KEYS, "header", "stem", F.lit("data").alias("role"), F.col("stem").alias("s"))
    counts = (catalog.alias("c")
              .join(data.select(F.concat(F.col("stem"), F.lit("_count.csv")).alias("object_key"),
                                F.col("stem").alias("s")), "object_key", "inner")
              .select(*FILE_KEYS, "header", "stem", F.lit("count").alias("role"), "s"))
    return data_files.unionByName(counts)


def _json_value(pair: Column) -> Column:
    """A field as a JSON value: a number under a numeric header, however it was written, else text."""
    number = F.when(pair["n"].isin(*NUMBER_HEADERS), text_number(pair["v"]))
    whole = (number == F.floor(number)) & (F.abs(number) < 2.0**53)
    return (F.when(whole, number.try_cast("bigint").cast("variant"))
            .when(number.isNotNull(), number.cast("variant"))
            .otherwise(pair["v"].cast("variant")))


def _line_body(key: Column, typed: bool) -> Column:
    """JSON object of a line's fields (named by the header, first field excluded) plus ``key``.

    With ``typed``, counts and measures are numbers. Of repeated header names the first counts; the
    source key takes the place of a field ``key``.
    """
    names = _from("header", 2)
    pairs = F.arrays_zip(names.alias("n"), _from("values", 2).alias("v"))
    named = F.filter(pairs, lambda p, k: (F.array_position(names, p["n"]) == k + 1) & (p["n"] != "key"))
    if typed:
        named = F.transform(named, lambda p: F.struct(p["n"].alias("n"), _json_value(p).alias("v")))
        key = key.cast("variant")
    m = F.map_concat(F.map_from_entries(named), F.create_map(F.lit("key"), key))
    return F.to_json(m, JSON_OPTIONS_TEXT)


def load_items(lines: DataFrame, files: DataFrame, head: int | None = None, typed: bool = True,
               since: str | None = None) -> DataFrame:
    """Key-value items ``(table_name, id, body)`` for paired files.

    ``files`` has ``object_key``, ``landed_at``, ``header``, ``role`` and ``s``:
    data lines load into ``data_month`` (key ``s``), count lines into ``count_month``
    (key ``s_count``), and each data file version's daily means into ``agv_month`` (key ``s``).
    Without ``typed`` all fields of a line stay text. ``since`` names a column of ``files``, such as
    the time of a load, whose least value over an item's files is added to the item.
    """
    more = [since] if since else []
    rows = file_lines(lines, files, head=head)
    key = F.when(F.col("role") == "data", F.col("s")).otherwise(F.concat("s", F.lit("_count")))
    table = F.when(F.col("role") == "data", F.lit("data_month")).otherwise(F.lit("count_month"))
    line_items = rows.select(table.alias("table_name"), F.get("values", 0).alias("id"), _line_body(key, typed).alias("body"), *more)

    v, h = F.col("values"), F.col("header")
    data = rows.where(F.col("role") == "data").select(
        *FILE_KEYS, "s", *more, F.dayofmonth(parse_timestamp(field(v, h, "departure"))).alias("day"),
        *[text_number(field(v, h, hdr)).alias(out) for hdr, out in MEASURE_HEADERS.items()])
    means = (data.where(F.col("day").isNotNull()).groupBy(*FILE_KEYS, "s", *more, "day")
             .agg(*[steady_mean(c).alias(c) for c in MEASURE_HEADERS.values()]))
    avg_body = F.to_json(F.struct(*[F.col(c) for c in MEASURE_HEADERS.values()], F.col("s").alias("key")),
                         JSON_OPTIONS_TEXT)
    avg_items = means.select(F.lit("agv_month").alias("table_name"), F.col("day").cast("string").alias("id"),
                             avg_body.alias("body"), *more)
    items = line_items.unionByName(avg_items)
    return items.groupBy("table_name", "id", "body").agg(F.min(since).alias(since)) if since else items.distinct()


def count_file_drift(lines: DataFrame) -> DataFrame:
    """Stations whose stored counts differ from counts recomputed from the paired data file."""
    files = paired_catalog(file_catalog(lines))
    rows = file_lines(lines, files)
    v, h = F.col("values"), F.col("header")
    data = rows.where(F.col("role") == "data").select(
        F.col("s").alias("key"), field(v, h, "departure_name").alias("dn"), field(v, h, "return_name").alias("rn"))
    computed = (endpoint_counts(data, "dn", "rn", by=["key"])
                .where(F.col("name").isNotNull() & (F.col("departure_count") > 0) & (F.col("return_count") > 0))
                .select("key", "name", F.col("departure_count").alias("computed_departures"),
                        F.col("return_count").alias("computed_returns")))
    stored = rows.where(F.col("role") == "count").select(
        F.col("s").alias("key"), field(v, h, "name").alias("name"),
        field(v, h, "departure_count").try_cast("bigint").alias("stored_departures"),
        field(v, h, "return_count").try_cast("bigint").alias("stored_returns"))
    # A count file may list a name more than once; its stored count is then the sum.
    stored = stored.groupBy("key", "name").agg(F.sum("stored_departures").alias("stored_departures"),
                                               F.sum("stored_returns").alias("stored_returns"))
    j = stored.join(computed, ["key", "name"], "full_outer")
    differ = (~F.col("stored_departures").eqNullSafe(F.col("computed_departures"))
              | ~F.col("stored_returns").eqNullSafe(F.col("computed_returns")))
    return j.where(differ).select("key", "name", "stored_departures", "stored_returns",
                                  "computed_departures", "computed_returns")
