"""Key-value items and queue messages as JSON text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# to_json options: keep null fields (the body is part of the item key) and keep
# microseconds in timestamps.
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]"}

# The same without a timestamp format, for bodies built from text and numbers only.
JSON_OPTIONS_TEXT = {"ignoreNullFields": "false"}

_NUMERIC_VARIANT = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def object_fields(c) -> Column:
    """The field names of a text that is one JSON object and nothing else; null for any other text.

    ``json_object_keys`` alone takes single quotes and ignores what follows the object. As the first
    element of an array the text must be strict JSON, and the element after it is only read if
    nothing else stands in between.
    """
    c = _col(c)
    wrapped = F.try_parse_json(F.concat(F.lit("["), c, F.lit(',"end"]')))
    return F.when(F.try_variant_get(wrapped, "$[1]", "string") == "end", F.json_object_keys(c))


def pack_item(df: DataFrame, id_col: str, fmt: str = "json", columns: Sequence[str] | None = None) -> DataFrame:
    """Turn rows into key-value items ``(id, body)``.

    ``id`` is the text of ``id_col``; ``body`` holds every other column (or ``columns``):
    a JSON object for ``fmt="json"``, or ``name value`` lines for ``fmt="text"``.
    """
    rest = list(columns) if columns is not None else [c for c in df.columns if c != id_col]
    if fmt == "text":
        body = pack_text_body(rest)
    else:
        body = F.to_json(F.struct(*[F.col(c) for c in rest]), JSON_OPTIONS)
    return df.select(F.col(id_col).cast("string").alias("id"), body.alias("body"))


def pack_text_body(columns: Sequence[str], value_texts: Sequence[Column] | None = None) -> Column:
    """A printed-series body: one line per column, name left-aligned and value right-aligned.

    Names are padded to the longest name and values to the longest value of the row,
    with four spaces between, the way a pandas Series prints; missing values print NaN.
    """
    texts = list(value_texts) if value_texts is not None else [
        F.coalesce(F.col(c).cast("string"), F.lit("NaN")) for c in columns
    ]
    name_w = max(len(c) for c in columns)
    val_w = F.greatest(*[F.length(t) for t in texts]) if len(texts) > 1 else F.length(texts[0])
    lines = [F.concat(F.lit(c.ljust(name_w) + "    "), F.lpad(t, val_w, " ")) for c, t in zip(columns, texts)]
    return F.concat_ws("\n", *lines)


def encode_message(key) -> Column:
    """A queue message body: the JSON object ``{"key": ...}``."""
    return F.to_json(F.struct(_col(key).alias("key")))


def decode_message(body) -> Column:
    """The string field ``key`` of a JSON-object body; null when unreadable or absent."""
    body = _col(body)
    return F.when(object_fields(body).isNotNull(), F.from_json(body, "key STRING")["key"])


def canonical_json(body) -> Column:
    """A canonical text for a JSON-object body, null when the body is not a JSON object.

    Field order and spacing are ignored (fields are sorted by name) and every number is
    written as a double, so ``4159``, ``4159.0`` and ``4.159e3`` agree while the string
    ``"4159"`` stays different. Whole numbers that a double cannot tell apart keep all digits.
    """
    body = _col(body)

    def number(v):
        double = F.variant_get(v, "$", "double")
        digits = F.when(F.abs(double) >= 2.0**53, F.try_variant_get(v, "$", "decimal(38,0)").cast("string"))
        return F.coalesce(digits, double.cast("string"))

    def field(e):
        kind = F.schema_of_variant(e["value"])
        is_number = kind.isin(*_NUMERIC_VARIANT) | kind.startswith("DECIMAL")
        value = F.when(is_number, F.concat(F.lit("n:"), number(e["value"]))).otherwise(F.to_json(e["value"]))
        return F.struct(e["key"].alias("k"), value.alias("v"))

    entries = F.map_entries(F.from_json(body, "map<string, variant>"))
    return F.when(object_fields(body).isNotNull(), F.to_json(F.array_sort(F.transform(entries, field))))
