"""Column-to-Column functions: date parsing, calendar fields, object keys and JSON items."""

from dockflow.functions.calendar import (
    DATETIME_TEXT,
    MONTH_NAMES,
    day_of_month,
    epoch_instant,
    micros_between,
    month_key,
    month_name,
    month_name_of_number,
    month_of_year,
    parse_timestamp,
    seconds_between,
    wall_micros,
)
from dockflow.functions.keys import (
    form_decode,
    key_kind,
    key_stem,
    object_key,
    pair_key,
    path_decode,
)
from dockflow.functions.items import (
    JSON_OPTIONS,
    JSON_OPTIONS_TEXT,
    canonical_json,
    decode_message,
    encode_message,
    object_fields,
    pack_item,
    pack_text_body,
)
from dockflow.functions.measures import clean, clean_nonneg, steady_mean, text_number

__all__ = [
    "DATETIME_TEXT",
    "JSON_OPTIONS",
    "JSON_OPTIONS_TEXT",
    "MONTH_NAMES",
    "canonical_json",
    "clean",
    "clean_nonneg",
    "day_of_month",
    "decode_message",
    "encode_message",
    "epoch_instant",
    "form_decode",
    "key_kind",
    "key_stem",
    "micros_between",
    "month_key",
    "month_name",
    "month_name_of_number",
    "month_of_year",
    "object_fields",
    "object_key",
    "pack_item",
    "pack_text_body",
    "pair_key",
    "parse_timestamp",
    "path_decode",
    "seconds_between",
    "steady_mean",
    "text_number",
    "wall_micros",
]
