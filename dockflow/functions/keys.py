"""Object keys: the last path segment, its stem, and data/count routing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNT_SUFFIX = "_count"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _escape_stray(c) -> Column:
    """Escape every ``%`` that no two hexadecimal digits follow, so that it stands for itself."""
    return F.regexp_replace(c, "%(?![0-9A-Fa-f]{2})", "%25")


def path_decode(c) -> Column:
    """Decode ``%XX`` sequences as UTF-8 while keeping ``+`` as a plus sign.

    Text whose escapes do not decode is returned unchanged.
    """
    c = _col(c)
    protected = F.replace(c, F.lit("+"), F.lit("%2B"))
    return F.coalesce(F.try_url_decode(_escape_stray(protected)), c)


def form_decode(c) -> Column:
    """Decode a URL form value: ``+`` is a space and ``%XX`` bytes are UTF-8."""
    c = _col(c)
    return F.coalesce(F.try_url_decode(_escape_stray(c)), c)


def object_key(path) -> Column:
    """The object key of a path or URI: text after the last ``/``, percent-decoded."""
    return path_decode(F.substring_index(_col(path), "/", -1))


def key_stem(key) -> Column:
    """Text before the first dot, or the whole key when it has none."""
    return F.substring_index(_col(key), ".", 1)


def key_kind(key, match: str = "exact") -> Column:
    """``'count'`` or ``'data'``.

    ``exact``: the stem ends with ``_count`` (case-sensitive).
    ``substring``: the key contains ``count`` anywhere, the literal loader rule.
    """
    key = _col(key)
    if match == "substring":
        is_count = key.contains("count")
    else:
        is_count = key_stem(key).endswith(COUNT_SUFFIX)
    return F.when(is_count, F.lit("count")).otherwise(F.lit("data"))


def pair_key(key) -> Column:
    """The stem less a trailing ``_count``: the key that joins a data file to its counts."""
    return F.regexp_replace(key_stem(key), COUNT_SUFFIX + r"\z", "")
