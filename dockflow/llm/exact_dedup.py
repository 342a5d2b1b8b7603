"""Exact de-duplication by chunk recipes.

Each text is cut where its own content says so, which gives equal texts equal chunks. Chunks
are de-duplicated by their bytes and named by an identifier that is verified to stand for one
content only. A document is then just its ordered list of identifiers, and only these short lists
are grouped and joined: a long document moves once, as chunks, and a repeated chunk not at all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from dockflow.llm.storage import stored

WINDOW = 8              # bytes that decide about a cut
CUT_EVERY = 4096        # mean distance of cuts
SHORTEST, LONGEST = 1024, 32768
MIX = np.uint64(0x9E3779B97F4A7C15)


def chunk_ends(text: bytes) -> list[int]:
    """Ends of the text's chunks: after windows whose hash falls in one of ``CUT_EVERY`` slots."""
    n = len(text)
    if n <= SHORTEST:
        return [n]
    windows = np.ndarray((n - WINDOW + 1,), "<u8", text, strides=(1,))
    cuts = np.flatnonzero((windows * MIX) >> np.uint64(64 - CUT_EVERY.bit_length() + 1) == 0) + WINDOW
    ends, at = [], 0
    while n - at > SHORTEST:
        k = np.searchsorted(cuts, at + SHORTEST)
        at = min(int(cuts[k]) if k < len(cuts) else n, at + LONGEST, n)
        ends.append(at)
    if at < n:
        ends.append(n)
    return ends


def chunks(text: bytes) -> list[bytes]:
    ends = chunk_ends(text)
    return [text[a:b] for a, b in zip([0, *ends], ends)]


def normalised(text: bytes | None) -> bytes:
    """Lower-cases A-Z only; null counts as empty."""
    return (text or b"").lower()


def chunk_name(chunk: bytes, attempt: int) -> bytes:
    return xxh3_128_digest(chunk, seed=attempt)


def has_clash(texts: DataFrame, attempt: int, name=chunk_name) -> bool:
    """Whether some identifier stands for two different contents, over all chunks of all texts."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = list({c for t in b.column(0) for c in chunks(normalised(t.as_py()))})
            yield pa.RecordBatch.from_arrays(
                [pa.array([name(c, attempt) for c in found], pa.binary()), pa.array(found, pa.binary())], ["name", "chunk"])

    distinct = texts.select("text").mapInArrow(parts, "name binary, chunk binary").distinct()
    return not distinct.groupBy("name").agg(F.count(F.lit(1)).alias("n")).where("n > 1").isEmpty()


def recipes(texts: DataFrame, attempt: int, name=chunk_name) -> DataFrame:
    """``(doc_id, recipe, text_sha256)``: the chunk identifiers in order, joined, and the text's hash."""
    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            whole = [normalised(t.as_py()) for t in b.column(1)]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array([b"".join(name(c, attempt) for c in chunks(t)) for t in whole], pa.binary()),
                 pa.array([hashlib.sha256(t).hexdigest() for t in whole], pa.string())],
                ["doc_id", "recipe", "text_sha256"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(lists, f"doc_id {kind}, recipe binary, text_sha256 string")


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", name=chunk_name) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    Texts are equal when identical after lower-casing A-Z; of equal texts the row with the
    largest id stays. A null text counts as empty. Rows that repeat both id and text count in
    ``group_size`` and share their fate. Only the two named columns are read. An empty table
    gives an empty result. If an identifier ever stands for two contents, all chunks are
    named anew with another seed, so the result is never a matter of luck.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    attempt = 0
    while has_clash(texts, attempt, name):
        attempt += 1
    lists = stored(recipes(texts, attempt, name), "recipes")
    # Stored, so that adaptive execution can split the rows of a text with very many copies in the join.
    groups = stored(lists.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "groups")
    return lists.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
