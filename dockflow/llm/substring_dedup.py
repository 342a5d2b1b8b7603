"""Remove passages that occur more than once anywhere in a corpus, found with suffix arrays.

A suffix array of a whole corpus fits no machine, so the corpus is dealt into shards in which
every repeated passage meets itself. Each window of ``WINDOW`` bytes has an anchor, the 32-byte
string in it with the least hash; equal windows have equal anchors. Neighbouring windows with
the same anchor form a segment. Segments whose anchor occurs once repeat nothing. Equal segments
repeat as a whole. What is left, segments that share an anchor but differ, is grouped by anchor
into shards whose suffix arrays and common prefixes show the windows that occur twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from dockflow.llm.storage import stored
from dockflow.llm.suffix_array import common_prefixes, suffix_array

WINDOW = 200                   # bytes of a passage that counts as repeated
ANCHOR = 32
PLACES = WINDOW - ANCHOR + 1   # anchors to choose from in a window
PART = 1 << 19                 # windows that are looked through together
PLACE_BITS = np.uint64((1 << 21) - 1)
SHARD = 1 << 20                # bytes of a suffix array
CROWD = 2048                   # differing segments of one anchor, beyond which windows are counted one by one
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def segments_of(data: bytes, firsts: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segments of texts that lie one after the other in ``data``: anchor hash, first window, windows.

    Text k starts at ``firsts[k]`` and has ``windows[k]`` windows.
    """
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    n = len(data) - ANCHOR + 1
    hashes = words[:n] * MIX[0]
    for k in (1, 2, 3):
        hashes = (hashes ^ (hashes >> np.uint64(31)) ^ words[8 * k:8 * k + n]) * MIX[k]
    hashes ^= hashes >> np.uint64(32)
    # With its place in the low bits, the least value tells where it is; the leftmost wins.
    least, span = (hashes & ~PLACE_BITS) | np.arange(n, dtype=np.uint64), 1
    while 2 * span <= PLACES:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:n - PLACES + 1], least[PLACES - span:PLACES - span + n - PLACES + 1])
    inside = np.zeros(len(least) + 1, np.int8)
    np.add.at(inside, firsts, 1)
    np.add.at(inside, firsts + windows, -1)
    inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
    new = np.concatenate([[True], least[1:] != least[:-1]])
    new[firsts] = True
    new[np.minimum(firsts + windows, len(least) - 1)] |= firsts + windows < len(least)
    starts = np.flatnonzero(new)
    sizes = np.diff(starts, append=len(least))
    starts, sizes = starts[kept := inside[starts]], sizes[kept]
    return hashes[(least[starts] & PLACE_BITS).astype(np.int64)], starts, sizes


def all_segments(texts: DataFrame) -> DataFrame:
    """``(anchor, content, doc_id, mark, at, windows)`` for every segment of every text.

    ``content`` is a hash of the segment's bytes, ``at`` its first window's place in the text.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            parts: list[tuple[int, int, bytes]] = []
            waiting = 0
            for k, value in enumerate(b.column(2)):
                text = value.as_py() or b""
                for at in range(0, len(text) - WINDOW + 1, PART):
                    parts.append((k, at, text[at:at + PART + WINDOW - 1]))
                    waiting += len(parts[-1][2])
                    if waiting >= PART:
                        yield rows(b, parts)
                        parts, waiting = [], 0
            if parts:
                yield rows(b, parts)

    def rows(b: pa.RecordBatch, parts: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        data = b"".join(p[2] for p in parts)
        sizes = np.array([len(p[2]) for p in parts])
        firsts = np.cumsum(sizes) - sizes
        anchor, start, windows = segments_of(data, firsts, sizes - WINDOW + 1)
        part = np.searchsorted(firsts, start, side="right") - 1
        row = np.array([p[0] for p in parts])[part]
        at = np.array([p[1] for p in parts])[part] + start - firsts[part]
        view = memoryview(data)
        content = np.fromiter((xxh3_64_intdigest(view[a:z]) for a, z in zip(start.tolist(), (start + windows + WINDOW - 1).tolist())),
                              np.uint64, len(start))
        return pa.RecordBatch.from_arrays(
            [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), b.column(0).take(pa.array(row)),
             b.column(1).take(pa.array(row)), pa.array(at), pa.array(windows.astype(np.int32))],
            ["anchor", "content", "doc_id", "mark", "at", "windows"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(find, f"anchor long, content long, doc_id {kind}, mark long, at long, windows int")


def ranges_of(flags: np.ndarray) -> list[int]:
    """Begin and end of each run of True, in a flat list."""
    return np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))).tolist()


def repeated_windows(segments: list[bytes]) -> list[list[int]]:
    """For each segment, the ranges of windows that occur again in these segments, by suffix array."""
    # Symbol 0 ends a segment; bytes are one higher.
    sizes = np.array([len(s) + 1 for s in segments])
    text = np.frombuffer(b"\0".join([*segments, b""]), np.uint8).astype(np.int16) + 1
    ends = np.cumsum(sizes)
    text[ends - 1] = 0
    order = suffix_array(text)
    linked = common_prefixes(text, order)[order] >= WINDOW
    repeated = np.empty(len(text), bool)
    repeated[order] = linked | np.append(linked[1:], False)
    repeated &= np.repeat(ends, sizes) - 1 - np.arange(len(text)) >= WINDOW
    return [ranges_of(repeated[a:z]) for a, z in zip(ends - sizes, ends)]


def shard_repeats(segments: DataFrame) -> DataFrame:
    """``(anchor, content, ranges)``: repeated windows among the segments of each anchor."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[int, int, bytes]] = []
        size = 0
        for b in batches:
            for row in zip(*(c.to_pylist() for c in b.columns)):
                if size >= SHARD and row[0] != waiting[-1][0]:
                    yield found(waiting)
                    waiting, size = [], 0
                waiting.append(row)
                size += len(row[2])
        if waiting:
            yield found(waiting)

    def found(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        ranges = repeated_windows([r[2] for r in rows])
        return pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
             pa.array(ranges, pa.list_(pa.int64()))], ["anchor", "content", "ranges"])

    return (segments.select("anchor", "content", "bytes").repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(search, "anchor long, content long, ranges array<bigint>"))


def crowd_repeats(segments: DataFrame) -> DataFrame:
    """The same for anchors with very many segments: every window is hashed and counted by itself."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for anchor, content, data in zip(*(c.to_pylist() for c in b.columns)):
                n = len(data) - WINDOW + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([anchor] * n, pa.int64()), pa.array([content] * n, pa.int64()), pa.array(range(n), pa.int64()),
                     pa.array([xxh3_128_digest(data[k:k + WINDOW]) for k in range(n)], pa.binary())],
                    ["anchor", "content", "at", "window"])

    each = segments.select("anchor", "content", "bytes").mapInArrow(windows, "anchor long, content long, at long, window binary")
    again = each.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("window")
    return (each.join(again, "window").groupBy("anchor", "content")
            .agg(F.flatten(F.collect_list(F.array(F.col("at"), F.col("at") + 1))).alias("ranges")))


def segment_bytes(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Adds ``bytes`` to the wanted segments: each text is joined once with the list of its own."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for text, wanted in zip(*(c.to_pylist() for c in b.columns)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([w[k] for w in wanted]) for k in ("anchor", "content", "crowded")]
                    + [pa.array([text[w["at"]:w["at"] + w["windows"] + WINDOW - 1] for w in wanted], pa.binary())],
                    ["anchor", "content", "crowded", "bytes"])

    lists = wanted.groupBy(F.col("doc_id").alias("its_id"), F.col("mark").alias("its_mark")).agg(
        F.collect_list(F.struct("anchor", "content", "at", "windows", "crowded")).alias("wanted"))
    # Rows that repeat an id and text would give their segments again.
    same = F.col("doc_id").eqNullSafe(F.col("its_id")) & (F.col("mark") == F.col("its_mark"))
    once = texts.join(lists, same).select("text", "wanted")
    return once.mapInArrow(cut, "anchor long, content long, crowded boolean, bytes binary").dropDuplicates(["anchor", "content"])


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """``(doc_id, mark, ranges)``: for each text with repeated windows, flat lists of their begins and ends."""
    segments = stored(all_segments(texts), "segments")
    # What is counted by anchor is stored before it is joined by anchor; only then can adaptive execution
    # split the rows of a very common anchor.
    shared = stored(segments.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"), "shared-anchors")
    alive = stored(segments.join(shared, "anchor"), "shared-segments")
    place = F.min(F.struct("doc_id", "mark", "at", "windows"))
    kinds = stored(alive.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("n"), place.alias("one")), "segment-kinds")
    mixed = stored(kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1"), "mixed-anchors")
    wanted = kinds.join(mixed, "anchor").select("anchor", "content", "one.*", (F.col("kinds") > CROWD).alias("crowded"))
    cut = stored(segment_bytes(texts, wanted), "segment-bytes")
    found = shard_repeats(cut.where("NOT crowded")).union(crowd_repeats(cut.where("crowded")))
    partly = found.where(F.size("ranges") > 0).join(kinds.where("n = 1").select("anchor", "content"), ["anchor", "content"])
    nothing = F.lit(None).cast("array<bigint>")
    repeats = kinds.where("n > 1").select("anchor", "content", nothing.alias("ranges")).union(partly)
    whole = F.array(F.lit(0).cast("long"), F.col("windows").cast("long"))
    inside = F.transform(F.coalesce("ranges", whole), lambda x: x + F.col("at"))
    return (alive.join(repeats, ["anchor", "content"]).groupBy("doc_id", "mark")
            .agg(F.flatten(F.collect_list(inside)).alias("ranges")))


def cut_ranges(text: bytes, ranges: list[int] | None) -> tuple[bytes, int]:
    """The text without the bytes that the windows cover, and the number of runs that were cut."""
    if not ranges:
        return text, 0
    pairs = np.array(ranges).reshape(-1, 2)
    depth = np.zeros(len(text) + 1, np.int64)
    np.add.at(depth, pairs[:, 0], 1)
    np.add.at(depth, pairs[:, 1] + WINDOW - 1, -1)
    gone = np.cumsum(depth[:-1]) > 0
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), len(ranges_of(gone)) // 2


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept, kept_sha256)`` for every row of ``docs``.

    Every byte goes that is part of a ``WINDOW``-byte string which also starts elsewhere in the
    corpus, in the same text or another; the first occurrence goes too. ``kept`` holds the other
    bytes, ``n_spans`` counts the runs removed. Texts are UTF-8 bytes, so a cut can fall inside a
    character; a null text counts as empty, and shorter ones than a window stay whole. A repeated
    row repeats its whole text. Only the two named columns are read. An empty table gives an
    empty result.
    """
    data = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.crc32(data).alias("mark"), data.alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            whole = [t.as_py() for t in b.column(1)]
            kept = [cut_ranges(t, r.as_py()) for t, r in zip(whole, b.column(2))]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array([len(t) for t in whole], pa.int64()),
                 pa.array([len(t) - len(k[0]) for t, k in zip(whole, kept)], pa.int64()), pa.array([k[1] for k in kept], pa.int64()),
                 pa.array([k[0] for k in kept], pa.binary()), pa.array([hashlib.sha256(k[0]).hexdigest() for k in kept], pa.string())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    ranges = repeated_ranges(texts).withColumnsRenamed({"doc_id": "its_id", "mark": "its_mark"})
    joined = texts.join(ranges, F.col("doc_id").eqNullSafe(F.col("its_id")) & (F.col("mark") == F.col("its_mark")), "left")
    kind = texts.schema["doc_id"].dataType.simpleString()
    return joined.select("doc_id", "text", "ranges").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
