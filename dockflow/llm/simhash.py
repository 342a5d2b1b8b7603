"""SimHash near-duplicates: every pair of fingerprints within a bit distance, by generalised pigeonhole.

The 64 bits are grouped into parts of correlated bits. Each part i gets its own threshold t_i,
with the sum of (t_i + 1) one above the allowed distance: two fingerprints within the distance
then agree up to t_i bits on at least one part. Dynamic programming picks the thresholds with the
lowest estimated work. Fingerprints are listed under their value on each part and probe the
values within its threshold; the full distance decides about each meeting.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dockflow.llm.components import component_roots
from dockflow.llm.storage import stored
from dockflow.session import broadcast_if_small

BITS = 64
SEED = 42
PAIR_COST = 0.05     # work of comparing two fingerprints, as a share of moving one row
TILE = 1 << 14       # rows of one key that are compared with each other in one place
MIX = np.uint64(0x9E3779B97F4A7C15)


class Part(NamedTuple):
    """A group of bit positions and the distance up to which it is probed."""

    bits: tuple[int, ...]
    threshold: int


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of a text's word shingles as an unsigned number: a bit is set if most hashes set it.

    A-Z are lower-cased; words are separated by ASCII white space. A text with fewer words is one
    shingle; one without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    spans = zip(starts, ends[shingle - 1:]) if len(words) > shingle else [(0, len(line))]
    hashes = np.array([xxh64_intdigest(line[a:b], SEED) for a, b in spans], "<u8")
    set_in = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), TILE):
        rows = hashes[at:at + TILE].view(np.uint8).reshape(-1, 8)
        set_in += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, doc_id: str, text: str, shingle: int) -> DataFrame:
    """``(doc_id, fp)`` of every row, ``fp`` as a signed 64-bit number."""
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = np.fromiter((fingerprint(t.as_py(), shingle) for t in b.column(1)), np.uint64, b.num_rows)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    given = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return given.mapInArrow(prints, f"doc_id {given.schema['doc_id'].dataType.simpleString()}, fp long")


def bit_counts(fps: DataFrame) -> np.ndarray:
    """How many fingerprints have bits i and j both set, over all of them (64 x 64)."""
    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for b in batches:
            rows = np.ascontiguousarray(b.column(0).to_numpy(zero_copy_only=False)).view(np.uint8).reshape(-1, 8)
            on = np.unpackbits(rows, axis=1, bitorder="little").astype(np.float32)
            total += on.T @ on
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS)), pa.array(total.ravel())], ["cell", "n"])

    cells = fps.select("fp").mapInArrow(together, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n"))
    counts = np.zeros(BITS * BITS)
    for r in cells.collect():
        counts[r["cell"]] = r["n"]
    return counts.reshape(BITS, BITS)


def correlated_groups(counts: np.ndarray, n: int, parts: int) -> list[tuple[int, ...]]:
    """Split the bits into ``parts`` groups of about equal size, correlated bits together."""
    p = counts.diagonal() / n
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    alike = np.abs(counts / n - np.outer(p, p)) / np.outer(spread, spread)
    free, groups = set(range(BITS)), []
    for k in range(parts):
        size = (BITS - sum(map(len, groups))) // (parts - k)
        group = [max(free, key=lambda i: (sum(alike[i, j] for j in free), -i))]
        free -= set(group)
        while len(group) < size:
            group.append(max(free, key=lambda i: (sum(alike[i, j] for j in group), -i)))
            free.remove(group[-1])
        groups.append(tuple(sorted(group)))
    return groups


def allocate(counts: np.ndarray, n: int, distance: int) -> list[Part]:
    """Parts and thresholds with the lowest estimated cost of probes and of candidate pairs.

    The candidates of a part within t bits are estimated from how often each bit differs
    between two fingerprints, over all of them.
    """
    p = counts.diagonal() / max(n, 1)
    best: tuple[float, list[Part]] = (float("inf"), [])
    for m in range(1, distance + 2):
        groups = correlated_groups(counts, max(n, 1), m)
        # plans[s]: cheapest choice for the parts so far with the thresholds + 1 adding up to s
        plans: dict[int, tuple[float, list[Part]]] = {0: (0.0, [])}
        for bits in groups:
            apart = np.array([1.0])
            for b in bits:
                differ = 2 * p[b] * (1 - p[b])
                apart = np.convolve(apart, [1 - differ, differ])
            longer: dict[int, tuple[float, list[Part]]] = {}
            for done, (cost, chosen) in plans.items():
                for t in range(-1, distance - done + 1):
                    probes = (1 + sum(comb(len(bits), k) for k in range(1, t + 1)) / 2) if t >= 0 else 0
                    more = cost + n * probes + PAIR_COST * n * n / 2 * apart[:t + 1].sum()
                    if more < longer.get(done + t + 1, (float("inf"),))[0]:
                        longer[done + t + 1] = (more, [*chosen, Part(bits, t)])
            plans = longer
        if distance + 1 in plans and plans[distance + 1][0] < best[0]:
            best = plans[distance + 1]
    return [part for part in best[1] if part.threshold >= 0]


def listed_and_probed(fps: DataFrame, parts: list[Part]) -> DataFrame:
    """``(key, fp, probe)``: each fingerprint under its own value on each part and as a probe of near values.

    Of two values that differ, only the larger one probes the smaller, so a pair meets once.
    Keys are hashes of part and value; a clash costs a comparison and nothing else.
    """
    flips = []
    for k, part in enumerate(parts):
        mask = np.uint64(sum(1 << b for b in part.bits))
        near = [sum(1 << b for b in c) for t in range(part.threshold + 1) for c in combinations(part.bits, t)]
        flips.append((np.uint64((k + 1) * 0xD6E8FEB86659FD93 % (1 << 64)), mask, np.array(near, np.uint64)))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fp = b.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for salt, mask, near in flips:
                own = fp & mask
                for at in range(0, len(near), 64):
                    values = own[:, None] ^ near[None, at:at + 64]
                    keep = values <= own[:, None]
                    value = values[keep]
                    key = (value ^ salt) * MIX
                    key ^= key >> np.uint64(29)
                    source = np.broadcast_to(fp[:, None], values.shape)[keep]
                    probe = value != (source & mask)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key.view(np.int64)), pa.array(source.view(np.int64)), pa.array(probe)],
                        ["key", "fp", "probe"])

    return fps.select("fp").mapInArrow(rows, "key long, fp long, probe boolean")


def tiled(rows: DataFrame) -> DataFrame:
    """Adds ``tile``: keys with very many rows are compared tile by tile, each pair of shares in one tile."""
    heavy = (rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > TILE)
             .select("key", F.ceil(F.col("n") / TILE).cast("int").alias("shares")))
    heavy = broadcast_if_small(stored(heavy, "heavy-keys"))
    share = F.pmod(F.xxhash64("fp"), F.col("shares")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("shares") - 1),
                         lambda s: F.least(s, F.col("share")) * F.col("shares") + F.greatest(s, F.col("share")))
    return (rows.join(heavy, "key", "left").withColumn("share", share)
            .withColumn("tile", F.explode(F.coalesce(others, F.array(F.lit(0)))))
            .select("key", "tile", "fp", "probe"))


def _links_of(keys: np.ndarray, fps: np.ndarray, probe: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within the distance between rows with equal keys (sorted), enough to connect what is connected.

    Rows are compared with the next, the next but one and so on, all keys at once. A link between
    rows that earlier links already connect is left out, so a large group gives a tree, not all pairs.
    """
    ends = np.searchsorted(keys, keys, side="right")
    root, found = np.arange(len(keys)), []
    at = np.arange(len(keys))
    step = 1
    while len(at := at[at + step < ends[at]]):
        other = at + step
        a, b = at[ok := ~(probe[at] & probe[other]) & (root[at] != root[other])], other[ok]
        near = np.bitwise_count(fps[a] ^ fps[b]) <= distance
        a, b = a[near], b[near]
        while len(a):
            # Hang the larger root under the smaller one; links that lost a race come again.
            high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            taken, first = np.unique(high, return_index=True)
            found.append((a[first], b[first]))
            root[taken] = low[first]
            while (root != (up := root[root])).any():
                root = up
            a, b = a[apart := root[a] != root[b]], b[apart]
        step += 1
    a, b = (np.concatenate(x) for x in zip(*found)) if found else (at, at)
    return fps[a], fps[b]


def near_links(fps: DataFrame, distance: int) -> DataFrame:
    """``(a, b)``: links that connect all fingerprints (distinct, column ``fp``) within ``distance`` bits."""
    n = fps.count()
    parts = allocate(bit_counts(fps), n, distance)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[np.ndarray] = []

        def out(keys: np.ndarray, fp: np.ndarray, probe: np.ndarray) -> pa.RecordBatch:
            a, b = _links_of(keys, fp.view(np.uint64), probe, distance)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            new = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(4)]
            rest = [np.concatenate(x) for x in zip(rest, new)] if rest else new
            if not len(rest[0]):
                continue
            last = (rest[0] == rest[0][-1]) & (rest[1] == rest[1][-1])  # this tile may go on in the next batch
            cut = int(np.argmax(last))
            if cut:
                yield from by_tile([x[:cut] for x in rest], out)
                rest = [x[cut:] for x in rest]
        if rest and len(rest[0]):
            yield from by_tile(rest, out)

    rows = tiled(stored(listed_and_probed(fps, parts), "probes"))
    return (rows.repartition("key", "tile").sortWithinPartitions("key", "tile")
            .mapInArrow(links, "a long, b long").distinct())


def by_tile(columns: list[np.ndarray], out) -> Iterator[pa.RecordBatch]:
    """Number the (key, tile) groups of sorted rows and hand them on together."""
    key, tile, fp, probe = columns
    group = np.cumsum(np.concatenate([[0], (key[1:] != key[:-1]) | (tile[1:] != tile[:-1])]))
    yield out(group, np.ascontiguousarray(fp), probe.astype(bool))


def simhash_groups(docs: DataFrame, shingle: int = 4, distance: int = 4, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Documents whose fingerprints differ in ``distance`` bits or fewer are linked;
    ``component_id`` is the least ``doc_id`` that links reach. Texts that are null or have no
    words have fingerprint 0 and are linked like any other. Equal fingerprints are compared once,
    however many documents share them; repeated rows each keep a row. Only the two named columns
    are read. An empty table gives an empty result.
    """
    prints = stored(with_fingerprint(docs, doc_id, text, shingle), "fingerprints")
    classes = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "classes")
    roots = component_roots(near_links(classes, distance))
    rooted = classes.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = rooted.join(least, "root").select("fp", "component_id")
    shown = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return prints.join(members, "fp").select("doc_id", shown.alias("fingerprint"), "component_id")
