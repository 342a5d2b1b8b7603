"""The trie of conversation prefixes: how many conversations share each opening, and what sharing saves.

A conversation's openings are named by chained digests, and equal digests are one node. Openings
that very many conversations share form a small top tree. What hangs below it falls into shards of
bounded size, each with its own minimal perfect hash: every node has a slot in flat arrays, checked
against its digest. Values then move up through the slots of the parents, deepest level first.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.storage import stored
from dockflow.session import broadcast_if_small

DIGEST = 16                 # bytes of a digest
ROOT = bytes(DIGEST)
TOP = -1                    # the shard of the top tree
NODES_TOGETHER = 1 << 12    # about how many nodes a shard of slots holds
KEYS_PER_BUCKET = 4
TRIES = np.arange(64)
SUMS = ("digest binary, parent binary, depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, "
        "n_leaves long, saved_tokens long")


class SlotTable:
    """A minimal perfect hash of digests: as many slots as keys, each key checked when it is looked up.

    Keys fall into small buckets; for each, the largest first, a seed is searched that sends its keys
    to free slots. Buckets of one key name their slot directly, as a negative seed.
    """

    def __init__(self, digests: list[bytes]):
        keys = self._words(digests)
        self.keys = np.zeros_like(keys)
        self.seeds = np.zeros(len(keys) // KEYS_PER_BUCKET + 1, np.int64)
        bucket = self._bucket(keys)
        order, sizes = np.argsort(bucket, kind="stable"), np.bincount(bucket, minlength=len(self.seeds))
        starts, free = np.cumsum(sizes) - sizes, np.ones(len(keys), bool)
        for b in np.argsort(-sizes, kind="stable"):
            mine = keys[order[starts[b]:starts[b] + sizes[b]]]
            if len(mine) == 1:
                break
            seeds = TRIES
            while True:
                slots = self._slots(mine[:, None], seeds)
                fits = free[slots].all(axis=0) & (np.diff(np.sort(slots, axis=0), axis=0) != 0).all(axis=0)
                if fits.any():
                    break
                seeds = seeds + len(TRIES)
            found = fits.argmax()
            self.seeds[b] = seeds[found]
            free[slots[:, found]] = False
            self.keys[slots[:, found]] = mine
        alone = np.flatnonzero(sizes == 1)
        left = np.flatnonzero(free)
        self.seeds[alone] = -1 - left
        self.keys[left] = keys[order[starts[alone]]]

    @staticmethod
    def _words(digests: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)

    def _bucket(self, keys: np.ndarray) -> np.ndarray:
        return (keys[:, 0] % np.uint64(len(self.seeds))).astype(np.int64)

    def _slots(self, keys: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        mixed = keys[..., 1] ^ (seeds.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(len(self.keys))).astype(np.int64)

    def find(self, digests: list[bytes]) -> np.ndarray:
        """The slot of each digest, -1 for those that are no key."""
        keys = self._words(digests)
        seeds = self.seeds[self._bucket(keys)]
        slots = np.where(seeds < 0, -1 - seeds, self._slots(keys, seeds))
        return np.where((self.keys[slots] == keys).all(axis=1), slots, -1)


def _add_up(nodes: pa.Table) -> pa.Table:
    """Nodes of some whole subtrees with the sums over what lies below, and their parents' ``conv_id``.

    The values that come in are what other shards have already added up below a node.
    """
    nodes = nodes.combine_chunks()
    digests = nodes["digest"].to_pylist()
    table = SlotTable(digests)
    slot, above = table.find(digests), table.find(nodes["parent"].to_pylist())

    def scattered(values: np.ndarray) -> np.ndarray:
        out = np.empty_like(values)
        out[slot] = values
        return out

    parent = scattered(above)
    depth, size, n_convs, conv_id, children, leaves, saved = (
        scattered(nodes[c].to_numpy().astype(np.int64))
        for c in ("depth", "size", "n_convs", "conv_id", "n_children", "n_leaves", "saved"))
    saved += (n_convs - 1) * size
    np.add.at(children, parent[parent >= 0], 1)
    leaves += children == 0
    by_depth = np.argsort(-depth, kind="stable")
    for level in np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1):
        level = level[parent[level] >= 0]
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    known = parent[slot] >= 0
    return pa.table({
        "digest": nodes["digest"], "parent": nodes["parent"], "depth": nodes["depth"], "conv_id": nodes["conv_id"],
        "parent_conv_id": pa.array(conv_id[parent[slot]], mask=~known), "n_convs": nodes["n_convs"],
        "n_children": children[slot], "n_leaves": leaves[slot], "saved_tokens": saved[slot]})


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``(conv_id, digests, sizes)``: the digest of every opening of a conversation, the empty one first, and each last text's length."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = F.unhex(F.sha2(F.concat(F.length(role), F.lit(" "), role, text), 256))
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), said.alias("said"), F.length(text).alias("size")).alias("t"))
    if conversations is not None:
        rows = rows.union(conversations.select("conv_id", F.lit(None).cast(rows.schema["t"].dataType)))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            paths = []
            for said in b.column(1).to_pylist():
                path = [ROOT]
                for s in said:
                    path.append(blake2b(path[-1] + s, digest_size=DIGEST).digest())
                paths.append(path)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(paths, pa.list_(pa.binary())), b.column(2)],
                                             ["conv_id", "digests", "sizes"])

    sizes = F.concat(F.array(F.lit(0)), F.col("t.size"))
    return whole.select("conv_id", "t.said", sizes.alias("sizes")).mapInArrow(
        chain, "conv_id long, digests array<binary>, sizes array<int>")


def _ends(paths: DataFrame) -> DataFrame:
    """``(digest, ends_sha256)``: a hash of the ids of all conversations that end at a node, ascending and comma-joined.

    Ranges of ids are joined in parallel; only these pieces meet, in order and one at a time.
    """
    ends = paths.select(F.element_at("digests", -1).alias("digest"), "conv_id")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            digests, ids = b.column(0).to_pylist(), b.column(1).to_pylist()
            starts = [k for k, d in enumerate(digests) if k == 0 or d != digests[k - 1]]
            joined = [",".join(map(str, ids[a:z])) for a, z in zip(starts, [*starts[1:], len(ids)])]
            yield pa.RecordBatch.from_arrays([pa.array([digests[a] for a in starts], pa.binary()),
                                              pa.array([ids[a] for a in starts], pa.int64()), pa.array(joined, pa.string())],
                                             ["digest", "first", "ids"])

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, sha256()
        for b in batches:
            done = []
            for digest, ids in zip(b.column(0).to_pylist(), b.column(2).to_pylist()):
                if digest != last:
                    done += [(last, state.hexdigest())] if last is not None else []
                    last, state = digest, sha256()
                else:
                    state.update(b",")
                state.update(ids.encode())
            yield pa.RecordBatch.from_pylist([{"digest": d, "ends_sha256": h} for d, h in done], schema)
        if last is not None:
            yield pa.RecordBatch.from_pylist([{"digest": last, "ends_sha256": state.hexdigest()}], schema)

    schema = pa.schema([("digest", pa.binary()), ("ends_sha256", pa.string())])
    joined = (ends.repartitionByRange("digest", "conv_id").sortWithinPartitions("digest", "conv_id")
              .mapInArrow(pieces, "digest binary, first long, ids string"))
    return (joined.repartition("digest").sortWithinPartitions("digest", "first")
            .mapInArrow(hashes, "digest binary, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each distinct opening of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conv_id`` is the least of the ``n_convs`` conversations that begin so, ``depth`` the number of
    turns and ``parent_conv_id`` the parent's id, null for the root, whose opening is empty.
    ``n_children`` and ``n_leaves`` count nodes right below and childless ones in the subtree.
    ``saved_tokens`` is how many characters of text the subtree shares: each node's last text, once
    for every conversation but one. ``ends_sha256`` hashes the ids of those that end there.

    Turns are ordered by number, then role; those without a number come first. Null roles and texts
    are empty, repeated rows are turns of their own, rows without an id are left out. ``conversations``
    may list further ids (column ``conv_id``), also of conversations without a turn. Empty tables
    give an empty result.
    """
    paths = stored(conversation_paths(turns, conversations).where("conv_id IS NOT NULL"), "paths")
    # With this bound neither the top tree nor what hangs on one of its nodes grows faster than
    # the root of the number of conversations.
    many = isqrt(paths.count())
    shared = paths.select(F.explode("digests").alias("digest")).groupBy("digest").agg(F.count(F.lit(1)).alias("n"))
    top = frozenset(bytes(r["digest"]) for r in shared.where(F.col("n") > many).select("digest").collect()) | {ROOT}
    shards = paths.agg(F.sum(F.size("digests"))).first()[0] or 0
    shards = shards // NODES_TOGETHER + 1

    def openings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            digests, parents, depths, shard, at = [], [], [], [], []
            for row, path in enumerate(b.column(1).to_pylist()):
                below = next((d for d in path if d not in top), None)
                place = int.from_bytes(below[:7], "little") % shards if below else TOP
                digests += path
                parents += [None, *path[:-1]]
                depths += range(len(path))
                shard += [TOP if d in top else place for d in path]
                at += [row] * len(path)
            yield pa.RecordBatch.from_arrays(
                [pa.array(digests, pa.binary()), pa.array(parents, pa.binary()), pa.array(depths, pa.int32()),
                 b.column(2).flatten(), b.column(0).take(pa.array(at, pa.int64())), pa.array(shard, pa.int64())],
                ["digest", "parent", "depth", "size", "conv_id", "shard"])

    rows = paths.mapInArrow(openings, "digest binary, parent binary, depth int, size int, conv_id long, shard long")
    none = F.lit(0).cast("long")
    nodes = stored(rows.groupBy("digest", "shard").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("size").alias("size"),
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")).withColumns(
        {"parent": F.coalesce("parent", F.lit(b"\xff" * DIGEST)), "n_children": none, "n_leaves": none, "saved": none}), "nodes")
    below = stored(nodes.where(F.col("shard") != TOP).groupBy("shard").applyInArrow(_add_up, SUMS), "subtrees")
    brought = (below.where("parent_conv_id IS NULL").groupBy(F.col("parent").alias("onto"))
               .agg(F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved")))
    above = nodes.where(F.col("shard") == TOP).drop("n_children", "n_leaves", "saved")
    above = above.join(brought, F.col("digest") == F.col("onto"), "left").drop("onto").fillna(0, ["n_children", "n_leaves", "saved"])
    above = stored(above.groupBy("shard").applyInArrow(_add_up, SUMS), "top")
    names = broadcast_if_small(above.select(F.col("digest").alias("onto"), F.col("conv_id").alias("top_conv_id")))
    placed = below.join(names, F.when(F.col("parent_conv_id").isNull(), F.col("parent")) == F.col("onto"), "left")
    placed = placed.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "top_conv_id")).select(*above.columns)
    nobody = F.lit(sha256().hexdigest())
    return (placed.union(above).join(_ends(paths), "digest", "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    "saved_tokens", F.coalesce("ends_sha256", nobody).alias("ends_sha256")))
