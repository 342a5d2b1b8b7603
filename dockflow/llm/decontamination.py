"""Benchmark decontamination: find documents that hold a benchmark item, also slightly changed.

A document is read through windows as long as each item. A window's SimHash over its word
shingles is looked up in a multi-index: the 64 bits are cut into blocks, items are listed
under their block values, and a window probes all values within the block's share of the radius.
This guarantees to find every item within the radius. An exact comparison of the weighted shingles decides.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from xxhash import xxh64_intdigest

BITS = 64
BLOCKS = 8                     # blocks of the multi-index, eight bits each
ITEM_BYTES = 32 << 20          # benchmark text that is sent to every task at a time
# Letters lower-cased, other ASCII characters but digits as spaces.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


class Leak(NamedTuple):
    """An item found in a document: its position in the index, the likeness and the first word."""

    item: int
    similarity: float
    at: int


def split_words(text: str | None) -> list[bytes]:
    """Lower-cased words between white space and ASCII punctuation, in UTF-8."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(PLAIN).split()


def word_shingles(words: list[bytes], size: int) -> list[bytes]:
    """The text's shingles in order, repeats included; a shorter text is one shingle."""
    if len(words) <= size:
        return [b" ".join(words)] if words else []
    return [b" ".join(words[k:k + size]) for k in range(len(words) - size + 1)]


def shingle_bits(shingles: list[bytes]) -> np.ndarray:
    """The 64 hash bits of each shingle, one row a shingle."""
    hashes = np.array([xxh64_intdigest(s) for s in shingles], "<u8")
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity: shared over all shingle weights, a shingle weighing its repeats."""
    shared = sum((a & b).values())
    return shared / (a.total() + b.total() - shared)


class BenchmarkIndex:
    """Fingerprints of benchmark items by item length and block, and their exact shingles."""

    def __init__(self, texts: list[str | None], shingle: int, threshold: float, radius: int):
        self.shingle, self.threshold, self.radius = shingle, threshold, radius
        words = [split_words(t) for t in texts]
        self.shingles = [Counter(word_shingles(w, shingle)) for w in words]
        # For each shingle the lengths of the items that hold it.
        self.known: dict[bytes, tuple[int, ...]] = {}
        for w, c in zip(words, self.shingles):
            own = (len(w),)
            for s in c:
                lengths = self.known.get(s, ())
                if len(w) not in lengths:
                    self.known[s] = lengths + own if lengths else own
        self.vocabulary = {w for s in self.known for w in s.split()}
        self.prints = [0] * len(texts)
        self.by_length: dict[int, list[dict[int, list[int]]]] = {}
        self.flips = [sum(1 << b for b in c) for t in range(radius // BLOCKS + 1) for c in combinations(range(8), t)]
        for k, w in enumerate(words):
            if not w:
                continue
            bits = shingle_bits(word_shingles(w, shingle))
            fingerprint = np.packbits(2 * bits.sum(axis=0) > len(bits), bitorder="little")
            self.prints[k] = int(fingerprint.view("<u8")[0])
            blocks = self.by_length.setdefault(len(w), [defaultdict(list) for _ in range(BLOCKS)])
            for block, value in zip(blocks, fingerprint):
                block[int(value)].append(k)

    @classmethod
    def of(cls, parts: dict) -> BenchmarkIndex:
        """An index from ``vars`` of another one, which tasks can read without this library."""
        index = cls.__new__(cls)
        vars(index).update(parts)
        return index

    def near(self, length: int, fingerprint: int) -> list[int]:
        """Items of this length whose fingerprint is within the radius."""
        found: set[int] = set()
        for block, v in zip(self.by_length[length], fingerprint.to_bytes(BITS // 8, "little")):
            for flip in self.flips:
                found.update(block.get(v ^ flip, ()))
        return [k for k in found if (self.prints[k] ^ fingerprint).bit_count() <= self.radius]

    def leaks(self, text: str | None) -> list[Leak]:
        """For each item that the text holds, its most similar window (the first of equal ones)."""
        words = split_words(text)
        best: dict[int, Leak] = {}
        known_words = np.fromiter(map(self.vocabulary.__contains__, words), bool, len(words))
        for size in sorted({min(n, self.shingle) for n in self.by_length}):
            self._search(words, known_words, size, best)
        return [best[k] for k in sorted(best)]

    def _search(self, words: list[bytes], known_words: np.ndarray, size: int, best: dict[int, Leak]) -> None:
        count = len(words) - size + 1
        if count < 1 or known_words.sum() < size:
            return
        runs = np.concatenate([[0], np.cumsum(known_words)])
        places: dict[int, list[int]] = defaultdict(list)
        for k in np.flatnonzero(runs[size:] - runs[:-size] == size).tolist():
            for length in self.known.get(b" ".join(words[k:k + size]), ()):
                places[length].append(k)
        for length, at in places.items():
            wide = length - size + 1          # shingles in a window
            # Similar windows share most shingles with an item of their length; the others need no fingerprint.
            need = math.ceil(self.threshold * wide - 1e-9)
            if wide > count or len(at) < need:
                continue
            hits = np.zeros(count + 1, np.int64)
            hits[np.array(at) + 1] = 1
            hits = np.cumsum(hits)
            starts = np.flatnonzero(hits[wide:] - hits[:-wide] >= need)
            for group in np.split(starts, np.flatnonzero(np.diff(starts) > wide) + 1) if len(starts) else ():
                first, last = int(group[0]), int(group[-1]) + wide
                for at in range(first, last - wide + 1, 4096):
                    self._windows(words, size, length, group[(group >= at) & (group < at + 4096)], best)

    def _windows(self, words: list[bytes], size: int, length: int, starts: np.ndarray, best: dict[int, Leak]) -> None:
        if not len(starts):
            return
        wide, first = length - size + 1, int(starts[0])
        shingles = [b" ".join(words[k:k + size]) for k in range(first, int(starts[-1]) + wide)]
        sums = np.concatenate([np.zeros((1, BITS), np.int32), np.cumsum(shingle_bits(shingles), axis=0, dtype=np.int32)])
        own = starts - first
        prints = np.packbits(2 * (sums[own + wide] - sums[own]) > wide, axis=1, bitorder="little").view("<u8").ravel()
        for k, fingerprint in zip(own.tolist(), prints.tolist()):
            for item in self.near(length, fingerprint):
                alike = similarity(self.shingles[item], Counter(shingles[k:k + wide]))
                if alike >= self.threshold and (item not in best or alike > best[item].similarity):
                    best[item] = Leak(item, alike, first + k)


def item_blocks(items: DataFrame, item_id: str, text: str) -> Iterator[list]:
    """The benchmark in blocks of rows ``(item_id, text)`` small enough to send to every task."""
    rows = items.select(F.col(item_id).alias("item_id"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / ITEM_BYTES)
    for k in range(blocks):
        yield rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).orderBy("item_id", "text").collect()


def find_leaks(docs: DataFrame, items: DataFrame, shingle: int = 5, threshold: float = 0.8, radius: int = 23,
               doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """``(doc_id, item_id, similarity, at_word)``: every benchmark item that a document holds.

    ``similarity`` is that of the most similar window of the item's length, at least
    ``threshold``; ``at_word`` is its first word. Null or empty texts and items match nothing; an
    item of fewer than ``shingle`` words must occur whole. Repeated items or documents give
    repeated rows. Only the named columns are read. Empty tables give an empty result.
    """
    given = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kinds = [given.schema["doc_id"].dataType.simpleString(), items.schema[item_id].dataType.simpleString()]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, similarity double, at_word long"
    id_type = to_arrow_type(items.schema[item_id].dataType)
    out = docs.sparkSession.createDataFrame([], schema)
    for rows in item_blocks(items, item_id, text):
        index = docs.sparkSession.sparkContext.broadcast(
            vars(BenchmarkIndex([r["text"] for r in rows], shingle, threshold, radius)))
        ids = [r["item_id"] for r in rows]

        def search(batches: Iterator[pa.RecordBatch], index=index, ids=ids) -> Iterator[pa.RecordBatch]:
            known = BenchmarkIndex.of(index.value)
            for b in batches:
                found = [(k, leak) for k, t in enumerate(b.column(1)) for leak in known.leaks(t.as_py())]
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).take(pa.array([k for k, _ in found], pa.int64())),
                     pa.array([ids[x.item] for _, x in found], id_type),
                     pa.array([x.similarity for _, x in found], pa.float64()),
                     pa.array([x.at for _, x in found], pa.int64())], ["doc_id", "item_id", "similarity", "at_word"])

        out = out.union(given.mapInArrow(search, schema))
    return out


def drop_contaminated(docs: DataFrame, items: DataFrame, shingle: int = 5, threshold: float = 0.8, radius: int = 23,
                      item_id: str = "item_id", text: str = "text") -> DataFrame:
    """``docs`` without the rows that hold a benchmark item, all columns as they are.

    The rules are those of :func:`find_leaks`; rows with a null or empty text stay.
    """
    for rows in item_blocks(items, item_id, text):
        index = docs.sparkSession.sparkContext.broadcast(
            vars(BenchmarkIndex([r["text"] for r in rows], shingle, threshold, radius)))

        @F.arrow_udf("boolean")
        def clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            known = BenchmarkIndex.of(index.value)
            for texts in batches:
                yield pa.array([not known.leaks(t.as_py()) for t in texts], pa.bool_())

        docs = docs.where(clean(text))
    return docs
