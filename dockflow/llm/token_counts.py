"""Token counts that follow edits: only what an edit touches is encoded again.

A byte-pair tokenizer first splits a text into pre-tokens and encodes each on its own. A document
keeps a segment tree over runs of pre-tokens, with the characters and tokens of each run. An
edit re-encodes the runs it touches, with the context that the split pattern looks at, until
the pre-tokens fall in step with the old ones; then the sums above the changed runs are updated.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.storage import schema_with

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PRE_TOKENS = regex.compile(PATTERN)
RUN = 64         # pre-tokens a leaf holds at first
TOGETHER = 256   # rows whose trees are in memory at a time
EDITS = "array<struct<start:int,end:int,text:string>>"


class TokenTree:
    """Characters and tokens of consecutive runs of pre-tokens, summed up pairwise to the root."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.leaves = 1 << max(len(chars) - 1, 0).bit_length()
        fill = [0] * (self.leaves - len(chars))
        self.chars = [0] * self.leaves + chars + fill
        self.tokens = [0] * self.leaves + tokens + fill
        for k in range(self.leaves - 1, 0, -1):
            self._sum(k)

    def _sum(self, k: int) -> None:
        self.chars[k] = self.chars[2 * k] + self.chars[2 * k + 1]
        self.tokens[k] = self.tokens[2 * k] + self.tokens[2 * k + 1]

    @property
    def total(self) -> int:
        return self.tokens[1]

    def find(self, at: int) -> tuple[int, int]:
        """The first leaf that ends at or after character ``at``, and where it starts."""
        k, start = 1, 0
        while k < self.leaves:
            k *= 2
            if start + self.chars[k] < at:
                start += self.chars[k]
                k += 1
        return k - self.leaves, start

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        """Replace a leaf and the sums above it."""
        k = leaf + self.leaves
        self.chars[k], self.tokens[k] = chars, tokens
        while k := k // 2:
            self._sum(k)

    def runs(self) -> tuple[list[int], list[int]]:
        """Characters and tokens of the runs that hold text."""
        full = [k for k in range(self.leaves, 2 * self.leaves) if self.chars[k]]
        return [self.chars[k] for k in full], [self.tokens[k] for k in full]


def build_tree(text: str, count: Callable[[str], int]) -> TokenTree:
    """The tree of a text; ``count`` gives the tokens of one pre-token."""
    found = PRE_TOKENS.findall(text)
    runs = [found[k:k + RUN] for k in range(0, len(found), RUN)]
    return TokenTree([sum(map(len, r)) for r in runs], [sum(map(count, r)) for r in runs])


def edit_tree(tree: TokenTree, text: str, start: int, end: int, new: str, count: Callable[[str], int]) -> str:
    """Replace ``text[start:end]`` by ``new``; updates the tree and returns the new text.

    A pre-token depends on its own characters and at most two more, so encoding starts with the
    leaf that ends just before the edit. It stops at the first old leaf end behind the edit that
    is also an end now: from there on the split is as before.
    """
    edited = text[:start] + new + text[end:]
    moved = len(edited) - len(text)
    first, begin = tree.find(max(start - 1, 0))
    last, last_start = tree.find(end)
    stop = last_start + tree.chars[last + tree.leaves]
    size = tokens = 0
    for m in PRE_TOKENS.finditer(edited, begin):
        while m.start() > stop + moved and last < tree.leaves - 1:
            last += 1
            stop += tree.chars[last + tree.leaves]
        if m.start() == stop + moved:
            break
        size, tokens = size + m.end() - m.start(), tokens + count(m[0])
    else:
        last = tree.leaves - 1
    for leaf in range(first + 1, last + 1):
        if tree.chars[leaf + tree.leaves]:
            tree.put(leaf, 0, 0)
    tree.put(first, size, tokens)
    return edited


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def _counter(ranks: dict[bytes, int]) -> Callable[[str], int]:
    encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    return lru_cache(1 << 17)(lambda piece: len(encode(piece)))


def _with_tree(docs: DataFrame, ranks_file: str | None, given: list[str], work) -> DataFrame:
    """Run ``work(count, *values)`` on each row; it returns new values for text, n_tokens and the runs."""
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(path))
    made = ["text", "n_tokens", "run_chars", "run_tokens"]
    kept = [c for c in docs.columns if c.lower() not in made]
    schema = schema_with(docs.select(*kept), "text string, n_tokens long, run_chars array<int>, run_tokens array<int>")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(ranks.value)
        for b in (b.slice(at, TOGETHER) for b in batches for at in range(0, b.num_rows, TOGETHER)):
            rows = [work(count, *(v.as_py() for v in row)) for row in zip(*b.columns[len(kept):])]
            columns = zip(*rows)
            kinds = [pa.string(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays([*b.columns[:len(kept)], *map(pa.array, columns, kinds)], schema.names)

    return docs.select(*kept, *[F.col(c).alias(f"__{k}") for k, c in enumerate(given)]).mapInArrow(each, schema)


def count_tokens(docs: DataFrame, ranks_file: str | None = None, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` and the tree's leaves, ``run_chars`` and ``run_tokens``.

    They replace columns of equal names. ``ranks_file`` is a ``.tiktoken`` file that the driver
    can read; by default the 50k byte-level one in the folder named by TOKENIZER_DIR. Whole texts
    are counted; a null or empty text has no tokens. An empty table gives an empty result.
    """
    def work(count, value):
        tree = build_tree(value or "", count)
        return value, tree.total, *tree.runs()

    return _with_tree(docs, ranks_file, [text], work)


def recount_edited(docs: DataFrame, edits: str = "edits", ranks_file: str | None = None) -> DataFrame:
    """Apply each row's edits to the result of :func:`count_tokens`: new text, ``n_tokens`` and leaves.

    ``edits`` names a column of type ``EDITS``: character ranges of the text as it stands, in any
    order and not overlapping, with their replacements. Null or empty lists change nothing; in a
    null text, which counts as empty, edits can only insert.
    """
    def work(count, value, chars, tokens, changes):
        if not changes:
            return value, sum(tokens), chars, tokens
        tree, now = TokenTree(chars, tokens), value or ""
        for c in sorted(changes, key=lambda c: (c["start"], c["end"]), reverse=True):
            now = edit_tree(tree, now, c["start"], c["end"], c["text"] or "", count)
        return now, tree.total, *tree.runs()

    return _with_tree(docs, ranks_file, ["text", "run_chars", "run_tokens", edits], work)
