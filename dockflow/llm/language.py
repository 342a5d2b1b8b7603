"""Language identification by cross-parsing: how few known phrases does a text take?

For each language a suffix automaton holds every substring of some labelled text. Another text
is read through it as a row of phrases, each the longest that occurs in the labelled text. A
text in the same language takes few long phrases, one in another language many short ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.storage import whole_texts

PIECE = 256          # codes that are parsed in one go; the pieces of a text are parsed side by side
TOGETHER = 1 << 21   # bytes of text that are parsed together
# Rows judged at a time, which bounds the copies of their texts in memory.
ROWS = 1024
GAP = 1              # code of everything between words
UNSEEN = 2           # code of bytes that no labelled text has
UNKNOWN = "und"


class Automata(NamedTuple):
    """All languages' automata as one table: next row and whether a phrase ended, by row and code."""

    languages: list[str]
    codes: np.ndarray       # code of each byte
    steps: np.ndarray
    starts: np.ndarray      # first row of each language
    bits: np.ndarray        # bits that name a phrase: the logarithm of the labelled text's length


def letters(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with letters lower-cased (Latin ones) and everything between words as 0."""
    out = data.copy()
    upper = (data >= 65) & (data <= 90)
    accented = np.zeros(len(data), bool)
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    out[upper | accented] += 32
    out[(data < 128) & ~upper & ~((data >= 97) & (data <= 122))] = 0
    return out


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts the substrings of ``codes``; state 0 is the start."""
    step, link, length, last = [{}], [-1], [0], 0
    for c in codes:
        new, at = len(step), last
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and c not in step[at]:
            step[at][c] = new
            at = link[at]
        if at >= 0:
            to = step[at][c]
            if length[at] + 1 != length[to]:
                copy = len(step)
                step.append(dict(step[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = copy
                while at >= 0 and step[at].get(c) == to:
                    step[at][c] = copy
                    at = link[at]
                to = copy
            link[new] = to
        last = new
    return step


def learn_automata(texts: dict[str, bytes]) -> Automata:
    """Automata of each language's labelled text."""
    plain = {lang: letters(np.frombuffer(t, np.uint8)) for lang, t in sorted(texts.items())}
    seen = np.unique(np.concatenate([x[x > 0] for x in plain.values()]))
    codes = np.full(256, UNSEEN, np.int16)
    codes[0] = GAP
    codes[seen] = np.arange(len(seen)) + UNSEEN + 1
    width = len(seen) + UNSEEN + 1
    tables, starts, row = [], [], 0
    for x in plain.values():
        own = codes[x]
        own = own[np.concatenate([[True], (own[1:] != GAP) | (own[:-1] != GAP)])]
        states = suffix_automaton(own.tolist())
        # Where no phrase goes on, one ends and the next begins with this code.
        table = np.ones((len(states), width), np.int64)
        again = np.zeros(width, np.int64)
        for c, to in states[0].items():
            again[c] = to
        table += 2 * (again + row) * width
        here = np.repeat(np.arange(len(states)), [len(s) for s in states])
        by, to = np.array([x for s in states for x in s.items()]).reshape(-1, 2).T
        table[here, by] = 2 * (to + row) * width
        table[:, 0] = 2 * (np.arange(len(states)) + row) * width   # filling after a text's end
        tables.append(table)
        starts.append(row * width)
        row += len(states)
    bits = np.array([np.log2(len(x) + 2) for x in plain.values()])
    steps = np.concatenate(tables).ravel()
    return Automata(list(plain), codes, steps.astype(np.int32 if steps.max() < 1 << 31 else np.int64), np.array(starts), bits)


def count_phrases(texts: list[bytes], model: Automata) -> tuple[np.ndarray, np.ndarray]:
    """Phrases that end in each text, one column a language, and each text's number of codes."""
    sizes = np.array([len(t) + 1 for t in texts])
    code = model.codes[letters(np.frombuffer(b" ".join([*texts, b""]), np.uint8))]
    doc = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
    fresh = np.concatenate([[True], (code[1:] != GAP) | (code[:-1] != GAP) | (doc[1:] != doc[:-1])])
    code = code[fresh]
    length = np.bincount(doc[fresh], minlength=len(texts))
    pieces = -(-length // PIECE)
    first = np.concatenate([[0], np.cumsum(pieces)])
    filled = np.zeros(first[-1] * PIECE, np.int32)
    filled[np.arange(len(code)) + np.repeat(first[:-1] * PIECE - np.cumsum(length) + length, length)] = code
    columns = np.ascontiguousarray(filled.reshape(-1, PIECE).T)
    phrases = np.empty((columns.shape[1], len(model.languages)), np.int64)
    for k, start in enumerate(model.starts):
        state = np.full(columns.shape[1], start, model.steps.dtype)
        ended = np.zeros(columns.shape[1], np.int32)
        for c in columns:
            state = model.steps.take(state + c)
            ended += state & 1
            state >>= 1
        phrases[:, k] = ended
    return np.add.reduceat(phrases, first[:-1], axis=0), length


def phrase_rates(texts: list[bytes | None], model: Automata) -> np.ndarray:
    """Phrase bits per code of each text, one column a language.

    Texts are parsed about ``TOGETHER`` bytes at a time, long ones in parts, to bound memory.
    """
    phrases, lengths = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts))
    parts: list[bytes] = []
    owners: list[int] = []
    waiting = 0

    def parse() -> None:
        found, length = count_phrases(parts, model)
        np.add.at(phrases, owners, found)
        np.add.at(lengths, owners, length)

    for k, text in enumerate(texts):
        text = text or b""
        for at in range(0, max(len(text), 1), TOGETHER):
            parts.append(text[at:at + TOGETHER])
            owners.append(k)
            waiting += len(parts[-1])
            if waiting >= TOGETHER:
                parse()
                parts, owners, waiting = [], [], 0
    if parts:
        parse()
    return phrases * model.bits / lengths[:, None]


def labelled_texts(docs: DataFrame, lang: str, text: str, doc_id: str, documents: int, chars: int) -> dict[str, bytes]:
    """For each language, a bounded sample: about ``documents`` whole texts of at most ``chars`` characters.

    Documents are picked by a hash of their id, at a rate that follows the language's count. A
    language whose texts are all longer gives its shortest ones.
    """
    known = whole_texts(docs.where(F.col(lang).isNotNull() & (F.length(text) > 0)), lang, text, chars)
    counts = {r[0]: r["count"] for r in known.groupBy(lang).count().collect()}
    if not counts:
        return {}
    draw = F.pmod(F.xxhash64(doc_id), F.lit(1 << 30)) / F.lit(1 << 30)
    rate = F.coalesce(*[F.when(F.col(lang) == k, F.lit(documents / n)) for k, n in counts.items()])
    # A language with few documents gives all of them.
    few = F.col(lang).isin([k for k, n in counts.items() if n <= documents])
    picked = known.where(few | (draw < rate)).select(F.col(lang).alias("lang"), draw.alias("draw"), F.col(text).alias("text"))
    texts: dict[str, list[str]] = {}
    for r in picked.orderBy("draw", "text").limit(2 * documents * len(counts)).collect():
        texts.setdefault(r["lang"], []).append(r["text"])
    return {k: "\n".join(v).encode("utf-8", "replace") for k, v in texts.items()}


def has_letters(text: str) -> Column:
    """Whether a text has any letter; false for null."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, model: Automata | None, text: str = "text") -> DataFrame:
    """``docs`` with the columns ``lang_pred`` and ``score``; they replace equal names.

    The language whose automaton needs the fewest phrase bits wins, the first by name if equal.
    ``score`` (0 to 1) is its lead over the runner-up. A text that is null or has no letter is
    ``und`` with score 0, as is every text without a model. Whole texts are read; repeated rows
    get the same answer, an empty table an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model) if model else None)   # workers may lack this library's classes

    @F.arrow_udf("lang_pred string, score double")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = Automata(*shared.value) if shared.value else None
        for batch in batches:
            yield pa.concat_arrays([_judged(batch.slice(at, ROWS).cast(pa.binary()).to_pylist(), model)
                                    for at in range(0, max(len(batch), 1), ROWS)])

    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    told = docs.select(*kept, judge(F.when(has_letters(text), F.col(text))).alias("__told"))
    return told.select(*kept, "__told.lang_pred", "__told.score")


def _judged(texts: list[bytes | None], model: Automata | None) -> pa.StructArray:
    """The language and score of each text; null texts are not readable."""
    names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
    if model and texts:
        rates = phrase_rates(texts, model)
        order = np.sort(rates, axis=1)
        readable = np.array([t is not None for t in texts])
        names = [model.languages[k] if ok else UNKNOWN for k, ok in zip(rates.argmin(axis=1), readable)]
        next_best = order[:, 1] if order.shape[1] > 1 else order[:, 0] + 1
        scores = np.where(readable, 1 - order[:, 0] / np.maximum(next_best, 1e-9), 0.0).clip(0, 1)
    return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang_pred", "score"])


def learn_languages(docs: DataFrame, lang: str = "lang", text: str = "text", doc_id: str = "doc_id",
                    documents: int = 30, chars: int = 2000) -> Automata | None:
    """Automata from a bounded sample of labelled documents; None when there are none."""
    texts = labelled_texts(docs, lang, text, doc_id, documents, chars)
    return learn_automata(texts) if texts else None
