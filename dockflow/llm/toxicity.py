"""Toxicity by multiple-instance learning: documents are labelled, their sentences are scored.

A document is toxic if any of its sentences is. Each sentence gets a logistic score from its
words; the document's score combines them by noisy-or. Training fits the sentence scorer to the
documents' labels alone, and the scorer then tells which sentences are to blame.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.storage import schema_with, whole_texts

ENDS = b".!?\n"
# Letters lower-cased, ends of sentences as line feeds, other ASCII characters but digits as spaces.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else 10 if c in ENDS else c if c >= 128 or chr(c).isalnum() else 32
              for c in range(256))


STEM = 5   # bytes of a word that stand for all its forms


class SentenceScorer(NamedTuple):
    """Log-odds of a sentence: ``bias`` plus the weights of its distinct words and stems."""

    bias: float
    weights: dict[bytes, float]


def sentences(text: bytes | None) -> list[bytes]:
    """The text's sentences with letters lower-cased; every byte keeps its place."""
    return (text or b"").translate(PLAIN).split(b"\n")


def sentence_words(sentence: bytes) -> set[bytes]:
    """The distinct words of a sentence and their stems, so that unseen forms of a word count too."""
    words = set(sentence.split())
    return words.union([w[:STEM] for w in words])


def learn_scorer(texts: list[bytes], toxic: list[int], min_documents: int = 3, penalty: float = 2e-4,
                 rounds: int = 300, rate: float = 0.1) -> SentenceScorer:
    """Fit the scorer to document labels: Adam steps on the noisy-or likelihood.

    Words of fewer than ``min_documents`` documents are left out; ``penalty`` draws weights to
    zero, and those that end near it are dropped.
    """
    spread = Counter(w for t in texts for w in set().union(*map(sentence_words, sentences(t))))
    place = {w: k for k, w in enumerate(sorted(w for w, n in spread.items() if n >= min_documents))}
    del spread
    # Numbers only from here on: the sample's words as sets would fill the driver.
    words, words_in, sentences_in = array("i"), array("i"), array("i")
    for t in texts:
        found = sentences(t)
        sentences_in.append(len(found))
        for s in found:
            known = [place[w] for w in sentence_words(s) if w in place]
            words.extend(known)
            words_in.append(len(known))
    word = np.array(words)
    sentence = np.repeat(np.arange(len(words_in), dtype=np.int32), words_in)
    doc = np.repeat(np.arange(len(texts), dtype=np.int32), sentences_in)
    label = np.asarray(toxic, float)
    # The last weight is the bias; toxic and other documents count the same in total.
    weight = np.zeros(len(place) + 1)
    weight[-1] = -5.0
    share = np.where(label == 1, 0.5 / max(label.sum(), 1), 0.5 / max((1 - label).sum(), 1))
    mean, square = np.zeros_like(weight), np.zeros_like(weight)
    for k in range(1, rounds + 1):
        odds = np.bincount(sentence, weight[word], len(words_in)) + weight[-1]
        p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        clean = np.exp(np.bincount(doc, np.log1p(-np.minimum(p, 1 - 1e-12)), len(texts)))
        # Slope of the log-likelihood by each sentence's log-odds.
        pull = np.where(label == 1, share * clean / np.maximum(1 - clean, 1e-9), -share)[doc] * p
        slope = np.append(np.bincount(word, pull[sentence], len(place)), pull.sum())
        slope[:-1] -= penalty * np.sign(weight[:-1])
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        weight += rate * (mean / (1 - 0.9 ** k)) / (np.sqrt(square / (1 - 0.999 ** k)) + 1e-8)
    return SentenceScorer(float(weight[-1]), {w: float(weight[k]) for w, k in place.items() if abs(weight[k]) > 0.3})


def score_text(text: bytes | None, scorer: SentenceScorer) -> tuple[float, int, int]:
    """Noisy-or score of a text, and where its most toxic sentence begins and ends, in bytes."""
    clean, worst, start, end, at = 0.0, -math.inf, 0, 0, 0
    find = scorer.weights.get
    for s in sentences(text):
        odds = scorer.bias + sum(map(find, sentence_words(s), repeat(0.0)))
        clean -= math.log1p(math.exp(min(odds, 30.0)))
        if odds > worst:
            worst, start, end = odds, at, at + len(s)
        at += len(s) + 1
    return 1 - math.exp(clean), start, end


def learn_toxicity(docs: DataFrame, labels: DataFrame, documents: int = 4000, chars: int = 10_000,
                   doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> SentenceScorer:
    """A scorer from a bounded sample: about ``documents`` labelled documents of at most ``chars`` characters, whole.

    Documents are picked by a hash of their id; if all those of a label are longer, its shortest ones
    serve. Rows without a label are left out; without any labelled document every text scores near 0.
    """
    known = labels.where(F.col(toxic).isNotNull()).select(F.col(doc_id).alias("doc_id"), F.col(toxic).alias("toxic"))
    total = known.count()
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < (1 << 30) * min(1.0, documents / max(total, 1))
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    drawn = whole_texts(texts.where(draw).join(known.where(draw), "doc_id"), "toxic", "text", chars)
    rows = drawn.withColumn("text", F.col("text").cast("binary")).orderBy("doc_id").limit(2 * documents).collect()
    if not rows:
        return SentenceScorer(-10.0, {})
    return learn_scorer([bytes(r["text"] or b"") for r in rows], [int(r["toxic"]) for r in rows])


def score_toxicity(docs: DataFrame, scorer: SentenceScorer, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1), ``predicted`` (1 from 0.5 on) and ``worst_sentence``.

    They replace columns of equal names. ``worst_sentence`` is the most toxic sentence of a text
    that is predicted toxic, else null. Whole texts are scored. Null and empty texts get the
    score of one sentence without words. Repeated rows score alike, an empty table gives an
    empty result.
    """
    kept = [c for c in docs.columns if c.lower() not in ("score", "predicted", "worst_sentence")]
    schema = schema_with(docs.select(*kept), "score double, predicted int, worst_sentence string")
    shared = docs.sparkSession.sparkContext.broadcast(tuple(scorer))   # no class of this library: workers may lack it

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = SentenceScorer(*shared.value)
        for b in batches:
            scores, worst = [], []
            for t in b.column(len(kept)):
                data = t.as_py() or b""
                score, start, end = score_text(data, scorer)
                scores.append(score)
                worst.append(data[start:end].decode("utf-8", "replace").strip() if score >= 0.5 else None)
            yield pa.RecordBatch.from_arrays(
                [*b.columns[:len(kept)], pa.array(scores, pa.float64()), pa.array([int(s >= 0.5) for s in scores], pa.int32()),
                 pa.array(worst, pa.string())], schema.names)

    return docs.select(*kept, F.col(text).cast("binary").alias("__text")).mapInArrow(judge, schema)
