"""Language, toxicity and token counts: held-out accuracy and exact recounts."""

from __future__ import annotations

import os
import random

import tiktoken
from pyspark.sql import functions as F

from dockflow.llm import queries
from dockflow.llm.language import identify_languages, learn_languages
from dockflow.llm.storage import whole_texts
from dockflow.llm.token_counts import PATTERN, _counter, build_tree, count_tokens, edit_tree, read_ranks, recount_edited
from dockflow.llm.toxicity import learn_scorer, score_toxicity
from tests.llm.rows import documents, odd_texts

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_language_of_held_out_documents(spark):
    docs = spark.read.parquet(f"{FOLDER}/documents.parquet").select("doc_id", "lang")
    got = queries.document_languages(spark, FOLDER).join(docs, "doc_id").where("held_out")
    right = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_language_of_odd_texts(spark):
    texts = ["the cat sat on the mat and the dog"] * 3 + ["der hund und die katze sind nicht hier"] * 3 + odd_texts() + ["12 ?!", "Ж"]
    langs = ["en"] * 3 + ["de"] * 3 + [None] * (len(texts) - 6)
    docs = documents(spark, texts, langs=langs)
    out = identify_languages(docs, learn_languages(docs))
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "node", "lang_pred", "score"]
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in out.collect()}
    for k, t in enumerate(texts):
        assert 0 <= got[k][1] <= 1
        assert (got[k][0] == "und") == (not any(c.isalpha() for c in t or ""))
    assert [got[k][0] for k in range(6)] == langs[:6]
    assert {r["lang_pred"] for r in identify_languages(docs, None).collect()} == {"und"}
    assert identify_languages(docs.where("false"), learn_languages(docs)).collect() == []


def test_toxic_sentence_is_found_from_document_labels(spark):
    # Made-up prose; "zonk" plays the part of an insult.
    r = random.Random(1)
    def text(bad):
        s = [" ".join(r.choice("ab cd ef gh ij kl".split()) for _ in range(6)) for _ in range(8)]
        if bad:
            s[r.randrange(8)] += " zonk"
        return ". ".join(s)
    labels = [int(k % 4 == 0) for k in range(200)]
    scorer = learn_scorer([text(y).encode() for y in labels], labels)
    docs = documents(spark, ["Ab cd! You ZONK, ef. Gh.", "ab cd. ef", *odd_texts()])
    got = {r["doc_id"]: r for r in score_toxicity(docs, scorer).collect()}
    assert got[0]["predicted"] == 1 and got[0]["worst_sentence"] == "You ZONK, ef"
    assert all(r["predicted"] == 0 and r["worst_sentence"] is None and 0 <= r["score"] < 0.5 for k, r in got.items() if k)
    assert score_toxicity(docs.where("false"), scorer).collect() == []


def test_toxicity_of_held_out_documents(spark):
    folder = FOLDER.replace("sf0.01", "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = queries.document_toxicity(spark, folder).join(labels, "doc_id").where("held_out").collect()
    toxic = [r["predicted"] for r in rows if r["toxic"] == 1]
    clean = [r["predicted"] for r in rows if r["toxic"] == 0]
    assert sum(toxic) > 0.85 * len(toxic) and sum(clean) < 0.03 * len(clean)


def test_edited_trees_count_like_a_fresh_encoding():
    ranks = read_ranks(RANKS)
    encode = tiktoken.Encoding("t", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    count, r, letters = _counter(ranks), random.Random(1), "ab '’s  \n\n.1é9, re"
    def some(n):
        return "".join(r.choice(letters) for _ in range(n))
    for _ in range(600):
        text = some(r.choice([0, 1, 5, 30, 400]))
        tree = build_tree(text, count)
        for _ in range(4):
            a = r.randint(0, len(text))
            text = edit_tree(tree, text, a, min(len(text), a + r.choice([0, 0, 1, 5, 100])), some(r.choice([0, 1, 9, 80])), count)
            assert tree.total == len(encode(text)) and tree.chars[1] == len(text)


def test_token_counts_of_tables(spark):
    encode = tiktoken.Encoding("t", pat_str=PATTERN, mergeable_ranks=read_ranks(RANKS), special_tokens={}).encode_ordinary
    texts = odd_texts()
    counted = count_tokens(documents(spark, texts))
    assert {r["doc_id"]: r["n_tokens"] for r in counted.collect()} == {k: len(encode(t or "")) for k, t in enumerate(texts)}
    edits = F.when(F.length("text") > 3, F.expr("array(struct(0 AS start, 2 AS end, 'New ' AS text), struct(3 AS start, 3 AS end, '7' AS text))"))
    got = {r["doc_id"]: (r["text"], r["n_tokens"]) for r in recount_edited(counted.withColumn("edits", edits)).collect()}
    for k, t in enumerate(texts):
        new = "New " + t[2:3] + "7" + t[3:] if t and len(t) > 3 else t
        assert got[k] == (new, len(encode(new or "")))
    assert count_tokens(counted.where("false")).collect() == []


def test_samples_hold_whole_texts_only(spark):
    rows = documents(spark, ["ab", "a" * 50, None, "b" * 30, "b" * 20, "b" * 20], langs=["x", "x", "x", "y", "y", "y"])
    assert sorted(r["doc_id"] for r in whole_texts(rows, "lang", "text", 10).collect()) == [0, 2, 4, 5]
    assert whole_texts(rows.where("false"), "lang", "text", 10).collect() == []
    # A language with long texts only is learned too.
    long = documents(spark, ["the cat sat on the mat and the dog " * 90, "der hund und die katze sind nicht hier"], langs=["en", "de"])
    assert [r["lang_pred"] for r in identify_languages(long, learn_languages(long)).orderBy("doc_id").collect()] == ["en", "de"]
