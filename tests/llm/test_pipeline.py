"""Stages of the corpus pipeline on small tables."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import documents, odd_texts, prose


def test_readable_documents_stay_without_language_labels(spark):
    texts = [*odd_texts(), "12 ?!", "Ж"]
    kept = corpus_pipeline.keep_readable(spark, documents(spark, texts), "")
    assert {r["doc_id"] for r in kept.collect()} == {k for k, t in enumerate(texts) if any(c.isalpha() for c in t or "")}


def test_one_row_of_each_group_stays_with_repeated_rows_and_null_ids(spark):
    texts = [prose(k, 80, 5000) for k in range(4)]
    one = documents(spark, texts).orderBy("doc_id")
    unnamed = one.where("doc_id >= 2").selectExpr("CAST(null AS long) AS doc_id", *one.columns[1:])
    docs = one.where("doc_id < 3").union(one.where("doc_id < 2")).union(unnamed).union(unnamed)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r["text"], r["doc_id"]) for r in kept.collect()) == sorted(zip(texts, [0, 1, 2, None]))


def test_mix_reads_whole_texts_in_slots_with_repeated_rows_and_null_ids(spark):
    texts = [f" {prose(k, 30 + 40 * k)}\n" for k in range(12)]
    docs = documents(spark, texts, ["a" if k in (5, 7) else "b" for k in range(12)])
    docs = docs.selectExpr("nullif(doc_id, 5) AS doc_id", *docs.columns[1:]).union(docs.where("doc_id = 7"))
    rows = corpus_pipeline.mix(spark, docs, "").collect()
    assert sum(r["words"] for r in rows) == sum(len(r["text"].split()) for r in docs.collect())
    # The small source has the largest weight, so each of its rows is read twice at least.
    begun = [r["doc_id"] for r in rows if r["first_word"] == 0]
    assert begun.count(None) >= 2 and begun.count(7) >= 4
    slots = {}
    for r in rows:
        whole = texts[5 if r["doc_id"] is None else r["doc_id"]]
        assert r["text"] in whole and r["n_chars"] == len(r["text"])
        assert r["text"].split() == whole.split()[r["first_word"]:r["first_word"] + r["words"]]
        slots.setdefault(r["slot"], []).append((r["at_word"], r["words"], r["source"]))
    for pieces in slots.values():
        pieces.sort()
        assert [at for at, _, _ in pieces] == [sum(n for _, n, _ in pieces[:k]) for k in range(len(pieces))]
        assert len({s for _, _, s in pieces}) == 1


def test_every_stage_keeps_the_columns_of_the_table(spark, tmp_path):
    texts = [f"Menu of this site\n{prose(k, 60, 5000)}" for k in range(30)] + ["12", None]
    names = ["score", "lang_pred", "lines_dropped", "slot", "words", "at_word", "first_word"]
    docs = documents(spark, texts, langs=["en", "de"] * 16)
    docs = docs.select("doc_id", "text", "lang", "source", "n_chars", *[F.concat(F.lit(f"{n} "), "doc_id").alias(n) for n in names])
    items = spark.createDataFrame([(1, texts[7].split("\n")[1])], "item_id long, text string")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    for given in (docs.limit(0), docs):
        now = given
        for name, stage in corpus_pipeline.STAGES:
            now = stage(spark, now, str(tmp_path))
            assert now.columns[:len(docs.columns)] == docs.columns, name
    rows = now.collect()
    assert now.columns[len(docs.columns):] == ["slot_", "at_word_", "first_word_", "words_"]
    assert {r["doc_id"] for r in rows} == set(range(30)) - {7}
    assert all(r[n] == f"{n} {r['doc_id']}" for r in rows for n in names)


def test_a_very_long_document_is_mixed_without_multiplying_it(spark):
    texts = [prose(1, 150_000), *[prose(k, 40) for k in range(2, 40)]]
    rows = corpus_pipeline.mix(spark, documents(spark, texts), "").collect()
    assert sorted(" ".join(r["text"].strip() for r in sorted((r for r in rows if r["doc_id"] == k), key=lambda r: r["first_word"]))
                  for k in range(39)) == sorted(texts[:1] + texts[1:])
    assert sum(len(r["text"]) for r in rows) == sum(map(len, texts))
