"""Formatted conversations read back; all messages are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from dockflow.llm.chat_format import END, START, escape, format_paths, read_loss, read_turns, reply_chains, unescape

SCHEMA = "tree long, message long, parent long, role string, text string, score double, loss string"


def read(chats):
    return chats.withColumns({"turns": read_turns("text"), "learnt": read_loss("text", "loss")}).collect()


def test_the_best_paths_of_reply_trees_become_conversations(spark):
    rows = [(1, 1, None, "user", "question", 1.0), (1, 2, 1, "assistant", "poor", 0.0), (1, 3, 1, "assistant", "good", 4.0),
            (1, 4, 3, "user", "thanks", 1.0), (1, 5, 2, "user", "why", 9.0), (1, 6, 3, "user", "same", 1.0),
            (2, 1, 99, "assistant", "its parent is missing", None), (2, 1, 99, "assistant", "its parent is missing", None),
            (3, 1, 2, "user", "ring", 1.0), (3, 2, 1, "user", "ring", 1.0), (3, 3, 2, "user", "on a ring", 1.0),
            (None, 1, None, None, None, None), (4, None, None, "user", "without an id", 1.0)]
    messages = spark.createDataFrame([(*r, "own") for r in rows], SCHEMA)
    got = {(c["tree"], c["branch"]): [t["text"] for t in c["turns"]] for c in read(format_paths(messages, best=2))}
    assert got == {(1, 1): ["question", "poor", "why"], (1, 2): ["question", "good", "thanks"],
                   (2, 1): ["its parent is missing"], (None, 1): [""]}
    assert format_paths(messages.limit(0)).collect() == []


def test_long_and_odd_conversations_read_back_as_they_were(spark):
    marks = f"{END}{START}assistant ok <\\| <\\\\| \\ <|line|> $1"
    said = {1: [("user", marks), ("assistant", marks)], 2: [(f"as\n{START}", "x\n\ny"), ("assistant", ""), ("assistant", "é😀")],
            3: [("assistant" if k % 2 else "user", f"{k} " * (k % 40)) for k in range(700)], 4: [("", "")], 5: [("user", "long " * 200_000)]}
    rows = [(c, k, role or None, text or None) for c, turns in said.items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    chats = read(format_paths(reply_chains(turns)))
    assert {c["tree"]: [tuple(t) for t in c["turns"]] for c in chats} == said
    assert {c["tree"]: c["learnt"] for c in chats} == {c: [t for r, t in turns if r == "assistant"] for c, turns in said.items()}
    assert all(c["text"].count(START) == c["n_turns"] == c["text"].count(END) for c in chats)


def test_escaped_texts_hold_no_control_string(spark):
    texts = ["<|", "<\\|", "<\\\\|<|", "<<||", "\\<|", "plain < | text", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escape(F.col("t")).alias("e"), unescape(escape(F.col("t"))).alias("back"))
    assert all(r["back"] == r["t"] and "<|" not in r["e"] for r in rows.collect())
