"""The prefix trie against a plain-Python one; all conversations are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

from dockflow.llm.prefix_trie import SlotTable, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, digest string, depth int"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children, out = defaultdict(list), defaultdict(list), {}
    for c, said in conversations.items():
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        below = [out[c] for c in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        out[node] = (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below),
                     sum(b[5] for b in below) or 1, saved + sum(b[6] for b in below), sha256(ends.encode()).hexdigest())
    return set(out.values())


def test_trie_counts_shared_openings_odd_rows_included(spark):
    r = random.Random(5)
    said = {c: [(r.choice(["user", "assistant", ""]), r.choice(["", "yes", "no", "é\n" * 9])) for _ in range(r.randrange(7))]
            for c in range(300)}
    said |= {c: [("user", "hello"), ("assistant", "hi")] for c in range(300, 450)}   # one very common conversation
    said |= {900: [("user", f"turn {k}") for k in range(2000)], 901: [], -5: [("user", "hello")]}
    rows = [(c, k or None, role or None, text or None, "own", k) for c, turns in said.items() for k, (role, text) in enumerate(turns)]
    rows.append((None, 0, "user", "of nobody", "own", 0))
    r.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in said], "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), ids).collect()
    assert len(got) == len({tuple(g) for g in got}) and {tuple(g) for g in got} == expected(said)


def test_repeated_rows_are_turns_and_empty_tables_give_nothing(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a", "", 0)] * 2 + [(2, 0, "user", "a", "", 0)], SCHEMA)
    assert {tuple(g) for g in prefix_trie(turns).collect()} == expected({1: [("user", "a")] * 2, 2: [("user", "a")]})
    assert prefix_trie(turns.limit(0)).collect() == []


def test_every_key_has_its_own_slot_and_others_are_not_found():
    keys = [sha256(str(k).encode()).digest()[:16] for k in range(5000)]
    table = SlotTable(keys[:4000])
    assert sorted(table.find(keys[:4000])) == list(range(4000))
    assert set(table.find(keys[4000:])) == {-1}
    assert list(SlotTable(keys[:1]).find(keys[:2])) == [0, -1]
