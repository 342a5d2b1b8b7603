"""De-duplication operators against brute force over small tables."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from dockflow.llm import simhash, substring_dedup
from dockflow.llm.components import component_roots
from dockflow.llm.exact_dedup import chunk_name, chunks, exact_duplicates
from dockflow.llm.simhash import Part, allocate, fingerprint, near_links, simhash_groups
from dockflow.llm.substring_dedup import WINDOW, remove_repeated_passages
from dockflow.llm.suffix_array import common_prefixes, suffix_array
from tests.llm.rows import documents, odd_texts, prose


def by_id(df):
    rows = df.collect()
    assert len({r["doc_id"] for r in rows}) == len(rows)
    return {r["doc_id"]: tuple(r)[1:] for r in rows}


def expected_copies(texts):
    groups = defaultdict(list)
    for k, t in enumerate(texts):
        groups[(t or "").encode().lower()].append(k)
    return {k: (max(v), len(v), k == max(v), hashlib.sha256(t).hexdigest()) for t, v in groups.items() for k in v}


def test_exact_duplicates_match_grouping_by_text(spark):
    texts = odd_texts() + [prose(k % 7, 3000) for k in range(30)]
    assert by_id(exact_duplicates(documents(spark, texts))) == expected_copies(texts)


def test_rows_of_a_very_common_text_are_split_over_tasks(spark):
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    texts = ["the same text"] * 6000 + [prose(k, 5) for k in range(2000)]
    try:
        for name, value in small.items():
            spark.conf.set(name, value)
        found = exact_duplicates(documents(spark, texts))
        assert by_id(found) == expected_copies(texts)
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for name in small:
            spark.conf.unset(name)


def test_clashing_chunk_names_are_replaced(spark):
    # One-byte names clash at once; the second attempt uses real ones.
    def weak(chunk, attempt):
        return chunk_name(chunk, 0)[:1] if attempt == 0 else chunk_name(chunk, attempt)

    texts = [prose(k, 40) for k in range(400)]
    assert by_id(exact_duplicates(documents(spark, texts), name=weak)) == expected_copies(texts)


def test_chunks_join_to_the_text_and_follow_content():
    text = prose(5, 20_000).encode()
    cut = chunks(text)
    assert b"".join(cut) == text and len(cut) > 5
    assert len(set(cut) & set(chunks(b"something new in front " + text))) >= len(cut) - 2
    assert b"".join(chunks(b"x" * 100_000)) == b"x" * 100_000


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[k:k + 4]) for k in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(n, linked):
    label = list(range(n))
    while True:
        new = [min([label[k], *(label[j] for j in linked[k])]) for k in range(n)]
        if new == label:
            return label
        label = new


def test_simhash_groups_match_all_pairs(spark):
    texts = odd_texts()[:8] + [prose(k // 5, 60) + f" x{k % 5}" * (k % 3) for k in range(120)]
    prints = [plain_fingerprint(t) for t in texts]
    linked = [[j for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4] for p in prints]
    label = components(len(texts), linked)
    want = {k: (f"{prints[k]:016x}", label[k]) for k in range(len(texts))}
    assert len(set(label)) < len(texts)
    assert by_id(simhash_groups(documents(spark, texts))) == want


@pytest.mark.parametrize("tile", [8, 1 << 14])
def test_near_links_connect_crowded_fingerprints(spark, monkeypatch, tile):
    monkeypatch.setattr(simhash, "TILE", tile)
    r = np.random.default_rng(4)
    centres = r.integers(0, 1 << 63, 12, np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << r.integers(0, 64, (600, 3)).astype(np.uint64), axis=1)
    prints = sorted({int(x) for x in np.concatenate([centres, centres[r.integers(0, 12, 600)] ^ flips])})
    table = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)),) for p in prints], "fp long")
    links = near_links(table, 4).collect()
    place = {int(np.uint64(p).astype(np.int64)): k for k, p in enumerate(prints)}
    found = [[] for _ in prints]
    for a, b in links:
        assert (prints[place[a]] ^ prints[place[b]]).bit_count() <= 4
        found[place[a]].append(place[b])
        found[place[b]].append(place[a])
    linked = [[j for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4] for p in prints]
    assert components(len(prints), found) == components(len(prints), linked)


def test_thresholds_keep_the_pigeonhole_guarantee():
    counts = np.full((64, 64), 250.0)
    np.fill_diagonal(counts, 500.0)
    for n, distance in ((1000, 4), (1000, 0), (10**9, 4), (1000, 7)):
        parts = allocate(counts * n / 1000, n, distance)
        assert all(isinstance(p, Part) for p in parts)
        assert sum(p.threshold + 1 for p in parts) == distance + 1
        bits = [b for p in parts for b in p.bits]
        assert len(bits) == len(set(bits))


def test_fingerprint_of_short_texts():
    assert fingerprint(None, 4) == fingerprint(b" \n", 4) == 0
    assert fingerprint(b"One  two\n", 4) == xxhash.xxh64_intdigest(b"one two", 42)


def test_components_of_chains_and_stars(spark):
    chain = [(k, k + 1) for k in range(40)]
    star = [(100, k) for k in range(101, 160)]
    roots = dict(map(tuple, component_roots(spark.createDataFrame(chain + star + [(7, 7)], "a long, b long")).collect()))
    assert roots == {k: 0 for k in range(1, 41)} | {k: 100 for k in range(101, 160)}


def test_suffix_array_and_common_prefixes():
    r = np.random.default_rng(2)
    for _ in range(500):
        text = r.integers(0, r.integers(1, 6), r.integers(1, 40))
        order = suffix_array(text)
        want = sorted(range(len(text)), key=lambda k: text[k:].tolist())
        assert order.tolist() == want
        common = common_prefixes(text, order)
        for a, b in zip(want, want[1:]):
            same = text[a:a + len(text) - max(a, b)] == text[b:b + len(text) - max(a, b)]
            assert common[b] == (len(same) if same.all() else same.argmin())


def expected_cuts(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k:k + WINDOW] for d in data for k in range(len(d) - WINDOW + 1))
    out = {}
    for i, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for k in range(len(d) - WINDOW + 1):
            if seen[d[k:k + WINDOW]] > 1:
                gone[k:k + WINDOW] = True
        kept = bytes(np.frombuffer(d, np.uint8)[~gone])
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        out[i] = (len(d), int(gone.sum()), spans, kept, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("crowd", [0, 2048])
def test_repeated_passages_match_counting_every_window(spark, monkeypatch, crowd):
    monkeypatch.setattr(substring_dedup, "CROWD", crowd)
    passage = prose(11, 90)
    texts = odd_texts()[:8] + ["b" * 700, prose(20, 900), prose(20, 900)[37:3000]]
    texts += [prose(30 + k, 60) + passage[k:k + 180 + 7 * k] + prose(60 + k, 30) for k in range(12)]
    want = expected_cuts(texts)
    assert any(w[1] for w in want.values())
    got = {k: (*v[:3], bytes(v[3]), v[4]) for k, v in by_id(remove_repeated_passages(documents(spark, texts))).items()}
    assert got == want


def test_empty_tables(spark):
    none = documents(spark, ["x"]).where("false")
    for operator in (exact_duplicates, simhash_groups, remove_repeated_passages):
        assert operator(none).collect() == []
