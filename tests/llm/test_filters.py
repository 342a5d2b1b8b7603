"""URL filter, line de-duplication, mixing and benchmark decontamination on small tables."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from dockflow.llm.decontamination import drop_contaminated, find_leaks
from dockflow.llm.line_dedup import drop_boilerplate_lines
from dockflow.llm.mixing import mix_sources
from dockflow.llm.url_filter import SiteRule, judge_urls
from tests.llm.rows import documents, odd_texts, prose

RULES = [SiteRule("allow", "com", "/"), SiteRule("block", "shop.com", "/en/"), SiteRule("allow", "www.shop.com", "/en/")]


def test_fixed_rules_and_url_parts(spark):
    cases = {
        "http://WWW.Shop.com/en/a?x=/b": ("www.shop.com", "/en/a", "www.shop.com/en/", "allow"),
        "x://m.shop.com/en/#a": ("m.shop.com", "/en/", "shop.com/en/", "block"),
        "https://shop.com/EN/": ("shop.com", "/EN/", "com/", "allow"),
        "https://shop.com": ("shop.com", "", None, None),
        "https://notcom/en/": ("notcom", "/en/", None, None),
        "https://É.com?q#/": ("É.com", "", None, None),
        "a://b://c/d": ("b:", "//c/d", None, None),
        "no scheme": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(u, "own") for u in cases], "url string, verdict string")
    got = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"] if r["rule"] else None)
           for r in judge_urls(pages, RULES).collect()}
    assert got == cases
    assert judge_urls(pages.where("false"), RULES).collect() == []
    assert {r["verdict"] for r in judge_urls(pages, []).collect()} == {"allow"}


def test_learned_rules_judge_other_hosts(spark):
    urls = [f"http://h{k}.com/{'casino/win' if k % 3 == 0 else 'news'}/{k}" for k in range(300)]
    rules = [SiteRule("allow", "com", "/"), *(SiteRule("block", "com", p) for p in ("/casino/",))]
    more = ["http://x.org/casino/win/1", "http://x.org/news/2", "http://x.org/casino/win/" + "/".join(f"p{k}" for k in range(3000))]
    pages = spark.createDataFrame([(u,) for u in urls + more], "url string")
    got = {r["url"]: r["verdict"] for r in judge_urls(pages, rules).collect()}
    assert [got[u] for u in more] == ["block", "allow", "block"]


def test_boilerplate_lines_go_by_site(spark):
    pages = [("a", f"Menu\n\nown text {k}\n Menu ") for k in range(10)] + [("b", f"Menu\nother {k}" if k == 0 else f"other {k}") for k in range(10)]
    pages += [(None, f"Foot\nmine {k}") for k in range(6)] + [("a", None), ("a", ""), ("a", "Menu")]
    docs = documents(spark, [t for _, t in pages], [s for s, _ in pages])
    got = {r["doc_id"]: (r["text"], r["lines_dropped"]) for r in drop_boilerplate_lines(docs, ratio=0.5).collect()}
    for k, (site, text) in enumerate(pages):
        lines = (text or "").split("\n")
        gone = {"a": "Menu", None: "Foot"}.get(site)
        kept = [x for x in lines if x.strip() != gone]
        assert got[k] == ((None, 0) if text is None else ("\n".join(kept), len(lines) - len(kept)))
    assert drop_boilerplate_lines(docs.where("false")).collect() == []


def test_templates_of_small_and_template_heavy_sites_go(spark):
    template = [prose(k, 8, 5000) for k in range(30)]
    own = [[prose(1000 + 3 * k + j, 12, 5000) for j in range(3)] for k in range(100)]
    small = [[prose(2000 + k, 12, 5000)] for k in range(4)]
    texts = ["\n".join([*template, *lines]) for lines in own] + ["\n".join(["Home | News", *lines]) for lines in small]
    docs = documents(spark, texts, ["a"] * 100 + ["b"] * 4)
    got = {r["doc_id"]: r["text"] for r in drop_boilerplate_lines(docs).collect()}
    assert got == {k: "\n".join(lines) for k, lines in enumerate(own + small)}


def test_copies_of_a_page_are_no_boilerplate(spark):
    docs = documents(spark, ["same\npage"] * 30 + [f"own {k}" for k in range(30)])
    assert all(r["lines_dropped"] == 0 for r in drop_boilerplate_lines(docs).collect())


def test_near_copies_of_a_page_are_no_boilerplate(spark):
    page = [prose(500 + k, 12, 5000) for k in range(30)]
    copies = [[f"changed {k} {prose(k, 9, 5000)}" if j == k % 30 else x for j, x in enumerate(page)] for k in range(40)]
    others = [[prose(1000 + 9 * k + j, 12, 5000) for j in range(6)] for k in range(80)]
    texts = ["\n".join([*lines, "Imprint and contact of this site"]) for lines in copies + others]
    got = {r["doc_id"]: r["text"] for r in drop_boilerplate_lines(documents(spark, texts)).collect()}
    assert got == {k: "\n".join(lines) for k, lines in enumerate(copies + others)}


def expected_targets(sizes, weights=(5, 2, 1), repeat=3):
    """Share by weight, cap, and share the excess again until nothing is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    target, free, left = {}, set(names), sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > repeat * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in free}
        target |= {s: repeat * sizes[s] for s in full}
        left -= sum(repeat * sizes[s] for s in full)
        free -= full
    return target


@pytest.mark.parametrize("block", [16, 1024])
def test_mix_meets_targets(spark, block):
    texts = odd_texts() + [prose(k, 20 + 37 * k) for k in range(60)]
    sources = [["b", "a", None, "é", "tiny", "a"][k % 6] if k % 5 else "a" for k in range(len(texts))]
    sources[3] = "one word"
    docs = documents(spark, texts, sources)
    rows = mix_sources(docs, block=block).collect()
    words = {k: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for k, t in enumerate(texts)}
    assert {r["doc_id"]: r["size"] for r in rows} == words and len(rows) == len(texts)
    sizes, taken = Counter(), Counter()
    for r in rows:
        sizes[sources[r["doc_id"]]] += r["size"]
        taken[sources[r["doc_id"]]] += r["taken"]
        assert 0 <= r["taken"] <= 3 * r["size"]
    target = expected_targets(sizes)
    for r in rows:
        source = sources[r["doc_id"]]
        assert r["source_size"] == sizes[source] and r["target"] == pytest.approx(target[source])
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in sizes)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mix_sources(docs.repartition(5), block=block).collect()))
    assert mix_sources(docs.where("false")).collect() == []


def test_leaks_are_found_and_clean_documents_left(spark):
    items = [prose(100 + k, 25 + k, 5000) for k in range(20)] + [None, "", "three short words"]
    changed = items[4].split()
    changed[-1] = "other"
    texts = [prose(k, 300, 5000) for k in range(20)]
    texts += [f"{texts[k]} {items[k]} {texts[k + 1]}" for k in range(4)]
    texts += [f"before {' '.join(changed)} after", items[5].upper().replace(" ", ",\n"), " ".join(items[6].split()[:12]),
              "has Three short words.", "three short", None, "", f"{items[7]} x {items[8]} {items[7]}"]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    docs = documents(spark, texts)
    found = defaultdict(set)
    for r in find_leaks(docs, bench).collect():
        found[r["doc_id"]].add(r["item_id"])
        assert 0.8 <= r["similarity"] <= 1
    want = {20: {0}, 21: {1}, 22: {2}, 23: {3}, 24: {4}, 25: {5}, 27: {22}, 31: {7, 8}}
    assert found == want
    kept = drop_contaminated(docs, bench)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(range(len(texts))) - set(want)
    assert find_leaks(docs, bench.where("false")).collect() == [] == find_leaks(docs.where("false"), bench).collect()


def test_leaks_match_a_comparison_of_all_windows(spark):
    # Made-up prose: each document holds two items, with some words changed.
    r = random.Random(5)
    def words(n):
        return [r.choice("abcdefghijklmnop") * r.randrange(1, 6) for _ in range(n)]
    items = [words(r.choice([12, 30, 31, 60])) for _ in range(24)]
    texts = []
    for k in range(60):
        parts = [words(r.randrange(20))]
        for item in (items[k % 24], items[(7 * k + 3) % 24]):
            parts += [[w if r.random() > 0.02 else "new" for w in item], words(r.randrange(20))]
        texts.append([w for p in parts for w in p])
    shingles = [Counter(zip(*[item[k:] for k in range(5)])) for item in items]
    expected = set()
    for d, t in enumerate(texts):
        runs = list(zip(*[t[k:] for k in range(5)]))
        for i, item in enumerate(items):
            wide = len(item) - 4
            shared = max((sum((Counter(runs[k:k + wide]) & shingles[i]).values()) for k in range(len(runs) - wide + 1)), default=0)
            if shared / (2 * wide - shared) >= 0.8:
                expected.add((d, i))
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    got = {(x["doc_id"], x["item_id"]) for x in find_leaks(documents(spark, [" ".join(t) for t in texts]), bench).collect()}
    assert len(expected) > 60
    assert got <= expected and len(got) >= 0.98 * len(expected)
