"""URL filter: fixed host and path rules first, learned token rules for everything else.

URLs that a fixed rule decides are the labelled examples. FP-growth mines which combinations
of URL tokens (host labels, path segments, query parameter names) come with which verdict;
rules that are frequent and reliable enough judge the URLs that no fixed rule covers. A URL
finds its learned rules through an inverted index: each rule is listed under its rarest token.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LABEL = "verdict="


class SiteRule(NamedTuple):
    """A verdict for one host with its subdomains, below one path prefix."""

    verdict: str
    host: str
    path: str


class TokenRule(NamedTuple):
    """A learned verdict for URLs that hold all of ``tokens``."""

    verdict: str
    tokens: tuple[str, ...]
    confidence: float
    support: float


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column) -> Column:
    """Distinct tokens of a URL: host labels, path segments and query parameter names."""
    query = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1), F.lit(""))

    def tagged(parts: Column, tag: str) -> Column:
        return F.transform(F.filter(parts, lambda x: x != ""), lambda x: F.concat(F.lit(tag), x))

    return F.array_distinct(F.concat(
        tagged(F.split(url_host(url), r"\."), "host:"),
        tagged(F.split(url_path(url), "/"), "path:"),
        tagged(F.transform(F.split(query, "&"), lambda x: F.substring_index(x, "=", 1)), "query:")))


def site_rule(host: Column, path: Column, rules: list[SiteRule]) -> Column:
    """Struct (rule, verdict) of the longest fixed rule that fits, else null."""
    fits = [
        F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
               F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
        for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def _basket(tokens: Column, vocabulary: list[str], size: int) -> Column:
    """The URL's tokens that are in the vocabulary, the most telling ones first."""
    return F.slice(F.array_intersect(F.array(*map(F.lit, vocabulary)), tokens), 1, size)


def telling_tokens(labelled: DataFrame, min_support: float) -> list[str]:
    """Tokens of at least ``min_support`` of all labelled URLs, by how far their verdicts lean.

    At most (tokens a URL) / ``min_support`` tokens can be that frequent, so the list is short
    however many URLs there are.
    """
    total = labelled.groupBy("verdict").count().collect()
    urls = sum(r["count"] for r in total)
    if not urls:
        return []
    share = F.coalesce(*[F.when(F.col("verdict") == r["verdict"], F.lit(r["count"] / urls)) for r in total])
    counts = (labelled.select("verdict", F.explode("tokens").alias("token"))
              .groupBy("token", "verdict").agg(F.count(F.lit(1)).alias("n")))
    lean = (counts.withColumn("expected", share)
            .groupBy("token").agg(F.sum("n").alias("urls"), F.collect_list(F.struct("n", "expected")).alias("by"))
            .where(F.col("urls") >= min_support * urls)
            .withColumn("lean", F.aggregate("by", F.lit(0.0), lambda a, x: F.greatest(
                a, F.abs(x["n"] - x["expected"] * F.col("urls")) / F.sqrt(F.col("urls"))))))
    return [r["token"] for r in lean.orderBy(F.desc("lean"), "token").select("token").collect()]


def mine_token_rules(labelled: DataFrame, vocabulary: list[str], min_support: float, min_confidence: float,
                     basket: int) -> list[TokenRule]:
    """Token rules from labelled URLs (columns ``tokens``, ``verdict``), the most reliable first.

    ``basket`` tokens a URL are mined, so that URLs with very many tokens cannot blow up the
    number of combinations. A rule goes when one of its subsets decides as reliably.
    """
    if not vocabulary:
        return []
    items = labelled.select(F.concat(_basket(F.col("tokens"), vocabulary, basket),
                                     F.array(F.concat(F.lit(LABEL), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    found = (model.associationRules.where(F.col("consequent")[0].startswith(LABEL))
             .select(F.substring(F.col("consequent")[0], len(LABEL) + 1, 1 << 20).alias("verdict"),
                     F.array_sort("antecedent").alias("tokens"), "confidence", "support").collect())
    kept: list[TokenRule] = []
    by_size = sorted(found, key=lambda r: (len(r["tokens"]), -r["confidence"], r["tokens"]))
    reliable: dict[tuple[str, frozenset], float] = {}
    for r in by_size:
        tokens = frozenset(r["tokens"])
        smaller = [reliable.get((r["verdict"], tokens - {t}), 0.0) for t in tokens]
        best = max(smaller, default=0.0)
        if r["confidence"] > best:
            kept.append(TokenRule(r["verdict"], tuple(r["tokens"]), r["confidence"], r["support"]))
        reliable[r["verdict"], tokens] = max(best, r["confidence"])
    return sorted(kept, key=lambda r: (-r.confidence, -r.support, r.tokens, r.verdict))


def token_verdict(tokens: Column, rules: list[TokenRule], vocabulary: list[str], default: str) -> Column:
    """Verdict of the most reliable token rule whose tokens the URL all holds, else ``default``."""
    if not rules:
        return F.lit(default)
    place = {t: k for k, t in enumerate(vocabulary)}
    index: dict[str, list[int]] = defaultdict(list)
    for k, r in enumerate(rules):
        index[max(r.tokens, key=place.__getitem__)].append(k)
    listed = F.create_map(*[x for t, ks in index.items() for x in (F.lit(t), F.array(*map(F.lit, ks)))])
    needs = F.array(*[F.array(*map(F.lit, r.tokens)) for r in rules])
    verdicts = F.array(*[F.lit(r.verdict) for r in rules])
    known = F.array_intersect(F.array(*map(F.lit, index)), tokens)
    candidates = F.flatten(F.transform(known, lambda t: F.element_at(listed, t)))
    best = F.array_min(F.filter(candidates, lambda k: F.size(F.array_except(F.get(needs, k), tokens)) == 0))
    return F.coalesce(F.get(verdicts, best), F.lit(default))


def judge_urls(pages: DataFrame, rules: list[SiteRule], url: str = "url", default: str = "allow",
               min_support: float = 0.002, min_confidence: float = 0.8, basket: int = 10) -> DataFrame:
    """``pages`` with the columns ``host``, ``path``, ``rule`` and ``verdict``; they replace equal names.

    ``rule`` is the longest fixed rule that fits, else null; ``verdict`` is that rule's, else the
    learned one. A null URL or one without ``://`` has an empty host and path and no tokens, so
    it gets ``default``; so does every URL when no fixed rule labels any. Repeated rows are
    judged alike; an empty table gives an empty result.
    """
    link = F.col(f"`{url}`")
    fixed = site_rule(url_host(link), url_path(link), rules)
    labelled = (pages.select(url_tokens(link).alias("tokens"), fixed["verdict"].alias("verdict"))
                .where("verdict IS NOT NULL"))
    vocabulary = telling_tokens(labelled, min_support)
    learned = mine_token_rules(labelled, vocabulary, min_support, min_confidence, basket)
    return pages.withColumns({
        "host": url_host(link), "path": url_path(link), "rule": fixed["rule"],
        "verdict": F.coalesce(fixed["verdict"], token_verdict(url_tokens(link), learned, vocabulary, default))})
