"""Line de-duplication by site: lines on a large share of a site's pages are boilerplate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.components import component_roots
from dockflow.llm.storage import stored
from dockflow.session import BROADCAST_MAX_ROWS, broadcast_if_small

# Four words in a row, at every word but the last three.
SHINGLE = r"(?<!\S)(?=(\S++\s++\S++\s++\S++\s++\S++))"
SKETCH = 64     # least shingle hashes that stand for a page
MEETINGS = 16   # of these, the ones under which pages are compared
ALIKE = 0.75    # share of their text that near copies have in common


def _line_keys(text: Column) -> Column:
    """A hash for each line, without the spaces around it; null for blank lines."""
    return F.transform(F.split(text, "\n"), lambda x: F.when(F.trim(x) != "", F.xxhash64(F.trim(x))))


def _page_key(site: str, text: str) -> Column:
    return F.xxhash64(site, text)


def near_copies(pages: DataFrame, site: str = "source", text: str = "text") -> DataFrame:
    """``(node, root)``: pages that are near copies of a page of their site, and the page that stands for all.

    Pages are named by a hash of site and text. Each is compared, by the least hashes of its
    four-word shingles, with the first page under each of a few of them, so the work grows with
    the number of pages however large a group is. Links connect groups. Pages of fewer than four
    words have no near copies.
    """
    shingles = F.regexp_extract_all(F.lower(text), F.lit(SHINGLE), F.lit(1))
    hashes = F.array_distinct(F.transform(shingles, lambda x: F.xxhash64(site, x)))
    sketches = stored(pages.select(_page_key(site, text).alias("page"), F.slice(F.sort_array(hashes), 1, SKETCH).alias("sketch"))
                      .where(F.size("sketch") > 0).distinct(), "sketches")
    met = sketches.select("page", F.explode(F.slice("sketch", 1, MEETINGS)).alias("key"))
    first = met.groupBy("key").agg(F.min("page").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    pairs = met.join(first, "key").where("page != first").select("page", "first").distinct()
    others = sketches.select(F.col("page").alias("first"), F.col("sketch").alias("other"))
    shared = F.size(F.array_intersect("sketch", "other"))
    links = (pairs.join(sketches, "page").join(others, "first")
             .where(shared >= ALIKE * F.greatest(F.size("sketch"), F.size("other"))))
    return component_roots(links.select(F.col("page").alias("a"), F.col("first").alias("b")))


def least_share(pages: Column, total: Column) -> Column:
    """What share of a site's pages a line has at least, at 95 % confidence (Wilson's lower bound)."""
    z2, p = 1.96 ** 2, pages / total
    return (p + z2 / (2 * total) - F.sqrt(z2 * (p * (1 - p) / total + z2 / (4 * total * total)))) / (1 + z2 / total)


def boilerplate_lines(pages: DataFrame, site: str = "source", text: str = "text", ratio: float = 0.05) -> DataFrame:
    """``(site, line)``: hashes of the lines that make up a site's template.

    A line on over half of a site's pages, and on two at least, is boilerplate. Others must be on
    more than ``ratio`` of the pages with confidence, so a small site needs a larger share. For
    these, near copies of a page count as one: copying a page does not make its lines a template.
    Equal pages always count once.
    """
    given = pages.where(F.col(text).isNotNull()).select(F.col(site).alias("site"), F.col(text).alias("text"))
    lines = F.array_distinct(F.filter(_line_keys(F.col("text")), lambda x: x.isNotNull()))
    held = stored(given.select("site", _page_key("site", "text").alias("node"), lines.alias("lines"))
                  .dropDuplicates(["node"]), "page-lines")
    totals = broadcast_if_small(held.groupBy(F.col("site").alias("total_site")).agg(F.count(F.lit(1)).alias("total")))
    same_site = F.col("site").eqNullSafe(F.col("total_site"))
    by_line = held.select("site", "node", F.explode("lines").alias("line"))
    counts = by_line.groupBy("site", "line").agg(F.count(F.lit(1)).alias("pages")).where("pages > 1").join(totals, same_site)
    common = stored(counts.where((F.col("pages") * 2 > F.col("total")) | (least_share(F.col("pages"), F.col("total")) > ratio))
                    .withColumn("most", F.col("pages") * 2 > F.col("total")).drop("total_site"), "common-lines")
    sure, disputed = (common.where(c).select("site", "line") for c in ("most", "NOT most"))
    if disputed.isEmpty():
        return sure
    asked = broadcast_if_small(disputed.select(F.col("site").alias("asked_site"), F.col("line").alias("asked")))
    on = stored(by_line.join(asked, (F.col("line") == F.col("asked")) & F.col("site").eqNullSafe(F.col("asked_site")))
                .select("site", "node", "line"), "disputed-lines")
    holders = broadcast_if_small(on.select("node").distinct())
    suspects = given.withColumn("node", _page_key("site", "text")).join(holders, "node", "left_semi")
    copies = stored(near_copies(suspects, "site", "text"), "near-copies")
    sites = on.select("site", "node").distinct().join(copies, "node").groupBy(F.col("site").alias("copy_site")).agg(
        F.count(F.lit(1)).alias("copies"))
    fewer = totals.join(broadcast_if_small(sites), F.col("total_site").eqNullSafe(F.col("copy_site")), "left")
    distinct_pages = F.count_distinct(F.coalesce("root", "node"))
    recounted = (on.join(broadcast_if_small(copies), "node", "left").groupBy("site", "line").agg(distinct_pages.alias("pages"))
                 .join(fewer, same_site).withColumn("total", F.col("total") - F.coalesce("copies", F.lit(0))))
    return sure.union(recounted.where((F.col("pages") > 1) & (least_share(F.col("pages"), F.col("total")) > ratio))
                      .select("site", "line"))


def drop_boilerplate_lines(pages: DataFrame, site: str = "source", text: str = "text", ratio: float = 0.05) -> DataFrame:
    """``pages`` with its boilerplate lines taken out of the text, and ``lines_dropped`` (long).

    Every other column and every row stays; ``lines_dropped`` replaces a column of that name. Blank
    lines stay. A page of nothing but boilerplate keeps no line. A null text stays null with none
    dropped; rows without a site form one site. An empty table gives an empty result.
    """
    found = stored(boilerplate_lines(pages, site, text, ratio), "boilerplate")
    by_site = found.groupBy(F.col("site").alias("__site")).agg(F.collect_list("line").alias("__drop"))
    # Few sites and lines are sent to every task; otherwise the join shuffles by site, and
    # adaptive execution splits a site with very many pages.
    if found.count() <= BROADCAST_MAX_ROWS:
        by_site = F.broadcast(by_site)
    else:
        by_site = stored(by_site, "boilerplate-by-site")
    lines, drop = F.split(F.col(text), "\n"), F.col("__drop")
    kept = F.filter(lines, lambda x: (F.trim(x) == "") | ~F.array_contains(drop, F.xxhash64(F.trim(x))))
    joined = pages.join(by_site, F.col(site).eqNullSafe(F.col("__site")), "left").withColumn("__kept", F.when(drop.isNotNull(), kept))
    dropped = F.coalesce(F.size(lines) - F.size("__kept"), F.lit(0)).cast("long")
    cut = F.when(F.col("__kept").isNotNull(), F.array_join("__kept", "\n")).otherwise(F.col(text))
    return joined.withColumns({"lines_dropped": dropped, text: cut}).drop("__site", "__drop", "__kept")
