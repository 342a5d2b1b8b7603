"""Mix sources to target weights with a low-discrepancy schedule of equal-word blocks.

Each source's documents are laid out in a shuffled order and cut into blocks of equal word
counts. The slots of the mix are dealt to sources by a golden-ratio sequence mapped through the
cumulative weights, so every stretch of the mix holds each source close to its share. The n-th
slot of a source reads its n-th block, starting over when the source is used up.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.llm.storage import free_names, stored
from dockflow.session import broadcast_if_small

GOLDEN = (math.sqrt(5) - 1) / 2
WORD = r"[^\x20\x09-\x0D]+"
# A word with the white space after it, the first one also with that before it.
SPACED_WORD = r"(?:\A[\x20\x09-\x0D]+)?[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"
ORDER_BUCKETS = 4096   # parts of a source's shuffled order that are numbered on their own
SLOT_CHUNK = 1 << 16   # slots that are ranked together
SHARE_BINS = 1024      # steps of the unit interval by which points find their source


def document_sizes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                   *more: Column) -> DataFrame:
    """``(doc_id, source, size, digest)`` and ``more``: size in words, none for a null text, and a hash of the text."""
    words = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"), words.alias("size"),
                       F.xxhash64(text).alias("digest"), *more)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), repeat: float = 3.0) -> DataFrame:
    """``(sid, source, source_size, target)``: the words each source gives to the mix.

    Sources in code point order, null last, take the ``weights`` in turn. They share as many
    words as there are in all; no target is above ``repeat`` times its source's size, and the
    excess is shared by weight among the others. With sources ordered by (limit / weight), the
    common level is the highest that any number of filled-up sources leaves to the rest.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    share = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("sid") % len(weights))
    sources = by_source.withColumn("sid", number).withColumn("weight", share)
    limit = F.col("source_size") * F.lit(float(repeat))
    fill = Window.orderBy(limit / F.col("weight"), "sid")
    before = F.coalesce(F.sum(limit).over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    levels = sources.withColumn("level", (F.sum("source_size").over(everything) - before) / left)
    target = F.least(limit, F.max("level").over(everything) * F.col("weight"))
    return levels.select("sid", "source", "source_size", target.alias("target"))


def slot_counts(targets: DataFrame, block: int) -> DataFrame:
    """Adds ``blocks`` of the source, ``slots`` it gets, and ``last_words`` that its last slot reads."""
    want, size = F.round("target").cast("long"), F.greatest(F.col("source_size"), F.lit(1))
    rest = want % size
    tail = F.ceil(rest / block)
    blocks = F.ceil(F.col("source_size") / block)
    return targets.withColumns({
        "blocks": blocks, "slots": F.floor(want / size) * blocks + tail,
        "last_words": F.when(rest > 0, rest - (tail - 1) * block)})


def slot_schedule(sources: DataFrame) -> DataFrame:
    """``(slot, sid, turn)``: which source each slot of the mix reads, and its how-manieth turn this is.

    Golden-ratio points fall into the sources' stretches of the unit interval. Turns are counted
    inside chunks of slots and offset by the chunks before, so that no task ranks all slots of a
    large source. A source's turns beyond its number of slots are skipped and the few that the
    sequence leaves out are added at the end, so each source gets exactly its slots. No two
    turns share a slot number; skipped turns leave gaps.
    """
    spark = sources.sparkSession
    total = sources.agg(F.sum("slots")).first()[0] or 0
    upto = F.sum("slots").over(Window.orderBy("sid").rowsBetween(Window.unboundedPreceding, 0))
    stretch = sources.where("slots > 0").select("sid", "slots", (upto / total).alias("high")).withColumn(
        "low", F.col("high") - F.col("slots") / F.lit(max(total, 1)))
    stretch = stretch.withColumn("bin", F.explode(F.sequence(
        F.floor(F.greatest(F.col("low"), F.lit(0.0)) * SHARE_BINS), F.floor(F.col("high") * SHARE_BINS))))
    points = spark.range(total).select(F.col("id").alias("slot"), ((F.col("id") + 1) * F.lit(GOLDEN) % 1.0).alias("point"))
    dealt = (points.withColumn("bin", F.floor(F.col("point") * SHARE_BINS)).join(stretch, "bin")
             .where("point >= low AND point < high")
             .select("slot", "sid", "slots", F.floor(F.col("slot") / SLOT_CHUNK).alias("chunk")))
    per_chunk = dealt.groupBy("sid", "chunk").agg(F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(
        Window.partitionBy("sid").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = per_chunk.select("sid", "chunk", before.alias("before"))
    turn = F.row_number().over(Window.partitionBy("sid", "chunk").orderBy("slot")) - 1 + F.col("before")
    ranked = (dealt.join(offsets, ["sid", "chunk"]).withColumn("turn", turn)
              .where("turn < slots").select("slot", "sid", "turn"))
    counted = per_chunk.groupBy(F.col("sid").alias("seen")).agg(F.sum("n").alias("n"))
    short = (sources.join(counted, F.col("sid") == F.col("seen"), "left").fillna(0, ["n"]).where("slots > n")
             .select("sid", F.explode(F.sequence(F.col("n"), F.col("slots") - 1)).alias("turn"))
             .select((F.row_number().over(Window.orderBy("turn", "sid")) + F.lit(total - 1)).cast("long").alias("slot"), "sid", "turn"))
    return ranked.unionByName(short)


def shuffled_positions(sizes: DataFrame, seed: int = 0) -> DataFrame:
    """Adds ``start``, the words before each document in its source's shuffled order, and ``row``.

    The order is by a hash of id and text. It is summed inside hash buckets, then over the buckets,
    so a source with a large share of all documents is still numbered by many tasks.
    """
    order = F.xxhash64("doc_id", "digest", F.lit(seed))
    keyed = sizes.withColumn("order", order).withColumn("bucket", F.pmod("order", F.lit(ORDER_BUCKETS)))
    inside = Window.partitionBy("sid", "bucket").orderBy("order", "doc_id", "size")
    totals = keyed.groupBy("sid", "bucket").agg(F.sum("size").alias("n"))
    before = F.coalesce(F.sum("n").over(
        Window.partitionBy("sid").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = totals.select("sid", "bucket", before.alias("before"))
    ahead = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    numbered = keyed.withColumns({"ahead": ahead, "row": F.row_number().over(inside)})
    return (numbered.join(offsets, ["sid", "bucket"])
            .withColumn("start", F.col("ahead") + F.col("before")).drop("order", "ahead", "before"))


def read_pieces(sizes: DataFrame, sources: DataFrame, block: int) -> DataFrame:
    """Every row of ``sizes``, once for each slot of the mix that reads words of it.

    Adds ``slot``, ``at_word`` (where in the slot the piece begins), ``first_word`` (where in the
    document) and ``words``. Rows that no slot reads stay once, with a null ``slot``.
    """
    known = broadcast_if_small(sources)
    last = (F.col("turn") == F.col("slots") - 1) & F.col("last_words").isNotNull()
    reads = slot_schedule(sources).join(known, "sid").select(
        "slot", "sid", (F.col("turn") % F.col("blocks")).alias("block"), F.when(last, F.col("last_words")).otherwise(block).alias("upto"))
    named = known.select("sid", F.col("source").alias("its_source"), "source_size", "target")
    placed = shuffled_positions(sizes.join(named, F.col("source").eqNullSafe(F.col("its_source"))).drop("its_source"))
    start, end = F.col("start"), F.col("start") + F.col("size")

    def part(b: Column) -> Column:
        first = F.greatest(start, b * block)
        return F.struct(b.alias("block"), (first - b * block).alias("at_word"), (first - start).alias("first_word"),
                        (F.least(end, (b + 1) * block) - first).alias("held"))

    parts = F.transform(F.sequence(F.floor(start / block), F.floor((end - 1) / block)), part)
    pieces = (placed.withColumn("part", F.explode_outer(F.when(F.col("size") > 0, parts)))
              .select(*placed.columns, "part.*").join(reads, ["sid", "block"], "left"))
    read = F.least(F.col("held"), F.col("upto") - F.col("at_word"))
    pieces = pieces.withColumn("words", F.when(F.col("slot").isNotNull() & (read > 0), read))
    return pieces.withColumn("slot", F.when(F.col("words").isNotNull(), F.col("slot")))


def mix_texts(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), repeat: float = 3.0, block: int = 1024,
              doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mix itself: ``docs`` with a row for each piece that a slot reads, repeats included.

    The text is the piece, white space included. ``slot`` and ``at_word`` order the mix;
    ``first_word`` and ``words`` tell which words of the document the piece holds; a name that the
    table has already gets an underscore. Rows keep their other columns and need no unique id. The
    rules are those of :func:`mix_sources`.

    Pieces are placed without their texts. Each document then meets the list of its pieces once.
    """
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    sizes = stored(document_sizes(rows, doc_id, text, source, F.col("__row")), "sizes")
    sources = stored(slot_counts(source_targets(sizes, weights, repeat), block), "sources")
    places = ["slot", "at_word", "first_word", "words"]
    pieces = (read_pieces(sizes, sources, block).where("slot IS NOT NULL")
              .groupBy(F.col("__row").alias("__its_row")).agg(F.collect_list(F.struct(*places)).alias("__pieces")))

    def cut(words: Column) -> Column:
        held = lambda p: F.slice(words, (p["first_word"] + 1).cast("int"), p["words"].cast("int"))
        return F.transform("__pieces", lambda p: F.struct(*[p[c].alias(c) for c in places], F.array_join(held(p), "").alias("piece")))

    # The outer step splits a text once, however many pieces it has.
    split = F.array(F.regexp_extract_all(F.col(text), F.lit(SPACED_WORD), F.lit(0)))
    mixed = (rows.join(pieces, F.col("__row") == F.col("__its_row"))
             .select(*[c for c in docs.columns if c != text], F.explode(F.flatten(F.transform(split, cut))).alias("__piece")))
    return mixed.select(*[F.col("__piece.piece").alias(c) if c == text else c for c in docs.columns],
                        *[F.col(f"__piece.{c}").alias(free) for c, free in zip(places, free_names(docs, *places))])


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), repeat: float = 3.0, block: int = 1024,
                doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``(doc_id, size, source_size, target, taken, pieces)`` for every row of ``docs``.

    ``pieces`` lists where the mix reads the document: ``slot``, ``at_word`` in the slot,
    ``first_word`` in the document and ``words``, by slot and with repeats. ``taken`` is how many of the document's words the mix reads, repeats counted; over a source
    it adds up to its ``target``, rounded, and no document gives more than ``repeat`` times its
    size. Only the three named columns are read. Null or empty texts have size 0 and give nothing;
    rows without a source form the last source; repeated rows each keep a row. An empty table
    gives an empty result. The order depends on ids and texts alone, so reruns agree.
    """
    sizes = stored(document_sizes(docs, doc_id, text, source), "sizes")
    sources = stored(slot_counts(source_targets(sizes, weights, repeat), block), "sources")
    piece = F.when(F.col("slot").isNotNull(), F.struct("slot", "at_word", "first_word", "words"))
    return (read_pieces(sizes, sources, block).groupBy("sid", "bucket", "row", "doc_id", "size", "source_size", "target")
            .agg(F.coalesce(F.sum("words"), F.lit(0)).cast("long").alias("taken"), F.sort_array(F.collect_list(piece)).alias("pieces"))
            .select("doc_id", "size", "source_size", "target", "taken", "pieces"))
