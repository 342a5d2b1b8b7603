"""Station networks: connected components and PageRank over the trip graph.

Both are iterative DataFrame jobs: each round is a join of the edge list with the current
vertex values and an aggregation per vertex (map-side combined, so a hub station is folded
before the shuffle). The loop on the driver only decides whether to continue; every
round the vertex table is checkpointed to the shared checkpoint folder to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.operators.trips import distinct_trips
from dockflow.session import BROADCAST_MAX_ROWS


def trip_edges(trips: DataFrame) -> DataFrame:
    """Directed weighted edges: trips per (src, dst) over distinct trip ids with both ends known."""
    t = (distinct_trips(trips.select("id", "departure_id", "return_id"))
         .where(F.col("departure_id").isNotNull() & F.col("return_id").isNotNull()))
    return (t.groupBy(F.col("departure_id").alias("src"), F.col("return_id").alias("dst"))
            .agg(F.count(F.lit(1)).cast("double").alias("w")))


def trip_vertices(trips: DataFrame) -> DataFrame:
    """Every station id seen at either end of a trip, as column ``v``."""
    ends = F.explode(F.array("departure_id", "return_id"))
    return trips.select(ends.alias("v")).where(F.col("v").isNotNull()).distinct()


def connected_components(edges: DataFrame, vertices: DataFrame | None = None, max_rounds: int = 100) -> DataFrame:
    """``(station_id, component)`` with component = least vertex id of its undirected component.

    ``vertices`` (column ``v``) may add isolated vertices; by default they are the edge ends.

    Min-label propagation with pointer jumping: each round a vertex takes the least label
    among itself and its neighbours, then the label of its label. Stops when no label
    changes.
    """
    und = (edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
           .where(F.col("src") != F.col("dst")).distinct())
    if vertices is None:
        vertices = edges.select(F.col("src").alias("v")).union(edges.select(F.col("dst").alias("v"))).distinct()
    labels = vertices.select("v", F.col("v").alias("label")).checkpoint()
    for _ in range(max_rounds):
        from_nb = (und.join(labels.withColumnRenamed("v", "src"), "src")
                   .groupBy(F.col("dst").alias("v")).agg(F.min("label").alias("nb")))
        step = (labels.join(from_nb, "v", "left")
                .select("v", F.least("label", F.coalesce("nb", "label")).alias("label")))
        jump = (step.alias("a").join(step.alias("b"), F.col("a.label") == F.col("b.v"), "left")
                .select(F.col("a.v").alias("v"), F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label")))
        new = jump.checkpoint()
        changed = new.join(labels, "v").where(new["label"] != labels["label"]).limit(1).count()
        labels = new
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components still change after {max_rounds} rounds")
    return labels.select(F.col("v").alias("station_id"), F.col("label").alias("component"))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-5, max_rounds: int = 400,
             rounds_per_check: int = 10) -> DataFrame:
    """Stationary PageRank of a weighted directed graph; dangling mass is spread evenly.

    rank(v) = (1-d)/V + d * (sum_a rank(a) w(a,v)/out(a) + sum_dangling rank / V).
    Because dangling mass is spread like the teleport term, the ranks are proportional to
    the solution of x = (1-d)/V + d * P'x, where dangling vertices simply have no out
    edges; that iteration needs no global sum per round. Rounds run in groups of
    ``rounds_per_check`` (each a join and an aggregation), the group is checkpointed, and
    the loop stops when the last round changed no value by ``tol`` of itself or more, however
    many vertices share the total; it is an error if that takes over ``max_rounds``. The
    result is normalised to sum to one.
    """
    vertices = edges.select(F.col("src").alias("v")).union(edges.select(F.col("dst").alias("v"))).distinct()
    out = edges.groupBy("src").agg(F.sum("w").alias("out"))
    norm = edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p")).checkpoint()
    vertices = vertices.checkpoint()
    n = vertices.count()
    teleport = (1.0 - damping) / n

    # The vertex values are broadcast into each round's joins when the counted number of
    # vertices proves them small; otherwise both joins shuffle.
    small = n <= BROADCAST_MAX_ROWS

    def bc(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    def step(x: DataFrame) -> DataFrame:
        # x is referenced once per round, so the plan of a group of rounds stays linear.
        contrib = (norm.join(bc(x.select(F.col("v").alias("src"), "x")), "src")
                   .groupBy(F.col("dst").alias("v")).agg(F.sum(F.col("x") * F.col("p")).alias("c")))
        return (vertices.join(bc(contrib), "v", "left")
                .select("v", (F.lit(teleport) + damping * F.coalesce("c", F.lit(0.0))).alias("x")))

    x = vertices.select("v", F.lit(1.0 / n).alias("x"))
    done = 0
    while done < max_rounds:
        for _ in range(rounds_per_check - 1):
            x = step(x)
        last = step(x).join(x.select("v", F.col("x").alias("old")), "v").checkpoint()
        done += rounds_per_check
        delta = last.select(F.max(F.abs(F.col("x") - F.col("old")) / F.col("x"))).first()[0]
        x = last.select("v", "x")
        if delta is None or delta < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {delta} after {done} rounds")
    total = x.select(F.sum("x")).first()[0]
    return x.select(F.col("v").alias("station_id"), (F.col("x") / F.lit(total)).alias("rank"))
