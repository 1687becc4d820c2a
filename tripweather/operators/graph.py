"""Zone graph analyses: flow rank (PageRank) and hop distance by BFS.

The graph is the directed zone-to-zone trip graph.  Both algorithms are
iterative DataFrame plans: every round is a join of the current state with
the edge table and an aggregate, and lineage is cut with a reliable
checkpoint to the shared checkpoint folder every few rounds, so a lost
executor recomputes at most those rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def zone_edges(trips: DataFrame) -> DataFrame:
    """Weighted directed edges (src, dst, w): trips from zone src to zone dst."""
    return (trips.groupBy(F.col("pickup_zone").alias("src"), F.col("dropoff_zone").alias("dst"))
            .agg(F.count(F.lit(1)).alias("w")))


def flow_rank(trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-12,
              max_rounds: int = 400, checkpoint_every: int = 5,
              max_broadcast_zones: int = 1_000_000) -> DataFrame:
    """PageRank over the zone graph with dangling mass spread evenly.

    rank(v) = (1 - d)/N + d * (sum_u rank(u) w(u,v)/W(u) + dangling/N),
    iterated until the L1 change over ``checkpoint_every`` rounds is below
    ``tolerance``; ranks that still change after ``max_rounds`` are an error.
    Returns (zone, rank, out_trips).

    The dangling mass travels through a virtual zone -1: every zone
    without trips out links to it with weight 1, it links to every zone
    with weight 1/N, and it passes its mass on undamped.  The fixed point
    is the one above, and each round is then a plain join of the rank
    vector with the links and one aggregate: no global window, and no
    step that needs all zones in one task.
    """
    edges = zone_edges(trips)
    out_w = edges.groupBy(F.col("src").alias("zone")).agg(F.sum("w").alias("out_trips"))
    nodes = (edges.select(F.col("src").alias("zone"))
             .union(edges.select(F.col("dst").alias("zone"))).distinct()
             .join(out_w, "zone", "left")
             .select("zone", F.coalesce("out_trips", F.lit(0)).cast("long").alias("out_trips"))
             .checkpoint())
    n = nodes.count()
    if n == 0:
        return nodes.select("zone", F.lit(None).cast("double").alias("rank"), "out_trips")
    virtual = F.lit(-1)
    one_row = nodes.sparkSession.range(1)
    links = (edges.join(out_w.withColumnRenamed("zone", "src"), "src")
             .select("src", "dst", (F.col("w") / F.col("out_trips")).alias("p"))
             .unionByName(nodes.where(F.col("out_trips") == 0)
                          .select(F.col("zone").alias("src"), virtual.alias("dst"),
                                  F.lit(1.0).alias("p")))
             .unionByName(nodes.select(virtual.alias("src"), F.col("zone").alias("dst"),
                                       F.lit(1.0 / n).alias("p")))
             # Keeps the virtual zone in every round, even with nothing dangling.
             .unionByName(one_row.select(virtual.alias("src"), virtual.alias("dst"),
                                         F.lit(0.0).alias("p")))
             .checkpoint())
    # The rank vector has one row per zone; it is broadcast into the link
    # scan only below this checked size, and shuffled beyond it.
    small = n + 1 <= max_broadcast_zones
    base = (1.0 - damping) / n
    dangling0 = nodes.where(F.col("out_trips") == 0).count() / n
    ranks = (nodes.select("zone", F.lit(1.0 / n).alias("rank"))
             .unionByName(one_row.select(virtual.alias("zone"),
                                         F.lit(dangling0).alias("rank")))
             .checkpoint())
    previous = ranks
    for i in range(1, max_rounds + 1):
        r = F.broadcast(ranks) if small else ranks
        inflow = (links.join(r, links.src == r.zone)
                  .groupBy(F.col("dst").alias("zone"))
                  .agg(F.sum(F.col("rank") * F.col("p")).alias("inflow")))
        ranks = inflow.select(
            "zone",
            F.when(F.col("zone") == -1, F.col("inflow"))
            .otherwise(F.lit(base) + F.lit(damping) * F.col("inflow")).alias("rank"))
        if i % checkpoint_every == 0 or i == max_rounds:
            ranks = ranks.checkpoint()
            change = (ranks.join(previous.withColumnRenamed("rank", "old"), "zone")
                      .where(F.col("zone") != -1)
                      .agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0])
            previous = ranks
            if change is not None and change < tolerance:
                break
    else:
        raise RuntimeError(f"zone ranks still change after {max_rounds} rounds")
    return ranks.join(nodes, "zone").select("zone", "rank", "out_trips")


def hops_from(trips: DataFrame, source: int, checkpoint_every: int = 5) -> DataFrame:
    """Fewest trip legs from ``source`` to every reachable zone (BFS)."""
    edges = (trips.select(F.col("pickup_zone").alias("src"), F.col("dropoff_zone").alias("dst"))
             .distinct().checkpoint())
    # The source is reachable from itself when it appears in the graph at all.
    visited = (edges.select(F.col("src").alias("zone"))
               .union(edges.select(F.col("dst").alias("zone")))
               .where(F.col("zone") == source).distinct()
               .select("zone", F.lit(0).alias("hops")))
    if visited.count() == 0:
        return visited
    frontier = visited.select("zone")
    level = 0
    while True:
        level += 1
        reached = (frontier.join(edges, frontier.zone == edges.src)
                   .select(F.col("dst").alias("zone")).distinct()
                   .join(visited, "zone", "left_anti"))
        reached = reached.checkpoint() if level % checkpoint_every == 0 else reached.cache()
        if reached.isEmpty():
            break
        visited = visited.unionByName(reached.select("zone", F.lit(level).alias("hops")))
        if level % checkpoint_every == 0:
            visited = visited.checkpoint()
        frontier = reached
    return visited
