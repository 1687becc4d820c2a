"""Flow rank, hop distance and approximate summaries against exact answers."""

from __future__ import annotations

import collections
import math

import numpy as np
from pyspark.sql import functions as F

from tripweather.operators import graph, sketches
from tripweather.operators import trips as tr
from tripweather.sources.tables import read_table


def _edges(spark, folder):
    own = tr.own_month_trips(read_table(spark, folder, "trip_records"))
    return own, [(r.src, r.dst, r.w) for r in graph.zone_edges(own).collect()]


def test_flow_rank_matches_power_iteration(spark, odd):
    own, edges = _edges(spark, odd)
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    idx = {z: i for i, z in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    m = np.zeros((n, n))
    for u, v, w in edges:
        m[idx[v], idx[u]] += w
        out[idx[u]] += w
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        spread = np.where(out > 0, r / np.where(out > 0, out, 1), 0.0)
        dangling = r[out == 0].sum()
        r = 0.15 / n + 0.85 * (m @ spread + dangling / n)
    got = {row.zone: (row.rank, row.out_trips) for row in graph.flow_rank(own).collect()}
    assert len(got) == n
    assert math.isclose(sum(v for v, _ in got.values()), 1.0, rel_tol=1e-9)
    for z in nodes:
        assert math.isclose(got[z][0], r[idx[z]], rel_tol=1e-7, abs_tol=1e-12)
        assert got[z][1] == out[idx[z]]


def test_hops_match_bfs(spark, odd):
    own, edges = _edges(spark, odd)
    adj = collections.defaultdict(set)
    for u, v, _ in edges:
        adj[u].add(v)
    dist = {161: 0}
    queue = collections.deque([161])
    while queue:
        u = queue.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    got = {r.zone: r.hops for r in graph.hops_from(own, 161).collect()}
    assert got == dist


def test_approximate_summaries_within_bounds(spark, sf001):
    own = tr.own_month_trips(read_table(spark, sf001, "trip_records"))
    paid = own.where(F.col("total_amount").isNotNull())
    groups = collections.defaultdict(list)
    for r in paid.select("pickup_date", F.hour("pickup_ts").alias("h"), "total_amount").collect():
        groups[(r.pickup_date, r.h)].append(r.total_amount)
    for r in sketches.approx_median_by_hour(own).collect():
        values = sorted(groups[(r.pickup_date, r.hour)])
        n = len(values)
        assert r.paid_trips == n
        ranks = [i + 1 for i, v in enumerate(values) if v == r.median_amount]
        target = math.ceil(n / 2)
        assert any(abs(k - target) <= 0.01 * n for k in ranks)

    routes = collections.defaultdict(set)
    for r in own.select("pickup_date", "pickup_zone", "dropoff_zone").collect():
        routes[r.pickup_date].add((r.pickup_zone, r.dropoff_zone))
    for r in sketches.approx_distinct_routes(own).collect():
        true = len(routes[r.pickup_date])
        assert abs(r.routes - true) <= 0.05 * true

    counts = collections.Counter((r.pickup_zone, r.dropoff_zone)
                                 for r in own.select("pickup_zone", "dropoff_zone").collect())
    total = sum(counts.values())
    got = {(r.pickup_zone, r.dropoff_zone): r.est_trips
           for r in sketches.heavy_routes(own).collect()}
    for route, c in counts.items():
        if c > 0.005 * total:
            assert route in got
        if c < 0.0025 * total:
            assert route not in got
    for route, est in got.items():
        assert abs(est - counts[route]) <= 0.0005 * total
