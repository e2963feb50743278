"""Components and shortest paths on random directed graphs against plain searches."""

from __future__ import annotations

import heapq
import random

import pytest

from urbanpulse.operators.graph import _components, shortest_paths, strong_components

NODES, LINKS = "node_id long, x double, y double", "from_node long, to_node long, length double"


def _graph(seed, n=120):
    rnd = random.Random(seed)
    nodes = [(i, rnd.random() * 100, rnd.random() * 100) for i in range(n)]
    near = lambda a: min(rnd.sample(range(n), 12), key=lambda b: (nodes[a][1] - nodes[b][1]) ** 2 + (nodes[a][2] - nodes[b][2]) ** 2)
    links = [(a, near(a), float(rnd.randint(0, 9))) for a in (rnd.randrange(n) for _ in range(int(n * 1.3)))]
    chain = rnd.sample(range(n), 40)  # a long way through many cells
    links += [(a, b, 1.0) for a, b in zip(chain, chain[1:])]
    return nodes, links + [(5, 5, 1.0), (links[0][0], links[0][1], 2.0)]


def _distances(links, start):
    after, known, heap = {}, {}, [(0.0, start)]
    for a, b, d in links:
        after.setdefault(a, []).append((b, d))
    while heap:
        d, a = heapq.heappop(heap)
        if a not in known:
            known[a] = d
            for b, more in after.get(a, ()):
                heapq.heappush(heap, (d + more, b))
    return known


@pytest.mark.parametrize("cell_links", [1 << 18, 40])
def test_components_and_paths(spark, cell_links):
    nodes, links = _graph(cell_links)
    reach = {i: _distances(links, i) for i, _, _ in nodes}
    frame, roads = spark.createDataFrame(nodes + [(900, None, None), nodes[3]], NODES), spark.createDataFrame(links + [(3, 999, 1.0), (999, 3, 1.0)], LINKS)
    want = {a: min(b for b in reach[a] if a in reach[b]) for a in reach} | {900: 900}
    assert {r.node_id: r.component for r in strong_components(frame, roads, cell_links).collect()} == want

    rnd = random.Random(1)
    pairs = [(rnd.randrange(120), rnd.randrange(120)) for _ in range(80)] + [(7, 7), (None, 3), (900, 1)]
    unusable = [(pairs[0][0], pairs[0][1], -5.0), (pairs[1][0], pairs[1][1], float("nan")), (pairs[2][0], pairs[2][1], None)]
    found = shortest_paths(spark.createDataFrame(pairs, "from_node long, to_node long"), frame, spark.createDataFrame(links + unusable, LINKS), cell_links)
    assert {(r.from_node, r.to_node): r.path_length for r in found.collect()} == \
        {(a, b): reach[a][b] for a, b in pairs if a in reach and b in reach[a]}


def test_components_of_a_long_chain():
    chain = [(i, i + 1) for i in range(50_000)]
    assert _components(iter(chain)) == {i: i for i in range(50_001)}
    assert set(_components(iter([*chain, (50_000, 0)])).values()) == {0}


def test_path_speeds_of_buses(spark):
    from urbanpulse.plans.roads import path_speeds

    # Made-up sightings: listed twice at one time, standing still, and at a place without a way back.
    seen = [(1, "2024-03-05T10:00:00Z", 1), (1, "2024-03-05T10:00:00Z", 1), (1, "2024-03-05T10:00:10Z", 3), (1, "2024-03-05T10:00:20Z", 3),
            (1, "2024-03-05T10:00:30Z", 1), (2, "2024-03-05T10:00:00Z", 1), (2, "no time", 2), (None, "2024-03-05T10:00:00Z", 1)]
    nodes = spark.createDataFrame([(i, float(i), 0.0) for i in (1, 2, 3)], NODES)
    links = spark.createDataFrame([(1, 1, 2, 30.0), (2, 2, 3, 20.0), (3, 2, 3, 25.0)], "link_id long, from_node long, to_node long, length double")
    found = path_speeds(spark.createDataFrame(seen, "prefix long, timestamp string, node_id long"), nodes, links).orderBy("from_time").collect()
    assert [(r.prefix, r.from_node, r.to_node, r.seconds, r.path_length, r.speed) for r in found] == \
        [(1, 1, 3, 10.0, 55.0, 5.5), (1, 3, 3, 10.0, 0.0, 0.0), (1, 3, 1, 10.0, None, None)]
