"""Connected components and nearest neighbours against brute force on made-up inputs."""

import math
import random

from tillroll.operators.geo import EARTH_RADIUS_KM, nearest_neighbours
from tillroll.operators.graph import bipartite_components


def brute_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_link = {}
    for n, k in edges:
        find(n)
        if k in by_link:
            a, b = find(n), find(by_link[k])
            parent[max(a, b)] = min(a, b)
        else:
            by_link[k] = n
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_long_chain_and_hub(spark):
    edges = [(f"u{i:03d}", f"c{i}") for i in range(60)] + [(f"u{i + 1:03d}", f"c{i}")
                                                          for i in range(59)]
    edges += [(f"v{i:03d}", "hub") for i in range(40)] + [("w1", "solo")]
    got = {r[0]: r[1] for r in bipartite_components(
        spark.createDataFrame(edges, "n string, k string"), "n", "k").collect()}
    assert got == brute_components(edges)


def test_components_random(spark):
    random.seed(11)
    edges = [(f"u{random.randrange(300)}", f"k{random.randrange(200)}") for _ in range(400)]
    got = {r[0]: r[1] for r in bipartite_components(
        spark.createDataFrame(edges, "n string, k string"), "n", "k").collect()}
    assert got == brute_components(edges)


def haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1] - a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1.0, h)))


def test_nearest_neighbours_brute_force(spark):
    random.seed(5)
    pts = [(i, random.uniform(-89.9, 89.9), random.uniform(-180, 180)) for i in range(150)]
    pts += [(200, 51.5, -0.1), (201, 51.5, -0.1), (202, 51.5, -0.1)]  # three at one spot
    pts += [(300, 89.99, 10.0), (301, 89.99, -170.0)]  # near the pole
    pts += [(400, 0.0, 179.999), (401, 0.0, -179.999)]  # across the date line
    pts += [(500, 10.0, 10.0), (501, 10.0, 10.0 + 1e-6)]  # very close pair
    df = spark.createDataFrame(pts, "id long, lat double, lon double")
    got = {r[0]: (r[1], r[2]) for r in nearest_neighbours(df, "id", "lat", "lon").collect()}
    for i, lat, lon in pts:
        best = min(((haversine((lat, lon), (b, c)), j) for j, b, c in pts if j != i))
        assert got[i][0] == best[1], (i, got[i], best)
        assert abs(got[i][1] - best[0]) < 1e-6


def test_nearest_neighbours_single_point(spark):
    df = spark.createDataFrame([(1, 10.0, 10.0)], "id long, lat double, lon double")
    assert nearest_neighbours(df, "id", "lat", "lon").count() == 0
