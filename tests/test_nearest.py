"""Nearest sites where nothing is near, against a search through all pairs."""

from __future__ import annotations

import math
import random

from siteplan.operators import proximity


def haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 3959 * math.asin(math.sqrt(min(1, h)))


def test_far_targets_match_brute_force(spark):
    rng = random.Random(6)
    probes = [(i, rng.uniform(-89, 89), rng.uniform(-180, 180)) for i in range(60)] + [(90, 90.0, 0.0), (91, -90.0, 77.0), (92, 0.0, 180.0)]
    targets = [(i, rng.choice("ab"), rng.gauss(20, 8), max(-180.0, min(180.0, rng.gauss(175, 9)))) for i in range(400)]
    targets += [(500, "b", -80.0, -179.0), (501, "c", 5.0, 5.0), (502, "c", 5.0, 5.0)]
    p = spark.createDataFrame([(*row, brand) for row in probes for brand in "abcd"], "k int, latitude double, longitude double, brand string")
    t = spark.createDataFrame(targets, "tid int, brand string, t_latitude double, t_longitude double")
    got = {(r.k, r.brand): r for r in proximity.nearest(p, t, ["k"], target_id="tid", group_cols=["brand"]).collect()}
    assert len(got) == len(probes) * 3
    for (k, brand), row in got.items():
        place = next(x[1:] for x in probes if x[0] == k)
        miles, tid = min((haversine(place, x[2:]), x[0]) for x in targets if x[1] == brand)
        assert math.isclose(row.dist_miles, miles, rel_tol=1e-9, abs_tol=1e-6) and (row.tid == tid or brand != "c")


def test_few_far_targets_are_compared(spark):
    """A probe a thousand miles away meets the near edge of a cloud of targets, not all of it."""
    rng = random.Random(7)
    p = spark.createDataFrame([(1, 40.0, -90.0)], "k int, latitude double, longitude double")
    t = spark.createDataFrame([(i, 40 + rng.random() * 5, -70 + rng.random() * 5) for i in range(5000)], "tid int, t_latitude double, t_longitude double")
    met = proximity._far_candidates(p, t, [], ("latitude", "longitude"), ("t_latitude", "t_longitude"))
    assert 0 < met.count() < 500
