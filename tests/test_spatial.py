"""Joins by position against comparing everything with everything."""

import random
from math import asin, cos, radians, sin, sqrt

from loadstone.functions.json import FLIGHTS_SCHEMA
from loadstone.operators.spatial import in_boxes
from loadstone.plans import flights as FL


def metres(a, b):
    h = sin(radians(b[0] - a[0]) / 2) ** 2 + cos(radians(a[0])) * cos(radians(b[0])) * sin(radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6_371_000 * asin(sqrt(h))


def test_points_in_boxes(spark):
    draw = random.Random(2)
    # Made-up boxes: small, large, a mere point, crossed edges, a missing edge; points also on edges and corners.
    boxes = [(i, *sorted(draw.choices(range(-9, 9), k=2)), *sorted(draw.choices(range(-9, 9), k=2))) for i in range(20)]
    boxes = [tuple(map(float, b)) for b in boxes] + [(20.0, 1.5, 1.5, 2.5, 2.5), (21.0, 3.0, 1.0, 0.0, 9.0), (22.0, None, 1.0, 0.0, 9.0), (23.0, 0.25, 0.5, 0.25, 0.5)]
    points = [(draw.choice([None, 1.5, 0.25, *range(-9, 10)]), draw.choice([None, 2.5, 0.5, *range(-9, 10)])) for _ in range(800)]
    points = [(i, *[None if v is None else float(v) for v in p]) for i, p in enumerate(points)]
    found = in_boxes(spark.createDataFrame(points, "id long, latitude double, longitude double"),
                     spark.createDataFrame(boxes, "box double, lamin double, lamax double, lomin double, lomax double"))
    inside = [(i, b[0]) for i, la, lo in points for b in boxes if None not in (la, lo, *b) and b[1] <= la <= b[2] and b[3] <= lo <= b[4]]
    assert sorted((r.id, r.box) for r in found.collect()) == sorted(inside)


def test_close_aircraft(spark):
    draw = random.Random(4)
    # Made-up positions in crowded spots: mid-latitude, both sides of the 180th meridian, and the north pole.
    rows = []
    for i in range(900):
        la, lo = draw.choice([(50, 14), (0, 180), (-60, -180), (90, 0)])
        la = min(la + draw.uniform(-0.2, 0.2), 90.0)
        lo = draw.uniform(-180, 180) if la > 89 else lo + draw.uniform(-0.3, 0.3)
        lo = lo - 360 if lo > 180 else lo + 360 if lo < -180 else lo
        rows.append(dict(unix_time=i % 3, icao=f"{i:03}", latitude=draw.choice([None] + [la] * 30), longitude=lo,
                         geo_altitude=draw.choice([None] + [float(h) for h in range(0, 2000, 100)]), on_ground=draw.choice([None, True] + [False] * 9)))
    ok = [r for r in rows if None not in r.values() and not r["on_ground"]]
    at = lambda r: (r["latitude"], r["longitude"])
    expected = {}
    for a in ok:
        for b in ok:
            if a["unix_time"] == b["unix_time"] and a["icao"] < b["icao"]:
                d, gap = metres(at(a), at(b)), abs(a["geo_altitude"] - b["geo_altitude"])
                if d < 9260 and gap < 304.8:
                    expected[a["unix_time"], a["icao"], b["icao"]] = (d, gap)
    frame = spark.createDataFrame([tuple(r.get(f.name) for f in FLIGHTS_SCHEMA) for r in rows], FLIGHTS_SCHEMA)
    found = FL.separation_losses(frame).collect()
    assert len(expected) > 100 and len(found) == len(expected)
    for r in found:
        d, gap = expected[r.unix_time, r.icao_a, r.icao_b]
        assert abs(r.distance_m - d) < 1e-3 and r.altitude_gap_m == gap
