"""Sums around places, against distances between all pairs. The places are made up for the tests."""

import math
import random

from churnlab.operators import areas


def km(a, b):
    (lat, lon), (lat2, lon2) = ([math.radians(v) for v in p[:2]] for p in (a, b))
    h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * areas.EARTH_KM * math.asin(math.sqrt(min(h, 1)))


def test_sums_equal_all_pairs_also_at_poles_and_the_date_line(spark):
    draw = random.Random(5)
    centres = [(90.0, 0.0), (-89.95, 30.0), (0.0, 180.0), (52.5, 13.4), (10.0, -179.95)]
    places = {(90.0, 0.0), (90.0, 90.0), (0.0, 180.0), (0.0, -180.0), (-45.0, 10.0)}
    for lat, lon in centres:
        for _ in range(120):
            y = max(-90.0, min(90.0, lat + draw.uniform(-0.5, 0.5)))
            x = lon + draw.uniform(-0.5, 0.5) / max(0.002, math.cos(math.radians(y)))
            places.add((y, (x + 180) % 360 - 180))
    rows = [(lat, lon, draw.randrange(1, 9), draw.randrange(3)) for lat, lon in places]
    frame = spark.createDataFrame(rows, "latitude double, longitude double, n long, c long")
    for reach in (25.0, 700.0):
        found = {(r["latitude"], r["longitude"]): (r["n"], r["c"]) for r in areas.sums_within(frame, reach).collect()}
        for place in rows:
            near = [other for other in rows if km(place, other) <= reach]
            assert found[place[:2]] == (sum(r[2] for r in near), sum(r[3] for r in near))


def test_invalid_coordinates_are_left_out_and_customers_count_once(spark):
    nan = float("nan")
    rows = [("a", 1.0, 2.0, 0), ("a", 1.0, 2.0, 1), ("b", 1.0, 2.0, 0), ("c", nan, 2.0, 1), ("d", None, 2.0, 1), ("e", 91.0, 0.0, 1)]
    rows += [("f", 60.0, 2.0, 0)]
    frame = spark.createDataFrame(rows, "customer_id string, latitude double, longitude double, churn_value int")
    found = [tuple(r) for r in areas.churn_hotspots(frame).orderBy("latitude").collect()]
    assert found == [(1.0, 2.0, 2, 1, 0.5, 1 - 2 * (1 / 3)), (60.0, 2.0, 1, 0, 0.0, -1 / 3)]


def test_no_pairs_of_all_places(spark):
    frame = spark.createDataFrame([(1.0, 2.0, 1, 1)], "latitude double, longitude double, n long, c long")
    plan = areas.sums_within(frame, 25.0)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Cross" not in plan and "Join Inner\n" not in plan
