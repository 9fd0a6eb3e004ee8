"""The nearest brewery equals a comparison of all pairs, on made-up coordinates."""

import math
import random

from tapline.operators.nearest import nearest_other

SCHEMA = "id string, latitude double, longitude double"


def _km(a, b):
    (p, l), (q, m) = ([math.radians(v) for v in x[1:]] for x in (a, b))
    h = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((l - m) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_nearest_equals_all_pairs(spark):
    draw = random.Random(5)
    rows = [(f"city{k}", 40 + draw.random() / 50, -83 + draw.random() / 50) for k in range(60)]
    rows += [(f"far{k}", draw.uniform(-90, 90), draw.uniform(-180, 180)) for k in range(40)]
    rows += [("east", 10.0, 179.999), ("west", 10.0, -179.999), ("pole1", 89.99, 0.0), ("pole2", 89.99, 180.0)]
    rows += [("z3", 0.0, 0.0), ("z1", 0.0, 0.0), ("z2", 0.0, 0.0)]
    odd = [("nan", math.nan, 1.0), ("null", None, 1.0), ("out", 91.0, 1.0), (None, 1.0, 1.0)]
    got = {r.id: r for r in nearest_other(spark.createDataFrame(rows + odd, SCHEMA)).collect()}
    assert set(got) == {r[0] for r in rows}
    for row in rows:
        km, nearest = min((_km(row, other), other[0]) for other in rows if other is not row)
        assert got[row[0]].nearest_id == nearest and abs(got[row[0]].distance_km - km) < 1e-6


def test_one_brewery_has_no_neighbour(spark):
    assert [tuple(r) for r in nearest_other(spark.createDataFrame([("a", 1.0, 2.0)], SCHEMA)).collect()] == [("a", None, None)]
    assert nearest_other(spark.createDataFrame([], SCHEMA)).count() == 0
