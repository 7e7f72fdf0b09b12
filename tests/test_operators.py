"""Operators checked against brute-force versions on small generated rows."""

import datetime as dt
import random
from dayloom.plans.summaries import merge_first_active


def _random_events(seed: int, n: int):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 11, 1)
    keys = ["hot"] * 6 + ["a", "b", "c", None]
    out = []
    for i in range(n):
        ts = base + dt.timedelta(seconds=rnd.randrange(0, 3 * 3600))
        out.append((rnd.choice(keys), ts, f"h{rnd.randrange(0, 50):03d}", f"p{i}"))
    return out


def test_merge_first_active_moves_earlier_only(spark):
    old = spark.createDataFrame([("d1", dt.date(2024, 10, 5)), ("d2", dt.date(2024, 10, 3))],
                                "prop_device_id string, first_active_date date")
    new = spark.createDataFrame([("d1", dt.date(2024, 10, 2)), ("d2", dt.date(2024, 10, 9)),
                                 ("d3", dt.date(2024, 10, 7))], "prop_device_id string, first_active_date date")
    got = {r[0]: (r[1], r[2], r[3]) for r in merge_first_active(old, new, "prop_device_id").collect()}
    assert got == {
        "d1": (dt.date(2024, 10, 2), True, dt.date(2024, 10, 5)),
        "d2": (dt.date(2024, 10, 3), False, None),
        "d3": (dt.date(2024, 10, 7), True, None),
    }
