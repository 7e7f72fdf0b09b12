"""Return scores on made-up devices: daily, weekly and lapsed ones."""

import datetime as dt

from dayloom.plans.prediction import device_habits, predict_device_return

AS_OF = dt.date(2024, 12, 25)
SCHEMA = "prop_device_id string, dt date"


def before(*days):
    return [AS_OF - dt.timedelta(days=n) for n in days]


def test_habits_count_days_until_the_given_one(spark):
    rows = [("a", d) for d in before(1, 1, 7, 8, 28, 29)] + [("b", d) for d in before(3, 0)] + [("c", d) for d in before(29, -1)] + [("d", d) for d in before(2, -7)]
    got = {r.prop_device_id: tuple(r)[2:] for r in device_habits(spark.createDataFrame(rows, SCHEMA), [AS_OF]).collect()}
    assert got == {"a": (1, 2, 4, False), "b": (3, 1, 1, True), "d": (2, 1, 1, False)}


def test_scores_follow_habits_and_ignore_later_days(spark):
    rows = [(f"daily{i}", d) for i in range(20) for d in before(*range(0, 60))]
    rows += [(f"gone{i}", d) for i in range(20) for d in before(*range(9 + i % 15, 60, 9))]
    active = spark.createDataFrame(rows, SCHEMA)
    got = {r.prop_device_id: r for r in predict_device_return(active, AS_OF).collect()}
    daily, gone = ([r.return_probability for k, r in got.items() if k.startswith(n)] for n in ("daily", "gone"))
    assert len(daily) == len(gone) == 20 and 0 <= max(gone) < min(daily) <= 1
    assert all(r.returned == k.startswith("daily") for k, r in got.items())
    again = predict_device_return(active.where(f"dt < '{AS_OF}'"), AS_OF).collect()
    assert {r.prop_device_id: r.return_probability for r in again} == {k: r.return_probability for k, r in got.items()}


def test_without_earlier_outcomes_every_score_is_even(spark):
    assert [tuple(r) for r in predict_device_return(spark.createDataFrame([("a", before(2)[0])], SCHEMA), AS_OF).collect()] == [("a", 0.5, False)]
    assert predict_device_return(spark.createDataFrame([], SCHEMA), AS_OF).isEmpty()
