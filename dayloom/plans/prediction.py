"""Scores how likely a device is to come back, so that those about to leave can be reached in time."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HISTORY_DAYS = 28
RETURN_DAYS = 7
# Weeks before the scored day whose outcome the model learns from.
TRAINING_WEEKS = 4
HABITS = ["idle_days", "recent_days", "active_days"]


def device_habits(active: DataFrame, days: list[_dt.date]) -> DataFrame:
    """Per given day and device active in the 28 days before it: its habits until then, and whether it returned in the week from it on.

    active: prop_device_id, dt. idle_days counts from the last active day, recent_days are the
    active ones of the last week, active_days those of all 28.
    """
    ago = F.datediff("day", "dt")
    rows = active.select("prop_device_id", "dt").distinct().select("*", F.explode(F.array(*map(F.lit, days))).alias("day"))
    before = ago > 0
    return rows.where(ago.between(1 - RETURN_DAYS, HISTORY_DAYS)).groupBy("day", "prop_device_id").agg(
        F.min(F.when(before, ago)).alias("idle_days"), F.count_if(before & (ago <= RETURN_DAYS)).alias("recent_days"),
        F.count_if(before).alias("active_days"), F.max(~before).alias("returned")).where("active_days > 0")


def _features(habits: DataFrame) -> DataFrame:
    # Habits act by ratio: one idle day more matters after two, not after twenty.
    logs = habits.select("*", *(F.log1p(c).alias(f"log_{c}") for c in HABITS))
    return VectorAssembler(inputCols=[*HABITS, *(f"log_{c}" for c in HABITS)], outputCol="features").transform(logs)


def predict_device_return(active: DataFrame, as_of: _dt.date) -> DataFrame:
    """return_probability of each device active in the 28 days before as_of, and whether it did return within a week.

    The model is a logistic regression on the outcomes of the weeks before as_of. It is fitted to
    counts of devices per combination of habits: at most 28 x 8 x 28 rows however many devices
    there are, in a fixed order, so equal input gives equal scores. Without any earlier outcome
    every score is 0.5.
    """
    weeks = [as_of - _dt.timedelta(days=RETURN_DAYS * n) for n in range(1, TRAINING_WEEKS + 1)]
    counts = device_habits(active.where(F.col("dt") < F.lit(as_of)), weeks).groupBy(*HABITS, "returned").agg(F.count("*").cast("double").alias("devices"))
    known = counts.withColumn("label", F.col("returned").cast("double")).coalesce(1).sortWithinPartitions(*HABITS, "label").checkpoint()
    scored = device_habits(active, [as_of])
    if known.isEmpty():
        return scored.select("prop_device_id", F.lit(0.5).alias("return_probability"), "returned")
    model = LogisticRegression(weightCol="devices", regParam=1e-4).fit(_features(known))
    return model.transform(_features(scored)).select(
        "prop_device_id", vector_to_array("probability")[1].alias("return_probability"), "returned")
