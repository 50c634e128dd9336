"""Milk yield forecast: what the herds' own past says about the next 30 days.

A cow's history is cut into spans of 30 days counted back from her farm's
cutoff. Each pair of neighbouring spans before the cutoff is a lesson: how
yield changed, given the stage of lactation, the level and the latest trend.
The lessons are summed up by Spark into a few numbers per stage, from which a
small ridge regression per stage is solved.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdspark.functions.numeric import nan_to_null
from herdspark.operators.period import materialized, sized
from herdspark.operators.triage import ANIMAL_KEY, resolve_animal_key

SPAN_DAYS = 30
#: Days at the end of a span whose mean shows the trend.
RECENT_DAYS = 7
#: Stages of lactation, in spans in milk; the last is open-ended. Dry cows are stage -1.
LAST_STAGE = 13
_FEATURES = ["one", "level", "trend", "within"]
#: Pull towards "as before", in lessons: it decides where a stage has few.
_RIDGE = 20.0


def yield_spans(daily: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Per cow and 30-day span, mean yield and the state at its end; span 0 ends at the cutoff, -1 begins there."""
    rows = resolve_animal_key(daily).join(sized(cutoffs.select("farm_id", "cutoff")), "farm_id")
    rows = rows.select(
        *ANIMAL_KEY, "days_in_milk", F.to_date("day").alias("date"), nan_to_null("milk_yield").alias("milk_yield"),
        F.floor((F.datediff("cutoff", F.to_date("day")) - 1) / SPAN_DAYS).cast("int").alias("span"),
        F.pmod(F.datediff("cutoff", F.to_date("day")) - 1, F.lit(SPAN_DAYS)).alias("days_left"))
    return rows.where("milk_yield is not null and span >= -1").groupBy(*ANIMAL_KEY, "span").agg(
        F.avg("milk_yield").alias("mean"), F.avg(F.when(F.col("days_left") < RECENT_DAYS, F.col("milk_yield"))).alias("recent"),
        F.max(F.struct("date", "days_in_milk"))["days_in_milk"].alias("days_in_milk"))


def _described(spans: DataFrame) -> DataFrame:
    stage = F.coalesce(F.least(F.floor(F.col("days_in_milk") / SPAN_DAYS), F.lit(LAST_STAGE)), F.lit(-1)).cast("int")
    return spans.withColumns({
        "stage": stage, "one": F.lit(1.0), "level": F.col("mean") / 10,
        "trend": (F.coalesce("recent", "mean") - F.col("mean")) / 10,
        "within": F.coalesce(F.pmod(F.least("days_in_milk", F.lit(900)), F.lit(SPAN_DAYS)) / SPAN_DAYS, F.lit(0.0))})


def _weights(lessons: DataFrame) -> dict[int, np.ndarray]:
    """Per stage, how the change in yield depends on the features (at most LAST_STAGE + 2 rows are fetched)."""
    products = [F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}") for a in _FEATURES for b in [*_FEATURES, "change"]]
    found = {}
    for r in lessons.groupBy("stage").agg(*products).collect():
        table = np.array([[r[f"{a}_{b}"] for b in [*_FEATURES, "change"]] for a in _FEATURES], float)
        found[r.stage] = np.linalg.solve(table[:, :-1] + _RIDGE * np.eye(len(_FEATURES)), table[:, -1])
    return found


def milk_yield_forecast(daily: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Each cow's mean daily yield in the 30 days before her farm's ``cutoff``, after it, and as forecast.

    ``cutoffs`` has ``farm_id`` and ``cutoff``. Only records before a farm's
    cutoff teach or feed the forecast; later ones only show the actual yield.
    """
    # Written once: both the lessons and the forecast read the spans.
    spans = _described(materialized(yield_spans(daily, cutoffs)))
    following = Window.partitionBy(*ANIMAL_KEY).orderBy(F.desc("span"))
    paired = spans.withColumn("next", F.when(F.lead("span").over(following) == F.col("span") - 1,
                                             F.lead("mean").over(following)))
    lessons = paired.where("span > 0 and next is not null").withColumn("change", F.col("next") - F.col("mean"))
    weights = _weights(lessons)

    def predicted() -> Column:
        change = F.lit(0.0)
        for stage, weight in sorted(weights.items()):
            effect = sum((F.col(f) * float(w) for f, w in zip(_FEATURES, weight)), F.lit(0.0))
            change = F.when(F.col("stage") == stage, effect).otherwise(change)
        return F.greatest(F.lit(0.0), F.col("mean") + change)

    return paired.where("span = 0").select(
        *ANIMAL_KEY, F.col("mean").alias("previous_yield"), F.col("next").alias("actual_yield"),
        predicted().alias("forecast_yield"))
