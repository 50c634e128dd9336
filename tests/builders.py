"""Small hand-made farm tables for rule and edge-case tests (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from herdspark.schemas import ANIMAL_DAILY, ANIMALS, FARMS, MILK_DIVERSIONS, ROBOT_SCORES

DAILY_FIELDS = ANIMAL_DAILY.fieldNames()


def daily_row(farm="F1", animal=1, day=dt.date(2024, 1, 15), alt=None, **values):
    """One daily row; the base cow yields 30 l at relative yield 100 with 2 milkings."""
    base = dict(farm_id=farm, basic_animal_id=animal, alt_animal_id=alt,
                day=dt.datetime.combine(day, dt.time()), group_id=1, lactation=2, repro_status=1,
                days_in_milk=100, milk_yield=30.0, relative_yield=100.0, milkings=2, kickoffs=0,
                incompletes=0, conductivity=4.5, cell_count=100.0, fat=4.0, protein=3.3,
                feed=40.0, dry_matter=20.0, refusals=0, duration_s=900.0)
    base.update(values)
    return tuple(base[f] for f in DAILY_FIELDS)


def base_cow(farm="F1", animal=1, days=30, end=dt.date(2024, 1, 31), **values):
    """``days`` rows ending the day before ``end``."""
    return [daily_row(farm, animal, end - dt.timedelta(days=i + 1), **values) for i in range(days)]


def anchor_row(farm="F1", end=dt.date(2024, 1, 31)):
    """A keyless row on ``end`` that fixes the period (the newest day is excluded)."""
    return daily_row(farm, None, end)


def tables(spark, daily, animals=None, scores=(), diversions=(), farms=None):
    d = spark.createDataFrame(daily, ANIMAL_DAILY)
    if animals is None:
        keys = sorted({(r[0], r[1] if r[1] is not None else r[2]) for r in daily if (r[1] or r[2])})
        animals = [(a, f, 1000 + a, f"Cow {a}", f"REG{a}") for f, a in keys]
    a = spark.createDataFrame(animals, ANIMALS)
    s = spark.createDataFrame(list(scores), ROBOT_SCORES)
    m = spark.createDataFrame(list(diversions), MILK_DIVERSIONS)
    f = spark.createDataFrame(farms or [], FARMS)
    return d, a, s, m, f
