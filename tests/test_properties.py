"""Properties: results do not depend on partitioning; cent rounding is exact half-up."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from herdspark.functions.numeric import exact, to_cents
from herdspark.operators import peers, triage
from herdspark.sources.tables import FarmTables


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_triage_does_not_depend_on_partitioning(spark, odd_dir):
    t = FarmTables(spark, odd_dir)
    base = triage.cow_triage(t.animal_daily, t.animals, t.robot_scores, t.milk_diversions)
    shuffled = triage.cow_triage(t.animal_daily.repartition(13), t.animals.repartition(3),
                                 t.robot_scores.repartition(7), t.milk_diversions.repartition(5))
    assert _rows(base) == _rows(shuffled)


def test_scores_stay_within_bounds(spark, odd_dir):
    from herdspark.plans.reports import farm_benchmark, farm_scorecard

    for r in farm_benchmark(spark, odd_dir).collect():
        assert 0 <= r["score"] <= 100
        assert all(0 <= r[m.output] <= 100 for m in peers.RANKED_MEASURES)
    for r in farm_scorecard(spark, odd_dir).collect():
        assert r["score"] is None or 0 <= r["score"] <= 100
        assert 0 <= r["mean_score"] <= 100


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=99_999), min_size=1, max_size=12))
def test_mean_of_two_decimal_values_rounds_half_up(spark, hundredths):
    values = [h / 100 for h in hundredths]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.agg(to_cents(F.avg(exact("x"))).alias("m")).first()["m"]
    want = (sum(Decimal(h) for h in hundredths) / Decimal(100 * len(hundredths))).quantize(
        Decimal("0.01"), rounding=ROUND_HALF_UP)
    assert got == want
