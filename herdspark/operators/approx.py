"""Approximate herd statistics from mergeable sketches.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna style
quantile digest behind ``percentile_approx`` are built per task and
merged, so their memory does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdspark.functions.numeric import nan_to_null
from herdspark.operators.triage import period_daily_rows, resolve_animal_key
from herdspark.session import use_checkpoint_dir

QUANTILE_ACCURACY = 10000


def approx_cows_per_month(daily: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct cows with daily rows per farm and month."""
    rows = resolve_animal_key(daily.select("farm_id", "basic_animal_id", "alt_animal_id", "day"))
    return (rows.groupBy("farm_id", F.date_format("day", "yyyy-MM").alias("month"))
            .agg(F.approx_count_distinct("animal_id", rsd).cast("double").alias("cows_estimate")))


def approx_yield_quantiles(daily: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per farm: approximate median and 90th percentile of cow-day yield in the period."""
    rows = period_daily_rows(daily).select("farm_id", nan_to_null("milk_yield").alias("y")).where(
        F.col("y").isNotNull())
    q = rows.groupBy("farm_id").agg(F.percentile_approx("y", [0.5, 0.9], accuracy).alias("_q"))
    return q.select("farm_id", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_cow_yield_percentile(cows: DataFrame, steps: int = 1000,
                                accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Each cow's percentile of daily yield among all cows, within about 0.2 points.

    A quantile digest over every cow gives ``steps + 1`` cut points (a fixed
    size, whatever the herd count); the share of cut points below a cow's
    yield estimates the share of cows below it.
    """
    use_checkpoint_dir(cows.sparkSession)
    # The summary and the per-cow projection both read the cows: compute them once.
    cows = cows.select("farm_id", "animal_id", "daily_yield").checkpoint(eager=True)
    y = F.col("daily_yield").cast("double")
    grid = [i / steps for i in range(steps + 1)]
    summary = cows.agg(F.count(F.lit(1)).alias("n"),
                       F.percentile_approx(y, grid, accuracy).alias("cuts")).first()
    n, cuts = summary["n"], summary["cuts"]
    if not n:
        return cows.select("farm_id", "animal_id", F.lit(None).cast("double").alias("percentile"))
    cut_array = F.array(*[F.lit(float(c)) for c in cuts])
    below = F.size(F.filter(cut_array, lambda c: c < y))
    share = F.greatest(below - 1, F.lit(0)) / float(steps)
    pct = F.lit(0.0) if n == 1 else F.least(F.lit(100.0), share * 100.0 * n / (n - 1))
    return cows.select("farm_id", "animal_id", F.when(y.isNotNull(), pct).alias("percentile"))
