"""Cows over their lives: lactation curves, and the history of group, lactation and reproductive status."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from herdspark.functions.numeric import exact, nan_to_null, safe_div
from herdspark.operators.triage import ANIMAL_KEY, resolve_animal_key

#: Days of a standard lactation.
STANDARD_DAYS = 305
#: Different days that a lactation needs, and by when they must begin, to show its curve.
FEWEST_DAYS, LATEST_START = 100, 30
STATE = ["group_id", "lactation", "repro_status"]


def lactation_model(daily: DataFrame) -> DataFrame:
    """Per cow and lactation, the curve ``a * t^b * exp(-c * t)`` through her daily yields.

    Its logarithm is linear in ``ln t`` and ``t``, so the least-squares fit
    follows from the variances and covariances of three columns: one grouped
    aggregate over all lactations, no matter how many there are.
    """
    rows = resolve_animal_key(daily).where(
        F.col("lactation").isNotNull() & F.col("days_in_milk").between(0, STANDARD_DAYS - 1)
        & (nan_to_null("milk_yield") > 0))
    key = [*ANIMAL_KEY, "lactation"]
    days = rows.groupBy(*key, (F.col("days_in_milk") + 1).alias("t")).agg(
        F.ln(safe_div(F.sum(exact("milk_yield")), F.count("*"))).alias("y"))
    days = days.select(*key, "y", F.col("t").cast("double").alias("t"), F.ln(F.col("t").cast("double")).alias("u"))
    pairs = {"uu": ("u", "u"), "tt": ("t", "t"), "ut": ("u", "t"), "uy": ("u", "y"), "ty": ("t", "y")}
    sums = days.groupBy(*key).agg(
        F.count("*").alias("days"), F.min("t").alias("first"), *[F.avg(c).alias(f"mean_{c}") for c in ("u", "t", "y")],
        *[F.covar_pop(a, b).alias(name) for name, (a, b) in pairs.items()])
    sums = sums.where((F.col("days") >= FEWEST_DAYS) & (F.col("first") <= LATEST_START))
    common = F.col("uu") * F.col("tt") - F.col("ut") * F.col("ut")
    fitted = sums.select(
        *key, "days", "mean_u", "mean_t", "mean_y",
        ((F.col("uy") * F.col("tt") - F.col("ty") * F.col("ut")) / common).alias("b"),
        ((F.col("uy") * F.col("ut") - F.col("ty") * F.col("uu")) / common).alias("c"))
    fitted = fitted.withColumn("a", F.exp(F.col("mean_y") - F.col("b") * F.col("mean_u") + F.col("c") * F.col("mean_t")))

    def curve(t: Column) -> Column:
        return F.col("a") * F.pow(t, F.col("b")) * F.exp(-F.col("c") * t)

    peak = F.when((F.col("b") > 0) & (F.col("c") > 0), F.col("b") / F.col("c"))
    total = F.aggregate(F.sequence(F.lit(1), F.lit(STANDARD_DAYS)), F.lit(0.0), lambda s, t: s + curve(t.cast("double")))
    return fitted.select(*key, "days", "a", "b", "c", peak.alias("peak_day"), curve(peak).alias("peak_yield"),
                         total.alias("yield_305"))


def _state_changed(order: WindowSpec) -> Column:
    """Whether the state differs from that of the row before; NULL equals NULL."""
    return ~reduce(Column.__and__, [F.col(c).eqNullSafe(F.lag(c).over(order)) for c in STATE])


def cow_state_history(daily: DataFrame, diversions: DataFrame) -> DataFrame:
    """Each cow's group, lactation and reproductive status as validity periods, with the milk diverted in each.

    A value that is missing on a date is the last known one. Periods follow each
    other without gaps, and the newest has no end.

    A state rarely changes, so each month of a cow is first reduced to the dates
    on which it does, and only these meet in the cow's timeline. Diversions are
    laid into the same timeline, so each finds the state of its day in one
    ordered pass over the cow and not by comparing it with all periods.
    """
    date = F.to_date("day")
    records = (resolve_animal_key(daily)
               .select(*ANIMAL_KEY, date.alias("date"), F.trunc(date, "month").alias("month"), *STATE)
               .repartition(*ANIMAL_KEY, "month"))
    month = Window.partitionBy(*ANIMAL_KEY, "month").orderBy("date")
    # Of the newest date with a value, the greatest one.
    newest = [F.max(F.when(F.col(c).isNotNull(), F.struct("date", c))).over(month)[c].alias(c) for c in STATE]
    in_month = records.select(*ANIMAL_KEY, "date", "month", *newest)
    changes = (in_month.withColumn("kept", (F.row_number().over(month) == 1) | _state_changed(month))
               .where("kept").select(*ANIMAL_KEY, "date", *STATE))

    amounts = diversions.where("farm_id is not null and animal_id is not null").groupBy(
        *ANIMAL_KEY, F.to_date("ts").alias("date")).agg(F.sum(F.coalesce(exact("diverted_milk"), F.lit(0))).alias("litres"))
    timeline = changes.unionByName(amounts, allowMissingColumns=True)
    is_state = F.col("litres").isNull()
    cow = Window.partitionBy(*ANIMAL_KEY)
    # On a day on which a period begins, the period comes first.
    order = cow.orderBy("date", ~is_state)
    litres = F.coalesce("litres", F.lit(0))
    known = timeline.select(
        *ANIMAL_KEY, "date", is_state.alias("is_state"), F.count(F.when(is_state, F.col("date"))).over(order).alias("dates"),
        *[F.last(c, ignorenulls=True).over(order).alias(c) for c in STATE],
        F.sum(litres).over(order).alias("diverted_before"), F.sum(litres).over(cow).alias("diverted_ever"))
    order = cow.orderBy("date", ~F.col("is_state"))
    begins = F.col("is_state") & ((F.col("dates") <= 1) | _state_changed(order))
    periods = known.withColumn("begins", begins).where("begins")
    following = cow.orderBy("date")
    diverted = F.coalesce(F.lead("diverted_before").over(following), "diverted_ever") - F.col("diverted_before")
    return periods.select(
        *ANIMAL_KEY, F.col("date").alias("valid_from"), F.date_sub(F.lead("date").over(following), 1).alias("valid_to"),
        *STATE, F.when(F.col("date").isNull(), 0.0).otherwise(diverted.cast("double")).alias("diverted_milk"))
