"""Milking robots: KPIs, state times, daily litres, grades, shares and alerts.

The robot period of a farm is the 31 dates ending with the date of its
newest visit. Visits arrive as repeated sends (same ``visit_id``, all
columns equal), so they are de-duplicated once, by ``visit_id``, right
after the period filter; that is the only full shuffle of visit rows.
Everything after it works on per-device aggregates. A NULL ``device_id``
in the outputs marks the farm total, which also counts visits whose
device is unknown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdspark.functions.numeric import nan_to_null, safe_div, whole_half_up, zero_if_null
from herdspark.functions.ordering import position_in_group, position_in_small_group
from herdspark.operators.period import bounds_filter, materialized, period_stats, sized

ROBOT_PERIOD_DAYS = 31
STATES = ("box", "idle", "wash", "fault")

KPI_COLUMNS = ["litres_per_day", "milkings_per_day", "milkings_per_cow_day", "litres_per_milking",
               "attach_s", "milking_s", "flow", "kickoff_pct", "incomplete_pct", "visits_per_hour",
               "refusals_per_day"]
STATE_COLUMNS = [f"{s}_s" for s in STATES]


def robot_period(visits: DataFrame, days: int = ROBOT_PERIOD_DAYS) -> DataFrame:
    """Per farm: ``period_start``, ``period_end`` (inclusive) and ``end_exclusive``."""
    newest = visits.groupBy("farm_id").agg(F.to_date(F.max("ts")).alias("period_end"))
    return newest.select("farm_id", F.date_sub("period_end", days - 1).alias("period_start"),
                         "period_end", F.date_add("period_end", 1).alias("end_exclusive"))


def dedupe_visits(visits: DataFrame) -> DataFrame:
    """One row per ``visit_id`` (repeated sends are identical copies).

    The farm joins the key (copies agree on it), so the remaining columns
    are fixed-width and the de-duplication runs as a partial+final hash
    aggregate: copies within one file split are dropped before the shuffle.
    """
    return visits.dropDuplicates(["visit_id", "farm_id"])


def period_visits(visits: DataFrame, periods: DataFrame | None = None) -> DataFrame:
    """De-duplicated visits inside their farm's robot period, with ``day`` and flags.

    Pass ``periods`` already :func:`materialized` when the caller reuses it.
    """
    periods = materialized(robot_period(visits)) if periods is None else periods
    stats = period_stats(periods)
    rows = visits
    if stats is not None:
        rows = rows.where((F.col("ts") >= F.lit(stats.lo).cast("timestamp_ntz"))
                          & (F.col("ts") < F.lit(stats.hi).cast("timestamp_ntz")))
    rows = rows.withColumn("day", F.to_date("ts"))
    side = periods.select("farm_id", "period_start", "period_end")
    side = F.broadcast(side) if stats is not None and stats.broadcastable else side
    # The farm's own period comes first: one stale farm must not make all others shuffle older visits.
    rows = dedupe_visits(rows.join(side, "farm_id").where(
        (F.col("day") >= F.col("period_start")) & (F.col("day") <= F.col("period_end"))))
    return (rows.withColumn("is_milking", F.col("refused") == F.lit(False))
            .withColumn("is_refusal", F.col("refused") == F.lit(True)))


def _milking_values() -> dict[str, Column]:
    """What is summed and averaged over milkings."""
    return {"litres": F.col("litres"), "attach_s": F.col("attach_s"), "milking_s": F.col("milking_s"),
            "flow": F.when(F.col("milking_s") > 0, F.col("litres") / (F.col("milking_s") / 60.0))}


COUNTS = ["_milkings", "_refusals", "_kickoffs", "_incompletes"]


def _per_cow_day(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Visits summed up per robot, cow and day; sums and counts, so that they add up further."""
    milk = F.col("is_milking")
    sums = [agg(F.when(milk, value)).alias(f"_{name}_{kind}") for name, value in _milking_values().items()
            for kind, agg in (("sum", F.sum), ("n", F.count))]
    return rows.groupBy("farm_id", "device_id", "animal_id", "day", *keys).agg(
        *sums, F.count_if(milk).alias("_milkings"), F.count_if(F.col("is_refusal")).alias("_refusals"),
        F.count_if(milk & (F.col("kickoff") == F.lit(True))).alias("_kickoffs"),
        F.count_if(milk & (F.col("incomplete") == F.lit(True))).alias("_incompletes"))


def _robot_and_total(rows: DataFrame) -> DataFrame:
    """Each row twice: for its robot (if known) and, as ``is_total`` without a device, for the farm."""
    total = F.struct(F.lit(None).cast("long").alias("device_id"), F.lit(True).alias("is_total"))
    robot = F.struct("device_id", F.lit(False).alias("is_total"))
    row_for = F.explode(F.when(F.col("device_id").isNull(), F.array(total)).otherwise(F.array(robot, total)))
    return rows.withColumn("_for", row_for).drop("device_id").select("*", "_for.*").drop("_for")


def _kpi_ratios(days: Column) -> list[Column]:
    """The KPI columns from the raw aggregates; a zero divisor gives NULL."""
    return [
        safe_div("_litres", days).alias("litres_per_day"),
        safe_div("_milkings", days).alias("milkings_per_day"),
        safe_div("_milkings", "_cow_days").alias("milkings_per_cow_day"),
        safe_div("_litres", "_milkings").alias("litres_per_milking"),
        "attach_s", "milking_s", "flow",
        safe_div(F.col("_kickoffs") * 100, "_milkings").alias("kickoff_pct"),
        safe_div(F.col("_incompletes") * 100, "_milkings").alias("incomplete_pct"),
        safe_div(F.col("_milkings") + F.col("_refusals"), days * 24).alias("visits_per_hour"),
        safe_div("_refusals", days).alias("refusals_per_day"),
    ]


def _device_and_total(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Raw aggregates per robot (known devices) and per farm total (all visits), from one pass over the visits."""
    parts = _robot_and_total(_per_cow_day(rows, keys))
    milked = F.when((F.col("_milkings") > 0) & F.col("animal_id").isNotNull(), F.struct("animal_id", "day"))
    means = [F.try_divide(F.sum(f"_{m}_sum"), F.sum(f"_{m}_n")).alias(m) for m in ("attach_s", "milking_s", "flow")]
    return parts.groupBy("farm_id", "device_id", "is_total", *keys).agg(
        F.sum("_litres_sum").alias("_litres"), *means, *[F.sum(c).alias(c) for c in COUNTS],
        F.count_distinct(milked).alias("_cow_days"), F.count_distinct("day").alias("_days"))


def _nan_free(df: DataFrame) -> DataFrame:
    return df.select(*[nan_to_null(c).alias(c) if c in ("litres", "attach_s", "milking_s") else F.col(c)
                       for c in df.columns])


VISIT_COLUMNS = ["visit_id", "farm_id", "device_id", "animal_id", "ts", "refused", "litres",
                 "attach_s", "milking_s", "kickoff", "incomplete"]


def build_robot_kpis(visits: DataFrame, robots: DataFrame,
                     days: int = ROBOT_PERIOD_DAYS) -> DataFrame:
    """Per robot and farm total: throughput and quality KPIs over the robot period."""
    periods = materialized(robot_period(visits, days))
    rows = _nan_free(period_visits(visits.select(*VISIT_COLUMNS), periods))
    kpis = _device_and_total(rows, []).select("farm_id", "device_id", *_kpi_ratios(F.lit(days)))
    names = robots.select("farm_id", "device_id", "robot_name")
    out = (kpis.join(periods.select("farm_id", "period_start", "period_end"), "farm_id")
           .join(names, ["farm_id", "device_id"], "left"))
    return out.select("farm_id", "device_id", "robot_name", "period_start", "period_end", *KPI_COLUMNS)


MONTHLY_KPI_COLUMNS = ["litres_per_day", "milkings_per_day", "litres_per_milking", "kickoff_pct",
                       "incomplete_pct", "refusals_per_day"]


def robot_monthly_kpis(visits: DataFrame) -> DataFrame:
    """Per robot, farm total and calendar month: the KPIs over that month's visits.

    ``days`` is the number of dates in the month with any visit of the
    farm, taken from the total row by a window over a farm's few robots.
    """
    rows = _nan_free(dedupe_visits(visits.select(*VISIT_COLUMNS))).withColumn("day", F.to_date("ts"))
    rows = (rows.withColumn("month", F.date_format("day", "yyyy-MM"))
            .withColumn("is_milking", F.col("refused") == F.lit(False))
            .withColumn("is_refusal", F.col("refused") == F.lit(True)))
    days = F.max(F.when(F.col("is_total"), F.col("_days"))).over(Window.partitionBy("farm_id", "month"))
    agg = _device_and_total(rows, ["month"]).withColumn("_days", days)
    return agg.select("farm_id", "device_id", "month", *_kpi_ratios(F.col("_days"))).select(
        "farm_id", "device_id", "month", *MONTHLY_KPI_COLUMNS)


def robot_grade_history(monthly: DataFrame) -> DataFrame:
    """Per robot and month: grade A, B or C from that month's rates."""
    graded = robot_grade(monthly.where(F.col("device_id").isNotNull()).select(
        "farm_id", "device_id", "month", "incomplete_pct", "kickoff_pct"), keys=["month"])
    return graded.select("farm_id", "device_id", "month", "grade")


def build_robot_state_times(states: DataFrame, visits: DataFrame,
                            days: int = ROBOT_PERIOD_DAYS) -> DataFrame:
    """Per robot and farm total: mean seconds per day in each state over the period.

    States are trimmed and lower-cased; a repeated (device, day, state)
    counts once with its largest seconds.
    """
    periods = materialized(robot_period(visits, days))
    stats = period_stats(periods)
    rows = states.withColumn("state", F.lower(F.trim("state"))).where(F.col("state").isin(*STATES))
    if stats is not None:
        rows = rows.where((F.col("day") >= F.lit(stats.lo)) & (F.col("day") < F.lit(stats.hi)))
    side = F.broadcast(periods) if stats is not None and stats.broadcastable else periods
    rows = rows.join(side, "farm_id").where(
        (F.col("day") >= F.col("period_start")) & (F.col("day") <= F.col("period_end")))
    once = rows.groupBy("farm_id", "device_id", "day", "state").agg(
        F.max(F.nanvl("seconds", F.lit(None).cast("double"))).alias("seconds"))
    sums = [(F.coalesce(F.sum(F.when(F.col("state") == s, F.col("seconds"))), F.lit(0.0)) / days)
            .alias(f"{s}_s") for s in STATES]
    per_device = once.groupBy("farm_id", "device_id").agg(*sums)
    totals = once.groupBy("farm_id").agg(*sums).withColumn("device_id", F.lit(None).cast("long"))
    return per_device.unionByName(totals).select("farm_id", "device_id", *STATE_COLUMNS)


def build_robot_daily(visits: DataFrame, days: int = ROBOT_PERIOD_DAYS) -> DataFrame:
    """Litres milked per robot and day over the period, plus the farm total per day."""
    rows = _nan_free(period_visits(visits.select(
        "visit_id", "farm_id", "device_id", "ts", "refused", "litres"),
        materialized(robot_period(visits, days))))
    by_robot = rows.where(F.col("is_milking")).groupBy("farm_id", "device_id", "day").agg(F.sum("litres").alias("litres"))
    return (_robot_and_total(by_robot).groupBy("farm_id", "device_id", "is_total", "day")
            .agg(F.coalesce(F.sum("litres"), F.lit(0.0)).alias("litres"))
            .select("farm_id", "device_id", "day", "litres"))


def robot_listing(kpis: DataFrame) -> DataFrame:
    """Robot KPI rows, the total first, then robots by id; position per farm."""
    return position_in_small_group(kpis, ["farm_id"], [F.col("device_id").asc_nulls_first()])


def robot_series(daily: DataFrame) -> DataFrame:
    """Daily litres by robot then date, the total series last; position per farm."""
    return position_in_group(daily, ["farm_id"], [F.col("device_id").asc_nulls_last(),
                                                  F.col("day").asc()])


def robot_series_or_total(daily: DataFrame, device_id: int | None = None) -> DataFrame:
    """The series to draw: one robot's, else each farm's total (or its robots without one)."""
    if device_id is not None:
        return daily.where(F.col("device_id") == F.lit(device_id))
    totals = daily.where(F.col("device_id").isNull())
    fallback = daily.where(F.col("device_id").isNotNull()).join(
        totals.select("farm_id").distinct(), "farm_id", "left_anti")
    return totals.unionByName(fallback)


def select_robots(kpis: DataFrame, device_id: int | None = None) -> DataFrame:
    """Headline total and robot list, or only the chosen robot."""
    rows = kpis if device_id is None else kpis.where(F.col("device_id") == F.lit(device_id))
    role = F.when(F.col("device_id").isNull(), F.lit("headline")).otherwise(F.lit("robot"))
    return rows.select("farm_id", "device_id", "robot_name", role.alias("role"))


def _share(c: str) -> Column:
    """Whole % of the farm's best robot (NULL counts as 0); NULL when the best is 0.

    The window spans one farm's robot rows, a few per hundred cows.
    """
    value = zero_if_null(c)
    best = F.max(F.when(F.col("device_id").isNotNull(), value)).over(Window.partitionBy("farm_id"))
    return F.when(F.col("device_id").isNotNull() & (best != 0), whole_half_up(value * 100.0 / best))


def share_of_best_robot(kpis: DataFrame) -> DataFrame:
    """Litres and milkings per day as whole % of the farm's best robot (NULL as 0)."""
    rows = kpis.where(F.col("device_id").isNotNull())
    return rows.select("farm_id", "device_id", _share("litres_per_day").alias("litres_share"),
                       _share("milkings_per_day").alias("milkings_share"))


def _budget_columns() -> list[Column]:
    """Whole-% shares of milking, wash, idle and fault time (NULL seconds as 0)."""
    box, idle, wash, fault = (zero_if_null(f"{s}_s") for s in STATES)
    total = box + wash + idle + fault

    def pct(x: Column) -> Column:
        return F.when(total == 0, F.lit(0)).otherwise(whole_half_up(x / total * 100.0))

    milking = F.when(total == 0, F.lit(0)).otherwise(
        F.greatest(F.lit(0), whole_half_up((box - wash) / total * 100.0)))
    return [milking.alias("milking_pct"), pct(wash).alias("wash_pct"), pct(idle).alias("idle_pct"),
            pct(fault).alias("fault_pct")]


def robot_time_budget(state_times: DataFrame) -> DataFrame:
    """Whole-% shares of milking, wash, idle and fault time (not renormalised)."""
    return state_times.select("farm_id", "device_id", *_budget_columns())


def _grade_columns() -> list[Column]:
    inc, kick = zero_if_null("incomplete_pct"), zero_if_null("kickoff_pct")
    a, b = (inc < 2) & (kick < 4), (inc < 4) & (kick < 6)
    grade = F.when(a, F.lit("A")).when(b, F.lit("B")).otherwise(F.lit("C"))
    label = F.when(a, F.lit("Excelente")).when(b, F.lit("Bueno")).otherwise(F.lit("Mejorable"))
    return [grade.alias("grade"), label.alias("label")]


def robot_grade(kpis: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Grade A, B or C from incomplete and kickoff rates (NULL as 0)."""
    return kpis.select("farm_id", "device_id", *(keys or []), *_grade_columns())


def _alert_columns(fault_pct: Column) -> list[Column]:
    kick, inc, attach = (zero_if_null(c) for c in ("kickoff_pct", "incomplete_pct", "attach_s"))

    def gauge(x: Column, scale: float) -> Column:
        return F.least(F.lit(100), whole_half_up(x / scale * 100.0))

    return [(kick >= 4).alias("kickoff_alert"), (inc >= 2).alias("incomplete_alert"),
            (zero_if_null(fault_pct) > 3).alias("fault_alert"),
            gauge(kick, 10.0).alias("kickoff_gauge"), gauge(inc, 10.0).alias("incomplete_gauge"),
            gauge(attach, 200.0).alias("attach_gauge")]


def _with_state_times(kpis: DataFrame, state_times: DataFrame) -> DataFrame:
    """KPI rows with their state seconds; the NULL device (farm total) matches null-safely."""
    st = state_times.select(F.col("farm_id").alias("_sf"), F.col("device_id").alias("_sd"),
                            *STATE_COLUMNS)
    cond = (kpis["farm_id"] == st["_sf"]) & kpis["device_id"].eqNullSafe(st["_sd"])
    return kpis.join(st, cond, "left").drop("_sf", "_sd")


def robot_alerts(kpis: DataFrame, budget: DataFrame) -> DataFrame:
    """Three threshold flags and three gauges capped at 100 (NULL as 0)."""
    b = budget.select(F.col("farm_id").alias("_bf"), F.col("device_id").alias("_bd"), "fault_pct")
    joined = kpis.join(b, (kpis["farm_id"] == b["_bf"]) & kpis["device_id"].eqNullSafe(b["_bd"]), "left")
    return joined.select("farm_id", "device_id", *_alert_columns(F.col("fault_pct")))


REPORT_COLUMNS = [
    "farm_id", "device_id", "robot_name", *KPI_COLUMNS, *STATE_COLUMNS, "grade", "label",
    "litres_share", "milkings_share", "milking_pct", "wash_pct", "idle_pct", "fault_pct",
    "kickoff_alert", "incomplete_alert", "fault_alert", "kickoff_gauge", "incomplete_gauge",
    "attach_gauge"]


def robot_report(kpis: DataFrame, state_times: DataFrame) -> DataFrame:
    """Every robot row with KPIs (missing as 0), grade, shares, time budget and alerts.

    One null-safe join of KPI rows and state times (one row per robot or
    farm total on each side), then a single projection; the shares use a
    window over each farm's robot rows.
    """
    rows = _with_state_times(kpis, state_times)
    rows = rows.select(
        "farm_id", "device_id", "robot_name", *KPI_COLUMNS,
        *[zero_if_null(c).cast("double").alias(c) for c in STATE_COLUMNS], *_grade_columns(),
        _share("litres_per_day").alias("litres_share"), _share("milkings_per_day").alias("milkings_share"))
    rows = rows.select("*", *_budget_columns())
    rows = rows.select("*", *_alert_columns(F.col("fault_pct")))
    rows = rows.select(*[zero_if_null(c).cast("double").alias(c) if c in KPI_COLUMNS else F.col(c)
                         for c in rows.columns])
    return rows.select(*REPORT_COLUMNS)


def robot_hourly_load(visits: DataFrame, days: int = ROBOT_PERIOD_DAYS) -> DataFrame:
    """Per robot and hour of day over the robot period: milkings, refusals, visits per day.

    Shows when robots are crowded or idle, to tune milking permissions by
    time of day. Visits without a device are left out.
    """
    rows = period_visits(visits.select("visit_id", "farm_id", "device_id", "ts", "refused"),
                         materialized(robot_period(visits, days)))
    agg = (rows.where(F.col("device_id").isNotNull())
           .groupBy("farm_id", "device_id", F.hour("ts").alias("hour"))
           .agg(F.count_if(F.col("is_milking")).alias("milkings"),
                F.count_if(F.col("is_refusal")).alias("refusals")))
    return agg.withColumn("visits_per_day", (F.col("milkings") + F.col("refusals")) / float(days))


def cows_in_milk(daily: DataFrame) -> DataFrame:
    """Cows with days in milk on their farm's newest date or the day before.

    The scan reads the daily records from the day before the stalest farm's
    newest date on.
    """
    newest = sized(daily.groupBy("farm_id").agg(F.to_date(F.max("day")).alias("newest")))
    bounds = newest.agg(F.date_sub(F.min("newest"), 1).alias("lo"), F.date_add(F.max("newest"), 1).alias("hi")).first()
    recent = daily.where(bounds_filter(daily, "day", bounds.lo, bounds.hi)) if bounds.lo else daily
    return (recent.where(F.col("days_in_milk").isNotNull()).join(newest, "farm_id")
            .where(F.to_date("day") >= F.date_sub("newest", 1))
            .select("farm_id", F.coalesce("basic_animal_id", "alt_animal_id").alias("animal_id")).distinct())


def overdue_milkings(visits: DataFrame, daily: DataFrame, animals: DataFrame, hours: float = 12) -> DataFrame:
    """Cows in milk that no robot of their farm has milked for more than ``hours``, and their refused tries since.

    The farm's newest visit is its clock. Only the few overdue cows are joined
    with the visits again, to count refusals.
    """
    key = ["farm_id", "animal_id"]
    clock = sized(visits.groupBy("farm_id").agg(F.max("ts").alias("now")))
    milked = (visits.where((F.col("refused") == F.lit(False)) & F.col("animal_id").isNotNull())
              .groupBy(*key).agg(F.max("ts").alias("last_milking")))
    since = F.timestamp_diff("MICROSECOND", F.col("last_milking"), F.col("now")) / 3.6e9
    overdue = sized(milked.join(clock, "farm_id").withColumn("hours_since", since)
                    .where(F.col("hours_since") > F.lit(float(hours))).join(cows_in_milk(daily), key, "left_semi"))
    refusals = (visits.where(F.col("refused") == F.lit(True)).select(*key, "visit_id", "ts")
                .join(overdue.select(*key, "last_milking"), key).where(F.col("ts") > F.col("last_milking"))
                .groupBy(*key).agg(F.count_distinct("visit_id").alias("refusals_since")))
    return (overdue.join(refusals, key, "left").join(animals.select(*key, "number", "name"), key, "left")
            .select(*key, "number", "name", "last_milking", "hours_since",
                    F.coalesce("refusals_since", F.lit(0)).cast("long").alias("refusals_since")))


def robot_fault_episodes(alarms: DataFrame, visits: DataFrame) -> DataFrame:
    """Per robot, every unbroken fault: alarms that overlap or touch, also by way of others, are one.

    An alarm that was never cleared ends with the robot's next milking, found in
    one ordered pass over the robot's alarms and milkings; without one it is
    still open. Windows hold one robot's records each.
    """
    robot = ["farm_id", "device_id"]
    once = alarms.dropDuplicates(["alarm_id"]).select(*robot, "alarm_id", "raised_at", "cleared_at", "code")
    lost = once.where("cleared_at is null").select(*robot, "alarm_id", F.col("raised_at").alias("ts"))
    milkings = (visits.where(F.col("refused") == F.lit(False)).select(*robot, F.lit(None).cast("long").alias("alarm_id"), "ts")
                .join(lost.select(*robot).distinct(), robot, "left_semi"))
    # Backwards in time; at the same moment the alarm comes first, so it sees later milkings only.
    back = Window.partitionBy(*robot).orderBy(F.desc("ts"), F.col("alarm_id").isNull())
    milked = F.last(F.when(F.col("alarm_id").isNull(), F.col("ts")), ignorenulls=True).over(back)
    resumed = milkings.unionByName(lost).select("alarm_id", milked.alias("resumed_at")).where("alarm_id is not null")
    never = F.lit("9999-12-31").cast("timestamp_ntz")
    spans = once.join(resumed, "alarm_id", "left").withColumn(
        "end", F.greatest("raised_at", F.coalesce("cleared_at", "resumed_at", never)))

    order = Window.partitionBy(*robot).orderBy("raised_at", "alarm_id")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = spans.withColumn("apart", F.coalesce(F.col("raised_at") > reached, F.lit(True)).cast("int"))
    faults = marked.withColumn("fault", F.sum("apart").over(order)).groupBy(*robot, "fault").agg(
        F.min("raised_at").alias("started_at"), F.nullif(F.max("end"), never).alias("ended_at"),
        F.count("*").alias("alarms"), F.array_sort(F.collect_set("code")).alias("codes"))

    def apart(start: Column, end: Column, unit: float) -> Column:
        return F.timestamp_diff("MICROSECOND", start, end) / unit

    previous = F.lag("ended_at").over(Window.partitionBy(*robot).orderBy("started_at"))
    return faults.select(*robot, "started_at", "ended_at", apart(F.col("started_at"), F.col("ended_at"), 6e7).alias("minutes"),
                         "alarms", "codes", apart(previous, F.col("started_at"), 3.6e9).alias("hours_since_previous"))
