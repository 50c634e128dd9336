"""The 30-day reporting period and the range join that applies it.

Each farm's period is anchored on its own newest daily record: the newest
day itself is excluded, so ``period_start <= t < end_exclusive`` where
``end_exclusive`` is the date of that record and ``period_start`` is 30
days earlier. The clock is never used.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIOD_DAYS = 30
# Period tables hold one small row per farm (an id and two dates). Up to
# this many rows (well under 100 MB) they are broadcast to the fact scans.
MAX_BROADCAST_PERIODS = 1_000_000
# Rows of events or cows that are broadcast. They are wider, and Spark's driver
# holds them several times while it sends them out.
MAX_BROADCAST_ROWS = 250_000


def reporting_period(daily: DataFrame, days: int = PERIOD_DAYS) -> DataFrame:
    """One row per farm: ``farm_id, period_start, period_end, end_exclusive``.

    The anchor is the newest ``day`` over all the farm's rows, rows without
    an animal id included. A partial+final hash aggregate on ``farm_id``:
    the map side reduces every file split to one row per farm, so the large
    cooperative farm does not skew the shuffle.
    """
    anchor = (daily.where(F.col("day").isNotNull())
              .groupBy("farm_id").agg(F.to_date(F.max("day")).alias("end_exclusive")))
    return anchor.select(
        "farm_id",
        F.date_sub("end_exclusive", days).alias("period_start"),
        F.date_sub("end_exclusive", 1).alias("period_end"),
        "end_exclusive")


def reporting_period_from_history(history: DataFrame, days: int = PERIOD_DAYS,
                                  keyless: DataFrame | None = None) -> DataFrame:
    """:func:`reporting_period` on the daily history partitioned by ``farm_id`` and ``month``.

    The newest month of each farm needs only the partition columns; the
    distinct newest months (at most the months of history) reach the scan
    as a literal partition filter, and a semi-join on (farm, month) keeps
    each farm's own newest month. So the anchor reads one month per farm
    instead of the whole history. The newest-month table has one row per
    farm. ``keyless`` (the quarantined rows without an animal id, which
    also anchor the period) is scanned whole; it holds few rows.
    """
    newest = history.groupBy("farm_id").agg(F.max("month").alias("month"))
    months = sorted(r["month"] for r in newest.select("month").distinct().collect()
                    if r["month"] is not None)
    rows = history.where(F.col("month").isin(months)).join(
        newest, ["farm_id", "month"], "left_semi").select("farm_id", "day")
    if keyless is not None:
        rows = rows.unionByName(keyless.select("farm_id", F.to_date("day").alias("day")))
    return reporting_period(rows, days)


def fixed_period(as_of: dt.date | str, days: int = PERIOD_DAYS) -> tuple[dt.date, dt.date]:
    """``(period_start, end_exclusive)`` of a period ending before ``as_of``."""
    end = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    return end - dt.timedelta(days=days), end


def _as_ts(c):
    return F.col(c).cast("timestamp_ntz") if isinstance(c, str) else c.cast("timestamp_ntz")


def _day_start(day: dt.date):
    """Midnight of ``day`` as a zone-free timestamp literal."""
    return F.lit(day).cast("timestamp_ntz")


@dataclass(frozen=True)
class PeriodStats:
    """Earliest start, latest exclusive end and number of farm periods."""

    lo: dt.date
    hi: dt.date
    periods: int

    @property
    def broadcastable(self) -> bool:
        return self.periods <= MAX_BROADCAST_PERIODS


def materialized(periods: DataFrame) -> DataFrame:
    """The period table written once to the shared checkpoint folder.

    The anchor scans a column of the whole daily table; checkpointing its
    one-row-per-farm result lets the bounds job and the report reuse it
    instead of scanning twice.
    """
    from herdspark.session import use_checkpoint_dir

    use_checkpoint_dir(periods.sparkSession)
    return periods.checkpoint(eager=True)


def sized(table: DataFrame) -> DataFrame:
    """A narrow table (one row per farm, event or cow) written once, and broadcast to its joins if it is small.

    The other side of a join then stays where it is: no farm's records meet in
    one task. Beyond the counted limit both sides are shuffled by the join's
    keys. The planner is not asked: it judges by the size of the files read, and
    would broadcast a table that has grown to many times that.
    """
    table = materialized(table)
    return F.broadcast(table) if table.count() <= MAX_BROADCAST_ROWS else table.hint("merge")


def period_stats(periods: DataFrame) -> PeriodStats | None:
    """Bounds and size of a period table, from one scalar row on the driver.

    Used as literal filters, the bounds reach the Parquet scan (row-group
    statistics, month partitions), so a 30-day report reads a couple of
    months of history instead of years. The row count is the size check
    that allows broadcasting the periods.
    """
    row = periods.agg(F.min("period_start").alias("lo"), F.max("end_exclusive").alias("hi"),
                      F.count(F.lit(1)).alias("n")).first()
    if row is None or row["lo"] is None:
        return None
    return PeriodStats(row["lo"], row["hi"], row["n"])


def bounds_filter(facts: DataFrame, time_col: str, lo: dt.date, hi: dt.date):
    """``lo <= t < hi`` as literal predicates on the bare column (so Parquet gets them).

    A date column is compared with dates, a timestamp with midnights; a
    ``month`` partition column (``yyyy-MM``) is bounded too, for pruning.
    """
    c = F.col(time_col)
    if dict(facts.dtypes)[time_col] == "date":
        cond = (c >= F.lit(lo)) & (c < F.lit(hi))
    else:
        cond = (c >= _day_start(lo)) & (c < _day_start(hi))
    if "month" in facts.columns:
        last = hi - dt.timedelta(days=1)
        cond = cond & (F.col("month") >= F.lit(lo.strftime("%Y-%m"))) & (
            F.col("month") <= F.lit(last.strftime("%Y-%m")))
    return cond


def in_period(facts: DataFrame, periods: DataFrame, time_col: str,
              stats: PeriodStats | None = None) -> DataFrame:
    """Keep fact rows inside their farm's period and attach the period columns.

    ``periods`` holds one row per farm. With ``stats`` (see
    :func:`period_stats`; computed here when omitted) the global bounds are
    applied as literal predicates that reach the scan, and a period table
    within the size limit is broadcast, so the fact rows are never
    shuffled by farm (which would put the large farm in one task); beyond
    the limit the planner's join, with skew splitting, is used.
    """
    stats = period_stats(periods) if stats is None else stats
    if stats is None:
        return facts.join(periods, "farm_id").where(F.lit(False))
    facts = facts.where(bounds_filter(facts, time_col, stats.lo, stats.hi))
    side = F.broadcast(periods) if stats.broadcastable else periods
    if dict(facts.dtypes)[time_col] == "date":
        t, start, end = F.col(time_col), F.col("period_start"), F.col("end_exclusive")
    else:
        t, start, end = _as_ts(time_col), _as_ts("period_start"), _as_ts("end_exclusive")
    return facts.join(side, "farm_id").where((t >= start) & (t < end))


def in_fixed_period(facts: DataFrame, time_col: str, start: dt.date, end: dt.date) -> DataFrame:
    """Rows with ``start <= t < end`` for every farm, as literal (pushed) predicates."""
    return (facts.where(bounds_filter(facts, time_col, start, end))
            .withColumn("period_start", F.lit(start))
            .withColumn("end_exclusive", F.lit(end)))
