"""Hand-worked triage cases: thresholds, rounding, NULLs and period edges."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from builders import anchor_row, base_cow, daily_row, tables
from herdspark.operators.triage import cow_triage


def triage(spark, daily, **kw):
    d, a, s, m, _ = tables(spark, daily, **kw)
    return {r["animal_id"]: r for r in cow_triage(d, a, s, m).collect()}


def test_base_cow_is_low_priority(spark):
    row = triage(spark, base_cow() + [anchor_row()])[1]
    assert row["daily_yield"] == Decimal("30.00")
    assert row["feed_efficiency"] == Decimal("1.50")
    assert row["diverted_milk"] == Decimal("0.00")
    assert row["robot_rank"] is None
    assert (row["priority"], row["reasons"]) == ("Baja", "")
    assert row["period_start"] == dt.date(2024, 1, 1) and row["period_end"] == dt.date(2024, 1, 30)


def test_rows_outside_the_period_are_ignored(spark):
    extra = [daily_row(day=dt.date(2023, 12, 31), milk_yield=500.0),
             daily_row(day=dt.date(2024, 1, 31), milk_yield=500.0)]
    row = triage(spark, base_cow() + extra)[1]
    assert row["daily_yield"] == Decimal("30.00") and row["days_with_data"] == 30


def test_alternative_id_is_used_when_basic_is_missing(spark):
    rows = [daily_row(animal=None, alt=7, day=r_day) for r_day in
            [dt.date(2024, 1, 31) - dt.timedelta(days=i + 1) for i in range(30)]]
    out = triage(spark, rows + [anchor_row()])
    assert out[7]["priority"] == "Baja"


def test_few_days_cap_priority_at_medium_but_list_every_reason(spark):
    row = triage(spark, base_cow(days=19, relative_yield=70.0) + [anchor_row()])[1]
    assert row["daily_yield"] == Decimal("19.00")
    assert row["priority"] == "Media"
    assert row["reasons"] == "Pocos dias con dato; Rendimiento bajo; "


def test_low_relative_yield_with_enough_days_is_high(spark):
    row = triage(spark, base_cow(days=20, relative_yield=70.0) + [anchor_row()])[1]
    assert row["daily_yield"] == Decimal("20.00") and row["priority"] == "Alta"


def test_rules_test_rounded_values(spark):
    row = triage(spark, base_cow(relative_yield=79.996) + [anchor_row()])[1]
    assert row["relative_yield"] == Decimal("80.00") and row["priority"] == "Baja"


@pytest.mark.parametrize("column,total,pct,priority", [
    ("incompletes", 6, Decimal("10.00"), "Alta"),
    ("kickoffs", 6, Decimal("10.00"), "Alta"),
    ("kickoffs", 5, Decimal("8.33"), "Baja"),
])
def test_incident_rates(spark, column, total, pct, priority):
    rows = base_cow()
    rows[:total] = [daily_row(day=dt.date(2024, 1, 31) - dt.timedelta(days=i + 1), **{column: 1})
                    for i in range(total)]
    row = triage(spark, rows + [anchor_row()])[1]
    assert row["kickoff_pct" if column == "kickoffs" else "incomplete_pct"] == pct
    assert row["priority"] == priority


def test_high_cells(spark):
    assert triage(spark, base_cow(cell_count=300.0) + [anchor_row()])[1]["priority"] == "Alta"


@pytest.mark.parametrize("litres,priority", [(0.01, "Media"), (0.004, "Baja")])
def test_diverted_milk_after_rounding(spark, litres, priority):
    diversion = [("F1", 1, dt.datetime(2024, 1, 10, 8), litres)]
    assert triage(spark, base_cow() + [anchor_row()], diversions=diversion)[1]["priority"] == priority


@pytest.mark.parametrize("rank,priority", [(69.99, "Media"), (70.0, "Baja")])
def test_robot_rank(spark, rank, priority):
    score = [("F1", 1, dt.datetime(2024, 1, 10, 8), 3, rank)]
    assert triage(spark, base_cow() + [anchor_row()], scores=score)[1]["priority"] == priority


def test_no_milkings_and_no_dry_matter_give_null_rates(spark):
    row = triage(spark, base_cow(milkings=0, dry_matter=0.0) + [anchor_row()])[1]
    assert row["kickoff_pct"] is None and row["incomplete_pct"] is None
    assert row["feed_efficiency"] is None and row["priority"] == "Baja"


@pytest.mark.parametrize("number", [0, 999999, None])
def test_placeholder_numbers_are_not_listed(spark, number):
    animals = [(1, "F1", number, "Cow", "R")]
    assert triage(spark, base_cow() + [anchor_row()], animals=animals) == {}


def test_unknown_animal_is_not_listed(spark):
    animals = [(2, "F1", 55, "Other", "R")]
    assert triage(spark, base_cow() + [anchor_row()], animals=animals) == {}


def test_same_animal_id_on_two_farms_has_its_own_period(spark):
    daily = (base_cow() + [anchor_row()]
             + base_cow(farm="F2", end=dt.date(2023, 1, 31), milk_yield=10.0)
             + [anchor_row(farm="F2", end=dt.date(2023, 1, 31))])
    animals = [(1, "F1", 11, "A", "R"), (1, "F2", 22, "B", "R")]
    d, a, s, m, _ = tables(spark, daily, animals=animals)
    rows = {r["farm_id"]: r for r in cow_triage(d, a, s, m).collect()}
    assert rows["F1"]["daily_yield"] == Decimal("30.00")
    assert rows["F2"]["daily_yield"] == Decimal("10.00")
    assert rows["F2"]["period_start"] == dt.date(2023, 1, 1)


def test_nan_counts_as_missing(spark):
    row = triage(spark, base_cow(cell_count=float("nan")) + [anchor_row()])[1]
    assert row["cell_count"] is None and row["priority"] == "Baja"


def test_priority_is_low_exactly_when_there_are_no_reasons(spark, odd_dir):
    from herdspark.plans.reports import cow_triage as report
    for row in report(spark, odd_dir).collect():
        assert (row["priority"] == "Baja") == (row["reasons"] == "")


def test_another_farm_does_not_change_a_farms_triage(spark):
    def rows_of(daily):
        d, a, s, m, _ = tables(spark, daily)
        return {(r["farm_id"], r["animal_id"]): r for r in cow_triage(d, a, s, m).collect()}

    alone = rows_of(base_cow() + [anchor_row()])
    other = base_cow(farm="F9", animal=1, kickoffs=1, end=dt.date(2024, 3, 1))
    together = rows_of(base_cow() + [anchor_row()] + other + [anchor_row(farm="F9", end=dt.date(2024, 3, 1))])
    assert together[("F1", 1)] == alone[("F1", 1)]
    assert together[("F9", 1)]["priority"] == "Alta"


def test_fresh_cow_watch_flags_early_lactation_problems(spark):
    from herdspark.operators.herd import fresh_cow_watch

    daily = (base_cow(animal=1, days_in_milk=10, relative_yield=70.0)
             + base_cow(animal=2, days_in_milk=10)
             + base_cow(animal=3, days_in_milk=120, relative_yield=70.0) + [anchor_row()])
    d, a, s, m, _ = tables(spark, daily)
    flagged = {r["animal_id"] for r in fresh_cow_watch(cow_triage(d, a, s, m)).collect()}
    assert flagged == {1}
