"""Declared schemas of the raw farm tables.

Sources are always read with these schemas, never with inference, so a
drifting file fails fast instead of silently changing a type.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _D, _B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
_TS, _DATE = T.TimestampNTZType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


FARMS = _struct(("farm_id", _S), ("name", _S), ("last_sync", _TS), ("active", _B))

ANIMALS = _struct(("animal_id", _L), ("farm_id", _S), ("number", _L), ("name", _S),
                  ("registration", _S))

ANIMAL_DAILY = _struct(
    ("farm_id", _S), ("basic_animal_id", _L), ("alt_animal_id", _L), ("day", _TS),
    ("group_id", _I), ("lactation", _I), ("repro_status", _I), ("days_in_milk", _I),
    ("milk_yield", _D), ("relative_yield", _D), ("milkings", _I), ("kickoffs", _I),
    ("incompletes", _I), ("conductivity", _D), ("cell_count", _D), ("fat", _D),
    ("protein", _D), ("feed", _D), ("dry_matter", _D), ("refusals", _I), ("duration_s", _D))

ROBOT_SCORES = _struct(("farm_id", _S), ("animal_id", _L), ("ts", _TS), ("adaptability", _I),
                       ("robot_rank", _D))

MILK_DIVERSIONS = _struct(("farm_id", _S), ("animal_id", _L), ("ts", _TS),
                          ("diverted_milk", _D))

MILKING_ROBOTS = _struct(("device_id", _L), ("farm_id", _S), ("robot_name", _S),
                         ("installed_on", _DATE))

ROBOT_VISITS = _struct(
    ("visit_id", _L), ("farm_id", _S), ("device_id", _L), ("animal_id", _L), ("ts", _TS),
    ("refused", _B), ("litres", _D), ("attach_s", _D), ("milking_s", _D), ("kickoff", _B),
    ("incomplete", _B), ("synced_at", _TS))

CALVINGS = _struct(("farm_id", _S), ("animal_id", _L), ("calved_on", _DATE), ("lactation", _I),
                   ("difficulty", _I))

ROBOT_STATES = _struct(("device_id", _L), ("farm_id", _S), ("day", _DATE), ("state", _S),
                       ("seconds", _D))

ROBOT_ALARMS = _struct(("alarm_id", _L), ("farm_id", _S), ("device_id", _L), ("raised_at", _TS), ("cleared_at", _TS),
                       ("code", _I))

RAW_TABLES: dict[str, T.StructType] = {
    "farms": FARMS,
    "animals": ANIMALS,
    "animal_daily": ANIMAL_DAILY,
    "robot_scores": ROBOT_SCORES,
    "milk_diversions": MILK_DIVERSIONS,
    "milking_robots": MILKING_ROBOTS,
    "robot_visits": ROBOT_VISITS,
    "robot_states": ROBOT_STATES,
    "calvings": CALVINGS,
    "robot_alarms": ROBOT_ALARMS,
}

# The cleaned daily history written by the ingest job: one resolved animal
# id and a calendar date instead of the two source ids and the timestamp.
DAILY_HISTORY = _struct(
    ("farm_id", _S), ("animal_id", _L), ("day", _DATE), ("group_id", _I), ("lactation", _I),
    ("repro_status", _I), ("days_in_milk", _I), ("milk_yield", _D), ("relative_yield", _D),
    ("milkings", _I), ("kickoffs", _I), ("incompletes", _I), ("conductivity", _D),
    ("cell_count", _D), ("fat", _D), ("protein", _D), ("feed", _D), ("dry_matter", _D),
    ("refusals", _I), ("duration_s", _D))

# The triage list as it is stored and served.
_C = T.DecimalType(10, 2)
COWS_TABLE = _struct(
    ("farm_id", _S), ("animal_id", _L), ("number", _L), ("name", _S), ("registration", _S),
    ("period_start", _DATE), ("period_end", _DATE), ("days_with_data", _L), ("group_id", _I),
    ("lactation", _I), ("days_in_milk", _I), ("daily_yield", _C), ("relative_yield", _C),
    ("milkings_per_day", _C), ("kickoff_pct", _C), ("incomplete_pct", _C), ("conductivity", _C),
    ("cell_count", _C), ("fat", _C), ("protein", _C), ("feed_efficiency", _C), ("diverted_milk", _C),
    ("adaptability", _C), ("robot_rank", _C), ("priority", _S), ("reasons", _S))

STATE_HISTORY = _struct(
    ("farm_id", _S), ("animal_id", _L), ("valid_from", _DATE), ("valid_to", _DATE), ("group_id", _I),
    ("lactation", _I), ("repro_status", _I), ("diverted_milk", _D))

MONTHLY_PRODUCTION = _struct(
    ("farm_id", _S), ("period", _S), ("avg_yield", _D), ("milkings_per_day", _D),
    ("refusals_per_day", _D), ("incompletes_per_day", _D))
TRIAGE_BACKFILL = _struct(("farm_id", _S), ("month", _S), ("priority", _S), ("cows", _L))
