"""Streams over files arriving in several batches, with a restart, equal the batch results."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from herdspark.streaming import herd as stream_herd
from herdspark.streaming import robots as stream_robots
from herdspark.operators import triage
from herdspark.sources.tables import FarmTables


def _split_by_sync(spark, df, order_col, parts, folder):
    """Write ``df`` as ``parts`` files in ``order_col`` order, like syncs arriving."""
    ranked = df.withColumn("_b", F.ntile(parts).over(Window.orderBy(order_col)))
    for b in range(1, parts + 1):
        ranked.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(f"{folder}/part{b:02d}")
    return [f"{folder}/part{b:02d}" for b in range(1, parts + 1)]


def test_daily_litres_with_restart_equal_batch(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    visits = FarmTables(spark, base).robot_visits
    tmp = tempfile.mkdtemp(prefix="stream-")
    parts = _split_by_sync(spark, visits, "synced_at", 4, f"{tmp}/staged")
    src = f"{tmp}/incoming"
    os.makedirs(src)
    for p in parts[:2]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(src, os.path.basename(p) + f))
    sink, ckpt = f"{tmp}/sink", f"{tmp}/ckpt"
    stream_robots.start_robot_daily_litres(spark, src, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    for p in parts[2:]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(src, os.path.basename(p) + f))
    stream_robots.start_robot_daily_litres(spark, src, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    stream_robots.start_robot_daily_litres(spark, src, sink, ckpt).awaitTermination()
    got = stream_robots.robot_daily_litres(spark, sink)
    ok = visits.where(F.col("synced_at") <= F.col("ts") + F.expr("INTERVAL 7 days")).dropDuplicates(
        ["visit_id"]).where(F.col("refused") == F.lit(False)).withColumn("day", F.to_date("ts"))
    per_device = ok.where(F.col("device_id").isNotNull()).groupBy("farm_id", "device_id", "day").agg(
        F.coalesce(F.sum("litres"), F.lit(0.0)).alias("litres"))
    totals = ok.groupBy("farm_id", "day").agg(F.coalesce(F.sum("litres"), F.lit(0.0)).alias("litres")) \
        .withColumn("device_id", F.lit(None).cast("long"))
    want = per_device.unionByName(totals).select("farm_id", "device_id", "day", F.round("litres", 6).alias("l"))
    got = got.select("farm_id", "device_id", "day", F.round("litres", 6).alias("l"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_triage_stream_equals_batch_triage(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    t = FarmTables(spark, base)
    tmp = tempfile.mkdtemp(prefix="triage-stream-")
    stream_herd.start_cow_triage_stream(
        spark, f"{base}/animal_daily.parquet", f"{base}/robot_scores.parquet",
        f"{base}/milk_diversions.parquet", f"{base}/animals.parquet", f"{tmp}/landing", f"{tmp}/cows",
        f"{tmp}/ckpt").awaitTermination()
    got = stream_herd.cows_table(spark, f"{tmp}/cows", f"{tmp}/landing")
    want = triage.cow_triage(t.animal_daily, t.animals, t.robot_scores, t.milk_diversions)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_history_upsert_does_not_depend_on_arrival_order(spark, odd_dir):
    daily = FarmTables(spark, odd_dir).animal_daily
    results = []
    for order in ("synced_first", "reversed"):
        tmp = tempfile.mkdtemp(prefix=f"upsert-{order}-")
        ordered = daily.withColumn("_o", F.xxhash64(*daily.columns))
        if order == "reversed":
            ordered = ordered.withColumn("_o", -F.col("_o"))
        parts = _split_by_sync(spark, ordered, "_o", 3, f"{tmp}/staged")
        src = f"{tmp}/incoming"
        os.makedirs(src)
        for p in parts:
            for f in os.listdir(p):
                if f.endswith(".parquet"):
                    os.link(os.path.join(p, f), os.path.join(src, os.path.basename(p) + f))
        stream_herd.start_daily_history_upsert(spark, src, f"{tmp}/h", f"{tmp}/q", f"{tmp}/c",
                                               max_files_per_trigger=1).awaitTermination()
        # A replay of everything changes nothing.
        stream_herd.start_daily_history_upsert(spark, src, f"{tmp}/h", f"{tmp}/q", f"{tmp}/c2").awaitTermination()
        results.append(_rows(stream_herd.daily_history(spark, f"{tmp}/h")))
    assert results[0] == results[1]
    cols = stream_herd.UPSERT_COLUMNS
    keyed = daily.withColumn("animal_id", F.coalesce("basic_animal_id", "alt_animal_id")).where(
        F.col("animal_id").isNotNull()).withColumn("day", F.to_date("day"))
    keyed = keyed.select(*[F.nanvl(c, F.lit(None).cast("double")).alias(c)
                           if dict(keyed.dtypes)[c] == "double" else F.col(c) for c in cols])
    want = keyed.groupBy("farm_id", "animal_id", "day").agg(F.max(F.struct(*cols)).alias("b")).select("b.*")
    assert results[0] == _rows(want)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_triage_stream_over_several_batches_with_restart(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    t = FarmTables(spark, base)
    tmp = tempfile.mkdtemp(prefix="triage-batches-")
    sources = {}
    for name, df, col in (("daily", t.animal_daily, "day"), ("scores", t.robot_scores, "ts"),
                          ("diversions", t.milk_diversions, "ts")):
        parts = _split_by_sync(spark, df, col, 3, f"{tmp}/staged-{name}")
        src = f"{tmp}/in-{name}"
        os.makedirs(src)
        sources[name] = (src, parts)

    def deliver(upto):
        for src, parts in sources.values():
            for p in parts[:upto]:
                for f in os.listdir(p):
                    target = os.path.join(src, os.path.basename(p) + f)
                    if f.endswith(".parquet") and not os.path.exists(target):
                        os.link(os.path.join(p, f), target)

    def run():
        stream_herd.start_cow_triage_stream(
            spark, sources["daily"][0], sources["scores"][0], sources["diversions"][0],
            f"{base}/animals.parquet", f"{tmp}/landing", f"{tmp}/cows", f"{tmp}/ckpt",
            max_files_per_trigger=1).awaitTermination()

    deliver(1)
    run()
    deliver(3)
    run()
    got = stream_herd.cows_table(spark, f"{tmp}/cows", f"{tmp}/landing")
    want = triage.cow_triage(t.animal_daily, t.animals, t.robot_scores, t.milk_diversions)
    assert _rows(got) == _rows(want)


def test_cows_leave_the_stream_table_when_their_period_passes(spark, data_root):
    import datetime as dt

    from builders import anchor_row, base_cow
    from herdspark.schemas import ANIMAL_DAILY, ANIMALS, MILK_DIVERSIONS, ROBOT_SCORES

    tmp = tempfile.mkdtemp(prefix="triage-empty-")
    for name, schema in (("daily", ANIMAL_DAILY), ("scores", ROBOT_SCORES), ("div", MILK_DIVERSIONS)):
        os.makedirs(f"{tmp}/{name}")
    spark.createDataFrame([(1, "F1", 501, "Cow", "R")], ANIMALS).write.parquet(f"{tmp}/animals")
    spark.createDataFrame([], ROBOT_SCORES).write.mode("overwrite").parquet(f"{tmp}/scores/a")
    spark.createDataFrame([], MILK_DIVERSIONS).write.mode("overwrite").parquet(f"{tmp}/div/a")
    spark.createDataFrame(base_cow() + [anchor_row()], ANIMAL_DAILY).write.parquet(f"{tmp}/daily/b1")

    def run():
        stream_herd.start_cow_triage_stream(
            spark, f"{tmp}/daily/*", f"{tmp}/scores/*", f"{tmp}/div/*", f"{tmp}/animals",
            f"{tmp}/landing", f"{tmp}/cows", f"{tmp}/ckpt").awaitTermination()

    run()
    assert stream_herd.cows_table(spark, f"{tmp}/cows", f"{tmp}/landing").count() == 1
    # A later sync with only a keyless row moves the period past every cow row.
    spark.createDataFrame([anchor_row(end=dt.date(2024, 4, 1))], ANIMAL_DAILY).write.parquet(f"{tmp}/daily/b2")
    run()
    assert stream_herd.cows_table(spark, f"{tmp}/cows", f"{tmp}/landing").count() == 0


def test_a_future_dated_visit_makes_no_other_visit_late(spark):
    """Farm B's clock is half a year ahead in one visit; farm A's visits of the next days still count."""
    import datetime as dt

    from herdspark.schemas import ROBOT_VISITS

    tmp, start = tempfile.mkdtemp(prefix="stream-clock-"), dt.datetime(2024, 3, 1, 6)

    def visit(number, farm, ts, synced):
        return (number, farm, 1, number, ts, False, 10.0, 60.0, 400.0, False, False, synced)

    batches = [[visit(1, "A", start, start), visit(2, "B", start + dt.timedelta(days=180), start)],
               [visit(3, "A", start + dt.timedelta(days=1), start + dt.timedelta(days=1))],
               [visit(4, "A", start + dt.timedelta(days=2), start + dt.timedelta(days=2))]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, ROBOT_VISITS).coalesce(1).write.parquet(f"{tmp}/in/b{i}")
        stream_robots.start_robot_daily_litres(spark, f"{tmp}/in/*", f"{tmp}/sink", f"{tmp}/c").awaitTermination()
        stream_robots.start_robot_day_counts(spark, f"{tmp}/in/*", f"{tmp}/counts", f"{tmp}/c2").awaitTermination()
    litres = stream_robots.robot_daily_litres(spark, f"{tmp}/sink").where("farm_id = 'A' and device_id = 1")
    assert sorted(r.day.day for r in litres.collect()) == [1, 2, 3]
    counts = stream_robots.robot_day_counts(spark, f"{tmp}/counts").where("farm_id = 'A'")
    assert sorted(r.day.day for r in counts.collect()) == [1, 2, 3]
