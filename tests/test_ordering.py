"""Distributed positions equal a window row_number, also with one hot group."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from herdspark.functions.ordering import position_in_group


def test_positions_match_row_number(spark):
    # A third of the rows belong to one group, as with a very large farm.
    df = spark.range(0, 30000, 1, 12).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("g"), (F.col("id") % 17).cast("string"))).alias("g"),
        (F.col("id") * 7919 % 1000).alias("v"), F.col("id"))
    order = [F.col("v").asc(), F.col("id").asc()]
    got = position_in_group(df, ["g"], order).select("id", "position")
    want = df.select("id", F.row_number().over(Window.partitionBy("g").orderBy(*order)).alias("position"))
    assert got.exceptAll(want).count() == 0 and got.count() == 30000
