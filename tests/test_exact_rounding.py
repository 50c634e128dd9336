"""Scores and ratios round half-up on their exact value."""

from __future__ import annotations

import random
from fractions import Fraction

from pyspark.sql import functions as F

from herdspark.functions.numeric import exact_ratio, to_cents
from herdspark.operators.peers import RANKED_MEASURES, composite_score


def test_efficiency_is_rounded_once(spark):
    df = spark.sql("SELECT CAST(898.42 AS decimal(10,2)) AS a, CAST(600.95 AS decimal(10,2)) AS b")
    assert str(df.select(to_cents(exact_ratio("a", "b"))).first()[0]) == "1.49"


def test_scores_equal_exact_fractions_for_many_peer_counts(spark):
    rng = random.Random(4)
    for peers in (1, 2, 3, 13, 41, 101, 257):
        steps = [[rng.randrange(peers) for _ in RANKED_MEASURES] for _ in range(peers)]
        rows = [(i, *[100.0 * s / (peers - 1) if peers > 1 else 0.0 for s in row]) for i, row in enumerate(steps)]
        frame = spark.createDataFrame(rows, ["i", *[m.output for m in RANKED_MEASURES]])
        found = {r.i: r.score for r in frame.select("i", composite_score().alias("score")).collect()}
        for i, row in enumerate(steps):
            exact = sum(Fraction(round(100 * m.weight)) * s for m, s in zip(RANKED_MEASURES, row)) / max(peers - 1, 1)
            assert found[i] == int(exact * 10 + Fraction(1, 2)) / 10


def test_values_too_large_for_cents_fail(spark):
    import pytest

    assert to_cents(F.lit(99_999_999.994)) is not None
    with pytest.raises(Exception, match="does not fit"):
        spark.range(1).select(to_cents(F.lit(1e9) + F.col("id"))).collect()
