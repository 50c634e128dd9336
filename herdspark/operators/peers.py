"""Peer benchmark and scorecard: how each active farm compares with the others.

All tables here hold one row per farm (or per farm and dimension), so the
windows over all peers stay as large as the number of farms. The herd
aggregates are reduced to one row per farm *before* the joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdspark.functions.numeric import half_up, whole_half_up
from herdspark.operators.herd import HERD_MEANS

PEER_COLUMNS = ["farm_id", "name", "avg_yield", "milkings_per_day", "refusals_per_day",
                "incompletes_per_day", *HERD_MEANS, "cows", "high_priority_cows"]


def peer_group(farms: DataFrame, kpis: DataFrame, herd: DataFrame) -> DataFrame:
    """Active farms that have KPIs, with their herd aggregates when they have cows."""
    active = farms.where(F.col("active") == F.lit(True)).select("farm_id", "name")
    kpi = kpis.select("farm_id", "avg_yield", "milkings_per_day", "refusals_per_day",
                      "incompletes_per_day")
    out = active.join(kpi, "farm_id").join(herd, "farm_id", "left")
    return out.select(*[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        if c in ("cows", "high_priority_cows") else F.col(c) for c in PEER_COLUMNS])


@dataclass(frozen=True)
class RankedMeasure:
    """A percent-rank input: its column, sort direction, where NULL sorts, weight."""

    output: str
    column: str
    ascending: bool
    nulls_first: bool
    weight: float

    def order(self) -> Column:
        c = F.col(self.column)
        if self.ascending:
            return c.asc_nulls_first() if self.nulls_first else c.asc_nulls_last()
        return c.desc_nulls_first() if self.nulls_first else c.desc_nulls_last()


# The six ranked measures. A higher rank is better; a missing yield,
# milkings, kickoff or cell value sorts last and so ranks best.
RANKED_MEASURES: tuple[RankedMeasure, ...] = (
    RankedMeasure("rank_yield", "avg_yield", True, False, 0.35),
    RankedMeasure("rank_milkings", "milkings_per_day", True, False, 0.15),
    RankedMeasure("rank_refusals", "refusals_per_day", False, True, 0.15),
    RankedMeasure("rank_incompletes", "incompletes_per_day", False, True, 0.15),
    RankedMeasure("rank_kickoffs", "kickoff_mean", False, False, 0.10),
    RankedMeasure("rank_cells", "cell_count_mean", False, False, 0.10),
)


def peer_percent_ranks(peers: DataFrame,
                       measures: tuple[RankedMeasure, ...] = RANKED_MEASURES) -> DataFrame:
    """Per peer, ``100 * (r - 1) / (n - 1)`` for each measure; 0 for a lone farm."""
    n = F.count(F.lit(1)).over(Window.partitionBy())
    out = peers
    for m in measures:
        r = F.rank().over(Window.orderBy(m.order()))
        out = out.withColumn(m.output, F.when(n > 1, 100.0 * (r - 1) / (n - 1)).otherwise(F.lit(0.0)))
    return out


def composite_score(measures: tuple[RankedMeasure, ...] = RANKED_MEASURES) -> Column:
    """Weighted sum of the percent ranks, half-up to one place.

    A percent rank is ``100 * step / (n - 1)`` for a whole ``step``, and the
    weights are whole percents, so the score is worked out in whole numbers:
    binary noise cannot move a half.
    """
    last = F.greatest(F.count(F.lit(1)).over(Window.partitionBy()) - 1, F.lit(1))
    points = sum((F.round(F.col(m.output) * last / 100).cast("long") * round(100 * m.weight) for m in measures),
                 F.lit(0).cast("long"))
    doubled = 20 * points + last
    return (doubled - F.pmod(doubled, 2 * last)) / (2 * last) / 10


def farm_benchmark(peers: DataFrame) -> DataFrame:
    """Peer rows with six percent ranks and the weighted score."""
    ranked = peer_percent_ranks(peers)
    return ranked.select(*PEER_COLUMNS, *[m.output for m in RANKED_MEASURES],
                         composite_score().alias("score"))


def leaderboard(benchmark: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best scores (ties by farm id) with their positions.

    ``orderBy(...).limit(k)`` runs as a distributed top-k: each task keeps
    its best ``k`` rows and only those reach the final merge.
    """
    order = [F.col("score").desc_nulls_last(), F.col("farm_id").asc()]
    top = benchmark.select("farm_id", "name", "score").orderBy(*order).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)))


@dataclass(frozen=True)
class Dimension:
    """A scorecard dimension: its name, source column and direction."""

    name: str
    column: str
    higher_is_better: bool


SCORECARD_DIMENSIONS: tuple[Dimension, ...] = (
    Dimension("production", "avg_yield", True),
    Dimension("milkings", "milkings_per_day", True),
    Dimension("fat", "fat_mean", True),
    Dimension("protein", "protein_mean", True),
    Dimension("refusals", "refusals_per_day", False),
    Dimension("incompletes", "incompletes_per_day", False),
    Dimension("kickoffs", "kickoff_mean", False),
    Dimension("cells", "cell_count_mean", False),
)


def dimension_values(peers: DataFrame,
                     dimensions: tuple[Dimension, ...] = SCORECARD_DIMENSIONS) -> DataFrame:
    """Long form: one row per (farm, dimension) with its value and direction."""
    stack = F.explode(F.array(*[
        F.struct(F.lit(d.name).alias("dimension"), F.col(d.column).cast("double").alias("value"),
                 F.lit(d.higher_is_better).alias("higher_is_better"))
        for d in dimensions]))
    return peers.select("farm_id", stack.alias("_d")).select("farm_id", "_d.*")


def _dimension_table(spark, dimensions: tuple[Dimension, ...]) -> DataFrame:
    return spark.createDataFrame([(d.name, d.higher_is_better) for d in dimensions],
                                 "dimension string, higher_is_better boolean")


def peer_stats(peers: DataFrame,
               dimensions: tuple[Dimension, ...] = SCORECARD_DIMENSIONS) -> DataFrame:
    """Per dimension: peers with a value, and min, max and mean over them.

    Every dimension is present, with 0 peers and NULL statistics when no
    farm has a value.
    """
    agg = dimension_values(peers, dimensions).groupBy("dimension").agg(
        F.count("value").alias("peers"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"), F.avg("value").alias("mean_value"))
    dims = _dimension_table(peers.sparkSession, dimensions)
    # Both sides hold one row per dimension: a fixed, tiny join.
    return dims.join(F.broadcast(agg), "dimension", "left").select(
        "dimension", F.coalesce("peers", F.lit(0)).cast("long").alias("peers"),
        "min_value", "max_value", "mean_value", "higher_is_better")


def _position(x: Column) -> Column:
    """0-100 position of ``x`` between the worst and best peer (50 without spread)."""
    spread = F.col("max_value") - F.col("min_value")
    raw = 100.0 * (x - F.col("min_value")) / spread
    oriented = F.when(F.col("higher_is_better"), raw).otherwise(100.0 - raw)
    flat = (F.col("peers") < 2) | (F.col("max_value") == F.col("min_value"))
    return F.when(flat, F.lit(50)).otherwise(whole_half_up(oriented))


def peer_mean_position() -> Column:
    """Where the peer mean sits on the 0-100 scale; 50 when no peer has a value."""
    return F.when(F.col("peers") == 0, F.lit(50)).otherwise(_position(F.col("mean_value"))).cast("int")


def scorecard_rows(peers: DataFrame,
                   dimensions: tuple[Dimension, ...] = SCORECARD_DIMENSIONS) -> DataFrame:
    """Every scorecard column per (farm, dimension), from one pass over the peers."""
    stats = peer_stats(peers, dimensions)
    long = dimension_values(peers, dimensions).drop("higher_is_better").join(
        F.broadcast(stats), "dimension")
    gap = F.when(F.col("value").isNull(), F.lit(None).cast("double")).when(
        F.col("higher_is_better"), F.col("value") - F.col("mean_value")).otherwise(
        F.col("mean_value") - F.col("value"))
    out = long.select(
        "farm_id", "dimension", "value", "peers", "mean_value", "higher_is_better",
        F.when(F.col("value").isNotNull(), _position(F.col("value"))).cast("int").alias("score"),
        peer_mean_position().alias("mean_score"),
        gap.alias("gap"))
    out = out.withColumn("at_or_above", F.when(F.col("gap").isNotNull(), half_up("gap", 2) >= 0))
    return attach_advice(status_bands(out))


def minmax_scores(peers: DataFrame) -> DataFrame:
    """Per farm and dimension: the 0-100 score and the peer mean's position."""
    return scorecard_rows(peers).select("farm_id", "dimension", "value", "score", "mean_score")


def gap_to_peer_mean(peers: DataFrame) -> DataFrame:
    """Per farm and dimension: signed distance to the peer mean, positive is better."""
    return scorecard_rows(peers).select("farm_id", "dimension", "value", "mean_value", "gap",
                                        "at_or_above")


def status_bands(scored: DataFrame) -> DataFrame:
    """Traffic-light band and label from the rounded score; NULL score is grey."""
    s = F.col("score")
    band = (F.when(s.isNull(), F.lit("gris")).when(s >= 66, F.lit("verde"))
            .when(s >= 33, F.lit("amber")).otherwise(F.lit("rojo")))
    label = (F.when(s.isNull(), F.lit("SIN DATOS")).when(s >= 66, F.lit("BIEN"))
             .when(s >= 33, F.lit("MEJORABLE")).otherwise(F.lit("ATENCIÓN")))
    return scored.withColumn("band", band).withColumn("label", label)


# Advice per dimension and band; {gap} is replaced by the absolute gap to
# the peer mean with two decimals.
ADVICE: dict[tuple[str, str], str] = {
    ("production", "verde"): "Production is among the best of the group; keep the current feeding and milking routine.",
    ("production", "amber"): "Production is mid-group; review ration balance and cow comfort to close the gap.",
    ("production", "rojo"): "Production is {gap} l per cow-day below the peer mean; check ration, health and milking frequency.",
    ("milkings", "verde"): "Milking frequency is high; robot access and cow traffic work well.",
    ("milkings", "amber"): "Milking frequency is average; check fetch lists and robot free time.",
    ("milkings", "rojo"): "Few milkings per cow; review cow traffic, fetching and robot capacity.",
    ("fat", "verde"): "Fat content is among the best of the group.",
    ("fat", "amber"): "Fat content is average; check fibre in the ration.",
    ("fat", "rojo"): "Fat content is low; review effective fibre and acidosis risk.",
    ("protein", "verde"): "Protein content is among the best of the group.",
    ("protein", "amber"): "Protein content is average; check energy supply in the ration.",
    ("protein", "rojo"): "Protein content is low; review energy and protein balance of the ration.",
    ("refusals", "verde"): "Few refusals; milking permissions are well tuned.",
    ("refusals", "amber"): "Refusals are average; review milking permission settings.",
    ("refusals", "rojo"): "Many refusals; tighten milking permissions and check robot attractiveness.",
    ("incompletes", "verde"): "Few incomplete milkings; attachment works well.",
    ("incompletes", "amber"): "Incomplete milkings are average; check teat positions and cup attachment.",
    ("incompletes", "rojo"): "Many incomplete milkings; check teat coordinates, liners and udder health.",
    ("kickoffs", "verde"): "Few kickoffs; cows are calm in the box.",
    ("kickoffs", "amber"): "Kickoffs are average; check cow comfort and teat preparation.",
    ("kickoffs", "rojo"): "Many kickoffs; check udder health, teat preparation and box comfort.",
    ("cells", "verde"): "Cell counts are low; udder health is good.",
    ("cells", "amber"): "Cell counts are average; watch cows with rising counts.",
    ("cells", "rojo"): "Cell counts are high; check mastitis cases, hygiene and milking routine.",
}
NO_DATA_ADVICE = "No data for this dimension."


def attach_advice(banded: DataFrame, catalog: dict[tuple[str, str], str] = ADVICE) -> DataFrame:
    """Advice text by dimension and band, from a literal map (no join needed)."""
    entries = []
    for (dim, band), text in catalog.items():
        entries += [F.lit(f"{dim}|{band}"), F.lit(text)]
    chosen = F.element_at(F.create_map(*entries), F.concat_ws("|", "dimension", "band"))
    with_gap = F.replace(chosen, F.lit("{gap}"), F.format_string("%.2f", F.abs(F.col("gap"))))
    advice = (F.when(F.col("band") == "gris", F.lit(NO_DATA_ADVICE))
              .otherwise(F.coalesce(F.when(F.col("gap").isNotNull(), with_gap).otherwise(chosen), F.lit(""))))
    return banded.withColumn("advice", advice)


def status_bands_with_advice(peers: DataFrame) -> DataFrame:
    return scorecard_rows(peers).select("farm_id", "dimension", "score", "band", "label", "advice")


def farm_scorecard(peers: DataFrame) -> DataFrame:
    """Eight dimensions per peer farm: value, scores, band, mean, gap and advice."""
    return scorecard_rows(peers).select(
        "farm_id", "dimension", "value", "score", "mean_score", "mean_value", "gap",
        "at_or_above", "band", "label", "advice", "peers")
