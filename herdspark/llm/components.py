"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdspark.session import use_checkpoint_dir


def _hang(edges: DataFrame, node: str, lower: DataFrame) -> DataFrame:
    """``edges`` with ``low``, the smallest node near ``node``, where ``lower`` knows one."""
    return edges.join(lower.withColumnRenamed("node", node), node, "left")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for nodes that are not it themselves.

    ``links`` has the long columns ``a`` and ``b``; direction, repeats and
    self-links do not matter. Each round hangs every node's larger neighbours
    below its smallest one, then its smaller neighbours, until every component
    is a star; long chains halve each round. Links stay distributed, and each
    round is written to the shared checkpoint folder. The smallest neighbours
    are written before they are joined, so that a node with very many links is
    a join that adaptive execution can split.
    """
    use_checkpoint_dir(links.sparkSession)
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u"))
             .distinct().checkpoint())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return edges.select(F.col("v").alias("node"), F.col("u").alias("component"))
        seen = state
        both = edges.select(F.col("u").alias("node"), F.col("v").alias("near")).union(edges.select("v", "u"))
        lower = both.groupBy("node").agg(F.min("near").alias("low")).where("low < node").checkpoint()
        edges = _hang(edges, "u", lower).select("v", F.coalesce("low", "u").alias("u")).distinct().checkpoint()
        lower = edges.groupBy(F.col("v").alias("node")).agg(F.min("u").alias("low")).checkpoint()
        edges = (_hang(edges, "v", lower).where("u <> low").select(F.col("u").alias("v"), F.col("low").alias("u"))
                 .union(lower).distinct().checkpoint())
