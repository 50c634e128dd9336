"""SimHash near-duplicates: fingerprints of word shingles, linked within a bit distance.

Two fingerprints at most 2r bits apart share at least one value at most r bits
from each (meet in the middle). Every distinct fingerprint therefore emits its
whole ball of radius r, and those that meet at a value are linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdspark.llm.components import connected_components
from herdspark.session import use_checkpoint_dir

HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(body: bytes, shingle_words: int) -> int:
    """A text's 64-bit fingerprint: each bit is set if over half the shingle hashes set it.

    Words are split at ASCII white space and folded to ASCII lower case. A text
    of fewer words than a shingle is one shingle; without words it is zero.
    """
    words = body.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(starts), SHINGLES_AT_ONCE):
        hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in
                           zip(starts[i:i + SHINGLES_AT_ONCE], ends[i:i + SHINGLES_AT_ONCE])], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                                bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed long, of every whole text."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = batch.column("text").cast(pa.binary())
            values = np.array([fingerprint(b.as_py() or b"", shingle_words) for b in bodies], np.uint64)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "bits": values.view(np.int64)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, bits long")


def link_fingerprints(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints in ``bits`` at most ``max_distance`` bits apart.

    The distance must be even. Those that meet at a value lie within half the
    distance of it, so at most one ball's worth of fingerprints meet there, and
    linking each to the smallest loses no connection. The distance of each
    colliding pair is checked again.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even: each side covers half of it")
    flips = [sum(1 << i for i in picked) for n in range(max_distance // 2 + 1) for picked in combinations(range(64), n)]
    masks = F.array(*[F.lit(f - (1 << 64) if f >> 63 else f) for f in flips])
    tasks = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variants = distinct.repartition(tasks, "bits").select("bits", F.explode(F.transform(masks, lambda m: m.bitwiseXOR(F.col("bits")))).alias("at"))
    met = (variants.groupBy("at").agg(F.collect_set("bits").alias("all")).where(F.size("all") > 1)
           .select(F.array_min("all").alias("a"), F.explode("all").alias("b")))
    return met.where((F.col("a") != F.col("b"))
                     & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest ``doc_id`` reachable by links.

    Only distinct fingerprints are compared, so thousands of exact copies cost
    as much as one text. Null and empty texts have fingerprint zero and are
    linked like any other. A row without ``doc_id`` joins its component but
    never names it; repeated rows come back repeated. An empty table gives no rows.
    """
    use_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    groups = prints.groupBy("bits").agg(F.min("doc_id").alias("first")).checkpoint()
    reached = connected_components(link_fingerprints(groups.select("bits"), max_distance))
    linked = groups.join(reached.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "component", F.coalesce("component", "bits"))
    smallest = linked.groupBy("component").agg(F.min("first").alias("component_id")).checkpoint()
    named = linked.join(smallest, "component").select("bits", "component_id").checkpoint()
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
