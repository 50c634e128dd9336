"""Sharding by histogram sort: exact counts below candidate boundaries fix the cuts, then rows move once.

Rows are ordered by a hash of their text and a hash of their id, read as one
128-bit key. Each round counts the bytes and rows below many candidate keys in
all partitions at once and narrows every cut to the gap between two of them,
until the bytes below a cut are as close to its target as asked.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from herdspark.session import use_checkpoint_dir

#: Candidate boundaries counted in one round.
PROBES = 1 << 14
#: How far a cut may lie from its target, as a share of a shard's bytes.
TOLERANCE = 0.005
#: Bytes of a piece of a shard that one task sorts.
PIECE_BYTES = 64 << 20
_TEXT = 1 << 64


@dataclass
class Cut:
    """The gap that still holds a boundary: keys, and exact bytes and rows below each."""

    target: float
    slack: float
    whole: float
    low: tuple[int, int, int]
    high: tuple[int, int, int]
    step: int = _TEXT
    found: tuple[int, int, int] | None = None

    def candidates(self, many: int) -> list[int]:
        width = (self.high[0] - self.low[0]) // self.step
        many = min(many, width - 1)
        return [self.low[0] + (i * width // (many + 1)) * self.step for i in range(1, many + 1)]

    def narrow(self, counted: list[tuple[int, int, int]], sizes: list[int]) -> None:
        """Take the counted keys next to the target, and settle if one is close enough.

        ``counted`` is in the order of the keys; ``sizes`` are the bytes below each.
        """
        at = bisect_right(sizes, self.target)
        self.low = max(self.low, counted[at - 1]) if at else self.low
        self.high = min(self.high, counted[at]) if at < len(counted) else self.high
        nearest = min(self.low, self.high, key=lambda c: abs(c[1] - self.target))
        held = self.high[1] - self.low[1]
        one_step = self.high[0] - self.low[0] <= self.step
        if abs(nearest[1] - self.target) <= self.slack or self.high[2] - self.low[2] <= 1:
            self.found = nearest
        elif one_step and (self.step == 1 or held <= self.whole):
            self.found = nearest
        elif one_step:
            self.step = 1  # one text's copies are too large to keep together: cut among them


def _unsigned(values: np.ndarray) -> np.ndarray:
    return values.view(np.uint64) ^ np.uint64(1 << 63)


def _place(major: np.ndarray, minor: np.ndarray, bounds: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """For each key, how many of the sorted bounds are not above it."""
    major, minor = _unsigned(major), _unsigned(minor)
    first, last = np.searchsorted(bounds[0], major, "left"), np.searchsorted(bounds[0], major, "right")
    tied = np.flatnonzero(first < last)
    for at in np.unique(first[tied]):
        rows = tied[first[tied] == at]
        last[rows] = at + np.searchsorted(bounds[1][at:last[rows[0]]], minor[rows], "right")
    return last


def _bounds(keys: list[int]) -> tuple[np.ndarray, np.ndarray]:
    keys = [min(k, (1 << 128) - 1) for k in keys]
    return np.array([k >> 64 for k in keys], np.uint64), np.array([k % _TEXT for k in keys], np.uint64)


def count_below(keys: DataFrame, probes: list[int]) -> list[tuple[int, int, int]]:
    """Each probe with the exact bytes and rows of all keys below it."""
    shared = keys.sparkSession.sparkContext.broadcast(_bounds(probes))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, rows = np.zeros(len(probes) + 1, np.int64), np.zeros(len(probes) + 1, np.int64)
        for batch in batches:
            place = _place(batch.column("major").to_numpy(), batch.column("minor").to_numpy(), shared.value)
            np.add.at(size, place, batch.column("size").to_numpy())
            rows += np.bincount(place, minlength=len(rows))
        used = np.flatnonzero(rows)
        yield pa.RecordBatch.from_pydict({"place": used, "size": size[used], "n": rows[used]})

    found = (keys.mapInArrow(count, "place long, size long, n long")
             .groupBy("place").agg(F.sum("size").alias("size"), F.sum("n").alias("n")).collect())
    size, rows = [0] * (len(probes) + 1), [0] * (len(probes) + 1)
    for r in found:
        size[r.place], rows[r.place] = r["size"], r.n
    return [(p, int(s), int(n)) for p, s, n in zip(probes, np.cumsum(size), np.cumsum(rows))]


def _settle(keys: DataFrame, cuts: list[Cut]) -> list[tuple[int, int, int]]:
    """Count below candidates, round by round, until every cut has its place."""
    while left := [c for c in cuts if c.found is None]:
        probes = sorted({p for c in left for p in c.candidates(max(2, PROBES // len(left)))})
        counted = count_below(keys, probes) if probes else []
        # Cuts that keep copies together look at keys between texts only.
        usable = {1: counted, _TEXT: [c for c in counted if c[0] % _TEXT == 0]}
        sizes = {step: [c[1] for c in keys] for step, keys in usable.items()}
        for cut in left:
            cut.narrow(usable[cut.step], sizes[cut.step])
    return [c.found for c in cuts]


def find_cuts(keys: DataFrame, shards: int, pieces: int, tolerance: float = TOLERANCE,
              whole_group: float = 0.0) -> list[tuple[int, int, int]]:
    """``shards * pieces - 1`` boundaries, ascending, with the bytes and rows below each.

    Cuts between shards are found first. They meet ``tolerance`` and keep the
    copies of a text together if they fill at most ``whole_group`` of a shard.
    Those within a shard only spread its work and cut anywhere, also among copies.
    """
    total = keys.agg(F.sum("size"), F.count("*")).first()
    size, rows = total[0] or 0, total[1]
    shard, low, high = size / shards, (0, 0, 0), (1 << 128, size, rows)
    ends = [low, *_settle(keys, [Cut(i * shard, shard * tolerance, shard * whole_group, low, high) for i in range(1, shards)]), high]
    within = _settle(keys, [
        Cut(start[1] + i * (end[1] - start[1]) / pieces, (end[1] - start[1]) / pieces / 4, 0, start, end, step=1)
        for start, end in zip(ends, ends[1:]) for i in range(1, pieces)])
    return sorted(ends[1:-1] + within)


def shard_by_bytes(docs: DataFrame, shards: int = 8, tolerance: float = TOLERANCE, whole_group: float = 0.05) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (the row's place in its shard, from 0) to every row.

    A row's size is the UTF-8 bytes of its ``text`` plus 1 (null: 1). Shards
    differ in bytes by ``tolerance`` on either side, or by the one row or group
    of copies that lies on a cut. ``whole_group`` sets how large a group of equal
    texts may be, as a share of a shard, to be kept in one; larger ones are cut
    like any other rows, and 0 lets all be cut.
    Empty tables give no rows. Columns named ``shard`` or ``slot`` are replaced.
    """
    use_checkpoint_dir(docs.sparkSession)
    keyed = docs.withColumns({
        "_major": F.xxhash64(F.coalesce("text", F.lit(""))), "_minor": F.xxhash64(F.lit("row"), "doc_id")})
    keys = keyed.select(F.col("_major").alias("major"), F.col("_minor").alias("minor"),
                        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size")).checkpoint()
    size = keys.agg(F.sum("size")).first()[0] or 0
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = max(1, -(-2 * tasks // shards), int(size / shards // PIECE_BYTES))
    cuts = find_cuts(keys, shards, pieces, tolerance, whole_group)
    below = np.array([0, *(c[2] for c in cuts)], np.int64)
    base = below - below[np.arange(len(below)) // pieces * pieces]
    shared = docs.sparkSession.sparkContext.broadcast((_bounds([c[0] for c in cuts]), base))

    @F.pandas_udf("piece long, base long")
    def place(major: pd.Series, minor: pd.Series) -> pd.DataFrame:
        bounds, bases = shared.value
        piece = _place(major.to_numpy(), minor.to_numpy(), bounds)
        return pd.DataFrame({"piece": piece, "base": bases[piece]})

    order = Window.partitionBy("_at.piece").orderBy("_major", "_minor")
    return (keyed.withColumn("_at", place("_major", "_minor"))
            .withColumn("slot", F.col("_at.base") + F.row_number().over(order) - 1)
            .withColumn("shard", F.floor(F.col("_at.piece") / pieces).cast("int"))
            .drop("_at", "_major", "_minor"))
