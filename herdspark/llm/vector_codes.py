"""Vector codes: every vector as a few codebook indexes, one per equal part of it.

Components become whole numbers, so that distances, means and ties are exact.
The nearest entry of a part is found by slicing and intersecting: each
dimension keeps its entries' coordinates sorted, with a bit mask of the entries
before each place. A first distance gives a radius; every dimension answers
which entries lie within it by two masks, and the masks of all dimensions
together leave the few entries whose distance is worked out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Whole steps per unit of a component.
SCALE = 4096
#: Larger components would overflow a squared distance of 64 bits.
LARGEST = 2 ** 15
#: A mask has one bit per entry.
MOST_ENTRIES = 64


@dataclass
class Codebook:
    """The entries of one part, and per dimension their sorted coordinates and the masks between them."""

    entries: np.ndarray
    coordinates: np.ndarray
    order: np.ndarray
    before: np.ndarray

    @classmethod
    def of(cls, entries: np.ndarray) -> Codebook:
        order = np.argsort(entries, axis=0, kind="stable").T
        bits = np.uint64(1) << order.astype(np.uint64)
        before = np.zeros((order.shape[0], order.shape[1] + 1), np.uint64)
        np.bitwise_or.accumulate(bits, axis=1, out=before[:, 1:])
        return cls(entries, np.sort(entries, axis=0).T, order, before)

    def _distance(self, points: np.ndarray, entry: np.ndarray | int) -> np.ndarray:
        return ((points - self.entries[entry]) ** 2).sum(axis=1)

    def candidates(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Per point, the mask of all entries at most ``radius`` away in every dimension."""
        mask = np.full(len(points), self.before[0, -1] if len(self.before) else 1, np.uint64)
        for values, before, at in zip(self.coordinates, self.before, points.T):
            low = np.searchsorted(values, at - radius, "left")
            high = np.searchsorted(values, at + radius, "right")
            mask &= before[high] ^ before[low]
        return mask

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of and squared distance to each point's nearest entry; the lower index wins a tie."""
        wide = int(np.ptp(self.coordinates, axis=1).argmax())
        near = np.searchsorted(self.coordinates[wide], points[:, wide]).clip(max=len(self.entries) - 1)
        radius = np.sqrt(self._distance(points, self.order[wide][near])).astype(np.int64) + 1
        mask = self.candidates(points, radius)
        best, index = np.full(len(points), np.iinfo(np.int64).max), np.zeros(len(points), np.int64)
        for entry in range(len(self.entries)):
            rows = np.flatnonzero(mask >> np.uint64(entry) & np.uint64(1))
            distance = self._distance(points[rows], entry)
            closer = distance < best[rows]
            best[rows[closer]], index[rows[closer]] = distance[closer], entry
        return index, best


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` has components, all of them finite numbers."""
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & ~broken)


def _whole(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow column as rows of whole numbers, rounded down."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values.reshape(len(column), -1) * SCALE).astype(np.int64)


def _sums(vectors: DataFrame, books: list[Codebook]) -> dict[int, int]:
    """Count and component sums of the parts assigned to every entry, by place in one flat table."""
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        entries, width = books[0].entries.shape
        total = np.zeros((len(books), entries, width + 1), np.int64)
        for batch in batches:
            for part, (book, points) in enumerate(zip(books, np.split(_whole(batch.column("embedding")), len(books), axis=1))):
                index, _ = book.nearest(points)
                total[part, :, 0] += np.bincount(index, minlength=entries)
                np.add.at(total[part, :, 1:], index, points)
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "total": total.ravel()})

    sums = vectors.select("embedding").mapInArrow(add, "place long, total long")
    return {r.place: int(r.total) for r in sums.groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()}


def learn(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> list[Codebook]:
    """One codebook per part, learned from all usable rows of ``vec_id`` and ``embedding``.

    The first entries are the parts of the smallest ids. Each round assigns all
    parts to their nearest entry and moves each entry to the mean of its parts,
    rounded down; an entry without parts stays. Fewer usable rows than
    ``entries`` give as many entries; none give no codebooks. All vectors must
    have one length that ``parts`` divides, and components of at most 32,768.
    """
    if entries > MOST_ENTRIES:
        raise ValueError(f"at most {MOST_ENTRIES} entries fit a mask")
    rows = usable(vectors)
    short, long, largest = rows.agg(
        F.min(F.size("embedding")), F.max(F.size("embedding")),
        F.max(F.array_max(F.transform("embedding", F.abs)))).first()
    if short is None:
        return []
    if short != long or long % parts:
        raise ValueError(f"vectors of {short} to {long} components cannot be cut into {parts} equal parts")
    if largest > LARGEST:
        raise ValueError(f"component {largest} is too large for exact distances")
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding").collect()
    start = np.floor(np.array([r.embedding for r in first], np.float64) * SCALE).astype(np.int64)
    books = [Codebook.of(part) for part in np.split(start, parts, axis=1)]
    for _ in range(rounds):
        found, width = _sums(rows, books), long // parts
        for part, book in enumerate(books):
            moved = book.entries.copy()
            for entry in range(len(moved)):
                count, *sums = (found[(part * len(moved) + entry) * (width + 1) + i] for i in range(width + 1))
                if count:
                    moved[entry] = [s // count for s in sums]
            books[part] = Codebook.of(moved)
    return books


def encode(vectors: DataFrame, books: list[Codebook]) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (two hex digits per part) and ``error``, the squared distances summed over parts.

    Rows whose vector is null, empty or holds null or non-finite components
    are left out; repeated rows come back repeated. One pass, no shuffle.
    """
    rows = usable(vectors).select("vec_id", "embedding", "label")
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            books = shared.value
            found = [book.nearest(points) for book, points in
                     zip(books, np.split(_whole(batch.column("embedding")), len(books), axis=1))]
            codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id"), "label": batch.column("label"),
                "code": [bytes(code).hex() for code in codes], "error": sum(error for _, error in found)})

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    return rows.mapInArrow(assign, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long")
