"""Embedding near-duplicates: exact cosine links by dual traversal of cover trees.

Vectors are dealt to blocks around pivots, and each block gets a cover tree:
nested levels of nodes whose radii halve. A pair of blocks is then joined by
walking both trees at once. Angles obey the triangle inequality, so the angle
between two nodes' centres and their covering radii tell whether no pair below
them can link (the pair of nodes is dropped), whether all must (they are counted
at once, however many they are), or whether to look at their children.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdspark.llm.components import connected_components
from herdspark.session import use_checkpoint_dir

#: Vectors in a block; a task joins two blocks.
BLOCK_VECTORS = 8192
#: Most pivots; blocks beyond them split a pivot's cell.
MOST_PIVOTS = 1024
#: Levels of a tree; the first radius is twice the angle of the threshold.
LEVELS = 3
_SLAB = 1024
_PAIRS_AT_ONCE = 1 << 20
_SLACK = 1e-5


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1, in double precision."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def cover(vectors: np.ndarray, angle: float) -> np.ndarray:
    """For each vector the first chosen centre within ``angle``; centres are farther apart than that."""
    centre, left, least = np.zeros(len(vectors), np.int64), np.arange(len(vectors)), np.cos(angle)
    while len(left):
        batch = left[:256]
        near = vectors[batch] @ vectors[left].T >= least
        near[np.arange(len(batch)), np.arange(len(batch))] = True
        free, chosen = np.ones(len(batch), bool), []
        for i in range(len(batch)):
            if free[i]:
                chosen.append(i)
                free &= ~near[i, :len(batch)]
        near = near[chosen]
        done = near.any(axis=0)
        centre[left[done]] = batch[chosen][near.argmax(axis=0)[done]]
        left = left[~done]
    return centre


def grow_tree(vectors: np.ndarray, angle: float) -> tuple[np.ndarray, np.ndarray]:
    """An order of the rows in which every node is a run that begins with its centre, and each level's node per row."""
    groups, levels = [np.arange(len(vectors))], []
    for level in range(LEVELS):
        split = []
        for rows in groups:
            if len(rows) == 1:
                split.append(rows)
                continue
            centre = cover(vectors[rows], 2 * angle / 2 ** level)
            order = np.argsort(centre, kind="stable")
            split += np.split(rows[order], np.flatnonzero(np.diff(centre[order])) + 1)
        groups = split
        levels.append(np.repeat(np.arange(len(groups)), [len(g) for g in groups]))
    return np.concatenate(groups), np.array(levels).T


@dataclass
class Level:
    """Nodes as runs of rows: where they begin and end, and the angle from centre to farthest member."""

    start: np.ndarray
    end: np.ndarray
    radius: np.ndarray


def read_tree(vectors: np.ndarray, nodes: np.ndarray) -> list[Level]:
    """The levels of a block whose rows are in tree order; the last level is the vectors themselves."""
    levels = []
    for node in [*nodes.T, np.arange(len(vectors))]:
        start = np.flatnonzero(np.diff(node, prepend=-1))
        end = np.append(start[1:], len(vectors))
        to_centre = np.einsum("ij,ij->i", vectors, vectors[np.repeat(start, end - start)])
        farthest = np.minimum.reduceat(to_centre, start)
        levels.append(Level(start, end, np.where(end - start > 1, np.arccos(np.clip(farthest, -1, 1)) + 1e-7, 0.0)))
    return levels


def _expand(a: np.ndarray, b: np.ndarray, upper: Level, lower: Level, upper_b: Level,
            lower_b: Level) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of children of the node pairs, some at a time."""
    a_first, a_last = np.searchsorted(lower.start, upper.start[a]), np.searchsorted(lower.start, upper.end[a])
    b_first, b_last = np.searchsorted(lower_b.start, upper_b.start[b]), np.searchsorted(lower_b.start, upper_b.end[b])
    # One row per child on the left, then its partners on the right.
    many = a_last - a_first
    left = np.repeat(a_first - np.cumsum(many) + many, many) + np.arange(many.sum())
    first, width = np.repeat(b_first, many), np.repeat(b_last - b_first, many)
    upto = np.cumsum(width)
    row = 0
    while row < len(left):
        stop = max(row + 1, int(np.searchsorted(upto, upto[row] - width[row] + _PAIRS_AT_ONCE, "right")))
        own = width[row:stop]
        yield (np.repeat(left[row:stop], own),
               np.repeat(first[row:stop] - np.cumsum(own) + own, own) + np.arange(own.sum()))
        row = stop


class Join:
    """Counts links between two trees (or within one) and remembers what they connect."""

    def __init__(self, left: np.ndarray, left_nodes: np.ndarray, right: np.ndarray | None,
                 right_nodes: np.ndarray | None, min_cosine: float):
        self.within = right is None
        self.x, self.y = left, left if self.within else right
        self.trees = read_tree(left, left_nodes), None
        self.trees = self.trees[0], self.trees[0] if self.within else read_tree(right, right_nodes)
        self.min_cosine, self.angle = min_cosine, np.arccos(min_cosine)
        self.counts = [np.zeros(len(self.x) + 1, np.int64), np.zeros(len(self.y) + 1, np.int64)]
        self.runs = [np.zeros(len(self.x) + 1, np.int64), np.zeros(len(self.y) + 1, np.int64)]
        self.links: list[np.ndarray] = []
        self._top()

    def _top(self) -> None:
        """Compare all nodes of the first level, slab by slab; nodes of like radius stand together."""
        first, second = self.trees[0][0], self.trees[1][0]
        rows, columns = np.argsort(first.radius, kind="stable"), np.argsort(second.radius, kind="stable")
        x, y = self.x.astype(np.float32), self.y.astype(np.float32)
        for i in range(0, len(rows), _SLAB):
            a = rows[i:i + _SLAB]
            for j in range(i if self.within else 0, len(columns), _SLAB):
                b = columns[j:j + _SLAB]
                reach = np.minimum(np.pi, self.angle + first.radius[a] + second.radius[b].max())
                near = x[first.start[a]] @ y[second.start[b]].T >= (np.cos(reach) - _SLACK).astype(np.float32)[:, None]
                if self.within and i == j:
                    near = np.triu(near)
                at, bt = np.nonzero(near)
                self._visit(0, a[at], b[bt])

    def _visit(self, level: int, a: np.ndarray, b: np.ndarray) -> None:
        """Settle node pairs of one level, and go down where neither bound decides."""
        if not len(a):
            return
        first, second = self.trees[0][level], self.trees[1][level]
        cosine = np.einsum("ij,ij->i", self.x[first.start[a]], self.y[second.start[b]])
        same = (a == b) if self.within else np.zeros(len(a), bool)
        if level == LEVELS:
            linked = (cosine >= self.min_cosine) & ~same
            self._link(first, second, a[linked], b[linked])
            return
        between = np.where(same, 0.0, np.arccos(np.clip(cosine, -1, 1)))
        reach = first.radius[a] + second.radius[b]
        # Single vectors are left to the exact test on the last level.
        all_link = (between + reach <= self.angle - 1e-6) & (reach > 0)
        self._link(first, second, a[all_link & ~same], b[all_link & ~same])
        self._link_within(first, a[all_link & same])
        open_ = ~all_link & (between - reach <= self.angle + 1e-6) & ~(same & (reach == 0))
        for c, d in _expand(a[open_ & ~same], b[open_ & ~same], first, self.trees[0][level + 1],
                            second, self.trees[1][level + 1]):
            self._visit(level + 1, c, d)
        for c, d in _expand(a[open_ & same], b[open_ & same], first, self.trees[0][level + 1],
                            second, self.trees[1][level + 1]):
            self._visit(level + 1, c[c <= d], d[c <= d])

    def _link(self, first: Level, second: Level, a: np.ndarray, b: np.ndarray) -> None:
        """Every vector below ``a`` links with every one below ``b``."""
        sides = ((0, first, a, second, b), (0 if self.within else 1, second, b, first, a))
        for side, own, node, other, partner in sides:
            size = other.end[partner] - other.start[partner]
            np.add.at(self.counts[side], own.start[node], size)
            np.add.at(self.counts[side], own.end[node], -size)
            self._run(side, own, node)
        shift = 0 if self.within else len(self.x)
        self.links.append(np.array([first.start[a], second.start[b] + shift]))

    def _link_within(self, nodes: Level, a: np.ndarray) -> None:
        """All vectors below a node link with each other."""
        np.add.at(self.counts[0], nodes.start[a], nodes.end[a] - nodes.start[a] - 1)
        np.add.at(self.counts[0], nodes.end[a], nodes.start[a] + 1 - nodes.end[a])
        self._run(0, nodes, a)

    def _run(self, side: int, nodes: Level, a: np.ndarray) -> None:
        """The rows of a node are connected: mark each but the last as joined to the next."""
        np.add.at(self.runs[side], nodes.start[a], 1)
        np.add.at(self.runs[side], nodes.end[a] - 1, -1)

    def result(self) -> tuple[np.ndarray, np.ndarray]:
        """Per row, left then right: its number of links here, and a row that stands for all it is connected with."""
        sides = [0] if self.within else [0, 1]
        counts = np.concatenate([np.cumsum(self.counts[s])[:-1] for s in sides])
        joined = np.flatnonzero(np.concatenate([np.cumsum(self.runs[s])[:-1] for s in sides]))
        ends = np.concatenate([*self.links, np.array([joined, joined + 1])], axis=1)
        return counts, local_components(len(counts), ends[0], ends[1])


def local_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest connected row number of each row."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        lower = label.copy()
        np.minimum.at(lower, label[a], low)
        np.minimum.at(lower, label[b], low)
        while not np.array_equal(jump := lower[lower], lower):
            lower = jump
        if np.array_equal(lower, label):
            return label
        label = lower


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist())).reshape(len(column), -1)


def _link_vectors(vectors: DataFrame, size: int, min_cosine: float, block_vectors: int) -> DataFrame:
    """``vec_id``, ``n_links`` and ``near``, for vectors of one dimension that have links; may repeat a vector."""
    spark, angle = vectors.sparkSession, float(np.arccos(min_cosine))
    # At most MOST_PIVOTS vectors.
    pivots = unit(np.array([r.embedding for r in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(
        min(MOST_PIVOTS, -(-size // block_vectors))).collect()]))
    shared = spark.sparkContext.broadcast(pivots)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                values = unit(np.array(batch.column("embedding").to_pylist(), float))
                cosines = values @ shared.value.T
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch.column("vec_id"), "vector": [v.tobytes() for v in values],
                    "cell": cosines.argmax(axis=1), "angle": np.arccos(np.clip(cosines.max(axis=1), -1, 1))})

    dealt = vectors.select("vec_id", "embedding").mapInArrow(
        deal, "vec_id long, vector binary, cell long, angle double").checkpoint()
    cells = dealt.groupBy("cell").agg(F.count("*").alias("n"), F.max("angle").alias("radius")).orderBy("cell").collect()
    blocks = [(c.cell, part, -(-c.n // block_vectors), c.radius) for c in cells for part in range(-(-c.n // block_vectors))]
    pairs = []
    for i, (cell, _, _, radius) in enumerate(blocks):
        for j in range(i, len(blocks)):
            apart = np.arccos(np.clip(pivots[cell] @ pivots[blocks[j][0]], -1, 1))
            if i == j or apart <= radius + blocks[j][3] + angle + 1e-6:
                pairs += [(i, i * len(blocks) + j, 0)] + ([(j, i * len(blocks) + j, 1)] if i != j else [])
    parts = F.create_map(*[F.lit(x) for c in cells for x in (c.cell, -(-c.n // block_vectors))])
    first = {}
    for number, block in enumerate(blocks):
        first.setdefault(block[0], number)
    firsts = F.create_map(*[F.lit(x) for cell, number in first.items() for x in (cell, number)])
    block = firsts[F.col("cell")] + F.pmod(F.xxhash64("vec_id"), parts[F.col("cell")])

    def plant(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        order, nodes = grow_tree(_matrix(table.column("vector")), angle)
        return pa.table({"block": table.column("block"), "vec_id": table.column("vec_id").take(order),
                         "vector": table.column("vector").take(order), "place": np.arange(len(order)),
                         "nodes": [n.tobytes() for n in nodes]})

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by([("side", "ascending"), ("place", "ascending")]).combine_chunks()
        values, ids = _matrix(table.column("vector")), table.column("vec_id").to_numpy()
        nodes = np.frombuffer(b"".join(table.column("nodes").to_pylist()), np.int64).reshape(len(ids), -1)
        split = int(np.searchsorted(table.column("side").to_numpy(), 1))
        right = (values[split:], nodes[split:]) if split < len(ids) else (None, None)
        counts, near = Join(values[:split], nodes[:split], *right, min_cosine).result()
        linked = np.flatnonzero(counts)
        return pa.table({"vec_id": ids[linked], "n_links": counts[linked], "near": ids[near[linked]]})

    trees = (dealt.select(block.cast("long").alias("block"), "vec_id", "vector").groupBy("block")
             .applyInArrow(plant, "block long, vec_id long, vector binary, place long, nodes binary"))
    partners = spark.createDataFrame(pairs, "block long, pair long, side int")
    return (trees.join(partners, "block").groupBy("pair")
            .applyInArrow(join, "vec_id long, n_links long, near long"))


def near_duplicates(embeddings: DataFrame, min_cosine: float = 0.95,
                    block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """Per vector its links, its component and whether it stands for that component.

    Columns: ``vec_id``, ``n_links`` (other vectors whose cosine with it, in
    double precision, is at least ``min_cosine``), ``component_id`` (smallest
    ``vec_id`` reachable by links, itself included) and ``kept``. Vectors that
    are null, empty, zero or hold a null or non-finite component link with
    nothing, nor do vectors of different dimensions. A repeated ``vec_id``
    counts once, with its smallest array.
    """
    use_checkpoint_dir(embeddings.sparkSession)
    vectors = embeddings.groupBy(F.col("vec_id").cast("long")).agg(
        F.min(F.col("embedding").cast("array<double>")).alias("embedding")).checkpoint()
    usable = vectors.where(
        F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    found = None
    for row in usable.groupBy(F.size("embedding").alias("d")).count().orderBy("d").collect():
        part = _link_vectors(usable.where(F.size("embedding") == row.d), row["count"], min_cosine, block_vectors)
        found = part if found is None else found.unionAll(part)
    if found is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                              F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = found.checkpoint()
    links = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    component = connected_components(found.select(F.col("vec_id").alias("a"), F.col("near").alias("b")))
    return (vectors.select("vec_id").join(links, "vec_id", "left")
            .join(component.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
