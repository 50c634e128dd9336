"""Prefix trie of conversations: which openings they share, and what sharing them saves.

A conversation is a path of turns; equal openings are one node. Turns are dealt
to shards of bounded size in the order of conversations, so a shard holds whole
conversations, and only a conversation on a boundary goes on in the next one.
Every prefix is known by a digest. Each shard keeps its nodes in flat arrays,
addressed by a minimal perfect hash of the digests, and sums subtrees up
through the array of parent slots, deepest nodes first; Spark adds the shards
up. Equal conversations, however many, are one row per shard and node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdspark.llm.text import mix
from herdspark.session import use_checkpoint_dir

#: Turns in a shard, about; what a task holds in memory.
SHARD_TURNS = 1 << 18
#: Ids joined to one piece of text before the pieces of a node meet.
IDS_AT_ONCE = 1024

#: Each level of a slot table leaves well under half of its digests to the next; only equal ones never part.
MOST_LEVELS = 100

NODE = ["depth", "high", "low"]
#: Odd multipliers of the two running sums that make up a digest.
_BASES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


class SlotTable:
    """A minimal perfect hash of distinct digests: each has its own slot below their number.

    On every level the digests that are alone at their place get the next free
    slots; the others go on to a level of their own. A digest that is looked up
    is compared with the one that the slot was given to.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        self.keys = np.zeros_like(keys)
        left, taken = keys, 0
        while len(left):
            if len(self.levels) == MOST_LEVELS:
                raise ValueError("two different openings have the same digest")
            place = self._place(left, len(self.levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            rank = np.where(alone, np.cumsum(alone) - 1 + taken, -1)
            self.levels.append(rank)
            here = rank[place]
            self.keys[here[here >= 0]] = left[here >= 0]
            taken += int(alone.sum())
            left = left[here < 0]

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        salt = np.uint64(2 * level + 1)
        return (mix(keys[:, 1] * salt ^ mix(keys[:, 2] + salt) ^ keys[:, 0]) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of every digest, -1 for one that is not in the table."""
        found, open_ = np.full(len(keys), -1), np.arange(len(keys))
        for level, rank in enumerate(self.levels):
            here = rank[self._place(keys[open_], level, len(rank))]
            found[open_[here >= 0]] = here[here >= 0]
            open_ = open_[here < 0]
        known = found >= 0
        known[known] = (self.keys[found[known]] == keys[known]).all(axis=1)
        return np.where(known, found, -1)


def _columns(batches: Iterator[pa.RecordBatch], names: list[str]) -> list[np.ndarray]:
    """All of a shard's rows, as one array per column."""
    parts = [[b.column(n).to_numpy(zero_copy_only=False) for n in names] for b in batches if len(b)]
    return [np.concatenate(p) for p in zip(*parts)] if parts else [np.zeros(0, np.int64) for _ in names]


def _powers(base: np.uint64, count: int) -> np.ndarray:
    """``base`` to the powers from 0 to ``count - 1``, modulo 2^64."""
    return np.multiply.accumulate(np.append(np.uint64(1), np.full(max(count - 1, 0), base, np.uint64)))[:count]


def _power(base: np.uint64, exponent: int) -> np.uint64:
    return np.uint64(pow(int(base), exponent, 1 << 64))


@dataclass(frozen=True)
class Begun:
    """A conversation that began in earlier shards: the last of them, its id, turns so far and running sums."""

    shard: int
    conv_id: int
    turns: int
    sums: tuple[int, int]


def _shards(turns: DataFrame) -> DataFrame:
    """Every turn as two hashes and a size, in order, with its shard; written once so that shards stay as they are."""
    use_checkpoint_dir(turns.sparkSession)
    role, body = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(role, body).alias("one"),
        F.xxhash64(F.lit("other"), body, role).alias("two"), F.octet_length(body).cast("long").alias("bytes")).checkpoint()
    order = ["conv_id", F.col("turn").asc_nulls_first(), "one", "two"]
    tasks = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = max(tasks, -(-rows.count() // SHARD_TURNS))
    return (rows.repartitionByRange(shards, *order).sortWithinPartitions(*order)
            .select("conv_id", "one", "two", "bytes", F.spark_partition_id().cast("long").alias("shard")).checkpoint())


def _begun(turns: DataFrame) -> dict[int, Begun]:
    """Per shard that opens with a conversation begun earlier, where that one stands (at most one row per shard)."""

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, one, two, shard = _columns(batches, ["conv_id", "one", "two", "shard"])
        if len(conv):
            last = np.flatnonzero(conv == conv[-1])
            sums = [int((h[last].view(np.uint64) * _powers(b, len(last))).sum(dtype=np.uint64))
                    for h, b in zip((one, two), _BASES)]
            yield pa.RecordBatch.from_pydict({
                "shard": [int(shard[0])], "first": [conv[0]], "last": [conv[-1]], "turns": [len(last)],
                "sums": [np.array(sums, np.uint64).tobytes()]})

    rows = turns.select("conv_id", "one", "two", "shard").mapInArrow(
        ends, "shard long, first long, last long, turns long, sums binary").collect()
    found, open_ = {}, None
    for r in sorted(rows, key=lambda r: r.shard):
        sums = [int(s) for s in np.frombuffer(r.sums, np.uint64)]
        if open_ and open_.conv_id == r.first:
            found[r.shard] = open_
        if open_ and open_.conv_id == r.last:
            sums = [(old + new * int(_power(b, open_.turns))) % (1 << 64) for old, new, b in zip(open_.sums, sums, _BASES)]
            open_ = Begun(r.shard, r.last, open_.turns + r.turns, tuple(sums))
        else:
            open_ = Begun(r.shard, r.last, r.turns, tuple(sums))
    return found


def _paths(turns: DataFrame, begun: dict[int, Begun]) -> DataFrame:
    """One row per conversation and prefix: the prefix's node, its parent, and whether the conversation ends there."""
    unfinished = {b.shard: b.conv_id for b in begun.values()}

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, one, two, size, shard = _columns(batches, ["conv_id", "one", "two", "bytes", "shard"])
        if not len(conv):
            return
        begins = np.flatnonzero(np.diff(conv, prepend=conv[0] - 1))
        many = np.diff(np.append(begins, len(conv)))
        own = np.repeat(np.arange(len(begins)), many)
        place, earlier = np.arange(len(conv)) - begins[own], begun.get(int(shard[0]))
        depth, digests = place + 1, []
        for i, (hashes, base) in enumerate(zip((one, two), _BASES)):
            terms = hashes.view(np.uint64) * _powers(base, int(many.max()))[place]
            if earlier:
                terms[:many[0]] *= _power(base, earlier.turns)
            sums = np.cumsum(terms, dtype=np.uint64)
            sums -= np.append(np.uint64(0), sums)[begins][own]
            if earlier:
                sums[:many[0]] += np.uint64(earlier.sums[i])
            before = np.append(np.uint64(0), sums[:-1])
            before[begins] = 0
            if earlier:
                before[0] = np.uint64(earlier.sums[i])
            digests.append((sums.view(np.int64), before.view(np.int64)))
        if earlier:
            depth[:many[0]] += earlier.turns
        ends = np.diff(conv, append=conv[-1] + 1) != 0
        ends[-1] = unfinished.get(int(shard[0])) != conv[-1]
        roots = begins[1:] if earlier else begins
        nothing = np.zeros(len(roots), np.int64)
        columns = {"shard": shard, "conv_id": conv, "depth": depth, "high": digests[0][0], "low": digests[1][0],
                   "parent_high": digests[0][1], "parent_low": digests[1][1], "bytes": size, "ends": ends}
        yield pa.RecordBatch.from_pydict(columns)
        yield pa.RecordBatch.from_pydict(
            {name: {"shard": shard[roots], "conv_id": conv[roots], "ends": nothing > 0}.get(name, nothing) for name in columns})

    return turns.mapInArrow(follow, "shard long, conv_id long, depth long, high long, low long, "
                                    "parent_high long, parent_low long, bytes long, ends boolean")


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """Leaves and savings below every node of each shard, from its own nodes' values.

    Where a shard opens inside a conversation, the sums of that rest of a path
    come out once more for the place above it, marked ``above``.
    """

    def add_up(table: pa.Table) -> pa.Table:
        get = {name: table.column(name).to_numpy() for name in table.column_names}
        keys = np.stack([get[n] for n in NODE], axis=1).view(np.uint64)
        slots = SlotTable(keys)
        slot, depth = slots.slots(keys), get["depth"]
        parents = np.stack([depth - 1, get["parent_high"], get["parent_low"]], axis=1).view(np.uint64)
        parent = np.full(len(keys), -1)
        parent[slot] = np.where(depth > 0, slots.slots(parents), -1)
        sums = np.zeros((len(keys), 2), np.int64)
        sums[slot, 0], sums[slot, 1] = get["leaf"], get["saved"]
        order = np.argsort(-depth, kind="stable")
        for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
            inner = slot[level][parent[slot[level]] >= 0]
            np.add.at(sums, parent[inner], sums[inner])
        cut = np.flatnonzero((parent[slot] < 0) & (depth > 0))
        rows = np.append(np.arange(len(keys)), cut)
        return pa.table({"shard": get["shard"][rows], **{n: get[n][rows] for n in NODE},
                         "n_leaves": sums[slot[rows], 0], "saved": sums[slot[rows], 1],
                         "above": np.arange(len(rows)) >= len(keys)})

    return nodes.groupBy("shard").applyInArrow(
        add_up, "shard long, depth long, high long, low long, n_leaves long, saved long, above boolean")


def _above_cuts(sums: DataFrame, paths: DataFrame, begun: dict[int, Begun]) -> DataFrame | None:
    """What the later parts of conversations on shard boundaries add to the nodes on their earlier parts."""
    if not begun:
        return None
    rest = {r.shard: (r.n_leaves, r.saved) for r in sums.where("above").collect()}  # at most one row per shard
    rows, conv, leaves, saved = [], None, 0, 0
    for shard, part in sorted(begun.items(), reverse=True):
        if part.conv_id != conv:
            conv, leaves, saved = part.conv_id, 0, 0
        leaves, saved = leaves + rest.get(shard, (0, 0))[0], saved + rest.get(shard, (0, 0))[1]
        rows.append((conv, part.shard, leaves, saved))
    later = paths.sparkSession.createDataFrame(rows, "conv_id long, shard long, n_leaves long, saved long")
    return paths.join(F.broadcast(later), ["conv_id", "shard"]).select(*NODE, "n_leaves", "saved")


def _ids_digest(ends: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of the ids of the conversations that end there, ascending and comma-joined.

    Ids are first joined to pieces wherever they lie in order; the pieces of a
    node then pass through one running hash, never held together.
    """
    node = F.struct(*NODE)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.stack([batch.column(n).to_numpy() for n in NODE], axis=1)
            ids = batch.column("conv_id").to_numpy()
            cuts = np.flatnonzero((np.diff(keys, axis=0) != 0).any(axis=1)) + 1
            cuts = np.unique(np.concatenate([[0], cuts, np.arange(0, len(ids), IDS_AT_ONCE)])) if len(ids) else []
            pieces = [",".join(map(str, part.tolist())) for part in np.split(ids, cuts[1:])] if len(ids) else []
            yield pa.RecordBatch.from_pydict({
                **{n: keys[cuts, i] if len(ids) else [] for i, n in enumerate(NODE)},
                "first": ids[cuts] if len(ids) else [], "ids": pieces},
                schema=pa.schema([*((n, pa.int64()) for n in (*NODE, "first")), ("ids", pa.string())]))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch.column(n).to_pylist() for n in (*NODE, "ids"))):
                if key == current:
                    running.update(b"," + ids.encode())
                    continue
                if current:
                    done.append([*current, running.hexdigest()])
                current, running = key, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip((*NODE, "ends_sha256"), d)) for d in done], schema=found)
        if current:
            yield pa.RecordBatch.from_pylist([dict(zip((*NODE, "ends_sha256"), [*current, running.hexdigest()]))], schema=found)

    found = pa.schema([*((n, pa.int64()) for n in NODE), ("ends_sha256", pa.string())])
    kinds = "depth long, high long, low long"
    pieces = (ends.select(*NODE, "conv_id").repartitionByRange(node, "conv_id").sortWithinPartitions(*NODE, "conv_id")
              .mapInArrow(join, f"{kinds}, first long, ids string"))
    return pieces.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInArrow(digest, f"{kinds}, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node at ``depth`` d is a distinct sequence of d turns; the root has none
    and belongs to all. ``conv_id`` is the smallest conversation that begins
    with it, ``parent_conv_id`` its parent's, ``n_convs`` how many begin with
    it, ``n_children`` how many ways they go on and ``n_leaves`` how many nodes
    below it, itself included, have no further turn. ``saved_tokens`` adds up,
    over the same nodes, the bytes of the node's last text that need not be
    processed again. ``ends_sha256`` is a digest of the conversations that end here.

    Turns are ordered by ``turn``, null first, and equal ones by their content;
    null roles and texts are empty. A row repeated is a turn repeated.
    ``conversations`` may name, by ``conv_id``, conversations that have no
    turns. Rows without ``conv_id`` belong to no conversation and are left out.
    Without any conversation there are no nodes, not even a root.
    """
    ordered = _shards(turns)
    begun = _begun(ordered)
    paths = _paths(ordered, begun)
    if conversations is not None:
        silent = (conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
                  .join(turns.select("conv_id"), "conv_id", "left_anti"))
        zero = [F.lit(0).cast("long").alias(n) for n in (*NODE, "parent_high", "parent_low", "bytes")]
        paths = paths.union(silent.select(F.lit(0).cast("long").alias("shard"), "conv_id", *zero, F.lit(True).alias("ends")))
    paths = paths.checkpoint()

    parent = ["parent_high", "parent_low"]
    local = paths.groupBy("shard", *NODE, *parent).agg(
        F.count("*").alias("n"), F.min("conv_id").alias("conv"), F.max("bytes").alias("bytes")).checkpoint()
    nodes = local.groupBy(*NODE, *parent).agg(
        F.sum("n").alias("n_convs"), F.min("conv").alias("conv_id"), F.min("shard").alias("owner"), F.max("bytes").alias("bytes"))
    children = nodes.where("depth > 0").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("parent_high").alias("high"), F.col("parent_low").alias("low")).agg(
        F.count("*").alias("n_children"))
    nodes = nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))).checkpoint()

    # Each node's own value counts in one shard only: the first that holds it.
    own = F.col("shard") == F.col("owner")
    valued = local.select("shard", *NODE, *parent).join(
        nodes.select(*NODE, "owner", "n_children", ((F.col("n_convs") - 1) * F.col("bytes")).alias("value")), NODE).select(
        "shard", *NODE, *parent, (own & (F.col("n_children") == 0)).cast("long").alias("leaf"),
        F.when(own, F.col("value")).otherwise(0).alias("saved"))
    sums = _subtree_sums(valued).checkpoint()
    parts = sums.where("not above").select(*NODE, "n_leaves", "saved")
    above = _above_cuts(sums, paths, begun)
    totals = (parts.union(above) if above is not None else parts).groupBy(*NODE).agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("high").alias("parent_high"),
                           F.col("low").alias("parent_low"), F.col("conv_id").alias("parent_conv_id"))
    nothing = hashlib.sha256(b"").hexdigest()
    return (nodes.join(totals, NODE).join(_ids_digest(paths.where("ends")), NODE, "left")
            .join(parents, ["depth", *parent], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256")))
