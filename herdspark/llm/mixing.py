"""Mix documents to target weights: rake token weights to several marginals, then sample.

Iterative proportional fitting scales the token weight of every (source,
language, topic) stratum until the totals per source, per language and per
topic all match their targets. A document is then kept with its stratum's
calibrated probability. Sources may be very many: their strata stay in a Spark
table, and each round brings back only the totals per language and topic.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from herdspark.llm import text
from herdspark.session import use_checkpoint_dir

MARGINS = ("source", "lang", "topic")
TOPICS = 8
_DIMENSIONS = 32
_BUCKETS = 1 << 14
#: Profiles and centres are whole numbers of this fraction: their sums are exact in any order.
_ONE = 1 << 20
#: Strata up to which their table is sent to every executor.
BROADCAST_STRATA = 100_000
_ROUNDS = 100


@dataclass
class Topics:
    """Topic centres in a random projection of word counts, each language measured from its own middle."""

    middles: dict[str | None, np.ndarray]
    centres: np.ndarray

    def from_middle(self, profiles: np.ndarray, languages: pa.Array) -> np.ndarray:
        coded = languages.dictionary_encode("encode")
        middles = [self.middles.get(lang, self.middles[None]) for lang in coded.dictionary.to_pylist()]
        return profiles - np.array(middles, np.int64).reshape(-1, _DIMENSIONS)[coded.indices.to_numpy()]

    def nearest(self, profiles: np.ndarray, languages: pa.Array) -> np.ndarray:
        return (self.from_middle(profiles, languages) @ self.centres.T).argmax(axis=1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(vectors.astype(float), axis=-1, keepdims=True)
    return np.rint(vectors / np.maximum(length, 1e-12) * _ONE).astype(np.int64)


def _projection() -> np.ndarray:
    return np.random.default_rng(7).choice(np.array([-1, 1], np.float32), (_BUCKETS, _DIMENSIONS))


def word_profiles(column: pa.Array, projection: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of words and mean projected word of every text."""
    counts, profiles = np.zeros(len(column), np.int64), np.zeros((len(column), _DIMENSIONS), np.int64)
    for row, data, offsets in text.chunks(column):
        starts, ends, first = text.find_words(data, offsets)
        words = projection[(text.hash_words(data, starts, ends) % np.uint64(_BUCKETS)).astype(np.int64)]
        many = np.diff(first)
        filled = np.flatnonzero(many)
        counts[row:row + len(many)] = many
        if len(filled):
            profiles[row + filled] = np.rint(np.add.reduceat(words, first[filled]) / many[filled, None] * _ONE)
    return counts, profiles


def profile_documents(docs: DataFrame) -> DataFrame:
    """``source``, ``lang``, ``n_tokens`` and the word profile of every document."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        projection = _projection()
        for batch in batches:
            counts, profiles = word_profiles(batch.column("text"), projection)
            yield pa.RecordBatch.from_pydict({
                "source": batch.column("source"), "lang": batch.column("lang"), "n_tokens": counts + 1,
                "profile": pa.array([p.tobytes() for p in profiles.astype(np.int32)], pa.binary())})

    return docs.select("source", "lang", "text").mapInArrow(
        profile, "source string, lang string, n_tokens long, profile binary")


def _vectors(profiles: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(profiles.to_pylist()), np.int32).reshape(-1, _DIMENSIONS).astype(np.int64)


def _sums(profiles: DataFrame, group: Callable[[np.ndarray, pa.Array], tuple[pa.Array, np.ndarray]]) -> dict:
    """Per group, the sum of its vectors and, last, their number, over all rows."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, vectors = group(_vectors(batch.column("profile")), batch.column("lang"))
            coded = names.dictionary_encode("encode")
            sums = np.zeros((len(coded.dictionary), _DIMENSIONS + 1), np.int64)
            np.add.at(sums, coded.indices.to_numpy(), np.column_stack([vectors, np.ones(len(vectors), np.int64)]))
            yield pa.RecordBatch.from_pydict({"name": coded.dictionary, "sums": pa.array(list(sums), pa.list_(pa.int64()))})

    summed = (profiles.mapInArrow(add, "name string, sums array<long>").select("name", F.posexplode("sums"))
              .groupBy("name", "pos").agg(F.sum("col").alias("n")))
    found: dict[str | None, np.ndarray] = {}
    for r in summed.collect():
        found.setdefault(r.name, np.zeros(_DIMENSIONS + 1, np.int64))[r.pos] = r.n
    return found


def _farthest(profiles: DataFrame, topics: Topics) -> np.ndarray | None:
    """The direction least like any centre, of all documents' directions."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _unit(topics.from_middle(_vectors(batch.column("profile")), batch.column("lang")))
            points = points[points.any(axis=1)]
            if len(points):
                likeness = (points @ topics.centres.T).max(axis=1)
                least = min(points[likeness == likeness.min()].tolist())
                yield pa.RecordBatch.from_pydict({"likeness": [int(likeness.min())], "point": [least]})

    row = profiles.mapInArrow(pick, "likeness long, point array<long>").orderBy("likeness", "point").first()
    return np.array(row.point, np.int64) if row else None


def learn_topics(profiles: DataFrame, topics: int = TOPICS) -> Topics:
    """Cluster all documents by their words (spherical k-means), each language around its own mean."""
    profiles = profiles.where("n_tokens > 1")
    sums = _sums(profiles, lambda vectors, languages: (languages, vectors))
    everything = sum(sums.values(), np.zeros(_DIMENSIONS + 1, np.int64))
    middles = {lang: np.rint(s[:-1] / max(s[-1], 1)).astype(np.int64) for lang, s in (sums | {None: everything}).items()}
    start = Topics(middles, _unit(np.ones((1, _DIMENSIONS))))
    centres = np.zeros((0, _DIMENSIONS), np.int64)
    while len(centres) < topics and (point := _farthest(profiles, start)) is not None:
        centres = np.vstack([centres, point])
        start = Topics(middles, centres)
    if not len(centres):
        return start
    for _ in range(20):
        model = Topics(middles, centres)

        def own(vectors: np.ndarray, languages: pa.Array, model: Topics = model) -> tuple[pa.Array, np.ndarray]:
            points = model.from_middle(vectors, languages)
            return pa.array((points @ model.centres.T).argmax(axis=1)).cast(pa.string()), _unit(points)

        centres = centres.copy()
        for name, s in _sums(profiles, own).items():
            centres[int(name)] = _unit(s[:-1])
        if (centres == model.centres).all():
            break
    return Topics(middles, centres)


def describe(topics: Topics, spark: SparkSession) -> Column:
    """An expression on ``text`` and ``lang``: the topic's number, and the number of words plus 1."""
    shared = spark.sparkContext.broadcast((topics, _projection()))

    @F.arrow_udf("topic int, n_tokens long")
    def described(column: pa.Array, languages: pa.Array) -> pa.Array:
        model, projection = shared.value
        counts, profiles = word_profiles(column, projection)
        return pa.StructArray.from_arrays(
            [pa.array(model.nearest(profiles, languages), pa.int32()), pa.array(counts + 1)], ["topic", "n_tokens"])

    return described("text", "lang")


#: Largest distance from a language's or topic's target share that passes without a warning.
TOLERANCE = 1e-3


def rake(tokens: np.ndarray, margins: list[tuple[np.ndarray, np.ndarray]], share: float,
         rounds: int = 500, start: np.ndarray | None = None) -> np.ndarray:
    """Token weight of each stratum (they sum to 1) that meets every margin's target shares.

    ``margins`` has, for each margin, the strata's value numbers and the values'
    targets. No stratum gets more weight than all of its documents carry when
    ``share`` of all tokens is kept; where that stands against a target, the
    nearest weights found are returned. ``start`` has the weights to begin with.
    """
    limit = tokens / tokens.sum() / share
    weights = tokens / tokens.sum() if start is None else start
    for _ in range(rounds):
        before = weights
        for value, target in margins:
            sums = np.bincount(value, weights, len(target))
            weights = weights * np.divide(target, sums, out=np.zeros_like(sums), where=sums > 0)[value]
            weights = np.minimum(weights, limit)
        if np.abs(weights - before).max() < 1e-12:
            break
    return weights


def fill(tokens: np.ndarray, pull: np.ndarray, group: np.ndarray, kept: np.ndarray) -> np.ndarray:
    """Per group, the level at which its parts keep ``kept`` tokens, each the share level x pull, at most all."""
    full = np.zeros(len(tokens), bool)
    while True:
        left = np.maximum(kept - np.bincount(group, tokens * full, len(kept)), 0)
        open_ = np.bincount(group, tokens * pull * ~full, len(kept))
        level = np.divide(left, open_, out=np.full(len(kept), 1e300), where=open_ > 0)
        now = full | (level[group] * pull >= 1)
        if (now == full).all():
            return level
        full = now


def _source_goals(strata: DataFrame, total: float, share: float, evenness: float, given: dict | None) -> DataFrame:
    """``source`` and ``kept``, the tokens to keep of each; what a small source lacks goes to the others."""
    sizes = strata.groupBy("source").agg(F.sum("tokens").cast("double").alias("size"))
    if given:
        weights = strata.sparkSession.createDataFrame([(k, float(v)) for k, v in given.items()], "source string, weight double")
        sizes = sizes.join(weights, "source", "left").checkpoint()
        row = sizes.agg(F.sum("weight"), F.sum(F.when(F.col("source").isNull(), F.col("size")))).first()
        rest = (row[1] or 0.0) / total
        aim = F.when(F.col("source").isNull(), F.lit(rest)).otherwise(F.col("weight") / max(row[0] or 0.0, 1e-300) * (1 - rest))
    else:
        aim = F.pow(F.col("size") / total, F.lit(evenness))
    sizes = sizes.select("source", "size", aim.alias("aim")).checkpoint()
    level, before = 0.0, -1.0
    while level > before:
        full = F.col("aim") * level >= F.col("size")
        row = sizes.agg(F.sum(F.when(full, F.col("size"))), F.sum(F.when(~full, F.col("aim")))).first()
        before, level = level, (share * total - (row[0] or 0.0)) / row[1] if row[1] else level
    return sizes.select("source", F.least("size", F.col("aim") * max(level, before)).alias("kept"))


def calibrate(strata: DataFrame, share: float, evenness: float, targets: dict[str, dict]) -> DataFrame:
    """``strata`` (``source``, ``lang``, ``topic``, ``tokens``) with the ``probability`` to keep a document of each.

    A stratum's probability is its source's level times its language's and
    topic's pull, at most 1. Each round finds every source's level for the
    present pulls and rakes the pulls to the totals that come out. Sources meet
    their targets exactly; a language or topic that misses its own by more than
    ``TOLERANCE`` of all kept tokens, as where targets contradict each other,
    gives a warning.
    """
    grid = strata.groupBy("lang", "topic").agg(F.sum("tokens").alias("tokens")).orderBy("lang", "topic").collect()
    tokens = np.array([r.tokens for r in grid], float)
    place, total, margins = {(r.lang, r.topic): i for i, r in enumerate(grid)}, tokens.sum(), []
    for margin in ("lang", "topic"):
        numbers = {v: i for i, v in enumerate(dict.fromkeys(r[margin] for r in grid))}
        number = np.array([numbers[r[margin]] for r in grid])
        size = np.bincount(number, tokens)
        aim = (size / total) ** evenness
        if margin in targets:
            rest = size[[v is None for v in numbers]].sum() / total
            given = np.array([targets[margin].get(v, 0.0) for v in numbers])
            aim = np.where([v is None for v in numbers], rest, given / max(given.sum(), 1e-300) * (1 - rest))
        level = fill(size, aim / size, np.zeros(len(size), int), np.array([share * total]))
        margins.append((number, np.minimum(size, level * aim) / (share * total)))
    goals = _source_goals(strata, total, share, evenness, targets.get("source"))
    cells = strata.groupBy("source").agg(F.collect_list(F.struct("lang", "topic", "tokens")).alias("cells"))
    sources = (cells.join(goals.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
               .drop("_source").checkpoint())

    def chances(batch: pa.RecordBatch, pull: np.ndarray) -> tuple[np.ndarray, pa.StructArray, np.ndarray, np.ndarray]:
        lists = batch.column("cells")
        group, flat = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), lists.flatten()
        at = np.array([place[key] for key in zip(flat.field("lang").to_pylist(), flat.field("topic").to_pylist())], int)
        level = fill(flat.field("tokens").to_numpy().astype(float), pull[at], group, batch.column("kept").to_numpy())
        return group, flat, at, np.minimum(level[group] * pull[at], 1.0)

    pull, last = np.ones(len(grid)), np.zeros(len(grid))
    for _ in range(_ROUNDS):
        def keep(batches: Iterator[pa.RecordBatch], pull: np.ndarray = pull) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                _, flat, at, chance = chances(batch, pull)
                sums = np.bincount(at, flat.field("tokens").to_numpy() * chance, len(pull))
                yield pa.RecordBatch.from_pydict({"at": np.arange(len(pull)), "kept": sums})

        kept = np.zeros(len(grid))
        for r in sources.mapInArrow(keep, "at long, kept double").groupBy("at").agg(F.sum("kept").alias("kept")).collect():
            kept[r["at"]] = r.kept / (share * total)
        aimed = rake(tokens, margins, share, start=kept)
        if min(np.abs(aimed - kept).max(), np.abs(kept - last).max()) < 1e-6:
            break
        last, pull = kept, pull * np.divide(aimed, kept, out=np.ones_like(kept), where=kept > 0)
        pull = pull / pull.max()
    for name, (value, target) in zip(("lang", "topic"), margins):
        gap = np.abs(np.bincount(value, kept, len(target)) - target).max()
        if gap > TOLERANCE:
            warnings.warn(f"The mixture misses a target of {name} by {gap:.1%} of the tokens kept.", stacklevel=3)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group, flat, _, chance = chances(batch, pull)
            yield pa.RecordBatch.from_pydict({
                "source": batch.column("source").take(pa.array(group)), "lang": flat.field("lang"),
                "topic": flat.field("topic"), "probability": chance})

    return sources.mapInArrow(spread, "source string, lang string, topic int, probability double")


def mix(docs: DataFrame, share: float = 0.5, evenness: float = 0.5,
        targets: dict[str, dict] | None = None) -> DataFrame:
    """Every document with ``topic``, ``n_tokens``, ``probability`` and ``sampled``, beside its own columns.

    ``share`` of all tokens is kept, on average. ``targets`` gives weights per
    value of ``source``, ``lang`` or ``topic``; a margin without them aims at
    its observed shares to the power of ``evenness`` (1 keeps them, 0 evens
    them out), each value for itself and the nulls as one. Values without a
    target, where others have one, form one stratum with the nulls. The draw
    hashes ``doc_id``, or the text where there is none, so reruns and retried
    tasks keep the same documents; repeated rows share their fate. Empty and
    null texts count one token. An empty table gives no rows.
    """
    use_checkpoint_dir(docs.sparkSession)
    profiles, targets = profile_documents(docs).checkpoint(), {m: t for m, t in (targets or {}).items() if t}
    topics = learn_topics(profiles)
    described = docs.withColumn("_d", describe(topics, docs.sparkSession)).withColumns(
        {"topic": F.col("_d.topic"), "n_tokens": F.col("_d.n_tokens")}).drop("_d", "probability", "sampled")

    @F.arrow_udf("int")
    def topic(vectors: pa.Array, languages: pa.Array) -> pa.Array:
        return pa.array(topics.nearest(_vectors(vectors), languages), pa.int32())

    own = {m: F.when(F.col(m).isin(list(targets[m])), F.col(m)) if m in targets else F.col(m) for m in MARGINS}
    strata = (profiles.select("source", "lang", "n_tokens", topic("profile", "lang").alias("topic"))
              .select(*[own[m].alias(m) for m in MARGINS], "n_tokens")
              .groupBy(*MARGINS).agg(F.sum("n_tokens").alias("tokens")).checkpoint())
    count = strata.count()
    if not count:
        return described.withColumns({"probability": F.lit(0.0), "sampled": F.lit(False)})
    table = calibrate(strata, share, evenness, targets).withColumnsRenamed({m: f"_{m}" for m in MARGINS}).checkpoint()
    table = F.broadcast(table) if count <= BROADCAST_STRATA else table
    same = [own[m].eqNullSafe(F.col(f"_{m}")) for m in MARGINS]
    key = [F.col("doc_id"), F.when(F.col("doc_id").isNull(), F.col("text"))]
    draw = F.pmod(F.xxhash64(F.lit("mixture"), *key), F.lit(1 << 52)) / (1 << 52)
    return (described.join(table, same[0] & same[1] & same[2], "left")
            .drop("_source", "_lang", "_topic").withColumn("sampled", draw < F.col("probability")))
