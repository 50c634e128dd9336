"""Quality classifier: random-indexing word vectors, pooled per document, and a small network.

Every word bucket has a fixed random index vector; a word's vector is the sum
of its neighbours' index vectors over the training texts. A document is the
mean of its words' vectors, the length of that mean and how much neighbouring
words agree (text that repeats itself scores high on both). A two-layer network scores it, and a temperature
fitted on documents kept out of the training calibrates the probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdspark.llm import text

BUCKETS = 1 << 14
DIMENSIONS = 32
NEIGHBOURS = 2
HIDDEN = 32
#: Mean vector, its length, and agreement of neighbours.
FEATURES = DIMENSIONS + 2
#: Labelled documents, on average, that the classifier is fitted on.
TRAINING_TEXTS = 8000
#: Tasks that gather word contexts; each returns one matrix.
_GATHERERS = 8
#: Words are runs of letters and digits, or runs of other visible characters; case counts.
_CLASSES = text.WORD_BYTES.copy()
_CLASSES[(_CLASSES == 0) & (np.arange(256) > 32)] = 2
_AS_IS = np.arange(256, dtype=np.uint8)


def _index_vectors() -> np.ndarray:
    """A sparse random vector per bucket: mostly zeros, some 1 and -1."""
    return np.random.default_rng(11).choice(
        np.array([-1, 0, 0, 0, 0, 0, 0, 1], np.float32), (BUCKETS, DIMENSIONS))


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = text.find_words(data, offsets, _CLASSES)
    return (text.hash_words(data, starts, ends, _AS_IS) % np.uint64(BUCKETS)).astype(np.int64), first


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Unit context vectors per word bucket, summed over all of ``text``."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, total = _index_vectors(), np.zeros((BUCKETS, DIMENSIONS))
        for batch in batches:
            for _, data, offsets in text.chunks(batch.column("text")):
                words, first = _words(data, offsets)
                doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
                for step in range(1, NEIGHBOURS + 1):
                    same = doc[step:] == doc[:-step]
                    left, right = words[:-step][same], words[step:][same]
                    pairs, many = np.unique(np.concatenate([left * BUCKETS + right, right * BUCKETS + left]),
                                            return_counts=True)
                    own = pairs // BUCKETS
                    if len(own):
                        begin = np.flatnonzero(np.diff(own, prepend=-1))
                        total[own[begin]] += np.add.reduceat(index[pairs % BUCKETS] * many[:, None], begin)
        yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

    parts = texts.select("text").repartition(_GATHERERS).mapInArrow(gather, "total binary").collect()
    total = sum((np.frombuffer(p.total).reshape(BUCKETS, DIMENSIONS) for p in parts), np.zeros((BUCKETS, DIMENSIONS)))
    return (total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-12)).astype(np.float32)


def pool(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Pooled word vectors of every text; zeros for a text without words."""
    pooled = np.zeros((len(column), FEATURES), np.float32)
    for row, data, offsets in text.chunks(column):
        words, first = _words(data, offsets)
        many = np.diff(first)
        filled = np.flatnonzero(many)
        if len(filled):
            found = vectors[words]
            agree = np.zeros(len(words), np.float32)
            agree[1:] = np.einsum("ij,ij->i", found[1:], found[:-1])
            agree[first[filled]] = 0
            mean = np.add.reduceat(found, first[filled]) / many[filled, None]
            pooled[row + filled] = np.column_stack([
                mean, np.linalg.norm(mean, axis=1), np.add.reduceat(agree, first[filled]) / many[filled]])
    return pooled


@dataclass
class Network:
    """Two layers and the temperature that calibrates their output."""

    middle: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def _hidden(self, inputs: np.ndarray) -> np.ndarray:
        return np.tanh((inputs - self.middle) / self.scale @ self.layers[0] + self.layers[1])

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return self._hidden(inputs) @ self.layers[2] + self.layers[3]

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(inputs) / self.temperature, -500, 500)))


def train(inputs: np.ndarray, labels: np.ndarray, epochs: int = 60, rate: float = 0.01) -> Network:
    """Fit the network with Adam on four fifths of the rows, and its temperature on the rest."""
    rng = np.random.default_rng(3)
    if not len(inputs):
        return Network(np.zeros(FEATURES), np.ones(FEATURES),
                       [np.zeros((FEATURES, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)])
    apart = np.arange(len(inputs)) % 5 == 4
    fit, goal = inputs[~apart].astype(float), labels[~apart].astype(float)
    net = Network(fit.mean(axis=0), fit.std(axis=0) + 1e-6,
                  [rng.normal(0, FEATURES ** -0.5, (FEATURES, HIDDEN)), np.zeros(HIDDEN),
                   rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)])
    first, second, step = [0.0] * 4, [0.0] * 4, 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(fit)), max(1, len(fit) // 128)):
            scaled, hidden = (fit[rows] - net.middle) / net.scale, net._hidden(fit[rows])
            error = (net.probabilities(fit[rows]) - goal[rows]) / len(rows)
            back = np.outer(error, net.layers[2]) * (1 - hidden ** 2)
            step += 1
            for i, slope in enumerate((scaled.T @ back + 1e-4 * net.layers[0], back.sum(axis=0),
                                       hidden.T @ error + 1e-4 * net.layers[2], error.sum(keepdims=True))):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope ** 2
                net.layers[i] = net.layers[i] - rate * (first[i] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    if apart.any():
        logits, truth = net.logits(inputs[apart]), labels[apart]
        net.temperature = min(np.geomspace(0.25, 16, 49), key=lambda t: np.logaddexp(
            0, np.where(truth == 1, -logits, logits) / t).mean())
    return net


def learn(docs: DataFrame, labels: DataFrame, sample: int = TRAINING_TEXTS) -> tuple[np.ndarray, Network]:
    """Word vectors and network from ``labels`` (``doc_id``, ``quality`` 0 or 1) and the documents they name.

    At most about ``sample`` labelled documents are used, picked by a hash of
    their id. Labels without a value or a document teach nothing.
    """
    labels = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    draw = F.pmod(F.xxhash64(F.lit("quality sample"), "doc_id"), F.lit(1 << 30)) / (1 << 30)
    picked = labels.where(draw < sample / max(labels.count(), 1))  # about `sample` rows
    chosen = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    vectors = word_vectors(chosen)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "quality": batch.column("quality"),
                "pooled": [p.tobytes() for p in pool(batch.column("text"), shared.value)]})

    rows = (chosen.select(F.col("doc_id").cast("long"), F.col("quality").cast("int"), "text")
            .mapInArrow(pooled, "doc_id long, quality int, pooled binary").collect())
    rows.sort(key=lambda r: (r.doc_id, r.pooled))
    inputs = np.array([np.frombuffer(r.pooled, np.float32) for r in rows]).reshape(-1, FEATURES)
    return vectors, train(inputs, np.array([r.quality for r in rows]))


def score_quality(docs: DataFrame, vectors: np.ndarray, network: Network) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the whole text is of good quality.

    Null and empty texts are scored as a text without words. One pass, no
    shuffle; repeated rows come back repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vectors, network))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, net = shared.value
        for batch in batches:
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "score": net.probabilities(pool(batch.column("text"), words)).astype(float)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
