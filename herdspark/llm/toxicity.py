"""Toxicity: character n-gram embeddings, averaged per passage, into a linear softmax.

A word is the bag of its character n-grams, so that an insult in a spelling
never seen still shares most of its vectors with the known ones. Texts are read
in short passages, and the most toxic passage decides: one
insult counts the same in a short note and in a long article.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdspark.llm import text

BUCKETS = 1 << 19
DIMENSIONS = 8
#: Lengths of the n-grams, in characters; the whole word is one more.
SIZES = (3, 4, 5)
PASSAGE_WORDS = 16
#: Longer strings without a break, in bytes, count as several words.
LONGEST_WORD = 64
#: Sightings that every n-gram is given beforehand, so that rare ones prove little.
SMOOTHING = 10.0
#: A passage is averaged over at least so many n-grams, so that a few odd words alone say little.
FEWEST_NGRAMS = 100
#: Labelled documents of either kind, on average, that the classifier is fitted on.
TRAINING_TEXTS = 2000
#: Texts that training goes over, repeats included, and how often it repeats a few texts at most.
LESSONS, MOST_EPOCHS = 30_000, 100
#: Words worked on at once: memory does not follow the length of a text.
_WORDS_AT_ONCE = 1 << 17
#: Told apart from the same letters inside a word: n-grams at its start and at its end.
_AT_START, _AT_END = np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB)


def subwords(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of the words at ``starts`` and ``ends``, and the word that each belongs to."""
    heads = np.flatnonzero(data & 0xC0 != 0x80)
    place = np.append(heads, len(data))
    first, last = np.searchsorted(heads, starts), np.searchsorted(heads, ends)
    words, begins, stops = [np.arange(len(starts))], [starts], [ends]
    edges = [np.full(len(starts), _AT_START ^ _AT_END)]
    for size in SIZES:
        many = np.maximum(last - first - size + 1, 0)
        word = np.repeat(np.arange(len(starts)), many)
        at = np.arange(len(word)) + (first - np.cumsum(many) + many)[word]
        words.append(word)
        begins.append(place[at])
        stops.append(place[at + size])
        edges.append((at == first[word]) * _AT_START ^ (at + size == last[word]) * _AT_END)
    hashes = text.hash_words(data, np.concatenate(begins), np.concatenate(stops))
    return (text.mix(hashes ^ np.concatenate(edges)) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(words)


@dataclass
class Model:
    """How much each bucket speaks for a toxic passage (its embedding through the softmax), and when to say so."""

    weights: np.ndarray
    offset: float
    slope: float = 1.0

    def probabilities(self, strongest: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * strongest + self.offset, -500, 500)))


def passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and passage of every word, a word repeated in a passage counting once; and each text's first passage.

    Passages are numbered over all texts; a text without words has none.
    """
    starts, ends, first = text.find_words(data, offsets)
    word, place = _ranges(np.zeros_like(starts), -(-(ends - starts) // LONGEST_WORD))
    first = np.searchsorted(word, first)
    starts = starts[word] + place * LONGEST_WORD
    ends = np.minimum(ends[word], starts + LONGEST_WORD)
    many = np.diff(first)
    before = np.append(0, np.cumsum(-(-many // PASSAGE_WORDS)))
    doc = np.repeat(np.arange(len(many)), many)
    passage = before[doc] + (np.arange(len(starts)) - first[doc]) // PASSAGE_WORDS
    hashes = text.hash_words(data, starts, ends) ^ text.mix(passage.astype(np.uint64))
    once = np.sort(np.unique(hashes, return_index=True)[1])
    return starts[once], ends[once], passage[once], before


def strongest_passages(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Mean weight of the n-grams in each text's most toxic passage; 0 for a text without words."""
    found = np.zeros(len(column))
    for row, data, offsets in text.chunks(column):
        starts, ends, passage, before = passages(data, offsets)
        sums, counts = np.zeros(before[-1]), np.zeros(before[-1])
        for begin in range(0, len(starts), _WORDS_AT_ONCE):
            some = slice(begin, begin + _WORDS_AT_ONCE)
            low, high = starts[some][0], ends[some][-1]
            buckets, word = subwords(data[low:high], starts[some] - low, ends[some] - low)
            own = passage[some][word]
            sums += np.bincount(own, weights[buckets], minlength=len(sums))
            counts += np.bincount(own, minlength=len(sums))
        filled = np.flatnonzero(np.diff(before))
        if len(filled):
            found[row + filled] = np.maximum.reduceat(sums / np.maximum(counts, FEWEST_NGRAMS), before[filled])
    return found


@dataclass
class Passages:
    """The training texts as passages of known words, each word with its buckets."""

    words: np.ndarray
    begins: np.ndarray
    texts: np.ndarray
    buckets: np.ndarray
    bucket_begins: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Passages:
        words, begins, texts, buckets, many = [], [], [], [], []
        known = seen = 0
        for row, data, offsets in text.chunks(column):
            starts, ends, passage, before = passages(data, offsets)
            _, example, word = np.unique(text.hash_words(data, starts, ends), return_index=True, return_inverse=True)
            found, own = subwords(data, starts[example], ends[example])
            buckets.append(found[np.argsort(own, kind="stable")].astype(np.int32))
            many.append(np.bincount(own, minlength=len(example)))
            words.append(word + known)
            begins.append(np.searchsorted(passage, np.arange(before[-1])) + seen)
            texts.append(row + np.repeat(np.arange(len(before) - 1), np.diff(before)))
            known, seen = known + len(example), seen + len(starts)
        joined = [np.concatenate(part or [np.zeros(0, np.int64)]) for part in (words, begins, texts, buckets, many)]
        return cls(*joined[:4], np.append(0, np.cumsum(joined[4])))

    def evidence(self, toxic: np.ndarray) -> np.ndarray:
        """Per bucket, how much more often texts labelled 1 hold it than those labelled 0, as smoothed log odds."""
        label = np.repeat(toxic[self.texts], np.diff(np.append(self.begins, len(self.words))))
        counts = []
        for kind in (1, 0):
            words = np.bincount(self.words[label == kind], minlength=len(self.bucket_begins) - 1)
            counts.append(np.bincount(self.buckets, np.repeat(words, np.diff(self.bucket_begins)), BUCKETS))
        rate = counts[0].sum() / max(counts[1].sum(), 1)
        return np.log((counts[0] + SMOOTHING * rate) / (counts[1] + SMOOTHING) / rate)

    def means(self, weights: np.ndarray) -> np.ndarray:
        """Mean weight of every passage's n-grams."""
        sums = np.add.reduceat(weights[self.buckets], self.bucket_begins[:-1])
        counts = np.add.reduceat(np.diff(self.bucket_begins)[self.words], self.begins)
        return np.add.reduceat(sums[self.words], self.begins) / np.maximum(counts, FEWEST_NGRAMS)

    def grams(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Buckets in the chosen passages, and the place among ``chosen`` that each belongs to."""
        ends = np.append(self.begins[1:], len(self.words))
        passage, at = _ranges(self.begins[chosen], ends[chosen])
        words = self.words[at]
        word, at = _ranges(self.bucket_begins[words], self.bucket_begins[words + 1])
        return self.buckets[at], passage[word]


def _ranges(begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each begin to its end, and which range each is from."""
    many = ends - begins
    own = np.repeat(np.arange(len(begins)), many)
    return own, np.arange(len(own)) + (begins - np.cumsum(many) + many)[own]


def train(column: pa.Array, toxic: np.ndarray, share: float) -> Model:
    """Embeddings and softmax, trained together on texts with labels 0 and 1; ``share`` of all texts are toxic.

    They start from how often toxic texts hold each n-gram. In every epoch each
    text teaches by its currently most toxic passage, and clean texts by random
    ones too. A fifth of the texts is kept apart to calibrate the probabilities.
    """
    rng, weights = np.random.default_rng(5), np.zeros(BUCKETS)
    known = Passages.of(column)
    if not len(known.begins):
        return Model(weights, _log_odds(share))
    vectors, bias = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)), np.zeros(2)
    softmax = rng.normal(0, 0.1, (DIMENSIONS, 2))
    first = np.flatnonzero(np.diff(known.texts, prepend=-1))
    label, many = toxic[known.texts[first]], np.diff(np.append(first, len(known.texts)))
    if len(np.unique(label)) < 2:
        return Model(weights, _log_odds(share))
    apart = np.where(label == 1, np.cumsum(label == 1), np.cumsum(label == 0)) % 5 == 0
    clean = np.flatnonzero(np.repeat(~apart & (label == 0), many))
    held = toxic.copy()
    held[known.texts[first[apart]]] = -1
    weights = known.evidence(held)
    vectors[:, 0], softmax[0] = weights, (-0.5, 0.5)
    epochs = min(MOST_EPOCHS, -(-LESSONS // len(first)))
    for epoch in range(epochs):
        scores = known.means(weights)
        top = np.lexsort((scores, known.texts))[first + many - 1]
        picked = np.concatenate([top[~apart], rng.choice(clean, len(first))])
        goal = toxic[known.texts[picked]]
        rate = 4.0 * (1 - epoch / epochs)
        for batch in np.array_split(rng.permutation(len(picked)), max(1, len(picked) // 64)):
            buckets, own = known.grams(picked[batch])
            size = np.maximum(np.bincount(own, minlength=len(batch)), FEWEST_NGRAMS)[:, None]
            begins = np.searchsorted(own, np.arange(len(batch)))
            mean = np.add.reduceat(vectors[buckets], begins) / size
            scores = mean @ softmax + bias
            chance = np.exp(scores - scores.max(axis=1, keepdims=True))
            error = chance / chance.sum(axis=1, keepdims=True) - np.eye(2)[goal[batch]]
            back = error @ softmax.T / size
            softmax -= rate * 0.1 * mean.T @ error / len(batch)
            bias -= rate * 0.1 * error.mean(axis=0)
            np.add.at(vectors, buckets, -rate * back[own])
        weights = vectors @ (softmax[:, 1] - softmax[:, 0])
    strongest = np.maximum.reduceat(known.means(weights), first)
    judged = apart if len(np.unique(label[apart])) == 2 else np.full(len(label), True)
    return _calibrated(weights, strongest[judged], label[judged], share)


def _log_odds(share: float) -> float:
    share = min(max(share, 1e-6), 1 - 1e-6)
    return float(np.log(share / (1 - share)))


def _calibrated(weights: np.ndarray, strongest: np.ndarray, toxic: np.ndarray, share: float) -> Model:
    """The model with the slope and offset that turn a strongest passage into a text's probability."""
    scale = strongest.std() + 1e-9
    inputs = np.column_stack([strongest / scale, np.ones(len(strongest))])
    importance = np.where(toxic == 1, share / toxic.mean(), (1 - share) / (1 - toxic.mean()))
    line = np.array([1.0, _log_odds(share)])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ line, -500, 500)))
        slope = inputs.T @ (importance * (chance - toxic)) + 1e-2 * line * [1, 0]
        curve = (inputs * (importance * chance * (1 - chance))[:, None]).T @ inputs + 1e-2 * np.eye(2)
        line = line - np.linalg.solve(curve, slope)
    return Model(weights, float(line[1]), float(line[0] / scale))


def learn(docs: DataFrame, labels: DataFrame, sample: int = TRAINING_TEXTS) -> Model:
    """Fit the classifier to ``labels`` (``doc_id``, ``toxic`` 0 or 1) and the documents they name.

    About ``sample`` labelled documents of either kind are used, picked by a
    hash of their id; the share of toxic ones is taken over all labels. Labels
    without a value or a document teach nothing.
    """
    labels = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    many = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    draw = F.pmod(F.xxhash64(F.lit("toxicity sample"), "doc_id"), F.lit(1 << 30)) / (1 << 30)
    odds = F.when(F.col("toxic") == 1, sample / max(many.get(1, 0), 1)).otherwise(sample / max(many.get(0, 0), 1))
    picked = labels.where(draw < odds)  # about 2 * `sample` rows
    table = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
             .orderBy("doc_id", "text").select("text", F.col("toxic").cast("int")).toArrow())
    share = many.get(1, 0) / max(sum(many.values()), 1)
    return train(table.column("text").combine_chunks(), table.column("toxic").to_numpy(), share)


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the whole text is toxic.

    Null and empty texts are scored as a text that says nothing toxic. One
    pass, no shuffle; repeated rows come back repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Model(model.weights.astype(np.float32), model.offset, model.slope))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            found = model.probabilities(strongest_passages(batch.column("text"), model.weights))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": found})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
