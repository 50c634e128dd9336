"""Language identification: multinomial naive Bayes over hashed character trigrams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdspark.llm import text

#: Trigram buckets of the log-probability matrix.
BUCKETS = 1 << 16
#: Training texts per language, on average; more are thinned by a hash of their id.
TRAINING_TEXTS = 4000
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """Per code point: its lower-case letter, or a space where it is no letter."""
    return np.fromiter((ord(chr(c).lower()[0]) if chr(c).isalpha() else 32 for c in range(0x110000)),
                       np.uint32, 0x110000)


def trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the trigram around every letter, and where each text's trigrams begin.

    Anything but letters counts as a space, as do a text's two ends.
    """
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    first = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=first[1:])
    bounds = np.minimum(first[offsets], len(points))
    letters = _letters()[points].astype(np.uint64)
    left, right = np.full_like(letters, 32), np.full_like(letters, 32)
    left[1:], right[:-1] = letters[:-1], letters[1:]
    filled = bounds[1:] > bounds[:-1]
    left[bounds[:-1][filled]] = 32
    right[bounds[1:][filled] - 1] = 32
    at = np.flatnonzero(letters != 32)
    packed = (left[at] << np.uint64(42)) | (letters[at] << np.uint64(21)) | right[at]
    return (text.mix(packed) % np.uint64(BUCKETS)).astype(np.int64), np.searchsorted(at, bounds)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = batch.column("lang").to_pylist()
        for row, data, offsets in text.chunks(batch.column("text")):
            grams, first = trigrams(data, offsets)
            for i, lang in enumerate(languages[row:row + len(offsets) - 1]):
                totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                totals[lang] += np.bincount(grams[first[i]:first[i + 1]], minlength=BUCKETS)
    for lang, counts in totals.items():
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({
            "lang": pa.array([lang] * len(used), pa.string()), "bucket": used, "n": counts[used]})


def learn(labelled: DataFrame, key: str = "doc_id",
          texts_per_language: int = TRAINING_TEXTS) -> tuple[list[str], np.ndarray]:
    """Languages and their trigram log-probabilities, from ``text`` and ``lang``.

    Rows without a language teach nothing. The sample is bounded by
    ``texts_per_language`` for each language and picked by a hash of ``key``,
    so a rerun learns the same model. Without rows there are no languages.
    """
    labelled = labelled.where("lang is not null and text is not null")
    sizes = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return [], np.zeros((0, BUCKETS), np.float32)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, texts_per_language / n)])
    draw = F.pmod(F.xxhash64(F.lit("language sample"), key), F.lit(1 << 30)) / (1 << 30)
    counted = (labelled.where(draw < share[F.col("lang")]).select("lang", "text")
               .mapInArrow(_count_trigrams, "lang string, bucket long, n long")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS))
    np.add.at(counts, (np.searchsorted(languages, counted["lang"].to_numpy(str)), counted["bucket"].to_numpy(int)),
              counted["n"].to_numpy(float))
    smooth = counts + 0.5
    return languages, np.log(smooth / smooth.sum(axis=1, keepdims=True)).astype(np.float32)


def identify(docs: DataFrame, languages: list[str], log_probabilities: np.ndarray) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the predicted language's posterior probability.

    The whole ``text`` is scored, in one pass with no shuffle. A null, an empty
    text or one without a letter gets ``und`` and 0. Equal scores go to the
    language first in the alphabet. Columns of these two names are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast((np.array([*languages, UNKNOWN], object), log_probabilities))

    @F.arrow_udf("lang string, score double")
    def score(column: pa.Array) -> pa.Array:
        names, matrix = model.value
        best, sure = np.full(len(column), len(names) - 1), np.zeros(len(column))
        for row, data, offsets in text.chunks(column):
            grams, first = trigrams(data, offsets)
            total = np.zeros((len(matrix), len(offsets) - 1))
            for i, weights in enumerate(matrix):
                running = np.concatenate([[0.0], np.cumsum(weights[grams], dtype=np.float64)])
                total[i] = running[first[1:]] - running[first[:-1]]
            seen = np.flatnonzero(first[1:] > first[:-1])
            if len(seen) and len(total):
                scores = total[:, seen]
                best[row + seen] = scores.argmax(axis=0)
                sure[row + seen] = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(sure)], ["lang", "score"])

    return (docs.withColumn("_found", score("text"))
            .withColumns({"lang_pred": F.col("_found.lang"), "score": F.col("_found.score")}).drop("_found"))
