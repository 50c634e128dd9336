"""Benchmark decontamination: find benchmark passages in documents by a prefix-filtered set join.

A document holds a benchmark window (a run of the item's words) only if it
holds the window's rarest shingle. That one shingle, the necessary prefix of
the window's shingles in order of rarity, is looked up; its place then fixes
where the window would lie, so that length and position rule out most
candidates before the words themselves are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdspark.llm import text

WINDOW_WORDS = 10
#: Benchmark text broadcast at once; a larger benchmark is joined in blocks of this size.
BLOCK_BYTES = 8 << 20
#: Pairs of word runs compared at once, to bound working memory.
COMPARED_RUNS = 1 << 16
_FILTER_BITS = np.uint64((1 << 22) - 1)


@dataclass
class Words:
    """Lower-case text and the place and hash of each of its words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


@dataclass
class Windows:
    """The distinct windows of one block of items, as runs of ``words``: first word and number of words.

    ``shingles`` has one hash per word: with the next word, or alone where an
    item is one word. The items of window w are ``items[bounds[w]:bounds[w + 1]]``.
    """

    words: Words
    shingles: np.ndarray
    first: np.ndarray
    sizes: np.ndarray
    items: np.ndarray
    bounds: np.ndarray


def read_words(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray]:
    """The words of several texts, and the first word of each text."""
    starts, ends, first = text.find_words(data, offsets)
    return Words(text.ASCII_LOWER[data], starts.astype(np.int32), ends.astype(np.int32), text.hash_words(data, starts, ends)), first


def _steps(counts: np.ndarray) -> np.ndarray:
    """0, 1, 2 ... up to each count, one after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def same_words(a: Words, at_a: np.ndarray, b: Words, at_b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether two runs of words are equal, letter by letter, for many pairs of runs."""
    same = np.ones(len(at_a), bool)
    for low in range(0, len(at_a), COMPARED_RUNS):
        part = slice(low, low + COMPARED_RUNS)
        pair, step = np.repeat(np.arange(len(same))[part], sizes[part]), _steps(sizes[part])
        word_a, word_b = at_a[pair] + step, at_b[pair] + step
        length = a.ends[word_a] - a.starts[word_a]
        alike = length == b.ends[word_b] - b.starts[word_b]
        same[pair[~alike]] = False
        pair, word_a, word_b, length = pair[alike], word_a[alike], word_b[alike], length[alike]
        step = _steps(length)
        differs = a.data[np.repeat(a.starts[word_a], length) + step] != b.data[np.repeat(b.starts[word_b], length) + step]
        same[np.repeat(pair, length)[differs]] = False
    return same


def item_windows(ids: np.ndarray, bodies: pa.Array, window_words: int) -> Windows:
    """Every run of ``window_words`` words of each item; a shorter item is one window. Equal windows are one."""
    words, begin = read_words(*text.utf8(bodies))
    length = np.diff(begin)
    many = np.where(length > 0, np.maximum(length - window_words + 1, 1), 0)
    first = (np.repeat(begin[:-1], many) + _steps(many)).astype(np.int32)
    sizes = np.repeat(np.minimum(length, window_words), many).astype(np.int32)
    shingles = np.append(shingle_hashes(words.hashes), np.zeros(min(1, len(words.hashes)), np.uint64))
    alone = begin[:-1][length == 1]
    shingles[alone] = words.hashes[alone]

    key = sizes.astype(np.uint64)
    for i in range(window_words):
        inside = i < sizes
        key[inside] = text.mix(key[inside] * np.uint64(0x9E3779B97F4A7C15) + words.hashes[first[inside] + i])
    _, leader, group = np.unique(key, return_index=True, return_inverse=True)
    leader = leader[group]
    equal = sizes == sizes[leader]
    equal[equal] = same_words(words, first[equal], words, first[leader[equal]], sizes[equal])
    leader[~equal] = np.flatnonzero(~equal)
    distinct, window = np.unique(leader, return_inverse=True)
    owner = np.repeat(ids, many)
    order = np.lexsort((owner, window))
    window, owner = window[order], owner[order]
    new = np.ones(len(order), bool)
    new[1:] = (window[1:] != window[:-1]) | (owner[1:] != owner[:-1])
    return Windows(words, shingles, first[distinct], sizes[distinct], owner[new],
                   np.searchsorted(window[new], np.arange(len(distinct) + 1)).astype(np.int32))


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """A hash for each pair of neighbouring words."""
    return text.mix(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:])


class Lookup:
    """Finds which of a fixed set of hashes occur in a long array; most misses cost one table read."""

    def __init__(self, values: np.ndarray):
        self.values = np.unique(values)
        self.maybe = np.zeros(int(_FILTER_BITS) + 1, bool)
        self.maybe[(self.values & _FILTER_BITS).astype(np.int64)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` that hold a known value, and that value's number."""
        at = np.flatnonzero(self.maybe[(hashes & _FILTER_BITS).astype(np.int64)])
        number = np.minimum(np.searchsorted(self.values, hashes[at]), max(len(self.values) - 1, 0))
        same = self.values[number] == hashes[at] if len(self.values) else np.zeros(0, bool)
        return at[same], number[same]


def _find_shingles(lookup: Lookup, hashes: np.ndarray, singles: bool) -> tuple[np.ndarray, np.ndarray]:
    """Where the known shingles stand among a chunk's words."""
    at, number = lookup.find(shingle_hashes(hashes)) if len(hashes) > 1 else (np.zeros(0, np.int64),) * 2
    if singles:
        alone = lookup.find(hashes)
        at, number = np.concatenate([at, alone[0]]), np.concatenate([number, alone[1]])
    return at, number


def count_shingles(docs: DataFrame, windows: Windows) -> tuple[Lookup, np.ndarray]:
    """How often each benchmark shingle occurs in all documents."""
    lookup = Lookup(windows.shingles)
    shared = docs.sparkSession.sparkContext.broadcast((lookup, bool((windows.sizes == 1).any())))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, singles = shared.value
        totals = np.zeros(len(known.values), np.int64)
        for batch in batches:
            for _, data, offsets in text.chunks(batch.column("text")):
                starts, ends, _ = text.find_words(data, offsets)
                _, number = _find_shingles(known, text.hash_words(data, starts, ends), singles)
                totals += np.bincount(number, minlength=len(totals))
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"shingle": seen, "n": totals[seen]})

    found = (docs.select("text").mapInArrow(count, "shingle long, n long")
             .groupBy("shingle").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(len(lookup.values), np.int64)
    counts[found["shingle"].to_numpy(int)] = found["n"].to_numpy(int)
    return lookup, counts


class Matcher:
    """One block's windows, each filed under its rarest shingle."""

    def __init__(self, windows: Windows, lookup: Lookup, counts: np.ndarray):
        self.windows = windows
        shingles, seen = windows.shingles, counts[np.searchsorted(lookup.values, windows.shingles)]
        rarest = windows.first.copy()
        for i in range(1, max(windows.sizes, default=0) - 1):
            at = np.where(i < windows.sizes - 1, windows.first + i, rarest)
            rarer = (seen[at] < seen[rarest]) | ((seen[at] == seen[rarest]) & (shingles[at] < shingles[rarest]))
            rarest = np.where(rarer, at, rarest)
        self.window = np.argsort(shingles[rarest], kind="stable").astype(np.int32)
        prefix = shingles[rarest[self.window]]
        self.offset = (rarest - windows.first)[self.window]
        self.lookup = Lookup(prefix)
        self.first = np.searchsorted(prefix, self.lookup.values)
        self.many = np.diff(np.append(self.first, len(prefix)))
        self.singles = bool((windows.sizes == 1).any())

    def find(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First word of each text, and text, first word and window of every true occurrence."""
        words, first = read_words(data, offsets)
        at, number = _find_shingles(self.lookup, words.hashes, self.singles)
        repeat = self.many[number]
        entry = np.repeat(self.first[number], repeat) + _steps(repeat)
        at, window = np.repeat(at, repeat) - self.offset[entry], self.window[entry]
        doc = np.searchsorted(first, at + self.offset[entry], "right") - 1
        fits = (at >= first[doc]) & (at + self.windows.sizes[window] <= first[doc + 1])
        at, window, doc = at[fits], window[fits], doc[fits]
        own = self.windows.words.hashes
        for i in range(max(self.windows.sizes, default=0)):
            inside = i < self.windows.sizes[window]
            same = ~inside
            same[inside] = words.hashes[at[inside] + i] == own[self.windows.first[window[inside]] + i]
            at, window, doc = at[same], window[same], doc[same]
        exact = same_words(words, at, self.windows.words, self.windows.first[window], self.windows.sizes[window])
        return first, doc[exact], at[exact], window[exact]


_FOUND = "doc_id long, body long, n_words long, spans array<struct<start: long, stop: long>>, items array<long>"


def _search(docs: DataFrame, matcher: Matcher) -> DataFrame:
    """Per document a hash of its text, its number of words, the spans that windows cover, and the items found."""
    shared = docs.sparkSession.sparkContext.broadcast(matcher)
    schema = pa.schema([("doc_id", pa.int64()), ("body", pa.int64()), ("n_words", pa.int64()), ("spans", pa.list_(
        pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), ("items", pa.list_(pa.int64()))])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        for batch in batches:
            words, spans, items = np.zeros(len(batch), np.int64), [[]] * len(batch), [[]] * len(batch)
            for row, data, offsets in text.chunks(batch.column("text")):
                first, doc, at, window = block.find(data, offsets)
                words[row:row + len(first) - 1] = np.diff(first)
                for d in np.unique(doc).tolist():
                    own = doc == d
                    start, stop = at[own] - first[d], at[own] - first[d] + block.windows.sizes[window[own]]
                    spans[row + d] = [{"start": a, "stop": b} for a, b in
                                      sorted(set(zip(start.tolist(), stop.tolist())))]
                    known, bounds = block.windows.items, block.windows.bounds
                    items[row + d] = sorted({i for w in np.unique(window[own]) for i in known[bounds[w]:bounds[w + 1]].tolist()})
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("body"), pa.array(words), pa.array(
                spans, schema.field("spans").type), pa.array(items, schema.field("items").type)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("body"), "text").mapInArrow(search, _FOUND)


def find_contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Per document, which benchmark items it repeats and how many of its words they cover.

    Columns: ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence of
    a window) and ``items`` (sorted distinct ids of items with an occurring
    window). Words are runs of ASCII letters and digits and non-ASCII
    characters, in ASCII lower case. Null texts have no words; an item without
    words or without an id matches nothing; items that repeat an id count once.
    Neither table is cut: a benchmark over ``BLOCK_BYTES`` is joined block by
    block, and each document's spans are merged. Repeated rows come back repeated.
    """
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        table = part.toArrow().combine_chunks()
        bodies = pa.concat_arrays(table["text"].chunks) if len(table) else pa.array([], pa.string())
        windows = item_windows(table["item_id"].to_numpy(), bodies, window_words)
        matched = _search(docs, Matcher(windows, *count_shingles(docs, windows)))
        found = matched if found is None else found.unionAll(matched)
    if blocks > 1:
        # Every row comes once per block.
        found = found.groupBy("doc_id", "body").agg(
            F.max("n_words").alias("n_words"), F.flatten(F.collect_set("spans")).alias("spans"),
            F.flatten(F.collect_set("items")).alias("items"), (F.count("*") / blocks).cast("int").alias("copies"),
        ).withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto")),
        lambda done, span: F.struct(
            (done["n"] + F.greatest(F.lit(0), span["stop"] - F.greatest(span["start"], done["upto"]))).alias("n"),
            F.greatest(done["upto"], span["stop"]).alias("upto")), lambda done: done["n"])
    return found.select("doc_id", "n_words", covered.alias("n_hit"),
                        F.array_sort(F.array_distinct("items")).alias("items"))
