"""URL filter: rules first, then a naive Bayes judgement of the words in host and path.

Host names run words together. A unigram Viterbi pass splits them into the
likeliest known words, and naive Bayes scores those of host and path. Counts
are kept in hashed tables of a fixed size, filled from all URLs.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdspark.session import use_checkpoint_dir

#: Words that mark a site as gambling, adult, drug, scam, piracy, spam, advertising or tracking pages.
UNWANTED_WORDS = (
    "adserver adult advertising adware betting bettor bettors bingo blackjack bookmaker casino cialis clickbait crack "
    "escort gambling hentai jackpot keygen nude payday phishing pills poker popunder porn replica roulette scam sex "
    "slots spam spammer spamming spyware torrent tracker trackers tracking viagra wager wagering wagers warez webcam "
    "xanax xxx").split()
#: Unwanted words that many harmless ones contain (roads, alphabet): no name is split for their sake.
UNWANTED_NAMES = "ads bet bets".split()
_UNWANTED = frozenset(UNWANTED_WORDS + UNWANTED_NAMES)
#: Times that each unwanted word counts as seen before any URL is.
PRIOR_COUNT = 50
_UNSEEN = 0.1
#: Entries of a count table, whatever the number of different words.
BUCKETS = 1 << 20
#: Shorter scraps are no parts of a split: nearly every name could be cut into them.
SHORTEST_PART = 3
#: Letters that one label and a whole name can have in the domain name system: longer strings are no run-together words.
LONGEST_WORD, LONGEST_NAME = 63, 253
_TOKEN = re.compile(r"[^\W\d_]+")
#: The same names for Spark's regular expressions.
_NAMES = r"[\p{L}\p{Nl}\p{No}]+"


def bucket(word: str) -> int:
    """A word's place in the count tables; the same as :func:`_bucket` gives in Spark."""
    return xxhash.xxh64_intdigest(word.encode(), 42) % BUCKETS


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS))


def count_table(counts: dict[str, float]) -> np.ndarray:
    table = np.zeros(BUCKETS)
    for word, many in counts.items():
        table[bucket(word)] += many
    return table


@dataclass
class WordModel:
    """Word counts for segmentation, and log odds of unwanted against other pages per word."""

    counts: np.ndarray
    log_odds: np.ndarray = field(default_factory=lambda: np.zeros(BUCKETS))
    prior: float = 0.0

    def __post_init__(self) -> None:
        self.total = self.counts.sum() + 1
        self.segment = lru_cache(maxsize=1 << 16)(self._segment)

    def __reduce__(self):
        return WordModel, (self.counts, self.log_odds, self.prior)

    def _segment(self, name: str) -> tuple[str, ...]:
        """The likeliest split of ``name`` into known words (unigram Viterbi), or ``name`` itself if there is none.

        One unwanted word among others proves nothing: ``middlesex`` and
        ``adulteducation`` stay whole, ``casinopoker`` does not.
        """
        if len(name) > LONGEST_NAME:
            return (name,)
        best, back = [0.0], [0]
        for end in range(1, len(name) + 1):
            cost, start = math.inf, 0
            for begin in range(max(0, end - LONGEST_WORD), end - SHORTEST_PART + 1):
                if best[begin] < math.inf and (known := self.counts[bucket(name[begin:end])]):
                    cost, start = min((cost, start), (best[begin] + math.log(self.total / known), begin))
            best.append(cost)
            back.append(start)
        if best[-1] == math.inf:
            return (name,) if name else ()
        words, end = [], len(name)
        while end:
            words.append(name[back[end]:end])
            end = back[end]
        lone = len(words) > 1 and sum(w in _UNWANTED for w in words) == 1
        return (name,) if lone else tuple(reversed(words))

    def words(self, host: str, path: str) -> list[str]:
        return [w for name in _TOKEN.findall(f"{host} {path.lower()}") for w in self.segment(name)]

    def score(self, host: str, path: str) -> float:
        """Log odds that a page is unwanted."""
        return self.prior + sum(self.log_odds[bucket(w)] for w in self.words(host, path))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def weigh_words(unwanted: np.ndarray, others: np.ndarray, pages: tuple[int, int]) -> np.ndarray:
    """Log odds per word, from the unwanted and other pages that hold it and the ``pages`` of each kind.

    Each kind has one page more than was seen. The unwanted one holds every
    unwanted word, and others as often as wanted pages do, so that a word weighs
    the same however many words are listed and however rare unwanted pages are.
    """
    usual = (others + _UNSEEN) / pages[1]
    listed = count_table(dict.fromkeys(_UNWANTED, 1)) > 0
    odds = np.log((unwanted + np.where(listed, 1, usual)) / pages[0] / usual)
    return np.where(listed | (unwanted + others > 0), odds, 0.0)


def _filled(rows: DataFrame) -> np.ndarray:
    """A count table from ``bucket`` and ``n``; at most one row per bucket reaches the driver."""
    found, table = rows.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow(), np.zeros(BUCKETS)
    table[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return table


def count_names(urls: DataFrame) -> np.ndarray:
    """How often each name stands for a word: once per host that shows it, if two do, and at each place in a path.

    Names that a single host runs together thus stay open to splitting.
    """
    def names(column: Column) -> Column:
        return F.regexp_extract_all(column, F.lit(_NAMES), F.lit(0))

    hosts = (urls.select("host").distinct().select(F.explode(F.array_distinct(names(F.col("host")))).alias("name"))
             .groupBy("name").agg(F.count("*").alias("n")).where("n > 1"))
    paths = urls.select(F.explode(names(F.lower("path"))).alias("name")).groupBy("name").agg(F.count("*").alias("n"))
    return (_filled(hosts.union(paths).select(_bucket(F.col("name")).alias("bucket"), "n"))
            + count_table(dict.fromkeys(UNWANTED_WORDS, PRIOR_COUNT)))


def learn_words(urls: DataFrame) -> WordModel:
    """Fit word counts and naive Bayes on every ``host`` and ``path``.

    URLs with an unwanted word are the examples of unwanted pages, all others
    of wanted ones; words that keep such company then count as well. Different
    words may share a bucket, which is rare below a million words.
    """
    counts = count_names(urls)
    shared = urls.sparkSession.sparkContext.broadcast(WordModel(counts))

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # The last entry counts the pages.
            seen = np.zeros((2, BUCKETS + 1), np.int64)
            for host, path in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist()):
                found = set(shared.value.words(host, path))
                seen[int(found.isdisjoint(_UNWANTED)), [*{bucket(w) for w in found}, BUCKETS]] += 1
            other, place = np.nonzero(seen)
            yield pa.RecordBatch.from_pydict({"other": other > 0, "bucket": place, "n": seen[other, place]})

    use_checkpoint_dir(urls.sparkSession)
    tallied = urls.select("host", "path").mapInArrow(tally, "other boolean, bucket long, n long").groupBy("other", "bucket").agg(
        F.sum("n").alias("n")).checkpoint()
    pages = {r.other: r.n for r in tallied.where(F.col("bucket") == BUCKETS).collect()}
    kinds = (1 + pages.get(False, 0), 1 + pages.get(True, 0))
    words = tallied.where(F.col("bucket") < BUCKETS)
    odds = weigh_words(_filled(words.where("not other")), _filled(words.where("other")), kinds)
    return WordModel(counts, odds, math.log(kinds[0] / kinds[1]))


def find_rule(host: str, path: str, rules: dict[str, list[tuple[str, str]]]) -> str | None:
    """The longest rule whose host is ``host`` or a parent of it and whose path begins ``path``."""
    fits = []
    while host:
        fits += [rule for start, rule in rules.get(host, ()) if path.startswith(start)]
        host = host.partition(".")[2]
    return max(fits, key=lambda rule: (len(rule), rule), default=None)


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) of every page's ``url``.

    ``rules`` maps host and path in one string, such as ``example.net/en/``, to
    a verdict. Pages that no rule fits are judged by their words, learned from
    all URLs. A null or malformed URL has an empty host and path and is allowed.
    Very long addresses are read whole, repeated rows come back repeated, and an
    empty table gives no rows.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    by_host: dict[str, list[tuple[str, str]]] = {}
    for rule in rules:
        name, slash, start = rule.partition("/")
        by_host.setdefault(name, []).append((slash + start, rule))
    shared = pages.sparkSession.sparkContext.broadcast((learn_words(parts.where("host <> ''")), by_host, rules))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, filed, verdicts = shared.value
        for batch in batches:
            hosts, paths = batch.column("host").to_pylist(), batch.column("path").to_pylist()
            found = [find_rule(h, p, filed) for h, p in zip(hosts, paths)]
            judged = [verdicts[r] if r else "block" if h and model.score(h, p) > 0 else "allow"
                      for r, h, p in zip(found, hosts, paths)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, pa.string()), pa.array(judged, pa.string())],
                [*batch.schema.names, "rule", "verdict"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return parts.mapInArrow(judge, f"page_id {kind}, host string, path string, rule string, verdict string")
