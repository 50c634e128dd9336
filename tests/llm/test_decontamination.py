"""Benchmark passages in documents against a plain search."""

import re

from herdspark.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(body):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), body or ""))


def plain_search(docs, items, size=10):
    windows = {}
    for item, body in items:
        w = words(body)
        for i in range(max(1, len(w) - size + 1) if w and item is not None else 0):
            windows.setdefault(tuple(w[i:i + size]), set()).add(item)
    lengths = {len(w) for w in windows}
    found = {}
    for doc, body in docs:
        w, hit, seen = words(body), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    seen |= windows[tuple(w[i:i + n])]
        found[doc] = (len(w), len(hit), sorted(seen))
    return found


def check(docs, benchmark):
    found = decontamination.find_contamination(docs, benchmark).collect()
    expected = plain_search([(r.doc_id, r.text) for r in docs.collect()],
                            [(r.item_id, r.text) for r in benchmark.collect()])
    assert {r.doc_id: (r.n_words, r.n_hit, list(r["items"])) for r in found} == expected
    return expected


def test_given_tables(spark, data_root, odd_dir):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    for folder in (f"{data_root}/sf0.01", odd_dir):
        found = check(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
        assert any(hit for _, hit, _ in found.values())


ITEMS = [(1, "one two three four five six seven eight nine ten eleven twelve"), (2, "Short item"), (3, "solo"),
         (3, "another text, same id"), (4, None), (5, "?!"), (None, "no id here"), (6, "the the the the the the"),
         (7, "ÉTÉ à la plage"), (8, "one two three four five six seven eight nine ten")]
TEXTS = ["zero ONE, two three-four five six seven eight nine ten! eleven twelve thirteen", "short ITEM short item", None,
         "", "solo", "a solo b", "the " * 30, "ÉtÉ à la plage", "ÉTÉ à la plage", "one two three four five six seven",
         "eight nine ten eleven twelve", "item short", "no id here", "another text same id " * 3, "x " * 200_000 + "solo"]


def test_odd_texts_and_items(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, items int")
    check(docs, spark.createDataFrame(ITEMS, "item_id long, text string"))


def test_benchmark_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 40)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    check(docs, items)
    repeated = docs.unionAll(docs).unionAll(spark.createDataFrame([(0, "solo")], docs.schema))
    found = decontamination.find_contamination(repeated, items).where("doc_id = 0").collect()
    assert sorted(r.n_words for r in found) == [1, 14, 14] and sorted(r.n_hit for r in found) == [1, 12, 12]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    check(docs, items)
    assert decontamination.find_contamination(docs.where("false"), items).count() == 0
