"""Shards of equal bytes, token files and mixtures."""

import time
import warnings
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from herdspark.llm import mixing, sharding, token_files
from herdspark.session import run_folder, use_checkpoint_dir

DOCS = "doc_id long, text string"


def check_shards(docs, shards, spread):
    rows = sharding.shard_by_bytes(docs, shards).collect()
    assert len(rows) == docs.count()
    size, slots, texts = np.zeros(shards), defaultdict(list), defaultdict(set)
    for r in rows:
        size[r.shard] += len((r.text or "").encode()) + 1
        slots[r.shard].append(r.slot)
        texts[r.text or ""].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert size.max() - size.min() <= spread
    return texts


def test_shards_of_the_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    largest = docs.selectExpr("max(octet_length(text))").first()[0]
    texts = check_shards(docs.withColumnRenamed("source", "shard"), 8, 2 * largest)
    assert all(len(s) == 1 for s in texts.values())


def test_a_hot_text_is_cut(spark):
    rows = [(i, "the same text for a third of all rows") for i in range(3000)]
    rows += [(3000 + i, f"text number {i} is one of a kind, so it is") for i in range(6000)]
    texts = check_shards(spark.createDataFrame(rows, DOCS), 8, 3000)
    assert [t for t, s in texts.items() if len(s) > 1] == [rows[0][1]]


def test_a_hot_text_is_spread_over_the_pieces_of_its_shard(spark):
    # 4% of a shard are copies of one text: they stay in one shard, but not in one piece.
    keys = spark.range(400_000, numPartitions=8).select(
        F.when(F.col("id") % 200 == 0, F.lit(5)).otherwise(F.xxhash64("id")).alias("major"),
        F.xxhash64(F.lit("row"), "id").alias("minor"), F.lit(100).cast("long").alias("size")).checkpoint()
    cuts = sharding.find_cuts(keys, 8, 200, whole_group=0.05)
    rows = np.diff([0, *(c[2] for c in cuts), 400_000])
    assert len(rows) == 1600 and rows.max() <= 2 * np.median(rows) and rows.sum() == 400_000


def test_thousands_of_cuts_are_found_in_seconds():
    counted = [(i << 100, i * 1000, i) for i in range(1, 33_000)]
    sizes, began = [c[1] for c in counted], time.monotonic()
    for i in range(16_000):
        cut = sharding.Cut(i * 2000.5, 10, 0, (0, 0, 0), (1 << 128, 33_000_000, 33_000))
        cut.narrow(counted, sizes)
        assert cut.low[1] <= cut.target < cut.high[1]
    assert time.monotonic() - began < 5


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "a"), (1, "a"), (None, ""), (2, None), (3, "b" * 1_000_000)]])
def test_few_rows(spark, rows):
    check_shards(spark.createDataFrame(rows, DOCS), 4, 1_100_000)


def test_token_files_round_trip(spark, data_root):
    path = token_files.tokenizer_path("word_bpe_49k.json")
    odd = [None, "", " \n ", "#", "## a.b, c. D.", "It's THE end. Don't, we'll...", "<|endoftext|>", "<|endoftext|>, x<|ENDOFTEXT|>.",
           "É é É. ΑΣ, ΑΣ ΑΣ.", "a b\tc\r\nd e", "日本語。テキスト", "x" * 300, "1234,5 67.", "word " * 100_000]
    docs = (spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
            .union(spark.createDataFrame([(5000 - i, t) for i, t in enumerate(odd)], DOCS)))
    folder = run_folder(spark, "token-test")
    token_files.write_token_files(docs, path, 2, folder)
    found = token_files.read_token_files(spark, folder, token_files.file_type(path)).orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_file(path), 0
    expected = sorted((r.doc_id, r.text or "") for r in docs.collect())
    assert [r.doc_id for r in found] == [d for d, _ in expected]
    for r, (_, body) in zip(found, expected):
        ids = [*tokenizer.encode(body, add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens) == (start, len(ids))
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        start += len(ids)


def test_rows_without_an_id_come_first(spark):
    docs = spark.createDataFrame([(3, "c"), (None, "a b"), (3, "c"), (-4, "d")], DOCS)
    path, folder = token_files.tokenizer_path("word_bpe_49k.json"), run_folder(spark, "token-test")
    token_files.write_token_files(docs, path, 2, folder)
    rows = token_files.read_token_files(spark, folder, token_files.file_type(path)).orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens) for r in rows] == [(None, 0, 3), (-4, 3, 2), (3, 5, 2), (3, 7, 2)]


def test_raking_meets_all_margins():
    rng = np.random.default_rng(1)
    a, b = np.repeat(np.arange(4), 5), np.tile(np.arange(5), 4)
    tokens, first, second = rng.uniform(1, 10, 20), np.array([.1, .2, .3, .4]), np.full(5, .2)
    weights = mixing.rake(tokens, [(a, first), (b, second)], share=0.1)
    assert np.allclose(np.bincount(a, weights), first) and np.allclose(np.bincount(b, weights), second)


def test_mixture_of_the_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    targets = {"lang": {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}}
    rows = mixing.mix(docs, share=0.3, evenness=1.0, targets=targets).select(
        "lang", "n_tokens", "probability", "sampled").toPandas()
    assert len(rows) == docs.count() and rows["probability"].between(0, 1).all()
    expected = (rows["probability"] * rows["n_tokens"]).groupby(rows["lang"]).sum()
    shares = expected / expected.sum()
    assert abs(expected.sum() / rows["n_tokens"].sum() - 0.3) < 0.02
    assert all(abs(shares[lang] - aim) < 0.03 for lang, aim in targets["lang"].items())
    drawn = rows["n_tokens"][rows["sampled"]].sum()
    assert abs(drawn / expected.sum() - 1) < 0.1


def test_targets_that_contradict_each_other_give_a_warning(spark):
    """Every English document is on the first topic, so the two cannot have different shares."""
    use_checkpoint_dir(spark)
    strata = spark.createDataFrame([("a", "en", 0, 100), ("a", "de", 1, 100)], "source string, lang string, topic int, tokens long")
    with pytest.warns(UserWarning, match="misses a target"):
        mixing.calibrate(strata, 0.3, 1.0, {"lang": {"en": 0.8, "de": 0.2}})
    with warnings.catch_warnings():
        warnings.simplefilter("error", UserWarning)
        mixing.calibrate(strata, 0.3, 1.0, {})


def test_mixture_of_odd_rows(spark):
    schema = "doc_id long, text string, source string, lang string, topic string, probability string"
    rows = [(1, None, None, None, "x", "y"), (2, "", "a", None, None, None), (None, "some words", None, "en", None, None)]
    mixed = mixing.mix(spark.createDataFrame(rows * 2, schema)).collect()
    assert len(mixed) == 6 and all(0 <= r.probability <= 1 for r in mixed)
    assert mixing.mix(spark.createDataFrame([], schema)).count() == 0


def test_every_source_has_its_own_target(spark):
    docs = spark.range(4000).selectExpr("id doc_id", "concat('word', id % 7, ' and more') text", "concat('s', id % 1000) source", "'en' lang")
    rows = mixing.mix(docs).toPandas()
    kept = (rows["probability"] * rows["n_tokens"]).groupby(rows["source"]).sum()
    assert len(kept) == 1000 and np.allclose(kept, 8, atol=0.01)


def test_topics_are_learned_from_all_documents(spark):
    docs = spark.range(20_000).selectExpr(
        "'a' source", "if(id < 3, 'da', 'en') lang", "if(id < 3, concat('et hus ', id), concat('word', id % 9, ' text')) text")
    profiles = mixing.profile_documents(docs).checkpoint()
    rare = mixing._vectors(profiles.where("lang = 'da'").toArrow()["profile"].combine_chunks())
    assert np.array_equal(mixing.learn_topics(profiles).middles["da"], np.rint(rare.mean(axis=0)))
