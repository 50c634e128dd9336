"""Languages, quality and addresses: accuracy on rows kept out of the training, and odd rows.

The short texts and the addresses are made up for the tests.
"""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from herdspark.llm import language_id, quality, queries, url_filter


def test_language_on_held_out_documents(spark, data_root):
    found = queries.document_languages(spark, f"{data_root}/sf0.1")
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "lang")
    row = found.where("held_out").join(docs, "doc_id").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int")).alias("right"), F.min("score"), F.max("score")).first()
    assert row.right > 0.98 and row[1] >= 0 and row[2] <= 1


def test_language_against_plain_naive_bayes(spark):
    texts = {"en": ["the house and the garden", "a small house"], "de": ["das Haus und der Garten", "ein kleines Haus, 3 Katzen"]}

    def trigrams(body):
        letters = "".join(c.lower() if c.isalpha() else " " for c in f" {body} ")
        return [letters[i - 1:i + 2] for i in range(1, len(letters) - 1) if letters[i] != " "]

    counts = {lang: Counter(g for body in bodies for g in trigrams(body)) for lang, bodies in texts.items()}
    schema = "doc_id long, text string, lang string"
    model = language_id.learn(spark.createDataFrame([(i, t, lang) for lang, some in texts.items() for i, t in enumerate(some)], schema))
    asked = ["und the house", "garten", "small cats", "Ein Haus? A house!", "zzz"]
    found = language_id.identify(spark.createDataFrame([(i, t, None) for i, t in enumerate(asked)], schema), *model)
    for r in found.collect():
        logs = {lang: sum(math.log((n[g] + 0.5) / (n.total() + 0.5 * language_id.BUCKETS)) for g in trigrams(r.text))
                for lang, n in counts.items()}
        best = max(sorted(logs), key=logs.get)
        assert r.lang_pred == best
        assert math.isclose(r.score, 1 / sum(math.exp(x - logs[best]) for x in logs.values()), rel_tol=1e-4)


def test_language_of_odd_texts(spark):
    schema = "doc_id long, text string, lang string, score string"
    train = [(i, t, lang, None) for i, (t, lang) in enumerate(
        [("the house and the garden", "en"), ("das haus und der garten", "de"), (None, "de"), ("la maison", None)] * 20)]
    languages, model = language_id.learn(spark.createDataFrame(train, schema))
    assert languages == ["de", "en"]
    odd = [(1, None), (2, ""), (3, "123 !?"), (4, "UND DER"), (5, "the " * 300_000), (6, "x"), (7, "日本"), (8, "é 𝔘")]
    docs = spark.createDataFrame([(i, t, None, "s") for i, t in odd], schema)
    found = {r.doc_id: r for r in language_id.identify(docs, languages, model).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4, 5)] == ["und", "und", "und", "de", "en"]
    assert all(found[i].lang_pred in languages for i in (6, 7, 8)) and found[1].score == 0
    nothing = language_id.learn(docs.where("false"))
    assert {r.lang_pred for r in language_id.identify(docs, *nothing).collect()} == {"und"}


def test_quality_on_held_out_documents(spark, data_root):
    found = queries.document_quality(spark, f"{data_root}/sf0.1")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    rows = found.where("held_out").join(labels, "doc_id").select("score", "predicted", "quality").toPandas()
    good, bad = rows[rows.quality == 1].score, rows[rows.quality == 0].score
    ranks = rows.score.rank()
    area = (ranks[rows.quality == 1].sum() - len(good) * (len(good) + 1) / 2) / (len(good) * len(bad))
    assert area > 0.95 and (rows.predicted == rows.quality).mean() > 0.93
    assert abs(rows.score.mean() - rows.quality.mean()) < 0.05


def test_pooled_vectors_against_a_plain_mean():
    vectors = np.random.default_rng(5).normal(size=(quality.BUCKETS, quality.DIMENSIONS)).astype(np.float32)
    texts = ["one two three two", None, "four", "", "five one"]
    for body, pooled in zip(texts, quality.pool(pa.array(texts), vectors)):
        words = [quality.pool(pa.array([w]), vectors)[0][:quality.DIMENSIONS] for w in (body or "").split()]
        mean = sum(words) / len(words) if words else np.zeros(quality.DIMENSIONS)
        agree = sum(float(a @ b) for a, b in zip(words, words[1:])) / max(len(words), 1)
        assert np.allclose(pooled, [*mean, np.linalg.norm(mean), agree], atol=1e-4)


def test_empty_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert quality.score_quality(none, *quality.learn(none, labels)).count() == 0
    assert language_id.identify(none, *language_id.learn(none)).count() == 0


def test_quality_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "!!!"), (4, "w " * 300_000), (4, "w")], "doc_id long, text string")
    labels = spark.createDataFrame([(3, 0), (4, 1), (9, 1), (1, None)], "doc_id long, quality int")
    for some in (labels, labels.where("false")):
        scores = [r.score for r in quality.score_quality(docs, *quality.learn(docs, some)).collect()]
        assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)


RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def test_rules_and_words(spark):
    urls = ["http://A.Example.net/en/1", "http://example.net/de/1", "https://x.example.com/de/?q", "http://x.org/fr/a#b",
            "http://x.org/fr", "http://notexample.com/de/1", None, "no scheme/casino", "", "http://casinopoker.example.com/en/",
            "http://gardens.example.com/en/5", "http://net?x", "ftp://HOST/Path://y?z", "http://poker.example.org/fr/"]
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls * 1)], "page_id long, url string, rule string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, RULES).collect()}
    assert found[0] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert found[1] == ("example.net", "/de/1", "net/", "block")
    assert found[2] == ("x.example.com", "/de/", "example.com/de/", "block")
    assert found[3] == ("x.org", "/fr/a", "org/fr/", "allow")
    assert found[4][2] is None and found[5][2] is None
    assert found[6] == found[7] == found[8] == ("", "", None, "allow")
    assert found[9][2:] == (None, "block") and found[10][2:] == (None, "allow")
    assert found[11][:3] == ("net", "", None) and found[12][:2] == ("host", "/Path://y")
    assert found[13][2:] == ("org/fr/", "allow")
    assert url_filter.judge_urls(pages.where("false"), RULES).count() == 0


def test_words_are_counted_over_all_addresses(spark):
    # Made-up addresses: four of 60,000 name a casino.
    urls = spark.range(60_000, numPartitions=4).select(
        F.col("id").alias("page_id"), F.when(F.col("id") % 15_000 == 7, "http://casino-win.example.com/en/bonus")
        .otherwise(F.concat(F.lit("http://www.garden.example.com/en/"), "id")).alias("url"))
    blocked = url_filter.judge_urls(urls, {}).where("verdict = 'block'")
    assert sorted(r.page_id for r in blocked.collect()) == [7, 15_007, 30_007, 45_007]
    host, path = url_filter.url_parts(F.col("url"))
    model = url_filter.learn_words(urls.select(host.alias("host"), path.alias("path")))
    assert [model.counts[url_filter.bucket(w)] for w in ("bonus", "en", "example")] == [4, 60_000, 2]


def test_names_are_split_into_words():
    known = {"green": 9, "garden": 9, "gard": 1, "tools": 5, "middle": 5, "casino": 50, "poker": 50, "sex": 50, "es": 99}
    model = url_filter.WordModel(url_filter.count_table(known))
    assert model.segment("greengardentools") == ("green", "garden", "tools")
    assert model.segment("") == () and model.segment("zzz") == ("zzz",)
    assert model.segment("casinopoker") == ("casino", "poker")
    assert all(model.segment(name) == (name,) for name in ("middlesex", "essex", "greengardenz"))


def test_harmless_sites_stay_allowed(spark):
    # Made-up addresses around real place names and words; those below /es/ make "es" a well-known word.
    usual = [f"http://www.{a}{b}.example.com/es/{a}-{b}/{i}" for i, (a, b) in enumerate(
        (a, b) for a in ("middle", "adult", "education", "garden") for b in ("school", "education", "town", "news") for _ in range(20))]
    harmless = ["www.essex.gov.uk", "www.sussex.ac.uk", "middlesex.example.edu", "adulteducation.example.org", "pornic.fr",
                "escorted-tours.example.com"]
    unwanted = ["casino-win.example.com", "pokerslots.example.com", "free-bets.example.com", "spam-farm.example.com"]
    long = "http://garden.example.com/" + "a" * 100_000
    urls = [*[u for u in usual if "adult-" not in u], *[f"http://{h}/es/garden-news/7" for h in harmless + unwanted], long, long]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_filter.judge_urls(pages, {}).collect()
    assert {r.host for r in found if r.verdict == "block"} == set(unwanted) and len(found) == len(urls)


def test_given_addresses(spark, data_root):
    found = queries.judged_urls(spark, f"{data_root}/sf0.1").where("rule is null").toPandas()
    bad = found.host.str.contains("casino|pills|adult|free-bets|spam-farm|ads-track")
    assert bad.sum() > 100
    assert (found.verdict[bad] == "block").all() and (found.verdict[~bad] == "allow").all()
