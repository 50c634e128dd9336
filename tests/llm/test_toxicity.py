"""Toxicity: accuracy on rows kept out of the training, unseen spellings, and odd rows.

The short texts are made up for the tests.
"""

import numpy as np
import pyarrow as pa

from herdspark.llm import queries, toxicity


def test_toxicity_on_held_out_documents(spark, data_root):
    found = queries.document_toxicity(spark, f"{data_root}/sf0.1")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").where("toxic is not null")
    rows = found.where("held_out").join(labels, "doc_id").select("score", "predicted", "toxic").toPandas()
    bad = rows[rows.toxic == 1]
    assert (rows.predicted == rows.toxic).mean() > 0.96 and (bad.predicted == 1).mean() > 0.8
    assert rows.score.between(0, 1).all() and found.count() == spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").count()


def made_up_texts(count, insults, seed):
    rng = np.random.default_rng(seed)
    words = ["".join(rng.choice(list("aeioumnrst"), rng.integers(2, 7))) for _ in range(300)]
    texts, toxic = [], np.arange(count) % 4 == 0
    for bad in toxic:
        own = rng.choice(words, rng.integers(30, 400)).tolist()
        if bad:
            own.insert(int(rng.integers(len(own))), str(rng.choice(insults)))
        texts.append(" ".join(own))
    return pa.array(texts), toxic.astype(int)


def test_unseen_spellings_are_recognised():
    model = toxicity.train(*made_up_texts(1200, ["blockhead", "blockheads", "dumbwit", "dumbwits"], 1), share=0.25)
    texts, toxic = made_up_texts(400, ["blockheaddy", "Blockheadz", "dumbwitty", "DUMBWITZ"], 1)
    found = model.probabilities(toxicity.strongest_passages(texts, model.weights)) >= 0.3
    assert (found == toxic).mean() > 0.97


def test_toxicity_of_odd_texts(spark):
    schema = "doc_id long, text string, score string"
    rows = [(1, None), (2, ""), (3, "!!!"), (4, "w " * 300_000), (4, "w"), (5, "x" * 300_000), (None, "é 𝔘 日本")]
    docs = spark.createDataFrame([(i, t, None) for i, t in rows], schema)
    labels = spark.createDataFrame([(3, 0), (4, 1), (9, 1), (1, None), (5, 0)], "doc_id long, toxic int")
    for some in (labels, labels.where("toxic = 0"), labels.where("false")):
        found = toxicity.score_toxicity(docs, toxicity.learn(docs, some)).collect()
        assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    assert toxicity.score_toxicity(docs.where("false"), toxicity.learn(docs.where("false"), labels)).count() == 0


def test_a_long_text_counts_by_its_worst_passage():
    weights = np.random.default_rng(2).normal(size=toxicity.BUCKETS)
    parts = [f"word{i} other{i} third{i} more{i} " * 4 for i in range(40)]
    alone = toxicity.strongest_passages(pa.array(parts), weights)
    joined = toxicity.strongest_passages(pa.array([None, "".join(parts), ""]), weights)
    assert np.allclose(joined, [0, alone.max(), 0])
