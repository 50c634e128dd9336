"""The corpus pipeline end to end, and its stages on odd rows."""

import corpus_pipeline


def test_pipeline_keeps_clean_single_documents(spark, data_root):
    tables = f"{data_root}/sf0.01"
    docs, rows = spark.read.parquet(f"{tables}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns
        docs = kept.checkpoint()
        rows.append(docs.count())
    assert rows[0] == 1000 and 800 < rows[2] < rows[1] < 1000
    final = corpus_pipeline.run(spark, tables)
    assert {"doc_id", "text", "shard", "slot"} <= set(final.columns)
    ids = [r.doc_id for r in final.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and 0.3 * rows[2] < len(ids) < rows[2]


def test_stages_on_odd_tables(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for part in (docs, docs.where("false")):
        for _, stage in corpus_pipeline.STAGES:
            part = stage(spark, part, odd_dir).checkpoint()
        assert {"shard", "slot"} <= set(part.columns)


def test_stages_leave_columns_of_their_own_names_alone(spark, data_root):
    tables = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name in ("score", "lang_pred", "topic", "sampled", "component_id", "items", "n_hit"):
        docs = docs.withColumn(name, docs.doc_id)
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, kept, tables).checkpoint()
        assert kept.columns == docs.columns
    assert kept.where("score = doc_id and lang_pred = doc_id and topic = doc_id and sampled = doc_id").count() == kept.count() > 0


SCHEMA = "doc_id long, text string, lang string, source string"


def test_documents_stay_where_no_language_is_named(spark):
    texts = ["some words", "日本語", None, "", "12 !?"]
    docs = spark.createDataFrame([(i, t, None, "a") for i, t in enumerate(texts)], SCHEMA)
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [0, 1]


def test_missing_languages_are_named(spark):
    rows = [("the house and the garden", "en"), ("das haus und der garten", "de"), ("der garten", None), ("the house", None), ("das", "xx")]
    docs = spark.createDataFrame([(i, t, lang, "a") for i, (t, lang) in enumerate(rows)], SCHEMA)
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert [r.lang for r in kept.orderBy("doc_id").collect()] == ["en", "de", "de", "en", "xx"]


def test_one_row_of_each_group_stays(spark, data_root):
    texts = ["the quick brown fox jumps over the lazy dog", "a garden full of green and yellow flowers", "one more text of its own kind"]
    passage = spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet").where("length(text) > 100").first().text
    rows = [(None, texts[0]), (None, texts[1]), (5, texts[1]), (5, texts[1]), (4, texts[1]), (7, texts[2]), (7, passage), (None, passage)]
    docs = spark.createDataFrame([(i, t, "en", "a") for i, t in rows], SCHEMA)
    kept = corpus_pipeline.one_of_each(spark, docs, "").checkpoint()
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(None, texts[0]), (4, texts[1]), (7, texts[2]), (7, passage)}
    assert kept.count() == 4
    clean = corpus_pipeline.free_of_benchmarks(spark, docs, f"{data_root}/sf0.001")
    assert clean.count() == 6 and clean.where(clean.text == passage).count() == 0
