"""Corpus jobs over a folder of tables: each runs an operator on its whole table."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from herdspark.llm import (
    decontamination, embedding_near_dedup, html_extraction, language_id, mixing, quality, sharding, simhash,
    token_files, toxicity, url_filter, vector_codes,
)
from herdspark.session import run_folder, use_checkpoint_dir

#: Sites and sections with a fixed verdict, whatever their words say.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def _read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, from its id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.95 or more."""
    return embedding_near_dedup.near_duplicates(_read(spark, tables_dir, "embeddings"), min_cosine=0.95)


def mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's stratum, sampling probability and whether the mixture keeps it."""
    return mixing.mix(_read(spark, tables_dir, "documents")).select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, with shards of equal bytes."""
    body = F.coalesce("text", F.lit(""))
    docs = _read(spark, tables_dir, "documents").select(
        "doc_id", "text", (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"))
    return sharding.shard_by_bytes(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"))


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token-id files and report each document as read back from them."""
    folder, tokenizer = run_folder(spark, "token-ids"), token_files.tokenizer_path(TOKENIZER)
    token_files.write_token_files(_read(spark, tables_dir, "documents"), tokenizer, END_OF_DOCUMENT, folder)
    return token_files.read_token_files(spark, folder, token_files.file_type(tokenizer)).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark, and of which items."""
    found = decontamination.find_contamination(
        _read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_extraction.extract_text(_read(spark, tables_dir, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them, by id, is never learned from."""
    docs = _read(spark, tables_dir, "documents").withColumn("held_out", _fold(5) == 0)
    languages, model = language_id.learn(docs.where(~F.col("held_out")))
    return language_id.identify(docs, languages, model).select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and their near-duplicate components."""
    return simhash.near_duplicates(_read(spark, tables_dir, "documents"), shingle_words=3, max_distance=2)


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is to be crawled, and the rule that says so, if any."""
    return url_filter.judge_urls(_read(spark, tables_dir, "pages"), SITE_RULES)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a third of them, by id, is never learned from."""
    docs = _read(spark, tables_dir, "documents")
    labels = _read(spark, tables_dir, "labels").where(_fold(3) != 1)
    scored = quality.score_quality(docs, *quality.learn(docs, labels))
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of them, by id, is never learned from."""
    docs = _read(spark, tables_dir, "documents")
    labels = _read(spark, tables_dir, "labels").where(_fold(4) != 2)
    scored = toxicity.score_toxicity(docs, toxicity.learn(docs, labels))
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as eight codebook indexes, with what the code loses, by vector and by label."""
    vectors = _read(spark, tables_dir, "embeddings")
    books = vector_codes.learn(vectors, parts=8, entries=16, rounds=6)
    components = ",".join(str(x) for book in books for x in book.entries.ravel().tolist())
    use_checkpoint_dir(spark)
    codes = vector_codes.encode(vectors, books).checkpoint()
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error",
        F.lit(hashlib.sha256(components.encode()).hexdigest()).alias("codebooks_sha256"))
