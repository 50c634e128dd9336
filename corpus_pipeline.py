"""The corpus pipeline: from raw documents to a clean, mixed and sharded training set.

Each stage takes (spark, docs, tables_dir) and returns documents. The stages'
results are written as Parquet and read again, so that a lost executor costs
part of one stage and never an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdspark.llm import decontamination, language_id, mixing, sharding, simhash
from herdspark.session import run_folder


def _wrapped(docs: DataFrame) -> DataFrame:
    """Documents with each whole row kept aside, safe from the columns that an operator adds."""
    return docs.select("doc_id", "text", "lang", "source", F.struct(*docs.columns).alias("_row"))


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told (those without a letter), and name it where it is missing.

    All others stay, also where no document names its language to learn from.
    """
    languages, model = language_id.learn(docs)
    if not languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    named = F.col("_row").withField("lang", F.coalesce("_row.lang", "lang_pred"))
    return (language_id.identify(_wrapped(docs), languages, model)
            .where(F.col("lang_pred") != language_id.UNKNOWN).select(named.alias("_row")).select("_row.*"))


def _keyed(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Each whole row under a ``key`` of its own, since ids may be missing or repeat.

    The rows are written once, so that every later read sees the same keys.
    """
    path = run_folder(spark, "keyed")
    docs.select(F.monotonically_increasing_id().alias("key"), F.struct(*docs.columns).alias("_row")).write.parquet(path)
    return spark.read.parquet(path)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep exactly one row of each group of near-duplicates: the one of smallest ``doc_id``.

    Rows without an id, or with the same one, are documents like any other; a
    row without one stands for a group only if no row of it has an id.
    """
    rows = _keyed(spark, docs)
    groups = simhash.near_duplicates(rows.select(F.col("key").alias("doc_id"), "_row.text"), shingle_words=3, max_distance=2)
    ids = rows.select("key", F.col("_row.doc_id").alias("id"))
    first = (groups.select(F.col("doc_id").alias("key"), "component_id").join(ids, "key").groupBy("component_id")
             .agg(F.min(F.struct(F.col("id").isNull().alias("without"), "id", "key")).alias("first")).select("first.key"))
    return rows.join(first, "key", "left_semi").select("_row.*")


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop rows that repeat a passage of the benchmark, with or without an id; texts without words stay."""
    benchmark, rows = spark.read.parquet(f"{tables_dir}/benchmark.parquet"), _keyed(spark, docs)
    found = decontamination.find_contamination(rows.select(F.col("key").alias("doc_id"), "_row.text"), benchmark)
    return rows.join(found.where("n_hit > 0").select(F.col("doc_id").alias("key")), "key", "left_anti").select("_row.*")


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics meet their target weights.

    About half of all tokens stay; the draw depends on ``doc_id`` alone.
    """
    return mixing.mix(_wrapped(docs)).where("sampled").select("_row.*")


def sharded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Deal the documents to shards of equal bytes; adds ``shard`` and ``slot`` (or replaces them)."""
    return sharding.shard_by_bytes(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("decontamination", free_of_benchmarks),
    ("mixture", mixed),
    ("shards", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
