"""Prepare a corpus for language-model training: filter, deduplicate, decontaminate, tokenize.

Each stage works on what the one before it kept, which is written as Parquet
in between. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.contamination import find_contamination
from tarmac.llm.language import UNKNOWN, identify_languages, train_trigrams
from tarmac.llm.near_duplicates import near_duplicates
from tarmac.llm.quality import score_quality, train_quality_model
from tarmac.llm.text import read_corpus, small_or_shuffled, store
from tarmac.llm.tokens import encode_texts, read_ranks

# Ids of rejected documents up to this number are sent to every task; more are matched by shuffle.
BROADCAST_IDS = 2_000_000


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` isn't rejected; rows without an id stay."""
    return docs.join(small_or_shuffled(store(rejected.select("doc_id"), "pipeline", "rejected"), BROADCAST_IDS), "doc_id", "left_anti").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier holds for bad text."""
    model = train_quality_model(docs, read_corpus(spark, sf_dir, "labels", "doc_id", "quality"))
    return score_quality(docs, model).filter("quality_score >= 0.5").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is in none of the corpus's languages."""
    model = train_trigrams(docs.select(F.col("doc_id").alias("id"), "text", "lang"))
    found = identify_languages(docs.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("declared"), F.col("source").alias("host")), model)
    return without(docs, found.filter(F.col("language") == UNKNOWN).select(F.col("id").alias("doc_id")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id, or one without an id if none has any.

    Rows that repeat an id or lack one are told apart by their texts, so of
    exactly repeated rows one stays. Rows without words are all kept.
    """
    row = F.xxhash64("doc_id", "text")
    rows = near_duplicates(docs.select(row.alias("doc_id"), "text")).filter("n_shingles > 0").select(F.col("doc_id").alias("row"), "component_id").distinct()
    ids = docs.groupBy(row.alias("row")).agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
    members = store(rows.join(ids, "row"), "pipeline", "members")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.isnull("id"), "id", "row")).alias("first")).select("first.row")
    rejected = store(members.select("row").join(first, "row", "left_anti"), "pipeline", "rejected")
    rejected = small_or_shuffled(rejected, BROADCAST_IDS)
    kept = docs.join(rejected, row == rejected["row"], "left_anti")
    repeated = store(members.filter("copies > 1").select("row").join(first, "row"), "pipeline", "repeated")
    if repeated.isEmpty():
        return kept
    repeated = small_or_shuffled(repeated, BROADCAST_IDS)
    once = kept.join(repeated, row == repeated["row"], "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, row == repeated["row"], "left_anti").unionByName(once)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated with benchmark items."""
    return without(docs, find_contamination(docs, read_corpus(spark, sf_dir, "benchmark", "item_id", "text")).filter("contaminated"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The byte-level BPE ids of every document that is left."""
    return encode_texts(docs, read_ranks())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents", "*")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, sf_dir), "pipeline", name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
