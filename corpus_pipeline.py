"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, written to Parquet
and read back, so a stage starts from files and not from the work of its
predecessors. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilmart.llm import decontamination, jaccard_join, packing, personal_data, quality_votes
from perilmart.session import job_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_votes.good_documents(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group linked by five-word shingles at 0.8.

    Rows are told apart by id and text together, so repeated ids with
    different texts are judged one by one and repeated rows leave one.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = jaccard_join.similar_groups(keyed, doc_id="_key", width=5, percent=80)
    first = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("_key")).distinct()
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that quote a benchmark item."""
    return decontamination.without_quotations(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind and count the characters anew."""
    return personal_data.masked(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents' tokens into sequences of 4096."""
    return packing.packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a corpus folder; the packed pieces."""
    results = job_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{results}/{number}")
        docs = spark.read.parquet(f"{results}/{number}")
    return docs
