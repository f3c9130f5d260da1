"""Prepare a corpus for training: drop poor, copied and leaking documents, mask personal
data, and pack what is left into sequences.

Each stage takes the documents that the one before it kept.  Its result is written to the
shared folder and read again, so a lost executor never sets work back further than that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.contamination import drop_leaking
from eventlens.llm.jobs import tokenizer_file
from eventlens.llm.packing import pack_documents
from eventlens.llm.pii import mask_personal_data
from eventlens.llm.quality import keep_good
from eventlens.llm.simhash import keep_one_per_group
from eventlens.sources.storage import job_dir


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the repetition rules."""
    return keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_per_group(docs, shingle=3, max_bits=3)


def unseen_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_leaking(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def masked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data masked and their lengths brought up to date."""
    masked = mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked
    length = F.when(F.col("text").isNotNull(), F.length("text")).otherwise(F.col("n_chars"))
    return masked.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token sequences, one row per piece of a document."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", unseen_documents),
    ("personal data", masked_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = job_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
