"""One runnable job per corpus operator: ``(spark, folder of tables) -> DataFrame``.

Each reads its whole table, calls its operator, and derives the columns that downstream
checks compare: counts, digests and ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import contamination, licenses, lm, packing, pii, quality, repeats, search, simhash, substrings, warc
from eventlens.sources.storage import job_dir


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document packed into 2048-token sequences; token ids as a checksum."""
    pieces = packing.pack_documents(_table(spark, base_dir, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest id it is linked to."""
    groups = simhash.group_near_duplicates(_table(spark, base_dir, "documents"), shingle=3, max_bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repetition metrics and the verdict for every document."""
    return quality.score_quality(_table(spark, base_dir, "documents"))


def license_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """License names and notices in every document, with the likeness of the best one."""
    marks = licenses.find_licenses(_table(spark, base_dir, "documents"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return marks.select(
        "doc_id", "n_words", F.size("names").cast("long").alias("n_base"),
        F.array_min("names.start_word").alias("first_word"), F.array_max("names.start_word").alias("last_word"),
        joined(F.col("names.label")).alias("base_labels"),
        joined(F.concat("names.label", "notices.label")).alias("labels"),
        F.when(F.size("names") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.likeness"), F.lit(0.0))).alias("score"),
        "notices",
    )


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every page to WARC archives in the shared folder and read the captures back."""
    path = job_dir(spark, "warc")
    warc.write_archives(_table(spark, base_dir, "pages"), path)
    return warc.read_captures(spark, path).select(
        "metadata.page_id", "response.payload_bytes", "response.payload_digest", F.col("response.kind").alias("record_type"), "metadata.refers_to"
    )


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every place where a document holds a benchmark item."""
    return contamination.find_leaks(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every passage of 50 words or more that several documents share."""
    return repeats.find_repeats(_table(spark, base_dir, "documents"))


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents whose words fit each benchmark item best."""
    return search.rank_documents(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"), top=20)


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each document keeps without passages of 20 words that stand earlier, as a digest."""
    kept = substrings.remove_repeated(_table(spark, base_dir, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def likeness_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's likeness to those labelled good and not toxic."""
    good = _table(spark, base_dir, "labels").where("quality = 1 and toxic = 0")
    return lm.score_likeness(_table(spark, base_dir, "documents"), good)


def personal_data_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts of valid finds, and all finds with their places."""
    found = pii.find_personal_data(_table(spark, base_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    valid = F.filter("spans", lambda s: s["valid"])
    kinds = [k for k in pii.PATTERNS if k != "secret"]
    return found.select(
        "doc_id",
        *(F.expr(f"size(filter(spans, s -> s.valid and s.kind = '{k}'))").cast("long").alias(f"n_{k}") for k in kinds),
        F.sha2(listed(valid), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
