"""Read the input tables with their declared schemas.

A table is either a Parquet file or a folder of Parquet files (for example a table
partitioned by ``_acp_year``); both are addressed as ``<base_dir>/<name>.parquet`` when
that exists, else ``<base_dir>/<name>``.  Because the schema is declared, Spark reads
only the leaf columns a query uses, and absent columns come back as NULL.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from eventlens import schemas


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``."""
    base = base_dir.rstrip("/")
    candidate = f"{base}/{name}.parquet"
    if "://" in base or os.path.exists(candidate):
        return candidate
    return f"{base}/{name}"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a named input table with its declared schema.

    On storage that cannot be checked locally, ``<name>.parquet`` is tried first and
    the folder ``<name>`` second.
    """
    reader = spark.read.schema(schemas.TABLES[name])
    path = table_path(base_dir, name)
    try:
        return reader.parquet(path)
    except AnalysisException as exc:
        fallback = f"{base_dir.rstrip('/')}/{name}"
        if exc.getCondition() != "PATH_NOT_FOUND" or path == fallback:
            raise
        return reader.parquet(fallback)


def read_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "experience_events")


def read_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "profile_snapshot_export")


def read_query_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "query_log")


def read_remote_templates(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "remote_templates")


def read_local_templates(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "local_templates")
