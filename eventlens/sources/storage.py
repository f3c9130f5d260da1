"""Where jobs write their tables.

Jobs that materialise a table (a link table, an ingested event table, a model, a
streaming sink) write under the shared folder the cluster names in
``spark.checkpoint.dir``; every run takes a fresh sub-folder, so reruns and parallel
runs never clobber each other and no machine-local folder is used on a cluster.
"""

from __future__ import annotations

import uuid

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; raises if none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared root."""
    return f"{shared_root(spark)}/eventlens/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``Dataset.checkpoint`` use the shared root; returns the root."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/rdd")
    return root


def write_partitions(rows: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write a table by partitions, replacing exactly those that ``rows`` has rows for."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def read_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A table that a job has written; no rows if it had none to write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_files(rows: DataFrame, root: str) -> None:
    """Write each row's ``sql`` as a UTF-8 file at its ``file_path`` under ``root``.

    The tasks write the files, so their number is not limited, and a repeated task writes the
    same ones again.  Path steps of dots alone are written as ``%2E``, so none leads out of ``root``.
    """

    def write(part: Iterable[Row]) -> None:
        from pyarrow import fs

        storage, base = fs.FileSystem.from_uri(root)
        for row in part:
            steps = [s.replace(".", "%2E") if s in (".", "..") else s for s in row.file_path.split("/")]
            path = "/".join([base, *steps])
            storage.create_dir(path.rpartition("/")[0], recursive=True)
            with storage.open_output_stream(path) as out:
                out.write(row.sql.encode("utf-8"))

    rows.select("file_path", "sql").where("file_path is not null").foreachPartition(write)
