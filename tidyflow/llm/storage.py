"""Files that tasks and Spark's driver share while a job runs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession, name: str) -> str:
    """Path of a new folder, unique to this call, below the session's checkpoint folder.

    A session without one gets a checkpoint folder inside its warehouse, which
    all machines of a cluster share as well.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir") + "/checkpoints")
    return f"{context.getCheckpointDir()}/{name}-{uuid.uuid4().hex}"


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write one small file in any store that Spark can reach."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    try:
        out.write(content)
    finally:
        out.close()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in any store that Spark can reach."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)
