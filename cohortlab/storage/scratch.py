"""Scratch space in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from cohortlab.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not shared_dir and not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="cohortlab-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path for a job that has no output directory."""
    return f"{_checkpoint_folder(spark)}/outputs-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a reliable checkpoint so it can be reused without recomputation."""
    _checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_columns(rows: DataFrame) -> DataFrame:
    """Materialize a large DataFrame as compressed Parquet, which takes far less space than a checkpoint."""
    path = f"{_checkpoint_folder(rows.sparkSession)}/rows-{uuid.uuid4().hex}"
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
