"""Scratch storage for intermediate results that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from changewatch.sources import files


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="changewatch-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_scratch_root(spark)}/changewatch/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to the shared scratch directory and read it back.

    This truncates the lineage and gives downstream steps column pruning, filter pushdown and
    accurate size statistics. The files are retained, as the caller may read the result at any time.
    """
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession, purpose))


@contextmanager
def temporarily(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files when the context exits."""
    temp_dir = new_scratch_path(rows.sparkSession, purpose)
    materialized_df = _write_and_read_back(rows, temp_dir)
    try:
        yield materialized_df
    finally:
        fs, hadoop_path = files.get_fs_and_path(rows.sparkSession, temp_dir)
        fs.delete(hadoop_path, True)


def _write_and_read_back(rows: DataFrame, output_dir: str) -> DataFrame:
    rows.write.mode("errorifexists").parquet(output_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(output_dir)
