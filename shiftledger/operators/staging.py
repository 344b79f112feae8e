"""Staging of intermediate results on shared storage, so that they survive executor loss."""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shiftledger.storage import resolve_hadoop_path

# Scratch paths allocated within the innermost ``scratch_scope``.
_scoped_scratch_paths: ContextVar[list[tuple[SparkSession, str]]] = ContextVar(
    "scratch_paths"
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shiftledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, parent_dir: str | None = None) -> str:
    """Return a unique scratch path, by default under this application's shared directory."""
    parent_dir = (
        parent_dir
        or f"{get_checkpoint_dir(spark)}/shiftledger-{spark.sparkContext.applicationId}"
    )
    path = f"{parent_dir}/{uuid.uuid4().hex}"
    _scoped_scratch_paths.get([]).append((spark, path))
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch path as Parquet and read it back.

    This truncates the lineage like a checkpoint. Unlike a checkpoint, the result supports column
    pruning and has an accurate size, which later joins use to decide whether to broadcast it.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextlib.contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created within a block when the block succeeds.

    DataFrames are lazy and may read these directories, so write or show results inside the block.
    On failure the directories are kept, since an interrupted merge needs them for recovery.
    """
    scratch_paths: list[tuple[SparkSession, str]] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
    for spark, path in scratch_paths:
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)
