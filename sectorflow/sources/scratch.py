"""Scratch storage that is shared by all executors and survives executor loss."""

import logging
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from sectorflow.sources.filesystem import Folder

logger = logging.getLogger(__name__)

_scratch_roots: dict[str, str] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sectorflow-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory that is cleaned up when the application exits."""
    checkpoint_dir = get_checkpoint_dir(spark)
    if checkpoint_dir not in _scratch_roots:
        _scratch_roots[checkpoint_dir] = Folder(spark, checkpoint_dir).new_temporary(
            "sectorflow"
        )
    return f"{_scratch_roots[checkpoint_dir]}/{uuid4().hex}"


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, or a scratch path for a trial run."""
    if out_dir:
        return str(out_dir)
    logger.info(
        "no out_dir given: what would go there is kept only until the application ends"
    )
    return new_scratch_path(spark)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, truncating lineage and giving the planner its size."""
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_and_measure(df: DataFrame, agg_expr: str) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with the value of an integer SQL aggregate, or 0 if it is empty."""
    materialized_df = materialize(df)
    return materialized_df, materialized_df.selectExpr(agg_expr).first()[0] or 0
