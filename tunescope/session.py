"""Session-level settings the jobs rely on: where to write tables and checkpoints.

Nothing here changes a setting that the cluster has already chosen. Output folders come from
``spark.tunescope.outputDir`` when set, else from the session's warehouse folder; checkpoints go
to the folder the cluster names in ``spark.checkpoint.dir``. Both are shared storage on a real
cluster, so a lost executor never takes written data with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.tunescope.outputDir"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count (the default parallelism when it is not a number,
    as with an automatic setting)."""
    value = _conf(spark, "spark.sql.shuffle.partitions")
    try:
        return max(1, int(value))
    except (TypeError, ValueError):
        return max(1, spark.sparkContext.defaultParallelism)


def output_root(spark: SparkSession) -> str:
    """Folder under which the load jobs replace their stored tables and exports."""
    root = _conf(spark, OUTPUT_DIR_CONF)
    if root is None:
        root = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
        root = root.rstrip("/") + "/tunescope"
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The configured shared checkpoint folder (``spark.checkpoint.dir``), stable across
    applications; a folder under the output root only when the cluster names none."""
    root = _conf(spark, "spark.checkpoint.dir")
    if root is None:
        root = output_root(spark) + "/_checkpoints"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the context's RDD checkpoints at the shared folder when nothing has yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark))
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder so later stages reuse it as written.

    Used where a result feeds several consumers and must be computed exactly once (for example
    rows numbered from range-partition offsets), and to keep retried stages from recomputing a
    long lineage after an executor is lost.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the checkpoint folder and read it back: like
    :func:`cut_lineage`, for wide rows of which later jobs read a few columns each."""
    path = f"{checkpoint_root(df.sparkSession)}/staged-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
