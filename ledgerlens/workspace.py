"""Where jobs put the folders and tables they create.

Intermediate and output folders live under the shared folder the cluster names in ``spark.checkpoint.dir``, so an
executor lost mid-job never takes a machine-local file with it.  A local session without that setting (a test or a
laptop run) gets a fresh folder of its own; a cluster session without it is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set for local sessions that lack one."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get(CHECKPOINT_KEY, None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_KEY} is not set; point it at a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="ledgerlens-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the shared root, unique to this call."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The frame written once as Parquet under the shared root and read back, for inputs that several steps share."""
    path = fresh_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps now.

    It deletes them once the driver's memory is collected, which a driver with room to spare puts off while disks fill up.
    """
    spark.sparkContext._jvm.System.gc()


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure DataFrame.checkpoint() has somewhere shared to write."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
