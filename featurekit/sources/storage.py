"""Where jobs write intermediate and published files.

Jobs never pick a machine-local folder on their own. They write below the
shared folder the cluster names in ``spark.checkpoint.dir``, so that every
executor, and a restarted job, sees the same files. Only a local-mode session
without that setting (a test or a laptop run) gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder below which jobs place their files."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions expose no SparkContext
            root = None
    if not root:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a shared folder (for example "
                "on HDFS or object storage) so that job files survive lost executors"
            )
        root = tempfile.mkdtemp(prefix="featurekit-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder below the shared root, one per call."""
    return f"{shared_root(spark)}/featurekit/{label}-{uuid.uuid4().hex}"


def new_name(label: str) -> str:
    """A fresh catalog identifier, so that concurrent runs never collide."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def write_once(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder and read it back, so that later steps don't compute it again."""
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
