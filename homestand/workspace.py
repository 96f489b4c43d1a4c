"""Shared checkpoint directory for intermediate results that must survive executor failures."""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def ensure_shared_folder(spark: SparkSession) -> str:
    """Set the checkpoint directory if needed and return the shared path accessible to all executors.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise ValueError(
                    f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="homestand-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def make_unique_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique subdirectory path under the shared directory."""
    return f"{ensure_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint, freezing its partitions and truncating its lineage."""
    ensure_shared_folder(df.sparkSession)
    return df.checkpoint()
