"""SparkSession builders with recommended performance settings. Job results do not depend on these settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up unreferenced checkpoints, which would otherwise accumulate in streaming jobs.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Gradient boosting creates thousands of tiny broadcasts, and each allocates a whole block.
    "spark.broadcast.blockSize": "256k",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Without its native library, Hadoop spawns a process for every local file. These settings reduce the file count.
LOCAL_SETTINGS = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.shuffle.checksum.enabled": "false",
}


def build_session(
    app_name: str = "homestand", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the master specified by ``spark-submit``."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a local-mode session, with parallelism sized for the given number of cores."""
    resource_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "192k",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    return build_session(
        settings={**LOCAL_SETTINGS, **resource_settings, **(settings or {})}
    )


@contextmanager
def tuned(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily apply a performance-only setting, unless it is already set on the session."""
    was_unset = spark.conf.get(name, None) is None
    if was_unset:
        spark.conf.set(name, value)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(name)
