"""Run reports: rejected rows, row counts and accuracy metrics."""

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, from_json

from homestand import filesystem
from homestand.sinks.versions import get_latest_version, new_version

log = logging.getLogger(__name__)


def write_report(df: DataFrame, report_dir: str, name: str) -> None:
    """Write ``df`` as a new version of the named report."""
    with new_version(df.sparkSession, f"{report_dir}/{name}") as path:
        df.write.parquet(path)
    log.info("Wrote the report %s to %s", name, path)


def read_report(spark: SparkSession, report_dir: str, name: str) -> DataFrame:
    """Read the latest version of the named report."""
    path = get_latest_version(spark, f"{report_dir}/{name}")
    if path is None:
        raise FileNotFoundError(f"{report_dir} holds no report named {name}.")
    return spark.read.parquet(path)


def write_accuracy_report(accuracy_df: DataFrame, path: str) -> None:
    """Write a JSON object mapping season to accuracy, sorted by season. Expects one row per season."""
    accuracies = dict(sorted(accuracy_df.select("season", "accuracy").collect()))
    filesystem.write_text(accuracy_df.sparkSession, path, json.dumps(accuracies))
    log.info("Accuracy by season: %s", accuracies)


def read_accuracy_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the JSON report as rows of ``season`` and ``accuracy``."""
    entries = explode(from_json("value", "map<string, double>")).alias(
        "season", "accuracy"
    )
    return (
        spark.read.text(path, wholetext=True)
        .select(entries)
        .withColumn("season", col("season").cast("int"))
    )
