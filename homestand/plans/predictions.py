"""Publish predictions partitioned by date, as CSV under ``csv/`` and as JSON under ``json/``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct, to_json

from homestand.frames import as_schema, run_concurrently
from homestand.sinks.datasets import (
    gathered_by,
    write_csv,
    write_csv_by,
    write_json,
    write_json_by,
)
from homestand.sources.datasets import read_csv
from homestand.workspace import materialize

PREDICTION_SCHEMA = "prediction_date date, game_id bigint, home_team string, away_team string, win_prob double"


def publish_predictions(predictions: DataFrame, folder: str) -> None:
    """Publish predictions by ``prediction_date``, overwriting only the partitions present in the input."""
    with gathered_by(
        _select_prediction_columns(predictions), "prediction_date"
    ) as partitioned:
        df = materialize(partitioned)
    writers = {"csv": write_csv_by, "json": write_json_by}
    run_concurrently(
        df.sparkSession,
        lambda fmt: writers[fmt](df, f"{folder}/{fmt}", "prediction_date"),
        writers,
    )


def publish_daily_predictions(
    predictions: DataFrame, folder: str, prediction_date: date
) -> DataFrame:
    """Overwrite one date's partition, even if the input is empty, and return the published predictions."""
    df = materialize(
        _select_prediction_columns(
            predictions.withColumn("prediction_date", lit(prediction_date))
        )
    )
    partition_name = f"by_prediction_date={prediction_date}"
    write_json(df, f"{folder}/json", partition_name)
    return read_csv(
        df.sparkSession,
        write_csv(df, f"{folder}/csv", partition_name),
        PREDICTION_SCHEMA,
    )


def read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the published CSV predictions for all dates."""
    return read_csv(spark, f"{folder}/csv", PREDICTION_SCHEMA)


def to_json_records(predictions: DataFrame) -> DataFrame:
    """Return ``game_id`` and ``record``, the prediction serialised as a JSON object including null fields."""
    record = to_json(struct("*"), {"ignoreNullFields": "false"})
    return _select_prediction_columns(predictions).select(
        "game_id", record.alias("record")
    )


def _select_prediction_columns(predictions: DataFrame) -> DataFrame:
    return predictions.select(*as_schema(PREDICTION_SCHEMA).names)
