"""Training data from a user-supplied SQL query."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from homestand.frames import require_columns

# Game identifiers and the label. Any other column of a feature query may be used as a model feature.
IDENTITY_COLUMNS = ("game_id", "home_team", "away_team", "game_date", "label")


def run_feature_query(
    spark: SparkSession,
    query: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Register ``tables`` as temporary views and run ``query`` with ``parameters`` bound to ``:name`` markers."""
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    features_df = spark.sql(query, args=dict(parameters or {}))
    require_columns(features_df, IDENTITY_COLUMNS, "The feature query's result")
    return features_df
