"""Test the feature vectors used for model training and scoring."""

from pyspark.ml.linalg import DenseVector

from homestand.models.inputs import (
    FEATURES,
    MISSING,
    NUMERIC_STRING_COLUMNS,
    Encoder,
    ModelInputs,
)
from tests.rows import game, table


def test_feature_vector_is_dense_even_if_mostly_zero(spark):
    games_df = table(
        spark, "game_info", [game(1, temp="0", windspeed="0", attendance="unknown")]
    )
    encoded_df = Encoder.learn(
        games_df, ModelInputs(("hometeam", "site", "sky"), NUMERIC_STRING_COLUMNS)
    ).with_features(games_df)
    vector = encoded_df.first()[FEATURES]
    assert isinstance(vector, DenseVector) and list(vector) == [0, 0, 0, 0, 0, MISSING]
    assert encoded_df.columns == [*games_df.columns, FEATURES]
