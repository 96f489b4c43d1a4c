"""Permutation importance: the drop in model accuracy when one feature is shuffled (Breiman, 2001)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, struct, when, xxhash64

from homestand.frames import create_small_dataframe
from homestand.models.classifier import TrainingSet, TreeSettings, WinModel
from homestand.models.inputs import ModelInputs
from homestand.operators.metrics import accuracy_by
from homestand.operators.ordering import with_group_positions

_BASELINE_KEY = ""


def permutation_importance(
    training: DataFrame,
    test: DataFrame,
    inputs: ModelInputs,
    settings: TreeSettings = TreeSettings(),
    seed: int = 42,
) -> DataFrame:
    """Fit one model and compute each feature's ``importance`` on the test set, or null if either set is empty."""
    test_rows, accuracies = test.count(), {}
    with TrainingSet.of(training, inputs) as training_set:
        if test_rows and training_set.rows:
            accuracies = _accuracy_by_shuffled_input(
                training_set.fit(settings, seed), test, seed
            )
    baseline = {"test_rows": test_rows, "accuracy": accuracies.get(_BASELINE_KEY)}
    records = [
        {"feature": name, "shuffled_accuracy": accuracies.get(name), **baseline}
        for name in inputs.names
    ]
    schema = (
        "feature string, test_rows bigint, accuracy double, shuffled_accuracy double"
    )
    metrics = create_small_dataframe(test.sparkSession, records, schema)
    return metrics.withColumn("importance", col("accuracy") - col("shuffled_accuracy"))


def with_shuffled_inputs(
    games: DataFrame, feature_cols: list[str], seed: int
) -> DataFrame:
    """Add a ``donor`` struct with the ``feature_cols`` of a randomly paired game.

    Games are paired by joining two independent random orderings on row position.
    """

    def with_random_position(df: DataFrame, salt: int) -> DataFrame:
        hashed = df.withColumns(
            {"_all": lit(0), "_draw": xxhash64(lit(seed), lit(salt), "game_id")}
        )
        return with_group_positions(hashed, ["_all"], ["_draw", "game_id"])

    donors = with_random_position(games.select("game_id", *feature_cols), 1).select(
        "position", struct(*feature_cols).alias("donor")
    )
    return (
        with_random_position(games, 0)
        .join(donors, "position")
        .select(*games.columns, "donor")
    )


def _accuracy_by_shuffled_input(
    model: WinModel, test: DataFrame, seed: int
) -> dict[str, float]:
    """Compute the baseline accuracy and the accuracy with each feature shuffled, in a single scoring pass."""
    feature_cols = model.encoder.inputs.names
    shuffled_feature = col("shuffled")
    paired = with_shuffled_inputs(
        test.select("game_id", "label", *feature_cols), feature_cols, seed
    )
    variants = paired.withColumn(
        "shuffled", explode(lit([_BASELINE_KEY, *feature_cols]))
    ).withColumns(
        {
            name: when(shuffled_feature == name, col("donor")[name]).otherwise(
                col(name)
            )
            for name in feature_cols
        }
    )
    return dict(
        accuracy_by(model.score(variants), "shuffled")
        .select("shuffled", "accuracy")
        .collect()
    )
