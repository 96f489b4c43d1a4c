"""The home-win classifier: MLlib's gradient-boosted trees bundled with their fitted feature encoder."""

import math
import threading
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from homestand.frames import MAX_CONCURRENT_JOBS, cached, require_columns
from homestand.functions.outcomes import predicted_label
from homestand.models.boosted_trees import BoostedTrees, truncate_ensemble
from homestand.models.inputs import FEATURES, Encoder, ModelInputs

# Each tree level is one Spark job, in which every task shuffles full histograms regardless of its row count. The task
# count therefore scales with the cube root of rows / SINGLE_TASK_ROWS, until tasks reach MAX_ROWS_PER_TASK.
SINGLE_TASK_ROWS = 2_000
MAX_ROWS_PER_TASK = 1_000_000
# Each tree level waits for its slowest task. Divisors and multiples of 12 leave few cores idle on most clusters.
_TASK_STEP = 12

# Training leaves cores idle between tree levels, so several fits run concurrently. Each caches its own binned copy
# of the training data, so the concurrency limit depends on the number of rows per core.
_FIT_SEMAPHORES = {
    100_000: threading.BoundedSemaphore(MAX_CONCURRENT_JOBS),
    400_000: threading.BoundedSemaphore(4),
    math.inf: threading.BoundedSemaphore(2),
}


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for the gradient-boosted trees.

    ``subsample`` is the fraction of rows sampled per tree, and ``colsample`` the fraction of features tried per node.
    ``min_leaf_games`` and ``min_gain`` regularise the trees and are disabled by default. Each feature is discretised
    into at most ``max_bins`` bins.
    """

    max_depth: int = 6
    n_estimators: int = 100
    learning_rate: float = 0.3
    subsample: float = 1.0
    colsample: float = 1.0
    min_leaf_games: int = 1
    min_gain: float = 0.0
    max_bins: int = 256


@dataclass(frozen=True)
class WinModel:
    """A fitted model and the encoder needed to score raw games."""

    encoder: Encoder
    trees: GBTClassificationModel
    settings: TreeSettings
    train_rows: int

    def score(self, games: DataFrame) -> DataFrame:
        """Add ``win_prob``, the probability of a home win, and the 0 or 1 ``prediction``."""
        scored = self.with_probability(
            self.encoder.with_features(games), "win_prob"
        ).drop(FEATURES)
        return scored.withColumn("prediction", predicted_label(col("win_prob")))

    def with_probability(self, encoded: DataFrame, output_col: str) -> DataFrame:
        """Add the home-win probability to rows that already have their feature vector."""
        scored = self.trees.transform(encoded).withColumn(
            output_col, vector_to_array(col("_probabilities"))[1]
        )
        return scored.drop("_probabilities")

    def first_trees(self, num_trees: int) -> "WinModel":
        """Return the model truncated to its first ``num_trees`` trees, equivalent to training with that many."""
        if num_trees == self.settings.n_estimators:
            return self
        truncated = truncate_ensemble(
            self.encoder.codes.sparkSession, self.trees, num_trees
        )
        return replace(
            self,
            trees=_with_column_names(truncated),
            settings=replace(self.settings, n_estimators=num_trees),
        )


@dataclass(frozen=True)
class TrainingSet:
    """Labelled games, encoded once and cached for reuse across model fits."""

    encoder: Encoder
    vectors: DataFrame
    rows: int

    @classmethod
    @contextmanager
    def of(cls, games: DataFrame, inputs: ModelInputs) -> Iterator["TrainingSet"]:
        """Encode the games and cache them for the duration of the ``with`` block.

        The data is not checkpointed, so partitions on a lost executor are recomputed. Partitioning and sort order
        depend only on ``game_id`` and the row count, so training is reproducible across input orders and clusters.
        """
        require_columns(
            games, ["game_id", "label", *inputs.names], "The table of training games"
        )
        selected = games.select("game_id", col("label").cast("int"), *inputs.names)
        encoder = Encoder.learn(selected, inputs)
        with ExitStack() as stack:
            # Training serialises the input's plan with every task. The intermediate cache keeps the joins out of it.
            with cached(
                encoder.with_features(selected).select("game_id", "label", FEATURES)
            ) as encoded:
                row_count = encoded.count()
                partitioned = encoded.repartition(
                    _task_count(row_count), "game_id"
                ).sortWithinPartitions("game_id")
                vectors = stack.enter_context(cached(partitioned.drop("game_id")))
                vectors.count()
            yield cls(encoder, vectors, row_count)

    def fit(self, settings: TreeSettings = TreeSettings(), seed: int = 42) -> WinModel:
        """Fit boosted trees as a distributed MLlib job."""
        if not self.rows:
            raise ValueError("There are no labelled games to fit a model to.")
        classifier = BoostedTrees(
            featuresCol=FEATURES,
            maxDepth=settings.max_depth,
            maxIter=settings.n_estimators,
            stepSize=settings.learning_rate,
            subsamplingRate=settings.subsample,
            featureSubsetStrategy=str(float(settings.colsample)),
            minInstancesPerNode=settings.min_leaf_games,
            minInfoGain=settings.min_gain,
            maxBins=settings.max_bins,
            seed=seed,
        )
        with _get_fit_semaphore(
            self.rows / self.vectors.sparkSession.sparkContext.defaultParallelism
        ):
            trees = classifier.fit(self.vectors)
        return WinModel(self.encoder, _with_column_names(trees), settings, self.rows)


def fit_model(
    games: DataFrame, inputs: ModelInputs, settings: TreeSettings = TreeSettings()
) -> WinModel:
    """Fit both the category encoder and the trees using only ``games``."""
    with TrainingSet.of(games, inputs) as training_set:
        return training_set.fit(settings)


def _with_column_names(model: GBTClassificationModel) -> GBTClassificationModel:
    probability_model = (
        model.setProbabilityCol("_probabilities")
        .setRawPredictionCol("")
        .setPredictionCol("")
    )
    return probability_model.setFeaturesCol(FEATURES)


def _get_fit_semaphore(rows_per_core: float) -> threading.BoundedSemaphore:
    return next(
        semaphore
        for max_rows, semaphore in _FIT_SEMAPHORES.items()
        if rows_per_core <= max_rows
    )


def _task_count(row_count: int) -> int:
    if row_count > _TASK_STEP * MAX_ROWS_PER_TASK:
        return _TASK_STEP * math.ceil(row_count / (_TASK_STEP * MAX_ROWS_PER_TASK))
    divisors = [count for count in range(1, _TASK_STEP + 1) if _TASK_STEP % count == 0]
    target_count = int(math.cbrt(row_count / SINGLE_TASK_ROWS))
    return min(divisors, key=lambda count: abs(count - target_count))
