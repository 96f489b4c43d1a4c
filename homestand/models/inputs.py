"""Model input columns and their encoding into a feature vector."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit

from homestand.frames import require_columns, create_small_dataframe
from homestand.functions.numbers import finite
from homestand.operators.encoding import (
    CODES_SCHEMA,
    cast_to_doubles,
    fit_category_codes,
    with_category_codes,
)
from homestand.sources.feature_query import IDENTITY_COLUMNS
from homestand.workspace import materialize

# Columns that leak the target. They are excluded from the features unless explicitly requested.
RESULT_COLUMNS = ("wteam", "home_score", "away_score", "run_diff", "run_diff_last3")
# Numeric columns that the game table stores as strings.
NUMERIC_STRING_COLUMNS = ("temp", "windspeed", "attendance")
# Sentinel for missing numeric values. It is below every real value, so a single tree split can isolate them.
MISSING = -1e30

FEATURES = "_features"


@dataclass(frozen=True)
class ModelInputs:
    """A model's categorical and numeric feature columns."""

    categorical: Sequence[str] = ()
    numeric: Sequence[str] = ()

    @classmethod
    def of(
        cls,
        games: DataFrame,
        numeric_string_cols: Sequence[str] = NUMERIC_STRING_COLUMNS,
    ) -> "ModelInputs":
        """Infer the features from the schema, excluding identity and result columns.

        String columns are categorical unless listed in ``numeric_string_cols``.
        """
        feature_dtypes = {
            name: dtype
            for name, dtype in games.dtypes
            if name not in (*IDENTITY_COLUMNS, *RESULT_COLUMNS)
        }
        categorical = tuple(
            name
            for name, dtype in feature_dtypes.items()
            if dtype == "string" and name not in numeric_string_cols
        )
        return cls(
            categorical,
            tuple(name for name in feature_dtypes if name not in categorical),
        )

    @property
    def names(self) -> list[str]:
        """The input column names, in feature vector order."""
        return [*self.categorical, *self.numeric]


# Home team, ballpark and game-day conditions.
CONDITION_INPUTS = ModelInputs(
    ("hometeam", "site", "daynight", "sky"), (*NUMERIC_STRING_COLUMNS, "park_factor")
)
# Both teams' pre-game strength and form.
FORM_INPUTS = ModelInputs(
    (),
    ("elo_home", "elo_away", "prior_run_diff", "home_prior_speed", "away_prior_speed"),
)


@dataclass(frozen=True)
class Encoder:
    """Feature encoder holding the model inputs and the category codes fitted on one training set."""

    inputs: ModelInputs
    codes: DataFrame

    @classmethod
    def learn(cls, games: DataFrame, inputs: ModelInputs) -> "Encoder":
        """Fit the category codes using only ``games``."""
        if not inputs.categorical:
            return cls(
                inputs, create_small_dataframe(games.sparkSession, [], CODES_SCHEMA)
            )
        return cls(inputs, materialize(fit_category_codes(games, inputs.categorical)))

    def with_features(self, games: DataFrame) -> DataFrame:
        """Add the feature vector. Rows with missing values or unseen categories are retained."""
        require_columns(games, self.inputs.names, "The table of games")
        numeric_cols = {
            f"{name}_number": value
            for name, value in cast_to_doubles(games, self.inputs.numeric).items()
        }
        feature_cols = [
            *(f"{name}_code" for name in self.inputs.categorical),
            *numeric_cols,
        ]
        encoded = with_category_codes(
            games, self.codes, self.inputs.categorical
        ).withColumns(numeric_cols)
        # Impute in a separate projection, or each string would be parsed twice: for the finite check and for the value.
        imputed = encoded.withColumns(
            {name: coalesce(finite(col(name)), lit(MISSING)) for name in numeric_cols}
        )
        return imputed.withColumn(
            FEATURES, array_to_vector(array(*feature_cols).cast("array<double>"))
        ).drop(*feature_cols)
