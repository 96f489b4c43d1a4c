"""Column expressions for win labels, run differentials and predicted outcomes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

# A lead of this many Elo points makes a team ten times as likely to win as to lose.
ELO_SCALE = 400.0


def to_indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def home_win_by_score() -> Column:
    """Label a game-log row: 1 for a home win; losses, ties and missing scores are 0."""
    return to_indicator(col("home_score") > col("away_score"))


def home_win_by_winner() -> Column:
    """Label a game-table row: 1 if the recorded winner is the home team, else 0."""
    return to_indicator(col("wteam") == col("hometeam"))


def run_difference() -> Column:
    """Return the home team's run differential, or null if either score is null."""
    return col("home_score") - col("away_score")


def has_both_scores() -> Column:
    """Check that both scores in a game-log row are non-null, meaning the game was played."""
    return col("home_score").isNotNull() & col("away_score").isNotNull()


def elo_expected_score(hfa: Column | float) -> Column:
    """Return the home team's expected score from ``elo_home`` and ``elo_away``; a positive ``hfa`` lowers it."""
    return 1.0 / (
        1.0 + F.pow(10.0, (col("elo_away") - col("elo_home") + hfa) / ELO_SCALE)
    )


def predicted_label(probability: Column) -> Column:
    """Predict a home win when its probability exceeds 0.5."""
    return (probability > 0.5).cast("int")
