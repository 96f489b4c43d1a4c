"""Test that approximate distinct counts and quantiles are within their error bounds of the exact values."""

import pytest

from homestand.models.inputs import NUMERIC_STRING_COLUMNS
from homestand.operators.quality import estimate_distinct_counts_by_season
from homestand.queries.quality import (
    contact_quantiles,
    feature_profile,
    season_distinct_counts,
)
from homestand.queries.shared_sql import PITCH_DAYS, number
from homestand.sources.tables import read_table
from tests.comparison import assert_rows_equal, connect_duckdb


@pytest.fixture(params=["large_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_quantiles(estimates: dict[float, float], values: list[float]) -> None:
    """Assert that the estimates are ordered, in range, and have a rank error of at most 1% plus one row."""
    assert list(estimates.values()) == sorted(estimates.values())
    for quantile, estimate in estimates.items():
        assert min(values) <= estimate <= max(values)
        assert (
            sum(value < estimate for value in values)
            <= (quantile + 0.01) * len(values) + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (quantile - 0.01) * len(values) - 1
        )


def test_launch_speed_quantiles(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        f"""WITH {PITCH_DAYS} SELECT year(day), batting_team, list(launch_speed) FROM pitch_days
            WHERE day IS NOT NULL AND batting_team IS NOT NULL AND isfinite(launch_speed) GROUP BY ALL"""
    )
    speeds = {(season, team): values for season, team, values in exact.fetchall()}
    for row in contact_quantiles(spark, data_dir).collect():
        values = speeds.pop((row.season, row.batting_team))
        assert row.measured == len(values)
        assert_quantiles({0.1: row.p10, 0.5: row.p50, 0.9: row.p90}, values)
    assert not speeds


def test_feature_profile_of_numeric_string_columns(spark, data_dir):
    feature_values = {}
    connection = connect_duckdb(data_dir)
    for feature in NUMERIC_STRING_COLUMNS:
        query = f"SELECT year(game_date), list({number(feature)}) FROM game_info WHERE game_date NOTNULL GROUP BY 1"
        feature_values |= {
            (season, feature): values
            for season, values in connection.sql(query).fetchall()
        }
    for row in feature_profile(spark, data_dir).collect():
        all_values = feature_values.pop((row.season, row.feature))
        values = [value for value in all_values if value is not None]
        assert (row.games, row.missing) == (
            len(all_values),
            len(all_values) - len(values),
        )
        assert (row.min_value, row.max_value) == (
            min(values, default=None),
            max(values, default=None),
        )
        if values:
            assert_quantiles({0.25: row.p25, 0.5: row.p50, 0.75: row.p75}, values)
        else:
            assert (row.p25, row.p50, row.p75) == (None, None, None)
    assert not feature_values


def test_distinct_counts(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(f"""WITH {PITCH_DAYS}
            SELECT year(day), count(*), count(DISTINCT (game_pk, at_bat_number, pitch_number)),
                   count(DISTINCT game_pk), count(DISTINCT batter), count(DISTINCT pitcher)
            FROM pitch_days WHERE day IS NOT NULL GROUP BY 1 ORDER BY 1""")
    estimates = sorted(season_distinct_counts(spark, data_dir).collect())
    for estimate, expected in zip(estimates, exact.fetchall(), strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.03)


def test_duplicate_load_changes_only_row_count(spark, large_dir):
    pitches_df = read_table(spark, large_dir, "pitches")
    single_load_df, double_load_df = (
        estimate_distinct_counts_by_season(df)
        for df in (pitches_df.coalesce(1), pitches_df.union(pitches_df))
    )
    assert_rows_equal(
        double_load_df.drop("pitch_rows"), single_load_df.drop("pitch_rows")
    )
