"""Tests for training data splits, feature selection and feature encoding."""

import math

import pytest
from pyspark.sql.functions import avg, col, desc, lit, udf

from homestand.frames import create_small_dataframe
from homestand.models.classifier import TrainingSet
from homestand.models.inputs import FEATURES, MISSING, Encoder, ModelInputs
from homestand.operators.encoding import fit_category_codes, with_category_codes
from homestand.operators.games import labelled_games
from homestand.operators.splits import with_holdout_split, with_stratified_folds
from homestand.queries.training_data import holdout_split, sql_feature_source
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.rows import day, game, table


def held_out(games, **split_options):
    return (
        with_holdout_split(games, **split_options)
        .where("split = 'test'")
        .select("game_id")
    )


@pytest.mark.parametrize(
    ("games", "test_size", "expected"),
    [(0, 0.2, 0), (1, 0.2, 1), (11, 0.2, 3), (100, 0.07, 7), (200_003, 0.2, 40_001)],
)
def test_holdout_has_exact_size(spark, games, test_size, expected):
    assert (
        held_out(spark.range(games).toDF("game_id"), test_size=test_size).count()
        == expected
    )


def test_holdout_depends_only_on_seed_and_game_ids(spark):
    games = spark.range(500).toDF("game_id")
    assert_rows_equal(
        held_out(games.orderBy(desc("game_id")).repartition(7)), held_out(games)
    )
    assert collect_sorted_rows(held_out(games, seed=1)) != collect_sorted_rows(
        held_out(games)
    )


def test_holdout_rejects_invalid_test_size(spark):
    with pytest.raises(ValueError, match="test_size"):
        held_out(spark.range(5).toDF("game_id"), test_size=20)


def test_holdout_is_proportional_across_seasons_and_labels(spark, medium_dir):
    games = holdout_split(spark, medium_dir)
    is_test = col("split") == "test"
    assert games.where(is_test).count() == math.ceil(games.count() / 5)
    for key in ("season", "label"):
        assert all(
            0.15 < fraction < 0.25
            for _, fraction in games.groupBy(key)
            .agg(avg(is_test.cast("int")))
            .collect()
        )


def test_stratified_folds_are_contiguous_with_larger_folds_first(spark):
    wins = [game(100 - i, f"2019-04-{i:02}") for i in range(1, 12)]
    games = labelled_games(table(spark, "game_info", [*wins, game(1, wteam="BBB")]))
    folds = (
        with_stratified_folds(games)
        .orderBy("label", "game_date")
        .select("fold")
        .collect()
    )
    assert [fold for (fold,) in folds] == [0] + [0] * 4 + [1] * 4 + [2] * 3


def test_category_codes_use_code_point_order_and_unseen_values_share_default(spark):
    def make_sky_df(*values):
        return create_small_dataframe(
            spark, [{"sky": value} for value in values], "sky string"
        )

    codes = fit_category_codes(make_sky_df("b", "a", None, "B"), ["sky"])
    encoded_df = with_category_codes(
        make_sky_df("B", "a", "b", None, "z"), codes, ["sky"]
    )
    assert_rows_equal(encoded_df, [("B", 0), ("a", 1), ("b", 2), (None, -1), ("z", -1)])


def test_model_inputs_exclude_identifier_and_target_leakage_columns(spark):
    games = labelled_games(table(spark, "game_info", [])).withColumn(
        "home_score", lit(1)
    )
    inputs = ModelInputs.of(games)
    assert inputs.categorical == ("league", "hometeam", "site", "daynight", "sky")
    assert inputs.numeric == ("date", "temp", "windspeed", "attendance")


def test_encoder_builds_vectors_for_null_nan_and_unparseable_values(spark):
    games = create_small_dataframe(
        spark,
        [
            {"sky": "dome", "temp": " 7 ", "speed": 1.5, "opened": day("1970-01-03")},
            {"temp": "7F", "speed": math.nan},
        ],
        "sky string, temp string, speed double, opened date",
    )
    encoded_df = Encoder.learn(games, ModelInputs.of(games)).with_features(games)
    assert encoded_df.columns == [*games.columns, FEATURES]
    vectors = sorted(list(row[FEATURES]) for row in encoded_df.collect())
    assert vectors == [[-1, MISSING, MISSING, MISSING], [0, 7, 1.5, 2]]


def test_training_games_are_counted_and_encoded_in_one_pass(spark):
    rows_read = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_row(_):
        rows_read.add(1)
        return True

    games = (
        spark.range(0, 20, 1, 2)
        .where(count_row("id"))
        .selectExpr("id AS game_id", "id % 2 AS label", "id AS temp")
    )
    with TrainingSet.of(games, ModelInputs(numeric=("temp",))) as training_set:
        assert training_set.rows == rows_read.value == 20


def test_sql_feature_source_binds_parameters(spark, odd_dir):
    sql = "SELECT game_id, home_team, away_team, game_date, 1 AS label FROM game_info WHERE sky = :sky"
    assert [
        row.game_id
        for row in sql_feature_source(spark, odd_dir, sql, {"sky": "hazy"}).collect()
    ] == [3]


def test_sql_feature_source_requires_identifier_and_label_columns(spark, odd_dir):
    with pytest.raises(ValueError, match="lacks the column.*game_date, label"):
        sql_feature_source(
            spark, odd_dir, "SELECT game_id, home_team, away_team FROM game_info", {}
        )


def test_holdout_threshold_is_computed_in_one_pass(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_batch_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    split_df = with_holdout_split(
        spark.range(100_000)
        .toDF("game_id")
        .mapInArrow(count_batch_rows, "game_id bigint")
    )
    assert rows_read.value == 100_000
    assert split_df.where("split = 'test'").count() == 20_000
