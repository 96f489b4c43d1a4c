"""Test feature table builds, incremental updates and repairs, and prediction publishing."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from homestand.frames import create_small_dataframe
from homestand.models.classifier import TreeSettings, fit_model
from homestand.models.inputs import ModelInputs
from homestand.operators.features import labelled_features
from homestand.operators.pitches import is_late
from homestand.plans.feature_upkeep import IncrementalFeatureUpdater
from homestand.plans.game_features import (
    add_yesterdays_features,
    build_feature_table,
    read_feature_table,
    repair_contact_averages,
    upsert_games,
)
from homestand.plans.predictions import (
    PREDICTION_SCHEMA,
    publish_daily_predictions,
    publish_predictions,
    read_predictions,
)
from homestand.queries.ratings import prediction_export, prediction_records
from homestand.sinks.reports import read_report
from homestand.sources.tables import read_tables
from tests.comparison import assert_rows_equal
from tests.rows import day, game, make_pitch, table


def test_daily_update_overwrites_only_one_date_partition(spark, folder):
    games_df = table(
        spark,
        "game_info",
        [game(1, "2019-08-13"), game(2, "2019-08-14"), game(3, date=20190231)],
    )
    factors_df = table(spark, "park_factors", [])
    table_dir = f"{folder}/table"
    build_feature_table(
        games_df, table(spark, "pitches", []), factors_df, table_dir, folder
    )
    assert_rows_equal(
        read_report(spark, folder, "rejected_games"), [(3, "L1", 20190231)]
    )

    pitches_df = table(
        spark,
        "pitches",
        [make_pitch(1, 1, "2019-08-13", 80.0), make_pitch(2, 1, "2019-08-14", 90.0)],
    )
    add_yesterdays_features(
        games_df, pitches_df, factors_df, table_dir, day("2019-08-15")
    )
    assert (
        add_yesterdays_features(
            games_df, pitches_df, factors_df, table_dir, day("2019-12-25")
        ).count()
        == 0
    )
    assert_rows_equal(
        read_feature_table(spark, table_dir).select("game_id", "avg_launch_speed"),
        [(1, None), (2, 90.0)],
    )


def test_repair_matches_full_rebuild_and_is_idempotent(spark, small_dir, folder):
    games_df, pitches_df, factors_df = read_tables(
        spark, small_dir, "game_info", "pitches", "park_factors"
    )
    upsert_games(
        labelled_features(games_df, pitches_df.where(~is_late()), factors_df), folder
    )
    for _ in range(2):
        assert (
            repair_contact_averages(
                folder, pitches_df, pitches_df.where(is_late())
            ).count()
            > 0
        )
        assert_rows_equal(
            read_feature_table(spark, folder),
            labelled_features(games_df, pitches_df, factors_df),
        )


def test_corrected_pitch_moves_between_games_without_rewriting_other_partitions(
    spark, folder, monkeypatch
):
    games_df = table(
        spark,
        "game_info",
        [game(game_id, f"2019-04-0{game_id}") for game_id in (1, 2, 3)],
    )
    updater = IncrementalFeatureUpdater(
        games_df, table(spark, "park_factors", []), folder
    )
    updater.add_feed(
        table(
            spark,
            "pitches",
            [
                make_pitch(1, 1, "2019-04-01", 80.0),
                make_pitch(3, 1, "2019-04-03", 70.0),
            ],
        )
    )
    unaffected_files = sorted(Path(updater.table_dir, "date=20190403").iterdir())

    correction_df = table(
        spark, "pitches", [make_pitch(1, 1, "2019-04-02", 90.0, landed="2019-05-01")]
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr("homestand.plans.feature_upkeep.update_matchups", None)
        updater.add_feed(correction_df)
    for _ in range(2):
        updater.add_feed(correction_df)
        stored_df = read_feature_table(spark, updater.table_dir, with_counts=True)
        speeds_df = stored_df.select("game_id", "pitch_rows", "avg_launch_speed")
        assert_rows_equal(speeds_df, [(1, 0, None), (2, 1, 90.0), (3, 1, 70.0)])
    assert (
        sorted(Path(updater.table_dir, "date=20190403").iterdir()) == unaffected_files
    )

    features_df = read_feature_table(spark, updater.table_dir)
    assert (
        fit_model(features_df, ModelInputs.of(features_df), TreeSettings(1, 1))
        .score(features_df)
        .count()
        == 3
    )


def make_predictions_df(spark, *rows):
    records = [
        {"prediction_date": day(date_str), "game_id": game_id, "win_prob": 1 / 3}
        for date_str, game_id in rows
    ]
    return create_small_dataframe(spark, records, PREDICTION_SCHEMA)


def test_republishing_overwrites_only_that_date_in_both_formats(spark, folder):
    publish_predictions(
        make_predictions_df(
            spark, ("2019-08-14", 1), ("2019-08-15", 2), ("2019-08-16", 3)
        ),
        folder,
    )
    publish_predictions(make_predictions_df(spark, ("2019-08-15", 4)), folder)
    assert (
        publish_daily_predictions(
            make_predictions_df(spark), folder, day("2019-08-16")
        ).count()
        == 0
    )
    expected_df = make_predictions_df(spark, ("2019-08-14", 1), ("2019-08-15", 4))
    assert_rows_equal(read_predictions(spark, folder), expected_df)
    assert_rows_equal(
        spark.read.json(f"{folder}/json", PREDICTION_SCHEMA, recursiveFileLookup=True),
        expected_df,
    )


def test_json_records_match_published_values(spark, odd_dir):
    published_df = prediction_export(spark, odd_dir).withColumn(
        "prediction_date", col("prediction_date").cast("string")
    )
    records = {
        game_id: json.loads(record)
        for game_id, record in prediction_records(spark, odd_dir).collect()
    }
    assert records and records == {
        row.game_id: row.asDict() for row in published_df.collect()
    }
