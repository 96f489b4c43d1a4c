"""Tests for the physical plan properties that let jobs scale to large, skewed tables."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, lit, raise_error, sin, when

from homestand.functions.numbers import plain_number
from homestand.functions.text import team_code
from homestand.models.inputs import Encoder, ModelInputs
from homestand.operators.contact import with_contact_averages
from homestand.operators.games import join_home_pitches
from homestand.operators.joins import lookup_join, filter_to_matching_game_dates
from homestand.operators.pitches import current_pitches, filter_pitches_by_date_range
from homestand.queries import (
    backfills,
    features,
    listings,
    pitches,
    quality,
    ratings,
    schedule,
)
from homestand.sources.tables import read_table
from tests.comparison import assert_rows_equal
from tests.rows import day


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture
def as_if_large(configure):
    """Simulate large tables by disabling automatic broadcast joins and lowering the skew threshold to 4 KB."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    configure("spark.sql.maxMetadataStringLength", 1000)


def make_skewed_matchup_df(spark, row_count: int) -> DataFrame:
    """Build a single-date DataFrame in which a third of the rows share the same teams."""
    team = when(col("id") % 3 == 0, "HOT").otherwise(col("id").cast("string"))
    constants = {
        "league": lit("L1"),
        "game_date": lit("2019-04-01"),
        "away_team": lit("TOUR"),
    }
    metrics = dict.fromkeys(
        ["launch_speed", "launch_angle", "estimated_woba_using_speedangle"], sin("id")
    )
    return spark.range(0, row_count, 1, 8).withColumns(
        {"home_team": team, "batting_team": team, **constants, **metrics}
    )


@pytest.mark.usefixtures("as_if_large")
def test_contact_lookup_splits_skewed_game_partitions(spark):
    games = make_skewed_matchup_df(spark, 30_000).withColumn(
        "game_date", col("game_date").cast("date")
    )
    assert "skew=true" in get_executed_plan(
        with_contact_averages(games, make_skewed_matchup_df(spark, 300))
    )


@pytest.mark.usefixtures("as_if_large")
def test_home_pitch_join_splits_skewed_pitch_partitions(spark):
    games = make_skewed_matchup_df(spark, 3).select(
        "league", col("game_date").cast("date").alias("date"), "home_team"
    )
    assert "skew=true" in get_executed_plan(
        join_home_pitches(games.distinct(), make_skewed_matchup_df(spark, 30_000))
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "query",
    [
        backfills.pitch_coverage_gaps,
        backfills.pitch_range_counts,
        features.game_side_contact,
        features.team_contact_form,
        listings.bucket_file_routing,
        pitches.csv_type_inference,
        quality.feature_coverage,
        quality.orphan_pitch_groups,
    ],
)
def test_plan_has_no_broadcast_cross_join_single_partition_or_python_udf(
    spark, small_dir, query
):
    plan = get_executed_plan(query(spark, small_dir))
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition|EvalPython|MapInArrow", plan
    )


@pytest.mark.parametrize(
    "query", [ratings.elo_carryover, features.team_streak_rest, features.pitch_averages]
)
def test_plan_has_exactly_one_shuffle(spark, small_dir, query):
    assert get_executed_plan(query(spark, small_dir)).count("Exchange ") == 1


@pytest.mark.usefixtures("as_if_large")
def test_scans_prune_columns_and_push_down_date_range(spark, small_dir):
    assert "des:" not in get_executed_plan(features.team_contact_form(spark, small_dir))
    one_day_df = filter_pitches_by_date_range(
        read_table(spark, small_dir, "pitches"), day("2019-08-14"), day("2019-08-14")
    )
    assert "GreaterThanOrEqual(game_date,2019-08-14)" in get_executed_plan(one_day_df)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", ["pitches", "game_info"])
def test_date_list_filter_is_pushed_down_to_scan(spark, odd_dir, name):
    two_days_df = read_table(spark, odd_dir, "game_info").where("game_id IN (1, 2)")
    plan = get_executed_plan(
        filter_to_matching_game_dates(read_table(spark, odd_dir, name), two_days_df)
    )
    assert "In(game_date, [2019-04-01,2019-04-02])" in plan


def test_pitches_are_partially_deduplicated_before_shuffle(spark, small_dir):
    plan = get_executed_plan(current_pitches(read_table(spark, small_dir, "pitches")))
    assert re.search("WindowGroupLimit .*Partial", plan)


def test_each_response_is_parsed_once(spark, small_dir):
    assert (
        get_executed_plan(schedule.schedule_rejections(spark, small_dir)).count(
            "from_json("
        )
        == 1
    )


def test_feature_encoding_parses_each_numeric_string_once(spark):
    games = spark.range(3).select(col("id").cast("string").alias("temp"))
    encoded_df = Encoder.learn(games, ModelInputs.of(games)).with_features(games)
    parsed_once_df = games.withColumn("temp", plain_number("temp"))
    assert (
        get_executed_plan(encoded_df).count("RLIKE")
        == get_executed_plan(parsed_once_df).count("RLIKE")
        > 0
    )


def test_landed_files_are_scanned_once(spark, small_dir):
    assert (
        get_executed_plan(pitches.pitch_quarantine(spark, small_dir)).count("FileScan")
        == 1
    )


@pytest.mark.usefixtures("as_if_large")
def test_lookup_join_sorts_both_sides_by_single_hash_key(spark):
    games = spark.sql(
        "VALUES (2019, 'PA'), (2018, 'PA'), (2019, NULL) AS games(year, site)"
    )
    factors = spark.sql(
        "VALUES (2019L, 'PA', 101), (2019L, NULL, 99) AS factors(year, site, factor)"
    )
    joined_df = lookup_join(games, factors, ["year", "site"])
    sort_orders = re.findall(r"Sort \[(.*)\]", get_executed_plan(joined_df))
    assert [
        (order.partition("(")[0], order.count(" ASC")) for order in sort_orders
    ] == [("xxhash64", 1)] * 2
    assert_rows_equal(
        joined_df, [(2019, "PA", 101), (2018, "PA", None), (2019, None, None)]
    )


def test_team_code_skips_strip_for_clean_values(spark, monkeypatch):
    monkeypatch.setattr(
        "homestand.functions.text.strip",
        lambda _: raise_error("stripped").cast("string"),
    )
    codes = spark.range(2).select(format_string("KAV%d", "id").alias("team"))
    assert_rows_equal(codes.select(team_code("team")), [("KAV0",), ("KAV1",)])
