"""Tests for the ingestion jobs: stored data, reports and rerun behavior."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from homestand.plans.current_pitches import (
    open_current_pitch_table,
    merge_feed,
    merge_files,
)
from homestand.plans.daily_pitches import ingest_yesterday, read_pitch_table
from homestand.plans.growing_pitches import SchemaEvolvingPitchTable
from homestand.plans.pitch_backfill import (
    audit_pitch_files,
    backfill_pitches,
    read_backfilled_pitches,
)
from homestand.plans.schedule import ingest_schedule, open_schedule_table
from homestand.plans.seasons import (
    export_season_logs,
    merge_season_folders,
    merge_seasons,
)
from homestand.queries.pitches import inferred_pitch_load, pitch_file_audit
from homestand.queries.pitches_sql import PITCH_FILE_AUDIT
from homestand.sinks.reports import read_report
from homestand.sinks.versions import get_latest_version
from homestand.sources.datasets import parse_declared_schema
from homestand.sources.listing import list_files, route_csv_files
from homestand.sources.pitch_files import (
    read_landed_files,
    parse_records_with_inferred_types,
)
from homestand.sources.season_logs import read_routed_logs, read_season_logs
from homestand.sources.tables import read_table_with_extra_columns
from tests import odd_tables
from tests.comparison import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.rows import (
    day,
    make_schedule_entry,
    make_schedule_fetch,
    make_landed_file,
    make_schedule_payload,
    make_game_log,
    make_pitch,
    table,
)

GAME_LOG_CSV = "game_id,league,date,home_team,away_team,home_score,away_score\n1,L1,2015-04-05, aaa,,3,2\n"


def write_text_file(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def files(spark, *lines):
    return table(spark, "pitch_files", [make_landed_file("a.csv", *lines)])


def test_backfill_rerun_replaces_and_reports_only_matching_pitches(spark, folder):
    header = "game_pk,league,game_date"
    full_range = (day("2015-01-01"), day("2019-12-31"))
    first_batch = files(
        spark,
        header,
        "1,L1,2018-05-01",
        "2,L1,2019-05-01",
        "3,L1,2019-06-01",
        "4,L2,2019-06-01",
    )
    assert backfill_pitches(first_batch, folder, f"{folder}/reports", *full_range) == {
        2018: 1,
        2019: 3,
    }
    files_2018 = sorted(Path(folder, "by_year=2018").iterdir())

    second_batch = files(
        spark,
        f"zone.id,{header}",
        "7,5,L1,2019-06-01",
        "8,6,L1,2019-07-01",
        "a\rb,4,L2,2019-06-01",
    )
    for replaced in ([(4,)], [(4,), (5,)]):
        assert backfill_pitches(
            second_batch,
            folder,
            f"{folder}/reports",
            day("2019-06-01"),
            day("2019-06-30"),
        ) == {2019: 4}
        assert_rows_equal(
            read_report(spark, f"{folder}/reports", "replaced_pitches").select(
                "game_pk"
            ),
            replaced,
        )
    assert_rows_equal(
        read_backfilled_pitches(spark, folder).select("game_pk", "year", "`zone.id`"),
        [
            (1, 2018, None),
            (2, 2019, None),
            (3, 2019, None),
            (4, 2019, "a\rb"),
            (5, 2019, "7"),
        ],
    )
    assert sorted(Path(folder, "by_year=2018").iterdir()) == files_2018


def test_backfill_of_empty_date_range_writes_nothing(spark, folder):
    landed_df = files(spark, "game_date", "2018-05-01")
    yearly_dir = f"{folder}/yearly"
    assert (
        backfill_pitches(
            landed_df, yearly_dir, folder, day("2019-01-01"), day("2019-12-31")
        )
        == {}
    )
    assert not Path(yearly_dir).exists()
    assert read_backfilled_pitches(spark, yearly_dir).count() == 0


def test_many_headerless_files_are_skipped_and_reported(spark, folder):
    headerless = [
        make_landed_file(f"{i}.csv", f"{i},2019-05-01", "0,2019-05-01")
        for i in range(2500)
    ]
    landed_df = table(
        spark,
        "pitch_files",
        [
            *headerless,
            make_landed_file("good.csv", "game_pk,game_date", "1,2019-05-01"),
        ],
    )
    assert backfill_pitches(
        landed_df, f"{folder}/yearly", folder, day("2019-01-01"), day("2019-12-31")
    ) == {2019: 1}
    assert read_report(spark, folder, "headerless_files").count() == 2500
    assert_rows_equal(
        parse_records_with_inferred_types(landed_df), [(day("2019-05-01"), 1)]
    )


def test_schema_evolution_adds_columns_widens_types_and_appends_idempotently(
    spark, folder
):
    pitch_table = SchemaEvolvingPitchTable(spark, folder)
    pitch_table.append(
        "first", files(spark, "speed,code,later,day", "90,1,NA,2019-04-01")
    )
    assert pitch_table.types() == {
        "code": "bigint",
        "day": "date",
        "later": "string",
        "speed": "bigint",
    }
    for _ in range(2):
        pitch_table.append(
            "second",
            files(spark, "code,speed,later,Day,file_name", "x,90.5,7,NaN,mine"),
        )
    assert pitch_table.read().dtypes[1:5] == [
        ("code", "string"),
        ("day", "date"),
        ("later", "bigint"),
        ("speed", "double"),
    ]
    assert pitch_table.read().columns[5:] == ["Day_", "file_name_"]
    expected = [
        ("a.csv", "1", day("2019-04-01"), None, 90.0, None, None),
        ("a.csv", "x", None, 7, 90.5, None, "mine"),
    ]
    assert_rows_equal(pitch_table.read(), expected)


def test_daily_load_preserves_unknown_feed_columns(spark, folder):
    base_df, extended_df = (
        table(spark, "pitches", [make_pitch(game_pk, 1, f"2019-08-1{game_pk}")])
        for game_pk in (2, 3)
    )
    for df in (base_df, extended_df.withColumn("spin_axis", lit(210))):
        df.write.mode("append").parquet(f"{folder}/pitches.parquet")
    feed_df = read_table_with_extra_columns(spark, folder, "pitches")
    ingest_yesterday(feed_df, f"{folder}/landed", f"{folder}/table", day("2019-08-14"))
    ingest_yesterday(base_df, f"{folder}/landed", f"{folder}/table", day("2019-08-13"))
    assert_rows_equal(
        read_pitch_table(spark, f"{folder}/table").select("game_pk", "spin_axis"),
        [(2, None), (3, 210)],
    )


def test_season_folders_are_matched_by_name_and_columns_by_header(spark, folder):
    write_text_file(Path(folder, "logs/retrosheet_2015.csv"), GAME_LOG_CSV)
    reordered_csv = (
        "umpire,home_score,home_team,date,league,game_id\nU,NA,AAA,2015-04-05,L1,2\n"
    )
    write_text_file(Path(folder, "logs/retrosheet_2016.csv"), reordered_csv)
    landed_df = files(
        spark, "game_pk,league,game_date,batting_team,zone", "9,L1,2015-04-05,AAA,z"
    )
    backfill_pitches(
        landed_df, f"{folder}/yearly", folder, day("2015-01-01"), day("2019-12-31")
    )
    for _ in range(2):
        merged_df = merge_season_folders(
            spark, f"{folder}/logs", f"{folder}/yearly", f"{folder}/merged", folder
        )
    expected = [
        (1, 2015, 3, None, 9, "z", "L1"),
        (2, 2016, None, "U", None, None, None),
    ]
    assert_rows_equal(
        merged_df.select(
            "game_id",
            "season",
            "home_score",
            "umpire",
            "game_pk",
            "zone",
            "league_pitch",
        ),
        expected,
    )
    assert_rows_equal(read_report(spark, folder, "seasons_without_pitches"), [(2016,)])


def test_audit_quarantines_invalid_records_with_reason(spark, folder):
    audit_pitch_files(
        files(spark, "game_pk,game_date", "1,2019-04-01", "2", "3,soon"), folder
    )
    assert_rows_equal(
        read_report(spark, folder, "quarantine"),
        [("a.csv", 2, "malformed", "2"), ("a.csv", 3, "undated", "3,soon")],
    )


def test_splitting_large_files_into_blocks_preserves_results(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr("homestand.sources.pitch_files.BLOCK_LINES", 2)
    assert_matches_sql(pitch_file_audit(spark, odd_dir), odd_dir, PITCH_FILE_AUDIT)


def test_files_load_with_inferred_schema(spark, odd_dir):
    loaded_df = inferred_pitch_load(spark, odd_dir)
    expected = {
        "spin_rate": "bigint",
        "serial": "double",
        "opened": "date",
        "game_date": "string",
        "des_": "string",
    }
    assert expected.items() <= dict(loaded_df.dtypes).items()
    assert loaded_df.count() == 7
    assert_rows_equal(
        loaded_df.where("spin_rate IS NOT NULL").select(
            "spin_rate", "serial", "opened", "Des"
        ),
        [(2400, 2.0**63, day("2019-01-01"), "x"), (5, 1.0, None, "y")],
    )


def test_files_on_disk_are_listed_read_and_routed(spark, folder):
    for name in ("raw/2015/año uno.csv", "raw/misc/b.CSV", "raw/notes.txt"):
        write_text_file(Path(folder, name), "game_pk\n1\n")
    landed_df = read_landed_files(spark, f"{folder}/raw")
    assert dict(landed_df.dtypes) == {
        "file_name": "string",
        "landed_at": "timestamp_ntz",
        "content": "string",
    }
    assert_rows_equal(
        landed_df.drop("landed_at"),
        [("2015/año uno.csv", "game_pk\n1\n"), ("misc/b.CSV", "game_pk\n1\n")],
    )
    routed_df = route_csv_files(list_files(spark, folder), "raw/")
    assert_rows_equal(
        routed_df.select("target_path"),
        [("retrosheet/2015/año uno.csv",), ("external/misc_b.CSV",)],
    )


def test_daily_load_writes_csv_with_header_and_is_idempotent(spark, folder):
    feed_df = table(
        spark,
        "pitches",
        [
            make_pitch(1, 1, "2019-08-13"),
            *[make_pitch(2, 1, "2019-08-14")] * 2,
            make_pitch(3, 1, None),
        ],
    )
    for run_date in ("2019-08-14", "2019-08-15", "2019-08-20", "2019-08-15"):
        landed_path = ingest_yesterday(
            feed_df, f"{folder}/landed", f"{folder}/table", day(run_date)
        )
    assert Path(landed_path).name == "statcast_2019-08-14_2019-08-14.csv"
    assert all(
        file.read_text().startswith("game_pk,")
        for file in Path(landed_path).glob("*.csv")
    )
    assert_rows_equal(
        read_pitch_table(spark, f"{folder}/table"),
        feed_df.where("game_date IS NOT NULL"),
    )


def test_merging_same_batches_again_writes_no_pitches(spark, folder):
    pitch_table = open_current_pitch_table(spark, folder)
    feed_df = table(spark, "pitches", odd_tables.PITCHES)
    landed_df = table(spark, "pitch_files", odd_tables.PITCH_FILES)
    merge_files(pitch_table, landed_df)
    merge_feed(pitch_table, feed_df)
    tied_df = pitch_table.read().where("game_pk = 1 AND pitch_number = 1")
    assert_rows_equal(tied_df.select("source", "file_name"), [("file", "b.csv")])
    for merge, df in ((merge_feed, feed_df), (merge_files, landed_df)):
        merge(pitch_table, df)
        assert not list(Path(get_latest_version(spark, folder)).rglob("*.parquet"))


def test_empty_invalid_and_stale_responses_leave_schedule_unchanged(spark, folder):
    schedule_table = open_schedule_table(spark, f"{folder}/schedule")

    def ingest(*fetches):
        ingest_schedule(
            table(spark, "schedule_fetches", fetches),
            schedule_table,
            folder,
            day("2019-08-15"),
        )
        return schedule_table.read().select("league", "game_id")

    initial_rows = collect_sorted_rows(
        ingest(
            make_schedule_fetch(
                5, make_schedule_payload(make_schedule_entry(1), make_schedule_entry(2))
            ),
            make_schedule_fetch(
                6, make_schedule_payload(make_schedule_entry(3)), league="L2"
            ),
        )
    )
    future_dated = make_schedule_fetch(
        9, make_schedule_payload(make_schedule_entry(9)), "2019-08-16 14:00"
    )
    empty = make_schedule_fetch(7, make_schedule_payload())
    invalid = make_schedule_fetch(8, make_schedule_payload(make_schedule_entry(None)))
    stale = make_schedule_fetch(4, make_schedule_payload(make_schedule_entry(9)))
    assert_rows_equal(ingest(empty, invalid, stale, future_dated), initial_rows)
    assert_rows_equal(
        read_report(spark, folder, "rejected_fetches").select("fetch_id", "rejection"),
        [(8, "bad_game_id")],
    )
    assert_rows_equal(
        ingest(make_schedule_fetch(10, make_schedule_payload(make_schedule_entry(4)))),
        [("L1", 4), ("L2", 3)],
    )


def test_declared_schema_rejects_unknown_type():
    with pytest.raises(ValueError, match="MONEY"):
        parse_declared_schema('[{"name": "price", "type": "MONEY"}]')


def test_season_logs_are_filtered_and_assigned_season_by_file_name(spark, folder):
    assert read_season_logs(spark, folder).count() == 0
    matching_names = [
        "retrosheet_2015.csv",
        "retrosheet_2016.v2.csv",
        "old_retrosheet_2017.csv",
    ]
    for name in [
        *matching_names,
        "retrosheet_2018.csv.bak",
        "retrosheet_2019.CSV",
        "notes_2019.csv",
    ]:
        write_text_file(Path(folder, name), GAME_LOG_CSV)
    expected = [(season, " aaa", None) for season in (2015, 2016, None)]
    assert_rows_equal(
        read_season_logs(spark, folder).select("season", "home_team", "away_team"),
        expected,
    )


def test_routed_logs_derive_season_from_folder_name(spark, folder):
    for name in ("2015/games.csv", "2016/games.csv", "2017/plays.csv"):
        write_text_file(Path(folder, name), GAME_LOG_CSV)
    assert_rows_equal(
        read_routed_logs(spark, folder, "games.csv").select("season"),
        [(2015,), (2016,)],
    )


def test_exported_season_logs_round_trip(spark, folder):
    logs = table(spark, "game_logs", odd_tables.GAME_LOGS)
    export_season_logs(logs, folder)
    assert_rows_equal(read_season_logs(spark, folder), logs.drop("landed_at"))


def test_merge_seasons_keeps_columns_from_both_sides_and_reports_row_counts(
    spark, folder
):
    logs = table(spark, "game_logs", [make_game_log(1), make_game_log(2, "2018-04-01")])
    pitches = table(
        spark,
        "pitches",
        [make_pitch(1, 1, away_team="bbb"), make_pitch(1, 2, away_team="bbb")],
    )
    merged_df = merge_seasons(logs, pitches, f"{folder}/merged", folder)
    assert_rows_equal(
        merged_df.where(col("game_id") == 1).select("away_team", "away_team_pitch"),
        [("BBB", "bbb")] * 2,
    )
    assert_rows_equal(
        read_report(spark, folder, "rows_per_season"), [(2018, 1), (2019, 2)]
    )
