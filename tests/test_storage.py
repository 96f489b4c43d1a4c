"""Tests for the shared folder, dataset I/O, table versioning and keyed tables."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from homestand.frames import create_small_dataframe
from homestand.sinks.datasets import (
    gathered_by,
    write_csv,
    write_json_by,
    write_parquet_by,
)
from homestand.sinks.keyed_table import DEFAULT_BUCKETS, KeyedTable
from homestand.sinks.reports import (
    read_accuracy_report,
    read_report,
    write_accuracy_report,
    write_report,
)
from homestand.sinks.versions import get_latest_version
from homestand.sources.datasets import read_csv, read_parquet
from homestand.workspace import (
    SHARED_FOLDER_SETTING,
    make_unique_folder_path,
    ensure_shared_folder,
)
from tests.comparison import assert_rows_equal

SCHEMA = "key int, value string"


def make_key_value_df(spark, *rows):
    return create_small_dataframe(
        spark, [{"key": key, "value": value} for key, value in rows], SCHEMA
    )


def test_folder_paths_are_unique_and_under_shared_folder(spark):
    first_path = make_unique_folder_path(spark, "job")
    second_path = make_unique_folder_path(spark, "job")
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get(SHARED_FOLDER_SETTING))


def test_cluster_session_requires_shared_folder_config():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        ensure_shared_folder(cluster_session)


def test_csv_round_trip_preserves_strings(spark, folder):
    values = [
        None,
        "",
        " ",
        "\t padded ",
        'a "b", c',
        "back\\",
        '\\"',
        "x\ny",
        "x\r\ny",
        "x\ry",
        "#1",
        "NA",
        "ñ⚾",
    ]
    write_csv(make_key_value_df(spark, *enumerate(values)), folder, "texts")
    assert_rows_equal(read_csv(spark, folder, SCHEMA), enumerate(values))


def test_missing_dataset_reads_as_empty(spark, folder):
    assert read_csv(spark, f"{folder}/none", SCHEMA).count() == 0
    assert read_parquet(spark, f"{folder}/none", SCHEMA).dtypes == [
        ("key", "int"),
        ("value", "string"),
    ]


def test_repartitioned_write_creates_one_file_per_partition_and_restores_config(
    spark, folder
):
    original_conf = spark.conf.getAll
    with gathered_by(
        make_key_value_df(spark, *((i % 5, str(i)) for i in range(100))), "key"
    ) as df:
        write_parquet_by(df, folder, "key")
    assert len(list(Path(folder).glob("key=*/*.parquet"))) == 5
    assert spark.conf.getAll == original_conf


def test_json_records_keep_null_fields(spark, folder):
    write_json_by(make_key_value_df(spark, (1, None)), folder, "key")
    (file,) = Path(folder).glob("by_key=1/*.json")
    assert json.loads(file.read_text()) == {"key": 1, "value": None}


def test_empty_report_replaces_previous_report(spark, folder):
    write_report(make_key_value_df(spark, (1, "bad")), folder, "findings")
    write_report(make_key_value_df(spark), folder, "findings")
    assert read_report(spark, folder, "findings").count() == 0


def test_accuracy_report_is_single_json_object_sorted_by_season(spark, folder):
    path = f"{folder}/report.json"
    for accuracies in ({2001: 0.5}, {2019: 2 / 3, 2016: None}):
        records = [
            {"season": season, "accuracy": accuracy}
            for season, accuracy in accuracies.items()
        ]
        write_accuracy_report(
            create_small_dataframe(spark, records, "season int, accuracy double"), path
        )
    assert list(json.loads(Path(path).read_text()).items()) == [
        ("2016", None),
        ("2019", 2 / 3),
    ]
    assert_rows_equal(read_accuracy_report(spark, path), [(2016, None), (2019, 2 / 3)])


def test_upsert_replaces_all_rows_for_matching_keys(spark, folder):
    table = KeyedTable(spark, folder, ["key"])
    assert not table.exists()
    table.upsert(make_key_value_df(spark, (1, "a"), (1, "b"), (2, "c")))
    first_snapshot = table.read()
    table.upsert(make_key_value_df(spark, (1, "d"), (3, "e")))
    table.upsert(make_key_value_df(spark, (3, "f"), (3, "f")))
    table.upsert(make_key_value_df(spark))
    assert_rows_equal(table.read(), [(1, "d"), (2, "c"), (3, "f"), (3, "f")])
    assert_rows_equal(
        table.rows_for(make_key_value_df(spark, (1, ""), (1, ""), (9, ""))), [(1, "d")]
    )
    assert_rows_equal(first_snapshot, [(1, "a"), (1, "b"), (2, "c")])


def test_failed_upsert_leaves_table_unchanged(spark, folder):
    table = KeyedTable(spark, folder, ["key"])
    table.upsert(make_key_value_df(spark, (1, "a")))
    failing_df = (
        make_key_value_df(spark, (1, "b"), (2, "c"))
        .repartition(2)
        .where(assert_true(col("key") == 1).isNull())
    )
    with pytest.raises(PySparkException):
        table.upsert(failing_df)
    make_key_value_df(spark, (1, "written, but never published")).write.parquet(
        f"{folder}/v000000007"
    )
    assert_rows_equal(table.read(), [(1, "a")])
    table.upsert(make_key_value_df(spark, (2, "c")))
    assert_rows_equal(table.read(), [(1, "a"), (2, "c")])


def test_upserts_are_compacted_into_single_snapshot(spark, folder):
    table = KeyedTable(spark, folder, ["key"], compact_after=2)
    for value in "abc":
        table.upsert(make_key_value_df(spark, (0, value), (ord(value), value)))
    assert all(
        get_latest_version(spark, folder) in file for file in table.read().inputFiles()
    )
    table.upsert(make_key_value_df(spark, (97, "z")))
    assert_rows_equal(table.read(), [(0, "c"), (97, "z"), (98, "b"), (99, "c")])


def test_small_lookup_prunes_buckets(spark, folder):
    table = KeyedTable(spark, folder, ["key"])
    for value in "ab":
        table.upsert(make_key_value_df(spark, *((key, value) for key in range(2000))))
    matched_df = table.rows_for(make_key_value_df(spark, (7, "")))
    assert_rows_equal(matched_df, [(7, "b")])
    assert (len(matched_df.inputFiles()), len(table.read().inputFiles())) == (
        2,
        2 * DEFAULT_BUCKETS,
    )
    assert (
        table.rows_for(
            make_key_value_df(spark, *((key, "") for key in range(1000, 3000)))
        ).count()
        == 1000
    )


def test_large_lookup_fully_scans_only_files_with_matching_keys(spark, folder):
    table = KeyedTable(spark, f"{folder}/100% ñ+a%20b", ["key"], file_rows=100)
    table.upsert(make_key_value_df(spark, *((key, "a") for key in range(2000))))
    table.upsert(make_key_value_df(spark, (7, "b"), (8, "b")))
    new_keys = [(key, "") for key in range(5000, 7000)]
    matched_df = table.rows_for(make_key_value_df(spark, (7, ""), *new_keys))
    assert_rows_equal(matched_df, [(7, "b")])
    assert len(matched_df.inputFiles()) == 2 and len(table.read().inputFiles()) > 20
    empty_df = table.rows_for(make_key_value_df(spark, *new_keys))
    assert (empty_df.inputFiles(), empty_df.count(), empty_df.dtypes) == (
        [],
        0,
        matched_df.dtypes,
    )


def test_large_lookup_on_empty_table_returns_no_rows(spark, folder):
    table = KeyedTable(spark, folder, ["key"])
    table.upsert(make_key_value_df(spark))
    assert (
        table.rows_for(
            make_key_value_df(spark, *((key, "") for key in range(2000)))
        ).count()
        == 0
    )


def test_small_upserts_are_compacted_without_rewriting_base_version(spark, folder):
    table = KeyedTable(spark, folder, ["key"], compact_after=4)
    table.upsert(
        spark.range(20_000).selectExpr("int(id) AS key", "md5(string(id)) AS value")
    )
    for i in range(100):
        table.upsert(make_key_value_df(spark, (i % 3, str(i))))
    versions = {Path(file).parent.parent.name for file in table.read().inputFiles()}
    assert len(versions) <= 4 and min(versions) == "v000000001"
    assert_rows_equal(table.read().where("key < 3"), [(0, "99"), (1, "97"), (2, "98")])


def test_reading_missing_keyed_table_raises(spark, folder):
    with pytest.raises(FileNotFoundError, match="No table"):
        KeyedTable(spark, folder, ["key"]).read()
