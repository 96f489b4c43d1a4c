"""Tests that ordered operators return the same results whether or not groups are split across tasks."""

import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from homestand.frames import create_small_dataframe
from homestand.operators.ordering import OrderedGroups, with_group_positions
from tests.comparison import assert_rows_equal


@pytest.fixture(scope="module")
def records() -> list[dict]:
    """Return randomly ordered records with a hot key (about half the rows), a null key and one null step."""
    rng = random.Random(1)
    steps = [None, *rng.sample(range(1000), 119)]
    keys = ["hot"] * 6 + ["a", "b", "c", "z", None, None]
    return [
        {
            "key": rng.choice(keys),
            "step": step,
            "value": rng.choice([None, None, *range(50)]),
        }
        for step in steps
    ]


@pytest.fixture
def rows(spark, records):
    return create_small_dataframe(spark, records, "key string, step int, value int")


def sort_and_group_by_key(records: list[dict]) -> list[list[dict]]:
    sorted_records = sorted(
        records,
        key=lambda r: (r["key"] is None, r["key"], r["step"] is None, r["step"]),
    )
    return [list(group) for _, group in groupby(sorted_records, key=lambda r: r["key"])]


def test_positions_are_consecutive_across_partitions_and_groups(
    rows, records, limit_groups, configure
):
    limit_groups(10)
    configure("spark.sql.shuffle.partitions", 9)
    group_positions = [
        (r, row_number, len(group))
        for group in sort_and_group_by_key(records)
        for row_number, r in enumerate(group, 1)
    ]
    expected = [
        (r["step"], position, row_number, size)
        for position, (r, row_number, size) in enumerate(group_positions, 1)
    ]
    numbered_df = with_group_positions(rows, ["key"], ["step"])
    assert_rows_equal(
        numbered_df.select("step", "position", "group_position", "group_size"), expected
    )


def test_positions_handle_empty_input(rows):
    assert with_group_positions(rows.limit(0), ["key"], ["step"]).count() == 0


@pytest.mark.parametrize("limit", [2, 25, 1000])
def test_window_operations_span_slice_boundaries(rows, records, limit_groups, limit):
    limit_groups(limit)
    groups = (
        OrderedGroups.of(
            rows.union(rows.where("step % 7 = 0")), ["key"], ["step"], distinct=True
        )
        .with_number("number")
        .with_earlier_max("record", col("value"))
        .with_previous("before", ["value"], 3)
        .with_following("after", ["value"], 2)
    )
    expected = []
    for group in sort_and_group_by_key(records):
        values = [r["value"] for r in group]
        for index, r in enumerate(group):
            preceding_max = max(
                (value for value in values[:index] if value is not None), default=None
            )
            expected.append(
                (
                    r["step"],
                    index + 1,
                    preceding_max,
                    values[:index][::-1][:3],
                    values[index + 1 :][:2],
                )
            )
    assert groups.to_frame().columns == [
        *rows.columns,
        "number",
        "record",
        "before",
        "after",
    ]
    assert_rows_equal(
        groups.to_frame().select(
            "step", "number", "record", "before.value", "after.value"
        ),
        expected,
    )


def test_window_operations_skip_slices_emptied_by_filter(rows, records, limit_groups):
    limit_groups(6)
    filtered_groups = OrderedGroups.of(rows, ["key"], ["step"]).where(
        ~col("step").between(100, 900)
    )
    result_df = (
        filtered_groups.with_number("number")
        .with_previous("before", ["step"])
        .to_frame()
    )
    filtered_records = [
        r for r in records if r["step"] is not None and not 100 <= r["step"] <= 900
    ]
    expected = [
        (r["step"], index + 1, [previous["step"] for previous in group[:index][-1:]])
        for group in sort_and_group_by_key(filtered_records)
        for index, r in enumerate(group)
    ]
    assert_rows_equal(
        result_df.select("step", "number", col("before.step").alias("before")), expected
    )
