"""Tests for the model jobs: holdout accuracy and invariance to factors that must not affect results.

Most tests fit only a few trees, which is enough for these tables. One fits the full default model.
"""

import json
import math
import threading
from dataclasses import replace
from pathlib import Path
from statistics import fmean

import pytest
from homestand.models.classifier import TreeSettings, _task_count
from homestand.models.inputs import ModelInputs
from tests.rows import game, table

SMALL_TREE_SETTINGS = TreeSettings(max_depth=3, n_estimators=4)
TEMPERATURE_INPUTS = ModelInputs(numeric=("temp",))


def assert_beats_baseline_without_leakage(predictions) -> None:
    """Assert that accuracy clearly beats the majority-class baseline but is not high enough to imply target leakage."""
    rows = predictions.select("label", "win_prob").collect()
    assert all(0 <= row.win_prob <= 1 for row in rows)
    positive_rate = fmean(row.label for row in rows)
    assert (
        max(positive_rate, 1 - positive_rate) + 0.05
        <= fmean((row.win_prob > 0.5) == row.label for row in rows)
        < 0.95
    )


def make_temperature_labeled_games(
    game_date: str, first_id: int, invert_labels: bool = False
) -> list[dict]:
    return [
        game(
            first_id + degrees,
            game_date,
            temp=str(degrees),
            wteam="AAA" if (degrees >= 30) != invert_labels else "BBB",
        )
        for degrees in range(60)
    ]


def test_training_task_count_grows_slowly_until_tasks_reach_capacity():
    row_counts = [
        0,
        4_000,
        40_000,
        400_000,
        3_000_000,
        12_000_000,
        12_000_001,
        1_200_000_000,
    ]
    assert [_task_count(row_count) for row_count in row_counts] == [
        1,
        1,
        2,
        4,
        12,
        12,
        24,
        1200,
    ]
