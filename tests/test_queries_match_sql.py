"""Tests that every query with an exact result matches its DuckDB reference SQL in column names, types and rows."""

import importlib
import pkgutil

import pytest

from homestand import queries
from tests.comparison import assert_matches_sql


def collect_query_sql_pairs() -> dict[str, tuple]:
    """Pair query functions with the same-named constants in their sibling ``*_sql`` modules."""
    module_names = {module.name for module in pkgutil.iter_modules(queries.__path__)}
    pairs = {}
    for module_name in sorted(
        name for name in module_names if f"{name}_sql" in module_names
    ):
        query_module, sql_module = (
            importlib.import_module(f"{queries.__name__}.{name}")
            for name in (module_name, f"{module_name}_sql")
        )
        for name, query in vars(query_module).items():
            if getattr(query, "__module__", None) == query_module.__name__ and hasattr(
                sql_module, name.upper()
            ):
                pairs[name] = query, getattr(sql_module, name.upper())
    return pairs


QUERY_SQL_PAIRS = collect_query_sql_pairs()


@pytest.mark.parametrize("name", QUERY_SQL_PAIRS)
def test_query_matches_sql_on_generated_tables(spark, medium_dir, name):
    query, reference_sql = QUERY_SQL_PAIRS[name]
    assert_matches_sql(query(spark, medium_dir), medium_dir, reference_sql)


@pytest.mark.parametrize("name", QUERY_SQL_PAIRS)
def test_query_matches_sql_on_edge_cases(spark, odd_dir, name):
    query, reference_sql = QUERY_SQL_PAIRS[name]
    assert_matches_sql(query(spark, odd_dir), odd_dir, reference_sql)


@pytest.mark.parametrize(
    "name",
    [
        "category_codes",
        "elo_parameter_search",
        "elo_resume",
        "elo_standings",
        "games_in_date_order",
        "schedule_changes",
        "season_features",
        "stratified_folds",
        "team_streak_rest",
    ],
)
def test_query_matches_sql_with_groups_split_across_tasks(
    spark, odd_dir, limit_groups, name
):
    limit_groups(2 if name in ("elo_standings", "schedule_changes") else 3)
    query, reference_sql = QUERY_SQL_PAIRS[name]
    assert_matches_sql(query(spark, odd_dir), odd_dir, reference_sql)
