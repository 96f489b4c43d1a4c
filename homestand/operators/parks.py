"""Look up park factors for games and match scraped factors to the park reference table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, year

from homestand.functions.text import match_key
from homestand.operators.joins import get_latest_rows, lookup_join

PARK_YEAR_KEY = ("year", "park_id")


def with_park_factor(
    games: DataFrame, park_factors: DataFrame, day: str = "game_date"
) -> DataFrame:
    """Add ``park_factor``, the overall factor for the game's ``site`` and year, with no fallback to earlier years."""
    factors = park_factors.select(
        *PARK_YEAR_KEY, col("basic_pf").alias("park_factor")
    ).distinct()
    return lookup_join(games, factors, {"year": year(day), "park_id": "site"})


def match_park_names(scraped_factors: DataFrame, parks: DataFrame) -> DataFrame:
    """Count the ``matching_parks`` for each scraped ``park`` name in its league, and set ``park_id`` for unique matches."""
    lookup = parks.groupBy("league", match_key("park_name").alias("name")).agg(
        count("*").alias("matching_parks"),
        when(count("*") == 1, F.min("park_id")).alias("park_id"),
    )
    return lookup_join(
        scraped_factors, lookup, {"league": "league", "name": match_key("park")}
    ).fillna(0, "matching_parks")


def find_unresolved_park_names(matched_factors: DataFrame) -> DataFrame:
    """Return unmatched or ambiguous scraped park names, with the number of table rows affected by each."""
    unresolved = matched_factors.where(
        col("park").isNotNull() & col("park_id").isNull()
    )
    return unresolved.groupBy("league", "park", "matching_parks").agg(
        count("*").alias("table_rows")
    )


def get_latest_scraped_factors(matched_factors: DataFrame) -> DataFrame:
    """Return one ``basic_pf`` per park and year, choosing the highest ``page_id`` and then the highest ``row_no``."""
    valid_factors = matched_factors.where(
        col("park_id").isNotNull() & col("park_factor").isNotNull()
    )
    latest_factors = get_latest_rows(
        valid_factors, PARK_YEAR_KEY, ["page_id", "row_no"]
    )
    return latest_factors.select(
        col("year").cast("bigint"), "park_id", col("park_factor").alias("basic_pf")
    )
