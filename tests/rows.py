"""Input row factories. Each provides defaults so that tests only specify the fields they care about."""

import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from homestand.frames import create_small_dataframe
from homestand.sources.tables import SCHEMAS

day = date.fromisoformat
parse_timestamp = datetime.fromisoformat


def table(spark: SparkSession, name: str, records: Iterable[Mapping]) -> DataFrame:
    return create_small_dataframe(spark, records, SCHEMAS[name])


def make_game_log(
    game_id, date_str="2019-04-01", home="AAA", away="BBB", score=(1, 0), **overrides
) -> dict:
    effective_date = date_str or "2019-12-01"
    return {
        "game_id": game_id,
        "league": "L1",
        "season": day(effective_date).year,
        "date": date_str and day(date_str),
        "home_team": home,
        "away_team": away,
        "home_score": score[0],
        "away_score": score[1],
        "landed_at": parse_timestamp(effective_date) + timedelta(hours=30),
    } | overrides


def game(game_id, date_str="2019-04-01", home="AAA", away="BBB", **overrides) -> dict:
    return {
        "game_id": game_id,
        "league": "L1",
        "date": date_str and int(date_str.replace("-", "")),
        "game_date": date_str and day(date_str),
        "hometeam": home,
        "home_team": home,
        "away_team": away,
        "wteam": home,
        "site": "PA",
        "daynight": "day",
        "sky": "sunny",
        "temp": "70",
        "windspeed": "5",
        "attendance": "1000",
    } | overrides


def make_pitch(
    game_pk,
    number,
    date_str="2019-04-01",
    speed=None,
    landed="2019-04-02 06:00",
    **overrides,
) -> dict:
    return {
        "game_pk": game_pk,
        "at_bat_number": 1,
        "pitch_number": number,
        "league": "L1",
        "game_date": date_str,
        "home_team": "AAA",
        "away_team": "BBB",
        "batting_team": "AAA",
        "launch_speed": speed,
        "landed_at": parse_timestamp(landed),
    } | overrides


def make_landed_file(name, *lines, landed="2019-05-01", ending="\n") -> dict:
    return {
        "file_name": name,
        "landed_at": parse_timestamp(landed),
        "content": ending.join(lines),
    }


def make_schedule_entry(
    game_id, start="2019-08-16T18:00:00Z", home="AAA", away="BBB"
) -> dict:
    teams = {
        "home": {"team": {"abbreviation": home}},
        "away": {"team": {"abbreviation": away}},
    }
    return {"gamePk": game_id, "gameDate": start, "teams": teams}


def make_schedule_payload(*entries) -> str:
    return json.dumps({"dates": [{"games": list(entries)}]})


def make_schedule_fetch(
    fetch_id, payload, fetched_at_str="2019-08-15 14:00", league="L1"
) -> dict:
    fetched_at = parse_timestamp(fetched_at_str)
    target_date = fetched_at.date() + timedelta(days=1)
    return {
        "fetch_id": fetch_id,
        "league": league,
        "target_date": target_date,
        "fetched_at": fetched_at,
        "payload": payload,
    }


def make_html_table(*rows) -> str:
    html_rows = (
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>" for row in rows
    )
    return f"<table>{''.join(html_rows)}</table>"


def make_park_page(
    page_id, html, year=2019, attempt=1, status=200, league="L1"
) -> dict:
    return {
        "page_id": page_id,
        "league": league,
        "year": year,
        "attempt": attempt,
        "status": status,
        "fetched_at": parse_timestamp("2019-11-01"),
        "html": html,
    }


def make_backfill_request(request_id, start, end, league="L1") -> dict:
    date_range = {"start_date": start and day(start), "end_date": end and day(end)}
    return {
        "request_id": request_id,
        "league": league,
        "requested_at": parse_timestamp("2019-11-01"),
    } | date_range
