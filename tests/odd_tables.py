"""Edge-case rows for every input table. All text, including the malformed content, is synthetic test data."""

import json
from math import inf, nan

from pyspark.sql import SparkSession

from tests.rows import (
    day,
    make_schedule_entry,
    make_schedule_fetch,
    game,
    make_html_table,
    make_landed_file,
    make_schedule_payload,
    make_game_log,
    parse_timestamp,
    make_park_page,
    make_pitch,
    make_backfill_request,
    table,
)

GAME_LOGS = [
    make_game_log(1, "2019-04-01", " aaa\t", "bbb\N{NO-BREAK SPACE}", (5, 3)),
    make_game_log(1, "2019-04-01", " aaa\t", "bbb\N{NO-BREAK SPACE}", (5, 3)),
    make_game_log(3, "2019-04-02", score=(7, 2)),
    make_game_log(
        2, "2019-04-02", score=(1, 2), landed_at=parse_timestamp("2019-09-01")
    ),
    make_game_log(4, "2019-04-05", "BBB", "TOUR", (4, 4)),
    make_game_log(5, "2019-04-06", "AAA", "TOUR", (None, 1)),
    make_game_log(6, "2018-12-31", score=(3, 2)),
    make_game_log(7, None, score=(2, 0)),
    make_game_log(8, "2019-04-07", None, "BBB"),
    make_game_log(9, "2019-04-07", "\N{IDEOGRAPHIC SPACE}", "BBB"),
    make_game_log(10, "2019-04-08", "AAA", "aaa"),
    make_game_log(11, "2019-04-05", "CCC", "TOUR", (0, 9), league="L2"),
    make_game_log(12, "2019-04-09", "C C", "TOUR", (0, 2), league="L2"),
    make_game_log(13, "2019-08-14", score=(2, 1)),
    make_game_log(14, "2019-08-16", landed_at=parse_timestamp("2019-08-18 18:00")),
    make_game_log(15, "2019-01-01", season=2018),
    make_game_log(
        16, "2019-08-16", "BBB", "AAA", landed_at=parse_timestamp("2019-08-18 18:00:01")
    ),
]

GAME_INFO = [
    game(1, temp=" 72.5 ", windspeed="-1", attendance="1,250"),
    game(2, "2019-04-02", temp="72F", sky=""),
    game(3, "2019-04-02", wteam="bbb ", temp="NaN", sky="hazy"),
    game(4, "2019-04-05", "BBB", "TOUR", wteam=None, site="PB"),
    game(5, "2019-04-06", date=20190231, site=None),
    game(6, "2018-12-31", hometeam="aaa", sky="\N{FULLWIDTH TILDE}", temp="1e2"),
    game(7, None, date=20190401),
    game(8, "2019-04-07", None, date=190407),
    game(13, "2019-08-14"),
    game(14, "2019-08-16", wteam=None),
    game(20, "2019-04-01", date=20190814, away_team=None),
    game(
        21,
        "2016-02-29",
        sky="\N{BASEBALL}",
        wteam="BBB",
        daynight=None,
        attendance=".5",
    ),
    game(22, "2016-05-01", sky="", date=None, site="PN", temp="Infinity"),
    game(23, "2016-05-01", sky="Sunny", date=0, league="L2", temp=None),
    game(-24, "2019-04-01", game_date=day("2019-04-02"), date=20190814),
]

PITCHES = [
    make_pitch(
        1,
        1,
        speed=100.0,
        launch_angle=20.0,
        estimated_woba_using_speedangle=0.75,
        batter=1,
    ),
    make_pitch(
        1,
        1,
        speed=100.0,
        launch_angle=20.0,
        estimated_woba_using_speedangle=0.75,
        batter=1,
    ),
    make_pitch(1, 2, speed=90.0, batting_team="BBB", launch_angle=nan),
    make_pitch(1, 2, speed=None, batting_team="BBB", landed="2019-08-20"),
    make_pitch(1, 3, speed=nan),
    make_pitch(1, 4, speed=inf, landed="2019-04-03 00:00"),
    make_pitch(2, 1, "2019-04-02", 80.0, "2019-04-03 23:59:59"),
    make_pitch(3, 1, "2019-4-2", 70.0),
    make_pitch(3, 1, "2019-04-02", 71.0, "2019-06-01", league="L2"),
    make_pitch(3, 2, "2019-04-02 ", 70.0),
    make_pitch(3, 3, "2019-02-30", 70.0),
    make_pitch(3, 4, None, 70.0),
    make_pitch(3, 5, "2019-04-02\n", 70.0),
    make_pitch(
        4,
        1,
        "2019-04-05",
        60.0,
        "2019-04-06",
        home_team="bbb",
        away_team="TOUR",
        batting_team="TOUR",
    ),
    make_pitch(6, 1, "2018-12-31", 50.0, "2018-12-31 23:00"),
    make_pitch(7, 1, "2019-04-03", 55.0),
    make_pitch(
        8, 1, "2019-04-07", 65.0, "2019-04-08", home_team=None, batting_team=None
    ),
    make_pitch(
        13,
        1,
        "2019-08-14",
        95.0,
        "2019-08-15",
        des=' He said "go", \\ ¡olé! \N{BASEBALL} ',
    ),
    make_pitch(
        13, 2, "2019-08-14", nan, "2019-09-15", des="two\nlines\r\nand\ra third\\"
    ),
    make_pitch(13, 3, "2019-08-14", -inf, "2019-08-15", des="", league=""),
    make_pitch(99, 1, "2019-05-05", 85.0, "2019-05-06"),
]

_HEADER = "game_pk,at_bat_number,pitch_number,league,game_date,launch_speed,des"

PITCH_FILES = [
    make_landed_file(
        "a.csv",
        _HEADER,
        '1,1,1,L1,2019-04-01,101.5,"Off the ""wall"", to left"',
        "",
        "1,1,1,L1,2019-04-01,102.5, padded ",
        "50,1,1,L1,2019-04-31,NA,",
        "50,1,2,L1",
        "50,1,3,L1,2019-04-01,1,x,extra",
        ",1,4,L1,2015-04-05,NaN,NA",
        f'50,1,5,L1,2015-04-04,1e2,"{"long, " * 5000}"',
        landed="2019-04-02 06:00",
    ),
    make_landed_file(
        "b.csv",
        "spin_rate,pitch_number,at_bat_number,game_pk,game_date,game_date,Des,serial,opened",
        "2400,1,1,1,2019-04-01,ignored,x,9223372036854775808,2019-01-01",
        "+5,2,1,1,2019-08-16,ignored,y,1,NA",
        "",
        landed="2019-04-02 06:00",
        ending="\r\n",
    ),
    make_landed_file("header-only.csv", f"{_HEADER},unused", landed="2019-06-01"),
    make_landed_file("empty.csv", landed="2019-07-01"),
    make_landed_file("null.csv", landed="2019-08-01") | {"content": None},
]

SCHEDULE_FETCHES = [
    make_schedule_fetch(
        1,
        make_schedule_payload(
            make_schedule_entry(14, "2019-08-15T18:00:00Z"),
            make_schedule_entry(13, "2019-08-14T23:00:00Z"),
        ),
        "2019-08-13 14:00",
    ),
    make_schedule_fetch(
        3,
        make_schedule_payload(
            make_schedule_entry(14),
            make_schedule_entry(14, "2019-08-17T01:00:00Z"),
            make_schedule_entry(16),
            make_schedule_entry(77),
        ),
    ),
    make_schedule_fetch(
        2, make_schedule_payload(make_schedule_entry(14, "2019-08-15T18:00:00Z"))
    ),
    make_schedule_fetch(4, "{}", "2019-08-15 15:00"),
    make_schedule_fetch(
        5,
        make_schedule_payload(make_schedule_entry(14), make_schedule_entry(15, "TBD")),
        "2019-08-15 16:00",
    ),
    make_schedule_fetch(
        6, make_schedule_payload(make_schedule_entry(14))[:-1], "2019-08-15 17:00"
    ),
    make_schedule_fetch(
        7,
        make_schedule_payload(make_schedule_entry(14)) + " trailing",
        "2019-08-15 17:00",
    ),
    make_schedule_fetch(
        8, f"[{make_schedule_payload(make_schedule_entry(14))}]", "2019-08-15 17:00"
    ),
    make_schedule_fetch(9, None),
    make_schedule_fetch(
        10, make_schedule_payload(make_schedule_entry("14")), "2019-08-15 18:00"
    ),
    make_schedule_fetch(
        11,
        make_schedule_payload(make_schedule_entry(14, home=None)),
        "2019-08-15 18:00",
    ),
    make_schedule_fetch(
        12, make_schedule_payload(make_schedule_entry(14), None), "2019-08-15 18:00"
    ),
    make_schedule_fetch(
        13,
        make_schedule_payload(make_schedule_entry(14, "2019-02-30T18:00:00Z")),
        "2019-08-15 18:00",
    ),
    make_schedule_fetch(
        14, make_schedule_payload(make_schedule_entry(14.5)), "2019-08-15 18:00"
    ),
    make_schedule_fetch(
        15,
        make_schedule_payload(make_schedule_entry(14)).replace('"', "'"),
        "2019-08-15 18:00",
    ),
    make_schedule_fetch(16, ""),
    make_schedule_fetch(
        17,
        json.dumps(
            {
                "dates": [
                    {"games": [make_schedule_entry(1, "2019-03-10T02:30:00Z")]},
                    {},
                    {"games": [make_schedule_entry(2)]},
                ]
            },
            indent=2,
        ),
        "2019-03-09 14:00",
        league="L2",
    ),
    make_schedule_fetch(
        18,
        make_schedule_payload(make_schedule_entry(14, "2019-08-15T18:00:00Z")),
        "2019-08-20 14:00",
    ),
]

PARK_PAGES = [
    make_park_page(1, make_html_table(["Error"], ["503"]), status=503),
    make_park_page(
        2,
        make_html_table(
            [" PARK ", "Park Factor", "PF", "Home  Runs"],
            ["<b>Caf&eacute;</b> &amp; Sons&nbsp;", "1", "104.5", "9"],
            ["Twin Field", "2", "99"],
            ["Old Yard", "3", "&mdash;"],
            ["Old Yard", "3", "97", "9", "extra"],
            ["Old Yard", "3", "96"],
            ["", "4", "95"],
            ["Nowhere"],
        )
        + make_html_table(["Park", "PF"], ["Second table", "1"]),
        attempt=2,
    ),
    make_park_page(
        3,
        make_html_table(["Park Factor", "Park"], ["1e2", "café & sons"]).upper(),
        attempt=3,
    ),
    make_park_page(
        4, make_html_table(["Park", "PF"], ["Old Yard", "90"]), year=2018, attempt=4
    ),
    make_park_page(5, "<p>No table</p>", year=2017),
    make_park_page(6, None, year=2016),
    make_park_page(7, make_html_table(["Venue", "PF"], ["Old Yard", "90"]), year=2015),
    make_park_page(
        8, make_html_table(["Park", "Runs"], ["Old Yard", "90"]), league="L2"
    ),
    make_park_page(
        9, make_html_table(["Park", "PF", "PF"], ["Old Yard", "91", "92"]), year=2014
    ),
]

PARKS = [
    {"park_id": "PA", "league": "L1", "park_name": " CAFÉ & SONS"},
    {"park_id": "PB", "league": "L1", "park_name": "Old Yard"},
    {"park_id": "PC", "league": "L1", "park_name": "Twin Field"},
    {"park_id": "PD", "league": "L1", "park_name": "twin field"},
    {"park_id": "PE", "league": "L2", "park_name": "Nowhere"},
    {"park_id": "PF", "league": "L1", "park_name": None},
]

PARK_FACTORS = [
    {"year": 2019, "park_id": "PA", "basic_pf": 104.0, "pf_hr": 110.1},
    {"year": 2019, "park_id": "PA", "basic_pf": 104.0, "pf_hr": 110.1},
    {"year": 2018, "park_id": "PA", "basic_pf": None, "pf_hr": 1e-300},
    {"year": 2016, "park_id": "PN", "basic_pf": nan, "pf_so": inf},
    {"year": 2016, "park_id": ' p"ñ, ', "basic_pf": 0.1 + 0.2},
    {"year": 2016, "park_id": "", "basic_pf": 100.0},
]

BUCKET_OBJECTS = [
    {
        "bucket": bucket,
        "name": name,
        "size_bytes": len(name),
        "updated_at": parse_timestamp("2019-11-01"),
    }
    for bucket, name in [
        ("one", "raw/2015/gameinfo.csv"),
        ("one", "raw//2015/gameinfo.csv"),
        ("two", "raw/2015/gameinfo.csv"),
        ("one", "raw/misc/x/b.CSV"),
        ("one", "raw/misc_x/b.CSV"),
        ("one", "raw/12345/a.csv"),
        ("one", "raw/2015.csv"),
        ("one", "raw/\N{ARABIC-INDIC DIGIT TWO}015/a.csv"),
        ("one", "raw/notes.csv.gz"),
        ("one", "RAW/2015/a.csv"),
        ("one", "data/retrosheet/retrosheet_2015.csv"),
        ("one", "data/retrosheet/retrosheet_2015.v2.csv"),
        ("one", "data/retrosheet/old_retrosheet_2015.csv"),
        ("one", "data/retrosheet/sub/retrosheet_2015.csv"),
        ("one", "data/retrosheet/retrosheet_2016.CSV"),
        ("one", "data/retrosheet/retrosheet_all.csv"),
        ("two", "data/retrosheet/retrosheet_2015.csv"),
        ("one", "data/statcast_2015.csv"),
        ("one", "data/statcast_all.csv"),
    ]
]

BACKFILL_REQUESTS = [
    make_backfill_request(1, "2016-01-31", "2016-03-05"),
    make_backfill_request(2, "2016-01-31", "2016-03-05"),
    make_backfill_request(3, "2016-02-01", "2016-02-02"),
    make_backfill_request(4, "2016-03-06", "2016-03-06"),
    make_backfill_request(5, "2016-03-08", "2016-03-08"),
    make_backfill_request(6, "2019-04-05", "2019-04-01"),
    make_backfill_request(7, None, "2019-04-01"),
    make_backfill_request(8, "2018-12-31", "2019-04-02"),
    make_backfill_request(9, "2019-04-04", "2019-04-04"),
    make_backfill_request(10, "2019-04-01", "2019-12-31", league="L3"),
    make_backfill_request(11, "2019-04-04", "2019-06-30"),
]

TABLES = {
    "game_logs": GAME_LOGS,
    "game_info": GAME_INFO,
    "pitches": PITCHES,
    "pitch_files": PITCH_FILES,
    "schedule_fetches": SCHEDULE_FETCHES,
    "park_pages": PARK_PAGES,
    "parks": PARKS,
    "park_factors": PARK_FACTORS,
    "bucket_objects": BUCKET_OBJECTS,
    "backfill_requests": BACKFILL_REQUESTS,
}


def write_all_tables(spark: SparkSession, output_dir: str) -> None:
    for name, records in TABLES.items():
        table(spark, name, records).coalesce(2).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
