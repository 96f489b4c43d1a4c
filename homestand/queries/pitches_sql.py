"""DuckDB SQL equivalents of the queries in :mod:`homestand.queries.pitches`."""

from homestand.queries.shared_sql import (
    CSV_LINES,
    CURRENT_PITCHES,
    DECIMAL_PATTERN,
    FILE_PITCHES,
    PITCH_DAYS,
    csv_field,
    day,
    mean,
    not_nan,
)

_COLUMN_TYPES = f"""{CSV_LINES},
names AS (SELECT DISTINCT file_name, unnest(header) AS column_name FROM csv_headers),
cells AS (
    SELECT file_name, column_name, fields[list_position(header, column_name)] AS value
    FROM csv_records JOIN names USING (file_name)
    WHERE well_formed AND value NOT IN ('', 'NA', 'NaN')
),
types AS (
    SELECT column_name, count(*) AS filled,
           CASE WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL)
                THEN 'bigint'
                WHEN bool_and(regexp_full_match(value, '{DECIMAL_PATTERN}')) THEN 'double'
                WHEN bool_and({day("value")} IS NOT NULL) THEN 'date' END AS inferred_type
    FROM cells GROUP BY column_name
)"""

CSV_TYPE_INFERENCE = f"""
WITH {_COLUMN_TYPES}
SELECT column_name, files, coalesce(filled, 0) AS filled, coalesce(inferred_type, 'string') AS inferred_type
FROM (SELECT column_name, count(*) AS files FROM names GROUP BY column_name) LEFT JOIN types USING (column_name)
"""

PITCH_SCHEMA_EVOLUTION = f"""
WITH {_COLUMN_TYPES}
SELECT file_name, column_name, coalesce(inferred_type, 'string') AS column_type, stored_rows, count(value) AS filled,
       avg(TRY_CAST(value AS DOUBLE)) FILTER (inferred_type IN ('bigint', 'double')) AS mean_value
FROM (SELECT file_name, count(*) AS stored_rows FROM csv_records WHERE well_formed GROUP BY file_name)
CROSS JOIN (SELECT DISTINCT column_name FROM names)
LEFT JOIN types USING (column_name) LEFT JOIN cells USING (file_name, column_name)
GROUP BY ALL
"""

PITCH_QUARANTINE = f"""
WITH {CSV_LINES}
SELECT file_name, line_no::INT AS line_no, if(well_formed, 'undated', 'malformed') AS reason, line
FROM csv_records WHERE NOT well_formed OR {day(csv_field("game_date"))} IS NULL
"""

PITCH_FILE_AUDIT = f"""
WITH {CSV_LINES},
counts AS (
    SELECT file_name, count(*) AS records, count(*) FILTER (NOT well_formed) AS malformed,
           count(*) FILTER (well_formed AND {day(csv_field("game_date"))} IS NULL) AS undated
    FROM csv_records GROUP BY file_name
)
SELECT file_name, coalesce(records, 0) AS records, coalesce(malformed, 0) AS malformed,
       coalesce(undated, 0) AS undated,
       coalesce(array_to_string(list_filter(
           ['game_date', 'home_team', 'away_team', 'batting_team', 'launch_speed', 'launch_angle',
            'estimated_woba_using_speedangle'],
           lambda name: header IS NULL OR NOT list_contains(header, name)
       ), ','), '') AS missing_columns
FROM pitch_files LEFT JOIN csv_headers USING (file_name) LEFT JOIN counts USING (file_name)
"""

PITCH_BACKFILL = f"""
WITH {FILE_PITCHES},
dated AS (SELECT * EXCLUDE (file_name, landed_at, line_no) REPLACE ({day("game_date")} AS game_date) FROM file_pitches)
SELECT *, year(game_date)::INT AS year FROM dated WHERE game_date BETWEEN '2015-04-05' AND '2019-08-15'
"""

DAILY_PITCH_INGEST = f"""
WITH {PITCH_DAYS}
SELECT league, day AS game_date, count(*) AS pitch_rows, {mean("launch_speed")} AS avg_launch_speed,
       coalesce(sum(length(des)), 0)::BIGINT AS des_chars
FROM pitch_days WHERE day <= '2019-08-14' GROUP BY league, day
"""

PITCH_UPSERT = f"""
WITH {CURRENT_PITCHES}
SELECT game_pk, at_bat_number, pitch_number, league, game_date, batting_team, {not_nan("launch_speed")},
       {not_nan("launch_angle")}, {not_nan("estimated_woba_using_speedangle")}, landed_at
FROM current_pitches
"""

BACKFILL_MERGE = f"""
WITH {FILE_PITCHES},
versions AS (SELECT *, 'feed' AS source FROM pitches UNION ALL BY NAME SELECT *, 'file' AS source FROM file_pitches)
SELECT game_pk, at_bat_number, pitch_number, source, landed_at, game_date, {not_nan("launch_speed")},
       {not_nan("estimated_woba_using_speedangle")}
FROM versions
WHERE game_pk IS NOT NULL AND at_bat_number IS NOT NULL AND pitch_number IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY game_pk, at_bat_number, pitch_number ORDER BY landed_at DESC, source DESC, file_name DESC, line_no DESC
) = 1
"""
