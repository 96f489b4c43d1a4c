"""DuckDB SQL equivalents of :mod:`homestand.queries.listings`."""

BUCKET_FILE_ROUTING = """
WITH files AS (
    SELECT *, ltrim(name[5:], '/') AS relative, regexp_matches(relative, '^[0-9]{4}/') AS in_season
    FROM bucket_objects WHERE starts_with(name, 'raw/') AND ends_with(lower(name), '.csv')
),
routed AS (
    SELECT bucket, name, size_bytes, if(in_season, 'retrosheet', 'external') AS zone,
           CASE WHEN in_season THEN relative[:4]::INT END AS season,
           if(in_season, 'retrosheet/' || relative, 'external/' || replace(relative, '/', '_')) AS target_path
    FROM files
)
SELECT *, count(*) OVER (PARTITION BY bucket, target_path) > 1 AS collides FROM routed
"""

SEASON_FILE_PAIRS = r"""
WITH logs AS (
    SELECT *, split_part(split_part(name, '_', 2), '.', 1) AS season_text
    FROM bucket_objects WHERE regexp_full_match(name, 'data/retrosheet/[^/]*retrosheet_[^/]*\.csv')
)
SELECT l.bucket, l.name AS log_file,
       CASE WHEN regexp_full_match(season_text, '[0-9]{4}') THEN season_text::INT END AS season,
       p.name AS pitch_file, l.size_bytes + coalesce(p.size_bytes, 0) AS total_bytes
FROM logs l LEFT JOIN bucket_objects p ON p.bucket = l.bucket AND p.name = 'data/statcast_' || season_text || '.csv'
"""
