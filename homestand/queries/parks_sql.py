"""DuckDB SQL equivalents of :mod:`homestand.queries.parks`."""

from homestand.queries.shared_sql import not_nan, number, stripped
from homestand.sources.tables import PARK_FACTOR_NAMES

# DuckDB can't decode HTML entities, so only these common ones are supported, mapped to their code points.
_ENTITIES = {
    "&nbsp;": 160,
    "&eacute;": 233,
    "&mdash;": 8212,
    "&#x27;": 39,
    "&lt;": 60,
    "&gt;": 62,
    "&amp;": 38,
}


def _decode_html_entities(expr: str) -> str:
    for entity, code_point in _ENTITIES.items():
        expr = f"replace({expr}, '{entity}', chr({code_point}))"
    return expr


_CELL_TEXT = stripped(_decode_html_entities("regexp_replace(cell, '<[^>]*>', '', 'g')"))

_TABLE_ROWS = rf"""
first_tables AS (
    SELECT * EXCLUDE (html), list_transform(
        regexp_extract_all(regexp_extract(html, '(?is)<table\b.*?</table>'), '(?is)<tr\b.*?</tr>'),
        lambda line: list_transform(
            regexp_extract_all(line, '(?is)<t[dh]\b[^>]*>(.*?)</t[dh]>', 1), lambda cell: {_CELL_TEXT}
        )
    ) AS lines
    FROM park_pages WHERE status = 200
),
table_rows AS (
    SELECT page_id, league, year, list_transform(lines[1], lambda name: replace(lower(name), ' ', '_')) AS headers,
           generate_subscripts(lines[2:], 1)::INT AS row_no, unnest(lines[2:]) AS cells
    FROM first_tables
),
scraped AS (
    SELECT page_id, row_no, league, year, nullif(cells[list_position(headers, 'park')], '') AS park,
           coalesce(list_position(headers, 'pf'), list_position(headers, 'park_factor')) AS factor_column,
           {number("cells[factor_column]")} AS park_factor
    FROM table_rows WHERE list_contains(headers, 'park') AND factor_column IS NOT NULL
)"""

HTML_TABLE_CELLS = f"""
WITH {_TABLE_ROWS}
SELECT page_id, row_no, column_no, headers[column_no] AS header, nullif(cells[column_no], '') AS cell_text
FROM (SELECT *, generate_subscripts(cells, 1)::INT AS column_no FROM table_rows)
"""

PARK_FACTOR_INGEST = f"""
WITH {_TABLE_ROWS}
SELECT league, year, park, park_factor FROM scraped
WHERE page_id IN (
    SELECT first(page_id ORDER BY attempt, page_id) FROM park_pages
    WHERE status = 200 AND attempt <= 3 AND year BETWEEN 2015 AND 2019 GROUP BY league, year
)
"""

PARK_FACTORS_TYPED_LOAD = f"SELECT year, park_id, {', '.join(map(not_nan, PARK_FACTOR_NAMES))} FROM park_factors"

PARK_FACTOR_UPSERT = f"""
WITH {_TABLE_ROWS},
register AS (
    SELECT league, upper({stripped("park_name")}) AS name, min(park_id) AS park_id
    FROM parks GROUP BY league, name HAVING count(*) = 1
),
winners AS (
    SELECT year::BIGINT AS year, park_id, last(park_factor ORDER BY page_id, row_no) AS scraped_pf
    FROM scraped s JOIN register r ON r.league = s.league AND r.name = upper(s.park)
    WHERE park_factor IS NOT NULL GROUP BY year, park_id
)
SELECT year, park_id, coalesce(scraped_pf, basic_pf) AS basic_pf, pf_hr,
       CASE WHEN scraped_pf IS NULL THEN 'kept' WHEN was_stored THEN 'updated' ELSE 'inserted' END AS action
FROM winners FULL JOIN (SELECT DISTINCT *, true AS was_stored FROM park_factors) USING (year, park_id)
"""

UNRESOLVED_PARKS = f"""
WITH {_TABLE_ROWS},
names AS (SELECT league, park, count(*) AS table_rows FROM scraped WHERE park IS NOT NULL GROUP BY league, park)
SELECT n.league, park, count(park_id) AS matching_parks, table_rows
FROM names n LEFT JOIN parks p ON p.league = n.league AND upper({stripped("park_name")}) = upper(park)
GROUP BY n.league, park, table_rows HAVING matching_parks <> 1
"""
