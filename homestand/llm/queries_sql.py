"""DuckDB reference SQL for the exact corpus queries. It brute-forces every window and pair, so keep tables small."""

_TEXTS_CTE = "texts AS (SELECT doc_id, coalesce(max(text), '') AS text FROM documents WHERE doc_id NOTNULL GROUP BY doc_id)"
_LOWERCASE_TEXT = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_NON_WHITESPACE_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

# Connected components. Requires a ``links(id, other)`` CTE with edges in both directions.
_COMPONENTS_CTE = """
reached(id, other) AS (
    SELECT id, other FROM links
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
),
components AS (SELECT id, min(other) AS smallest FROM reached GROUP BY id)"""

SUFFIX_ARRAY_DEDUP = f"""
WITH {_TEXTS_CTE},
hexed AS (SELECT doc_id, regexp_extract_all(hex(encode(text)), '.{{1,400}}') AS blocks FROM texts),
blocks AS (SELECT doc_id, unnest(blocks) AS block, generate_subscripts(blocks, 1) AS number FROM hexed),
doubled AS (SELECT *, block || lead(block, 1, '') OVER (PARTITION BY doc_id ORDER BY number) AS pair FROM blocks),
starts AS (SELECT doc_id, number, pair, unnest(range(strlen(block) // 2)) AS shift FROM doubled),
windows AS (SELECT doc_id, 200 * number + shift AS place, substr(pair, 2 * shift + 1, 400) AS ahead FROM starts),
judged AS (
    SELECT doc_id, place, ahead[:2] AS byte,
        strlen(ahead) = 400 AND count(*) OVER (PARTITION BY md5(ahead)) > 1 AS twice
    FROM windows
),
marked AS (SELECT *, bool_or(twice) OVER (PARTITION BY doc_id ORDER BY place ROWS 199 PRECEDING) AS gone FROM judged),
runs AS (SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM marked)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (gone) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), ''))) AS kept_sha256
FROM texts LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
"""

SUBSTRING_DEDUP = f"""
WITH {_TEXTS_CTE},
worded AS (SELECT doc_id, regexp_extract_all(text, {_NON_WHITESPACE_PATTERN}) AS words FROM texts),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS ahead
    FROM placed
),
judged AS (
    SELECT doc_id, place, word, len(ahead) = 20 AND rank() OVER (PARTITION BY ahead ORDER BY doc_id, place) > 1 AS again
    FROM windows
),
marked AS (SELECT *, bool_or(again) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

BENCHMARK_CONTAMINATION = f"""
WITH {_TEXTS_CTE},
items AS (SELECT item_id::VARCHAR AS item, regexp_extract_all({_LOWERCASE_TEXT}, {_ALPHANUMERIC_PATTERN}) AS words FROM benchmark),
firsts AS (SELECT *, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS first FROM items WHERE len(words) > 0),
windows AS (SELECT DISTINCT item, words[first:first + 9] AS passage FROM firsts),
worded AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_ALPHANUMERIC_PATTERN}) AS words FROM texts),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
followed AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM placed
),
probes AS (
    SELECT doc_id, place, ahead[:size] AS passage
    FROM followed JOIN (SELECT DISTINCT passage[1] AS word, len(passage) AS size FROM windows) USING (word)
),
hits AS (
    SELECT doc_id, item, unnest(range(place, place + len(passage))) AS hit FROM probes JOIN windows USING (passage)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, count(hit) > 0 AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE {_TEXTS_CTE},
worded AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_NON_WHITESPACE_PATTERN}) AS words FROM texts),
neighbours AS (SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(words[2:]) AS next FROM worded),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, next) AS pair FROM neighbours WHERE next NOTNULL OR n_words = 1
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT ours.doc_id AS id, theirs.doc_id AS other
    FROM sized ours JOIN sized theirs USING (pair)
    GROUP BY ours.doc_id, theirs.doc_id, ours.size, theirs.size
    HAVING 100 * count(*) >= 80 * (ours.size + theirs.size - count(*))
),{_COMPONENTS_CTE}
SELECT doc_id, coalesce(size, 0) AS n_shingles,
    coalesce(smallest, doc_id) AS component_id, doc_id = component_id AS kept
FROM texts LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id) LEFT JOIN components ON id = doc_id
"""

EMBEDDING_GROUPS = f"""
WITH RECURSIVE vectors AS (
    SELECT DISTINCT ON (vec_id) vec_id, label, embedding
    FROM embeddings WHERE vec_id NOTNULL ORDER BY vec_id, embedding DESC NULLS LAST
),
usable AS (
    SELECT vec_id, label, [x::DOUBLE FOR x IN embedding IF isfinite(x)] AS vector FROM vectors
    WHERE len(vector) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0
),
links AS (
    SELECT ours.vec_id AS id, theirs.vec_id AS other
    FROM usable ours JOIN usable theirs ON ours.label = theirs.label AND len(ours.vector) = len(theirs.vector)
    WHERE ours.vec_id != theirs.vec_id AND list_cosine_similarity(ours.vector, theirs.vector) >= 0.98
),{_COMPONENTS_CTE}
SELECT vec_id, (SELECT count(*) FROM links WHERE links.id = vec_id) AS n_links,
    coalesce(smallest, vec_id) AS component_id, vec_id = component_id AS kept
FROM vectors LEFT JOIN components ON id = vec_id
"""
