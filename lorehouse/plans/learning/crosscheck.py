"""DuckDB reference SQL for the name-matching queries, comparing all pairs of spellings within a homeworld."""

# DuckDB's levenshtein counts bytes, up to four per code point, so it is only used as a prefilter.
_NAME_PAIRS_CTE = """
WITH RECURSIVE person AS (SELECT api_id, homeworld_id, lower(trim(name, ' ')) AS spelling FROM people),
spelt AS (SELECT homeworld_id, spelling, count(*) AS holders, min(api_id) AS node FROM person GROUP BY ALL),
nearby AS MATERIALIZED (
    SELECT homeworld_id, a.spelling AS s, b.spelling AS t, a.holders AS people_a, b.holders AS people_b,
           a.node AS node_a, b.node AS node_b
    FROM spelt a JOIN spelt b USING (homeworld_id)
    WHERE CASE WHEN abs(length(a.spelling) - length(b.spelling)) <= 1 THEN levenshtein(a.spelling, b.spelling) <= 4 END
),
pair AS (
    FROM nearby
    WHERE s <> t AND list_bool_or(list_transform(range(length(s) + 1), lambda i: left(s, i) = left(t, i) AND (
        substr(s, i + 2) IN (substr(t, i + 2), substr(t, i + 1)) OR substr(s, i + 1) = substr(t, i + 2)
    )))
)"""

SIMILAR_NAMES_SQL = f"""{_NAME_PAIRS_CTE}
SELECT homeworld_id, s AS spelling_a, t AS spelling_b, people_a, people_b FROM pair WHERE s < t"""

DUPLICATE_CLUSTERS_SQL = f"""{_NAME_PAIRS_CTE},
reach AS (
    SELECT node, node AS other FROM spelt
    UNION
    SELECT node, node_b FROM reach JOIN pair ON node_a = other
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT api_id, coalesce(min(other), api_id) AS cluster_id
      FROM person LEFT JOIN spelt USING (homeworld_id, spelling) LEFT JOIN reach USING (node) GROUP BY api_id)"""
