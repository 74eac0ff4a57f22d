"""DuckDB reference SQL for cross-checking the data-quality queries."""

from lorehouse.plans.crosscheck import (
    ATTRIBUTES,
    HEIGHT,
    HOMEWORLD_IS_VALID,
    IS_LOADABLE,
    IS_TRANSFORMABLE,
    LATEST_BY_BATCH,
    MASS,
    PERSON_MAX_LENGTHS,
    RUN_TIME,
    format_each,
    qualify_latest,
    percentage,
    id_from_url,
    with_person_fields,
    with_json_fields,
)
from lorehouse.plans.ingest.crosscheck import RUN_OUTCOME_CTE

_CHANGED_COLUMNS = (
    "concat_ws(',', "
    + format_each("if(i.{} IS DISTINCT FROM p.{}, '{}', NULL)", ATTRIBUTES)
    + ")"
)
_UNPIVOT_TEXT_COLUMNS = f"unnest({list(PERSON_MAX_LENGTHS)}) AS column_name, unnest([{format_each('{}', PERSON_MAX_LENGTHS)}]) AS content"

FEED_VIOLATIONS_SQL = f"""
WITH feed AS (SELECT DISTINCT * FROM people_feed)
SELECT row_id, column_name, 'too_long' AS rule, batch_id, api_id, length(content) AS observed
FROM (SELECT *, {_UNPIVOT_TEXT_COLUMNS}, unnest({list(PERSON_MAX_LENGTHS.values())}) AS longest FROM feed) WHERE observed > longest
UNION ALL
SELECT row_id, 'name', 'not_null', batch_id, api_id, NULL FROM feed WHERE name IS NULL
UNION ALL
SELECT row_id, 'api_id', 'unique', batch_id, api_id, count(*) OVER (PARTITION BY batch_id, api_id) AS sharing
FROM feed QUALIFY sharing > 1"""

UPSERT_PREVIEW_SQL = f"""
SELECT api_id, row_id,
       CASE WHEN p.id IS NULL THEN 'insert' WHEN {_CHANGED_COLUMNS} = '' THEN 'unchanged' ELSE 'update' END AS action,
       if(p.id IS NULL, '', {_CHANGED_COLUMNS}) AS changed_columns,
       {format_each("if(p.{} IS NOT NULL AND i.{} IS NULL, 1, 0)", ATTRIBUTES, " + ")} AS erased
FROM {LATEST_BY_BATCH} i LEFT JOIN people p USING (api_id)"""

STALE_ROWS_SQL = """
SELECT row_id, api_id, extracted_at, max(extracted_at) OVER person AS freshest_at,
       lead(row_id) OVER person IS NULL AS is_last
FROM (SELECT DISTINCT * FROM people_feed)
WINDOW person AS (PARTITION BY api_id ORDER BY batch_id, row_id)
QUALIFY freshest_at > extracted_at"""

REJECTED_OBJECTS_SQL = f"""
SELECT object_key,
       CASE WHEN doc IS NULL THEN 'not_object' WHEN url IS NULL THEN 'no_url' WHEN url_id IS NULL THEN 'bad_url'
            WHEN NOT {HOMEWORLD_IS_VALID} THEN 'bad_homeworld' WHEN name IS NULL THEN 'no_name'
            WHEN NOT ({IS_LOADABLE}) THEN 'too_long' END AS reason,
       written_at
FROM {with_person_fields("lake_objects", "body")}
WHERE starts_with(object_key, 'people/') AND reason IS NOT NULL"""

REPAIRED_OBJECTS_SQL = f"""
WITH payload AS (
    SELECT 'people/' || api_id || '.json' AS object_key, id, raw_json FROM {with_person_fields("raw_records", "raw_json")}
    WHERE entity_type = 'people' AND url_id = api_id AND api_id > 0 AND {IS_TRANSFORMABLE} AND {IS_LOADABLE}
    {qualify_latest("api_id", "loaded_at, id")}
)
SELECT object_key, reason, if(id IS NULL, 'set_aside', 'restored') AS action, id AS staging_id, raw_json AS body,
       if(id IS NULL, NULL, {RUN_TIME}) AS written_at
FROM ({REJECTED_OBJECTS_SQL}) LEFT JOIN payload USING (object_key)"""

RECONCILIATION_SQL = rf"""
WITH landed AS (
    SELECT TRY_CAST(object_key[8:-6] AS BIGINT) AS api_id, * FROM {with_person_fields("lake_objects", "body")}
    WHERE regexp_full_match(object_key, 'people/[1-9][0-9]{{0,17}}\.json')
)
SELECT api_id,
       CASE WHEN object_key IS NULL THEN 'warehouse_only' WHEN doc IS NULL THEN 'unreadable'
            WHEN p.id IS NULL THEN 'lake_only' WHEN {_CHANGED_COLUMNS} <> '' THEN 'differs' END AS status,
       if(status = 'differs', {_CHANGED_COLUMNS}, NULL) AS changed_columns, written_at, updated_at
FROM landed i FULL JOIN people p USING (api_id)
WHERE status IS NOT NULL"""

SCHEMA_DRIFT_SQL = f"""
WITH entry AS (
    SELECT entity_type, loaded_at, objects, unnest(json_keys(raw_json)) AS json_key,
           unnest(json_type(raw_json, '$.*')) AS kind
    FROM (SELECT *, count(*) OVER (PARTITION BY entity_type) AS objects
          FROM raw_records WHERE json_type(raw_json) = 'OBJECT')
)
SELECT entity_type, json_key,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS payloads, {percentage("count(*)", "max(objects)")} AS percentage,
       min(loaded_at) AS first_seen, max(loaded_at) AS last_seen
FROM entry GROUP BY 1, 2, 3"""

DELISTED_PEOPLE_SQL = f"""{RUN_OUTCOME_CTE},
complete AS (FROM ended WHERE outcome = 'complete' AND entity_type = 'people'),
member AS (
    SELECT run_id, started_at, {id_from_url("url")} AS api_id
    FROM {with_json_fields("crawled", "record", ["url"])} JOIN complete USING (run_id)
),
listed AS (FROM member SEMI JOIN (FROM complete {qualify_latest("start_url", "started_at, run_id")}) USING (run_id))
SELECT api_id, name, run_id AS last_run_id, started_at AS last_seen_at
FROM people JOIN member USING (api_id) ANTI JOIN listed USING (api_id)
{qualify_latest("api_id", "started_at, run_id")}"""

MALFORMED_MEASURES_SQL = f"""
SELECT api_id, 'height' AS column_name, name, height AS raw_value FROM people
WHERE height <> 'unknown' AND {HEIGHT} IS NULL
UNION ALL
SELECT api_id, 'mass', name, mass FROM people WHERE replace(mass, ',', '') <> 'unknown' AND {MASS} IS NULL"""

COLUMN_PROFILE_SQL = f"""
WITH cell AS (
    SELECT *, if(content IN ('unknown', ''), NULL, content) AS known,
           count(*) OVER (PARTITION BY column_name, content) AS copies
    FROM (SELECT id, {_UNPIVOT_TEXT_COLUMNS} FROM people)
)
SELECT column_name, count(id) - count(content) AS null_count, count(*) FILTER (content = 'unknown') AS unknown_count,
       count(*) FILTER (content = '') AS empty_count, count(known) AS known_count,
       count(DISTINCT known) AS distinct_known, CAST(max(length(known)) AS INTEGER) AS max_length,
       first(known ORDER BY copies DESC, known) FILTER (known IS NOT NULL) AS top_value,
       max(copies) FILTER (known IS NOT NULL) AS top_count
FROM (SELECT unnest({list(PERSON_MAX_LENGTHS)}) AS column_name) LEFT JOIN cell USING (column_name)
GROUP BY column_name"""

ORPHAN_HOMEWORLDS_SQL = """
SELECT homeworld_id, count(*) AS people_count, min(api_id) AS first_api_id,
       homeworld_id IN (SELECT api_id FROM raw_records WHERE entity_type = 'planets') AS staged
FROM people WHERE homeworld_id IS NOT NULL AND homeworld_id NOT IN (SELECT api_id FROM planets)
GROUP BY homeworld_id"""

DAILY_GROWTH_SQL = """
WITH stored AS (
    SELECT 'people' AS table_name, created_at, updated_at FROM people
    UNION ALL SELECT 'planets', created_at, updated_at FROM planets
),
created AS (SELECT table_name, CAST(created_at AS DATE) AS day, count(*) AS n FROM stored GROUP BY ALL),
updated AS (SELECT table_name, CAST(updated_at AS DATE) AS day, count(*) AS n FROM stored GROUP BY ALL)
SELECT table_name, day, coalesce(c.n, 0) AS created, coalesce(u.n, 0) AS last_updated,
       CAST(sum(coalesce(c.n, 0)) OVER so_far AS BIGINT) AS created_so_far,
       CAST(sum(coalesce(u.n, 0)) OVER so_far AS BIGINT) AS not_updated_since
FROM created c FULL JOIN updated u USING (table_name, day)
WHERE day IS NOT NULL
WINDOW so_far AS (PARTITION BY table_name ORDER BY day)"""
