"""DuckDB reference SQL for cross-checking the results of the loading queries."""

from lorehouse.plans.crosscheck import (
    ATTRIBUTE_LIST,
    ATTRIBUTES,
    IS_LOADABLE,
    IS_TRANSFORMABLE,
    LATEST_BY_BATCH,
    RUN_TIME,
    format_each,
    qualify_latest,
    build_upsert_sql,
    id_from_url,
    with_person_fields,
    with_json_fields,
    within_max_lengths,
)
from lorehouse.plans.ingest.crosscheck import (
    LAKE_AFTER_EXTRACT_SQL,
    build_lake_after_extract_sql,
)
from lorehouse.plans.marts.crosscheck import (
    EYE_COLOR_STATS_SQL,
    GENDER_STATS_SQL,
    TOP_CHARACTERS_SQL,
    gender_stats,
    build_rankings_sql,
    build_marts_union_sql,
)

_PLANET_MAX_LENGTHS = {
    "name": 255,
    "rotation_period": 20,
    "orbital_period": 20,
    "diameter": 20,
    "climate": 100,
    "gravity": 100,
    "terrain": 255,
    "population": 50,
}
_ACCEPTED_ROWS = (
    f"(FROM people_feed QUALIFY bool_and({IS_LOADABLE}) OVER (PARTITION BY batch_id))"
)

PEOPLE_AFTER_ETL_SQL = f"""
WITH incoming AS (
    SELECT url_id AS api_id, * FROM {with_person_fields(f"(SELECT object_key, body FROM ({LAKE_AFTER_EXTRACT_SQL}))", "body")}
    WHERE starts_with(object_key, 'people/') AND {IS_TRANSFORMABLE} AND {IS_LOADABLE}
    {qualify_latest("url_id", "object_key")}
)
SELECT * FROM {build_upsert_sql("incoming")}"""

MARTS_AFTER_ETL_SQL = build_marts_union_sql(f"({PEOPLE_AFTER_ETL_SQL})")

PEOPLE_AFTER_BATCHES_SQL = f"""
WITH incoming AS (FROM {_ACCEPTED_ROWS} {qualify_latest("api_id", "batch_id, row_id")})
SELECT * FROM {build_upsert_sql("incoming")}"""

PEOPLE_AFTER_ROWS_SQL = f"SELECT * FROM {build_upsert_sql(LATEST_BY_BATCH)}"

LOAD_LEDGER_SQL = f"""
WITH batch AS (
    SELECT batch_id, count(*) AS row_count, count(*) FILTER (NOT ({IS_LOADABLE})) AS bad_rows
    FROM (SELECT DISTINCT * FROM people_feed) GROUP BY batch_id
),
touched AS (
    SELECT batch_id,
           api_id NOT IN (SELECT api_id FROM people) AND batch_id = min(batch_id) OVER (PARTITION BY api_id) AS is_new
    FROM (SELECT DISTINCT batch_id, api_id FROM {_ACCEPTED_ROWS})
)
SELECT *, CAST((SELECT count(*) FROM people) + sum(inserted) OVER (ORDER BY batch_id) AS BIGINT) AS people_after
FROM (SELECT batch_id, if(bad_rows > 0, 'refused', 'committed') AS status, row_count, bad_rows,
             count(*) FILTER (is_new) AS inserted, count(*) FILTER (NOT is_new) AS updated
      FROM batch LEFT JOIN touched USING (batch_id) GROUP BY ALL)"""


def _build_planets_load_sql(objects: str) -> str:
    return f"""
WITH incoming AS (
    SELECT {id_from_url("url")} AS api_id, * FROM {with_json_fields(objects, "body", ["url", *_PLANET_MAX_LENGTHS])}
    WHERE starts_with(object_key, 'planets/') AND name IS NOT NULL AND api_id IS NOT NULL AND {within_max_lengths(_PLANET_MAX_LENGTHS)}
    {qualify_latest("api_id", "object_key")}
)
SELECT * FROM {build_upsert_sql("incoming", "planets", _PLANET_MAX_LENGTHS)}"""


PLANETS_AFTER_LOAD_SQL = _build_planets_load_sql("lake_objects")

PLANETS_AFTER_ETL_SQL = _build_planets_load_sql(
    f"(SELECT object_key, body FROM ({build_lake_after_extract_sql('planets')}))"
)

NEWLY_WRITTEN_PEOPLE_SQL = f"""
WITH incoming AS (
    FROM {with_person_fields("lake_objects", "body")}
    WHERE starts_with(object_key, 'people/') AND coalesce(written_at > (SELECT max(updated_at) FROM people), true)
      AND {IS_TRANSFORMABLE} AND {IS_LOADABLE}
    {qualify_latest("url_id", "written_at, object_key")}
)
SELECT url_id AS api_id, if(p.id IS NULL, 'insert', 'update') AS action, {format_each("i.{}", ATTRIBUTES)},
       if(p.id IS NULL, {RUN_TIME}, p.created_at) AS created_at, {RUN_TIME} AS updated_at
FROM incoming i LEFT JOIN people p ON p.api_id = i.url_id"""

EXPORTED_PEOPLE_SQL = f"""
SELECT 'people/' || api_id || '.json' AS object_key,
       CAST(json_object({format_each("'{}', {}", ["api_id", *ATTRIBUTES])}) AS VARCHAR) AS document, api_id, {ATTRIBUTE_LIST}
FROM people"""


def _build_inventory_sql(table_name: str, relation: str) -> str:
    return f"""
SELECT '{table_name}' AS table_name, column_name, ordinal,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'INTEGER' THEN 'int'
            ELSE lower(column_type) END AS data_type,
       (SELECT count(*) FROM {relation}) AS row_count, (SELECT count(*) FROM {relation}) - filled AS null_count
FROM (SELECT *, CAST(row_number() OVER () AS INTEGER) AS ordinal FROM (DESCRIBE FROM {relation}))
JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM {relation}) ON COLUMNS(*) INTO NAME column_name VALUE filled)
USING (column_name)"""


WAREHOUSE_INVENTORY_SQL = " UNION ALL ".join(
    [
        _build_inventory_sql("people", "people"),
        _build_inventory_sql("planets", "planets"),
        _build_inventory_sql("raw_records", "raw_records"),
        _build_inventory_sql("dm_gender_stats", f"({GENDER_STATS_SQL} LIMIT 0)"),
        _build_inventory_sql("dm_top_characters", f"({TOP_CHARACTERS_SQL} LIMIT 0)"),
        _build_inventory_sql("dm_eye_color_stats", f"({EYE_COLOR_STATS_SQL} LIMIT 0)"),
    ]
)

STORY_LINKS_SQL = f"""
WITH story AS (
    SELECT {id_from_url("url")} AS story_id, * FROM {with_json_fields("lake_objects", "body", ["url", "title", "chapters"])}
    WHERE starts_with(object_key, 'stories/') AND title IS NOT NULL AND story_id IS NOT NULL
    {qualify_latest("story_id", "object_key")}
),
person AS (
    FROM {with_person_fields("lake_objects", "body")}
    WHERE starts_with(object_key, 'people/') AND {IS_TRANSFORMABLE} AND {IS_LOADABLE}
    {qualify_latest("url_id", "object_key")}
),
listed AS (
    SELECT url_id AS api_id, unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM (SELECT url_id, json_extract(doc, '$.stories[*]') AS items FROM person)
),
link AS (
    SELECT api_id, {id_from_url("json_extract_string(item, '$')")} AS story_id, CAST(min(place) AS INTEGER) AS position
    FROM listed WHERE json_type(item) = 'VARCHAR' GROUP BY ALL
)
SELECT link.*, title, chapters FROM link LEFT JOIN story USING (story_id) WHERE link.story_id IS NOT NULL"""


def _build_standard_reads_sql(phase: str, people: str) -> str:
    return f"""(
WITH source AS (FROM {people})
SELECT '{phase}' AS phase, *, if(statement = 'people', NULL, {RUN_TIME}) AS updated_at
FROM (
    SELECT 'people' AS statement, name, height, mass, gender FROM source
    UNION ALL BY NAME
    SELECT 'gender_stats' AS statement, * FROM {gender_stats("source")}
    UNION ALL BY NAME
    SELECT 'tallest' AS statement, category, rank, name, value, gender
    FROM {build_rankings_sql("source")} WHERE category = 'tallest' AND rank <= 5
))"""


READS_AROUND_LOAD_SQL = " UNION ALL ".join(
    [
        _build_standard_reads_sql("before", "people"),
        _build_standard_reads_sql("after", f"({PEOPLE_AFTER_BATCHES_SQL})"),
    ]
)
