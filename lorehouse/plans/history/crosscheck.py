"""DuckDB reference SQL for the history queries."""

from lorehouse.plans.crosscheck import (
    ATTRIBUTE_LIST,
    ATTRIBUTES,
    GENDER_AGGREGATES,
    HOMEWORLD_IS_VALID,
    IS_LOADABLE,
    PERSON_MAX_LENGTHS,
    RUN_TIME,
    format_each,
    json_object_or_null,
    qualify_latest,
    with_numeric_measures,
    with_person_fields,
    with_json_fields,
)

STAGED_PEOPLE = f"(FROM {with_person_fields('raw_records', 'raw_json')} WHERE entity_type = 'people' AND name IS NOT NULL)"
_TIMESTAMPED_PEOPLE = f"(FROM {STAGED_PEOPLE} WHERE loaded_at IS NOT NULL)"

# The staging id is omitted because it depends on how the objects are partitioned across tasks.
STAGED_OBJECTS_SQL = rf"""
WITH appended AS (
    SELECT object_key, split_part(object_key, '/', 1) AS entity_type,
           TRY_CAST(regexp_extract(object_key, '[0-9]+') AS BIGINT) AS api_id, body AS raw_json, {RUN_TIME} AS loaded_at
    FROM lake_objects
    WHERE regexp_full_match(object_key, '[a-z]{{1,50}}/[0-9]{{1,18}}\.json') AND {json_object_or_null("body")} IS NOT NULL
)
SELECT a.*, versions
FROM appended a
JOIN (SELECT entity_type, api_id, count(*) AS versions FROM (FROM raw_records UNION ALL BY NAME FROM appended)
      GROUP BY ALL) USING (entity_type, api_id)"""

LATEST_RECORDS_SQL = f"""
SELECT entity_type, api_id, id, raw_json, loaded_at, count(*) OVER (PARTITION BY entity_type, api_id) AS versions
FROM raw_records {qualify_latest("entity_type, api_id", "loaded_at, id")}"""

PRUNED_RECORDS_SQL = """
WITH marked AS (
    SELECT *, raw_json IS DISTINCT FROM lag(raw_json) OVER staged AS is_kept, row_number() OVER staged AS place
    FROM raw_records WINDOW staged AS (PARTITION BY entity_type, api_id ORDER BY loaded_at NULLS FIRST, id)
)
SELECT first(id ORDER BY place) AS id, entity_type, api_id, first(loaded_at ORDER BY place) AS loaded_at,
       last(loaded_at ORDER BY place) AS last_loaded_at, count(*) AS copies
FROM (SELECT *, count(*) FILTER (is_kept) OVER (PARTITION BY entity_type, api_id ORDER BY place) AS stretch FROM marked)
GROUP BY entity_type, api_id, stretch"""

REBUILT_PEOPLE_SQL = f"""
SELECT row_number() OVER (ORDER BY first_id) AS id, api_id, {ATTRIBUTE_LIST}, created_at, updated_at
FROM (
    SELECT *, min(id) OVER person AS first_id, min(loaded_at) OVER person AS created_at,
           max(loaded_at) OVER person AS updated_at
    FROM {STAGED_PEOPLE} WHERE {IS_LOADABLE} AND {HOMEWORLD_IS_VALID}
    WINDOW person AS (PARTITION BY api_id)
    {qualify_latest("api_id", "loaded_at, id")}
)"""

PEOPLE_VERSIONS_SQL = f"""
WITH changed AS (
    FROM (FROM {_TIMESTAMPED_PEOPLE} {qualify_latest("api_id, loaded_at", "id")})
    WINDOW person AS (PARTITION BY api_id ORDER BY loaded_at)
    QUALIFY {format_each("{} IS DISTINCT FROM lag({}) OVER person", ATTRIBUTES, " OR ")}
)
SELECT api_id, row_number() OVER timeline AS version, loaded_at AS valid_from,
       lead(loaded_at) OVER timeline AS valid_to, {ATTRIBUTE_LIST}
FROM changed WINDOW timeline AS (PARTITION BY api_id ORDER BY loaded_at)"""

PEOPLE_AS_OF_SQL = f"""
SELECT api_id, id AS staging_id, loaded_at, {ATTRIBUTE_LIST} FROM {_TIMESTAMPED_PEOPLE}
WHERE loaded_at <= TIMESTAMP '2026-04-01 00:00:00' {qualify_latest("api_id", "loaded_at, id")}"""

ATTRIBUTE_CHANGES_SQL = f"""
WITH step AS (
    SELECT *, lag(later) OVER person AS earlier
    FROM (SELECT api_id, loaded_at, id, unnest({list(PERSON_MAX_LENGTHS)}) AS attribute,
                 nullif(unnest([{format_each("{}", PERSON_MAX_LENGTHS)}]), 'unknown') AS later FROM {_TIMESTAMPED_PEOPLE})
    WINDOW person AS (PARTITION BY api_id, attribute ORDER BY loaded_at, id)
    QUALIFY row_number() OVER person > 1
)
SELECT attribute, count(later) FILTER (earlier IS NULL) AS filled, count(earlier) FILTER (later IS NULL) AS lost,
       count(*) FILTER (earlier <> later) AS revised,
       count(api_id) FILTER (earlier IS NOT DISTINCT FROM later) AS unchanged,
       count(DISTINCT api_id) FILTER (earlier IS DISTINCT FROM later) AS people_changed
FROM (SELECT unnest({list(PERSON_MAX_LENGTHS)}) AS attribute) LEFT JOIN step USING (attribute)
GROUP BY attribute"""

HOMEWORLD_AT_EXTRACTION_SQL = f"""
SELECT row_id, f.api_id, homeworld_id, extracted_at, v.id AS staging_id, v.name AS planet_name, climate, population
FROM (SELECT DISTINCT * FROM people_feed) f
ASOF LEFT JOIN (
    FROM {with_json_fields("raw_records", "raw_json", ["name", "climate", "population"])}
    WHERE entity_type = 'planets' AND loaded_at IS NOT NULL AND name IS NOT NULL {qualify_latest("api_id, loaded_at", "id")}
) v ON v.api_id = f.homeworld_id AND v.loaded_at <= f.extracted_at"""

MONTHLY_GENDER_STATS_SQL = f"""
WITH observed AS (SELECT *, CAST(date_trunc('month', loaded_at) AS DATE) AS since FROM {with_numeric_measures(_TIMESTAMPED_PEOPLE)}),
state AS (
    SELECT month, gender, h, m FROM (SELECT DISTINCT since AS month FROM observed) JOIN observed ON since <= month
    {qualify_latest("month, api_id", "loaded_at, id")}
)
SELECT month, gender, {GENDER_AGGREGATES} FROM state WHERE gender IS NOT NULL GROUP BY month, gender"""
