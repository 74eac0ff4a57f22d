"""DuckDB reference queries that compute the streaming jobs' final results in one batch over the full table."""

from lorehouse.plans.crosscheck import (
    LATEST_BY_EXTRACTION,
    qualify_latest,
    last_path_segment,
    build_upsert_sql,
    id_from_url,
    with_json_fields,
)
from lorehouse.plans.history.crosscheck import STAGED_PEOPLE
from lorehouse.plans.ingest.crosscheck import PAGE_RECORDS
from lorehouse.plans.marts.crosscheck import (
    build_eye_color_stats_sql,
    gender_stats,
    build_rankings_sql,
)

LANDED_RECORDS_SQL = f"""
SELECT entity_type || '/' || {last_path_segment("url")} || '.json' AS object_key, fetch_id, position, fetched_at, name,
       record AS body
FROM {with_json_fields(PAGE_RECORDS, "record", ["url", "name"])} JOIN extract_runs USING (run_id)
WHERE url IS NOT NULL
{qualify_latest("object_key", "fetched_at, fetch_id, position")}"""

# Exclude the surrogate id, which for a new person depends on the micro-batch they first appear in.
LATEST_PEOPLE_SQL = (
    f"SELECT * EXCLUDE (id) FROM {build_upsert_sql(LATEST_BY_EXTRACTION)}"
)

STAGING_OUTCOMES_SQL = f"""
SELECT id, entity_type, api_id,
       CASE WHEN entity_type NOT IN ('people', 'planets') THEN 'other_entity' WHEN doc IS NULL THEN 'not_object'
            WHEN {id_from_url("url")} IS NULL THEN 'bad_url' WHEN {id_from_url("url")} <> api_id THEN 'id_mismatch'
            WHEN name IS NULL THEN 'no_name' ELSE 'accepted' END AS outcome
FROM {with_json_fields("raw_records", "raw_json", ["url", "name"])}"""

ENRICHED_FEED_SQL = """
SELECT DISTINCT row_id, f.api_id, extracted_at, f.name, homeworld_id, w.name AS planet_name, climate
FROM people_feed f LEFT JOIN planets w ON w.api_id = f.homeworld_id"""

LIVE_GENDER_STATS_SQL = (
    f"SELECT * FROM {gender_stats(build_upsert_sql(LATEST_BY_EXTRACTION))}"
)

LIVE_TOP_CHARACTERS_SQL = f"""
SELECT category, rank, api_id, name, value, gender FROM {build_rankings_sql(build_upsert_sql(LATEST_BY_EXTRACTION))} WHERE rank <= 5"""

LIVE_EYE_COLOR_STATS_SQL = f"""
WITH newest AS (FROM {STAGED_PEOPLE} {qualify_latest("api_id", "loaded_at, id")})
SELECT * FROM {build_eye_color_stats_sql("newest")}"""

HOURLY_COUNTS_SQL = """
SELECT entity_type, date_trunc('hour', loaded_at) AS hour_start, count(*) AS row_count,
       count(DISTINCT api_id) AS records, CAST(sum(strlen(raw_json)) AS BIGINT) AS payload_bytes
FROM raw_records WHERE loaded_at IS NOT NULL GROUP BY ALL"""

FETCH_RECOVERIES_SQL = """
SELECT f.fetch_id, f.run_id, f.url, f.status, f.fetched_at, r.fetch_id AS recovery_id, r.fetched_at AS recovered_at
FROM api_pages f
LEFT JOIN (FROM api_pages WHERE status = 200) r
  ON r.run_id = f.run_id AND r.url = f.url AND r.fetched_at BETWEEN f.fetched_at AND f.fetched_at + INTERVAL 10 MINUTE
WHERE f.status IS DISTINCT FROM 200
QUALIFY row_number() OVER (PARTITION BY f.fetch_id ORDER BY r.fetched_at, r.fetch_id) = 1"""

STAGING_BURSTS_SQL = """
WITH marked AS (
    SELECT *, loaded_at > lag(loaded_at) OVER (PARTITION BY entity_type, api_id ORDER BY loaded_at)
                          + INTERVAL 30 MINUTE AS opens
    FROM raw_records WHERE loaded_at IS NOT NULL
)
SELECT entity_type, api_id, min(loaded_at) AS first_at, max(loaded_at) AS last_at, count(*) AS row_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY entity_type, api_id ORDER BY loaded_at) AS burst FROM marked)
GROUP BY entity_type, api_id, burst HAVING count(*) > 1"""
