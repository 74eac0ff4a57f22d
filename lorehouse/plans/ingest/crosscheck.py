"""DuckDB reference SQL for cross-checking the ingest queries."""

from lorehouse.plans.crosscheck import (
    ATTRIBUTE_LIST,
    IS_LOADABLE,
    IS_TRANSFORMABLE,
    qualify_latest,
    last_path_segment,
    id_from_url,
    with_person_fields,
    with_json_fields,
)

VALID_RESPONSES = f"""(
SELECT fetch_id, run_id, url, fetched_at, doc, nullif(next, '') AS next,
       CAST(json_array_length(doc, '$.results') AS BIGINT) AS records
FROM {with_json_fields("(SELECT DISTINCT * FROM api_pages WHERE status = 200)", "body", ["next"])}
WHERE json_type(doc, '$.results') = 'ARRAY')"""

PAGE_RECORDS = f"""(
SELECT fetch_id, run_id, fetched_at, CAST(unnest(range(1, records + 1)) AS INTEGER) AS position,
       coalesce(CAST(unnest(json_extract(doc, '$.results[*]')) AS VARCHAR), 'null') AS record
FROM {VALID_RESPONSES})"""

PAGE_CHAIN_CTE = f"""
WITH RECURSIVE page AS (SELECT * FROM {VALID_RESPONSES} {qualify_latest("run_id, url", "fetch_id")}),
link AS (SELECT run_id, url, next, count(*) OVER (PARTITION BY run_id) AS run_pages FROM page),
walk AS (
    SELECT l.run_id, l.url, l.next, CAST(1 AS BIGINT) AS step
    FROM extract_runs r JOIN link l ON l.run_id = r.run_id AND l.url = r.start_url
    UNION ALL
    SELECT l.run_id, l.url, l.next, w.step + 1
    FROM walk w JOIN link l ON l.run_id = w.run_id AND l.url = w.next
    WHERE w.step < l.run_pages
),
chain AS (
    SELECT * FROM page JOIN (SELECT run_id, url, min(step) AS step FROM walk GROUP BY ALL) USING (run_id, url)
),
crawled AS (
    SELECT r.*, c.step, e.entity_type
    FROM {PAGE_RECORDS} r JOIN chain c USING (fetch_id) JOIN extract_runs e ON e.run_id = c.run_id
)"""

RUN_OUTCOME_CTE = f"""{PAGE_CHAIN_CTE},
ending AS (
    SELECT r.*, CASE WHEN l.url IS NULL THEN r.start_url ELSE l.next END AS stop_url
    FROM extract_runs r LEFT JOIN (SELECT * FROM chain {qualify_latest("run_id", "step")}) l USING (run_id)
),
ended AS (
    SELECT e.*, CASE WHEN stop_url IS NULL THEN 'complete' WHEN c.url IS NULL THEN 'broken' ELSE 'cycle' END AS outcome
    FROM ending e LEFT JOIN chain c ON c.run_id = e.run_id AND c.url = e.stop_url
)"""

FLATTENED_PAGES_SQL = f"""
SELECT fetch_id, position, run_id, {id_from_url("url")} AS api_id, url, name, record
FROM {with_json_fields(PAGE_RECORDS, "record", ["url", "name"])}"""

PAGE_CHAINS_SQL = f"""{PAGE_CHAIN_CTE}
SELECT run_id, step AS position, url, fetch_id, records,
       CAST(sum(records) OVER (PARTITION BY run_id ORDER BY step) - records AS BIGINT) AS records_before
FROM chain"""


def build_lake_after_extract_sql(entity: str) -> str:
    return f"""{PAGE_CHAIN_CTE},
landed AS (
    SELECT '{entity}/' || {last_path_segment("url")} || '.json' AS object_key, run_id, name, record AS body
    FROM {with_json_fields("crawled", "record", ["url", "name"])}
    WHERE entity_type = '{entity}' AND url IS NOT NULL
    {qualify_latest("object_key", "run_id, step, position")}
)
SELECT * FROM landed
UNION ALL
SELECT object_key, NULL, NULL, body FROM lake_objects ANTI JOIN landed USING (object_key)"""


LAKE_AFTER_EXTRACT_SQL = build_lake_after_extract_sql("people")

FLAT_PEOPLE_SQL = f"""
SELECT object_key, url_id AS api_id, {ATTRIBUTE_LIST} FROM {with_person_fields("lake_objects", "body")}
WHERE starts_with(object_key, 'people/') AND {IS_TRANSFORMABLE}"""

COMPACTED_LAKE_SQL = """
SELECT object_key,
       CASE WHEN contains(object_key, '/') AND regexp_full_match(split_part(object_key, '/', 1), '[a-z][a-z_]{0,49}')
            THEN split_part(object_key, '/', 1) ELSE 'other' END AS folder,
       body, strlen(body) AS body_bytes, written_at
FROM lake_objects"""

STAGE_COUNTS_SQL = f"""{PAGE_CHAIN_CTE}
SELECT run_id, count(record) AS extracted, count(*) FILTER ({IS_TRANSFORMABLE}) AS transformed,
       count(*) FILTER ({IS_TRANSFORMABLE} AND {IS_LOADABLE}) AS loadable,
       count(DISTINCT url_id) FILTER ({IS_TRANSFORMABLE} AND {IS_LOADABLE}) AS distinct_people
FROM extract_runs r LEFT JOIN {with_person_fields("crawled", "record")} USING (run_id)
WHERE r.entity_type = 'people'
GROUP BY run_id"""

RUN_AUDIT_SQL = f"""{RUN_OUTCOME_CTE}
SELECT run_id, outcome, CASE WHEN outcome = 'broken' THEN stop_url END AS resume_url,
       (SELECT count(*) FROM chain WHERE run_id = j.run_id) AS pages,
       (SELECT count(*) FROM crawled WHERE run_id = j.run_id) AS records,
       (SELECT TRY_CAST(json_extract_string(doc, '$.count') AS BIGINT) FROM chain
        WHERE run_id = j.run_id AND step = 1 AND json_type(doc, '$.count') IN ('BIGINT', 'UBIGINT')) AS announced,
       (SELECT count(*) FROM page ANTI JOIN chain USING (fetch_id) WHERE run_id = j.run_id) AS unreached_pages,
       (SELECT count(DISTINCT fetch_id) FROM api_pages ANTI JOIN {VALID_RESPONSES} USING (fetch_id)
        WHERE run_id = j.run_id) AS failed_fetches
FROM ended j"""

RUN_DIFF_SQL = f"""{RUN_OUTCOME_CTE},
pair AS (
    SELECT run_id, lag(run_id) OVER (PARTITION BY start_url ORDER BY started_at, run_id) AS previous_run_id
    FROM ended WHERE outcome = 'complete' QUALIFY previous_run_id IS NOT NULL
),
member AS (
    SELECT run_id, {id_from_url("url")} AS api_id FROM {with_json_fields("crawled", "record", ["url"])} WHERE api_id IS NOT NULL
),
later AS (SELECT p.run_id, api_id, previous_run_id FROM pair p JOIN member m ON m.run_id = p.run_id),
earlier AS (SELECT p.run_id, api_id, previous_run_id FROM pair p JOIN member m ON m.run_id = p.previous_run_id)
SELECT *, 'added' AS change FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)"""
