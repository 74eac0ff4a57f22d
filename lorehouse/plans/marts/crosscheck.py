"""DuckDB reference SQL for cross-checking the mart queries."""

from lorehouse.plans.crosscheck import (
    GENDER_AGGREGATES,
    LATEST_BY_BATCH,
    AVG_MEASURES,
    RUN_TIME,
    parse_bigint,
    format_each,
    with_numeric_measures,
    percentage,
    round_to_decimal,
    build_upsert_sql,
)


def gender_stats(people: str) -> str:
    return f"(SELECT gender, {GENDER_AGGREGATES} FROM {with_numeric_measures(people)} WHERE gender IS NOT NULL GROUP BY gender)"


def build_eye_color_stats_sql(people: str) -> str:
    return f"""(
SELECT eye_color, count(*) AS total_count, {percentage("count(*)", "sum(count(*)) OVER ()")} AS percentage
FROM {people} WHERE eye_color <> 'unknown' GROUP BY eye_color)"""


def build_rankings_sql(people: str, partition_by: str = "category") -> str:
    """Build SQL for each person's ``rank`` and ``value`` per category, excluding null measures."""
    return f"""(
SELECT *, {round_to_decimal("exact")} AS value,
       CAST(row_number() OVER (PARTITION BY {partition_by}
                               ORDER BY if(category = 'shortest', exact, -exact), api_id) AS INTEGER) AS rank
FROM (SELECT *, unnest(['tallest', 'heaviest', 'shortest']) AS category, unnest([h, m, h]) AS exact
      FROM {with_numeric_measures(people)})
WHERE exact IS NOT NULL)"""


def build_marts_union_sql(people: str) -> str:
    rank_by_count = (
        "CAST(row_number() OVER (ORDER BY total_count DESC, label) AS INTEGER) AS rank"
    )
    return f"""
WITH source AS (FROM {people})
SELECT mart, label, rank, total_count, avg_height, avg_mass, min_height, max_height, name, value, person_gender,
       percentage, {RUN_TIME} AS updated_at
FROM (
    SELECT 'dm_gender_stats' AS mart, gender AS label, {rank_by_count}, * FROM {gender_stats("source")}
    UNION ALL BY NAME
    SELECT 'dm_eye_color_stats' AS mart, eye_color AS label, {rank_by_count}, * FROM {build_eye_color_stats_sql("source")}
    UNION ALL BY NAME
    SELECT 'dm_top_characters' AS mart, category AS label, rank, name, value, gender AS person_gender
    FROM {build_rankings_sql("source")} WHERE rank <= 5
)"""


def _split_distinct_items(expr: str) -> str:
    normalized_items = f"list_transform(string_split({expr}, ','), lambda item: lower(trim(item, ' ')))"
    return f"list_filter(list_distinct({normalized_items}), lambda item: item NOT IN ('', 'unknown'))"


def _parse_integer(expr: str) -> str:
    return parse_bigint(f"trim(replace({expr}, ',', ''), ' ')")


def _percentile(percent: int) -> str:
    return f"list(exact ORDER BY exact)[({percent} * count(*) + 99) // 100]"


_MEASURE_ROWS = f"""(
FROM (SELECT *, unnest(['height', 'mass']) AS measure, unnest([h, m]) AS exact FROM {with_numeric_measures("people")})
WHERE exact IS NOT NULL)"""
_PLANETS_WITH_RESIDENTS = "(SELECT *, (SELECT count(*) FROM people WHERE homeworld_id = p.api_id) AS residents FROM planets p)"

GENDER_STATS_SQL = f"SELECT *, {RUN_TIME} AS updated_at FROM {gender_stats('people')}"

EYE_COLOR_STATS_SQL = (
    f"SELECT *, {RUN_TIME} AS updated_at FROM {build_eye_color_stats_sql('people')}"
)

TOP_CHARACTERS_SQL = f"""
SELECT category, rank, name, value, gender, {RUN_TIME} AS updated_at FROM {build_rankings_sql("people")} WHERE rank <= 5"""

TALLEST_SQL = f"{TOP_CHARACTERS_SQL} AND category = 'tallest' ORDER BY rank"

MARTS_UNION_SQL = build_marts_union_sql("people")

PEOPLE_LIST_SQL = "SELECT name, height, mass, gender FROM people"

GENDER_STATS_CHANGE_SQL = f"""
SELECT gender, coalesce(b.total_count, 0) AS count_before, coalesce(a.total_count, 0) AS total_count,
       a.avg_height, a.avg_mass, a.min_height, a.max_height
FROM {gender_stats("people")} b FULL JOIN {gender_stats(build_upsert_sql(LATEST_BY_BATCH))} a USING (gender)"""

TOP_CHARACTERS_CHANGE_SQL = f"""
SELECT category, api_id, b.rank AS rank_before, b.value AS value_before, a.rank AS rank_after, a.value AS value_after
FROM (FROM {build_rankings_sql("people")} WHERE rank <= 5) b
FULL JOIN (FROM {build_rankings_sql(build_upsert_sql(LATEST_BY_BATCH))} WHERE rank <= 5) a USING (category, api_id)"""

PEOPLE_RANKS_SQL = f"""
SELECT api_id, p.name,
       {format_each("CAST(max(rank) FILTER (category = '{}') AS BIGINT) AS {}_rank", ["tallest", "heaviest", "shortest"])}
FROM people p LEFT JOIN {build_rankings_sql("people")} USING (api_id)
GROUP BY ALL"""

TOP_PER_HOMEWORLD_SQL = f"""
SELECT homeworld_id, category, rank, api_id, name, value FROM {build_rankings_sql("people", "homeworld_id, category")}
WHERE homeworld_id IS NOT NULL AND rank <= 5"""

WIDE_PEOPLE_SQL = """
SELECT p.api_id, p.name, gender, homeworld_id,
       CASE WHEN homeworld_id IS NULL THEN 'none' WHEN w.id IS NULL THEN 'missing' ELSE 'found' END AS link,
       w.name AS planet_name, climate, terrain, population
FROM people p LEFT JOIN planets w ON w.api_id = p.homeworld_id"""

HOMEWORLD_STATS_SQL = f"""
SELECT w.api_id AS planet_id, w.name AS planet_name, count(p.id) AS residents,
       {percentage("count(p.id)", "sum(count(p.id)) OVER ()")} AS percentage, {AVG_MEASURES},
       (SELECT eye_color FROM people WHERE homeworld_id = w.api_id AND eye_color <> 'unknown'
        GROUP BY eye_color ORDER BY count(*) DESC, eye_color LIMIT 1) AS top_eye_color
FROM planets w LEFT JOIN {with_numeric_measures("people")} p ON p.homeworld_id = w.api_id
GROUP BY w.api_id, w.name"""

CLIMATE_STATS_SQL = f"""
SELECT item AS climate, count(*) AS planet_count,
       CAST(sum({_parse_integer("population")}) AS DECIMAL(38, 0)) AS total_population,
       CAST(sum(residents) AS BIGINT) AS residents
FROM (SELECT *, unnest({_split_distinct_items("climate")}) AS item FROM {_PLANETS_WITH_RESIDENTS})
GROUP BY item"""

TOP_PLANETS_SQL = f"""
SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY value DESC, api_id) AS INTEGER) AS rank,
       api_id AS planet_id, name, value
FROM (SELECT *, unnest(['largest', 'most_populous', 'most_residents']) AS category,
             unnest([{_parse_integer("diameter")}, {_parse_integer("population")}, residents]) AS value
      FROM {_PLANETS_WITH_RESIDENTS})
WHERE value IS NOT NULL
QUALIFY rank <= 5"""

COLOR_COMPONENTS_SQL = f"""
WITH listed AS (
    SELECT attribute, {_split_distinct_items("colors")} AS items, count(*) OVER (PARTITION BY attribute) AS everyone
    FROM (UNPIVOT people ON hair_color, skin_color, eye_color INTO NAME attribute VALUE colors)
    WHERE len(items) > 0
)
SELECT attribute, color, count(*) AS total_count, count(*) FILTER (len(items) = 1) AS sole_count,
       {percentage("count(*)", "max(everyone)")} AS percentage
FROM (SELECT *, unnest(items) AS color FROM listed)
GROUP BY attribute, color"""

GENDER_EYE_COLOR_CUBE_SQL = f"""
WITH kept AS (FROM {with_numeric_measures("people")} WHERE gender IS NOT NULL AND eye_color <> 'unknown')
SELECT level, g AS gender, e AS eye_color, count(*) AS total_count,
       {percentage("count(*)", "(SELECT count(*) FROM kept)")} AS percentage, {AVG_MEASURES}
FROM (SELECT h, m, unnest(['both', 'gender', 'eye_color', 'total']) AS level,
             unnest([gender, gender, '*', '*']) AS g, unnest([eye_color, '*', eye_color, '*']) AS e FROM kept)
GROUP BY level, g, e"""

MEASURE_PERCENTILES_SQL = f"""
SELECT gender, measure, count(*) AS known_count,
       {", ".join(f"{round_to_decimal(_percentile(percent))} AS p{percent:02}" for percent in (5, 25, 50, 75, 95))}
FROM {_MEASURE_ROWS} WHERE gender IS NOT NULL
GROUP BY gender, measure"""

MEASURE_OUTLIERS_SQL = f"""
SELECT api_id, measure, homeworld_id, {round_to_decimal("exact")} AS value, {round_to_decimal("low")} AS q1,
       {round_to_decimal("high")} AS q3, if(exact < low, 'low', 'high') AS side
FROM {_MEASURE_ROWS}
JOIN (SELECT homeworld_id, measure, {_percentile(25)} AS low, {_percentile(75)} AS high
      FROM {_MEASURE_ROWS} GROUP BY homeworld_id, measure HAVING count(*) >= 20) USING (homeworld_id, measure)
WHERE exact NOT BETWEEN low - 3 * (high - low) AND high + 3 * (high - low)"""

BIRTH_COHORTS_SQL = rf"""
SELECT decade, count(*) AS total_count, {percentage("count(*)", "sum(count(*)) OVER ()")} AS percentage,
       {percentage("sum(count(*)) OVER (ORDER BY decade)", "sum(count(*)) OVER ()")} AS running_percentage
FROM (
    SELECT CAST(floor(CAST(birth_year[:-3] AS DECIMAL(14, 6)) * if(birth_year LIKE '%BF', -0.1, 0.1)) * 10 AS INTEGER)
           AS decade
    FROM people WHERE regexp_full_match(birth_year, '[0-9]{{1,6}}(\.[0-9]{{1,6}})?(BF|AF)')
)
GROUP BY decade"""
