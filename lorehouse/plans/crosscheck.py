"""Building blocks for the DuckDB SQL that the tests compare each query with.

The SQL states each result in the plainest way, with recursion, global windows and all-pairs joins. It shares no code
with the jobs, and no job runs it.
"""

RUN_TIME = "TIMESTAMP '2026-07-01 00:00:00'"

PERSON_MAX_LENGTHS = {
    "name": 255,
    "height": 20,
    "mass": 20,
    "hair_color": 50,
    "skin_color": 50,
    "eye_color": 50,
    "birth_year": 20,
    "gender": 20,
}
ATTRIBUTES = [*PERSON_MAX_LENGTHS, "homeworld_id"]
ATTRIBUTE_LIST = ", ".join(ATTRIBUTES)


def format_each(template: str, names, separator: str = ", ") -> str:
    """``template`` filled in with each of ``names``."""
    return separator.join(template.replace("{}", name) for name in names)


def within_max_lengths(limits: dict[str, int]) -> str:
    return " AND ".join(
        f"coalesce(length({name}), 0) <= {limit}" for name, limit in limits.items()
    )


def parse_bigint(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[0-9]{{1,18}}') THEN CAST({text} AS BIGINT) END"


def last_path_segment(url: str) -> str:
    return f"string_split(rtrim({url}, '/'), '/')[-1]"


def id_from_url(url: str) -> str:
    return parse_bigint(last_path_segment(url))


def json_object_or_null(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text} END END"


def with_json_fields(rows: str, text: str, keys) -> str:
    """``rows`` with ``doc``, which is ``text`` if that is a JSON object, and the values under ``keys``."""
    values = format_each("json_extract_string(doc, '$.{}') AS {}", keys)
    return f"(SELECT *, {values} FROM (SELECT *, {json_object_or_null(text)} AS doc FROM {rows}))"


def with_person_fields(rows: str, text: str) -> str:
    values = with_json_fields(rows, text, ["url", "homeworld", *PERSON_MAX_LENGTHS])
    return f"(SELECT *, {id_from_url('url')} AS url_id, {id_from_url('homeworld')} AS homeworld_id FROM {values})"


def qualify_latest(key: str, order: str) -> str:
    """A clause that keeps the row with the greatest ``order`` per key, nulls lowest."""
    descending = format_each("{} DESC NULLS LAST", order.split(", "))
    return f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {descending}) = 1"


def number(text: str) -> str:
    pattern = r"[+-]?[0-9]{1,7}(\.[0-9]{1,10})?"
    return f"CASE WHEN regexp_full_match(trim({text}, ' '), '{pattern}') THEN CAST({text} AS DECIMAL(24, 10)) END"


HEIGHT = number("height")
MASS = number("replace(mass, ',', '')")


def with_numeric_measures(people: str) -> str:
    """``people`` with their measures as the numbers ``h`` and ``m``."""
    return f"(SELECT *, {HEIGHT} AS h, {MASS} AS m FROM {people})"


def round_to_decimal(value: str) -> str:
    return f"CAST(round({value}, 2) AS DECIMAL(10, 2))"


def exact_ratio(total: str, count: str) -> str:
    """An exact quotient to two places, in whole numbers because DuckDB divides decimals as doubles."""
    top = f"CAST(abs({total}) * 10000000000 AS HUGEINT)"
    bottom = f"CAST(nullif({count}, 0) AS HUGEINT) * 10000000000"
    return round_to_decimal(
        f"CAST(sign({total}) * ((200 * {top} + {bottom}) // (2 * {bottom})) AS BIGINT) * 0.01"
    )


def percentage(part: str, whole: str) -> str:
    return (
        f"CAST({exact_ratio(f'100 * CAST({part} AS HUGEINT)', whole)} AS DECIMAL(5, 2))"
    )


AVG_MEASURES = f"{exact_ratio('sum(h)', 'count(h)')} AS avg_height, {exact_ratio('sum(m)', 'count(m)')} AS avg_mass"
GENDER_AGGREGATES = f"count(*) AS total_count, {AVG_MEASURES}, {round_to_decimal('min(h)')} AS min_height, {round_to_decimal('max(h)')} AS max_height"

HOMEWORLD_IS_VALID = "(coalesce(homeworld, '') = '' OR homeworld_id IS NOT NULL)"
IS_TRANSFORMABLE = f"name IS NOT NULL AND url_id IS NOT NULL AND {HOMEWORLD_IS_VALID}"
IS_LOADABLE = f"name IS NOT NULL AND {within_max_lengths(PERSON_MAX_LENGTHS)}"

LATEST_BY_BATCH = f"(SELECT * FROM people_feed WHERE {IS_LOADABLE} {qualify_latest('api_id', 'batch_id, row_id')})"
LATEST_BY_EXTRACTION = f"(SELECT * FROM people_feed WHERE {IS_LOADABLE} {qualify_latest('api_id', 'extracted_at, row_id')})"


def build_upsert_sql(
    incoming: str, table: str = "people", attributes=ATTRIBUTES
) -> str:
    """``table`` after an upsert of ``incoming``."""
    return f"""(
SELECT coalesce(t.id, (SELECT coalesce(max(id), 0) FROM {table})
                      + row_number() OVER (PARTITION BY t.id IS NULL ORDER BY i.api_id)) AS id,
       i.api_id, {format_each("i.{}", attributes)},
       CASE WHEN t.id IS NULL THEN {RUN_TIME} ELSE t.created_at END AS created_at, {RUN_TIME} AS updated_at
FROM {incoming} i LEFT JOIN {table} t ON t.api_id = i.api_id
UNION ALL
SELECT * FROM {table} WHERE api_id NOT IN (SELECT api_id FROM {incoming}))"""
