"""Schemas and constraints for the catalogue's tables. Readers in this library never infer a schema."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` is measured in Unicode code points."""

    name: str
    type: str
    required: bool = False
    unique: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and storage layout.

    ``key`` lists the upsert key columns, and ``primary_key`` the columns that must uniquely identify a row.
    With ``sorted_by``, files hold non-overlapping ranges of that column, so point lookups can skip most files.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    format: str = "parquet"
    primary_key: tuple[str, ...] = ()
    sorted_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return names(self.fields)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def casts(self) -> list[str]:
        """SQL expressions that select only the declared columns, cast to their declared types."""
        return [
            f"CAST({field.name} AS {field.type}) AS {field.name}"
            for field in self.fields
        ]


def fields(**types: str) -> tuple[Field, ...]:
    """Build unconstrained fields from ``name="type"`` keyword arguments."""
    return tuple(Field(name, type_) for name, type_ in types.items())


def names(schema_fields: tuple[Field, ...]) -> list[str]:
    """Return the names of ``schema_fields``, in order."""
    return [field.name for field in schema_fields]


TIMESTAMP_TYPE = "timestamp_ntz"
MEASURE_TYPE = "decimal(10,2)"
PERCENTAGE_TYPE = "decimal(5,2)"

SURROGATE_ID = Field("id", "bigint", required=True, unique=True)
API_ID = Field("api_id", "bigint", required=True, unique=True)
AUDIT_FIELDS = fields(created_at=TIMESTAMP_TYPE, updated_at=TIMESTAMP_TYPE)

# String attributes of the API records, with the maximum length the warehouse accepts for each.
PERSON_TEXT_FIELDS = (
    Field("name", "string", required=True, max_length=255),
    Field("height", "string", max_length=20),
    Field("mass", "string", max_length=20),
    Field("hair_color", "string", max_length=50),
    Field("skin_color", "string", max_length=50),
    Field("eye_color", "string", max_length=50),
    Field("birth_year", "string", max_length=20),
    Field("gender", "string", max_length=20),
)
PERSON_ATTRIBUTES = (*PERSON_TEXT_FIELDS, Field("homeworld_id", "bigint"))

PLANET_TEXT_FIELDS = (
    Field("name", "string", required=True, max_length=255),
    Field("rotation_period", "string", max_length=20),
    Field("orbital_period", "string", max_length=20),
    Field("diameter", "string", max_length=20),
    Field("climate", "string", max_length=100),
    Field("gravity", "string", max_length=100),
    Field("terrain", "string", max_length=255),
    Field("population", "string", max_length=50),
)

# Source tables.

EXTRACT_RUNS = TableSpec(
    "extract_runs",
    fields(
        run_id="bigint",
        entity_type="string",
        start_url="string",
        started_at=TIMESTAMP_TYPE,
    ),
)
API_PAGES = TableSpec(
    "api_pages",
    fields(
        fetch_id="bigint",
        run_id="bigint",
        url="string",
        fetched_at=TIMESTAMP_TYPE,
        status="int",
        body="string",
    ),
)
LAKE_OBJECTS = TableSpec(
    "lake_objects",
    fields(object_key="string", body="string", written_at=TIMESTAMP_TYPE),
)
PEOPLE_FEED = TableSpec(
    "people_feed",
    (
        *fields(
            row_id="bigint",
            batch_id="bigint",
            extracted_at=TIMESTAMP_TYPE,
            api_id="bigint",
        ),
        *PERSON_ATTRIBUTES,
    ),
)

# Warehouse tables.

PEOPLE = TableSpec(
    "people", (SURROGATE_ID, API_ID, *PERSON_ATTRIBUTES, *AUDIT_FIELDS), key=("api_id",)
)
PLANETS = TableSpec(
    "planets",
    (SURROGATE_ID, API_ID, *PLANET_TEXT_FIELDS, *AUDIT_FIELDS),
    key=("api_id",),
)
RAW_RECORDS = TableSpec(
    "raw_records",
    (
        SURROGATE_ID,
        Field("entity_type", "string", required=True, max_length=50),
        Field("api_id", "bigint", required=True),
        Field("raw_json", "string", required=True),
        Field("loaded_at", TIMESTAMP_TYPE),
    ),
    partition_by="entity_type",
)

GENDER_METRIC_FIELDS = fields(
    total_count="bigint",
    avg_height=MEASURE_TYPE,
    avg_mass=MEASURE_TYPE,
    min_height=MEASURE_TYPE,
    max_height=MEASURE_TYPE,
)
GENDER_STATS = TableSpec(
    "dm_gender_stats",
    (
        Field("gender", "string", required=True, max_length=20),
        *GENDER_METRIC_FIELDS,
        Field("updated_at", TIMESTAMP_TYPE),
    ),
    primary_key=("gender",),
)
TOP_CHARACTERS = TableSpec(
    "dm_top_characters",
    (
        Field("category", "string", required=True, max_length=50),
        Field("rank", "int", required=True),
        Field("name", "string", max_length=255),
        Field("value", MEASURE_TYPE),
        Field("gender", "string", max_length=20),
        Field("updated_at", TIMESTAMP_TYPE),
    ),
    primary_key=("category", "rank"),
)
EYE_COLOR_STATS = TableSpec(
    "dm_eye_color_stats",
    (
        Field("eye_color", "string", required=True, max_length=50),
        *fields(
            total_count="bigint", percentage=PERCENTAGE_TYPE, updated_at=TIMESTAMP_TYPE
        ),
    ),
    primary_key=("eye_color",),
)

MARTS = (GENDER_STATS, TOP_CHARACTERS, EYE_COLOR_STATS)
WAREHOUSE_TABLES = (PEOPLE, PLANETS, RAW_RECORDS, *MARTS)
