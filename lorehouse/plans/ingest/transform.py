"""Transform stage: flatten lake objects into rows."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame

from lorehouse.plans.ingest.quarantine import Screened, rejected_objects, screen_objects
from lorehouse.plans.ingest.records import normalize_people, normalize_planets
from lorehouse.schema import PERSON_ATTRIBUTES, PLANET_TEXT_FIELDS, names
from lorehouse.sources.lake import Lake

log = logging.getLogger(__name__)


def screen_people(objects: DataFrame, tolerated: Collection[str] = ()) -> Screened:
    """Flatten person objects and split them into accepted and rejected rows."""
    return screen_objects(
        normalize_people(objects, tolerated=tolerated),
        "api_id",
        *names(PERSON_ATTRIBUTES),
    )


def transform_people(
    objects: DataFrame,
    lake: Lake,
    strict: bool = False,
    tolerated: Collection[str] = (),
) -> Screened:
    """Flatten all person objects. Rejected objects overwrite the quarantine table, or fail a ``strict`` run."""
    return quarantine_or_fail(screen_people(objects, tolerated), lake, "people", strict)


def transform_planets(objects: DataFrame, lake: Lake, strict: bool = False) -> Screened:
    """Flatten all planet objects, handling rejected objects as in :func:`transform_people`."""
    validation = screen_objects(
        normalize_planets(objects), "api_id", *names(PLANET_TEXT_FIELDS)
    )
    return quarantine_or_fail(validation, lake, "planets", strict)


def quarantine_or_fail(
    validation: Screened, lake: Lake, entity: str, strict: bool
) -> Screened:
    """Overwrite the entity's quarantine table with the rejected objects. With ``strict``, raise first if there are any."""
    if strict:
        validation.require_all(f"objects under {entity}/")
    lake.table(rejected_objects(entity)).replace(validation.rejected)
    log.info(
        "transformed %d %s objects and rejected %d",
        validation.accepted_count,
        entity,
        validation.rejected_count,
    )
    return validation
