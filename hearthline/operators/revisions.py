"""Apply revisions (updates, late-arriving inserts and deletes) to the survey file."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, max_by, struct

from hearthline.functions.expressions import with_columns, alias_columns
from hearthline.functions.replicates import (
    REPLICATE_COLUMNS,
    packed_weights,
    unpacked_weights,
)
from hearthline.functions.scalars import recode
from hearthline.sources.person_files import PersonFiles
from hearthline.sources.schemas import SURVEY_KEY, SURVEY_PERSON_SCHEMA

# Sort columns that determine a person's latest revision, regardless of arrival order.
REVISION_ORDER = ("issued_at", "revision_id")


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision for each person."""
    payload = expr(
        f"struct({', '.join(name for name in revisions.columns if name not in SURVEY_KEY)})"
    )
    latest = revisions.groupBy(*SURVEY_KEY).agg(
        max_by(payload, struct(*REVISION_ORDER)).alias("latest")
    )
    return latest.select(*SURVEY_KEY, "latest.*")


def merge_revisions(survey: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the revised columns, applied ``revision_id`` and its ``effect`` for each person in either table.

    The effect is ``unchanged``, ``inserted``, ``updated``, ``deleted``, or ``absent`` for a delete with no
    matching survey record. Survey rows are treated as the oldest revision, so a single aggregation
    both deduplicates them and applies the changes.
    """
    response_cols = [
        name
        for name in SURVEY_PERSON_SCHEMA.names
        if name not in (*SURVEY_KEY, *REPLICATE_COLUMNS)
    ]
    payload_cols = alias_columns(
        answers=f"struct({', '.join(response_cols)})", weights=packed_weights()
    )
    original = survey.select(*SURVEY_KEY, *payload_cols)
    changes = revisions.select(
        *SURVEY_KEY, *payload_cols, "change_kind", *REVISION_ORDER
    )
    sort_key = struct(*REVISION_ORDER)
    latest_exprs = {
        name: max_by(name, sort_key)
        for name in ("revision_id", "change_kind", "answers", "weights")
    }
    persons = (
        original.unionByName(changes, allowMissingColumns=True)
        .groupBy(*SURVEY_KEY)
        .agg(*alias_columns(existed="any(revision_id IS NULL)", **latest_exprs))
    )
    effect_conditions = {
        "updated": "change_kind = 'upsert' AND existed",
        "inserted": "change_kind = 'upsert'",
        "deleted": "change_kind = 'delete' AND existed",
        "absent": "change_kind = 'delete'",
    }
    revised = with_columns(
        persons, effect=recode(effect_conditions, default="unchanged")
    )
    return revised.selectExpr(
        *SURVEY_KEY, "answers.*", *unpacked_weights("weights"), "revision_id", "effect"
    )


def apply_revisions(files: PersonFiles, latest_revisions: DataFrame) -> PersonFiles:
    """Return ``files`` with :func:`get_latest_revisions` output applied to the survey.

    The survey should already be deduplicated.
    """
    unchanged = files.survey.join(latest_revisions, list(SURVEY_KEY), "left_anti")
    upserts = latest_revisions.where("change_kind = 'upsert'").selectExpr(
        *unchanged.columns
    )
    return replace(files, survey=unchanged.union(upserts))
