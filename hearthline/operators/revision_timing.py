"""Point-in-time lookups and staleness checks between survey revisions and calculator runs.

All runs and revisions are included, even deletions and superseded revisions. Duplicate rows are counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthline.execution import materialize, run_concurrently
from hearthline.functions.expressions import with_columns, alias_columns
from hearthline.key_list import KeyList
from hearthline.operators.filing_units import build_unit_members
from hearthline.operators.linking import (
    drop_group_quarters,
    join_on_link_id,
    link_id,
    prefilter_by_serialno,
)
from hearthline.operators.results import (
    RESULT_KEY,
    explode_scenarios,
    get_scenario_names,
    with_taxid,
)
from hearthline.operators.scope import scope_to_households
from hearthline.operators.temporal import as_of_join, count_covering_intervals
from hearthline.parameters import DEFAULT_RULES, DependencyRules
from hearthline.skew import join_lookup
from hearthline.sources.person_files import PersonFiles
from hearthline.sources.schemas import SURVEY_KEY

_TRANSIT_TIME_COLUMNS = ("issued_at", "received_at")


def get_results_as_of_revisions(
    files: PersonFiles,
    revisions: DataFrame,
    results: DataFrame,
    rules: DependencyRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the result for the revised person's unit as of the issue time, per revision and scenario.

    ``taxid`` is the unit before any revision, or null for an unlinked person. ``computed_at`` and ``combined`` come
    from the most recently computed run received by that time, so a late-arriving older run does not replace it.
    ``next_computed_at`` is the time of the unit's first run after the revision arrived; null means the result is stale.
    Units are built only for revised households, and only their runs are shuffled.
    """
    unit_revisions, scenarios = run_concurrently(
        results.sparkSession,
        lambda: materialize(
            _with_units(
                revisions.select("revision_id", *SURVEY_KEY, *_TRANSIT_TIME_COLUMNS),
                files,
                rules,
            )
        ),
        lambda: get_scenario_names(results),
    )
    runs = KeyList(unit_revisions, "taxid").sift(with_taxid(results))
    runs = materialize(
        runs.select(*RESULT_KEY, "computed_at", "received_at", "combined").distinct()
    )
    exploded = explode_scenarios(unit_revisions, scenarios)
    result_cols = ["computed_at", "combined"]
    as_of_results = as_of_join(
        exploded,
        runs,
        RESULT_KEY,
        "issued_at",
        "received_at",
        result_cols,
        best_by="computed_at",
    )
    next_runs = with_columns(runs, next_computed_at="computed_at")
    next_run_cols = ["next_computed_at"]
    joined = as_of_join(
        as_of_results,
        next_runs,
        RESULT_KEY,
        "received_at",
        "computed_at",
        next_run_cols,
        "forward",
        inclusive=False,
    )
    return joined.select("revision_id", *RESULT_KEY, *result_cols, *next_run_cols)


def _with_units(
    revisions: DataFrame, files: PersonFiles, rules: DependencyRules
) -> DataFrame:
    """Deduplicate revisions and add the ``taxid`` of the linked person whose survey key matches exactly."""
    deduplicated = materialize(revisions.distinct())
    link_ids = KeyList(with_columns(deduplicated, link_id=link_id()), "link_id")
    scoped_files, _ = scope_to_households(files, link_ids)
    survey_keys = (
        drop_group_quarters(prefilter_by_serialno(files.survey, link_ids))
        .select(*SURVEY_KEY)
        .distinct()
    )
    members = build_unit_members(scoped_files, rules).select("link_id", "taxid")
    unit_lookup = join_on_link_id(with_columns(survey_keys, link_id=link_id()), members)
    return join_lookup(
        deduplicated, unit_lookup.drop("link_id"), SURVEY_KEY, spread_by="revision_id"
    ).drop(*SURVEY_KEY)


def runs_during_transit(
    survey: DataFrame,
    relationships: DataFrame,
    revisions: DataFrame,
    results: DataFrame,
) -> DataFrame:
    """Count runs computed while a revision for their state was issued but not yet received, per scenario and state.

    Of ``n_runs`` total runs, ``n_exposed`` overlap at least one in-transit revision. ``n_overlaps`` counts the
    run-revision pairs, and ``max_in_transit`` is the maximum number of revisions overlapping a single run.
    ``n_stale`` counts runs that overlap a revision of their own household and therefore used outdated responses.
    A revision with a null state falls back to the revised person's state, and overlaps no runs if none is found.
    """
    transit_intervals = materialize(_with_states(revisions, survey))
    runs = materialize(
        results.select(
            "scenario", "st", "serial", "unit_code", "computed_at"
        ).distinct()
    )

    def count_overlaps(df: DataFrame, intervals: DataFrame, *keys: str) -> DataFrame:
        run_counts = df.groupBy("scenario", *keys, "computed_at").agg(
            *alias_columns(n="count(*)")
        )
        return count_covering_intervals(
            run_counts,
            intervals,
            keys,
            "computed_at",
            *_TRANSIT_TIME_COLUMNS,
            name="in_transit",
        )

    def count_household_overlaps() -> DataFrame:
        household_intervals = materialize(
            _with_serials(transit_intervals, relationships)
        )
        return count_overlaps(
            KeyList(household_intervals, "serial").sift(runs),
            household_intervals,
            "serial",
            "st",
        )

    state_overlaps, household_overlaps = run_concurrently(
        runs.sparkSession,
        lambda: count_overlaps(runs, transit_intervals, "st"),
        count_household_overlaps,
    )
    stale_counts = household_overlaps.where("in_transit > 0").select(
        "scenario", "st", *alias_columns(stale="n")
    )
    return (
        state_overlaps.unionByName(stale_counts, allowMissingColumns=True)
        .groupBy("scenario", "st")
        .agg(
            *alias_columns(
                n_runs="sum(n)",
                n_exposed="sum(if(in_transit > 0, n, 0))",
                n_overlaps="sum(n * in_transit)",
                max_in_transit="max(in_transit)",
                n_stale="coalesce(sum(stale), 0)",
            )
        )
    )


def _with_states(revisions: DataFrame, survey: DataFrame) -> DataFrame:
    deduplicated = materialize(
        revisions.select(
            "revision_id", *SURVEY_KEY, "st", *_TRANSIT_TIME_COLUMNS
        ).distinct()
    )
    missing_state = deduplicated.where("st IS NULL").drop("st")
    persons = prefilter_by_serialno(
        survey, KeyList(with_columns(missing_state, link_id=link_id()), "link_id")
    )
    enriched = join_lookup(
        missing_state,
        persons.select(*SURVEY_KEY, "st").distinct(),
        SURVEY_KEY,
        "revision_id",
        "inner",
    )
    return deduplicated.where("st IS NOT NULL").unionByName(enriched)


def _with_serials(transit_intervals: DataFrame, relationships: DataFrame) -> DataFrame:
    """Return one row per revision and ``serial`` that its household maps to in the relationship file."""
    intervals = with_columns(transit_intervals, household=link_id("serialno", "0"))
    household_serials = relationships.select(
        "serial", link_id("cbserial", "0").alias("household")
    )
    serial_lookup = KeyList(intervals, "household").sift(household_serials).distinct()
    return join_lookup(
        intervals, serial_lookup, ["household"], "revision_id", "inner"
    ).select("serial", "st", *_TRANSIT_TIME_COLUMNS)
