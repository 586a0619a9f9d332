"""Recover poverty records that fail to link because of mistyped household serial numbers."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from hearthline.execution import run_concurrently
from hearthline.models.stray_households import MatchRules, HouseholdMatcher
from hearthline.sources.schemas import POVERTY_PERSON_SCHEMA, SURVEY_PERSON_SCHEMA
from hearthline.sources.tables import read_table, save_table, write_csv, write_table
from hearthline.sources.versions import VersionedFolder


def run_unmatched_household_recovery(
    spark: SparkSession,
    survey_path: str,
    poverty_path: str,
    unmatched_path: str,
    output_dir: str,
    rules: MatchRules = MatchRules(),
    fit_weights: bool = False,
) -> DataFrame:
    """Publish and return the match ``outcomes``, one row per household in ``unmatched_path``.

    ``recovered_persons`` has the poverty file's schema and can be appended to it. ``unmatched_strays`` and
    ``unmatched_targets`` are written as CSV for manual review. With ``fit_weights``, matching uses a fitted
    probability instead of the score threshold, and the fitted weights are saved in the version metadata.
    """
    poverty, unmatched = (
        read_table(spark, path, POVERTY_PERSON_SCHEMA)
        for path in (poverty_path, unmatched_path)
    )
    matcher = HouseholdMatcher(
        read_table(spark, survey_path, SURVEY_PERSON_SCHEMA), poverty, unmatched, rules
    )
    with VersionedFolder(spark, output_dir).publish(rules=asdict(rules)) as draft:
        if fit_weights:
            match_results, weights = matcher.match_by_fitted_weights()
            draft.notes["weights"] = asdict(weights)
        else:
            match_results = matcher.match_by_score()
        outcomes = save_table(match_results, draft.table("outcomes"))
        unresolved = outcomes.where("status != 'matched'").select(
            "stray_serialno", "n_members", "status"
        )
        run_concurrently(
            spark,
            lambda: write_table(
                matcher.recovered_rows(outcomes), draft.table("recovered_persons")
            ),
            lambda: write_csv(unresolved, draft.table("unmatched_strays")),
            lambda: write_csv(
                matcher.unmatched_targets(outcomes), draft.table("unmatched_targets")
            ),
        )
    return outcomes
