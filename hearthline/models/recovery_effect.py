"""Measure how households recovered by fuzzy matching affect the poverty estimates.

Households dropped because of mistyped ids may differ from the rest, so excluding them can bias a rate. They share no
household or SPM unit with those already linked. Their units are therefore built from their own rows alone, and the two
groups are combined only when aggregating by scenario and state. This also avoids collisions between SPM units from two
deliveries that use the same ``spm_id``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from hearthline.execution import materialize, run_concurrently
from hearthline.functions.expressions import with_columns, alias_columns
from hearthline.key_list import KeyList
from hearthline.models.stray_households import MatchRules, HouseholdMatcher
from hearthline.operators.filing_units import build_unit_members
from hearthline.operators.linking import link_id, filter_files_by_link_ids
from hearthline.operators.resources import resources_for_scenarios, materialize_members
from hearthline.operators.results import get_scenario_names, with_taxid
from hearthline.parameters import DEFAULT_RULES, DependencyRules
from hearthline.sources.person_files import PersonFiles

_WEIGHTING_COLUMNS = ("st", "perwt")


def build_recovered_files(
    files: PersonFiles, stray_rows: DataFrame, match_rules: MatchRules = MatchRules()
) -> PersonFiles:
    """Build person files that link only the households matched to ``stray_rows`` by score."""
    matcher = HouseholdMatcher(files.survey, files.poverty, stray_rows, match_rules)
    recovered = materialize(matcher.recovered_rows(matcher.match_by_score()))
    return filter_files_by_link_ids(
        replace(files, poverty=recovered),
        KeyList(with_columns(recovered, link_id=link_id()), "link_id"),
    )


def poverty_rates_with_recovered_persons(
    files: PersonFiles,
    stray_rows: DataFrame,
    results: DataFrame,
    match_rules: MatchRules = MatchRules(),
    rules: DependencyRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute poverty rates per scenario and state for linked persons, recovered persons and both combined.

    Rates are weighted by ``perwt``, include persons of unknown status in the denominator, and are null for an empty
    group. ``rate_change`` is ``poverty_rate`` minus ``linked_rate``. ``n_untaxed`` counts the recovered persons whose
    SPM unit has no result yet: their resources are before federal tax until the calculator has processed their units.
    """
    linked, recovered, scenarios = run_concurrently(
        results.sparkSession,
        lambda: materialize_members(
            build_unit_members(files, rules), _WEIGHTING_COLUMNS
        ),
        lambda: materialize_members(
            build_unit_members(
                build_recovered_files(files, stray_rows, match_rules), rules
            ),
            _WEIGHTING_COLUMNS,
        ),
        lambda: get_scenario_names(results),
    )
    recovered_results = KeyList(recovered, "taxid").sift(with_taxid(results))
    persons = _outcomes(linked, results, scenarios, False).union(
        _outcomes(recovered, recovered_results, scenarios, True)
    )
    metrics = alias_columns(
        n_linked="count_if(NOT is_recovered)",
        n_recovered="count_if(is_recovered)",
        n_untaxed="count_if(is_recovered AND tax IS NULL)",
        recovered_share="sum(if(is_recovered, perwt, 0)) / sum(perwt)",
        linked_rate=_conditional_poverty_rate("NOT is_recovered"),
        recovered_rate=_conditional_poverty_rate("is_recovered"),
        poverty_rate=_conditional_poverty_rate("true"),
    )
    return with_columns(
        persons.groupBy("scenario", "st").agg(*metrics),
        rate_change="poverty_rate - linked_rate",
    )


def _outcomes(
    persons: DataFrame, results: DataFrame, scenarios: Sequence[str], is_recovered: bool
) -> DataFrame:
    outcomes = resources_for_scenarios(persons, results, scenarios)
    return outcomes.select(
        "scenario",
        *_WEIGHTING_COLUMNS,
        "tax",
        "poor",
        lit(is_recovered).alias("is_recovered"),
    )


def _conditional_poverty_rate(condition: str) -> str:
    return f"sum(if({condition} AND poor = 1, perwt, 0)) / sum(if({condition}, perwt, NULL))"
