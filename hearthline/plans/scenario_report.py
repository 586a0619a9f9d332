"""Report poverty by scenario and state, using only a saved build and the merged results.

Units are not rebuilt, so results join to exactly the units that were exported, regardless of the rules that built them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthline.execution import materialize, run_concurrently
from hearthline.functions.aggregates import share_where
from hearthline.functions.expressions import alias_columns
from hearthline.operators.filing_units import IS_HEAD
from hearthline.operators.poverty import aggregate_gaps_by_state
from hearthline.operators.resources import aftertax_resources, scenario_resources
from hearthline.operators.results import (
    result_coverage,
    get_scenario_names,
    with_amounts,
)
from hearthline.operators.unit_records import validate_units
from hearthline.plans.result_store import ResultStore
from hearthline.plans.unit_build import SavedBuild
from hearthline.sources.schemas import PERSON_KEY
from hearthline.sources.tables import write_csv
from hearthline.sources.versions import VersionedFolder

_GROUP_COLUMNS = ["scenario", "st"]
_OUTCOME_COLUMNS = (
    "scenario",
    *PERSON_KEY,
    "st",
    "taxid",
    "spm_id",
    "perwt",
    "tax",
    "resources",
    "poor",
    "deep",
)
_UNIT_COUNT_COLUMNS = ["n_units", "n_units_with_tax"]


def run_scenario_report(
    spark: SparkSession, build_dir: str, store_dir: str, output_dir: str
) -> DataFrame:
    """Publish ``person_outcomes``, ``result_coverage`` and ``figures``, and return ``figures``.

    ``figures`` holds metrics per scenario and state: counts of persons, units and units with a non-null tax; the poverty
    and deep-poverty rates and the poverty gap; and the poverty rate based on the calculator's after-tax incomes.
    """
    build = SavedBuild(spark, build_dir)
    persons = build.persons()
    results = materialize(ResultStore(spark, store_dir).read())
    scenarios = get_scenario_names(results)
    outcomes, aftertax_outcomes = run_concurrently(
        spark,
        lambda: scenario_resources(
            persons, results, [*PERSON_KEY, "st", "perwt", "wt"], stored=True
        ),
        lambda: aftertax_resources(persons, results, scenarios, ["st", "perwt"]),
    )

    rate_exprs = {
        "poverty_rate": share_where("poor = 1", "perwt"),
        "deep_rate": share_where("deep = 1", "perwt"),
    }
    unit_heads = persons.where(f"kept AND {IS_HEAD}").select("taxid", "st")
    unit_count_exprs = alias_columns(
        n_units="count(*)", n_units_with_tax="count(amount)"
    )
    metrics = (
        outcomes.groupBy(*_GROUP_COLUMNS)
        .agg(*alias_columns(n_persons="count(*)", **rate_exprs))
        .join(
            with_amounts(unit_heads, results, scenarios)
            .groupBy(*_GROUP_COLUMNS)
            .agg(*unit_count_exprs),
            _GROUP_COLUMNS,
            "left",
        )
        .join(aggregate_gaps_by_state(outcomes), _GROUP_COLUMNS)
        .join(
            aftertax_outcomes.groupBy(*_GROUP_COLUMNS).agg(
                *alias_columns(aftertax_poverty_rate=rate_exprs["poverty_rate"])
            ),
            _GROUP_COLUMNS,
            "left",
        )
        .fillna(0, _UNIT_COUNT_COLUMNS)
        .select(
            *_GROUP_COLUMNS,
            "n_persons",
            *_UNIT_COUNT_COLUMNS,
            *rate_exprs,
            "gap",
            "aftertax_poverty_rate",
        )
    )
    coverage = result_coverage(validate_units(persons), results, scenarios).drop(
        "n_runs"
    )

    with VersionedFolder(spark, output_dir).publish(build=build.version.path) as draft:

        def write_metrics() -> DataFrame:
            materialized_metrics = materialize(metrics)
            write_csv(materialized_metrics, draft.table("figures"))
            return materialized_metrics

        return run_concurrently(
            spark,
            write_metrics,
            lambda: write_csv(
                outcomes.select(*_OUTCOME_COLUMNS), draft.table("person_outcomes")
            ),
            lambda: write_csv(coverage, draft.table("result_coverage")),
        )[0]
