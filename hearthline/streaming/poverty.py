"""State poverty rates for every scenario, updated incrementally as calculator results arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType, StructType

from hearthline.execution import materialize, run_concurrently
from hearthline.functions.expressions import with_columns, alias_columns
from hearthline.functions.money import to_cents
from hearthline.key_list import KeyList
from hearthline.operators.resources import outcome_columns, materialize_members
from hearthline.operators.results import (
    RESULT_KEY,
    get_current_results,
    explode_scenarios,
    get_scenario_names,
)
from hearthline.skew import join_lookup
from hearthline.sources.keyed_table import KeyedTable
from hearthline.sources.schemas import (
    CURRENT_RESULT_SCHEMA,
    DOUBLE,
    INT,
    LONG,
    STRING,
    required,
)
from hearthline.sources.snapshot_table import SnapshotTable
from hearthline.sources.sorted_tables import get_or_create_sorted_tables
from hearthline.streaming.job import StreamJob, sum_by_key

# Weights are repeatedly added and subtracted, so use decimals to avoid accumulating rounding error.
_WEIGHT_TYPE = DecimalType(28, 10)
_COUNT_COLUMNS = ("n_persons", "n_poor")
_WEIGHT_COLUMNS = ("population", "poor_population", "deep_population")
_RATES_SCHEMA = StructType(
    required(STRING, "scenario")
    + required(INT, "st")
    + required(LONG, *_COUNT_COLUMNS)
    + required(DOUBLE, "poverty_rate", "deep_rate")
    + required(_WEIGHT_TYPE, *_WEIGHT_COLUMNS)
)


class ScenarioPoverty(StreamJob):
    """Maintain poverty rates from a stream of scenario results. ``members`` is static and stored on first start.

    Each scenario is initialized with zero tax for everyone. Each batch then finds the SPM units whose tax
    changed and updates the rates with the resulting deltas for their members.
    """

    def __init__(self, members: DataFrame, work_dir: str) -> None:
        spark = members.sparkSession
        super().__init__(
            work_dir, SnapshotTable(spark, f"{work_dir}/rates", _RATES_SCHEMA)
        )
        self._results = KeyedTable(
            spark,
            f"{work_dir}/results",
            CURRENT_RESULT_SCHEMA,
            RESULT_KEY,
            ["computed_at"],
            "taxid",
        )
        self._population = get_or_create_sorted_tables(
            spark, f"{work_dir}/population", lambda: _build_population_lookups(members)
        )

    def commit(self, batch_df: DataFrame, version: int) -> None:
        new_results = materialize(get_current_results(batch_df))
        existing_scenarios = self._results.notes(before=version).get("scenarios", [])
        new_scenarios = sorted(
            set(get_scenario_names(new_results)) - set(existing_scenarios)
        )
        deltas, _ = run_concurrently(
            batch_df.sparkSession,
            lambda: self._moves(new_results, version),
            lambda: self._results.upsert(
                new_results, version, scenarios=existing_scenarios + new_scenarios
            ),
        )
        dfs = [self.output.read(before=version), deltas]
        if new_scenarios:
            dfs.append(explode_scenarios(self._population["untaxed"], new_scenarios))
        rates = with_columns(
            sum_by_key(dfs, ["scenario", "st"], [*_COUNT_COLUMNS, *_WEIGHT_COLUMNS]),
            poverty_rate="try_divide(CAST(poor_population AS DOUBLE), population)",
            deep_rate="try_divide(CAST(deep_population AS DOUBLE), population)",
        )
        self.output.replace(rates, version)

    def read(self) -> DataFrame:
        return self.output.read().drop(*_WEIGHT_COLUMNS)

    def _moves(self, new_results: DataFrame, version: int) -> DataFrame:
        """Compute the deltas per scenario and state, reading only the SPM units affected by ``new_results``."""
        affected_spm_ids = KeyList(
            KeyList(new_results, "taxid").seek(
                self._population["overlaps_by_tax_unit"]
            ),
            "spm_id",
        )
        overlaps = affected_spm_ids.seek(self._population["overlaps_by_spm_unit"])
        stored_results = self._results.history(
            matching=KeyList(overlaps, "taxid"), before=version
        )
        families = affected_spm_ids.seek(self._population["families"])
        changed_families = join_lookup(
            families,
            _compute_tax_changes(stored_results, new_results, overlaps),
            ["spm_id"],
            spread_by="*",
            how="inner",
        )
        signed_tax_expr = "inline(array(struct(1 AS sign, new_tax AS tax_cents), struct(-1 AS sign, old_tax AS tax_cents)))"
        return _aggregate_poverty_totals(
            changed_families.selectExpr("*", signed_tax_expr), ["scenario", "st"]
        )


def _build_population_lookups(members: DataFrame) -> dict[str, tuple[DataFrame, str]]:
    """Build the lookup tables that batches need from ``members``, each paired with its lookup key."""
    persons = materialize_members(members, ["st", "perwt"])
    grouped_persons = persons.groupBy("spm_id", "st", "pretax_cents", "threshold_cents")
    families = grouped_persons.agg(*alias_columns(n="count(*)", weight="sum(perwt)"))
    overlaps = persons.where("kept").select("taxid", "spm_id").distinct()
    return {
        "families": (families, "spm_id"),
        "overlaps_by_tax_unit": (overlaps, "taxid"),
        "overlaps_by_spm_unit": (overlaps, "spm_id"),
        "untaxed": (
            _aggregate_poverty_totals(
                with_columns(families, sign="1", tax_cents="0"), ["st"]
            ),
            "st",
        ),
    }


def _compute_tax_changes(
    stored_results: DataFrame, new_results: DataFrame, overlaps: DataFrame
) -> DataFrame:
    """Return ``old_tax`` and ``new_tax``, in cents, for each scenario and SPM unit whose tax ``new_results`` changes."""
    runs = with_columns(stored_results, known_at="computed_at").unionByName(
        new_results, allowMissingColumns=True
    )
    return (
        with_columns(runs, tax=to_cents("combined"))
        .join(overlaps, "taxid")
        .groupBy(*RESULT_KEY, "spm_id")
        .agg(
            *alias_columns(
                old_tax="max_by(tax, known_at)", new_tax="max_by(tax, computed_at)"
            )
        )
        .groupBy("scenario", "spm_id")
        .agg(*alias_columns(old_tax="sum(old_tax)", new_tax="sum(new_tax)"))
        .where("old_tax IS DISTINCT FROM new_tax")
    )


def _aggregate_poverty_totals(
    families: DataFrame, group_columns: list[str]
) -> DataFrame:
    """Sum person counts and weights by poverty status after ``tax_cents``, multiplying each family's values by ``sign``."""
    weight_expr = f"CAST(sign * weight AS {_WEIGHT_TYPE.simpleString()})"
    signed_df = with_columns(
        families, **outcome_columns("tax_cents"), n="sign * n", weight=weight_expr
    )
    return signed_df.groupBy(*group_columns).agg(
        *alias_columns(
            n_persons="sum(n)",
            n_poor="sum(if(poor = 1, n, 0))",
            population="sum(weight)",
            poor_population="sum(if(poor = 1, weight, 0))",
            deep_population="sum(if(deep = 1, weight, 0))",
        )
    )
