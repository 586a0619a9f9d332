"""Aggregate members into one record per tax unit, using the tax calculator's variable names.

``variant`` lists the columns that identify versions of a household, as in tax unit assignment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthline.execution import materialize
from hearthline.functions.aggregates import pick_where, sum_or_zero, weighted_mean
from hearthline.functions.expressions import (
    Expression,
    column,
    with_columns,
    alias_columns,
)
from hearthline.functions.scalars import recode, row_sum
from hearthline.operators.filing_units import IS_HEAD, IS_NON_PAYER, IS_SPOUSE
from hearthline.operators.ordering import with_sequential_id
from hearthline.parameters import DEFAULT_OPTIONS, BuildOptions, DependencyRules
from hearthline.sources.schemas import TAX_UNIT_SCHEMA

UNIT_KEY = ("serial", "taxid")
HEAD_CONTEXT = ("st", "survey_year")

ROLE_COUNTS = {
    "n_heads": f"count_if({IS_HEAD})",
    "n_spouses": f"count_if({IS_SPOUSE})",
    "n_without_role": "count_if(payer_id IS NULL)",
}

# Rejection reason -> role count condition that excludes a unit from the calculator. The first match is reported.
REJECTION_CONDITIONS = {
    "missing_role": "n_without_role > 0",
    "multiple_spouses": "n_spouses > 1",
    "all_dependents": "n_heads + n_spouses = 0",
    "no_single_head": "n_heads != 1",
}

# Unit variable -> source person column. Amounts from the head's SPM unit are copied in full,
# even when several tax units share them.
HEAD_COLUMN_MAP = {
    "mar_p": "mar",
    "widow_p": "marhw",
    "wt_p": "perwt",
    "age_head": "age",
    "blind_head": "blind",
    "e00200p_working": "wagp",
    "e00900p_working": "semp",
    "f2441": "spm_childcarexpns",
    "snap_ben": "spm_snapsub",
    "housing_ben": "spm_caphousesub",
}
SPOUSE_COLUMN_MAP = {
    "age_spouse": "age",
    "blind_spouse": "blind",
    "e00200s": "wagp",
    "e00900s": "semp",
    "wt_s": "perwt",
}

# Unit variable -> income column summed over all members.
EARNINGS_COLUMN_MAP = {"e00200": "wagp", "e00900": "semp"}
OTHER_INCOME_COLUMN_MAP = {
    "e00300": "intp",
    "e02400": "ssp",
    "e01500": "retp",
    "ssi_ben": "ssip",
    "tanf_ben": "pap",
}

# The calculator's filing status codes. Married filing separately (3) cannot be inferred from the survey responses.
SINGLE = 1
JOINT = 2
HEAD_OF_HOUSEHOLD = 4
SURVIVING_SPOUSE = 5


def validate_units(members: DataFrame, variant: Sequence[str] = ()) -> DataFrame:
    """Return one row per tax unit with its role counts and a ``status`` of ``kept`` or the rejection reason."""
    counts = members.groupBy(*UNIT_KEY, *variant).agg(
        *alias_columns(unit_size="count(*)", **ROLE_COUNTS)
    )
    status = recode(REJECTION_CONDITIONS, "kept").alias("status")
    return counts.select(*variant, "taxid", "unit_size", "n_heads", "n_spouses", status)


def build_unit_records(
    members: DataFrame,
    options: BuildOptions = DEFAULT_OPTIONS,
    variant: Sequence[str] = (),
) -> DataFrame:
    """Return one row per kept unit with the calculator variables, ``serial`` and the head's ``st`` and ``survey_year``.

    Head, spouse, income and composition variables are computed in a single aggregation, which needs no shuffle
    after the unit build. Spouse variables are null for units without a spouse.
    """
    is_head = column(IS_HEAD)
    is_spouse = column(IS_SPOUSE)
    totals = (
        members.where("kept")
        .groupBy(*UNIT_KEY, *variant)
        .agg(
            *alias_columns(
                has_spouse=f"any({IS_SPOUSE})",
                **{name: pick_where(is_head, name) for name in HEAD_CONTEXT},
                **{
                    name: pick_where(is_head, source_col)
                    for name, source_col in HEAD_COLUMN_MAP.items()
                },
                **{
                    name: pick_where(is_spouse, source_col)
                    for name, source_col in SPOUSE_COLUMN_MAP.items()
                },
                **{
                    name: sum_or_zero(source_col)
                    for name, source_col in (
                        EARNINGS_COLUMN_MAP | OTHER_INCOME_COLUMN_MAP
                    ).items()
                },
                **_composition_aggregates(options.rules),
            )
        )
    )
    filer_wages = row_sum("e00200p_working", "e00200s")
    filer_business_income = row_sum("e00900p_working", "e00900s")
    records = with_columns(
        totals,
        flpdyr=f"{options.tax_year}",
        e00200_working=filer_wages,
        e00900_working=filer_business_income,
        agi=" + ".join(EARNINGS_COLUMN_MAP | OTHER_INCOME_COLUMN_MAP),
        agi_working=filer_wages
        + filer_business_income
        + column(" + ".join(OTHER_INCOME_COLUMN_MAP)),
        # The calculator requires head + spouse to equal the unit total, so assign dependents' earnings to the head.
        e00200p="e00200 - coalesce(e00200s, 0)",
        e00900p="e00900 - coalesce(e00900s, 0)",
        mars=_filing_status_expr(),
        s006=row_sum("wt_p", "wt_s"),
    )
    return records.selectExpr(*variant, "serial", *HEAD_CONTEXT, *TAX_UNIT_SCHEMA.names)


def _composition_aggregates(rules: DependencyRules) -> dict[str, Expression]:
    return {
        "unit_size": "count(*)",
        "wt": "sum(perwt)",
        "xtot": f"count_if({IS_NON_PAYER})",
        "elderly_dependents": f"count_if({IS_NON_PAYER} AND age > {rules.elderly_above_age})",
        "eic_working": "sum(eic_eligible)",
        "eic": f"least(sum(eic_eligible), {rules.eic_max_children})",
        "n24": "sum(ctc_eligible)",
        "nu06": "count_if(age < 6)",
        "nu13": "count_if(age < 13)",
        "nu1820": "count_if(age IN (18, 19, 20))",
        "n21": "count_if(age >= 21)",
        "dsi": "max(dsi_eligible)",
    }


def _filing_status_expr() -> Expression:
    status_conditions = {
        SURVIVING_SPOUSE: "mar_p = 2 AND widow_p = 1 AND eic > 0",
        JOINT: "has_spouse",
        HEAD_OF_HOUSEHOLD: "mar_p IN (2, 3, 4, 5) AND xtot > 0",
    }
    return recode(status_conditions, default=SINGLE)


def fill_numeric_nulls(units: DataFrame) -> DataFrame:
    """Fill nulls in numeric columns with 0, as the calculator requires. Filing status must be derived first."""
    return units.fillna(0)


def assign_record_ids(
    units: DataFrame, first_recid: int = 1, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the calculator variables and ``keep`` columns, and add a gapless sequential ``recid`` in ``taxid`` order."""
    # Materialize first so that sampling for range boundaries does not recompute the aggregation.
    return with_sequential_id(
        materialize(units.selectExpr(*TAX_UNIT_SCHEMA.names, *keep)),
        ["taxid"],
        "recid",
        first_recid,
    )


def summarize_by_filing_status(units: DataFrame) -> DataFrame:
    """Summarize units, persons and income by state and filing status. Units are weighted by the head's weight only."""
    return units.groupBy("st", "mars").agg(
        *alias_columns(
            n_units="count(*)",
            n_persons="sum(unit_size)",
            weighted_units="sum(wt_p)",
            total_agi="sum(agi)",
            mean_agi=weighted_mean("agi", "wt_p"),
        )
    )
