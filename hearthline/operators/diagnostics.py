"""Diagnostic tables for validating record linkage and tax unit construction. Rejected units are always included."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number, try_divide, when

from hearthline.functions.aggregates import share_where, sum_or_zero, sum_where
from hearthline.functions.expressions import with_columns, alias_columns
from hearthline.functions.groups import age_group
from hearthline.functions.scalars import row_sum
from hearthline.functions.text import concat_text, zero_pad
from hearthline.operators.filing_units import IS_NON_PAYER, IS_SPOUSE, UNIT_CODES
from hearthline.operators.linking import (
    TABLE_NAMES,
    drop_group_quarters,
    join_on_link_id,
    link_id,
    link_persons,
    union_source_rows,
)
from hearthline.operators.tabulation import (
    frequency,
    histogram,
    stack_breakdowns,
    weighted_count,
    with_share,
    with_totals,
)
from hearthline.operators.unit_records import UNIT_KEY
from hearthline.sources.person_files import PersonFiles
from hearthline.sources.schemas import INCOME_SOURCES, PERSON_KEY, SURVEY_KEY


def link_audit(files: PersonFiles) -> DataFrame:
    """Account for every input row, by file and year: repeat, not a housing unit, ambiguous, linked or unmatched.

    Copies are counted, then persons per key, so neither a much-repeated row nor a much-shared key is ever gathered.
    """
    keys = ("link_id", "survey_year")
    deduplicated = frequency(
        union_source_rows(files),
        ["source_table", "household_id", "in_housing_unit", *keys],
        "n_copies",
    )
    is_linked = " AND ".join(f"{table}_persons = 1" for table in TABLE_NAMES)
    aggregations, outcomes = {}, []
    for table in TABLE_NAMES:
        is_from_table = f"source_table = '{table}'"
        n_persons = f"{table}_persons"
        aggregations[f"{table}_repeats"] = f"sum(if({is_from_table}, n_copies - 1, 0))"
        aggregations[f"{table}_outside"] = (
            f"count_if({is_from_table} AND NOT in_housing_unit)"
        )
        aggregations[n_persons] = f"count_if({is_from_table} AND in_housing_unit)"
        counts = {
            "repeat": f"{table}_repeats",
            "not_housing_unit": f"{table}_outside",
            "ambiguous": f"if({n_persons} > 1, {n_persons}, 0)",
            "linked": f"if({is_linked}, 1L, 0)",
            "unmatched": f"if({n_persons} = 1 AND NOT ({is_linked}), 1L, 0)",
        }
        outcomes += [
            f"struct('{table}' AS source_table, '{name}' AS outcome, {n} AS n)"
            for name, n in counts.items()
        ]
    counts_by_key = deduplicated.groupBy(*keys).agg(*alias_columns(**aggregations))
    outcome_counts = counts_by_key.selectExpr(
        "survey_year", f"inline(array({', '.join(outcomes)}))"
    ).where("n > 0")
    return outcome_counts.groupBy("source_table", "survey_year", "outcome").agg(
        *alias_columns(n_rows="sum(n)")
    )


def link_rates(files: PersonFiles) -> DataFrame:
    """Return the count and weighted link rate of survey respondents in housing units, by state and age group.

    Uneven rates mean that estimates from linked persons need their weights recalibrated.
    """
    respondents = (
        drop_group_quarters(files.survey)
        .select(*SURVEY_KEY, "st", "pwgtp", *alias_columns(age="agep"))
        .distinct()
    )
    linked = link_persons(files).select("link_id", *alias_columns(linked="true"))
    return (
        join_on_link_id(with_columns(respondents, link_id=link_id()), linked, "left")
        .groupBy("st", age_group().alias("age_recode"))
        .agg(
            *alias_columns(
                n_persons="count(*)",
                n_linked="count(linked)",
                linked_share=share_where("linked", "pwgtp"),
            )
        )
    )


def tax_unit_rosters(members: DataFrame) -> DataFrame:
    """Return one row per member, numbered within their unit (payers first), with the unit's size and total income.

    ``income_share`` is null when the unit's total income is 0.
    """
    unit_window = Window.partitionBy(*UNIT_KEY)
    income = row_sum(*INCOME_SOURCES)
    roster_columns = alias_columns(
        member_no=row_number().over(unit_window.orderBy(desc("payer"), "pernum")),
        unit_size=count("*").over(unit_window),
        unit_income=F.sum(income).over(unit_window),
        income_share=try_divide(income, F.sum(income).over(unit_window)),
    )
    return members.select(
        "taxid", "kept", *PERSON_KEY, "payer_id", "dependent_rule", *roster_columns
    )


def unit_diagnostics(members: DataFrame) -> DataFrame:
    """Compute six unit construction frequency tables in one pass, stacked as ``check_name``, ``item`` and ``n``."""
    unit_window = Window.partitionBy(*UNIT_KEY)
    # Set the filer count on only one member per unit, so units and persons can be counted in the same pass.
    n_filers = expr(f"count_if(({IS_NON_PAYER}) IS NOT TRUE)").over(unit_window)
    annotated = with_columns(
        members,
        unit_code=f"provisional_taxid % {UNIT_CODES}",
        n_filers=when(col("pernum") == F.min("pernum").over(unit_window), n_filers),
    )
    group_columns = [
        "unit_code",
        "subfam",
        "payer_id",
        "mar",
        "relate",
        "n_filers",
        "dephh",
        "dependent_rule",
    ]
    checks = {
        "key_suffix": zero_pad("unit_code", 5),
        "subfam": concat_text("subfam"),
        "role_marital": concat_text("payer_id", "mar", separator="|"),
        "unmarried_spouse": when(
            expr(f"{IS_SPOUSE} AND mar IN (2, 3, 4, 5)"), concat_text("relate")
        ),
        "filers_per_unit": "CAST(n_filers AS STRING)",
        "all_dependent_rule": when(expr("dephh = 1"), concat_text("dependent_rule")),
    }
    items = stack_breakdowns(
        frequency(annotated, group_columns), checks, "check_name", "item"
    ).where("item IS NOT NULL")
    return items.groupBy("check_name", "item").agg(*alias_columns(n="sum(n)"))


def dependent_householder_sizes(members: DataFrame) -> DataFrame:
    """Count householders in all-dependent units by their family size before unit splitting."""
    return with_share(
        frequency(members.where("relate = 1 AND dephh = 1"), ["taxsize"]), "n"
    )


def unpartnered_profile(members: DataFrame) -> DataFrame:
    """Count persons who live with family but without a partner, by family size, by subfamily and overall."""
    unpartnered = members.where("sploc = 0 AND famsize != 1")
    breakdowns = {"famsize": "famsize", "subfam": "subfam", "all": "0"}
    return weighted_count(
        stack_breakdowns(unpartnered, breakdowns, "breakdown", "level"),
        ["breakdown", "level"],
    )


def population_age_profile(persons: DataFrame) -> DataFrame:
    """Return the unweighted and weighted age histogram of linked persons, with the total population on every row."""
    bins = histogram(persons, "age", weight="perwt").withColumnsRenamed(
        {"n": "n_persons", "weight": "population"}
    )
    return with_totals(bins, total_population="sum(population)")


def income_reconciliation(members: DataFrame) -> DataFrame:
    """Split total person income between kept and rejected units, by state and income source."""
    amounts = {
        name: f"struct(sum({name}) AS plain, sum({name} * perwt) AS weighted)"
        for name in INCOME_SOURCES
    }
    totals = members.groupBy("st", "kept").agg(*alias_columns(**amounts))
    return (
        stack_breakdowns(
            totals, {name: name for name in INCOME_SOURCES}, "income_source", "total"
        )
        .groupBy("st", "income_source")
        .agg(
            *alias_columns(
                person_total=sum_or_zero("total.plain"),
                kept_total=sum_where("kept", "total.plain"),
                rejected_total=sum_where("NOT kept", "total.plain"),
                weighted_rejected=sum_where("NOT kept", "total.weighted"),
            )
        )
    )


def unit_overlap_profile(members: DataFrame) -> DataFrame:
    """Count SPM units by how many of their tax units are kept, are rejected, or span multiple SPM units.

    Tax units in the same SPM unit each receive a copy of its benefits; a spanning unit's tax is double-counted.
    """
    population_totals = alias_columns(
        n_persons="sum(n_persons)", population="sum(population)"
    )
    overlaps = weighted_count(members, [*UNIT_KEY, "kept", "spm_id"])
    counts = {
        "n_kept": "count_if(kept)",
        "n_rejected": "count_if(NOT kept)",
        "n_spanning": "count_if(spans)",
    }
    spm_units = (
        with_columns(overlaps, spans=count("*").over(Window.partitionBy(*UNIT_KEY)) > 1)
        .groupBy("spm_id")
        .agg(*alias_columns(**counts), *population_totals)
    )
    return spm_units.groupBy(*counts).agg(
        *alias_columns(n_spm_units="count(*)"), *population_totals
    )
