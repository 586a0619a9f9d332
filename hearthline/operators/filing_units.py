"""Group linked persons into tax units and assign filing roles. Every step preserves one row per person.

All rules are scoped to a household, which has at most 99 members, so the data is shuffled once on
``serial`` and the remaining steps use small windows. Every window and downstream aggregation includes
``serial`` in its keys, because Spark cannot infer that ``taxid`` determines it.

If a table holds several versions of a household that must be processed independently, ``variant`` lists
the columns that distinguish them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from hearthline.errors import RoleError
from hearthline.execution import materialize, run_concurrently
from hearthline.functions.expressions import Expression, with_columns, alias_columns
from hearthline.functions.scalars import if_else, recode
from hearthline.operators.linking import (
    RELATIONSHIP_ID,
    link_id,
    link_persons,
    link_full_rows,
)
from hearthline.parameters import DEFAULT_RULES, DependencyRules
from hearthline.skew import BloomFilter
from hearthline.sources.person_files import PersonFiles

# A taxid is the household's serial followed by a five-digit unit code: 0, family and subfamily for a
# family unit; 1, family and person number for a person who files alone.
UNIT_CODES = 100_000
_FAMILY_CODE = "famunit * 100 + subfam"
_SOLO_CODE = "10000 + famunit * 100 + pernum"

# Report labels and conditions for including a person in their family's unit. The first match is used.
DEPENDENT_RULES = {
    "Householder": "relate = 1",
    "Under 18": "minor",
    "Married Spouse": "married_partner",
    "Dependent Unmarried Spouse": "low_income_partner",
    "College Student": "student",
    "Person with Disability": "disabled_nonworker",
}

IS_HEAD = "payer_id IN ('Payer', 'Claimed Dependent')"
IS_SPOUSE = "payer_id = 'Spouse'"
IS_NON_PAYER = "payer_id = 'Non-Payer'"


def dependency_tests(rules: DependencyRules) -> dict[str, str]:
    """Return SQL predicates for the five dependency tests. A predicate that evaluates to null is treated as false."""
    predicates = {
        "minor": f"age < {rules.adult_age}",
        "married_partner": "sploc != 0 AND mar = 1",
        "low_income_partner": f"sploc != 0 AND mar IN (2, 3, 4, 5) AND pincp >= 0 AND pincp <= {rules.income_limit}",
        "student": f"age >= {rules.adult_age} AND age <= {rules.student_max_age} AND sch IN (2, 3)",
        "disabled_nonworker": "dis = 1 AND wkhp IS NULL",
    }
    return {name: f"({predicate}) IS TRUE" for name, predicate in predicates.items()}


def classify_dependency(
    persons: DataFrame, rules: DependencyRules = DEFAULT_RULES
) -> DataFrame:
    """Add the five dependency flags, the matching ``dependent_rule``, and age, income and vision labels."""
    flagged = with_columns(
        persons,
        **dependency_tests(rules),
        flag_18=if_else(f"age >= {rules.adult_age}", "Over 18", "Under 18"),
        flag_inc=if_else(f"pincp > {rules.income_limit}", "Income Earned", "No Income"),
        blind="CASE deye WHEN 1 THEN 1 WHEN 2 THEN 0 END",
    )
    return explain_dependency(flagged)


def explain_dependency(persons: DataFrame) -> DataFrame:
    """Derive ``dependent_rule`` and ``payer`` (0 for a dependent) from the :func:`dependency_tests` columns."""
    payer = "CAST(NOT (minor OR student OR disabled_nonworker OR low_income_partner) AS INT)"
    return with_columns(persons, dependent_rule=recode(DEPENDENT_RULES), payer=payer)


def assign_tax_units(persons: DataFrame, variant: Sequence[str] = ()) -> DataFrame:
    """Assign a provisional ``taxid`` to classified persons.

    Each subfamily forms a unit, as does the primary family, except that its adults who match no dependency
    rule file alone. Students move to a parent's subfamily. ``taxsize`` is the size of the person's family unit
    before any reassignment. The job fails if a family, subfamily or person number does not fit in two digits.
    """
    household_window = f"OVER (PARTITION BY {', '.join(['serial', *variant])})"
    with_household = with_columns(
        persons,
        placements=f"collect_list(struct(pernum, struct(subfam, if(student, poploc, 0) AS follows))) {household_window}",
        family_codes=f"collect_list({_FAMILY_CODE}) {household_window}",
    )
    reassigned = with_columns(
        with_household,
        subfam=_reassigned_subfamily(),
        taxsize=f"CAST(size(family_codes) - size(array_remove(family_codes, {_FAMILY_CODE})) AS BIGINT)",
        dependent_flag="CASE WHEN subfam = 0 AND dependent_rule IS NOT NULL THEN 1 END",
        files_alone="subfam = 0 AND dependent_rule IS NULL",
        codes_fit="least(famunit, subfam, pernum) >= 0 AND greatest(famunit, subfam, pernum) <= 99",
        pop_flag="CAST(student AND poploc != 0 AS INT)",
        mom_flag="CAST(student AND momloc != 0 AS INT)",
    )
    range_error = "raise_error(concat('famunit, subfam or pernum is outside 0..99 in household ', serial))"
    unit_code = f"CASE WHEN NOT codes_fit THEN {range_error} WHEN files_alone THEN {_SOLO_CODE} ELSE {_FAMILY_CODE} END"
    return with_columns(reassigned, taxid=_taxid(unit_code)).drop(
        "placements", "family_codes", "files_alone", "codes_fit"
    )


def _taxid(unit_code: str) -> str:
    return f"serial * {UNIT_CODES} + ({unit_code})"


def _reassigned_subfamily() -> str:
    """Return SQL that moves students to their father's subfamily, then to their mother's (possibly reassigned) one.

    This is equivalent to coalescing the candidates in reverse order, so one lookup map per household covers both steps.
    """

    def lookup_member(pointer: str) -> str:
        return f"try_element_at(map_from_entries(placements), nullif({pointer}, 0))"

    mother = lookup_member("momloc")
    father = lookup_member("poploc")
    mothers_father = lookup_member(f"{mother}.follows")
    return f"if(student, coalesce({mothers_father}.subfam, {mother}.subfam, {father}.subfam, subfam), subfam)"


def assign_filing_roles(
    persons: DataFrame,
    rules: DependencyRules = DEFAULT_RULES,
    variant: Sequence[str] = (),
) -> DataFrame:
    """Add the role ``payer_id``, final ``taxid``, credit flags and ``kept`` to persons with a provisional unit.

    The first two non-dependents are ``Payer`` and ``Spouse``; any others get no role. A unit with only
    dependents (``dephh``) still has to file: its householder and married partners are promoted, and a
    student in a one-person family files alone as a ``Claimed Dependent``. ``kept`` is true if the
    person's unit has exactly one head, at most one spouse and no members without a role.
    """
    unit_window = (
        f"PARTITION BY {', '.join(['serial', *variant])}, taxid ORDER BY pernum"
    )
    running_window = (
        f"OVER ({unit_window} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    )
    full_window = (
        f"OVER ({unit_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    is_householder = "dependent_rule = 'Householder'"
    is_married = "dependent_rule = 'Married Spouse'"
    is_claimed = "n_payers = 0 AND taxsize = 1 AND dependent_rule <=> 'College Student'"
    with_counts = with_columns(
        persons,
        payer_no=f"CAST(sum(payer) {running_window} AS INT)",
        n_payers=f"sum(payer) {full_window}",
        promotable=f"count_if({is_householder}) {full_window} = 1 AND count_if({is_married}) {full_window} <= 1",
    )
    roles = {
        "Payer": f"if(n_payers > 0, payer = 1 AND payer_no = 1, {is_householder})",
        "Spouse": f"if(n_payers > 0, payer = 1 AND payer_no = 2, {is_married})",
        "Claimed Dependent": is_claimed,
        "Non-Payer": "payer = 0",
    }
    return with_columns(
        with_columns(with_counts, payer_id=recode(roles)),
        provisional_taxid="taxid",
        taxid=f"if({is_claimed}, {_taxid(_SOLO_CODE)}, taxid)",
        kept=f"if(n_payers > 0, n_payers <= 2, promotable OR {is_claimed})",
        dependent_flag2="1 - payer",
        dephh="CAST(n_payers = 0 AS INT)",
        dsi_eligible=f"CAST({is_claimed} AS INT)",
        eic_eligible=f"if({IS_NON_PAYER} AND age <= {rules.eic_max_age}, 1, 0)",
        ctc_eligible=f"if({IS_NON_PAYER} AND age <= {rules.ctc_max_age}, 1, 0)",
    )


def form_units(
    persons: DataFrame,
    rules: DependencyRules = DEFAULT_RULES,
    variant: Sequence[str] = (),
) -> DataFrame:
    """Classify linked persons and assign tax units and filing roles. Other operators call the result *members*."""
    return assign_filing_roles(
        assign_tax_units(classify_dependency(persons, rules), variant), rules, variant
    )


def build_unit_members(
    files: PersonFiles, rules: DependencyRules = DEFAULT_RULES
) -> DataFrame:
    """Link the person files and form tax units. Each row is shuffled twice: by link key and by household."""
    return form_units(link_persons(files), rules)


def build_full_members(
    files: PersonFiles,
    rules: DependencyRules,
    partition_exprs: Mapping[str, Expression],
    n_partitions: int,
    variant: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`build_unit_members`, but keep all file columns and reuse the partitioning of :func:`link_full_rows`.

    ``partition_exprs`` should co-locate each household and must include ``variant``. If a ``serial`` still spans
    several partition keys, its members are shuffled a second time and assigned the smallest of those keys.
    """
    partition_key = f"struct({', '.join(partition_exprs)})"
    keyed = with_columns(
        with_columns(files.relationships, link_id=link_id(*RELATIONSHIP_ID)),
        **partition_exprs,
    )
    households = keyed.groupBy("serial", *variant).agg(
        *alias_columns(is_split=f"min({partition_key}) != max({partition_key})")
    )
    linked, split_households = run_concurrently(
        keyed.sparkSession,
        lambda: link_full_rows(files, partition_exprs, n_partitions),
        lambda: materialize(households.where("is_split").select("serial")),
    )
    if not (n_split := split_households.count()):
        return form_units(linked, rules, list(partition_exprs))
    split_filter = BloomFilter(split_households, "serial", n_split)
    colocated_members = form_units(
        split_filter.misses(linked), rules, list(partition_exprs)
    )
    min_key = (
        f"(min({partition_key}) OVER (PARTITION BY {', '.join(['serial', *variant])}))"
    )
    rekeyed = with_columns(
        split_filter.sift(linked),
        **{
            name: f"{min_key}.{name}" for name in partition_exprs if name not in variant
        },
    )
    return colocated_members.unionByName(form_units(rekeyed, rules, variant))


def check_roles(members: DataFrame, strict: bool = False) -> DataFrame:
    """Return members without a role (a unit's third or later non-dependent). If ``strict``, raise if any exist."""
    unassigned = members.where("payer_id IS NULL").select(
        "serial", "pernum", "taxid", "payer_no", "n_payers", "relate", "mar"
    )
    if strict and (example := unassigned.first()):
        raise RoleError(
            f"tax unit {example.taxid} has {example.n_payers} members who are not dependents"
        )
    return unassigned
