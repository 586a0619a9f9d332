"""Check the filing unit rules on hand-calculated examples and generated households."""

from __future__ import annotations

from collections import defaultdict

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from hearthline.errors import RoleError
from hearthline.execution import materialize
from hearthline.operators.filing_units import (
    check_roles,
    form_units,
    build_unit_members,
)
from hearthline.operators.sensitivity import DEFAULT_RULE_SETS
from hearthline.operators.unit_records import (
    assign_record_ids,
    validate_units,
    build_unit_records,
    fill_numeric_nulls,
)
from hearthline.parameters import BuildOptions, DependencyRules
from hearthline.queries.tables import Tables
from hearthline.queries.units import dependency_rule_sensitivity
from tests.support.frames import assert_same_rows, records, to_sorted_tuples
from tests.support.households import make_person, make_person_files

NON_WORKER_FIELDS = {"income": 0, "wkhp": None}

# Each entry is (person, expected taxid, expected role).
EXAMPLE_PERSONS = [
    # A married couple with two children, one of whom has earnings.
    (make_person(1, 1, 40, 50_000, mar=1, sploc=2), 100100, "Payer"),
    (make_person(1, 2, 38, 30_000, mar=1, sploc=1), 100100, "Spouse"),
    (make_person(1, 3, 17, 2000, momloc=2, poploc=1, sch=2), 100100, "Non-Payer"),
    (make_person(1, 4, 2, None, momloc=2, poploc=1, sch=None), 100100, "Non-Payer"),
    # A student aged 24 forms a separate unit; one aged 23 remains a dependent.
    (make_person(2, 1, 50, 30_000, mar=3), 200100, "Payer"),
    (make_person(2, 2, 24, 9000, momloc=1, sch=2), 210102, "Payer"),
    (make_person(2, 3, 23, momloc=1, sch=2, **NON_WORKER_FIELDS), 200100, "Non-Payer"),
    # Recently widowed, with a child.
    (make_person(3, 1, 45, 25_000, mar=2, marhw=1), 300100, "Payer"),
    (make_person(3, 2, 9, None, momloc=1), 300100, "Non-Payer"),
    # An unmarried partner at the income limit, one dollar over it, and with a loss.
    (make_person(4, 1, 30, 40_000, sploc=2), 400100, "Payer"),
    (make_person(4, 2, 30, 4300, sploc=1), 400100, "Non-Payer"),
    (make_person(5, 1, 30, 40_000, sploc=2), 500100, "Payer"),
    (make_person(5, 2, 30, 4301, sploc=1), 510102, "Payer"),
    (make_person(6, 1, 30, 40_000, sploc=2), 600100, "Payer"),
    (make_person(6, 2, 30, -100, sploc=1), 610102, "Payer"),
    # A student is assigned to their mother's subfamily.
    (make_person(7, 1, 70, mar=2, **NON_WORKER_FIELDS), 700100, "Payer"),
    (make_person(7, 2, 45, 35_000, mar=3, subfam=1, momloc=1), 700101, "Payer"),
    (make_person(7, 3, 10, None, subfam=1, momloc=2), 700101, "Non-Payer"),
    (make_person(7, 4, 20, momloc=2, sch=2, **NON_WORKER_FIELDS), 700101, "Non-Payer"),
    # Flatmates who are all dependents.
    (make_person(8, 1, 21, 5000, sch=2), 800100, "Payer"),
    (make_person(8, 2, 21, 3000, sch=3, famunit=2), 810202, "Claimed Dependent"),
    (make_person(8, 3, 16, sch=2, famunit=3, **NON_WORKER_FIELDS), 800300, "Non-Payer"),
    # A disabled spouse who does not work is a dependent.
    (make_person(9, 1, 64, 45_000, mar=1, sploc=2), 900100, "Payer"),
    (
        make_person(9, 2, 66, mar=1, sploc=1, dis=1, **NON_WORKER_FIELDS),
        900100,
        "Non-Payer",
    ),
    # A couple who are both dependents; neither is the householder.
    (make_person(10, 1, 75, mar=3, **NON_WORKER_FIELDS), 1000100, "Payer"),
    (
        make_person(10, 2, 50, mar=1, sploc=3, subfam=1, dis=1, **NON_WORKER_FIELDS),
        1000101,
        "Spouse",
    ),
    (
        make_person(10, 3, 50, mar=1, sploc=2, subfam=1, dis=1, **NON_WORKER_FIELDS),
        1000101,
        "Spouse",
    ),
    # A second couple without a subfamily number.
    (make_person(11, 1, 60, 10_000, mar=3), 1100100, "Payer"),
    (make_person(11, 2, 35, 10_000, mar=1, sploc=3), 1100100, "Spouse"),
    (make_person(11, 3, 35, 10_000, mar=1, sploc=2), 1100100, None),
    # Parents in different subfamilies: the mother's subfamily takes precedence.
    (make_person(12, 1, 50, 20_000, mar=3), 1200100, "Payer"),
    (make_person(12, 2, 48, 15_000, mar=3, subfam=1), 1200101, "Payer"),
    (
        make_person(12, 3, 18, momloc=2, poploc=1, sch=2, **NON_WORKER_FIELDS),
        1200101,
        "Non-Payer",
    ),
]

UNIT_COLUMNS = (
    "taxid",
    "mars",
    "xtot",
    "eic",
    "n24",
    "e00200",
    "e00200p",
    "s006",
    "dsi",
)
EXPECTED_UNITS = [
    (100100, 2, 2, 2, 2, 82_000, 52_000, 20.0, 0),
    (200100, 4, 1, 1, 0, 30_000, 30_000, 10.0, 0),
    (210102, 1, 0, 0, 0, 9000, 9000, 10.0, 0),
    (300100, 5, 1, 1, 1, 25_000, 25_000, 10.0, 0),
    (400100, 4, 1, 0, 0, 44_300, 44_300, 10.0, 0),
    (500100, 1, 0, 0, 0, 40_000, 40_000, 10.0, 0),
    (510102, 1, 0, 0, 0, 4301, 4301, 10.0, 0),
    (600100, 1, 0, 0, 0, 40_000, 40_000, 10.0, 0),
    (610102, 1, 0, 0, 0, 0, 0, 10.0, 0),
    (700100, 1, 0, 0, 0, 0, 0, 10.0, 0),
    (700101, 4, 2, 2, 1, 35_000, 35_000, 10.0, 0),
    (800100, 1, 0, 0, 0, 5000, 5000, 10.0, 0),
    (810202, 1, 0, 0, 0, 3000, 3000, 10.0, 1),
    (900100, 1, 1, 0, 0, 45_000, 45_000, 10.0, 0),
    (1000100, 1, 0, 0, 0, 0, 0, 10.0, 0),
    (1200100, 1, 0, 0, 0, 20_000, 20_000, 10.0, 0),
    (1200101, 4, 1, 1, 0, 15_000, 15_000, 10.0, 0),
]


@pytest.fixture(scope="module")
def worked(spark):
    return materialize(
        build_unit_members(
            make_person_files(spark, (row for row, _, _ in EXAMPLE_PERSONS))
        )
    )


def test_assigns_expected_units_and_roles(worked):
    expected = [
        (row["serial"], row["pernum"], taxid, role)
        for row, taxid, role in EXAMPLE_PERSONS
    ]
    assert_same_rows(worked.select("serial", "pernum", "taxid", "payer_id"), expected)


def test_validate_units_reports_rejection_reasons(worked):
    rejected_df = (
        validate_units(worked).where("status != 'kept'").select("taxid", "status")
    )
    assert dict(rejected_df.collect()) == {
        800300: "all_dependents",
        1000101: "multiple_spouses",
        1100100: "missing_role",
    }


def test_builds_expected_unit_records(worked):
    assert_same_rows(build_unit_records(worked).select(*UNIT_COLUMNS), EXPECTED_UNITS)


def test_third_payer_is_reported_or_raises_in_strict_mode(worked):
    assert to_sorted_tuples(check_roles(worked)) == [(11, 3, 1100100, 3, 3, 3, 1)]
    with pytest.raises(RoleError, match="1100100"):
        check_roles(worked, strict=True)
    assert check_roles(worked.where("serial != 11"), strict=True).isEmpty()


@pytest.mark.parametrize(
    "codes", [{"famunit": 100}, {"subfam": -1}, {"pernum": 100, "sporder": 100}]
)
def test_out_of_range_taxid_component_raises(spark, codes):
    with pytest.raises(SparkRuntimeException, match="outside 0..99 in household 5"):
        build_unit_members(make_person_files(spark, [make_person(5) | codes])).select(
            "taxid"
        ).collect()


def test_dependency_limits_and_tax_year_are_configurable(spark):
    family = [
        make_person(1),
        make_person(1, 2, 25, sch=2),
        make_person(1, 3, 18),
        make_person(1, 4, 30, 9000, sploc=1),
    ]
    rules = DependencyRules(
        adult_age=19,
        student_max_age=25,
        income_limit=9000,
        eic_max_age=25,
        eic_max_children=1,
    )
    units_df = build_unit_records(
        build_unit_members(make_person_files(spark, family), rules),
        BuildOptions(tax_year=2021, rules=rules),
    )
    assert to_sorted_tuples(
        units_df.select("flpdyr", "unit_size", "eic_working", "eic")
    ) == [(2021, 4, 2, 1)]


def test_sensitivity_matches_separate_builds(spark, awkward_dir):
    linked_df = materialize(Tables(spark, awkward_dir).linked)
    columns = ("serial", "pernum", "taxid", "payer_id", "kept", "perwt")
    builds = [
        sorted(form_units(linked_df, rules).select(*columns).collect())
        for rules in DEFAULT_RULE_SETS
    ]
    expected = [
        (
            rules.income_limit,
            rules.student_max_age,
            len({row.taxid for row in build if row.kept}),
            len({row.taxid for row in build if not row.kept}),
            sum(
                row.perwt
                for row in build
                if row.kept and row.payer_id in ("Payer", "Claimed Dependent")
            ),
            sum(row.payer_id == "Non-Payer" for row in build),
            sum(
                row.taxid != baseline_row.taxid
                for row, baseline_row in zip(build, builds[0], strict=True)
            ),
            sum(
                row.payer_id != baseline_row.payer_id
                for row, baseline_row in zip(build, builds[0], strict=True)
            ),
        )
        for rules, build in zip(DEFAULT_RULE_SETS, builds, strict=True)
    ]
    assert all(row[-1] and row[-2] for row in expected[1:])
    assert_same_rows(dependency_rule_sensitivity(spark, awkward_dir), expected)


def test_sensitivity_lists_every_rule_set_for_empty_input(spark, empty_dir):
    assert [
        row[2:]
        for row in to_sorted_tuples(dependency_rule_sensitivity(spark, empty_dir))
    ] == [(0,) * 6] * 6


SURVEY_RESPONSES = st.fixed_dictionaries(
    {
        "age": st.sampled_from([3, 17, 18, 23, 24, 70]),
        "income": st.sampled_from([None, -5, 0, 4300, 4301]),
        "wkhp": st.sampled_from([None, 40]),
        **dict.fromkeys(("relate", "mar", "sch", "dis", "famunit"), st.integers(1, 2)),
        **dict.fromkeys(("sploc", "momloc", "poploc"), st.integers(0, 7)),
        "subfam": st.integers(0, 2),
    }
)
HOUSEHOLDS = st.lists(
    st.lists(SURVEY_RESPONSES, min_size=1, max_size=6), min_size=8, max_size=20
)


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(households=HOUSEHOLDS)
def test_unit_build_invariants(spark, households):
    persons = [
        make_person(serial, pernum, **responses)
        for serial, household in enumerate(households, start=1)
        for pernum, responses in enumerate(household, start=1)
    ]
    members_df = materialize(
        build_unit_members(make_person_files(spark, persons[::-1] + persons[::2]))
    )
    units = records(
        fill_numeric_nulls(assign_record_ids(build_unit_records(members_df))).orderBy(
            "taxid"
        )
    )
    members_by_unit = defaultdict(list)
    for member in records(members_df):
        members_by_unit[member["taxid"]].append(member)

    assert sum(map(len, members_by_unit.values())) == len(persons)
    assert all(
        member["serial"] == taxid // 100_000
        for taxid, members in members_by_unit.items()
        for member in members
    )
    assert [unit["recid"] for unit in units] == list(range(1, len(units) + 1))
    assert {unit["taxid"] for unit in units} == {
        u.taxid for u in validate_units(members_df).collect() if u.status == "kept"
    }
    for unit in units:
        assert None not in unit.values()
        assert unit["e00200p"] + unit["e00200s"] == unit["e00200"]
        assert unit["agi"] == sum(
            member["pincp"] or 0 for member in members_by_unit[unit["taxid"]]
        )
