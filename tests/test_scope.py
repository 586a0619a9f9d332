"""Tests that filtering inputs to an area reduces the data read without changing the area's metrics."""

from __future__ import annotations

from dataclasses import replace

import pytest

from hearthline.functions.groups import in_area
from hearthline.operators.linking import link_persons
from hearthline.operators.scope import scope_to_area, scope_to_persons
from hearthline.parameters import Area
from hearthline.queries.catalog import all_queries, get_sql
from hearthline.skew import BROADCAST_MAX_IDS
from hearthline.sources.schemas import SCENARIO_RESULT_SCHEMA
from tests.support.frames import assert_same_rows, make_df, run_sql, to_sorted_tuples
from tests.support.households import (
    make_person,
    make_person_files,
    result,
    write_person_tables,
)

OUT_OF_SCOPE_ID = 100101


@pytest.fixture(
    autouse=True,
    params=[BROADCAST_MAX_IDS, 0],
    ids=["broadcast", "too long to broadcast"],
)
def broadcast_limit(request, monkeypatch):
    monkeypatch.setattr("hearthline.key_list.BROADCAST_MAX_IDS", request.param)


@pytest.fixture
def inputs(spark):
    """Build inputs for a resident, an out-of-area member of their SPM unit, that member's flatmate and an unrelated person."""
    persons = [
        make_person(1),
        make_person(2, puma=OUT_OF_SCOPE_ID, spm_id=1),
        make_person(2, 2, puma=OUT_OF_SCOPE_ID),
        make_person(3, puma=OUT_OF_SCOPE_ID),
    ]
    results = [result(taxid, 1.0) for taxid in (100100, 200100, 300100)]
    return make_person_files(spark, persons), make_df(
        spark, results, SCENARIO_RESULT_SCHEMA
    )


def test_area_scope_includes_full_households_linked_by_spm_unit(inputs):
    files, results_df = scope_to_area(*inputs, Area())
    assert to_sorted_tuples(link_persons(files).select("serial", "pernum")) == [
        (1, 1),
        (2, 1),
        (2, 2),
    ]
    assert [
        serialno[-1]
        for (serialno,) in to_sorted_tuples(files.survey.select("serialno"))
    ] == ["1", "2", "2"]
    assert to_sorted_tuples(results_df.select("serial")) == [(1,), (2,)]


def test_join_key_with_out_of_scope_duplicate_stays_ambiguous(spark):
    duplicate_person = make_person(1, puma=OUT_OF_SCOPE_ID, serialno="2018HU-0000001")
    files = make_person_files(
        spark, [make_person(1), make_person(2), make_person(3, puma=OUT_OF_SCOPE_ID)]
    )
    files = replace(
        files,
        poverty=files.poverty.union(
            make_person_files(spark, [duplicate_person]).poverty
        ),
    )
    assert to_sorted_tuples(
        link_persons(scope_to_persons(files, in_area(Area()))).select("serial")
    ) == [(2,)]


@pytest.mark.parametrize(
    "name", ["uncorrected_reform_figures", "subsidy_profile_vs_benchmark"]
)
def test_metrics_from_scoped_inputs_match_reference_sql(spark, awkward_dir, name):
    assert_same_rows(
        all_queries()[name](spark, awkward_dir), run_sql(awkward_dir, get_sql(name))
    )


def test_reports_scenario_with_no_results_in_area(spark, tmp_path):
    write_person_tables(
        spark,
        tmp_path,
        [make_person(1), make_person(2, puma=OUT_OF_SCOPE_ID)],
        scenario_result=[result(200100, 1.0, "far")],
    )
    assert all_queries()["uncorrected_reform_figures"](spark, str(tmp_path)).first()[
        :2
    ] == ("far", 1)
