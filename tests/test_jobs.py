"""Tests for batch job outputs, idempotency and recovery from interruptions."""

from __future__ import annotations

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hearthline.errors import InputError, ResultFileError, RoleError
from hearthline.operators.resources import spm_unit_tax
from hearthline.parameters import Area, BuildOptions, Comparison
from hearthline.plans import raw_wave
from hearthline.plans.calculator_exchange import (
    load_scenario_results,
    join_results_to_persons,
    run_outcome_update,
)
from hearthline.plans.person_link import run_person_link
from hearthline.plans.reform_report import run_reform_report
from hearthline.plans.result_store import ResultStore
from hearthline.plans.scenario_comparison import run_comparison
from hearthline.plans.state_study import run_state_study
from hearthline.plans.survey_refresh import UnitRegister, run_survey_revision
from hearthline.plans.unit_build import SavedBuild, run_unit_build
from hearthline.queries.catalog import get_sql, prepend_ctes
from hearthline.queries.tables import Tables
from hearthline.sources import schemas
from hearthline.sources.survey_csv import CsvText
from hearthline.sources.versions import VersionedFolder
from tests.support.faults import Interrupted, interrupt_publishing
from tests.support.frames import (
    make_arrow_table,
    assert_same_rows,
    read_csv_rows,
    make_df,
    run_sql,
    stored_plans,
    to_sorted_tuples,
)
from tests.support.households import (
    START,
    make_person,
    result,
    make_revision,
    write_person_tables,
)

PERSONS = [
    make_person(1, mar=1, sploc=2, spm_totval=19_000.0, spm_caphousesub=600.0),
    make_person(1, 2, mar=1, sploc=1, spm_totval=19_000.0, spm_caphousesub=600.0),
    make_person(2),
    make_person(2, 2, age=10, famunit=2),
    make_person(3, st=1, puma=100101),
]
RESULTS = [
    result(100100, 100.0),
    result(200100, 200.0),
    result(100100, -900.0, "credit"),
    result(900100, 1.0, "credit"),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> Tables:
    input_dir = tmp_path_factory.mktemp("tables")
    return write_person_tables(
        spark,
        input_dir,
        PERSONS,
        acs_person=[*PERSONS, make_person(4)],
        scenario_result=RESULTS,
    )


@pytest.fixture(scope="module")
def build_dir(spark, tables, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("build"))
    run_unit_build(spark, tables.person_paths, output_dir)
    return output_dir


def get_published_table_path(spark, output_dir, table_name: str) -> Path:
    return Path(VersionedFolder(spark, str(output_dir)).current().table(table_name))


def test_person_link_writes_all_columns_and_unlinked_rows(spark, tables, tmp_path):
    linked_df = run_person_link(spark, tables.person_paths, str(tmp_path))
    assert linked_df.count() == 5
    assert {"pwgtp80", "cbserial", "spm_childcarexpns"} < set(linked_df.columns)
    assert [
        row["household_no"]
        for row in read_csv_rows(
            get_published_table_path(spark, tmp_path, "unlinked_rows")
        )
    ] == ["0000004"]


def test_unit_build_writes_every_table(spark, build_dir):
    def read_table(name, *columns):
        return [
            tuple(row[column] for column in columns)
            for row in read_csv_rows(get_published_table_path(spark, build_dir, name))
        ]

    calculator_rows = read_table("calculator_input", "RECID", "TAXID", "MARS")
    assert calculator_rows == [
        ("1", "100100", "2"),
        ("2", "200100", "1"),
        ("3", "300100", "1"),
    ]
    assert read_table("tax_units", "RECID", "age_spouse") == [
        ("100100", "40"),
        ("200100", "NA"),
        ("300100", "NA"),
    ]
    assert read_table("tax_units_zero_filled", "RECID", "age_spouse") == [
        ("100100", "40"),
        ("200100", "0"),
        ("300100", "0"),
    ]
    assert read_table("rejected_units", "taxid", "status") == [
        ("200200", "all_dependents")
    ]
    assert read_table("unlinked_rows", "reason") == [
        ("missing from ipums_person; missing from spm_person",)
    ]
    assert ("200200", "Non-Payer", "10") in read_table(
        "persons", "taxid", "payer_id", "pwgtp80"
    )
    header = read_csv_rows(
        get_published_table_path(spark, build_dir, "calculator_input")
    )[0]
    assert " ".join(name for name in header if not name.islower()) == (
        "RECID TAXID FLPDYR MAR_p EIC_working XTOT DSI EIC AGI AGI_working MARS"
    )


def test_single_state_build_links_files_once(spark, tables, tmp_path):
    with stored_plans(spark) as plans:
        build = run_unit_build(
            spark, tables.person_paths, str(tmp_path), BuildOptions(state=1)
        )
    assert to_sorted_tuples(build.units().select("recid", "taxid")) == [(1, 300100)]
    assert sum("partial_min(serial" in plan for plan in plans) == 1


def test_rerun_replaces_build_only_on_success(spark, tables, tmp_path):
    output_dir = str(tmp_path / "build")
    assert (
        run_unit_build(spark, tables.person_paths, output_dir, listings=False)
        .units()
        .count()
        == 3
    )
    run_unit_build(
        spark,
        tables.person_paths,
        output_dir,
        BuildOptions(state=1, tax_year=2020),
        "parquet",
        listings=False,
    )

    invalid_tables = write_person_tables(
        spark,
        tmp_path / "crowded",
        [make_person(1, n, mar=1, sploc=1) for n in (1, 2, 3)],
    )
    with pytest.raises(RoleError):
        run_unit_build(
            spark,
            invalid_tables.person_paths,
            output_dir,
            BuildOptions(strict_roles=True),
        )

    build = SavedBuild(spark, output_dir)
    assert to_sorted_tuples(build.units().select("recid", "taxid", "flpdyr")) == [
        (1, 300100, 2020)
    ]
    assert build.persons().count() == 1


def write_result_file(output_dir: Path, filename: str, *lines: str) -> str:
    (output_dir / filename).write_text(
        "\n".join(["aftertax_income,RECID,other,combined", *lines])
    )
    return str(output_dir / filename)


def test_results_join_to_persons_on_recid(spark, build_dir, tmp_path):
    result_paths = {
        "base_": write_result_file(tmp_path, "a.csv", "9,2,x,1.5", "8,1,x,NA"),
        "": write_result_file(tmp_path, "b.csv", "7,1,x,-3"),
    }
    assert sorted(
        join_results_to_persons(SavedBuild(spark, build_dir), result_paths).collect()
    ) == [
        (1, 1, 100100, 1, None, 8.0, -3.0, 7.0),
        (1, 2, 100100, 1, None, 8.0, -3.0, 7.0),
        (2, 1, 200100, 2, 1.5, 9.0, None, None),
        (2, 2, 200200, None, None, None, None, None),
        (3, 1, 300100, 3, None, None, None, None),
    ]


@pytest.mark.parametrize(
    ("recids", "message"),
    [
        ((1, 1), "RECID 1 occurs 2 times"),
        ((4,), "RECID 4 is not in"),
        (("NA",), "is not in"),
    ],
)
def test_rejects_result_file_with_duplicate_or_unknown_recids(
    spark, build_dir, tmp_path, recids, message
):
    path = write_result_file(tmp_path, "a.csv", *(f"0,{recid},x,0" for recid in recids))
    with pytest.raises(ResultFileError, match=message):
        join_results_to_persons(SavedBuild(spark, build_dir), {"": path})


def test_comparison_writes_person_and_unit_columns_and_result_coverage(
    spark, tables, build_dir, tmp_path
):
    run_comparison(
        spark,
        build_dir,
        tables.path("scenario_result"),
        str(tmp_path),
        Comparison(reform="credit"),
    )
    outcomes = {
        (row["serial"], row["pernum"]): row
        for row in read_csv_rows(
            get_published_table_path(spark, tmp_path, "person_outcomes")
        )
    }
    columns = (
        "pwgtp80",
        "recid",
        "wt",
        "unit_wt",
        "base_combined",
        "combined",
        "base_pov",
        "reform_pov",
    )
    assert len(outcomes) == 5
    assert [outcomes["1", "2"][name] for name in columns] == [
        "10",
        "1",
        "10.0",
        "20.0",
        "100.0",
        "-900.0",
        "1",
        "0",
    ]
    assert [
        outcomes["2", "2"][name] for name in ("recid", "base_hh_tax", "reform_hh_tax")
    ] == ["NA", "200.0", "NA"]
    assert sorted(
        tuple(row.values())[:3]
        for row in read_csv_rows(
            get_published_table_path(spark, tmp_path, "result_coverage")
        )
    ) == [
        ("baseline", "300100", "no_result"),
        ("credit", "200100", "no_result"),
        ("credit", "300100", "no_result"),
        ("credit", "900100", "unknown_unit"),
    ]


def test_report_tables_match_standalone_queries(spark, awkward_dir, tmp_path):
    tables = Tables(spark, awkward_dir)
    inputs = (
        tables.person_paths,
        tables.path("scenario_result"),
        tables.path("band_benchmark"),
    )
    run_reform_report(spark, *inputs, str(tmp_path))
    query_by_table = {
        "person_outcomes": "compare_baseline_reform",
        "subsidy_profile_vs_benchmark": "subsidy_profile_vs_benchmark",
        "figures": "reform_impact_report",
        "spm_unit_summary": "spm_unit_summary",
        "replicate_interval_by_race": "replicate_interval_by_race",
        "resource_change_histogram": "resource_change_histogram",
        "population_with_children": "population_with_children",
    }
    for name, query in query_by_table.items():
        expected_df = spark.createDataFrame(run_sql(awkward_dir, get_sql(query)))
        actual_df = spark.read.csv(
            str(get_published_table_path(spark, tmp_path, name)),
            expected_df.schema,
            header=True,
            nullValue="NA",
        )
        assert_same_rows(actual_df, expected_df)
    bands = [
        row["band_order"]
        for row in read_csv_rows(
            get_published_table_path(spark, tmp_path, "subsidy_profile_vs_benchmark")
        )
    ]
    assert bands == sorted(bands) and len(bands) > 3


def test_identical_scenarios_have_zero_difference(spark, tables, tmp_path):
    inputs = (
        tables.person_paths,
        tables.path("scenario_result"),
        tables.path("band_benchmark"),
    )
    metrics_df = run_reform_report(
        spark,
        *inputs,
        str(tmp_path),
        Area(0, 9_999_999),
        Comparison("baseline", "baseline"),
    )
    assert metrics_df.select(
        "n_spm_units", "base_gap", "gap_difference", "total_difference"
    ).first() == (3, 5000, 0, 0)


def test_state_study_resumes_after_interruption_at_each_stage(spark, tables, tmp_path):
    def run_study(results_path=None, state=42):
        return run_state_study(
            spark, tables.person_paths, str(tmp_path / "study"), state, results_path
        )

    def list_versions(stage):
        return list(
            VersionedFolder(spark, str(tmp_path / "study" / stage)).newest_first()
        )

    stages = ("persons", "units", "outcomes", "rates")
    for stage in stages:
        with interrupt_publishing(f"study/{stage}/"), pytest.raises(Interrupted):
            run_study(tables.path("scenario_result"))
    export_run = run_study()
    full_run = run_study(tables.path("scenario_result"))

    assert (
        export_run.rates is None
        and export_run.calculator_file == full_run.calculator_file
    )
    assert to_sorted_tuples(full_run.rates) == [
        ("baseline", 4, 2, 2, 40.0, 0.5, 0.0),
        ("credit", 4, 2, 1, 40.0, 0.0, 0.0),
    ]
    assert [len(list_versions(stage)) for stage in stages] == [1, 1, 1, 1]

    rerun_tables = write_person_tables(
        spark, tmp_path / "rerun", [], scenario_result=[result(200100, 25_000.0)]
    )
    assert to_sorted_tuples(run_study(rerun_tables.path("scenario_result")).rates) == [
        ("baseline", 4, 2, 1, 40.0, 1.0, 0.5)
    ]
    assert [len(list_versions(stage)) for stage in stages] == [1, 1, 2, 2]
    with pytest.raises(InputError, match="other options"):
        run_study(state=1)


def test_state_without_persons_still_lists_scenarios(spark, tables, tmp_path):
    rates_df = run_state_study(
        spark, tables.person_paths, str(tmp_path), 7, tables.path("scenario_result")
    ).rates
    assert to_sorted_tuples(rates_df) == [
        (name, 0, 0, 0, 0.0, None, None) for name in ("baseline", "credit")
    ]


def test_result_store_merge_is_resumable_and_order_independent(spark, tmp_path):
    batch_1 = [result(100100, 1.0, hour=5), result(200100, 2.0, hour=5)]
    batch_2 = [result(100100, 0.0, hour=1, delay=30), result(200100, None, hour=26)]
    batch_3 = [result(300100, 3.0, hour=50)]
    expected = [(100100, 1.0), (200100, None), (300100, 3.0)]

    def merge(store, rows):
        return store.merge(
            make_df(spark, rows, schemas.SCENARIO_RESULT_SCHEMA),
            deliveries_per_commit=1,
        )

    store = ResultStore(spark, str(tmp_path / "in_order"))
    with interrupt_publishing("v000001"), pytest.raises(Interrupted):
        merge(store, batch_1 + batch_2 + batch_3)
    assert merge(store, batch_1 + batch_2 + batch_3) == [
        date(2021, 3, 2),
        date(2021, 3, 3),
    ]
    assert merge(store, batch_1 + batch_2 + batch_3) == []
    assert merge(store, batch_1 + batch_2 + batch_3 * 2) == [date(2021, 3, 3)]
    assert to_sorted_tuples(store.read().select("taxid", "combined")) == expected

    reversed_store = ResultStore(spark, str(tmp_path / "backwards"))
    for batch in (batch_3, batch_2, batch_1):
        merge(reversed_store, batch)
    assert (
        to_sorted_tuples(reversed_store.read().select("taxid", "combined")) == expected
    )


def test_merges_distinct_batches_with_same_date_and_size(spark, tmp_path):
    store = ResultStore(spark, str(tmp_path))
    for scenario in ("baseline", "reform_a"):
        assert store.merge(
            make_df(
                spark, [result(100100, 1.0, scenario)], schemas.SCENARIO_RESULT_SCHEMA
            )
        ) == [date(2021, 3, 1)]
    assert to_sorted_tuples(store.read().select("scenario")) == [
        ("baseline",),
        ("reform_a",),
    ]


def test_resumed_study_detects_overwritten_results_with_same_file_size(
    spark, tables, tmp_path
):
    (tmp_path / "results").mkdir()
    part_file = tmp_path / "results" / "part.parquet"
    file_sizes = set()
    rates = []
    for tax in (100.0, 25_000.0):
        pq.write_table(
            make_arrow_table([result(200100, tax)], schemas.SCENARIO_RESULT_SCHEMA),
            part_file,
            compression="none",
        )
        file_sizes.add(part_file.stat().st_size)
        study = run_state_study(
            spark,
            tables.person_paths,
            str(tmp_path / "study"),
            42,
            str(part_file.parent),
        )
        rates.append(study.rates.first().poverty_rate)
    assert len(file_sizes) == 1 and rates == [0.5, 1.0]


def test_stored_and_raw_results_give_same_spm_unit_tax(spark, tables, tmp_path):
    store = ResultStore(spark, str(tmp_path))
    store.merge(tables.results)
    assert_same_rows(
        spm_unit_tax(tables.members, store.read()),
        spm_unit_tax(tables.members, tables.results),
    )


def test_survey_revision_reports_change_counts_and_is_idempotent(spark, tmp_path):
    revisions = [
        make_revision(1, make_person(1, income=5)),
        make_revision(2, make_person(2), "delete"),
        make_revision(3, make_person(7)),
    ]
    revisions += [
        make_revision(4, make_person(8), "delete"),
        make_revision(5, make_person(9)),
        make_revision(5, make_person(9)),
    ]
    tables = write_person_tables(
        spark,
        tmp_path / "in",
        [make_person(1), make_person(1), make_person(2), make_person(3)],
        acs_revision=revisions,
    )
    first_run = run_survey_revision(
        spark,
        tables.path("acs_person"),
        tables.path("acs_revision"),
        str(tmp_path / "once"),
    )
    assert first_run.counts == {"inserted": 2, "updated": 1, "deleted": 1}

    revised_path = str(get_published_table_path(spark, tmp_path / "once", "survey"))
    second_run = run_survey_revision(
        spark, revised_path, tables.path("acs_revision"), str(tmp_path / "twice")
    )
    assert_same_rows(second_run.persons, first_run.persons)


def test_unit_refresh_matches_full_rebuild_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    tables = Tables(spark, awkward_dir)
    register = UnitRegister(spark, str(tmp_path))
    changes = register.refresh(tables.files, tables.read("acs_revision")).collect()
    rebuild_sql = prepend_ctes(
        "-- uses: revised_survey\nWITH acs_person AS (SELECT * EXCLUDE (revision_id) FROM revised_survey)\n"
        f"SELECT * EXCLUDE (recid) FROM ({get_sql('build_calculator_input')})"
    )
    assert_same_rows(register.units().drop("recid"), run_sql(awkward_dir, rebuild_sql))
    exported_recids = {
        int(row["RECID"]) for row in read_csv_rows(register.recalculation_file)
    }
    assert exported_recids == {
        change.recid for change in changes if change.change_kind != "removed"
    }

    units_before = to_sorted_tuples(register.units())
    assert register.refresh(tables.files, tables.read("acs_revision")).isEmpty()
    assert to_sorted_tuples(register.units()) == units_before
    assert {
        int(row["RECID"]) for row in read_csv_rows(register.recalculation_file)
    } == exported_recids


def test_incremental_recalculation_matches_full_rebuild(spark, tmp_path):
    def run_fake_calculator(export, calculator_file: str, day: int):
        """Return scenario results for a synthetic flat tax of 25% of AGI."""
        lines = (
            f"{unit['RECID']},{int(unit['AGI']) // 4},0"
            for unit in read_csv_rows(calculator_file)
        )
        (path := tmp_path / f"{day}.csv").write_text(
            "\n".join(["RECID,combined,aftertax_income", *lines])
        )
        return load_scenario_results(
            export, {"baseline": str(path)}, START + timedelta(days=day)
        )

    updated_person = make_person(2, income=90_000)
    late_person = make_person(4, spm_id=1)
    revisions = [
        make_revision(1, updated_person),
        make_revision(2, late_person),
        make_revision(3, PERSONS[-1], "delete"),
    ]
    old_tables = write_person_tables(
        spark,
        tmp_path / "old",
        [*PERSONS, late_person],
        acs_person=PERSONS,
        acs_revision=revisions,
    )
    new_tables = write_person_tables(
        spark,
        tmp_path / "new",
        [*PERSONS, late_person],
        acs_person=[*PERSONS[:2], updated_person, PERSONS[3], late_person],
    )
    old_build, new_build = (
        run_unit_build(spark, t.person_paths, t.path("build"), listings=False)
        for t in (old_tables, new_tables)
    )
    register = UnitRegister.from_build(old_build, str(tmp_path / "register"))
    register.refresh(old_tables.files, old_tables.read("acs_revision"))
    results_df = run_fake_calculator(old_build, old_build.calculator_file, 1).union(
        run_fake_calculator(register, register.recalculation_file, 2)
    )
    updated_df = run_outcome_update(register, results_df, str(tmp_path / "updated"))
    rebuilt_df = run_outcome_update(
        new_build,
        run_fake_calculator(new_build, new_build.calculator_file, 3),
        str(tmp_path / "rebuilt"),
    )
    assert_same_rows(
        updated_df.drop("recid", "computed_at"), rebuilt_df.drop("recid", "computed_at")
    )
    # The first family has 19,000 in income and a 600 subsidy. Its SPM unit, including the late-arriving person, owes 22,500 in tax.
    assert to_sorted_tuples(
        updated_df.select("serial", "base_resources").distinct()
    ) == [(1, -2900.0), (2, 7500.0), (4, 7500.0)]


def test_revisions_matching_no_household_are_noop(spark, tables, tmp_path):
    register = UnitRegister(spark, str(tmp_path))
    assert register.refresh(
        tables.files,
        make_df(
            spark, [make_revision(1, make_person(9))], schemas.SURVEY_REVISION_SCHEMA
        ),
    ).isEmpty()
    assert (
        register.units().count(),
        register.persons().count(),
        read_csv_rows(register.recalculation_file),
    ) == (3, 5, [])


def test_recid_is_never_reused(spark, tables, tmp_path):
    register = UnitRegister(spark, str(tmp_path))
    deletion = make_revision(1, PERSONS[-1], "delete")
    reinsertion = make_revision(2, PERSONS[-1], hour=1)

    def refresh(*revisions):
        return register.refresh(
            tables.files, make_df(spark, revisions, schemas.SURVEY_REVISION_SCHEMA)
        ).first()[:3]

    assert refresh(deletion) == (300100, 3, "removed")
    assert refresh(deletion, reinsertion) == (300100, 4, "added")


def test_raw_build_quarantines_invalid_and_conflicting_lines(
    spark, awkward_dir, tmp_path
):
    tables = Tables(spark, awkward_dir)
    inputs = (tables.read(name) for name in ("ipums_line", "codebook", "spm_new_wave"))
    raw_wave.run_raw_unit_build(
        CsvText.from_lines(tables.read("acs_csv_line")), *inputs, str(tmp_path)
    )

    def read_quarantine_reasons(name):
        rows = pq.read_table(
            get_published_table_path(spark, tmp_path, name)
        ).to_pylist()
        assert all(row["line_text"] is not None for row in rows)
        return {row["reason"] for row in rows}

    assert read_quarantine_reasons("survey_quarantine") == {
        "bad_field_count",
        "bad_number",
        "missing_value",
        "conflicting_rows",
    }
    assert read_quarantine_reasons("relationship_quarantine") == {
        "no_codebook",
        "bad_field",
        "conflicting_rows",
    }


def test_ingested_lines_are_either_parsed_or_quarantined(spark, awkward_dir, tmp_path):
    tables = Tables(spark, awkward_dir)
    parsed_dfs = {
        "survey": raw_wave.ingest_survey_csv(
            CsvText.from_lines(tables.read("acs_csv_line")), str(tmp_path / "survey")
        ),
        "relationships": raw_wave.ingest_fixed_width(
            tables.read("ipums_line"),
            tables.read("codebook"),
            str(tmp_path / "relationships"),
        ),
    }
    for name, schema in {
        "survey": schemas.SURVEY_PERSON_SCHEMA,
        "relationships": schemas.RELATIONSHIP_PERSON_SCHEMA,
    }.items():
        valid, quarantined = (
            pq.read_table(get_published_table_path(spark, tmp_path / name, table))
            for table in (name, "quarantine")
        )
        assert valid.column_names[: len(schema)] == schema.names
        assert valid.num_rows + quarantined.num_rows == parsed_dfs[name].count()
        assert (
            valid.num_rows
            > quarantined.num_rows
            > quarantined["line_text"].null_count
            == 0
        )
