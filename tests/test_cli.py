from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hearthline.cli import main
from hearthline.queries.catalog import get_sql
from hearthline.sources.calculator_files import read_calculator_input
from hearthline.sources.schemas import SCENARIO_RESULT_SCHEMA
from hearthline.sources.tables import write_csv
from tests.support.frames import (
    make_arrow_table,
    assert_same_rows,
    run_sql,
    to_sorted_tuples,
)
from tests.support.households import (
    make_person,
    result,
    make_revision,
    write_person_tables,
)


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Return a function that runs a CLI command in the test Spark session and returns its stdout."""
    monkeypatch.setattr("hearthline.cli.build_session", lambda master: spark)

    def run_command(command: str) -> str:
        main(command.split())
        return capsys.readouterr().out.strip()

    return run_command


def test_study_runs_end_to_end_from_person_files_to_report(spark, run, tmp_path):
    persons = [make_person(1, spm_totval=19_000.0), make_person(2)]
    tables = write_person_tables(
        spark,
        tmp_path / "in",
        persons,
        acs_revision=[make_revision(1, make_person(2, income=5))],
    )
    write_csv(tables.files.survey, f"{tmp_path}/survey.csv")
    survey = f"--survey {tmp_path}/survey.csv"
    revisions = f"--revisions {tables.path('acs_revision')}"
    files = f"{survey} --relationships {tables.path('ipums_person')} --poverty {tables.path('spm_person')}"
    build = f"--build {tmp_path}/build"
    results = f"--results {tmp_path}/results"

    export_path = run(f"build-units {files} --output {tmp_path}/build --tax-year 2021")
    assert {
        unit.flpdyr for unit in read_calculator_input(spark, export_path).collect()
    } == {2021}

    # Synthetic calculator output.
    (tmp_path / "base.csv").write_text(
        "RECID,combined,aftertax_income\n1,0,19000\n2,0,30000\n"
    )
    (tmp_path / "credit.csv").write_text(
        "RECID,combined,aftertax_income\n1,-400,19400\n2,0,30000\n"
    )
    run(
        f"import-results {build} {results} baseline={tmp_path}/base.csv credit={tmp_path}/credit.csv"
    )

    benchmark = tables.path("band_benchmark")
    report = run(
        f"report {files} {results} --benchmark {benchmark} --reform credit --output {tmp_path}/a"
    )
    assert "gap_difference|4000.0" in report.replace(" ", "")
    assert "|poor|1|10.0|0.5|" in run(
        f"single-reform {files} {results} --scenario credit"
    ).replace(" ", "")
    assert "|credit|2|2|2|" in run(
        f"state-study {files} {results} --state 42 --output {tmp_path}/b"
    ).replace(" ", "")
    assert (
        run(f"merge-results {results} --output {tmp_path}/c") == "merged 1 deliveries"
    )
    assert "'updated': 1" in run(
        f"revise-survey {survey} {revisions} --output {tmp_path}/d"
    )
    recalculation_path = run(f"refresh-units {files} {revisions} --output {tmp_path}/e")
    assert read_calculator_input(spark, recalculation_path).first().agi == 5
    run(f"compare {build} {results} --reform credit --output {tmp_path}/f")
    run(f"link {files} --output {tmp_path}/g")
    assert list(tmp_path.glob("f/*/person_outcomes/*.csv")) and list(
        tmp_path.glob("g/*/linked_persons/*.parquet")
    )


def build_input_options(tables) -> str:
    paths = tables.person_paths
    return f"--survey {paths.survey} --relationships {paths.relationships} --poverty {paths.poverty}"


def write_calculator_output(path: Path, *lines: str) -> Path:
    """Write a synthetic calculator result CSV and return its path."""
    path.write_text("\n".join(["RECID,combined,aftertax_income", *lines]))
    return path


def test_reports_require_only_saved_build_and_merged_store(spark, run, tmp_path):
    # This family forms one filing unit with the raised student age limit, and two with the default.
    family = [
        make_person(1, weight=30, spm_totval=21_000.0),
        make_person(1, 2, age=25, sch=2, spm_totval=21_000.0),
    ]
    tables = write_person_tables(
        spark,
        tmp_path / "in",
        [*family, make_person(2), make_person(3, age=9, relate=3, st=1, puma=100101)],
    )
    build = f"--build {tmp_path}/build"
    store = f"{tmp_path}/store"
    run(
        f"build-units {build_input_options(tables)} --output {tmp_path}/build --student-max-age 25"
    )
    baseline_path = write_calculator_output(tmp_path / "base.csv", "1,1500,20500")
    run(f"import-results {build} --results {tmp_path}/results baseline={baseline_path}")
    run(f"merge-results --results {tmp_path}/results --output {store}")
    write_person_tables(spark, tmp_path / "in", [])

    state_report = run(
        f"report-scenarios {build} --store {store} --output {tmp_path}/a"
    ).replace(" ", "")
    assert (
        "|baseline|1|1|0|0|0.0|0.0|0.0|NULL|\n|baseline|42|3|2|1|0.8|0.0|10000.0|0.2|"
        in state_report
    )
    inputs = f"{build} --results {store}"
    report = run(
        f"report {inputs} --benchmark {tables.path('band_benchmark')} --reform baseline --output {tmp_path}/b"
    )
    assert "base_gap|10000.0" in report.replace(" ", "")
    assert "|poor|1|10.0|0.2|" in run(
        f"single-reform {inputs} --scenario baseline"
    ).replace(" ", "")
    assert "true" not in run(
        f"drift {build} --new-build {tmp_path}/build --limit 0 --output {tmp_path}/c"
    )


def test_imports_results_for_refreshed_units(spark, run, tmp_path):
    persons = [make_person(serial) for serial in (1, 2, 3)]
    revisions = [make_revision(1, persons[0]), make_revision(2, persons[2], "delete")]
    tables = write_person_tables(
        spark, tmp_path / "in", persons, acs_person=persons[1:], acs_revision=revisions
    )
    sources = f"{build_input_options(tables)} --revisions {tables.path('acs_revision')}"
    refresh_command = f"refresh-units {sources} --output {tmp_path}/units"
    recalculation_path = run(refresh_command)
    assert run(refresh_command) == recalculation_path
    assert read_calculator_input(spark, recalculation_path).select(
        "recid", "taxid"
    ).collect() == [(3, 100100)]

    inputs = f"--build {tmp_path}/units --results {tmp_path}/results"
    run(
        f"import-results {inputs} baseline={write_calculator_output(tmp_path / 'new.csv', '2,7,0', '3,10001,0')}"
    )
    run(f"update-outcomes {inputs} --reform baseline --output {tmp_path}/outcomes")
    outcomes = pq.read_table(next(tmp_path.glob("outcomes/*/person_outcomes")))
    assert to_sorted_tuples(
        outcomes.select(["serial", "recid", "combined", "base_pov"])
    ) == [(1, 3, 10001.0, 1), (2, 1, None, 0)]
    with pytest.raises(SystemExit):
        run(
            f"import-results {inputs} baseline={write_calculator_output(tmp_path / 'unknown.csv', '4,0,0')}"
        )


def test_build_from_raw_files_matches_build_from_line_tables(
    spark, run, awkward_dir, tmp_path
):
    def write_raw_files(
        table: str, name_column: str, text_column: str, suffix: str
    ) -> Path:
        (tmp_path / table).mkdir()
        for row in pq.read_table(f"{awkward_dir}/{table}.parquet").to_pylist():
            with open(
                tmp_path / table / (row[name_column] + suffix), "a", encoding="utf-8"
            ) as file:
                print(row[text_column], file=file)
        return tmp_path / table

    export_path = run(
        f"build-raw --survey-csv {write_raw_files('acs_csv_line', 'file_name', 'line_text', '')}"
        f" --fixed-width {write_raw_files('ipums_line', 'extract_name', 'line_text', '.dat')}"
        f" --codebooks {write_raw_files('codebook', 'extract_name', 'xml_text', '.xml')}"
        f" --poverty {awkward_dir}/spm_new_wave.parquet --output {tmp_path}/build"
    )
    expected = run_sql(awkward_dir, get_sql("build_units_from_raw_files"))
    assert_same_rows(read_calculator_input(spark, export_path), expected)


def test_query_previews_or_writes_results(run, awkward_dir, tmp_path):
    assert "pointer_name" in run(f"query pointer_audit --tables {awkward_dir}")
    run(
        f"query pointer_audit --tables {awkward_dir} --output {tmp_path}/audit --format parquet"
    )
    assert_same_rows(
        pq.read_table(tmp_path / "audit"),
        run_sql(awkward_dir, get_sql("pointer_audit")),
    )


def test_stream_processes_available_files_and_prints_table(run, tmp_path):
    (tmp_path / "landing").mkdir()
    pq.write_table(
        make_arrow_table([result(100100, 12.5)], SCENARIO_RESULT_SCHEMA),
        tmp_path / "landing" / "first.parquet",
    )
    stdout = run(
        f"stream result-totals --landing {tmp_path}/landing --output {tmp_path}/work"
    )
    assert "|baseline|42|1|0|0|12.5|" in stdout.replace(" ", "")


def test_invalid_input_exits_with_error_message(run, awkward_dir, tmp_path, capsys):
    wrong_schema_path = f"{awkward_dir}/codebook.parquet"
    with pytest.raises(SystemExit) as exc_info:
        run(f"merge-results --results {wrong_schema_path} --output {tmp_path}")
    assert exc_info.value.code == 1
    assert "lacks the columns serial" in capsys.readouterr().err


def test_rejects_unknown_scenario(run, awkward_dir, tmp_path, capsys):
    results_path = f"{awkward_dir}/scenario_result.parquet"
    with pytest.raises(SystemExit):
        run(
            f"compare --build {tmp_path} --results {results_path} --reform reform_z --output {tmp_path}"
        )
    assert "no results for reform_z" in capsys.readouterr().err


def test_repair_calibration_partitioning_and_publishing_commands(spark, run, tmp_path):
    persons = [make_person(1), make_person(2, age=70, weight=30), make_person(3, st=1)]
    shares = [
        {"st": 42, "margin_name": "age", "group_label": "Adult", "target_share": 1.0}
    ]
    overrides = {
        "spm_person": persons[::2],
        "spm_stray": [make_person(20, age=70, weight=30)],
        "control_share": shares,
    }
    table_path = write_person_tables(spark, tmp_path / "in", persons, **overrides).path
    survey = f"--survey {table_path('acs_person')}"
    poverty = f"--poverty {table_path('spm_person')}"
    relationships = f"--relationships {table_path('ipums_person')}"
    files = f"{survey} {relationships} {poverty}"

    def run_with_output(command: str) -> str:
        return run(f"{command} --output {tmp_path}/{command.split()[0]}").replace(
            " ", ""
        )

    assert "|matched|1|" in run_with_output(
        f"match-strays {survey} {poverty} --strays {table_path('spm_stray')}"
    )
    assert "|3|3|" in run_with_output(f"align-files {survey} {relationships}")
    assert "|false|false|12|" in run_with_output(
        f"publish-table {files} --min-persons 1"
    )
    run_with_output(
        f"calibrate-weights {files} --controls {table_path('control_share')} --bounds 0.5 2 --replicates"
    )
    assert list(tmp_path.glob("calibrate-weights/*/replicate_weights/*.parquet"))
    assert len(list(tmp_path.glob("calibrate-weights/*/fit/*.csv"))) == 1
    run_with_output(f"store-by-state {files}")
    assert "|42|2|1|2|1|0|30000|1|" in run_with_output(
        f"build-states --by-state {tmp_path}/store-by-state --states 42"
    )

    # Synthetic calculator output.
    (tmp_path / "base.csv").write_text("iitax,RECID\n5,2\n")
    run_with_output(f"build-units {files}")
    summary = run_with_output(
        f"import-columns baseline={tmp_path}/base.csv --build {tmp_path}/build-units"
    )
    assert "|baseline|iitax|1|1|50.0|0.0|" in summary
