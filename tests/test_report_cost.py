"""Tests for the intermediate data checkpointed by the scenario report, using synthetic households."""

from __future__ import annotations

from unittest.mock import patch

from hearthline.plans.result_store import ResultStore
from hearthline.plans.scenario_report import run_scenario_report
from hearthline.plans.unit_build import run_unit_build
from tests.support.frames import read_csv_rows
from tests.support.households import make_person, result, write_person_tables


def test_report_does_not_checkpoint_person_scenario_rows(spark, tmp_path):
    persons = [make_person(serial) for serial in range(1, 21)]
    results = [
        result(100100, 25.0, scenario) for scenario in ("baseline", "credit", "levy")
    ]
    tables = write_person_tables(
        spark, tmp_path / "tables", persons, scenario_result=results
    )
    build_dir, store_dir, output_dir = (
        str(tmp_path / name) for name in ("build", "store", "out")
    )
    run_unit_build(
        spark, tables.person_paths, build_dir, person_format="parquet", listings=False
    )
    ResultStore(spark, store_dir).merge(tables.results)
    df_class = type(tables.results)
    checkpointed_dfs = []
    original_checkpoint = df_class.checkpoint

    def checkpoint_and_record(df):
        checkpointed_dfs.append(checkpointed_df := original_checkpoint(df))
        return checkpointed_df

    with patch.object(df_class, "checkpoint", checkpoint_and_record):
        run_scenario_report(spark, build_dir, store_dir, output_dir)
    assert max(df.count() for df in checkpointed_dfs) == len(persons)
    assert len(read_csv_rows(next(tmp_path.glob("out/*/person_outcomes")))) == len(
        persons
    ) * len(results)
