"""Tests that each streaming job's final output matches the batch result, even after a crash mid-commit."""

from __future__ import annotations

from random import Random
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from hearthline.operators.filing_units import build_unit_members
from hearthline.operators.unit_records import summarize_by_filing_status
from hearthline.queries.catalog import get_sql
from hearthline.queries.tables import SCHEMAS, Tables
from hearthline.sources.person_files import PersonFiles
from hearthline.streaming.arrivals import read_file_stream, replay
from hearthline.streaming.poverty import ScenarioPoverty
from hearthline.streaming.results import ResultArrivals, ResultTotals, ScenarioPairs
from hearthline.streaming.survey import PopulationTotals, RevisedUnits
from tests.support.faults import interrupt_publishing
from tests.support.frames import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    run_sql,
    to_sorted_tuples,
)
from tests.support.households import (
    make_person,
    make_person_files,
    result,
    make_revision,
)
from tests.support.stages import ROWS_READ, logged_stages

# Query name -> (streaming source table, job factory taking a session, the tables and a work directory).
JOBS = {
    "stream_result_totals": (
        "scenario_result",
        lambda spark, _, work_dir: ResultTotals(spark, work_dir),
    ),
    "stream_result_arrivals": (
        "scenario_result",
        lambda spark, _, work_dir: ResultArrivals(spark, work_dir),
    ),
    "stream_pair_scenarios": (
        "scenario_result",
        lambda spark, _, work_dir: ScenarioPairs(spark, work_dir),
    ),
    "stream_scenario_poverty": (
        "scenario_result",
        lambda _, tables, work_dir: ScenarioPoverty(tables.members, work_dir),
    ),
    "stream_revised_filing_status": (
        "acs_revision",
        lambda _, tables, work_dir: RevisedUnits(tables.files, work_dir),
    ),
    "stream_replicate_totals": (
        "acs_person",
        lambda spark, _, work_dir: PopulationTotals(spark, work_dir),
    ),
}


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.mark.parametrize("name", JOBS)
def test_restart_after_crash_does_not_lose_or_duplicate_rows(
    spark, awkward_dir, tmp_path, landing, name
):
    source, make_job = JOBS[name]
    tables = Tables(spark, awkward_dir)
    source_table = pq.read_table(tables.path(source))
    shuffled_indices = Random(3).sample(
        range(source_table.num_rows), source_table.num_rows
    )

    # The interrupted micro-batch is a small one between two large ones.
    offsets = [
        round(fraction * source_table.num_rows) for fraction in (0, 0.6, 0.605, 1)
    ]

    def write_batch(index):
        pq.write_table(
            source_table.take(shuffled_indices[offsets[index] : offsets[index + 1]]),
            landing / f"{index}.parquet",
        )

    def run_job():
        job = make_job(spark, tables, str(tmp_path / "work"))
        return job.catch_up(
            read_file_stream(spark, str(landing), SCHEMAS[source], files_per_batch=1)
        )

    write_batch(0)
    write_batch(1)
    output_folder = make_job(spark, tables, str(tmp_path / "work")).output.folder
    with interrupt_publishing(f"{output_folder.root}/v000002"), pytest.raises(
        StreamingQueryException, match="Interrupted"
    ):
        run_job()
    assert output_folder.current().number == 1

    write_batch(2)
    final_df = run_job()
    assert output_folder.current().number == 3
    summary_df = (
        summarize_by_filing_status(final_df) if source == "acs_revision" else final_df
    )
    assert_same_rows(summary_df, run_sql(awkward_dir, get_sql(name)))


def ingest_rows(spark, job, landing_dir, source, rows):
    pq.write_table(
        make_arrow_table(rows, SCHEMAS[source]),
        landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
    )
    return job.catch_up(read_file_stream(spark, str(landing_dir), SCHEMAS[source]))


def test_rerun_moves_unit_totals_to_new_state(spark, tmp_path, landing):
    job = ResultTotals(spark, str(tmp_path / "work"))
    initial_batch = [result(100100, 0.1)]
    rerun_batch = [result(100100, None, hour=1, st=1)]
    assert to_sorted_tuples(
        ingest_rows(spark, job, landing, "scenario_result", initial_batch)
    ) == [("baseline", 42, 1, 0, 0, 0.1)]
    assert to_sorted_tuples(
        ingest_rows(spark, job, landing, "scenario_result", rerun_batch)
    ) == [("baseline", 1, 1, 1, 1, 0.0)]


def test_single_rerun_updates_poverty_status_of_entire_spm_unit(
    spark, tmp_path, landing
):
    flatmates = [make_person(1), make_person(1, 2, famunit=2)]
    members_df = build_unit_members(
        make_person_files(
            spark, flatmates + [make_person(serial) for serial in range(2, 20)]
        )
    )
    job = ScenarioPoverty(members_df, str(tmp_path / "work"))
    batches = {
        0: [result(100100, 5000.0), result(110202, 5000.0)],
        2: [result(110202, 5000.01, hour=1)],
    }
    for n_poor, rows in batches.items():
        rates_df = ingest_rows(spark, job, landing, "scenario_result", rows)
        assert to_sorted_tuples(rates_df) == [
            ("baseline", 42, 20, n_poor, n_poor / 20, 0.0)
        ]


def test_out_of_order_revision_does_not_restore_deleted_household(
    spark, tmp_path, landing
):
    job = RevisedUnits(
        make_person_files(spark, [make_person(1), make_person(2)]),
        str(tmp_path / "work"),
    )
    for revision in (
        make_revision(1, make_person(1), "delete", hour=2),
        make_revision(2, make_person(1, income=5), hour=1),
    ):
        assert to_sorted_tuples(
            ingest_rows(spark, job, landing, "acs_revision", [revision]).select("taxid")
        ) == [(200100,)]


@pytest.mark.parametrize(
    "name",
    ["stream_result_totals", "stream_scenario_poverty", "stream_revised_filing_status"],
)
def test_small_batch_avoids_full_scan_of_stored_data(spark, tmp_path, landing, name):
    n_households = 60_000
    source, make_job = JOBS[name]
    files = PersonFiles(
        *(
            replicate_household(df, n_households)
            for df in vars(make_person_files(spark, [make_person(1)])).values()
        )
    )
    job = make_job(
        spark,
        SimpleNamespace(files=files, members=build_unit_members(files)),
        str(tmp_path / "work"),
    )
    if source == "scenario_result":
        initial_results_df = replicate_household(
            make_df(spark, [result(100100, 1.0)], SCHEMAS[source]), n_households
        )
        initial_results_df.write.mode("append").parquet(str(landing))
        job.catch_up(read_file_stream(spark, str(landing), SCHEMAS[source]))
        batch = [
            result(serial * 100_000 + 100, 15_000.0, hour=1)
            for serial in range(5001, 5011)
        ]
    else:
        batch = [
            make_revision(serial, make_person(serial, income=5))
            for serial in range(5001, 5011)
        ]

    with logged_stages(spark, tmp_path / "log") as stages:
        ingest_rows(spark, job, landing, source, batch)
    assert 10 <= sum(stage[ROWS_READ] for stage in stages) < n_households / 4


def replicate_household(household_df: DataFrame, n_copies: int) -> DataFrame:
    id_exprs = {
        "serial": "n",
        "spm_id": "n",
        "serialno": "printf('2018HU%07d', n)",
        "cbserial": "printf('201801%07d', n)",
    }
    replicated_df = household_df.withColumn(
        "n", explode(expr(f"sequence(1L, {n_copies}L)"))
    )
    return replicated_df.selectExpr(
        *(f"{id_exprs.get(name, name)} AS {name}" for name in household_df.columns)
    )


@pytest.mark.parametrize("n_files", [1, 6])
def test_replay_splits_full_table_into_micro_batches(spark, tmp_path, landing, n_files):
    schema = SCHEMAS["scenario_result"]
    rows = [result(100100, 1.0, hour=hour) for hour in range(12)]
    for file_index in range(n_files):
        pq.write_table(
            make_arrow_table(rows[file_index::n_files], schema),
            landing / f"{file_index}.parquet",
        )
    query = ResultArrivals(spark, str(tmp_path / "work")).start(
        replay(spark, str(landing), schema), availableNow=True
    )
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [4, 4, 4]
