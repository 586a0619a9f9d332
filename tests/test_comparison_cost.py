"""Check the shuffle volume of a unit build and scenario comparison on synthetic households."""

from __future__ import annotations

from hearthline.plans.scenario_comparison import run_comparison
from hearthline.plans.unit_build import run_unit_build
from tests.support.frames import read_csv_rows
from tests.support.households import result, write_person_tables, make_weighted_persons
from tests.support.stages import BYTES_SHUFFLED, logged_stages


def test_build_and_comparison_shuffle_replicate_weights_once(spark, tmp_path):
    persons = make_weighted_persons(1000)
    build_dir = str(tmp_path / "last year's build")
    tables = write_person_tables(
        spark, tmp_path / "tables", persons, scenario_result=[result(100100, 25.0)]
    )
    with logged_stages(spark, tmp_path / "events") as stages:
        run_unit_build(
            spark,
            tables.person_paths,
            build_dir,
            person_format="parquet",
            listings=False,
        )
        run_comparison(
            spark, build_dir, tables.path("scenario_result"), str(tmp_path / "out")
        )
    assert sum(stage[BYTES_SHUFFLED] > 80 * len(persons) for stage in stages) == 1
    output_rows = read_csv_rows(next(tmp_path.glob("out/*/person_outcomes")))
    assert sorted(
        (int(row["recid"]), int(row["pwgtp80"]), row["base_hh_tax"])
        for row in output_rows
    ) == [
        (row["serial"], row["pwgtp80"], "25.0" if row["serial"] == 1 else "NA")
        for row in persons
    ]
    assert not spark.catalog.listTables(pattern="hearthline_*")
