"""Check the shuffle volume of a result file import on synthetic households."""

from __future__ import annotations

from hearthline.plans.result_import import run_result_import
from hearthline.plans.unit_build import run_unit_build
from tests.support.frames import assert_same_rows
from tests.support.households import write_person_tables, make_weighted_persons
from tests.support.stages import BYTES_SHUFFLED, logged_stages


def test_import_does_not_shuffle_saved_persons(spark, tmp_path):
    persons = make_weighted_persons(1000)
    paths = write_person_tables(spark, tmp_path / "tables", persons).person_paths
    build = run_unit_build(
        spark, paths, str(tmp_path / "build"), person_format="parquet", listings=False
    )
    (tmp_path / "result.csv").write_text("RECID,tax\n1,25\n")
    with logged_stages(spark, tmp_path / "events") as stages:
        run_result_import(
            build, {"baseline": str(tmp_path / "result.csv")}, str(tmp_path / "out")
        )
    assert max(stage[BYTES_SHUFFLED] for stage in stages) < 80 * len(persons)
    output_df = spark.read.parquet(str(next(tmp_path.glob("out/*/persons"))))
    expected = [
        (row["serial"], row["pwgtp80"], 25.0 if row["serial"] == 1 else None)
        for row in persons
    ]
    assert_same_rows(output_df.select("recid", "pwgtp80", "baseline_tax"), expected)
