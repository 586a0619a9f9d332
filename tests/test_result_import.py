"""Tests for importing result files with arbitrary columns. All calculator output is synthetic."""

from __future__ import annotations

import pytest

from hearthline.errors import ResultFileError
from hearthline.plans.result_import import run_result_import
from hearthline.plans.unit_build import run_unit_build
from hearthline.sources.versions import VersionedFolder
from tests.support.frames import assert_same_rows, to_sorted_tuples
from tests.support.households import make_person, write_person_tables


@pytest.fixture(scope="module")
def build(spark, tmp_path_factory):
    """Build record 1 (two persons), records 2 and 3 (one person each) and a rejected child-only unit."""
    base_dir = tmp_path_factory.mktemp("import")
    persons = [
        make_person(1),
        make_person(1, 2, age=3),
        make_person(2, weight=20),
        make_person(3),
        make_person(4, age=9, relate=3),
    ]
    return run_unit_build(
        spark,
        write_person_tables(spark, base_dir, persons).person_paths,
        f"{base_dir}/build",
        listings=False,
    )


def import_results(build, base_dir, **csv_by_scenario: str):
    for index, text in enumerate(csv_by_scenario.values()):
        (base_dir / f"{index}.csv").write_text(text)
    return run_result_import(
        build,
        {name: f"{base_dir}/{n}.csv" for n, name in enumerate(csv_by_scenario)},
        f"{base_dir}/out",
    )


def test_all_result_columns_are_joined_to_units_and_persons(spark, build, tmp_path):
    csv_by_scenario = {
        "baseline": "RECID,iitax,s006,c.04`470\n1,100,10,NA\n2,200,20,\n3,NA,10,NA\n",
        "credit": 's006,note,IITAX,recid\n10,"low, late",5,3\n20,NA,150.5,2\n',
        "wt": "RECID,p\n1,7\n",
    }
    assert_same_rows(
        import_results(build, tmp_path, **csv_by_scenario),
        [
            ("baseline", "iitax", 2, 3, 5000.0, 0.0),
            ("baseline", "s006", 3, 4, 600.0, 0.0),
            ("baseline", "c.04`470", 0, 0, 0.0, None),
            ("credit", "s006", 2, 2, 500.0, 0.0),
            ("credit", "note", 1, 1, 0.0, None),
            ("credit", "IITAX", 2, 2, 3060.0, -990.0),
            ("wt", "p", 1, 2, 70.0, None),
        ],
    )
    version = VersionedFolder(spark, f"{tmp_path}/out").current()
    units_df, persons_df = (
        spark.read.parquet(version.table(name)) for name in ("units", "persons")
    )
    assert_same_rows(units_df.select(build.units().columns), build.units())
    assert to_sorted_tuples(
        persons_df.select(
            "serial", "pernum", "recid", "baseline_iitax", "credit_note", "wt_p_2"
        )
    ) == [
        (1, 1, 1, 100.0, None, 7.0),
        (1, 2, 1, 100.0, None, 7.0),
        (2, 1, 2, 200.0, None, None),
        (3, 1, 3, None, "low, late", None),
        (4, 1, None, None, None, None),
    ]
    assert import_results(build, tmp_path, baseline="RECID\n2\n").isEmpty()
    assert (
        VersionedFolder(spark, f"{tmp_path}/out").current().number == version.number + 1
    )


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("TAXID,iitax\n100100,1\n", "no column RECID"),
        ("RECID,iitax\n2,1\n2,1\n", "RECID 2 occurs 2 times"),
        ("RECID,iitax\n4,1\n", "RECID 4 is not in the export"),
        ("RECID,iitax\nNA,1\n", "RECID None is not in the export"),
    ],
)
def test_rejects_file_with_missing_duplicate_or_unknown_recid(
    spark, build, tmp_path, text, complaint
):
    with pytest.raises(ResultFileError, match=complaint):
        import_results(build, tmp_path, baseline="RECID,iitax\n1,1\n", reform=text)
    assert VersionedFolder(spark, f"{tmp_path}/out").latest() is None
