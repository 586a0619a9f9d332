"""Tests for the shuffle cost of storing person files for revisions, using synthetic households."""

from __future__ import annotations

from hearthline.plans.revised_files import RevisedFiles
from tests.support.households import make_person, write_person_tables
from tests.support.stages import ROWS_SHUFFLED, logged_stages


def test_each_stored_table_is_sorted_and_deduplicated_in_one_shuffle(spark, tmp_path):
    persons = [make_person(serial) for serial in range(1, 501)]
    files = write_person_tables(
        spark, tmp_path / "tables", persons + persons[:10]
    ).files
    with logged_stages(spark, tmp_path / "events") as stages:
        RevisedFiles(files, str(tmp_path / "register"))
    table_paths = [
        path for path in tmp_path.glob("register/files/*/*") if path.is_dir()
    ]
    assert [spark.read.parquet(str(path)).count() for path in table_paths] == [
        len(persons)
    ] * 4
    assert sum(stage[ROWS_SHUFFLED] >= len(persons) for stage in stages) == len(
        table_paths
    )
