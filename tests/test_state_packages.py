"""Tests for per-state study packages, using synthetic households."""

from __future__ import annotations

from pathlib import Path

import pytest

from hearthline.plans.state_packages import run_state_packages
from hearthline.sources.state_store import StateStore
from tests.support.frames import read_csv_rows, to_sorted_tuples
from tests.support.households import make_person, write_person_tables

TABLES = ("persons", "calculator_input", "unlinked_rows", "rejected_units")


def make_national_files(spark, base_dir: Path, income: int):
    """Write person tables where household 3 spans two states, 4 has no poverty row, and 6 is only in the relationship file."""
    persons = [
        make_person(1, income=income),
        make_person(2, st=1),
        make_person(3, st=1),
        make_person(3, 2, age=4, income=0),
        make_person(7),
    ]
    persons += [make_person(5, age=10, relate=3)]
    overrides = {
        "acs_person": [*persons, make_person(4), make_person(4)],
        "ipums_person": [*persons, make_person(4), make_person(6)],
    }
    return write_person_tables(spark, base_dir, persons, **overrides).person_paths


def test_state_packages_are_built_and_rebuilt_independently(spark, tmp_path):
    store = StateStore(spark, str(tmp_path / "store"))
    output_dir = str(tmp_path / "packages")
    store.load(make_national_files(spark, tmp_path / "first", income=100))
    packages = run_state_packages(store, None, output_dir)
    old_manifest = to_sorted_tuples(packages.manifest())
    assert [row[:-1] for row in old_manifest] == [
        (0, 1, 0, 1, 0, 0, 0, 0),
        (1, 2, 3, 0, 2, 0, 60_000, 1 * 1 + 2 * 2),
        (42, 4, 3, 2, 2, 1, 30_100, 1 * 1 + 2 * 1),
    ]
    persons, units, unlinked_rows, rejected_units = (
        read_csv_rows(packages.path(42, table)) for table in TABLES
    )
    assert (
        sorted(row["serial"] for row in persons) == ["1", "5", "7"]
        and persons[0]["pwgtp80"] == "10"
    )
    assert sorted((row["RECID"], row["TAXID"]) for row in units) == [
        ("1", "100100"),
        ("2", "700100"),
    ]
    assert [row["reason"] for row in unlinked_rows] == ["missing from spm_person"] * 2
    assert [(row["taxid"], row["status"]) for row in rejected_units] == [
        ("500100", "all_dependents")
    ]
    assert sorted(row["st"] for row in read_csv_rows(packages.path(1, "persons"))) == [
        "1",
        "1",
        "42",
    ]
    assert spark.read.csv(
        packages.path(0, "calculator_input"), header=True
    ).columns == list(units[0])

    # Corrupt the other states' partitions to verify that they are not read.
    store.load(make_national_files(spark, tmp_path / "second", income=200))
    for path in Path(store.folder.current().path).glob("*/state=[01]/*.parquet"):
        path.write_bytes(b"not Parquet")
    new_manifest = to_sorted_tuples(
        run_state_packages(store, [42, 99], output_dir).manifest()
    )
    assert (
        new_manifest[:2] == old_manifest[:2]
        and new_manifest[2][:-1] == (42, 4, 3, 2, 2, 1, 30_200, 3)
        and len(new_manifest) == 3
    )
    assert [
        path.name
        for path in Path(packages.folder.current().table("packages")).glob("state=*")
    ] == ["state=42"]
    assert len(read_csv_rows(packages.path(1, "calculator_input"))) == 2
    with pytest.raises(FileNotFoundError, match="state 99"):
        packages.path(99, "persons")
