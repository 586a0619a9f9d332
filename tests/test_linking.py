from __future__ import annotations

from dataclasses import replace
from itertools import product

import pytest

from hearthline.errors import LinkError
from hearthline.models.record_matching import match_unlinked_records
from hearthline.operators import linking
from hearthline.sources.person_files import PersonFiles
from tests.support.frames import make_df, settings, to_sorted_tuples
from tests.support.households import make_person, make_person_files
from tests.support.stages import ROWS_SHUFFLED, logged_stages


def files_of(spark, survey, relationships, poverty) -> PersonFiles:
    return PersonFiles(
        make_person_files(spark, survey).survey,
        make_person_files(spark, relationships).relationships,
        make_person_files(spark, poverty).poverty,
    )


def test_links_only_persons_with_one_distinct_row_per_file(spark):
    valid, duplicated, ambiguous, missing, lowercased = (
        make_person(serial) for serial in range(1, 6)
    )
    group_quarters = make_person(6, serialno="2018GQ0000006")
    files = files_of(
        spark,
        survey=[
            valid,
            duplicated,
            duplicated,
            ambiguous,
            missing,
            lowercased,
            group_quarters,
        ],
        relationships=[
            valid,
            duplicated,
            duplicated,
            ambiguous,
            ambiguous | {"serial": 33},
            missing,
            lowercased,
        ],
        poverty=[
            valid,
            duplicated,
            ambiguous,
            lowercased | {"serialno": "2018hu0000005"},
        ],
    )
    assert to_sorted_tuples(linking.link_persons(files).select("serial")) == [
        (1,),
        (2,),
    ]
    assert to_sorted_tuples(
        linking.unlinked_rows(files).select("source_table", "household_id", "reason")
    ) == [
        ("acs_person", "2018GQ0000006", "not a housing unit"),
        ("acs_person", "2018HU0000003", "ambiguous in ipums_person"),
        ("acs_person", "2018HU0000004", "missing from spm_person"),
        ("acs_person", "2018HU0000005", "missing from spm_person"),
        ("ipums_person", "3", "ambiguous in ipums_person"),
        ("ipums_person", "33", "ambiguous in ipums_person"),
        ("ipums_person", "4", "missing from spm_person"),
        ("ipums_person", "5", "missing from spm_person"),
        ("spm_person", "2018HU0000003", "ambiguous in ipums_person"),
        ("spm_person", "2018hu0000005", "not a housing unit"),
    ]


def test_state_and_age_come_from_poverty_file(spark):
    files = files_of(
        spark,
        [make_person(1, st=1, age=10, pwgtp80=-4)],
        [make_person(1)],
        [make_person(1, st=2, age=20)],
    )
    row = linking.with_file_columns(linking.link_persons(files), files.survey).first()
    assert (row.st, row.age, row.agep, row.pwgtp80, row.survey_year) == (
        2,
        20,
        10,
        -4,
        "2018",
    )


def test_link_ids_map_one_to_one_to_join_keys(spark):
    # Synthetic IDs, including deliberately malformed ones.
    ids = [
        "2018HU0000001",
        "2018XX0000001",
        "2017HU0000001",
        "2018HU 000001",
        "2018HU+000001",
        "2018HU000001\n",
    ]
    ids += [
        "2018HU000000A",
        "2018HU000000١",
        "0018HU0000001",
        "18",
        "018",
        "",
        "2018HU0000002",
    ]
    df = make_df(
        spark, product(ids, (-1, 0, 1, 99, 101)), "serialno STRING, sporder INT"
    )
    pairs = {
        (row[:3], row[3])
        for row in df.select(*linking.link_key_parts(), linking.link_id()).collect()
    }
    assert (
        len(pairs)
        == len({key for key, _ in pairs})
        == len({link_id for _, link_id in pairs})
        == 60
    )


def test_duplicate_rows_are_not_shuffled_even_with_broadcast_disabled(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr("hearthline.skew.BROADCAST_MAX_ROWS", 0)
    monkeypatch.setattr("hearthline.key_list.BROADCAST_MAX_IDS", 0)
    duplicates = [make_person(1)] * 3000
    files = files_of(
        spark,
        [*duplicates, make_person(2)],
        [*duplicates, make_person(2)],
        [make_person(2)],
    )
    broadcast_disabled = settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with broadcast_disabled, logged_stages(spark, tmp_path / "log") as stages:
        assert len(linking.unlinked_rows(files).collect()) == 2
        assert match_unlinked_records(files).isEmpty()
    assert 0 < max(stage[ROWS_SHUFFLED] for stage in stages) < 100


def test_rejects_person_linked_under_two_keys(spark):
    files = make_person_files(spark, [make_person(1), make_person(2)])
    linking.check_one_to_one(linking.link_persons(files))
    conflicting_df = make_person_files(
        spark, [make_person(1), make_person(2) | {"serial": 1}]
    ).relationships
    with pytest.raises(LinkError, match="household 1"):
        linking.check_one_to_one(
            linking.link_persons(replace(files, relationships=conflicting_df))
        )
