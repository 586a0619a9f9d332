"""Alignments of made-up sequences and person files, against plain dynamic programming."""

from __future__ import annotations

from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthline.operators import subsequence
from hearthline.operators.alignment import align
from hearthline.operators.subsequence import (
    find_split_points,
    longest_common_subsequence,
)
from hearthline.plans.file_alignment import run_file_alignment
from hearthline.queries.ingest import align_person_files
from hearthline.sources.schemas import RELATIONSHIP_PERSON_SCHEMA, SURVEY_PERSON_SCHEMA
from hearthline.sources.versions import VersionedFolder
from tests.support.frames import (
    read_csv_rows,
    make_df,
    records,
    run_sql,
    to_sorted_tuples,
)
from tests.support.households import make_person


def lcs_length(left: np.ndarray, right: np.ndarray) -> int:
    best = np.zeros(len(right) + 1, np.int32)
    for symbol in left:
        best[1:] = np.maximum.accumulate(
            np.maximum(best[1:], best[:-1] + (right == symbol))
        )
    return int(best[-1])


def validate_and_count_pairs(
    left: np.ndarray, right: np.ndarray, pairs: np.ndarray
) -> int:
    assert (np.diff(pairs) > 0).all() and (left[pairs[0]] == right[pairs[1]]).all()
    return pairs.shape[1]


def get_alignment_counts(
    spark, left: np.ndarray, right: np.ndarray, *stretch_rows: int
) -> tuple[int, int]:
    sides = (
        make_df(spark, enumerate(side.tolist(), start=1), "row_no BIGINT, symbol INT")
        for side in (left, right)
    )
    found = align(*sides, stretch_rows)
    pairs = (
        np.array(sorted(to_sorted_tuples(found.pairs)), np.int64).reshape(-1, 2).T - 1
    )
    assert validate_and_count_pairs(left, right, pairs) == found.n_pairs
    return found.n_pairs, found.most_possible


SHORT_SEQUENCES = st.lists(st.integers(0, 4), max_size=60).map(
    lambda symbols: np.array(symbols, np.int64)
)


@settings(max_examples=500, deadline=None)
@given(SHORT_SEQUENCES, SHORT_SEQUENCES, st.integers(1, 9), st.integers(0, 5))
def test_the_banded_table_gives_the_most_pairs(left, right, strip_rows, first_band):
    with patch.multiple(subsequence, STRIP_ROWS=strip_rows, FIRST_BAND=first_band):
        assert validate_and_count_pairs(
            left, right, longest_common_subsequence(left, right)
        ) == lcs_length(left, right)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 999), st.integers(0, 299)), max_size=40),
    st.integers(4, 1200),
)
def test_cuts_never_cross_and_always_make_progress(anchors, max_rows):
    points = find_split_points(
        np.array(anchors, np.int64).reshape(-1, 2),
        np.array([0, 0]),
        np.array([1000, 300]),
        max_rows,
    )
    steps = np.diff(points, axis=0)
    assert (steps >= 0).all() and steps.sum(axis=0).tolist() == [1000, 300]
    assert steps.sum(axis=1).max() <= max(max_rows, 652)


@pytest.mark.parametrize(
    "kind", ["varied", "few symbols", "periodic", "constant", "mostly missing"]
)
def test_small_stretches_get_back_in_step_after_gaps_of_any_length(spark, kind):
    random = np.random.default_rng(6)
    source = {
        "few symbols": random.integers(3, size=20_000),
        "periodic": np.tile(random.integers(500, size=2000), 10),
        "constant": np.zeros(20_000, np.int64),
    }.get(kind, random.integers(500, size=20_000))
    left, right = (source[random.random(len(source)) > 0.01] for _ in range(2))
    if kind == "varied":
        left = np.delete(left, np.s_[2000:6000])
        right = np.insert(right, 15_000, random.integers(500, size=3000))
    elif kind == "mostly missing":
        right = np.delete(right, np.s_[300:19_000])
    n_pairs, most_possible = get_alignment_counts(spark, left, right, 2500)
    assert 0.995 * lcs_length(left, right) <= n_pairs <= most_possible


def test_cuts_that_are_not_proven_good_are_replaced_by_larger_stretches(spark):
    # The only anchors lie in a short passage at opposite ends, and following them leaves everything else unpaired.
    random = np.random.default_rng(7)
    passage = np.arange(100, 200)
    left = random.integers(30, size=1500)
    right = random.integers(30, size=1500)
    left = np.concatenate([passage, left])
    right = np.concatenate([right, passage])
    assert (
        get_alignment_counts(spark, left, right, 1000)[0] < lcs_length(left, right) / 2
    )
    assert (
        get_alignment_counts(spark, left, right, 1000, 4000)
        == (lcs_length(left, right),) * 2
    )


def test_worked_files_are_paired_whatever_their_ids(spark, tmp_path):
    persons = [
        make_person(1, weight=11),
        make_person(1, 2, weight=11),
        *(make_person(n, weight=10 + n) for n in (2, 3, 4, 5)),
    ]
    # The relationship file lacks the second person, has a fractional weight, and another number for the last household.
    others = [
        persons[0],
        persons[2],
        persons[3],
        persons[4] | {"perwt": 14.5},
        make_person(8, weight=15),
    ]
    survey = make_df(spark, (persons[:3] + persons[4:]) * 2, SURVEY_PERSON_SCHEMA)
    paired = run_file_alignment(
        survey, make_df(spark, others[::-1], RELATIONSHIP_PERSON_SCHEMA), str(tmp_path)
    )
    assert to_sorted_tuples(paired.drop("serialno")) == [
        (1, 1, 1, 1, 1, True),
        (2, 2, None, None, None, False),
        (3, 1, 2, 2, 1, True),
        (4, 1, None, None, None, False),
        (5, 1, 5, 8, 1, False),
    ]
    version = VersionedFolder(spark, str(tmp_path)).current()
    for side, numbers in (("survey", ["2", "4"]), ("relationship", ["3", "4"])):
        assert (
            sorted(
                row["row_no"]
                for row in read_csv_rows(version.table(f"unpaired_{side}_rows"))
            )
            == numbers
        )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_the_standard_tables_get_the_most_pairs(spark, request, data):
    folder = request.getfixturevalue(data)
    left, right = (
        run_sql(
            folder,
            f"SELECT {symbol} FROM (SELECT DISTINCT * FROM {table}) ORDER BY {order}",
        )[0].to_numpy()
        for symbol, table, order in (
            ("pwgtp * 1000 + sporder", "acs_person", "serialno, sporder"),
            ("perwt * 1000 + pernum", "ipums_person", "cbserial, serial, pernum"),
        )
    )
    rows = records(align_person_files(spark, folder).orderBy("row_no"))
    pairs = np.array(
        [
            (row["row_no"], row["partner_row_no"])
            for row in rows
            if row["partner_row_no"]
        ],
        np.int64,
    )
    assert len(rows) == len(left) and validate_and_count_pairs(
        left, right, pairs.reshape(-1, 2).T - 1
    ) == lcs_length(left, right)
