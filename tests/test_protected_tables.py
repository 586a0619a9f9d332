"""Tests for cell suppression, using dense linear algebra to check that suppressed cells cannot be recovered."""

from __future__ import annotations

from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthline.errors import DisclosureError, InputError
from hearthline.operators.suppression import complementary_cells, find_recoverable_cells
from hearthline.plans.protected_tables import run_protected_table
from hearthline.queries.audits import publish_protected_tables
from hearthline.queries.catalog import get_sql
from hearthline.sources.versions import VersionedFolder
from tests.support.frames import (
    read_csv_rows,
    make_df,
    records,
    run_sql,
    to_sorted_tuples,
)

PERSON_SCHEMA = "st INT, payer_id STRING, mar INT, perwt DOUBLE"


def assert_suppression_safe_and_minimal(
    cells: list[tuple], primary: set[tuple], suppressed: set[tuple]
) -> None:
    """Check safety and minimality by projecting each suppressed cell onto the null space of the published sums."""
    assert primary <= suppressed
    if not suppressed:
        return
    labels = np.array(cells)
    leaf_cells = labels[(labels != "all").all(axis=1)]
    agg_matrix = (
        ((labels[:, None] == leaf_cells) | (labels[:, None] == "all"))
        .all(axis=2)
        .astype(float)
    )
    is_suppressed, is_primary = (
        np.array([cell in subset for cell in cells]) for subset in (suppressed, primary)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        agg_matrix[~is_suppressed].T @ agg_matrix[~is_suppressed]
    )
    projections = agg_matrix[is_suppressed] @ eigenvectors[:, eigenvalues < 1e-8]
    norms = np.linalg.norm(projections, axis=1, keepdims=True)
    assert norms.min() > 1e-6
    cosines = (projections / norms) @ (projections / norms)[is_primary[is_suppressed]].T
    assert np.abs(cosines).max(axis=1).min() > 1 - 1e-9


@settings(max_examples=150, deadline=None)
@given(
    st.dictionaries(
        st.tuples(*map(st.sampled_from, ("abcd", "efg", "hij"))),
        st.integers(1, 25),
        min_size=8,
    )
)
def test_suppression_is_safe_and_minimal(innermost):
    counts = Counter()
    for cell, count in innermost.items():
        counts.update(
            dict.fromkeys(product(*((label, "all") for label in cell)), count)
        )
    primary = {cell for cell, count in counts.items() if count < 5}
    complementary = complementary_cells(counts, primary)
    suppressed = primary | set(complementary)
    assert_suppression_safe_and_minimal(list(counts), primary, suppressed)
    assert find_recoverable_cells(counts, suppressed) == []
    assert all(
        revealed in find_recoverable_cells(counts, suppressed - {cell})
        for cell, revealed in complementary.items()
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_default_table_publishes_correct_values_with_safe_suppression(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    expected = {
        row[:3]: row[3:]
        for row in to_sorted_tuples(
            run_sql(data_dir, get_sql("role_by_marital_status"))
        )
    }
    actual = {
        row[:3]: row[3:]
        for row in to_sorted_tuples(publish_protected_tables(spark, data_dir))
    }
    assert actual.keys() == expected.keys()
    for cell, (is_primary, is_suppressed, *metrics) in actual.items():
        assert is_primary == (expected[cell][0] < 5) and metrics == pytest.approx(
            (None, None) if is_suppressed else expected[cell]
        )
    primary, suppressed = (
        {cell for cell, flags in actual.items() if flags[i]} for i in (0, 1)
    )
    assert_suppression_safe_and_minimal(list(actual), primary, suppressed)


@pytest.fixture
def persons(spark):
    counts = {
        ("Payer", 1): 30,
        ("Payer", 5): 20,
        ("Spouse", 1): 25,
        ("Spouse", 5): 2,
        (None, 1): 6,
        (None, 5): 7,
    }
    return make_df(
        spark,
        [(42, *cell, 1.5) for cell, count in counts.items() for _ in range(count)],
        PERSON_SCHEMA,
    )


def test_complementary_suppression_selects_smallest_rectangle(spark, persons, tmp_path):
    def publish(min_persons: int) -> list[list[dict]]:
        run_protected_table(
            persons, str(tmp_path), min_persons, {"role": "payer_id", "marital": "mar"}
        )
        version = VersionedFolder(spark, str(tmp_path)).current()
        return [
            read_csv_rows(version.table(name)) for name in ("release", "confidential")
        ]

    release, confidential = publish(5)
    assert list(release[0]) == ["role", "marital", "hidden", "n_persons", "population"]
    assert [
        row["n_persons"] for row in release
    ] == "NA NA 13 30 20 50 NA NA 27 61 29 90".split()
    assert [(row["n_persons"], row["reason"]) for row in confidential] == [
        *((count, "would reveal Spouse / 5") for count in ("6", "7", "25")),
        ("2", "fewer than 5 persons"),
    ]
    assert publish(5) == [release, confidential] and publish(2)[1] == []


def test_unsafe_table_is_never_written(spark, persons, tmp_path, monkeypatch):
    with pytest.raises(InputError, match="like the totals"):
        run_protected_table(
            persons, str(tmp_path), dimensions={"role": "coalesce(payer_id, 'all')"}
        )
    monkeypatch.setattr(
        "hearthline.plans.protected_tables.complementary_cells",
        lambda counts, small: {},
    )
    with pytest.raises(DisclosureError, match="42 / Spouse / 5"):
        records(run_protected_table(persons, str(tmp_path)))
    assert not list(tmp_path.iterdir())
