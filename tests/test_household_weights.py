"""Check calibrated household weights against the optimality conditions and a direct solution."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest

from hearthline.functions.groups import RACE_GROUPS
from hearthline.models.household_weights import CalibrationLimits
from hearthline.operators.linking import link_persons
from hearthline.plans.weight_calibration import run_weight_calibration
from hearthline.queries.catalog import get_sql
from hearthline.queries.modelling import calibrate_household_weights
from hearthline.sources.schemas import CONTROL_SHARE_SCHEMA
from hearthline.sources.versions import VersionedFolder
from tests.support.frames import (
    read_csv_rows,
    make_df,
    records,
    run_sql,
    to_sorted_tuples,
)
from tests.support.households import make_person, make_person_files


def get_demographic_groups(member: dict) -> list[tuple[str, str | None]]:
    *races, hispanic = RACE_GROUPS
    race = {0: dict(enumerate(races, start=1)).get(member["race"]), 1: hispanic}.get(
        member["hispanic"]
    )
    return [
        (
            "age",
            (
                "Child"
                if member["age"] < 18
                else "Senior" if member["age"] > 65 else "Adult"
            ),
        ),
        ("race", race),
    ]


def build_quadratic_form(
    households: list[list[dict]], controls: list[dict]
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(A, b)`` such that the objective's gradient at factors ``g`` is proportional to ``A @ g - b``."""
    base_weights = np.array(
        [np.mean([member["perwt"] for member in members]) for members in households]
    )
    weighted_sizes = base_weights * [len(members) for members in households]
    weights = {}
    shares = {
        (row["margin_name"], row["group_label"]): row["target_share"]
        for row in controls
    }
    for group in shares:
        if (
            counts := np.array(
                [
                    sum(group in get_demographic_groups(member) for member in members)
                    for members in households
                ]
            )
        ).any():
            weights[group] = counts * base_weights / weighted_sizes.sum()
    matrix = np.diag(weighted_sizes / weighted_sizes.sum())
    vector = weighted_sizes / weighted_sizes.sum()
    for group, group_weights in weights.items():
        margin_groups = [other for other in weights if other[0] == group[0]]
        target = (
            sum(weights[other].sum() for other in margin_groups)
            * shares[group]
            / sum(map(shares.get, margin_groups))
        )
        matrix = matrix + 10_000 * np.outer(group_weights, group_weights)
        vector = vector + 10_000 * target * group_weights
    return matrix, vector


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_weights_uniquely_minimize_objective(spark, request, data):
    data_dir = request.getfixturevalue(data)
    members_by_serial = {}
    for member in records(run_sql(data_dir, get_sql("linked"))):
        members_by_serial.setdefault(member["serial"], []).append(member)
    actual = records(calibrate_household_weights(spark, data_dir))
    assert sorted(row["serial"] for row in actual) == sorted(members_by_serial)
    assert all(
        row["st"] == min(member["st"] for member in members_by_serial[row["serial"]])
        for row in actual
    )
    for state in {row["st"] for row in actual}:
        state_rows = [row for row in actual if row["st"] == state]
        factors = np.array(
            [row["household_weight"] / row["base_weight"] for row in state_rows]
        )
        controls = pq.read_table(
            f"{data_dir}/control_share.parquet", filters=[("st", "=", state)]
        ).to_pylist()
        matrix, vector = build_quadratic_form(
            [members_by_serial[row["serial"]] for row in state_rows], controls
        )
        at_lower_bound = np.isclose(factors, 0.2, rtol=1e-12)
        at_upper_bound = np.isclose(factors, 5, rtol=1e-12)
        free = ~(at_lower_bound | at_upper_bound)
        gradient = matrix @ factors - vector
        expected = np.linalg.solve(
            matrix[free][:, free],
            vector[free] - matrix[free][:, ~free] @ factors[~free],
        )
        assert (
            factors[free] == pytest.approx(expected, abs=1e-8)
            and ((expected > 0.2) & (expected < 5)).all()
        )
        assert (gradient[at_lower_bound] > -1e-9).all() and (
            gradient[at_upper_bound] < 1e-9
        ).all()


def test_calibration_meets_targets_within_bounds_and_reports_fit(spark, tmp_path):
    persons = [
        make_person(1, weight=30),
        make_person(2, age=70),
        make_person(3, weight=98, st=1),
        make_person(4, age=70, weight=2, st=1),
    ]
    persons += [make_person(5, weight=4, st=6), make_person(5, 2, weight=8, st=36)]
    shares = [
        (state, "age", group, 0.3)
        for state in (1, 42)
        for group in ("Child", "Adult", "Senior")
    ]
    linked_df = link_persons(make_person_files(spark, persons))
    controls_df = make_df(spark, shares, CONTROL_SHARE_SCHEMA)
    assert to_sorted_tuples(
        run_weight_calibration(linked_df, controls_df, str(tmp_path))
    ) == [
        (1, 42, 1, 30.0, pytest.approx(20, abs=0.01)),
        (2, 42, 1, 10.0, pytest.approx(20, abs=0.01)),
        (3, 1, 1, 98.0, pytest.approx(50, abs=0.01)),
        (4, 1, 1, 2.0, 10.0),
        (5, 6, 2, 6.0, 6.0),
    ]
    fit_rows = read_csv_rows(
        VersionedFolder(spark, str(tmp_path)).current().table("fit")
    )
    assert [
        (
            row["st"],
            row["group_label"],
            float(row["target"]),
            round(float(row["attained"])),
        )
        for row in fit_rows
    ] == [
        ("1", "Adult", 50, 50),
        ("1", "Senior", 50, 10),
        ("42", "Adult", 20, 20),
        ("42", "Senior", 20, 20),
    ]


def test_calibration_bounds_must_include_one():
    with pytest.raises(ValueError, match="enclose 1"):
        CalibrationLimits(lowest=1.5)
