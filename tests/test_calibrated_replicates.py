"""Compare calibrated replicate weights with full recalibration, and check the resulting standard errors."""

from __future__ import annotations

import re
from random import Random

import numpy as np
import pytest

from hearthline.functions.replicates import REPLICATE_COLUMNS
from hearthline.models.household_weights import CalibrationLimits, calibrate_households
from hearthline.operators.linking import link_persons
from hearthline.plans.weight_calibration import run_weight_calibration
from hearthline.queries.catalog import get_sql
from hearthline.queries.modelling import (
    calibrate_household_weights,
    calibrated_poverty_rates,
)
from hearthline.sources.schemas import CONTROL_SHARE_SCHEMA
from hearthline.sources.versions import VersionedFolder
from tests.support.frames import make_df, physical_plan, records, run_sql, stored_plans
from tests.support.households import (
    make_person,
    make_person_files,
    result,
    write_person_tables,
)

TARGETS = {
    ("age", "Child"): 0.2,
    ("age", "Adult"): 0.55,
    ("age", "Senior"): 0.25,
    ("race", "White (Non-Hispanic)"): 0.5,
    ("race", "Black (Non-Hispanic)"): 0.3,
}


def test_one_step_calibration_matches_full_recalibration_to_first_order(
    spark, tmp_path
):
    rng = Random(0)
    persons = []
    limits = CalibrationLimits(0.7, 1.4)
    perturbations = dict(
        zip(REPLICATE_COLUMNS, [0.01] * 40 + [0.0001] * 40, strict=True)
    )
    for serial in range(1, 151):
        weight = rng.randint(5_000_000, 15_000_000)
        replicates = {
            name: round(weight * rng.uniform(1 - delta, 1 + delta))
            for name, delta in perturbations.items()
        }
        for pernum in range(1, rng.randint(2, 5)):
            age = rng.choice((8, 30, 50, 70))
            race = rng.randint(1, 3)
            persons.append(
                make_person(serial, pernum, age, weight=weight, race=race, **replicates)
            )
    shares = [
        (st, *group, share) for st in range(81) for group, share in TARGETS.items()
    ]
    files = make_person_files(spark, persons)
    controls_df = make_df(spark, shares, CONTROL_SHARE_SCHEMA)
    full_sample = run_weight_calibration(
        link_persons(files), controls_df, str(tmp_path), limits, files.survey
    )
    full_sample = full_sample.toPandas().set_index("serial").sort_index()
    replicates_df = spark.read.parquet(
        VersionedFolder(spark, str(tmp_path)).current().table("replicate_weights")
    )
    replicates_pdf = replicates_df.toPandas().set_index("serial").sort_index()
    factors = (full_sample.household_weight / full_sample.base_weight).to_numpy()
    assert replicates_pdf.wgtp.equals(full_sample.household_weight)
    assert np.isclose(factors, 0.7).any() and np.isclose(factors, 1.4).any()

    # Give each replicate its own state code so that it is calibrated independently.
    replicate_rows = [
        row | {"serial": 1000 * st + row["serial"], "st": st, "perwt": row[name]}
        for st, name in enumerate(REPLICATE_COLUMNS, start=1)
        for row in persons
    ]
    linked_df = make_df(
        spark,
        replicate_rows,
        "serial BIGINT, st INT, perwt DOUBLE, age INT, race INT, hispanic INT",
    )
    recalibrated = (
        calibrate_households(linked_df, controls_df, limits)
        .weights.toPandas()
        .sort_values("serial")
    )
    exact, base = (
        recalibrated[name].to_numpy().reshape(80, -1).T
        for name in ("household_weight", "base_weight")
    )
    one_step = replicates_pdf.loc[:, "wgtp1":"wgtp80"].to_numpy()
    scaled = base * factors[:, None]
    errors = (
        np.abs(weights - exact).reshape(-1, 2, 40).sum(axis=(0, 2))
        for weights in (one_step, scaled)
    )
    large_delta_error_ratio, small_delta_error_ratio = np.divide(*errors)
    # Large perturbations may push some households across a bound, which the one-step approximation does not capture.
    assert large_delta_error_ratio < 0.2 and small_delta_error_ratio < 0.001


def test_rate_determined_by_controls_has_zero_standard_error(spark, tmp_path):
    def make_household_pair(first_serial: int, st: int) -> list[dict]:
        replicate_weights = dict(zip(REPLICATE_COLUMNS, (0, 20) * 40, strict=True))
        poor_senior = make_person(
            first_serial, age=70, st=st, spm_totval=5000.0, **replicate_weights
        )
        return [poor_senior, make_person(first_serial + 1, weight=30, st=st)]

    shares = [
        {"st": 42, "margin_name": "age", "group_label": age, "target_share": 0.5}
        for age in ("Adult", "Senior")
    ]
    persons = [
        *make_household_pair(1, st=42),
        *make_household_pair(3, st=1),
        make_person(5, st=6, pwgtp7=0),
    ]
    write_person_tables(
        spark,
        tmp_path,
        persons,
        control_share=shares,
        scenario_result=[result(100_100, 0.0)],
    )
    by_state = {
        row["st"]: row
        for row in records(calibrated_poverty_rates(spark, str(tmp_path)))
    }
    std_error = (4 / 80 * (40 * (0 - 0.25) ** 2 + 40 * (0.4 - 0.25) ** 2)) ** 0.5
    metrics = ("base_rate", "base_std_error", "poverty_rate", "std_error")
    assert [by_state[42][name] for name in metrics] == pytest.approx(
        [0.25, std_error, 0.5, 0], abs=0.001
    )
    assert [by_state[1][name] for name in metrics] == pytest.approx(
        [0.25, std_error, 0.25, std_error]
    )
    assert [by_state[6][name] for name in metrics] == [0, None, 0, None]


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_poverty_rates_are_consistent_with_published_weights(spark, request, data):
    data_dir = request.getfixturevalue(data)
    with stored_plans(spark) as plans:
        rates_df = calibrated_poverty_rates(spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoop|Python",
        "\n".join([*plans, physical_plan(rates_df)]),
    )
    outcomes_pdf = (
        run_sql(data_dir, get_sql("outcomes"))
        .select(["scenario", "serial", "poor"])
        .to_pandas()
    )
    groups = outcomes_pdf.merge(
        calibrate_household_weights(spark, data_dir).toPandas()
    ).groupby(["scenario", "st"])
    actual = records(rates_df)
    assert len(actual) == len(groups)
    for row in actual:
        group = groups.get_group((row["scenario"], row["st"]))
        expected = [
            np.average(group.poor == 1, weights=group[name])
            for name in ("base_weight", "household_weight")
        ]
        assert [
            row["n_persons"],
            row["base_rate"],
            row["poverty_rate"],
        ] == pytest.approx([len(group), *expected])
