"""Tests for queries with no SQL equivalent, validated against brute-force results or held-out data."""

from __future__ import annotations

import math
from dataclasses import replace
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from hearthline.execution import materialize
from hearthline.functions.expressions import with_columns
from hearthline.functions.replicates import REPLICATE_COLUMNS
from hearthline.models import resampling
from hearthline.models.poverty_risk import predict_poverty_risk
from hearthline.models.record_matching import match_unlinked_records
from hearthline.models.small_area import fit_area_model
from hearthline.models.tax_prediction import predict_missing_tax
from hearthline.models.wage_equation import fit_wage_regression
from hearthline.operators.profiles import sample_sizes
from hearthline.queries import modelling
from hearthline.queries.catalog import all_queries, has_sql, get_sql
from hearthline.queries.tables import Tables
from tests.support.frames import assert_same_rows, run_sql, to_sorted_tuples
from tests.support.households import make_person, result, write_person_tables

QUERIES_WITHOUT_SQL = [name for name in all_queries() if not has_sql(name)]


def run_sql_model(data_dir: str, name: str) -> pd.DataFrame:
    return run_sql(data_dir, get_sql(name)).to_pandas()


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_queries_handle_empty_and_single_person_input(spark, empty_dir, tmp_path, name):
    fixed_row_counts = {
        "dependency_rule_sensitivity": 6,
        "wage_regression_with_errors": 6,
        "new_wave_drift_report": 42,
    }
    assert len(all_queries()[name](spark, empty_dir).collect()) == fixed_row_counts.get(
        name, 0
    )

    person = make_person(1, serialno="2017HU0000001", cbserial="2017010000001")
    write_person_tables(
        spark, tmp_path, [person], scenario_result=[result(100100, 5.0)]
    )
    rows = all_queries()[name](spark, str(tmp_path)).collect()
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )


@pytest.mark.parametrize(
    "name", ["poverty_risk_model", "predict_missing_tax", "tax_unit_segments"]
)
def test_models_handle_constant_training_features(spark, tmp_path, name):
    train_rows = [
        make_person(
            serial,
            serialno=f"2017HU000000{serial}",
            cbserial=f"201701000000{serial}",
            spm_resources=resources,
        )
        for serial, resources in ((1, 0.0), (2, 90_000.0))
    ]
    results = [result(100100, 5.0), result(200100, 7.0)]
    write_person_tables(
        spark,
        tmp_path,
        [*train_rows, make_person(3, age=70, income=None)],
        scenario_result=results,
    )
    estimates = [row[-1] for row in all_queries()[name](spark, str(tmp_path)).collect()]
    expected = {
        "poverty_risk_model": [0.5],
        "predict_missing_tax": [5, 6, 7],
        "tax_unit_segments": [0, 0, 0],
    }
    assert sorted(estimates) == pytest.approx(expected[name], abs=1e-3)


def test_raking_matches_row_level_reference(spark, awkward_dir):
    persons = run_sql_model(awkward_dir, "classified").assign(
        weight=lambda pdf: pdf.perwt
    )
    controls = run_sql(
        awkward_dir, "FROM control_share WHERE margin_name IN ('age', 'race')"
    ).to_pandas()
    for _ in range(20):
        for (margin, state), targets in controls.groupby(["margin_name", "st"]):
            groups = persons[f"{margin}_recode"]
            mask = (persons.st == state) & groups.isin(targets.group_label)
            totals = persons.weight[mask].groupby(groups).sum()
            shares = targets.set_index("group_label").target_share[totals.index]
            persons.loc[mask, "weight"] *= groups[mask].map(
                shares / shares.sum() * totals.sum() / totals
            )

    raked_df = modelling.rake_person_weights(spark, awkward_dir)
    assert_same_rows(
        raked_df,
        persons[["serial", "pernum", "st", "perwt", "weight"]].itertuples(
            index=False, name=None
        ),
    )
    assert (persons.weight != persons.perwt).any()


def test_sampling_is_deterministic_with_exact_sizes_and_complete_households(
    spark, sample_dir
):
    linked_df = materialize(
        Tables(spark, sample_dir).linked.select("serial", "pernum", "st", "perwt")
    )
    persons = to_pandas(linked_df)
    sample = to_pandas(resampling.sample_households(linked_df))
    stratum_sizes = persons.groupby("serial").st.min().value_counts()

    for stratum, rows in sample.groupby("stratum"):
        assert (
            {rows.serial.nunique()}
            == set(rows.n_drawn)
            == {math.ceil(stratum_sizes[stratum] / 10)}
        )
        assert set(rows.n_households) == {stratum_sizes[stratum]}
    assert set(sample.stratum) == set(stratum_sizes.index)
    assert len(sample) == persons.serial.isin(sample.serial).sum()
    assert sample.sample_weight.sum() == pytest.approx(persons.perwt.sum(), rel=0.2)
    assert (
        sample.serial.drop_duplicates() < persons.serial.median()
    ).mean() == pytest.approx(0.5, abs=0.12)

    reordered_sample = to_pandas(
        resampling.sample_households(
            linked_df.repartition(3).sortWithinPartitions("perwt")
        )
    )
    assert set(reordered_sample.serial) == set(sample.serial)
    reseeded_serials = set(
        to_pandas(resampling.sample_households(linked_df, seed=1)).serial
    )
    assert len(reseeded_serials & set(sample.serial)) < 0.3 * len(reseeded_serials)


def test_bootstrap_matches_linearised_standard_error(spark, sample_dir):
    poverty_df = Tables(spark, sample_dir).read("spm_person")
    estimates = resampling.bootstrap_poverty_error(poverty_df).toArrow()
    households = run_sql(
        sample_dir,
        "SELECT st, sum(wt) AS w, sum(if(spm_resources < spm_povthreshold, wt, 0)) AS p "
        "FROM (SELECT DISTINCT * FROM spm_person) GROUP BY st, serialno",
    ).to_pandas()
    n_compared = 0
    for row in estimates.to_pandas().itertuples():
        state = households[households.st == row.st]
        rate = state.p.sum() / state.w.sum()
        assert (row.n_households, row.poverty_rate) == (len(state), pytest.approx(rate))
        assert 0 <= row.std_error <= 1
        if (state.p > 0).sum() >= 20:
            assert row.std_error == pytest.approx(
                np.linalg.norm(state.p - rate * state.w) / state.w.sum(), rel=0.15
            )
            n_compared += 1
    assert n_compared >= 5
    assert_same_rows(
        resampling.bootstrap_poverty_error(poverty_df.union(poverty_df).repartition(5)),
        estimates,
    )


def test_approximate_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    df = spark.range(0, 200_000, numPartitions=1).selectExpr(
        "concat(id DIV 4, if(id % 4 = 0, ' ', '')) AS serialno",
        "id DIV 5 AS spm_id",
        "if(id < 20, 1, 2) AS st",
        "CASE WHEN id < 20 THEN 100 WHEN id < 40000 THEN 200 ELSE 201 END AS puma",
    )
    sizes = sorted(sample_sizes(df).collect())
    assert [row[:3] for row in sizes] == [
        ("area", 100, 20),
        ("area", 200, 39_980),
        ("area", 201, 160_000),
        ("nation", 0, 200_000),
        ("state", 1, 20),
        ("state", 2, 199_980),
    ]
    for row in sizes:
        assert (row.households, row.spm_units) == pytest.approx(
            (row.n_rows / 2, row.n_rows / 5), rel=0.03
        )
    sizes_with_duplicates = sorted(sample_sizes(df.union(df).repartition(7)).collect())
    assert [row[3:] for row in sizes_with_duplicates] == [row[3:] for row in sizes]


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_wage_regression_matches_numpy_weighted_least_squares(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = run_sql(
        data_dir,
        "SELECT DISTINCT * FROM acs_person WHERE wagp > 0 AND wkhp > 0 AND schl NOTNULL",
    ).to_pandas()
    design = np.column_stack(
        [
            rows.agep**0,
            rows.agep,
            rows.agep**2 / 100,
            np.log(rows.wkhp),
            rows.schl,
            rows.dis == 1,
        ]
    )
    coefs = np.array(
        [
            np.linalg.solve(
                design.T * weight @ design, design.T * weight @ np.log(rows.wagp)
            )
            for weight in rows[["pwgtp", *REPLICATE_COLUMNS]].to_numpy().T
        ]
    )
    actual = to_pandas(modelling.wage_regression_with_errors(spark, data_dir))
    assert list(actual.term) == [
        "intercept",
        "age",
        "age_squared",
        "log_hours",
        "schooling",
        "disability",
    ]
    assert set(actual.n_persons) == {len(rows)}
    assert list(actual.coefficient) == pytest.approx(coefs[0], rel=1e-8)
    assert list(actual.std_error) == pytest.approx(
        np.sqrt(((coefs[1:] - coefs[0]) ** 2).sum(axis=0) / 20), rel=1e-8
    )


@pytest.mark.parametrize(
    ("change", "has_fit"),
    [({"dis": "2"}, False), ({"wkhp": "37"}, False), ({"pwgtp5": "0"}, True)],
)
def test_rank_deficient_fit_returns_null(spark, sample_dir, change, has_fit):
    terms = fit_wage_regression(
        with_columns(Tables(spark, sample_dir).read("acs_person"), **change)
    ).collect()
    assert {(term.coefficient is not None, term.std_error) for term in terms} == {
        (has_fit, None)
    }


def test_small_area_rates_satisfy_model_equations(spark, sample_dir):
    persons = run_sql_model(sample_dir, "linked")
    nonworker_share = (persons.pwgtp * persons.wkhp.isna()).groupby(
        persons.puma
    ).sum() / persons.groupby("puma").pwgtp.sum()
    areas = to_pandas(modelling.small_area_poverty_model(spark, sample_dir)).set_index(
        "puma"
    )
    areas = areas.join(
        run_sql_model(sample_dir, "area_poverty_standard_errors").set_index("puma")
    ).assign(x=nonworker_share)
    fitted = areas[areas.std_error**2 > 1e-12]
    excluded = areas[~(areas.std_error**2 > 1e-12)]

    residual = fitted.direct_rate - fitted.model_rate
    direct_weight = (fitted.smoothed_rate - fitted.model_rate) / residual
    variance = direct_weight * fitted.std_error**2 / (1 - direct_weight)
    weight = 1 / (variance.median() + fitted.std_error**2)
    coefs = np.polyfit(fitted.x, fitted.direct_rate, 1, w=np.sqrt(weight))
    assert np.allclose(areas.direct_rate, areas.poverty_rate)
    assert np.allclose(variance, variance.median())
    assert np.allclose(areas.model_rate, np.polyval(coefs, areas.x))
    assert (weight * residual**2).sum() == pytest.approx(len(fitted) - 2)
    assert len(excluded) and (excluded.smoothed_rate == excluded.model_rate).all()


def test_area_model_edge_cases():
    x = np.array([0.0, 1.0, 2.0])
    sampling_variance = np.ones(3)
    assert (
        fit_area_model(np.array([0.1, 0.21, 0.3]), sampling_variance, x).variance == 0
    )
    assert fit_area_model(x, sampling_variance, np.full(3, 0.5)) is None
    assert fit_area_model(x[:2], sampling_variance[:2], x[:2]) is None


def test_poverty_risk_on_held_out_year(spark, sample_dir):
    persons = run_sql_model(sample_dir, "linked").dropna(
        subset=["spm_resources", "spm_povthreshold"]
    )
    labels_by_split = (persons.spm_resources < persons.spm_povthreshold).groupby(
        persons.survey_year == "2018"
    )
    scored = to_pandas(modelling.poverty_risk_model(spark, sample_dir)).set_index(
        ["serial", "pernum"]
    )
    assert (len(scored), scored.label.sum()) == (
        labels_by_split.size()[True],
        labels_by_split.sum()[True],
    )
    assert scored.risk.between(0, 1).all()
    assert ((scored.risk - scored.label) ** 2).mean() < 0.5 * (
        (labels_by_split.mean()[False] - scored.label) ** 2
    ).mean()
    assert (
        np.greater.outer(
            *(scored.risk[scored.label == label].to_numpy() for label in (1, 0))
        ).mean()
        > 0.9
    )

    files = Tables(spark, sample_dir).files
    unlabelled = to_pandas(
        predict_poverty_risk(
            replace(files, poverty=files.poverty.where("serialno NOT LIKE '2018%'"))
        )
    )
    assert unlabelled.label.isna().all()
    assert np.allclose(
        unlabelled.set_index(["serial", "pernum"]).risk[scored.index],
        scored.risk,
        rtol=0,
        atol=1e-8,
    )


def test_tax_prediction_on_held_out_year(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    units_df = materialize(tables.units)
    taxes = (
        to_pandas(predict_missing_tax(units_df, tables.results))
        .set_index(["scenario", "taxid"])
        .sort_index()
    )
    assert len(taxes) == 3 * units_df.count()
    assert taxes.actual.isna().any() and np.isfinite(taxes.predicted).all()
    assert taxes.filled.equals(taxes.actual.fillna(taxes.predicted))
    for _, scenario in taxes.dropna().groupby("scenario"):
        held_out = scenario[scenario.held_out]
        train_median = scenario.actual[~scenario.held_out].median()
        assert (held_out.actual - held_out.predicted).abs().mean() < 0.2 * (
            held_out.actual - train_median
        ).abs().mean()

    # Check for leakage: move held-out results to a new scenario, which has no training data. Predictions must not change.
    results_df = tables.results.join(
        units_df.select("serial", "survey_year").distinct(), "serial", "left"
    )
    split_df = with_columns(
        results_df,
        scenario=when(col("survey_year") == "2018", "unseen").otherwise(
            col("scenario")
        ),
    )
    refitted = (
        to_pandas(predict_missing_tax(units_df, split_df))
        .set_index(["scenario", "taxid"])
        .sort_index()
    )
    assert refitted.index.equals(taxes.index)
    assert np.allclose(refitted.predicted, taxes.predicted, rtol=0, atol=1e-4)


def test_clusters_have_low_inertia_and_correct_centroid_distances(spark, sample_dir):
    units = run_sql_model(sample_dir, "build_calculator_input").set_index("taxid")
    unscaled = np.log1p(units[["agi", "e00200"]].clip(lower=0)).join(
        units[["age_head", "unit_size", "n24"]]
    )
    features = (unscaled - unscaled.mean()) / unscaled.std(ddof=0)
    actual = (
        to_pandas(modelling.tax_unit_segments(spark, sample_dir))
        .set_index("taxid")
        .loc[units.index]
    )

    assert set(actual.segment) == set(range(8))
    centroids = features.groupby(actual.segment).transform("mean")
    assert np.allclose(
        actual.squared_distance, ((features - centroids) ** 2).sum(axis=1)
    )
    assert actual.squared_distance.sum() < 0.25 * features.size
    assert (
        unscaled.join(actual).groupby(list(unscaled.columns)).segment.nunique().max()
        == 1
    )


def test_matching_selects_nearest_weight_within_tolerance(spark, tmp_path):
    persons = [make_person(1, weight=100), make_person(2, weight=100)]
    relationships = [
        persons[0] | {"perwt": 104.0},
        persons[0] | {"serial": 11, "perwt": 101.0},
    ]
    relationships += [
        persons[1] | {"perwt": 106.0},
        persons[1] | {"serial": 22, "perwt": 90.0},
    ]
    tables = write_person_tables(spark, tmp_path, persons, ipums_person=relationships)
    assert to_sorted_tuples(
        match_unlinked_records(tables.files).select("serial", "perwt")
    ) == [(11, 101.0)]


def test_matching_recovers_households_with_corrupt_ids_without_false_positives(
    spark, tmp_path
):
    rng = Random(4)

    def household(serial, size=3):
        return [
            make_person(serial, n, rng.randint(0, 90), weight=rng.randint(5, 200))
            for n in range(1, size + 1)
        ]

    def override(rows, **values):
        return [row | values for row in rows]

    # Synthetic households with deliberately corrupted IDs.
    valid, lowercase, padded, duplicated, corrupt, missing, reweighted = (
        household(serial) for serial in range(1, 8)
    )
    single = household(8, size=1)
    ambiguous = [[make_person(serial, 1), make_person(serial, 2)] for serial in (9, 10)]
    persons = (
        valid
        + lowercase
        + padded
        + duplicated
        + corrupt
        + missing
        + reweighted
        + single
        + ambiguous[0]
        + ambiguous[1]
    )
    poverty = (
        valid
        + duplicated
        + override(lowercase, serialno="2018hu0000002")
        + override(padded, serialno="2018HU0000003 ")
    )
    poverty += override(corrupt, serialno="2018HU9990005") + override(
        reweighted, serialno="2018HU9990007", wt=900.0
    )
    poverty += override(single, serialno="2018HU9990008") + override(
        ambiguous[0], serialno="2018HU9990009"
    )
    relationships = [row for row in persons if row not in corrupt] + override(
        corrupt, cbserial="2018018880005"
    )
    relationships += override(duplicated, serial=44)

    tables = write_person_tables(
        spark, tmp_path, persons, spm_person=poverty * 2, ipums_person=relationships
    )
    matches_df = match_unlinked_records(tables.files)
    expected_methods = {2: "key", 3: "key", 4: "key", 5: "household"}
    assert to_sorted_tuples(matches_df.drop("perwt", "spm_serialno", "st", "age")) == [
        (f"2018HU{serial:07d}", pernum, serial, pernum, method, serial, method)
        for serial, method in expected_methods.items()
        for pernum in (1, 2, 3)
    ]
