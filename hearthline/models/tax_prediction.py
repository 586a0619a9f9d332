"""Fit a tax regression per scenario on the calculator's results and impute the tax of units that have no result."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, expr, lit, posexplode

from hearthline.execution import materialize, ship_module_to_executors
from hearthline.functions.expressions import with_columns, alias_columns
from hearthline.functions.money import to_dollars
from hearthline.operators.results import get_scenario_names, with_amounts
from hearthline.operators.unit_records import HEAD_OF_HOUSEHOLD, JOINT, SURVIVING_SPOUSE
from hearthline.skew import join_lookup

HELD_OUT_YEAR = "2018"

# Incomes at which the fitted schedule may change slope. Taxes are close to piecewise linear, so a linear
# spline fits them in one pass and, unlike tree models, extrapolates beyond the training incomes.
_INCOME_KNOTS = (0, 12_000, 25_000, 50_000, 100_000, 200_000)
_CREDIT_KNOTS = (12_000, 22_000, 45_000)
_PREDICTORS = (
    "e00200",
    "e00900",
    "e00300",
    "e01500",
    "e02400",
    "n24",
    "nu06",
    "eic",
    "xtot",
    "dsi",
)
_TAXABLE_INCOME = "e00200 + e00900 + e00300 + e01500"
_EARNED_INCOME = "greatest(e00200 + e00900, 0)"
# A small ridge penalty on the standardised slopes keeps the solution unique when a spline segment has no units.
_L2_PENALTY = 1e-4

ship_module_to_executors(__name__)


def predict_missing_tax(
    units: DataFrame, results: DataFrame, held_out_year: str = HELD_OUT_YEAR
) -> DataFrame:
    """Return the ``actual`` and ``predicted`` tax per kept unit and scenario, coalesced in that order as ``filled``.

    Units from ``held_out_year`` are excluded from training so they can be used for validation. Scenarios
    with no training data are omitted. The normal equations of all scenarios are computed in a single pass.
    """
    predictors = units.select(
        "taxid",
        *alias_columns(held_out=col("survey_year") == held_out_year),
        "mars",
        *_PREDICTORS,
    )
    examples = materialize(
        with_amounts(predictors, results, get_scenario_names(results))
    )
    examples = with_columns(
        examples, features=_build_feature_array(), actual=to_dollars("amount")
    )
    training = examples.where("NOT held_out AND actual IS NOT NULL")
    coefficients = _fit_scenario_regressions(training)

    terms = "zip_with(features, slopes, (feature, slope) -> feature * slope)"
    predicted = f"aggregate({terms}, intercept, (total, term) -> total + term)"
    predictions = with_columns(
        join_lookup(examples, coefficients, ["scenario"], "taxid", "inner"),
        predicted=predicted,
    )
    filled = alias_columns(filled="coalesce(actual, predicted)")
    return predictions.select(
        "scenario", "taxid", "held_out", "actual", "predicted", *filled
    )


def _build_feature_array() -> Column:
    is_joint = f"if(mars IN ({JOINT}, {SURVIVING_SPOUSE}), 1, 0)"
    is_head_of_household = f"if(mars = {HEAD_OF_HOUSEHOLD}, 1, 0)"
    features = [is_joint, is_head_of_household, *_PREDICTORS]
    features += [
        f"{group} * greatest({_TAXABLE_INCOME} - {knot}, 0)"
        for group in ("1", is_joint)
        for knot in _INCOME_KNOTS
    ]
    features += [
        f"{n} * least({_EARNED_INCOME}, {knot})"
        for n in ("n24", "eic", is_head_of_household)
        for knot in _CREDIT_KNOTS
    ]
    return expr(
        f"array({', '.join(f'CAST({feature} AS DOUBLE)' for feature in features)})"
    )


def _fit_scenario_regressions(training: DataFrame) -> DataFrame:
    """Return the least-squares ``intercept`` and ``slopes`` for each ``scenario``."""
    variables = training.select(
        "scenario", concat(lit([1.0]), "features", array("actual")).alias("variables")
    )
    partial_sums = variables.mapInArrow(
        _compute_cross_products, "scenario STRING, products ARRAY<DOUBLE>"
    )
    cells = partial_sums.select(
        "scenario", posexplode("products").alias("cell", "product")
    )
    sums = cells.groupBy("scenario", "cell").agg(*alias_columns(product="sum(product)"))
    return sums.groupBy("scenario").applyInArrow(
        _solve_normal_equations,
        "scenario STRING, intercept DOUBLE, slopes ARRAY<DOUBLE>",
    )


def _compute_cross_products(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in (batch.sort_by("scenario") for batch in batches if len(batch)):
        variables = batch["variables"].flatten().to_numpy().reshape(len(batch), -1)
        scenarios, sizes = batch["scenario"].value_counts().flatten()
        for scenario, rows in zip(
            scenarios.to_pylist(),
            np.split(variables, np.cumsum(sizes)[:-1]),
            strict=True,
        ):
            sums[scenario] = sums.get(scenario, 0) + rows.T @ rows
    for scenario, products in sums.items():
        yield pa.record_batch({"scenario": [scenario], "products": [products.ravel()]})


def _solve_normal_equations(sums: pa.Table) -> pa.Table:
    products = sums.sort_by("cell")["product"].to_numpy()
    moments = products.reshape(round(len(products) ** 0.5), -1) / products[0]
    means = moments[0, 1:]
    covariance = moments[1:, 1:] - np.outer(means, means)
    variances = np.diag(covariance)[:-1]
    # Features that are constant up to rounding error get a zero slope.
    scale = np.sqrt(np.where(variances > 1e-12 * means[:-1] ** 2, variances, np.inf))
    correlation = covariance[:-1, :-1] / np.outer(scale, scale) + _L2_PENALTY * np.eye(
        len(scale)
    )
    slopes = np.linalg.solve(correlation, covariance[:-1, -1] / scale) / scale
    intercept = means[-1] - slopes @ means[:-1]
    return pa.table(
        {"scenario": sums["scenario"][:1], "intercept": [intercept], "slopes": [slopes]}
    )
