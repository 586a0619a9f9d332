"""Smooth noisy small-area poverty rates with the area-level model of Fay and Herriot (1979)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from hearthline.execution import collect_summary, materialize
from hearthline.functions.aggregates import share_where
from hearthline.functions.expressions import alias_columns
from hearthline.operators.resources import scenario_resources
from hearthline.operators.results import filter_scenarios
from hearthline.operators.sampling_error import poverty_rate_with_error
from hearthline.parameters import BASELINE

# Areas with a sampling variance at or below this are excluded from the fit, since they would dominate it.
MIN_VARIANCE = 1e-12
MAX_AREAS = 1_000_000
_BISECTION_ITERATIONS = 100


@dataclass(frozen=True)
class AreaModel:
    """A linear model of the true rate, with the ``variance`` of the area random effects."""

    intercept: float
    slope: float
    variance: float


def estimate_small_area_poverty(
    members: DataFrame, results: DataFrame, survey: DataFrame, baseline: str = BASELINE
) -> DataFrame:
    """Return each area's ``direct_rate``, its ``model_rate`` predicted from non-employment, and their weighted average.

    The noisier the direct rate, the more ``smoothed_rate`` shrinks towards the model. Spark aggregates the persons to
    three values per area, and only those are collected for the fit.
    """
    persons = scenario_resources(
        members,
        filter_scenarios(results, baseline),
        ["puma", "link_id", "wkhp", "pwgtp"],
    )
    non_employment = persons.groupBy("puma").agg(
        share_where("wkhp IS NULL", "pwgtp").alias("x")
    )
    direct_estimates = poverty_rate_with_error(persons, survey, ["puma"]).join(
        non_employment, "puma"
    )
    areas = materialize(
        direct_estimates.select(
            "puma",
            "x",
            *alias_columns(direct_rate="poverty_rate", v="std_error * std_error"),
        )
    )

    in_fit = col("v") > MIN_VARIANCE
    training_rows = collect_summary(
        areas.where(in_fit).select("direct_rate", "v", "x"), MAX_AREAS, "areas"
    )
    model = fit_area_model(
        *np.array(sorted(training_rows), dtype=float).reshape(-1, 3).T
    )
    if model is None:
        model_rate = smoothed_rate = lit(None).cast("double")
    else:
        model_rate = model.intercept + model.slope * col("x")
        direct_weight = when(
            in_fit, model.variance / (model.variance + col("v"))
        ).otherwise(0.0)
        smoothed_rate = (
            direct_weight * col("direct_rate") + (1 - direct_weight) * model_rate
        )
    return areas.select(
        "puma",
        "direct_rate",
        *alias_columns(model_rate=model_rate, smoothed_rate=smoothed_rate),
    )


def fit_area_model(
    rates: np.ndarray, variances: np.ndarray, predictor: np.ndarray
) -> AreaModel | None:
    """Fit the model by the method of moments.

    Finds the variance at which the weighted residual sum of squares (RSS) equals its degrees of freedom.
    Returns ``None`` if there are fewer than three areas or the predictor is constant.
    """
    degrees_of_freedom = len(rates) - 2
    if degrees_of_freedom < 1 or np.ptp(predictor) == 0:
        return None

    def fit_weighted_least_squares(variance: float) -> tuple[AreaModel, float]:
        weights = 1 / (variance + variances)
        mean_x = np.average(predictor, weights=weights)
        mean_rate = np.average(rates, weights=weights)
        dx, dy = predictor - mean_x, rates - mean_rate
        slope = (weights * dx) @ dy / ((weights * dx) @ dx)
        return (
            AreaModel(float(mean_rate - slope * mean_x), float(slope), variance),
            weights @ (dy - slope * dx) ** 2,
        )

    # The weighted RSS falls as the variance grows. At this upper bound even an intercept-only model is within the target.
    low = 0.0
    high = float(np.var(rates) * len(rates) / degrees_of_freedom)
    for _ in range(_BISECTION_ITERATIONS):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if fit_weighted_least_squares(middle)[1] > degrees_of_freedom
            else (low, middle)
        )
    return fit_weighted_least_squares(low)[0]
