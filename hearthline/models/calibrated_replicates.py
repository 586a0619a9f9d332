"""Replicate weights for calibrated households, so that standard errors reflect the effect of calibration.

Multiplying the survey replicates by the full-sample factors would treat those factors as fixed, and report sampling
error even for shares constrained by the controls. Each replicate is therefore calibrated too. Replicate weights may be
zero or negative, so their objective has no unique minimum. Instead, each replicate takes one Newton step from the
full-sample optimum (Rao and Tausi, 2004), which matches a full recalibration to first order.
Households at a bound keep their factor, and bounds are not reapplied to replicate factors.

A single aggregation gives the residual for every replicate and target. Only these sums (81 rows per state) are
collected to the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, expr, posexplode

from hearthline.execution import materialize
from hearthline.functions.expressions import with_columns, alias_columns
from hearthline.functions.replicates import (
    N_REPLICATES,
    Z_90,
    standard_error,
    sum_weights,
)
from hearthline.models.household_weights import (
    SAME_MARGIN,
    SHARE_COLUMNS,
    CalibrationResult,
    CalibrationLimits,
    CalibrationSolution,
    calibrate_households,
)
from hearthline.operators.linking import with_replicate_weights
from hearthline.operators.resources import scenario_resources
from hearthline.operators.sampling_error import replicate_means
from hearthline.sources.tables import create_local_df

# Linked person columns required to calibrate households and their replicates.
CALIBRATION_COLUMNS = ("link_id", "serial", "st", "perwt", "age", "race", "hispanic")


def calibrate_replicates(
    calibration: CalibrationResult, linked: DataFrame, survey: DataFrame
) -> DataFrame:
    """Return one row per household in ``linked``: ``serial``, ``st``, and the ``base_weights`` and ``weights`` arrays.

    Index 0 holds the full-sample weights. A replicate's base weight is the household's base weight scaled by the ratio
    of its members' total replicate weight to their total ``pwgtp``.
    """
    persons = with_replicate_weights(linked.select("link_id", "serial"), survey)
    survey_totals = persons.groupBy("serial").agg(
        sum_weights("weights").alias("surveyed")
    )
    base_weights = alias_columns(
        base_weights="transform(surveyed, weight -> base_weight * (weight / surveyed[0]))"
    )
    joined = calibration.households.join(survey_totals.hint("merge"), "serial")
    households = materialize(
        joined.select(
            "serial",
            "st",
            "n_members",
            *SHARE_COLUMNS,
            "factor",
            "is_free",
            *base_weights,
        )
    )

    optimum = calibration.optimum
    by_state = zip(
        optimum.states.tolist(),
        _compute_multiplier_updates(
            optimum, *_compute_replicate_totals(households)
        ).tolist(),
        strict=True,
    )
    newton_steps = create_local_df(
        linked.sparkSession, by_state, "st INT, steps ARRAY<ARRAY<DOUBLE>>"
    )
    delta_sql = " + ".join(
        f"{share} * step[{i}]" for i, share in enumerate(SHARE_COLUMNS)
    )
    weight_sql = f"base * factor + if(is_free, base_weights[0] * ({delta_sql}), 0)"
    weights = alias_columns(
        weights=f"zip_with(base_weights, steps, (base, step) -> {weight_sql})"
    )
    return households.join(broadcast(newton_steps), "st").select(
        "serial", "st", "base_weights", *weights
    )


def calibrated_poverty_rates(
    members: DataFrame,
    results: DataFrame,
    survey: DataFrame,
    controls: DataFrame,
    limits: CalibrationLimits = CalibrationLimits(),
) -> DataFrame:
    """Compute the calibrated ``poverty_rate``, ``std_error`` and ``margin_90`` per scenario and state.

    ``base_rate`` and ``base_std_error`` use the household base weights instead. Persons inherit their household's
    weight and state, and unknown status counts as not poor. A standard error is null if a replicate has no weight.
    """
    resource_cols = ("taxid", "spm_id", "kept", "pretax_cents", "spm_povthreshold")
    persons = materialize(members.select(*CALIBRATION_COLUMNS, *resource_cols))
    households = calibrate_replicates(
        calibrate_households(persons, controls, limits), persons, survey
    )
    outcomes = scenario_resources(persons, results, ["serial"]).select(
        "serial", "scenario", "poor"
    )
    weighted = households.join(outcomes.hint("merge"), "serial").selectExpr(
        "scenario",
        "st",
        "poor",
        "stack(2, false, base_weights, true, weights) AS (is_calibrated, weights)",
    )
    means = replicate_means(weighted, ["scenario", "st", "is_calibrated"], "poor")
    rates = with_columns(means, rate="estimates[0]", error=standard_error("estimates"))
    agg_exprs = alias_columns(
        base_rate="max(rate) FILTER (WHERE NOT is_calibrated)",
        base_std_error="max(error) FILTER (WHERE NOT is_calibrated)",
        poverty_rate="max(rate) FILTER (WHERE is_calibrated)",
        std_error="max(error) FILTER (WHERE is_calibrated)",
    )
    return with_columns(
        rates.groupBy("scenario", "st", "n_persons").agg(*agg_exprs),
        margin_90=Z_90 * col("std_error"),
    )


def _compute_replicate_totals(households: DataFrame) -> list[np.ndarray]:
    """Return, per state and replicate, the population and the group totals before and after the full-sample factors."""
    compositions = households.groupBy("st", "n_members", *SHARE_COLUMNS, "factor").agg(
        sum_weights("base_weights").alias("bases")
    )
    exploded = with_columns(
        compositions.select("*", posexplode("bases").alias("replicate", "base")),
        mass="n_members * base",
    )
    terms = [
        "mass",
        *(f"mass * {share}" for share in SHARE_COLUMNS),
        *(f"mass * factor * {share}" for share in SHARE_COLUMNS),
    ]
    sums = exploded.groupBy("st", "replicate").agg(
        array(*(F.sum(expr(term)) for term in terms)).alias("sums")
    )
    sorted_sums = sums.toArrow().sort_by(
        [("st", "ascending"), ("replicate", "ascending")]
    )
    totals = (
        sorted_sums["sums"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, N_REPLICATES + 1, len(terms))
    )
    return np.split(totals, [1, 1 + len(SHARE_COLUMNS)], axis=2)


def _compute_multiplier_updates(
    optimum: CalibrationSolution,
    population: np.ndarray,
    base_totals: np.ndarray,
    calibrated_totals: np.ndarray,
) -> np.ndarray:
    """Compute the multipliers' Newton step per state and replicate. Targets scale with their margin's total weight."""
    has_control = optimum.targets[:, None] > 0
    margin_totals = np.where(has_control, base_totals, 0.0) @ SAME_MARGIN
    target_scale = np.divide(
        margin_totals,
        margin_totals[:, :1],
        out=np.zeros_like(margin_totals),
        where=has_control,
    )
    residuals = (
        calibrated_totals
        - optimum.targets[:, None] * target_scale
        + optimum.multipliers[:, None] * population / optimum.penalty
    )
    # The full-sample residual is only rounding error. Subtracting it leaves the full-sample weights exactly unchanged.
    gradients = np.where(has_control, residuals - residuals[:, :1], 0.0)
    return np.linalg.solve(optimum.curvature[:, None], -gradients[..., None])[..., 0]
