"""Calibrate one bounded weight per household so that each state approximates external age and race shares.

Raking gives the members of a household different weights, which makes person, family and tax unit estimates
inconsistent. Here all members share one adjustment factor (Lemaître and Dufour, 1987), kept near 1 and within bounds.
Targets are soft constraints: deviations are penalised, so a solution exists even when the targets are infeasible.

At the optimum a household's factor is 1 plus the mean of its members' Lagrange multipliers, one per state and group,
clipped to the bounds. The multipliers minimise a convex, piecewise quadratic function. Each Newton iteration runs one
aggregation, which computes the objective, gradient and Gram matrix of every unconverged state at all line search step
sizes. Households with the same composition are pre-aggregated, and only these small systems are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
)

from hearthline.errors import ConvergenceError
from hearthline.execution import collect_summary, materialize
from hearthline.functions.expressions import with_columns, alias_columns
from hearthline.functions.groups import AGE_GROUPS, RACE_GROUPS, age_group, race_group
from hearthline.sources.tables import create_local_df

GROUPS = [
    *(("age", label) for label in AGE_GROUPS),
    *(("race", label) for label in RACE_GROUPS),
]
SHARE_COLUMNS = [f"share_{index}" for index in range(len(GROUPS))]
SAME_MARGIN = np.array(
    [[col_margin == row_margin for col_margin, _ in GROUPS] for row_margin, _ in GROUPS]
)
MAX_STATES = 5000

_STEP_SIZES = 0.5 ** (np.arange(40) / 2)
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-13


@dataclass(frozen=True)
class CalibrationLimits:
    """Lower and upper bounds on a household's adjustment factor, and the penalty for deviating from a target."""

    lowest: float = 0.2
    highest: float = 5.0
    penalty: float = 10_000.0

    def __post_init__(self) -> None:
        if not (0 <= self.lowest <= 1 <= self.highest and self.penalty > 0):
            raise ValueError(
                "the bounds must enclose 1 and not be negative, and the penalty must be positive"
            )


@dataclass(frozen=True)
class CalibrationSolution:
    """Group targets, multipliers and the Hessian (``curvature``, in weight units) per state, in ascending state order."""

    states: np.ndarray
    targets: np.ndarray
    multipliers: np.ndarray
    curvature: np.ndarray
    penalty: float


@dataclass(frozen=True)
class CalibrationResult:
    """The ``households`` with their ``SHARE_COLUMNS`` and ``factor``, and the ``fit`` of each group with a target."""

    households: DataFrame
    fit: DataFrame
    optimum: CalibrationSolution

    @property
    def weights(self) -> DataFrame:
        """One row per household, with its ``base_weight`` and ``household_weight``."""
        calibrated = alias_columns(household_weight="base_weight * factor")
        return self.households.select(
            "serial", "st", "n_members", "base_weight", *calibrated
        )


@dataclass(frozen=True)
class _ObjectiveTerms:
    """The household term of the objective, the group weights and the Gram matrix, for a batch of states or trials."""

    objective: np.ndarray
    weights: np.ndarray
    gram: np.ndarray


def calibrate_households(
    linked: DataFrame,
    controls: DataFrame,
    limits: CalibrationLimits = CalibrationLimits(),
) -> CalibrationResult:
    """Compute each ``household_weight`` as the ``base_weight`` (mean ``perwt``) times a bounded adjustment factor.

    A household is assigned to its members' lowest state code. Within a state the factors minimise the mean squared
    adjustment per person, plus ``penalty`` times the groups' squared deviations from target as population shares.
    Controls for empty groups are dropped and the margin's remaining shares rescaled. A state without controls keeps
    its base weights.
    """
    spark = linked.sparkSession
    households = materialize(_aggregate_households(linked))
    compositions = materialize(
        households.groupBy("st", *SHARE_COLUMNS).agg(
            *alias_columns(mass="sum(n_members * base_weight)")
        )
    )
    by_state = compositions.groupBy("st").agg(
        F.sum("mass"), *(expr(f"sum(mass * {share})") for share in SHARE_COLUMNS)
    )
    state_totals = np.array(
        sorted(collect_summary(by_state, MAX_STATES, "states"))
    ).reshape(-1, len(by_state.columns))
    states = state_totals[:, 0].astype(int)
    population = state_totals[:, 1]
    base_totals = state_totals[:, 2:]
    targets = _compute_target_weights(controls, states, base_totals)

    def evaluate_objective(
        state_indices: np.ndarray, multipliers: np.ndarray
    ) -> _ObjectiveTerms:
        return _aggregate_objective_terms(
            _with_factors(compositions, states[state_indices], multipliers, limits),
            population[state_indices],
        )

    multipliers, shares, hessian = _solve_multipliers(
        evaluate_objective, targets / population[:, None], limits.penalty
    )
    solution = CalibrationSolution(
        states,
        targets,
        multipliers,
        hessian * population[:, None, None],
        limits.penalty,
    )
    calibrated = _with_factors(households, states, multipliers, limits)
    group_totals = np.stack(
        [base_totals, targets, shares * population[:, None]], axis=2
    )
    fit_rows = [
        (int(states[row]), *GROUPS[group], *group_totals[row, group])
        for row, group in np.argwhere(targets > 0)
    ]
    schema = "st INT, margin_name STRING, group_label STRING, surveyed DOUBLE, target DOUBLE, attained DOUBLE"
    return CalibrationResult(
        calibrated, create_local_df(spark, fit_rows, schema), solution
    )


def _aggregate_households(linked: DataFrame) -> DataFrame:
    """Return one row per household, with the share of its members in each of the ``GROUPS``."""
    labels = {"age": age_group(), "race": race_group()}
    shares = (
        count_if(labels[margin] == label) / count("*") for margin, label in GROUPS
    )
    aggregations = alias_columns(
        st="min(st)",
        n_members="count(*)",
        base_weight="avg(perwt)",
        **dict(zip(SHARE_COLUMNS, shares)),
    )
    return linked.groupBy("serial").agg(*aggregations)


def _compute_target_weights(
    controls: DataFrame, states: np.ndarray, base_totals: np.ndarray
) -> np.ndarray:
    """Return the target weight per state and group, or 0 for a group that is empty or has no control."""
    distinct_controls = controls.select(
        "st", "margin_name", "group_label", "target_share"
    ).distinct()
    share_by_key = {
        tuple(key): share
        for *key, share in collect_summary(
            distinct_controls, 100 * MAX_STATES, "control shares"
        )
    }
    shares = np.array(
        [
            share_by_key.get((state, *group), 0.0)
            for state in states.tolist()
            for group in GROUPS
        ]
    )
    shares = np.where(base_totals > 0, shares.reshape(base_totals.shape), 0.0)
    controlled_totals = np.where(shares > 0, base_totals, 0.0) @ SAME_MARGIN
    return np.divide(
        shares * controlled_totals,
        shares @ SAME_MARGIN,
        out=np.zeros_like(shares),
        where=shares > 0,
    )


def _with_factors(
    df: DataFrame,
    states: np.ndarray,
    multipliers: np.ndarray,
    limits: CalibrationLimits,
) -> DataFrame:
    """Join each row to every ``trial`` of its state's multipliers, adding their mean (``shift``) and the ``factor``.

    ``is_free`` is true unless the factor was clipped to a bound.
    """
    trials = zip(range(len(states)), states.tolist(), multipliers.tolist(), strict=True)
    trials_df = create_local_df(
        df.sparkSession, trials, "trial INT, st INT, multipliers ARRAY<DOUBLE>"
    )
    shift = " + ".join(
        f"{share} * multipliers[{index}]" for index, share in enumerate(SHARE_COLUMNS)
    )
    shifted = with_columns(df.join(broadcast(trials_df), "st"), shift=shift)
    factor = least(greatest(1 + col("shift"), lit(limits.lowest)), lit(limits.highest))
    return with_columns(
        with_columns(shifted, factor=factor), is_free="factor = 1 + shift"
    )


def _aggregate_objective_terms(
    compositions: DataFrame, population: np.ndarray
) -> _ObjectiveTerms:
    """Sum the objective terms per trial, divided by state ``population``. Clipped factors add nothing to the Hessian."""
    terms = ["mass * (factor * shift - (factor - 1) * (factor - 1) / 2)"]
    terms += [f"mass * factor * {share}" for share in SHARE_COLUMNS]
    terms += [
        f"free_mass * {left} * {right}"
        for left, right in combinations_with_replacement(SHARE_COLUMNS, 2)
    ]
    sums = expr(f"array({', '.join(f'sum({term})' for term in terms)})").alias("sums")
    by_trial = (
        with_columns(compositions, free_mass="if(is_free, mass, 0)")
        .groupBy("trial")
        .agg(sums)
    )
    totals = (
        np.stack(by_trial.toArrow().sort_by("trial")["sums"].to_numpy())
        / population[:, None]
    )
    gram, (rows, columns) = np.zeros(
        (len(totals), len(GROUPS), len(GROUPS))
    ), np.triu_indices(len(GROUPS))
    gram[:, rows, columns] = gram[:, columns, rows] = totals[:, 1 + len(GROUPS) :]
    return _ObjectiveTerms(totals[:, 0], totals[:, 1 : 1 + len(GROUPS)], gram)


def _solve_multipliers(
    evaluate_objective: Callable[[np.ndarray, np.ndarray], _ObjectiveTerms],
    targets: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run Newton's method and return each state's multipliers, group population shares and Hessian at the optimum."""
    ridge = np.eye(len(GROUPS)) / penalty
    hessian = np.tile(ridge, (len(targets), 1, 1))
    multipliers = np.zeros_like(targets)
    fitted_shares = np.zeros_like(targets)
    has_target = targets > 0
    (unconverged,) = np.nonzero(has_target.any(axis=1))
    trials = multipliers[unconverged, None]
    for _ in range(_MAX_ITERATIONS):
        if not len(unconverged):
            return multipliers, fitted_shares, hessian
        state_indices = np.repeat(unconverged, trials.shape[1])
        points = trials.reshape(-1, len(GROUPS))
        terms = evaluate_objective(state_indices, points)
        gradients = np.where(
            has_target[state_indices],
            terms.weights - targets[state_indices] + points / penalty,
            0.0,
        )
        tolerance = _TOLERANCE * (1 + np.abs(points).max(axis=1))
        is_converged = np.abs(gradients).max(axis=1) <= tolerance
        objectives = terms.objective + (
            points * (points / (2 * penalty) - targets[state_indices])
        ).sum(axis=1)
        objectives = np.where(is_converged, -np.inf, objectives).reshape(
            trials.shape[:2]
        )
        # Take the largest step whose objective is within rounding error of the minimum.
        is_best = objectives <= objectives.min(
            axis=1, keepdims=True
        ) + tolerance.reshape(objectives.shape)
        best = np.arange(len(unconverged)) * trials.shape[1] + is_best.argmax(axis=1)
        multipliers[unconverged], fitted_shares[unconverged] = (
            points[best],
            terms.weights[best],
        )
        target_pair_mask = (
            has_target[unconverged, :, None] & has_target[unconverged, None, :]
        )
        hessian[unconverged] = terms.gram[best] * target_pair_mask + ridge

        best = best[~is_converged[best]]
        unconverged = state_indices[best]
        directions = np.linalg.solve(hessian[unconverged], -gradients[best, :, None])[
            :, :, 0
        ]
        trials = points[best, None] + _STEP_SIZES[:, None] * directions[:, None]
    raise ConvergenceError(
        f"the weights of {len(unconverged)} states did not settle in {_MAX_ITERATIONS} steps"
    )
