"""Calibrate household weights and report the fit against each target."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame

from hearthline.execution import materialize, run_concurrently
from hearthline.functions.replicates import N_REPLICATES
from hearthline.models.calibrated_replicates import (
    CALIBRATION_COLUMNS,
    calibrate_replicates,
)
from hearthline.models.household_weights import CalibrationLimits, calibrate_households
from hearthline.sources.tables import save_table, write_csv, write_table
from hearthline.sources.versions import VersionedFolder


def run_weight_calibration(
    linked: DataFrame,
    controls: DataFrame,
    output_dir: str,
    limits: CalibrationLimits = CalibrationLimits(),
    survey: DataFrame | None = None,
) -> DataFrame:
    """Publish and return ``household_weights``. ``fit`` (CSV) has each group's survey, target and calibrated weight.

    If ``survey`` is provided, also write ``replicate_weights`` with each household's calibrated ``wgtp`` and ``wgtp1``
    to ``wgtp80``. Use them like the survey's own replicate weights to compute the standard error of any estimate.
    """
    if survey is not None:
        linked = materialize(linked.select(*CALIBRATION_COLUMNS))
    calibration = calibrate_households(linked, controls, limits)
    with VersionedFolder(linked.sparkSession, output_dir).publish(
        limits=asdict(limits)
    ) as draft:
        weights, _ = run_concurrently(
            linked.sparkSession,
            lambda: save_table(calibration.weights, draft.table("household_weights")),
            lambda: write_csv(calibration.fit.coalesce(1), draft.table("fit")),
        )
        if survey is not None:
            weight_exprs = (
                f"weights[{index}] AS wgtp{index or ''}"
                for index in range(N_REPLICATES + 1)
            )
            replicates = calibrate_replicates(calibration, linked, survey).selectExpr(
                "serial", "st", *weight_exprs
            )
            write_table(replicates, draft.table("replicate_weights"))
    return weights
