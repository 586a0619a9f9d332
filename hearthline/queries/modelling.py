"""Queries for calibration, resampling, imputation, record matching and model fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthline.execution import new_scratch_path
from hearthline.models import (
    calibrated_replicates,
    imputation,
    record_matching,
    recovery_effect,
    resampling,
    segments,
    tax_prediction,
)
from hearthline.models.calibration import rake_weights
from hearthline.models.poverty_risk import predict_poverty_risk
from hearthline.models.small_area import estimate_small_area_poverty
from hearthline.models.wage_equation import fit_wage_regression
from hearthline.plans.stray_recovery import run_unmatched_household_recovery
from hearthline.plans.weight_calibration import run_weight_calibration
from hearthline.queries.tables import Tables

_RECOVERY_INPUT_TABLES = ("acs_person", "spm_person", "spm_stray")


def rake_person_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rake the weights of linked persons to each state's external age and race control shares."""
    tables = Tables(spark, tables_dir)
    return rake_weights(tables.linked, tables.read("control_share"))


def calibrate_household_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calibrate one bounded weight per household to approximate its state's external age and race control shares."""
    tables = Tables(spark, tables_dir)
    return run_weight_calibration(
        tables.linked,
        tables.read("control_share"),
        new_scratch_path(spark, "calibration"),
    )


def calibrated_poverty_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute poverty rates by scenario and state, before and after calibration.

    Standard errors use replicate weights calibrated in the same way.
    """
    tables = Tables(spark, tables_dir)
    survey = tables.files.survey
    controls = tables.read("control_share")
    return calibrated_replicates.calibrated_poverty_rates(
        tables.members, tables.results, survey, controls
    )


def sample_households(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a reproducible, reweighted 10% sample of whole households, stratified by state."""
    return resampling.sample_households(Tables(spark, tables_dir).linked)


def bootstrap_poverty_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each state's published poverty rate with a household-level bootstrap standard error."""
    return resampling.bootstrap_poverty_error(
        Tables(spark, tables_dir).read("spm_person")
    )


def poverty_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict poverty risk from survey responses alone for labelled persons in the holdout year."""
    return predict_poverty_risk(Tables(spark, tables_dir).files).where(
        "label IS NOT NULL"
    )


def predict_missing_tax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return tax per unit and scenario, predicting it where the calculator result is missing."""
    tables = Tables(spark, tables_dir)
    return tax_prediction.predict_missing_tax(tables.units, tables.results)


def wage_regression_with_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a survey-weighted wage regression and return its coefficients with replicate standard errors."""
    return fit_wage_regression(Tables(spark, tables_dir).read("acs_person"))


def tax_unit_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster the valid tax units into eight filer segments."""
    return segments.tax_unit_segments(Tables(spark, tables_dir).units)


def impute_medical_expenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impute each family's missing medical expenses from the most similar family that reports them."""
    return imputation.impute_medical_expenses(
        Tables(spark, tables_dir).read("spm_person")
    )


def small_area_poverty_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate small-area poverty rates, shrinking each towards the rate predicted by the area's non-employment."""
    tables = Tables(spark, tables_dir)
    return estimate_small_area_poverty(
        tables.members, tables.results, tables.files.survey
    )


def match_unlinked_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match persons across all three files where corrupt or ambiguous join keys prevented linking."""
    return record_matching.match_unlinked_records(Tables(spark, tables_dir).files)


def recover_unmatched_households(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match households with mistyped IDs one-to-one to survey households that have no poverty records."""
    paths = map(Tables(spark, tables_dir).path, _RECOVERY_INPUT_TABLES)
    return run_unmatched_household_recovery(
        spark, *paths, new_scratch_path(spark, "strays")
    )


def recover_households_by_fitted_weights(
    spark: SparkSession, tables_dir: str
) -> DataFrame:
    """Recover unmatched households using match probabilities fitted on the candidate pairs.

    This cross-checks the score threshold used by :func:`recover_unmatched_households`.
    """
    paths = map(Tables(spark, tables_dir).path, _RECOVERY_INPUT_TABLES)
    return run_unmatched_household_recovery(
        spark, *paths, new_scratch_path(spark, "strays"), fit_weights=True
    )


def poverty_with_recovered_households(
    spark: SparkSession, tables_dir: str
) -> DataFrame:
    """Compute the change in poverty rate per state and scenario when recovered households are also linked."""
    tables = Tables(spark, tables_dir)
    return recovery_effect.poverty_rates_with_recovered_persons(
        tables.files, tables.read("spm_stray"), tables.results
    )
