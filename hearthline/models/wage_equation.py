"""Survey-weighted wage regression, with standard errors estimated by refitting under each replicate weight."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nanvl, posexplode

from hearthline.execution import collect_summary
from hearthline.functions.expressions import alias_columns
from hearthline.functions.replicates import N_REPLICATES, VARIANCE_FACTOR
from hearthline.operators.sampling_error import weighted_respondents

TERMS = {
    "intercept": "1",
    "age": "agep",
    "age_squared": "pow(agep, 2) / 100",
    "log_hours": "ln(wkhp)",
    "schooling": "schl",
    "disability": "if(dis = 1, 1, 0)",
}
_VARIABLES = {**TERMS, "log_wage": "ln(wagp)"}
_N_FITS = N_REPLICATES + 1
# Scaled normal equations with a higher condition number are treated as numerically singular.
_MAX_CONDITION_NUMBER = 1e12


def fit_wage_regression(survey: DataFrame) -> DataFrame:
    """Fit log wages by weighted least squares and return each term's ``coefficient`` and ``std_error``.

    A single pass sums the weighted cross products for all 81 weights, including negative weights, which regression
    libraries reject. Only those 81 small systems are collected. A value is null if it depends on a singular fit.
    """
    cross_products = collect_summary(_compute_cross_products(survey), _N_FITS, "fits")
    coefficients = np.full((_N_FITS, len(TERMS)), np.nan)
    for row in cross_products:
        coefficients[row.replicate] = _solve_normal_equations(row.products)
    std_errors = np.sqrt(
        VARIANCE_FACTOR * ((coefficients - coefficients[0]) ** 2).sum(axis=0)
    )

    def get_term_value(values: np.ndarray) -> Column:
        return nanvl(lit(values.tolist())[col("term_no")], lit(None))

    terms = survey.sparkSession.tvf.posexplode(lit(list(TERMS))).toDF("term_no", "term")
    n_persons = lit(cross_products[0].n_persons if cross_products else 0).cast("bigint")
    result_columns = alias_columns(
        n_persons=n_persons,
        coefficient=get_term_value(coefficients[0]),
        std_error=get_term_value(std_errors),
    )
    return terms.select("term", *result_columns)


def _compute_cross_products(survey: DataFrame) -> DataFrame:
    """Return the upper triangle of the weighted cross-product matrix of the terms and outcome, for each weight."""
    employed = survey.where("wagp > 0 AND wkhp > 0 AND schl IS NOT NULL")
    variables = alias_columns(
        **{
            name: f"CAST({definition} AS DOUBLE)"
            for name, definition in _VARIABLES.items()
        }
    )
    products = ", ".join(
        f"sum(weight * {a} * {b})"
        for a, b in combinations_with_replacement(_VARIABLES, 2)
    )
    return (
        weighted_respondents(employed, "agep", "wkhp", "schl", "dis", "wagp")
        .select("weights", *variables)
        .select(*_VARIABLES, posexplode("weights").alias("replicate", "weight"))
        .groupBy("replicate")
        .agg(*alias_columns(n_persons="count(*)", products=f"array({products})"))
    )


def _solve_normal_equations(products: list[float]) -> np.ndarray:
    """Solve the normal equations for the coefficients, returning NaNs if there is no unique solution."""
    size = len(_VARIABLES)
    upper = np.zeros((size, size))
    upper[np.triu_indices(size)] = products
    symmetric = upper + np.triu(upper, 1).T
    gram = symmetric[:-1, :-1]
    target = symmetric[:-1, -1]
    scale = np.sqrt(np.abs(gram).max(axis=1))
    if scale.all():
        scaled = gram / np.outer(scale, scale)
        if np.linalg.matrix_rank(scaled, rtol=1 / _MAX_CONDITION_NUMBER) == len(TERMS):
            return np.linalg.solve(scaled, target / scale) / scale
    return np.full(len(TERMS), np.nan)
