"""Predict poverty risk from survey responses alone, for persons or years that have no poverty file."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, expr, lit

from hearthline.execution import materialize
from hearthline.functions.expressions import with_columns, alias_columns
from hearthline.operators.linking import (
    join_on_link_id,
    link_respondents,
    get_linkable_by_serialno,
)
from hearthline.sources.person_files import PersonFiles
from hearthline.sources.schemas import PERSON_KEY

HELD_OUT_YEAR = "2018"

# Summed over a person's family and over their household, since resources may be pooled in either.
_POOLED_FEATURES = {
    "income": "coalesce(pincp, 0)",
    "adults": "if(agep >= 18, 1, 0)",
    "children": "if(agep < 18, 1, 0)",
    "seniors": "if(agep > 65, 1, 0)",
    "workers": "if(wkhp IS NULL, 0, 1)",
    "unreported": "if(agep >= 15 AND pincp IS NULL, 1, 0)",
}
# Knots of the income spline, in annual dollars per equivalent adult.
_INCOME_KNOTS = (4_000, 10_000, 14_000, 18_000, 24_000, 36_000)
_INCOME_CEILING = 80_000


def predict_poverty_risk(
    files: PersonFiles, held_out_year: str = HELD_OUT_YEAR
) -> DataFrame:
    """Return ``label`` and ``risk`` for each person of ``held_out_year`` in both the survey and relationship files.

    A logistic regression is trained on the other years. ``label`` is the published poverty status, or null if it is
    missing from the poverty file. No features are read from that file.
    """
    examples = with_columns(
        materialize(_build_labelled_examples(files)),
        features=array_to_vector(col("features")),
    )
    is_held_out = col("survey_year") == held_out_year
    training = examples.where(~is_held_out).dropna(subset="label")
    scoring = examples.where(is_held_out)

    base_rate = training.agg(avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        scored = with_columns(
            scoring, risk=lit(0.5 if base_rate is None else base_rate)
        )
    else:
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=1e-4, maxIter=8, tol=1e-2
        )
        scored = estimator.setPredictionCol("risk").fit(training).transform(scoring)
    return scored.select(*PERSON_KEY, "label", "risk")


def _build_labelled_examples(files: PersonFiles) -> DataFrame:
    labels = get_linkable_by_serialno(
        files.poverty, label="CAST(spm_resources < spm_povthreshold AS INT)"
    )
    persons = join_on_link_id(link_respondents(files), labels, "left").repartition(
        "serial"
    )
    windows = {
        "family": Window.partitionBy("serial", "famunit"),
        "household": Window.partitionBy("serial"),
    }
    totals = {
        f"{level}_{name}": expr(f"sum({expression})").over(window)
        for level, window in windows.items()
        for name, expression in _POOLED_FEATURES.items()
    }
    features = ["agep < 18", "sploc != 0", "famunit > 1", "dis = 1"]
    for level in windows:
        equivalent_income = (
            f"{level}_income / pow({level}_adults + {level}_children / 2, 0.7)"
        )
        features += [
            f"ln(least(greatest({equivalent_income}, {knot}), {_INCOME_CEILING}))"
            for knot in _INCOME_KNOTS
        ]
        features += [
            f"ln(1 + {level}_{name})" for name in _POOLED_FEATURES if name != "income"
        ]
    feature_array = alias_columns(
        features=f"array({', '.join(f'CAST({feature} AS DOUBLE)' for feature in features)})"
    )
    return with_columns(persons, **totals).select(
        *PERSON_KEY, "survey_year", "label", *feature_array
    )
