"""Impute missing medical expenses from the most similar SPM unit that reports them (nearest-neighbour hot deck)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, desc

from hearthline.execution import materialize
from hearthline.functions.expressions import with_columns, alias_columns
from hearthline.functions.money import to_cents
from hearthline.operators.ordering import range_partition
from hearthline.sources.schemas import SURVEY_KEY

MAX_SIZE_CLASS = 5
_IMPUTATION_CELL_KEY = ("st", "size_class")


def impute_medical_expenses(poverty: DataFrame) -> DataFrame:
    """Return one row per SPM unit with missing medical expenses, with its donor's id and the imputed amount.

    The donor is the unit of the same state and size class that is nearest in cash income, with no maximum distance.
    Ties are broken by lower income, then lower id. Both columns are null if there is no donor or the recipient's
    income is null.
    """
    spm_units = materialize(_aggregate_spm_units(poverty))
    recipients = spm_units.where("expenses IS NULL").drop("expenses")
    donors = (
        spm_units.dropna()
        .groupBy(*_IMPUTATION_CELL_KEY, "income")
        .agg(
            *alias_columns(
                donor="struct(income, min(spm_id) AS spm_id, min_by(expenses, spm_id) AS expenses)"
            )
        )
    )
    nearest_donor = "if(upper IS NULL OR income - lower.income <= upper.income - income, lower, upper)"
    matched = with_columns(
        _with_nearest_donors(recipients, donors),
        donor=f"CASE WHEN income IS NOT NULL THEN {nearest_donor} END",
    )
    return matched.select(
        "spm_id",
        *_IMPUTATION_CELL_KEY,
        *alias_columns(donor_spm_id="donor.spm_id", imputed_medxpns="donor.expenses"),
    )


def _aggregate_spm_units(poverty: DataFrame) -> DataFrame:
    persons = poverty.select(
        *SURVEY_KEY, "spm_id", "st", "spm_totval", "spm_medxpns"
    ).distinct()
    return persons.groupBy("spm_id").agg(
        *alias_columns(
            st="max(st)",
            size_class=f"CAST(least(count(*), {MAX_SIZE_CLASS}) AS INT)",
            income=F.max(to_cents("spm_totval")),
            expenses="max(spm_medxpns)",
        )
    )


def _with_nearest_donors(recipients: DataFrame, donors: DataFrame) -> DataFrame:
    """Add each recipient's nearest donor at or below its income (``lower``) and nearest above it (``upper``).

    Recipients and donors are sorted together into even range partitions, which spreads a large cell across tasks and
    avoids a pairwise join. If a partition has no donor on one side, the nearest boundary donor from another partition
    of the same cell is used.
    """
    partitioned = range_partition(
        recipients.unionByName(donors, allowMissingColumns=True),
        [*_IMPUTATION_CELL_KEY, "income", "spm_id"],
    )
    partition_key = [*_IMPUTATION_CELL_KEY, "slice"]
    boundary_donors = partitioned.groupBy(*partition_key).agg(
        *alias_columns(lowest="min(donor)", highest="max(donor)")
    )
    fallback_donors = boundary_donors.select(
        *partition_key,
        F.max("highest")
        .over(_preceding_rows_window(_IMPUTATION_CELL_KEY, asc("slice")))
        .alias("from_below"),
        F.min("lowest")
        .over(_preceding_rows_window(_IMPUTATION_CELL_KEY, desc("slice")))
        .alias("from_above"),
    )
    neighbours = with_columns(
        partitioned.join(fallback_donors, partition_key),
        lower=coalesce(
            F.max("donor").over(_preceding_rows_window(partition_key, asc("position"))),
            "from_below",
        ),
        upper=coalesce(
            F.min("donor").over(
                _preceding_rows_window(partition_key, desc("position"))
            ),
            "from_above",
        ),
    )
    return neighbours.where("donor IS NULL")


def _preceding_rows_window(partition_by: Sequence[str], order_by: Column) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
