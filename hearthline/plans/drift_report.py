"""Detect per-variable drift between two builds' tax units, to catch coding changes before the calculator runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, lit

from hearthline.execution import materialize
from hearthline.functions.aggregates import share_where, sum_or_zero, sum_where
from hearthline.functions.expressions import with_columns, alias_columns
from hearthline.operators.quantiles import weight_distribution
from hearthline.plans.unit_build import SavedBuild
from hearthline.sources.schemas import TAX_UNIT_SCHEMA
from hearthline.sources.tables import write_csv
from hearthline.sources.versions import VersionedFolder

DRIFT_THRESHOLD = 0.05
VARIABLES = [name for name in TAX_UNIT_SCHEMA.names if name not in ("taxid", "flpdyr")]
_SIDES = ("old", "new")


def run_drift_report(
    old_build: SavedBuild,
    new_build: SavedBuild,
    output_dir: str,
    limit: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Run :func:`compute_unit_drift` on the two builds, publish the report as ``drift`` and return it."""
    report = materialize(
        compute_unit_drift(old_build.units(), new_build.units(), limit)
    )
    with VersionedFolder(old_build.spark, output_dir).publish(
        old=old_build.version.path, new=new_build.version.path
    ) as draft:
        write_csv(report, draft.table("drift"))
    return report


def compute_unit_drift(
    old_units: DataFrame, new_units: DataFrame, limit: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Compare zero-filled units per variable, returning each side's count and head-weighted mean and nonzero share.

    ``distance`` is the Kolmogorov-Smirnov statistic: the maximum difference between the two weighted CDFs, evaluated
    at every value. ``drifted`` is true if it exceeds ``limit``. Both are null if either side has no units.
    """
    units = with_columns(old_units, side="'old'").unionByName(
        with_columns(new_units, side="'new'")
    )
    values = units.select(
        "side",
        *alias_columns(
            weight="wt_p", **{name: f"double({name})" for name in VARIABLES}
        ),
    )
    value_counts = materialize(
        values.unpivot(["side", "weight"], VARIABLES, "variable", "value")
        .groupBy("variable", "value")
        .agg(
            *alias_columns(
                **{f"n_{side}": f"count_if(side = '{side}')" for side in _SIDES}
            ),
            *alias_columns(
                **{side: sum_where(f"side = '{side}'", "weight") for side in _SIDES}
            ),
        )
    )
    all_variables = old_units.sparkSession.range(0, 1, numPartitions=1).select(
        explode(lit(VARIABLES)).alias("variable")
    )
    summaries = materialize(
        value_counts.unionByName(all_variables, allowMissingColumns=True)
        .groupBy("variable")
        .agg(
            *alias_columns(
                **{f"n_{side}": sum_or_zero(f"n_{side}") for side in _SIDES}
            ),
            *alias_columns(
                **{
                    f"{side}_mean": f"try_divide(sum({side} * value), sum({side}))"
                    for side in _SIDES
                }
            ),
            *alias_columns(
                **{
                    f"{side}_nonzero": share_where("value != 0", side)
                    for side in _SIDES
                }
            ),
            *alias_columns(**{f"{side}_total": f"sum({side})" for side in _SIDES}),
        )
    )
    comparable_counts = value_counts.join(
        broadcast(summaries.where("old_total > 0 AND new_total > 0")), "variable"
    )
    cdf_diffs = weight_distribution(
        comparable_counts, ["variable"], "value", "old / old_total - new / new_total"
    )
    ks_distances = cdf_diffs.groupBy("variable").agg(
        *alias_columns(distance="round(max(abs(below + weight)), 9)")
    )
    report = summaries.drop("old_total", "new_total").join(
        ks_distances, "variable", "left"
    )
    return with_columns(report, drifted=col("distance") > limit)
