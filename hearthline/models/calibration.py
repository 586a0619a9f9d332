"""Rake person weights to external population shares (Deming and Stephan, 1940)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    struct,
    transform,
    try_divide,
)

from hearthline.execution import materialize
from hearthline.functions.expressions import with_columns, let, alias_columns
from hearthline.functions.groups import age_group, race_group
from hearthline.skew import broadcast_if_small
from hearthline.sources.schemas import PERSON_KEY

MARGINS = ("age", "race")
DEFAULT_ITERATIONS = 20


def rake_weights(
    linked: DataFrame, controls: DataFrame, iterations: int = DEFAULT_ITERATIONS
) -> DataFrame:
    """Return one row per person with ``raked_weight``: ``perwt`` raked to age and then race shares ``iterations`` times.

    Groups without a control are excluded from that margin's adjustment, and each state's total weight is preserved.
    All persons in a (state, age group, race group) cell get the same factor, so the iteration runs on one row per
    state holding at most 18 cells. Person rows are aggregated only once and scaled only once.
    """
    cell = struct(*alias_columns(age=age_group(), race=race_group()))
    persons = materialize(linked.select(*PERSON_KEY, "st", "perwt", cell.alias("cell")))
    cells = persons.groupBy("st", "cell").agg(
        *alias_columns(surveyed="sum(perwt)", weight="sum(perwt)")
    )
    for margin in MARGINS:
        cells = _with_target_share(cells, controls, margin)

    states = cells.groupBy("st").agg(
        collect_list(struct(*cells.drop("st").columns)).alias("cells")
    )
    raked = aggregate(
        array_repeat(lit(0), iterations),
        "cells",
        lambda acc, _: reduce(_scale_to_margin, MARGINS, acc),
    )
    factors = states.select("st", inline(raked)).select(
        "st", "cell", *alias_columns(factor="weight / surveyed")
    )
    joined = persons.join(broadcast_if_small(factors), ["st", "cell"])
    return joined.select(
        *PERSON_KEY, "st", "perwt", *alias_columns(raked_weight="perwt * factor")
    )


def _with_target_share(cells: DataFrame, controls: DataFrame, margin: str) -> DataFrame:
    """Add the target share of each cell's group, normalized to sum to 1 over the state's non-empty groups."""
    shares = controls.where(col("margin_name") == margin).select(
        "st", "group_label", "target_share"
    )
    joined = with_columns(cells, group_label=f"cell.{margin}").join(
        shares, ["st", "group_label"], "left"
    )
    # Divide each group's share among its cells to avoid double counting when summing over cells.
    allocated = with_columns(
        joined,
        part=col("target_share")
        / count("*").over(Window.partitionBy("st", "group_label")),
    )
    target = col("target_share") / F.sum("part").over(Window.partitionBy("st"))
    return allocated.select(*cells.columns, target.alias(f"{margin}_target"))


def _scale_to_margin(cells: Column, margin: str) -> Column:
    """Scale a state's array of cells so that each group with a control matches its target share."""
    target_field = f"{margin}_target"

    def sum_cell_weights(cell_subset: Column) -> Column:
        return aggregate(cell_subset, lit(0.0), lambda acc, cell: acc + cell.weight)

    def scale_cells(state_cells: Column) -> Column:
        controlled_weight = sum_cell_weights(
            F.filter(state_cells, lambda other: other[target_field].isNotNull())
        )

        def scale_cell(cell: Column) -> Column:
            group_weight = sum_cell_weights(
                F.filter(
                    state_cells, lambda other: other.cell[margin] == cell.cell[margin]
                )
            )
            factor = coalesce(
                try_divide(cell[target_field] * controlled_weight, group_weight),
                lit(1.0),
            )
            return cell.withField("weight", cell.weight * factor)

        return transform(state_cells, scale_cell)

    return let(cells, scale_cells)
