"""Publish a frequency table with small-cell suppression for disclosure control."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from hearthline.errors import DisclosureError
from hearthline.functions.expressions import Expression, with_columns
from hearthline.operators.suppression import (
    complementary_cells,
    cross_tabulate,
    find_recoverable_cells,
)
from hearthline.sources.tables import create_local_df, write_csv
from hearthline.sources.versions import VersionedFolder

MIN_PERSONS = 5
ROLE_BY_MARITAL_STATUS = {"state": "st", "role": "payer_id", "marital": "mar"}


def run_protected_table(
    persons: DataFrame,
    output_dir: str,
    min_persons: int = MIN_PERSONS,
    dimensions: Mapping[str, Expression] = ROLE_BY_MARITAL_STATUS,
) -> DataFrame:
    """Publish the person count and weighted population of each cell and total, with cell suppression applied.

    Cells below ``min_persons`` get primary suppression, and enough complementary cells are suppressed to protect them.
    ``release`` can be shared: it does not distinguish primary from complementary suppression. ``confidential`` lists
    the suppressed cells with their true values and reasons. Returns the release plus the ``small`` column.

    Nothing is written if a suppressed count is recoverable. Suppression prevents exact recovery, but a count may still
    be narrowed to a range. The release is deterministic for a given input.
    """
    cell_metrics = cross_tabulate(persons, dimensions, "perwt")
    counts = {cell: n_persons for cell, (n_persons, _) in cell_metrics.items()}
    primary = {
        cell: f"fewer than {min_persons} persons"
        for cell, count in counts.items()
        if count < min_persons
    }
    complementary = complementary_cells(counts, primary)
    reasons = primary | {
        cell: f"would reveal {' / '.join(protected_cell)}"
        for cell, protected_cell in complementary.items()
    }
    if recoverable := find_recoverable_cells(counts, reasons):
        raise DisclosureError(
            f"{len(recoverable)} hidden counts can be recovered, such as {' / '.join(recoverable[0])}"
        )

    rows = (
        (
            *cell,
            cell in primary,
            cell in reasons,
            *cell_metrics[cell],
            reasons.get(cell),
        )
        for cell in sorted(cell_metrics)
    )
    dimension_ddl = "".join(f"`{name}` STRING, " for name in dimensions)
    schema = f"{dimension_ddl}small BOOLEAN, hidden BOOLEAN, n_persons BIGINT, population DOUBLE, reason STRING"
    cells = create_local_df(persons.sparkSession, rows, schema).coalesce(1)
    masked = with_columns(
        cells,
        **{name: f"if(hidden, NULL, {name})" for name in ("n_persons", "population")},
    ).drop("reason")
    with VersionedFolder(persons.sparkSession, output_dir).publish(
        min_persons=min_persons
    ) as draft:
        write_csv(masked.drop("small"), draft.table("release"))
        write_csv(cells.where("hidden").drop("hidden"), draft.table("confidential"))
    return masked
