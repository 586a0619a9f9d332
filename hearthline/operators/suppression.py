"""Cell suppression for frequency tables with margins, so that small counts cannot be recovered from published cells.

Every cell is a sum of interior cells and can be represented as a 0/1 vector. A count is recoverable if and only if its
vector is a linear combination of the published cells' vectors, which covers differencing across any number of margins.
Cells are published greedily from largest to smallest, skipping any that would disclose a small (primary) cell. This
avoids redundant suppression and gives the grand total and the margins priority for publication.

Counts are aggregated in Spark. Choosing the cells to suppress requires the whole table, so it runs on the driver in
exact arithmetic. Table size depends on the number of categories, not on the number of persons.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping
from fractions import Fraction
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from hearthline.errors import InputError
from hearthline.execution import collect_summary
from hearthline.functions.expressions import Expression, column, alias_columns
from hearthline.functions.text import NULL_TEXT

TOTAL_LABEL = "all"
MAX_CELLS = 50_000

Cell = tuple[str, ...]


def cross_tabulate(
    df: DataFrame, dimensions: Mapping[str, Expression], weight: str
) -> dict[Cell, tuple[int, float]]:
    """Return the count and total weight of each non-empty cell, with totals over all combinations of ``dimensions``.

    Category labels are strings, with ``NA`` for null and ``all`` for a total.
    """
    labels = {
        name: coalesce(column(expr).cast("string"), lit(NULL_TEXT))
        for name, expr in dimensions.items()
    }
    interior_cells = df.groupBy(*alias_columns(**labels)).agg(
        *alias_columns(n_rows="count(*)", weight=F.sum(weight).cast("double"))
    )
    cube = interior_cells.cube(*dimensions).agg(F.sum("n_rows"), F.sum("weight"))
    cells = list(map(tuple, collect_summary(cube, MAX_CELLS, "cells in a table")))
    if any(TOTAL_LABEL in cell for cell in cells):
        raise InputError(f"a category is called {TOTAL_LABEL!r}, like the totals")
    return {
        tuple(TOTAL_LABEL if label is None else label for label in cell): (
            n_rows,
            total_weight,
        )
        for *cell, n_rows, total_weight in cells
    }


def complementary_cells(
    counts: Mapping[Cell, int], primary_cells: Collection[Cell]
) -> dict[Cell, Cell]:
    """Map each complementary suppression to a primary cell it protects. Absent cells are treated as known."""
    eliminator, suppressed, primary_cells = (
        _SparseEliminator(counts),
        {},
        set(primary_cells),
    )
    for cell in sorted(
        counts.keys() - primary_cells,
        key=lambda cell: (-counts[cell], -cell.count(TOTAL_LABEL), cell),
    ):
        if disclosed := [
            other for other in eliminator.determined_by(cell) if other in primary_cells
        ]:
            suppressed[cell] = min(disclosed)
        else:
            eliminator.show(cell)
    return suppressed


def find_recoverable_cells(
    cells: Collection[Cell], suppressed: Collection[Cell]
) -> list[Cell]:
    """Return the ``suppressed`` cells whose counts can be derived from the remaining ``cells``."""
    eliminator = _SparseEliminator(cells)
    for cell in sorted(
        set(cells).difference(suppressed),
        key=lambda cell: (cell.count(TOTAL_LABEL), cell),
    ):
        eliminator.show(cell)
    return sorted(filter(eliminator.is_known, suppressed))


class _SparseEliminator:
    """Track each cell's residual vector as cells are published, using sparse Gaussian elimination over the rationals."""

    def __init__(self, cells: Collection[Cell]) -> None:
        self._terms: dict[Cell, dict[int, Fraction | int]] = {
            cell: {} for cell in cells
        }
        self._holders: dict[int, set[Cell]] = defaultdict(set)
        for index, interior_cell in enumerate(
            sorted(cell for cell in cells if TOTAL_LABEL not in cell)
        ):
            for cell in product(*((label, TOTAL_LABEL) for label in interior_cell)):
                self._terms[cell][index] = 1
                self._holders[index].add(cell)

    def is_known(self, cell: Cell) -> bool:
        return not self._terms[cell]

    def determined_by(self, cell: Cell) -> list[Cell]:
        """Return the unknown cells disclosed by publishing ``cell``: those whose residual is a multiple of its own."""
        if self.is_known(cell):
            return []
        pivot_row = self._terms[cell]
        pivot = self._pivot(cell)

        def is_multiple(terms: Mapping[int, Fraction | int]) -> bool:
            return terms.keys() == pivot_row.keys() and all(
                terms[i] * pivot_row[pivot] == pivot_row[i] * terms[pivot]
                for i in pivot_row
            )

        return [
            other for other in self._holders[pivot] if is_multiple(self._terms[other])
        ]

    def show(self, cell: Cell) -> None:
        if self.is_known(cell):
            return
        pivot_row = dict(self._terms[cell])
        pivot = self._pivot(cell)
        for other in list(self._holders[pivot]):
            terms = self._terms[other]
            factor = Fraction(terms[pivot], pivot_row[pivot])
            factor = factor.numerator if factor.denominator == 1 else factor
            for index, coefficient in pivot_row.items():
                terms[index] = terms.get(index, 0) - factor * coefficient
                self._holders[index].add(other)
                if not terms[index]:
                    del terms[index]
                    self._holders[index].remove(other)

    def _pivot(self, cell: Cell) -> int:
        return min(self._terms[cell], key=lambda index: len(self._holders[index]))
