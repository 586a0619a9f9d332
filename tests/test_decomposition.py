"""Check Shapley values against the mean over all permutations and a hand-calculated example."""

from __future__ import annotations

from collections import Counter
from itertools import permutations
from random import Random

from pyspark.sql.functions import col

from hearthline.operators.decomposition import (
    poverty_change_by_component,
    compute_shapley_contributions,
)
from hearthline.operators.filing_units import build_unit_members
from hearthline.sources.schemas import BENEFITS, COSTS, SCENARIO_RESULT_SCHEMA
from tests.support.frames import assert_same_rows, make_df
from tests.support.households import make_person, make_person_files, result


def test_contributions_match_permutation_mean_and_sum_to_total_change(spark):
    rng, names = Random(8), "abcde"
    rows = [
        {
            "area": i % 2,
            "wt": rng.randint(1, 9),
            "gap": rng.choice((None, *range(-6, 7))),
        }
        | {name: rng.choice((0, 0, -3, -1, 1, 2, 5)) for name in names}
        for i in range(200)
    ]

    def poverty_rate(area: int, applied: tuple[str, ...] | str) -> float:
        area_rows = [row for row in rows if row["area"] == area]
        poor_rows = (
            row
            for row in area_rows
            if row["gap"] is not None
            and row["gap"] + sum(row[name] for name in applied) < 0
        )
        return sum(row["wt"] for row in poor_rows) / sum(row["wt"] for row in area_rows)

    expected = []
    for area in (0, 1):
        effects = Counter()
        for order in permutations(names):
            effects.update(
                {
                    name: poverty_rate(area, order[: i + 1])
                    - poverty_rate(area, order[:i])
                    for i, name in enumerate(order)
                }
            )
        assert (
            abs(
                effects.total() / 120
                - poverty_rate(area, names)
                + poverty_rate(area, ())
            )
            < 1e-12
        )
        expected += [
            (
                area,
                name,
                poverty_rate(area, ()),
                poverty_rate(area, names),
                effects[name] / 120,
            )
            for name in names
        ]
    df = make_df(spark, rows, ", ".join(f"{name} INT" for name in rows[0]))
    components = {name: col(name) for name in names}
    assert_same_rows(
        compute_shapley_contributions(df, ["area"], col("gap"), components, "wt"),
        expected,
    )


def test_individually_sufficient_benefits_contribute_equally(spark):
    # The poverty threshold is 20,000. Person 2 is exactly at it after either tax or medical costs, and below after both.
    persons = [
        make_person(
            1, weight=40, spm_totval=19_000.0, spm_snapsub=1500.0, spm_wicval=1000.0
        ),
        make_person(2, weight=20, spm_totval=20_000.1, spm_medxpns=0.1),
        make_person(3, weight=10, spm_totval=None, spm_snapsub=900.0),
        make_person(4, weight=30, spm_totval=0.0, spm_povthreshold=None),
    ]
    results_df = make_df(spark, [result(200_100, 0.1)], SCENARIO_RESULT_SCHEMA)
    contributions = dict.fromkeys((*BENEFITS, *COSTS), 0.0)
    contributions |= {
        "spm_snapsub": -0.2,
        "spm_wicval": -0.2,
        "tax": 0.1,
        "spm_medxpns": 0.1,
    }
    actual_df = poverty_change_by_component(
        build_unit_members(make_person_files(spark, persons)), results_df
    )
    assert_same_rows(
        actual_df,
        [
            ("baseline", 42, name, 0.5, 0.3, value)
            for name, value in contributions.items()
        ],
    )
