from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from hearthline.functions import aggregates, groups, money, replicates, scalars, text
from hearthline.functions.expressions import with_columns
from tests.support.frames import make_df


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression for each value of column ``x``, preserving input order."""

    def evaluate_expression(expression, data_type, values):
        df = make_df(spark, enumerate(values), f"position INT, x {data_type}")
        return [
            row.y
            for row in with_columns(df, y=expression).orderBy("position").collect()
        ]

    return evaluate_expression


def test_recode_uses_first_match_and_skips_null_conditions(evaluate):
    sizes = {"small": "x < 5", "medium": "x < 10"}
    assert evaluate(scalars.recode(sizes, "other"), "INT", [1, 7, 12, None]) == [
        "small",
        "medium",
        "other",
        "other",
    ]
    assert evaluate(scalars.recode(sizes), "INT", [12]) == [None]


def test_if_else_propagates_null(evaluate):
    assert evaluate(scalars.if_else("x > 0", "yes", "no"), "INT", [1, 0, None]) == [
        "yes",
        "no",
        None,
    ]


def test_is_in_never_returns_null_and_ranges_match_only_integers(evaluate):
    values = [0.0, 4300.0, 4301.0, 0.5, -1.0, None]
    assert evaluate(scalars.is_in("x", range(4301)), "DOUBLE", values) == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert evaluate(scalars.is_in("x", {2, 3}, negate=True), "INT", [2, 4, None]) == [
        False,
        True,
        True,
    ]


def test_row_sum_counts_null_as_zero(evaluate):
    assert evaluate(scalars.row_sum("x", "-2 * x", "10"), "INT", [1, None]) == [9, 10]


def test_row_quantile_interpolates(evaluate):
    shares = [[r / 100 for r in range(80, 0, -1)], [7.0], [1.0, None]]
    assert evaluate(
        scalars.row_quantile("x", 0.025), "ARRAY<DOUBLE>", shares
    ) == pytest.approx([0.02975, 7, None])
    assert evaluate(
        scalars.row_quantile("x", 0.975), "ARRAY<DOUBLE>", shares
    ) == pytest.approx([0.78025, 7, None])
    assert evaluate(scalars.row_mean("x"), "ARRAY<DOUBLE>", shares) == pytest.approx(
        [0.405, 7, None]
    )


def test_aggregate_null_handling(spark):
    rows = [
        ("full", 1, 1),
        ("full", 3, 3),
        ("gaps", 2, 1),
        ("gaps", None, 3),
        ("none", None, 1),
    ]
    summary_df = (
        make_df(spark, rows, "name STRING, x INT, w INT")
        .groupBy("name")
        .agg(
            aggregates.sum_or_zero("x"),
            aggregates.strict_sum("x"),
            aggregates.weighted_mean("x", "w"),
            aggregates.share_where("x > 1", "w"),
            aggregates.pick_where("w = 3", "x"),
        )
    )
    expected = [
        ("full", 4, 4, 2.5, 0.75, 3),
        ("gaps", 2, None, None, 0.25, None),
        ("none", 0, None, None, 0.0, None),
    ]
    assert sorted(summary_df.collect()) == expected


def test_cent_arithmetic_is_exact(evaluate):
    assert evaluate(
        money.to_cents("x"), "DOUBLE", [0.29, -1.15, 1e12 + 0.01, None]
    ) == [29, -115, 10**14 + 1, None]
    assert evaluate(
        money.to_dollars(money.net_cents(["x"] * 4, ["x"])), "DOUBLE", [0.1, None]
    ) == [0.3, 0.0]


def test_text_functions(evaluate):
    assert evaluate(text.zero_pad("x", 2), "INT", [7, 123, None]) == ["07", "123", None]
    assert evaluate(
        text.concat_text("x", "1", separator="|"), "STRING", ["a", None]
    ) == ["a|1", "NA|1"]
    assert evaluate(text.matches("x", "H."), "STRING", ["HU", "HU\n", "aHU", None]) == [
        True,
        False,
        False,
        False,
    ]
    numbers = [" 07 ", "-3", "+3", "1.0", "", "٣", "2147483648"]
    assert evaluate(text.to_number("x", "int"), "STRING", numbers) == [
        7,
        -3,
        None,
        None,
        None,
        None,
        None,
    ]


def test_percentages_round_half_to_even(evaluate):
    assert evaluate(text.format_percent("x"), "DOUBLE", [12.5, 13.5, 0.2, None]) == [
        "12%",
        "14%",
        "0%",
        None,
    ]
    assert evaluate(text.format_percent("x", accuracy=2), "INT", [9, 11, 25, 36]) == [
        "8%",
        "12%",
        "24%",
        "36%",
    ]


def test_income_bands_use_whole_dollar_ranges(evaluate):
    incomes = [-1.0, 0.0, 4999.0, 4999.5, 5000.0, 19_999.0, 19_999.5, None]
    assert evaluate(groups.income_band("x"), "DOUBLE", incomes) == [
        6,
        1,
        1,
        6,
        2,
        4,
        5,
        6,
    ]


def test_age_and_race_groups(spark):
    persons_df = make_df(
        spark,
        [(17, 2, 0), (18, 9, 1), (65, 9, 0), (66, 1, 2)],
        "age INT, race INT, hispanic INT",
    )
    assert persons_df.orderBy("age").select(
        groups.age_group(), groups.race_group()
    ).collect() == [
        ("Child", "Black (Non-Hispanic)"),
        ("Adult", "Hispanic (Any Race)"),
        ("Adult", None),
        ("Senior", None),
    ]


def test_standard_error_is_twice_rms_replicate_deviation(evaluate):
    estimates = [[10.0] + [9.0, 11.0] * 40, [10.0] + [None] + [10.0] * 79]
    assert evaluate(
        replicates.standard_error("x"), "ARRAY<DOUBLE>", estimates
    ) == pytest.approx([2.0, None])


def test_with_columns_accepts_columns_or_sql_and_uses_original_values(spark):
    assert with_columns(
        make_df(spark, [(1, 2)], "a INT, b INT"), a="b", b=col("a")
    ).first() == (2, 1)
