"""Tests for resources and report metrics, using cases small enough to verify by hand."""

from __future__ import annotations

from pyspark.sql.functions import count, lit, spark_partition_id

from hearthline.operators import area_report, resources, uncorrected
from hearthline.operators.filing_units import build_unit_members
from hearthline.operators.poverty import local_tax_sweep, poverty_transitions
from hearthline.parameters import Comparison
from hearthline.sources.schemas import BAND_BENCHMARK_SCHEMA, SCENARIO_RESULT_SCHEMA
from tests.support.frames import make_df, settings, to_sorted_tuples
from tests.support.households import make_person, make_person_files, result


def make_scenario_inputs(spark, persons, results):
    return build_unit_members(make_person_files(spark, persons)), make_df(
        spark, results, SCENARIO_RESULT_SCHEMA
    )


def test_tax_unit_is_counted_once_per_spm_unit(spark):
    flatmates = [make_person(1), make_person(1, 2, famunit=2)]
    with_lone_child = [make_person(2), make_person(2, 2, age=10, famunit=2)]
    multi_spm_family = [
        make_person(3),
        make_person(3, 2, age=10),
        make_person(3, 3, age=10, spm_id=30),
    ]
    results = [
        result(taxid, 1000.0)
        for taxid in (100100, 110202, 200100, 200200, 300100, 999999)
    ]
    taxes_df = resources.spm_unit_tax(
        *make_scenario_inputs(
            spark,
            [*flatmates, *with_lone_child, *multi_spm_family, make_person(4)],
            results,
        )
    )
    assert sorted(taxes_df.drop("scenario").collect()) == [
        (1, 2, 2, 0, 2000.0),
        (2, 2, 1, 1, 1000.0),
        (3, 2, 1, 0, 1000.0),
        (4, 1, 1, 1, None),
        (30, 1, 1, 0, 1000.0),
    ]


def test_person_at_poverty_threshold_is_not_poor(spark):
    persons = [
        make_person(1, spm_totval=20_000.0),
        make_person(2, spm_totval=10_000.0),
        make_person(3, spm_totval=9999.99),
    ]
    persons += [
        make_person(4, spm_totval=0.7, spm_snapsub=0.1, spm_povthreshold=0.8),
        make_person(5, spm_povthreshold=None),
    ]
    outcomes_df = resources.scenario_resources(
        *make_scenario_inputs(spark, persons, [result(100100, 0.0)])
    )
    flags = to_sorted_tuples(outcomes_df.select("serial", "poor", "deep"))
    assert flags == [(1, 0, 0), (2, 1, 0), (3, 1, 1), (4, 0, 0), (5, None, None)]


def test_uses_latest_run_even_if_it_failed_or_arrived_first(spark):
    results = [result(100100, 5.0, hour=1, delay=99), result(100100, 7.0, hour=2)]
    results += [result(200100, 5.0, hour=1), result(200100, None, hour=2)]
    outcomes_df = resources.scenario_resources(
        *make_scenario_inputs(spark, [make_person(1), make_person(2)], results)
    )
    assert to_sorted_tuples(outcomes_df.select("serial", "tax", "resources")) == [
        (1, 7.0, 29_993.0),
        (2, None, 30_000.0),
    ]


def test_computes_many_scenarios_in_one_query_plan(spark):
    results = [result(100100, float(index), f"plan {index}") for index in range(150)]
    outcomes_df = resources.scenario_resources(
        *make_scenario_inputs(spark, [make_person(1)], results)
    )
    assert {row.scenario: row.tax for row in outcomes_df.collect()} == {
        f"plan {index}": index for index in range(150)
    }


def test_skewed_spm_unit_is_spread_across_partitions(spark):
    members_df = spark.range(90_000).selectExpr(
        "id AS taxid",
        "if(id % 3 = 0, 0, id) AS spm_id",
        "true AS kept",
        "0L AS pretax_cents",
        "0D AS spm_povthreshold",
    )
    results_df = members_df.selectExpr(
        "taxid", "'flat' AS scenario", "0.01D AS combined", "now() AS computed_at"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        outcomes_df = resources.scenario_resources(members_df, results_df, keep=[])
        groups = (
            outcomes_df.groupBy("tax", spark_partition_id())
            .agg(count("*").alias("n"))
            .collect()
        )
    hot_key_counts = [group.n for group in groups if group.tax == 300.0]
    assert sum(hot_key_counts) == 30_000 and max(hot_key_counts) < 20_000
    assert sum(group.n for group in groups if group.tax == 0.01) == 60_000


def test_comparisons_are_empty_without_baseline(spark):
    members_df, results_df = make_scenario_inputs(
        spark, [make_person(1)], [result(100100, 5.0, "reform_a")]
    )
    assert poverty_transitions(members_df, results_df).isEmpty()
    assert local_tax_sweep(members_df, results_df).isEmpty()
    assert to_sorted_tuples(
        resources.person_outcomes(members_df, results_df).select(
            "base_hh_tax", "reform_hh_tax"
        )
    ) == [(None, 5.0)]


def test_family_is_counted_once_regardless_of_size(spark):
    amounts = {"spm_totval": 100.0, "spm_povthreshold": 150.0}
    family = [
        make_person(1, weight=10, **amounts),
        make_person(1, 2, age=5, weight=30, **amounts),
    ]
    members_df, results_df = make_scenario_inputs(
        spark, family, [result(100100, 0.0, "now"), result(100100, -80.0, "credit")]
    )

    outcomes_df = resources.person_outcomes(
        members_df, results_df, Comparison("now", "credit"), area_report.SUMMARY_INPUTS
    )
    impact_df = area_report.compute_reform_impact(
        area_report.spm_unit_summary(outcomes_df)
    )
    assert impact_df.first() == (1, 1000.0, 0.0, 1000.0, 2000.0, 3600.0, 1600.0)

    uncorrected_df = uncorrected.uncorrected_reform_figures(
        members_df, results_df, ["now", "credit"], lit(True)
    )
    overstated_rows = to_sorted_tuples(
        uncorrected_df.select("scenario", "net_gap", "total_resources")
    )
    assert overstated_rows == [("credit", -60.0, 28_800.0), ("now", 100.0, 16_000.0)]


def test_subsidy_profile_reports_mean_per_band_in_band_order(spark):
    recipients = [
        make_person(1, weight=57, spm_totval=12_000.0, spm_caphousesub=1200.0),
        make_person(2, weight=143, spm_totval=6000.0, spm_caphousesub=2400.0),
        make_person(3, spm_totval=100.0, spm_caphousesub=0.0),
    ]
    profile_df = area_report.subsidy_profile(
        make_person_files(spark, recipients).poverty
    )
    comparison_df = area_report.compare_to_benchmark(
        profile_df, make_df(spark, [(2, 25)], BAND_BENCHMARK_SCHEMA)
    )
    assert comparison_df.select(
        "inc_groups", "monthly_subsidy", "share_text", "benchmark_text"
    ).collect() == [
        ("$5,000 - $9,999", 200.0, "72%", "24%"),
        ("10,000 - $14,999", 100.0, "28%", None),
    ]
