"""Queries that backfill the streaming jobs from a table in several batches. Each returns its final stored result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthline.execution import new_scratch_path
from hearthline.operators.unit_records import summarize_by_filing_status
from hearthline.queries.tables import Tables
from hearthline.streaming.arrivals import replay_in_order
from hearthline.streaming.poverty import ScenarioPoverty
from hearthline.streaming.results import ResultArrivals, ResultTotals, ScenarioPairs
from hearthline.streaming.sessions import CalculatorSessions
from hearthline.streaming.survey import PopulationTotals, RevisedUnits


def stream_result_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain tax totals per scenario and state, with reruns replacing earlier results as they arrive."""
    job = ResultTotals(spark, new_scratch_path(spark, "result-totals"))
    return job.catch_up(Tables(spark, tables_dir).stream("scenario_result"))


def stream_result_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track the calculator's hourly throughput and arrival latency."""
    job = ResultArrivals(spark, new_scratch_path(spark, "result-arrivals"))
    return job.catch_up(Tables(spark, tables_dir).stream("scenario_result"))


def stream_pair_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join each unit's baseline and reform results as they arrive and compute the change in tax."""
    job = ScenarioPairs(spark, new_scratch_path(spark, "scenario-pairs"))
    return job.catch_up(Tables(spark, tables_dir).stream("scenario_result"))


def stream_scenario_poverty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update poverty rates per state and scenario as results arrive for a static population."""
    tables = Tables(spark, tables_dir)
    job = ScenarioPoverty(tables.members, new_scratch_path(spark, "scenario-poverty"))
    return job.catch_up(tables.stream("scenario_result"))


def stream_revised_filing_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update the tax unit table as survey revisions arrive, then summarise it by filing status."""
    tables = Tables(spark, tables_dir)
    job = RevisedUnits(tables.files, new_scratch_path(spark, "revised-units"))
    return summarize_by_filing_status(job.catch_up(tables.stream("acs_revision")))


def stream_replicate_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update population totals and their standard errors as survey person records arrive."""
    job = PopulationTotals(spark, new_scratch_path(spark, "population-totals"))
    return job.catch_up(Tables(spark, tables_dir).stream("acs_person"))


def stream_calculator_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessionise calculator runs by scenario and state, and report runs that arrived too late to be included."""
    job = CalculatorSessions(spark, new_scratch_path(spark, "calculator-sessions"))
    for arrivals in replay_in_order(Tables(spark, tables_dir).results, "received_at"):
        job.catch_up(arrivals)
    return job.read()
