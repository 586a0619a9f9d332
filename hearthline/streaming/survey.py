"""Streaming jobs over person file releases and their revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearthline.functions.expressions import alias_columns
from hearthline.functions.replicates import standard_error, sum_weights
from hearthline.operators.filing_units import build_unit_members
from hearthline.operators.linking import drop_group_quarters
from hearthline.operators.sampling_error import weighted_respondents
from hearthline.operators.scope import filter_files_by_state
from hearthline.operators.unit_records import build_unit_records
from hearthline.parameters import DEFAULT_OPTIONS, BuildOptions
from hearthline.plans.revised_files import RevisedFiles
from hearthline.sources.keyed_table import KeyedTable
from hearthline.sources.person_files import PersonFiles
from hearthline.sources.schemas import (
    DOUBLE,
    INT,
    LONG,
    STRING,
    TAX_UNIT_SCHEMA,
    optional,
    required,
)
from hearthline.sources.snapshot_table import SnapshotTable
from hearthline.streaming.job import StreamJob

_POPULATION_TOTALS_SCHEMA = StructType(
    required(INT, "st")
    + required(STRING, "survey_year")
    + required(LONG, "n_persons", "population")
    + required(DOUBLE, "std_error")
)
_HOUSEHOLD_UNITS_SCHEMA = StructType(
    required(LONG, "serial") + optional(INT, "st") + TAX_UNIT_SCHEMA.fields
)


class PopulationTotals(StreamJob):
    """Estimate the household population and its standard error per state and year, from a stream of survey persons.

    Streaming state holds each person's key for deduplication, plus 81 running sums per group.
    """

    output_mode = "complete"

    def __init__(self, spark: SparkSession, work_dir: str) -> None:
        super().__init__(
            work_dir,
            SnapshotTable(spark, f"{work_dir}/totals", _POPULATION_TOTALS_SCHEMA),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            weighted_respondents(drop_group_quarters(stream_df), "st")
            .groupBy("st", *alias_columns(survey_year="left(serialno, 4)"))
            .agg(*alias_columns(n_persons="count(*)", totals=sum_weights("weights")))
            .select(
                "*",
                *alias_columns(
                    population="totals[0]", std_error=standard_error("totals")
                ),
            )
        )

    def commit(self, batch_df: DataFrame, version: int) -> None:
        self.output.replace(batch_df, version)


class RevisedUnits(StreamJob):
    """Incrementally update the retained tax units of ``files`` from a stream of survey revisions.

    Each batch reads and rebuilds the affected households and replaces all their units.
    """

    def __init__(
        self, files: PersonFiles, work_dir: str, options: BuildOptions = DEFAULT_OPTIONS
    ) -> None:
        spark = files.survey.sparkSession
        files = filter_files_by_state(files, options.state)
        super().__init__(
            work_dir,
            KeyedTable(spark, f"{work_dir}/units", _HOUSEHOLD_UNITS_SCHEMA, ["serial"]),
        )
        self._options = options
        self._files = RevisedFiles(files, work_dir)
        self.output.upsert(self._units_of(files), version=0)

    def commit(self, batch_df: DataFrame, version: int) -> None:
        affected = self._files.apply(batch_df, version)
        # Add a placeholder row per household so the upsert removes its old units even if it now has none.
        units = self._units_of(affected.files).unionByName(
            affected.serials.values, allowMissingColumns=True
        )
        self.output.upsert(units, version)

    def read(self) -> DataFrame:
        return self.output.read().where("taxid IS NOT NULL")

    def _units_of(self, files: PersonFiles) -> DataFrame:
        return build_unit_records(
            build_unit_members(files, self._options.rules), self._options
        )
