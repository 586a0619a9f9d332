"""Access to the standard tables, each stored as a Parquet file or directory under a common root."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hearthline.functions.groups import in_area
from hearthline.operators.filing_units import build_unit_members
from hearthline.operators.linking import link_persons
from hearthline.operators.scope import scope_to_area, scope_to_persons
from hearthline.operators.unit_records import build_unit_records
from hearthline.parameters import DEFAULT_AREA
from hearthline.sources import schemas
from hearthline.sources.person_files import PersonFiles, PersonPaths
from hearthline.sources.tables import read_table
from hearthline.streaming.arrivals import replay

SCHEMAS = {
    "acs_person": schemas.SURVEY_PERSON_SCHEMA,
    "ipums_person": schemas.RELATIONSHIP_PERSON_SCHEMA,
    "spm_person": schemas.POVERTY_PERSON_SCHEMA,
    "scenario_result": schemas.SCENARIO_RESULT_SCHEMA,
    "acs_revision": schemas.SURVEY_REVISION_SCHEMA,
    "acs_csv_line": schemas.CSV_LINE_SCHEMA,
    "ipums_line": schemas.FIXED_WIDTH_LINE_SCHEMA,
    "spm_new_wave": schemas.POVERTY_PERSON_SCHEMA,
    "spm_stray": schemas.POVERTY_PERSON_SCHEMA,
    "codebook": schemas.CODEBOOK_SCHEMA,
    "band_benchmark": schemas.BAND_BENCHMARK_SCHEMA,
    "control_share": schemas.CONTROL_SHARE_SCHEMA,
}


class Tables:
    """The tables in one directory, plus the persons and tax units derived from them under the default rules."""

    def __init__(self, spark: SparkSession, tables_dir: str) -> None:
        self._spark = spark
        self._folder = str(tables_dir).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_table(self._spark, self.path(name), SCHEMAS[name])

    def stream(self, name: str) -> DataFrame:
        return replay(self._spark, self.path(name), SCHEMAS[name])

    @property
    def person_paths(self) -> PersonPaths:
        return PersonPaths(
            self.path("acs_person"), self.path("ipums_person"), self.path("spm_person")
        )

    @cached_property
    def files(self) -> PersonFiles:
        return PersonFiles.read(self._spark, self.person_paths)

    @cached_property
    def results(self) -> DataFrame:
        return self.read("scenario_result")

    @cached_property
    def linked(self) -> DataFrame:
        return link_persons(self.files)

    @cached_property
    def members(self) -> DataFrame:
        return build_unit_members(self.files)

    @cached_property
    def units(self) -> DataFrame:
        return build_unit_records(self.members)

    @cached_property
    def residents(self) -> DataFrame:
        """The linked persons in the default reporting area."""
        return link_persons(scope_to_persons(self.files, in_area(DEFAULT_AREA))).where(
            in_area(DEFAULT_AREA)
        )

    @cached_property
    def area_inputs(self) -> tuple[PersonFiles, DataFrame]:
        """The person files and results, filtered to the rows needed for the default reporting area."""
        return scope_to_area(self.files, self.results, DEFAULT_AREA)
