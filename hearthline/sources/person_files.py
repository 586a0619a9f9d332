"""The survey, relationship and poverty files, which describe the same persons."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hearthline.execution import run_concurrently
from hearthline.sources import schemas
from hearthline.sources.tables import read_table


@dataclass(frozen=True)
class PersonPaths:
    """Paths to the survey, relationship and poverty files, each in Parquet or CSV format."""

    survey: str
    relationships: str
    poverty: str


@dataclass(frozen=True)
class PersonFiles:
    """DataFrames of survey responses and weights, household structure, and Supplemental Poverty Measure resources.

    Duplicates are allowed, but rows that share a person key within a file must be identical.
    """

    survey: DataFrame
    relationships: DataFrame
    poverty: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, paths: PersonPaths) -> PersonFiles:
        """Read the three files with their declared schemas."""
        dfs = run_concurrently(
            spark,
            partial(read_table, spark, paths.survey, schemas.SURVEY_PERSON_SCHEMA),
            partial(
                read_table,
                spark,
                paths.relationships,
                schemas.RELATIONSHIP_PERSON_SCHEMA,
            ),
            partial(read_table, spark, paths.poverty, schemas.POVERTY_PERSON_SCHEMA),
        )
        return cls(*dfs)

    def in_state(self, state: int | None) -> PersonFiles:
        """Filter the poverty file to ``state`` so that only its persons are linked. ``None`` applies no filter."""
        return (
            self
            if state is None
            else replace(self, poverty=self.poverty.where(col("st") == state))
        )
