"""The three person files, partitioned by state so that each state can be read independently.

The relationship file has no state column, and the other two may conflict within a household. All rows of a household
(keyed by survey year and household number) are therefore assigned one state: the minimum in its poverty rows, falling
back to its survey rows, then to ``NO_STATE``. This keeps rows that could be linked in the same partition.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from hearthline.execution import materialize, run_concurrently, wide_rows
from hearthline.functions.expressions import with_columns, alias_columns
from hearthline.functions.replicates import with_packed_weights, with_weight_columns
from hearthline.skew import join_lookup, deduplicate_hot_key_rows
from hearthline.sources import schemas
from hearthline.sources.person_files import PersonFiles, PersonPaths
from hearthline.sources.schemas import INT, STRING, required
from hearthline.sources.tables import write_table
from hearthline.sources.versions import VersionedFolder

NO_STATE = 0
HOUSEHOLD_KEY = ["household_no", "survey_year"]

_TABLES = {
    "survey": schemas.SURVEY_PERSON_SCHEMA,
    "relationships": schemas.RELATIONSHIP_PERSON_SCHEMA,
    "poverty": schemas.POVERTY_PERSON_SCHEMA,
    "households": StructType(required(STRING, *HOUSEHOLD_KEY)),
}


class StateStore:
    """Versioned storage for the person files and a table of their households, each partitioned by ``state``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.folder = VersionedFolder(spark, root)

    def load(self, paths: PersonPaths) -> None:
        """Publish the national files as a new version. Rows retain their original ``st``, and duplicates may remain."""
        files = PersonFiles.read(self.spark, paths)
        survey_df, poverty_df = _add_household_key(
            files.survey, "serialno"
        ), _add_household_key(files.poverty, "serialno")
        relationships_df = _add_household_key(files.relationships, "cbserial")
        households_df = materialize(
            _resolve_household_states(survey_df, relationships_df, poverty_df)
        )
        state_lookup_df = households_df.select(*HOUSEHOLD_KEY, "state")
        # Nearly every row of the two wide files already has the right state, so join only households with conflicts.
        conflicts_df = households_df.where("is_disputed").select(
            *state_lookup_df.columns
        )
        survey_df, poverty_df = (
            with_columns(
                join_lookup(df, conflicts_df, HOUSEHOLD_KEY, spread_by="sporder"),
                state="coalesce(state, st)",
            )
            for df in (survey_df, poverty_df)
        )
        relationships_df = deduplicate_hot_key_rows(
            relationships_df, "household_no"
        ).join(state_lookup_df.hint("merge"), HOUSEHOLD_KEY)
        dfs = (survey_df, relationships_df, poverty_df, state_lookup_df)
        with wide_rows(self.spark), self.folder.publish(inputs=asdict(paths)) as draft:

            def write_partitioned(name: str, df: DataFrame) -> None:
                output_df = df.select(*_TABLES[name].names, "state")
                if name == "survey":
                    rebalanced_df = with_weight_columns(
                        with_packed_weights(output_df).hint("rebalance", "state")
                    )
                else:
                    rebalanced_df = output_df.hint("rebalance", "state")
                write_table(rebalanced_df, draft.table(name), partition_by=["state"])

            run_concurrently(
                self.spark,
                *(
                    partial(write_partitioned, *table)
                    for table in zip(_TABLES, dfs, strict=True)
                ),
            )

    def read(
        self, states: Collection[int] | None = None
    ) -> tuple[PersonFiles, DataFrame]:
        """Read the person files and households, each with ``state``. Prune partitions to ``states`` if given."""
        version = self.folder.current()

        def read_partitions(name: str) -> DataFrame:
            schema = StructType(_TABLES[name].fields + required(INT, "state"))
            df = self.spark.read.schema(schema).parquet(version.table(name))
            return df if states is None else df.where(col("state").isin(*states))

        *person_dfs, households_df = run_concurrently(
            self.spark, *(partial(read_partitions, name) for name in _TABLES)
        )
        return PersonFiles(*person_dfs), households_df


def _add_household_key(df: DataFrame, household_id_col: str) -> DataFrame:
    return with_columns(
        df,
        survey_year=f"left({household_id_col}, 4)",
        household_no=f"right({household_id_col}, 7)",
    )


def _resolve_household_states(
    survey_df: DataFrame, relationships_df: DataFrame, poverty_df: DataFrame
) -> DataFrame:
    """Assign each household a ``state`` and flag those whose rows have conflicting states."""
    candidates_df = (
        poverty_df.select(*HOUSEHOLD_KEY, "st", col("st").alias("poverty_st"))
        .unionByName(survey_df.select(*HOUSEHOLD_KEY, "st"), allowMissingColumns=True)
        .unionByName(relationships_df.select(*HOUSEHOLD_KEY), allowMissingColumns=True)
    )
    state_expr = f"coalesce(min(poverty_st), min(st), {NO_STATE})"
    return candidates_df.groupBy(*HOUSEHOLD_KEY).agg(
        *alias_columns(state=state_expr, is_disputed="min(st) != max(st)")
    )
