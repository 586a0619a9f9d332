"""Link the three person files and save the result, along with a report of unlinked rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthline.execution import materialize, run_concurrently
from hearthline.operators import linking
from hearthline.sources.person_files import PersonFiles, PersonPaths
from hearthline.sources.schemas import LINKED_PERSON_SCHEMA
from hearthline.sources.tables import save_table, write_csv
from hearthline.sources.versions import VersionedFolder


def run_person_link(
    spark: SparkSession, paths: PersonPaths, output_dir: str
) -> DataFrame:
    """Publish ``linked_persons`` (Parquet, all columns) and ``unlinked_rows`` (CSV), and return the linked persons."""
    files = PersonFiles.read(spark, paths)
    outcomes = materialize(linking.compute_link_outcomes(files))
    persons = linking.with_file_columns(outcomes.where("reason IS NULL"), files.survey)
    with VersionedFolder(spark, output_dir).publish() as draft:
        saved_persons, _ = run_concurrently(
            spark,
            lambda: save_table(
                persons.selectExpr("survey_year", *LINKED_PERSON_SCHEMA.names),
                draft.table("linked_persons"),
            ),
            lambda: write_csv(
                linking.unlinked_rows(files, outcomes), draft.table("unlinked_rows")
            ),
        )
        linking.check_one_to_one(saved_persons)
    return saved_persons
