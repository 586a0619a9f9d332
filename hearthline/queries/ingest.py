"""Queries for ingesting raw files, result deliveries and survey revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthline.execution import run_concurrently, new_scratch_path
from hearthline.functions.replicates import replicate_sum
from hearthline.operators import linking
from hearthline.parameters import DEFAULT_STATE
from hearthline.plans import raw_wave
from hearthline.plans.drift_report import run_drift_report
from hearthline.plans.file_alignment import run_file_alignment
from hearthline.plans.result_store import ResultStore
from hearthline.plans.survey_refresh import UnitRegister, run_survey_revision
from hearthline.plans.unit_build import SavedBuild, run_unit_build
from hearthline.queries.tables import Tables
from hearthline.sources import codebook, fixed_width, poverty_extract, survey_csv
from hearthline.sources.schemas import SURVEY_KEY
from hearthline.sources.survey_csv import CsvText


def build_units_from_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build tax units from the survey wave available only as raw text and return the calculator input."""
    return _run_raw_build(spark, Tables(spark, tables_dir)).units()


def new_wave_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report distribution drift in each tax unit variable between the raw wave and earlier years."""
    tables = Tables(spark, tables_dir)
    reference_dir = new_scratch_path(spark, "unit-build")
    reference_build, new_build = run_concurrently(
        spark,
        lambda: run_unit_build(
            spark,
            tables.person_paths,
            reference_dir,
            person_format="parquet",
            listings=False,
        ),
        lambda: _run_raw_build(spark, tables),
    )
    return run_drift_report(
        reference_build, new_build, new_scratch_path(spark, "drift-report")
    )


def _run_raw_build(spark: SparkSession, tables: Tables) -> SavedBuild:
    return raw_wave.run_raw_unit_build(
        CsvText.from_lines(tables.read("acs_csv_line")),
        tables.read("ipums_line"),
        tables.read("codebook"),
        tables.read("spm_new_wave"),
        new_scratch_path(spark, "raw-unit-build"),
    )


def read_survey_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw survey CSV, quarantining bad lines, and return each line's status and main values."""
    csv_text = CsvText.from_lines(Tables(spark, tables_dir).read("acs_csv_line"))
    lines = raw_wave.ingest_survey_csv(
        csv_text, new_scratch_path(spark, "survey-csv")
    ).select("*", "record.*")
    response_cols = (
        "st",
        "agep",
        "mar",
        "schl",
        "wkhp",
        "pincp",
        "wagp",
        "semp",
        "pwgtp",
    )
    return lines.select(
        "file_name",
        "status",
        *SURVEY_KEY,
        *response_cols,
        replicate_sum().alias("replicate_sum"),
    )


def infer_csv_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer the column types of each raw CSV file from its values."""
    return survey_csv.infer_csv_schema(
        CsvText.from_lines(Tables(spark, tables_dir).read("acs_csv_line"))
    )


def read_codebook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the position, decimals, title and value labels of every variable in the codebooks."""
    return codebook.describe_layout(
        codebook.parse_codebooks(Tables(spark, tables_dir).read("codebook"))
    )


def read_fixed_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the fixed-width files using their codebooks, quarantining bad lines, and return every line's values."""
    tables = Tables(spark, tables_dir)
    output_dir = new_scratch_path(spark, "fixed-width")
    lines = raw_wave.ingest_fixed_width(
        tables.read("ipums_line"), tables.read("codebook"), output_dir
    )
    return lines.drop("extract_name", "line_text")


def labelled_code_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the code frequencies of each labelled variable in the fixed-width files."""
    tables = Tables(spark, tables_dir)
    layout = codebook.parse_codebooks(tables.read("codebook"))
    return fixed_width.labelled_code_frequencies(tables.read("ipums_line"), layout)


def load_poverty_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the poverty file by state in both formats and read one state back from the CSV copy."""
    store_dir = new_scratch_path(spark, "poverty-extract")
    poverty_extract.store_poverty_extract(
        spark, Tables(spark, tables_dir).path("spm_person"), store_dir
    )
    return poverty_extract.load_state(spark, store_dir, DEFAULT_STATE, "csv")


def paste_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join the survey and relationship files by row position, showing where persons are mismatched."""
    tables = Tables(spark, tables_dir)
    return linking.paste_by_position(
        tables.read("acs_person"), tables.read("ipums_person")
    )


def align_person_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align the survey and relationship files by row order, person number and weight, tolerating missing rows."""
    tables = Tables(spark, tables_dir)
    output_dir = new_scratch_path(spark, "alignment")
    return run_file_alignment(
        tables.read("acs_person"), tables.read("ipums_person"), output_dir
    )


def upsert_scenario_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the daily deliveries into a new store and return the latest result per unit and scenario."""
    store = ResultStore(spark, new_scratch_path(spark, "result-store"))
    store.merge(Tables(spark, tables_dir).results)
    return store.read()


def apply_survey_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the survey file with its revisions applied and return the main columns for each person."""
    tables = Tables(spark, tables_dir)
    output_dir = new_scratch_path(spark, "revised-survey")
    revised = run_survey_revision(
        spark, tables.path("acs_person"), tables.path("acs_revision"), output_dir
    )
    response_cols = ("st", "agep", "sch", "wkhp", "pincp", "wagp", "pwgtp")
    return revised.persons.select(
        *SURVEY_KEY,
        "revision_id",
        *response_cols,
        replicate_sum().alias("replicate_sum"),
    )


def refresh_revised_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the tax units, refresh them with the revisions, and return the inserted, updated and deleted units."""
    tables = Tables(spark, tables_dir)
    register = UnitRegister(spark, new_scratch_path(spark, "unit-register"))
    return register.refresh(tables.files, tables.read("acs_revision"))
