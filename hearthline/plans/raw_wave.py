"""Ingest a survey wave from its raw files: survey CSV, fixed-width relationship files and their codebooks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, xxhash64

from hearthline.execution import materialize, run_concurrently
from hearthline.functions.expressions import with_columns, alias_columns
from hearthline.key_list import KeyList
from hearthline.parameters import DEFAULT_OPTIONS, BuildOptions
from hearthline.plans.unit_build import SavedBuild, write_unit_build
from hearthline.skew import repeat_rows
from hearthline.sources.codebook import parse_codebooks
from hearthline.sources.fixed_width import FIELDS, parse_fixed_width
from hearthline.sources.person_files import PersonFiles
from hearthline.sources.schemas import (
    PERSON_KEY,
    RELATIONSHIP_PERSON_SCHEMA,
    SURVEY_KEY,
)
from hearthline.sources.survey_csv import CsvText, parse_survey_csv
from hearthline.sources.tables import write_table
from hearthline.sources.versions import VersionedFolder

IS_OK = "status = 'ok'"


def ingest_survey_csv(csv_text: CsvText, output_dir: str) -> DataFrame:
    """Publish valid lines as the typed table ``survey`` and the rest as ``quarantine``; return all lines."""
    parsed = materialize(
        with_columns(
            parse_survey_csv(csv_text), line_text=f"if({IS_OK}, NULL, line_text)"
        )
    )
    _publish(
        output_dir,
        survey=parsed.where(IS_OK).select("record.*"),
        quarantine=_get_rejected_lines(parsed, "file_name"),
    )
    return parsed


def ingest_fixed_width(
    lines: DataFrame, codebooks: DataFrame, output_dir: str
) -> DataFrame:
    """Publish valid lines as the typed table ``relationships`` and the rest as ``quarantine``; return all lines."""
    parsed = materialize(parse_fixed_width(lines, parse_codebooks(codebooks)))
    valid_records = parsed.where(IS_OK).selectExpr(*(field.name for field in FIELDS))
    _publish(
        output_dir,
        relationships=valid_records,
        quarantine=_get_rejected_lines(parsed, "extract_name"),
    )
    return parsed


def run_raw_unit_build(
    survey_text: CsvText,
    relationship_lines: DataFrame,
    codebooks: DataFrame,
    poverty: DataFrame,
    output_dir: str,
    options: BuildOptions = DEFAULT_OPTIONS,
) -> SavedBuild:
    """Run the unit build on raw files, also publishing ``survey_quarantine`` and ``relationship_quarantine``.

    A person whose line is invalid, or who has conflicting duplicates, is excluded; units are still
    built from the rest of the household.
    """
    spark = poverty.sparkSession
    with VersionedFolder(spark, output_dir).publish() as draft:

        def read_survey() -> DataFrame:
            return _deduplicate_and_quarantine(
                parse_survey_csv(survey_text),
                SURVEY_KEY,
                "file_name",
                draft.table("survey_quarantine"),
            )

        def read_relationships() -> DataFrame:
            parsed = parse_fixed_width(relationship_lines, parse_codebooks(codebooks))
            record = struct(*RELATIONSHIP_PERSON_SCHEMA.names).alias("record")
            lines = parsed.select("extract_name", "line_text", "status", record)
            return _deduplicate_and_quarantine(
                lines,
                PERSON_KEY,
                "extract_name",
                draft.table("relationship_quarantine"),
            )

        write_unit_build(
            PersonFiles(
                *run_concurrently(spark, read_survey, read_relationships), poverty
            ),
            draft,
            options,
        )
    return SavedBuild(spark, output_dir)


def _deduplicate_and_quarantine(
    parsed: DataFrame, key_cols: Sequence[str], source_col: str, quarantine_path: str
) -> DataFrame:
    """Return one record per person whose valid lines agree. Quarantine invalid and conflicting lines with a reason."""
    lines = materialize(parsed)
    valid_lines = lines.where(IS_OK).select(
        "*", *(f"record.{name}" for name in key_cols)
    )
    persons = materialize(
        valid_lines.groupBy(*key_cols).agg(
            *alias_columns(record="min(record)", agreed="min(record) = max(record)")
        )
    )
    conflicting_keys = with_columns(
        persons.where("NOT agreed").select(*key_cols), key_hash=xxhash64(*key_cols)
    )
    candidates = KeyList(conflicting_keys, "key_hash").sift(
        with_columns(valid_lines, key_hash=xxhash64(*key_cols))
    )
    # Aggregate duplicates to a count before the join, so a heavily repeated line does not become a hot key.
    conflict_counts = (
        candidates.groupBy(*key_cols, source_col, "line_text")
        .count()
        .join(conflicting_keys, list(key_cols), "left_semi")
    )
    conflicts = with_columns(
        repeat_rows(conflict_counts, "count"), status="'conflicting_rows'"
    )
    write_table(
        _get_rejected_lines(lines, source_col).union(
            _get_rejected_lines(conflicts, source_col)
        ),
        quarantine_path,
    )
    return persons.where("agreed").select("record.*")


def _get_rejected_lines(lines: DataFrame, source_col: str) -> DataFrame:
    return lines.where(f"NOT {IS_OK}").select(
        source_col, "line_text", *alias_columns(reason="status")
    )


def _publish(output_dir: str, **tables: DataFrame) -> None:
    spark = next(iter(tables.values())).sparkSession
    with VersionedFolder(spark, output_dir).publish() as draft:
        run_concurrently(
            spark,
            *(
                partial(write_table, df, draft.table(name))
                for name, df in tables.items()
            ),
        )
