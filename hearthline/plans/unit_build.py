"""Build the external calculator's tax-unit input file, with record IDs, from the three person files."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from hearthline.execution import (
    compute_num_partitions,
    materialize,
    run_concurrently,
    wide_rows,
)
from hearthline.functions.replicates import with_weight_columns
from hearthline.operators import linking
from hearthline.operators.filing_units import (
    check_roles,
    form_units,
    build_unit_members,
    build_full_members,
)
from hearthline.operators.scope import filter_files_by_state
from hearthline.operators.unit_records import (
    assign_record_ids,
    validate_units,
    build_unit_records,
    fill_numeric_nulls,
)
from hearthline.parameters import DEFAULT_OPTIONS, BuildOptions, DependencyRules
from hearthline.sources.bucketed_tables import read_bucketed, save_bucketed
from hearthline.sources.calculator_files import (
    read_calculator_input,
    write_calculator_input,
    write_unit_listing,
)
from hearthline.sources.person_files import PersonFiles, PersonPaths
from hearthline.sources.schemas import (
    CALCULATOR_INPUT_SCHEMA,
    LONG,
    UNIT_MEMBER_SCHEMA,
    required,
)
from hearthline.sources.tables import FileFormat, read_table, write_csv, write_table
from hearthline.sources.versions import Draft, VersionedFolder

PERSONS_PER_BUCKET = 50_000
BUCKET_KEY = "household_link"
_BUCKETED_COLUMNS = (*UNIT_MEMBER_SCHEMA.names, "payer_no", "n_payers", BUCKET_KEY)


class SavedBuild:
    """The latest complete build in an output directory. Downstream jobs read persons and record IDs from it."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        folder = VersionedFolder(spark, output_dir)
        self.spark = spark
        self.version = folder.current()
        self.notes = folder.notes(self.version)

    @property
    def calculator_file(self) -> str:
        """The directory of CSV part files used as calculator input."""
        return self.version.table("calculator_input")

    @property
    def options(self) -> BuildOptions:
        """The state, tax year and rule thresholds that the units were built with."""
        saved_options = self.notes["options"]
        return BuildOptions(
            **saved_options | {"rules": DependencyRules(**saved_options["rules"])}
        )

    def units(self) -> DataFrame:
        """Return the exported units, with the ``recid`` sent to the calculator."""
        if self.notes.get("parquet_units"):
            return read_table(
                self.spark, self.version.table("units"), CALCULATOR_INPUT_SCHEMA
            )
        return read_calculator_input(self.spark, self.calculator_file)

    def highest_recid(self) -> int:
        """Return the highest record ID assigned."""
        return self.units().count()

    def persons(self) -> DataFrame:
        """Return all linked persons with their unit, role and flags, including members of rejected units."""
        if self.bucket_key:
            return self.spark.read.schema(UNIT_MEMBER_SCHEMA).parquet(
                self.version.table("persons")
            )
        return read_table(
            self.spark,
            self.version.table("persons"),
            UNIT_MEMBER_SCHEMA,
            self.notes["person_format"],
        )

    @property
    def bucket_key(self) -> list[str]:
        """The bucketing column of the persons table, if any. All members of a household share the same value."""
        return _bucket_key(self.notes)

    def keyed_units(self) -> DataFrame:
        """Return :meth:`units` with the :attr:`bucket_key` column."""
        return (
            self.spark.read.parquet(self.version.table("units"))
            if self.bucket_key
            else self.units()
        )

    def keyed_persons(self) -> DataFrame:
        """Return :meth:`persons` with the :attr:`bucket_key` column. Joining or grouping on it avoids a shuffle."""
        if not self.bucket_key:
            return self.persons()
        path = self.version.table("persons")
        schema = StructType(UNIT_MEMBER_SCHEMA.fields + required(LONG, BUCKET_KEY))
        return read_bucketed(
            self.spark, path, schema, BUCKET_KEY, self.notes["person_buckets"]
        )

    def persons_with(self, *tables: DataFrame) -> DataFrame:
        """Left-join :meth:`persons` to tables with one row per ``taxid``, or per ``taxid`` and ``pernum``.

        Bucketed persons are not shuffled. A table without the :attr:`bucket_key` needs an extra shuffle to look it up.
        """
        persons = self.keyed_persons()
        joined = persons.selectExpr(*dict.fromkeys(["taxid", *persons.columns]))
        (join_key,) = self.bucket_key or ["taxid"]
        for df in tables:
            if join_key not in df.columns:
                df = (
                    persons.select(join_key, "taxid")
                    .distinct()
                    .join(df.hint("merge"), "taxid")
                )
            aliases = {
                name: f"_own_{name}"
                for name in (join_key, "taxid", "pernum")
                if name in df.columns
            }
            # Use range predicates: equality would add these columns to the shuffle key and force a shuffle of persons.
            range_predicates = (
                f"{name} >= {aliases[name]} AND {name} <= {aliases[name]}"
                for name in aliases
                if name != join_key
            )
            join_condition = expr(
                " AND ".join([f"{join_key} = {aliases[join_key]}", *range_predicates])
            )
            joined = joined.join(
                df.withColumnsRenamed(aliases).hint("merge"), join_condition, "left"
            ).drop(*aliases.values())
        return joined.drop(*self.bucket_key)


def read_members(
    spark: SparkSession, source: PersonPaths | SavedBuild, rules: DependencyRules
) -> tuple[DataFrame, DataFrame]:
    """Return the members and the survey rows with their replicate weights. ``rules`` apply only to person files."""
    if isinstance(source, SavedBuild):
        persons = source.persons()
        return persons.withColumn("link_id", linking.link_id()), persons
    files = PersonFiles.read(spark, source)
    return build_unit_members(files, rules), files.survey


def run_unit_build(
    spark: SparkSession,
    paths: PersonPaths,
    output_dir: str,
    options: BuildOptions = DEFAULT_OPTIONS,
    person_format: FileFormat = "csv",
    listings: bool = True,
) -> SavedBuild:
    """Link the files, build the units, assign record IDs, and publish all tables under ``output_dir``.

    The calculator and downstream jobs read ``calculator_input`` and ``persons``. ``listings`` adds tables for
    inspection: ``unlinked_rows`` and ``rejected_units`` with their reasons, and the units without record IDs as
    ``tax_units`` (nulls as ``NA``) and ``tax_units_zero_filled``. If persons are written as Parquet, downstream
    jobs also get a Parquet copy of the ``units``. The listings require linking all states, so
    :mod:`~hearthline.plans.state_packages` is cheaper than building states one at a time.
    """
    files = PersonFiles.read(spark, paths)
    with VersionedFolder(spark, output_dir).publish(inputs=asdict(paths)) as draft:
        write_unit_build(files, draft, options, person_format, listings)
    return SavedBuild(spark, output_dir)


def write_unit_build(
    files: PersonFiles,
    draft: Draft,
    options: BuildOptions,
    person_format: FileFormat = "csv",
    listings: bool = True,
) -> None:
    """Write the tables of :func:`run_unit_build` into ``draft``. A failed check raises, so nothing is published."""
    spark = files.survey.sparkSession
    draft.notes.update(
        options=asdict(options),
        person_format=person_format,
        parquet_units=person_format == "parquet",
    )
    state_files = filter_files_by_state(files, options.state)
    # Unlinked rows cannot always be assigned to a state, so a state's listing requires linking the unfiltered files.
    link_outcomes = (
        materialize(linking.compute_link_outcomes(files))
        if listings and options.state is not None
        else None
    )

    def write_unlinked_rows() -> None:
        write_csv(
            linking.unlinked_rows(files, link_outcomes), draft.table("unlinked_rows")
        )

    def write_members_and_units() -> None:
        if link_outcomes is None:
            members = _write_persons(state_files, draft, options.rules, person_format)
        else:
            members = materialize(
                form_units(
                    link_outcomes.where(f"reason IS NULL AND st = {options.state}"),
                    options.rules,
                )
            )
            persons = linking.with_file_columns(members, state_files.survey).selectExpr(
                *UNIT_MEMBER_SCHEMA.names
            )
            write_table(persons, draft.table("persons"), person_format)
        check_roles(members, options.strict_roles)
        run_concurrently(
            spark,
            lambda: _write_units(members, draft, options, listings),
            lambda: linking.check_one_to_one(members),
        )

    with wide_rows(spark):
        run_concurrently(
            spark, write_members_and_units, *([write_unlinked_rows] if listings else [])
        )


def _write_persons(
    files: PersonFiles, draft: Draft, rules: DependencyRules, person_format: FileFormat
) -> DataFrame:
    """Link the files, build units and write the persons with a single shuffle by household. Return the stored members."""
    path = draft.table("persons")
    n_buckets = compute_num_partitions(
        files.survey.sparkSession, files.poverty.count(), PERSONS_PER_BUCKET
    )
    members = build_full_members(
        files, rules, {BUCKET_KEY: linking.HOUSEHOLD_LINK_KEY}, n_buckets
    )
    if person_format == "parquet":
        draft.notes.update(person_buckets=n_buckets)
        persons = with_weight_columns(members).selectExpr(*_BUCKETED_COLUMNS)
        return save_bucketed(persons, path, BUCKET_KEY, n_buckets)
    members = materialize(members)
    write_csv(with_weight_columns(members).selectExpr(*UNIT_MEMBER_SCHEMA.names), path)
    return members


def _bucket_key(metadata: dict) -> list[str]:
    return [BUCKET_KEY] if "person_buckets" in metadata else []


def _write_units(
    members: DataFrame, draft: Draft, options: BuildOptions, listings: bool
) -> None:
    bucket_key = _bucket_key(draft.notes)
    units = assign_record_ids(
        build_unit_records(members, options, bucket_key), keep=bucket_key
    )
    filled_units = fill_numeric_nulls(units)
    write_tasks = [
        lambda: write_calculator_input(filled_units, draft.table("calculator_input"))
    ]
    if draft.notes["parquet_units"]:
        write_tasks.append(
            lambda: write_table(
                filled_units.selectExpr(*CALCULATOR_INPUT_SCHEMA.names, *bucket_key),
                draft.table("units"),
            )
        )
    if listings:
        write_tasks += [
            lambda: write_unit_listing(units, draft.table("tax_units")),
            lambda: write_unit_listing(
                filled_units, draft.table("tax_units_zero_filled")
            ),
            lambda: write_csv(
                validate_units(members.where("NOT kept")), draft.table("rejected_units")
            ),
        ]
    run_concurrently(members.sparkSession, *write_tasks)
