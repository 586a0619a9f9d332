"""Build one self-contained study package per state, using only that state's stored rows.

All requested states are built in a single pass, with the state as an additional key in every step. A run publishes only
those states' packages, plus a manifest that points to the latest package of every state. Rebuilding a state therefore
processes only its rows and leaves other states' files untouched.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import asdict
from math import ceil

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    element_at,
    expr,
    lit,
    map_from_arrays,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from hearthline.execution import (
    compute_num_partitions,
    collect_summary,
    materialize,
    run_concurrently,
    wide_rows,
)
from hearthline.functions.expressions import with_columns, alias_columns
from hearthline.functions.replicates import with_weight_columns
from hearthline.operators import linking
from hearthline.operators.filing_units import check_roles, build_full_members
from hearthline.operators.ordering import with_sequential_id
from hearthline.operators.unit_records import (
    validate_units,
    build_unit_records,
    fill_numeric_nulls,
)
from hearthline.parameters import DEFAULT_OPTIONS, BuildOptions
from hearthline.skew import join_lookup
from hearthline.sources.calculator_files import rename_to_calculator_columns
from hearthline.sources.filesystem import FileSystem
from hearthline.sources.person_files import PersonFiles
from hearthline.sources.schemas import (
    CALCULATOR_INPUT_SCHEMA,
    INT,
    TAX_UNIT_SCHEMA,
    UNIT_MEMBER_SCHEMA,
    required,
)
from hearthline.sources.state_store import HOUSEHOLD_KEY, StateStore
from hearthline.sources.tables import (
    CSV_OPTIONS,
    create_empty_df,
    create_local_df,
    write_table,
)
from hearthline.sources.versions import VersionedFolder

MAX_STATES = 10_000
HOUSEHOLDS_PER_PARTITION = 10_000
MANIFEST_METRICS = (
    "n_households",
    "n_linked",
    "n_unlinked",
    "n_kept",
    "n_rejected",
    "total_agi",
    "recid_checksum",
)
_MANIFEST_SCHEMA = (
    f"st INT, {''.join(f'{name} BIGINT, ' for name in MANIFEST_METRICS)}package STRING"
)


class StatePackages:
    """The state packages in an output directory. Each is a directory of CSV tables, with headers even for empty tables.

    ``persons`` and ``calculator_input`` match a national build, except that ``RECID`` starts at 1 in each state.
    ``unlinked_rows`` and ``rejected_units`` include a reason for each row.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.folder = VersionedFolder(spark, output_dir)

    def manifest(self) -> DataFrame:
        """Return one row per state ``st``: counts, two control totals of its calculator file, and its ``package`` path."""
        if (version := self.folder.latest()) is None:
            return create_empty_df(self.spark, StructType.fromDDL(_MANIFEST_SCHEMA))
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            version.table("manifest")
        )

    def path(self, state: int, table: str) -> str:
        """Return the directory of ``table`` in the state's latest package."""
        if (row := self.manifest().where(col("st") == state).first()) is None:
            raise FileNotFoundError(
                f"{self.folder.root} has no package for state {state}"
            )
        return f"{self.folder.root}/{row.package}/table={table}"


def run_state_packages(
    store: StateStore,
    states: Collection[int] | None,
    output_dir: str,
    options: BuildOptions = DEFAULT_OPTIONS,
) -> StatePackages:
    """Build or rebuild packages for ``states``, or for all states if ``None``. A state with no households gets none."""
    spark = store.spark
    packages = StatePackages(store.spark, output_dir)
    files, households = store.read(states)
    household_counts = dict(
        collect_summary(households.groupBy("state").count(), MAX_STATES, "states")
    )
    previous_manifest = collect_summary(packages.manifest(), MAX_STATES, "states")
    metadata = {"options": asdict(options), "store": store.folder.current().path}
    with wide_rows(spark), packages.folder.publish(**metadata) as draft:
        root = draft.table("packages")
        tables = _build_package_tables(files, households, household_counts, options)
        # Appends to the same path share a staging directory, so they must run sequentially.
        for name, df in tables.items():
            output = with_columns(
                df if name == "persons" else df.hint("rebalance", "state"),
                table=lit(name),
            )
            output.write.mode("append").partitionBy("state", "table").options(
                **CSV_OPTIONS
            ).csv(root)
        state_metrics = _finalize_and_summarize_packages(
            households, list(household_counts), tables, root
        )
        unchanged_entries = [
            row
            for row in previous_manifest
            if states is not None and row.st not in states
        ]
        relative_root = root.removeprefix(f"{packages.folder.root}/")
        manifest = sorted(
            [
                *unchanged_entries,
                *(
                    (*row, f"{relative_root}/state={row.state}")
                    for row in state_metrics
                ),
            ]
        )
        write_table(
            create_local_df(spark, manifest, _MANIFEST_SCHEMA).coalesce(1),
            draft.table("manifest"),
        )
    return packages


def _build_package_tables(
    files: PersonFiles,
    households: DataFrame,
    household_counts: dict[int, int],
    options: BuildOptions,
) -> dict[str, DataFrame]:
    """Build the four package tables across all requested states, each with a ``state`` column.

    Full-width person rows are shuffled once, by state and hash bucket. Linking, unit building and writing all reuse
    that partitioning.
    """
    spark = households.sparkSession
    partition_exprs = {
        "state": "state",
        "part": _state_partition_expr(household_counts),
    }
    n_partitions = compute_num_partitions(
        spark, sum(household_counts.values()), HOUSEHOLDS_PER_PARTITION
    )
    members, unlinked = run_concurrently(
        spark,
        lambda: materialize(
            build_full_members(
                files, options.rules, partition_exprs, n_partitions, variant=["state"]
            )
        ),
        lambda: materialize(
            linking.unlinked_rows(files).join(households.hint("merge"), HOUSEHOLD_KEY)
        ),
    )
    check_roles(members, options.strict_roles)
    units, _ = run_concurrently(
        spark,
        lambda: _assign_record_ids_by_state(members, options),
        lambda: linking.check_one_to_one(members),
    )
    return {
        "persons": with_weight_columns(members).selectExpr(
            *UNIT_MEMBER_SCHEMA.names, "state"
        ),
        "calculator_input": rename_to_calculator_columns(units),
        "unlinked_rows": unlinked.select(
            "source_table", "household_id", *linking.LINK_KEY_COLUMNS, "reason", "state"
        ),
        "rejected_units": validate_units(members.where("NOT kept"), variant=["state"]),
    }


def _state_partition_expr(household_counts: dict[int, int]) -> Column:
    """Hash each state's households into buckets of similar size, given the household count per state."""
    bucket_counts = [
        ceil(n_households / HOUSEHOLDS_PER_PARTITION)
        for n_households in household_counts.values()
    ]
    bucket_count_by_state = map_from_arrays(
        *(
            lit(values).cast("array<int>")
            for values in (list(household_counts), bucket_counts)
        )
    )
    return pmod(
        xxhash64(expr(linking.HOUSEHOLD_LINK_KEY)),
        element_at(bucket_count_by_state, col("state")),
    )


def _assign_record_ids_by_state(members: DataFrame, options: BuildOptions) -> DataFrame:
    """Assign sequential IDs across all states in partitioned ranges, then offset each state's IDs to start at 1."""
    units = materialize(
        fill_numeric_nulls(
            build_unit_records(members, options, ["state"]).select(
                *TAX_UNIT_SCHEMA.names, "state"
            )
        )
    )
    numbered = with_sequential_id(units, ["state", "taxid"], "number")
    state_offsets = numbered.groupBy("state").agg(*alias_columns(first="min(number)"))
    renumbered = with_columns(
        join_lookup(numbered, state_offsets, ["state"], spread_by="number"),
        recid="number - first + 1",
    )
    return renumbered.select(*CALCULATOR_INPUT_SCHEMA.names, "state")


def _finalize_and_summarize_packages(
    households: DataFrame, states: list[int], tables: dict[str, DataFrame], root: str
) -> list[Row]:
    """Write header-only CSVs for empty tables, then compute per-state metrics, reading the calculator files back."""
    spark = households.sparkSession
    fs = FileSystem(households.sparkSession, root)
    for name, df in tables.items():
        header = ",".join(df.drop("state").columns)
        for table_dir in (f"{root}/state={state}/table={name}" for state in states):
            if not fs.exists(table_dir):
                fs.create_text(f"{table_dir}/header.csv", f"{header}\n")
    if not states:
        return []
    reader = spark.read.schema(
        StructType(CALCULATOR_INPUT_SCHEMA.fields + required(INT, "state"))
    ).option("basePath", root)
    written_units = reader.csv(
        [f"{root}/state={state}/table=calculator_input" for state in states],
        **CSV_OPTIONS,
    )
    tables_by_metric = {
        "n_households": households,
        "n_linked": tables["persons"],
        "n_unlinked": tables["unlinked_rows"],
    }
    metric_values = written_units.select(
        "state",
        *alias_columns(n_kept="1", total_agi="agi", recid_checksum="recid * unit_size"),
    )
    for metric, df in (
        tables_by_metric | {"n_rejected": tables["rejected_units"]}
    ).items():
        metric_values = metric_values.unionByName(
            df.select("state", lit(1).alias(metric)), allowMissingColumns=True
        )
    totals = metric_values.groupBy("state").agg(
        *(expr(f"coalesce(sum({name}), 0)") for name in MANIFEST_METRICS)
    )
    return collect_summary(totals, MAX_STATES, "states")
