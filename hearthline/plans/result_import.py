"""Join all columns of the calculator's result files to units and persons, regardless of each file's schema.

Columns are inferred from each file's header and may differ between files. A column containing only numbers and nulls is
cast to double; any other stays a string. Column names are compared case-insensitively, as in Spark.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from hearthline.errors import ResultFileError
from hearthline.execution import materialize, run_concurrently, wide_rows
from hearthline.functions.aggregates import sum_or_zero, sum_where
from hearthline.functions.expressions import alias_columns
from hearthline.parameters import BASELINE
from hearthline.plans.calculator_exchange import Export, validate_record_ids
from hearthline.plans.unit_build import BUCKET_KEY
from hearthline.sources.tables import (
    CSV_OPTIONS,
    save_table,
    create_local_df,
    write_table,
)
from hearthline.sources.versions import VersionedFolder


@dataclass(frozen=True)
class Variable:
    """A column of one scenario's result file, with its source ``name`` and target ``column`` in the imported tables."""

    scenario: str
    name: str
    column: str
    is_numeric: bool


def run_result_import(
    build: Export,
    result_files: Mapping[str, str],
    output_dir: str,
    baseline: str = BASELINE,
) -> DataFrame:
    """Publish the build's ``units`` and ``persons`` with all result columns, and return the published ``figures``.

    ``result_files`` maps each scenario to its CSV path. Columns are named ``<scenario>_<name>``, with a numeric suffix
    on collision, and are listed in the version metadata. Units without a result row and members of rejected units get
    nulls. Raises :class:`ResultFileError` if a file has no ``RECID`` column, or an ID is duplicated or was never exported.
    """
    spark, units, persons = build.spark, build.units(), build.persons()
    highest_recid = build.highest_recid()
    read_tasks = (
        partial(_read_result, spark, path, highest_recid)
        for path in result_files.values()
    )
    used_names, variables = {
        name.lower() for name in (*units.columns, *persons.columns, BUCKET_KEY)
    }, []
    for scenario, result in zip(
        result_files, run_concurrently(spark, *read_tasks), strict=True
    ):
        scenario_variables = [
            Variable(
                scenario,
                name,
                _reserve_unique_name(f"{scenario}_{name}", used_names),
                dtype == "double",
            )
            for name, dtype in result.dtypes[1:]
        ]
        prefixed = result.toDF(
            "recid", *(variable.column for variable in scenario_variables)
        )
        units = units.join(prefixed.hint("merge"), "recid", "left")
        variables += scenario_variables

    metadata = {
        "result_files": dict(result_files),
        "variables": list(map(asdict, variables)),
    }
    with wide_rows(spark), VersionedFolder(spark, output_dir).publish(
        **metadata
    ) as draft:
        units = save_table(units, draft.table("units"))
        results = units.select("taxid", "recid", *map(_values, variables))
        metrics, _ = run_concurrently(
            spark,
            lambda: save_table(
                summarize_variables(units, variables, baseline), draft.table("figures")
            ),
            lambda: write_table(build.persons_with(results), draft.table("persons")),
        )
    return metrics


def summarize_variables(
    units: DataFrame, variables: list[Variable], baseline: str = BASELINE
) -> DataFrame:
    """Return the non-null unit and person counts and the weighted ``total`` per ``scenario`` and ``variable``.

    ``change`` sums the differences from the baseline variable of the same name over units that have both values, and is
    null if there are none. String variables have a total of 0. Each unit uses its head's weight.
    """
    numeric_cols = {
        (v.scenario, v.name.lower()): _values(v) for v in variables if v.is_numeric
    }
    null_double = lit(None).cast("double")

    def build_value_struct(index: int, variable: Variable) -> Column:
        value, baseline_value = (
            numeric_cols.get((scenario, variable.name.lower()), null_double)
            for scenario in (variable.scenario, baseline)
        )
        return struct(
            *alias_columns(
                number=lit(index),
                known=_values(variable).isNotNull(),
                value=value,
                base=baseline_value,
            )
        )

    array_type = (
        "array<struct<number: int, known: boolean, value: double, base: double>>"
    )
    unpivoted = units.select(
        "wt_p",
        "unit_size",
        inline(array(*map(build_value_struct, count(), variables)).cast(array_type)),
    )
    lookup_rows = (
        (index, variable.scenario, variable.name)
        for index, variable in enumerate(variables)
    )
    variable_lookup = create_local_df(
        units.sparkSession, lookup_rows, "number INT, scenario STRING, variable STRING"
    )
    metrics = (
        unpivoted.unionByName(
            variable_lookup.select("number"), allowMissingColumns=True
        )
        .groupBy("number")
        .agg(
            *alias_columns(
                n_units="count_if(known)",
                n_persons=sum_where("known", "unit_size"),
                total=sum_or_zero("wt_p * value"),
                change="sum(wt_p * (value - base))",
            )
        )
    )
    return variable_lookup.join(metrics, "number").drop("number")


def _read_result(spark: SparkSession, path: str, highest_recid: int) -> DataFrame:
    """Return a result file's validated ``recid`` followed by its other columns. The CSV is parsed only once."""
    raw = spark.read.csv(path, mode="FAILFAST", enforceSchema=False, **CSV_OPTIONS)
    fields = {name: col(f"field_{index}") for index, name in enumerate(raw.columns)}
    if (
        recid_name := next((name for name in fields if name.lower() == "recid"), None)
    ) is None:
        raise ResultFileError(f"{path} has no column RECID")
    df = materialize(raw.toDF(*(f"field_{index}" for index in range(len(fields)))))
    recid = fields.pop(recid_name).try_cast("bigint").alias("recid")
    validate_record_ids(df.select(recid), path, highest_recid)
    non_numeric_checks = (
        field.isNotNull() & field.try_cast("double").isNull()
        for field in fields.values()
    )
    _, *non_numeric_counts = df.agg(
        F.count("*"), *map(count_if, non_numeric_checks)
    ).first()
    typed_cols = (
        field if n else field.cast("double")
        for field, n in zip(fields.values(), non_numeric_counts, strict=True)
    )
    return df.select(recid, *typed_cols).toDF("recid", *fields)


def _reserve_unique_name(base_name: str, used_names: set[str]) -> str:
    candidates = chain([base_name], (f"{base_name}_{suffix}" for suffix in count(2)))
    name = next(
        candidate for candidate in candidates if candidate.lower() not in used_names
    )
    used_names.add(name.lower())
    return name


def _values(variable: Variable) -> Column:
    return col(f"`{variable.column.replace('`', '``')}`")
