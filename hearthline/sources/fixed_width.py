"""Parse fixed-width relationship files using the layout in each extract's codebook.

Field positions are joined to the lines as data, so one scan reads any number of extracts with different layouts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, inline, when
from pyspark.sql.types import StructField

from hearthline.functions.aggregates import pick_where, sum_or_zero
from hearthline.functions.expressions import with_columns, alias_columns
from hearthline.functions.scalars import recode
from hearthline.functions.text import matches, to_number
from hearthline.skew import join_lookup, repartition_if_few_files
from hearthline.sources.codebook import extract_name
from hearthline.sources.schemas import (
    DOUBLE,
    LONG,
    RELATIONSHIP_PERSON_SCHEMA,
    STRING,
    optional,
)

FIELDS = (*RELATIONSHIP_PERSON_SCHEMA, *optional(LONG, "inctot"))
MAX_BROADCAST_LAYOUTS = 20_000
_SOURCE_ID_PATTERN = "[0-9]{13}"
# Outside these ranges, the components of a tax unit ID would overlap or overflow.
_OUT_OF_RANGE = (
    "least(serial, pernum, perwt) <= 0 OR least(famunit, subfam) < 0 OR greatest(pernum, famunit, subfam) > 99"
    f" OR serial >= {10**13}"
)
_FIELD_SPEC = "struct(start_pos, width, decimals)"


def scan_fixed_width(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` as one row per line, with ``extract_name`` and ``line_text``."""
    return spark.read.text(path).select(
        extract_name(), *alias_columns(line_text="value")
    )


def parse_fixed_width(lines_df: DataFrame, layout_df: DataFrame) -> DataFrame:
    """Add ``status``, the relationship file's columns and, where present, total income ``inctot`` to ``lines_df``.

    Blank, truncated, non-numeric and overflowing fields are null. The status is ``no_codebook``,
    ``bad_field`` (a required value is null or out of range; parsed values are retained) or ``ok``.
    """
    field_specs = {
        f"{field.name}_place": _get_field_spec(field.name) for field in FIELDS
    }
    specs_df = layout_df.groupBy("extract_name").agg(
        *alias_columns(described="true", **field_specs)
    )
    raw_df = with_columns(
        _join_layout(lines_df, specs_df, "left"),
        **{f.name: _field_substring_expr(f"{f.name}_place") for f in FIELDS},
    )
    parsed_df = with_columns(
        raw_df, **{field.name: _parse_field(field) for field in FIELDS}
    )

    missing_required = " OR ".join(
        f"{field.name} IS NULL" for field in FIELDS if not field.nullable
    )
    status = recode(
        {
            "no_codebook": "described IS NULL",
            "bad_field": f"{missing_required} OR {_OUT_OF_RANGE}",
        },
        default="ok",
    )
    return parsed_df.select(
        *lines_df.columns, status.alias("status"), *(field.name for field in FIELDS)
    )


def labelled_code_frequencies(lines_df: DataFrame, layout_df: DataFrame) -> DataFrame:
    """Return line counts and population per extract, labelled variable and code. Unlabelled codes get a null label."""
    specs_df = layout_df.groupBy("extract_name").agg(
        *alias_columns(
            perwt_place=_get_field_spec("perwt"),
            labelled=f"collect_list(CASE WHEN size(labels) > 0 THEN struct(var_name, {_FIELD_SPEC} AS place) END)",
        )
    )
    raw_df = with_columns(
        _join_layout(lines_df, specs_df, "inner"),
        perwt=_field_substring_expr("perwt_place"),
    )
    exploded_df = with_columns(
        raw_df, perwt=_parse_field(RELATIONSHIP_PERSON_SCHEMA["perwt"])
    ).select("*", inline("labelled"))
    counts_df = (
        with_columns(exploded_df, text=_field_substring_expr("place"))
        .groupBy("extract_name", "var_name", "text")
        .agg(*alias_columns(n_lines="count(*)", population=sum_or_zero("perwt")))
        .groupBy("extract_name", "var_name", to_number("text").alias("code"))
        .agg(*alias_columns(n_lines="sum(n_lines)", population="sum(population)"))
    )
    labelled_df = counts_df.join(layout_df, ["extract_name", "var_name"]).where(
        "code IS NOT NULL"
    )
    label_cols = alias_columns(code_label="try_element_at(labels, code)")
    return labelled_df.select(
        "extract_name", "var_name", "code", *label_cols, "n_lines", "population"
    )


def _get_field_spec(name: str) -> Column:
    return pick_where(f"var_name = '{name.upper()}'", _FIELD_SPEC)


def _join_layout(lines_df: DataFrame, specs_df: DataFrame, how: str) -> DataFrame:
    return join_lookup(
        repartition_if_few_files(lines_df),
        specs_df,
        ["extract_name"],
        "*",
        how,
        MAX_BROADCAST_LAYOUTS,
    )


def _field_substring_expr(spec_col: str) -> str:
    """Build SQL for the space-trimmed substring of ``line_text`` at ``spec_col``; null if the field is truncated."""
    substring_expr = f"substring(line_text, {spec_col}.start_pos, {spec_col}.width)"
    return f"CASE WHEN length({substring_expr}) = {spec_col}.width THEN trim({substring_expr}) END"


def _parse_field(field: StructField) -> Column:
    """Parse a field from the raw text in the column of the same name."""
    if field.dataType == STRING:
        return when(matches(field.name, _SOURCE_ID_PATTERN), col(field.name))
    number = to_number(field.name, field.dataType)
    return (
        number / expr(f"pow(10, {field.name}_place.decimals)")
        if field.dataType == DOUBLE
        else number
    )
