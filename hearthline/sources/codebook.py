"""Parse Data Documentation Initiative (DDI) XML codebooks, which define the layout of fixed-width extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_compact, explode_outer, expr, flatten, from_xml

from hearthline.functions.expressions import alias_columns

# The subset of the document to parse. XML attributes are prefixed with an underscore.
_XML_SCHEMA = """
    dataDscr ARRAY<STRUCT<var: ARRAY<STRUCT<
        _name: STRING,
        _dcml: STRING,
        location: STRUCT<_StartPos: STRING, _width: STRING>,
        labl: STRING,
        catgry: ARRAY<STRUCT<catValu: STRING, labl: STRING>>
    >>>>
"""
_XML_OPTIONS = {"mode": "FAILFAST", "ignoreSurroundingSpaces": "true"}


def extract_name() -> Column:
    """Return the ``extract_name`` column: the input file name up to the first dot."""
    return expr("substring_index(_metadata.file_name, '.', 1) AS extract_name")


def scan_codebooks(spark: SparkSession, path: str) -> DataFrame:
    """Read each XML file under ``path`` as one row with ``extract_name`` and ``xml_text``."""
    return spark.read.text(path, wholetext=True).select(
        extract_name(), *alias_columns(xml_text="value")
    )


def parse_codebooks(codebooks: DataFrame) -> DataFrame:
    """Parse codebooks into a layout table with one row per extract and variable.

    Each row has the variable's position, implied decimals, title and ``labels``. ``start_pos`` is a 1-based character
    position. ``labels`` maps each documented code to its label, sorted by code.
    A codebook with no variables yields one row with a null ``var_name``. A malformed document fails the job.
    """
    document = from_xml("xml_text", _XML_SCHEMA, _XML_OPTIONS)
    variable = explode_outer(flatten(array_compact(document.dataDscr.var)))
    variables = codebooks.select("extract_name", variable.alias("var"))
    entries_expr = "transform(coalesce(var.catgry, array()), c -> struct(CAST(c.catValu AS BIGINT), coalesce(c.labl, '')))"
    return variables.select(
        "extract_name",
        *alias_columns(
            var_name="var._name",
            start_pos="CAST(var.location._StartPos AS INT)",
            width="CAST(var.location._width AS INT)",
            decimals="coalesce(CAST(var._dcml AS INT), 0)",
            title="var.labl",
            labels=f"map_from_entries(array_sort({entries_expr}))",
        ),
    )


def describe_layout(layout: DataFrame) -> DataFrame:
    """Flatten the layout, replacing ``labels`` with ``n_labels`` and a ``code=label|code=label`` string."""
    labels_expr = "array_join(transform(map_entries(labels), label -> concat(label.key, '=', label.value)), '|')"
    label_cols = alias_columns(
        n_labels="size(labels)",
        value_labels=f"CASE WHEN size(labels) > 0 THEN {labels_expr} END",
    )
    return layout.where("var_name IS NOT NULL").select("*", *label_cols).drop("labels")
