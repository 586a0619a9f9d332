"""Parse raw survey CSV files whose columns differ from file to file.

Spark's CSV reader applies one column order to all files and does not report why it rejected a line. This module
reads the files as text instead: each header is resolved once, its lines are parsed in parallel with built-in
expressions, and every line gets a status. Multiline fields are not supported.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    expr,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    when,
)
from pyspark.sql.types import StructType

from hearthline.execution import materialize
from hearthline.functions.expressions import with_columns, let, alias_columns
from hearthline.functions.scalars import recode
from hearthline.functions.text import NULL_TEXT, matches
from hearthline.skew import join_lookup, repartition_if_few_files
from hearthline.sources.schemas import SURVEY_PERSON_SCHEMA

# A header is about a kilobyte, far wider than a typical lookup row.
MAX_BROADCAST_HEADERS = 20_000

# From narrowest to widest: a column takes the widest type that any of its values needs.
INFERRED_TYPES = ("empty", "integer", "decimal", "text")

_NULL_VALUES_SQL = f"('', '{NULL_TEXT}')"
# Matches a digit sequence guaranteed to fit in 64 bits, including a sign at the start of a field.
_SHORT_NUMBER_PATTERN = "(?:(?<=,)[+-]|(?<![0-9]))[0-9]{1,18}+(?![0-9])"


@dataclass(frozen=True)
class CsvText:
    """CSV files as ``lines`` (``file_name``, ``line_text``) and ``headers`` (``file_name``, ``header_text``)."""

    lines: DataFrame
    headers: DataFrame

    @classmethod
    def from_lines(cls, lines_df: DataFrame) -> CsvText:
        """Build from a DataFrame of lines, using ``line_no`` 1 of each file as its header."""
        headers_df = lines_df.where("line_no = 1").selectExpr(
            "file_name", "line_text AS header_text"
        )
        return cls(lines_df.select("file_name", "line_text"), headers_df)

    @classmethod
    def from_files(cls, spark: SparkSession, path: str) -> CsvText:
        """Read files from disk. Large files are split, so each header is the first line of its file's first split."""
        lines_df = spark.read.text(path).selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS split_start",
            "value AS line_text",
        )
        first_splits_df = with_columns(
            lines_df.where("split_start = 0"), read_order=monotonically_increasing_id()
        )
        headers_df = first_splits_df.groupBy("file_name").agg(
            *alias_columns(header_text="min_by(line_text, read_order)")
        )
        return cls(lines_df.select("file_name", "line_text"), headers_df)


def split_fields(line_col: str) -> Column:
    """Split the CSV line in ``line_col`` into unquoted, space-trimmed fields.

    Splitting on quotes yields alternating unquoted and quoted segments. Unquoted commas become newlines, which no
    field can contain. An empty segment between two quoted segments is an escaped (doubled) quote. The work is
    therefore done per line and quote rather than per field.
    """

    def unquote(segment: Column, index: Column) -> Column:
        unquoted_segment = when(segment == "", '"').otherwise(
            replace(segment, lit(","), lit("\n"))
        )
        return when(index % 2 == 1, segment).otherwise(unquoted_segment)

    def split_on_newlines(text: Column) -> Column:
        return when(text.contains(" "), split(text, " *+\n *+")).otherwise(
            split(text, "\n")
        )

    segments = expr(f"""split(concat(' ', {line_col}, ' '), '"')""")
    return let(trim(array_join(transform(segments, unquote), "")), split_on_newlines)


@dataclass(frozen=True)
class _ColumnGroup:
    """Columns sharing a type and nullability, extracted, cast and validated as an array to keep the query plan small."""

    data_type: str
    nullable: bool
    names: list[str]

    @property
    def values(self) -> str:
        return f"{'optional' if self.nullable else 'required'}_{self.data_type}s"

    @property
    def places(self) -> str:
        return f"{self.values}_places"

    @property
    def texts(self) -> str:
        return f"{self.values}_texts"

    def find_places(self) -> str:
        quoted_names = ", ".join(f"'{name}'" for name in self.names)
        return f"transform(array({quoted_names}), name -> CAST(array_position(names, name) - 1 AS INT))"

    def pick_texts(self) -> str:
        if self.nullable or self.data_type == "string":
            return f"transform({self.places}, i -> if(get(fields, i) IN {_NULL_VALUES_SQL}, NULL, get(fields, i)))"
        # Required numbers make up most of a line and are rarely missing. Unroll for codegen; lambdas are interpreted.
        return f"array({', '.join(f'get(fields, {self.places}[{index}])' for index in range(len(self.names)))})"

    def cast_values(self) -> str:
        return f"try_cast({self.texts} AS ARRAY<{self.data_type}>)"

    def has_null(self) -> str:
        return f"exists({self.values}, value -> value IS NULL)"

    def has_bad_number(self) -> str:
        """Build a SQL predicate that detects failed casts and invalid characters the cast ignores, such as tabs."""
        non_null_texts = f"filter({self.texts}, text -> text NOT IN {_NULL_VALUES_SQL})"
        cast_failed = f"size(array_compact({self.values})) < size({non_null_texts})"
        return f"if({self.has_null()}, {cast_failed} OR {_has_non_integer_character(non_null_texts)}, {_has_non_integer_character(self.texts)})"


def parse_survey_csv(
    csv_text: CsvText, schema: StructType = SURVEY_PERSON_SCHEMA
) -> DataFrame:
    """Parse each data line into ``file_name``, ``line_text``, ``status`` and a ``record`` struct matching ``schema``.

    Header matching is case-insensitive; unknown columns are ignored and missing ones are null. The status is
    ``bad_field_count``, ``bad_number``, ``missing_value`` or ``ok``, and ``record`` is null unless it is ``ok``.
    The schema may contain string and integer types.
    """
    groups = _column_groups(schema)
    headers_df = with_columns(
        csv_text.headers, names=transform(split_fields("header_text"), lower)
    ).select(
        "file_name",
        "header_text",
        *alias_columns(
            n_columns="size(names)", **{g.places: g.find_places() for g in groups}
        ),
    )
    lines_df = with_columns(
        _get_data_lines(csv_text.lines, headers_df), fields=split_fields("line_text")
    )
    raw_df = with_columns(
        lines_df, **{group.texts: group.pick_texts() for group in groups}
    )
    parsed_df = with_columns(
        raw_df, **{group.values: group.cast_values() for group in groups}
    )

    error_conditions = {
        "bad_field_count": ["size(fields) != n_columns"],
        "bad_number": [
            group.has_bad_number() for group in groups if group.data_type != "string"
        ],
        "missing_value": [group.has_null() for group in groups if not group.nullable],
    }
    status = recode(
        {
            error: " OR ".join(conditions)
            for error, conditions in error_conditions.items()
            if conditions
        },
        default="ok",
    )
    field_exprs = {
        name: f"{group.values}[{index}] AS {name}"
        for group in groups
        for index, name in enumerate(group.names)
    }
    record_expr = f"CASE WHEN status = 'ok' THEN struct({', '.join(field_exprs[name] for name in schema.names)}) END"
    return with_columns(parsed_df, status=status).select(
        "file_name", "line_text", "status", *alias_columns(record=record_expr)
    )


def infer_csv_schema(csv_text: CsvText) -> DataFrame:
    """Return the inferred type, non-null count and null count for each file and column.

    All lines whose field count matches the header are used, so a single outlier widens the type.
    """
    headers_df = materialize(
        with_columns(csv_text.headers, names=split_fields("header_text"))
    )
    lines_df = _get_data_lines(
        csv_text.lines,
        headers_df.select(
            "file_name", "header_text", *alias_columns(n_columns="size(names)")
        ),
    )
    # Normalizing short numbers to 0 preserves field types and collapses most of a file's lines into a few patterns.
    lines_by_pattern = lines_df.groupBy(
        "file_name",
        "n_columns",
        regexp_replace("line_text", _SHORT_NUMBER_PATTERN, "0").alias("shape"),
    )
    values_df = with_columns(
        lines_by_pattern.count(), fields=split_fields("shape")
    ).selectExpr(
        "file_name",
        "count",
        "posexplode(if(size(fields) = n_columns, fields, NULL)) AS (place, value)",
    )
    type_conditions = {
        "empty": f"value IN {_NULL_VALUES_SQL}",
        "integer": matches("value", "[+-]?[0-9]+")
        & expr("try_cast(value AS BIGINT) IS NOT NULL"),
        "decimal": matches("value", r"[+-]?[0-9]+(?:\.[0-9]+)?"),
        "text": "true",
    }
    type_rank = recode(
        {
            INFERRED_TYPES.index(name): condition
            for name, condition in type_conditions.items()
        }
    )
    type_counts_df = values_df.groupBy(
        "file_name", "place", type_rank.alias("width")
    ).agg(*alias_columns(count="sum(count)"))
    columns_df = headers_df.select(
        "file_name", posexplode("names").alias("place", "column_name")
    )
    return (
        columns_df.join(type_counts_df, ["file_name", "place"], "left")
        .groupBy("file_name", *alias_columns(column_no="place + 1"), "column_name")
        .agg(
            *alias_columns(
                inferred_type=get(
                    lit(list(INFERRED_TYPES)), expr("coalesce(max(width), 0)")
                ),
                n_values="sum(if(width > 0, count, 0))",
                n_nulls="sum(if(width = 0, count, 0))",
            )
        )
    )


def _has_non_integer_character(array_expr: str) -> str:
    return f"array_join({array_expr}, '') RLIKE '[^0-9+-]'"


def _column_groups(schema: StructType) -> list[_ColumnGroup]:
    names_by_group = defaultdict(list)
    for field in schema:
        names_by_group[field.dataType.simpleString(), field.nullable].append(field.name)
    return [
        _ColumnGroup(*group_key, names) for group_key, names in names_by_group.items()
    ]


def _get_data_lines(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Join each line to its file's header, dropping empty lines and lines identical to the header."""
    non_empty_df = repartition_if_few_files(lines_df).where("line_text != ''")
    joined_df = join_lookup(
        non_empty_df,
        headers_df,
        ["file_name"],
        "line_text",
        "inner",
        MAX_BROADCAST_HEADERS,
    )
    return joined_df.where("line_text != header_text")
