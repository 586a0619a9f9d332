"""Link the survey, relationship and poverty files into one table of persons.

The files share no id as such. The link key is the survey year and household number, which are the first
four and last seven characters of each file's household id, with the person number.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr, lit, nullif, struct

from hearthline.errors import LinkError
from hearthline.execution import materialize, run_concurrently
from hearthline.functions.expressions import Expression, with_columns, alias_columns
from hearthline.functions.money import net_cents
from hearthline.functions.replicates import (
    REPLICATE_COLUMNS,
    packed_weights,
    unpacked_weights,
    with_packed_weights,
)
from hearthline.functions.scalars import recode
from hearthline.key_list import KeyList
from hearthline.operators.ordering import zip_by_order
from hearthline.skew import join_lookup, deduplicate_hot_key_rows
from hearthline.sources import schemas
from hearthline.sources.person_files import PersonFiles
from hearthline.sources.schemas import BENEFITS, COSTS, PERSON_KEY, SURVEY_KEY

IN_HOUSING_UNIT = "contains(serialno, 'HU')"
LINK_KEY_COLUMNS = ("survey_year", "household_no", "pernum")
RELATIONSHIP_ID = ("cbserial", "pernum")
_DEFERRED_COLUMNS = ("serialno", *REPLICATE_COLUMNS)
# A link id without its person number. At most 100 link ids share one.
HOUSEHOLD_LINK_KEY = "link_id DIV 100"
_SURVEY_COLUMNS = {
    name: name
    for name in schemas.SURVEY_PERSON_SCHEMA.names
    if name not in ("st", *_DEFERRED_COLUMNS)
}
_RELATIONSHIP_COLUMNS = {
    name: name for name in schemas.RELATIONSHIP_PERSON_SCHEMA.names
} | {"survey_year": "left(cbserial, 4)"}

# The name under which reports list each file.
TABLE_NAMES = ("acs_person", "ipums_person", "spm_person")
# Stands for the key of every row outside a housing unit. No real link id is 0.
_MISSING_KEY = "0L"


def link_key_parts(
    household_id: str = "serialno", person_no: str = "sporder"
) -> list[Column]:
    """The link key as three readable columns. The defaults suit the survey and poverty files."""
    return alias_columns(
        survey_year=f"left({household_id}, 4)",
        household_no=f"right({household_id}, 7)",
        pernum=person_no,
    )


def link_id(household_id: str = "serialno", person_no: str = "sporder") -> Column:
    """The link key as one number, which shuffles and sorts in about half the time of its parts.

    A well-formed key is its digits, behind a 1 that protects leading zeros. A damaged one, with a stray
    character or a person number outside two digits, is a 63-bit hash of its parts and negative.
    """
    year = f"left({household_id}, 4)"
    number = f"right({household_id}, 7)"
    digits = f"try_cast(concat('1', {year}, {number}, '00') AS BIGINT) + {person_no}"
    hashed = f"xxhash64({year}, {number}, {person_no}) | shiftleft(1L, 63)"
    return expr(
        f"coalesce(CASE WHEN {person_no} >= 0 AND {person_no} <= 99 THEN {digits} END, {hashed})"
    )


def drop_group_quarters(rows: DataFrame) -> DataFrame:
    """Keep the survey or poverty rows of persons who live in housing units."""
    return rows.where(IN_HOUSING_UNIT)


def get_linkable_by_serialno(rows: DataFrame, **values: Expression) -> DataFrame:
    """One row, with ``values``, per ``link_id`` that names a single person of the survey or poverty file."""
    return _drop_ambiguous_keys(_deduplicate_by_serialno(rows, **values))


def link_respondents(files: PersonFiles) -> DataFrame:
    """One row per person found exactly once in both the survey and the relationship file."""
    return join_on_link_id(
        _drop_ambiguous_keys(_deduplicate_relationships(files)),
        _drop_ambiguous_keys(_deduplicate_survey(files)),
    )


def link_persons(files: PersonFiles) -> DataFrame:
    """One row per person found exactly once in each file, without group quarters. Row order plays no part.

    A person has the columns of all three rows, with ``st`` from the poverty file, except for the bulky ones
    that :func:`with_file_columns` adds. ``pretax_cents``, their SPM unit's resources before federal tax, is
    added up at the scan, so that one column travels in place of nine.
    """
    return join_on_link_id(
        link_respondents(files), _drop_ambiguous_keys(_deduplicate_poverty(files))
    )


def compute_link_outcomes(files: PersonFiles) -> DataFrame:
    """One row per ``link_id`` of any file, from one aggregate of each: a person, or the ``reason`` why there is none.

    Where the reason, such as ``missing from spm_person``, is null, the row is one of :func:`link_persons`.
    """
    by_key = (
        _deduplicate_survey(files),
        _deduplicate_relationships(files),
        _deduplicate_poverty(files),
    )
    survey, relationships, poverty = (
        rows.withColumnRenamed("sole", table)
        for rows, table in zip(by_key, TABLE_NAMES, strict=True)
    )
    faults = (
        recode({f"missing from {t}": f"{t} IS NULL", f"ambiguous in {t}": f"NOT {t}"})
        for t in TABLE_NAMES
    )
    keys = join_on_link_id(
        join_on_link_id(relationships, survey, "full"), poverty, "full"
    )
    return with_columns(keys, reason=nullif(concat_ws("; ", *faults), lit(""))).drop(
        *TABLE_NAMES
    )


def link_full_rows(
    files: PersonFiles, groups: Mapping[str, Expression], n_partitions: int
) -> DataFrame:
    """:func:`link_persons` with the bulky columns too, in one shuffle that leaves them partitioned by ``groups``.

    ``groups`` defines further columns, which must be equal in all rows of a ``link_id``. The replicate weights are
    still in one column, for :func:`~hearthline.functions.replicates.with_weight_columns`.
    """
    survey, relationships, poverty = TABLE_NAMES

    def keyed(
        table: str,
        rows: DataFrame,
        key: Column,
        identity: str,
        values: dict[str, Expression],
    ) -> DataFrame:
        content = {
            f"{table}_id": identity,
            f"{table}_row": struct(*alias_columns(**values)),
        }
        return deduplicate_hot_key_rows(
            with_columns(rows, link_id=key), "link_id"
        ).select("link_id", *alias_columns(**groups, **content))

    weighted = with_packed_weights(drop_group_quarters(files.survey))
    answers = _SURVEY_COLUMNS | {"weights": "weights"}
    parts = run_concurrently(
        weighted.sparkSession,
        partial(keyed, survey, weighted, link_id(), "serialno", answers),
        partial(
            keyed,
            relationships,
            files.relationships,
            link_id(*RELATIONSHIP_ID),
            "serial",
            _RELATIONSHIP_COLUMNS,
        ),
        partial(
            keyed,
            poverty,
            drop_group_quarters(files.poverty),
            link_id(),
            "serialno",
            _poverty_columns(),
        ),
    )
    rows = reduce(
        lambda upper, lower: upper.unionByName(lower, allowMissingColumns=True), parts
    )
    by_key = (
        rows.repartition(n_partitions, *groups)
        .groupBy("link_id", *groups)
        .agg(
            *alias_columns(
                serialno=f"min({survey}_id)",
                **{
                    table: f"min({table}_id) = max({table}_id)" for table in TABLE_NAMES
                },
                **{
                    f"{table}_row": f"any_value({table}_row, true)"
                    for table in TABLE_NAMES
                },
            )
        )
    )
    linked = by_key.where(" AND ".join(TABLE_NAMES))
    return linked.select(
        *groups, "link_id", "serialno", *(f"{table}_row.*" for table in TABLE_NAMES)
    )


def _deduplicate_survey(files: PersonFiles) -> DataFrame:
    return _deduplicate_by_serialno(files.survey, **_SURVEY_COLUMNS)


def _deduplicate_relationships(files: PersonFiles) -> DataFrame:
    return _deduplicate_by_key(
        files.relationships,
        link_id(*RELATIONSHIP_ID),
        "serial",
        **_RELATIONSHIP_COLUMNS,
    )


def _deduplicate_poverty(files: PersonFiles) -> DataFrame:
    return _deduplicate_by_serialno(files.poverty, **_poverty_columns())


def _poverty_columns() -> dict[str, Expression]:
    means = {
        name: name
        for name in schemas.POVERTY_PERSON_SCHEMA.names
        if name not in SURVEY_KEY
    }
    return means | {"pretax_cents": net_cents(["spm_totval", *BENEFITS], COSTS)}


def _deduplicate_by_serialno(rows: DataFrame, **values: Expression) -> DataFrame:
    """Ids are compared by hash to keep the aggregate hash-based."""
    return _deduplicate_by_key(
        drop_group_quarters(rows), link_id(), "xxhash64(serialno)", **values
    )


def _deduplicate_by_key(
    rows: DataFrame, key: Column, identity: str, **values: Expression
) -> DataFrame:
    """One row per ``link_id``, with ``values`` and whether the key names a ``sole`` identity in ``rows``.

    The aggregate drops copies before the shuffle, however many there are. Unread values are pruned at the scan.
    """
    gathered = {
        name: f"max({value})" if isinstance(value, str) else F.max(value)
        for name, value in values.items()
    }
    keys = with_columns(rows, link_id=key).groupBy("link_id")
    return keys.agg(
        *alias_columns(sole=f"min({identity}) = max({identity})", **gathered)
    )


def _drop_ambiguous_keys(by_key: DataFrame) -> DataFrame:
    return by_key.where("sole").drop("sole")


def join_on_link_id(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``link_id`` by merging. Both sides grow with the data, and their aggregates have partitioned them."""
    return left.join(right.hint("merge"), "link_id", how)


def with_replicate_weights(persons: DataFrame, survey: DataFrame) -> DataFrame:
    """Add ``serialno`` and the packed ``weights`` to rows that carry a linked person's ``link_id``.

    The weights are most of a person's bytes. Joining them last keeps them out of the unit build's shuffles and sorts.
    """
    weights = drop_group_quarters(survey).select(
        "serialno", *alias_columns(link_id=link_id(), weights=packed_weights())
    )
    return join_on_link_id(persons, weights.dropDuplicates(["link_id"]))


def with_file_columns(persons: DataFrame, survey: DataFrame) -> DataFrame:
    """Complete linked persons for writing, with ``serialno`` and the 80 replicate weights as columns."""
    return (
        with_replicate_weights(persons, survey)
        .selectExpr("*", *unpacked_weights("weights"))
        .drop("weights")
    )


def check_one_to_one(persons: DataFrame) -> None:
    """Raise :class:`LinkError` if one person of the relationship file was linked under several keys."""
    if repeated := persons.groupBy(*PERSON_KEY).count().where("count > 1").first():
        raise LinkError(
            f"person {repeated.pernum} of household {repeated.serial} links to {repeated['count']} records"
        )


def union_source_rows(files: PersonFiles) -> DataFrame:
    """Every input row's ``source_table``, own ``household_id``, ``in_housing_unit`` flag and link key."""

    def described(
        rows: DataFrame, table: str, source_id: tuple[str, ...], **details: str
    ) -> DataFrame:
        columns = alias_columns(
            source_table=lit(table), **details, link_id=link_id(*source_id)
        )
        return rows.select(*columns, *link_key_parts(*source_id))

    by_serialno = {"household_id": "serialno", "in_housing_unit": IN_HOUSING_UNIT}
    by_serial = {"household_id": "CAST(serial AS STRING)", "in_housing_unit": "true"}
    survey, relationships, poverty = TABLE_NAMES
    return (
        described(files.survey, survey, SURVEY_KEY, **by_serialno)
        .union(
            described(files.relationships, relationships, RELATIONSHIP_ID, **by_serial)
        )
        .union(described(files.poverty, poverty, SURVEY_KEY, **by_serialno))
    )


def get_unlinked_keys(outcomes: DataFrame) -> DataFrame:
    """Each ``link_id`` of :func:`link_outcomes` that gives no person, with the ``reason``."""
    return outcomes.where("reason IS NOT NULL").select("link_id", "reason")


def unlinked_rows(files: PersonFiles, outcomes: DataFrame | None = None) -> DataFrame:
    """Each distinct input row that became no linked person, by file, id and link key, with the ``reason``.

    Pass the files' stored :func:`link_outcomes` if there are any. Only unlinked rows are shuffled, without copies.
    """
    keys = materialize(
        get_unlinked_keys(
            compute_link_outcomes(files) if outcomes is None else outcomes
        )
    )
    no_key = keys.sparkSession.range(0, 1, numPartitions=1).selectExpr(
        _MISSING_KEY, "'not a housing unit'"
    )
    reasons = keys.union(no_key)
    rows = with_columns(
        union_source_rows(files),
        link_id=f"if(in_housing_unit, link_id, {_MISSING_KEY})",
    )
    lost = KeyList(reasons, "link_id").sift(rows).distinct()
    explained = join_lookup(
        lost, reasons, ["link_id"], spread_by="household_id", how="inner"
    )
    return explained.select("source_table", "household_id", *LINK_KEY_COLUMNS, "reason")


def prefilter_by_serialno(rows: DataFrame, link_ids: KeyList) -> DataFrame:
    """The survey or poverty rows with ``link_ids``, and at most a few others, found without a shuffle."""
    return link_ids.sift(with_columns(rows, link_id=link_id())).drop("link_id")


def filter_files_by_link_ids(files: PersonFiles, link_ids: KeyList) -> PersonFiles:
    """Files in which ``link_ids`` link exactly as they do in the whole files, and no other key links.

    A person needs a row in each file, so it is enough to cut the narrowest one exactly.
    """
    relationships = link_ids.keep(
        with_columns(files.relationships, link_id=link_id(*RELATIONSHIP_ID))
    ).drop("link_id")
    survey, poverty = (
        prefilter_by_serialno(rows, link_ids) for rows in (files.survey, files.poverty)
    )
    return PersonFiles(survey, relationships, poverty)


def paste_by_position(
    survey: DataFrame, relationships: DataFrame, strict: bool = False
) -> DataFrame:
    """Pair two person files by sorted position, the fallback when they share no key.

    ``same_person`` shows where that goes wrong: one missing row shifts every pair after it.
    """
    relationship_order = ("cbserial", *PERSON_KEY)
    pairs = zip_by_order(
        survey.select(*SURVEY_KEY).distinct(),
        relationships.select(*relationship_order).distinct(),
        SURVEY_KEY,
        relationship_order,
        strict,
    )
    same_person = struct(*link_key_parts()) == struct(*link_key_parts(*RELATIONSHIP_ID))
    return pairs.select(
        "row_no", *SURVEY_KEY, *PERSON_KEY, same_person.alias("same_person")
    )
