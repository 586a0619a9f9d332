"""Recover persons dropped by the exact-key join by matching the unlinked records.

Each unlinked survey person is matched to one unlinked record in the relationship file and one in the
poverty file, using the first of two methods that succeeds:

``key``
    The ids match ignoring case and padding, and for the poverty file so do age and state. Among multiple
    candidates the one nearest in weight is chosen. Ties, which are duplicate deliveries of the same
    person, are broken by lowest id.
``household``
    The ids differ, but exactly one unlinked household on each side, in the same year, has the same members
    with the same attributes: age and state, or the rounded weight for the relationship file. Single-person
    households carry too little identifying information and are never matched this way.

Every match must also agree in weight, within a tolerance. Both methods group by their join keys, so each
record has at most one candidate and is matched at most once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, min_by, struct, xxhash64

from hearthline.execution import materialize, run_concurrently
from hearthline.functions.expressions import with_columns, alias_columns
from hearthline.key_list import KeyList
from hearthline.operators import linking
from hearthline.operators.linking import (
    IN_HOUSING_UNIT,
    LINK_KEY_COLUMNS,
    RELATIONSHIP_ID,
    link_key_parts,
    link_id,
)
from hearthline.sources.person_files import PersonFiles
from hearthline.sources.schemas import SURVEY_KEY

MIN_HOUSEHOLD_SIZE = 2
# Allow a tolerance because the files adjust the same weight slightly differently.
_WEIGHT_MATCH_CONDITION = (
    "abs(own.weight - other.weight) <= greatest(1.5D, 0.05D * own.weight)"
)
_NORMALISED_ID = r"upper(regexp_replace(serialno, '\\s', ''))"


def match_unlinked_records(files: PersonFiles) -> DataFrame:
    """Return one row per recovered person, with their id in each of the three files and the match methods used."""
    survey, relationships, poverty = _get_unlinked_records(files)
    relationship_matches, poverty_matches = run_concurrently(
        survey.sparkSession,
        lambda: _match_one_to_one(
            survey, relationships, with_key=[], traits=["whole_weight"]
        ),
        lambda: _match_one_to_one(
            survey, poverty, with_key=["st", "age"], traits=["st", "age"]
        ),
    )
    survey_columns = alias_columns(serialno="own.household", sporder="own.pernum")
    relationship_columns = alias_columns(
        serial="other.household",
        pernum="other.pernum",
        perwt="other.weight",
        relationship_match="method",
    )
    poverty_columns = alias_columns(
        spm_serialno="other.household",
        spm_id="other.spm_id",
        st="other.st",
        age="other.age",
        poverty_match="method",
    )
    return relationship_matches.select(*survey_columns, *relationship_columns).join(
        poverty_matches.select(*survey_columns, *poverty_columns), list(SURVEY_KEY)
    )


def _get_unlinked_records(files: PersonFiles) -> list[DataFrame]:
    """Return each file's deduplicated unlinked records, with normalised link keys."""
    unlinked_keys = KeyList(
        linking.get_unlinked_keys(linking.compute_link_outcomes(files)), "link_id"
    )

    def get_unlinked_by_serialno(df: DataFrame, **traits: str) -> DataFrame:
        columns = [
            *link_key_parts(_NORMALISED_ID),
            *alias_columns(household="serialno", link_id=link_id(), **traits),
        ]
        malformed = df.where(
            f"NOT {IN_HOUSING_UNIT} AND NOT contains(upper(serialno), 'GQ')"
        ).select(*columns)
        unlinked = unlinked_keys.keep(df.where(IN_HOUSING_UNIT).select(*columns))
        return materialize(unlinked.unionByName(malformed).drop("link_id").distinct())

    def get_unlinked_by_serial(df: DataFrame, **traits: str) -> DataFrame:
        columns = alias_columns(
            household="serial", link_id=link_id(*RELATIONSHIP_ID), **traits
        )
        unlinked = unlinked_keys.keep(
            df.select(*link_key_parts("trim(cbserial)", "pernum"), *columns)
        )
        return materialize(unlinked.drop("link_id").distinct())

    return run_concurrently(
        files.survey.sparkSession,
        lambda: get_unlinked_by_serialno(
            files.survey,
            st="st",
            age="agep",
            weight="pwgtp",
            whole_weight="rint(pwgtp)",
        ),
        lambda: get_unlinked_by_serial(
            files.relationships, weight="perwt", whole_weight="rint(perwt)"
        ),
        lambda: get_unlinked_by_serialno(
            files.poverty, st="st", age="age", weight="wt", spm_id="spm_id"
        ),
    )


def _match_one_to_one(
    left: DataFrame, right: DataFrame, with_key: Sequence[str], traits: Sequence[str]
) -> DataFrame:
    """Return one-to-one matches as the structs ``own`` (left) and ``other`` (right), with the match ``method``."""
    blocking_key = [*LINK_KEY_COLUMNS, *with_key]
    left = with_columns(left, own=struct(*left.columns))
    right = with_columns(right, other=struct(*right.columns))

    candidates = (
        left.groupBy(*blocking_key)
        .agg(min_by("own", "household").alias("own"))
        .join(right, blocking_key)
    )
    nearest = "min_by(other, struct(abs(own.weight - other.weight), other.household))"
    key_matches = materialize(
        candidates.where(_WEIGHT_MATCH_CONDITION)
        .groupBy(*blocking_key, "own")
        .agg(*alias_columns(other=nearest))
    )
    left_unmatched = _filter_unique_households(
        left.join(key_matches, blocking_key, "left_anti"), traits, "own"
    )
    right_unmatched = _filter_unique_households(
        right.join(key_matches, blocking_key, "left_anti"), traits, "other"
    )
    household_matches = left_unmatched.join(
        right_unmatched, ["survey_year", "make_up", "pernum"]
    )
    pairs = key_matches.selectExpr("own", "other", "'key' AS method")
    return pairs.union(
        household_matches.selectExpr("own", "other", "'household' AS method")
    ).where(_WEIGHT_MATCH_CONDITION)


def _filter_unique_households(
    records: DataFrame, traits: Sequence[str], struct_column: str
) -> DataFrame:
    """Keep records of multi-person households whose hash of member ``traits`` (``make_up``) is unique in their year."""
    households = (
        records.groupBy("survey_year", "household")
        .agg(
            *alias_columns(
                make_up=bit_xor(xxhash64("pernum", *traits)), size="count(*)"
            )
        )
        .where(col("size") >= MIN_HOUSEHOLD_SIZE)
        .groupBy("survey_year", "make_up")
        .agg(*alias_columns(household="min(household)", n_alike="count(*)"))
        .where("n_alike = 1")
    )
    return records.join(households, ["survey_year", "household"]).select(
        "survey_year", "make_up", "pernum", struct_column
    )
