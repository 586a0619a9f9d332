"""Align the survey and relationship files by row order alone, for cases where a positional join would drift."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from hearthline.execution import run_concurrently
from hearthline.functions.expressions import alias_columns
from hearthline.operators.alignment import SEGMENT_ROW_LIMITS, TARGET_MATCH_RATIO, align
from hearthline.operators.linking import RELATIONSHIP_ID, link_key_parts
from hearthline.operators.ordering import add_row_numbers_to_both
from hearthline.sources.schemas import PERSON_KEY, SURVEY_KEY
from hearthline.sources.tables import save_table, write_csv
from hearthline.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

_RELATIONSHIP_ORDER = ("cbserial", *PERSON_KEY)


def run_file_alignment(
    survey: DataFrame,
    relationships: DataFrame,
    output_dir: str,
    segment_row_limits: tuple[int, ...] = SEGMENT_ROW_LIMITS,
) -> DataFrame:
    """Publish and return ``aligned_persons``: each distinct survey row with its ``row_no`` and its match, if any.

    Rows match only if person number and weight are equal; household IDs are used only for sorting. Where the IDs are
    reliable, ``same_person`` indicates whether a match is correct. Unmatched rows are written as CSV to
    ``unpaired_survey_rows`` and ``unpaired_relationship_rows``. The version metadata records the match count and its
    upper bound.
    """
    (survey, _), (relationships, _) = add_row_numbers_to_both(
        survey.select(*SURVEY_KEY, "pwgtp").distinct(),
        relationships.select(*_RELATIONSHIP_ORDER, "perwt").distinct(),
        SURVEY_KEY,
        _RELATIONSHIP_ORDER,
    )
    alignment = align(
        _encode_alignment_keys(survey, "sporder", "pwgtp"),
        _encode_alignment_keys(relationships, "pernum", "perwt"),
        segment_row_limits,
    )
    if alignment.n_pairs < TARGET_MATCH_RATIO * alignment.most_possible:
        log.warning(
            "found %d pairs, and cannot rule out that there are up to %d",
            alignment.n_pairs,
            alignment.most_possible,
        )

    pairs = alignment.pairs.hint("merge")
    candidates = relationships.withColumnRenamed("row_no", "partner_row_no")
    joined = survey.join(
        candidates.join(pairs, "partner_row_no").hint("merge"), "row_no", "left"
    )
    same_person = struct(*link_key_parts()) == struct(*link_key_parts(*RELATIONSHIP_ID))
    output = joined.select(
        "row_no",
        *SURVEY_KEY,
        "partner_row_no",
        *PERSON_KEY,
        same_person.alias("same_person"),
    )
    unmatched_relationships = candidates.join(
        pairs, "partner_row_no", "left_anti"
    ).withColumnRenamed("partner_row_no", "row_no")
    folder = VersionedFolder(survey.sparkSession, output_dir)
    with folder.publish(
        n_pairs=alignment.n_pairs, most_possible=alignment.most_possible
    ) as draft:
        aligned, *_ = run_concurrently(
            survey.sparkSession,
            lambda: save_table(output, draft.table("aligned_persons")),
            lambda: write_csv(
                survey.join(pairs, "row_no", "left_anti"),
                draft.table("unpaired_survey_rows"),
            ),
            lambda: write_csv(
                unmatched_relationships, draft.table("unpaired_relationship_rows")
            ),
        )
    return aligned


def _encode_alignment_keys(
    df: DataFrame, person_number_col: str, weight_col: str
) -> DataFrame:
    """Pack each row's person number and weight into one integer, or null if the weight is not a valid survey weight."""
    int_weight = f"try_cast({weight_col} AS INT)"
    packed_key = f"shiftleft(CAST({int_weight} AS BIGINT), 32) | ({person_number_col} & {2**32 - 1})"
    return df.select(
        "row_no",
        *alias_columns(
            symbol=f"if({int_weight} = {weight_col} AND {weight_col} >= 0, {packed_key}, NULL)"
        ),
    )
