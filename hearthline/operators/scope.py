"""Cut the inputs down to what one state or area needs, before anything is shuffled.

Only the poverty file says where a person lives, and a filter on it cannot pass the link or the household
windows by itself. So the ids that matter are listed from narrow scans, and the other scans are cut down to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from hearthline.functions.expressions import with_columns
from hearthline.functions.groups import in_area
from hearthline.key_list import KeyList
from hearthline.operators.linking import (
    RELATIONSHIP_ID,
    link_id,
    filter_files_by_link_ids,
)
from hearthline.parameters import Area
from hearthline.sources.person_files import PersonFiles


def filter_files_by_state(files: PersonFiles, state: int | None) -> PersonFiles:
    """Files that link only the persons whom the poverty file places in ``state``. ``None`` keeps all."""
    return (
        files
        if state is None
        else scope_to_persons(files, col("st") == state).in_state(state)
    )


def scope_to_persons(files: PersonFiles, condition: Column) -> PersonFiles:
    """Enough of the files to link every person whose poverty row meets ``condition``."""
    return filter_files_by_link_ids(
        files,
        KeyList(
            with_columns(files.poverty.where(condition), link_id=link_id()), "link_id"
        ),
    )


def scope_to_households(
    files: PersonFiles, link_ids: KeyList
) -> tuple[PersonFiles, KeyList]:
    """Enough of the files to form the tax units of the persons with ``link_ids``, and their households' serials."""
    roster = files.relationships.select(
        "serial", link_id(*RELATIONSHIP_ID).alias("link_id")
    )
    serials = KeyList(link_ids.keep(roster), "serial")
    return (
        filter_files_by_link_ids(files, KeyList(serials.keep(roster), "link_id")),
        serials,
    )


def scope_to_area(
    files: PersonFiles, results: DataFrame, area: Area
) -> tuple[PersonFiles, DataFrame]:
    """Enough of the files and results to find the resources of every person in ``area``.

    That is more than its residents. Their SPM units may have members elsewhere, whose taxes count, and
    whose tax units depend on everybody in their own households.
    """
    sharers = files.poverty.select("spm_id", link_id().alias("link_id"))
    spm_ids = KeyList(files.poverty.where(in_area(area)), "spm_id")
    households, serials = scope_to_households(
        files, KeyList(spm_ids.keep(sharers), "link_id")
    )
    return households, serials.sift(results)
