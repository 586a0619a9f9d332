"""Resolve each person's partner, mother and father pointers.

A pointer is a person number in the same household, or 0 for none. A household has at most 99 distinct
members, so it is collected into one small array, which avoids self-joins and iteration over the table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_intersect,
    array_remove,
    array_union,
    arrays_overlap,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    map_from_arrays,
    map_from_entries,
    struct,
    transform,
    transform_values,
    when,
)

from hearthline.functions.expressions import with_columns, alias_columns
from hearthline.functions.scalars import recode
from hearthline.operators.tabulation import stack_breakdowns
from hearthline.sources.schemas import PERSON_KEY

POINTER_COLUMNS = {"partner": "sploc", "mother": "momloc", "father": "poploc"}


def lookup_relatives(persons: DataFrame, attributes: Mapping[str, str]) -> DataFrame:
    """Add ``partner_<name>``, ``mother_<name>`` and ``father_<name>`` for each name and column in ``attributes``.

    ``persons`` must have one row per person. Unmatched pointers yield nulls.
    """
    entry = struct("pernum", struct(*alias_columns(**attributes)))
    household_map = map_from_entries(
        collect_list(entry).over(Window.partitionBy("serial"))
    )
    relative_columns = {
        f"{relative}_{name}": f"try_element_at(household, nullif({pointer}, 0)).{name}"
        for relative, pointer in POINTER_COLUMNS.items()
        for name in attributes
    }
    return with_columns(
        with_columns(persons, household=household_map), **relative_columns
    ).drop("household")


def pointer_audit(relationships: DataFrame) -> DataFrame:
    """Return one row per invalid pointer, with the first ``problem`` that applies."""
    persons = _aggregate_households(relationships).selectExpr(
        "serial",
        "map_from_arrays(members.pernum, members) AS household",
        "inline(members)",
    )
    pointers = stack_breakdowns(
        persons,
        {name: name for name in POINTER_COLUMNS.values()},
        "pointer_name",
        "target_pernum",
    )
    resolved = with_columns(
        pointers.where("target_pernum != 0"),
        target="try_element_at(household, target_pernum)",
    )
    checks = {
        "self": "target_pernum = pernum",
        "dangling": "target IS NULL",
        "not_mutual": "pointer_name = 'sploc' AND target.sploc != pernum",
        "circular": "pointer_name != 'sploc' AND pernum IN (target.momloc, target.poploc)",
        "same_target": "size(array_remove(array(sploc, momloc, poploc), target_pernum)) < 2",
    }
    audited = resolved.select(
        *PERSON_KEY, "pointer_name", "target_pernum", recode(checks).alias("problem")
    )
    return audited.where("problem IS NOT NULL")


def kinship_groups(relationships: DataFrame) -> DataFrame:
    """Return one row per person with their kinship group (connected component) and ancestor count.

    ``kin_group`` is the group's smallest person number. ``in_cycle`` flags persons who are their own
    ancestor. Self-references and unmatched pointers are ignored.
    """
    members = col("members")
    households = with_columns(
        _aggregate_households(relationships),
        groups=_connected_components(members),
        ancestry=_ancestor_closure(members),
    )
    persons = with_columns(
        households.select("*", explode("members.pernum").alias("pernum")),
        kin="filter(groups, kin -> array_contains(kin, pernum))[0]",
        ancestors="ancestry[pernum]",
    )
    families = "array_distinct(filter(members, member -> array_contains(kin, member.pernum)).famunit)"
    return persons.select(
        *PERSON_KEY,
        *alias_columns(
            kin_group="array_min(kin)",
            group_size="CAST(size(kin) AS BIGINT)",
            n_famunits=f"CAST(size({families}) AS BIGINT)",
            n_ancestors="CAST(size(array_remove(ancestors, pernum)) AS BIGINT)",
            in_cycle="array_contains(ancestors, pernum)",
        ),
    )


def _aggregate_households(relationships: DataFrame) -> DataFrame:
    """Return one row per household with its distinct ``members``. Duplicates are removed before the shuffle."""
    member = struct("pernum", "famunit", *POINTER_COLUMNS.values())
    return relationships.groupBy("serial").agg(collect_set(member).alias("members"))


def _connected_components(members: Column) -> Column:
    """Return connected components as arrays of person numbers, merging those linked by each member's pointers."""

    def merge_components(components: Column, neighbors: Column) -> Column:
        overlapping = F.filter(
            components, lambda component: arrays_overlap(component, neighbors)
        )
        disjoint = F.filter(
            components, lambda component: ~arrays_overlap(component, neighbors)
        )
        return array_append(disjoint, array_union(neighbors, flatten(overlapping)))

    def get_self_and_neighbors(member: Column) -> Column:
        return array_intersect(
            array(member.pernum, member.sploc, member.momloc, member.poploc),
            members.pernum,
        )

    return aggregate(
        transform(members, get_self_and_neighbors),
        array().cast("array<array<int>>"),
        merge_components,
    )


def _ancestor_closure(members: Column) -> Column:
    """Map each person number to all ancestors using Warshall's transitive closure, which terminates even with cycles."""

    def get_parents(member: Column) -> Column:
        return array_intersect(
            array_remove(array(member.momloc, member.poploc), member.pernum),
            members.pernum,
        )

    def propagate_ancestors(ancestry: Column, relative: Column) -> Column:
        def merge_ancestors(_: Column, ancestors: Column) -> Column:
            return when(
                array_contains(ancestors, relative),
                array_union(ancestors, ancestry[relative]),
            ).otherwise(ancestors)

        return transform_values(ancestry, merge_ancestors)

    parents = map_from_arrays(members.pernum, transform(members, get_parents))
    return aggregate(members.pernum, parents, propagate_ancestors)
