"""Tests for fuzzy matching of mistyped household IDs on synthetic data: indexing, assignment, weight fitting and the recovery job."""

from __future__ import annotations

import re
from itertools import product
from random import Random

import pytest

from hearthline.models.match_weights import fit_match_weights
from hearthline.models.recovery_effect import poverty_rates_with_recovered_persons
from hearthline.models.stray_households import HouseholdMatcher
from hearthline.operators.assignment import assign_one_to_one
from hearthline.operators.linking import link_persons
from hearthline.operators.near_keys import find_near_key_pairs
from hearthline.plans.stray_recovery import run_unmatched_household_recovery
from hearthline.sources.person_files import PersonFiles
from hearthline.sources.schemas import POVERTY_PERSON_SCHEMA, SURVEY_PERSON_SCHEMA
from hearthline.sources.versions import VersionedFolder
from tests.support.frames import (
    assert_same_rows,
    read_csv_rows,
    make_df,
    records,
    stored_plans,
    to_sorted_tuples,
)
from tests.support.households import make_person, result, write_person_tables


def make_household(
    serial: int, *ages: int, weight: int = 10, **overrides
) -> list[dict]:
    return [
        make_person(serial, pernum, age, weight=weight, **overrides)
        for pernum, age in enumerate(ages, start=1)
    ]


def number(serial: int) -> str:
    return f"2018HU{serial:07d}"


@pytest.mark.parametrize(("max_wrong", "prefix"), [(2, 2), (1, 0)])
def test_near_key_index_matches_brute_force_search(spark, max_wrong, prefix):
    rng = Random(max_wrong)

    def generate_keys() -> list[tuple]:
        lengths = rng.choices((0, 1, 5, 13, 30), k=150)
        keys = [
            "".join(rng.choices("0é😀", (max(n - 2, 1), 1, 1), k=n)) for n in lengths
        ]
        return [(key, rng.choice((1, 1, 2, None))) for key in (*keys, None)]

    left_rows = generate_keys()
    right_rows = generate_keys()
    expected = set()
    for (left_key, left_state), (right_key, right_state) in product(
        left_rows[:-1], right_rows[:-1]
    ):
        if (
            left_state
            and left_state == right_state
            and len(left_key) == len(right_key)
            and left_key[:prefix] == right_key[:prefix]
        ):
            expected.add(
                (
                    left_key,
                    right_key,
                    left_state,
                    sum(a != b for a, b in zip(left_key, right_key, strict=True)),
                )
            )
    input_dfs = (
        make_df(spark, rows, "id STRING, st INT") for rows in (left_rows, right_rows)
    )
    pairs_df = find_near_key_pairs(*input_dfs, "id", ["st"], max_wrong, prefix)
    assert_same_rows(pairs_df, [pair for pair in expected if pair[-1] <= max_wrong])


@pytest.mark.parametrize("max_block_pairs", [0, 25, 1000])
def test_assignment_matches_sequential_greedy_algorithm(spark, max_block_pairs):
    rng = Random(0)
    edges = [
        (block, *pair)
        for block, size in enumerate((3, 6, 25))
        for pair in product(range(size), repeat=2)
    ]
    pairs = [
        (rng.randrange(8), f"{block}é{a}", 100 * block + b, block)
        for block, a, b in edges
        if (a * b + a) % 3
    ]
    accepted_pairs = []
    for pair in sorted(pairs):
        if all(
            pair[1] != accepted[1] and pair[2] != accepted[2]
            for accepted in accepted_pairs
        ):
            accepted_pairs.append(pair)
    pairs_df = make_df(spark, pairs, "cost INT, one STRING, other INT, block INT")
    assert_same_rows(
        assign_one_to_one(
            pairs_df, ("one", "other"), ["cost"], "block", max_block_pairs
        ),
        accepted_pairs,
    )


def test_long_chain_of_conflicting_pairs_resolves_in_one_iteration(spark):
    chain_df = make_df(
        spark,
        [(n, n // 2, (n + 1) // 2, 0) for n in range(2000)],
        "cost INT, a INT, b INT, block INT",
    )
    with stored_plans(spark) as plans:
        accepted_df = assign_one_to_one(chain_df, ("a", "b"), ["cost"], "block")
    assert_same_rows(accepted_df, [(2 * n, n, n, 0) for n in range(1000)])
    assert len(plans) < 12


def test_mixture_model_recovers_true_probabilities(spark):
    rng = Random(1)
    agreement_probs = {True: (0.95, 0.8, 0.9, 0.7), False: (0.05, 0.3, 0.1, 0.2)}
    labels = [rng.random() < 0.15 for _ in range(20_000)]
    rows = [
        (is_match, *(rng.random() < prob for prob in agreement_probs[is_match]))
        for is_match in labels
    ]
    pairs_df = make_df(
        spark, rows, "is_match BOOLEAN, a BOOLEAN, b BOOLEAN, c BOOLEAN, d BOOLEAN"
    )
    weights = fit_match_weights(pairs_df, "abcd")
    assert weights.match_share == pytest.approx(0.15, abs=0.01)
    assert list(weights.if_match.values()) == pytest.approx(
        agreement_probs[True], abs=0.02
    )
    assert list(weights.if_not.values()) == pytest.approx(
        agreement_probs[False], abs=0.02
    )
    assert pairs_df.where(
        (weights.probability() > 0.5) == pairs_df.is_match
    ).count() > 0.97 * len(rows)


def test_matcher_recovers_injected_typos_and_rejects_false_matches(spark):
    rng, survey_rows, poverty_rows, unmatched_households, true_matches = (
        Random(2),
        [],
        [],
        {},
        set(),
    )

    def generate_ages(size: int) -> list[int]:
        return [rng.randrange(90) for _ in range(size)]

    def inject_typo(serial: int) -> int:
        digits = list(f"{serial:07d}")
        pos = rng.randrange(2, 6)
        digits[pos : pos + 2] = rng.choice(
            [digits[pos : pos + 2][::-1], rng.choices("0123456789", k=2)]
        )
        return int("".join(digits))

    for serial in range(1, 1500):
        ages, weight = generate_ages(rng.randint(1, 5)), rng.randint(5, 200)
        survey_rows += make_household(serial, *ages, weight=weight)
        if serial % 5:
            poverty_rows += make_household(serial, *ages, weight=weight)
            unmatched_households.setdefault(
                inject_typo(serial),
                (generate_ages(rng.randint(1, 5)), rng.randint(5, 200)),
            )
        elif serial % 15 == 0:
            unmatched_households.setdefault(
                inject_typo(serial),
                ([ages[0], *generate_ages(rng.randint(1, 3))], weight),
            )
        elif (typo_serial := inject_typo(serial)) not in unmatched_households:
            unmatched_households[typo_serial] = (
                [age + rng.choice((0, 0, 0, 1)) for age in ages],
                weight,
            )
            true_matches.add((number(typo_serial), number(serial)))
    unmatched_rows = [
        row
        for typo_serial, (ages, weight) in unmatched_households.items()
        for row in make_household(typo_serial, *ages, weight=weight)
    ]
    with stored_plans(spark) as plans:
        poverty_dfs = (
            make_df(spark, rows, POVERTY_PERSON_SCHEMA)
            for rows in (poverty_rows, unmatched_rows)
        )
        matcher = HouseholdMatcher(
            make_df(spark, survey_rows, SURVEY_PERSON_SCHEMA), *poverty_dfs
        )
        for outcomes in map(
            records, (matcher.match_by_score(), matcher.match_by_fitted_weights()[0])
        ):
            matches = {
                (row["stray_serialno"], row["target_serialno"])
                for row in outcomes
                if row["status"] == "matched"
            }
            assert (
                len(outcomes) == len(unmatched_households)
                and len(matches & true_matches)
                >= 0.97 * max(len(matches), len(true_matches))
                > 150
            )
    assert not re.search("CartesianProduct|NestedLoop", "\n".join(plans))


def test_recovery_job_matches_households_and_writes_recovered_rows(spark, tmp_path):
    linked_household = make_household(12, 50)
    persons = (
        make_household(10, 40, 38, 7)
        + make_household(11, 40, 38, 60)
        + make_household(333_000, 20, 21)
        + linked_household
    )
    unmatched_rows = (
        # Household 10 is the top candidate for both. The first matches on all members, so the second is assigned 11.
        make_household(91, 41, 37, 7, serialno=f" {number(91).lower()} ") * 2
        + make_household(13, 40, 38, 30)
        # Matching half of the members is not enough. Out-of-state and already linked households are not candidates.
        + make_household(333_001, 20, 70)
        + make_household(333_002, 20, 21, st=1)
        + make_household(7_700_012, 50)
    )
    tables = write_person_tables(
        spark,
        tmp_path / "in",
        persons,
        spm_person=linked_household,
        spm_stray=unmatched_rows,
    )
    outcomes_df = run_unmatched_household_recovery(
        spark,
        *map(tables.path, ("acs_person", "spm_person", "spm_stray")),
        str(tmp_path),
    )
    assert to_sorted_tuples(outcomes_df) == [
        (number(13), 3, "matched", number(11), 2 / 3),
        (number(91), 3, "matched", number(10), 1.0),
        (number(333_001), 2, "rejected", None, None),
        (number(333_002), 2, "no_candidate", None, None),
        (number(7_700_012), 1, "no_candidate", None, None),
    ]
    version = VersionedFolder(spark, str(tmp_path)).current()
    assert read_csv_rows(version.table("unmatched_targets")) == [
        {"serialno": number(333_000), "st": "42", "n_members": "2"}
    ]
    assert len(read_csv_rows(version.table("unmatched_strays"))) == 3
    poverty_df = tables.files.poverty.unionByName(
        spark.read.parquet(version.table("recovered_persons"))
    )
    linked_df = link_persons(
        PersonFiles(tables.files.survey, tables.files.relationships, poverty_df)
    )
    assert to_sorted_tuples(linked_df.groupBy("serial", "spm_id").count()) == [
        (10, 91, 3),
        (11, 13, 3),
        (12, 12, 1),
    ]


def test_recovered_households_change_poverty_rate_and_use_only_their_own_taxes(
    spark, tmp_path
):
    linked_household = make_household(12, 50, weight=20)
    persons = (
        linked_household
        + make_household(5500, 40, 7)
        + make_household(660_000, 30)
        + make_household(7_000_000, 30, st=1)
    )
    unmatched_rows = (
        # This spm_id collides with that of the linked household, whose tax would put this family in poverty too.
        make_household(5501, 40, 7, spm_id=12)
        + make_household(660_001, 30, spm_totval=10_000.0) * 2
        + make_household(7_000_001, 30, st=1)
    )
    results = [
        result(1_200_100, 15_000.0),
        result(550_000_100, 1000.0),
        result(1_200_100, 0.0, "reform"),
    ]
    tables = write_person_tables(
        spark,
        tmp_path,
        persons,
        spm_person=linked_household,
        spm_stray=unmatched_rows,
        scenario_result=results,
    )
    assert_same_rows(
        poverty_rates_with_recovered_persons(
            tables.files, tables.read("spm_stray"), tables.results
        ),
        [
            ("baseline", 42, 1, 3, 1, 0.6, 1.0, 1 / 3, 0.6, -0.4),
            ("reform", 42, 1, 3, 3, 0.6, 0.0, 1 / 3, 0.2, 0.2),
            ("baseline", 1, 0, 1, 1, 1.0, None, 0.0, 0.0, None),
            ("reform", 1, 0, 1, 1, 1.0, None, 0.0, 0.0, None),
        ],
    )
