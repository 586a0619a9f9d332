"""Fuzzy match poverty rows with a mistyped household id to their survey household.

A *stray* is a household of such rows, and a *target* is a surveyed housing unit that has no poverty row. Candidate
pairs have nearly identical ids and are scored by comparing their members. Many strays belong to no surveyed household,
yet some of those resemble one in id, state and first member.

Household ids are trimmed and upper-cased before comparison. Rows are only collected into arrays per household.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, expr, struct

from hearthline.execution import materialize, run_concurrently
from hearthline.functions.expressions import with_columns, alias_columns
from hearthline.functions.scalars import recode
from hearthline.models.match_weights import MatchWeights, fit_match_weights
from hearthline.operators.assignment import assign_one_to_one
from hearthline.operators.linking import drop_group_quarters
from hearthline.operators.near_keys import find_near_key_pairs

PAIR_KEY = ("stray_serialno", "target_serialno")
_YEAR_PREFIX_LENGTH = 4


@dataclass(frozen=True)
class MatchRules:
    """The maximum number of mismatched id characters, the member age and weight tolerances, and the match thresholds.

    A false positive assigns a family another's resources, while a false negative only excludes it, so the probability
    threshold is well above 0.5.
    """

    max_wrong: int = 2
    age_tolerance: int = 1
    weight_tolerance: float = 1.0
    score_above: float = 0.5
    probability_above: float = 0.9


class HouseholdMatcher:
    """Match stray households to targets, materializing ``strays``, ``targets`` and ``candidates`` once."""

    def __init__(
        self,
        survey: DataFrame,
        poverty: DataFrame,
        stray_rows: DataFrame,
        rules: MatchRules = MatchRules(),
    ) -> None:
        self._rules = rules
        self._stray_rows = _normalise_serialno(stray_rows)
        survey_households = _aggregate_households(
            drop_group_quarters(_normalise_serialno(survey)), age="agep", weight="pwgtp"
        )
        poverty_ids = _normalise_serialno(poverty).select("serialno").distinct()
        self.strays, self.targets = run_concurrently(
            survey.sparkSession,
            lambda: materialize(
                _aggregate_households(self._stray_rows, age="age", weight="wt")
            ),
            lambda: materialize(
                survey_households.join(
                    poverty_ids.hint("merge"), "serialno", "left_anti"
                )
            ),
        )
        self.candidates = materialize(self._compared())

    def match_by_score(self) -> DataFrame:
        """Return one row per stray with its ``status`` and, if ``matched``, its ``target_serialno`` and ``score``.

        The score is the share of members on either side who agree in both age and weight. Pairs above the threshold
        are assigned one to one: by descending score, then fewest mismatched characters, then by id. An unmatched stray
        has the status ``rejected`` or ``no_candidate``.
        """
        eligible_pairs = self.candidates.where(col("score") > self._rules.score_above)
        return self._outcomes(eligible_pairs, best_by=["score"])

    def match_by_fitted_weights(self) -> tuple[DataFrame, MatchWeights]:
        """Like :meth:`match_by_score`, but use a ``probability`` fitted to the candidates instead of a score threshold."""
        comparisons = {
            "same_size": "n_shared = n_either",
            "most_ages": "2 * n_same_age > n_either",
            "most_weights": "2 * n_same_weight > n_either",
            "one_slip": "n_wrong < 2",
        }
        compared = with_columns(self.candidates, **comparisons)
        weights = fit_match_weights(compared, list(comparisons))
        # The mixture model fits two classes even if there are no true matches, so also require a positive score.
        scored = with_columns(
            compared.where("score > 0"), probability=weights.probability()
        )
        eligible_pairs = scored.where(
            col("probability") > self._rules.probability_above
        )
        return self._outcomes(eligible_pairs, best_by=["probability", "score"]), weights

    def recovered_rows(self, outcomes: DataFrame) -> DataFrame:
        """Return the deduplicated poverty rows of matched strays, with ``serialno`` replaced by the target's."""
        matches = (
            outcomes.where("status = 'matched'")
            .select(*PAIR_KEY)
            .toDF("serialno", "target")
        )
        matched_rows = self._stray_rows.distinct().join(
            matches.hint("merge"), "serialno"
        )
        return with_columns(matched_rows, serialno="target").select(
            *self._stray_rows.columns
        )

    def unmatched_targets(self, outcomes: DataFrame) -> DataFrame:
        """Return the surveyed households that still have no poverty rows."""
        matched_ids = outcomes.where("status = 'matched'").select(
            col("target_serialno").alias("serialno")
        )
        return self.targets.join(
            matched_ids.hint("merge"), "serialno", "left_anti"
        ).select("serialno", "st", "n_members")

    def _compared(self) -> DataFrame:
        pairs = find_near_key_pairs(
            self.strays,
            self.targets,
            "serialno",
            ["st"],
            self._rules.max_wrong,
            _YEAR_PREFIX_LENGTH,
        )
        pairs = pairs.withColumnsRenamed(
            {"left_key": "stray_serialno", "right_key": "target_serialno"}
        )
        for side, households in (("stray", self.strays), ("target", self.targets)):
            members = households.select("serialno", "members").toDF(
                f"{side}_serialno", side
            )
            pairs = pairs.join(members.hint("merge"), f"{side}_serialno")
        same_age = f"abs(one.age - other.age) <= {self._rules.age_tolerance}"
        same_weight = (
            f"abs(one.weight - other.weight) <= {self._rules.weight_tolerance}"
        )
        counts = alias_columns(
            block=f"xxhash64(st, left(stray_serialno, {_YEAR_PREFIX_LENGTH}))",
            n_either="size(array_union(stray.sporder, target.sporder))",
            n_shared=_count_matching_members("true"),
            n_same_age=_count_matching_members(same_age),
            n_same_weight=_count_matching_members(same_weight),
            n_agreeing=_count_matching_members(f"{same_age} AND {same_weight}"),
        )
        return with_columns(
            pairs.select(*PAIR_KEY, "n_wrong", *counts), score="n_agreeing / n_either"
        )

    def _outcomes(self, eligible_pairs: DataFrame, best_by: list[str]) -> DataFrame:
        sort_keys = {f"less_{name}": f"-{name}" for name in best_by} | {
            "n_wrong": "n_wrong"
        }
        pairs = eligible_pairs.select(
            *PAIR_KEY, "block", *best_by, *alias_columns(**sort_keys)
        )
        matches = assign_one_to_one(pairs, PAIR_KEY, list(sort_keys), "block")
        candidate_flags = with_columns(
            self.candidates.select("stray_serialno").distinct(), had_candidate="true"
        )
        strays = self.strays.withColumnRenamed("serialno", "stray_serialno")
        for lookup in (candidate_flags, matches):
            strays = strays.join(lookup.hint("merge"), "stray_serialno", "left")
        status = recode(
            {"matched": "target_serialno IS NOT NULL", "rejected": "had_candidate"},
            "no_candidate",
        )
        return strays.select(
            "stray_serialno",
            "n_members",
            status.alias("status"),
            "target_serialno",
            *best_by,
        )


def _normalise_serialno(df: DataFrame) -> DataFrame:
    return with_columns(df, serialno="upper(trim(serialno))")


def _aggregate_households(df: DataFrame, age: str, weight: str) -> DataFrame:
    """Return one row per ``serialno``, with its minimum ``st`` and an array of its distinct ``members``."""
    member = struct(
        "sporder",
        col(age).cast("bigint").alias("age"),
        col(weight).cast("double").alias("weight"),
    )
    households = df.groupBy("serialno").agg(
        *alias_columns(st="min(st)", members=collect_set(member))
    )
    return with_columns(
        households, n_members="CAST(size(array_distinct(members.sporder)) AS BIGINT)"
    )


def _count_matching_members(condition: str) -> Column:
    """Count the person numbers with a stray row (``one``) and a target row (``other``) that satisfy ``condition``."""
    matching_members = f"filter(stray, one -> exists(target, other -> one.sporder = other.sporder AND {condition}))"
    return expr(f"size(array_distinct({matching_members}.sporder))")
