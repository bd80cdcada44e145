"""Scoring rules: event codes, model constants and the two presets."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, Self

# Sentinel player id that the provider uses when it cannot identify an event's player.
UNIDENTIFIED_PLAYER = 0

# Initial rating of every player and initial chemistry of every player pair.
START_RATING = 0.5
START_CHEMISTRY = 0.5

# Match length in minutes, the weight for playing a full match, and the fraction
# of the performance score deducted per minor and major fault.
FULL_TIME = 90
FULL_TIME_WEIGHT = 1.05
MINOR_DEDUCTION = 0.005
MAJOR_DEDUCTION = 0.05

# Required line-up size and minimum number of players per role.
LINEUP_SIZE = 11
ROLE_MINIMUMS = {"GK": 1, "DF": 3, "MD": 2, "FW": 1}
ROLES = tuple(ROLE_MINIMUMS)

# Players with fewer than ESTABLISHED_MATCHES matches are cold-start players. Those
# rated below the ceiling are clustered by k-means with this cluster count and seed.
ESTABLISHED_MATCHES = 5
CLUSTER_RATING_CEILING = 5.0
CLUSTERS = 5
CLUSTER_SEED = 1

# Size of the age model's training split in tenths of the ratings, and the predicted
# rating below which a player is classified as retired.
TRAINING_TENTHS = 7
RETIREMENT_RATING = 0.2


@dataclass(frozen=True)
class Codes:
    """The provider's codes for event types, the penalty sub-type and tags."""

    duel_type: int = 1
    foul_type: int = 2
    free_kick_type: int = 3
    touch_type: int = 7
    pass_type: int = 8
    shot_type: int = 10
    penalty_sub_type: int = 35
    goal_tag: int = 101
    own_goal_tag: int = 102
    key_pass_tag: int = 302
    won_tag: int = 701
    neutral_tag: int = 702
    accurate_tag: int = 1801

    @property
    def counted_types(self) -> tuple[int, ...]:
        """The event types that contribute to a counter; all others are ignored."""
        return (
            self.duel_type,
            self.foul_type,
            self.free_kick_type,
            self.pass_type,
            self.shot_type,
        )


@dataclass(frozen=True)
class Rules:
    """Feature flags that enable corrections to the classic scoring.

    The classic scoring has quirks that existing ratings depend on, so each
    correction is disabled by default and can be enabled independently.

    Attributes:
        exact_substitutions: For a substitute who is later taken off, count minutes
            from coming on to going off, not from going off to full time.
        no_negative_minutes: Clamp minutes to 0 for players who come on after full time.
        pro_rata_weight: Weight a partial match by minutes/90, not minutes/2.
        deduct_fouls: Deduct for fouls and own goals, not own goals and goals.
        skip_unused_players: Keep the rating of a player who did not play unchanged
            instead of halving it.
        distinct_pairs: Exclude self-pairs.
        aligned_profile: Populate each profile column from the metric of the same name
            instead of from a neighbouring metric.
        established_core: Average a side's chemistry over established players only.
        skip_empty_terms: Exclude clusters and terms without pairs from a side's
            coefficient instead of counting them as 0.
        own_coefficient: Give side 2 its own coefficient instead of side 1's.
        clamp_chances: Clamp win probabilities to the range 0 to 100.
    """

    codes: Codes = Codes()
    exact_substitutions: bool = False
    no_negative_minutes: bool = False
    pro_rata_weight: bool = False
    deduct_fouls: bool = False
    skip_unused_players: bool = False
    distinct_pairs: bool = False
    aligned_profile: bool = False
    established_core: bool = False
    skip_empty_terms: bool = False
    own_coefficient: bool = False
    clamp_chances: bool = False

    @classmethod
    def from_dict(cls, fields: Mapping[str, Any]) -> Self:
        """Build rules from parsed JSON. Missing fields default to their classic values."""
        return cls(**{**fields, "codes": Codes(**fields.get("codes", {}))})


CLASSIC = Rules()
CORRECTED = Rules(
    exact_substitutions=True,
    no_negative_minutes=True,
    pro_rata_weight=True,
    deduct_fouls=True,
    skip_unused_players=True,
    distinct_pairs=True,
    aligned_profile=True,
    established_core=True,
    skip_empty_terms=True,
    own_coefficient=True,
    clamp_chances=True,
)
PRESETS = {"classic": CLASSIC, "corrected": CORRECTED}
