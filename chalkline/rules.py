"""Business constants and thresholds for the assessment programme.

Functions accept the dataclasses below as optional arguments, so a programme can override the default thresholds.
"""

from dataclasses import dataclass

SCHOOL_YEAR = "2024-2025"

# IDs of the three testing windows in which every student is assessed.
FALL, WINTER, SPRING = "W1", "W2", "W3"
MAIN_WINDOWS = (FALL, WINTER, SPRING)
CORE_SUBJECTS = ("RDG", "MTH")

# Benchmark categories, from best to worst.
PROFICIENT = "At/Above Benchmark"
ON_WATCH = "On Watch"
INTERVENTION = "Intervention"
URGENT_INTERVENTION = "Urgent Intervention"
CATEGORIES = (PROFICIENT, ON_WATCH, INTERVENTION, URGENT_INTERVENTION)
AT_RISK_CATEGORIES = (INTERVENTION, URGENT_INTERVENTION)

# Growth flags, from best to worst.
STRONG_GROWTH = "Strong Growth"
ON_TRACK = "On Track"
FLAT = "Flat"
DECLINING = "Declining"

# Valid values; ranges are inclusive.
SCHOOL_LEVELS = ("Elementary", "Middle")
SCORE_RANGE = (0, 1500)
PERCENTILE_RANGE = (1, 99)
GRADE_RANGE = (0, 8)
GRADES = tuple(range(GRADE_RANGE[0], GRADE_RANGE[1] + 1))

# Roster columns for English learners, individual education plans and free or reduced lunch.
SUBGROUP_FLAGS = {"ell": "ell_flag", "iep": "iep_flag", "frl": "frl_flag"}
SUPPORT_FLAGS = tuple(SUBGROUP_FLAGS.values())

# Groups with fewer students than this are suppressed in reports shared outside the school.
MIN_GROUP_SIZE = 10

# Number of at-risk roster entries shown on the dashboard.
TOP_AT_RISK = 40


@dataclass(frozen=True)
class BandCuts:
    """Minimum percentile for each benchmark category above urgent intervention."""

    proficient: int = 40
    on_watch: int = 25
    intervention: int = 10

    def floors(self) -> dict[str, int]:
        return {
            PROFICIENT: self.proficient,
            ON_WATCH: self.on_watch,
            INTERVENTION: self.intervention,
        }


@dataclass(frozen=True)
class GrowthPeriod:
    """Start and end windows for measuring growth. Reports always label them fall and spring."""

    baseline: str = FALL
    latest: str = SPRING


@dataclass(frozen=True)
class GrowthCutoffs:
    """Minimum fall-to-spring score change for each growth flag above declining."""

    strong: float = 30
    on_track: float = 10
    flat: float = -5

    def __post_init__(self):
        if not self.strong >= self.on_track >= self.flat:
            raise ValueError(
                "Growth cuts must not rise from strong to on track to flat"
            )

    def floors(self) -> dict[str, float]:
        return {STRONG_GROWTH: self.strong, ON_TRACK: self.on_track, FLAT: self.flat}


@dataclass(frozen=True)
class PriorityPoints:
    """Priority scoring for at-risk students: one point per percentile below the target, plus the two bonuses."""

    target_percentile: int = 40
    decline: int = 25
    support_need: int = 10


@dataclass(frozen=True)
class Norm:
    """Parameters for the expected score by grade and subject, and for converting deviations from it to percentiles."""

    lowest_score: int = 50
    highest_score: int = 1400
    kindergarten_score: int = 250
    gain_per_grade: int = 95
    reading_name: str = "Reading"
    reading_offset: int = 30
    other_offset: int = -10
    standard_deviation: int = 160
    percentiles_per_deviation: int = 22


def years_up_to(school_year: str, n_years: int) -> list[str]:
    """Return the labels of ``n_years`` consecutive school years ending with ``school_year``."""
    last_start = int(school_year[:4])
    return [
        f"{start}-{start + 1}"
        for start in range(last_start - n_years + 1, last_start + 1)
    ]
