"""T20 cricket rules as column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cricflow.functions.numeric import as_column, safe_divide

INNINGS_KEY = ["match_id", "innings_number"]
OVER_KEY = [*INNINGS_KEY, "over_number"]
BALL_KEY = [*OVER_KEY, "ball_in_over"]
PLAYING_ORDER = ["over_number", "ball_in_over"]

BALLS_PER_OVER = 6
OVERS_PER_INNINGS = 20
BALLS_PER_INNINGS = BALLS_PER_OVER * OVERS_PER_INNINGS
WICKETS_PER_INNINGS = 10
MAX_RUNS_OFF_BAT = 6

# Overs are zero-based: the powerplay is overs 0 to 5 and the death overs are 16 to 19.
PHASES = ("powerplay", "middle", "death")
FIRST_MIDDLE_OVER = 6
FIRST_DEATH_OVER = 16

# Minimum matches for a player's stats to be reliable enough for modelling and selection.
MIN_CAREER_MATCHES = 5

NO_RESULT = "No Result"
UNKNOWN = "Unknown"


def is_powerplay_over(over: Column | str = "over_number") -> Column:
    """Return whether the over is one of the first six."""
    return as_column(over) < FIRST_MIDDLE_OVER


def is_death_over(over: Column | str = "over_number") -> Column:
    """Return whether the over is one of the last four."""
    return as_column(over) >= FIRST_DEATH_OVER


def phase_number(over: Column | str = "over_number") -> Column:
    """Return the index of the over's phase in ``PHASES``; a null over maps to the middle phase."""
    return F.when(is_powerplay_over(over), 0).when(is_death_over(over), 2).otherwise(1)


def phase_name(over: Column | str = "over_number") -> Column:
    """Return the name of the over's phase."""
    return F.lit(list(PHASES))[phase_number(over)]


def is_boundary() -> Column:
    """Return whether the batter hit a four or a six."""
    return F.col("runs_batter").isin(4, 6)


def is_regular_innings() -> Column:
    """Return whether this is the first or second innings, rather than a super over."""
    return F.col("innings_number").isin(1, 2)


def has_winner() -> Column:
    """Return whether a cleaned match record has a winner."""
    return ~F.col("winner").isin(NO_RESULT, "")


def is_established() -> Column:
    """Return whether a career row covers at least ``MIN_CAREER_MATCHES`` matches."""
    return F.col("matches_played") >= MIN_CAREER_MATCHES


def run_rate(
    runs: Column | str, balls: Column | str, default: float | None = 0.0
) -> Column:
    """Return runs per over if ``balls`` is positive, otherwise ``default``."""
    return safe_divide(runs, balls, default, per=BALLS_PER_OVER)


def strike_rate(
    runs: Column | str, balls: Column | str, default: float | None = 0.0
) -> Column:
    """Return runs per 100 balls if ``balls`` is positive, otherwise ``default``."""
    return safe_divide(runs, balls, default, per=100)


def completed_overs(legal_balls: Column | str) -> Column:
    """Convert a count of legal balls to the number of completed overs."""
    return F.floor(as_column(legal_balls) / BALLS_PER_OVER)
