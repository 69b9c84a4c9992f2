"""Silver layer cleaning: filter to men's matches, deduplicate, and fill nulls with defaults."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from cricflow.functions.cricket import (
    BALL_KEY,
    INNINGS_KEY,
    MAX_RUNS_OFF_BAT,
    NO_RESULT,
    OVERS_PER_INNINGS,
    UNKNOWN,
)
from cricflow.functions.numeric import total
from cricflow.functions.text import parse_iso_date, strip
from cricflow.operators.combine import left_join_null_safe, union_all
from cricflow.operators.selection import keep_first
from cricflow.operators.skew import apply_by_key, skew_join
from cricflow.sources.schemas import EXTRAS_COLUMNS, RUNS_COLUMNS

# Default values for nulls in the matches table.
MATCH_DEFAULTS = {
    "city": UNKNOWN,
    "winner": NO_RESULT,
    "result_type": "no result",
    "result_margin": 0.0,
    "result_method": "",
    "event_name": "Unknown Event",
    "event_match_number": 0,
    "match_type_number": 0,
}

BALL_NAME_COLUMNS = ["batting_team", "batter", "bowler", "non_striker"]

# Rows with the same ball key are duplicates if they also match on these columns.
_PLAYERS = ("batter", "bowler")

_DISMISSAL_RENAMES = {
    "kind": "wicket_kind",
    "player_out": "wicket_player_out",
    "fielders": "wicket_fielders",
}


def is_mens_match() -> Column:
    """Return a predicate for men's matches, the only ones loaded into the warehouse."""
    return F.col("gender") == "male"


def filter_mens_matches(matches: DataFrame) -> DataFrame:
    """Filter to men's matches, leaving the rows unchanged."""
    return matches.filter(is_mens_match())


def get_mens_match_ids(matches: DataFrame) -> DataFrame:
    """Return the distinct ids of men's matches from the raw or cleaned matches table."""
    return (
        filter_mens_matches(matches)
        .select("match_id")
        .filter(F.isnotnull("match_id"))
        .distinct()
    )


def clean_matches(
    matches: DataFrame, observation: Observation | None = None
) -> DataFrame:
    """Keep the first row per men's match, fill defaults, parse the date and trim team names.

    ``observation`` records the number of replaced ``overs`` values when an action runs.
    """
    deduped = keep_first(
        filter_mens_matches(matches).filter(F.isnotnull("match_id")), ["match_id"]
    )
    has_invalid_overs = F.zeroifnull("overs") <= 0
    if observation is not None:
        deduped = deduped.observe(
            observation, F.count_if(has_invalid_overs).alias("overs_replaced")
        )
    return deduped.fillna(MATCH_DEFAULTS).withColumns(
        {
            "winner": strip("winner"),
            "toss_winner": strip("toss_winner"),
            "match_date": parse_iso_date("match_date"),
            "overs": F.when(has_invalid_overs, OVERS_PER_INNINGS).otherwise(
                F.col("overs")
            ),
        }
    )


def clean_balls(
    deliveries: DataFrame,
    match_ids: DataFrame,
    wickets: DataFrame | None = None,
    observation: Observation | None = None,
) -> DataFrame:
    """Keep the first row per ball in the given matches, fill null runs and cap batter runs.

    If ``wickets`` is given, each ball also gets the first dismissal recorded for its ball key.
    ``observation`` records the number of rows with capped runs and with out-of-range overs.

    Balls and dismissals are partitioned by match, which most downstream steps need. Skewed
    matches are instead deduplicated map-side and spread across partitions.
    """
    run_columns = RUNS_COLUMNS + EXTRAS_COLUMNS
    events = deliveries.select("row_id", *BALL_KEY, *BALL_NAME_COLUMNS, *run_columns)
    events = events.withColumn("is_wicket", F.lit(0))
    if wickets is not None:
        detail_columns = [
            F.col(old).alias(new) for old, new in _DISMISSAL_RENAMES.items()
        ]
        dismissals = wickets.select(
            "row_id", *BALL_KEY, F.lit(1).alias("is_wicket"), *detail_columns
        )
        events = union_all([events, dismissals])

    balls = apply_by_key(
        events,
        "match_id",
        lambda regular_df: _deduplicate_by_match(
            skew_join(regular_df, match_ids, "match_id")
        ),
        lambda skewed_df: skew_join(
            _deduplicate_by_ball(skewed_df), match_ids, "match_id"
        ),
    )
    if observation is not None:
        is_valid_over = F.col("over_number").between(0, OVERS_PER_INNINGS - 1)
        balls = balls.observe(
            observation,
            F.count_if(F.col("runs_batter") > MAX_RUNS_OFF_BAT).alias("runs_capped"),
            F.count_if(~is_valid_over).alias("overs_out_of_range"),
        )
    columns = [
        name for name in events.columns if wickets is not None or name != "is_wicket"
    ]
    capped_runs = F.least("runs_batter", F.lit(MAX_RUNS_OFF_BAT))
    return (
        balls.select(*columns)
        .fillna(0, run_columns)
        .withColumn("runs_batter", capped_runs)
    )


def clean_innings(innings: DataFrame, match_ids: DataFrame) -> DataFrame:
    """Keep the first row per innings in the given matches and fill null totals with zero."""
    deduped = keep_first(innings, INNINGS_KEY).join(match_ids, "match_id")
    total_columns = ["total_runs", "total_wickets", "total_balls", *EXTRAS_COLUMNS]
    return deduped.fillna(0, total_columns).select(*innings.columns)


def clean_sides(match_teams: DataFrame, match_ids: DataFrame) -> DataFrame:
    """Return one row per match and non-null team, with its source row count as ``listings``."""
    grouped = match_teams.filter(F.isnotnull("team")).groupBy("match_id", "team")
    return skew_join(grouped.agg(F.count("*").alias("listings")), match_ids, "match_id")


def count_extracted_rows(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count the raw rows, men's match rows and dropped rows in each source table."""
    mens_ids = get_mens_match_ids(sources["matches"]).withColumn("is_mens", F.lit(True))

    def count_source_rows(name: str, source: DataFrame) -> DataFrame:
        if name == "matches":
            group_counts = source.groupBy(is_mens_match().alias("is_mens")).count()
        else:
            group_counts = (
                source.groupBy("match_id").count().join(mens_ids, "match_id", "left")
            )
        return group_counts.agg(
            F.lit(name).alias("source_table"),
            total("count").alias("raw_rows"),
            total("count", where=F.col("is_mens")).alias("male_rows"),
        )

    counts = union_all(
        count_source_rows(name, source) for name, source in sources.items()
    )
    return counts.withColumn("dropped_rows", F.col("raw_rows") - F.col("male_rows"))


def _dismissal_columns(df: DataFrame) -> list[str]:
    return [
        name
        for name in ("is_wicket", *_DISMISSAL_RENAMES.values())
        if name in df.columns
    ]


def _deduplicate_by_match(events: DataFrame) -> DataFrame:
    """Deduplicate balls and attach their first dismissal, using one sort over the union of both.

    Within each ball key, dismissals sort first and duplicates directly follow the original ball.
    """
    ball_window = Window.partitionBy(*BALL_KEY).orderBy(
        F.desc("is_wicket"), *_PLAYERS, "row_id"
    )
    running_window = ball_window.rowsBetween(Window.unboundedPreceding, 0)
    equals_previous = [
        F.col(name).eqNullSafe(F.lag(name).over(ball_window))
        for name in ("is_wicket", *_PLAYERS)
    ]
    column_exprs = {
        "_kept": (F.col("is_wicket") == 0) & ~reduce(and_, equals_previous),
        **{
            name: F.first(name).over(running_window)
            for name in _dismissal_columns(events)
        },
    }
    return events.withColumns(column_exprs).filter("_kept").drop("_kept")


def _deduplicate_by_ball(events: DataFrame) -> DataFrame:
    """Deduplicate like ``_deduplicate_by_match``, but no task receives a whole match or ball key."""
    detail_columns = _dismissal_columns(events)
    balls = keep_first(
        events.filter("is_wicket = 0").drop(*detail_columns), [*BALL_KEY, *_PLAYERS]
    )
    dismissals = keep_first(events.filter("is_wicket = 1"), BALL_KEY).select(
        *BALL_KEY, *detail_columns
    )
    return left_join_null_safe(balls, dismissals, BALL_KEY).fillna({"is_wicket": 0})
