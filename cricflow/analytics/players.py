"""Player reports: bowling milestones, phase splits, all-rounder index, matchups and awards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cricflow.functions.cricket import (
    is_boundary,
    is_established,
    phase_name,
    run_rate,
    strike_rate,
)
from cricflow.functions.numeric import percentage
from cricflow.operators.scaling import Scaling
from cricflow.operators.skew import skew_join
from cricflow.session import checkpoint
from cricflow.warehouse.players import aggregate_player_stats
from cricflow.warehouse.profiles import UNKNOWN_STYLE, get_latest_playing_styles


def compute_bowling_milestones(balls: DataFrame) -> DataFrame:
    """Compute each bowler's best figures, four-wicket hauls, wickets per match and boundary rate."""
    match_figures = (
        balls.filter(F.isnotnull("bowler"))
        .groupBy(F.col("bowler").alias("player_name"), "match_id")
        .agg(
            F.sum("is_wicket").alias("wickets"),
            F.sum("runs_total").alias("runs"),
            F.count("*").alias("balls"),
            F.count_if(is_boundary()).alias("boundaries"),
        )
    )
    best_figures = F.max_by(
        F.concat_ws("/", "wickets", "runs"), F.struct("wickets", -F.col("runs"))
    )
    return match_figures.groupBy("player_name").agg(
        best_figures.alias("best_figures"),
        F.count_if(F.col("wickets") >= 4).alias("four_wicket_hauls"),
        F.avg("wickets").alias("wickets_per_match"),
        percentage(F.sum("boundaries"), F.sum("balls")).alias("boundary_conceded_pct"),
    )


def phase_splits(balls: DataFrame) -> DataFrame:
    """Compute each player's batting and bowling stats in the powerplay, middle and death overs."""
    return aggregate_player_stats(balls, phase_name().alias("match_phase")).select(
        "player_name",
        "match_phase",
        "balls_faced",
        "runs",
        strike_rate("runs", "balls_faced").alias("strike_rate"),
        percentage(F.col("fours") + F.col("sixes"), "balls_faced", 0.0).alias(
            "boundary_pct"
        ),
        "balls_bowled",
        "wickets_taken",
        run_rate("runs_conceded", "balls_bowled").alias("economy_rate"),
    )


def compute_allrounder_index(batting: DataFrame, bowling: DataFrame) -> DataFrame:
    """Sum the batting average and negated economy z-scores of players established in both roles."""
    averages = batting.filter(is_established()).select("player_name", "batting_average")
    economy_rates = bowling.filter(is_established()).select(
        "player_name", "economy_rate"
    )
    allrounders = checkpoint(averages.join(economy_rates, "player_name"))
    scaler = Scaling.fit(allrounders, ["batting_average", "economy_rate"])
    batting_z = scaler.z_score("batting_average")
    bowling_z = 0.0 - scaler.z_score("economy_rate")
    return allrounders.withColumns(
        {
            "batting_z": batting_z,
            "bowling_z": bowling_z,
            "impact_index": batting_z + bowling_z,
        }
    )


def compute_style_matchups(balls: DataFrame, profiles: DataFrame) -> DataFrame:
    """Aggregate batter stats by opposing bowling style and bowler stats by opposing batting hand."""
    matchups = balls.groupBy("batter", "bowler").agg(
        F.count("*").alias("balls"),
        F.sum("runs_batter").alias("scored"),
        F.sum("runs_total").alias("conceded"),
        F.count_if(F.col("wicket_player_out") == F.col("batter")).alias("wickets"),
    )

    def side_struct(
        side: str, player_col: str, opponent_col: str, runs_col: str
    ) -> Column:
        return F.struct(
            F.col(player_col).alias("player_name"),
            F.lit(side).alias("side"),
            F.col(opponent_col).alias("opponent"),
            F.col(runs_col).alias("runs"),
        )

    side_entries = F.array(
        side_struct("batting", "batter", "bowler", "scored"),
        side_struct("bowling", "bowler", "batter", "conceded"),
    )
    styles = get_latest_playing_styles(profiles).withColumnRenamed(
        "player_name", "opponent"
    )
    is_batting = F.col("side") == "batting"
    opponent_style = F.when(is_batting, F.col("bowling_style")).otherwise(
        F.col("batting_style")
    )
    return (
        matchups.select(F.inline(side_entries), "balls", "wickets")
        .filter(F.isnotnull("player_name"))
        .transform(skew_join, styles, "opponent", "left")
        .withColumn("opponent_style", F.coalesce(opponent_style, F.lit(UNKNOWN_STYLE)))
        .groupBy("player_name", "side", "opponent_style")
        .agg(*[F.sum(name).alias(name) for name in ("balls", "runs", "wickets")])
        .withColumn("runs_per_100_balls", strike_rate("runs", "balls"))
    )


def aggregate_match_awards(awards: DataFrame, matches: DataFrame) -> DataFrame:
    """Count each player's player-of-the-match awards in men's matches, with first and last dates."""
    match_awards = awards.dropna().distinct().join(matches, "match_id")
    return match_awards.groupBy("player_name").agg(
        F.count("*").alias("awards"),
        F.min("match_date").alias("first_award_date"),
        F.max("match_date").alias("last_award_date"),
    )
