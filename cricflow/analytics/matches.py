"""Match reports: toss advantage, chases, scoring patterns and win margins."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cricflow.functions.cricket import UNKNOWN, has_winner, is_regular_innings
from cricflow.functions.numeric import percentage
from cricflow.warehouse.dimensions import pivot_innings_totals

SCORE_BUCKET_WIDTH = 10

# Minimum margins for the (clear, wide) categories, by result type.
MARGIN_THRESHOLDS = {"runs": (10, 30), "wickets": (3, 7)}

CORRELATION_COLUMNS = (
    "venue_average",
    "first_innings",
    "second_innings",
    "match_total",
)


def compute_toss_advantage(matches: DataFrame) -> DataFrame:
    """Compute the percentage of decided matches won by the toss winner at each venue."""
    return (
        matches.filter(
            F.isnotnull("venue") & (F.col("toss_winner") != "") & has_winner()
        )
        .groupBy(F.col("venue").alias("venue_name"))
        .agg(
            F.count("*").alias("matches_played"),
            F.count_if(F.col("winner") == F.col("toss_winner")).alias(
                "toss_winner_wins"
            ),
        )
        .withColumn("toss_win_pct", percentage("toss_winner_wins", "matches_played"))
    )


def compare_bat_first_vs_chase(innings: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute per-season win rates for batting first and chasing, over decided matches."""
    innings_order = F.when(F.col("innings_number") == 1, "bat_first").otherwise("chase")
    return (
        innings.filter(is_regular_innings() & F.isnotnull("team"))
        .join(matches.filter(has_winner()), "match_id")
        .groupBy(
            F.coalesce("season", F.lit(UNKNOWN)).alias("season"),
            innings_order.alias("innings_order"),
        )
        .agg(
            F.count("*").alias("matches_played"),
            F.count_if(F.col("team") == F.col("winner")).alias("matches_won"),
        )
        .withColumn("win_pct", percentage("matches_won", "matches_played"))
    )


def compute_over_progression(snapshots: DataFrame) -> DataFrame:
    """Average the score, wickets and run rate after each over, across innings that reached it."""
    return snapshots.groupBy("innings_number", "over_number").agg(
        F.count("*").alias("innings_count"),
        F.avg("current_score").alias("mean_score"),
        F.avg("current_wickets").alias("mean_wickets"),
        F.avg("current_run_rate").alias("mean_run_rate"),
    )


def compute_score_distribution(innings: DataFrame) -> DataFrame:
    """Build a histogram of first and second innings totals in ten-run buckets."""
    bucket = F.floor(F.col("total_runs") / SCORE_BUCKET_WIDTH) * SCORE_BUCKET_WIDTH
    histogram = (
        innings.filter(is_regular_innings())
        .groupBy("innings_number", bucket.alias("bucket_start"))
        .agg(F.count("*").alias("innings_count"))
    )
    total_count = F.sum("innings_count").over(Window.partitionBy("innings_number"))
    return histogram.withColumn("share_pct", percentage("innings_count", total_count))


def categorize_margins(matches: DataFrame) -> DataFrame:
    """Label each match's margin as narrow, clear or wide; 'none' unless won by runs or wickets."""
    margin = F.col("result_margin")
    category_exprs = [
        F.when(
            F.col("result_type") == result_type,
            F.when(margin < min_clear, "narrow")
            .when(margin < min_wide, "clear")
            .otherwise("wide"),
        )
        for result_type, (min_clear, min_wide) in MARGIN_THRESHOLDS.items()
    ]
    category = F.coalesce(*category_exprs, F.lit("none"))
    return matches.select(
        "match_id", "winner", "result_type", margin, category.alias("category")
    )


def compute_score_correlation(
    matches: DataFrame, innings: DataFrame, venues: DataFrame
) -> DataFrame:
    """Compute pairwise correlations of ``CORRELATION_COLUMNS`` over matches with both innings."""
    averages = venues.select("venue_name", "city", "avg_first_innings_score")
    match_scores = (
        matches.join(pivot_innings_totals(innings).dropna(), "match_id")
        .join(averages.toDF("venue", "city", "venue_average"), ["venue", "city"])
        .withColumn("match_total", F.col("first_innings") + F.col("second_innings"))
    )

    def correlation_struct(a: str, b: str) -> Column:
        has_variance = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
        coefficient = F.covar_pop(a, b) / (F.stddev_pop(a) * F.stddev_pop(b))
        clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), coefficient))
        return F.struct(
            F.lit(a).alias("measure_a"),
            F.lit(b).alias("measure_b"),
            F.count("*").alias("case_count"),
            F.when(has_variance, clamped).alias("correlation"),
        )

    pairs = F.array(
        *[correlation_struct(a, b) for a, b in combinations(CORRELATION_COLUMNS, 2)]
    )
    return match_scores.agg(pairs.alias("pairs")).select(F.inline("pairs"))
