"""Look up players, teams and venues by full or partial name.

Names are matched by substring, ignoring ASCII case, with no wildcard characters. Search terms are
deduplicated, so each is searched once regardless of how many requests use it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cricflow.analytics.rankings import top_venues
from cricflow.functions.text import ascii_lower
from cricflow.operators.combine import union_all
from cricflow.operators.skew import skew_join
from cricflow.operators.substring import find_needles
from cricflow.session import checkpoint

# Maps each result section to its (name, total, rate) source columns.
SECTIONS = {
    "batting": ("player_name", "total_runs", "strike_rate"),
    "bowling": ("player_name", "wickets_taken", "economy_rate"),
    "team": ("team_name", "matches_won", "win_pct"),
}

COMPARED_BATTING = ("total_runs", "batting_average", "strike_rate", "form_index")
COMPARED_BOWLING = ("wickets_taken", "economy_rate")


def match_names_to_terms(names: DataFrame, search_terms: DataFrame) -> DataFrame:
    """Return distinct matching (name, needle) pairs; ``needle`` is the lowercased search term."""
    normalized_names = (
        names.select("name").distinct().withColumn("text", ascii_lower("name"))
    )
    return find_needles(normalized_names, "name", search_terms)


def build_summary_stats(**tables: DataFrame) -> DataFrame:
    """Union the given ``SECTIONS`` tables as (section, name, matches_played, total, rate)."""
    return union_all(
        tables[section].select(
            F.lit(section).alias("section"),
            F.col(name_col).alias("name"),
            "matches_played",
            F.col(total_col).alias("total"),
            F.col(rate_col).alias("rate"),
        )
        for section, (name_col, total_col, rate_col) in SECTIONS.items()
        if section in tables
    )


def lookup_summary_stats(lookups: DataFrame, stats: DataFrame) -> DataFrame:
    """Return the first matching name's summary stats per player or team request and section."""
    stats = checkpoint(stats)
    sections = F.when(F.col("kind") == "player", F.lit(["batting", "bowling"]))
    requests = lookups.filter(F.col("kind").isin("player", "team")).select(
        "lookup_id",
        ascii_lower("term").alias("needle"),
        F.explode(sections.otherwise(F.lit(["team"]))).alias("section"),
    )
    record = F.struct(
        F.col("name").alias("matched_name"), "matches_played", "total", "rate"
    )
    results = (
        match_names_to_terms(stats, requests)
        .join(stats, "name")
        .groupBy("section", "needle")
        .agg(F.min(record).alias("record"))
    )
    joined = skew_join(requests, results, ["section", "needle"], "left")
    return joined.select("lookup_id", "section", "record.*")


def lookup_full_records(
    lookups: DataFrame, kind: str, **tables: DataFrame
) -> DataFrame:
    """Return the first matching row from each table for every request of the given ``kind``.

    Columns are prefixed with their table's keyword argument name and are null if no name matches.
    """
    name_col = f"{kind}_name"
    requests = lookups.filter(F.col("kind") == kind).withColumn(
        "needle", ascii_lower("term")
    )
    records = checkpoint(
        union_all(
            table.select(
                F.col(name_col).alias("name"), F.struct(*table.columns).alias(prefix)
            )
            for prefix, table in tables.items()
        )
    )
    first_row_aggs = [
        F.min_by(prefix, F.when(F.isnotnull(prefix), F.col("name"))).alias(prefix)
        for prefix in tables
    ]
    results = (
        match_names_to_terms(records, requests)
        .join(records, "name")
        .groupBy("needle")
        .agg(*first_row_aggs)
    )
    columns = [
        F.col(prefix)[column].alias(f"{prefix}_{column}")
        for prefix, table in tables.items()
        for column in table.columns
    ]
    return skew_join(requests, results, "needle", "left").select("lookup_id", *columns)


def search_venues(lookups: DataFrame, venues: DataFrame) -> DataFrame:
    """Return all matching venues per venue request, or the ten busiest if no term is given."""
    requests = lookups.filter(F.col("kind") == "venue").select(
        "lookup_id", F.coalesce(ascii_lower("term"), F.lit("")).alias("needle")
    )
    candidates = checkpoint(venues).withColumn("name", F.col("venue_name"))
    matched = match_names_to_terms(
        candidates, requests.filter(F.col("needle") != "")
    ).join(candidates, "name")
    defaults = top_venues(candidates).withColumn("needle", F.lit(""))
    return requests.join(union_all([matched, defaults]), "needle").select(
        "lookup_id", *venues.columns
    )


def count_head_to_head_wins(lookups: DataFrame, matches: DataFrame) -> DataFrame:
    """Approximate each head-to-head request's wins per team using only the matches table.

    Counts the first team's wins against any opponent, and the second team's wins in matches where
    the first won the toss. See ``analytics.teams.head_to_head`` for the exact head-to-head record.
    """
    term_cols = ["first", "second"]
    requests = (
        lookups.filter(F.col("kind") == "head_to_head")
        .filter((F.col("term") != "") & (F.col("other_term") != ""))
        .select("lookup_id", ascii_lower("term"), ascii_lower("other_term"))
        .toDF("lookup_id", *term_cols)
    )
    term_pairs = requests.select(*term_cols).distinct()
    results = checkpoint(
        matches.groupBy("toss_winner", "winner").agg(F.count("*").alias("wins"))
    )
    matched_names = checkpoint(
        match_names_to_terms(
            results.select(F.explode(F.array("toss_winner", "winner")).alias("name")),
            requests.select(F.explode(F.array(*term_cols)).alias("needle")),
        )
    )

    def sum_wins_by_first_term(join_key: str) -> DataFrame:
        matched_results = results.join(matched_names.toDF(join_key, "first"), join_key)
        return matched_results.groupBy("first", "winner").agg(
            F.sum("wins").alias("wins")
        )

    first_team_wins = term_pairs.join(sum_wins_by_first_term("winner"), "first")
    second_team_wins = term_pairs.join(
        matched_names.toDF("winner", "second"), "second"
    ).join(sum_wins_by_first_term("toss_winner"), ["first", "winner"])
    # A winner matching both terms appears twice; keep its first-team count, which covers all wins.
    counts = first_team_wins.unionByName(second_team_wins)
    wins = counts.groupBy(*term_cols, "winner").agg(F.max("wins").alias("wins"))
    return skew_join(requests, wins, term_cols).select("lookup_id", "winner", "wins")


def compare_players(
    lookups: DataFrame, batting: DataFrame, bowling: DataFrame
) -> DataFrame:
    """Return both players' values per comparison request and metric, matching names exactly."""
    metrics = [*COMPARED_BATTING, *COMPARED_BOWLING]
    values = F.array(*[F.col(metric).cast("double") for metric in metrics])
    career_stats = batting.select("player_name", *COMPARED_BATTING).join(
        bowling.select("player_name", *COMPARED_BOWLING), "player_name", "full"
    )
    player_metrics = (
        lookups.filter(F.col("kind") == "compare")
        .select(
            "*",
            F.posexplode(F.array("term", "other_term")).alias("side", "player_name"),
        )
        .transform(skew_join, career_stats, "player_name", "left")
        .select(
            "*",
            F.explode(F.map_from_arrays(F.lit(metrics), values)).alias(
                "metric", "value"
            ),
        )
    )
    name_cols = [F.col("term").alias("player_a"), F.col("other_term").alias("player_b")]
    return player_metrics.groupBy("lookup_id", "metric", *name_cols).agg(
        F.max(F.when(F.col("side") == 0, F.col("value"))).alias("value_a"),
        F.max(F.when(F.col("side") == 1, F.col("value"))).alias("value_b"),
    )
