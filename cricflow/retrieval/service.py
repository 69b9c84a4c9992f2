"""Answer a table of chat questions from a warehouse and a passage index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cricflow.analytics import planning, players, tactics
from cricflow.analytics.teams import head_to_head
from cricflow.plans.tables import Tables
from cricflow.retrieval import answers, context, questions, tactical
from cricflow.retrieval.passages import PassageIndex
from cricflow.session import checkpoint, run_in_parallel
from cricflow.streaming.reports import live_summary


def context_parts(questions_df: DataFrame, tables: Tables) -> DataFrame:
    """Build the context parts for each distinct question text."""
    tables.pin("agg_team_performance", "agg_player_batting", "agg_player_bowling")
    knowledge = context.Knowledge(
        teams=tables.agg_team_performance,
        batting=tables.agg_player_batting,
        bowling=tables.agg_player_bowling,
        rivalries=head_to_head(tables.silver_sides, tables.silver_matches),
        venues=tables.dim_venues,
        live_summary=live_summary(tables.source("live_balls")),
    )
    return context.context_parts(questions.distinct_texts(questions_df), knowledge)


def mentions(texts: DataFrame, tables: Tables) -> DataFrame:
    """Find the teams and batters mentioned in each text."""
    batters = tables.balls_with_copies.select(
        F.col("batter").alias("player_name")
    ).distinct()
    return questions.mentions(texts, tables.dim_teams, batters)


def answer_with_sources(
    questions_df: DataFrame, warehouse_dir: str, index_dir: str
) -> DataFrame:
    """Answer each question from warehouse statistics and the passage index, with citations."""
    spark = questions_df.sparkSession
    contexts, citations = run_in_parallel(
        spark,
        lambda: context.contexts(
            context_parts(questions_df, Tables(spark, warehouse_dir))
        ),
        lambda: answers.cited_passages(questions_df, PassageIndex(spark, index_dir)),
    )
    return answers.sourced_answers(questions_df, contexts, citations)


def answer_tactical(questions_df: DataFrame, tables: Tables) -> DataFrame:
    """Answer questions matching ``tactical.TOPICS``, building plans only for relevant fixtures."""
    deliveries = tables.pin("silver_deliveries").silver_deliveries
    fixtures = tables.source("fixtures")
    lineups = tables.source("lineups")
    texts = checkpoint(
        questions.distinct_texts(questions_df).filter(
            F.size(tactical.detect_topics()) > 0
        )
    )
    entity_mentions = checkpoint(mentions(texts, tables))
    next_fixtures = checkpoint(
        tactical.find_next_fixtures(
            entity_mentions, tactics.explode_fixture_sides(fixtures)
        )
    )

    fixture_sides = next_fixtures.drop("text_id").distinct()
    sides = tables.silver_sides
    matches = tables.silver_matches
    snapshots = tables.over_snapshots
    reports = run_in_parallel(
        tables.spark,
        lambda: players.phase_splits(deliveries),
        lambda: tactics.plan_bowling_rotations(
            fixture_sides, deliveries, sides, lineups
        ),
        lambda: tactics.plan_batting_orders(
            fixture_sides, tables.batting_cards, lineups
        ),
        lambda: planning.predictability(matches, sides, snapshots, fixtures),
        lambda: planning.projected_totals(tables.dim_teams, tables.silver_innings),
    )
    answers_by_text = tactical.build_tactical_answers(
        texts, entity_mentions, next_fixtures, tactical.Reports(*reports)
    )
    return questions.for_each_question(questions_df, answers_by_text)
