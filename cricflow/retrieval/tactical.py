"""Answer questions about phases, strategy and predictions with rows from the matching report."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cricflow.analytics.tactics import SIDE_KEY
from cricflow.functions.text import contains_any
from cricflow.operators.combine import left_join_null_safe, union_all
from cricflow.operators.selection import keep_first
from cricflow.operators.skew import skew_join


class Topic(NamedTuple):
    """A topic's entity type and keyword groups. A text must contain a keyword from every group."""

    entity_type: str
    keywords: list[list[str]]
    needs_fixture: bool = False


TOPICS = {
    "powerplay": Topic("player", [["powerplay"]]),
    "death": Topic("player", [["death", "end of an innings"]]),
    "bowling_plan": Topic("team", [["should"], ["bowl"]], needs_fixture=True),
    "batting_plan": Topic("team", [["should"], ["bat", "open"]], needs_fixture=True),
    "outcome": Topic("team", [["beat", "predict"]], needs_fixture=True),
    "score": Topic("team", [["predict"], ["score"]]),
}

_SUBJECT_KEY = ["topic", "entity_name", "fixture_id"]


class Reports(NamedTuple):
    """Source reports for answers. Plans only need to cover ``find_next_fixtures`` results."""

    phase_splits: DataFrame
    rotations: DataFrame
    orders: DataFrame
    predictability: DataFrame
    projected_totals: DataFrame


def detect_topics() -> Column:
    """Return an array of the names of all ``TOPICS`` that match the ``text`` column."""
    topic_exprs = []
    for name, topic in TOPICS.items():
        group_conditions = [contains_any("text", group) for group in topic.keywords]
        topic_exprs.append(F.when(F.array_min(F.array(*group_conditions)), name))
    return F.array_compact(F.array(*topic_exprs))


def find_next_fixtures(
    entity_mentions: DataFrame, fixture_sides: DataFrame
) -> DataFrame:
    """Return each mentioned team's next row in ``fixture_sides`` (one row per fixture and team).

    Prefer its earliest fixture against another team in the same text, else its earliest overall.
    """
    start_order = [F.asc_nulls_last("starts_at"), "fixture_id"]
    team_mentions = entity_mentions.filter(F.col("entity_type") == "team").select(
        "text_id", "entity_name"
    )
    teams = team_mentions.toDF("text_id", "team_name")
    opponents = team_mentions.toDF("text_id", "opponent")
    candidates = [
        skew_join(
            df, keep_first(fixture_sides, join_keys, start_order), join_keys
        ).withColumn("rank", F.lit(rank))
        for rank, (df, join_keys) in enumerate(
            [
                (teams.join(opponents, "text_id"), ["team_name", "opponent"]),
                (teams, ["team_name"]),
            ]
        )
    ]
    return keep_first(
        union_all(candidates), ["text_id", "team_name"], ["rank", *start_order]
    ).drop("rank")


def build_tactical_answers(
    texts: DataFrame, entity_mentions: DataFrame, fixtures: DataFrame, reports: Reports
) -> DataFrame:
    """Return (text_id, topic, entity_name, fixture_id, answer) per text, topic and entity.

    ``answer`` is a JSON array of the matching report rows, or an empty array if there are none.
    """
    entity_type_map = F.create_map(
        *[F.lit(x) for name, t in TOPICS.items() for x in (name, t.entity_type)]
    )
    needs_fixture = F.col("topic").isin(
        [name for name, t in TOPICS.items() if t.needs_fixture]
    )
    team_fixtures = fixtures.select(
        "text_id", F.col("team_name").alias("entity_name"), "fixture_id"
    )
    subjects = (
        texts.select("text_id", F.explode(detect_topics()).alias("topic"))
        .withColumn("entity_type", entity_type_map[F.col("topic")])
        .join(entity_mentions, ["text_id", "entity_type"])
        .join(team_fixtures, ["text_id", "entity_name"], "left")
        .withColumn("fixture_id", F.when(needs_fixture, F.col("fixture_id")))
    )

    phase_splits = reports.phase_splits
    predictability = reports.predictability
    predictability_by_side = predictability.join(
        fixtures.select(*SIDE_KEY).distinct(), "fixture_id"
    )
    json_reports = [
        _aggregate_as_json(phase_splits, F.col("match_phase"), "player_name"),
        _aggregate_as_json(
            reports.rotations, F.lit("bowling_plan"), "team_name", "over_number"
        ),
        _aggregate_as_json(
            reports.orders, F.lit("batting_plan"), "team_name", "batting_position"
        ),
        _aggregate_as_json(
            predictability_by_side,
            F.lit("outcome"),
            "team_name",
            columns=predictability.columns,
        ),
        _aggregate_as_json(reports.projected_totals, F.lit("score"), "team_name"),
    ]
    answers = left_join_null_safe(subjects, union_all(json_reports), _SUBJECT_KEY)
    return answers.select("text_id", *_SUBJECT_KEY, "answer").fillna({"answer": "[]"})


def _aggregate_as_json(
    report: DataFrame,
    topic: Column,
    entity_column: str,
    *order_by: str,
    columns: list[str] | None = None,
) -> DataFrame:
    """Aggregate report rows into one JSON array per topic, entity and fixture (if present)."""
    group_keys = [topic.alias("topic"), F.col(entity_column).alias("entity_name")]
    group_keys += [name for name in report.columns if name == "fixture_id"]
    sortable_row = F.struct(
        *order_by, F.struct(*(columns or report.columns)).alias("row")
    )
    rows_json = F.to_json(
        F.sort_array(F.collect_list(sortable_row))["row"], {"ignoreNullFields": "false"}
    )
    return report.groupBy(*group_keys).agg(rows_json.alias("answer"))
