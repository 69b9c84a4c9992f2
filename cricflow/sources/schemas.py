"""Declared schemas of the source tables. ``row_id`` is a row's position in its source."""

from collections.abc import Mapping

EXTRAS_COLUMNS = [
    "extras_byes",
    "extras_legbyes",
    "extras_noballs",
    "extras_wides",
    "extras_penalty",
]
RUNS_COLUMNS = ["runs_batter", "runs_extras", "runs_total"]

_BALL_POSITION = {
    "match_id": "bigint",
    "innings_number": "int",
    "over_number": "int",
    "ball_in_over": "int",
}

# Fields of a live ball event, shared by typed rows and feed payloads.
BALL_EVENT_FIELDS = {
    **_BALL_POSITION,
    "batting_team": "string",
    "bowling_team": "string",
    "batter": "string",
    "bowler": "string",
    **dict.fromkeys(RUNS_COLUMNS, "int"),
    "extras_type": "string",
    "is_wicket": "boolean",
    "wicket_kind": "string",
}

SOURCE_COLUMNS = {
    "matches": {
        "row_id": "bigint",
        "match_id": "bigint",
        "data_version": "string",
        "created": "string",
        "revision": "int",
        "match_date": "string",
        "season": "string",
        "event_name": "string",
        "event_match_number": "int",
        "match_type": "string",
        "match_type_number": "int",
        "gender": "string",
        "team_type": "string",
        "venue": "string",
        "city": "string",
        "overs": "int",
        "balls_per_over": "int",
        "toss_winner": "string",
        "toss_decision": "string",
        "winner": "string",
        "result_type": "string",
        "result_margin": "double",
        "result_text": "string",
        "result_method": "string",
    },
    "deliveries": {
        "row_id": "bigint",
        **_BALL_POSITION,
        "batting_team": "string",
        "batter": "string",
        "bowler": "string",
        "non_striker": "string",
        **dict.fromkeys(RUNS_COLUMNS + EXTRAS_COLUMNS, "int"),
        "review_by": "string",
        "review_batter": "string",
        "review_decision": "string",
        "review_type": "string",
        "replacement_role": "string",
        "replacement_team": "string",
        "replacement_in": "string",
        "replacement_out": "string",
    },
    "innings": {
        "row_id": "bigint",
        "match_id": "bigint",
        "innings_number": "int",
        "team": "string",
        "total_runs": "int",
        "total_wickets": "int",
        "total_balls": "int",
        **dict.fromkeys(EXTRAS_COLUMNS, "int"),
    },
    "wickets": {
        "row_id": "bigint",
        **_BALL_POSITION,
        "player_out": "string",
        "kind": "string",
        "fielders": "string",
    },
    "match_teams": {"match_id": "bigint", "team": "string"},
    "player_of_match": {"match_id": "bigint", "player_name": "string"},
    "player_profiles": {
        "row_id": "bigint",
        "player_name": "string",
        "team_name": "string",
        "player_role": "string",
        "batting_style": "string",
        "bowling_style": "string",
        "updated_at": "timestamp",
    },
    "live_balls": {
        "row_id": "bigint",
        "received_at": "timestamp",
        "event_ts": "timestamp",
        **BALL_EVENT_FIELDS,
    },
    "feed_messages": {
        "message_id": "bigint",
        "topic": "string",
        "received_at": "timestamp",
        "payload": "string",
    },
    "prediction_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp",
        "innings_number": "int",
        "over_number": "int",
        "current_score": "int",
        "current_wickets": "int",
        "batting_team": "string",
        "bowling_team": "string",
        "venue": "string",
        "target_runs": "int",
    },
    "questions": {
        "question_id": "bigint",
        "asked_at": "timestamp",
        "question": "string",
    },
    "stat_lookups": {
        "lookup_id": "bigint",
        "requested_at": "timestamp",
        "kind": "string",
        "term": "string",
        "other_term": "string",
    },
    "fixtures": {
        "fixture_id": "bigint",
        "starts_at": "timestamp",
        "event_name": "string",
        "venue": "string",
        "city": "string",
        "team1": "string",
        "team2": "string",
    },
    "lineups": {
        "row_id": "bigint",
        "fixture_id": "bigint",
        "team": "string",
        "player_name": "string",
    },
    "documents": {"doc_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<float>", "label": "int"},
}

# The six source files in a batch load.
MATCH_FILES = (
    "matches",
    "deliveries",
    "innings",
    "wickets",
    "match_teams",
    "player_of_match",
)


def ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
