"""Synthetic edge-case rows to add to the sample data in tests."""

import json
import random
from datetime import UTC, datetime

import pyarrow.parquet as pq

NOON = datetime(2026, 1, 5, 12, tzinfo=UTC)
LONG_NAME = "Extraordinarily Long Named Memorial Cricket Ground of the North"

_NON_NULLABLE_COLUMNS = ("topic", "received_at", "requested_at", "asked_at", "kind")


def match(match_id, **overrides) -> dict:
    """Build a row for a men's match between Avon and Brent, won by Avon by default."""
    defaults = {
        "gender": "male",
        "match_date": "2020-01-01",
        "venue": "Oval",
        "city": "Ash",
        "winner": "Avon",
        "toss_winner": "Brent",
        "overs": 20,
    }
    return {"match_id": match_id, **defaults, **overrides}


def ball(match_id, innings, over, ball_in_over, runs=1, **overrides) -> dict:
    """Build a ball row for the match files or the live source. Avon bats first."""
    teams = ("Avon", "Brent") if innings == 1 else ("Brent", "Avon")
    return {
        "match_id": match_id,
        "innings_number": innings,
        "over_number": over,
        "ball_in_over": ball_in_over,
        "batting_team": teams[0],
        "bowling_team": teams[1],
        "batter": "A Hill",
        "non_striker": "C Dale",
        "bowler": "B Moor",
        "runs_batter": runs,
        "runs_total": runs,
        "received_at": NOON,
        **overrides,
    }


def make_sides(match_id, *teams) -> list[dict]:
    """Build one row per team in a match, defaulting to Avon and Brent."""
    return [{"match_id": match_id, "team": team} for team in teams or ("Avon", "Brent")]


def make_message(payload, topic="ball_events", **overrides) -> dict:
    """Build a feed message, serialising a dict payload as JSON."""
    text = json.dumps(payload, default=str) if isinstance(payload, dict) else payload
    return {"topic": topic, "received_at": NOON, "payload": text, **overrides}


def make_lookup(kind, term, other_term=None) -> dict:
    """Build a statistics lookup request."""
    return {"requested_at": NOON, "kind": kind, "term": term, "other_term": other_term}
