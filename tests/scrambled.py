"""Random low-cardinality tables that exercise combinations of ties, duplicates and nulls.

All names and texts are synthetic test data.
"""

import json
import random
from datetime import timedelta

from cricflow.sources.schemas import SOURCE_COLUMNS
from tests.awkward import NOON

_TEAMS = ["Avon", "avon", "Brent", "Brent ", "Ébène", "North Avon", ""]
_PLAYERS = [
    "A Hill",
    "a hill",
    "B Moor",
    "C Dale",
    "É Åsen",
    "Dale",
    "🏏 Fan",
    "ﬁ Oak",
    "",
]
_TERMS = ["", "a", "AVON", "on", "Dale", "A Hill", "B Moor", "é", "Brent", "val", "%"]
_COUNTS = [-1, 0, 0, 1, 2, 4, 6, 7, 150]

_CHOICES_BY_TYPE = {
    "int": _COUNTS,
    "double": [0.0, 3.0, 7.0, 10.0, 30.0, float("nan")],
    "string": ["x", "X", "", "Unknown"],
    "boolean": [True, False],
    "timestamp": [
        NOON + timedelta(seconds=seconds) for seconds in (0, 59.999, 60, 86400)
    ],
}

_ROW_COUNTS = {
    "deliveries": 3000,
    "wickets": 600,
    "live_balls": 3000,
    "feed_messages": 400,
}
_NON_NULLABLE_COLUMNS = ("topic", "received_at", "requested_at", "asked_at", "kind")
_CRICKET_TABLES = [
    t for t in SOURCE_COLUMNS if t not in ("documents", "pages", "embeddings")
]
