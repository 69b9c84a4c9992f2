"""Test contexts against a reference loop over SQL results, and answers with and without a model."""

import json
import time

import pytest

from cricflow.analytics.queries import bowling_rotation_plan
from cricflow.retrieval import queries
from tests.awkward import NOON, ball, match, make_sides
from tests.support import run_reference_sql, settings, source, write_folder


def test_routes_tactical_questions_to_matching_reports(spark, tmp_path):
    # These questions are synthetic test data.
    questions = [
        "Is Hill good in the POWERPLAY, or at the end of an innings?",
        "Who should bowl for Brent?",
        "Should Brent open with pace, and can they beat Avon?",
        "Predict the score of Crewe",
        "Who is Hill?",
    ]
    fixtures = [
        {"fixture_id": 1, "team1": "Brent", "team2": "Brent", "starts_at": NOON},
        {"fixture_id": 2, "team1": "Avon", "team2": "Brent"},
        {"fixture_id": 3, "team1": "Brent", "team2": "Derby", "starts_at": NOON},
    ]
    folder = write_folder(
        tmp_path,
        matches=[match(1), match(2)],
        match_teams=[*make_sides(1), *make_sides(2, "Crewe")],
        deliveries=[
            ball(1, 1, 0, number, 4, bowler=name) for number, name in enumerate("VWXYZ")
        ],
        innings=[
            {"match_id": 1, "innings_number": 1, "team": "Avon", "total_runs": 140}
        ],
        fixtures=fixtures,
        questions=[{"question": text} for text in questions],
    )
    rows = queries.answer_tactical_questions(spark, folder).collect()
    answers = {row[:4]: json.loads(row.answer) for row in rows}
    assert len(answers) == len(rows)
    assert [
        split["runs"] for split in answers.pop((1, "powerplay", "A Hill", None))
    ] == [20]
    assert answers.pop((1, "death", "A Hill", None)) == []
    plan_df = bowling_rotation_plan(spark, folder).filter(
        "fixture_id = 3 AND team_name = 'Brent'"
    )
    overs = [over.asDict() for over in sorted(plan_df.collect())]
    assert len(overs) == 20 and answers.pop((2, "bowling_plan", "Brent", 3)) == overs
    for team, status in (("Avon", "planned"), ("Brent", "no_batters")):
        assert answers.pop((3, "batting_plan", team, 2))[0]["status"] == status
        assert [row["favourite"] for row in answers.pop((3, "outcome", team, 2))] == [
            "Avon"
        ]
    assert answers == {
        (4, "outcome", "Crewe", None): [],
        (4, "score", "Crewe", None): [{"team_name": "Crewe", "predicted_score": 140}],
    }
