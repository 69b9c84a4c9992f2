import json
from itertools import product
from types import SimpleNamespace

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cricflow.session import get_shared_folder
from cricflow.sources import batch, feed, files
from cricflow.sources.store import MissingTableError, TableStore
from tests import support
from tests.awkward import NOON, make_message
from tests.support import assert_same_rows, collect_sorted, source

WICKET_HEADER = "kind,match_id,innings_number,over,ball_in_over,player_out,fielders"
FIELDS = {
    "n": "int",
    "big": "bigint",
    "rate": "double",
    "name": "string",
    "out": "boolean",
}


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = ['a,"b"', "back\\slash\\", '\\"', "two\nlines", "cr\r\nlf", "cr\r", "\n"]
    texts += [" é\t", "2.10"]
    rows = [{"result_text": text, "city": text, "result_margin": 0.1} for text in texts]
    rows += [{"venue": "#1", "result_margin": float("nan")}, {"venue": "null"}]
    path = str(tmp_path / "matches.csv")
    batch.write_csv(source(spark, "matches", [*rows, {"venue": ""}]), path)
    actual_df = batch.read_source(spark, str(tmp_path), "matches")
    assert_same_rows(actual_df, source(spark, "matches", [*rows, {}]))


def test_csv_maps_columns_by_header_and_numbers_rows_in_file_order(spark, tmp_path):
    (tmp_path / "b.csv").write_text(
        f"{WICKET_HEADER}\r\nlbw,7,1,19,2,C,\r\nlbw,8,1,0,1,D,\r\n"
    )
    (tmp_path / "a.csv").write_text(f'{WICKET_HEADER}\ncaught,9,2,3,1,A,"X,Y"\n')
    wickets_df = batch.read_csv(spark, str(tmp_path), "wickets")
    assert collect_sorted(
        wickets_df, "row_id", "match_id", "over_number", "fielders"
    ) == [
        (1, 9, 3, "X,Y"),
        (2, 7, 19, None),
        (3, 8, 0, None),
    ]


def test_csv_row_ids_follow_line_order_across_splits(spark, tmp_path):
    lines = [f"lbw,{match_id},1,0,1,A," for match_id in range(1, 2001)]
    (tmp_path / "wickets.csv").write_text("\n".join([WICKET_HEADER, *lines]))
    with support.settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        wickets_df = batch.read_source(spark, str(tmp_path), "wickets")
    assert collect_sorted(wickets_df, "row_id", "match_id") == [
        (n, n) for n in range(1, 2001)
    ]


def test_csv_file_is_split_unless_it_has_multiline_values(spark, tmp_path):
    for name, team, is_split in (("plain", 'A, "B"', True), ("broken", "A\nB", False)):
        escaped_team = team.replace('"', '""')
        lines = [
            "match_id,team",
            *[f'{match_id},"{escaped_team}"' for match_id in range(2000)],
        ]
        (tmp_path / name).write_text("\n".join(lines))
        with support.settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
            teams_df = batch.read_csv(spark, f"{tmp_path}/{name}", "match_teams")
        assert collect_sorted(teams_df) == [
            (match_id, team) for match_id in range(2000)
        ]
        assert (len(teams_df.inputFiles()) > 1) == is_split


@pytest.mark.parametrize("record", ["seven,Avon", "7", "7,Avon,Brent"])
def test_read_fails_on_malformed_record(spark, tmp_path, record):
    (tmp_path / "match_teams.csv").write_text(f"match_id,team\n1,Avon\n{record}\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        batch.read_source(spark, str(tmp_path), "match_teams")


def test_source_error_reports_missing_files_and_columns(spark, tmp_path):
    with pytest.raises(batch.SourceError, match="innings.parquet"):
        batch.read_checked_source(spark, str(tmp_path), "innings")
    spark.range(1).toDF("match_id").write.parquet(f"{tmp_path}/match_teams.parquet")
    with pytest.raises(batch.SourceError, match="lacks the columns team"):
        batch.read_checked_source(spark, str(tmp_path), "match_teams")


def parse_payloads(spark, payloads) -> list[tuple]:
    messages_df = source(
        spark, "feed_messages", [make_message(payload) for payload in payloads]
    )
    parsed_df = feed.with_payload_fields(messages_df, FIELDS)
    return [
        row[1:]
        for row in collect_sorted(parsed_df, "message_id", "is_well_formed", *FIELDS)
    ]


def test_payload_must_be_single_valid_json_object(spark):
    # Synthetic payloads, deliberately malformed for this test.
    malformed = [
        None,
        "",
        " ",
        "17",
        "null",
        '[{"n": 1}]',
        '{"n": 1',
        '{"n": 1} x',
        '{"n": 1}]',
    ]
    malformed += [
        '{"n": 1}{"n": 2}',
        '{"n": 1},{"n": 2}',
        "{'n': 1}",
        '{"n": NaN}',
        '{"n": 1,}',
    ]
    malformed += [
        '{"name": "\\q", "n": 1}',
        '{"name": "a\tb"}',
        '{"n": 01}',
        '{"n": [1,], "big": 2}',
    ]
    assert parse_payloads(spark, malformed) == [
        (False, None, None, None, None, None)
    ] * len(malformed)


def test_mistyped_payload_fields_are_not_coerced(spark):
    payloads = [
        ' {"n": -3, "big": 9223372036854775807, "rate": 7, "name": " \\u00e9\\n", "out": true}\n',
        {"n": "3", "big": True, "rate": "NaN", "name": 5, "out": "true"},
        '{"n": 2147483648, "big": 9223372036854775808, "rate": 1e999, "name": {}, "out": 1}',
        {"n": 4.5, "big": 4.0, "rate": 7.25, "remarks": {"name": "inner"}},
    ]
    assert parse_payloads(spark, payloads) == [
        (True, -3, 2**63 - 1, 7.0, " é\n", True),
        (True, None, None, None, None, None),
        (True, None, None, None, None, None),
        (True, None, 4, 7.25, None, None),
    ]


@settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.randoms(use_true_random=True))
def test_fuzzed_payload_validation_matches_json_parser(spark, rng):
    # Synthetic payload that is deliberately corrupted below for this test.
    valid_json = json.dumps(
        {"n": 12, "name": 'a"b', "x": {"y": [1, None]}, "rate": [2], "out": True}
    )

    def mutate_payload() -> str:
        offset = rng.randrange(len(valid_json))
        replacement = rng.choice(["", *'"\\,:{}[]0 e'])
        return (
            valid_json[:offset] + replacement + valid_json[offset + rng.randint(0, 2) :]
        )

    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    payloads = [mutate_payload() for _ in range(1000)]
    results = zip(payloads, parse_payloads(spark, payloads))
    assert [text for text, row in results if row[0] != is_json_object(text)] == []


def test_event_log_uses_line_numbers_as_message_ids(spark, tmp_path):
    (tmp_path / "events.jsonl").write_text('{"n": 5}\nbroken\n{"n": 6}\n')
    parsed_df = feed.with_payload_fields(
        feed.read_event_log(spark, str(tmp_path)), FIELDS
    )
    assert collect_sorted(parsed_df, "message_id", "n") == [(1, 5), (2, None), (3, 6)]


def test_kafka_records_get_distinct_ids(spark):
    positions = list(product(feed.TOPICS, range(2), range(2)))
    schema = (
        "topic string, partition int, offset long, timestamp timestamp, value binary"
    )
    kafka_df = batch.create_small_df(
        spark, [(*position, NOON, b"{}") for position in positions], schema
    )
    messages = collect_sorted(feed.kafka_messages(kafka_df), "message_id", "payload")
    assert len(set(messages)) == len(positions)
    assert {payload for _, payload in messages} == {"{}"}


def test_save_report_overwrites_existing_report(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.save_report("outcome", {"name": "old"})
    store.save_report("outcome", {"name": "Ébène"})
    assert store.read_report("outcome") == {"name": "Ébène"}
    assert files.list_names(spark, f"{tmp_path}/reports") == ["outcome.json"]


def test_journal_returns_latest_entry_at_any_length(spark, tmp_path):
    journal = files.Journal(spark, str(tmp_path))
    for index in range(20):
        assert journal.latest([-1]) == [index - 1]
        journal.append([index])


def test_partially_written_table_is_treated_as_missing(spark, tmp_path):
    (tmp_path / "dim_teams" / "_temporary").mkdir(parents=True)
    with pytest.raises(MissingTableError):
        TableStore(spark, tmp_path).read("dim_teams")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
