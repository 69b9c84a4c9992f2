from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from cricflow.functions import cricket, numeric, text
from cricflow.sources.batch import create_small_df
from tests.support import settings


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, data_type, values):
        df = create_small_df(spark, [[value] for value in values], f"x {data_type}")
        return df.select(expression.alias("y")).toArrow()["y"].to_pylist()

    return evaluate_expression


def test_round_half_even_tolerates_floating_point_error(evaluate):
    values = [0.125, 0.135, 2.675, 7.625000000000001, -0.125, 0.1251, None]
    rounded = evaluate(numeric.round_half_even("x", 2), "double", values)
    assert rounded == [0.12, 0.14, 2.68, 7.62, -0.12, 0.13, None]


def test_safe_divide_returns_default_for_non_positive_divisor(evaluate):
    assert evaluate(numeric.safe_divide(F.lit(6), "x", 999.0), "int", [4, 0, -1]) == [
        1.5,
        999,
        999,
    ]


def test_is_finite_rejects_nan_and_infinity(evaluate):
    values = [1.0, float("nan"), float("inf"), float("-inf"), None]
    assert evaluate(numeric.is_finite("x"), "double", values) == [
        True,
        False,
        False,
        False,
        None,
    ]


def test_phases_change_after_six_and_sixteen_overs(evaluate):
    phases = evaluate(cricket.phase_name("x"), "int", [5, 6, 15, 16, None])
    assert phases == ["powerplay", "middle", "middle", "death", "middle"]


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(evaluate):
    values = [" \ta  b　\n", " ", "", "a\n\nb", None]
    assert evaluate(text.strip("x"), "string", values) == [
        "a  b",
        "",
        "",
        "a\n\nb",
        None,
    ]


def test_parse_iso_date_accepts_only_valid_dates_in_strict_format(evaluate):
    values = [
        "2020-02-29",
        "2021-02-29",
        "2020-1-1",
        " 2020-01-01",
        "2020-01-01\n",
        "0000-01-01",
    ]
    assert (
        evaluate(text.parse_iso_date("x"), "string", values)
        == [date(2020, 2, 29)] + [None] * 5
    )


def test_parse_utc_timestamp_ignores_session_time_zone(spark, evaluate):
    values = [
        "2026-01-05T14:03:07.25",
        "2026-01-05 14:03:07",
        "2026-01-05T24:00:00",
        "2026-01-05T14:03:07.1234567",
    ]
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        parsed = evaluate(text.parse_utc_timestamp("x"), "string", values)
    assert parsed == [datetime(2026, 1, 5, 14, 3, 7, 250000, UTC), None, None, None]


def test_abbreviate_counts_code_points(evaluate):
    assert evaluate(text.abbreviate("x", 2), "string", ["🏏🏏", "🏏🏏a"]) == [
        "🏏🏏",
        "🏏🏏...",
    ]


def test_extract_html_text_removes_markup_and_boilerplate(evaluate):
    html = (
        '<html><script>var t="</p>";</script><nav><a href="/">Home</a></nav><!-- ad -->'
        "<p>Fish &amp;lt; chips:\n1 < 2</p><footer>Imprint</footer></html>"
    )
    assert evaluate(text.extract_html_text("x"), "string", [html, None]) == [
        "Fish &lt; chips: 1 < 2",
        None,
    ]
