from datetime import date, datetime

from pyspark.sql.functions import element_at, lit

from tests.building import make_df
from viewtally.functions.bands import FINISHED_VIEW_BANDS, VIEWING_TIME_BANDS
from viewtally.functions.dates import elapsed_units, month_label, week_end
from viewtally.functions.measures import finished, ratio, whole_minutes
from viewtally.functions.text import genre_names, series_id, slug, strip_ascii_space


def assert_expression_results(spark, data_type, expression, cases):
    """Check ``expression`` against ``cases``, a map of column ``x`` values to expected results."""
    input_df = make_df(spark, f"x {data_type}", [(value,) for value in cases])
    assert dict(input_df.select("x", expression).collect()) == cases


def test_slug(spark):
    cases = {
        "Set-top Box (4K)": "set-top-box-4k",
        "\tPhone \n": "phone",
        "( Web  Player )": "web--player",
        "TÉLÉ ": "télé",
        "": "",
    }
    assert_expression_results(spark, "string", slug("x"), cases)


def test_series_id(spark):
    assert_expression_results(
        spark, "string", series_id("x", "hour-of-day"), {"a/b/c": "a-b-c-hour-of-day"}
    )


def test_strips_only_ascii_whitespace(spark):
    cases = {" \ta b\r": "a b", "\N{NO-BREAK SPACE}a": "\N{NO-BREAK SPACE}a"}
    assert_expression_results(spark, "string", strip_ascii_space("x"), cases)


def test_genre_names(spark):
    cases = {
        " drama ": ["drama"],
        "[drama, comedy,drama, ]": ["drama", "comedy"],
        "news, sport": ["news, sport"],
        "[": ["["],
        "[]": [],
        None: None,
    }
    assert_expression_results(spark, "string", genre_names("x"), cases)


def test_finished_uses_exclusive_threshold_and_is_false_for_nulls(spark):
    cases = [(3241, 3600), (3240, 3600), (1, 0), (0, 0), (None, 60), (60, None)]
    views = make_df(spark, "duration bigint, runtime bigint", cases)
    assert [tuple(row) for row in views.filter(finished()).collect()] == [
        (3241, 3600),
        (1, 0),
    ]
    assert views.filter(~finished()).count() == 4


def test_ratio_is_zero_for_zero_or_null_denominator(spark):
    assert_expression_results(
        spark, "bigint", ratio(lit(3), "x"), {2: 1.5, 0: 0.0, None: 0.0}
    )


def test_minutes_are_rounded_down(spark):
    assert_expression_results(
        spark, "bigint", whole_minutes("x"), {119: 1, 120: 2, -1: -1, None: 0}
    )


def test_band_boundaries(spark):
    def get_band_label(bands):
        return element_at(lit(bands.labels), bands.number("x"))

    count_cases = {4: "5", 5: "10", 9: "10", 10: "20", 59: "60", 60: "more than 60"}
    duration_cases = {
        -5: "1 h",
        3600: "2 h",
        7200: "4 h",
        71_999: "20 h",
        72_000: "more than 20 h",
    }
    assert_expression_results(
        spark, "bigint", get_band_label(FINISHED_VIEW_BANDS), count_cases
    )
    assert_expression_results(
        spark, "bigint", get_band_label(VIEWING_TIME_BANDS), duration_cases
    )


def test_week_end_is_on_or_after_input_date(spark):
    cases = {date(2017, 4, 7): date(2017, 4, 7), date(2017, 4, 8): date(2017, 4, 14)}
    assert_expression_results(spark, "date", week_end("x", 4), cases)


def test_month_label(spark):
    assert_expression_results(
        spark, "date", month_label("x"), {date(2017, 8, 13): "2017-08", None: "none"}
    )


def test_elapsed_time_ignores_dst_in_session_time_zone(spark):
    # A DST transition skips the first hour of this day in the test session's time zone.
    cases = {datetime(2017, 8, 13, 0, 59, 59, 999999): 24, datetime(2017, 8, 13, 1): 25}
    assert_expression_results(
        spark, "timestamp_ntz", elapsed_units("x", "1 HOUR", date(2017, 8, 12)), cases
    )
