"""Tests for the column expression helpers."""

from datetime import UTC, datetime

from reelmill.functions import sql, text, time


def assert_function_results(spark, function, data_type, expected):
    df = spark.createDataFrame([(value,) for value in expected], f"value {data_type}")
    assert dict(df.selectExpr("value", function("value")).collect()) == expected


def epoch_seconds(*parts):
    return int(datetime(*parts, tzinfo=UTC).timestamp())


def test_quoted_string_literals_round_trip(spark):
    texts = [
        "",
        "it's",
        "\\",
        "\\'",
        '"',
        "\\n\n",
        "\\%_",
        "${spark.app.name}",
        "\\u0041",
        "--/*",
    ]
    assert list(spark.range(1).selectExpr(*map(sql.quoted, texts)).first()) == texts


def test_integer_accepts_only_optional_sign_and_ascii_digits(spark):
    valid = {"0": 0, "+7": 7, "-007": -7, "0" * 30 + "1": 1, str(2**63 - 1): 2**63 - 1}
    invalid = dict.fromkeys(
        [None, "", " 1", "1\n", "1.0", "1e3", "--1", "١", str(2**63)]
    )
    assert_function_results(spark, text.integer, "string", valid | invalid)


def test_padded_integer_allows_only_ascii_whitespace(spark):
    expected = {
        " \t1\r\n": 1,
        "\x0b2\x0c": 2,
        "\xa01": None,
        "\x001": None,
        "1 1": None,
    }
    assert_function_results(
        spark, lambda value: text.integer(value, padded=True), "string", expected
    )


def test_strips_only_one_trailing_carriage_return(spark):
    expected = {
        "a\r": "a",
        "a\r\r": "a\r",
        "a\rb": "a\rb",
        "\r": "",
        "\U0001f3ac\r": "\U0001f3ac",
    }
    assert_function_results(spark, text.without_carriage_return, "string", expected)


def test_dotted_time_is_parsed_strictly_as_utc(spark):
    valid = {
        "29.02.2024T23:59:59": epoch_seconds(2024, 2, 29, 23, 59, 59),
        "10.03.2024T02:30:00": epoch_seconds(2024, 3, 10, 2, 30),
        "01.01.0001T00:00:00": epoch_seconds(1, 1, 1),
    }
    invalid = [
        "29.02.2023T00:00:00",
        "99.99.2023T12:00:00",
        "01.01.0000T00:00:00",
        "1.1.2024",
        None,
    ]
    assert_function_results(
        spark, time.parse_dotted_time, "string", valid | dict.fromkeys(invalid)
    )


def test_weeks_start_on_monday(spark):
    monday = epoch_seconds(2024, 1, 1)
    expected = {
        monday: monday,
        monday - 1: epoch_seconds(2023, 12, 25),
        1: epoch_seconds(1969, 12, 29),
    }
    assert_function_results(spark, time.week_start, "long", expected)


def test_epoch_seconds_in_session_time_zone_dst_gap(spark):
    whole_ts = datetime(2024, 3, 10, 2, 30)
    fractional_ts = datetime(2024, 3, 10, 2, 30, 0, 1)
    seconds = epoch_seconds(2024, 3, 10, 2, 30)
    assert_function_results(
        spark,
        time.epoch_seconds,
        "timestamp_ntz",
        {whole_ts: seconds, fractional_ts: seconds},
    )
    rounded_up = {whole_ts: seconds, fractional_ts: seconds + 1}
    assert_function_results(
        spark,
        lambda value: time.epoch_seconds(value, ceiling=True),
        "timestamp_ntz",
        rounded_up,
    )
