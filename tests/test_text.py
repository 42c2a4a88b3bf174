"""Tests for parsing numbers, timestamps and lines. The invalid inputs are synthetic."""

from datetime import UTC, datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st

from pulseloom.functions import text
from pulseloom.sources.literals import create_dataframe
from tests.builders import EPOCH, START, timestamp_at, collect_as_map


def parse_texts(spark, parser, texts):
    df = create_dataframe(spark, [(item,) for item in texts], "text STRING")
    return collect_as_map(df.withColumn("parsed", parser(df.text)), "text", "parsed")


def test_parse_number_accepts_only_finite_ascii_decimals(spark):
    valid = {
        "1": 1,
        "-1.5": -1.5,
        "+.5": 0.5,
        "2.": 2,
        "1e3": 1000,
        " 1E-2\t": 0.01,
        "\N{NO-BREAK SPACE}7\r": 7,
    }
    invalid = [
        "",
        ".",
        "1,5",
        "1f",
        "1d",
        "0x10",
        "nan",
        "Infinity",
        "1e999",
        "1e",
        "1 2",
        "٣",
        None,
    ]
    assert parse_texts(
        spark, text.parse_number, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)
    missing = dict.fromkeys(["", " ", "nan", "NaN", None])
    assert (
        parse_texts(spark, text.parse_checked_number, valid | missing)
        == valid | missing
    )


def test_parse_integer_rejects_decimals_and_int64_overflow(spark):
    expected = {
        "21": 21,
        "+7": 7,
        " -3\t": -3,
        "21.0": None,
        "2e1": None,
        str(2**63): None,
        "": None,
    }
    assert parse_texts(spark, text.parse_integer, expected) == expected


def test_epoch_and_iso_formats_parse_to_same_instant_regardless_of_session_timezone(
    wide_spark,
):
    texts = [
        f"{EPOCH}.000000",
        f"{EPOCH / 1e9}e9",
        "2025-02-15 10:00:00",
        " 2025-02-15T15:30:00+05:30\r",
    ]
    assert set(parse_texts(wide_spark, text.parse_time, texts).values()) == {START}


def test_parse_time_rounds_to_microseconds_and_rejects_malformed_or_out_of_range_values(
    spark,
):
    expected = {
        f"{EPOCH}.0000006": timestamp_at(1e-6),
        "2025-02-15T09:59:59.9999996Z": START,
        "1e-999999999": datetime(1970, 1, 1, tzinfo=UTC),
        "1900-01-01 00:00:00": datetime(1900, 1, 1, tzinfo=UTC),
    }
    invalid = [
        "1899-12-31 23:59:59",
        "2201-01-01 00:00:00",
        "1e15",
        "1e999999999",
        "2025-02-29 10:00:00",
    ]
    invalid += [
        "2025-02-15 24:00:00",
        "2025-02-15",
        "2025-02-15 10:00",
        "2025-02-15 10:00:00+0530",
        "now",
    ]
    assert parse_texts(
        spark, text.parse_time, [*expected, *invalid]
    ) == expected | dict.fromkeys(invalid)


_TIMEZONES = st.integers(-23 * 60, 23 * 60).map(
    lambda minutes: timezone(timedelta(minutes=minutes))
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.datetimes(datetime(1901, 1, 1), datetime(2200, 1, 1), timezones=_TIMEZONES),
        min_size=40,
    )
)
def test_iso_timestamps_round_trip(spark, timestamps):
    expected = {timestamp.isoformat(): timestamp for timestamp in timestamps}
    assert parse_texts(spark, text.parse_time, expected) == expected


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.sets(st.text("a, \t\r\n", max_size=12), min_size=60))
def test_line_parsing_drops_blank_lines_and_leading_whitespace(spark, texts):
    expected = {
        item: [line.lstrip() for line in item.split("\n") if line.strip()]
        for item in texts
    }
    assert (
        parse_texts(
            spark,
            lambda column: text.split_lines(text.remove_blank_lines(column)),
            texts,
        )
        == expected
    )
