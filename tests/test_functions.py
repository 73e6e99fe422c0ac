"""Edge case tests for column expressions. The malformed values are synthetic."""

import hashlib
import json
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from nimbostar.functions import cells, changes, formatting, geo, naming, payload, times
from tests.support import evaluate, table, collect_sorted_tuples

DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30, 15, 750000)

TEXT_CASES = {
    "blank_to_null": (
        lambda: cells.blank_to_null("x"),
        {
            " a b ": "a b",
            "\x00\ta\r\n": "a",
            "": None,
            " \t": None,
            None: None,
            "NA": "NA",
            "\xa0a": "\xa0a",
        },
    ),
    "guarded_decimal": (
        lambda: cells.guarded_decimal("x"),
        {"19.4": 19.4, "-3": -3.0, "+7": 7.0, ".5": 0.5, "\x01 2.5\n": 2.5}
        | dict.fromkeys(
            ["5.", "1e3", "NaN", "n/a", "19,4", "1.5d", "１２", "1 2", "", None]
        ),
    ),
    "guarded_integer": (
        lambda: cells.guarded_integer("x", "smallint"),
        {"+7": 7, "-32768": -32768, "007": 7, "\x00 8\t": 8}
        | dict.fromkeys(["32768", "19.4", "8\x7f", "٣", None]),
    ),
    "epoch": (
        lambda: cells.guarded_integer("x", "bigint", cells.EPOCH_PATTERN),
        {"9999999999": 9999999999, "-5": None, "+5": None, "12345678901": None},
    ),
    "parse_or_default": (
        lambda: cells.parse_or_default("x", cells.INTEGER_PATTERN, missing="0"),
        {None: "0", "x": None, "-5": "-5", "01": "01"},
    ),
    "strict_cast": (lambda: cells.strict_cast("x", "smallint"), {"82": 82, None: None}),
    "flag_to_boolean": (
        lambda: cells.flag_to_boolean("x"),
        {"1": True, "0": False, "2": None, "01": None, "yes": None},
    ),
    "parse_time": (
        lambda: times.parse_time("x"),
        {
            "2025-03-09 02:30": datetime(2025, 3, 9, 2, 30),
            " 2024-02-29 23:59:59\t": datetime(2024, 2, 29, 23, 59, 59),
        }
        | dict.fromkeys(
            [
                "2025-02-29 10:00",
                "2025-03-04 24:00",
                "2025-03-04T10:00",
                "2025-03-04",
                "2025-3-4 1:00",
            ]
        ),
    ),
    "time_or_sentinel": (
        lambda: times.time_or_sentinel("x"),
        {
            "2024-01-15 19:30": datetime(2024, 1, 15, 19, 30),
            "bad": datetime(1900, 1, 1),
            None: None,
        },
    ),
    "format_fixed": (
        lambda: formatting.format_fixed("x", 2),
        {
            "2.675": "2.68",
            "-2.675": "-2.68",
            "1": "1.00",
            ".5": "0.50",
            "1.0E-7": "0.00",
            None: None,
        }
        | {"0.1249999999999999999999": "0.12", "1.0E40": "1" + "0" * 40 + ".00"},
    ),
    "without_fraction": (
        lambda: formatting.without_fraction("x").try_cast("bigint"),
        {
            "7.9": 7,
            "-7.9": -7,
            "-.5": 0,
            "+3": 3,
            "0.99999999999999999999": 0,
            "1.23456789E7": 12345678,
            "-1.0E-4": 0,
        },
    ),
    "split_csv_line": (
        lambda: formatting.split_csv_line("x"),
        {
            'a,"b, c", d ': ["a", "b, c", "d"],
            ",,": ["", "", ""],
            '"say ""hi""","""",""': ['say "hi"', '"', ""],
            'back\\,"slash\\"," padded "': ["back\\", "slash\\", "padded"],
            '"'
            + 'long ""text"", ' * 5000
            + '.",z': ['long "text", ' * 5000 + ".", "z"],
        },
    ),
    "absolute_url": (
        lambda: naming.absolute_url("x"),
        {
            "//a.example/i.png": "https://a.example/i.png",
            "http://a.example//i.png": "http://a.example//i.png",
        },
    ),
    "request_url": (
        lambda: naming.request_url(lit("https://a.example/now?x=1?y"), "x"),
        {
            "Port Town": "https://a.example/now?q=Port%20Town&aqi=yes",
            "10.5,106.2": "https://a.example/now?q=10.5,106.2&aqi=yes",
        },
    ),
    "dated_file": (
        lambda: naming.dated_file("x", date(2025, 4, 2)),
        {"out/": "out/feed_20250402.csv", "a\\b\\x.csv": "a/b/feed_20250402.csv"}
        | {"out": "feed_20250402.csv", None: None},
    ),
    "run_number": (
        lambda: naming.run_number("x"),
        {
            "EXT_S1_20250301_007": 7,
            "EXEC-S1-20250301-1000": 1000,
            "manual": None,
            "EXT_S1_20250301_1\n": None,
        },
    ),
}


@pytest.mark.parametrize("name", TEXT_CASES)
def test_text_function(spark, name):
    build_expression, expected = TEXT_CASES[name]
    assert evaluate(spark, build_expression(), expected) == expected


@pytest.mark.parametrize("value", ["x", "40000", "1.5"])
def test_strict_cast_raises_on_invalid_value(spark, value):
    with pytest.raises(PySparkException, match="not a valid smallint"):
        evaluate(spark, cells.strict_cast("x", "smallint"), [value])


def test_time_or_sentinel_raises_on_long_unparseable_string(spark):
    with pytest.raises(PySparkException, match="not a time"):
        evaluate(spark, times.time_or_sentinel("x"), ["not-a-date-at-all"])


def test_timestamp_ntz_functions_ignore_session_timezone(spark):
    def evaluate_at_dst_gap(expression):
        return evaluate(spark, expression, [DST_GAP_TIMESTAMP], "timestamp_ntz")[
            DST_GAP_TIMESTAMP
        ]

    assert evaluate_at_dst_gap(times.format_time("x")) == "2025-03-09 02:30:15"
    assert evaluate_at_dst_gap(times.hour_start("x")) == datetime(2025, 3, 9, 2)
    assert (
        evaluate_at_dst_gap(
            times.seconds_between(times.timestamp_ntz_lit(datetime(2025, 3, 9)), "x")
        )
        == 9015.75
    )
    assert evaluate_at_dst_gap(times.date_key("x")) == 20250309


def test_epoch_to_timestamp_uses_given_timezone(spark):
    timestamp_col = times.epoch_to_timestamp(
        "x", "Asia/Bangkok", default=times.SENTINEL_TIME
    )
    expected = {
        1704067200: datetime(2024, 1, 1, 7),
        9999999999: datetime(2286, 11, 21, 0, 46, 39),
    }
    assert evaluate(spark, timestamp_col, [*expected, None], "bigint") == expected | {
        None: times.SENTINEL_TIME
    }


def test_format_fixed_rounds_doubles_from_shortest_decimal_representation(spark):
    expected = {0.25: "0.3", 0.35: "0.4", -1.45: "-1.5", 1e7: "10000000.0", None: None}
    assert (
        evaluate(spark, formatting.format_fixed("x", 1), expected, "double") == expected
    )


def test_run_numbers_are_zero_padded_without_truncation(spark):
    assert evaluate(spark, naming.run_id(lit("C"), "x"), [1, 1000], "bigint") == {
        1: "C_001",
        1000: "C_1000",
    }


def test_recency_orders_by_day_then_run_number_then_arrival(spark):
    oldest_first = [
        ("manual", 9),
        ("A_20250301_999", 8),
        ("A-20250301-1000", 1),
        ("A_20250301_1000", 2),
        ("A_20250302_1", 0),
    ]
    sorted_df = table(spark, "id string, arrival int", oldest_first[::-1]).orderBy(
        naming.recency("id", "arrival")
    )
    assert [tuple(row) for row in sorted_df.collect()] == oldest_first


def test_hashes_skip_nulls_and_accept_separator(spark):
    df = table(
        spark, "a string, b string, c string", [("ả", None, "bc"), (None, None, None)]
    )
    hashed_df = df.select(
        "a",
        changes.hash_id("a", "b", "c"),
        changes.change_hash("a", "b", "c", separator="|"),
    )
    md5 = {text: hashlib.md5(text.encode()).hexdigest() for text in ("", "ảbc", "ả|bc")}
    assert collect_sorted_tuples(hashed_df.toDF("a", "id", "hash")) == [
        (None, md5[""], md5[""]),
        ("ả", md5["ảbc"], md5["ả|bc"]),
    ]


def test_coalesce_skips_missing_columns(spark):
    df = table(spark, "icon string", [("a.png",)])
    assert (
        df.select(
            cells.coalesce_existing_columns(df, "condition_icon", "icon")
        ).first()[0]
        == "a.png"
    )


def test_payload_keeps_non_empty_fields_and_overrides_load_execution_id(spark):
    field_names = ["a", "blank", "load_execution_id", "odd.name", "unreached"]
    df = table(
        spark,
        "names array<string>, cells array<string>",
        [(field_names, ["null", "", "theirs", 'q"\\é'])],
    )
    payload_df = df.select(
        payload.row_payload("names", "cells", lit("ours")).alias("p")
    )
    assert json.loads(payload_df.first().p) == {
        "a": "null",
        "odd.name": 'q"\\é',
        "load_execution_id": "ours",
    }
    fields_df = payload_df.select(
        *(payload.payload_field("p", name) for name in ("a", "odd.name", "blank"))
    )
    assert tuple(fields_df.first()) == ("null", 'q"\\é', None)


def test_great_circle_distance(spark):
    distances = evaluate(
        spark,
        geo.great_circle_km(lit(0), lit(179.5), lit(0), "x"),
        [-179.5, -0.5],
        "double",
    )
    assert distances == pytest.approx({-179.5: 111.195, -0.5: 20015.087}, abs=1e-3)
