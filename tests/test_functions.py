"""Tests for column expressions, using known cases and pure Python reference implementations on random input."""

from __future__ import annotations

from datetime import date, datetime, timezone
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dnsferry.functions import domains, ids, lines, masks, times
from dnsferry.operators import events
from tests.support import timestamp_at, collect_sorted_rows


def evaluate_expression(spark, column_fn, values, data_type=pa.string()) -> dict:
    input_df = spark.createDataFrame(
        pa.table({"value": pa.array(list(values), data_type)})
    )
    return dict(
        collect_sorted_rows(
            input_df.select("value", column_fn(F.col("value")).alias("result"))
        )
    )


def test_delivered_domain(spark):
    cases = {
        "a.b.": "a.b",
        "a,b,": "b",
        "a,,.": "a",
        ",": "",
        ",.": "",
        "a.b. ": "a.b.",
        "a, b": " b",
        ".": "",
        "..": ".",
        "\ta.b\t": "a.b",
        "a.b.\n": "a.b.",
        "\u00a0A.b": "\u00a0A.b",
        "\0a": "a",
        "": "",
        None: None,
    }
    assert evaluate_expression(spark, domains.delivered_domain, cases) == cases


def test_host_name_lowercases_only_ascii_letters(spark):
    cases = {
        "WWW.Example": "www.example",
        "ÜBER.İ.K": "Über.İ.k",
        ". a.b .": "a.b",
        " . ": None,
        None: None,
    }
    assert evaluate_expression(spark, domains.host_name, cases) == cases


def test_base_domain(spark):
    cases = {"a.b.c.d": "c.d", "c.d": "c.d", "d": "d", "a..d": ".d", None: None}
    assert evaluate_expression(spark, domains.base_domain, cases) == cases


def test_org_key_defaults_to_zero_for_invalid_int32(spark):
    valid_cases = {
        "5": 5,
        "+5": 5,
        "0" * 30 + "5": 5,
        "-3": -3,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    cases = valid_cases | dict.fromkeys(
        [" 5", "5\n", "5.0", "2147483648", "x", "٥", "+", "", None], 0
    )
    assert evaluate_expression(spark, ids.org_key, cases) == cases


def test_origin_number_allows_surrounding_ascii_whitespace(spark):
    valid_cases = {" 007\t": 7, "\x0b-7\r\n": -7, str(2**63 - 1): 2**63 - 1}
    cases = valid_cases | dict.fromkeys(
        [str(2**63), "7 7", "7.0", "\u00a07", "\x017", "", None]
    )
    assert evaluate_expression(spark, ids.origin_number, cases) == cases


def test_masks_of_any_length_decode_like_big_integers(spark):
    rng = Random(3)
    numbers = [
        rng.getrandbits(num_bits)
        for num_bits in [*range(1, 40), *range(148, 160), 192, 700]
        for _ in range(6)
    ]
    hex_masks = {
        "0" * rng.randrange(3) + format(number, rng.choice("xX")): number
        for number in numbers
    }
    expected_bits = {
        mask: [n for n in range(number.bit_length()) if number >> n & 1]
        for mask, number in hex_masks.items()
    }
    expected_categories = {
        mask: [n for n in positions if n <= positions[-1] - 2]
        for mask, positions in expected_bits.items()
    }

    assert evaluate_expression(spark, masks.set_bits, hex_masks) == expected_bits
    assert (
        evaluate_expression(spark, masks.mask_categories, hex_masks)
        == expected_categories
    )
    has_category_151 = evaluate_expression(
        spark, lambda mask: masks.mask_has_category(mask, 151), hex_masks
    )
    assert has_category_151 == {
        mask: 151 in positions for mask, positions in expected_categories.items()
    }


def test_invalid_masks_decode_to_null(spark):
    cases = dict.fromkeys(["0x1d", "-1d", "1d\n", "xyz", "", None])
    assert evaluate_expression(spark, masks.mask_categories, cases) == cases


def test_parse_tai64n(spark):
    cases = {
        "@400000005a49804512345678": "2018-01-01T00:26:45",
        "?????????5A498045": "2018-01-01T00:26:45",
        "@400000007fffffff": "2038-01-19T03:14:07",
        "@40000000ff": "1970-01-01T00:04:15",
        **dict.fromkeys(
            [
                "@4000000080000000",
                "@40000000A0000000",
                "@40000000-a498045",
                "@40000000",
                None,
            ]
        ),
    }
    assert (
        evaluate_expression(
            spark,
            lambda text: times.event_time_text(times.parse_tai64n(text), False),
            cases,
        )
        == cases
    )


def test_time_functions_use_utc_across_session_timezone_dst_transition(spark):
    timestamps = [
        timestamp_at(days=3, minutes=17 * step, microseconds=999_999)
        for step in range(90)
    ]
    timestamps.append(timestamp_at(days=-20000, seconds=-0.5))

    def evaluate_on_timestamps(column_fn):
        return evaluate_expression(
            spark, column_fn, timestamps, pa.timestamp("us", "UTC")
        )

    assert evaluate_on_timestamps(times.event_time_text) == {
        ts: ts.strftime("%Y-%m-%dT%I:%M:%S") for ts in timestamps
    }
    assert evaluate_on_timestamps(times.utc_day) == {ts: ts.date() for ts in timestamps}
    assert evaluate_on_timestamps(times.utc_hour_start) == {
        ts: ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    }
    assert evaluate_on_timestamps(
        lambda ts: times.format_iso_timestamp(ts).cast("timestamp")
    ) == {ts: ts for ts in timestamps}
    is_on_sunday = evaluate_on_timestamps(
        lambda ts: times.is_on_days(ts, [date(2024, 3, 10)])
    )
    assert is_on_sunday == {ts: ts.date() == date(2024, 3, 10) for ts in timestamps}


def test_utf16_length_and_line_break_count(spark):
    assert evaluate_expression(spark, lines.utf16_length, ["", "abc", "ü", "a😀"]) == {
        "": 0,
        "abc": 3,
        "ü": 1,
        "a😀": 3,
    }
    line_break_cases = {"a": 0, "a\r\nb": 1, "\n\r": 2, None: 0}
    assert (
        evaluate_expression(spark, lines.line_breaks, line_break_cases)
        == line_break_cases
    )


@pytest.mark.parametrize(
    ("handling", "categories", "qname", "origin_labels", "line"),
    [
        (
            "normal",
            [1, 2, 3],
            "sync.eu.vendor.test.",
            False,
            "b|a,4,4,4,sync.eu.vendor.test,53,0",
        ),
        (
            "botnet",
            [1, 2, 3],
            "sync.eu.vendor.test.",
            False,
            "b|a,4,4,4,sync.eu.vendor.test,53,1",
        ),
        (
            "botnet",
            [1, 2, 3],
            "_dir._udp.office.lan,shop.test.",
            False,
            "b|a,4,4,4,shop.test,53,1",
        ),
        ("botnet", None, "sync,eu,vendor.test.", False, "b|a,4,4,4,vendor.test,53,1"),
        ("botnet", [1, 2, 3], "sync,eu,vendor.test.", True, "1,4,4,4,vendor.test,53,1"),
        (
            "normal",
            [1, 151, 3],
            "sync,eu,vendor.test.",
            True,
            "1,4,4,4,vendor.test,53,0",
        ),
        (
            "url-proxy",
            [1, 151, 3],
            "sync,eu,vendor.test.",
            True,
            "1,4,4,4,vendor.test,53,1",
        ),
        (
            "url-proxy",
            [1, None],
            "sync,eu,vendor.test.",
            True,
            "1,4,4,4,vendor.test,53,0",
        ),
    ],
)
def test_formats_event_as_delivery_line(
    spark, handling, categories, qname, origin_labels, line
):
    after_midnight = datetime(2018, 1, 1, 0, 21, 56, 648000, tzinfo=timezone.utc)
    event_columns = {
        "ts": F.lit(after_midnight),
        "categories": F.lit(categories).cast("array<int>"),
        **{
            name: F.lit(value)
            for name, value in dict(
                handling=handling, qname=qname, qname_count=4
            ).items()
        },
        **{
            name: F.lit(value)
            for name, value in dict(
                origin_type_id="b", label="a", origin_id="1"
            ).items()
        },
        **dict.fromkeys(("org_id", "org_key", "tenant_id", "device_id"), F.lit("7")),
    }
    normalized_df = events.normalize(
        spark.range(1).withColumns(event_columns),
        style=events.LineFormat(origin_labels),
    )
    assert (
        normalized_df.select(lines.format_delivery_line()).first()[0]
        == f"2018-01-01T12:21:56,{line}"
    )
