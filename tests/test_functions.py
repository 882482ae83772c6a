"""Scalar column builders on small rows built here, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartflow.functions import (
    canonical_country,
    capitalize,
    kv_value,
    null_tokens,
    parse_order_date,
    percent_text,
    round_half_even_2,
    strip_ws,
    title_case,
    to_number,
    to_whole,
)
from cartflow.config import MISSING_TOKENS


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strip_removes_unicode_space_only_at_the_ends(spark):
    values = ["\t a b \r\n", "\xa0x　", "   ", "", None, "\x1cy\x1f", "a​b "]
    assert one_col(spark, values, strip_ws) == ["a b", "x", "", "", None, "y", "a​b"]


def test_strip_matches_python_on_every_whitespace_character(spark):
    chars = [chr(c) for c in range(0x3001) if chr(c).isspace()] + ["​", "﻿", "_"]
    values = [f"{c}v{c}" for c in chars]
    assert one_col(spark, values, strip_ws) == [v.strip() for v in values]


def test_title_case_capitalises_every_run_of_letters(spark):
    values = ["o'neil-SMITH", "3d tv", "ÉCOLE   du  monde", "", None, "x2y"]
    assert one_col(spark, values, title_case) == ["O'Neil-Smith", "3D Tv", "École   Du  Monde", "", None, "X2Y"]


def test_capitalize(spark):
    assert one_col(spark, ["wrong SIZE", "LATE", "", None, "éX"], capitalize) == ["Wrong size", "Late", "", None, "Éx"]


def test_kv_value(spark):
    values = [" k=v ", "k=a=b", "k=", "k", "", None, "  session = s1 \t"]
    assert one_col(spark, values, kv_value) == ["v", "a", "", None, None, None, "s1"]


def test_kv_value_ends_at_the_second_sign(spark):
    values = ["a==b", "=x", " k=\xa0é v\u3000 =z", "k= \t ", "k=~", "k=!=", "=", "=="]
    assert one_col(spark, values, kv_value) == ["", "x", "é v", "", "~", "!", "", ""]


def test_log_fields_are_cut_without_a_regular_expression(spark):
    fields = spark.range(1).select(kv_value(F.col("id").cast("string")))
    assert "split(" not in fields._jdf.queryExecution().optimizedPlan().toString()


def test_null_tokens_compare_exactly_before_stripping(spark):
    values = list(MISSING_TOKENS) + [" NA", "na", "NONE", "x"]
    got = one_col(spark, values, lambda c: null_tokens(c, MISSING_TOKENS))
    assert got == [None] * len(MISSING_TOKENS) + [" NA", "na", "NONE", "x"]


def test_to_number(spark):
    values = ["1e3", "1,000", "abc", "1d", "NaN", "inf", "", "-5.00", ".5", "1.", "+2", "1e999", None]
    assert one_col(spark, values, to_number) == [1000.0, None, None, None, None, None, None, -5.0, 0.5, 1.0, 2.0, None, None]


def test_to_whole(spark):
    values = ["3", "-1", "+2", "1.5", "two", " 4", "99999999999999999999", None]
    assert one_col(spark, values, to_whole) == [3, -1, 2, None, None, None, None, None]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2026-3-4", dt.date(2026, 3, 4)),
        ("03-04-2026", dt.date(2026, 3, 4)),
        ("3/4/2026", dt.date(2026, 4, 3)),
        ("2026-03-04", dt.date(2026, 3, 4)),
        ("31/02/2026", None),
        ("2026/03/04", None),
        ("3/4/26", None),
        ("13-01-2026", None),
        ("2026-03-04 10:00", None),
        ("0000-01-01", None),
        ("29/02/2024", dt.date(2024, 2, 29)),
        ("NA", None),
    ],
)
def test_parse_order_date(spark, text, expected):
    assert one_col(spark, [text], parse_order_date) == [expected]


def test_order_dates_of_all_shapes_are_cast_without_date_patterns(spark):
    # Made-up dates; zeros in front of a day or month at either end do not matter.
    values = ["2026-3-004", "004/3/2026", "003-04-2026", "2026-003-04", "2026-3", "2026-03-04\n", None]
    day = dt.date(2026, 3, 4)
    assert one_col(spark, values, parse_order_date) == [day, day, day, None, None, None, None]
    df = spark.createDataFrame([("2026-3-4",)], "v string").select(parse_order_date("v"))
    assert "gettimestamp" not in df._jdf.queryExecution().optimizedPlan().toString().lower()


def test_round_half_even_2_scales_then_rounds(spark):
    values = [0.125, 1.005, 2.675, 8.345, -0.125, None]
    assert one_col(spark, values, round_half_even_2, "double") == [0.12, 1.0, 2.68, 8.35, -0.12, None]


def test_percent_text(spark):
    values = [0.5, 1 / 3, 0.0, 1.0, 0.0833]
    assert one_col(spark, values, percent_text, "double") == ["50.0%", "33.33%", "0.0%", "100.0%", "8.33%"]


def test_canonical_country(spark):
    values = ["uk", "united kingdom", "u.s.a", "usa", "united states", "de", "germany", "in", "india", "france", "", None]
    assert one_col(spark, values, canonical_country) == [
        "UK", "UK", "USA", "USA", "USA", "Germany", "Germany", "India", "India", None, None, None
    ]


def test_lenient_dates_agree_with_strict_parse_and_read_more_formats(spark, odd):
    from cartflow import jobs
    from cartflow.functions import parse_date_lenient

    rows = jobs.parse_date_lenient(spark, odd).collect()
    strict_ok = [r for r in rows if r["strict_date"] is not None]
    assert strict_ok and all(r["lenient_date"] == r["strict_date"] for r in strict_ok if "/" not in r["order_date"])
    # Made-up texts in formats the strict parser refuses.
    extra = ["2026/03/04", "20260304", "4 Mar 2026", "2026-03-04 10:00", "2026-03-04T10:00:00"]
    got = one_col(spark, extra, parse_date_lenient)
    assert got == [dt.date(2026, 3, 4)] * len(extra)
