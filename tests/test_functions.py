"""Column transforms on hand-made values, including dirty text (made up for the tests)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from supplycat.functions import text as T
from supplycat.functions.numbers import plain_number_text, six_digit_text


def _one(spark, value, expr, dtype="string"):
    df = spark.createDataFrame([(value,)], f"x {dtype}")
    return df.select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize("value, expected", [
    (None, ""), ("\t a b \r\n", "a b"), ("a \x1f", "a \x1f"), (" z ", "z"), ("\x85x\x0b", "x"),
])
def test_clean_text(spark, value, expected):
    assert _one(spark, value, T.clean_text) == expected


@pytest.mark.parametrize("value, expected", [
    ("a \x1f", "a "), ("a\tb", "a\tb"), ("x\U0001F600y", "xy"), ("￾�z", "�z"), ("ok\r\n", "ok\r\n"),
])
def test_strip_invalid_xml(spark, value, expected):
    assert _one(spark, value, T.strip_invalid_xml) == expected


def test_clean_then_strip_does_not_trim_again(spark):
    assert _one(spark, "a \x1f", lambda c: T.strip_invalid_xml(T.clean_text(c))) == "a "


@pytest.mark.parametrize("value, expected", [("A \r\nB\r\nC", "A "), ("A\nB", "A\nB"), ("A\rB", "A\rB"), ("", "")])
def test_first_line(spark, value, expected):
    assert _one(spark, value, T.first_line) == expected


@pytest.mark.parametrize("value, dept, hcpcs", [
    ("12345_67890123_A4550", "12345", "A4550"),
    ("12345_67890123      ", "12345", "     "),
    ("12345_67890123", "12345", "12345_67890123"),
    ("123", "123", "123"),
])
def test_charge_code_parts(spark, value, dept, hcpcs):
    assert _one(spark, value, T.department_number) == dept
    assert _one(spark, value, T.hcpcs_code) == hcpcs


@pytest.mark.parametrize("value, expected", [("UNIT10EA", "EA"), ("PKGU10BOX", "BO"), ("UNIT10E", "UNIT10E")])
def test_unit_abbreviation(spark, value, expected):
    assert _one(spark, value, T.unit_abbreviation) == expected


@pytest.mark.parametrize("value, expected", [
    (100.0, "100"), (0.0, "0"), (12345.67, "12345.7"), (12345.65, "12345.7"), (1000.125, "1000.13"),
    (1234567.0, "1.23457e+006"), (999999.5, "1e+006"), (-3.5, "-3.5"), (0.1, "0.1"), (123456.5, "123457"),
    (99999.95, "100000"), (0.00001234567, "1.23457e-005"), (0.000123456, "0.000123456"), (None, None),
])
def test_six_digit_text(spark, value, expected):
    assert _one(spark, value, six_digit_text, "double") == expected


@pytest.mark.parametrize("value, expected", [(100.0, "100"), (12345.67, "12345.67"), (0.12345, "0.1235"), (None, None)])
def test_plain_number_text(spark, value, expected):
    assert _one(spark, value, plain_number_text, "double") == expected


def test_match_key_ignores_trailing_blanks_and_case(spark):
    assert _one(spark, "Maker A  ", T.match_key) == "maker a"
    assert _one(spark, " Maker", T.match_key) == " maker"
    assert _one(spark, None, T.match_key) is None


def test_feed_safe(spark):
    assert _one(spark, "a\tb\r\nc", T.feed_safe) == "a b  c"


def test_code_checks_do_not_accept_a_trailing_line_break(spark):
    # Made-up codes that end in a line break.
    from supplycat.plans import quality
    from tests.helpers import catalog
    t = catalog(
        spark,
        item=[{"item_id": 1, "item_idb": 1, "item_no": "1", "stat": 1, "ndc": "12345678901\n"}],
        item_vend_pkg=[{"item_vend_id": 1, "item_vend_idb": 1, "um_cd": "PKGU1EA\n"}],
        item_corp_acct=[{"item_id": 1, "item_idb": 1, "corp_id": 1, "corp_idb": 1,
                         "pat_chrg_no": "12345_67890123_A4550\n"}],
    )
    assert [r.problem for r in quality.ndc_check(t).collect()] == ["non_digit"]
    assert [r.um_cd for r in quality.unit_code_anomalies(t).collect()] == ["PKGU1EA\n"]
    assert [r.problem for r in quality.invalid_charge_codes(t).collect()] == ["malformed"]


@pytest.mark.parametrize("run_date, stamp, month", [
    ("2026-12-01", "20261201", "November"), ("2024-01-01", "20240101", "December"), ("2024-03-31", "20240331", "February"),
])
def test_run_stamp_and_reporting_month(spark, run_date, stamp, month):
    from supplycat.plans.exports import run_summary
    row = run_summary(spark.range(3), run_date).first()
    assert (row.run_stamp, row.reporting_month, row.exported_rows, row.is_empty) == (stamp, month, 3, False)
    assert run_summary(spark.range(0), run_date).first().is_empty
