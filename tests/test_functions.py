"""Tests for column expressions and settings."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from rosterlake.functions import periods, text
from rosterlake.functions.arithmetic import Ratio
from rosterlake.settings import Settings
from tests.builders import make_df
from tests.comparing import collect_by_key, collect_sorted_rows


def _apply_to_texts(spark, column_fn, values):
    df = make_df(spark, "text string", [(value,) for value in values])
    return collect_by_key(df.withColumn("result", column_fn("text")), "text", "result")


def test_trims_only_spaces(spark):
    expected = {
        " a ": "a",
        "a\t": "a\t",
        "a\xa0": "a\xa0",
        "  ": None,
        "": None,
        None: None,
    }
    assert _apply_to_texts(spark, text.tidy, expected) == expected


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid_values = [
        "2023-02-29",
        "0000-01-01",
        "2024",
        "2023-7-4",
        "2024-03-15 x",
        "2024-03-15\n",
        "",
    ]
    expected = {
        " 2024-02-29 ": date(2024, 2, 29),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
        **dict.fromkeys(invalid_values),
    }
    assert _apply_to_texts(spark, text.parse_date, expected) == expected


def test_parse_int_accepts_only_ascii_digits_with_optional_sign(spark):
    invalid_values = ["3.5", "1e1", "４", "3\t", "9999999999", "+", ""]
    expected = {" +5 ": 5, "04": 4, "-0": 0, **dict.fromkeys(invalid_values)}
    assert _apply_to_texts(spark, text.parse_int, expected) == expected


def test_case_insensitive_match_does_not_case_fold_non_ascii(spark):
    expected = {"fILLed": True, "fılled": False, "ﬁlled": False, "Filled\n": False}
    actual = _apply_to_texts(
        spark, lambda column: text.is_in_ignore_case(column, ["Filled"]), expected
    )
    assert actual == expected


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**13), 10**13), st.integers(0, 10**13)), min_size=30
    )
)
@example(
    [
        (201, 200),
        (-201, 200),
        (1, 8),
        (-1, 1000),
        (5, 0),
        (2 * 10**17 + 10**15, 2 * 10**17),
    ]
)
def test_ratios_round_half_away_from_zero_without_double_rounding(spark, fractions):
    df = make_df(spark, "n bigint, d bigint", fractions)
    for n, d, actual in collect_sorted_rows(
        df.withColumn("r", Ratio(col("n"), col("d")).rounded(2))
    ):
        expected = (
            float((Decimal(n) / d).quantize(Decimal("0.01"), ROUND_HALF_UP))
            if d
            else None
        )
        assert actual == expected
        assert str(actual) != "-0.0"


def test_ratio_comparison_is_exact_beyond_double_precision(spark):
    large_int = 10**17
    smaller, larger = (Ratio(lit(n), lit(n + 1)) for n in (large_int, large_int + 1))
    result_df = spark.range(1).select(
        smaller.is_below(larger), larger.is_below(smaller), smaller.is_below(smaller)
    )
    assert collect_sorted_rows(result_df) == [(True, False, False)]


def test_period_offset_returns_null_for_missing_period(spark):
    df = make_df(
        spark, "series int, period int, value int", [(1, 1, 10), (1, 2, 20), (1, 4, 40)]
    )
    previous_value = periods.in_period(-1, "value", "period", ["series"])
    assert collect_by_key(
        df.withColumn("previous", previous_value), "period", "previous"
    ) == {
        1: None,
        2: 10,
        4: None,
    }


def test_settings_derive_reporting_month_and_quarter():
    february_settings = Settings(as_of=date(2024, 2, 10))
    assert february_settings.month_end == date(2024, 2, 29)
    assert february_settings.quarter_end == date(2024, 3, 31)
    assert february_settings.quarter_start() == date(2024, 1, 1)
    assert february_settings.quarter_start(quarters_back=5) == date(2022, 10, 1)
    assert Settings.from_dict(february_settings.to_dict()) == february_settings


def test_settings_reject_reporting_date_outside_calendar():
    with pytest.raises(ValueError, match="outside the calendar"):
        Settings(as_of=date(2027, 1, 1))
