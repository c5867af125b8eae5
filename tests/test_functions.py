"""Test formatting and arithmetic column functions against their Python equivalents."""

import random
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from playledger.functions import times
from playledger.functions.formats import fill_template, level_text, format_money
from playledger.functions.measures import exact_mean
from tests.builders import day
from tests.comparison import collect_sorted_rows


def test_money_and_level_formatting_matches_python(spark):
    cents = [*range(-300, 3000), *random.Random(1).sample(range(10**13), 300)]
    amounts = [Decimal(value).scaleb(-2) for value in cents]
    df = spark.createDataFrame(
        [(amount,) for amount in amounts], "amount decimal(24,2)"
    )
    amount = F.col("amount")
    formatted_df = df.select(
        amount, format_money(amount), format_money(amount, 0), level_text(amount)
    )
    expected = [
        (a, f"${a:,.2f}", f"${a:,.0f}", f"{float(a):.1f}") for a in sorted(amounts)
    ]
    assert collect_sorted_rows(formatted_df) == expected


def test_exact_mean_rounds_half_up_without_double_rounding(spark):
    cases = sorted(
        (total, count) for total in range(-210, 210) for count in (1, 3, 8, 200, 201)
    )
    df = spark.createDataFrame([*cases, (None, 0)], "total bigint, n bigint")
    means_df = df.withColumn("mean", exact_mean(F.col("total"), F.col("n")))
    expected = [
        (t, n, (Decimal(t) / n).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for t, n in cases
    ]
    assert collect_sorted_rows(means_df) == [*expected, (None, 0, 0)]


def test_time_functions_use_utc_across_dst_transitions(spark):
    timestamps = [day(1, 3600 * hour + 1799.999999) for hour in range(366 * 24)]
    df = spark.createDataFrame([(ts,) for ts in timestamps], "at timestamp")
    formatters = [times.plain_time, times.display_time, times.compact_time]
    date_funcs = [times.utc_date, times.utc_week, times.utc_month]
    assert collect_sorted_rows(
        df.select(*(func("at") for func in formatters + date_funcs))
    ) == [
        (
            f"{ts:%Y-%m-%d %H:%M:%S}",
            f"{ts:%d.%m.%Y %H:%M:%S}",
            f"{ts:%Y%m%d_%H%M%S}",
            ts.date(),
            ts.date() - timedelta(days=ts.weekday()),
            ts.date().replace(day=1),
        )
        for ts in timestamps
    ]


def test_fill_template_renders_nulls_and_preserves_braces_in_values(spark):
    text = fill_template("{} has {}%", F.lit("{}"), F.lit(None))
    assert collect_sorted_rows(spark.range(1).select(text)) == [("{} has None%",)]
