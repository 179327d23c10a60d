"""Tests for the key, URL, timestamp and numeric column expressions."""

import random
from datetime import date, datetime, timezone
from decimal import Decimal
from fractions import Fraction
from urllib.parse import unquote_plus

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from logkiln.functions import keys, numbers, times, urls
from tests.support import collect_rows


def apply_to_values(spark, column_fn, values, data_type="string"):
    """Apply a column function and return a dict mapping each input value to its result."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(collect_rows(df.withColumn("result", column_fn("value"))))


def test_key_selection_requires_exact_prefix_and_suffix(spark):
    selected = ["logs/a.log", "logs/.log", "logs/deep/er/x y.log"]
    excluded = [
        "logs/a.LOG",
        "logs/a.log.1",
        "logs/a.log ",
        "logs-old/a.log",
        "x/logs/a.log",
        "Logs/a.log",
    ]
    assert apply_to_values(spark, keys.is_selected, selected + excluded) == {
        key: key in selected for key in selected + excluded
    }


def test_log_type_matches_full_key_case_insensitively(spark):
    expected_types = {
        "logs/ACCESS-1.log": "access",
        "logs/accessories/app.log": "access",
        "logs/app/Access.log": "access",
        "logs/wrapper.log": "app",
        "logs/APP.log": "app",
        "logs/system.log": "unknown",
    }
    assert apply_to_values(spark, keys.log_type, expected_types) == expected_types


def test_extracts_host_from_folder_after_date(spark):
    expected_hosts = {
        "logs/resent/2025-03-04/web-1/deep/a.log": "web-1",
        "logs/edge/access.log": "edge",
        "top": "",
    }
    assert apply_to_values(spark, keys.host, expected_hosts) == expected_hosts


def test_formats_timestamps_in_utc_regardless_of_session_time_zone(spark):
    end_of_week = datetime(2025, 3, 9, 23, 4, 5, 999999, tzinfo=timezone.utc)
    before_epoch = datetime(1969, 12, 29, 0, 0, 0, 1, tzinfo=timezone.utc)

    def build_time_fields(ts):
        return struct(
            times.format_iso_timestamp(ts),
            times.utc_week(ts),
            keys.output_key(lit("app"), ts),
        )

    results = apply_to_values(
        spark, build_time_fields, [end_of_week, before_epoch], "timestamp"
    )
    assert [list(results[ts].values()) for ts in (end_of_week, before_epoch)] == [
        [
            "2025-03-09T23:04:05.999999",
            date(2025, 3, 3),
            "processed/app/20250309_230405_app_summary.json",
        ],
        [
            "1969-12-29T00:00:00.000001",
            date(1969, 12, 29),
            "processed/app/19691229_000000_app_summary.json",
        ],
    ]


def test_form_decode_matches_unquote_plus_on_malformed_escapes(spark):
    fragments = [
        "+",
        "%",
        "%2",
        "%2B",
        "%25",
        "%e8",
        "%A8",
        "%98",
        "%F0",
        "%9F",
        "%ED",
        "%A0",
        "%FF",
        "%C0",
        "é",
        "-1",
    ]
    rng = random.Random(3)
    texts = {"".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(3000)}
    assert apply_to_values(spark, urls.form_decode, texts) == {
        text: unquote_plus(text) for text in texts
    }


def test_subnet_requires_valid_ipv4_address(spark):
    expected_subnets = {"10.0.255.7": "10.0.255.0/24", "0.0.0.0": "0.0.0.0/24"}
    expected_subnets |= dict.fromkeys(
        ["10.0.0.256", "10.0.00.1", "1.2.3", "1.2.3.4.5", "..."], "invalid"
    )
    assert apply_to_values(spark, urls.subnet_of, expected_subnets) == expected_subnets


def test_mean_rounds_exact_value_half_to_even(spark):
    rng = random.Random(5)
    cases = {
        (Decimal("2.675"), 1),
        (Decimal("33"), 8),
        (Decimal("-0.005"), 1),
        (Decimal("0.015"), 3),
    }
    for _ in range(2000):
        count = rng.choice([1, 3, 8, 999, 10**9 + 7])
        tie = (2 * rng.randint(-500, 500) + 1) * count * 5 * 10**15
        cases.add((Decimal(f"{tie + rng.choice([-1, 0, 1])}e-18"), count))
    sums_df = spark.createDataFrame(list(cases), "total decimal(38,18), n bigint")
    mean_col = numbers.rounded_mean(lit(0.0), col("total"), col("n"), 2)
    for total, count, result in collect_rows(sums_df.withColumn("mean", mean_col)):
        assert result == float(round(Fraction(total) / count, 2))


def compute_group_means(spark, groups):
    values_df = spark.createDataFrame(
        [(n, text) for n, texts in enumerate(groups) for text in texts],
        "n int, text string",
    )
    parts = numbers.split_for_exact_sum(
        col("text").try_cast(numbers.EXACT_DECIMAL_TYPE), col("text").cast("double")
    )
    means_df = values_df.groupBy("n").agg(
        numbers.rounded_mean(*map(F.sum, parts), F.count("*"), 2).alias("mean")
    )
    return [mean for _, mean in collect_rows(means_df)]


def test_mean_preserves_precision_with_mixed_magnitudes(spark):
    groups = [
        ["1e20", "8.025", "-1e20"],
        ["1e14", "5", *["0"] * 998],
        ["16777216.005"],
        ["-999999999.995"],
        ["1e308"],
    ]
    rng = random.Random(6)
    for _ in range(300):
        small_values = [
            f"{rng.randint(-(10**digits), 10**digits)}e-3"
            for digits in rng.choices([3, 10, 15], k=9)
        ]
        groups.append(
            [
                *small_values,
                str(
                    rng.randint(-(9 * 10**15), 9 * 10**15) // rng.choice([1, 50, 10**6])
                ),
            ]
        )
    assert compute_group_means(spark, groups) == [
        float(round(sum(map(Fraction, texts)) / len(texts), 2)) for texts in groups
    ]
    assert compute_group_means(spark, [["1e999", "1"]]) == [float("inf")]


def test_min_share_comparison_avoids_floating_point_error(spark):
    def meets_seven_percent(numerator):
        return numbers.meets_min_share(numerator, lit(100), 0.07)

    assert 7 < 0.07 * 100
    assert apply_to_values(spark, meets_seven_percent, [6, 7], "bigint") == {
        6: False,
        7: True,
    }
