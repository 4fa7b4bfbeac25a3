import math
from datetime import UTC, date, datetime
from fractions import Fraction

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from holdfast.functions.dates import month_start, week_start
from holdfast.functions.literals import constant, sql_double
from holdfast.functions.numbers import (
    fraction_sort_key,
    parse_decimal,
    parse_integer,
    round_fraction,
)
from holdfast.functions.scores import (
    STANDARD_BANDS,
    flagged,
    predicted,
    score_bin,
    segment,
)
from tests.builders import make_df


def evaluate_column(spark, data_type, values, column):
    return [
        row[0]
        for row in make_df(spark, [(value,) for value in values], f"x {data_type}")
        .select(column)
        .collect()
    ]


def test_parse_decimal_accepts_only_finite_decimal_strings(spark):
    cases = {" 310.40 ": 310.4, "+96.": 96.0, ".5": 0.5, "1.2e3": 1200.0, "-1": -1.0}
    cases |= dict.fromkeys(
        [
            None,
            "",
            " ",
            ".",
            "NaN",
            "Infinity",
            "1,204.50",
            "88.5d",
            "1e999",
            "0x1p3",
            "7\n",
            "\t7",
        ]
    )
    assert evaluate_column(spark, "string", cases, parse_decimal(F.col("x"))) == list(
        cases.values()
    )


def test_parse_integer_accepts_only_32_bit_integers(spark):
    cases = {
        " +7 ": 7,
        "-2147483648": -(2**31),
        "007": 7,
        "2147483648": None,
        "1.0": None,
        "1e2": None,
        "": None,
    }
    assert evaluate_column(spark, "string", cases, parse_integer(F.col("x"))) == list(
        cases.values()
    )


def test_fractions_round_half_to_even_without_overflow(spark):
    pairs = [
        (1, 20_000),
        (3, 20_000),
        (5, 20_000),
        (1, 3),
        (2, 3),
        (0, 5),
        (7, 7),
        (9 * 10**18 - 1, 9 * 10**18),
    ]
    df = make_df(spark, [*pairs, (0, 0)], "a bigint, b bigint").select(
        round_fraction(F.col("a"), F.col("b"), 4)
    )
    assert [row[0] for row in df.collect()] == [
        *(float(round(Fraction(*pair), 4)) for pair in pairs),
        None,
    ]


def test_fraction_sort_key_orders_beyond_double_precision(spark):
    smaller = (10**12, 2 * 10**12 + 1)
    larger = (10**12 + 1, 2 * 10**12 + 3)
    assert smaller[0] / smaller[1] == larger[0] / larger[1]
    df = make_df(spark, [smaller, larger, (1, 2), (3, 6)], "a bigint, b bigint")
    keys = [
        row[0] for row in df.select(fraction_sort_key(F.col("a"), F.col("b"))).collect()
    ]
    assert keys[0] < keys[1] < keys[2] == keys[3]


@pytest.mark.parametrize(
    ("closed", "on_the_bounds"),
    [
        ("left", ["Monitor", "At Risk", "Critical"]),
        ("right", ["Safe", "Monitor", "At Risk"]),
    ],
)
def test_segment_bounds(spark, closed, on_the_bounds):
    actual = evaluate_column(
        spark,
        "double",
        [0.0, 0.2, 0.5, 0.8, 1.0, 1.1, math.nan, None],
        segment("x", closed=closed),
    )
    assert actual == ["Safe", *on_the_bounds, "Critical", None, None, None]


def test_score_at_threshold_is_flagged_but_not_predicted_positive(spark):
    assert evaluate_column(
        spark, "double", [0.5], F.array(flagged("x"), predicted("x"))
    ) == [[1, 0]]


def test_score_on_bin_edge_falls_in_lower_bin(spark):
    assert evaluate_column(
        spark, "double", [0.0, 0.1, 0.3, 0.30000000000000004, 1.0], score_bin("x")
    ) == [0, 0, 2, 3, 9]


def test_week_start_and_month_start_use_utc(spark):
    timestamps = [
        datetime(2025, 9, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC),
    ]
    actual = evaluate_column(
        spark, "timestamp", timestamps, F.array(week_start("x"), month_start("x"))
    )
    assert actual == [
        [date(2025, 9, 1), date(2025, 9, 1)],
        [date(1969, 12, 29), date(1969, 12, 1)],
    ]


def test_literals_are_exact_and_constant_folded(spark):
    texts = ["it's", "${spark.master}", "\\", "\U0001f600", None]
    df = spark.range(1).select(
        constant(texts, "array<string>"), F.expr(sql_double(0.1 + 0.2))
    )
    assert tuple(df.first()) == (texts, 0.1 + 0.2)
    assert (
        "from_json"
        not in df.toDF("texts", "number")
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )


def test_constant_with_mismatched_type_raises(spark):
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        spark.range(1).select(constant([0.5], "array<bigint>")).collect()


def test_each_standard_segment_has_distinct_advice():
    assert len({band.advice for band in STANDARD_BANDS} - {None}) == 4
