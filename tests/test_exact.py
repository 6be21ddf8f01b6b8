"""Test exact decimal arithmetic against Python's fractions module."""

import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from kerbstone.functions.exact import clamp, money_sum, rounded_ratio
from kerbstone.schemas import MONEY, TEXT, build_schema
from tests.builders import make_dataframe

LARGEST_AMOUNT = Decimal("9999999999999999.99")


def round_half_away(value: Fraction, places: int) -> Fraction:
    units = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return Fraction(units if value >= 0 else -units, 10**places)


@pytest.mark.parametrize("places", [0, 1, 2])
def test_rounded_ratio_matches_exact_quotient_rounded_once(spark, places):
    rng = random.Random(places)
    below_midpoint_pair = ("49999999999999.99", LARGEST_AMOUNT)
    pairs = [
        ("1", "8"),
        ("-1", "8"),
        ("1", "-4"),
        ("-1", "-2"),
        (LARGEST_AMOUNT, "0.01"),
    ]
    pairs += [below_midpoint_pair, ("2.01", "2"), ("0", "3")]
    pairs += [
        (rng.randint(-999, 999) / 100, rng.randint(1, 400) / 100) for _ in range(500)
    ]
    df = make_dataframe(
        spark, build_schema(n=MONEY, d=MONEY), [{"n": n, "d": d} for n, d in pairs]
    )

    for n, d, ratio in df.withColumn(
        "ratio", rounded_ratio("n", "d", places)
    ).collect():
        assert Fraction(ratio) == round_half_away(Fraction(n) / Fraction(d), places), (
            n,
            d,
        )


def test_rounded_ratio_is_null_for_zero_denominator_or_null_operand(spark):
    df = make_dataframe(
        spark, build_schema(n=MONEY, d=MONEY), [{"n": 1, "d": 0}, {"n": 1}, {"d": 1}]
    )
    assert [row[0] for row in df.select(rounded_ratio("n", "d")).collect()] == [
        None
    ] * 3


def test_money_sum_stays_exact_beyond_64_bits(spark):
    amounts = [LARGEST_AMOUNT] * 50 + [Decimal("-0.01"), Decimal("-12345678901.23")]
    df = make_dataframe(
        spark, build_schema(amount=MONEY), [{"amount": amount} for amount in amounts]
    )
    assert df.agg(money_sum("amount")).first()[0] == sum(amounts)


def test_money_sum_is_null_for_all_null_values_and_zero_for_no_matches(spark):
    df = make_dataframe(spark, build_schema(kind=TEXT, amount=MONEY), [{"kind": "a"}])
    conditional_sums = [money_sum("amount", F.col("kind") == kind) for kind in "ab"]
    assert tuple(df.agg(money_sum("amount"), *conditional_sums).first()) == (
        None,
        None,
        0,
    )


def test_clamp_preserves_nulls(spark):
    df = make_dataframe(
        spark, build_schema(value=MONEY), [{"value": 0}, {"value": 3}, {"value": 9}, {}]
    )
    assert [row[0] for row in df.select(clamp(df.value, 1, 5)).collect()] == [
        1,
        3,
        5,
        None,
    ]
