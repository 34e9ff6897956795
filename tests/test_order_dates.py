"""Tests for estimated order dates, checked against a pure-Python reference implementation."""

import math
import random
import struct
from collections import Counter
from datetime import date, timedelta

import pytest
import xxhash

from basketflow.operators.order_dates import weekday_agreement, with_estimated_dates
from tests.support import shop
from tests.support.answers import collect_row_counts


def get_start_date(user_id):
    seed = xxhash.xxh64_intdigest(struct.pack("<q", user_id), 42)
    signed_hash = int.from_bytes(
        xxhash.xxh64_digest(struct.pack("<i", 42), seed), signed=True
    )
    return date(2024, 1, 1) + timedelta(signed_hash % 90)


def reference_order_dates(orders):
    dated_orders = []
    for user_id in {order[1] for order in orders} - {None}:
        user_orders = [
            (number, order, dow, gap)
            for order, user, _, number, dow, _, gap in orders
            if user == user_id
        ]
        user_orders = sorted(order for order in user_orders if order[0] is not None)
        start_date = get_start_date(user_id)
        elapsed_days = 0
        first_weekdays = [
            dow for number, _, dow, _ in user_orders if number == 1 and dow in range(7)
        ]
        weekday_shift = (
            (first_weekdays[0] - start_date.isoweekday()) % 7 if first_weekdays else 0
        )
        for _, order_id, _, gap in user_orders:
            elapsed_days += gap or 0
            approx_date = start_date + timedelta(math.floor(elapsed_days))
            dated_orders.append(
                (order_id, approx_date, approx_date + timedelta(weekday_shift))
            )
    return Counter(dated_orders)


@pytest.mark.parametrize("split_customers", [False, True])
def test_estimated_dates_match_reference_implementation(spark, split_customers):
    rng = random.Random(3)
    user_ids = [7] * 12 + [None, -5, 2**40, *range(100, 115)]
    orders = [
        (
            order_id,
            rng.choice(user_ids),
            "prior",
            rng.choice([None, 0, 1, 1, *range(2, 12)]),
            rng.choice([None, 7, *range(7)]),
            9,
            rng.choice([None, 0, 0.5, 3, 7.5, 30, 45]),
        )
        for order_id in rng.sample(range(10_000), 400)
    ]

    dated_df = with_estimated_dates(
        shop.table(spark, "fact_orders", orders), split_customers
    )

    assert collect_row_counts(
        dated_df.select("order_id", "approx_date", "est_order_date")
    ) == reference_order_dates(orders)


@pytest.mark.parametrize("split_customers", [False, True])
def test_fractional_gaps_accumulate_without_rounding_error(spark, split_customers):
    orders = [(number, 1, "prior", number, 0, 9, 0.1) for number in range(1, 101)]

    dated_df = with_estimated_dates(
        shop.table(spark, "fact_orders", orders), split_customers
    )

    expected = {
        number: get_start_date(1) + timedelta(number // 10) for number in range(1, 101)
    }
    assert dict(dated_df.select("order_id", "approx_date").collect()) == expected


@pytest.mark.parametrize("split_customers", [False, True])
def test_gap_just_under_seven_days_is_not_rounded_up(spark, split_customers):
    orders = [
        (1, 1, "prior", 1, 0, 9, 6.9999999999),
        (2, 1, "prior", 2, 0, 9, 0.0000000001),
    ]

    dated_df = with_estimated_dates(
        shop.table(spark, "fact_orders", orders), split_customers
    )

    assert [
        (row.approx_date - get_start_date(1)).days
        for row in dated_df.orderBy("order_id").collect()
    ] == [6, 7]


def test_capped_gap_breaks_weekday_alignment(spark):
    orders = [
        (1, 1, "prior", 1, 2, 9, None),
        (2, 1, "prior", 2, 5, 9, 3),
        (3, 1, "prior", 3, 5, 9, 30),
    ]
    null_dow_order = (4, 2, "prior", 1, None, 9, None)

    agreement_df = weekday_agreement(
        with_estimated_dates(
            shop.table(spark, "fact_orders", [*orders, null_dow_order])
        )
    )

    assert collect_row_counts(agreement_df.drop("plain_match_pct")) == Counter(
        [(1, 2, 50), (2, 1, 100), (3, 1, 0)]
    )
