"""Generators that fill every input table with random edge-case values. All data is synthetic."""

from __future__ import annotations

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from basketflow.sources import landing
from basketflow.sources.inputs import DEMAND_HISTORY, FORECAST_FEED
from tests.support import shop

EDGE_CASE_NAMES = [
    "tea",
    "Tea",
    " tea",
    "ALL",
    "",
    "a/b, c",
    '"',
    "\\",
    "{x}%s'",
    "é",
    "e\u0301",
    "茶",
    "😀",
    "～",
    "\t",
    "\0",
]
INVALID_NUMBERS = [
    None,
    "",
    "  ",
    "x",
    "NaN",
    "Infinity",
    "1e30",
    "1_0",
    "1d",
    "\t1",
    "0x1",
    "-",
    ".",
    "1e",
    "１",
    '"1"',
]
NUMBER_FORMATS = ["{}"] * 12 + ["{}.0", "{}.9", " {} ", "{}e0", "{:03d}", "{:+d}"]
SOURCE_FILES = ["in/a.csv", "in/B.csv", "in/é =1%2F.csv", "s3://in/a b:c.csv"]


def _generate_raw_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def random_number(low: int, high: int) -> str | None:
        formatted = rng.choice(NUMBER_FORMATS).format(rng.randint(low, high))
        return rng.choice(INVALID_NUMBERS) if rng.random() < 0.04 else formatted

    def random_name() -> str | None:
        return rng.choice([*EDGE_CASE_NAMES, None, " ", "two\r\nlines"])

    def random_order() -> tuple:
        eval_set = rng.choice(["prior"] * 9 + ["train", "test", " PRIOR ", "", None])
        gap_days = rng.choice(
            [
                None,
                " ",
                "2.5",
                "-0.0",
                "30.5",
                *(random_number(0, 30) for _ in range(9)),
            ]
        )
        return (
            random_number(1, 250),
            random_number(-2, 12),
            eval_set,
            random_number(0, 9),
            random_number(0, 7),
            random_number(0, 24),
            gap_days,
        )

    def random_order_line() -> tuple:
        return (
            random_number(1, 260),
            random_number(1, 16),
            random_number(0, 12),
            random_number(0, 1),
        )

    table_specs = {
        landing.DEPARTMENTS: (25, lambda: (random_number(0, 5), random_name())),
        landing.AISLES: (25, lambda: (random_number(0, 5), random_name())),
        landing.PRODUCTS: (
            50,
            lambda: (
                random_number(1, 15),
                random_name(),
                random_number(0, 6),
                random_number(0, 6),
            ),
        ),
        landing.ORDERS: (600, random_order),
        landing.PRIOR_LINES: (2500, random_order_line),
        landing.TRAIN_LINES: (400, random_order_line),
    }
    load_times = [
        shop.FIRST_LOAD_TIME + timedelta(hours=hours, microseconds=hours)
        for hours in (0, 18, 19, 40)
    ]
    return {
        source.table: [
            (*make_row(), rng.choice(SOURCE_FILES), rng.choice(load_times))
            for _ in range(num_rows)
        ]
        for source, (num_rows, make_row) in table_specs.items()
    }


def _generate_warehouse_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def pick_or_null(values):
        return None if rng.random() < 0.08 else rng.choice(values)

    order_ids = [*range(-3, 900), 2**62]
    product_ids = [*range(-1, 25), 2**40]
    customer_ids = [*range(-2, 60), 2**63 - 1]
    eval_sets = ["prior", "test", "Test"]
    gap_days = [0, 0.5, 1, 3, 7, 7.5, 45, -2]
    return {
        "dim_departments": [
            (department_id, rng.choice(EDGE_CASE_NAMES[:5]))
            for department_id in range(6)
        ],
        "dim_products": [
            (
                product_id,
                pick_or_null(EDGE_CASE_NAMES),
                pick_or_null(range(4)),
                pick_or_null(range(7)),
            )
            for product_id in product_ids[1:]
        ],
        "fact_orders": [
            (
                order_id,
                pick_or_null(customer_ids),
                pick_or_null(eval_sets),
                pick_or_null(range(-1, 12)),
                pick_or_null(range(-1, 8)),
                pick_or_null(range(25)),
                pick_or_null(gap_days),
            )
            for order_id in order_ids[1:]
        ],
        "fact_order_items": [
            (
                pick_or_null(order_ids),
                pick_or_null(product_ids),
                pick_or_null(range(9)),
                pick_or_null([0, 1, 1, 2, -1, 2**31 - 1]),
            )
            for _ in range(4000)
        ],
    }


def _generate_time_series_tables(rng: random.Random) -> dict[str, list[tuple]]:
    amounts = [None, 0, 0.5, 2.5, 75, 85, 100, 115, 125, 100.25, 1e-9, 1e15]
    offsets_by_department = {
        name: rng.sample(range(90), rng.choice([1, 20, 60, 85]))
        for name in EDGE_CASE_NAMES
    }
    series_keys = [
        (shop.day(offset), name)
        for name, offsets in offsets_by_department.items()
        for offset in offsets
        if offset != 40
    ]
    return {
        DEMAND_HISTORY: [
            (*key, rng.choice([None, 0, 1, 7, 30, 200])) for key in series_keys
        ],
        FORECAST_FEED: [
            (
                name,
                ds,
                rng.choice(amounts),
                rng.choice(amounts),
                rng.choice(["trend_weekly", "boosted_trees"]),
            )
            for ds, name in series_keys
        ],
    }


def write_edge_case_tables(spark: SparkSession, output_dir: Path, seed: int) -> str:
    """Write each table as ``NAME.parquet`` in random row order, adding duplicates to tables without a primary key."""
    rng = random.Random(seed)
    primary_key_tables = {"dim_departments", "dim_products", "fact_orders"}
    for name, rows in (
        _generate_raw_tables(rng)
        | _generate_warehouse_tables(rng)
        | _generate_time_series_tables(rng)
    ).items():
        if name not in primary_key_tables:
            rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
        pq.write_table(
            shop.table(spark, name, rows).toArrow(), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
